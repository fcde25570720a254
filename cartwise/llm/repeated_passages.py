"""Find long passages that several documents share, with sparse suffix arrays.

Only suffixes that start at content-selected places are kept: in every run of
WINDOW + 1 word sequences, the one with the smallest hash. Two documents that
share a long passage select the same places in it. Places whose sequence occurs
in one document only are dropped; the other suffixes are sorted by their text
and compared with the nearest ones of other documents on both sides, and each
match is extended to the right and to the left. Overlapping matches join to one
passage.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.llm.common import read_table, stored

LEAST_WORDS = 50
SEED_WORDS = 20
WINDOW = LEAST_WORDS - SEED_WORDS  # every passage of LEAST_WORDS holds a selected place
FACTOR = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2^64


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, base, np.uint64)]))


def seed_places(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and word numbers of the selected places of a text, and whether each is the first with its hash."""
    words = (text or "").encode().lower().split()
    n = len(words) - SEED_WORDS + 1
    if len(words) < LEAST_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, bool)
    data = np.frombuffer(b" ".join(words), np.uint8).astype(np.uint64) + np.uint64(1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * _powers(FACTOR, len(data)))])
    # The sum over a sequence, moved to the start of the text by dividing by a power.
    first, past = starts[:n], ends[SEED_WORDS - 1 :] - 1
    hashes = _mix((sums[past] - sums[first]) * _powers(pow(FACTOR, -1, 1 << 64), len(data))[first])
    least, at = hashes, np.arange(n)
    width = 1
    while width < WINDOW + 1:  # first minima of windows that double in width
        step = min(width, WINDOW + 1 - width)
        later = least[step:] < least[:-step]
        least, at = np.where(later, least[step:], least[:-step]), np.where(later, at[step:], at[:-step])
        width += step
    places = np.unique(at)
    first = np.zeros(len(places), bool)
    first[np.unique(hashes[places], return_index=True)[1]] = True
    return hashes[places].view(np.int64), places.astype(np.int32), first


def _select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, batch.num_rows, 500):
            rows = batch.slice(k, 500)
            found = [seed_places(t.as_py()) for t in rows.column(1)]
            of = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
            yield pa.RecordBatch.from_arrays([rows.column(0).take(pa.array(of)), *columns], names=["doc_id", "seed", "place", "first"])


SUFFIX = {"doc_id": pa.int64(), "digest": pa.int64(), "places": pa.list_(pa.int32()), "after": pa.binary(), "before": pa.binary()}


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, text, places -> the words after and, in reverse, before each place; equal ones of a text are one row."""
    for batch in batches:
        for doc_id, text, places in zip(batch.column(0), batch.column(1), batch.column(2)):
            data = text.as_py().encode()
            digest = int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "big", signed=True)
            words = data.lower().split()
            around = defaultdict(list)
            for p in places.as_py():
                around[b" ".join(words[p : p + LEAST_WORDS]), b" ".join(words[max(0, p - WINDOW - 1) : p][::-1])].append(p)
            rows = [(doc_id.as_py(), digest, at, *key) for key, at in around.items()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), SUFFIX.values())], names=list(SUFFIX))


def _shared(a: bytes, b: bytes) -> int:
    """Number of first words that two texts share."""
    if a == b:
        return len(a.split())
    n = 0
    for x, y in zip(a.split(), b.split()):
        if x != y:
            break
        n += 1
    return n


def _match(a: tuple, b: tuple) -> tuple[int, int]:
    """Words that two suffixes share before and after their places; none if they are too few."""
    right = _shared(a[3], b[3])
    left = _shared(a[4], b[4]) if right >= SEED_WORDS else 0
    return (left, right) if left + right >= LEAST_WORDS else (0, 0)


def _same_text(a: tuple, b: tuple) -> bool:
    """Whether two suffixes are of one row. Equal suffixes are not, as those of a row are joined."""
    return a[:2] == b[:2] and a[3:] != b[3:]


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches of sorted suffixes with the nearest ones of other texts on both sides.

    Also returns the suffixes at both ends whose nearest one may be elsewhere,
    and those that may be the nearest to suffixes elsewhere.
    """
    run: list[tuple] = []  # the last suffixes, all of one text and with the same first words
    other = None  # the one before them, of another text
    ends, number, leading = {}, 0, True
    schema = pa.schema({"doc_id": pa.int64(), "start": pa.int32(), "end": pa.int32(), **{k: t for k, t in SUFFIX.items() if k != "doc_id"}})
    for batch in batches:
        spans = []

        def add(row: tuple, left: int, right: int) -> None:
            if right:
                spans.extend((row[0], p - left, p + right) for p in row[2])

        for row in zip(*(c.to_pylist() for c in batch.columns[:5])):
            row = (*row, number)
            number += 1
            if run and _shared(run[-1][3], row[3]) < SEED_WORDS:
                run, other, leading = [], None, False
            if run and _same_text(run[-1][:5], row[:5]):
                if other:
                    add(row, *_match(other, row))
            elif run:
                for near in run:
                    found = _match(near, row)
                    add(near, *found)
                add(row, *found)
                run, other = [], run[-1]
                if leading:
                    ends[row[5]] = row
                leading = False
            run.append(row)
            if leading:
                ends[row[5]] = row
        columns = [*zip(*spans)] or [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip([*columns, *[[None] * len(spans)] * 4], schema.types)], schema=schema)
    ends |= {row[5]: row for row in [*([other] if other else []), *run]}
    for row in ends.values():
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((row[0], None, None, *row[1:5]), schema.types)], schema=schema)


def find_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages of LEAST_WORDS or more words that another document has too.

    Returns doc_id (long), start_word, end_word (exclusive) and n_words, with
    words split at ASCII white space and compared without regard to the case
    of A-Z. Each occurrence in a document counts, if another document has the
    passage too. Null and short texts have no passage; rows without an id are left
    out, and of rows that share an id only matches with other rows count.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null and text is not null")
    seeds = stored(rows.mapInArrow(_select, "doc_id long, seed long, place int, first boolean"))
    repeated = stored(seeds.where("first").groupBy("seed").count().where("count > 1").select("seed"))
    places = seeds.join(repeated, "seed").groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    suffix = "doc_id long, digest long, places array<int>, after binary, before binary"
    suffixes = rows.join(places, "doc_id").select("doc_id", "text", "places").mapInArrow(_cut, suffix)
    order = ["after", "before", "doc_id", "digest"]
    matched = "doc_id long, start int, end int, digest long, places array<int>, after binary, before binary"
    found = stored(suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbours, matched))
    # A few suffixes of each partition: neighbours across its edges.
    edges = found.where("after is not null").select("doc_id", "digest", "places", "after", "before")
    across = edges.repartition(1).sortWithinPartitions(*order).mapInArrow(_neighbours, matched)
    spans = found.where("after is null").union(across.where("after is null")).select("doc_id", "start", "end").distinct()
    before = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("new", F.coalesce(F.col("start") > F.max("end").over(before), F.lit(True)).cast("int"))
    spans = spans.withColumn("passage", F.sum("new").over(Window.partitionBy("doc_id").orderBy("start", "end")))
    merged = spans.groupBy("doc_id", "passage").agg(F.min("start").alias("start_word"), F.max("end").alias("end_word"))
    return merged.select("doc_id", "start_word", "end_word", (F.col("end_word") - F.col("start_word")).alias("n_words"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that stored documents share with each other."""
    return find_passages(read_table(spark, data_dir, "documents"))
