"""Near-duplicate texts by SimHash fingerprints, compared exactly.

A fingerprint has a bit set where over half of a text's hashed shingles have
it. Distinct fingerprints are put in tiles by the number of bits set in each
16-bit quarter. Two fingerprints within the radius have quarter counts that
differ by no more than the radius in total, so only such pairs of tiles meet;
within them numpy compares every pair by exclusive-or and bit count. Each task
reports a spanning set of links, not every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, product, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.common import connected_components, merge_linked, read_table, stored

SHINGLE_WORDS = 3
MOST_BITS = 3
HASH_SEED = 42
TILE_ROWS = 1 << 15  # fingerprints that one tile holds in memory
BLOCK_PAIRS = 1 << 21  # pairs compared at once
BLOCK_HASHES = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as an unsigned 64-bit number; 0 without words.

    Words are split at ASCII white space and A-Z are lower-cased. A text with
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(islice(words, k, None) for k in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED))
    ones, n = np.zeros(64, np.int64), 0
    while len(block := np.fromiter(islice(hashes, BLOCK_HASHES), np.uint64)):
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        n += len(block)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: str, shingle_words: int = SHINGLE_WORDS):
    """The fingerprint of a text column, as a signed long with the same bits."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return of(F.col(text))


def _compare_tiles(most_bits: int):
    """Task function over rows sorted by tile, a tile's own rows before its visitors."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, own, root = None, np.zeros(0, np.int64), np.zeros(0, np.int64)
        found: list[tuple[np.ndarray, np.ndarray]] = []

        def close() -> None:
            moved = np.flatnonzero(root != np.arange(len(root)))
            found.append((own[moved], own[root[moved]]))

        for batch in batches:
            cell, block, guest, prints = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(4))
            changes = (np.diff(cell) != 0) | (np.diff(block) != 0) | (np.diff(guest) != 0)
            edges = [0, *(np.flatnonzero(changes) + 1).tolist(), len(cell)]
            for start, end in zip(edges, edges[1:]):
                if start == end:
                    continue
                if current != (cell[start], block[start]):
                    close()
                    current, own, root = (cell[start], block[start]), own[:0], root[:0]
                new = prints[start:end]
                if not guest[start]:
                    own = np.concatenate([own, new])
                    root = np.concatenate([root, np.arange(len(root), len(own))])
                step = max(1, BLOCK_PAIRS // max(1, len(own)))
                for k in range(0, len(new), step):
                    apart = new[k : k + step, None] ^ own[None, :]
                    near = np.bitwise_count(apart.view(np.uint64)) <= most_bits
                    i, j = np.nonzero(near)
                    if guest[start]:
                        row, first = np.unique(i, return_index=True)
                        found.append((new[k + row], own[j[first]]))
                        merge_linked(root, j[first][np.searchsorted(row, i)], j)
                    else:
                        merge_linked(root, len(own) - len(new) + k + i, j)
            if sum(len(a) for a, _ in found) >= 10_000:
                yield _as_batch(found)
                found = []
        close()
        yield _as_batch(found)

    return links


def _as_batch(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate([x[k] for x in found])) for k in (0, 1)], names=["a", "b"])


def near_links(prints: DataFrame, most_bits: int = MOST_BITS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (a, b) that join all distinct ``fingerprint`` values within ``most_bits``.

    A value goes to its own tile and visits those later tiles whose quarter
    counts are near enough; tiles that hold more than ``tile_rows`` values are
    split, and all their parts are visited. There are at most 17^4 quarter
    counts, which bounds the broadcast table of tile sizes.
    """
    pad = most_bits  # keeps every neighbour's digits from borrowing
    near = [d for d in product(range(-most_bits, most_bits + 1), repeat=4) if sum(map(abs, d)) <= most_bits and d > (0, 0, 0, 0)]
    steps = [sum(x << 8 * k for k, x in enumerate(d)) for d in near]
    value = F.col("fingerprint")
    quarters = [F.bit_count(F.shiftrightunsigned(value, 16 * k).bitwiseAND(F.lit(0xFFFF))) + pad for k in range(4)]
    cell = sum((q.cast("long") * (1 << 8 * k) for k, q in enumerate(quarters)), F.lit(0).cast("long"))
    cells = prints.select(value, cell.alias("home"))
    parts = F.broadcast(stored(cells.groupBy(F.col("home").alias("cell")).agg(F.ceil(F.count("*") / tile_rows).alias("parts"))))
    part = F.pmod(F.xxhash64("fingerprint"), "parts")
    own = cells.join(parts, F.col("home") == F.col("cell")).select(
        "cell", part.alias("part"), "parts", "fingerprint")
    visits = cells.select("fingerprint", F.explode(F.array(*[F.col("home") + F.lit(s) for s in steps])).alias("cell")).join(parts, "cell")
    visits = visits.select("cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.lit(1).alias("guest"), "fingerprint")
    split = own.where("part > 0").select("cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("part") - 1)).alias("part"), F.lit(1).alias("guest"), "fingerprint")
    tiles = own.select("cell", "part", F.lit(0).alias("guest"), "fingerprint").union(split).union(visits)
    sorted_tiles = tiles.repartition("cell", "part").sortWithinPartitions("cell", "part", "guest")
    return sorted_tiles.mapInArrow(_compare_tiles(most_bits), "a long, b long")


def group_near(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
               most_bits: int = MOST_BITS, content: str | None = None) -> DataFrame:
    """One row per document: doc_id, content, fingerprint, component_id and root.

    component_id is the smallest id that links of at most ``most_bits``
    differing bits can reach, null only if no document of the group has an
    id; root is a fingerprint that names the group. Null, empty and blank
    texts have fingerprint 0 and link like others.
    ``content`` names a column to carry along.
    """
    rows = stored(docs.select(F.col(doc_id).alias("doc_id"), (F.col(content) if content else F.lit(None)).alias("content"),
                              fingerprint_column(text, shingle_words).alias("fingerprint")))
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    roots = connected_components(near_links(prints, most_bits)).withColumnRenamed("node", "fingerprint")
    prints = stored(prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")))
    groups = prints.groupBy("root").agg(F.min("least").alias("component_id"))
    prints = stored(prints.join(groups, "root").select("fingerprint", "component_id", "root"))
    return rows.join(prints, "fingerprint")


def drop_near(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each group of near copies: that with the smallest id.

    Rows without an id come last; rows that share the id differ in their text,
    and the smaller text hash stays. Of fully repeated rows one stays.
    """
    # The row is packed, so that its column names cannot clash with those used here.
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(doc_id).alias("doc_id"),
                         F.col(text).alias("text"), F.xxhash64(F.col(text)).alias("content"))
    groups = group_near(packed, content="content", **options)
    first = groups.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("late"), "doc_id", "content")).alias("first"))
    first = stored(first.select(F.col("first.doc_id").alias("kept_id"), F.col("first.content").alias("kept_content")))
    kept = packed.drop("text").join(first, (F.col("content") == F.col("kept_content")) & F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")
    return kept.dropDuplicates(["doc_id", "content"]).select("row.*")


def near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of each stored document."""
    groups = group_near(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
