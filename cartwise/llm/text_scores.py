"""Score texts with context-tree weighting, beside a word-frequency baseline.

Each byte is eight binary decisions in the context of the DEPTH bytes before
it. Every node of the context tree estimates a decision from its own counts
(Krichevsky-Trofimov) and mixes that with the estimate of the next longer
context, by how well either has described the training texts. The sum over a
text is its code length.

The tree holds every context of the training texts and grows with them, so no
task holds it whole. Spark spreads it by the nearest TOP context bytes; only
the nodes with fewer bytes, at most 255 for each of 257 contexts, go to all
tasks. So do the chances of frequent byte sequences, whose number is bounded;
the others are looked up by a join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.common import fold, read_table, stored

DEPTH = 5
TOP = 2  # a branch of the tree holds all contexts with the same nearest TOP bytes
BRANCH_BITS = 8 * (DEPTH - TOP + 1)
RUN_ROWS = 1 << 17  # whole branches are worked on together, about this many byte sequences at a time
GRAM_SHARE = 1 << 23  # byte sequences at least this frequent are sent to all tasks, the others are joined
WORD_SHARE = 1 << 17  # words at least this frequent are sent to all tasks, the others are joined
CHUNK_BYTES = 1 << 22
END = b"\n"  # ends every text; no word holds it
TINY = 1e-300


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased."""
    return (text or "").encode().lower().split()


def byte_grams(texts: list[bytes]) -> np.ndarray:
    """For each byte of the texts, the DEPTH bytes before it, the nearest highest, and then itself.

    Every text starts after DEPTH ends. In the order of these numbers, all
    that share a shorter context stand together.
    """
    data = np.frombuffer(b"".join(END * DEPTH + t for t in texts), np.uint8).astype(np.uint64)
    n = max(len(data) - DEPTH, 0)
    packed = np.zeros(n, np.uint64)
    for k in (*range(DEPTH - 1, -1, -1), DEPTH):
        packed = packed << np.uint64(8) | data[k : k + n]
    of = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    return packed[np.arange(len(of)) + DEPTH * of]


def _chunks(texts: Iterator[bytes]) -> Iterator[list[bytes]]:
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _chunks(b" ".join(words_of(t.as_py())) + END for b in batches for t in b.column(0)):
        kinds, n = np.unique(byte_grams(chunk), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(kinds.view(np.int64)), pa.array(n)], names=["gram", "n"])


def _hashes(words: list[bytes]) -> list[int]:
    return [h - (h >> 63 << 64) for h in map(xxhash.xxh64_intdigest, words)]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words of a partition, in parts of bounded size; the end of a text is the empty word."""
    counts: Counter[bytes] = Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(_hashes(list(counts)), pa.int64()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            counts.update(words_of(text.as_py()))
            counts[b""] += 1
            if len(counts) >= 400_000:
                yield rows()
                counts.clear()
    yield rows()


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving x up by eight."""
    y = x + 8
    steps = np.log(x * (x + 1) * (x + 2) * (x + 3)) + np.log((x + 4) * (x + 5) * (x + 6) * (x + 7))
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - steps


def _evidence(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to such counts."""
    found = np.empty(len(zeros))
    for at in range(0, len(zeros), 1 << 16):  # in parts, to hold little memory
        a, b = zeros[at : at + (1 << 16)], ones[at : at + (1 << 16)]
        found[at : at + (1 << 16)] = _log_gamma(a + 0.5) + _log_gamma(b + 0.5) - _log_gamma(a + b + 1.0) - np.log(np.pi)
    return found


def _shorter(keys: np.ndarray) -> np.ndarray:
    """The same bytes or decisions after one context byte less."""
    return keys >> np.uint64(16) << np.uint64(8) | keys & np.uint64(255)


def _levels(grams: np.ndarray, n: np.ndarray, depths: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Counted bytes after their contexts, and the same with one context byte less each time."""
    for left in range(depths - 1, -1, -1):
        yield grams, n
        if left:
            grams, at = np.unique(_shorter(grams), return_inverse=True)
            n = np.bincount(at, n, len(grams))


Level = tuple[np.ndarray, np.ndarray, np.ndarray]


class ContextTree:
    """Binary decision nodes by depth, in sorted arrays."""

    def __init__(self, levels: Iterable[tuple[np.ndarray, np.ndarray]], below: np.ndarray | None = None, top: Sequence[Level] = ()) -> None:
        """Takes the longest contexts first: per depth, contexts with the byte after them, and counts.

        ``below`` is the evidence of still longer contexts for each of the
        first depth's nodes, and ``top`` the levels of shorter ones, where
        these lie elsewhere.
        """
        self.levels: list[Level] = []
        self.nodes = None
        for grams, n in levels:
            keys, zeros, ones = self._nodes(grams, n)
            own = _evidence(zeros, ones)
            if self.nodes is not None:
                below = np.bincount(np.searchsorted(keys, _shorter(self.nodes)), self.evidence, len(keys))
            self.nodes = keys
            self.evidence = own if below is None else np.logaddexp(own, below) - np.log(2)
            stop = np.ones(len(keys)) if below is None else np.exp(own - np.log(2) - self.evidence)
            self.levels.insert(0, (keys, stop, (ones + 0.5) / (zeros + ones + 1)))
        self.levels[:0] = top

    @staticmethod
    def _nodes(grams: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The eight decisions of each byte: sorted keys, and how often each was a zero and a one."""
        context, byte, parts = grams >> np.uint64(8) << np.uint64(8), (grams & np.uint64(255)).astype(np.int64), []
        for k in range(8):  # one bit at a time, to hold little memory
            kinds, at = np.unique(context | (1 << k | byte >> 8 - k).astype(np.uint64), return_inverse=True)
            ones = np.bincount(at, n * (byte >> 7 - k & 1), len(kinds))
            parts.append((kinds, np.bincount(at, n, len(kinds)) - ones, ones))
        keys, zeros, ones = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(keys)
        return keys[order], zeros[order], ones[order]

    def log10_chance(self, grams: np.ndarray) -> np.ndarray:
        """Log10 of the probability of each last byte after the bytes before it; fastest for sorted grams."""
        found = np.zeros(len(grams))
        byte = (grams & np.uint64(255)).astype(np.int64)
        for k in range(8):
            decided = (1 << k | byte >> 8 - k).astype(np.uint64)
            one, left = np.zeros(len(grams)), np.ones(len(grams))
            last = np.full(len(grams), 0.5)
            for depth, (keys, stop, chance) in enumerate(self.levels):
                if not len(keys):
                    break
                wanted = grams >> np.uint64(8 * (DEPTH - depth + 1)) << np.uint64(8) | decided
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                seen = keys[at] == wanted
                last = np.where(seen, chance[at], last)
                share = np.where(seen, left * stop[at], 0.0)
                one += share * last
                left -= share
            one += np.maximum(left, 0) * last  # a context never seen leaves the rest to the longest that was
            found += np.log10(np.maximum(np.where(byte >> 7 - k & 1, one, 1 - one), TINY))
        return found


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of sorted rows, grams first, cut between branches."""
    held, size, enough = [], 0, RUN_ROWS
    for batch in batches:
        held.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        size += batch.num_rows
        if size < enough:
            continue
        columns = [np.concatenate(x) for x in zip(*held)]
        cut = np.searchsorted(columns[0], columns[0][-1] >> BRANCH_BITS << BRANCH_BITS)
        if cut:
            yield [c[:cut] for c in columns]
        held, size = [[c[cut:] for c in columns]], size - cut
        enough = max(RUN_ROWS, 2 * size)
    if size:
        yield [np.concatenate(x) for x in zip(*held)]


def _branch_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the branches tell about the nodes right above them."""
    for grams, n in _runs(batches):
        tree = ContextTree(_levels(grams.view(np.uint64), n, DEPTH - TOP + 1))
        nodes, at = np.unique(_shorter(tree.nodes), return_inverse=True)
        yield pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), pa.array(np.bincount(at, tree.evidence, len(nodes)))], names=["node", "evidence"])


def _by_branch(grams: DataFrame) -> DataFrame:
    return grams.repartition(F.shiftright("gram", BRANCH_BITS)).sortWithinPartitions("gram")


def fit_top(grams: DataFrame) -> list[Level]:
    """The nodes with fewer than TOP context bytes, of the tree of all counted ``grams`` (gram, n), sorted by branch."""
    context = F.shiftleft(F.shiftright("gram", BRANCH_BITS + 8), 8)
    counts = grams.groupBy((context + F.col("gram").bitwiseAND(F.lit(255))).alias("gram")).agg(F.sum("n").alias("n")).orderBy("gram").toArrow()
    below = grams.mapInArrow(_branch_evidence, "node long, evidence double").groupBy("node").agg(F.sum("evidence").alias("evidence")).orderBy("node").toArrow()
    return ContextTree(_levels(counts["gram"].to_numpy().view(np.uint64), counts["n"].to_numpy(), TOP), below["evidence"].to_numpy()).levels


def gram_chances(grams: DataFrame, asked: Column, top: list[Level]) -> DataFrame:
    """(gram, chance): log10 of the probability of the last byte of the ``asked`` grams.

    ``grams`` holds every gram of the training texts with its count n, and may
    hold others with a count of zero; it is sorted by branch.
    """
    def chances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, n, wanted in _runs(batches):
            if wanted.any():
                tree = ContextTree(_levels(some[n > 0].view(np.uint64), n[n > 0], DEPTH - TOP + 1), top=top)
                found = some[wanted]
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(tree.log10_chance(found.view(np.uint64)))], names=["gram", "chance"])

    return grams.select("gram", "n", asked.alias("asked")).mapInArrow(chances, "gram long, chance double")


def score_texts(docs: DataFrame, training: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Scores every row of ``docs`` by what the texts of ``training`` teach.

    Returns doc_id, the ``keep`` columns, n_tokens (words and one end),
    n_known (tokens seen in training), train_tokens, base_score (log10
    probability by smoothed word frequency) and score (log10 probability of
    the text's bytes, words one space apart, by the context tree). Null and
    empty texts are scored as their end alone.
    """
    grams = stored(_by_branch(training.select(text).mapInArrow(_count_grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))))
    places = grams.agg(F.sum("n")).first()[0] or 0
    top = fit_top(grams)
    common = gram_chances(grams, F.col("n") * GRAM_SHARE >= places, top).toArrow()
    shared = docs.sparkSession.sparkContext.broadcast((common["gram"].to_numpy(), common["chance"].to_numpy()))
    counts = stored(training.select(text).mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counts.where(F.col("n") * WORD_SHARE >= total)
    known = {r["word"]: r["n"] for r in frequent.toLocalIterator()}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached: dict[bytes, float] = {}
        common, common_chances = shared.value
        common, common_chances = pd.Index(common), np.append(common_chances, np.nan)
        for batch in batches:
            kept = [batch.column(k) for k in range(1, batch.num_columns)]
            start = 0
            texts = (words_of(t.as_py()) for t in batch.column(0))
            for chunk in _chunks(b" ".join(w) + END for w in texts):
                n = len(chunk)
                codes, grams = pd.factorize(byte_grams(chunk).view(np.int64))
                of = np.repeat(np.arange(n), [len(t) for t in chunk])
                chances = common_chances[common.get_indexer(grams)][codes]
                asked = np.isnan(chances)
                scores = np.bincount(of, np.where(asked, 0.0, chances), n)
                ends = np.concatenate([[0], np.bincount(of[asked], minlength=n).cumsum()])
                tokens, sums, seen, rare = [], [], [], []
                for data in chunk:
                    words, others, total_log = [*data.split(), b""], [], 0.0
                    for word in words:
                        if (log := cached.get(word)) is None:
                            number = _hashes([word])[0]
                            if number not in known:
                                others.append(number)
                                continue
                            log = cached[word] = math.log10(known[number] + 0.5)
                        total_log += log
                    rare.append(others)
                    tokens.append(len(words))
                    seen.append(len(words) - len(others))
                    sums.append(total_log)
                yield pa.RecordBatch.from_arrays(
                    [*[c.slice(start, n) for c in kept], pa.array(tokens, pa.int64()), pa.array(seen, pa.int64()),
                     pa.array(sums), pa.array(rare, pa.list_(pa.int64())), pa.array(scores),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(grams[codes[asked]]))],
                    names=[*batch.schema.names[1:], "n_tokens", "n_frequent", "frequent_sum", "rare", "score", "asked"])
                start += n

    rows = docs.select(F.col(text).alias("text"), F.col(doc_id).alias("doc_id"), *keep)
    kept = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes[1:])
    scored = rows.mapInArrow(score, f"{kept}, n_tokens long, n_frequent long, frequent_sum double, rare array<long>, score double, asked array<long>")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()))
    words = scored.select("row", F.explode("rare").alias("word")).join(counts.where(F.col("n") * WORD_SHARE < total), "word")
    asked = scored.select("row", F.explode("asked").alias("gram"))
    known_or_asked = grams.select("gram", "n", F.lit(False).alias("asked")).union(asked.select("gram", F.lit(0), F.lit(True)))
    known_or_asked = _by_branch(known_or_asked.groupBy("gram").agg(F.sum("n").alias("n"), F.bool_or("asked").alias("asked")))
    answers = asked.join(gram_chances(known_or_asked, F.col("asked"), top), "gram")
    others = words.select("row", F.lit(1).alias("n_rare"), F.log10(F.col("n") + 0.5).alias("rare_sum"), F.lit(0.0).alias("rare_score"))
    others = others.union(answers.select("row", F.lit(0), F.lit(0.0), "chance"))
    others = others.groupBy("row").agg(*(F.sum(c).alias(c) for c in ("n_rare", "rare_sum", "rare_score")))
    joined = scored.drop("rare", "asked").join(others, "row", "left")
    n_rare = F.coalesce("n_rare", F.lit(0))
    unseen = (F.col("n_tokens") - F.col("n_frequent") - n_rare) * F.log10(F.lit(0.5))
    spread = F.col("n_tokens") * F.log10(F.lit(float(total) + 0.5 * (kinds + 1)))
    return joined.select("doc_id", *keep, "n_tokens", (F.col("n_frequent") + n_rare).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
                         (F.col("frequent_sum") + F.coalesce("rare_sum", F.lit(0.0)) + unseen - spread).alias("base_score"),
                         (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all stored documents, learned outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", F.coalesce(fold("doc_id", 5) == 1, F.lit(False)).alias("held_out"))
    return score_texts(docs, docs.where("not held_out"), keep=("held_out",))
