"""Language identification with Kneser-Ney character models.

Each language has an interpolated Kneser-Ney model of letter 4-grams. The
models lie side by side in sorted arrays, searched by the packed letters of an
n-gram. A text gets the language with the lowest cross-entropy per character,
and is rejected where even that is far above what labelled texts reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.llm.common import fold, read_table

ORDER = 4
SYMBOL_BITS = 16
# Labelled documents per language that the models are fitted on.
SAMPLE_DOCS = 400
CALIBRATION_SHARE = 4  # one in so many of them only sets the rejection level
DISCOUNT = 0.75
SLICE_CHARS = 1 << 19  # characters scored at once; longer texts are scored in slices
PRIOR_CHARS = 200  # short texts lean on the average by this weight when judged for rejection
SLACK = 2.5  # rejection lies this far beyond the worst labelled text, times its distance from the mean
UNKNOWN = "und"


# For each 16-bit code point its number if it is a letter, else 0.
LETTERS = np.array([c if chr(c).isalpha() else 0 for c in range(1 << SYMBOL_BITS)], np.uint32)


def symbols(text: str) -> np.ndarray:
    """Lower-case letters of a text as numbers, with one 0 for each run between them and at both ends."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    wide = points >> SYMBOL_BITS > 0
    found = LETTERS[np.where(wide, 0, points)]
    if wide.any():  # letters beyond 16 bits share one symbol
        found[wide] = [0xFFFF * chr(c).isalpha() for c in points[wide]]
    found = np.concatenate([[0], found, [0]]).astype(np.uint64)
    return found[np.concatenate([[True], (found[1:] != 0) | (found[:-1] != 0)])]


def grams(found: np.ndarray) -> np.ndarray:
    """Packed n-grams of ORDER symbols, one for each symbol after the first."""
    padded = np.concatenate([np.zeros(ORDER - 2, np.uint64), found])
    n = len(found) - 1
    packed = np.zeros(n, np.uint64)
    for k in range(ORDER):
        packed = packed << np.uint64(SYMBOL_BITS) | padded[k : k + n]
    return packed


class Models:
    """Kneser-Ney models of several languages over one set of sorted n-gram arrays."""

    def __init__(self, languages: list[str], counts: pd.DataFrame) -> None:
        """counts: one row per (language number, packed n-gram) with its count n."""
        self.languages = languages
        self.tables = []
        width = max(1, len(languages))
        level = counts
        levels = {ORDER: counts}
        for order in range(ORDER - 1, 0, -1):  # lower orders count distinct left neighbours
            shorter = (level["gram"].to_numpy(np.uint64) & np.uint64((1 << SYMBOL_BITS * order) - 1))
            level = pd.DataFrame({"language": level["language"].to_numpy(), "gram": shorter}).value_counts().rename("n").reset_index()
            levels[order] = level
        self.alphabet = max(2, len(levels[1]["gram"].unique()) + 1)
        for order in range(1, ORDER + 1):
            level = levels[order]
            gram, language, n = (level[c].to_numpy() for c in ("gram", "language", "n"))
            context = gram.astype(np.uint64) >> np.uint64(SYMBOL_BITS)
            keys, at = np.unique(gram.astype(np.uint64), return_inverse=True)
            contexts, of = np.unique(context, return_inverse=True)
            total, kinds = np.zeros((len(contexts), width)), np.zeros((len(contexts), width))
            np.add.at(total, (of, language), n)
            np.add.at(kinds, (of, language), 1)
            share = np.zeros((len(keys), width))
            share[at, language] = (n - DISCOUNT) / total[of, language]
            backoff = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            self.tables.append((keys, share, contexts, backoff))

    def surprise(self, packed: np.ndarray) -> np.ndarray:
        """Bits that each language's model gives the last symbol of each n-gram."""
        chance = np.full((len(packed), max(1, len(self.languages))), 1 / self.alphabet)
        for order, (keys, share, contexts, backoff) in enumerate(self.tables, 1):
            if not len(keys):
                continue
            gram = packed & np.uint64((1 << SYMBOL_BITS * order) - 1)
            context = gram >> np.uint64(SYMBOL_BITS)
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            chance *= np.where((contexts[at] == context)[:, None], backoff[at], 1.0)
            at = np.minimum(np.searchsorted(keys, gram), len(keys) - 1)
            chance += np.where((keys[at] == gram)[:, None], share[at], 0.0)
        return -np.log2(chance)

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character by language, and the number of characters, of each text.

        Texts without a letter have no characters.
        """
        bits, length = np.zeros((len(texts), max(1, len(self.languages)))), np.zeros(len(texts), np.int64)
        pending: list[np.ndarray] = []
        owners: list[int] = []

        def flush() -> None:
            if pending:
                codes, kinds = pd.factorize(np.concatenate(pending))
                of = np.repeat(owners, [len(p) for p in pending])
                for k, column in enumerate(self.surprise(kinds).T):
                    bits[:, k] += np.bincount(of, column[codes], len(texts))
                pending.clear()
                owners.clear()

        waiting = 0
        for row, text in enumerate(texts):
            for start in range(0, len(text or ""), SLICE_CHARS):
                found = symbols(text[start : start + SLICE_CHARS])
                if len(found) > 1:
                    pending.append(grams(found))
                    owners.append(row)
                    length[row] += len(found) - 1
                    waiting += len(found)
                if waiting >= SLICE_CHARS:
                    flush()
                    waiting = 0
        flush()
        return bits / np.maximum(length, 1)[:, None], length


class Identifier:
    """Models with the levels that calibration found."""

    def __init__(self, models: Models, labels: np.ndarray, texts: list[str]) -> None:
        """labels: the language number of each calibration text."""
        self.models = models
        bits, length = models.entropies(texts)
        own = bits[np.arange(len(labels)), labels] if len(labels) else np.zeros(0)
        seen = length > 0
        self.mean = float(own[seen].mean()) if seen.any() else 0.0
        distance = self._shrunk(own[seen], length[seen]) - self.mean
        self.level = SLACK * float(distance.max(initial=0.0)) if seen.any() else np.inf
        # Sharpness of the scores: the one under which the true labels are likeliest.
        def loss(sharpness: float) -> float:
            odds = -sharpness * bits[seen]
            return float((np.logaddexp.reduce(odds, axis=1) + sharpness * own[seen]).mean())
        self.sharpness = min((2.0**k for k in range(-2, 7)), key=loss) if seen.any() else 1.0

    def _shrunk(self, bits: np.ndarray, length: np.ndarray) -> np.ndarray:
        return (bits * length + self.mean * PRIOR_CHARS) / (length + PRIOR_CHARS)

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """lang_pred, score (0 to 1) and rejected of each text."""
        bits, length = self.models.entropies(texts)
        best = bits.argmin(axis=1)
        lowest = bits[np.arange(len(texts)), best]
        known = (length > 0) & bool(self.models.languages)
        odds = np.exp(-self.sharpness * (bits - lowest[:, None]))
        names = np.array([*self.models.languages, UNKNOWN], object)
        return pd.DataFrame({
            "lang_pred": names[np.where(known, best, -1)],
            "score": np.where(known, 1 / odds.sum(axis=1), 0.0),
            "rejected": ~known | (self._shrunk(lowest, length) - self.mean > self.level)})


def fit_identifier(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                   sample_docs: int = SAMPLE_DOCS) -> Identifier:
    """Fits on at most ``sample_docs`` texts of each language, chosen by a hash of their ids.

    The n-grams of the sample are counted by Spark; what comes to the driver
    is bounded by the sample. Rows without a label or text are left out.
    """
    spark = labelled.sparkSession
    rows = labelled.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null and text is not null")
    pick = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = rows.select("lang", "doc_id").where("doc_id is not null").withColumn("turn", F.row_number().over(pick)).where(F.col("turn") <= sample_docs)
    chosen = sorted(picked.collect())
    languages = sorted({r["lang"] for r in chosen})
    number = {name: k for k, name in enumerate(languages)}
    if not chosen:
        return Identifier(Models([], pd.DataFrame({"language": [], "gram": [], "n": []}, dtype=np.int64)), np.zeros(0, int), [])
    turns = spark.createDataFrame([(number[r["lang"]], r["lang"], r["doc_id"], r["turn"]) for r in chosen],
                                  f"language int, lang string, doc_id {picked.schema['doc_id'].dataType.simpleString()}, turn int")
    sample = rows.join(F.broadcast(turns), ["lang", "doc_id"]).select("language", "turn", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                kinds, n = np.unique(grams(symbols(text)), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), language, np.int32)), pa.array(kinds.view(np.int64)), pa.array(n)], names=["language", "gram", "n"])

    held = F.col("turn") % CALIBRATION_SHARE == 0
    few = F.col("turn") < CALIBRATION_SHARE  # a language with few texts is calibrated on those it is fitted on
    counts = sample.where(~held).select("language", "text").mapInArrow(count, "language int, gram long, n long")
    counts = counts.groupBy("language", "gram").agg(F.sum("n").alias("n")).toPandas()
    counts["gram"] = counts["gram"].to_numpy(np.int64).view(np.uint64)
    calibration = sample.where(held | few).select("language", "text").toPandas()
    return Identifier(Models(languages, counts), calibration["language"].to_numpy(int), calibration["text"].tolist())


def identify(identifier: Identifier, text: str = "text"):
    """A struct column of lang_pred, score and rejected for each row's whole text."""
    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return identifier.predict(texts.tolist())

    return predict(F.col(text))


def keep_known_languages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", **options) -> DataFrame:
    """``docs`` without the rows whose text no learned language fits.

    Texts that are null or have no letter are rejected. Without any labelled
    row there is nothing to judge by, and all rows stay.
    """
    identifier = fit_identifier(docs.where(F.coalesce(fold(doc_id, 4) != 2, F.lit(True))), doc_id, text, lang, **options)
    if not identifier.models.languages:
        return docs
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])  # packed, so that no column name can clash
    return docs.select(row.alias("row"), identify(identifier, text).alias("found")).where("not found.rejected").select("row.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each stored document, learned outside the held-out fourth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    identifier = fit_identifier(docs.where(~held_out))
    judged = docs.select("doc_id", held_out.alias("held_out"), identify(identifier).alias("found"))
    return judged.select("doc_id", "held_out", "found.lang_pred", "found.score", "found.rejected")
