"""Keep documents that read like trusted ones, after a few counting rules.

Words and pairs of neighbouring words are hashed into BUCKETS counters, once
over all documents and once over trusted ones. A document's score is the log
of how much likelier its hashed n-grams are among trusted texts than in the
whole corpus, per n-gram. It is kept if that reaches a level which all but
EDGE of the trusted documents reach that took no part in the counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.common import fold, read_table, stored

BUCKETS = 10_000
SMOOTHING = 1.0  # added to every counter
HELD_OUT = 5  # one trusted document in so many sets the level instead
EDGE = 0.005
SCORE_STEP = 0.001  # the level is a multiple of this
LEAST_WORDS = 50
MOST_REPEATED = 50  # per cent of words
SPACE = r"[\x20\x09-\x0D]+"
VISIBLE = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]+"


def words_in_repeats(hashes: Column) -> Column:
    """How many words lie in a window of three words that the text holds twice or more; ``hashes`` has one for each word."""
    # The last two places hold shorter windows; their number keeps them from equalling another.
    windows = F.transform(hashes, lambda word, i: F.xxhash64(
        word, F.get(hashes, i + 1), F.coalesce(F.get(hashes, i + 2), i.cast("long"))))

    def places(pairs: Column) -> Column:
        twice = F.filter(pairs, lambda p, i: (F.get(pairs, i - 1)["w"] == p["w"]) | (F.get(pairs, i + 1)["w"] == p["w"]))
        return F.sort_array(F.transform(twice, lambda p: p["i"]))

    def covered(found: Column) -> Column:
        news = F.transform(found, lambda place, i: F.least(F.lit(3), place - F.coalesce(F.get(found, i - 1), F.lit(-3))))
        return F.aggregate(news, F.lit(0).cast("long"), lambda total, new: total + new)

    def count(hashed: Column) -> Column:
        pairs = F.sort_array(F.transform(hashed, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashed)) == F.size(hashed), F.lit(0).cast("long")).otherwise(
            _let(_let(pairs, places), covered))

    return _let(windows, count)


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is read."""
    return F.transform(F.array(value), use)[0]


def _length_without(text: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, "")).cast("long")


def word_hashes(text: Column) -> Column:
    """A hash for each word between ASCII white space."""
    return F.transform(F.array_remove(F.split(text, SPACE), ""), lambda word: F.xxhash64(word))


def rule_columns(text: Column, hashes: Column) -> dict[str, Column]:
    """The counts that the rules look at, for a text and the hashes of its words."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(VISIBLE)))
    return {
        "n_words": F.size(hashes).cast("long"),
        "word_chars": _length_without(text, SPACE),
        "n_symbols": F.length(text) - _length_without(text, SYMBOLS),
        "n_dup_lines": _let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")),
        "n_repeat_words": words_in_repeats(hashes),
    }


def ngram_buckets(hashes: Column) -> Column:
    """The bucket of every word of a text and of every two neighbours."""
    pairs = F.transform(hashes, lambda word, i: F.xxhash64(word, F.get(hashes, i + 1)))
    return F.transform(F.concat(hashes, pairs), lambda gram: F.pmod(gram, F.lit(BUCKETS)))


def bucket_weights(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(bucket, weight): log ratio of its shares among trusted and all documents; at most BUCKETS rows.

    ``trusted`` holds ids in a column doc_id. All of them count: texts are
    shuffled to their ids, so that no task holds the whole list.
    """
    marked = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(
        trusted.select("doc_id", F.lit(1).alias("trusted")).hint("merge"), "doc_id", "left")
    marked = marked.select(F.coalesce("trusted", F.lit(0)).alias("trusted"), word_hashes(F.col("text")).alias("hashes"))
    marked = marked.select("trusted", ngram_buckets(F.col("hashes")).alias("buckets"))
    # An outer explode: an inner one would compute the array again for a filter below it.
    counts = marked.select("trusted", F.explode_outer("buckets").alias("bucket")).where("bucket is not null")
    counts = stored(counts.groupBy("bucket").agg(F.count("*").alias("raw"), F.sum("trusted").alias("target")))
    raw, target = counts.agg(F.coalesce(F.sum("raw"), F.lit(0)), F.coalesce(F.sum("target"), F.lit(0))).first()

    def share(count: str, total: int) -> Column:
        return F.ln((F.col(count) + SMOOTHING) / (total + SMOOTHING * BUCKETS))

    return counts.select("bucket", (share("target", target) - share("raw", raw)).alias("weight"))


def _level(scores: DataFrame) -> float | None:
    """The score that all but EDGE of the rows reach, rounded down; from counts per step, so any partitioning gives the same."""
    steps = scores.where("score is not null").groupBy(F.floor(F.col("score") / SCORE_STEP).alias("step")).count().orderBy("step").collect()
    spare = EDGE * sum(r["count"] for r in steps)
    for r in steps:
        spare -= r["count"]
        if spare < 0:
            return r["step"] * SCORE_STEP
    return None


def judge_documents(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs`` with its counts, score and verdict.

    ``labels`` has columns doc_id and trusted (boolean). Returns doc_id,
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept and score. Null texts count as empty and have no score. Without
    trusted documents the rules alone decide. Documents whose id is null or
    labelled twice are scored like any others.
    """
    trusted = stored(labels.where(F.col("trusted") & F.col("doc_id").isNotNull()).select("doc_id").distinct())
    held_out = fold("doc_id", HELD_OUT) == 0
    weights = bucket_weights(docs, trusted.where(~held_out), doc_id, text)

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("hashes", word_hashes(F.col("text")))
    counts = rule_columns(F.col("text"), F.col("hashes"))
    rows = rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", *[c.alias(name) for name, c in counts.items()],
                       ngram_buckets(F.col("hashes")).alias("buckets"))
    rows = rows.select("row", "doc_id", *counts, F.explode_outer("buckets").alias("bucket"))
    # The n-grams of a text are summed in the task that reads it; one row per text is shuffled.
    scores = stored(rows.join(F.broadcast(weights), "bucket", "left").groupBy("row", "doc_id", *counts).agg(F.avg("weight").alias("score")))
    level = _level(scores.join(trusted.where(held_out), "doc_id", "left_semi"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    good = F.lit(True) if level is None else F.coalesce(F.col("score") >= level, F.lit(True))
    return scores.select("doc_id", *counts, failed.alias("base_failed"), (~failed & good).alias("kept"), "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stored documents are worth training on, taught by those labelled as good."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", (F.coalesce("quality", F.lit(0)) == 1).alias("trusted"))
    return judge_documents(read_table(spark, data_dir, "documents"), labels)
