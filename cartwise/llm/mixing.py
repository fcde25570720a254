"""Mix document sources to target weights by systematic sampling.

Each source gets a target size; every document of it is expected in the mix
as often as target over source size. The expected copies are summed in a fixed
order within the source, one random offset is added, and a document is taken
once for each whole number its sum crosses. Documents are summed in order of
size, so the words taken differ from the target by about one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.llm.common import read_table, stored

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
SEED = 17
ROW_BITS = 33  # monotonically_increasing_id keeps the row's place below these bits


def count_words(text: str) -> Column:
    """Number of runs of characters other than space and tab to carriage return."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """Adds ``target`` to (source, source_size), one row per source.

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` of all sizes by weight. A target stops at ``most_copies`` times
    its source; what is left over goes to the others by weight. Sources that
    stop are those with the least room per unit of weight, so one running sum
    in that order finds the level at which the rest share.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    room = F.col("source_size") * float(most_copies)
    filled = Window.orderBy("room_per_weight", F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("room").over(filled), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0))
    levels = (sizes.withColumn("weight", turn).withColumn("room", room)
              .withColumn("room_per_weight", F.col("room") / F.col("weight"))
              .withColumn("level", left / weight_left))
    # The highest level that no earlier, lesser room undercuts: past it, levels only fall.
    level = F.max(F.when(F.col("level") <= F.col("room_per_weight"), F.col("level"))).over(everything)
    return (levels.withColumn("shared", level)
            .withColumn("target", F.least("room", F.coalesce(F.col("shared") * F.col("weight"), F.col("room"))))
            .select("source", "source_size", "target"))


def take_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                size: str | None = None, seed: int = SEED, **shares) -> DataFrame:
    """``docs`` with a struct ``mix`` of size, source_size, target and copies.

    ``size`` names a column that holds the size; without it, words of ``text``
    are counted. Rows are numbered by a range partitioning over source, size
    and a hash of the id, which splits a large source over many tasks; the
    number of rows before each partition comes from a table with one row per
    partition and source. Null texts have size 0, a null source is a source
    of its own, and an empty source takes nothing.
    """
    words = F.col(size) if size else count_words(text)
    key = F.struct(F.col(source).isNull().alias("late"), F.col(source).alias("source"), words.alias("size"),
                   F.xxhash64(F.col(doc_id), F.lit(seed)).alias("shuffled"), F.col(doc_id).alias("id"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), key.alias("key"))
    rows = rows.repartitionByRange("key").sortWithinPartitions("key")
    rows = stored(rows.withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", ROW_BITS)
    parts = rows.groupBy(F.col("key.source").alias("source"), part.alias("part")).agg(
        F.count("*").alias("n"), F.min("at").alias("first"), F.sum("key.size").alias("size"))
    parts = stored(parts)
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts_before = parts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    targets = source_targets(parts.groupBy("source").agg(F.sum("size").alias("source_size")), **shares)
    places = parts_before.withColumnRenamed("source", "of").join(targets, F.col("of").eqNullSafe(F.col("source"))).select(
        "of", "part", "first", "before", "source_size", "target")
    # One row per partition and source that meet: range partitions share few sources.
    placed = rows.join(F.broadcast(places), F.col("key.source").eqNullSafe(F.col("of")) & (part == F.col("part")))
    offset = F.pmod(F.xxhash64(F.col("of"), F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    place = F.col("before") + F.col("at") - F.col("first")
    rate = F.col("target") / F.when(F.col("source_size") > 0, F.col("source_size"))
    copies = F.floor((place + 1) * rate + offset) - F.floor(place * rate + offset)
    mix = F.struct(F.col("key.size").alias("size"), "source_size", "target",
                   F.coalesce(copies, F.lit(0)).cast("long").alias("copies"))
    return placed.select("row", mix.alias("mix"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it."""
    taken = take_copies(docs, **options).where("mix.copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("mix.copies").cast("int")))).select("row.*")


def words_taken(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of each stored document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", count_words("text").alias("size"))
    return take_copies(docs, size="size").select(
        "row.doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.copies") * F.col("mix.size")).alias("taken"))
