"""Exact deduplication of texts with a two-pass Bloom filter.

The first pass marks, in a bit array, the positions that the hashes of two or
more rows hit. A row whose positions are not all marked is certainly unique
and passes straight through; only the others are shuffled and compared by
their full hash. The filter can only send too many rows to the comparison,
never too few, so the result is exact for any filter size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.common import read_table, stored

# Runs of white space other than one plain space.
WIDE_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
PROBES = 2
BITS_PER_ROW = 16
# The filter is broadcast; this bounds it to 64 MB however many rows there are.
MAX_FILTER_BITS = 1 << 29


def text_digest(text: str) -> Column:
    """SHA-256 of a text with every run of white space made one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WIDE_SPACE, " "), 256)


def _position(digest: str, probe: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(digest, F.lit(probe)), F.lit(bits)) + 1


def repeated_filter(digests: DataFrame, digest: str, bits: int) -> DataFrame:
    """The positions hit by two or more rows, as (bucket, bitmap) rows of 4 KB."""
    positions = digests.select(F.explode(F.array(*[_position(digest, k, bits) for k in range(PROBES)])).alias("at"))
    return (positions.groupBy("at").count().where("count > 1")
            .groupBy(F.bitmap_bucket_number("at").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bitmap")))


def mark_possible_repeats(rows: DataFrame, digest: str, marks: DataFrame, bits: int, flag: str) -> DataFrame:
    """Adds the boolean ``flag``: false only where no other row has the same digest."""
    columns, hits = rows.columns, []
    for k in range(PROBES):
        at = _position(digest, k, bits)
        rows = rows.join(F.broadcast(marks.toDF(f"{flag}_bucket{k}", f"{flag}_bitmap{k}")),
                         F.bitmap_bucket_number(at) == F.col(f"{flag}_bucket{k}"), "left")
        bit = F.bitmap_bit_position(at)
        byte = F.substring(F.col(f"{flag}_bitmap{k}"), (bit / 8).cast("int") + 1, F.lit(1))
        byte = F.conv(F.hex(byte), 16, 10).cast("int")
        hits.append(F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False)))
    return rows.select(*[F.col(f"`{c}`") for c in columns], reduce(Column.__and__, hits).alias(flag))


def _filter_bits(rows: int) -> int:
    return min(MAX_FILTER_BITS, max(1 << 15, 1 << (BITS_PER_ROW * rows).bit_length()))


def group_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``, telling which row of its equal texts stays.

    Returns doc_id, keep_id, group_size, kept and text_sha256. The row with
    the smallest id stays; rows without an id come last, and of rows that
    repeat the smallest id exactly one is kept. Null texts equal empty ones.
    """
    rows = stored(docs.select(F.col(doc_id).alias("doc_id"), text_digest(text).alias("text_sha256"),
                              F.monotonically_increasing_id().alias("row")))
    bits = _filter_bits(rows.count())
    marked = mark_possible_repeats(rows, "text_sha256", repeated_filter(rows, "text_sha256", bits), bits, "repeated")
    single = marked.where("not repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    candidates = marked.where("repeated")
    groups = stored(candidates.groupBy("text_sha256").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("late"), "doc_id", "row")).alias("first"),
        F.count("*").alias("group_size")))
    compared = candidates.join(groups, "text_sha256").select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")
    return single.unionByName(compared)


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one whole row of each group of equal texts.

    The row that stays is the one ``group_copies`` keeps; where rows share
    id and text, the one with the smaller hash of all its columns. Certainly
    unique rows are not shuffled, and copies are reduced before the shuffle.
    """
    digests = stored(docs.select(text_digest(text).alias("digest")))
    bits = _filter_bits(digests.count())
    marks = stored(repeated_filter(digests, "digest", bits))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    order = F.struct(F.col(doc_id).isNull(), F.col(doc_id), F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]))
    packed = docs.select(text_digest(text).alias("digest"), row.alias("row"), order.alias("order"))
    marked = mark_possible_repeats(packed, "digest", marks, bits, "repeated")
    single = marked.where("not repeated").select("row")
    first = marked.where("repeated").groupBy("digest").agg(F.min_by("row", "order").alias("row")).select("row")
    return single.union(first).select("row.*")


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stored document stays of each group of equal texts."""
    return group_copies(read_table(spark, data_dir, "documents"))
