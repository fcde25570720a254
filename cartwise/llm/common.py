"""Helpers shared by the corpus operators: tables, stored steps and links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.session import ensure_checkpoint_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The stored Parquet table ``name`` in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later steps read the stored rows, so the loss of an executor costs no
    recomputation and row numbers given before this call stay fixed. A stored
    table also lets adaptive execution split hot keys in the joins above it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def fold(doc_id, folds: int):
    """The fold of a row: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def merge_linked(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the groups of each pair (i, j) in ``root``, in place.

    ``root`` maps every local row to the smallest row of its group.
    """
    while len(i):
        a, b = root[i], root[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, up := root[root]):
            root[:] = up


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has long columns a and b, one row per link, in any order and
    direction. Returns (node, root) for every node that has a link to another.
    Alternates two contractions that hang neighbours on smaller nodes, until
    every group is a star around its smallest node; that takes a number of
    rounds that grows with the logarithm of the longest chain. Each round
    keeps only narrow rows, and minima are stored before they are joined so
    that a node with very many links is split over tasks.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        size = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if size == seen or not size[0]:
            return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).union(links.select("b", "b").distinct())
        seen = size
        both = links.union(links.select("b", "a"))
        least = stored(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(links.where("a <> b").distinct())
        least = stored(links.groupBy("a").agg(F.min("b").alias("m")))
        moved = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(moved.union(least).distinct())
