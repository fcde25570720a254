"""Near-duplicate vectors by cross-polytope hashing, verified by exact cosine.

A fast Hadamard rotation turns a vector at random; its hash is the axis it
then lies closest to, with its sign. Each table joins HASHES such hashes to a
bucket. A vector lives in its own bucket and visits those that differ in one
hash, where its second-closest axis stands in. Vectors that meet are compared
in double precision. A pair that meets more than once is counted only where it
meets first, so links are counted without listing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.common import connected_components, merge_linked, read_table, stored

LEAST_COSINE = 0.9
TABLES = 6
HASHES = 2  # per table; there are (2 x padded length) ^ HASHES buckets
SEED = 11
TILE_ROWS = 4096  # vectors of one bucket that a task compares at once; larger buckets are split
BLOCK_PAIRS = 1 << 20


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the length is a power of two."""
    step = 1
    while step < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), -1)
        step *= 2
    return x


def buckets(vectors: np.ndarray, tables: int = TABLES, hashes: int = HASHES, seed: int = SEED) -> np.ndarray:
    """For each row and table its own bucket, then the ones it visits: shape (rows, tables, 1 + hashes)."""
    size = max(2, 1 << (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), size))
    padded[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng([seed, size]).choice([-1.0, 1.0], (tables, hashes, 3, size))
    rows, found = np.arange(len(vectors)), np.zeros((len(vectors), tables, 1 + hashes), np.int64)
    for t in range(tables):
        codes = np.zeros((hashes, 2, len(vectors)), np.int64)
        for h in range(hashes):
            turned = padded
            for flips in signs[t, h]:
                turned = _hadamard(turned * flips)
            nearest = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            swap = np.abs(turned[rows, nearest[:, 0]]) < np.abs(turned[rows, nearest[:, 1]])
            nearest[swap] = nearest[swap, ::-1]
            codes[h] = [2 * nearest[:, k] + (turned[rows, nearest[:, k]] < 0) for k in (0, 1)]
        for visit in range(1 + hashes):
            for h in range(hashes):
                found[:, t, visit] = found[:, t, visit] * 2 * size + codes[h, int(visit == h + 1)]
    return found


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """node, copies, vector -> a row for each bucket that a vector lives in or visits."""
    for batch in batches:
        sizes = batch.column(2).value_lengths().to_numpy(zero_copy_only=False)
        for size in np.unique(sizes):
            rows = batch.filter(pa.array(sizes == size))
            keys = buckets(_unit(_matrix(rows.column(2))))
            flat = pa.array(list(keys.reshape(len(keys), -1)), pa.list_(pa.int64()))
            for t in range(keys.shape[1]):
                for visit in range(keys.shape[2]):
                    n = len(keys)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(n, size * TABLES + t, np.int64)), pa.array(keys[:, t, visit]), pa.array(np.full(n, visit > 0)),
                         *rows.columns, flat], names=["table", "bucket", "guest", "node", "copies", "embedding", "keys"])


def _meet(table: int, a: np.ndarray, b: np.ndarray, guest: bool, first_id: np.ndarray, second_id: np.ndarray) -> np.ndarray:
    """Whether the pairs with keys a and b meet here and not earlier."""
    new = np.ones(len(a), bool)
    for t in range(table):
        new &= ~((a[:, t] == b[:, t, :1]).any(1) | (b[:, t] == a[:, t, :1]).any(1))
    if guest:  # both may visit each other's bucket
        new &= ~((b[:, table] == a[:, table, :1]).any(1) & (first_id > second_id))
    return new


def _compare(least_cosine: float):
    """Task function over rows sorted by tile, residents before guests: (a, b, links)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, own, root, links = None, [], np.zeros(0, np.int64), np.zeros(0, np.int64)

        def close() -> pa.RecordBatch:
            a = own[0] if own else np.zeros(0, np.int64)
            seen = (links > 0) | (root != np.arange(len(root)))
            return _rows(a[seen], a[root[seen]], links[seen])

        for batch in batches:
            table, bucket, part, guest = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(4))
            edges = np.flatnonzero((np.diff(table) != 0) | (np.diff(bucket) != 0) | (np.diff(part) != 0) | (np.diff(guest.astype(int)) != 0)) + 1
            for start, end in zip([0, *edges.tolist()], [*edges.tolist(), len(table)]):
                if start == end:
                    continue
                if current != (table[start], bucket[start], part[start]):
                    if len(links):
                        yield close()
                    current, own, root, links = (table[start], bucket[start], part[start]), [], root[:0], links[:0]
                if guest[start] and not own:
                    continue
                rows = batch.slice(start, end - start)
                keys = _matrix_long(rows.column(7)).reshape(len(rows), TABLES, -1)
                new = [rows.column(4).to_numpy(), rows.column(5).to_numpy(), _unit(_matrix(rows.column(6))), keys]
                before = len(root)
                if not guest[start]:
                    own = [np.concatenate(x) for x in zip(own, new)] if own else new
                    root = np.concatenate([root, np.arange(before, len(own[0]))])
                    links = np.concatenate([links, np.zeros(len(rows), np.int64)])
                elif len(own[0]) + len(rows) < 2:
                    continue
                step = max(1, BLOCK_PAIRS // len(own[0]))
                for k in range(0, len(rows), step):
                    i, j = np.nonzero(new[2][k : k + step] @ own[2].T >= least_cosine)
                    i += k
                    if not guest[start]:
                        i, j = i[j < before + i], j[j < before + i]
                    # A vector of a split bucket also visits the bucket's other parts.
                    visits = bool(guest[start])
                    other = visits & (new[3][i, table[start] % TABLES, 0] != own[3][j, table[start] % TABLES, 0])
                    kept = _meet(table[start] % TABLES, new[3][i], own[3][j], False, i, j)
                    if visits:
                        mutual = _meet(table[start] % TABLES, new[3][i], own[3][j], True, new[0][i], own[0][j])
                        kept = np.where(other, mutual, kept)
                    i, j = i[kept], j[kept]
                    if not len(i):
                        continue
                    links += np.bincount(j, new[1][i], len(links)).astype(np.int64)
                    if guest[start]:
                        row, first = np.unique(i, return_index=True)
                        yield _rows(new[0][row], own[0][j[first]], np.bincount(i, own[1][j])[row].astype(np.int64))
                        merge_linked(root, j[first][np.searchsorted(row, i)], j)
                    else:
                        links += np.bincount(before + i, own[1][j], len(links)).astype(np.int64)
                        merge_linked(root, before + i, j)
        if len(links):
            yield close()

    return compare


def _matrix_long(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False)


def _rows(a: np.ndarray, b: np.ndarray, links: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(links)], names=["a", "b", "links"])


def group_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                  least_cosine: float = LEAST_COSINE, tile_rows: int = TILE_ROWS) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    n_links counts the other rows linked directly, equal vectors included;
    component_id is the smallest id reachable. Vectors that are null, empty or
    zero, or hold a null or non-finite component, link with nothing, and
    vectors of different length do not link. Equal vectors are compared once.
    """
    value = F.col(embedding)
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = stored(vectors.select(F.col(vec_id).alias("vec_id"), value.alias("embedding"), F.coalesce(usable, F.lit(False)).alias("usable")))
    distinct = rows.where("usable").groupBy("embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"))
    distinct = stored(distinct.select(F.monotonically_increasing_id().alias("node"), "copies", "embedding", "least"))
    placed = distinct.select("node", "copies", "embedding").mapInArrow(
        _place, f"table long, bucket long, guest boolean, node long, copies long, {distinct.select('embedding').schema.simpleString()[7:-1]}, keys array<long>")
    placed = stored(placed)
    large = stored(placed.where("not guest").groupBy("table", "bucket").agg(F.ceil(F.count("*") / tile_rows).alias("parts")).where("parts > 1"))
    placed = placed.join(large, ["table", "bucket"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("node"), "parts")
    # A resident lives in one part and visits the earlier ones; a guest visits all.
    parts = F.explode(F.when(F.col("guest"), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(F.sequence(F.lit(0).cast("long"), own)))
    tiles = placed.withColumn("part", parts).select(
        "table", "bucket", "part", (F.col("guest") | (F.col("part") < own)).alias("guest"), "node", "copies", "embedding", "keys")
    order = ["table", "bucket", "part"]
    found = stored(tiles.repartition(*order).sortWithinPartitions(*order, "guest").mapInArrow(_compare(least_cosine), "a long, b long, links long"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    roots = connected_components(found.select("a", "b"))
    nodes = distinct.join(links, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    nodes = stored(nodes.select("embedding", "root", "least", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    groups = nodes.groupBy("root").agg(F.min("least").alias("component_id"))
    nodes = stored(nodes.join(groups, "root").select("embedding", "n_links", "component_id"))
    linked = rows.where("usable").join(nodes, "embedding").select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all stored vectors, whatever their labels."""
    return group_vectors(read_table(spark, data_dir, "embeddings"))
