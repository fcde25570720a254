"""Mine hard negatives from vectors stored in blocks along a Hilbert curve.

Rows are stored in the order of a Hilbert curve through their widest
components, so that a block holds neighbours. A block's zone map is the least
and greatest value of each component. Interval arithmetic on it bounds every
inner product of an anchor with the block's rows, and an anchor reads only
blocks whose bounds meet the scores it still looks for.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.llm.common import stored
from cartwise.session import checkpoint_root

AXES = 8  # of the curve; with BITS each its position fits a long
BITS = 7
SAMPLE_ROWS = 4096  # about this many rows choose the curve's axes; any axes give the same result
BLOCK_ROWS = 4096
GROUP_ANCHORS = 1 << 15  # anchors that one task compares with a block
GROUP_ZONES = 1 << 13  # zone maps that one task compares with a group of anchors


def hilbert_position(cells: np.ndarray, bits: int) -> np.ndarray:
    """Where each row of whole numbers below 2 ** bits lies on the Hilbert curve through all of them."""
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):  # turn each sub-cube the way the curve enters it
        low = (1 << bit) - 1
        for axis in x:
            upper = (axis >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(upper, low, swap)
            if axis is not x[0]:
                axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    position = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            position = position << 1 | axis >> bit & 1
    return position


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(float)


def _position(sample: list[list[int]]):
    """Task function: adds each row's place on the curve through the sample's widest components."""
    size = min(map(len, sample), default=0)
    values = np.array([v[:size] for v in sample], float).reshape(len(sample), size)
    axes = np.argsort(-values.var(0), kind="stable")[:AXES] if size else np.zeros(0, int)
    low, high = (np.quantile(values[:, axes], q, axis=0) for q in (0.01, 0.99)) if size else (0, 1)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, rows in batch.groupby(batch["vector"].str.len()):
                if length < size or not size:
                    yield rows.assign(curve=-1)
                    continue
                share = (_matrix(rows["vector"])[:, axes] - low) / np.maximum(high - low, 1)
                yield rows.assign(curve=hilbert_position(np.clip(share * (1 << BITS), 0, (1 << BITS) - 1), BITS))

    return place


def _zones(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Least and greatest components of each block, or of the part of it that a batch holds."""
    for batch in batches:
        for (block, size), rows in batch.groupby(["block", "size"]):
            values = _matrix(rows["vector"])
            yield pd.DataFrame({"block": [block], "size": [size], "low": [values.min(0)], "high": [values.max(0)]})


def _meets(key: tuple, asks: pd.DataFrame, zones: pd.DataFrame) -> pd.DataFrame:
    """The blocks whose scores may fall into an ask's range."""
    if asks.empty or zones.empty:
        return pd.DataFrame({"anchor_id": [], "ask": [], "part": [], "block": []})
    low, high, blocks = _matrix(zones["low"]), _matrix(zones["high"]), zones["block"].to_numpy()
    found = []
    for start in range(0, len(asks), 1024):
        rows = asks.iloc[start : start + 1024]
        anchor = _matrix(rows["vector"])
        up, down = np.maximum(anchor, 0), np.minimum(anchor, 0)
        i, j = np.nonzero((up @ high.T + down @ low.T >= rows["least"].to_numpy()[:, None])
                          & (up @ low.T + down @ high.T <= rows["most"].to_numpy()[:, None]))
        found.append(rows[["anchor_id", "ask", "part"]].iloc[i].assign(block=blocks[j]))
    return pd.concat(found).drop_duplicates()


def _best(same_label: bool, most: int):
    """Group function: the ``most`` best rows of a block for each ask."""

    def best(key: tuple, asks: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asks) and len(rows):
            rows = rows.sort_values("vec_id")
            ids, labels, vectors = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"])
            for anchor, windows in asks.groupby("anchor_id"):
                fits = ((labels == windows["label"].iloc[0]) == same_label) & (ids != anchor)
                scores = vectors[fits] @ np.asarray(windows["vector"].iloc[0], float)
                order = np.argsort(-scores, kind="stable")
                scores, partners = scores[order], ids[fits][order]
                for ask, least, greatest in zip(windows["ask"], windows["least"], windows["most"]):
                    start = np.searchsorted(-scores, -greatest, side="left")
                    end = min(np.searchsorted(-scores, -least, side="right"), start + most)
                    found += [(anchor, ask, int(i), int(s)) for i, s in zip(partners[start:end], scores[start:end])]
        return pd.DataFrame(found, columns=["anchor_id", "ask", "partner", "score"])

    return best


def _search(asks: DataFrame, chosen: DataFrame, blocks: DataFrame, same_label: bool, most: int) -> DataFrame:
    """The best partners of each ask in the blocks chosen for it: anchor_id, ask, partner, score and rank."""
    cell = ["block", "part", "size"]
    left = asks.join(chosen, ["anchor_id", "ask", "part"])
    right = blocks.join(chosen.select("block", "part").distinct(), "block")
    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInPandas(
        _best(same_label, most), "anchor_id long, ask long, partner long, score long")
    order = Window.partitionBy("anchor_id", "ask").orderBy(F.desc("score"), "partner")
    return stored(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most))


def _choose(asks: DataFrame, zones: DataFrame, parts: int) -> DataFrame:
    """(anchor_id, ask, part, block): the blocks that each ask must read."""
    groups = max(1, -(-zones.count() // GROUP_ZONES))
    left = asks.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    right = zones.withColumn("group", F.pmod(F.xxhash64("block"), F.lit(groups)).cast("int")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    cell = ["part", "group", "size"]
    return stored(left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInPandas(_meets, "anchor_id long, ask long, part int, block long").distinct())


def quantised(embedding: Column, steps: int = 256) -> Column:
    """Each component in whole steps, rounded down; null if any component is null or not finite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * steps)))


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, most_percent: int = 100) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    ``vectors`` has columns vec_id, label and vector (whole numbers, as from
    ``quantised``; scores must stay below 2 ** 53). ``is_anchor`` tells from
    these which rows are anchors. Scores are inner products; higher ones come
    first, of equals the smaller id. An anchor's positives are the best other
    rows of its label, its negatives the best of other labels whose score lies
    between the two percentages of the positive's. Rows with a null, and empty
    vectors, take no part; of rows that share an id the least does; vectors of
    different length do not meet. Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.
    """
    rows = vectors.where("vec_id is not null and label is not null and size(vector) > 0").groupBy("vec_id").agg(
        F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    rows = stored(rows)
    share = min(1.0, SAMPLE_ROWS / max(1, rows.count()))
    sample = [r["vector"] for r in rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < share * (1 << 20)).collect()]
    kinds = dict(rows.dtypes)
    placed = rows.mapInPandas(_position(sample), f"vec_id long, label {kinds['label']}, vector array<long>, curve long")
    placed = placed.repartitionByRange("curve", "vec_id").sortWithinPartitions("curve", "vec_id")
    folder = f"{checkpoint_root(vectors.sparkSession)}/vector-blocks-{uuid.uuid4().hex}"
    block = F.floor(F.monotonically_increasing_id() / BLOCK_ROWS)
    placed.select(block.alias("block"), F.size("vector").alias("size"), "vec_id", "label", "vector").write.parquet(folder)
    blocks = vectors.sparkSession.read.parquet(folder)
    zones = stored(blocks.select("block", "size", "vector").mapInPandas(_zones, "block long, size int, low array<double>, high array<double>"))

    anchors = blocks.where(is_anchor)
    parts = max(1, -(-anchors.count() // GROUP_ANCHORS))
    anchors = stored(anchors.select("block", "size", F.col("vec_id").alias("anchor_id"), "label", "vector",
                                    F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part")))
    # The anchor's own block sets the score that its positives must reach elsewhere.
    every = anchors.drop("block").select("*", F.lit(-1).cast("long").alias("ask"), F.lit(float("-inf")).alias("least"), F.lit(float("inf")).alias("most"))
    near = _search(every, anchors.select("anchor_id", F.lit(-1).cast("long").alias("ask"), "part", "block"), blocks, True, positives)
    floors = near.where(F.col("rank") == positives).select("anchor_id", F.col("score").cast("double").alias("floor"))
    asks = stored(every.join(floors, "anchor_id", "left").withColumn("least", F.coalesce("floor", "least")).drop("floor"))
    found = _search(asks, _choose(asks, zones, parts), blocks, True, positives)
    found = found.select("anchor_id", F.col("partner").alias("ask"), F.col("score").alias("positive_score"))

    score = F.col("positive_score")
    windows = stored(anchors.drop("block").join(found, "anchor_id").select(
        "*", F.ceil(score * least_percent / 100).cast("double").alias("least"), F.floor(score * most_percent / 100).cast("double").alias("most")))
    mined = _search(windows.drop("positive_score"), _choose(windows.drop("positive_score"), zones, parts), blocks, False, negatives)
    return mined.join(found, ["anchor_id", "ask"]).select(
        "anchor_id", F.col("ask").alias("positive_id"), "rank", F.col("partner").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
