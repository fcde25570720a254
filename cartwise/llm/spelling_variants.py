"""Group spelling variants of words with k-d trees over letter counts.

A word becomes a vector that counts its letters. One inserted, deleted or
replaced letter moves that vector by at most two (L1), so a word's near words
lie in a small ball around it. Words of one length are cut into cells by a
shallow tree; each word is stored in its own cell and sent to those cells of
the three possible lengths that its ball reaches. In a cell a second tree with
tight boxes finds the words inside the ball, and only their letters are
compared in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.common import stored

RUN = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 5
LEAST_COUNT = 3
RATIO = 2  # a form is at least this many times as frequent as its variant
AXES = 32  # letters share these counters; that can only bring vectors closer
SAMPLE_WORDS = 1 << 16  # about this many words shape the cells; any shape gives the same result
CELL_WORDS = 1 << 14
MOST_CELLS = 1 << 13  # bounds the tree that is sent to all tasks; beyond it cells grow
LEAF_WORDS = 128


def letter_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, word): every maximal run of letters, with A-Z lower-cased."""
    lower = F.translate(F.col(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = docs.select(F.col(doc_id).alias("doc_id"), F.regexp_extract_all(lower, F.lit(RUN), F.lit(0)).alias("words"))
    return runs.select("doc_id", F.explode_outer("words").alias("word")).where("word is not null")


def count_words(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of the words that are long and frequent enough."""
    return words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def letter_counts(words: list[str]) -> np.ndarray:
    """One row of AXES letter counts per word."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32) % AXES
    rows = np.repeat(np.arange(len(words)), [len(w) for w in words])
    return np.bincount(rows * AXES + codes, minlength=len(words) * AXES).reshape(-1, AXES).astype(float)


@dataclass
class Node:
    """A box of a k-d tree, with two halves or the rows it holds."""

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray
    halves: tuple[Node, ...] = ()


def grow(points: np.ndarray, most_rows: int, rows: np.ndarray | None = None, box: tuple[np.ndarray, np.ndarray] | None = None) -> Node:
    """Halve points at the median of their widest axis until at most ``most_rows`` are left.

    Boxes hug their points, or cut up ``box`` without gaps if it is given.
    """
    rows = np.arange(len(points)) if rows is None else rows
    own = points[rows]
    node = Node(*(box or (own.min(0), own.max(0))), rows)
    axis = int(np.argmax(own.var(0))) if len(rows) > most_rows else 0
    if len(rows) > most_rows and own[:, axis].min() < own[:, axis].max():
        edge = min(np.median(own[:, axis]) // 1, own[:, axis].max() - 1)
        sides = []
        for side, mask in enumerate((own[:, axis] <= edge, own[:, axis] > edge)):
            part = None
            if box:
                part = (box[0].copy(), box[1].copy())
                part[1 - side][axis] = edge + side
            sides.append(grow(points, most_rows, rows[mask], part))
        node.rows, node.halves = rows[:0], tuple(sides)
    return node


def reach(node: Node, points: np.ndarray, radius: int, at: np.ndarray | None = None) -> Iterator[tuple[Node, np.ndarray]]:
    """The end boxes within ``radius`` (L1) of any point, each with those points."""
    at = np.arange(len(points)) if at is None else at
    gap = np.maximum(node.low - points[at], 0) + np.maximum(points[at] - node.high, 0)
    at = at[gap.sum(1) <= radius]
    if len(at) and node.halves:
        for half in node.halves:
            yield from reach(half, points, radius, at)
    elif len(at):
        yield node, at


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each row of letter codes becomes the other by one replaced or one inserted letter."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(1) == 1
    ahead = np.cumprod(short == long[:, :-1], axis=1).sum(1)
    behind = np.cumprod((short == long[:, 1:])[:, ::-1], axis=1).sum(1)
    return ahead + behind >= short.shape[1]


def _codes(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


class _Cell:
    """Words of one length, most frequent first and then in code-point order."""

    def __init__(self, words: pd.DataFrame) -> None:
        words = words.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
        self.words, self.n = words["word"], words["n"].to_numpy()
        self.points, self.codes = letter_counts(self.words.tolist()), _codes(self.words.tolist())
        self.sizes = (self.points**2).sum(1)
        self.tree = grow(self.points, LEAF_WORDS)

    def near(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For words of one length, how many near words the cell holds and which comes first, else -1."""
        points, codes = letter_counts(words), _codes(words)
        radius = 2 if codes.shape[1] == self.codes.shape[1] else 1
        sizes, count, first = (points**2).sum(1), np.zeros(len(words), np.int64), np.full(len(words), len(self.words))
        for leaf, at in reach(self.tree, points, radius):
            # Whole numbers whose sums differ by at most one: the L1 distance is within the radius if its square sum is.
            apart = sizes[at][:, None] + self.sizes[leaf.rows] - 2 * points[at] @ self.points[leaf.rows].T
            i, j = np.nonzero(apart <= radius)
            i, j = at[i], leaf.rows[j]
            pair = (codes[i], self.codes[j]) if codes.shape[1] <= self.codes.shape[1] else (self.codes[j], codes[i])
            same = one_edit(*pair)
            i, j = i[same], j[same]
            count += np.bincount(i, minlength=len(words))
            np.minimum.at(first, i, j)
        return count, np.where(count > 0, first, -1)


def _cells(sample: list[str], most_rows: int) -> dict[int, Node]:
    """For each word length, a tree that cuts all letter counts into cells; a cell's first row is its number."""
    lengths, points = np.array([len(w) for w in sample], int), letter_counts(sample)
    whole = np.full(AXES, -np.inf), np.full(AXES, np.inf)
    return {int(n): grow(points, most_rows, np.flatnonzero(lengths == n), whole) for n in np.unique(lengths)}


def _place(trees: dict[int, Node]):
    """Task function: a row for the cell a word lives in, and for each cell that may hold near words."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, words in batch.groupby(batch["word"].str.len()):
                points = letter_counts(words["word"].tolist())
                for there, radius, guest in ((length, 0, False), (length - 1, 1, True), (length, 2, True), (length + 1, 1, True)):
                    if there not in trees:  # none of the sampled words has this length
                        yield words.assign(cell=-1 - there, guest=guest)
                        continue
                    for cell, at in reach(trees[there], points, radius):
                        yield words.iloc[at].assign(cell=int(cell.rows[0]), guest=guest)

    return place


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by cell and part, residents first -> what each cell adds to the near words of its guests."""
    current, residents, cell = None, [], None
    for batch in batches:
        for (*key, guest), rows in batch.groupby(["cell", "part", "guest"]):
            if key != current:
                current, residents, cell = key, [], None
            if not guest:
                residents.append(rows)
                continue
            if cell is None and residents:
                cell = _Cell(pd.concat(residents))
            if cell is None:
                continue
            for _, words in rows.groupby(rows["word"].str.len()):
                count, first = cell.near(words["word"].tolist())
                found = first >= 0
                yield pd.DataFrame({"word": words["word"][found], "n_near": count[found],
                                    "form": cell.words[first[found]].to_numpy(), "form_n": cell.n[first[found]]})


def _roots(links: DataFrame) -> DataFrame:
    """(word, root): the last word that forms lead to, from (word, form). Every round doubles the steps taken."""
    roots = stored(links.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.drop("moved")


def group_variants(words: DataFrame, ratio: float = RATIO, cell_words: int = CELL_WORDS) -> DataFrame:
    """The usual spelling of each word, from a table of distinct words with counts.

    ``words`` has columns word and n; rows with a null or empty word are left
    out. Two words are near if one inserted, deleted or replaced letter makes
    them equal. Returns word, form (its most frequent near word, of equals the
    first in code-point order, if that is at least ``ratio`` times as
    frequent, else null), root (where forms lead in the end; the word itself
    if it has none), n, n_near and form_n.
    """
    words = stored(words.where("word <> ''").select("word", F.col("n").cast("long").alias("n")))
    total = words.count()
    share = min(1.0, SAMPLE_WORDS / max(1, total))
    sample = [r["word"] for r in words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < share * (1 << 20)).select("word").collect()]
    trees = _cells(sample, max(1, int(share * cell_words), len(sample) // MOST_CELLS)) if sample else {}
    placed = stored(words.mapInPandas(_place(trees), "word string, n long, cell long, guest boolean"))

    # Many words may have the same letters: a full cell is split, and its guests visit every part.
    parts = placed.where("not guest").groupBy("cell").agg(F.ceil(F.count("*") / (4 * cell_words)).alias("parts"))
    own = F.pmod(F.xxhash64("word"), "parts")
    places = F.explode(F.when(F.col("guest"), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(F.array(own)))
    placed = placed.join(parts, "cell").select("cell", places.alias("part"), "guest", "word", "n")
    placed = placed.repartition("cell", "part").sortWithinPartitions("cell", "part", "guest")
    found = placed.mapInPandas(_search, "word string, n_near long, form string, form_n long")

    best: Column = F.min(F.struct((-F.col("form_n")).alias("order"), "form", "form_n"))
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    usual = F.col("best.form_n") >= ratio * F.col("n")
    near = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.form")).alias("form"),
        F.when(usual, F.col("best.form_n")).alias("form_n")))
    return near.join(_roots(near.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
