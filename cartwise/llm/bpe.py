"""Byte-level BPE encoding and decoding by tree reduction.

Encodings form a monoid: the encoding of a joined text follows from those of
its halves. Where two halves meet, a window is encoded again. It grows to the
nearest single space between two other characters on either side. The split
pattern begins a new match at such a space whatever surrounds it, and matches
are encoded one by one, so no token outside the window can change.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from cartwise.llm.common import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the rank file.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CUT = re.compile(r"(?<=\S) (?=\S)")
LEAF_CHARS = 2048  # texts up to this length are encoded at once


class BytePairCodec:
    """Encodes and decodes texts by a table of token ranks, one token per line."""

    def __init__(self, rank_lines: bytes, pattern: str = PIECES) -> None:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_lines.splitlines())}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.leaf = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode(self, text: str | None) -> list[int]:
        """Token ids of a whole text; none for null."""
        if not text:
            return []
        if len(text) <= LEAF_CHARS:
            return self.leaf(text)
        half = len(text) // 2
        return self._join(text, half, self.encode(text[:half]), self.encode(text[half:]))

    def _join(self, text: str, at: int, left: list[int], right: list[int]) -> list[int]:
        """The ids of ``text`` from those of its parts before and after ``at``."""
        start, size = None, 32
        while start is None:
            size *= 2
            cuts = [m.start() for m in CUT.finditer(text, max(0, at - size), at)]
            start = cuts[-1] if cuts else 0 if size >= at else None
        found = CUT.search(text, at)
        end = found.start() if found else len(text)
        before, after = len(self.encode_window(text[start:at])), len(self.encode_window(text[at:end]))
        return left[: len(left) - before] + self.encode_window(text[start:end]) + right[after:]

    def encode_window(self, text: str) -> list[int]:
        return self.leaf(text) if text else []

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that token ids stand for, joined from those of both halves."""
        if len(ids) <= LEAF_CHARS:
            return b"".join(map(self.tokens.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file of ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", ranks: bytes | None = None) -> DataFrame:
    """doc_id, token_ids (list of int) and the digest of the bytes they decode to; null and empty texts have no ids."""
    table = docs.sparkSession.sparkContext.broadcast(ranks or read_ranks())  # a vocabulary file of fixed size

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = BytePairCodec(table.value)
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                rows = batch.slice(k, 256)
                ids = [own.encode(t.as_py()) for t in rows.column(1)]
                decoded = pa.array([hashlib.sha256(own.decode(i)).hexdigest() for i in ids], pa.string())
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(ids, pa.list_(pa.int32())), decoded],
                                                 names=["doc_id", "token_ids", "decoded_sha256"])

    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    return rows.mapInArrow(encode, f"doc_id {rows.dtypes[0][1]}, token_ids array<int>, decoded_sha256 string")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each stored document, with digests of its ids and of the bytes they decode to."""
    table = spark.sparkContext.broadcast(read_ranks())

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = BytePairCodec(table.value)
        digits = [str(i) for i in range(len(own.tokens))]
        for batch in batches:
            counts, of_ids, of_text = [], [], []
            for text in batch.column(1):
                ids = own.encode(text.as_py())
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(" ".join(map(digits.__getitem__, ids)).encode()).hexdigest())
                of_text.append(hashlib.sha256(own.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return docs.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
