"""Byte-level BPE encoding and decoding as a tree of joins.

A text is encoded in halves, and two encoded halves are joined by encoding
again only a window around their border.  The window grows on either side until
it ends at a *seam*: a letter or digit followed by a space or a line feed.  No
match of the split pattern ever runs from a non-space character into white space,
and no alternative looks back, so the pattern breaks at a seam whatever stands
around it.  Tokens outside the window are therefore final.  The join is
associative, so any tree over the parts gives the same tokens.  Decoding
concatenates the bytes of the tokens.

Token ids are kept packed, as little-endian unsigned 32-bit integers in a binary
column: four bytes a token, ready to be appended to a training shard.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

#: Longest text, in characters, that is encoded in one piece.
LEAF_CHARS = 1 << 16
FIRST_WINDOW = 64
SEAM = re.compile(r"[^\W_](?=[ \n])")


@lru_cache(maxsize=2)
def encoding_of(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file: one base64 token and its rank on each line."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "ranks",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
        special_tokens={},
    )


def last_seam(text: str) -> int:
    """Where the last seam of ``text`` breaks it, found in windows that grow from its end; 0 if none."""
    width = FIRST_WINDOW
    while True:
        start = max(0, len(text) - width)
        found = [m.end() for m in SEAM.finditer(text, start)]
        if found or not start:
            return found[-1] if found else 0
        width *= 4


def first_seam(text: str) -> int:
    """Where the first seam breaks ``text``; its length if there is none."""
    found = SEAM.search(text)
    return found.end() if found else len(text)


def tokens_within(encoding: tiktoken.Encoding, ids: list[int], n_bytes: int) -> int:
    """How many of the first ids make up ``n_bytes`` bytes."""
    count = 0
    while n_bytes > 0:
        n_bytes -= len(encoding.decode_single_token_bytes(ids[count]))
        count += 1
    return count


def join_encoded(
    encoding: tiktoken.Encoding, left: tuple[str, list[int]], right: tuple[str, list[int]]
) -> tuple[str, list[int]]:
    """Join two encoded texts, each given with its ids, into the encoding of both together."""
    (left_text, left_ids), (right_text, right_ids) = left, right
    a, b = last_seam(left_text), first_seam(right_text)
    tail = tokens_within(encoding, left_ids[::-1], len(left_text[a:].encode()))
    head = tokens_within(encoding, right_ids, len(right_text[:b].encode()))
    middle = encoding.encode_ordinary(left_text[a:] + right_text[:b])
    return left_text + right_text, left_ids[: len(left_ids) - tail] + middle + right_ids[head:]


def encode_text(encoding: tiktoken.Encoding, text: str, leaf_chars: int = LEAF_CHARS) -> list[int]:
    """The ids of a text, encoded as a tree with leaves of at most ``leaf_chars`` characters."""

    def node(start: int, end: int) -> tuple[str, list[int]]:
        if end - start <= leaf_chars:
            return text[start:end], encoding.encode_ordinary(text[start:end])
        middle = (start + end) // 2
        return join_encoded(encoding, node(start, middle), node(middle, end))

    return node(0, len(text))[1]


def encode_column(text: Column, ranks, leaf_chars: int = LEAF_CHARS) -> Column:
    """Packed token ids of a text column; ``ranks`` is a broadcast of the rank file's bytes."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoding = encoding_of(ranks.value)
        packed = (np.array(encode_text(encoding, t.as_py() or "", leaf_chars), "<u4").tobytes() for t in texts)
        return pa.array(packed, pa.binary())

    return encode(text)


def decode_column(token_ids: Column, ranks) -> Column:
    """The bytes that packed token ids stand for."""

    @F.arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        encoding = encoding_of(ranks.value)
        ids = (np.frombuffer(p.as_py() or b"", "<u4").tolist() for p in packed)
        return pa.array((encoding.decode_bytes(i) for i in ids), pa.binary())

    return decode(token_ids)


def broadcast_ranks(spark: SparkSession, tokenizer_dir: str | None = None):
    """Send the rank file (under 1 MB, whatever the corpus) to the executors."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, RANKS_FILE), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None, leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """Add ``token_ids`` (packed) and ``n_tokens`` to documents, replacing columns of these names.

    A null text is encoded like an empty one: no tokens.  Rows are kept one for one.
    """
    ranks = broadcast_ranks(docs.sparkSession, tokenizer_dir)
    return docs.withColumn("token_ids", encode_column(F.col("text"), ranks, leaf_chars)).withColumn(
        "n_tokens", (F.length("token_ids") / 4).cast("long")
    )


def decode_documents(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes that ``token_ids`` stand for."""
    ranks = broadcast_ranks(encoded.sparkSession, tokenizer_dir)
    return encoded.withColumn("decoded", decode_column(F.col("token_ids"), ranks))


def tokenize_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return digests of both: a round trip to audit a corpus by."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return decode_documents(encode_documents(docs, tokenizer_dir), tokenizer_dir).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
