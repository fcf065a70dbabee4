"""Byte-level BPE encoding and decoding, with long texts encoded in halves.

The encoder splits a text into words and merges bytes within them, so the tokens
near a cut can differ from those of the whole text, but only near it.  A long text
is cut in the middle, again and again; pieces are encoded side by side, and at each
join a window around the cut is encoded anew.  The window grows until its first and
its last tokens are the same as those the two sides had there.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructType

from rill.llm.corpus import documents, map_texts, slices, tokenizer_file

#: How the vocabulary's tokenizer splits text into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Texts of more characters are cut in halves.
PIECE_CHARS = 16_384
#: Tokens on each side of a cut that are encoded anew at first; half of them must agree.
FIRST_WINDOW = 32


class BpeCodec:
    """Encodes and decodes with one vocabulary of ranks (``.tiktoken`` file)."""

    def __init__(self, path: str, piece_chars: int = PIECE_CHARS, first_window: int = FIRST_WINDOW,
                 threads: int = 2) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks,
                                          special_tokens={END_OF_TEXT: len(ranks)})
        self.inside = {rank for token, rank in ranks.items() if 0x80 <= token[0] < 0xC0}
        self.piece_chars, self.first_window, self.threads = max(1, piece_chars), max(2, first_window), threads

    def _whole(self, text: str) -> list[int]:
        return self.encoding.encode(text, allowed_special="all")

    def encode(self, text: str) -> list[int]:
        """Token ids; the end-of-text mark in a text is its special token."""
        if len(text) <= self.piece_chars:
            return self._whole(text)
        pieces = [text]
        while len(pieces[0]) > self.piece_chars:
            pieces = [half for p in pieces for half in (p[:len(p) // 2], p[len(p) // 2:])]
        with ThreadPoolExecutor(self.threads) as pool:  # the encoder runs outside the interpreter lock
            ids = list(pool.map(self._whole, pieces))
        while len(ids) > 1:
            ids = [self._join(a, b) for a, b in zip(ids[::2], ids[1::2], strict=True)]
        return ids[0]

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        reach = self.first_window
        while True:
            start, end = max(0, len(left) - reach), min(len(right), reach)
            while start > 0 and left[start] in self.inside:  # no window begins or ends within a character
                start -= 1
            while end < len(right) and right[end] in self.inside:
                end += 1
            window = self._whole(self.encoding.decode_bytes(left[start:] + right[:end]).decode())
            same = reach // 2
            if ((start == 0 or window[:same] == left[start:start + same])
                    and (end == len(right) or window[-same:] == right[end - same:end])):
                return left[:start] + window + right[end:]
            reach *= 2

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that are not UTF-8 become replacement characters."""
        return self.encoding.decode(ids, errors="replace")

    def encode_checked(self, text: str) -> tuple[np.ndarray, bool]:
        """Token ids, and whether they decode to the same text."""
        ids = self.encode(text)
        return np.array(ids, np.int32), self.decode(ids) == text


@lru_cache(maxsize=4)
def codec(path: str) -> BpeCodec:
    """One codec for each vocabulary and Python worker."""
    return BpeCodec(path)


def encode_texts(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, token_ids`` for every row; a null text counts as empty."""

    def run(texts: pa.Array) -> dict[str, object]:
        return {"token_ids": pa.array([codec(path).encode(t or "") for t in texts.to_pylist()], pa.list_(pa.int32()))}

    return map_texts(docs, key, text, "token_ids array<int>", run)


def decode_texts(encoded: DataFrame, path: str, key: str = "doc_id", ids: str = "token_ids") -> DataFrame:
    """``key, text`` for every row of token ids; null ids count as none."""

    def run(rows: pa.Array) -> dict[str, object]:
        return {"text": pa.array([codec(path).decode(i or []) for i in rows.to_pylist()], pa.string())}

    return map_texts(encoded, key, ids, "text string", run)


def round_trip_digests(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_tokens, ids_sha256, decoded_sha256``: encode and decode without moving ids between tasks."""

    def run(texts: pa.Array) -> dict[str, object]:
        rows = []
        for value in texts.to_pylist():
            ids = codec(path).encode(value or "")
            rows.append((len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                         hashlib.sha256(codec(path).decode(ids).encode()).hexdigest()))
        return dict(zip(("n_tokens", "ids_sha256", "decoded_sha256"), map(list, zip(*rows, strict=True)), strict=True))

    return map_texts(docs, key, text, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", run)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every stored document."""
    return round_trip_digests(documents(spark, folder, "doc_id", "text"), tokenizer_file("byte_bpe_50k.tiktoken"))


def with_token_ids(docs: DataFrame, path: str, text: str = "text", name: str = "token_ids",
                   same: str = "decodes_to_text") -> DataFrame:
    """``docs`` with each text's token ids and whether they decode to that text.

    A null text counts as empty.  Columns of ``docs`` with the new names are replaced.
    Texts are encoded in slices, and each text's ids go straight into a flat array, so
    a task needs little more memory than its longest text.
    """
    kept = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c not in (name, same)))
    columns = kept.columns
    place = columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, place):
            coded = [codec(path).encode_checked(value.as_py() or "") for value in batch.column(place)]
            ends = np.cumsum([0, *(len(ids) for ids, _ in coded)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(ends, np.concatenate([ids for ids, _ in coded]))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids, pa.array([ok for _, ok in coded], pa.bool_())],
                                             names=[*columns, name, same])

    made = StructType([*kept.schema.fields]).add(name, ArrayType(IntegerType())).add(same, BooleanType())
    return kept.mapInArrow(run, made)
