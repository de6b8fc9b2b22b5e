"""Byte-level BPE encoding and decoding of whole texts by a local rank file, with tiktoken."""

from __future__ import annotations

import json
import re
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from .common import slices, text_bytes

#: Each match is encoded on its own.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The characters that \s stands for in this pattern.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_SPACE = re.compile(f"[{SPACE}]{{20000,}}")
WORD_END = re.compile(f"[^{SPACE}](?=[{SPACE}])")


class ByteEncoder:
    """Token ids of texts of any length.

    No match of the split pattern goes on from another character to white space, so
    a text can be cut there and its parts encoded apart. Long texts are cut after
    ``part`` characters or more. A very long run of white space, which the library's
    pattern search can't take, is one match but for its last character.
    """

    def __init__(self, ranks: dict[bytes, int], part: int = 100_000):
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.one_piece = tiktoken.Encoding("piece", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        self.part = part

    def parts(self, text: str) -> Iterator[tuple[tiktoken.Encoding, str]]:
        """The text in parts, each with what encodes it."""
        done = 0
        for run in LONG_SPACE.finditer(text):
            yield from self.cut(text, done, run.start())
            done = run.end() if run.end() == len(text) else run.end() - 1
            yield self.one_piece, text[run.start():done]
        yield from self.cut(text, done, len(text))

    def cut(self, text: str, start: int, end: int) -> Iterator[tuple[tiktoken.Encoding, str]]:
        while end - start > self.part and (last := WORD_END.search(text, start + self.part, end)):
            yield self.encoding, text[start:last.end()]
            start = last.end()
        yield self.encoding, text[start:end]

    def __call__(self, text: str) -> np.ndarray:
        if len(text) <= self.part:
            return self.encoding.encode_to_numpy(text, disallowed_special=())
        return np.concatenate([e.encode_to_numpy(p, disallowed_special=()) for e, p in self.parts(text)])


def read_ranks(file: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: lines of base64 and a number."""
    return {b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines()) if token}


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: its own if it is visible."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


def definition_ranks(file: bytes) -> dict[bytes, int]:
    """The same from a JSON definition of a byte-level BPE tokenizer.

    Its merges must stand in the order of the ids they give, as ranks do.
    """
    model, letters = json.loads(file)["model"], byte_letters()
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    ids = [model["vocab"][token] for token in [*letters, *merged]]
    if ids[256:] != sorted(ids[256:]) or max(ids[:256]) > min(ids[256:], default=256):
        raise ValueError("the ids of the tokenizer must follow the order of its merges")
    return {bytes(map(letters.__getitem__, token)): i for token, i in zip([*letters, *merged], ids)}


@lru_cache(maxsize=2)
def rank_encoder(file: bytes) -> ByteEncoder:
    """The encoder of this Python worker, kept from task to task."""
    return ByteEncoder(read_ranks(file))


def _file(df: DataFrame, path: str):
    with open(path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, ids), one row per row of ``docs``: the tokens of each whole text.

    ``ids`` holds them as little-endian numbers of 32 bits, the usual form of token
    files. Strings that look like special tokens are plain text. A null or empty text
    gives no tokens; repeated rows and ids stay rows of their own; a null id stays
    null; other columns are not read. An empty table gives no rows. Each text is
    encoded where it is read, so no row is shuffled.
    """
    ranks = _file(docs, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = rank_encoder(ranks.value)
        for batch in slices(batches):
            ids = [encoder(text.decode(errors="replace")).astype("<u4").tobytes() for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    rows = docs.select(docs[id_column].cast("bigint").alias("doc_id"), text_bytes(docs, text_column).alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, ids binary")


def decode(tokens: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, ids, bytes): the bytes that the ids of ``encode`` stand for.

    They are left as bytes, because the end of a token can lie inside a character.
    """
    ranks = _file(tokens, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = rank_encoder(ranks.value).encoding
        for batch in slices(batches):
            texts = [encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist()) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "bytes"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids binary, bytes binary")
