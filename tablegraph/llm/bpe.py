"""BPE encoding that encodes a passage shared by many documents once."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer
from xxhash import xxh3_128_digest

from .common import Scratch, slices, text_bytes

CUT_BITS = 11  # a chunk has 2,048 bytes on average
SLOT_BITS = 26
PIECES = ("doc bigint, doc_id bigint, place int, whole boolean, digest binary, text binary, "
          "head binary, ids binary, tail binary")


def chunks(text: bytes, bits: int = CUT_BITS) -> list[bytes]:
    """Cut a text where the rolling hash of the last 16 bytes ends in ``bits`` zeros.

    A cut depends only on the bytes just before it, so documents that share a
    passage share the chunks inside it wherever the passage starts.
    """
    h = np.frombuffer(text, dtype=np.uint8).astype(np.uint32)
    h += 1
    h *= np.uint32(0x9E3779B1)
    h ^= h >> np.uint32(15)
    factor = 0x85EBCA6B
    for span in (1, 2, 4, 8):
        if len(h) > span:
            h[span:] = h[span:] + h[:-span] * np.uint32(factor)
        factor = factor * factor & 0xFFFFFFFF
    cuts = np.flatnonzero(h >> np.uint32(32 - bits) == 0) + 1
    ends = [*cuts.tolist(), len(text)]
    return [text[a:b] for a, b in zip([0, *ends], ends) if a < b]


class WordEncoder:
    """Token ids of UTF-8 texts, for tokenizers that split at white space and drop it.

    A word then encodes alike in any text, so each task encodes a word once. The
    constructor tries whether the tokenizer keeps to this. The tokenizer's own
    truncation and padding are switched off.
    """

    def __init__(self, definition: str, most_words: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        one, two, joined = (e.ids for e in self._encode(["Straße", "x9,", " Straße\t\n x9, "]))
        if one + two != joined:
            raise ValueError("the tokenizer must split at white space and drop it")
        self.folds = self._encode(["AZ"])[0].ids == self._encode(["az"])[0].ids
        self.words: dict[bytes, bytes] = {}
        self.most_words = most_words

    def _encode(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def __call__(self, text: bytes) -> bytes:
        """The ids of a text, packed as numbers of ``dtype``."""
        if self.folds:
            small = text.lower()
            if not any(s in small for s in self.special):  # these are told apart by case
                text = small
        words, known = text.split(), self.words
        new = list(set(words).difference(known))
        if new:
            if len(known) + len(new) > self.most_words:
                known.clear()
                new = list(set(words))
            encoded = self._encode([w.decode(errors="replace") for w in new])
            known.update((w, np.array(e.ids, dtype=self.dtype).tobytes()) for w, e in zip(new, encoded))
        return b"".join(map(known.__getitem__, words))

    def piece(self, text: bytes) -> tuple[bytes, bytes | None, bytes]:
        """What comes before the first white space, the ids up to the last, and what comes after it.

        The ids are None if there is no white space.
        """
        inner = text.split(None, 1) if text[:1].strip() else [b"", text]
        if len(inner) < 2 and not text[-1:].isspace():
            return text, None, b""
        head = inner[0]
        cut = len(text.rstrip()) if text[-1:].isspace() else len(text) - len(text.rsplit(None, 1)[-1])
        return head, self(text[len(head):max(cut, len(head))]), b"" if text[-1:].isspace() else text[cut:]

    def join(self, pieces: list[tuple[bytes, bytes | None, bytes]]) -> bytes:
        """The ids of the text that was cut into these pieces: words cut in two are encoded again, whole."""
        done, carry = [], b""
        for head, ids, tail in pieces:
            carry += head
            if ids is not None:
                done += [self(carry), ids]
                carry = tail
        return b"".join([*done, self(carry)])


@lru_cache(maxsize=2)
def word_encoder(definition: str, most_words: int = 500_000) -> WordEncoder:
    """The encoder of this Python worker, which keeps its words from task to task."""
    return WordEncoder(definition, most_words)


def _shared_slots(texts: DataFrame) -> np.ndarray:
    """Bitmap of the hash slots that two or more chunks of the corpus fall into.

    It has 2**26 bits (8 MB) for any corpus. In a very large one more chunks count
    as shared than are; they take the longer way to the same ids.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2000):
            digests = b"".join(xxh3_128_digest(c)[:8] for t in batch.column(0).to_pylist() for c in chunks(t))
            slots, n = np.unique(np.frombuffer(digests, "<u8") >> np.uint64(64 - SLOT_BITS), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int64)), pa.array(n > 1)], ["slot", "often"])

    slots = texts.mapInArrow(count, "slot bigint, often boolean").groupBy("slot").agg(
        (F.bool_or("often") | (F.count("*") > 1)).alias("shared")).where("shared")
    words = slots.groupBy(F.expr("slot >> 6").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(slot & 63))")).alias("bits")).toArrow()
    bitmap = np.zeros(1 << SLOT_BITS - 6, dtype=np.int64)
    bitmap[np.asarray(words.column("word"))] = np.asarray(words.column("bits"))
    return bitmap


def encode_packed(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id",
                  text_column: str = "text", most_words: int = 500_000) -> DataFrame:
    """(doc_id, ids), one row per row of ``docs``: the token ids of each whole text, as packed numbers.

    Texts are cut into content-defined chunks. A chunk that occurs once is encoded
    where it is read; one that recurs anywhere in the corpus is encoded once and
    its ids are joined to all its places. Words cut at a chunk's ends are encoded
    again, whole, so the ids equal those of the uncut text. A null or empty text
    gives no ids; repeated rows and ids stay rows of their own; other
    columns are not read. An empty table gives no rows. ``most_words`` bounds the words
    that each Python worker remembers with their ids, about 200 bytes each.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "bpe")
    definition = spark.sparkContext.broadcast(open(tokenizer_file, encoding="utf-8").read())
    rows = docs.select(docs[id_column].cast("bigint").alias("doc_id"), text_bytes(docs, text_column).alias("text"))
    shared = spark.sparkContext.broadcast(_shared_slots(rows.select("text")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, bitmap, sent = word_encoder(definition.value, most_words), shared.value, set()
        schema = pa.schema([("doc", pa.int64()), ("doc_id", pa.int64()), ("place", pa.int32()), ("whole", pa.bool_()),
                            *((c, pa.binary()) for c in ("digest", "text", "head", "ids", "tail"))])
        for batch in slices(batches):
            out = []
            for doc, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                parts: list[tuple[bytes | None, bytes]] = []
                for chunk in chunks(text):
                    digest = xxh3_128_digest(chunk)
                    slot = int.from_bytes(digest[:8], "little") >> 64 - SLOT_BITS
                    if int(bitmap[slot >> 6]) >> (slot & 63) & 1:
                        parts.append((digest, chunk))
                    elif parts and parts[-1][0] is None:
                        parts[-1] = None, parts[-1][1] + chunk
                    else:
                        parts.append((None, chunk))
                if all(digest is None for digest, _ in parts):
                    out.append((doc, doc_id, 0, True, None, None, None, encoder(text), None))
                    continue
                for place, (digest, part) in enumerate(parts):
                    if digest is None:
                        out.append((doc, doc_id, place, False, None, None, *encoder.piece(part)))
                    else:
                        out.append((doc, doc_id, place, False, digest, None if digest in sent else part,
                                    None, None, None))
                        sent.add(digest)
            columns = list(zip(*out)) or [()] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def encode_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition.value, most_words)
        for batch in slices(batches):
            heads, ids, tails = list(zip(*map(encoder.piece, batch.column(1).to_pylist()))) or ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.binary()) for c in (heads, ids, tails))],
                ["digest", "head", "ids", "tail"])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, now, pieces = word_encoder(definition.value, most_words), None, []
        for batch in slices(batches):
            done = []
            for doc, doc_id, *piece in zip(*(c.to_pylist() for c in batch.columns)):
                if now is not None and now[0] != doc:
                    done.append((now[1], encoder.join(pieces)))
                    pieces = []
                now = doc, doc_id
                pieces.append(piece)
            yield packed(done)
        if now is not None:
            yield packed([(now[1], encoder.join(pieces))])

    def packed(done: list[tuple[int, bytes]]) -> pa.RecordBatch:
        ids, values = list(zip(*done)) or ((), ())
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(values, pa.binary())], ["doc_id", "ids"])

    numbered = rows.select(F.monotonically_increasing_id().alias("doc"), "doc_id", "text")
    pieces = scratch.write(numbered.mapInArrow(cut, PIECES), compression="zstd")
    once = pieces.where("digest is not null").groupBy("digest").agg(F.max("text").alias("text"))
    once = once.mapInArrow(encode_once, "digest binary, head binary, ids binary, tail binary")
    placed = pieces.where("digest is not null").select("doc", "doc_id", "place", "digest").join(once, "digest")
    columns = ["doc", "doc_id", "place", "head", "ids", "tail"]
    cut_up = placed.select(columns).union(pieces.where("not whole and digest is null").select(columns))
    joined = (cut_up.repartition("doc").sortWithinPartitions("doc", "place")
              .select("doc", "doc_id", "head", "ids", "tail").mapInArrow(assemble, "doc_id bigint, ids binary"))
    return pieces.where("whole").select("doc_id", "ids").union(joined)


def encode(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, ids array<int>): ``encode_packed`` with the ids as numbers."""

    def pick(ids: list[int], text: str) -> tuple:
        return (ids,)

    return decode(encode_packed(docs, tokenizer_file, id_column, text_column), tokenizer_file, pick, "ids array<int>")


def decode(packed: DataFrame, tokenizer_file: str, pick: Callable[[list[int], str], tuple], schema: str) -> DataFrame:
    """(doc_id, and what ``pick`` returns) from (doc_id, packed ids).

    ``pick`` gets a document's ids and the text that the tokenizer decodes them to,
    special tokens included, and returns the values of the columns in ``schema``.
    It runs inside the tasks, so only what is asked for leaves them.
    """
    definition = packed.sparkSession.sparkContext.broadcast(open(tokenizer_file, encoding="utf-8").read())
    schema = f"doc_id bigint, {schema}"
    fields = to_arrow_schema(packed.sparkSession.createDataFrame([], schema).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition.value, 0)  # encodes nothing
        for batch in slices(batches):
            ids = [np.frombuffer(x, dtype=encoder.dtype).tolist() for x in batch.column(1).to_pylist()]
            texts = encoder.tokenizer.decode_batch(ids, skip_special_tokens=False)
            columns = zip(*map(pick, ids, texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, f.type) for c, f in zip(columns, list(fields)[1:]))], schema=fields)

    return packed.mapInArrow(run, schema)
