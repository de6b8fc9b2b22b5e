"""SimHash near-duplicates, found at the anchor points of a covering code."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .common import Scratch, map_batches, shuffled, text_bytes
from .components import components

SEED = 42
GOLAY = 0b101011100011  # generator polynomial of the perfect binary Golay code of length 23
BLOCK = 23


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """64-bit SimHash of the word shingles of a UTF-8 text, A-Z in lower case.

    A bit is set if more than half of the shingles' XXH64 values have it set.
    Repeated shingles count each time; a text of fewer words is one shingle, and
    a text without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle:
        return xxh64_intdigest(line, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = len(words) - shingle + 1
    parts = map(line.__getitem__, map(slice, starts[:n].tolist(), ends[shingle - 1:].tolist()))
    hashes = np.fromiter(map(xxh64_intdigest, parts, repeat(SEED)), dtype="<u8", count=n)
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, n, 4096):
        bits = np.unpackbits(hashes[i:i + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


class Cover:
    """Anchors near a fingerprint: code words of two Golay codes side by side.

    The Golay code is perfect: every 23-bit word has one nearest code word, at
    most 3 bits away. An anchor is a pair of code words, over bits 0-22 and
    23-45. A fingerprint belongs to its nearest anchor and visits every anchor
    that is at most ``reach`` bits farther. Of two fingerprints that differ in
    at most ``reach`` bits, the one that is farther from its nearest anchor
    therefore visits the nearest anchor of the other.
    """

    def __init__(self, reach: int):
        words = np.zeros(1, dtype=np.int64)
        for i in range(12):
            words = np.r_[words, words ^ (GOLAY << i)]
        self.reach = reach
        leaders = np.zeros(2048, dtype=np.int64)
        near = [0] + [1 << i for i in range(BLOCK)]
        near += [a | b for a in near[1:] for b in near[1:] if a < b]
        near += [a | 1 << i for a in near[1 + BLOCK:] for i in range(BLOCK) if 1 << i > a]
        near = np.array(near, dtype=np.int64)
        leaders[self.syndrome(near)] = near
        # steps from a nearest code word to the others, by syndrome and then by extra distance;
        # a few leaders at a time, as this runs on Spark's driver
        found = []
        for i in range(0, len(leaders), 64):
            some = leaders[i:i + 64, None]
            more = np.bitwise_count(some ^ words).astype(np.int8) - np.bitwise_count(some).astype(np.int8)
            near, word = np.nonzero(more <= reach)
            found.append((near + i, word, more[near, word].astype(np.int64)))
        syndrome, word, extra = map(np.concatenate, zip(*found))
        order = np.lexsort((extra, syndrome))
        self.steps = words[word[order]]
        self.leaders = leaders
        slots = np.searchsorted(syndrome[order] * (reach + 2) + extra[order], np.arange(2048 * (reach + 2)))
        self.first = slots.reshape(2048, reach + 2)

    @staticmethod
    def syndrome(x: np.ndarray) -> np.ndarray:
        x = x.copy()
        for i in range(BLOCK - 1, 10, -1):
            x ^= np.where(x >> i & 1, GOLAY << (i - 11), 0)
        return x

    def nearest(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest anchor of each fingerprint, and the syndromes of both blocks."""
        mask = (1 << BLOCK) - 1
        low, high = prints & mask, prints >> BLOCK & mask
        s, t = self.syndrome(low), self.syndrome(high)
        return (low ^ self.leaders[s]) | (high ^ self.leaders[t]) << BLOCK, s, t

    def visits(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``prints`` and the anchors that they visit, the nearest included."""
        home, s, t = self.nearest(prints)
        rows, anchors = [], []
        for extra in range(self.reach + 1):
            i, low = _spread(self.first[s, extra], self.first[s, extra + 1])
            j, high = _spread(self.first[t[i], 0], self.first[t[i], self.reach - extra + 1])
            rows.append(i[j])
            anchors.append(home[i[j]] ^ self.steps[low[j]] ^ self.steps[high] << BLOCK)
        return np.concatenate(rows), np.concatenate(anchors)


def _spread(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every index from start to end of each row, with the number of its row."""
    n = end - start
    rows = np.repeat(np.arange(len(n)), n)
    return rows, np.arange(len(rows)) - np.repeat(np.cumsum(n) - n, n) + start[rows]


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle: int = 3) -> DataFrame:
    """(doc_id, print) for every row of ``docs``; the 64 bits are a signed bigint."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = np.fromiter((fingerprint(t, shingle) for t in batch.column(1).to_pylist()),
                             dtype=np.uint64, count=batch.num_rows)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "print"])

    rows = docs.select(docs[id_column].cast("bigint").alias("doc_id"), text_bytes(docs, text_column).alias("text"))
    return map_batches(rows, run, "doc_id bigint, print bigint")


def linked_prints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs of distinct fingerprints (a, b) that differ in 1 to ``max_bits`` bits."""
    cover = Cover(max_bits)

    def at_home(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = batch.column(0).to_numpy(zero_copy_only=False)
        return pa.RecordBatch.from_arrays([pa.array(cover.nearest(own)[0]), pa.array(own)], ["anchor", "a"])

    def visiting(batches):
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False)
            for i in range(0, len(own), 2048):
                rows, anchors = cover.visits(own[i:i + 2048])
                yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(own[i:i + 2048][rows])], ["anchor", "b"])

    homes = map_batches(prints, at_home, "anchor bigint, a bigint")
    visits = prints.mapInArrow(visiting, "anchor bigint, b bigint")
    return (homes.join(shuffled(visits), "anchor")
            .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
            .select("a", "b"))


def simhash_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Near-duplicate groups: (doc_id, fingerprint, component_id), one row per input row.

    Two documents are linked if their SimHash fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest doc_id that links reach.
    Equal fingerprints are one node, so copies are never paired with each other.
    A null or empty text has fingerprint zero and links like any other. Rows that
    repeat an id stay apart rows; a null id never becomes a component id unless
    the whole group has none. Other columns of ``docs`` are not read. No rows
    give no rows.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    own = scratch.write(fingerprints(docs, id_column, text_column, shingle))
    nodes = own.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    links = linked_prints(nodes.select("print"), max_bits)
    roots = scratch.write(components(links, scratch))
    group = F.coalesce("root", "print")
    nodes = nodes.join(shuffled(roots), nodes["print"] == roots["node"], "left").withColumn("group", group)
    least = nodes.groupBy("group").agg(F.min("first_id").alias("component_id"))
    labels = nodes.select("print", "group").join(shuffled(least), "group").select("print", "component_id")
    return own.join(shuffled(labels), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
