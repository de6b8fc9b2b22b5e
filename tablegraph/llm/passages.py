"""Passages that recur in several documents, found by MinHash banding of paragraphs."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from .common import Scratch, map_batches, slices, text_bytes
from .components import components

PARAGRAPH = "doc_id bigint, row bigint, start int, n_words int, node bigint"
SHINGLE = 5  # words
BANDS, ROWS = 5, 2
REACH = 6  # a paragraph begins at the least hash among so many words on either side


def mixed(x: np.ndarray, factor: int | np.uint64) -> np.ndarray:
    x = x * np.uint64(factor)
    return x ^ x >> np.uint64(29)


class Paragraphs:
    """Paragraphs of a batch of texts, cut where their own words say so.

    A paragraph begins at a word whose hash, taken with the word before it, is the least
    among those of the ``REACH`` words on either side. So it has 13 words on average, and
    a passage that several texts share is cut alike in each, wherever its lines break and
    whatever stands around it. Paragraphs of fewer than five words, at the ends of a text,
    are left out. ``starts`` are word numbers in the joined texts, and ``nodes`` equal hashes
    for equal paragraphs, A-Z in lower case.
    """

    def __init__(self, texts: list[bytes]):
        words = [text.lower().split() for text in texts]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        hashes = np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, sizes.sum())
        first = np.cumsum(sizes) - sizes
        starts = np.union1d(self.cuts(hashes, sizes), first[sizes > 0])
        n_words = np.diff(np.r_[starts, len(hashes)])
        keep = n_words >= SHINGLE
        self.starts, self.n_words = starts[keep], n_words[keep]
        self.text = np.searchsorted(first + sizes, self.starts, side="right")
        self.places = self.starts - first[self.text]
        inside = self.spread(self.n_words)
        place = np.arange(len(inside)) - np.repeat(np.cumsum(self.n_words) - self.n_words, self.n_words)
        self.nodes = self.reduced(np.add, mixed(mixed(hashes[inside] + place.astype(np.uint64), 0x9E3779B97F4A7C15), 0xBF58476D1CE4E5B9), self.n_words)
        # every run of five words inside a paragraph
        at = self.spread(self.n_words - SHINGLE + 1)
        shingles = np.zeros(len(at), np.uint64)
        for i in range(SHINGLE):
            shingles = mixed(shingles + hashes[at + i], 0x9E3779B97F4A7C15)
        self.shingles = shingles

    @staticmethod
    def cuts(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Numbers of the words where a paragraph begins inside a text."""
        most = np.uint64(np.iinfo(np.uint64).max)
        # texts stand apart, so that none has a part in the cuts of its neighbours
        at = np.arange(len(hashes)) + REACH * np.repeat(np.arange(1, len(sizes) + 1), sizes)
        pairs = np.full(len(hashes) + REACH * (len(sizes) + 1), most)
        pairs[at[1:]] = mixed(mixed(hashes[:-1], 0xBF58476D1CE4E5B9) + hashes[1:], 0x94D049BB133111EB)
        pairs[at[(np.cumsum(sizes) - sizes)[sizes > 0]]] = most
        around = np.lib.stride_tricks.sliding_window_view(np.r_[most, pairs], REACH).min(axis=1)
        before, after = around[at - REACH + 1], around[at + 2]
        return np.flatnonzero((pairs[at] < before) & (pairs[at] <= after))

    def spread(self, sizes: np.ndarray) -> np.ndarray:
        """Word numbers of the first ``sizes`` words of each paragraph."""
        return np.repeat(self.starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())

    @staticmethod
    def reduced(by: np.ufunc, values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return by.reduceat(values, np.cumsum(sizes) - sizes) if len(sizes) else values[:0]

    def bands(self, bands: int = BANDS, rows: int = ROWS, seed: int = 11) -> np.ndarray:
        """MinHash band keys, one row per paragraph; each joins ``rows`` minima under random orders.

        With 5 bands of 2 rows, two paragraphs with a Jaccard similarity of 0.8 share a band
        with probability 0.994, and equal ones always do.
        """
        factors = np.random.default_rng(seed).integers(1, 1 << 63, (bands, rows), dtype=np.uint64) | np.uint64(1)
        keys = np.empty((len(self.nodes), bands), np.uint64)
        for band in range(bands):
            key = np.uint64(band)
            for factor in factors[band]:
                key = mixed(key ^ self.reduced(np.minimum, mixed(self.shingles, factor), self.n_words - SHINGLE + 1), 0x9E3779B97F4A7C15)
            keys[:, band] = key
        return keys.view(np.int64)

    def shingle_bytes(self) -> pa.Array:
        """The shingles of each paragraph, as packed numbers of 32 bits."""
        ends = np.r_[0, np.cumsum(self.n_words - SHINGLE + 1)] * 4
        packed = (self.shingles >> np.uint64(32)).astype(np.uint32)
        return pa.Array.from_buffers(pa.binary(), len(self.nodes), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(packed)])


def shingle_set(packed: bytes) -> np.ndarray:
    return np.unique(np.frombuffer(packed, np.uint32))


def joining_pairs(roots: np.ndarray, sets: list[np.ndarray], first: int, across: bool,
                  similarity: float) -> Iterator[tuple[int, int]]:
    """Index pairs of similar sets that join two groups; ``roots`` are the groups so far.

    Each of the ``first`` sets is compared with all sets after it, or with ``across``
    only with those from position ``first`` on.
    """
    roots, sizes = roots.copy(), np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
    ends = np.cumsum(sizes)
    starts = ends - sizes
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(values), dtype=bool)
    for i in range(first):
        begin = first if across else i + 1
        others = np.flatnonzero(roots[begin:] != roots[i])
        if not len(others):
            continue
        marked[codes[starts[i]:ends[i]]] = True
        both = np.add.reduceat(marked[codes[starts[begin]:]], starts[begin:] - starts[begin], dtype=np.int64)[others]
        marked[codes[starts[i]:ends[i]]] = False
        others += begin
        for j in others[both / (sizes[i] + sizes[others] - both) >= similarity].tolist():
            if roots[i] != roots[j]:
                yield i, j
                roots[roots == roots[j]] = roots[i]


def _rest(grouped: DataFrame, sets: DataFrame, similarity: float, block: int) -> DataFrame:
    """(a, b): links between the groups that a bucket of ``grouped`` (node, band, root) still holds."""
    # the turns have compared both paragraphs of a bucket of two
    main = grouped.groupBy("band", "root").count().groupBy("band").agg(
        F.sum("count").alias("n"), F.max(F.struct("count", "root")).alias("main")).where("n > 2 and main.count < n")
    # blocks of the largest group are numbered after the others
    large, is_main = F.col("n") > block, F.col("root") == F.col("main.root")
    rest = F.when(large, F.ceil((F.col("n") - F.col("main.count")) / block)).otherwise(1)
    others = F.when(large, F.ceil(F.col("main.count") / block)).otherwise(0)
    cells = grouped.join(main, "band").select(
        "node", "band", "root", (large & is_main).alias("apart"), is_main.alias("is_main"), rest.alias("rest"), others.alias("others"))
    place = F.xxhash64("node")
    cells = cells.withColumn("own", F.when(F.col("apart"), F.col("rest") + F.pmod(place, F.greatest("others", F.lit(1))))
                             .otherwise(F.pmod(place, "rest")))
    cells = cells.withColumn("other", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.col("rest") - 1 + F.when(F.col("apart"), 0).otherwise(F.col("others")))))
    cells = cells.select("band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                         F.when(F.col("own") == F.col("other"), F.col("is_main")).otherwise(F.col("own") > F.col("other"))
                         .alias("second"), "node", "root").join(sets, "node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in slices(batches) for row in zip(*(c.to_pylist() for c in batch.columns)))
        for (_, low, high), cell in groupby(rows, itemgetter(0, 1, 2)):
            _, _, _, second, nodes, roots, shingles = zip(*cell)
            found = list(joining_pairs(np.array(roots), list(map(shingle_set, shingles)),
                                       len(nodes) - sum(second), low != high, similarity))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array([nodes[i] for i in side]) for side in zip(*found)], ["a", "b"])

    cells = cells.select("band", "low", "high", "second", "node", "root", "shingles").repartition("band", "low", "high")
    return cells.sortWithinPartitions("band", "low", "high", "second").mapInArrow(compare, "a bigint, b bigint")


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 50,
                      similarity: float = 0.8, turns: int = 3, block: int = 1000) -> DataFrame:
    """(doc_id, start, n_words, component_id, n_copies, removed): paragraphs of passages found in several documents.

    Texts are cut into short paragraphs at places that their words define (``Paragraphs``); ``start``
    is the number of words before one. Two paragraphs match if the Jaccard similarity of their sets
    of five words in a row, A-Z in lower case, is at least ``similarity``. Groups are joined over
    matches; ``component_id`` is the smallest doc_id of the group, and all its paragraphs but the
    first are to be removed. A group counts if it lies in several documents.

    A passage is a stretch of such paragraphs with no more than ``min_words`` / 2 other words between
    two of them. It begins and ends inside a paragraph, so 13 of its words are not seen on average and
    sometimes twice as many; it is returned if two fifths of ``min_words`` are. Of passages with just
    50 words, 95 in 100 are found, and nearly all longer ones; phrases of under 20 words are none.

    Every row of ``docs`` counts as a document of its own, also if it repeats an id; of equal
    paragraphs, the one in the earliest row is the first. Documents without a repeated passage have
    no rows, and so have null and empty texts and an empty table. Other columns are not read.

    Equal paragraphs are compared once. In each of ``turns`` turns, a paragraph is compared with one
    other of each of its buckets, chosen by hash, unless they are in one group already; this joins
    most of a large group at a cost that grows with the number of paragraphs. Then all paragraphs of
    a bucket that are still in different groups are compared, so a match is lost only if no band joins
    its ends. A bucket of more than ``block`` paragraphs is cut into blocks, and every two blocks
    are compared by a task of their own; those within its largest group are not.
    """
    scratch = Scratch(docs.sparkSession, "passages")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = Paragraphs(batch.column(2).to_pylist())
            text = pa.array(found.text)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(text), batch.column(1).take(text), pa.array(found.places.astype(np.int32)),
                 pa.array(found.n_words.astype(np.int32)), pa.array(found.nodes.view(np.int64))],
                ["doc_id", "row", "start", "n_words", "node"])

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()  # equal paragraphs have equal bands, which a task gives once
        for batch in slices(batches):
            found = Paragraphs(batch.column(0).to_pylist())
            nodes, first = np.unique(found.nodes.view(np.int64), return_index=True)
            new = np.fromiter((node not in sent for node in nodes.tolist()), bool, len(nodes))
            if len(sent) > 500_000:
                sent.clear()
            sent.update(nodes[new].tolist())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(nodes[new], BANDS)), pa.array(found.bands()[first[new]].ravel())], ["node", "band"])

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = Paragraphs(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(found.nodes.view(np.int64)), found.shingle_bytes()], ["node", "shingles"])

    rows = docs.select(docs[id_column].cast("bigint").alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                       text_bytes(docs, text_column).alias("text"))
    found = scratch.write(rows.mapInArrow(cut, PARAGRAPH), compression="zstd")
    # the texts are cut again rather than written with their bands, which are larger
    banded, bucket = rows.select("text").mapInArrow(buckets, "node bigint, band bigint"), Window.partitionBy("band")
    crowded = banded.withColumns({"least": F.min("node").over(bucket), "most": F.max("node").over(bucket)})
    crowded = crowded.where("least < most").select("node", "band").distinct()
    crowded = scratch.write(crowded)
    # few paragraphs are near another without being equal; only they are cut again for their words
    sets = rows.select("text").mapInArrow(shingles, "node bigint, shingles binary")
    sets = sets.join(crowded.select("node").distinct(), "node", "left_semi")
    sets = scratch.write(sets.groupBy("node").agg(F.max("shingles").alias("shingles")))

    def similar(batch: pa.RecordBatch) -> pa.RecordBatch:
        def jaccard(x: bytes, y: bytes) -> float:
            x, y = shingle_set(x), shingle_set(y)
            both = len(np.intersect1d(x, y, assume_unique=True))
            return both / (len(x) + len(y) - both)

        near = pa.array([jaccard(x, y) >= similarity for x, y in zip(*(c.to_pylist() for c in batch.columns[2:]))], pa.bool_())
        return pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(near)

    def matches(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
        pairs = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
        return scratch.write(map_batches(pairs.select("a", "b", "set_a", "set_b"), similar, "a bigint, b bigint"))

    links, grouped = None, crowded.withColumn("root", F.col("node"))
    for turn in range(turns):
        centres = grouped.groupBy("band").agg(
            F.min(F.struct(F.xxhash64("band", "node", F.lit(turn)), "node", "root")).alias("centre"))
        centres = centres.select("band", F.col("centre.node").alias("other"), F.col("centre.root").alias("other_root"))
        found_now = matches(grouped.join(centres, "band").where("root <> other_root"))
        links = found_now if links is None else links.union(found_now)
        roots = components(links, scratch)
        grouped = crowded.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    roots = components(links.union(scratch.write(_rest(scratch.write(grouped), sets, similarity, block))), scratch)
    return _passages(found, roots, scratch, min_words)


def _passages(found: DataFrame, roots: DataFrame, scratch: Scratch, min_words: int) -> DataFrame:
    """Paragraphs whose group lies in several documents, where enough of them stand together."""
    copies = found.groupBy("node").agg(F.min("doc_id").alias("id"), F.count("*").alias("n"), F.min("row").alias("first"), F.max("row").alias("last"))
    roots = roots.union(roots.select("root", "root")).distinct()  # the smallest node of a group belongs to it
    copies = copies.join(roots, "node", "left").where("first < last or root is not null").withColumn("root", F.coalesce("root", "node"))
    copies = scratch.write(copies)
    groups = copies.groupBy("root").agg(F.min("id").alias("component_id"), F.sum("n").alias("n_copies"),
                                        F.min("first").alias("first"), F.max("last").alias("last")).where("first < last")
    nodes = copies.select("node", "root").join(groups.drop("last"), "root")
    shared = found.select("doc_id", "row", "start", "n_words", "node").join(nodes, "node").drop("node")
    in_order = Window.partitionBy("row").orderBy("start")
    apart = F.col("start") - F.lag(F.col("start") + F.col("n_words")).over(in_order) > min_words / 2
    shared = shared.withColumn("passage", F.sum(F.coalesce(apart, F.lit(False)).cast("int")).over(
        in_order.rowsBetween(Window.unboundedPreceding, 0)))
    seen = F.sum("n_words").over(Window.partitionBy("row", "passage"))
    earlier = F.lag("start").over(Window.partitionBy("row", "root").orderBy("start")).isNotNull()
    shared = shared.withColumn("removed", (F.col("row") > F.col("first")) | earlier)
    return shared.withColumn("seen", seen).where(F.col("seen") >= 0.4 * min_words).select(
        "doc_id", "start", "n_words", "component_id", "n_copies", "removed")
