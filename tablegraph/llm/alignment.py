"""Where the tokens of two tokenizers end together in the same text."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from .byte_bpe import ByteEncoder, definition_ranks
from .common import Scratch, slices, text_bytes

ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, links array<bigint>, groups string"
LANE = 256  # tokens of A that one pair of pointers passes


def shared_ends(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the A and B tokens that end at the same byte, in order.

    ``ends_a`` and ``ends_b`` are the rising end offsets in the joined texts of a
    batch, ``starts`` the first A token of each text that has any. One pointer into A
    and one into B stand for each text, and all pairs of pointers advance in the same
    NumPy step: the one whose token ends first moves on, or both if they end together,
    which is a link and a cut. Texts that are done leave the vectors. A long text is
    dealt to several pairs, so the number of steps has a bound.
    """
    stops = np.r_[starts[1:], len(ends_a)]
    lanes = -(-(stops - starts) // LANE)
    i = np.repeat(starts - LANE * np.r_[0, np.cumsum(lanes)[:-1]], lanes) + LANE * np.arange(lanes.sum())
    stop = np.minimum(i + LANE, np.repeat(stops, lanes))
    j = np.searchsorted(ends_b, np.r_[0, ends_a][i], side="right")
    found = []
    while len(i):
        a, b = ends_a[i], ends_b[j]
        both = a == b
        found.append((i[both], j[both]))
        i, j = i + (a <= b), j + (b <= a)
        going = i < stop
        if not going.all():
            i, j, stop = i[going], j[going], stop[going]
    linked_a, linked_b = (np.concatenate(side) for side in zip(*found)) if found else (np.empty(0, int), np.empty(0, int))
    order = np.argsort(linked_a)
    return linked_a[order], linked_b[order]


class Aligner:
    """Encodes texts with both tokenizers and aligns the tokens by their bytes."""

    def __init__(self, definition: bytes, model: bytes):
        ranks = definition_ranks(definition)
        self.encode_a = ByteEncoder(ranks)
        self.encode_b = SentencePieceProcessor(model_proto=model)
        pieces = self.encode_b.id_to_piece(list(range(self.encode_b.get_piece_size())))
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.encode_b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.lengths_a, self.lengths_b = (np.fromiter(map(len, t), np.int64) for t in (self.bytes_a, self.bytes_b))
        #: ids as text, each followed by a comma, by the bar between A and B, or by the semicolon between groups
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(max(len(self.bytes_a), len(self.bytes_b)))]

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of A and B; none if either doesn't give back a space and the text."""
        if text:
            whole = f" {text}"
            a, b = self.encode_a(whole), np.array(self.encode_b.encode(text, num_threads=1), dtype=np.int64)
            if all(b"".join(map(known.__getitem__, ids.tolist())) == whole.encode()
                   for ids, known in ((a, self.bytes_a), (b, self.bytes_b))):
                return a.astype(np.int64), b
        return np.empty(0, np.int64), np.empty(0, np.int64)

    def align(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, pa.Array, list[str]]:
        """Number of A and B tokens, links and written groups of each text."""
        of_a, of_b = zip(*map(self.tokens, texts))
        n_a, n_b = (np.fromiter(map(len, ids), np.int64) for ids in (of_a, of_b))
        a, b = np.concatenate(of_a), np.concatenate(of_b)
        starts = np.r_[0, np.cumsum(n_a)]
        i, j = shared_ends(np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b]), starts[:-1][n_a > 0])
        offsets = np.searchsorted(i, starts)
        links = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(a[i] << 32 | b[j]))
        # each group is written as its A tokens, then its B tokens
        places_a = np.arange(len(a)) + np.r_[0, j + 1][np.searchsorted(i, np.arange(len(a)))]
        places_b = np.arange(len(b)) + (i + 1)[np.searchsorted(j, np.arange(len(b)))]
        size, codes = len(self.written) // 3, np.empty(len(a) + len(b), np.int64)
        codes[places_a], codes[places_b] = a, b
        codes[places_a[i]] += size
        codes[places_b[j]] += 2 * size
        ends = np.r_[0, np.cumsum(n_a + n_b)].tolist()
        groups = ["".join(map(self.written.__getitem__, codes[x:y].tolist()))[:-1] for x, y in zip(ends, ends[1:])]
        return n_a, n_b, links, groups


@lru_cache(maxsize=1)
def aligner(definition: bytes, model: bytes) -> Aligner:
    """The aligner of this Python worker, kept from task to task."""
    return Aligner(definition, model)


def align(docs: DataFrame, definition_file: str, model_file: str, id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """(doc_id, n_a, n_b, links, groups), one row per row of ``docs``.

    Tokenizer A is a byte-level BPE definition in JSON and encodes a space and the
    text; B is a SentencePiece model, which adds the space itself. Neither adds special
    tokens, and their strings inside a text are plain text. Where a token of A and
    one of B end at the same byte, the two are linked and the text is cut. ``links``
    holds each linked pair as A's id times 2**32 plus B's id. ``groups`` lists the tokens
    between the cuts, as in ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and those that a tokenizer doesn't give back whole, have no
    tokens. Repeated rows and ids stay rows of their own, a null id stays null, and other
    columns are not read. An empty table gives no rows.
    """
    context = docs.sparkSession.sparkContext
    files = []
    for path in (definition_file, model_file):
        with open(path, "rb") as file:
            files.append(context.broadcast(file.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(*(file.value for file in files))
        for batch in slices(batches, 200):
            if batch.num_rows:
                texts = [text.decode(errors="replace") for text in batch.column(1).to_pylist()]
                n_a, n_b, links, groups = both.align(texts)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_a), pa.array(n_b), links, pa.array(groups)],
                                                 ["doc_id", "n_a", "n_b", "links", "groups"])

    rows = docs.select(docs[id_column].cast("bigint").alias("doc_id"), text_bytes(docs, text_column).alias("text"))
    return rows.mapInArrow(run, ALIGNED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """(pair, n, best): links of each pair in all texts, and whether no other pair of its B id has more."""
    pairs = aligned.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    most = pairs.groupBy(F.expr("pair & 4294967295").alias("b")).agg(F.max("n").alias("most"))
    return pairs.join(most, F.expr("pair & 4294967295") == F.col("b")).select(
        "pair", "n", (F.col("n") == F.col("most")).alias("best"))


def weigh_links(aligned: DataFrame, most_sent: int = 1_000_000) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of ``links``.

    A pair's count is the number of its links in all texts. ``n_best`` is the number of a
    text's links whose pair has the highest count of its B id, ties included, and
    ``count_sum`` the sum of the counts. Texts without links have zeros.

    The counts of the ``most_sent`` most frequent pairs at most are sent to every task. Where
    there are more, the rarer pairs are joined by a shuffle, in which none is frequent.
    """
    scratch = Scratch(aligned.sparkSession, "alignment")
    aligned = scratch.write(aligned, compression="zstd")
    counts = scratch.write(link_counts(aligned))
    n_pairs, frequent = counts.count(), counts
    if n_pairs > most_sent:
        least = counts.agg(F.percentile_approx("n", 1 - most_sent / n_pairs, 100_000)).first()[0]
        frequent = counts.where(F.col("n") > least)
    table = frequent.toArrow().sort_by("pair")
    sent = aligned.sparkSession.sparkContext.broadcast([table.column(c).to_numpy() for c in ("pair", "n", "best")])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = (np.append(column, 0) for column in sent.value)
        for batch in slices(batches, 2000):
            links = batch.column("links")
            offsets, links = links.offsets.to_numpy() - links.offsets[0].as_py(), links.flatten().to_numpy()
            at = np.searchsorted(pairs[:-1], links)
            rare = pairs[at] != links
            at[rare] = len(pairs) - 1
            n_best, count_sum, n_rare = (np.diff(np.r_[0, np.cumsum(x, dtype=np.int64)][offsets]) for x in (best[at], n[at], rare))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(n_best), pa.array(count_sum), pa.ListArray.from_arrays(
                    pa.array(np.r_[0, np.cumsum(n_rare)], pa.int32()), pa.array(links[rare]))],
                [*kept, "n_best", "count_sum", "rare"])

    kept = [c for c in aligned.columns if c != "links"]
    schema = aligned.selectExpr(*kept, "0L n_best", "0L count_sum", "array(0L) rare").schema
    weighed = aligned.mapInArrow(look_up, schema)
    if n_pairs > most_sent:
        weighed = scratch.write(weighed.withColumn("row", F.monotonically_increasing_id()))
        rare = weighed.select("row", F.explode("rare").alias("pair")).join(counts, "pair").groupBy("row").agg(
            F.count_if("best").alias("more_best"), F.sum("n").alias("more"))
        weighed = weighed.join(rare, "row", "left").withColumns({
            "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)),
            "count_sum": F.col("count_sum") + F.coalesce("more", F.lit(0))})
    return weighed.select(*kept, "n_best", "count_sum")
