"""Near-duplicate embeddings by cross-polytope hashing with several probes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from .common import Scratch
from .components import Forest, components


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the row length is a power of two."""
    n, d = x.shape
    span = 1
    while span < d:
        pairs = x.reshape(n, -1, 2, span)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, d)
        span *= 2
    return x


class CrossPolytope:
    """Buckets of unit vectors: the nearest corners of randomly turned cross-polytopes.

    A turn is three rounds of random signs and a Hadamard transform. A bucket of one
    table joins the corners of ``parts`` turns. A vector goes to the ``probes``
    likeliest buckets of each table, so two near vectors meet even if some of their
    largest coordinates swap places.
    """

    def __init__(self, dimensions: int, tables: int = 6, parts: int = 2, probes: int = 3, seed: int = 7):
        self.size = max(2, 1 << (dimensions - 1).bit_length())
        self.tables, self.parts, self.probes = tables, parts, probes
        signs = np.random.default_rng(seed).integers(0, 2, (tables, parts, 3, self.size)) * 2.0 - 1
        self.signs = signs.astype(np.float32)

    def buckets(self, x: np.ndarray) -> np.ndarray:
        """Bucket numbers of each row, ``tables * probes`` of them, different within a row."""
        padded = np.zeros((len(x), self.size), dtype=np.float32)
        padded[:, :x.shape[1]] = x
        found = []
        for table in range(self.tables):
            codes, losses = np.zeros((len(x), 1), dtype=np.int64), np.zeros((len(x), 1), dtype=np.float32)
            for part in range(self.parts):
                turned = padded
                for signs in self.signs[table, part]:
                    turned = hadamard(turned * signs) / np.float32(self.size ** 0.5)
                ends = np.abs(turned)
                near = np.argsort(-ends, axis=1, kind="stable")[:, :self.probes]
                height = np.take_along_axis(ends, near, 1)
                corner = 2 * near + (np.take_along_axis(turned, near, 1) < 0)
                codes = (codes[:, :, None] * 2 * self.size + corner[:, None, :]).reshape(len(x), -1)
                losses = (losses[:, :, None] + (height[:, :1] - height)[:, None, :]).reshape(len(x), -1)
                best = np.argsort(losses, axis=1, kind="stable")[:, :self.probes]
                codes, losses = np.take_along_axis(codes, best, 1), np.take_along_axis(losses, best, 1)
            found.append(codes * self.tables + table)
        return np.concatenate(found, axis=1)


def _unit_rows(values: pa.Array) -> list[np.ndarray | None]:
    """Each vector at length one in double precision; None if it has no direction."""
    found = []
    for x in values:
        x = None if not x.is_valid or not len(x.values) or x.values.null_count else np.asarray(x.values, dtype=np.float64)
        # by its largest component first, so that squares neither vanish nor overflow
        top = 0.0 if x is None or not np.isfinite(x).all() else np.abs(x).max()
        found.append(x / top / np.linalg.norm(x / top) if top else None)
    return found


def _links(vectors: np.ndarray, buckets: np.ndarray, here: int, split: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs that are near each other and have ``here`` as their first common bucket.

    With ``split`` above 0, only pairs across that position are compared.
    """
    one, other = (slice(0, split), slice(split, None)) if split else (slice(None), slice(None))
    a, b = np.nonzero(vectors[one] @ vectors[other].T >= least)
    if split:
        b = b + split
    else:
        a, b = a[a < b], b[a < b]
    first = np.ones(len(a), dtype=bool)
    for i in range(0, len(a), 20_000):
        x, y = buckets[a[i:i + 20_000]], buckets[b[i:i + 20_000]]
        common = (x[:, :, None] == y[:, None, :]).any(axis=2)
        first[i:i + 20_000] = np.where(common, x, np.iinfo(np.int64).max).min(axis=1) == here
    return a[first], b[first]


def near_vectors(vectors: DataFrame, least_cosine: float = 0.93, block: int = 1000) -> DataFrame:
    """(vec_id, n_links, component_id, kept): near-duplicates among vectors of one label.

    Two vectors are linked if their cosine, in double precision, is at least
    ``least_cosine``. ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest vec_id that links reach, and ``kept`` tells
    whether that is the vector itself. Candidates come from cross-polytope buckets;
    each is verified, and counted in the first bucket that both vectors share.

    Equal vectors are one candidate with a count. A bucket of more than ``block``
    vectors is cut into blocks, and every two blocks are compared by a task of
    their own, so no bucket is left out or held whole. Vectors that are null,
    empty, zero or hold null or non-finite components, and those without a label,
    link with nothing. Rows that repeat an id stay rows of their own. Other columns
    are not read; an empty table gives no rows.
    """
    scratch = Scratch(vectors.sparkSession, "embeddings")

    def key(batch: pa.RecordBatch) -> list[bytes | None]:
        units = _unit_rows(batch.column(1))
        return [None if u is None or label is None else xxh3_128_digest(f"{label}:".encode() + u.round(12).tobytes())
                for u, label in zip(units, batch.column(2).to_pylist())]

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(key(batch), pa.binary())],
                                             ["vec_id", "embedding", "label", "key"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns: dict[int, CrossPolytope] = {}
        for batch in batches:
            units = _unit_rows(batch.column(3))
            sizes = np.array([len(u) for u in units])
            buckets: list = [None] * len(units)
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                turn = turns.setdefault(size, CrossPolytope(size))
                codes = turn.buckets(np.stack([units[i] for i in rows]).astype(np.float32))
                for i, row in zip(rows.tolist(), codes):
                    # a bucket holds one label and one length
                    salt = np.int64(xxh3_64_intdigest(f"{batch.column(4)[i]}:{size}".encode()) >> 2)
                    buckets[i] = row ^ salt
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(units, pa.list_(pa.float64())), pa.array(buckets, pa.list_(pa.int64()))],
                ["node", "first_id", "copies", "unit", "buckets"])

    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
                          F.col("label").cast("string").alias("label"))
    rows = scratch.write(rows.mapInArrow(keyed, "vec_id bigint, embedding array<double>, label string, key binary"))
    different = rows.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"),
        F.first("embedding").alias("embedding"), F.first("label").alias("label"))
    numbered = scratch.write(different.withColumn("node", F.monotonically_increasing_id()))
    nodes = scratch.write(numbered.select("node", "first_id", "copies", "embedding", "label").mapInArrow(
        hashed, "node bigint, first_id bigint, copies bigint, unit array<double>, buckets array<bigint>"))

    placed = nodes.select("node", F.explode("buckets").alias("bucket"))
    sizes = placed.groupBy("bucket").count().where(F.col("count") > 1).select(
        "bucket", F.ceil(F.col("count") / block).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), "blocks")
    cells = (placed.join(sizes, "bucket").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("node", "bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     (F.col("own") > F.col("other")).alias("second")))
    cells = cells.join(nodes.drop("first_id"), "node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left: list[pa.RecordBatch] = []

        def links(cell: pa.RecordBatch | pa.Table) -> list[tuple[int, int, int]]:
            node, copies = (np.asarray(cell.column(c)) for c in ("node", "copies"))
            unit = np.stack(cell.column("unit").to_pylist())
            buckets = np.stack(cell.column("buckets").to_pylist())
            low, high = cell.column("low")[0].as_py(), cell.column("high")[0].as_py()
            split = int((~np.asarray(cell.column("second"))).sum()) if low != high else 0
            if len(node) < 2 or low != high and split in (0, len(node)):
                return []
            a, b = _links(unit, buckets, cell.column("bucket")[0].as_py(), split, least_cosine)
            count = np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
            forest = Forest()
            for x, y in zip(node[a].tolist(), node[b].tolist()):
                forest.join(x, y)
            return [(n, int(c), forest.root(n)) for n, c in zip(node.tolist(), count.tolist()) if c]

        def result(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
            columns = list(zip(*found)) or [()] * 3
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["node", "links", "near"])

        for batch in batches:
            table = pa.Table.from_batches([*left, batch]).combine_chunks()
            cell = np.stack([np.asarray(table.column(c)) for c in ("bucket", "low", "high")])
            edges = np.r_[0, np.flatnonzero((cell[:, 1:] != cell[:, :-1]).any(axis=0)) + 1, table.num_rows]
            yield result([x for i, j in zip(edges[:-2].tolist(), edges[1:-1].tolist()) if j - i > 1
                          for x in links(table.slice(i, j - i).combine_chunks())])
            left = table.slice(edges[-2]).to_batches()
        if left:
            yield result(links(pa.Table.from_batches(left).combine_chunks()))

    found = scratch.write(cells.repartition("bucket", "low", "high")
                          .sortWithinPartitions("bucket", "low", "high", "second")
                          .mapInArrow(compare, "node bigint, links bigint, near bigint"))
    roots = components(found.select("node", "near"), scratch)
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = (numbered.select("key", "node", "first_id", "copies").join(roots, "node", "left")
              .join(counts, "node", "left").withColumn("root", F.coalesce("root", "node")))
    least = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = groups.join(least, "root").select(
        "key", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "key").join(groups, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))
