"""Choose documents that read like a target set, by importance resampling."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from .common import Scratch, map_batches, slices, text_bytes

BITS = 16


def features(text: bytes, size: int = 4) -> np.ndarray:
    """Hash bucket of every run of ``size`` bytes, white space as one kind; shorter texts are one run."""
    codes = np.frombuffer(b" ".join(text.split()), dtype=np.uint8).astype(np.uint32)
    grams = np.zeros(max(len(codes) - size + 1, min(len(codes), 1)), dtype=np.uint32)
    for i in range(min(size, len(codes))):
        grams = (grams << np.uint32(8)) | codes[i:i + len(grams)]
    return (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)


def threshold(rows: DataFrame, column: str, k: int, few: int = 20_000) -> float:
    """The k-th largest value: quantiles narrow the range until few values are left to sort."""
    low, high, above = -np.inf, np.inf, 0
    while True:
        inside = rows.where((F.col(column) > low) & (F.col(column) <= high))
        n = inside.count()
        if n <= few:
            values = sorted((r[0] for r in inside.select(column).collect()), reverse=True)
            return values[min(k - above, n) - 1] if values and k > above else high
        share = 1 - (k - above) / n
        ends = inside.agg(F.percentile_approx(column, [max(share - 0.01, 0.0), min(share + 0.01, 1.0)], 1000)).first()[0]
        counts = inside.agg(F.count_if(F.col(column) > ends[0]), F.count_if(F.col(column) > ends[1])).first()
        new_low = ends[0] if above + counts[0] >= k else low
        new_high = ends[1] if above + counts[1] < k else high
        if (new_low, new_high) == (low, high) or new_low == new_high:
            return new_high  # all that is left has one value
        above += counts[1] if new_high != high else 0
        low, high = new_low, new_high


def resample(docs: DataFrame, target_ids: DataFrame, share: float, id_column: str = "doc_id", text_column: str = "text",
             most_targets: int = 20_000, seed: int = 5) -> DataFrame:
    """(doc_id, log_weight, kept): a sample of ``docs`` distributed like the target documents.

    ``target_ids`` has one column of ids of documents with the wanted style; at most
    ``most_targets`` of them are used, chosen by hash. Two generative models give each
    hashed run of four bytes its probability: one counted on the target documents, one
    on all documents. ``log_weight`` is the log of a text's probability under the
    first over that under the second. The ``share`` of documents with the largest sum
    of log weight and Gumbel noise is kept, which is a draw without replacement in
    proportion to the weights. The noise depends on id and text, so reruns agree.

    Null and empty texts weigh nothing and are never kept. Rows of equal id and text
    share their noise and fate, so ties at the limit are kept together. Null ids are
    scored, but are never targets. Other columns are not read. Without target
    documents every weight is equal. An empty table gives no rows.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "resampling")
    ids = target_ids.toDF("id").where("id is not null").distinct().orderBy(F.xxhash64("id")).limit(most_targets)
    chosen = spark.sparkContext.broadcast({r.id for r in ids.collect()})
    rows = docs.select(docs[id_column].cast("bigint").alias("doc_id"), text_bytes(docs, text_column).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << BITS), dtype=np.int64)
        for batch in slices(batches):
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                found, n = np.unique(features(text), return_counts=True)
                total[0, found] += n
                if doc_id in chosen.value:
                    total[1, found] += n
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(1 << BITS)), *map(pa.array, total)], ["bucket", "n", "target"])

    counts = rows.mapInArrow(count, "bucket bigint, n bigint, target bigint").groupBy("bucket").agg(
        F.sum("n").alias("n"), F.sum("target").alias("target")).toPandas().set_index("bucket")
    counts = counts.reindex(range(1 << BITS), fill_value=0)
    raw, target = (counts[c].to_numpy(dtype=np.float64) for c in ("n", "target"))
    # the target model leans on the raw one where it has seen little
    prior = (raw + 0.1) / (raw + 0.1).sum()
    strength = 1 << BITS
    ratio = np.log((target + strength * prior) / (target.sum() + strength) / prior).astype(np.float32)
    table = spark.sparkContext.broadcast(ratio)

    def weigh(batch: pa.RecordBatch) -> pa.RecordBatch:
        weights, keys = [], []
        for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
            found = features(text)
            weight = float(table.value[found].sum(dtype=np.float64)) if len(found) else None
            noise = (xxh3_64_intdigest(b"%d:" % (-1 if doc_id is None else doc_id) + text, seed) + 0.5) / 2.0 ** 64
            weights.append(weight)
            keys.append(None if weight is None else weight - np.log(-np.log(min(noise, 1 - 2.0 ** -53))))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(weights, pa.float64()), pa.array(keys, pa.float64())],
                                          ["doc_id", "log_weight", "key"])

    weighed = scratch.write(map_batches(rows, weigh, "doc_id bigint, log_weight double, key double"))
    least = threshold(weighed, "key", round(share * weighed.count()))
    return weighed.select("doc_id", "log_weight", F.coalesce(F.col("key") >= float(least), F.lit(False)).alias("kept"))
