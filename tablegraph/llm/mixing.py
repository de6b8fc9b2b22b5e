"""Mix sources to target weights on a low-discrepancy schedule of equal blocks."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import WORD, Scratch, free_name

GOLDEN = 2654435769  # 2**32 divided by the golden ratio


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, repeats: int) -> DataFrame:
    """Words to take from each source, added to (source, source_size) as ``target``.

    Sources in code-point order, null last, get the weights in turn. No target
    passes ``repeats`` times its source's size; what is cut off is shared among
    the others by weight until none is above. One pass over the sources by
    rising limit per weight finds where that ends.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * repeats
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) * share - F.coalesce(F.sum(limit).over(before), F.lit(0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = (sources.withColumn("weight", weight)
             .withColumn("level", left / weight_left)
             .withColumn("open", limit / F.col("weight") >= F.col("level")))
    final = F.min(F.when(F.col("open"), F.struct(limit / F.col("weight"), "level"))).over(every)["level"]
    return level.withColumn("target", F.least(limit.cast("double"), F.coalesce(final * F.col("weight"), limit))).select(
        "source", "source_size", "target")


def running_sum(rows: DataFrame, group: list[str], part: str, order: list[str], value: Column) -> DataFrame:
    """Adds ``before``: the sum of ``value`` over earlier rows of the group.

    ``part`` numbers consecutive stretches of a group's order. Stretches are summed
    first and then the rows inside each, so that a group of any size is spread over
    many tasks.
    """
    keys = [*group, part]
    sums = rows.groupBy(*keys).agg(F.sum(value).alias("part_sum"))
    earlier = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("part_before", F.coalesce(F.sum("part_sum").over(earlier), F.lit(0))).drop("part_sum")
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("inside", F.coalesce(F.sum(value).over(inside), F.lit(0))).join(sums, keys)
            .withColumn("before", F.col("inside") + F.col("part_before")).drop("inside", "part_before", part))


class Mix:
    """A mix of documents in which each source has its target number of words.

    A source's documents are shuffled by hash, once for each time they may be
    used, laid end to end and cut into blocks of equal length. Point i of the golden-ratio
    sequence falls into one source's interval of the cumulative targets, and the k-th
    point of a source takes its k-th block, so every stretch of the schedule is close to the
    target weights, and so is the whole: each source comes within a few blocks of its target.

    A block has at most ``block`` words, and fewer if the schedule would have under
    ``least_slots`` slots, so that small tables are mixed as evenly as large ones.

    Null and empty texts have size 0 and are never taken; documents without a
    source form one source. Rows that are repeated are documents of their own.
    Hashes cover id and text, so a rerun gives the same mix. Other columns are not
    read, except that ``documents`` returns them. An empty table gives an empty mix.
    """

    def __init__(self, docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, repeats: int = 2,
                 block: int = 1024, least_slots: int = 65536, keep_rows: bool = False):
        self.scratch = Scratch(docs.sparkSession, "mixing")
        self.spark, self.repeats = docs.sparkSession, repeats
        self.docs = None
        self.row = free_name(docs, "mix_row")
        numbered = docs.withColumn(self.row, F.monotonically_increasing_id())
        if keep_rows:
            self.columns = docs.columns
            self.docs = numbered = self.scratch.write(numbered)
        text = F.coalesce("text", F.lit(""))
        self.sizes = self.scratch.write(numbered.select(
            F.col(self.row).alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"),
            F.col("source").cast("string").alias("source"), F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("size"),
            F.xxhash64("doc_id", text).alias("key")))
        sources = self.sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        targets = source_targets(sources, weights, share, repeats)
        ends = F.sum("target").over(Window.orderBy(F.col("source").asc_nulls_last()))
        self.sources = self.scratch.write(
            targets.withColumn("end", ends).withColumn("start", F.col("end") - F.col("target"))
            .withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))))
        self.total = self.sources.agg(F.sum("target")).first()[0] or 0.0
        self.block = min(block, max(1, int(self.total / least_slots)))
        self.slots = self.scratch.write(self.schedule_slots())

    def pieces(self) -> DataFrame:
        """(row, source number, turn, block, first, words): which words of a document a block takes."""
        rows = self.sizes.where("size > 0")
        parts = max(1, rows.count() // 5000)
        # a source gives as many blocks as the schedule has slots for it
        given = self.slots.groupBy("number").agg((F.count("*") * self.block).alias("words"))
        number = self.sources.join(given, "number").select(
            "source", "source_size", F.least("words", F.col("source_size") * self.repeats).alias("words"), "number")
        rows = rows.join(number, rows["source"].eqNullSafe(number["source"])).where("words > 0").select(
            "row", "size", "key", "source_size", "words", "number",
            F.explode(F.sequence(F.lit(0), F.lit(self.repeats - 1))).alias("turn"))
        # a document's place in the shuffle of this turn; equal rows keep apart by their number
        rows = rows.where(F.col("turn") * F.col("source_size") < F.col("words"))
        rows = rows.withColumn("place", F.xxhash64("key", "turn"))
        rows = rows.withColumn("part", F.floor((F.col("place") / 2.0 ** 64 + 0.5) * parts))
        rows = running_sum(rows, ["number", "turn"], "part", ["place", "row"], F.col("size"))
        start = F.col("before") + F.col("turn") * F.col("source_size")
        rows = rows.withColumn("start", start).withColumn("end", F.least(start + F.col("size"), "words"))
        rows = rows.where("start < end").withColumn("block", F.explode(F.sequence(
            F.floor(F.col("start") / self.block), F.floor((F.col("end") - 1) / self.block))))
        first = F.greatest("start", F.col("block") * self.block)
        return rows.select("row", "number", "turn", "block", (first - F.col("start")).alias("first"),
                           (F.least("end", (F.col("block") + 1) * self.block) - first).alias("words"))

    def schedule_slots(self) -> DataFrame:
        """(number, block, slot): the place of each source's k-th block in the schedule."""
        cells, total = 1024, self.total
        points = self.spark.range(ceil(total / self.block)).select(
            F.col("id").alias("slot"), (F.col("id") % 2 ** 31 * GOLDEN % 2 ** 32 / 2.0 ** 32 * total).alias("point"))
        width = (total or 1.0) / cells
        spans = self.sources.where("target > 0").select("number", "start", "end", F.explode(F.sequence(
            F.floor(F.col("start") / width), F.floor(F.col("end") / width))).alias("cell"))
        points = points.withColumn("cell", F.floor(F.col("point") / width)).join(spans, "cell").where(
            "point >= start and point < end")
        points = points.select("number", "slot", F.floor(F.col("slot") / 4096).alias("part"))
        return running_sum(points, ["number"], "part", ["slot"], F.lit(1)).withColumnRenamed("before", "block")

    def schedule(self) -> DataFrame:
        """(slot, row, turn, first, words): the mix, in order of ``slot``."""
        return self.pieces().join(self.slots, ["number", "block"]).select(
            "slot", "row", "turn", "first", "words")

    def totals(self) -> DataFrame:
        """(doc_id, source, size, source_size, target, taken), one row per document."""
        taken = self.schedule().groupBy("row").agg(F.sum("words").alias("taken"))
        sources = self.sources.select("source", "source_size", "target")
        return (self.sizes.join(sources, self.sizes["source"].eqNullSafe(sources["source"])).drop(sources["source"])
                .join(taken, "row", "left")
                .select("doc_id", "source", "size", "source_size", "target",
                        F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken")))

    def documents(self) -> DataFrame:
        """The mixed documents, with the columns of the input: one row for each time a document is taken.

        Needs ``keep_rows``. A document at the end of its source's share keeps only
        the words that are taken, joined by single spaces.
        """
        names = [free_name(self.docs, name) for name in ("mix_taken", "mix_size")]
        n_taken, size = map(F.col, names)
        taken = self.schedule().groupBy("row", "turn").agg(F.sum("words").alias("taken"))
        taken = taken.join(self.sizes.select("row", "size"), "row").select("row", "taken", "size").toDF(self.row, *names)
        words = F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), 1, n_taken.cast("int"))
        text = F.when(n_taken == size, F.col("text")).otherwise(F.array_join(words, " "))
        mixed = self.docs.join(taken, self.row).withColumn("text", text)
        if "n_chars" in self.columns:
            mixed = mixed.withColumn("n_chars", F.length("text").cast(self.docs.schema["n_chars"].dataType))
        return mixed.select(*self.columns)
