"""Secrets in texts: known forms, and strings that pass for random data.

Everything here is a DataFrame expression; no text leaves the JVM.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import Scratch

#: Known forms in the order in which they are listed: pattern, and the fewest characters
#: of the whole match (of the assigned value for ``assign``).
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: A known form, or a run of 20 or more characters that may be encoded data. A run that ends in the
#: name of an assigned value is left to that form.
LONG = r"[A-Za-z0-9+/_-]{20,}"
ENCODED = (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]+"
           r"|(?<![A-Za-z0-9+/_-])" + LONG + r"+(?!(?<=(?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=])")

#: Alphabets that an encoded string is held against, narrowest first: a form that only its strings
#: have, and the symbols in order of value.
ENCODINGS = {
    "hex": ("^[0-9a-f]+$", string.digits + "abcdef"),
    "HEX": ("^[0-9A-F]+$", string.digits + "ABCDEF"),
    "small": ("^[a-z]+$", string.ascii_lowercase),
    "capital": ("^[A-Z]+$", string.ascii_uppercase),
    "letters": ("^[A-Za-z]+$", string.ascii_letters),
    "base32": ("^[A-Z2-7]+$", string.ascii_uppercase + "234567"),
    "base36": ("^[0-9a-z]+$", string.digits + string.ascii_lowercase),
    "BASE36": ("^[0-9A-Z]+$", string.digits + string.ascii_uppercase),
    "base64": ("", string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"),
}
CLASSES = ("[A-Z]", "[a-z]", "[^A-Za-z]")
#: Chance that the next character of an ordinary string is of another class than the last one
#: (capitals, small letters, digits, others).
CHANGE = 0.2
MARK = "[secret]"


def in_blocks(items: Column) -> Column:
    """An array cut into blocks, as many as each has items.

    A step that copies what is done so far costs the square of a whole array, but little in blocks.
    ``items`` should be a column, since it is read once a block.
    """
    width = F.ceil(F.sqrt(F.size(items))).cast("int")
    blocks = F.transform(F.sequence(F.lit(1), F.size(items), width), lambda at: F.slice(items, at, width))
    return F.when(F.size(items) > 0, blocks)


def places(found: Column) -> Column:
    """(start, end, hit) of every match, in code points, from its ``gap`` to the match before it and its ``hit``."""
    spans = "array<struct<start:int,end:int,hit:string>>"

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        end = start + F.length(x["hit"])
        return F.struct(end.alias("at"), F.array_append(
            done["spans"], F.struct(start.alias("start"), end.alias("end"), x["hit"].alias("hit"))).alias("spans"))

    def empty(at: Column) -> Column:
        return F.struct(at.alias("at"), F.array().cast(spans).alias("spans"))

    blocks = F.aggregate(in_blocks(found), F.array(empty(F.lit(0))), lambda done, block: F.array_append(
        done, F.aggregate(block, empty(F.element_at(done, -1)["at"]), add)))
    return F.coalesce(F.flatten(F.transform(blocks, lambda block: block["spans"])), F.array().cast(spans))


def _encoding(hit: Column, value) -> Column:
    """A constant of the narrowest encoding that the string can have, from its name and symbols."""
    *others, widest = ENCODINGS
    chosen = F.lit(value(widest, ENCODINGS[widest][1]))
    for name in reversed(others):
        form, symbols = ENCODINGS[name]
        chosen = F.when(hit.rlike(form), value(name, symbols)).otherwise(chosen)
    return chosen


def letter_pairs(docs: DataFrame, text_column: str = "text") -> list[float]:
    """Bits that each letter takes after each other one in the words of all texts.

    Entry 26 * a + b is for letter b after letter a, from the number of different words that
    have the pair. Longer words are left out, since they may be the strings in question.
    """
    # explode would have the words looked up twice, once to leave out texts without any
    words = docs.select(F.explode_outer(F.regexp_extract_all(F.lower(F.coalesce(text_column, F.lit(""))), F.lit("[a-z]{2,}"), F.lit(0))).alias("word"))
    words = words.where(F.length("word") < 20).distinct()
    pairs = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.col("word").substr(i, F.lit(2)))).alias("pair"))
    counts = {r.pair: r["count"] for r in pairs.groupBy("pair").count().collect()}  # at most 676 pairs
    bits = []
    for a in string.ascii_lowercase:
        row = [counts.get(a + b, 0) + 0.5 for b in string.ascii_lowercase]
        bits += [math.log2(sum(row) / n) for n in row]
    return bits


def _tests(x: Column, pairs: list[float]) -> Column:
    """(even, score) of one string with hit and symbols: the test battery, and the evidence against writing.

    ``even`` has z values that are near standard normal for random data: of the counts of symbols
    and of classes of symbols (chi-squared), of runs above and below the middle of the alphabet,
    and of serial correlation. ``score`` is the decimal logarithm of how much likelier the string
    is as random data than as writing, with the corpus's own letter pairs. For writing, a score of
    s or more has a chance of at most 10**-s, whatever the length.
    """
    hit, symbols, n, size = x["hit"], x["symbols"], F.length(x["hit"]), F.length(x["symbols"])
    counts = F.transform(F.split(symbols, ""), lambda c: n - F.length(F.replace(hit, c, F.lit(""))))
    squares = F.aggregate(counts, F.lit(0.0), lambda total, count: total + count * count.cast("double"))
    uniform = (size / n * squares - n - (size - 1)) / F.sqrt(2 * (size - 1))
    uneven = F.lit(0.0)
    for kind in CLASSES:
        expected = n * (size - F.length(F.regexp_replace(symbols, kind, ""))) / size
        found = n - F.length(F.regexp_replace(hit, kind, ""))
        uneven += F.when(expected > 0, F.pow(found - expected, 2) / expected).otherwise(F.lit(0.0))
    # Wilson-Hilferty: the cube root of a chi-squared value is near normal
    free = F.when(size == 64, 2.0).otherwise(1.0)
    classes = (F.pow(uneven / free, 1 / 3) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))

    top = size - 1
    table = F.split(F.lit(" ".join(map(str, pairs))), " ").cast("array<double>")  # one constant, not 676

    def step(done: Column, c: Column) -> Column:
        now = F.instr(symbols, c) - 1 - top / 2
        letter = F.instr(F.lit(string.ascii_lowercase), F.lower(c)) - 1
        kind = F.when(letter < 0, F.when(c.between("0", "9"), 2).otherwise(3)).otherwise((F.lower(c) == c).cast("int"))
        symbol = F.when(kind == 2, math.log2(10)).when(kind == 3, 1.0).when(
            done["letter"] < 0, math.log2(26)).otherwise(F.get(table, done["letter"] * 26 + letter))
        change = F.when(kind == done["kind"], -math.log2(1 - CHANGE)).otherwise(-math.log2(CHANGE / 3))
        return F.struct(now.cast("double").alias("last"), (done["turns"] + F.when(done["last"] * now < 0, 1).otherwise(0)).alias("turns"),
                        (done["product"] + done["last"] * now).cast("double").alias("product"), letter.alias("letter"), kind.alias("kind"),
                        (done["bits"] + symbol + change).cast("double").alias("bits"))

    start = F.struct(F.lit(0.0).alias("last"), F.lit(0).alias("turns"), F.lit(0.0).alias("product"), F.lit(-1).alias("letter"),
                     F.lit(-1).alias("kind"), F.lit(0.0).alias("bits"))
    variance = top * (top + 2) / 12
    return F.aggregate(F.split(F.translate(hit, "-_", "+/"), ""), start, step, lambda done: F.struct(
        F.array(uniform, classes, F.abs((done["turns"] - (n - 1) / 2) / F.sqrt((n - 1) / 4)),
                F.abs(done["product"] / (variance * F.sqrt(n - 1)))).alias("even"),
        ((done["bits"] - n * F.log2(size)) * math.log10(2)).alias("score")))


def suspects(docs: DataFrame, pairs: list[float], text_column: str = "text", level: float = 2.807) -> DataFrame:
    """(row, base, encoded): the known forms in every text, and further strings with their test results.

    ``row`` is the whole input row and ``pairs`` are from ``letter_pairs``. ``base`` has
    (start, kind, end), ``encoded`` has (start, end, group, cell): strings of one group have the
    same encoding and a similar length, and ``cell`` is ten times their score against writing,
    or 0 if a test of the battery finds them uneven at ``level``.
    """
    forms = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "encoded": ENCODED}
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = docs.select(F.struct("*").alias("row"), text.alias("scanned"),
                        *(F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(name) for name, p in forms.items()))
    # the text between the matches tells where they stand
    found = found.select("row", *(F.when(F.size(name) > 0, F.zip_with(
        F.slice(F.split("scanned", p, -1), F.lit(1), F.size(name)), name,
        lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("hit")))).otherwise(F.array()).alias(name) for name, p in forms.items()))
    found = found.select("row", *(places(F.col(name)).alias(name) for name in forms))

    def listed(name: str, kind: int, good=None) -> Column:
        spans = F.filter(name, good) if good else F.col(name)
        return F.transform(spans, lambda x: F.struct(x["start"].alias("start"), F.lit(kind).alias("kind"),
                                                     x["end"].alias("end")))

    long = lambda x: F.length(F.regexp_extract(x["hit"], ASSIGN, 2)) >= 6
    base = F.array_sort(F.concat(listed("assign", 0, long), listed("access", 1), listed("hex", 2)))
    other = lambda x: x["hit"].rlike(f"^{LONG}$") & ~x["hit"].rlike(f"{ACCESS}|{HEX}|^[0-9]+$")
    found = found.select("row", base.alias("base"), F.transform(F.filter("encoded", other), lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), x["hit"].alias("hit"),
        _encoding(x["hit"], lambda name, _: name).alias("encoding"), _encoding(x["hit"], lambda _, symbols: symbols).alias("symbols"))).alias("encoded"))
    found = found.withColumn("encoded", F.transform("encoded", lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), x["encoding"].alias("encoding"), _tests(x, pairs).alias("tests"))))
    return found.withColumn("encoded", F.transform("encoded", lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"),
        F.concat_ws(" ", x["encoding"], F.floor(F.log2(x["end"] - x["start"]) * 2)).alias("group"),
        F.when(F.array_max(x["tests"]["even"]) <= level, F.greatest(F.lit(0), F.least(F.floor(x["tests"]["score"] * 10), F.lit(300))))
        .otherwise(0).alias("cell"))))


def cut_offs(found: DataFrame, false_share: float = 0.01) -> dict[str, int]:
    """Lowest histogram cell that counts as random data, by encoding and length band."""
    # explode would add a filter that computes the strings again
    cells = found.select(F.explode_outer("encoded").alias("x")).where("x is not null").groupBy("x.group", "x.cell").count()
    above = Window.partitionBy("group").orderBy(F.desc("cell"))
    cells = cells.select("group", "cell", F.sum("count").over(above).alias("finds"),
                         F.sum("count").over(Window.partitionBy("group")).alias("strings"))
    fine = (F.col("cell") > 0) & (F.pow(F.lit(10.0), -F.col("cell") / 10) * F.col("strings") <= false_share * F.col("finds"))
    return {r.group: r.cell for r in cells.where(fine).groupBy("group").agg(F.min("cell").alias("cell")).collect()}


def chosen(found: DataFrame, limits: dict[str, int]) -> DataFrame:
    """(row, spans) from ``suspects``: every secret as (start, kind, end) in order; kind 3 is random data."""
    if not limits:
        return found.select("row", F.col("base").alias("spans"))
    limit = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair))
    random = F.transform(F.filter("encoded", lambda x: x["cell"] >= F.try_element_at(limit, x["group"])), lambda x: (
        F.struct(x["start"].alias("start"), F.lit(3).alias("kind"), x["end"].alias("end"))))
    return found.select("row", F.array_sort(F.concat("base", random)).alias("spans"))


def scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", false_share: float = 0.01) -> DataFrame:
    """(doc_id, spans): the secrets in every text as (start, kind, end) in order of start.

    Kinds 0 to 2 are known forms: an assigned password or key, an access key id, a
    hexadecimal string. Kind 3 is a string that passes a battery of randomness
    tests for its inferred encoding (even use of symbols and of their classes, number
    of runs, serial correlation) and has letter pairs that writing hardly has. Among strings of one
    encoding and similar length over the whole corpus, the cut-off keeps the
    expected share of false finds at ``false_share`` (Benjamini-Hochberg over a
    histogram with a fixed number of cells).

    Positions are code points, the end exclusive. Null and empty texts have no
    spans. Every row gives one row, repeated rows the same spans. Other columns
    are not read. An empty table gives no rows.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    found = suspects(rows, letter_pairs(rows)).select(F.struct("row.doc_id").alias("row"), "base", "encoded")
    found = Scratch(docs.sparkSession, "secrets").write(found)
    return chosen(found, cut_offs(found, false_share)).select("row.doc_id", "spans")


def redact(docs: DataFrame, text_column: str = "text", false_share: float = 0.01) -> DataFrame:
    """``docs`` with every secret replaced by a mark; all rows and other columns stay as they are."""
    found = suspects(docs, letter_pairs(docs, text_column), text_column)
    spans = chosen(found, cut_offs(found, false_share))
    text = F.col("row")[text_column]

    def step(done: Column, x: Column) -> Column:
        # ``part`` is the text from place ``first`` on
        before = F.when(x["start"] >= done["at"], F.concat(
            done["part"].substr(done["at"] - done["first"] + 1, x["start"] - done["at"]), F.lit(MARK))).otherwise("")
        return F.struct(F.greatest(done["at"], x["end"]).alias("at"), F.concat(done["out"], before).alias("out"),
                        done["first"].alias("first"), done["part"].alias("part"))

    def block(done: Column, spans: Column) -> Column:
        at = F.element_at(done, -1)["at"]
        part = text.substr(at + 1, F.greatest(F.lit(0), F.array_max(spans["end"]) - at))
        return F.array_append(done, F.aggregate(spans, F.struct(
            at.alias("at"), F.lit("").alias("out"), at.alias("first"), part.alias("part")), step,
            lambda done: F.struct(done["at"].alias("at"), done["out"].alias("out"))))

    start = F.array(F.struct(F.lit(0).alias("at"), F.lit("").alias("out")))
    clean = F.aggregate(in_blocks(F.col("spans")), start, block, lambda done: F.concat(
        F.array_join(done["out"], ""), text.substr(F.element_at(done, -1)["at"] + 1, F.length(text))))
    return spans.withColumn("clean", F.when(F.size("spans") > 0, clean).otherwise(text)).select(
        *(F.col("clean").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns))
