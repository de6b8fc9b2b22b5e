"""The secret scan on random strings and on a text with very many hits. All strings are made up."""

import random
import string

from pyspark.sql import functions as F

from tablegraph.llm import secrets

from .conftest import prose

ALPHABETS = {"base32": string.ascii_uppercase + "234567", "base36": string.digits + string.ascii_lowercase,
             "base64": string.ascii_letters + string.digits + "+/", "letters": string.ascii_lowercase}


def test_random_strings_of_every_encoding_are_found(spark):
    r = random.Random(5)
    rows = [(f"{name} {n}", prose(i, 20) + " " + "".join(r.choices(symbols, k=n)) + " end")
            for name, symbols in ALPHABETS.items() for n in (20, 22, 28, 40) for i in range(100)]
    slugs = ["-".join(prose(i, 6).replace(".", "").split()) for i in range(200)]
    names = ["".join(w.title() for w in prose(i, 6).replace(".", "").split()) for i in range(200)]
    rows += [("writing", f"{prose(i, 30)} {text}") for i, text in enumerate(slugs + names)]
    found = secrets.scan(spark.createDataFrame(rows, "doc_id string, text string"))
    finds = {row.doc_id: row.n for row in found.groupBy("doc_id").agg(F.count_if(F.size("spans") > 0).alias("n")).collect()}
    assert finds.pop("writing") <= 0.01 * sum(finds.values())  # the promised share of false finds
    assert min(finds.values()) >= 90, finds


def test_text_with_very_many_hits(spark):
    r = random.Random(6)
    keys = [f"{r.getrandbits(128):032x}" for _ in range(20_000)]
    docs = spark.createDataFrame([(1, "é " + " ".join(keys))], "doc_id int, text string")
    spans = secrets.scan(docs).first().spans
    assert [tuple(s) for s in spans] == [(2 + 33 * i, 2, 34 + 33 * i) for i in range(len(keys))]
    assert secrets.redact(docs).first().text == "é " + " ".join(["[secret]"] * len(keys))
