"""Named jobs over the document, page and embedding tables of one folder.

Each takes (spark, data_dir) and returns one row per document, page or vector.
"""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import table_path
from . import (alignment, bpe, byte_bpe, embeddings, licenses, mixing, passages, resampling, secrets, simhash,
               web_text, whitening)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_tokenizer() -> str:
    """The tokenizer file for training text."""
    return tokenizer_file("word_bpe_49k.json")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document by its 3-word SimHash, at most 2 bits apart."""
    return simhash.simhash_groups(_table(spark, data_dir, "documents"), shingle=3, max_bits=2)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paragraphs of the passages of 50 words or more that several documents share, at a similarity of 0.8 or more."""
    return passages.repeated_passages(_table(spark, data_dir, "documents"), min_words=50, similarity=0.8)


def target_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn by how much they read like those labelled good and not toxic.

    As large a share is kept as the labels call good.
    """
    labels = _table(spark, data_dir, "labels").where("doc_id is not null and quality is not null")
    share = labels.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")
    return resampling.resample(_table(spark, data_dir, "documents"), good, 1.0 if share is None else share)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of a document that holds a known licence notice."""
    return licenses.license_notices(_table(spark, data_dir, "documents"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding among those of its label, at a cosine of 0.93 or more."""
    return embeddings.near_vectors(_table(spark, data_dir, "embeddings"), least_cosine=0.93)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, and its length."""
    return web_text.main_text(_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and places of the secrets in every document."""
    found = secrets.scan(_table(spark, data_dir, "documents"))
    kinds = F.array(*map(F.lit, ("assign", "access", "hex", "random")))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(
            ":", F.get(kinds, x["kind"]), x["start"], x["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("bigint")

    base = F.filter("spans", lambda x: x["kind"] < 3)
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
                        count(3).alias("n_random"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus, weighted 3, 1, 2 by source, takes from every document."""
    mix = mixing.Mix(_table(spark, data_dir, "documents"))
    return mix.totals().select("doc_id", "size", "source_size", "target", "taken", "source")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens, and digests of the ids and of the text decoded from them, of every document."""
    packed = bpe.encode_packed(_table(spark, data_dir, "documents"), word_tokenizer())
    return bpe.decode(packed, word_tokenizer(), token_digest, TOKEN_DIGEST)


TOKEN_DIGEST = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"


def token_digest(ids: list[int], text: str) -> tuple[int, str, str]:
    return len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(), sha256(text.encode()).hexdigest()


def tokens_and_digest(ids: list[int], text: str) -> tuple[int, str, str, list[int]]:
    return *token_digest(ids, text), ids


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where a byte-level and a SentencePiece tokenizer cut every document alike.

    ``groups_sha256`` is the digest of the written groups, empty for a text without tokens.
    """
    found = alignment.align(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                            tokenizer_file("piece_bpe_32k.model"))
    n_links = F.size("links").cast("bigint")
    found = found.select("doc_id", "n_a", "n_b", n_links.alias("n_groups"), n_links.alias("n_links"), "links",
                         F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"))
    return alignment.weigh_links(found).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                               "groups_sha256")


def byte_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of byte-level tokens, and digests of the packed ids and of the bytes decoded from them, of every document."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    tokens = byte_bpe.decode(byte_bpe.encode(_table(spark, data_dir, "documents"), ranks), ranks)
    return tokens.select("doc_id", F.expr("cast(octet_length(ids) / 4 as bigint)").alias("n_tokens"),
                         F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of every embedding, one row each, with figures of the fit."""
    vectors = _table(spark, data_dir, "embeddings")
    fit = whitening.Whitening(vectors.select("vec_id", whitening.whole_numbers(F.col("embedding")).alias("vector")))
    total = float(fit.variances.sum())
    explained = F.array(*(F.lit(float(v) / total if total else None).cast("double") for v in fit.variances))
    rows = fit.whitened.select(F.col("id").alias("vec_id"), fit.deviation(F.col("vector")).alias("deviation"),
                               F.posexplode("whitened").alias("place", "whitened"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("bigint").alias("n"), "deviation",
                       "whitened", F.get(explained, F.col("place")).alias("explained"),
                       F.lit(fit.identity_error).cast("double").alias("identity_error"))
