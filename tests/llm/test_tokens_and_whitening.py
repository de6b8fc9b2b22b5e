"""Byte-level tokens, token alignment and whitening against direct computations."""

import os
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablegraph.llm import alignment, byte_bpe, whitening
from tablegraph.llm.queries import tokenizer_file

from .conftest import prose

RANKS, DEFINITION, PIECES = map(tokenizer_file, ("byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"))
TEXTS = [prose(1, 60), "It's 12,5 km — «né»  à\t\n\n  Øre 東京で。 <|endoftext|></s>", "a ▁ b", "", None, "é \U0001F600!", "x", " \n "]


def read(path):
    with open(path, "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def library():
    ranks = byte_bpe.read_ranks(read(RANKS))
    return tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_byte_tokens_equal_the_library(spark, library):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    rows = byte_bpe.decode(byte_bpe.encode(docs, RANKS), RANKS).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows} == {
        i: library.encode_ordinary(t or "") for i, t in enumerate(TEXTS)}
    assert {r.doc_id: bytes(r.bytes) for r in rows} == {i: (t or "").encode() for i, t in enumerate(TEXTS)}


@pytest.mark.parametrize("part", [1, 7, 50])
def test_texts_are_cut_where_no_match_is(library, part):
    encoder = byte_bpe.ByteEncoder(byte_bpe.read_ranks(read(RANKS)), part)
    for text in [*TEXTS[:4], prose(2, 300), "a \n\n b　 c\x1c d", "a" + " \t" * 15_000 + "b" + " " * 20_001 + "'s" + "\n" * 20_000]:
        assert encoder(text).tolist() == library.encode_ordinary(text)


def test_white_space_of_any_length(library):
    encoder = byte_bpe.ByteEncoder(byte_bpe.read_ranks(read(RANKS)))
    text = "a" + "\n" * 1_000_000 + "b" * 500_000  # the library alone fails at such a run
    assert library.decode_bytes(encoder(text).tolist()) == text.encode()


def direct_alignment(texts):
    """Per text its groups as (A ids, B ids), from the libraries and plain loops."""
    a, b = Tokenizer.from_file(DEFINITION), SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    letters = byte_bpe.byte_letters()
    for text in texts:
        whole = f" {text}".encode()
        ids = [a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        parts = [[bytes(letters[c] for c in a.id_to_token(i)) for i in ids[0]],
                 [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]]]
        if not text or any(b"".join(p) != whole for p in parts):
            yield []
            continue
        ends = [list(accumulate(map(len, p))) for p in parts]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        yield [tuple([i for i, e in zip(x, end) if low < e <= high] for x, end in zip(ids, ends))
               for low, high in zip([0, *cuts], cuts)]


@pytest.mark.parametrize("most_sent", [1_000_000, 20])
def test_alignment(spark, most_sent):
    texts = [*TEXTS, *(prose(i, 20 + i * 30) for i in range(12)), prose(3, 4000), TEXTS[0]]
    want = list(direct_alignment(texts))
    counts = Counter((a[-1], b[-1]) for groups in want for a, b in groups)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = {r.doc_id: r for r in alignment.weigh_links(alignment.align(docs, DEFINITION, PIECES), most_sent).collect()}
    assert len(rows) == len(texts) and not want[2] and want[1]
    for i, groups in enumerate(want):
        pairs = [(a[-1], b[-1]) for a, b in groups]
        assert rows[i].groups == ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        assert (rows[i].n_a, rows[i].n_b) == tuple(sum(len(g[k]) for g in groups) for k in (0, 1))
        assert rows[i].n_best == sum(counts[p] == most[p[1]] for p in pairs)
        assert rows[i].count_sum == sum(counts[p] for p in pairs)


def test_odd_documents(odd_docs, no_docs):
    for make in (lambda d: byte_bpe.encode(d, RANKS), lambda d: alignment.weigh_links(alignment.align(d, DEFINITION, PIECES))):
        assert sorted(r.doc_id or 0 for r in make(odd_docs).collect()) == [0, 0, 1, 1, 2, 3, 4, 5, 6, 7, 7]
        assert make(no_docs).count() == 0


def test_whitening(spark):
    r = np.random.default_rng(4)
    vectors = (r.normal(size=(300, 6)) @ r.normal(size=(6, 6))).tolist()
    odd = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [], [1.0, 2.0]]
    rows = list(enumerate([*vectors, *[vectors[0]] * 100, *odd])) + [(5, vectors[5]), (None, vectors[6])]
    table = spark.createDataFrame([(*x, 1, 2) for x in rows], "vec_id int, embedding array<double>, row int, vector int")
    fit = whitening.Whitening(table.select("vec_id", whitening.whole_numbers(F.col("embedding")).alias("vector")), most_components=3)
    x = np.floor(np.array(vectors) * 256).astype(int)
    variances, components = np.linalg.eigh(np.cov(x.T, bias=True))
    assert fit.n == 300 and fit.sums == x.sum(axis=0).tolist() and fit.identity_error < 1e-9
    np.testing.assert_allclose(fit.variances, variances[::-1])
    want = ((x - x.mean(axis=0)) @ components / np.sqrt(variances))[:, ::-1][:, :3]
    found = fit.whitened.withColumn("deviation", fit.deviation(F.col("vector"))).collect()
    assert len(found) == 402
    got = {row.id: row for row in found}
    values = np.array([got[i].whitened for i in range(300)])
    np.testing.assert_allclose(values * np.sign(values[0] * want[0]), want, atol=1e-8)
    np.testing.assert_allclose(got[399].whitened, got[0].whitened)
    assert [got[i].deviation for i in range(300)] == ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_whitening_of_too_few_vectors(spark):
    def fit(rows):
        return whitening.Whitening(spark.createDataFrame(rows, "vec_id int, vector array<bigint>"))

    assert fit([]).whitened.count() == fit([(1, None)]).whitened.count() == 0
    assert [r.whitened for r in fit([(1, [3, 4]), (2, [3, 4])]).whitened.collect()] == [[0.0, 0.0]] * 2
    two = fit([(1, [3, 4]), (2, [3, 8]), (3, [2 ** 62, 0])])
    assert two.whitened.select(two.deviation(F.col("vector")).alias("d")).where("d is null").count() == 3
    line = fit([(1, [0, 0]), (2, [2, 0])])
    assert sorted(abs(v) for r in line.whitened.collect() for v in r.whitened) == [0, 0, 1, 1] and line.identity_error < 1e-12
