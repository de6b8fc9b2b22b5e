"""Repeated passages against searches that know nothing of bands and paragraphs."""

import random
from collections import defaultdict

import numpy as np

from tablegraph.llm import passages
from tablegraph.llm.passages import Paragraphs

from .conftest import prose


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")


def test_passages_are_found_wherever_they_stand(spark):
    r = random.Random(1)
    texts, holders = [], set()
    shared = [prose(900 + k, 55).split() for k in range(20)]
    for i in range(120):
        words = prose(i, r.randrange(5, 300)).split()
        if i % 2:
            at = r.randrange(len(words))
            words[at:at] = shared[i % 20]
            holders.add(i)
        gaps = [r.choice([" ", " ", " ", "\n", "\t "]) for _ in words]  # lines break anywhere
        texts.append("".join(w + g for w, g in zip(words, gaps)))
    texts += [prose(990, 100) + " " + prose(991, 15), prose(992, 100) + " " + prose(991, 15)]  # a short common phrase
    found = passages.repeated_passages(table(spark, texts)).collect()
    got = {f.doc_id for f in found}
    assert got <= holders and len(got) >= 0.95 * len(holders)
    # what is found are words of the passage, at most with a neighbour at its ends, and one copy of each stays
    runs = {" ".join(s).lower() for s in shared}
    copies = defaultdict(list)
    for f in found:
        text = texts[f.doc_id].lower().split()[f.start:f.start + f.n_words]
        assert any(" ".join(text[1:-1]) in run for run in runs)
        copies[" ".join(text)].append(f)
    for same in copies.values():
        assert len({f.component_id for f in same}) == 1 and {f.n_copies for f in same} == {max(len(same), same[0].n_copies)}
        assert [f.doc_id for f in same if not f.removed] in ([], [same[0].component_id])


def test_paragraphs_of_a_batch_are_those_of_each_text():
    texts = [prose(i, n).encode() for i, n in enumerate((0, 3, 90, 0, 400, 1, 60))]
    joined = Paragraphs(texts)
    rows = list(zip(joined.text.tolist(), joined.places.tolist(), joined.n_words.tolist(), joined.nodes.tolist(), joined.bands().tolist(),
                    joined.shingle_bytes().to_pylist()))
    alone = []
    for i, text in enumerate(texts):
        p = Paragraphs([text])
        alone += zip([i] * len(p.nodes), p.places.tolist(), p.n_words.tolist(), p.nodes.tolist(), p.bands().tolist(), p.shingle_bytes().to_pylist())
    assert rows == alone and len(rows) > 25
