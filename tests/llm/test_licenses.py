"""Licence notices in texts made up for these tests."""

import random
import textwrap

import pytest

from tablegraph.llm.licenses import NOTICES, WORDS, Matcher, license_notices

from .conftest import prose

LONG = {name: max(texts, key=len) for name, texts in NOTICES.items()}


def found(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return {(r.doc_id, r.line, r.license) for r in license_notices(rows).collect()}


def test_wrapped_commented_and_several_notices(spark):
    marks = ["", " * ", "// ", "# ", ";; "]
    wrapped = [prose(i, 30) + "\n" + textwrap.fill(text, 60, initial_indent=mark, subsequent_indent=mark) + "\n" + prose(-i, 30)
               for i, (text, mark) in enumerate((text, mark) for text in LONG.values() for mark in marks)]
    names = [name for name in LONG for _ in marks]
    assert found(spark, wrapped) == {(i, 1, name) for i, name in enumerate(names)}
    both = "Code: released under the MIT License. Texts: licensed under CC BY 4.0."
    assert found(spark, [both, "\n".join(LONG.values())]) == {
        (0, 0, "MIT"), (0, 0, "CC-BY-4.0"), *((1, i, name) for i, name in enumerate(LONG))}


def distance(notice: list[str], text: list[str]) -> int:
    """Fewest words to change, add or drop to find the notice anywhere in the text, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(notice, 1):
        last, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(last[j - 1] + (word != other), last[j] + 1, row[-1] + 1))
    return min(row)


@pytest.mark.parametrize("seed", range(3))
def test_changed_notices_equal_a_search_without_compression(seed):
    r, matcher = random.Random(seed), Matcher(NOTICES)
    for name, texts in NOTICES.items():
        for notice in (WORDS.findall(text.lower()) for text in texts):
            changed = notice.copy()
            for _ in range(r.randint(0, len(notice) // 5)):
                i = r.randrange(len(changed))
                if "licen" not in changed[i] and "permission" not in changed[i] and "redis" not in changed[i]:
                    changed[i:i + 1] = r.choice([[], ["other"], [changed[i], "more"]])
            text = [*prose(seed, 40).replace(".", "").split(), *changed, *prose(seed + 9, 40).replace(".", "").split()]
            shares = {}
            for other, words in ((other, WORDS.findall(t.lower())) for other, ts in NOTICES.items() for t in ts):
                share = distance(words, text) / len(words)
                if share <= 0.15 and {w for w in words if any(map(str.isdigit, w))} <= set(text):
                    shares[other] = min(share, shares.get(other, share))
            hits = {hit.license for hit in matcher.match(text)}
            assert len(hits) == bool(shares) and all(shares[hit] == min(shares.values()) for hit in hits), (name, changed)
