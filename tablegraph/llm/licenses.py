"""Licence notices in texts, by how much a known notice helps to compress them."""

from __future__ import annotations

import re
from bisect import bisect
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import map_batches

#: Standard notices by SPDX identifier, in their usual wording.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 "
                  "International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons "
                     "Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons "
                     "Attribution-NonCommercial 4.0 International License."],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons "
                     "Attribution-NoDerivatives 4.0 International License."],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0.", "This work is licensed under a Creative Commons "
                        "Attribution-NonCommercial-ShareAlike 4.0 International License."],
    "CC-BY-NC-ND-4.0": ["Licensed under CC BY-NC-ND 4.0.", "This work is licensed under a Creative Commons "
                        "Attribution-NonCommercial-NoDerivatives 4.0 International License."],
}
#: Beginnings of words of which every notice has one.
CUE = r"(?i)licen[sc]e|permission|redistribut"
CUES = re.compile(CUE[4:])
WORDS = re.compile(r"[a-z0-9]+(?:\.[a-z0-9]+)*", re.A | re.I)


def differences(notice: list[str], block: list[str]) -> tuple[int, int, int]:
    """Fewest words to change, add or drop to turn a stretch of ``block`` into ``notice``, and where it stands."""
    cost = np.zeros(len(block) + 1, dtype=np.int64)
    start = np.arange(len(block) + 1)
    words, places = np.array(["", *block]), np.arange(len(block) + 1)
    for i, word in enumerate(notice, 1):
        change = np.r_[i, cost[:-1] + (words[1:] != word)]
        new = np.minimum(change, cost + 1)
        origin = np.where(change <= cost + 1, np.r_[0, start[:-1]], start)
        # words added in the block: the best cost so far, plus one for each place moved on
        best = np.minimum.accumulate((new - places) * (len(block) + 1) + places)
        from_place = best % (len(block) + 1)
        cost, start = new[from_place] + places - from_place, origin[from_place]
    end = int(np.argmin(cost))
    return int(cost[end]), int(start[end]), end


class Notice(NamedTuple):
    license: str
    words: list[str]
    cues: dict[str, list[int]]  # places of each cue in the words
    packer: zstandard.ZstdCompressor  # with the notice as raw dictionary


class Hit(NamedTuple):
    license: str
    first: int
    end: int
    saved: int
    changed: int


def cues_of(words: list[str]) -> dict[str, list[int]]:
    places: dict[str, list[int]] = {}
    for i, word in enumerate(words):
        if cue := CUES.search(word):
            places.setdefault(cue[0].replace("licence", "license"), []).append(i)
    return places


class Matcher:
    """Ranks notices by conditional compression and confirms them word by word.

    A word that a notice has too gives the place where the notice would stand; the words
    there are its candidate block. Line breaks, comment marks and punctuation are no part
    of a block, so wrapped and commented notices are like any other.
    """

    def __init__(self, notices: dict[str, list[str]], most_changed: float = 0.15, level: int = 19):
        self.most_changed = most_changed
        self.plain = zstandard.ZstdCompressor(level=level, write_content_size=False)
        self.notices = []
        for name, texts in notices.items():
            for words in (WORDS.findall(text.lower()) for text in texts):
                prior = zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                packer = zstandard.ZstdCompressor(level=level, dict_data=prior, write_content_size=False, write_dict_id=False)
                self.notices.append(Notice(name, words, cues_of(words), packer))
        self.judged = lru_cache(20_000)(self.judge)  # sites and files repeat their notices

    def judge(self, number: int, block: str) -> tuple[int, int, int, int] | None:
        """(bytes saved, words changed, first, end) if a block holds the notice.

        Words with digits, such as versions, may not differ.
        """
        notice, data = self.notices[number], block.encode()
        saved = len(self.plain.compress(data)) - len(notice.packer.compress(data))
        if saved <= 0:
            return None
        words = block.split()
        changed, first, end = differences(notice.words, words)
        versions = {w for w in notice.words if any(c.isdigit() for c in w)}
        if changed > self.most_changed * len(notice.words) or not versions <= set(words[first:end]):
            return None
        return saved, changed, first, end

    def match(self, words: list[str]) -> list[Hit]:
        """Every notice in a text; where several fit the same words, the one with the smallest share of changes.

        Among equal shares, the notice that saves most bytes wins.
        """
        places, hits = cues_of(words), set()
        for number, notice in enumerate(self.notices):
            size, slack = len(notice.words), int(self.most_changed * len(notice.words))
            starts = {at - own for cue, owns in notice.cues.items() for at in places.get(cue, ()) for own in owns}
            for start in starts:
                low = max(0, start - slack)
                if found := self.judged(number, " ".join(words[low:max(0, start + size + slack)])):
                    saved, changed, first, end = found
                    hits.add((changed / size, -saved, low + first, low + end, notice.license, changed))
        taken, best = bytearray(len(words)), []
        for _, saved, first, end, name, changed in sorted(hits):
            if not any(taken[first:end]):
                taken[first:end] = b"\1" * (end - first)
                best.append(Hit(name, first, end, -saved, changed))
        return sorted(best, key=lambda hit: hit.first)


def license_notices(docs: DataFrame, notices: dict[str, list[str]] = NOTICES, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """(doc_id, line, license, bytes_saved, words_changed): every known licence notice, by the line where it begins.

    Around each word that a notice has too, the words that it would cover are compressed
    alone and with the notice as a raw dictionary. Each notice that makes them smaller is
    compared with them word by word, and is found if at most 15 % of its words differ.
    Of notices that share words of the text, the closest is returned; a text may hold any number
    of others, over any number of lines.

    Null and empty texts and texts without a notice have no rows, and neither has an empty table;
    repeated rows have theirs each. Other columns are not read.
    """
    matchers: list[Matcher] = []

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not matchers:
            matchers.append(Matcher(notices))
        out = []
        for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
            if hits := matchers[0].match([word.lower() for word in WORDS.findall(text)]):
                starts = [m.start() for m in WORDS.finditer(text)]
                breaks = [m.start() for m in re.finditer("\n", text)]
                out += [(doc_id, bisect(breaks, starts[hit.first]), hit.license, hit.saved, hit.changed) for hit in hits]
        kinds = pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.int32()
        columns = list(zip(*out)) or [()] * len(kinds)
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)),
                                          ["doc_id", "line", "license", "bytes_saved", "words_changed"])

    rows = docs.select(docs[id_column].cast("bigint").alias("doc_id"), docs[text_column].alias("text"))
    return map_batches(rows.where(F.col("text").rlike(CUE)), run,
                       "doc_id bigint, line int, license string, bytes_saved int, words_changed int")
