"""Licence wording in texts, found by token automata compiled from template markup.

A template is wording with two kinds of region::

    <<optional>> ... <</optional>>   these words may be left out
    <<any 8>>                        up to 8 words of any kind stand here

All other words are mandatory and must match exactly. Case, punctuation and
white space do not matter. A template's wording may start at any word.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuflow.llm.words import ALPHANUMERIC, LOWER, texts, word_hashes

#: Phrases that mark licence wording on their own: (label, template).
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

#: What a statement says of a work before "under" and the licence's name.
VERBS = ("licensed", "released", "distributed", "available", "published", "provided", "modify it", "used", "shared")
_THE = "<<optional>> a <</optional>> <<optional>> the <</optional>> <<optional>> terms of the <</optional>> "
_VERSION = "<<optional>> version <</optional>> <<optional>> v <</optional>> "
_GNU = ("<<optional>> license <</optional>> <<optional>> as published by the free software foundation <</optional>> "
        "<<optional>> either <</optional>> ") + _VERSION

#: Licences as statements name them: (label, template).
NAMES = (
    ("apache-2.0", "apache license " + _VERSION + "2 0"),
    ("apache-2.0", "apache 2 0 license"),
    *((f"cc-{kind.replace(' ', '-')}-{version.replace(' ', '.')}", f"{name} {version}")
      for version in ("3 0", "4 0")
      for kind, names in (("by", ("attribution",)),
                          ("by sa", ("attribution sharealike", "attribution share alike")),
                          ("by nc", ("attribution noncommercial", "attribution non commercial")),
                          ("by nd", ("attribution noderivatives", "attribution no derivatives")),
                          ("by nc sa", ("attribution noncommercial sharealike", "attribution non commercial share alike")))
      for name in (f"<<optional>> creative commons <</optional>> cc {kind}", *(f"creative commons {n}" for n in names))),
    ("gpl-2.0", "gnu general public " + _GNU + "2"),
    ("gpl-3.0", "gnu general public " + _GNU + "3"),
    ("lgpl-2.1", "gnu lesser general public " + _GNU + "2 1"),
    ("lgpl-3.0", "gnu lesser general public " + _GNU + "3"),
    ("agpl-3.0", "gnu affero general public " + _GNU + "3"),
    ("mit", "mit license"),
    ("isc", "isc license"),
    ("bsd", "<<optional>> new <</optional>> <<optional>> simplified <</optional>> bsd <<optional>> style <</optional>> license"),
    ("bsd-2-clause", "bsd 2 clause"),
    ("bsd-2-clause", "2 clause bsd"),
    ("bsd-3-clause", "bsd 3 clause"),
    ("bsd-3-clause", "3 clause bsd"),
    ("mpl-2.0", "mozilla public license " + _VERSION + "2 0"),
)

_BSD = ("redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met <<optional>> 1 <</optional>> redistributions of source code must retain the above "
        "copyright notice this list of conditions and the following disclaimer <<optional>> 2 <</optional>> redistributions "
        "in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in "
        "the documentation and or other materials provided with the distribution ")
_BSD_NAMES = ("<<optional>> 3 <</optional>> neither the name of <<any 12>> nor the names of its contributors may be used to "
              "endorse or promote products derived from this software without specific prior written permission ")
_BSD_END = ("this software is provided by <<any 12>> as is and any express or implied warranties including but not limited to "
            "the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall "
            "<<any 12>> be liable for any direct indirect incidental special exemplary or consequential damages including but "
            "not limited to procurement of substitute goods or services loss of use data or profits or business interruption "
            "however caused and on any theory of liability whether in contract strict liability or tort including negligence "
            "or otherwise arising in any way out of the use of this software even if advised of the possibility of such damage")

#: Licence statements and full licence texts: (label, template).
TEMPLATES = (
    *((label, f"{verb} under {_THE}{name}") for label, name in NAMES for verb in VERBS),
    ("mpl-2.0", "subject to the terms of the mozilla public license " + _VERSION + "2 0"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files the software to deal in the software without restriction including "
            "without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies "
            "of the software and to permit persons to whom the software is furnished to do so subject to the "
            "following conditions the above copyright notice and this permission notice <<optional>> including the "
            "next paragraph <</optional>> shall be included in all copies or substantial portions of the software "
            "the software is provided as is without warranty of any kind express or implied including but not limited to "
            "the warranties of merchantability fitness for a particular purpose and noninfringement in no event shall "
            "<<any 12>> be liable for any claim damages or other liability whether in an action of contract tort or "
            "otherwise arising from out of or in connection with the software or the use or other dealings in the software"),
    ("isc", "permission to use copy modify and <<optional>> or <</optional>> distribute this software for any purpose with or "
            "without fee is hereby granted provided that the above copyright notice and this permission notice appear in all "
            "copies the software is provided as is and <<any 12>> disclaims all warranties with regard to this software "
            "including all implied warranties of merchantability and fitness in no event shall <<any 12>> be liable for any "
            "special direct indirect or consequential damages or any damages whatsoever resulting from loss of use data or "
            "profits whether in an action of contract negligence or other tortious action arising out of or in connection "
            "with the use or performance of this software"),
    ("bsd-2-clause", _BSD + _BSD_END),
    ("bsd-3-clause", _BSD + _BSD_NAMES + _BSD_END),
)

_MARKUP = re.compile(r"<<(optional|/optional|any (\d+))>>")


class Automaton:
    """One automaton for all templates; words are known by their hashes."""

    def __init__(self, templates: Iterable[tuple[str, str]]):
        #: Per state: the next states for a word, and those for any word.
        self.on: list[dict[int, set[int]]] = [{}]
        self.any: list[set[int]] = [set()]
        self.accepts: dict[int, set[str]] = {}
        for label, template in templates:
            self._add(label, template)
        self.first = np.array(sorted(self.on[0]), np.uint64)

    def _state(self) -> int:
        self.on.append({})
        self.any.append(set())
        return len(self.on) - 1

    def _add(self, label: str, template: str) -> None:
        ends, before, at = {0}, [], 0
        for mark in [*_MARKUP.finditer(template), None]:
            wording = template[at:mark.start() if mark else len(template)]
            for word in word_hashes(wording.encode().translate(LOWER), ALPHANUMERIC)[0].tolist():
                state = self._state()
                for end in ends:
                    self.on[end].setdefault(word, set()).add(state)
                ends = {state}
            if mark is None:
                break
            at = mark.end()
            if mark[1] == "optional":
                before.append(set(ends))
            elif mark[1] == "/optional":
                ends = ends | before.pop()
            else:
                if 0 in ends:
                    raise ValueError(f"a template must begin with a mandatory or optional word: {template!r}")
                last = set(ends)
                for _ in range(int(mark[2])):
                    state = self._state()
                    for end in last:
                        self.any[end].add(state)
                    last = {state}
                    ends = ends | last
        if before or 0 in ends:
            raise ValueError(f"an optional region is not closed, or no word is mandatory: {template!r}")
        for end in ends:
            self.accepts.setdefault(end, set()).add(label)

    def matches(self, words: np.ndarray) -> Iterator[tuple[str, int, int]]:
        """(label, first word, number of words) of the longest match of each label at each place."""
        for start in np.flatnonzero(np.isin(words, self.first)).tolist():
            states, longest, at = {0}, {}, start
            while states and at < len(words):
                word = int(words[at])
                states = {n for s in states for n in (*self.on[s].get(word, ()), *self.any[s])}
                at += 1
                for state in states & self.accepts.keys():
                    for label in self.accepts[state]:
                        longest[label] = at - start
            yield from ((label, start, n) for label, n in sorted(longest.items()))


def scan_licenses(documents: DataFrame, templates: Iterable[tuple[str, str]] = (*PHRASES, *TEMPLATES)) -> DataFrame:
    """Find licence wording in whole texts.

    ``documents`` has doc_id and text; other columns are ignored. Returns, per
    row, doc_id, n_words, coverage (share of the words that lie in licence
    wording, 0 to 1) and matches (label, first_word, n_words), in text order.
    Null and empty texts have no words, no matches and coverage 0. Repeated rows
    are scanned like any other.
    """
    automaton = Automaton(templates)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, coverage, matches = [], [], []
            for text in texts(batch.column(1)):
                words, _ = word_hashes(text.translate(LOWER), ALPHANUMERIC)
                found = list(automaton.matches(words))
                covered = end = 0
                for _, first, n in found:
                    covered += max(0, first + n - max(first, end))
                    end = max(end, first + n)
                counts.append(len(words))
                coverage.append(covered / max(1, len(words)))
                matches.append([{"label": m[0], "first_word": m[1], "n_words": m[2]} for m in found])
            kind = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(coverage, pa.float64()), pa.array(matches, kind)],
                ["doc_id", "n_words", "coverage", "matches"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_words long, coverage double, "
             "matches array<struct<label: string, first_word: bigint, n_words: bigint>>")
