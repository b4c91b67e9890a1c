"""Phrase mining, against counting every phrase of every text."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from skuflow.llm import phrase_graph, queries
from skuflow.llm.phrase_graph import mine_phrases

DOCS = "text string, lang string"


def plain_count(documents, min_count, longest=5, top=2000):
    """The same report from a count of all phrases."""
    counts, words = defaultdict(Counter), Counter()
    for text, lang in documents:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(own)
            for k in range(len(own)):
                for size in range(1, min(longest, len(own) - k) + 1):
                    counts[lang][tuple(own[k:k + size])] += 1
    rows = []
    for lang, held in counts.items():
        phrases = {p: a for p, a in held.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and held[p[i:j]] <= a}
        best = []
        for p, a in phrases.items():
            if p not in inside:
                score, k = min((1000 * a * words[lang] // (held[p[:k]] * held[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), held[p[:k]], held[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_a_plain_count(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    documents = [(r.text, r.lang) for r in queries.read_table(spark, path, "documents").collect()]
    expected = plain_count(documents, 100)
    assert len(expected) > 20
    assert sorted(map(tuple, queries.collocations(spark, path).collect())) == expected


@pytest.mark.parametrize("settings", [{}, {"filter_bits": 64}, {"top": 5}, {"longest": 3}, {"min_count": 1}])
def test_made_up_texts_match_a_plain_count(spark, settings):
    rng = random.Random(4)
    stock = ["new york city hall", "New  York", "a\tb", "b a", "a a a a a a a", "é ü", "x", ".", ",", "\n", "\r", " ", "don't"]
    documents = [(" ".join(rng.choices(stock, k=rng.randint(0, 40))), rng.choice(["en", "de", None, "und", ""])) for _ in range(80)]
    documents += [(None, "en"), ("", None), ("!?", "fr"), documents[0], documents[0]]
    settings = {"min_count": 4} | settings
    table = spark.createDataFrame([(*d, 1) for d in documents], DOCS + ", words int").repartition(3)
    rows = mine_phrases(table, **settings).collect()
    assert sorted(map(tuple, rows)) == plain_count(documents, **{k: v for k, v in settings.items() if k != "filter_bits"})


def test_empty_tables_and_a_very_long_text(spark):
    assert mine_phrases(spark.createDataFrame([], DOCS)).count() == 0
    text = "so it goes. " * 300_000
    rows = mine_phrases(spark.createDataFrame([(text, "en")], DOCS)).collect()
    assert [tuple(r) for r in rows] == [("en", 1, "so it goes", 300_000, 300_000, 300_000, 900_000, 3000)]


def test_counts_are_handed_over_in_small_batches():
    keys = np.arange(200_000)
    batches = list(phrase_graph._in_slices([keys, keys + 1], ["key", "n"]))
    assert max(b.num_rows for b in batches) <= 1 << 16
    assert np.concatenate([b.column("n").to_numpy() for b in batches]).tolist() == (keys + 1).tolist()
