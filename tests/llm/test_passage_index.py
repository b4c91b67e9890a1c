"""Finding benchmark passages, against a plain search over the texts."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from skuflow.llm import queries
from skuflow.llm.passage_index import SHARD_BYTES, find_passages, index_documents, store_index

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string", "item_id string, text string"


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(documents, items, window=10):
    """(words, hit words, item ids) of each text."""
    windows = {}
    for item_id, text in items:
        own = words(text)
        for k in range(max(1, len(own) - window + 1) if own else 0):
            windows.setdefault(tuple(own[k:k + window]), set()).add(item_id)
    results = []
    for text in documents:
        own, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                ids = windows.get(tuple(own[k:k + size]))
                if ids:
                    hit.update(range(k, k + size))
                    found |= ids
        results.append((len(own), len(hit), sorted(i for i in found if i is not None)))
    return results


def hits(row):
    return sum(s.stop - s.start for s in row["spans"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_a_plain_search(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    documents = queries.read_table(spark, path, "documents").collect()
    items = [(str(r.item_id), r.text) for r in queries.read_table(spark, path, "benchmark").collect()]
    expected = sorted((d.doc_id, *r) for d, r in zip(documents, plain_search([d.text for d in documents], items)))
    rows = sorted(queries.benchmark_passages(spark, path).collect())
    assert [(r.doc_id, r.n_words, r.n_hit, r.n_items) for r in rows] == [(i, n, h, len(f)) for i, n, h, f in expected]
    assert [r.items_sha256 for r in rows] == [hashlib.sha256(",".join(f).encode()).hexdigest() for *_, f in expected]
    assert any(r.contaminated for r in rows) and all(r.contaminated == (r.n_hit > 0) for r in rows)


@pytest.mark.parametrize("pass_words", [1 << 17, 40])
def test_repetitive_texts_in_one_pass_and_in_several(spark, pass_words):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(60)] + [None, "", "...", "a " * 3000]
    items = [(str(k), " ".join(rng.choices("aB", k=n))) for k, n in enumerate([1, 3, 9, 10, 11, 14, 30])]
    items += [("3", items[3][1]), (None, "b b b a a"), ("x", None), ("y", " ")]
    found = find_passages(index_documents(spark.createDataFrame(list(enumerate(texts)), DOCS)),
                          spark.createDataFrame(items, ITEMS), pass_words=pass_words)
    rows = sorted(found.collect(), key=lambda r: r.doc_id)
    assert [(r.n_words, hits(r), r["items"]) for r in rows] == plain_search(texts, items)


def test_near_matches_need_all_words_within_the_span(spark):
    item = "one two three four five six seven eight nine ten"
    swapped, gapped = "two one three four five six seven eight nine ten", item.replace("five", "five x y z")
    far = item.replace("five", "five" + " x" * 12)
    texts = [item, swapped, gapped, far, item.replace("ten", ""), "one two three four five six", "seven eight nine ten"]
    rows = sorted(find_passages(index_documents(spark.createDataFrame(list(enumerate(texts)), DOCS).coalesce(1)),
                                spark.createDataFrame([("i", item)], ITEMS)).collect(), key=lambda r: r.doc_id)
    assert [len(r["items"]) for r in rows] == [1, 0, 0, 0, 0, 0, 0]
    assert [len(r.near_items) for r in rows] == [1, 1, 1, 0, 0, 0, 0]


def test_odd_tables(spark):
    documents = spark.createDataFrame([(1, "a b", "u"), (1, "a b", "v"), (None, "b a b", "w")], DOCS + ", item_id string")
    items = spark.createDataFrame([("1", "A b", 7)], ITEMS + ", doc_id long")
    rows = find_passages(index_documents(documents), items).collect()
    assert sorted((r.doc_id or 0, hits(r), r["items"]) for r in rows) == [(0, 2, ["1"]), (1, 2, ["1"]), (1, 2, ["1"])]
    assert find_passages(index_documents(documents.limit(0)), items).count() == 0
    assert [hits(r) for r in find_passages(index_documents(documents), items.limit(0)).collect()] == [0, 0, 0]
    with pytest.raises(ValueError):
        find_passages(index_documents(documents), items, window=30)


def test_a_very_long_text(spark):
    text = "filler words here " * 400_000 + "the planted passage of exactly ten words stands right here"
    items = [("p", "The planted passage of exactly ten words stands right here")]
    rows = find_passages(index_documents(spark.createDataFrame([(1, text)], DOCS)), spark.createDataFrame(items, ITEMS)).collect()
    assert [(r.n_words, hits(r), r["spans"][0].start) for r in rows] == [(1_200_010, 10, 1_200_000)]


def test_a_stored_index_is_written_and_read_one_shard_at_a_time(spark):
    documents = spark.range(3, numPartitions=1).selectExpr("id AS doc_id", f"repeat('word ', {SHARD_BYTES // 5 + 1}) AS text")
    index = store_index(index_documents(documents))
    (path,) = index.inputFiles()
    stored = pq.ParquetFile(path.removeprefix("file:").replace("///", "/")).metadata
    assert [stored.row_group(k).num_rows for k in range(stored.num_row_groups)] == [1, 1, 1]
