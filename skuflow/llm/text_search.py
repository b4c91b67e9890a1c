"""Exact best documents for text queries by BM25.

Documents are indexed in shards as tasks read them. Each shard keeps, per block
of documents, the greatest weight that a frequent word has there. A block is
scored in full only if its rare words and those maxima together could lift a
document above the query's best ``k`` so far (block-max WAND). Word statistics
are those of all documents, so the shards' results merge exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuflow.llm.words import ALPHANUMERIC, LOWER, portions, texts, word_hashes

K1, B = 1.2, 0.75
#: Documents, and bytes of text, in a shard; documents in a block; queries scored at a time.
SHARD, SHARD_BYTES, BLOCK, QUERIES = 8192, 1 << 25, 64, 128
#: Most words of a shard that have block maxima. The others are scored through their postings.
FREQUENT = 512
#: Text of the queries that each pass over the documents answers. Every task holds it as a word table.
PASS_BYTES = 1 << 25


def word_counts(items: list[bytes], vocabulary: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, word and count of each distinct word of each text, and the texts' lengths in words.

    With a sorted ``vocabulary``, words are places in it and others are left out.
    """
    lengths, found = np.zeros(len(items), np.int64), []
    for first, last in portions(items):
        part = items[first:last]
        hashes, starts = word_hashes(b"\n".join(part).translate(LOWER), ALPHANUMERIC)
        bounds = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in part)]))
        lengths[first:last] = np.diff(bounds)
        text = np.repeat(np.arange(first, last), np.diff(bounds))
        if vocabulary is not None:
            place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            held = vocabulary[place] == hashes
            key = np.sort(text[held] * len(vocabulary) + place[held])
            cuts = np.flatnonzero(np.diff(key, prepend=-1))
            found.append((key[cuts] // len(vocabulary), key[cuts] % len(vocabulary), np.diff(cuts, append=len(key))))
        else:
            order = np.lexsort((hashes, text))
            text, hashes = text[order], hashes[order]
            cuts = np.flatnonzero(np.concatenate(([True], (np.diff(text) != 0) | (hashes[1:] != hashes[:-1])))[:len(text)])
            found.append((text[cuts], hashes[cuts], np.diff(cuts, append=len(text))))
    text, word, count = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    return text, word, count, lengths


class Queries:
    """Queries of one pass: their words' weights, and the best documents found so far."""

    def __init__(self, ids: np.ndarray, query: np.ndarray, word: np.ndarray, count: np.ndarray):
        self.ids, self.query, self.count = ids, query, count
        self.vocabulary, self.word = np.unique(word, return_inverse=True)

    def weigh(self, frequency: np.ndarray, n_documents: int, mean_length: float) -> None:
        self.mean_length = max(mean_length, 1e-9)
        self.weight = self.count * np.log1p((n_documents - frequency + 0.5) / (frequency + 0.5))[self.word]


def _merge(best: tuple[np.ndarray, ...], more: tuple[np.ndarray, ...], k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best (query, id, score) rows of each query; equal scores go to the smaller id."""
    query, ids, score = (np.concatenate(x) for x in zip(best, more))
    order = np.lexsort((ids, -score, query))
    query, ids, score = query[order], ids[order], score[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], ids[kept], score[kept]


def _search_shard(queries: Queries, ids: np.ndarray, items: list[bytes], best: tuple[np.ndarray, ...], k: int):
    """Bring ``best`` up to date with the shard's documents."""
    document, word, count, lengths = word_counts(items, queries.vocabulary)
    impact = count * (K1 + 1) / (count + K1 * (1 - B + B * lengths[document] / queries.mean_length))
    n_blocks = -(-len(items) // BLOCK)
    n = n_blocks * BLOCK  # the last block is filled up with documents that score 0
    order = np.argsort(word, kind="stable")
    document, word, impact = document[order], word[order], impact[order]
    sizes = np.bincount(word, minlength=len(queries.vocabulary))
    starts = np.cumsum(sizes) - sizes

    frequent = np.argsort(-sizes, kind="stable")[:FREQUENT]
    frequent = frequent[sizes[frequent] > max(8, n // 128)]
    column = np.full(len(sizes), -1)
    column[frequent] = np.arange(len(frequent))
    own = column[word] >= 0
    dense = np.zeros((n, len(frequent)))
    dense[document[own], column[word[own]]] = impact[own]
    dense = dense.reshape(n_blocks, BLOCK, -1)
    highest = dense.max(axis=1)

    results = []
    for first in range(0, len(queries.ids), QUERIES):
        last = min(first + QUERIES, len(queries.ids))
        a, b = np.searchsorted(queries.query, (first, last))
        query, terms, weight = queries.query[a:b] - first, queries.word[a:b], queries.weight[a:b]
        common = column[terms] >= 0
        weights = np.zeros((last - first, len(frequent)))
        weights[query[common], column[terms[common]]] = weight[common]
        # Rare words are scored through their postings.
        query, terms, weight = query[~common], terms[~common], weight[~common]
        reps = sizes[terms]
        places = np.arange(reps.sum()) + np.repeat(starts[terms] - np.cumsum(reps) + reps, reps)
        scores = np.bincount(np.repeat(query * n, reps) + document[places], np.repeat(weight, reps) * impact[places],
                             minlength=(last - first) * n).reshape(-1, n_blocks, BLOCK)
        bound = scores.max(axis=2) + weights @ highest.T

        a, b = np.searchsorted(best[0], (first, last))
        held = tuple(x[a:b] for x in best)
        # The likeliest block first, as it raises the threshold for the others.
        likeliest = bound.argmax(axis=1)[:, None] == np.arange(n_blocks)
        for turn in (likeliest, ~likeliest):
            chosen = turn & (bound >= _least(held, first, last, k)[:, None] - 1e-5) & (bound > 0)
            for block in np.flatnonzero(chosen.any(axis=0)).tolist():
                rows = np.flatnonzero(chosen[:, block])
                scores[rows, block] += weights[rows] @ dense[block].T
            hopeful = chosen[:, :, None] & (scores >= _least(held, first, last, k)[:, None, None] - 1e-5)
            rows, columns = np.nonzero(hopeful.reshape(-1, n))
            exact = scores.reshape(-1, n)[rows, columns].round(6)
            some = exact > 0
            held = _merge(held, (rows[some] + first, ids[columns[some]], exact[some]), k)
        results.append(held)
    return tuple(np.concatenate(x) for x in zip(*results))


def _least(best: tuple[np.ndarray, ...], first: int, last: int, k: int) -> np.ndarray:
    """The score at rank ``k`` of each query from ``first`` to ``last``, or 0 if it has fewer results."""
    starts = np.searchsorted(best[0], np.arange(first, last + 1))
    full = np.diff(starts) == k
    low = np.zeros(last - first)
    low[full] = best[2][starts[1:][full] - 1]
    return low


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Documents (ids and texts) in shards of bounded size."""
    ids, items, held = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
            ids.append(doc_id)
            items.append(text)
            held += len(text)
            if len(items) == SHARD or held >= SHARD_BYTES:
                yield np.array(ids, np.int64), items
                ids, items, held = [], [], 0
    if items:
        yield np.array(ids, np.int64), items


def search_texts(queries: DataFrame, documents: DataFrame, k: int = 10, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """The ``k`` best documents for each query text by BM25, best first, ties to the smaller doc_id.

    ``queries`` has query_id and text, ``documents`` has doc_id and text; other
    columns are ignored. Returns query_id, rank (from 1), doc_id and score,
    rounded to six decimals. Words are runs of letters and digits, and a word
    counts as often as the query has it. Documents that share no word with a
    query are no result, so null and empty texts have and are none. Rows with a
    null id take no part, and rows that repeat an id can each be a result.
    """
    spark = documents.sparkSession
    asked = queries.select(F.col("query_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).filter(
        "query_id is not null").dropDuplicates(["query_id"])
    held = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("doc_id is not null")
    passes = -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // pass_bytes) or 1

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query, word, count, _ = word_counts(texts(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(query)), pa.array(word.astype(np.uint64).view(np.int64)),
                                              pa.array(count.astype(np.int64))], ["query_id", "word", "n"])

    results = None
    for number in range(passes):
        own = asked.filter(F.pmod(F.xxhash64("query_id"), F.lit(passes)) == number)
        rows = own.mapInArrow(count_words, "query_id long, word long, n long").toArrow().sort_by(
            [("query_id", "ascending"), ("word", "ascending")])
        if not rows.num_rows:
            continue
        ids, query = np.unique(rows.column(0).to_numpy(), return_inverse=True)
        block = Queries(ids, query, rows.column(1).to_numpy().view(np.uint64), rows.column(2).to_numpy())
        vocabulary = spark.sparkContext.broadcast(block.vocabulary)

        def frequencies(batches: Iterator[pa.RecordBatch], vocabulary=vocabulary) -> Iterator[pa.RecordBatch]:
            counts, n, total = np.zeros(len(vocabulary.value), np.int64), 0, 0
            for _, items in _shards(batches):
                _, word, _, lengths = word_counts(items, vocabulary.value)
                counts += np.bincount(word, minlength=len(counts))
                n, total = n + len(items), total + int(lengths.sum())
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, (-1, -2))), pa.array(np.append(counts[seen], (n, total)))], ["word", "n"])

        found = held.mapInArrow(frequencies, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
        totals = np.zeros(len(block.vocabulary) + 2, np.int64)
        totals[found.column(0).to_numpy()] = found.column(1).to_numpy()
        block.weigh(totals[:-2], int(totals[-1]), totals[-2] / max(1, totals[-1]))
        sent = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
            for ids, items in _shards(batches):
                best = _search_shard(sent.value, ids, items, best, k)
            yield pa.RecordBatch.from_arrays([pa.array(sent.value.ids[best[0]]), pa.array(best[1]), pa.array(best[2])],
                                             ["query_id", "doc_id", "score"])

        near = held.mapInArrow(search, "query_id long, doc_id long, score double")
        results = near if results is None else results.union(near)
    if results is None:
        return spark.createDataFrame([], "query_id long, rank int, doc_id long, score double")
    # At most k rows per task and query reach this merge.
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("low"), "doc_id", "score"))), 1, k)
    return results.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("k", "b")).select(
        "query_id", (F.col("k") + 1).alias("rank"), "b.doc_id", "b.score")
