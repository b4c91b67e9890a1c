"""A positional index of the corpus that finds benchmark passages in documents.

The index is a table of shards. A shard holds some megabytes of text as
postings: each of its terms with the places where the term stands. Test items
are looked up shard by shard. A window of an item starts from the postings of
the term that is rarest in the shard, shifted by the term's offset in the window,
and is intersected with the shifted postings of the other terms, rarest first.
The index is built once and answers any number of benchmarks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skuflow.llm.words import ALPHANUMERIC, LOWER, portions, texts, word_hashes
from skuflow.session import cut_lineage

#: Bytes of text, and documents, in a shard. A longer document is a shard of its own.
SHARD_BYTES, SHARD_DOCUMENTS = 1 << 23, 1 << 16
#: Words of an exact window, and of the span in which its words count as near.
WINDOW, SPAN = 10, 20
#: Places left free between documents, so that no span covers two of them. Windows and spans may be this long.
GAP = 64
#: Words of test items that one pass over the index looks up. Every task holds them.
PASS_WORDS = 1 << 17
#: Words in a piece of a test item, and candidate places compared at a time.
PIECE, CANDIDATES = 4096, 1 << 18

INDEX = ("shard long, doc_ids array<long>, starts array<int>, lengths array<int>, "
         "terms array<long>, counts array<int>, places array<int>")
SPANS = "spans array<struct<start: long, stop: long>>"
FOUND = f"shard long, number int, doc_id long, n_words long, {SPANS}, items array<string>, near_items array<string>"


def _one(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column with one row."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))


def _terms(items: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in order, and how many each text has."""
    hashes, starts = word_hashes(b"\n".join(items).translate(LOWER), ALPHANUMERIC)
    return hashes, np.diff(np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in items)])))


def index_documents(documents: DataFrame) -> DataFrame:
    """One row per shard: its documents, and the places of each term in them.

    ``documents`` has doc_id and text; other columns are ignored. Words are runs
    of letters, digits and non-ASCII characters, with A-Z lower-cased. Null and
    empty texts have no words but stay in the index. Rows that repeat an id, or
    have none, are documents of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32  # the same if the task runs again
        for batch in batches:
            items = texts(batch.column(1))
            for a, b in portions(items, SHARD_BYTES):
                for first in range(a, b, SHARD_DOCUMENTS):
                    last = min(b, first + SHARD_DOCUMENTS)
                    hashes, lengths = _terms(items[first:last])
                    starts = np.cumsum(lengths + GAP) - lengths - GAP
                    places = np.arange(len(hashes)) + np.repeat(np.arange(len(lengths)) * GAP, lengths)
                    order = np.argsort(hashes, kind="stable")
                    terms, counts = np.unique(hashes[order], return_counts=True)
                    shard += 1
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([shard]), pa.ListArray.from_arrays([0, last - first], batch.column(0).slice(first, last - first)),
                         _one(starts, pa.int32()), _one(lengths, pa.int32()), _one(terms.view(np.int64), pa.int64()),
                         _one(counts, pa.int32()), _one(places[order], pa.int32())],
                        ["shard", "doc_ids", "starts", "lengths", "terms", "counts", "places"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, INDEX)


def store_index(index: DataFrame) -> DataFrame:
    """Write the index to the shared folder and return a DataFrame reading it.

    Each shard is a row group of its own. A task then holds one shard while it writes or
    reads, not all shards of its part of the corpus.
    """
    return cut_lineage(index, **{"parquet.block.row.count.limit": 1})


def _item_pieces(items: DataFrame, window: int) -> DataFrame:
    """(item_id, terms) in pieces of bounded length; each window of an item stands whole in one piece."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, pieces = [], []
            for item_id, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                terms = _terms([text])[0].view(np.int64)
                for first in range(0, max(1, len(terms) - window + 1) if len(terms) else 0, PIECE):
                    ids.append(item_id)
                    pieces.append(terms[first:first + PIECE + window - 1])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(pieces, pa.list_(pa.int64()))], ["item_id", "terms"])

    return items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).mapInArrow(run, "item_id string, terms array<long>")


class Windows:
    """All windows of some test items: their terms as places in a sorted vocabulary, or -1 beyond a short item's end."""

    def __init__(self, ids: list[str | None], pieces: list[np.ndarray], window: int):
        self.vocabulary, flat = np.unique(np.concatenate(pieces).view(np.uint64), return_inverse=True)
        self.names = sorted({name for name in ids if name is not None})
        number = {name: k for k, name in enumerate(self.names)}
        rows, at = [], 0
        for piece in pieces:
            own = np.full(max(window, len(piece)), -1, np.int32)
            own[:len(piece)] = flat[at:at + len(piece)]
            at += len(piece)
            rows.append(np.lib.stride_tricks.sliding_window_view(own, window))
        self.terms = np.concatenate(rows)
        self.item = np.repeat([number.get(name, -1) for name in ids], [len(r) for r in rows])


class Postings:
    """A shard's postings of the terms that test items use."""

    def __init__(self, vocabulary: np.ndarray, terms: np.ndarray, counts: np.ndarray, places: np.ndarray):
        at = np.minimum(np.searchsorted(terms, vocabulary), len(terms) - 1)
        self.counts = np.where(terms[at] == vocabulary, counts[at], 0).astype(np.int64)
        self.starts = np.cumsum(self.counts) - self.counts
        source = (np.cumsum(counts) - counts)[at]
        self.places = places[np.arange(self.counts.sum()) + np.repeat(source - self.starts, self.counts)].astype(np.int64)
        self.keys = (np.repeat(np.arange(len(vocabulary)), self.counts) << 32) + self.places

    def next_place(self, term: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Each term's first place at or after ``place``, or one beyond all others."""
        at = np.searchsorted(self.keys, (term.astype(np.int64) << 32) + np.maximum(place, 0))
        inside = at < self.starts[term] + self.counts[term]
        return np.where(inside, self.places[np.minimum(at, len(self.places) - 1)], 1 << 40)

    def exact(self, terms: np.ndarray, offsets: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Rows whose terms (-1: none) all stand at their offsets from ``start``; the first column is known to."""
        left = np.arange(len(start))
        for term, offset in zip(terms.T[1:], offsets.T[1:]):
            place = start[left] + offset[left]
            left = left[(term[left] < 0) | (self.next_place(term[left], place) == place)]
        return left

    def near(self, terms: np.ndarray, anchor: np.ndarray, span: int) -> np.ndarray:
        """Rows whose terms all stand within ``span`` words that hold ``anchor``, a place of the first column's term."""
        left = np.arange(len(anchor))
        for term in terms.T[1:]:
            left = left[(term[left] < 0) | (self.next_place(term[left], anchor[left] - span + 1) < anchor[left] + span)]
        found = np.zeros(len(left), bool)
        for start in (anchor[left] - back for back in range(span)):
            whole = np.ones(len(left), bool)
            for term in terms[left].T[1:]:
                whole &= (term < 0) | (self.next_place(term, start) < start + span)
            found |= whole
        return left[found]


def _matches(postings: Postings, terms: np.ndarray, span: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Windows and starts of exact matches, then windows and places of near ones, some candidates at a time."""
    counts = np.where(terms < 0, np.iinfo(np.int64).max, postings.counts[terms])
    alive = np.flatnonzero(counts.min(axis=1) > 0)
    offsets = np.argsort(counts[alive], axis=1, kind="stable")  # rarest first, and what is beyond a short item last
    terms = np.take_along_axis(terms[alive], offsets, axis=1)
    ends = np.cumsum(postings.counts[terms[:, 0]])
    for first in range(0, int(ends[-1]) if len(ends) else 0, CANDIDATES):
        k = np.arange(first, min(int(ends[-1]), first + CANDIDATES))
        row = np.searchsorted(ends, k, side="right")
        rarest = terms[row, 0]
        anchor = postings.places[postings.starts[rarest] + k - ends[row] + postings.counts[rarest]]
        start = anchor - offsets[row, 0]
        exact = postings.exact(terms[row], offsets[row], start)
        others = np.delete(np.arange(len(k)), exact)
        near = others[postings.near(terms[row[others]], anchor[others], span)]
        yield alive[row[exact]], start[exact], alive[row[near]], anchor[near]


def _look_up(windows: Windows, shard: dict[str, np.ndarray], span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Edges of hit words over the shard's places, and (document, item) pairs found exactly, and at least nearly."""
    starts, n_items = shard["starts"], len(windows.names)
    size = (windows.terms >= 0).sum(axis=1)
    edges = np.zeros(int(starts[-1] + shard["lengths"][-1]) + GAP, np.int32)
    exact, near = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]

    def pairs(window: np.ndarray, place: np.ndarray) -> np.ndarray:
        named = windows.item[window] >= 0
        document = np.searchsorted(starts, place[named], side="right") - 1
        return np.unique(document * n_items + windows.item[window[named]])

    postings = Postings(windows.vocabulary, shard["terms"].view(np.uint64), shard["counts"], shard["places"])
    for window, start, near_window, place in _matches(postings, windows.terms, span):
        np.add.at(edges, start, 1)
        np.add.at(edges, start + size[window], -1)
        exact.append(pairs(window, start))
        near.append(pairs(near_window, place))
    exact = np.unique(np.concatenate(exact))
    return np.diff((np.cumsum(edges) > 0).astype(np.int8), prepend=0), exact, np.unique(np.concatenate((exact, *near)))


def _spans(first: np.ndarray, stop: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A list column of word ranges."""
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(first, pa.int64()), pa.array(stop, pa.int64())], ["start", "stop"]))


def _documents_of(row: pa.RecordBatch, windows: Windows | None, span: int) -> pa.RecordBatch:
    """The result rows of one shard."""
    shard = {name: row.column(name).flatten().to_numpy() for name in ("starts", "lengths", "terms", "counts", "places")}
    ids, starts, none = row.column("doc_ids").flatten(), shard["starts"].astype(np.int64), np.zeros(0, np.int64)
    found = _look_up(windows, shard, span) if windows and len(shard["terms"]) else (none, none, none)
    first, stop = np.flatnonzero(found[0] == 1), np.flatnonzero(found[0] == -1)
    ends = np.searchsorted(first, np.append(starts, np.iinfo(np.int64).max))
    own, names = np.repeat(starts, np.diff(ends)), windows.names if windows else []

    def items(pairs: np.ndarray) -> pa.Array:
        ends = np.searchsorted(pairs, np.arange(len(ids) + 1) * len(names))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(names, pa.string()).take(pa.array(pairs % max(1, len(names)))))

    return pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(row.column("shard").to_numpy(), len(ids))), pa.array(np.arange(len(ids)), pa.int32()), ids,
         pa.array(shard["lengths"], pa.int64()), _spans(first - own, stop - own, ends), items(found[1]), items(found[2])],
        ["shard", "number", "doc_id", "n_words", "spans", "items", "near_items"])


def _joined(results: DataFrame) -> DataFrame:
    """One row per document from those of several passes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, stop, sizes = [], [], [0]
            for spans in batch.column("spans").to_pylist():
                last = -1
                for span in spans:  # sorted by start
                    if span["start"] > last:
                        first.append(span["start"])
                        stop.append(span["stop"])
                    last = stop[-1] = max(stop[-1], span["stop"])
                sizes.append(len(first))
            yield batch.set_column(batch.schema.get_field_index("spans"), "spans", _spans(first, stop, sizes))

    def all_of(name: str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)

    joined = results.groupBy("shard", "number").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), *map(all_of, ("spans", "items", "near_items")))
    return joined.mapInArrow(run, FOUND)


def find_passages(index: DataFrame, items: DataFrame, window: int = WINDOW, span: int = SPAN, pass_words: int = PASS_WORDS) -> DataFrame:
    """Where windows of test items stand in the indexed documents.

    ``items`` has item_id and text; other columns are ignored. A window is
    ``window`` consecutive words of an item; an item with fewer words is one
    window, and one without words none. Returns, per document, doc_id, n_words,
    spans (ranges of words, from 0, that lie in exact occurrences), items (ids
    whose windows stand there word by word) and near_items (those, and items of
    which all words of a window stand within ``span`` words in any order). Ids
    are distinct, sorted strings. An item without an id marks words but is not listed.
    """
    if not 0 < window <= span <= GAP:
        raise ValueError(f"a window must have 1 to span words, and a span {GAP} at most")
    pieces = cut_lineage(_item_pieces(items, window))
    passes = -(-(pieces.agg(F.sum(F.size("terms"))).first()[0] or 0) // pass_words) or 1
    results = None
    for number in range(passes):
        own = pieces.filter(F.pmod(F.xxhash64("item_id", "terms"), F.lit(passes)) == number).toArrow()
        windows = Windows(own.column(0).to_pylist(), [np.array(t) for t in own.column(1).to_pylist()], window) if own.num_rows else None
        sent = index.sparkSession.sparkContext.broadcast(windows)

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    yield _documents_of(batch.slice(row, 1), sent.value, span)

        found = cut_lineage(index.mapInArrow(run, FOUND))  # written at once, so that only one pass's items are held
        sent.destroy()
        results = found if results is None else results.unionByName(found)
    return (results if passes == 1 else _joined(results)).drop("shard", "number")
