"""Packing documents into training sequences of a fixed number of tokens.

Documents are tokenised, closed by an end token and placed by the sum-of-squares
rule: each goes where the squared counts of open sequences per residual gap
become smallest, which keeps gaps of every size at hand.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuflow.llm.words import slices, word_hashes
from skuflow.session import cut_lineage

#: How the vocabulary's text is split before byte pairs merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

#: Pieces that one task packs. More make the sequences fuller by less than one in a thousand.
PIECES_PER_TASK = 200_000
#: Pieces whose ids a task turns into arrays at a time.
PIECES_AT_ONCE = 1000
#: Bytes of text that a task encodes at a time.
PORTION = 1 << 19


#: White space in the split pattern, as UTF-8.
SPACES = tuple(chr(c).encode() for c in (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                         0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
_NOT_BLANK = np.array([b != 0x20 for b in range(256)])
_WHITE = np.array([bytes([b]) in SPACES for b in range(256)])


class Encoder:
    """Token ids of texts.

    Tokens never reach across a space that follows other text, so each
    space-separated unit has its own ids. Units are known by their hashes, in a
    table of fixed size that keeps their ids. A text in which a space follows
    white space is encoded whole, as such runs split by what comes next.
    """

    SLOT_BITS, MOST_IDS = 21, 1 << 22

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks,
                                           special_tokens={END_OF_TEXT: len(ranks)})
        self._opens = np.array([word[:1] == b" " for word in sorted(ranks, key=ranks.get)])
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(1 << self.SLOT_BITS, np.uint64)
        #: Per slot: first id, number of ids, and whether the unit ends in white space.
        self._places = np.zeros((1 << self.SLOT_BITS, 3), np.int32)
        self._ids, self._used = np.zeros(1 << 20, np.uint32), 0

    def _whole(self, text: bytes) -> np.ndarray:
        return np.array(self._encoding.encode(text.decode(), allowed_special="all"), np.uint32)

    def _learn(self, units: list[bytes], spaced: np.ndarray) -> np.ndarray:
        """Encode new units, those with a space before them in one call, and return their places."""
        places = np.zeros((len(units), 3), np.int32)
        places[:, 2] = [u.endswith(SPACES) for u in units]
        after = np.flatnonzero(spaced)
        joined = b"".join([b" " + units[i] for i in after.tolist()])
        ids = np.array(self._encoding.encode_ordinary(joined.decode()), np.uint32)
        # The only space of a unit is its first byte, so it tells where each unit starts. A unit that
        # ends in white space could change the next one's split; such units are encoded on their own.
        alone = [*np.flatnonzero(~spaced).tolist()]
        if places[after, 2].any():
            alone, after, ids = list(range(len(units))), after[:0], ids[:0]
        starts = np.flatnonzero(self._opens[ids])
        places[after, 0] = starts
        places[after, 1] = np.diff(starts, append=len(ids))
        parts, n = [ids], len(ids)
        for i in alone:
            own = np.array(self._encoding.encode_ordinary((b" " * bool(spaced[i]) + units[i]).decode()), np.uint32)
            places[i, :2] = n, len(own)
            parts.append(own)
            n += len(own)
        if self._used + n > len(self._ids):
            self._ids = np.concatenate([self._ids[:self._used], np.zeros(len(self._ids) + n, np.uint32)])
        self._ids[self._used:self._used + n] = np.concatenate(parts)
        places[:, 0] += self._used
        self._used += n
        return places

    def encode(self, items: list[bytes]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        if self._used > self.MOST_IDS:
            self._forget()
        data = b" ".join(items)
        raw = np.frombuffer(data, np.uint8)
        offsets = np.cumsum([0, *(len(t) + 1 for t in items)])
        hashes, starts = word_hashes(data, _NOT_BLANK)
        bounds = np.searchsorted(starts, offsets)
        spaced = np.ones(len(starts), bool)
        opening = bounds[:-1][bounds[:-1] < len(starts)]
        spaced[opening[starts[opening] == offsets[:len(opening)]]] = False
        hashes = hashes + ~spaced
        slots = (hashes >> np.uint64(64 - self.SLOT_BITS)).astype(np.int64)
        places = self._places[slots]
        new = np.flatnonzero(self._keys[slots] != hashes)
        if len(new):
            keys, first, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            at = starts[new[first]]
            gaps = np.append(np.flatnonzero(raw == 0x20), len(raw))
            ends = gaps[np.searchsorted(gaps, at)]
            learnt = self._learn([data[a:b] for a, b in zip(at.tolist(), ends.tolist())], spaced[new[first]])
            places[new] = learnt[which.ravel()]
            free = self._keys[slots[new[first]]] == 0
            self._keys[slots[new[first]][free]] = keys[free]
            self._places[slots[new[first]][free]] = learnt[free]
        total = np.concatenate(([0], np.cumsum(places[:, 1], dtype=np.int64)))
        ids = self._ids[np.repeat(places[:, 0] - total[:-1], places[:, 1]) + np.arange(total[-1])]

        # Texts in which a space follows white space, or that end in a space.
        wide = (raw[1:] == 0x20) & _WHITE[raw[:-1]]
        between = offsets[1:-1] - 2
        wide[between[between >= 0]] = False  # the space between two texts
        whole = set((np.searchsorted(offsets, np.flatnonzero(wide) + 1, side="right") - 1).tolist())
        ended = np.flatnonzero(places[:, 2])
        whole |= set((np.searchsorted(bounds, ended[~np.isin(ended + 1, bounds)], side="right") - 1).tolist())
        for i, text in enumerate(items):
            if i in whole or text[-1:] == b" " or b"<|" in text and END_OF_TEXT.encode() in text:
                yield self._whole(text)
            else:
                yield ids[total[bounds[i]]:total[bounds[i + 1]]]


@lru_cache(maxsize=1)
def encoder(ranks_file: str) -> Encoder:
    """The worker process's encoder, as reading a vocabulary takes a while."""
    return Encoder(ranks_file)


def token_pieces(documents: DataFrame, ranks_file: str, capacity: int, end_id: int) -> DataFrame:
    """(key, doc_id, piece, start, length, ids): each document's ids and ``end_id``, cut only if too long.

    Keys differ between all pieces of a run, but not between runs. The ids are
    little-endian numbers of two bytes each, or of four if one of them needs more.
    """
    kind = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                      ("length", pa.int64()), ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks_file).encode
        key = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part, items in slices(batch, 1, PORTION):
                rows, held = [], []
                for doc_id, ids in zip(part.column(0).to_pylist(), encode(items)):
                    held += [ids.astype(np.int32), np.array([end_id], np.int32)]
                    n = len(ids) + 1
                    cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                    rows += [(key + len(rows) + k, doc_id, k, a, b - a) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                key += len(rows)
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), kind.types)]
                values = np.concatenate(held)
                values = values.astype("<u2" if values.max() < 1 << 16 else "<u4")
                ends = np.cumsum([0, *(r[-1] for r in rows)]) * values.itemsize
                data = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(values)])
                yield pa.RecordBatch.from_arrays([*columns, data], schema=kind)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "key long, doc_id long, piece int, start long, length long, ids binary")


def with_listed_ids(pieces: DataFrame) -> DataFrame:
    """Turn the ids of ``token_pieces`` into arrays."""
    place = pieces.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PIECES_AT_ONCE):
                part = batch.slice(start, PIECES_AT_ONCE)
                lengths = part.column("length").to_numpy()
                ids = [np.frombuffer(held, f"<u{len(held) // n}") for held, n in zip(part.column("ids").to_pylist(), lengths.tolist())]
                ends = pa.array(np.concatenate(([0], np.cumsum(lengths))), pa.int32())
                columns = part.columns
                columns[place] = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids).astype(np.int32)))
                yield pa.RecordBatch.from_arrays(columns, part.schema.names)

    kinds = [f"{name} {'array<int>' if name == 'ids' else kind}" for name, kind in pieces.dtypes]
    return pieces.mapInArrow(run, ", ".join(kinds))


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item, placed in the given order.

    An item of length s turns a bin of gap g into one of gap g - s. With N(g)
    open bins of gap g, the sum of squares changes by 2 (N(g - s) - N(g) + 1).
    Full and new bins are not open, so they count nothing. Of equal changes the
    smallest gap is taken.
    """
    open_bins = np.zeros(capacity + 1, np.int64)  # N(g); the ends stay 0
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, n_bins = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i, s in enumerate(lengths.tolist()):
        change = 2 * (open_bins[: capacity + 1 - s] - open_bins[s:]) + 2
        change[0] -= 1  # the bin is full and no longer open
        change[-1] -= 1  # the bin is new
        change[:-1][open_bins[s:-1] == 0] = np.iinfo(np.int64).max
        gap = s + int(np.argmin(change))
        if gap == capacity:
            which, n_bins = n_bins, n_bins + 1
        else:
            which = waiting[gap].pop()
            open_bins[gap] -= 1
        bins[i], offsets[i] = which, capacity - gap
        if gap > s:
            waiting[gap - s].append(which)
            open_bins[gap - s] += 1
    return bins, offsets


def packing_order(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Items over half a sequence first, falling; then the others in a fixed random order; the smallest last, falling.

    The rule works best on mixed sizes, and small items fill what is left.
    """
    shuffled = np.random.default_rng(0).permutation(len(lengths))
    own = lengths[shuffled]
    kind = np.where(own > capacity // 2, 0, np.where(own > capacity // 10, 1, 2))
    return shuffled[np.lexsort((np.where(kind == 1, 0, -own), kind))]


def pack_documents(documents: DataFrame, ranks_file: str, capacity: int = 2048, end_id: int = 0,
                   per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens.

    ``documents`` has doc_id and text; other columns are ignored. ``ranks_file``
    is a byte-pair vocabulary that every machine can read. Only documents longer
    than a sequence are cut; the first piece may be shorter than a sequence, the
    others fill one. Returns, per piece, doc_id, piece (from 0), start (the
    document's tokens before it), length, ids (its tokens), sequence_id and
    offset (its place there); a sequence is the ids of its pieces by offset. A
    null or empty text has the end token alone. Repeated rows and null ids are
    packed like any other row.
    """
    pieces = cut_lineage(token_pieces(documents, ranks_file, capacity, end_id))
    tasks = -(-pieces.count() // per_task) or 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        # Sorted first, so that a task that runs again packs alike.
        rows = pa.Table.from_batches(held).sort_by([(c, "ascending") for c in ("doc_id", "piece", "length", "key")])
        lengths = rows.column("length").to_numpy()
        order = packing_order(lengths, capacity)
        bins, offsets = np.empty_like(lengths), np.empty_like(lengths)
        bins[order], offsets[order] = sum_of_squares(lengths[order], capacity)
        bins += TaskContext.get().partitionId() << 40
        yield from pa.table({"key": rows.column("key"), "sequence_id": bins, "offset": offsets}).combine_chunks().to_batches()

    # Only lengths are held in memory to place the pieces; their ids are joined to the places.
    places = pieces.select("key", "doc_id", "piece", "length").repartition(tasks, "doc_id", "piece").mapInArrow(
        run, "key long, sequence_id long, offset long")
    return with_listed_ids(pieces.join(places, "key").drop("key"))
