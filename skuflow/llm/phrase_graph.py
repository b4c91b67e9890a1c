"""Collocations from a weighted graph of the corpus's longest word sequences.

A node is a sequence of words, and each word of a text adds one edge: the
longest sequence that starts there. Only these edges are counted over the corpus. The
count of a shorter sequence is what flows out of its node into longer ones, plus
the edges that end there with their piece of text. Along a path without branches
all counts are equal, so the path is compacted to its longest sequence.

A phrase cannot be more frequent than its words and word pairs. These are counted
first, and edges stop before a pair that is too rare. Frequent pairs are passed
to the tasks as a bitmap of fixed size. A bitmap that lets rare pairs through
makes edges longer than needed but changes no count of a frequent phrase.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skuflow.llm.words import LOWER, mix, slices, word_hashes
from skuflow.session import cut_lineage

#: Bytes that end a piece of text, and those of words.
ENDS_PIECE = np.array([chr(b) in ".,;:!?\n\v\f\r" for b in range(256)])
IN_WORD = np.array([not ENDS_PIECE[b] and b not in b" \t" for b in range(256)])
_WORD = re.compile(rb"[^ \t.,;:!?\n\v\f\r]+")

#: Bytes of text whose sequences a task counts at a time, and bits of the bitmap of frequent words and pairs.
PORTION, FILTER_BITS = 1 << 21, 1 << 26
#: Counted rows that a task hands over at a time.
ROWS = 1 << 16
#: Parts in which each language's phrases are ranked first, so that few are left to rank together.
RANKING_PARTS = 64
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Portion:
    """Some texts as word ids, which differ between languages, and whether each word goes on in the next one's piece."""

    def __init__(self, items: list[bytes], languages: list[str]):
        self.data = b"\n".join(items).translate(LOWER)
        hashes, self.starts = word_hashes(self.data, IN_WORD)
        pieces = np.cumsum(ENDS_PIECE[np.frombuffer(self.data, np.uint8)], dtype=np.int32)[self.starts]
        lengths = np.diff(np.searchsorted(self.starts, np.cumsum([0, *(len(t) + 1 for t in items)])))
        self.names, number = np.unique(np.array(languages, object), return_inverse=True)
        self.salts = np.array([int.from_bytes(hashlib.blake2b(n.encode(), digest_size=8).digest()) for n in self.names], np.uint64)
        self.language = np.repeat(number, lengths)
        self.words = mix(hashes ^ self.salts[self.language])
        self.goes_on = np.append(pieces[1:] == pieces[:-1], False)[:len(pieces)]

    def pairs(self) -> np.ndarray:
        """A key of each word with the next."""
        return mix(self.words * _FACTOR + np.append(self.words[1:], np.uint64(0))[:len(self.words)])

    def text(self, place: int) -> bytes:
        """The word at a place."""
        return _WORD.match(self.data, self.starts[place])[0]


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[Portion]:
    for batch in batches:
        for part, items in slices(batch, 0, PORTION):
            yield Portion(items, part.column(1).to_pylist())


def _in_slices(columns: list, names: list[str]) -> Iterator[pa.RecordBatch]:
    """The columns as batches of ``ROWS`` rows at most, as Spark holds each batch whole."""
    rows = pa.RecordBatch.from_arrays([*map(pa.array, columns)], names)
    for start in range(0, rows.num_rows, ROWS):
        yield rows.slice(start, ROWS)


def _bitmap(keys: DataFrame, bits: int) -> Broadcast:
    """A bitmap of the hashes in ``key``, of fixed size."""
    place = F.col("key").bitwiseAND(F.lit(bits - 1))
    chunks = keys.select(F.shiftright(place, 6).alias("chunk"), place.bitwiseAND(F.lit(63)).cast("int").alias("bit")).groupBy("chunk").agg(
        F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()
    held = np.zeros(bits // 64, np.uint64)
    held[chunks.column(0).to_numpy()] = chunks.column(1).to_numpy().view(np.uint64)
    return keys.sparkSession.sparkContext.broadcast(held)


def _holds(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & np.uint64(64 * len(bitmap) - 1)
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _frequent_keys(documents: DataFrame, min_count: int) -> DataFrame:
    """Hashes of the words and word pairs that occur ``min_count`` times or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own in _portions(batches):
            keys, counts = np.unique(np.concatenate((own.words, own.pairs()[own.goes_on])), return_counts=True)
            yield from _in_slices([keys.view(np.int64), counts], ["key", "n"])

    return documents.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count).select("key")


def _edges(documents: DataFrame, frequent: Broadcast, longest: int) -> DataFrame:
    """(lang, w1, w2, ..., size, n): the longest sequence at each frequent word, up to a piece's end or a rare pair.

    Unused words are 0. Rows of size 0 hold each language's number of words.
    """
    names = [f"w{k + 1}" for k in range(longest)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own in _portions(batches):
            follows = own.goes_on & _holds(frequent.value, own.pairs())
            rest = np.flatnonzero(_holds(frequent.value, own.words))
            size, key = np.ones(len(own.words), np.int32), own.words.copy()
            starts = rest
            for k in range(1, longest):
                rest = rest[follows[rest + k - 1]]
                size[rest] += 1
                key[rest] = mix(key[rest] * _FACTOR + own.words[rest + k])
            _, first, counts = np.unique(key[starts], return_index=True, return_counts=True)
            first = starts[first]
            padded = np.append(own.words, np.zeros(longest, np.uint64)).view(np.int64)
            columns = [np.where(size[first] > k, padded[first + k], 0) for k in range(longest)]
            salts, none = own.salts.view(np.int64), np.zeros(len(own.salts), np.int64)
            totals = [salts, *[none] * longest, none.astype(np.int32), np.bincount(own.language, minlength=len(none))]
            for part in (totals, [salts[own.language[first]], *columns, size[first], counts]):
                yield from _in_slices(part, ["lang", *names, "size", "n"])

    return documents.mapInArrow(run, "lang long, " + ", ".join(f"{name} long" for name in names) + ", size int, n long")


def _phrase_counts(edges: DataFrame, longest: int, min_count: int) -> DataFrame:
    """(lang, words, n) of all frequent sequences: a node's count is its flow into longer sequences plus the edges that end there."""
    levels, flow = [], None
    for size in range(longest, 0, -1):
        words = [f"w{k + 1}" for k in range(size)]
        ending = edges.filter(F.col("size") == size).select("lang", *words, "n")
        flow = (ending if flow is None else ending.union(flow.select("lang", *words, "n"))).groupBy("lang", *words).agg(F.sum("n").alias("n"))
        levels.append(flow.filter(F.col("n") >= min_count).select("lang", F.array(*words).alias("words"), "n"))
    return reduce(DataFrame.union, levels)


def _compacted(phrases: DataFrame) -> DataFrame:
    """Phrases of two or more words without those that only occur inside a longer one.

    Counts never rise along a path, so a phrase lies in a longer one of the same
    count exactly if it does so with one word more at either end.
    """
    size = F.size("words")
    longer = phrases.filter(size > 2).select(
        F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1))).alias("words"), "n").distinct()
    return phrases.filter(size > 1).join(longer, ["words", "n"], "left_anti")


def _scored(phrases: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """(lang, words, a, l, r, n, score) with the score of each phrase's weakest cut; of equal cuts the first counts."""
    def side(name: str) -> DataFrame:
        return counts.select(F.col("words").alias(f"{name}_words"), F.col("n").alias(name))

    size = F.size("words")
    cuts = phrases.withColumnRenamed("n", "a").join(totals, "lang").withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).withColumns(
        {"l_words": F.slice("words", F.lit(1), F.col("k")), "r_words": F.slice("words", F.col("k") + 1, size - F.col("k"))})
    # Products may exceed 64 bits; decimals hold them exactly.
    score = F.expr("(1000 * cast(a as decimal(16)) * cast(n as decimal(16))) div (cast(l as decimal(18)) * cast(r as decimal(18)))")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r"))
    return cuts.join(side("l"), "l_words").join(side("r"), "r_words").groupBy("lang", "words", "a", "n").agg(
        weakest.alias("cut")).select("lang", "words", "a", "cut.l", "cut.r", "n", "cut.score")


def _leading(phrases: DataFrame, top: int) -> DataFrame:
    """The phrases of each language that fewer than ``top`` others beat; the last place may be shared."""
    def lead(rows: DataFrame, *part: Column | str) -> DataFrame:
        rank = F.rank().over(Window.partitionBy("lang", *part).orderBy(F.desc("score"), F.desc("a")))
        return rows.withColumn("rank", rank).filter(F.col("rank") <= top).drop("rank")

    return lead(lead(phrases, F.pmod(F.xxhash64("words"), F.lit(RANKING_PARTS))))


def _word_texts(documents: DataFrame, wanted: Broadcast) -> DataFrame:
    """(id, language, word) of the wanted words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)  # at most the wanted words
        for own in _portions(batches):
            place = np.flatnonzero(_holds(wanted.value, own.words))
            ids, first = np.unique(own.words[place], return_index=True)
            new = ~np.isin(ids, seen)
            ids, place = ids[new], place[first[new]]
            seen = np.concatenate((seen, ids))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids.view(np.int64)), pa.array(own.names[own.language[place]], pa.string()),
                 pa.array([own.text(k).decode() for k in place], pa.string())], ["id", "language", "word"])

    return documents.mapInArrow(run, "id long, language string, word string").distinct()


def mine_phrases(documents: DataFrame, min_count: int = 100, longest: int = 5, top: int = 2000, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Each language's ``top`` phrases whose words stand together far more often than by chance.

    ``documents`` has text and lang (null: ``und``); other columns are ignored. A-Z
    are lower-cased, texts are cut into pieces at punctuation and line ends, and
    pieces into words at spaces and tabs. Null and empty texts have no words, and
    repeated rows count each time. A phrase has 2 to ``longest`` words and occurs
    ``min_count`` times or more within pieces. One that only occurs inside a longer phrase is left out.

    Returns lang, rank (from 1), phrase, a (its count), l and r (counts of its
    two parts at the weakest cut), n (words of the language) and score
    (1000 a n / (l r), rounded down). Ties go to the greater count, then to the
    phrase that sorts first. ``filter_bits``, a power of two, bounds the bitmap that
    every task holds; more frequent pairs than bits cost time, not results.
    """
    if longest < 2 or min_count < 1:
        raise ValueError("phrases have two words or more and occur at least once")
    read = documents.select(F.col("text").cast("string"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    frequent = _bitmap(_frequent_keys(read, min_count), filter_bits)
    edges = cut_lineage(_edges(read, frequent, longest))
    frequent.destroy()
    counts = cut_lineage(_phrase_counts(edges, longest, min_count))
    phrases = _compacted(counts)

    totals = edges.filter("size = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    best = cut_lineage(_leading(_scored(phrases, counts, totals), top))

    wanted = _bitmap(best.select(F.explode("words").alias("key")).distinct(), filter_bits)
    words = cut_lineage(_word_texts(read, wanted))
    wanted.destroy()
    phrase = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]), " ")
    numbers = ["a", "l", "r", "n", "score"]
    named = best.select("words", *numbers, F.posexplode("words").alias("place", "id")).join(words, "id").groupBy(
        "words", *numbers, F.col("language").alias("lang")).agg(phrase.alias("phrase"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase")))
    return named.withColumn("rank", rank).filter(F.col("rank") <= top).select("lang", "rank", "phrase", *numbers)
