"""A text quality classifier learnt from trusted good texts and unlabelled ones.

Positive-unlabelled learning: the risk on bad texts is estimated as the risk of
calling unlabelled texts good, less the part that good texts have in it. It is
kept from falling below zero, so the model cannot gain by overfitting. The share
of good texts among the unlabelled is estimated from the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skuflow.llm.words import BLOCK_BYTES, LOWER, NOT_SPACE, distinct, portions, texts, word_hashes

#: Documents sampled to learn from, labelled or not. The sample's features, not its texts, reach the driver.
SAMPLE_DOCUMENTS = 60_000

_LETTERS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\t\r\x0b\x0c", "\n",
            ".", ",;:", "!?", "'\"()-", "|", "#$%&*+/<=>@[\\]^_`{}~"]
#: Per byte: its class. Class 0 holds control characters, the last one non-ASCII characters.
_CLASS = np.array([next((k + 1 for k, c in enumerate(_LETTERS) if chr(b) in c), 0) if b < 0x80 else len(_LETTERS) + 1
                   for b in range(256)])
N_CLASSES = len(_LETTERS) + 2
N_FEATURES = N_CLASSES + 8


def features(items: list[bytes]) -> np.ndarray:
    """One row per text: shares of character classes, word and line lengths, and how far words repeat."""
    out = np.zeros((len(items), N_FEATURES))
    for first, last in portions(items, BLOCK_BYTES):
        part = items[first:last]
        sizes = np.array([len(t) for t in part])
        counts = np.array([sum(np.bincount(_CLASS[np.frombuffer(t, np.uint8, min(BLOCK_BYTES, len(t) - at), at)], minlength=N_CLASSES)
                               for at in range(0, len(t), BLOCK_BYTES)) + np.zeros(N_CLASSES, np.int64) for t in part])
        hashes, starts = word_hashes(b"\n".join(part).translate(LOWER), NOT_SPACE)
        bounds = np.searchsorted(starts, np.cumsum([0, *(sizes + 1)]))
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            own, n, row = hashes[a:b], max(1, b - a), out[first + i]
            pairs = own[1:] * np.uint64(3) + own[:-1]
            row[:N_CLASSES] = np.sqrt(counts[i] / max(1, sizes[i]))
            row[N_CLASSES:] = (
                np.log1p(b - a), sizes[i] / n / 10, np.log1p((b - a) / (1 + counts[i, 6])),
                len(distinct(own)) / n, len(distinct(pairs)) / n, np.sqrt(np.count_nonzero(own[1:] == own[:-1]) / n),
                np.sqrt(counts[i, 2] / max(1, counts[i, 1] + counts[i, 2])), sizes[i] == 0)
    return out


@dataclass(frozen=True)
class QualityModel:
    """A small network over text features; ``prior`` is the estimated share of good texts."""

    mean: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    prior: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """How likely each text is good, 0 to 1."""
        w, b, v, c = self.layers
        hidden = np.tanh(np.clip((rows - self.mean) / self.scale, -6, 6) @ w + b)
        return 1 / (1 + np.exp(-np.clip(hidden @ v + c, -30, 30)))


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray, least: int = 50) -> float:
    """The share of good texts among the unlabelled, from scores that tell both samples apart.

    Above any score, good texts are at most all of the unlabelled ones, so the
    ratio of the two tails is at least the share. It is taken where it is
    smallest, with an allowance for chance, over the upper half of good texts
    and more.
    """
    cuts = np.quantile(good, np.linspace(0, 0.5, 51))
    tail = (good[None, :] >= cuts[:, None]).mean(axis=1)
    other = (unlabelled[None, :] >= cuts[:, None]).mean(axis=1)
    slack = np.sqrt(1 / max(least, len(good))) + np.sqrt(1 / max(least, len(unlabelled)))
    best = int(np.argmin((other + slack) / tail))
    return float(np.clip(other[best] / tail[best], 0.05, 0.99))


def fit_quality(good: np.ndarray, unlabelled: np.ndarray, hidden: int = 16, steps: int = 1500, seed: int = 7) -> QualityModel:
    """Minimise the non-negative unbiased risk over feature rows of good and of unlabelled texts."""
    if not len(good) or not len(unlabelled):
        raise ValueError("learning takes both good and unlabelled texts")
    both = np.concatenate([good, unlabelled])
    mean, scale = both.mean(axis=0), both.std(axis=0) + 1e-3

    def fitted(good: np.ndarray, unlabelled: np.ndarray, prior: float, corrected: bool, steps: int) -> QualityModel:
        random = np.random.default_rng(seed)
        layers = [random.normal(0, 1 / np.sqrt(N_FEATURES), (N_FEATURES, hidden)), np.zeros(hidden),
                  random.normal(0, 1 / np.sqrt(hidden), hidden), np.zeros(1)]
        moments = [[np.zeros_like(x), np.zeros_like(x)] for x in layers]
        p = np.clip((good - mean) / scale, -6, 6)
        u = np.clip((unlabelled - mean) / scale, -6, 6)
        for step in range(1, steps + 1):
            x = np.concatenate([p[random.integers(0, len(p), 512)], u[random.integers(0, len(u), 1024)]])
            own = np.arange(len(x)) < 512
            h = np.tanh(x @ layers[0] + layers[1])
            score = 1 / (1 + np.exp(-np.clip(h @ layers[2] + layers[3], -30, 30)))
            if corrected:
                # Logistic loss as "bad" is -log(1 - score), with gradient score; as "good" it has gradient score - 1.
                bad = -np.log1p(-np.minimum(score, 1 - 1e-12))
                negative = bad[~own].mean() - prior * bad[own].mean()
                if negative >= 0:
                    slope = np.where(own, prior * (score - 1) / 512 - prior * score / 512, score / 1024)
                else:  # step back from the overfitted part
                    slope = np.where(own, prior * score / 512, -score / 1024)
            else:
                slope = np.where(own, (score - 1) / 512, score / 1024)
            back = slope[:, None] * layers[2] * (1 - h * h)
            slopes = [x.T @ back + 1e-4 * layers[0], back.sum(axis=0), h.T @ slope + 1e-4 * layers[2], np.array([slope.sum()])]
            rate = 0.01 * min(1, 3 * (1 - step / (steps + 1)))
            for layer, (m, v), g in zip(layers, moments, slopes):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                layer -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        return QualityModel(mean, scale, (layers[0], layers[1], layers[2], float(layers[3][0])), prior)

    # Half of the rows tell good texts from unlabelled ones; the others give the prior.
    tell = fitted(good[::2], unlabelled[::2], 0.5, False, steps // 3)
    prior = estimate_prior(tell.score(good[len(good) > 1::2]), tell.score(unlabelled[len(unlabelled) > 1::2]))
    return fitted(good, unlabelled, prior, True, steps)


def learn_quality(documents: DataFrame, labels: DataFrame, usable: Column | None = None,
                  sample: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """Learn from about ``sample`` documents, drawn by a hash of doc_id.

    ``labels`` has doc_id and quality, of which only 1 is trusted. Documents
    without a label are the unlabelled ones. ``usable`` limits which documents,
    labelled or not, are learnt from.
    """
    share = min(1.0, sample / max(1, documents.count()))
    drawn = documents.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(share * 1_000_000))
    drawn = drawn if usable is None else drawn.filter(usable)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = features(texts(batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(rows), pa.list_(pa.float64()))], ["doc_id", "features"])

    rows = drawn.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, features array<double>")
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min(F.coalesce("quality", F.lit(0))).alias("quality"))
    known = rows.join(marks, "doc_id", "left").filter("quality is null or quality = 1").select("doc_id", "quality", "features").toArrow()
    known = known.sort_by([("doc_id", "ascending")])
    values = known.column("features").combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)
    good = known.column("quality").is_valid().to_numpy()
    return fit_quality(values[good], values[~good])


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) per row, from the whole text. Null and empty texts are scored too; other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(model.score(features(texts(batch.column(1)))), pa.float64())], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")
