"""Mixing documents so that the corpus meets target weights per domain.

Most texts carry no reliable domain, and many belong to several. A naive Bayes
word table, learnt from labelled documents, gives each text a soft membership in
every domain. Document rates are then the closest to one whose expected tokens
per domain meet the targets. They come from projected gradient steps on the
least-squares error, where each step is one aggregate over the documents and its
state is one number per domain. Everything runs as Spark expressions.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skuflow.session import cut_lineage

#: Labelled documents that the word table is learnt from, and words it holds. It is broadcast, so it must stay small.
SAMPLE_DOCUMENTS, VOCABULARY = 20_000, 2_000
#: A text's evidence counts as that of this many words, so that mixed texts keep several domains.
EVIDENCE_WORDS = 10
#: Most steps, and the error, as a share of the total, at which they end.
STEPS, TOLERANCE = 50, 1e-4
#: Tokens above the least total at which no domain has to shrink, so that rates of one or more can meet the targets.
ROOM = 1.02


def _words(text: Column) -> Column:
    return F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"\s+")


def _row(documents: DataFrame) -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def word_table(labelled: DataFrame, domains: list[str], vocabulary: int = VOCABULARY) -> DataFrame:
    """(word, w0, w1, ...): log probability of each frequent word in each domain. ``labelled`` has text and domain."""
    counts = [F.count(F.when(F.col("domain") == d, 1)).alias(f"w{k}") for k, d in enumerate(domains)]
    words = (labelled.filter(F.col("domain").isin(domains)).select("domain", F.explode(_words(F.col("text"))).alias("word"))
             .filter("word <> ''").groupBy("word").agg(*counts))
    common = cut_lineage(words.orderBy(-reduce(Column.__add__, [F.col(f"w{k}") for k in range(len(domains))]), "word").limit(vocabulary))
    totals = common.agg(*[F.sum(f"w{k}") for k in range(len(domains))]).first()
    return common.select("word", *[F.log((F.col(f"w{k}") + 0.5) / F.lit((t or 0) + 0.5 * vocabulary)).alias(f"w{k}")
                                   for k, t in enumerate(totals)])


def domain_memberships(documents: DataFrame, table: DataFrame, n_domains: int) -> DataFrame:
    """(row, p0, p1, ...): how far each text belongs to each domain; texts without a known word are left out."""
    found = (documents.select(_row(documents).alias("row"), F.explode(_words(F.col("text"))).alias("word"))
             .join(F.broadcast(table), "word").groupBy("row").agg(*[F.avg(f"w{k}").alias(f"w{k}") for k in range(n_domains)]))
    best = F.greatest(*[F.col(f"w{k}") for k in range(n_domains)]) if n_domains > 1 else F.col("w0")
    odds = [F.exp((F.col(f"w{k}") - best) * EVIDENCE_WORDS) for k in range(n_domains)]
    return found.select("row", *[(o / reduce(Column.__add__, odds)).alias(f"p{k}") for k, o in enumerate(odds)])


def mixing_rates(documents: DataFrame, labelled: DataFrame, targets: dict[str, float], least_rate: float = 0.0,
                 sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Rates at which to repeat documents so that expected tokens per domain meet ``targets``.

    ``documents`` has doc_id and text; ``labelled`` has doc_id and domain. Other
    columns are ignored. ``targets`` weighs each domain and is scaled to one. The
    total is 2% above the smallest at which no domain has to shrink. Returns, per distinct
    document, row (a key of doc_id and text), doc_id, n_tokens (words),
    memberships (one share per target, in order), rate (``least_rate`` or more)
    and copies: the rate rounded up or down at random by a fixed hash, so that
    it is met on average. Null and empty texts, and those without a known word,
    belong to each domain by its target. Rows that repeat doc_id and text are
    one document.
    """
    domains, n = list(targets), len(targets)
    weights = np.array([targets[d] for d in domains], float)
    if not n or (weights <= 0).any():
        raise ValueError("targets must name domains with positive weights")
    weights /= weights.sum()

    marks = labelled.filter(F.col("domain").isin(domains)).select(F.col("doc_id").cast("long").alias("doc_id"), "domain")
    share = min(1.0, sample / max(1, marks.count()))
    drawn = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(1_000_000)) < F.lit(share * 1_000_000)
    known = documents.filter(drawn).select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(marks.filter(drawn), "doc_id")
    found = domain_memberships(documents, word_table(known, domains), n)

    size = F.size(F.filter(_words(F.col("text")), lambda w: w != ""))
    sizes = documents.groupBy(_row(documents).alias("row")).agg(
        F.min(F.col("doc_id").cast("long")).alias("doc_id"), F.max(size).cast("long").alias("n_tokens"), F.count(F.lit(1)).alias("times"))
    shares = [F.coalesce(f"p{k}", F.lit(float(w))).alias(f"p{k}") for k, w in enumerate(weights)]
    members = cut_lineage(sizes.join(found, "row", "left").select("row", "doc_id", "n_tokens", "times", *shares))

    mass = F.col("n_tokens") * F.col("times")

    def rate(state: np.ndarray) -> Column:
        return F.greatest(F.lit(float(least_rate)), F.lit(1.0) - reduce(
            Column.__add__, [F.col(f"p{k}") * F.lit(float(s)) for k, s in enumerate(state)]))

    now = np.array([x or 0.0 for x in members.agg(*[F.sum(mass * F.col(f"p{k}")) for k in range(n)]).first()])
    wanted = weights * max(now / weights) * ROOM
    state = np.zeros(n)
    for _ in range(STEPS if now.sum() else 0):
        free = F.when(rate(state) > least_rate, mass).otherwise(0)
        sums = members.agg(*[F.sum(mass * rate(state) * F.col(f"p{k}")) for k in range(n)],
                           *[F.sum(free * F.col(f"p{i}") * F.col(f"p{j}")) for i in range(n) for j in range(n)]).first()
        error = np.array(sums[:n]) - wanted
        if np.abs(error).max() <= TOLERANCE * wanted.sum():
            break
        # The gradient, scaled by the curvature over the documents that can still move.
        curve = np.array(sums[n:], float).reshape(n, n) + np.eye(n) * 1e-6 * now.sum()
        state = state + np.linalg.solve(curve, error)

    chance = F.pmod(F.xxhash64("row", F.lit(1)), F.lit(1_000_000)) / 1_000_000
    result = members.withColumn("rate", rate(state))
    return result.select("row", "doc_id", "n_tokens", F.array(*[f"p{k}" for k in range(n)]).alias("memberships"), "rate",
                         (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).cast("int").alias("copies"))


def mix_documents(documents: DataFrame, labelled: DataFrame, targets: dict[str, float], least_rate: float = 1.0) -> DataFrame:
    """The documents, each as often as its rate says, with their own columns. By default none is lost."""
    rates = mixing_rates(documents, labelled, targets, least_rate).select("row", "copies")
    whole = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document")
    return (documents.select(_row(documents).alias("row"), whole).join(rates, "row")
            .withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
            .select(*[F.col("document")[c].alias(c) for c in documents.columns]))
