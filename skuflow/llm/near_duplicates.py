"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles. Several independent trees branch
the documents by selected minwise tokens: two documents with Jaccard similarity
s agree on one such token with probability s. A node that is still large
branches again, on two further tokens. The members of the end nodes are compared
exhaustively on their full sets.

With 16 trees that start at depth three, a pair at similarity 0.8 shares no node
with probability (1 - 0.8^3)^16, about one in 100,000, and a closer pair hardly ever.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skuflow.llm.components import connected_components
from skuflow.llm.groups import in_cells, map_cells, with_group_size
from skuflow.llm.words import mix, shingle_sets, texts
from skuflow.session import cut_lineage

#: Independent trees, their first and deepest levels, and minwise tokens kept per document, so that no two trees start alike.
TREES, FIRST_DEPTH, MAX_DEPTH = 16, 3, 6
MINWISE = TREES * FIRST_DEPTH
#: Nodes of up to this many distinct sets are compared exhaustively.
NODE_SIZE = 2048

_ODD = mix(np.arange(1, MINWISE + 1, dtype=np.uint64)) | np.uint64(1)
_ADD = mix(np.arange(1001, MINWISE + 1001, dtype=np.uint64))


def _minwise(tokens: np.ndarray) -> np.ndarray:
    """The smallest value of each of the hash functions over the set."""
    low = np.full(MINWISE, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(tokens), 8192):
        np.minimum(low, (tokens[k:k + 8192, None] * _ODD + _ADD).min(axis=0), out=low)
    return (low >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _set_id(tokens: np.ndarray) -> int:
    return int(np.bitwise_xor.reduce(mix(tokens + np.uint64(len(tokens)))).view(np.int64))


def document_signatures(documents: DataFrame, n_words: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, minwise) per row; equal sets have equal ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, low = [], [], []
            for tokens in shingle_sets(texts(batch.column(1)), n_words):
                sizes.append(len(tokens))
                ids.append(_set_id(tokens) if len(tokens) else None)
                low.append(_minwise(tokens) if len(tokens) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                 pa.array(low, pa.list_(pa.int32()))], ["doc_id", "n_shingles", "set_id", "minwise"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_shingles long, set_id long, minwise array<int>")


def _tree_nodes(sets: DataFrame, node_size: int) -> DataFrame:
    """(node, set_id, members) of the trees' end nodes that hold two or more sets."""

    def token(position: Column) -> Column:
        return F.element_at("minwise", position)

    roots = F.array(*[F.xxhash64(F.lit(t), *[token(F.lit(FIRST_DEPTH * t + k + 1)) for k in range(FIRST_DEPTH)]) for t in range(TREES)])
    rows, ended = sets.select("set_id", F.explode(roots).alias("node")), None
    for depth in range(FIRST_DEPTH, MAX_DEPTH + 1):
        level = cut_lineage(with_group_size(rows, "node", "set_id"))
        large = level.filter(F.col("members") > node_size)
        last = depth == MAX_DEPTH or large.isEmpty()
        done = level if last else level.filter(F.col("members") <= node_size)
        ended = done if ended is None else ended.unionByName(done)
        if last:
            return ended
        # Two branches a level, so that a similar pair is rarely parted.
        branches = [F.xxhash64(F.col("node"), F.lit(b), token(
            (F.pmod(F.xxhash64(F.col("node"), F.lit(b)), F.lit(MINWISE)) + 1).cast("int"))) for b in (1, 2)]
        rows = large.join(sets.select("set_id", "minwise"), "set_id").select(
            "set_id", F.explode(F.array(*branches)).alias("node"))


def _links(similarity: float):
    """Links that join all members of a cell whose sets are similar enough, at most one fewer than members."""
    percent = round(100 * similarity)

    def compare(cell: pa.Table) -> pa.Table | None:
        ids = cell.column("set_id").to_numpy()
        sets = [np.frombuffer(t, np.uint32) for t in cell.column("tokens").to_pylist()]
        sizes = np.array([len(t) for t in sets])
        starts = np.cumsum(sizes) - sizes
        values, tokens = np.unique(np.concatenate(sets), return_inverse=True)
        held, group, a, b = np.zeros(len(values), np.int32), np.arange(len(ids)), [], []
        for i in range(1, len(ids)):
            own = tokens[starts[i]:starts[i] + sizes[i]]
            held[own] = 1
            shared = np.add.reduceat(held[tokens[:starts[i]]], starts[:i])
            held[own] = 0
            near = 100 * shared >= percent * (sizes[:i] + sizes[i] - shared)
            for other, j in zip(*np.unique(group[:i][near], return_index=True)):
                a.append(ids[i])
                b.append(ids[:i][near][j])
                group[group == other] = i
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())}) if a else None

    return compare


def _full_sets(documents: DataFrame, examples: DataFrame, n_words: int) -> DataFrame:
    """(set_id, tokens) of the sets whose example document is listed.

    Tokens are the shingles' hashes cut to 32 bits. Two sets of a thousand then
    share a token by chance about once in 4,000 pairs if nothing else is alike,
    and similar sets, which differ in few tokens, far more rarely.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for s in shingle_sets(texts(batch.column(0)), n_words) if len(s)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_set_id(s) for s in sets], pa.int64()),
                 pa.array([(s >> np.uint64(32)).astype(np.uint32).tobytes() for s in sets], pa.binary())], ["set_id", "tokens"])

    # The ids grow with the corpus, so they are merged at any size and never broadcast.
    wanted = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(
        examples.select("doc_id").hint("merge"), "doc_id", "left_semi").select("text")
    return wanted.mapInArrow(run, "set_id long, tokens binary").join(
        examples.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"])


def near_duplicates(documents: DataFrame, n_words: int = 5, similarity: float = 0.8,
                    node_size: int = NODE_SIZE) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``similarity`` or more.

    ``documents`` has doc_id and text; other columns are ignored. Returns, per
    row, doc_id, n_shingles, component_id (smallest doc_id reachable over links)
    and kept (doc_id = component_id). A row is judged by its own text, so
    repeated rows share a component. A text without words links with nothing,
    and its component is its own doc_id. Null ids never name a component; a text
    that only rows without an id have links with nothing but its equals.
    """
    rows = cut_lineage(document_signatures(documents, n_words))
    sets = cut_lineage(rows.filter("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("minwise").alias("minwise")))
    nodes = _tree_nodes(sets, node_size)
    examples = nodes.select("set_id").distinct().join(sets.select("set_id", "doc_id"), "set_id")
    full = cut_lineage(_full_sets(documents, cut_lineage(examples), n_words))
    cells = in_cells(nodes, "node", "set_id", node_size).select("cell", "set_id").join(full, "set_id")
    components = connected_components(map_cells(cells, _links(similarity), "a long, b long"))

    named = sets.select("set_id", "doc_id").join(components.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "component").select("set_id", "component_id")
    found = rows.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))
