"""Comparing the rows of each group with one another, without an unbounded group in any task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_group_size(rows: DataFrame, key: str, member: str) -> DataFrame:
    """Add ``members``, the number of rows with the same key, and drop rows that are alone.

    A member must stand under a key once only, as two of its rows would cancel out.
    Of groups with the same members only one stays, as comparing them once is
    enough. Counts combine before the shuffle; the join may split a large key.
    """
    groups = rows.groupBy(key).agg(F.count(F.lit(1)).alias("members"), F.bit_xor(F.xxhash64(member)).alias("who")).filter("members > 1")
    groups = groups.groupBy("members", "who").agg(F.min(key).alias(key)).drop("who")
    return rows.join(groups, key)


def in_cells(rows: DataFrame, key: str, member: str, block: int) -> DataFrame:
    """Deal groups out to cells of at most about twice ``block`` rows, so that every pair of a group meets.

    A group of up to ``block`` members is one cell. A larger one is cut into
    parts, and each pair of parts is a cell.
    """
    parts = F.ceil(F.col("members") / F.lit(block)).cast("int")
    own = F.pmod(F.xxhash64(member), F.col("parts")).cast("int")
    return (rows.withColumn("parts", parts).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("cell", F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other")))
            .drop("parts", "own", "other", "members"))


def map_cells(rows: DataFrame, compare: Callable[[pa.Table], pa.Table | None], schema: str) -> DataFrame:
    """Apply ``compare`` to the rows of each cell that has two or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            cells = held.column("cell").to_numpy()
            cuts = np.flatnonzero(np.diff(cells)) + 1
            if len(cuts):  # the last cell may go on in the next batch
                yield from found(held, cuts, len(cuts))
                held = held.slice(cuts[-1])
        if held is not None:
            yield from found(held, np.array([held.num_rows]), 1)

    def found(table: pa.Table, ends: np.ndarray, n: int) -> Iterator[pa.RecordBatch]:
        table = table.combine_chunks()
        starts = np.concatenate(([0], ends[:n - 1]))
        many = ends[:n] - starts > 1
        results = [r for a, b in zip(starts[many], ends[:n][many]) if (r := compare(table.slice(a, b - a))) is not None]
        if results:
            yield from pa.concat_tables(results).combine_chunks().to_batches()

    return rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, schema)
