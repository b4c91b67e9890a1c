"""Plan shape: jobs stay in JVM expressions and never sort the whole table in one task."""

from __future__ import annotations

import pytest

from skuflow.plans import features, profile, segmentation
from skuflow.testing import compare


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [segmentation.abc_xyz_rows, segmentation.cumulative_revenue_share, segmentation.xyz_classification,
        profile.demand_profile, profile.monthly_trend, features.weekly_features, features.weekly_prediction_inputs,
        features.impute_zero_demand]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udfs(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_running_share_has_no_single_partition_window_over_rows(spark, sf001):
    plan = _plan(segmentation.cumulative_revenue_share(spark, sf001))
    # The only unpartitioned windows run over the offsets, one row per range.
    for line in plan.splitlines():
        if "SinglePartition" in line:
            assert "Exchange" in line
    assert plan.count("Window") >= 2


def test_scans_read_only_needed_columns(spark, sf001):
    df = segmentation.revenue_by_sku(spark, sf001)
    plan = _plan(df)
    assert "ReadSchema: struct<sku_id:string,revenue:double>" in plan


@pytest.mark.parametrize("job", [segmentation.abc_classification, features.weekly_features, features.ordered_split,
                                 profile.demand_profile],
                         ids=["abc_classification", "weekly_features", "ordered_split", "demand_profile"])
def test_results_do_not_depend_on_partitioning(spark, sf001, job):
    """Equal up to the order of floating-point additions (revenue shares are exact decimals)."""
    def rows(partitions):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        try:
            df = job(spark, sf001)
            return df.columns, [tuple(r) for r in df.collect()]
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    (cols_a, a), (cols_b, b) = rows(1), rows(13)
    assert compare(cols_a, a, cols_b, b, rel=1e-9) is None
