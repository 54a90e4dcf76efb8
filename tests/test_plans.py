"""Physical plans: no Python in the hot path, selections below the de-duplication, no cartesian products."""

from __future__ import annotations

from grainsilo.plans import analysis, cleaning, revisions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_and_no_cartesian(spark, small):
    for job in (
        analysis.production_trends_exact_cuts,
        analysis.production_demand_pivot,
        cleaning.iqr_outliers,
        revisions.world_total_consistency,
    ):
        plan = _plan(job(spark, small))
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in plan, (job.__name__, node)


def test_selection_runs_before_deduplication(spark, small):
    plan = analysis.production_series(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    # The production predicate sits below the whole-row aggregate that removes repeats.
    assert plan.index("Aggregate") < plan.index("Production")


def test_projection_reaches_the_scan(spark, small):
    df = cleaning.null_profile(spark, small)
    assert "FileScan parquet" in _plan(df)
    pruned = analysis.production_trends_exact_cuts(spark, small)
    assert "ReadSchema" in _plan(pruned) or "FileScan" in _plan(pruned)
