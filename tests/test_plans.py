"""Physical plans: preparation stays one pushed-down, pruned, JVM-only stage."""

from __future__ import annotations

from screenml.operators.cohort import load_core
from screenml.plans import report_jobs
from screenml.sources import tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_load_is_one_pushed_down_stage(spark, sf001):
    rows = load_core(tables.screenings(spark, sf001)).rows
    plan = plan_text(rows)
    assert "PushedFilters: [IsNotNull(edad), Not(EqualTo(edad,))" in plan
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ExistingRDD" not in plan
    read = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "observaciones" not in read and "hba1c" not in read


def test_site_register_is_broadcast(spark, sf001):
    plan = plan_text(report_jobs.prevalence_by_site(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_scoring_stays_in_the_jvm(spark, sf001):
    from pyspark.sql import functions as F

    from screenml.operators.model import fit_tree, score
    from screenml.operators.split import assign_split

    rows = assign_split(load_core(tables.screenings(spark, sf001)).rows)
    model = fit_tree(rows.where(F.col("split") == "training"))
    plan = plan_text(score(model, rows))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Exchange" not in plan


def test_few_fixes_shuffle_no_other_records(spark, sf001):
    from screenml.operators.fixes import apply_fixes

    corrected, rejects = apply_fixes(tables.screenings(spark, sf001), tables.record_fixes(spark, sf001))
    # The screenings meet the fixes where they are: no exchange lies between their scan and the join.
    for df, join in ((corrected, "LeftOuter"), (rejects, "LeftSemi")):
        lines = plan_text(df).split("\n")
        scan = next(i for i, line in enumerate(lines) if "FileScan parquet" in line and "screenings.parquet" in line)
        above = next(line for line in reversed(lines[:scan]) if "Exchange" in line or "Join" in line)
        assert "BroadcastHashJoin" in above and join in above
