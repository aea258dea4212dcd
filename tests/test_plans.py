"""Physical-plan properties that matter on large tables: no Python
evaluation, pruned scans, partial aggregation, hot keys split by salt."""

from riskframe.operators import scoring as sc
from riskframe.plans import features, labels, profiling
from riskframe.sources.tables import load


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def no_python(plan: str) -> bool:
    return "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan and "MapInPandas" not in plan


def test_customer_features_plan(spark, small_dir):
    plan = plan_of(features.customer_features_report(spark, small_dir))
    assert no_python(plan)
    assert "BroadcastHashJoin" in plan  # hot-key salt table
    assert "_salt" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = labels.rfm_point_in_time_report(spark, small_dir)
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line]
    assert scans and all("BatchId" not in s and "ProductId" not in s for s in scans)


def test_aggregates_are_partial_then_final(spark, small_dir):
    plan = plan_of(features.customer_aggregates_report(spark, small_dir))
    assert plan.count("HashAggregate") >= 2 and no_python(plan)


def test_validation_stays_in_the_jvm(spark, small_dir):
    plan = plan_of(sc.validate_transactions(load(spark, small_dir, "risk_requests")))
    assert no_python(plan)


def test_top_values_use_bounded_top_k(spark, small_dir):
    plan = plan_of(profiling.top_categories_report(spark, small_dir))
    assert "TakeOrderedAndProject" in plan and no_python(plan)


def test_top_values_count_each_column_without_writing_counts(spark, small_dir):
    plan = plan_of(profiling.top_categories_report(spark, small_dir))
    assert "TransactionId:string" in plan and "count:bigint" not in plan
