"""The fact's plan keeps every join an equi-join, stays inside the JVM and does only what its reader needs."""

import datetime as dt

import pytest
from martlet.plans import jobs
from martlet.plans.fact import JoinTuning
from martlet.plans.mart import Mart
from martlet.plans.reports import sales_by_department
from martlet.session import apply_mart_conf, new_work_dir


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_has_no_nested_loop_or_python(spark, data_dir):
    for broadcast in (True, False):
        # Without a broadcast the dimensions must take the shuffle path, so Spark may not broadcast on its own.
        threshold = "10485760" if broadcast else "-1"
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", threshold)
        try:
            mart = Mart(spark, str(data_dir / "sf0.001"), materialize=False, tuning=JoinTuning(broadcast=broadcast))
            text = plan_text(sales_by_department(mart.fact()))
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
            spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in text
        assert ("BroadcastHashJoin" in text) if broadcast else ("SortMergeJoin" in text)


def test_scan_prunes_columns(spark, data_dir):
    mart = Mart(spark, str(data_dir / "sf0.001"), materialize=False)
    text = plan_text(sales_by_department(mart.fact()))
    assert "customer_password" not in text


def test_shuffle_path_builds_the_same_fact(spark, data_dir):
    folder = str(data_dir / "odd")
    facts = []
    for broadcast in (True, False):
        mart = Mart(spark, folder, materialize=False, tuning=JoinTuning(broadcast=broadcast, hot_share=0.01))
        facts.append(sorted(map(str, map(tuple, mart.fact_table().collect()))))
    assert facts[0] == facts[1] and len(facts[0]) > 0


@pytest.mark.parametrize("report, joins", [("revenue_trend", 1), ("sales_by_customer", 1), ("sales_by_city", 2),
                                           ("sales_by_product", 2), ("sales_by_department", 4)])
def test_reports_join_only_what_they_need(spark, data_dir, report, joins):
    plan = getattr(jobs, report)(spark, str(data_dir / "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Join " in line for line in plan.splitlines()) == joins


def test_a_task_reads_no_more_than_it_can_sort(spark):
    # Spark counts 4 MB more for each file, so 80 small ones fill several tasks.
    folder = new_work_dir(spark, "files")
    spark.range(0, 8000, 1, 80).write.parquet(folder)
    apply_mart_conf(spark)
    assert spark.read.parquet(folder).rdd.getNumPartitions() >= 80 * 4 // 32
