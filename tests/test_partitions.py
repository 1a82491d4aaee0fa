"""Replacing a few partitions of a published table writes them without a shuffle and keeps the others."""

from pyspark.sql import functions as F

from martlet.session import new_work_dir
from martlet.sources.tables import TableStore


def test_few_partitions_are_replaced_without_a_shuffle(spark):
    store = TableStore(spark, new_work_dir(spark, "parts"))
    rows = spark.range(40).withColumn("month", (F.col("id") % 8).cast("string"))
    store.write_partitions("t", rows, F.col("month"))
    kept = store.manifest("t")["parts"]["5"]
    spark.sparkContext.setJobGroup("replace-few", "")
    store.write_partitions("t", rows.where("month = '3' AND id < 20"), F.col("month"), replace=["3", "4"])
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup("replace-few")]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sum(len(job.stageIds) for job in jobs) == 1
    assert store.manifest("t")["parts"]["5"] == kept
    expected = [i for i in range(40) if i % 8 not in (3, 4) or i in (3, 11, 19)]
    assert sorted(r["id"] for r in store.read("t").collect()) == expected
