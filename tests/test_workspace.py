"""Where jobs write: the session's shared checkpoint folder, a fresh run folder each time."""

from __future__ import annotations

from ordertally import workspace


def test_run_folders_are_fresh_and_under_the_shared_root(spark):
    root = workspace.shared_root(spark)
    a, b = workspace.run_folder(spark, "job"), workspace.run_folder(spark, "job")
    assert a != b
    assert a.startswith(root + "/ordertally/job-") and b.startswith(root + "/ordertally/job-")


def test_shared_root_follows_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None)
    expected = configured or spark.sparkContext.getCheckpointDir()
    assert workspace.shared_root(spark) == expected.rstrip("/")


def test_materialize_cuts_lineage_and_keeps_rows(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    stored = workspace.materialize(df.where("id % 3 = 0"))
    assert stored.count() == 34
    assert "Filter" not in stored._jdf.queryExecution().optimizedPlan().toString()
