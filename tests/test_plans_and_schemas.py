"""Plan properties (pushdown, pruning, no Python in the hot path) and strict schema conformance."""

import pytest
from pyspark.sql import functions as F

from cumulo.plans import actors as A
from cumulo.plans import catalogue as C
from cumulo.plans import traffic as T
from cumulo.sources.schemas import ACTOR_FILMS
from cumulo.sources.tables import SchemaMismatchError, conform


def _plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_day_filter_and_columns_reach_the_scan(spark, sf_dir):
    df = T.daily_activity(T.events(spark, sf_dir), T.devices(spark, sf_dir), "2023-01-31", "2023-01-31")
    plan = _plan(df)
    assert "GreaterThanOrEqual(event_time,2023-01-31T00:00)" in plan
    assert "LessThan(event_time,2023-02-01T00:00)" in plan
    assert "url" not in plan and "referrer" not in plan


def test_album_scan_reads_only_track_durations(spark, sf_dir):
    plan = _plan(C.run_album_lengths(spark, sf_dir))
    assert "tracks:struct<items:array<struct<duration_ms:bigint>>>" in plan


def test_year_filter_prunes_credit_partitions(spark, sf_dir, tmp_state):
    rollup = A._materialized_rollup(spark, A.credits(spark, sf_dir), tmp_state)
    plan = _plan(rollup.filter(F.col("year") == 1978))
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan


@pytest.mark.parametrize("job", [A.run_actors_history_backfill, A.run_quality_class_by_year, T.run_user_activity_mask,
                                 T.run_active_user_counts_daily, T.run_host_monthly_reduced_dense,
                                 C.run_album_lengths, C.run_album_length_trend, T.run_daily_unique_visitors_approx])
def test_no_python_evaluation(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_conform_rejects_missing_and_lossy_columns(spark):
    ok = spark.createDataFrame([("a", "i", "f", 1970, 1, None, "t", "extra")],
                               "actor string, actorid string, film string, year int, votes int, "
                               "rating decimal(3,1), filmid string, other string")
    assert conform(ok, ACTOR_FILMS).dtypes == [(f.name, f.dataType.simpleString()) for f in ACTOR_FILMS.fields]
    with pytest.raises(SchemaMismatchError, match="missing"):
        conform(ok.drop("rating"), ACTOR_FILMS)
    with pytest.raises(SchemaMismatchError, match="without loss"):
        conform(ok.withColumn("votes", F.lit(1.5)), ACTOR_FILMS)
    with pytest.raises(SchemaMismatchError, match="without loss"):
        conform(ok.withColumn("rating", F.lit("8.1")), ACTOR_FILMS)
