"""User acquisition: the same table however events are split into files and in whatever order these come."""

import datetime as dt
import random

from cumulo.plans.acquisition import SIGHTINGS, UserAcquisition, merged_runs, user_sightings
from cumulo.sources.schemas import WEB_EVENTS
from tests.oracle import spark_rows

DRAW = random.Random(4)


def _event():  # made-up events, often at the same time
    at = dt.datetime(2023, 1, 1, 0, 0, DRAW.randrange(9), DRAW.choice([0, 1, 999999]))
    return DRAW.choice([None, 1, 2, 3, 4]), None, DRAW.choice([None, "", "a", "b", "é"]), DRAW.choice([None, "h", "H", "h "]), "/", at


EVENTS = [_event() for _ in range(120)] + [(9, None, None, None, "/", dt.datetime(2023, 1, 1))]


def _expected():
    out = []
    for user in {e[0] for e in EVENTS} - {None}:
        rows = [e for e in EVENTS if e[0] == user]
        hosts = sorted((e[5], e[3]) for e in rows if e[3] is not None)
        referrers = sorted((e[5], e[2]) for e in rows if e[2] is not None)
        last = [value for at, value in referrers if at == referrers[-1][0]]
        out.append((user, min(e[5] for e in rows), hosts[0][1] if hosts else None, referrers[0][1] if referrers else None, min(last) if last else None))
    return sorted(out, key=repr)


def test_files_in_any_order_and_offered_again(spark, tmp_path):
    for attempt in range(2):
        rows = EVENTS + EVENTS[:20]
        DRAW.shuffle(rows)
        users = UserAcquisition(spark, str(tmp_path / f"state{attempt}"))
        for part in range(12):
            inbox = str(tmp_path / f"in{attempt}")
            spark.createDataFrame(rows[part::12], WEB_EVENTS).coalesce(1).write.mode("append").parquet(inbox)
            if part % 3 != 1:
                assert len(users.load(inbox)) == (2 if part % 3 == 2 else 1)
                users = UserAcquisition(spark, str(tmp_path / f"state{attempt}"))  # a new process goes on from what is stored
                assert users.load(inbox) == []
        assert spark_rows(users.users()) == _expected()


def test_a_load_reads_only_new_files(spark, tmp_path, monkeypatch):
    users, inbox, opened = UserAcquisition(spark, str(tmp_path / "state")), str(tmp_path / "in"), []

    def watched(rows):
        opened.append(len(rows.inputFiles()))
        return user_sightings(rows)

    monkeypatch.setattr("cumulo.plans.acquisition.user_sightings", watched)
    for _ in range(11):
        spark.createDataFrame(EVENTS[:3], WEB_EVENTS).coalesce(1).write.mode("append").parquet(inbox)
        users.load(inbox)
    assert opened == [1] * 11
    assert len(users.table.latest()["inputs"]) < 9  # lists of names are merged like runs


def test_no_files_no_users(spark, tmp_path):
    users = UserAcquisition(spark, str(tmp_path / "state"))
    assert users.load(str(tmp_path / "missing")) == [] and users.users().collect() == []


def test_merging_runs_sorts_them_once(spark, tmp_path):
    spark.createDataFrame([], SIGHTINGS).write.parquet(f"{tmp_path}/run")
    merged = merged_runs(spark.read.schema(SIGHTINGS).parquet(f"{tmp_path}/run"))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and plan.count("Exchange hashpartitioning(user_id") == 1
