"""The command line runs a job by name and writes its result."""

import pytest

from cumulo.__main__ import jobs, main


def test_every_job_is_listed():
    names = set(jobs())
    assert {"actors_backfill", "user_activity_mask", "album_lengths", "host_hits_stream"} <= names
    assert len(names) >= 60


def test_runs_a_job_with_parameters(spark, data_root, tmp_path):
    out = str(tmp_path / "masks")
    assert main(["user_weekly_activity_mask", f"{data_root}/sf0.001", "--out", out, "--param", "as_of=2023-02-28"]) == 0
    rows = spark.read.parquet(out).collect()
    assert rows and all(0 <= r["active_days"] <= 7 for r in rows)


def test_numbers_stay_text_where_a_job_wants_text(data_root, tmp_path):
    with pytest.raises(LookupError, match="'2021'"):
        main(["playlist_album_export", f"{data_root}/sf0.001", "--out", str(tmp_path / "out"), "--param", "playlist=2021"])


def test_rejects_unknown_job(capsys):
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere", "--out", "/nowhere"])
