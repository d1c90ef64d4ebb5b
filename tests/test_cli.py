"""The command-line runner and the job registry."""

from __future__ import annotations

import inspect

from replaylab.__main__ import main
from replaylab.jobs import JOBS


def test_every_job_takes_a_session_and_a_folder():
    for name, job in JOBS.items():
        params = list(inspect.signature(job).parameters)
        assert params[:2] == ["spark", "tables_dir"], name


def test_cli_writes_the_result(spark, data_root, scratch):
    out = f"{scratch}/out"
    main(["listener_top_artists", f"{data_root}/sf0.001", "--k", "2", "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["listener_id", "rank", "artist_name", "number_plays"]
    assert written.agg({"rank": "max"}).first()[0] <= 2
