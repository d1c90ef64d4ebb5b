"""Run one job from the command line and write its result as Parquet (or show it).

    spark-submit --py-files replaylab.zip replaylab/__main__.py top_artists /data/tables --as-of 2024-03-17 --out /out/top
    python -m replaylab listener_top_songs_by_minutes /data/tables --k 10 --show 20
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from replaylab.jobs import JOBS
from replaylab.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="replaylab", description="Run a replaylab job over a folder of tables.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir", help="folder holding one <table>.parquet per table")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="report date (weekly jobs)")
    parser.add_argument("--k", type=int, help="number of ranked rows to keep")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", help="Spark master, when not launched by spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    job = JOBS[args.job]
    accepted = inspect.signature(job).parameters
    params = {name: value for name, value in (("as_of", args.as_of), ("k", args.k))
              if value is not None and name in accepted}
    result = job(spark, args.tables_dir, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
