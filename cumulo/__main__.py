"""Run one job from the command line and write its result as Parquet.

    python -m cumulo actors_backfill /data/tables --out /data/out/actors_backfill
    python -m cumulo user_activity_mask /data/tables --out /data/out/masks --param as_of=2023-02-28
    python -m cumulo --list

A job name is the name of a ``run_<job>`` function in ``cumulo.plans`` or
``cumulo.streaming``; ``--param key=value`` passes its keyword parameters
(years as integers, days as ``YYYY-MM-DD`` text).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cumulo.plans import actors, catalogue, repairs, traffic, visits
from cumulo.session import build_session
from cumulo.streaming import sessions
from cumulo.streaming import traffic as streams

MODULES = (actors, repairs, traffic, visits, catalogue, streams, sessions)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            if name.startswith("run_") and name != "run_land_albums_json":
                found[name[len("run_"):]] = getattr(module, name)
    return found


def _value(job, name: str, text: str):
    """``text`` as the type that the job declares for this parameter."""
    declared = inspect.signature(job).parameters.get(name)
    return int(text) if declared is not None and declared.annotation == "int" else text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cumulo", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="where to write the result as Parquet")
    parser.add_argument("--param", action="append", default=[], help="keyword parameter, key=value")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data_dir or not args.out:
        parser.error("give a known job, the folder of input tables and --out (see --list)")
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(f"cumulo-{args.job}")
    result = available[args.job](spark, args.data_dir, **{k: _value(available[args.job], k, v) for k, v in params.items()})
    result.write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
