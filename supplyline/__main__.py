"""Run one job from the command line.

    python -m supplyline JOB ROOT [--out PATH] [--param NAME=VALUE ...] [--show N]

JOB is a job name (for example ``shipments_over_threshold``), ROOT the
folder holding the tables. The result is written as Parquet to PATH, or its
first N rows are printed. Parameters are passed as integers when they look
like one, else as text.
"""

from __future__ import annotations

import argparse
import importlib

from supplyline.session import build_session

MODULES = ("supplyline.plans.workloads", "supplyline.plans.reports", "supplyline.plans.subqueries",
           "supplyline.plans.audits", "supplyline.plans.changes", "supplyline.plans.ingest",
           "supplyline.plans.sequential", "supplyline.plans.approx", "supplyline.streaming.jobs")


def find_job(name: str):
    for module in MODULES:
        job = getattr(importlib.import_module(module), name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"no job named {name}")


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m supplyline", description=__doc__.split("\n")[0])
    parser.add_argument("job")
    parser.add_argument("root")
    parser.add_argument("--out")
    parser.add_argument("--param", action="append", default=[])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(master=args.master)
    result = find_job(args.job)(spark, args.root, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
