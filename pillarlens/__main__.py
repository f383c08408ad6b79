"""Run one job from the command line.

    python -m pillarlens list
    python -m pillarlens backfill_scores --data /data/esg --out /data/esg/out/backfill

Jobs are the functions of ``pillarlens.plans`` that take ``(spark, data_dir)``; their parameters keep
their defaults. The result is written as Parquet to --out, or its first rows are shown."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from pillarlens import plans
from pillarlens.session import build_session


HELPERS = {"common", "sql_fragments"}
NOT_JOBS = {"backfill_frame", "latest_of"}


def jobs() -> dict[str, object]:
    found: dict[str, object] = {}
    for mod in pkgutil.iter_modules(plans.__path__):
        if mod.name in HELPERS:
            continue
        module = importlib.import_module(f"pillarlens.plans.{mod.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name.startswith("run_") or name in NOT_JOBS:
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and all(
                p.default is not inspect.Parameter.empty for p in params[2:]
            ):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pillarlens", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("--data", help="folder of input Parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet (default: show rows)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder for checkpoints and work tables")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            summary = (available[name].__doc__ or "").strip().splitlines() or [""]
            print(f"{name:34s} {summary[0]}")
        return
    if args.job not in available or not args.data:
        parser.error(f"unknown job {args.job!r} or missing --data; see 'list'")
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(master=args.master, **conf)
    result = available[args.job](spark, args.data)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=80)
    spark.stop()


if __name__ == "__main__":
    main()
