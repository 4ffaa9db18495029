"""Run one job from the command line.

    python -m tickertone sentiment_price_facts --tables /data/tables --out /data/out/facts
    spark-submit --py-files tickertone.zip tickertone/__main__.py evaluate_forecasters \
        --tables /data/tables --out /data/out/eval --work /data/work/eval

The job reads the tables folder; its result is written as Parquet to
``--out`` (which must not exist yet). Jobs that keep their own files (CSV
exports, stream checkpoints, models) put them below ``--work``, or below the
session's ``spark.checkpoint.dir`` when it is omitted.
"""

from __future__ import annotations

import argparse
import inspect

from tickertone.plans import analysis, features, forecast, live, live_streams, posts, prices, profile, sentiment
from tickertone.session import build_session

MODULES = (sentiment, posts, profile, prices, live, live_streams, features, forecast, analysis)


def jobs() -> dict:
    """Every public job: functions of (spark, tables_dir, ...) defined in the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "tables_dir"]):
                found[name.removesuffix("_job")] = fn
    return found


def main(argv=None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="tickertone", description="Run one tickertone job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("--tables", required=True, help="folder holding the input tables")
    parser.add_argument("--out", required=True, help="new folder for the job's result")
    parser.add_argument("--work", help="folder for the job's own files (exports, checkpoints, models)")
    parser.add_argument("--master", help="Spark master; spark-submit's setting when omitted")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"tickertone-{args.job}", master=args.master)
    fn = available[args.job]
    kwargs = {}
    params = inspect.signature(fn).parameters
    if args.work:
        for name in ("output_dir", "out_dir"):
            if name in params:
                kwargs[name] = args.work
    fn(spark, args.tables, **kwargs).write.parquet(args.out)


if __name__ == "__main__":
    main()
