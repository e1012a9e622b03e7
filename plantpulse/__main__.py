"""Command line: run one job over a folder of raw tables and show its result.

    python -m plantpulse <job> <folder> [--rows N]

``correlate_current_environment`` and ``correlations_by_type`` also print the
lathe correlations; ``train_current_model`` and ``regression_rmse`` print
the training RMSE per type.
"""

from __future__ import annotations

import argparse

from plantpulse.plans import analysis, environment, exports, machines, models, streams, tables
from plantpulse.session import build_session

JOB_MODULES = (machines, environment, analysis, exports, models, tables, streams)


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def print_lathe_correlations(result) -> None:
    row = result.where("type = 'lathe'").first()
    if row is None:
        print("no lathe rows")
        return
    for measure in ("temperature", "pressure", "humidity"):
        print(f"corr(current, {measure}) = {row[f'corr_{measure}']}")


def print_rmse(result) -> None:
    for row in result.select("type", "rmse").orderBy("type").collect():
        print(f"{row.type}: training RMSE = {row.rmse}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="plantpulse")
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    spark = build_session()
    result = find_job(args.job)(spark, args.folder)
    result.show(args.rows, truncate=False)
    if args.job in ("correlate_current_environment", "correlations_by_type"):
        print_lathe_correlations(result)
    if args.job in ("train_current_model", "regression_rmse"):
        print_rmse(result)
    spark.stop()


if __name__ == "__main__":
    main()
