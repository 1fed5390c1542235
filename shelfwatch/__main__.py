"""Run one named job over a warehouse folder and write its result.

    spark-submit --py-files shelfwatch.zip -m shelfwatch product_features /data/warehouse /data/out/features

or, locally, ``python -m shelfwatch <job> <folder> <output> [--format parquet|csv]``.
Job names are the functions of :mod:`shelfwatch.queries`.
"""

from __future__ import annotations

import argparse
import inspect

from shelfwatch import queries
from shelfwatch.session import build_session
from shelfwatch.sources.csv import write_csv


def jobs() -> dict:
    """Public functions of :mod:`shelfwatch.queries` taking (spark, folder)."""
    out = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != queries.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "base"]:
            out[name] = fn
    return out


def main(argv=None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="shelfwatch", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder", help="folder holding one Parquet table per name")
    parser.add_argument("output", help="where to write the job's result")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(f"shelfwatch-{args.job}", master=args.master)
    result = available[args.job](spark, args.folder)
    if args.format == "csv":
        write_csv(result, args.output)
    else:
        result.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
