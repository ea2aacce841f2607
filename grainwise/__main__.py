"""Run one job from the command line.

    python -m grainwise claims_jobs.claims_metrics /data/tables --show 20
    python -m grainwise sales_jobs.sales_dataset /data/tables --write /shared/out/sales_dataset

The job is ``<module>.<function>`` inside ``grainwise.plans`` (or
``streaming.<module>.<function>``); it is called with the session and the
folder of source tables. ``--write`` stores the result as zstd Parquet,
replacing what is there; otherwise ``--show`` prints rows.
"""

from __future__ import annotations

import argparse
import importlib

from grainwise.session import build_session
from grainwise.sources.tables import write_table


def resolve(job: str):
    """The job function for ``module.function`` under the plans or streaming package."""
    module_name, _, func_name = job.rpartition(".")
    if not module_name:
        raise SystemExit(f"job must be <module>.<function>, got {job!r}")
    package = "grainwise" if module_name.startswith("streaming.") else "grainwise.plans"
    module = importlib.import_module(f"{package}.{module_name}")
    try:
        return getattr(module, func_name)
    except AttributeError as err:
        raise SystemExit(f"{module.__name__} has no job {func_name!r}") from err


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m grainwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function>, e.g. claims_jobs.claims_metrics")
    parser.add_argument("base_dir", help="folder holding the source tables as <name>.parquet")
    parser.add_argument("--write", metavar="PATH", help="store the result at PATH")
    parser.add_argument("--show", type=int, default=20, metavar="N", help="rows to print")
    parser.add_argument("--master", help="Spark master, when not set by the launcher")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"grainwise {args.job}", master=args.master)
    result = resolve(args.job)(spark, args.base_dir)
    if args.write:
        written = write_table(result, args.write)
        print(f"wrote {written.count()} rows to {args.write}")
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
