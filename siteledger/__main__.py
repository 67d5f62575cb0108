"""Run one job from the command line.

    python -m siteledger <job> <data_dir> [--show N]
    spark-submit --py-files siteledger.zip siteledger/__main__.py <job> <data_dir>

The session comes from the environment (spark-submit settings or a local
master); tables the job stores go below ``spark.checkpoint.dir``. The job's
result is counted, and its first rows are shown when ``--show`` is given.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from siteledger.plans import audit, changelog, ledgers, lookups, refresh
from siteledger.streaming import changelog as stream

MODULES = (ledgers, refresh, changelog, audit, lookups, stream)


def jobs() -> dict:
    """Every public job of the plan modules: functions of (spark, data_dir)."""
    found = {}
    for module in MODULES:
        for name in getattr(module, "__all__", dir(module)):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                returns = getattr(fn, "__annotations__", {}).get("return")
                if code and code.co_varnames[:2] == ("spark", "data_dir") and returns == "DataFrame":
                    found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="siteledger", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=0, help="rows of the result to print")
    parser.add_argument("--root", help="folder for stored results, kept between runs (default: a new one)")
    args = parser.parse_args(argv)
    job = available[args.job]
    if args.root and "root" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} takes no --root")
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")

    from siteledger.session import build_session

    spark = build_session()
    result = job(spark, args.data_dir, **({"root": args.root} if args.root else {}))
    print(f"{args.job}: {result.count()} rows")
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
