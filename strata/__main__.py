"""Run one job from the command line.

    python -m strata JOB ROOT [--out PATH] [--show N]

ROOT is a folder of ``<table>.parquet`` inputs. With ``--out`` the result is
written there as Parquet; otherwise the first N rows are printed.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from strata.plans.catalog import JOBS
from strata.session import configure


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="strata", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("root")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"strata-{args.job}").getOrCreate())
    df = JOBS[args.job](spark, args.root)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
