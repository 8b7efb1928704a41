"""Run a corpus operator over a folder of tables, and write its result as Parquet."""

import argparse

from selvedge.llm import queries
from selvedge.queries import discover_queries
from selvedge.session import build_session
from selvedge.sources.scratch import scratch_scope

if __name__ == "__main__":
    by_name = discover_queries(queries)
    parser = argparse.ArgumentParser(prog="python -m selvedge.llm", description=__doc__)
    parser.add_argument("query", choices=by_name)
    parser.add_argument("--data", required=True, help="folder of input tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    args = parser.parse_args()
    spark = build_session(args.master)
    with scratch_scope(spark):
        by_name[args.query](spark, args.data).write.parquet(args.output)
