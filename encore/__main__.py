"""Command line: run one job over a data folder and write its outputs.

    python -m encore cleaning    --data DIR --out DIR
    python -m encore recommender --data DIR --out DIR
    python -m encore rap         --data DIR --out DIR
    python -m encore genres      --data DIR --out DIR
    python -m encore raw         --data DIR --out DIR --attributes FILE
    python -m encore query NAME  --data DIR --out DIR   (writes the query result as Parquet)

``raw`` starts from delimited text and report files, and leaves a data folder for the other jobs in
``OUT/tables``; FILE is the Parquet table of attribute lines.

``--master`` picks the Spark master when the command is not launched through
spark-submit (default ``local[*]``).
"""

from __future__ import annotations

import argparse

from encore.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="encore")
    parser.add_argument("job", choices=["cleaning", "recommender", "rap", "genres", "raw", "query"])
    parser.add_argument("name", nargs="?", help="query name for the 'query' job")
    parser.add_argument("--data", required=True, help="folder with one <table>.parquet per table")
    parser.add_argument("--attributes", help="attribute lines of the feature sets, for the 'raw' job")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)

    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    if args.job == "cleaning":
        from encore.plans import cleaning
        cleaning.run(spark, args.data, args.out)
    elif args.job == "recommender":
        from encore.plans import recommender
        recommender.run(spark, args.data, args.out).show(truncate=False)
    elif args.job == "rap":
        from encore.plans import classifier
        classifier.run_binary(spark, args.data, args.out).show(truncate=False)
    elif args.job == "genres":
        from encore.plans import classifier
        classifier.run_multiclass(spark, args.data, args.out).show(truncate=False)
    elif args.job == "raw":
        from encore.plans import raw_files
        if not args.attributes:
            parser.error("the raw job needs --attributes")
        raw_files.run(spark, args.data, spark.read.parquet(args.attributes), args.out).show(100, truncate=False)
    else:
        from encore.plans import queries
        if not args.name or not hasattr(queries, args.name):
            parser.error("give the name of a query in encore.plans.queries")
        getattr(queries, args.name)(spark, args.data).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
