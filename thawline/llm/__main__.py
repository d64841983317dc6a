"""Run a predefined corpus query and publish its result as Parquet."""

import argparse
from collections.abc import Sequence

from thawline.llm.queries import QUERIES
from thawline.session import create_cluster_session, create_local_session
from thawline.sinks.versions import publishing


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="thawline.llm", description=__doc__)
    parser.add_argument("name", choices=list(QUERIES), help="the query")
    parser.add_argument("--data", required=True, help="folder of the Parquet tables")
    parser.add_argument("--output", required=True, help="folder to write to")
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    args = parser.parse_args(argv)
    spark = (
        create_local_session(args.local)
        if args.local
        else create_cluster_session(f"thawline {args.name}")
    )
    with publishing(spark, args.output) as version_dir:
        QUERIES[args.name](spark, args.data).write.parquet(f"{version_dir}/{args.name}")


if __name__ == "__main__":
    main()
