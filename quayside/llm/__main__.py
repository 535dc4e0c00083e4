"""Run a corpus job: ``python -m quayside.llm <job> --data-dir <folder> --output <folder>``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from quayside.llm import queries
from quayside.session import build_session, releasing_checkpoints

JOBS = (
    queries.page_texts,
    queries.document_classes,
    queries.vector_classes,
    queries.document_secrets,
    queries.document_shards,
    queries.mixed_documents,
    queries.packed_documents,
    queries.packed_conversations,
    queries.nearest_vectors,
    queries.document_quality,
    queries.archived_pages,
)


@releasing_checkpoints()
def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m quayside.llm", description="Prepare training data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result, as Parquet"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(spark or build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
