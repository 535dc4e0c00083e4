"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
directory of the input tables, including the labels. All stages except the last preserve the document columns.

Null and empty texts, null keys, duplicate rows, extra columns and empty tables are handled as documented by each
stage's operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.jaccard import drop_near_duplicates
from quayside.llm.mixing import resample
from quayside.llm.quality import filter_by_quality
from quayside.llm.queries import (
    QUALITY_THRESHOLD,
    fit_language_mixture,
    packing_plan,
    fit_quality_model,
    read_table,
)
from quayside.llm.secret_scan import redact_secrets
from quayside.session import checkpoint, materialised, release_checkpoints


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as an empty string."""
    return filter_by_quality(
        docs,
        fit_quality_model(docs, read_table(spark, sf_dir, "labels")),
        QUALITY_THRESHOLD,
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster, plus all documents with no words."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact plaintext and encoded secrets, then recompute ``n_chars``. Null text stays null."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to the target language mixture. Keep all documents if there are no labels."""
    return resample(
        docs, fit_language_mixture(docs, read_table(spark, sf_dir, "labels"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into 4,096-token sequences. A repeated document is packed once per occurrence."""
    return packing_plan(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("secrets", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is checkpointed as Parquet until the next one is written."""
    return _apply_stages(read_table(spark, sf_dir, "documents"), sf_dir)


@materialised
def _apply_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    for _, stage in STAGES:
        previous_docs = docs
        docs = checkpoint(stage(docs.sparkSession, docs, sf_dir))
        release_checkpoints(previous_docs)
    return docs
