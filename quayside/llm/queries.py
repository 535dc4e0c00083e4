"""Run each operator with production settings on the documents, labels, pages, embeddings and conversations tables."""

import os
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.conversations import tokenize_conversations
from quayside.llm.domains import train_domain_model
from quayside.llm.jaccard import jaccard_classes
from quayside.llm.mixing import Mixture, fit_mixture, mixing_plan
from quayside.llm.neighbours import nearest_neighbours
from quayside.llm.packing import Limits, assemble_sequences, pack_examples
from quayside.llm.pages.extraction import bootstrap_extractor, extract_main_text
from quayside.llm.quality import QualityModel, score_quality, train_quality_model
from quayside.llm.range_join import embedding_classes
from quayside.llm.secret_scan import SECRET_RULES, SecretScanner, find_secrets
from quayside.llm.sharding import assign_shards
from quayside.llm.tokens import tokenize_and_chunk
from quayside.llm.warc import read_records, write_warc
from quayside.operators.joins import lookup_join
from quayside.session import checkpoint, get_checkpoint_dir

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8_000_000
QUALITY_THRESHOLD = 0.3
LANGUAGE_TARGETS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}
NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
SEQUENCE_LIMITS = Limits(tokens=4096, segments=256, loss_tokens=4096)
INSTRUCTION_LIMITS = Limits(tokens=4096, segments=32, loss_tokens=3072)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table. Rows can be large, so cap the Arrow batch size unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, bootstrap_extractor(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.75 over five-word shingles."""
    return jaccard_classes(read_table(spark, data_dir, "documents"))


def vector_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and near-duplicate cluster at a cosine similarity threshold of 0.9."""
    return embedding_classes(read_table(spark, data_dir, "embeddings"), min_cosine=0.9)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's plaintext secrets, plus the spans of all its secrets.

    Each span covers the full match, so an assignment's span runs from the variable name to the end of the value.
    """

    def is_plaintext(span: Column) -> Column:
        return F.size(span["encodings"]) == 0

    def format_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            kind = F.when(is_plaintext(span), span["kind"]).otherwise(
                F.concat(F.lit("encoded_"), span["kind"])
            )
            return F.concat_ws(":", kind, span["start"], span["end"])

        return F.array_join(F.transform(spans, format_span), ",")

    def count_by_kind(kind: str) -> Column:
        return (
            F.size(F.filter("base", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    scanned = find_secrets(
        read_table(spark, data_dir, "documents"),
        scanner=SecretScanner(whole_matches=True),
    )
    return scanned.withColumn("base", F.filter("secrets", is_plaintext)).select(
        "doc_id",
        *(count_by_kind(rule.kind) for rule in SECRET_RULES),
        F.sha2(format_spans(F.col("base")), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 40 shuffled shards, balanced by byte size. Identical texts share a shard."""
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.xxhash64(content).alias("position"),
    )
    sharded = assign_shards(
        records, NUM_SHARDS, F.col("size"), F.col("position"), F.col("doc_id")
    )
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", grown_shard, "position"
    )


def fit_language_mixture(docs: DataFrame, labels: DataFrame) -> Mixture:
    """Fit sampling rates that reach the target language proportions while preserving the corpus size.

    The classifier is trained on the documents present in ``labels``, whose ``lang`` is treated as ground truth.
    All documents are then classified by their text, so a multilingual document counts towards each of its languages.
    """
    lang_labels = (
        docs.select("doc_id", "lang")
        .distinct()
        .join(labels.select("doc_id").distinct(), "doc_id")
    )
    return fit_mixture(
        docs, train_domain_model(docs, lang_labels, label="lang"), LANGUAGE_TARGETS
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posteriors, sampling rate and number of copies in the target mixture."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing_plan(
        docs, fit_language_mixture(docs, read_table(spark, data_dir, "labels"))
    )
    posterior_cols = (
        F.zeroifnull(F.col("posteriors")[lang]).alias(f"p_{lang}")
        for lang in LANGUAGE_TARGETS
    )
    return plan.select("doc_id", "source", "tokens", *posterior_cols, "rate", "copies")


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` env variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the sequence and offset of each document chunk, with a checksum in place of its token ids."""
    chunks = tokenize_and_chunk(
        docs, tokenizer_path(tokenizer_dir), END_OF_DOCUMENT_ID, SEQUENCE_LIMITS.tokens
    )
    packed = pack_examples(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LIMITS
    )
    return packed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all document chunks into 4,096-token sequences."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def packed_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all conversations into 4,096-token sequences, with a loss mask that covers only assistant turns."""
    turns = read_table(spark, data_dir, "conversations")
    chunks = tokenize_conversations(
        turns, tokenizer_path(), END_OF_DOCUMENT_ID, INSTRUCTION_LIMITS.loss_tokens
    )
    return assemble_sequences(
        pack_examples(chunks, INSTRUCTION_LIMITS), INSTRUCTION_LIMITS, mask="mask"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours in the full table for each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 100 == 0), k=10
    )


def is_held_out() -> Column:
    """Return a predicate that selects the 20% of documents whose labels are held out for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier, excluding the held-out labels."""
    return train_quality_model(docs, labels.filter(~is_held_out()))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    prediction = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        prediction.alias("predicted"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC in shared storage and return each record's resolved payload size and digest."""
    archive_dir = f"{get_checkpoint_dir(spark)}/quayside_archives/{uuid4().hex}"
    records = read_records(
        write_warc(read_table(spark, data_dir, "pages"), archive_dir), archive_dir
    )
    payload_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = checkpoint(records.withColumns(payload_cols).drop("payload"))
    responses = records.filter("record_type = 'response'")
    payloads = responses.select(
        F.col("page_id").alias("refers_to"), "digest", *payload_cols
    ).distinct()
    revisits = records.filter("record_type = 'revisit'").drop(*payload_cols)
    resolved = responses.unionByName(
        lookup_join(revisits, payloads, ["refers_to", "digest"], "left")
    )
    return resolved.select("page_id", *payload_cols, "record_type", "refers_to")
