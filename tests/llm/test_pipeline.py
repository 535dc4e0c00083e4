"""Tests for the pipeline stages, each run on the previous stage's output. The junk text and secret are synthetic."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from quayside.session import checkpoint
from tests.llm.support import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.support import local_path

DOCUMENTS_SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"
LANGUAGES = ["en"] * 7 + ["de", "fr", "es"]


def write_inputs(spark, data_dir, documents, labels):
    with_conflicting_columns(
        spark.createDataFrame(documents, DOCUMENTS_SCHEMA), "score"
    ).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id LONG, quality INT").write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_stages_filter_deduplicate_redact_mix_and_pack(spark, workspace):
    rng = Random(1)
    texts = {
        doc_id: prose(rng, rng.randint(60, 150), LANGUAGES[doc_id % 10])
        for doc_id in range(500)
    }
    low_quality_ids = set(range(0, 500, 7))
    texts |= {doc_id: texts[doc_id].replace(" ", "### ") for doc_id in low_quality_ids}
    texts |= {
        500: texts[1],
        501: f"{texts[1]} and more",
        2: f"{texts[2]} token = therendonan {texts[3][:99]}",
    }
    rows = [
        (doc_id, text, LANGUAGES[doc_id % 10], "web", len(text))
        for doc_id, text in texts.items()
    ]
    rows += [
        rows[4],
        (None, *rows[5][1:]),
        *((600 + i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    write_inputs(
        spark,
        workspace.folder,
        rows,
        [(doc_id, int(doc_id not in low_quality_ids)) for doc_id in range(300)],
    )

    results = [spark.read.parquet(workspace.path("documents.parquet"))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(checkpoint(stage(spark, results[-1], workspace.folder)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    filtered, deduplicated, redacted, mixed, chunks = (
        result.collect() for result in results[1:]
    )

    assert {
        row.doc_id for row in filtered
    } & texts.keys() == texts.keys() - low_quality_ids
    web_doc_ids = [row.doc_id for row in deduplicated if row.source]
    assert sorted(web_doc_ids) == sorted(set(range(500)) - low_quality_ids)
    changed_rows = [row for row in redacted if row not in deduplicated and row.source]
    masked_text = texts[2].replace("therendonan", "[SECRET]")
    assert [(row.text, row.n_chars) for row in changed_rows] == [
        (masked_text, len(masked_text))
    ]
    counts_before, counts_after = (
        Counter(row.lang for row in stage_rows) for stage_rows in (redacted, mixed)
    )
    assert (
        counts_after["en"] / counts_after["es"]
        < 0.6 * counts_before["en"] / counts_before["es"]
    )
    assert Counter(chunk.doc_id for chunk in chunks if chunk.start == 0) == Counter(
        row.doc_id for row in mixed
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None, None, None)]], ids=["empty", "null"]
)
def test_run_without_texts_or_labels_keeps_only_final_checkpoint(
    spark, workspace, rows
):
    write_inputs(spark, workspace.folder, rows, [])
    checkpoint_dir = local_path(checkpoint(spark.range(1)).inputFiles()[0]).parents[1]
    existing_checkpoints = set(checkpoint_dir.iterdir())
    assert [
        chunk.length for chunk in corpus_pipeline.run(spark, workspace.folder).collect()
    ] == [1] * len(rows)
    assert len(set(checkpoint_dir.iterdir()) - existing_checkpoints) == 1
