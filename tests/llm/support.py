"""Helpers that build synthetic text and small DataFrames for the corpus tests."""

import os
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Syllables for generating text in four synthetic languages.
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at es".split(),
    "de": "ein sch ung lich keit ü ö ge ver tz pf ach".split(),
    "fr": "é è eau aux oi ou que ment elle ier ç ê".split(),
    "es": "ción os as ñ ó í rr ado mente ue ja ez".split(),
}

# Inputs that every operator must handle: null, blank, very short, unusual characters and very long.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\x00",
    "검색 😀\u00a0İ ß",
    "x" * 300_000,
    "many words " * 100_000,
]


def prose(rng: Random, num_words: int, language: str = "en") -> str:
    def make_word() -> str:
        return "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) + "." * (
            rng.random() < 0.1
        )

    return " ".join(make_word() for _ in range(num_words))


def vocabulary_path(filename: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id LONG, text STRING"
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    conflicting_names = (
        *names,
        "row",
        "key",
        "size",
        "label",
        "count",
        "hash",
        "number",
        "position",
        "of",
        "a.b",
    )
    return df.withColumns(
        {name: F.lit("clutter") for name in conflicting_names if name not in df.columns}
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
