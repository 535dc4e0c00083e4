"""Train and apply the main text extractor.

Boosted trees predict the log-odds that each DOM node contains main text. Independent per-node predictions can be
inconsistent: a paragraph kept inside a dropped sidebar, or a container kept without any content. The decoder
instead finds the highest-scoring labelling in which every kept node's parent is kept, and every kept element has
a kept child. Extraction is one pass over the pages, without a shuffle.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.pages.boosting import BoostedTrees, fit_boosted_trees
from quayside.llm.pages.dom import Forest, parse_pages
from quayside.llm.pages.features import learn_token_odds, node_features
from quayside.llm.pages.layouts import MAIN_ATTRIBUTE, generate_labelled_layouts
from quayside.llm.texts import iter_text_chunks, sanitize_text


class Extractor(NamedTuple):
    """A trained model: the log-odds of attribute tokens, and the boosted trees over all node features."""

    token_odds: dict[str, float]
    trees: BoostedTrees

    def main_texts(self, pages: Sequence[str]) -> list[str]:
        """Return each page's main text, with one text run per line in document order."""
        forest = parse_pages(pages)
        keep_mask = decode(
            forest, self.trees.logits(node_features(forest, self.token_odds))
        )
        lines = [text if keep else "" for text, keep in zip(forest.text, keep_mask)]
        return [
            "\n".join(filter(None, lines[root : forest.end[root]]))
            for root in forest.pages()
        ]


def train_extractor(
    labelled: DataFrame,
    html: str = "html",
    max_pages: int = 1500,
    max_page_bytes: int = 1 << 17,
) -> Extractor:
    """Fit an extractor to labelled pages, where ``data-main`` marks every element that directly contains main text.

    Training uses a sample of at most ``max_pages`` pages of up to ``max_page_bytes`` each.
    """
    sample = _sample_pages(labelled, html, max_pages, max_page_bytes)
    if not any(MAIN_ATTRIBUTE in page for page in sample):
        raise ValueError(f"No sampled page has an element marked {MAIN_ATTRIBUTE}")
    return _fit_extractor(sample)


def bootstrap_extractor(
    pages: DataFrame,
    html: str = "html",
    max_pages: int = 200,
    max_page_bytes: int = 1 << 17,
    layouts: int = 2000,
) -> Extractor:
    """Fit an extractor without labels, using ``layouts`` synthetic pages filled with text from the corpus.

    The text is sampled from ``max_pages`` pages of up to ``max_page_bytes`` each. The corpus may be empty.
    """
    blocks = parse_pages(
        _sample_pages(pages, html, max_pages, max_page_bytes) or [""]
    ).text
    return _fit_extractor(
        generate_labelled_layouts(
            [block for block in blocks if 0 < len(block) < 4000], layouts
        )
    )


def extract_main_text(
    pages: DataFrame, extractor: Extractor, html: str = "html", text: str = "text"
) -> DataFrame:
    """Add a ``text`` column with each page's main text blocks, in document order and joined by newlines.

    Character references are decoded, and whitespace inside a block, including ``<br>``, collapses to one space.
    Null or empty HTML, and pages without an article, give an empty string. Malformed, very long and deeply nested
    pages are parsed in full. Duplicate rows get the same text, an empty table gives an empty result, and an
    existing column with the output name is replaced.
    """

    @F.arrow_udf("STRING")
    def extract(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(extractor.main_texts(chunk.to_pylist()))
                for chunk in iter_text_chunks(batch, 1 << 21)
            ]
        )

    # Mark the UDF as nondeterministic so that Spark does not duplicate the call in each downstream filter.
    return pages.withColumn(text, extract.asNondeterministic()(sanitize_text(html)))


def decode(forest: Forest, logits: np.ndarray) -> list[bool]:
    """Return the consistent per-node keep mask that maximises the sum of ``logits``. Ties drop the node."""
    parents = forest.parent.tolist()
    scores = logits.tolist()
    best_child = [-1] * len(parents)
    for node in reversed(range(len(parents))):
        if not forest.text[node]:
            scores[node] += (
                min(scores[best_child[node]], 0) if best_child[node] >= 0 else -np.inf
            )
        if (parent := parents[node]) != node:
            scores[parent] += max(scores[node], 0)
            if best_child[parent] < 0 or scores[node] >= scores[best_child[parent]]:
                best_child[parent] = node

    keep_mask = [False] * len(parents)
    for node, parent in enumerate(parents):
        if parent == node:
            keep_mask[node] = scores[node] > 0
        elif keep_mask[parent]:
            keep_mask[node] = scores[node] > 0 or best_child[parent] == node
    return keep_mask


def _sample_pages(
    pages: DataFrame, html: str, max_pages: int, max_page_bytes: int
) -> list[str]:
    """Collect the distinct pages with the lowest hashes. Hashes are selected first to avoid shuffling other pages."""
    hashed = pages.select(sanitize_text(html).alias("html")).withColumn(
        "hash", F.xxhash64("html")
    )
    hashed = hashed.filter(F.octet_length("html").between(1, max_page_bytes))
    sampled_hashes = hashed.select("hash").distinct().orderBy("hash").limit(max_pages)
    return [
        row.html
        for row in sorted(
            hashed.join(F.broadcast(sampled_hashes), "hash")
            .dropDuplicates(["hash"])
            .collect()
        )
    ]


def _fit_extractor(pages: Sequence[str]) -> Extractor:
    forest = parse_pages(pages)
    is_main_run = [
        bool(text) and MAIN_ATTRIBUTE in attributes
        for text, attributes in zip(forest.text, forest.attributes)
    ]
    is_main = forest.below(np.array(is_main_run)) > 0
    token_odds = learn_token_odds(forest, is_main)
    return Extractor(
        token_odds, fit_boosted_trees(node_features(forest, token_odds), is_main)
    )
