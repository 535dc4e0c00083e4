"""DOM node features for the boosted trees: subtree text density, attribute tokens, depth, siblings and position."""

import re
from collections import Counter
from collections.abc import Mapping
from math import log

import numpy as np

from quayside.llm.pages.dom import PAGE, ROLES, Forest

_NAMING_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:(?:class|id|role|itemprop|aria-label)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
    r"""|(hidden\b(?!["';])|display:\s*none))""",
    re.IGNORECASE,
)
_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MIN_TOKEN_COUNT = 4
_AFFIX_LENGTHS = range(4, 11)

# Log-odds magnitude beyond which a token counts as evidence for or against its element's whole subtree.
_INFORMATIVE_LOG_ODDS = 2


def attribute_tokens(attributes: str) -> set[str]:
    """Tokenize the attributes that name or hide an element: ``class="postBody"`` gives ``post`` and ``body``."""
    values = " ".join(
        value or flag for value, flag in _NAMING_ATTRIBUTE_PATTERN.findall(attributes)
    )
    return {
        token.lower().removesuffix("s")
        for token in _TOKEN_PATTERN.findall(values)
        if len(token) > 1
    }


def learn_token_odds(forest: Forest, is_main: np.ndarray) -> dict[str, float]:
    """Estimate, for each frequent attribute token, the log-odds that an element with it contains main text.

    Page-level attributes, such as ``has-sidebar``, are excluded: they describe what the page contains, not the
    element itself.
    """
    total_counts, main_counts = Counter(), Counter()
    for attributes, text, role, label in zip(
        forest.attributes, forest.text, forest.role, is_main
    ):
        if attributes and not text and role != PAGE:
            tokens = attribute_tokens(attributes)
            total_counts.update(tokens)
            main_counts.update(tokens if label else ())
    frequent = (
        token for token, count in total_counts.items() if count >= _MIN_TOKEN_COUNT
    )
    return {
        token: log(
            (main_counts[token] / total_counts[token] + 0.02)
            / (1.02 - main_counts[token] / total_counts[token])
        )
        for token in frequent
    }


def node_features(forest: Forest, token_odds: Mapping[str, float]) -> np.ndarray:
    """Build the ``(n_features, n_nodes)`` feature matrix. Each page's features are independent of other pages."""
    nodes = np.arange(len(forest.parent))
    parent = forest.parent
    root = np.maximum.accumulate(np.where(parent == nodes, nodes, 0))
    text_lengths = np.fromiter(map(len, forest.text), np.int64, len(nodes))
    is_run = text_lengths > 0
    is_child = parent != nodes
    has_role = {name: forest.role == role_id for role_id, name in enumerate(ROLES)}
    is_element = {name: flags & ~is_run for name, flags in has_role.items()}

    def ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    def sum_children(values: np.ndarray) -> np.ndarray:
        return np.bincount(parent, values * is_child, len(nodes))

    def group_max(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
        maxima = np.zeros(len(nodes))
        np.maximum.at(maxima, groups, values.astype(float))
        return maxima[groups]

    chars = forest.below(text_lengths)
    runs = forest.below(is_run)
    link_chars = forest.below(forest.links)
    prose_chars = chars - link_chars
    link_density = ratio(link_chars, chars)
    prose_ratio = ratio(prose_chars, prose_chars[root])
    sentences = forest.below(
        np.array([text.endswith((".", "!", "?", "。")) for text in forest.text])
    )
    density_features = [
        is_run,
        chars,
        runs,
        link_density,
        prose_ratio,
        ratio(chars, runs),
        ratio(sentences, runs),
    ]
    density_features.append(ratio(prose_chars, forest.end - nodes))

    odds_ranges = {
        attributes: _min_max_token_odds(attributes, token_odds)
        for attributes in set(forest.attributes)
    }
    min_odds, max_odds = np.array(
        [odds_ranges[attributes] for attributes in forest.attributes]
    ).T
    # An element that wraps the title and most of the non-link text is never boilerplate, whatever its attributes.
    has_title = forest.below(is_element["title"] & (link_density < 0.5)) > 0
    is_wrapper = (
        has_role["page"]
        | (forest.below(is_element["main"]) > 0)
        | has_title & (prose_ratio > 0.5)
    )
    min_odds = np.where(is_wrapper, np.maximum(min_odds, 0), min_odds)
    boilerplate_depth = forest.above(
        (
            (min_odds < -_INFORMATIVE_LOG_ODDS) & ~is_run
            | is_element["margin"]
            | is_element["form"]
        )
        & ~is_wrapper
    )
    has_content_hint = (
        (max_odds > _INFORMATIVE_LOG_ODDS / 2) & ~is_run
        | is_element["article"]
        | is_element["main"]
    ) & (boilerplate_depth == 0)
    token_features = [
        min_odds,
        max_odds,
        min_odds[parent],
        max_odds[parent],
        is_wrapper,
        boilerplate_depth,
    ]
    token_features += [
        forest.above(has_content_hint),
        forest.below(has_content_hint) > 0,
    ]

    # Count non-link text outside boilerplate, and find the element with the most of it in single-run children.
    body_chars = forest.below((text_lengths - forest.links) * (boilerplate_depth == 0))
    child_block_chars = sum_children(body_chars * (runs == 1))
    is_densest = (child_block_chars > 0) & (
        child_block_chars == group_max(child_block_chars, root)
    )
    is_title = is_element["title"] & (boilerplate_depth == 0) & (link_density < 0.5)
    position_features = [
        forest.above(np.ones(len(nodes))),
        ratio(nodes - root, forest.end[root] - root),
        ratio(body_chars, body_chars[root]),
    ]
    for landmark in (
        is_element["article"] & (boilerplate_depth == 0),
        is_element["main"],
        is_densest,
        sum_children(is_title) > 0,
    ):
        position_features += [
            forest.above(landmark),
            forest.below(landmark) > 0,
            forest.below(landmark)[root] > 0,
        ]
    titles_before = np.cumsum(is_title) - is_title
    position_features += [
        forest.above(is_element["header"]),
        forest.below(is_title) > 0,
        titles_before - titles_before[root],
    ]

    siblings = sum_children(np.ones(len(nodes)))[parent]
    _, role_group, role_counts = np.unique(
        parent * len(ROLES) + forest.role, return_inverse=True, return_counts=True
    )
    context_features = [
        siblings,
        ratio(role_counts[role_group], siblings),
        ratio(chars, chars[parent]),
    ]
    context_features += [
        ratio(prose_chars, group_max(prose_chars * is_child, parent)),
        nodes == parent + 1,
        forest.end == forest.end[parent],
    ]
    for ancestor in (parent, parent[parent]):
        context_features += [
            link_density[ancestor],
            prose_ratio[ancestor],
            ratio(child_block_chars[ancestor], body_chars[root]),
        ]

    return np.array(
        [
            *has_role.values(),
            *density_features,
            *token_features,
            *position_features,
            *context_features,
        ],
        np.float32,
    )


def _min_max_token_odds(
    attributes: str, token_odds: Mapping[str, float]
) -> tuple[float, float]:
    """Return the min and max log-odds of an element's tokens. Unknown tokens fall back to known prefixes and suffixes."""
    known_odds = []
    for token in attribute_tokens(attributes):
        affixes = (
            affix
            for length in _AFFIX_LENGTHS
            for affix in (token[:length], token[-length:])
        )
        known_odds += [
            token_odds[part]
            for part in ([token] if token in token_odds else affixes)
            if part in token_odds
        ]
    return min(known_odds, default=0), max(known_odds, default=0)
