"""Exact near-duplicate clustering by the Jaccard similarity of word shingles, using a grouped prefix-filter join.

Based on Bouros, Ge and Mamoulis, "Spatio-textual similarity joins" (VLDB 2012). With shingles ordered by ascending
frequency, two sets can be similar only if their *prefixes* share a shingle.

1. A shingle exclusive to one set sorts first and matches nothing. Counting these exclusive shingles prunes
   most sets, because their whole prefix is exclusive. Only the remaining sets are sorted.
2. Sets with the same size and prefix are collapsed into a group; exclusive shingles are treated as placeholders.
3. Groups are joined on prefix shingles, then pruned by the size and positional filters.
4. Candidate pairs are expanded to their member sets, which are verified on all their shingles.

For connected components, steps 3 and 4 run twice. The first pass compares each group only with the most central
group of each of its shingles, which connects a large cluster of near duplicates with one or two edges per set. The
second pass generates all candidate pairs that still span different components. No edge that could change a component
is missed, and the pairs within a component are never enumerated.

Shingles, sets and groups are identified by 64-bit hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    lengths_to_offsets,
    flatten_list_array,
    parent_indices,
    run_offsets,
    splitmix64,
    to_list_array,
)
from quayside.llm.frames import unwrap_row, wrap_row
from quayside.llm.graphs import link_classes, relabel
from quayside.llm.texts import compute_shingle_hashes, iter_text_chunks, sanitize_text
from quayside.operators.columns import with_column_no_pushdown
from quayside.operators.joins import lookup_join, bitmap_filtered_join
from quayside.session import checkpoint, materialised, release_checkpoints

# Shingles are counted in buckets, one per task, after a map-side combine over chunks of _COMBINED_BYTES of text.
_SHINGLES_PER_BUCKET = 1 << 21
_MIN_BUCKETS = 64
_COMBINED_BYTES = 1 << 22

# The id of the empty set, also used as the sentinel owner of a shingle that occurs in several sets.
_NO_SET_ID = 0


def jaccard_classes(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    width: int = 5,
    percent: int = 75,
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``component_id``, the smallest key in its connected component.

    A row's shingle set holds its distinct n-grams of ``width`` words, split on ASCII whitespace and with A to Z
    lowercased; a text with fewer words is a single shingle. Two rows are linked if the intersection of their sets
    is at least ``percent`` percent of the union (inclusive). Texts are never truncated.

    A null text or one without words has no shingles and forms its own component. Duplicate rows are all returned.
    Rows with a null or duplicate key are linked by text as usual, and a null key is never the id of a component
    that has a non-null key. Other columns are ignored, and empty input gives an empty result.
    """
    components = _assign_components(_add_row_hash(docs, key, text), width, percent)
    return components.select("key", "size", "first.key").toDF(
        key, "n_shingles", "component_id"
    )


@materialised
def jaccard_links(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    width: int = 5,
    percent: int = 75,
) -> DataFrame:
    """Return the similarity edges, as keys ``a`` and ``b`` with the sizes of their ``intersection`` and ``union``.

    Rows with identical sets are represented by their smallest key, and each of the others has one edge to it. All
    edges between representatives are returned, so a large cluster of near duplicates produces many: prefer
    components when they are sufficient. Nulls, duplicates and empty texts are handled as in :func:`jaccard_classes`.
    """
    members, sets = _prepare_shingle_sets(
        _add_row_hash(docs, key, text), width, percent
    )
    members = members.filter("size > 0")
    min_keys = members.groupBy("set_id").agg(F.min("key").alias("a"))
    exact_edges = (
        lookup_join(members, min_keys, ["set_id"])
        .filter("NOT key <=> a")
        .select("a", "key", "size", "size")
    )

    groups = sets.withColumns({"cell": F.col("group"), "label": F.col("group")})
    pairs = _remaining_candidate_pairs(groups, percent).union(
        sets.select("group", "group").distinct()
    )
    edges = _verified(pairs, sets, "group", percent)
    for side in ("a", "b"):
        edges = lookup_join(edges, min_keys.toDF(side, f"key_{side}"), [side])
    ordered_keys = [
        F.least("key_a", "key_b").alias("a"),
        F.greatest("key_a", "key_b").alias("b"),
    ]
    return edges.select(*ordered_keys, "intersection", "union").union(exact_edges)


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    width: int = 5,
    percent: int = 75,
) -> DataFrame:
    """Keep the row with the smallest key in each component of :func:`jaccard_classes`, with all its columns.

    If several rows tie on key and text, one is kept. Only rows that have a duplicate are shuffled.
    """
    components = _assign_components(_add_row_hash(docs, key, text), width, percent)
    hash_stats = components.groupBy("row_hash").agg(
        F.any_value("first.row_hash").alias("kept"), F.count("*").alias("rows")
    )
    duplicate_hashes = checkpoint(
        hash_stats.filter("kept != row_hash OR rows > 1").drop("rows")
    )
    rows = wrap_row(docs, row_hash=F.xxhash64(key, sanitize_text(text)))
    tied_rows = bitmap_filtered_join(
        rows, duplicate_hashes.filter("kept = row_hash"), "row_hash", "left_semi"
    )
    unique_rows = bitmap_filtered_join(rows, duplicate_hashes, "row_hash", "left_anti")
    return unwrap_row(unique_rows.unionByName(tied_rows.dropDuplicates(["row_hash"])))


def _add_row_hash(docs: DataFrame, key: str, text: str) -> DataFrame:
    rows = docs.select(F.col(key).alias("key"), sanitize_text(text).alias("text"))
    return rows.withColumn("row_hash", F.xxhash64("key", "text"))


def _prepare_shingle_sets(
    rows: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their set id and size, and the candidate sets with sorted shingles and a group id."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("The width must be positive, and the percentage from 1 to 100")
    members = checkpoint(_with_shingle_sets(rows, width, ["set_id", "size"]))
    return members, _order_shingles_by_frequency(
        _filter_candidate_sets(rows, members, width, percent), percent
    )


@materialised
def _assign_components(rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each row's ``key``, ``row_hash`` and ``size``, with its component's representative row as ``first``."""
    members, sets = _prepare_shingle_sets(rows, width, percent)
    edges = checkpoint(
        _verified(
            _representative_candidate_pairs(sets, percent), sets, "set_id", percent
        )
    )
    labelled = checkpoint(
        relabel(sets.withColumn("label", F.col("set_id")), "label", link_classes(edges))
    )
    release_checkpoints(sets)
    labelled = labelled.withColumn("cell", F.xxhash64("group", "label"))
    edges = edges.union(
        _verified(
            _remaining_candidate_pairs(labelled, percent), labelled, "cell", percent
        )
    )

    initial_label = F.when(F.col("size") > 0, F.col("set_id")).otherwise(
        F.col("row_hash")
    )
    members = relabel(
        members.withColumn("label", initial_label), "label", link_classes(edges)
    )
    min_row = F.min(F.struct(F.col("key").isNull().alias("keyless"), "key", "row_hash"))
    representatives = members.groupBy("label").agg(min_row.alias("first"))
    return lookup_join(members, representatives, ["label"], null_safe=True).select(
        "key", "row_hash", "size", "first"
    )


def _min_overlap(percent: int) -> Column:
    """Return the minimum number of shingles a set must share with any similar set."""
    return F.expr(f"(size * {percent:d} + 99) DIV 100")


def _hash_shingle_sets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's set id and set size, and the concatenated shingle hashes of all sets."""
    shingles, sizes = map(
        np.concatenate,
        zip(
            *(compute_shingle_hashes(chunk, width) for chunk in iter_text_chunks(texts))
        ),
    )
    cumulative_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(splitmix64(shingles))]
    )
    return (
        np.diff(cumulative_sums[lengths_to_offsets(sizes)]).view(np.int64),
        sizes,
        shingles,
    )


def _with_shingle_sets(rows: DataFrame, width: int, columns: list[str]) -> DataFrame:
    """Replace ``text`` with the requested ``columns``: any of ``set_id``, ``size`` and ``shingles``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_text_chunks(batch["text"]):
                passthrough = batch[: len(texts)].drop_columns("text")
                batch = batch[len(texts) :]
                set_ids, sizes, shingles = _hash_shingle_sets(texts, width)
                computed = {
                    "set_id": set_ids,
                    "size": sizes,
                    "shingles": to_list_array(
                        shingles.view(np.int64), lengths_to_offsets(sizes)
                    ),
                }
                yield pa.record_batch(
                    [*passthrough.columns, *map(computed.get, columns)],
                    [*passthrough.schema.names, *columns],
                )

    null_columns = {
        name: F.lit(None).cast("array<long>" if name == "shingles" else "long")
        for name in columns
    }
    return rows.mapInArrow(
        shingle_batches, rows.drop("text").withColumns(null_columns).schema
    )


def _filter_candidate_sets(
    rows: DataFrame, members: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return the distinct sets, with their shingles, whose prefix may share a shingle with another set."""
    total_shingles = members.agg(F.sum("size")).first()[0] or 0
    exclusive_counts = _count_exclusive_shingles(
        rows, width, max(_MIN_BUCKETS, total_shingles // _SHINGLES_PER_BUCKET)
    )
    combined = (
        members.drop("key")
        .filter("size > 0")
        .unionByName(exclusive_counts, allowMissingColumns=True)
    )
    aggregates = (
        F.min("row_hash").alias("row_hash"),
        F.max("size").alias("size"),
        F.sum("private").alias("private"),
    )
    is_candidate = F.col("size") - F.zeroifnull("private") >= _min_overlap(percent)
    candidate_hashes = checkpoint(
        combined.groupBy("set_id")
        .agg(*aggregates)
        .filter(is_candidate)
        .select("row_hash")
    )
    texts = bitmap_filtered_join(
        rows, candidate_hashes, "row_hash", "left_semi"
    ).select("text")
    return _with_shingle_sets(
        texts, width, ["set_id", "size", "shingles"]
    ).dropDuplicates(["set_id"])


def _count_exclusive_shingles(
    rows: DataFrame, width: int, num_buckets: int
) -> DataFrame:
    """Return partial counts ``(set_id, private)`` whose sum per set is a lower bound on its exclusive shingles.

    Each shingle is shuffled as its bucket plus 32 hash bits, packed in arrays, and only once per chunk of texts
    regardless of its frequency. On a hash collision both shingles count as shared, so no match is lost.
    """

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            chunk
            for batch in batches
            for chunk in iter_text_chunks(batch["text"], _COMBINED_BYTES)
        ):
            set_ids, sizes, shingles = _hash_shingle_sets(texts, width)
            unique_ids, id_indices = np.unique(
                np.append(set_ids, _NO_SET_ID), return_inverse=True
            )
            shingles, owners = _find_exclusive_owners(
                shingles, np.repeat(id_indices[:-1], sizes), id_indices[-1]
            )
            sort_keys = ((shingles >> 32) * np.uint64(num_buckets) >> 32).astype(
                np.int64
            ) * len(unique_ids) + owners
            order = np.argsort(sort_keys)
            key_offsets = run_offsets(sort_keys[order])
            bucket_ids, owner_indices = np.divmod(
                sort_keys[order[key_offsets[:-1]]], len(unique_ids)
            )
            bucket_offsets = run_offsets(bucket_ids)
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[bucket_offsets[:-1]].astype(np.int32),
                    "shingles": to_list_array(
                        shingles[order].astype(np.int32), key_offsets[bucket_offsets]
                    ),
                    "owners": to_list_array(unique_ids[owner_indices], bucket_offsets),
                    "counts": to_list_array(
                        np.diff(key_offsets).astype(np.int32), bucket_offsets
                    ),
                }
            )

    def count_exclusive(bucket: pa.Table) -> pa.Table:
        shingles, owners, counts = (
            flatten_list_array(bucket[name])[0]
            for name in ("shingles", "owners", "counts")
        )
        _, owners = _find_exclusive_owners(
            shingles, np.repeat(owners, counts), _NO_SET_ID
        )
        set_ids, exclusive_counts = np.unique(
            owners[owners != _NO_SET_ID], return_counts=True
        )
        return pa.table({"set_id": set_ids, "private": exclusive_counts})

    schema = "bucket INT, shingles ARRAY<INT>, owners ARRAY<BIGINT>, counts ARRAY<INT>"
    bucketed = (
        rows.select("text")
        .mapInArrow(bucket_shingles, schema)
        .repartitionById(num_buckets, "bucket")
    )
    return bucketed.groupBy("bucket").applyInArrow(
        count_exclusive, "set_id BIGINT, private BIGINT"
    )


def _find_exclusive_owners(
    shingles: np.ndarray, owners: np.ndarray, sentinel: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles and the owner of each, or ``sentinel`` for a shingle with several owners."""
    order = np.argsort(shingles)
    shingles, owners = shingles[order], owners[order]
    offsets = run_offsets(shingles)
    run_indices = parent_indices(np.diff(offsets))
    exclusive_owners = owners[offsets[:-1]]
    exclusive_owners[run_indices[owners != exclusive_owners[run_indices]]] = sentinel
    return shingles[offsets[:-1]], exclusive_owners


def _order_shingles_by_frequency(sets: DataFrame, percent: int) -> DataFrame:
    """Return each set's ``shared`` shingles by ascending frequency, those in its ``prefix``, and its ``group``."""
    sets = checkpoint(sets)
    shingles = sets.select("set_id", "size", F.explode("shingles").alias("shingle"))
    with_counts = lookup_join(
        shingles, shingles.groupBy("shingle").count().filter("count > 1"), ["shingle"]
    )
    shared = F.sort_array(F.collect_list(F.struct("count", "shingle"))).getField(
        "shingle"
    )
    prefix_length = F.size("shared") - _min_overlap(percent) + 1
    ordered = (
        with_counts.groupBy("set_id", "size")
        .agg(shared.alias("shared"))
        .filter(prefix_length > 0)
    )
    ordered = ordered.withColumn(
        "prefix", F.slice("shared", 1, prefix_length.cast("int"))
    )
    ordered = checkpoint(ordered.withColumn("group", F.xxhash64("size", "prefix")))
    release_checkpoints(sets)
    return ordered


def _build_prefix_postings(groups: DataFrame, percent: int) -> DataFrame:
    """Return one posting per group and prefix ``shingle``, with the previous shingle (``before``) and its ``reach``.

    If this is the first shingle two sets share, their overlap is at most the number of shingles remaining in
    either. ``reach`` is the size of the largest set for which that overlap could still meet the threshold.
    """
    max_overlap = _min_overlap(percent) + F.size("prefix") - 1
    entries = F.transform(
        "prefix",
        lambda shingle, i: F.struct(shingle, F.get("prefix", i - 1), max_overlap - i),
    )
    postings = groups.select("*", F.inline(entries).alias("shingle", "before", "rest"))
    max_match_size = F.expr(f"rest * {100 + percent:d} DIV {percent:d} - size")
    return postings.withColumn("reach", max_match_size).drop("prefix", "rest")


def _passes_positional_filter() -> Column:
    return (F.col("other_size") <= F.col("reach")) & (
        F.col("size") <= F.col("other_reach")
    )


def _representative_candidate_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Pair each set with its group's representative, and each representative with the most central one per shingle."""
    representatives = sets.groupBy("group", "size", "prefix").agg(
        F.min("set_id").alias("a")
    )
    postings = _build_prefix_postings(representatives.drop("group"), percent)
    centre = F.max(
        F.struct(
            (F.col("reach") / F.col("size")).alias("centrality"), "a", "size", "reach"
        )
    )
    centres = postings.groupBy("shingle").agg(centre.alias("centre"))
    centres = centres.selectExpr(
        "shingle",
        "centre.a AS b",
        "centre.size AS other_size",
        "centre.reach AS other_reach",
    )
    inter_group = lookup_join(postings, centres, ["shingle"]).filter(
        _passes_positional_filter()
    )
    intra_group = lookup_join(
        sets.selectExpr("group", "set_id AS a"),
        representatives.selectExpr("group", "a AS b"),
        ["group"],
    )
    return (
        inter_group.select("a", "b")
        .union(intra_group.select("a", "b"))
        .filter("a != b")
        .distinct()
    )


def _remaining_candidate_pairs(labelled: DataFrame, percent: int) -> DataFrame:
    """Return all pairs of cells in different components that pass the size and positional filters.

    A cell is the part of a group that lies in one component. Of two similar sets, the larger probes for the
    smaller, whose ``reach`` must therefore be at least its own size. Only those postings are indexed, so boilerplate
    shared by many otherwise different documents produces no index entries. Each posting is first joined to one
    summary row per component of its shingle, and only then to the postings of the other components.
    """
    postings = _build_prefix_postings(
        labelled.select("cell", "label", "size", "prefix").distinct(), percent
    )
    is_indexed = F.col("reach") >= F.col("size")
    shingle_flags = postings.groupBy("shingle").agg(
        ((F.min("label") < F.max("label")) & F.bool_or(is_indexed)).alias("open")
    )
    postings = checkpoint(
        lookup_join(postings, shingle_flags.filter("open"), ["shingle"], "left_semi")
    )
    index = postings.filter(is_indexed).select(
        "shingle", "cell", "label", "size", "reach", "before"
    )
    index = index.toDF(
        "shingle", "other", "other_label", "other_size", "other_reach", "other_before"
    )
    is_candidate = _passes_positional_filter() & F.expr(
        "other_size < size OR other_size = size AND other_label < label"
    )
    loosest_bounds = [
        F.min("other_size").alias("other_size"),
        F.max("other_reach").alias("other_reach"),
    ]
    probes = postings.join(
        index.groupBy("shingle", "other_label").agg(*loosest_bounds), "shingle"
    )
    probes = (
        probes.filter("label != other_label")
        .filter(is_candidate)
        .drop("other_size", "other_reach")
    )
    # Skip cells that also share the previous shingle: they were already paired on it.
    pairs = (
        probes.join(index, ["shingle", "other_label"])
        .filter(is_candidate)
        .filter("(before = other_before) IS NOT TRUE")
    )
    return pairs.select(
        F.least("cell", "other").alias("a"), F.greatest("cell", "other").alias("b")
    ).distinct()


def _verified(
    pairs: DataFrame, sets: DataFrame, join_key: str, percent: int
) -> DataFrame:
    """Expand candidate pairs ``(a, b)`` of ``join_key`` values to set pairs, and keep those that meet the threshold."""

    def select_side(side: str) -> DataFrame:
        return sets.select(
            F.col(join_key).alias(side),
            F.struct("set_id", "size", "shared").alias(f"set_{side}"),
        )

    expanded = (
        pairs.join(select_side("a"), "a")
        .join(select_side("b"), "b")
        .filter("a != b OR set_a.set_id < set_b.set_id")
    )
    intersection_size = F.size(F.array_intersect("set_a.shared", "set_b.shared")).cast(
        "long"
    )
    scored = with_column_no_pushdown(
        expanded, "intersection", intersection_size
    ).selectExpr(
        "set_a.set_id AS a",
        "set_b.set_id AS b",
        "intersection",
        "set_a.size + set_b.size - intersection AS union",
    )
    return scored.filter(100 * F.col("intersection") >= percent * F.col("union"))
