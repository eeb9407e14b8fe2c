"""Cluster near-duplicates with an exact, grouped prefix-filter join on word shingles (Bouros et al. 2012).

Shingles are ordered by document frequency, rarest first. Two similar sets must share a shingle
within their prefixes in that order, and a shingle unique to one document can be omitted from its
prefix. Sets with the same size and prefix form a group, which is filtered once for all members.

Only connectivity is needed, so a large cluster is never expanded into all its pairs. Each group's
members are first verified against one central set, their pivot. Those that match it form a family
and need no pairwise comparison, and those that do not form another. All other pairs that pass the
filters are then verified in tiles of bounded size.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.batches import (
    to_list_array,
    distinct,
    hash_ngrams,
    hash_strings,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    split_words,
    window_starts,
)
from tillstream.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    enrich_from_lookup,
    indices,
    select_keyed_text,
    read_documents,
    stored,
    filter_by_lookup,
)
from tillstream.llm.counting import ShardCounts, with_corpus_counts
from tillstream.operators.graphs import connected_components
from tillstream.operators.joins import skew_join

TILE_SHINGLES = 1 << 18

_MIN_SHINGLES_PER_SET = 256
_MATRIX_CELLS = 1 << 21


def link_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum ``doc_id`` in the row's connected component.

    Each text is represented by its set of ``shingle_words``-word shingles, ignoring ASCII case and
    identified by 64-bit hashes. A shorter text is a single shingle. Two texts are linked if the Jaccard
    similarity of their sets is at least ``threshold``, which is treated as an exact decimal.
    ``tile_shingles`` only affects how the work is partitioned.

    A null text or one without words has an empty set and is never linked. Duplicate rows get the same result.
    Texts with a null ID are linked as usual, and a component of only such texts has a null ``component_id``.
    """
    components = _find_duplicate_components(
        docs, shingle_words, threshold, tile_shingles
    )
    return enrich_from_lookup(
        docs,
        components,
        lambda match: {
            "n_shingles": match["size"],
            "component_id": match["component_id"],
        },
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Keep the earliest document of each ``link_near_duplicates`` component, as one row even if it is duplicated."""
    representatives = _find_duplicate_components(
        docs, shingle_words, threshold, tile_shingles
    ).filter("is_first")
    unique, duplicated = (
        filter_by_lookup(docs, representatives.filter(condition), F.isnotnull)
        for condition in ("count = 1", "count > 1")
    )
    return unique.unionByName(duplicated.dropDuplicates(["doc_id", "text"]))


def _find_duplicate_components(
    docs: DataFrame, shingle_words: int, threshold: float, tile_shingles: int
) -> DataFrame:
    """Return each document's set ``size``, ``component_id``, row ``count``, and whether it ``is_first`` in its component."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    similarity = Fraction(threshold).limit_denominator(1_000_000)
    schema = f"{DOC_KEY_SCHEMA}, doc_id bigint, size bigint, node binary, centrality double, shared array<bigint>"
    texts = select_keyed_text(docs, F.col("doc_id").cast("bigint"))
    count_fn = partial(_count_shingles, shingle_words)
    finalize_fn = partial(_build_sorted_shingle_sets, similarity)
    sets = stored(with_corpus_counts(texts, count_fn, "int", finalize_fn, schema))

    candidates = sets.filter("node IS NOT NULL")
    components = connected_components(
        _find_similarity_edges(candidates, similarity, tile_shingles)
    )
    members = skew_join(
        candidates.select(*DOC_KEY, "doc_id", "size", "node"),
        components,
        ["node"],
        "left",
    )
    members = members.withColumn("component", F.coalesce("component", "node"))
    doc_key = F.struct(*DOC_KEY)
    representatives = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), F.min(doc_key).alias("head")
    )
    clustered = skew_join(members, representatives, ["component"]).withColumn(
        "is_first", doc_key == F.col("head")
    )
    singletons = sets.filter("node IS NULL").selectExpr(
        *DOC_KEY, "size", "doc_id AS component_id", "true AS is_first"
    )
    return stored(
        singletons.union(clustered.select(singletons.columns))
        .groupBy(singletons.columns)
        .count()
    )


def _count_shingles(width: int, rows: pa.Table) -> ShardCounts:
    words, offsets = split_words(pc.ascii_lower(rows["text"].combine_chunks()))
    lengths = np.diff(offsets)
    offsets = lengths_to_offsets(np.where(lengths > 0, np.maximum(lengths, width), 0))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[ranges(offsets[:-1], lengths)] = hash_strings(words)
    starts = window_starts(offsets, width)
    hashes, ids = np.unique(
        hash_ngrams(padded, range(width))[starts], return_inverse=True
    )
    row_idx, key_idx = np.divmod(
        distinct(offsets_to_parent_indices(offsets)[starts] << 32 | ids), 1 << 32
    )
    # 32 hash bits are enough for counting: collisions only inflate counts, which adds a little work but loses no edges.
    return ShardCounts(
        pa.array(hashes.astype(np.int32)),
        hashes,
        np.bincount(key_idx),
        row_idx,
        key_idx,
    )


def _build_sorted_shingle_sets(
    similarity: Fraction, rows: pa.Table, tally: ShardCounts, frequencies: np.ndarray
) -> pa.Table:
    """Return each set's ``shared`` shingles, rarest first, and its digest ``node`` if they can meet the threshold."""
    sizes = np.bincount(tally.row, minlength=len(rows))
    is_shared = frequencies[tally.key] > 1
    n_shared = np.bincount(tally.row[is_shared], minlength=len(rows))
    n_shared[n_shared * similarity.denominator < sizes * similarity.numerator] = 0
    keep_mask = is_shared & (n_shared > 0)[tally.row]
    row_idx = tally.row[keep_mask]
    key_idx = tally.key[keep_mask]
    shared = tally.hashes[key_idx[np.lexsort((frequencies[key_idx], row_idx))]].view(
        np.int64
    )
    offsets = lengths_to_offsets(n_shared)
    full_sets = np.split(tally.hashes[tally.key], np.cumsum(sizes))
    nodes = [
        xxhash.xxh3_128_digest(shingles) if n else None
        for shingles, n in zip(full_sets, n_shared)
    ]
    return pa.table(
        {
            **{name: rows[name] for name in (*DOC_KEY, "doc_id")},
            "size": sizes,
            "node": pa.array(nodes, pa.binary()),
            # Cosine similarity to the sum of all sets is highest for the text that the others were copied from.
            "centrality": np.bincount(row_idx, frequencies[key_idx], len(rows))
            / np.sqrt(np.maximum(sizes, 1)),
            "shared": to_list_array(offsets, shared),
        }
    )


def _find_similarity_edges(
    sets: DataFrame, similarity: Fraction, tile_shingles: int
) -> DataFrame:
    """Return verified edges (``a``, ``b``) between distinct sets, preserving the full similarity graph's connectivity."""
    numerator, denominator = similarity.as_integer_ratio()
    prefix = F.expr(
        f"slice(shared, 1, int(size(shared) + 1 - (size * {numerator} + {denominator - 1}) div {denominator}))"
    )
    sets = (
        sets.select("node", "size", "centrality", "shared")
        .dropDuplicates(["node"])
        .withColumn("prefix", prefix)
    )
    sets = stored(sets.withColumn("group", F.xxhash64("size", "prefix")))
    groups = sets.groupBy("group", "size", "prefix").agg(
        F.max(F.struct("centrality", "node")).alias("best")
    )
    # Positional filter: the number of shingles after the first one two sets share bounds the other set's size.
    max_overlap_expr = f"size(prefix) - place - 1 + (size * {numerator} + {denominator - 1}) div {denominator}"
    size_bounds_expr = f"transform(prefix, (shingle, place) -> (shingle, ({max_overlap_expr}) * {numerator + denominator} div {numerator} - size))"
    postings = stored(
        groups.selectExpr(
            "group", "size", "best", f"inline({size_bounds_expr}) AS (shingle, reach)"
        )
    )

    members = stored(_assign_families(sets, postings, similarity))
    tiles = _build_tiles(
        members, _find_candidate_families(postings, members), tile_shingles
    )
    tiles = tiles.join(sets.select("node", "group", "size", "prefix", "shared"), "node")
    verified_edges = tiles.groupBy("tile").applyInArrow(
        lambda tile: _verify_tile(tile, similarity), "a binary, b binary"
    )
    return verified_edges.union(
        members.filter("family.linked").select("node", "family.pivot")
    )


def _assign_families(
    sets: DataFrame, postings: DataFrame, similarity: Fraction
) -> DataFrame:
    """Assign each set a ``family``: its pivot (the most central set sharing a prefix shingle) and whether they match."""
    pivot_candidates = postings.groupBy("shingle").agg(F.max("best").alias("leader"))
    pivots = (
        skew_join(postings, pivot_candidates, ["shingle"])
        .groupBy("group")
        .agg(F.max("leader")["node"].alias("pivot"))
    )
    pivot_sets = sets.selectExpr(
        "node AS pivot", "size AS pivot_size", "shared AS pivot_shared"
    )
    overlap = F.size(F.array_intersect("shared", "pivot_shared")).cast("bigint")
    matches_pivot = _is_similar(
        overlap, F.col("size") + F.col("pivot_size"), similarity
    )
    return skew_join(skew_join(sets, pivots, ["group"]), pivot_sets, ["pivot"]).select(
        "node",
        "group",
        "size",
        F.struct("pivot", matches_pivot.alias("linked")).alias("family"),
    )


def _find_candidate_families(postings: DataFrame, members: DataFrame) -> DataFrame:
    """For each group in a ``family``, find the ``other`` families that pass the prefix and size filters."""
    postings = postings.join(members.select("group", "family").distinct(), "group")
    bounds = postings.groupBy("shingle", F.col("family").alias("other")).agg(
        F.min("size").alias("least_size"), F.max("reach").alias("greatest_reach")
    )
    pairs = skew_join(postings, bounds, ["shingle"]).filter(
        "size <= greatest_reach AND least_size <= reach"
    )
    return (
        pairs.filter("family != other OR NOT family.linked")
        .select("group", "family", "other")
        .distinct()
    )


def _build_tiles(
    members: DataFrame, candidate_families: DataFrame, tile_shingles: int
) -> DataFrame:
    """Expand groups into members, split both sides of each family pair into slices, and assign a ``tile`` per slice pair."""
    sides = stored(skew_join(members, candidate_families, ["group", "family"]))
    n_slices = F.ceil(
        F.sum(F.greatest("size", F.lit(_MIN_SHINGLES_PER_SET))) / tile_shingles
    ).cast("int")
    slice_counts = sides.groupBy("family", "other").agg(
        n_slices.alias("n"), F.count("*").alias("n_sets")
    )
    opposite_counts = slice_counts.selectExpr(
        "other AS family", "family AS other", "n AS n_opposite"
    )
    pairs = slice_counts.filter("family != other OR n_sets > 1").join(
        opposite_counts, ["family", "other"]
    )
    replicated = skew_join(sides, pairs, ["family", "other"]).withColumn(
        "slice", F.explode(indices(F.col("n_opposite")))
    )
    slice_pairs = replicated.selectExpr(
        "node",
        "xxhash64(family, int(pmod(xxhash64(node), n))) AS own",
        "xxhash64(other, slice) AS opposite",
    )
    return slice_pairs.selectExpr(
        "node",
        "xxhash64(least(own, opposite), greatest(own, opposite)) AS tile",
        "own <= opposite AS on_left",
        "own >= opposite AS on_right",
    )


def _verify_tile(tile: pa.Table, similarity: Fraction) -> pa.Table:
    """Filter the tile's group pairs, verify their members, and return a spanning forest of the resulting edges."""
    sizes = tile["size"].to_numpy()
    prefixes = tile["prefix"].combine_chunks()
    shared = tile["shared"].combine_chunks()
    _, first_idx, group_idx = np.unique(
        tile["group"], return_index=True, return_inverse=True
    )
    n_shared = shared.value_lengths().to_numpy()[first_idx].astype(np.int64)
    group_mask = _is_similar(
        np.minimum.outer(n_shared, n_shared),
        np.add.outer(sizes[first_idx], sizes[first_idx]),
        similarity,
    )
    group_mask &= (
        _intersection_sizes(prefixes.take(first_idx), prefixes.take(first_idx)) > 0
    )

    left = np.flatnonzero(tile["on_left"])
    right = np.flatnonzero(tile["on_right"])
    candidates = group_mask[
        np.ix_(group_idx[left], group_idx[right])
    ] & np.not_equal.outer(left, right)
    left = left[candidates.any(axis=1)]
    right = right[candidates.any(axis=0)]
    overlaps = _intersection_sizes(shared.take(left), shared.take(right))
    a, b = np.nonzero(
        _is_similar(overlaps, np.add.outer(sizes[left], sizes[right]), similarity)
    )
    roots = _find_component_roots(len(tile), left[a], right[b])
    non_roots = np.flatnonzero(roots != np.arange(len(tile)))
    return pa.table(
        {"a": tile["node"].take(non_roots), "b": tile["node"].take(roots[non_roots])}
    )


def _is_similar[Numbers: (Column, np.ndarray)](
    overlap: Numbers, size_sum: Numbers, similarity: Fraction
) -> Numbers:
    return (
        overlap * similarity.denominator >= (size_sum - overlap) * similarity.numerator
    )


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute the pairwise intersection sizes of the left and right sets as a product of indicator matrices."""
    sides = [
        (sets.value_parent_indices().to_numpy(), sets.flatten().to_numpy())
        for sets in (left, right)
    ]
    common = np.intersect1d(
        *(distinct(values) for _, values in sides), assume_unique=True
    )

    def build_indicator_matrix(
        n_sets: int, row_idx: np.ndarray, values: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        in_range = np.flatnonzero((values >= columns[0]) & (values <= columns[-1]))
        col_idx = np.searchsorted(columns, values[in_range])
        is_match = columns[col_idx] == values[in_range]
        matrix = np.zeros((n_sets, len(columns)), np.float32)
        matrix[row_idx[in_range[is_match]], col_idx[is_match]] = 1
        return matrix

    overlaps = np.zeros((len(left), len(right)), np.int64)
    width = _MATRIX_CELLS // max(*overlaps.shape, 1) + 1
    for start in range(0, len(common), width):
        columns = common[start : start + width]
        overlaps += (
            build_indicator_matrix(len(left), *sides[0], columns)
            @ build_indicator_matrix(len(right), *sides[1], columns).T
        ).astype(np.int64)
    return overlaps


def _find_component_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the minimum node in each node's connected component, for a small in-memory graph."""
    roots = np.arange(n_nodes)
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents using a Jaccard similarity threshold of 0.85 on four-word shingles."""
    clustered = link_near_duplicates(
        read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )
    return clustered.select("doc_id", "n_shingles", "component_id")
