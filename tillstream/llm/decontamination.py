"""Detect benchmark passages in a corpus with a positional inverted index. Uses only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.llm.corpus import (
    DOC_KEY,
    enrich_from_lookup,
    broadcast_if_small,
    total_span_length,
    indices,
    is_broadcastable,
    select_keyed_text,
    let,
    lower_ascii,
    merge_document_spans,
    read_documents,
    read_table,
    spans_or_empty,
    stored,
    text,
    filter_by_lookup,
)
from tillstream.operators.joins import skew_join

# Matches runs of anything but non-alphanumeric ASCII. The characters are listed individually because
# Java uses a lookup table for listed characters but tests ranges one by one.
TERM_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


def build_inverted_index(
    docs: DataFrame, vocabulary: DataFrame | None = None
) -> DataFrame:
    """Build postings of ``term``, document key and ``position``, to be written as a table and searched.

    Each corpus partition becomes a segment with its postings clustered by term, so indexing needs
    no shuffle and frequent terms cause no task skew. An index built for a single search can be
    limited to the ``term`` column of ``vocabulary``.
    """
    words = select_keyed_text(docs).select(
        *DOC_KEY, F.posexplode(_extract_terms()).alias("position", "term")
    )
    # A non-nullable term stops joins from adding a null check, which would lowercase it a second time.
    postings = words.withColumn("term", lower_ascii(F.coalesce("term", F.lit(""))))
    if vocabulary is not None:
        postings = _prefilter_postings(postings, vocabulary.select("term").distinct())
    return postings.sortWithinPartitions(F.hash("term"))


def find_phrases(postings: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find every occurrence of each ``phrase`` (space-separated terms) in a materialized index.

    The result has ``phrase``, the document key, the word range ``start`` to ``end``, and whether the
    match is ``exact``. In a proximity match, each term is at most ``slop`` words from its expected
    position relative to the phrase's rarest term, and repeated terms must match distinct positions.

    Candidates are the rarest term's postings, shifted back by its offset in the phrase. They are
    intersected with the posting list of the second rarest term. The long posting lists of common
    terms are then read only for the remaining documents.
    """
    phrases = stored(
        phrases.select("phrase")
        .distinct()
        .withColumn("id", F.monotonically_increasing_id())
    )
    terms = phrases.select(
        "id", F.posexplode(F.split("phrase", " ")).alias("offset", "term")
    )
    frequencies = (
        _prefilter_postings(postings, terms.select("term").distinct())
        .groupBy("term")
        .count()
    )
    phrase_window = Window.partitionBy("id")
    rarity_rank = F.row_number().over(
        phrase_window.orderBy(F.asc_nulls_first("count"), "offset")
    )
    terms = skew_join(terms, frequencies, ["term"], "left")
    terms = stored(
        terms.withColumns(
            {"rarity": rarity_rank, "n": F.count("*").over(phrase_window)}
        ).drop("count")
    )

    rarest = skew_join(
        postings, broadcast_if_small(terms.filter("rarity = 1")), ["term"]
    )
    candidates = rarest.selectExpr("id", *DOC_KEY, "position - offset AS origin")
    second_rarest = terms.filter("rarity = least(2, n)").withColumn("n", F.lit(1))
    candidates = stored(_intersect_postings(candidates, second_rarest, postings, slop))
    matches = _intersect_postings(
        candidates,
        terms,
        _prefilter_postings(postings, candidates.select("doc").distinct()),
        slop,
    )
    return skew_join(matches, broadcast_if_small(phrases), ["id"]).select(
        "phrase", *DOC_KEY, "start", "end", "exact"
    )


def _intersect_postings(
    candidates: DataFrame, terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Return the candidates with all ``n`` of their phrase's ``terms`` within ``slop`` of the expected position."""
    candidate_key = ["id", *DOC_KEY, "origin"]
    probes = skew_join(
        candidates.select(*candidate_key), broadcast_if_small(terms), ["id"]
    )
    probes = probes.withColumn(
        "shift", F.explode(F.sequence(F.lit(-slop), F.lit(slop)))
    )
    probes = probes.withColumn("position", F.expr("origin + offset + shift"))
    term_hits = probes.join(
        _prefilter_postings(postings, terms.select("term").distinct()),
        [*DOC_KEY, "position", "term"],
    )
    nearest_expr = "min(struct(abs(shift) AS distance, position)) AS nearest"
    nearest_hits = (
        term_hits.repartition(*candidate_key)
        .groupBy(*candidate_key, "n", "offset")
        .agg(F.expr(nearest_expr))
    )
    matches = nearest_hits.groupBy(*candidate_key, "n").agg(
        F.expr("count(*) AS n_found"),
        F.expr("min(nearest.position) AS start"),
        F.expr("max(nearest.position) + 1 AS `end`"),
        F.expr("max(nearest.distance) = 0 AS exact"),
    )
    matches = matches.filter("n_found = n")
    return (
        _require_distinct_positions(matches, term_hits, candidate_key)
        if slop
        else matches
    )


def _require_distinct_positions(
    matches: DataFrame, term_hits: DataFrame, candidate_key: list[str]
) -> DataFrame:
    """Keep proximity matches whose repeated terms match distinct positions, and widen their spans to cover those."""
    options = term_hits.groupBy(*candidate_key, "term").agg(
        F.expr("sort_array(collect_set((offset, position))) AS options")
    )
    # All offsets have the same slop, so each can greedily take its first position after the last one assigned.
    assignment_expr = """aggregate(
        options,
        struct(options[0] AS option, 1 AS n),
        (held, next) -> IF(
            next.offset > held.option.offset AND next.position > held.option.position,
            struct(next AS option, held.n + 1 AS n),
            held))"""
    terms = options.selectExpr(
        "*",
        "size(array_distinct(options.offset)) AS needed",
        f"{assignment_expr} AS taken",
    )
    repeated_terms = (
        terms.filter("needed > 1")
        .groupBy(*candidate_key)
        .agg(
            F.expr("every(taken.n = needed) AS enough"),
            F.expr("min(options[0].position) AS first_taken"),
            F.expr("max(taken.option.position) AS last_taken"),
        )
    )
    widened_span = {
        "start": F.expr("IF(exact, start, least(start, first_taken))"),
        "end": F.expr("IF(exact, `end`, greatest(`end`, last_taken + 1))"),
    }
    valid_matches = matches.join(repeated_terms, candidate_key, "left").filter(
        "enough IS NOT false"
    )
    return valid_matches.withColumns(widened_span).select(matches.columns)


def _prefilter_postings(postings: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Semi-join postings to ``filter_keys`` if it can be broadcast. Otherwise, later joins drop the unmatched rows."""
    return (
        postings.join(F.broadcast(filter_keys), filter_keys.columns, "left_semi")
        if is_broadcastable(filter_keys)
        else postings
    )


def _extract_terms() -> Column:
    return F.regexp_extract_all(text(), F.lit(TERM_PATTERN), 0)


def _find_contaminated(
    docs: DataFrame, items: DataFrame, window: int, slop: int, index: DataFrame | None
) -> DataFrame:
    """Return the key, ``spans`` and ``item_ids`` of each document that contains a window of a benchmark item."""
    if window < 1 or slop < 0:
        raise ValueError("window must be positive and slop must not be negative")

    def build_windows(terms: Column) -> Column:
        starts = indices(
            F.least(F.size(terms), F.greatest(F.size(terms) - window + 1, F.lit(1)))
        )
        return F.transform(
            starts, lambda start: F.array_join(F.slice(terms, start + 1, window), " ")
        )

    terms = F.transform(_extract_terms(), lower_ascii)
    phrases = stored(
        items.select(
            "item_id", F.explode(let(terms, build_windows)).alias("phrase")
        ).distinct()
    )
    if index is None:
        index = stored(
            build_inverted_index(
                docs, phrases.select(F.explode(F.split("phrase", " ")).alias("term"))
            )
        )
    matches = stored(find_phrases(index, phrases, slop))
    matched_items = skew_join(
        matches.select(*DOC_KEY, "phrase").distinct(),
        broadcast_if_small(phrases),
        ["phrase"],
    )
    item_ids = matched_items.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    return merge_document_spans(matches).join(item_ids, DOC_KEY)


def flag_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    slop: int = 0,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add ``spans``, the word ranges that match windows of benchmark items, and the matching ``item_ids``.

    ``items`` has ``item_id`` and ``text``. A window is ``window`` consecutive words of an item, or the
    whole item if it is shorter. ASCII case and punctuation are ignored. ``index`` is a materialized result
    of ``build_inverted_index(docs)``, which avoids rescanning the corpus for each benchmark.

    Null and empty document or item texts match nothing. An item with a null ID produces spans but is
    not listed. Rows sharing an item ID count as one item, and duplicate documents get the same result.
    """
    empty_ids = F.array().cast(
        f"array<{items.schema['item_id'].dataType.simpleString()}>"
    )
    contaminated = _find_contaminated(docs, items, window, slop, index)
    return enrich_from_lookup(
        docs,
        contaminated,
        lambda match: {
            "spans": spans_or_empty(match),
            "item_ids": F.coalesce(match["item_ids"], empty_ids),
        },
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    slop: int = 0,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return the rows for which ``flag_contamination`` finds no match."""
    contaminated_keys = stored(
        _find_contaminated(docs, items, window, slop, index).select(*DOC_KEY)
    )
    return filter_by_lookup(docs, broadcast_if_small(contaminated_keys), F.isnull)


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match ten-word benchmark windows, and summarize the matching items."""
    n_words = F.regexp_count(text(), F.lit(TERM_PATTERN)).cast("bigint")
    docs = read_documents(spark, data_dir).withColumn("n_words", n_words)
    return flag_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        total_span_length("spans").alias("n_hit"),
        F.expr("bigint(size(item_ids)) AS n_items"),
        F.expr(
            "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256"
        ),
        F.expr("size(spans) > 0 AS contaminated"),
    )
