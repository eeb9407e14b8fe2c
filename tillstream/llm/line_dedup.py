"""Deduplicate runs of lines by winnowing (Schleimer et al. 2003). Uses only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.corpus import (
    DOC_KEY,
    WORD_PATTERN,
    enrich_from_lookup,
    total_span_length,
    indices,
    select_keyed_text,
    let,
    merge_document_spans,
    read_documents,
    spans_or_empty,
    stored,
    text,
)
from tillstream.operators.joins import skew_join


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, gram_lines: int = 2, min_words: int = 51
) -> DataFrame:
    """Add ``spans``, the line ranges of runs that also occur earlier, and ``kept``, the text without them.

    A run is a sequence of consecutive lines in a document, compared by 64-bit line hashes. It must have
    at least ``min_lines`` lines or ``min_words`` words, but a full text that duplicates another full text
    is removed at any length. Blank lines neither count toward nor interrupt a run, and are removed with
    the run that contains them. "Earlier" means in an earlier document or earlier in the same document,
    based on the original input.

    Each window of ``gram_lines`` lines is hashed, and the minimum hash within each ``min_lines`` lines is
    a fingerprint, so two copies of a run are guaranteed to share one. Occurrences of a shared fingerprint
    are extended in both directions, and each extension is compared only with its earliest occurrence.
    Winnowing can miss shorter runs, so each of those gets its own fingerprint.

    Null, empty and blank texts have no spans. Duplicate rows count as one document and do not match
    each other. Texts with a null ID are ordered last.
    """
    runs = _find_repeated_runs(docs, min_lines, gram_lines, min_words)
    return enrich_from_lookup(
        docs,
        runs,
        lambda match: {
            "spans": spans_or_empty(match),
            "kept": _remove_line_spans(spans_or_empty(match)),
        },
    )


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = 3, gram_lines: int = 2, min_words: int = 51
) -> DataFrame:
    """Remove duplicate runs from ``text`` and drop the rows that lose all their words as a result."""

    def deduplicate_text(match: Column) -> dict[str, Column]:
        # The struct's flag distinguishes a text emptied by deduplication from one that never had any words.
        remaining_text = F.when(
            match.isNotNull(), _remove_line_spans(match["spans"])
        ).otherwise(F.col("text"))
        return {
            "text": F.struct(
                match.isNotNull().alias("cut"), remaining_text.alias("rest")
            )
        }

    deduplicated = enrich_from_lookup(
        docs,
        _find_repeated_runs(docs, min_lines, gram_lines, min_words),
        deduplicate_text,
    )
    return deduplicated.filter(
        ~F.col("text.cut") | F.col("text.rest").rlike(WORD_PATTERN)
    ).withColumn("text", F.col("text.rest"))


def _find_repeated_runs(
    docs: DataFrame, min_lines: int, gram_lines: int, min_words: int
) -> DataFrame:
    if not 1 <= gram_lines <= min_lines:
        raise ValueError("gram_lines must lie between 1 and min_lines")
    context_lines = min_lines - gram_lines

    def build_fingerprints(lines: Column) -> Column:
        short_runs = (
            _fingerprint_short_runs(lines, n_lines, min_words)
            for n_lines in range(1, min_lines)
        )
        return F.concat(_winnow(lines, gram_lines, context_lines), *short_runs)

    positions = stored(
        select_keyed_text(docs).select(
            *DOC_KEY, F.inline(let(_hash_lines(), build_fingerprints))
        )
    )
    shared_fingerprints = positions.groupBy("fingerprint").count().filter("count > 1")
    extensions = F.array(
        *(F.slice("around", start + 1, min_lines) for start in range(context_lines + 1))
    )
    extensions = F.when(F.size("around") < min_lines, F.array("around")).otherwise(
        extensions
    )
    runs = skew_join(positions, shared_fingerprints, ["fingerprint"]).select(
        *DOC_KEY, F.explode(extensions).alias("run")
    )
    runs = runs.filter("forall(run, line -> line IS NOT NULL)").selectExpr(
        *DOC_KEY,
        "run.hash AS lines",
        "run[0].number AS start",
        "element_at(run, -1).number + 1 AS `end`",
    )
    runs = stored(runs)
    position = F.struct(*DOC_KEY, "start")
    earliest = runs.groupBy("lines").agg(F.min(position).alias("earliest"))
    duplicate_spans = stored(
        merge_document_spans(
            skew_join(runs, earliest, ["lines"]).filter(position > F.col("earliest"))
        )
    )
    # The spans table grows with the corpus, so always use a sort-merge join.
    return duplicate_spans.hint("merge")


def _hash_lines() -> Column:
    """Return the ``hash``, ``number`` and ``n_words`` of each non-blank line."""

    def hash_line(line: Column, line_number: Column) -> Column:
        n_words = F.regexp_count(line, F.lit(WORD_PATTERN)).alias("n_words")
        return F.when(
            line.rlike(WORD_PATTERN),
            F.struct(
                F.xxhash64(line).alias("hash"), line_number.alias("number"), n_words
            ),
        )

    return F.filter(
        F.transform(F.split("text", "\n"), hash_line), lambda line: line.isNotNull()
    )


def _winnow(lines: Column, gram_lines: int, context_lines: int) -> Column:
    """Return each selected ``fingerprint``, with its lines plus ``context_lines`` on each side in ``around``."""

    def hash_gram(position: Column) -> Column:
        fingerprint = F.xxhash64(
            *(lines[position + offset]["hash"] for offset in range(gram_lines))
        )
        return F.struct(fingerprint.alias("fingerprint"), position.alias("place"))

    def select_fingerprints(grams: Column) -> Column:
        def find_min_position(start: Column) -> Column:
            return F.array_min(
                F.array(*(grams[start + offset] for offset in range(context_lines + 1)))
            )["place"]

        def with_context(position: Column) -> Column:
            context = F.array(
                *(
                    F.get(lines, position + offset)
                    for offset in range(-context_lines, gram_lines + context_lines)
                )
            )
            return F.struct(
                grams[position]["fingerprint"].alias("fingerprint"),
                context.alias("around"),
            )

        return F.transform(
            F.array_distinct(
                F.transform(indices(F.size(grams) - context_lines), find_min_position)
            ),
            with_context,
        )

    return let(
        F.transform(indices(F.size(lines) - gram_lines + 1), hash_gram),
        select_fingerprints,
    )


def _fingerprint_short_runs(lines: Column, n_lines: int, min_words: int) -> Column:
    """Return a ``fingerprint`` for each run of ``n_lines`` lines that has at least ``min_words`` words or is the full text.

    These runs need no extension, so ``around`` holds only their own lines.
    """

    def is_eligible(run: Column) -> Column:
        return (F.size(lines) == n_lines) | (
            sum(run[offset]["n_words"] for offset in range(n_lines)) >= min_words
        )

    def with_fingerprint(run: Column) -> Column:
        # Include the length in the hash so a run does not collide with the winnowed gram of the same lines.
        return F.struct(
            F.xxhash64(run["hash"], F.lit(n_lines)).alias("fingerprint"),
            run.alias("around"),
        )

    runs = F.transform(
        indices(F.size(lines) - n_lines + 1),
        lambda start: F.slice(lines, start + 1, n_lines),
    )
    return F.transform(F.filter(runs, is_eligible), with_fingerprint)


def _remove_line_spans(spans: Column) -> Column:
    """Return the text with the lines in ``spans`` removed."""

    def get_remaining_lines(lines: Column) -> Column:
        starts = F.concat(F.lit([0]), spans["end"])
        ends = F.concat(spans["start"], F.array(F.size(lines)))
        return F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )

    return F.when(F.size(spans) == 0, text()).otherwise(
        F.array_join(let(F.split(text(), "\n"), get_remaining_lines), "\n")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of lines from each document and report how many lines and runs were removed."""
    return remove_repeated_lines(read_documents(spark, data_dir)).select(
        "doc_id",
        F.when(text() == "", 0)
        .otherwise(F.size(F.split("text", "\n")))
        .cast("bigint")
        .alias("n_lines"),
        total_span_length("spans").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_runs"),
        F.col("kept").alias("text"),
    )
