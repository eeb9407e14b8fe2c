"""Threshold-based text quality rules, compiled into a single projection of built-in functions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.corpus import WORD_PATTERN, indices, let, read_documents, text


class QualityRule(NamedTuple):
    """Inclusive bounds that a metric must fall within for a text to pass."""

    measure: str
    low: float = float("-inf")
    high: float = float("inf")


BASE_RULES = (
    QualityRule("n_words", low=50),
    QualityRule("repeat_word_ratio", high=0.5),
)
RULES = (
    *BASE_RULES,
    QualityRule("mean_word_length", low=3, high=10),
    QualityRule("symbol_ratio", high=0.1),
    QualityRule("capital_ratio", high=0.5),
    QualityRule("stop_word_ratio", low=0.03),
    QualityRule("dup_line_ratio", high=0.5),
    QualityRule("bullet_line_ratio", high=0.9),
    QualityRule("ellipsis_line_ratio", high=0.3),
)

# The most common function words in each language.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by this at are from have",
    "de": "der die das und in zu den von mit sich des für auf ist im nicht dem ein eine als",
    "fr": "de la le les et des en un une du que est pour au qui dans par sur pas avec",
    "es": "de la el los las que en y se del un una por con no su lo para es",
}
SYMBOL_PATTERN = "[#*$%&|<>]"
COUNT_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATIO_METRICS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


def quality(
    rules: Sequence[QualityRule] = RULES, stop_words: Collection[str] | None = None
) -> Column:
    """Return a struct of ``counts``, ``ratios`` and ``failed`` metric names for the ``text`` column.

    Words are delimited by ASCII whitespace, and blank lines are ignored. A repeat word is part of a
    word trigram that occurs more than once in the text. Stop words match exactly and default to all
    of ``STOP_WORDS``; for other languages, pass ``stop_words`` or omit that rule.

    Each row is evaluated on its text alone, so ids and duplicate rows have no effect. Null text has
    no words, and a ratio with a zero denominator is 0.
    """
    stop_words = sorted(
        set(" ".join(STOP_WORDS.values()).split() if stop_words is None else stop_words)
    )

    def apply_rules(counts: Column) -> Column:
        ratios = {
            name: counts[num] / F.greatest(counts[denom], F.lit(1))
            for name, (num, denom) in RATIO_METRICS.items()
        }
        metrics = [
            ratios[rule.measure] if rule.measure in ratios else counts[rule.measure]
            for rule in rules
        ]
        violations = [
            F.when(~value.between(rule.low, rule.high), rule.measure)
            for value, rule in zip(metrics, rules)
        ]
        failed = F.filter(
            F.array(*violations).cast("array<string>"), lambda name: name.isNotNull()
        )
        return _named_struct(
            counts=counts, ratios=_named_struct(**ratios), failed=failed
        )

    all_words = F.regexp_extract_all(text(), F.lit(WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text(), "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        let(
            all_words,
            lambda words: let(
                all_lines,
                lambda lines: _compute_count_metrics(words, lines, stop_words),
            ),
        ),
        apply_rules,
    )


def evaluate_quality(docs: DataFrame, **options) -> DataFrame:
    """Add the ``quality`` struct column. ``options`` are passed to ``quality()``."""
    return docs.withColumn("quality", quality(**options))


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Keep rows whose text passes every rule. The default rules drop null and empty texts."""
    return docs.filter(F.size(quality(**options)["failed"]) == 0)


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _compute_count_metrics(
    words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text(), F.lit(SYMBOL_PATTERN)),
        "n_capitals": F.regexp_count(text(), F.lit(r"\p{Lu}")),
        "n_stop_words": F.size(F.filter(words, lambda word: word.isin(*stop_words))),
        "n_repeat_words": _count_repeat_words(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": count_matching_lines(r"^\s*[-*•‣◦]\s"),
        "n_ellipsis_lines": count_matching_lines(r"(\.\.\.|…)\s*$"),
    }
    return _named_struct(
        **{name: count.cast("bigint") for name, count in counts.items()}
    )


def _count_repeat_words(words: Column) -> Column:
    """Count words covered by a repeated trigram. Sorting makes duplicates adjacent, keeping this O(n log n)."""

    def build_trigram(position: Column) -> Column:
        return _named_struct(
            words=F.concat_ws(
                " ", words[position], words[position + 1], words[position + 2]
            ),
            place=position,
        )

    def find_repeat_starts(trigrams: Column) -> Column:
        def has_duplicate(trigram: Column, index: Column) -> Column:
            return trigram["words"].isin(
                F.get(trigrams, index - 1)["words"], F.get(trigrams, index + 1)["words"]
            )

        return F.filter(trigrams, has_duplicate)["place"]

    starts = let(
        F.sort_array(F.transform(indices(F.size(words) - 2), build_trigram)),
        find_repeat_starts,
    )
    return F.size(
        F.array_distinct(
            F.flatten(F.transform(starts, lambda start: F.sequence(start, start + 2)))
        )
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts, whether it is too short or repetitive, and the result of all rules."""
    failed = F.col("quality.failed")
    return evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        *(f"quality.counts.{name}" for name in COUNT_METRICS),
        F.arrays_overlap(failed, F.lit([rule.measure for rule in BASE_RULES])).alias(
            "base_failed"
        ),
        (F.size(failed) == 0).alias("kept"),
        F.array_join(failed, ",").alias("failed_rules"),
    )
