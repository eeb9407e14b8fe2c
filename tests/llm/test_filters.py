"""Test URL rules and quality rules against pure-Python reference implementations."""

import itertools
import re
from collections import Counter

import pytest

from tests.llm.support import (
    sort_expected,
    create_test_df,
    lower,
    generate_edge_case_documents,
    collect_results,
    read_parquet_rows,
    words,
)
from tests.support import assert_rows_equal
from tillstream.llm.quality_rules import (
    COUNT_METRICS,
    QualityRule,
    drop_low_quality,
    evaluate_quality,
    quality_rules,
)
from tillstream.llm.url_filter import CRAWL_RULES, apply_url_rules, url_filter


def expected_url_verdict(url, rules):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(match[1]), match[2]) if match else ("", "")
    matching_rules = [
        (
            len(suffix + prefix),
            len(suffix),
            verdict == "block",
            suffix + prefix,
            verdict,
        )
        for verdict, suffix, prefix in rules
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(None, "allow"))[-2:]


def counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.mark.parametrize("prefix_bytes", [4, 1])
def test_url_rules_match_reference_on_edge_cases(spark, prefix_bytes):
    rules = [
        *CRAWL_RULES,
        ("block", "example.org", "/ad"),
        ("allow", "a.example.org", ""),
        ("allow", "net", "/fr/"),
    ]
    hosts = [
        "example.com",
        "WWW.Example.COM",
        "notexample.com",
        "example.com:80",
        "a.example.org",
        "net",
        "",
        "É.net",
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/x",
        "/en/a/b?c=/d",
        "?/en/",
        "/fr/#x",
        "/es/\n",
        "/advert",
        "/x/://net/es/",
    ]
    urls = [f"https://{host}{path}" for host, path in itertools.product(hosts, paths)]
    urls += [
        None,
        "",
        "example.com/en/",
        "://net/es/",
        f"http://{'a.' * 20_000}example.com/en/{'b/' * 20_000}",
    ]
    pages = [*enumerate(urls), (3, urls[3]), (None, urls[3])]
    raw_rules = [*rules[:-2], ("allow", "A.example.org", None), rules[-1], rules[0]]
    raw_rules += [("block", None, "/"), (None, "com", "/e")]
    raw_rules = spark.createDataFrame(
        raw_rules, "verdict string, host string, path string"
    )
    actual = apply_url_rules(
        create_test_df(spark, pages, "pages"), raw_rules, prefix_bytes=prefix_bytes
    )
    expected = [(page_id, *expected_url_verdict(url, rules)) for page_id, url in pages]
    assert collect_results(
        actual, "page_id", "host", "path", "rule", "verdict"
    ) == sort_expected(expected)


def test_empty_url_rules_use_default_verdict(spark):
    rules_df = spark.createDataFrame([], "verdict string, host string, path string")
    actual = apply_url_rules(
        create_test_df(spark, [(1, "http://example.com/")], "pages"),
        rules_df,
        default="block",
    )
    assert_rows_equal(actual.select("rule", "verdict"), [(None, "block")])


def test_url_filter_matches_reference_on_sample_data(spark, sample_dir):
    pages = read_parquet_rows(sample_dir, "pages", "page_id", "url")
    assert_rows_equal(
        url_filter(spark, sample_dir),
        [(page_id, *expected_url_verdict(url, CRAWL_RULES)) for page_id, url in pages],
    )


def test_quality_counts_match_reference_on_edge_cases(spark):
    rows = generate_edge_case_documents()
    actual = collect_results(
        evaluate_quality(create_test_df(spark, rows)), "doc_id", "quality"
    )
    actual = [
        (doc_id, *(quality["counts"][name] for name in COUNT_METRICS))
        for doc_id, quality in actual
    ]
    assert sort_expected(actual) == sort_expected(
        (doc_id, *counts(text)) for doc_id, text in rows
    )


def test_each_quality_defect_fails_only_its_corresponding_rule(spark):
    # Synthetic texts: all but the first deliberately violate one rule.
    lines = [f"the item{n} follows entry{n} with note{n}" for n in range(12)]
    clean_text = "\n".join(lines)
    text_by_failed_rule = {
        "": clean_text,
        "n_words": "\n".join(lines[:8]),
        "repeat_word_ratio": " ".join(lines + lines),
        "mean_word_length": clean_text.replace("follows", "f" * 60),
        "symbol_ratio": clean_text.replace("follows", "#follows"),
        "capital_ratio": clean_text.upper().replace("THE", "the"),
        "stop_word_ratio": clean_text.replace("the", "one").replace("with", "plus"),
        "dup_line_ratio": clean_text + "\nmenu" * 20,
        "bullet_line_ratio": "\n".join(f"- {line}" for line in lines),
        "ellipsis_line_ratio": "...\n".join(lines),
    }
    actual = evaluate_quality(
        create_test_df(spark, enumerate(text_by_failed_rule.values()))
    )
    assert (
        dict(actual.selectExpr("array_join(quality.failed, ',')", "text").collect())
        == text_by_failed_rule
    )


def test_quality_bounds_are_inclusive_and_configurable(spark):
    docs = create_test_df(
        spark, [(1, "a"), (2, "a b"), (3, "a b c"), (4, "a b c d"), (5, None)]
    )
    assert collect_results(
        drop_low_quality(docs, rules=[QualityRule("n_words", 2, 3)]), "doc_id"
    ) == [(2,), (3,)]
    assert drop_low_quality(docs, rules=[]).count() == 5


def test_quality_rules_match_reference_and_labels_on_sample_data(spark, sample_dir):
    actual = quality_rules(spark, sample_dir).toArrow()
    expected = [
        (doc_id, *counts(text))
        for doc_id, text in read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert_rows_equal(
        actual.select(range(7)),
        [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in expected],
    )
    results_by_id = {row["doc_id"]: row for row in actual.to_pylist()}
    labels = read_parquet_rows(sample_dir, "labels", "doc_id", "quality")
    assert all(
        results_by_id[doc_id]["kept"] != results_by_id[doc_id]["base_failed"]
        for doc_id, is_high_quality in labels
        if is_high_quality
    )
    low_quality_kept_flags = [
        results_by_id[doc_id]["kept"]
        for doc_id, is_high_quality in labels
        if not is_high_quality
    ]
    assert sum(low_quality_kept_flags) <= 0.1 * len(low_quality_kept_flags)
