"""URL allowlist and blocklist filtering by hashed host suffixes and path prefixes. Uses built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.corpus import (
    enrich_from_lookup,
    broadcast_if_small,
    indices,
    let,
    lower_ascii,
    read_table,
    stored,
)
from tillstream.operators.joins import skew_join

CRAWL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each ``url``.

    ``rules`` has verdict, host and path columns. A rule matches its host and all subdomains when its
    path is a prefix of the URL's path. Precedence is longest rule, then longest host, then block over
    allow. If no rule matches, ``rule`` is null and the verdict is ``default``.

    Each distinct (host, path) is expanded into candidate suffix/prefix expressions. These are joined
    to the rules on the first ``prefix_bytes`` of their SHA-256, then verified against the full digest.

    A null URL, or one without ``://``, has an empty host and path. Rules without a host or verdict
    are ignored. A null rule path is treated as empty and matches every path. Only a row's URL
    affects its verdict.
    """
    rules = rules.filter("host != '' AND verdict IS NOT NULL").select(
        "verdict",
        lower_ascii(F.col("host")).alias("suffix"),
        F.coalesce("path", F.lit("")).alias("prefix"),
    )
    priority_sql = "struct(length(suffix || prefix), length(suffix), verdict = 'block', verdict, suffix || prefix AS rule)"
    rules = stored(
        rules.groupBy("suffix", "prefix").agg(F.expr(f"max({priority_sql}) AS claim"))
    )

    url = F.coalesce("url", F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_PATH_PATTERN, group) for group in (1, 2))
    pages = pages.withColumns({"host": lower_ascii(host), "path": path})
    expressions = _with_hashes(
        _expand_url_expressions(pages.select("host", "path").distinct(), rules),
        prefix_bytes,
    )
    hashed_rules = _with_hashes(rules, prefix_bytes).select(
        "short_hash", F.col("digest").alias("listed"), "claim"
    )
    matches = skew_join(
        expressions, broadcast_if_small(hashed_rules), ["short_hash"]
    ).filter("digest = listed")
    best_matches = matches.groupBy("host", "path").agg(F.max("claim").alias("claim"))
    return enrich_from_lookup(
        pages,
        best_matches.select("host", "path", "claim.rule", "claim.verdict"),
        lambda match: {
            "rule": match["rule"],
            "verdict": F.coalesce(match["verdict"], F.lit(default)),
        },
        {"host": F.col("host"), "path": F.col("path")},
    )


def _expand_url_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per host ``suffix`` and path ``prefix``. Fan-out is bounded by the rules, whatever the URL length."""
    max_labels, prefix_lengths, mid_segment_lengths = rules.selectExpr(
        r"nvl(max(size(split(suffix, '\\.'))), 0)",
        "collect_set(length(prefix))",
        "collect_set(length(prefix)) FILTER (WHERE NOT endswith(prefix, '/'))",
    ).first()
    path = F.col("path")

    def build_host_suffixes(labels: Column) -> Column:
        label_indices = indices(F.least(F.size(labels), F.lit(max_labels)))
        return F.transform(
            label_indices, lambda n: F.array_join(F.slice(labels, -n - 1, n + 1), ".")
        )

    def is_candidate_length(length: Column) -> Column:
        return (length <= F.length(path)) & (
            (F.substring(path, length, 1) == "/") | length.isin(mid_segment_lengths)
        )

    prefixes = F.transform(
        F.filter(F.lit(prefix_lengths).cast("array<int>"), is_candidate_length),
        lambda n: F.left(path, n),
    )
    hosts = urls.withColumn(
        "suffix", F.explode(let(F.split("host", r"\."), build_host_suffixes))
    )
    return hosts.withColumn("prefix", F.explode(prefixes))


def _with_hashes(expressions: DataFrame, prefix_bytes: int) -> DataFrame:
    # "#" is a safe separator because it cannot appear in a host or path.
    digest = F.sha2(F.concat_ws("#", "suffix", "prefix"), 256)
    return expressions.withColumn("digest", digest).withColumn(
        "short_hash", F.substring("digest", 1, 2 * prefix_bytes)
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the crawl rules and return the verdict for each page."""
    rules_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in CRAWL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rules_array))
        .toDF("verdict", "host", "path")
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )
