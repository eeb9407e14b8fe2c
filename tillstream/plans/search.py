"""Keyword search over sales: matching, pagination, relevance scoring, and buyer gender and age shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.numbers import per_mille, remaining_percent
from tillstream.functions.words import tokens
from tillstream.operators.joins import skew_join
from tillstream.operators.running import (
    BLOCK_COLUMN,
    RunningAggregate,
    with_range_blocks,
    with_running_aggregates,
)
from tillstream.plans.sales import (
    compute_matches_from_archive,
    compute_sales_from_archive,
    open_sales_table,
)
from tillstream.scratch import materialize, create_scratch_dir
from tillstream.sinks.tables import AppendTable
from tillstream.sources.archive import Archive

DEFAULT_KEYWORD = "Smart Phone 手机 Pro"
BM25_K1 = 1.2
BM25_B = 0.75
# Pages within this many top hits are served by a top-k query instead of a full sort.
TOP_HITS = 10_000

TOKEN_INDEX_SCHEMA = "token string, order_detail_id string, dt string, n_occurrences int, name_length int"
SHARE_COLUMNS = ("male", "female", "under_20", "over_30", "from_20_to_30")

# Buyer segments that the dashboard counts directly. Its other two shares are derived as remainders.
_BUYER_SEGMENT_FILTERS = {
    "male": "user_gender = 'M'",
    "under_20": "user_age < 20",
    "over_30": "user_age > 30",
}
_COUNT_COLUMNS = ("total", *(f"n_{segment}" for segment in _BUYER_SEGMENT_FILTERS))
_LISTING_KEY = ["dt", "level", "name"]


def _build_buyer_count_aggregates() -> list[Column]:
    return [
        F.expr("count(*) AS total"),
        *(
            F.expr(f"count_if({condition}) AS n_{segment}")
            for segment, condition in _BUYER_SEGMENT_FILTERS.items()
        ),
    ]


def with_shares(counts: DataFrame) -> DataFrame:
    """Add the dashboard percentages: three segments rounded to one decimal, and two whole-number remainders.

    Unknown buyers count as female and under 20, and the shares may not sum to 100.
    """
    shares = {
        segment: F.expr(f"{segment} / 10") for segment in _BUYER_SEGMENT_FILTERS
    } | {
        "female": remaining_percent("male").cast("double"),
        "from_20_to_30": remaining_percent("under_20 + over_30").cast("double"),
    }
    per_mille_df = counts.withColumns(
        {
            segment: per_mille(f"n_{segment}", "total")
            for segment in _BUYER_SEGMENT_FILTERS
        }
    )
    return per_mille_df.withColumns(shares).select(*counts.columns, *SHARE_COLUMNS)


def build_charts_column() -> Column:
    """Build an array of share charts, each with a ``title`` and ``options`` of ``name`` and ``value``."""

    def build_chart(title: str, *share_cols: str) -> Column:
        options = (
            F.struct(F.lit(name).alias("name"), F.col(name).alias("value"))
            for name in share_cols
        )
        return F.struct(F.lit(title).alias("title"), F.array(*options).alias("options"))

    return F.array(
        build_chart("gender", "male", "female"),
        build_chart("age", "under_20", "over_30", "from_20_to_30"),
    )


def compute_daily_shares(sales: DataFrame) -> DataFrame:
    """Compute gender and age shares of sales per day and user level."""
    return with_shares(
        sales.groupBy("dt", "user_level").agg(*_build_buyer_count_aggregates())
    )


def compute_term_buckets(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Count daily sales by buyer age, gender and level, ranking buckets by count within each day and facet."""
    terms = sales.selectExpr(
        "dt",
        """stack(3, 'user_age', CAST(user_age AS STRING), user_age,
                    'user_gender', user_gender, 0,
                    'user_level', user_level, 0) AS (facet, term, number)""",
    ).filter("term IS NOT NULL")
    buckets = terms.groupBy(*terms.columns).agg(F.expr("count(*) AS n_sales"))
    rank_window = Window.partitionBy("dt", "facet").orderBy(
        F.desc("n_sales"), "number", "term"
    )
    ranked = buckets.withColumn("bucket_rank", F.row_number().over(rank_window)).drop(
        "number"
    )
    return ranked.withColumn("in_first_ten", F.col("bucket_rank") <= top_n)


def build_postings(sales: DataFrame) -> DataFrame:
    """Build inverted index postings: one row per sale and distinct ``sku_name`` token."""
    tokenized = sales.withColumn("tokens", tokens("sku_name"))
    occurrences = tokenized.selectExpr(
        "explode(tokens) AS token",
        "order_detail_id",
        "dt",
        "size(tokens) AS name_length",
    )
    return occurrences.groupBy(*occurrences.columns).agg(
        F.expr("CAST(count(*) AS INT) AS n_occurrences")
    )


def write_token_index(sales: DataFrame, path: str) -> AppendTable:
    """Write the postings partitioned by day and sorted by token, for partition pruning and data skipping."""
    index = AppendTable(
        sales.sparkSession, path, TOKEN_INDEX_SCHEMA, partition_by="dt", sort_by="token"
    )
    index.rebuild(build_postings(sales))
    return index


def find_hits(
    sales: DataFrame, keyword: str | None, user_level: str | None = None
) -> DataFrame:
    """Return matching sales with their matched token count, ``n_shared``. An empty keyword or level is ignored."""
    matched_tokens = F.array_intersect(tokens("sku_name"), tokens(F.lit(keyword or "")))
    hits = sales.withColumn("n_shared", F.size(matched_tokens))
    if keyword:
        hits = hits.filter("n_shared > 0")
    return hits.filter(F.col("user_level") == user_level) if user_level else hits


def compute_hit_shares(hits: DataFrame) -> DataFrame:
    """Aggregate the hits of a search into one row with the ``total`` and the gender and age shares."""
    return with_shares(hits.agg(*_build_buyer_count_aggregates()))


def paginate_hits(
    hits: DataFrame, page: int, page_size: int, top_hits: int = TOP_HITS
) -> DataFrame:
    """Return the given 1-based page of hits, ordered by descending matched token count and then by ID."""
    if page < 1 or page_size < 1:
        return hits.limit(0)
    offset = (page - 1) * page_size
    sort_cols = ["_missing", "order_detail_id"]
    sortable_hits = hits.withColumn("_missing", -F.col("n_shared"))
    if offset + page_size <= top_hits:
        return (
            sortable_hits.orderBy(*sort_cols)
            .offset(offset)
            .limit(page_size)
            .drop("_missing")
        )
    ranked = with_running_aggregates(
        with_range_blocks(sortable_hits, sort_cols),
        [],
        sort_cols,
        hit_no=RunningAggregate(F.sum, "1"),
    )
    page_hits = ranked.filter(F.col("hit_no").between(offset + 1, offset + page_size))
    return page_hits.orderBy("hit_no").select(*hits.columns)


def _with_listing_key(sales: DataFrame) -> DataFrame:
    """Add the listing key columns. Sales with the same listing key match the same requests."""
    return sales.selectExpr(
        "*", "coalesce(user_level, '') AS level", "coalesce(sku_name, '') AS name"
    )


def _match_listings_to_requests(
    listings: DataFrame, requests: DataFrame, *request_cols: str
) -> DataFrame:
    """Join each listing to its matching requests, adding ``request_id``, ``request_cols`` and ``n_shared``.

    An empty token is appended to every name so that requests without a keyword can join on it.
    """
    request_tokens = requests.withColumn(
        "tokens", F.array_distinct(tokens("keyword"))
    ).selectExpr(
        "request_id",
        *request_cols,
        "dt",
        "coalesce(user_level, '') AS asked_level",
        "explode(IF(keyword != '', tokens, array(''))) AS token",
    )
    listing_tokens = listings.withColumn(
        "token", F.explode(F.array_append(F.array_distinct(tokens("name")), ""))
    )
    matched_tokens = skew_join(listing_tokens, request_tokens, ["dt", "token"]).filter(
        "asked_level IN ('', level)"
    )
    by_request_listing = matched_tokens.groupBy(
        "request_id", *request_cols, *listings.columns
    )
    return by_request_listing.agg(
        F.expr("CAST(count_if(token != '') AS INT) AS n_shared")
    )


def compute_search_stats(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the hit count and shares for each request. Matching runs once per listing key, not per sale."""
    hits = _match_listings_to_requests(
        _with_listing_key(sales)
        .groupBy(*_LISTING_KEY)
        .agg(*_build_buyer_count_aggregates()),
        requests,
    )
    totals = hits.groupBy("request_id").agg(
        *(F.expr(f"sum({name}) AS {name}") for name in _COUNT_COLUMNS)
    )
    request_totals = (
        requests.select("request_id")
        .join(totals, "request_id", "left")
        .fillna(0, list(_COUNT_COLUMNS))
    )
    return with_shares(request_totals).select("request_id", "total", *SHARE_COLUMNS)


def get_search_pages(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the sales on each request's page, with ``request_id``, ``hit_no`` and ``n_shared``.

    Sales are split into ID ranges once for all requests. Within a range, a request's hits with the same
    matched token count form a contiguous run of its results. Run lengths come from aggregated counts,
    and only runs that overlap the page are joined back to the sales and sorted.
    """
    page_requests = requests.filter("startpage >= 1 AND page_size >= 1").selectExpr(
        "*",
        "(startpage - 1L) * page_size AS skipped",
        "CAST(startpage AS BIGINT) * page_size AS last_hit",
    )
    bucketed_sales = with_range_blocks(
        _with_listing_key(sales), ["dt", "order_detail_id"]
    )
    matches = _match_listings_to_requests(
        bucketed_sales.groupBy(*_LISTING_KEY, BLOCK_COLUMN).count(),
        page_requests,
        "skipped",
        "last_hit",
    )

    run_keys = ["request_id", "skipped", "last_hit", "n_shared", BLOCK_COLUMN]
    relevance_window = Window.partitionBy("request_id").orderBy(
        F.desc("n_shared"), BLOCK_COLUMN
    )
    page_runs = (
        matches.groupBy(*run_keys)
        .agg(F.expr("sum(count) AS n_hits"))
        .withColumn(
            "n_better", F.sum("n_hits").over(relevance_window) - F.col("n_hits")
        )
        .filter("n_better < last_hit AND n_better + n_hits > skipped")
    )
    hits = skew_join(
        bucketed_sales,
        skew_join(matches, page_runs, run_keys),
        [*_LISTING_KEY, BLOCK_COLUMN],
    )
    rank_in_run = F.row_number().over(
        Window.partitionBy(*run_keys).orderBy("order_detail_id")
    )
    page_hits = hits.withColumn("hit_no", F.col("n_better") + rank_in_run).filter(
        "hit_no > skipped AND hit_no <= last_hit"
    )
    return page_hits.select("request_id", "hit_no", "n_shared", *sales.columns)


def compute_bm25_scores(sales: DataFrame, keyword: str) -> DataFrame:
    """Return the sales whose ``sku_name`` shares a token with ``keyword``, with their BM25 ``score``.

    Each distinct name is scored once. ``sales`` is read twice.
    """
    name_counts = sales.groupBy("sku_name").count()
    tokenized = name_counts.withColumns(
        {"tokens": tokens("sku_name"), "asked": tokens(F.lit(keyword))}
    )
    name_stats = materialize(
        tokenized.selectExpr(
            "sku_name",
            "count",
            "size(tokens) AS length",
            """transform(
                array_intersect(tokens, asked),
                token -> struct(token AS token, size(tokens) - size(array_remove(tokens, token)) AS f)) AS shared""",
        ).filter("length > 0")
    )
    corpus_stats = name_stats.selectExpr(
        "struct(sum(count) AS n, sum(count * length) / sum(count) AS length)"
    ).scalar()
    terms = name_stats.selectExpr("sku_name", "count", "length", "inline(shared)")
    doc_frequencies = terms.groupBy("token").agg(F.expr("sum(count) AS n"))
    idf_expr = "ln(1 + (corpus.n - n + 0.5D) / (n + 0.5D))"
    tf_expr = f"({BM25_K1}D + 1) * f / (f + {BM25_K1}D * (1 - {BM25_B}D + {BM25_B}D * length / corpus.length))"
    term_stats = terms.join(F.broadcast(doc_frequencies), "token").withColumn(
        "corpus", corpus_stats
    )
    scores = term_stats.groupBy("sku_name").agg(
        F.expr(f"sum({idf_expr} * {tf_expr}) AS score")
    )
    return skew_join(sales, scores, ["sku_name"]).select(*sales.columns, "score")


def sale_term_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily sales by buyer age, gender and level, flagging the top ten buckets of each facet."""
    return compute_term_buckets(compute_sales_from_archive(Archive(spark, data_dir)))


def sale_shares_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's gender and age shares of sales per day and user level."""
    return compute_daily_shares(compute_sales_from_archive(Archive(spark, data_dir)))


def sale_token_index(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Build and return the inverted index over the product names of all sales."""
    sales = compute_matches_from_archive(Archive(spark, data_dir), "sku_name").select(
        "order_detail_id", "dt", "sku_name"
    )
    return write_token_index(
        sales, table_path or create_scratch_dir(spark, "token_index")
    ).read()


def sale_search_batch_stats(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Run all saved searches in one batch and return their hit counts and gender and age shares.

    Sales are read from ``store`` if it is given, and otherwise recomputed from the archived topics.
    """
    archive = Archive(spark, data_dir)
    sales = (
        open_sales_table(spark, store).read()
        if store
        else compute_sales_from_archive(archive, "sku_name")
    )
    return compute_search_stats(sales, archive.search_requests())


def sale_search_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gender and age pie charts of each saved search as JSON for the dashboard."""
    return sale_search_batch_stats(spark, data_dir).select(
        "request_id", "total", F.to_json(build_charts_column()).alias("stat")
    )


def sale_search_batch_pages(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the requested page of each saved search, ranked by relevance, reading from ``store`` if given."""
    archive = Archive(spark, data_dir)
    sales = (
        open_sales_table(spark, store).read()
        if store
        else compute_sales_from_archive(archive, "sku_name", "order_price")
    )
    projected_sales = sales.select(
        "order_detail_id", "dt", "sku_name", "sku_price", "user_level"
    )
    return get_search_pages(projected_sales, archive.search_requests()).selectExpr(
        "request_id",
        "hit_no",
        "order_detail_id",
        "n_shared",
        "sku_name",
        "CAST(sku_price AS DOUBLE)",
    )


def sale_search_scored(
    spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """Return all sales matching ``keyword`` with BM25 scores, which favor rare terms and short names."""
    sales = compute_matches_from_archive(Archive(spark, data_dir), "sku_name").select(
        "order_detail_id", "dt", "sku_name"
    )
    return compute_bm25_scores(materialize(sales), keyword)
