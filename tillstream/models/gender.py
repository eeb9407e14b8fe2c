"""Gender prediction using naive Bayes over the items each user views and buys.

The model is a distributed table with one weight per item, so it scales with the catalogue and is
not limited by a single machine's memory.
"""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import parse_utc_micros
from tillstream.operators.frames import union_all
from tillstream.operators.joins import skew_join
from tillstream.plans.sales import load_archived_order_lines
from tillstream.scratch import materialize_all
from tillstream.sources.archive import Archive
from tillstream.sources.topics import EVENT, USER

DEFAULT_CUTOFF = "2024-03-01"

# Smoothing pseudo-count per item, split by the class prior, so that rare items carry little weight.
_PRIOR_USERS = 10


def get_labelled_users(messages: DataFrame, cutoff: str) -> DataFrame:
    """Return each user's ``known_gender``, flagging users first seen at or after ``cutoff`` as ``held_out``."""
    return messages.groupBy(F.expr("id AS user_id")).agg(
        F.expr(
            "max_by(IF(gender IN ('M', 'F'), gender, NULL), struct(arrived_us, msg_id)) AS known_gender"
        ),
        F.expr(f"min(arrived_us) >= {parse_utc_micros(cutoff)} AS held_out"),
    )


def with_male_scores(users: DataFrame, interactions: DataFrame) -> DataFrame:
    """Add ``male_score`` from distinct (``user_id``, ``item``) interactions. Both inputs are read multiple times.

    A user's items are strongly correlated, so the summed evidence is divided by the square root of the item count.
    """
    train_df = users.filter("NOT held_out AND known_gender IS NOT NULL").selectExpr(
        "user_id", "known_gender = 'M' AS m"
    )
    male_prior = train_df.selectExpr("(count_if(m) + 1) / (count(*) + 2)").first()[0]
    prior_logit = F.lit(log(male_prior / (1 - male_prior)))
    n_male = F.count_if("m") + _PRIOR_USERS * male_prior
    n_female = F.count_if(~F.col("m")) + _PRIOR_USERS * (1 - male_prior)
    weights = (
        skew_join(interactions, train_df, ["user_id"])
        .groupBy("item")
        .agg((F.log(n_male / n_female) - prior_logit).alias("w"))
    )
    evidence = (
        skew_join(interactions, weights, ["item"])
        .groupBy("user_id")
        .agg(F.expr("sum(w) / sqrt(count(*)) AS w"))
    )
    scored = users.join(evidence, "user_id", "left")
    return scored.select(
        *users.columns,
        (1 / (1 + F.exp(-prior_logit - F.zeroifnull("w")))).alias("male_score"),
    )


def user_gender_scores(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability that each user is male, training on users first seen before ``cutoff``."""
    archive = Archive(spark, data_dir)
    views = archive.good(EVENT, "uid", "itemid").selectExpr(
        "uid AS user_id", "itemid AS item"
    )
    purchases = load_archived_order_lines(archive, "sku_id").selectExpr(
        "user_id", "sku_id AS item"
    )
    users, interactions = materialize_all(
        get_labelled_users(archive.good(USER, "gender"), cutoff),
        union_all([views, purchases]).dropna().distinct(),
    )
    return with_male_scores(users, interactions)
