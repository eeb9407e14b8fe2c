"""Device-level coupon abuse classifier, trained on labels from manual reviews."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.files import HadoopPath
from tillstream.functions.times import parse_utc_micros
from tillstream.operators.frames import union_all
from tillstream.plans.coupons import IS_CLICK, IS_COUPON
from tillstream.scratch import materialize, create_scratch_dir
from tillstream.sources.archive import Archive
from tillstream.sources.topics import EVENT, STARTUP

DEFAULT_CUTOFF = "2024-04-02"

_FEATURE_EXPRS = (
    "log1p(n_events)",
    "log1p(n_launches)",
    "log1p(n_coupons)",
    "log1p(n_accounts)",
    "log1p(n_claimants)",
    "n_coupons / n_events",
    "n_clicks / n_events",
)


def build_device_features(events: DataFrame, startups: DataFrame) -> DataFrame:
    """Return ``n_events`` and the ``behaviour`` feature array for each device with events, after deduplication."""
    messages = union_all(
        [
            events.selectExpr("msg_id", "mid", "uid", "evid", "true AS is_event"),
            startups.selectExpr("msg_id", "mid", "uid", "false AS is_event"),
        ]
    )
    count_conditions = {
        "n_events": "is_event",
        "n_launches": "NOT is_event",
        "n_coupons": IS_COUPON,
        "n_clicks": IS_CLICK,
    }
    devices = (
        messages.distinct()
        .groupBy("mid", "uid")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
        .groupBy("mid")
        .agg(
            F.expr("count(uid) AS n_accounts"),
            F.expr("count(uid) FILTER (WHERE n_coupons > 0) AS n_claimants"),
            *(F.sum(name).alias(name) for name in count_conditions),
        )
    )
    return devices.filter("n_events > 0").selectExpr(
        "mid", "n_events", f"array({', '.join(_FEATURE_EXPRS)}) AS behaviour"
    )


def get_device_labels(reviews: DataFrame, cutoff: str) -> DataFrame:
    """Return each reviewed device's latest verdict before ``cutoff`` as ``label``, or null if there is none."""
    review_sql = f"IF(unix_micros(reviewed_at) < {parse_utc_micros(cutoff)}, struct(reviewed_at, review_id, is_abuser), NULL)"
    valid_reviews = reviews.filter("mid IS NOT NULL AND is_abuser IS NOT NULL")
    return valid_reviews.groupBy("mid").agg(
        F.expr(f"CAST(max({review_sql}).is_abuser AS DOUBLE) AS label")
    )


def train_abuse_model(devices: DataFrame, labels: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on the labelled devices and save it to ``model_path``, which must not exist."""
    labelled = devices.join(labels.dropna(), "mid").selectExpr(
        "behaviour", "label", "1D AS weight"
    )
    # A weak prior for each class keeps the fit well defined when the labels do not yet cover both.
    prior = devices.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        f"array_repeat(0D, {len(_FEATURE_EXPRS)}) AS behaviour",
        "CAST(id AS DOUBLE) AS label",
        "1e-3 AS weight",
    )
    train_df = union_all([labelled, prior]).withColumn(
        "features", array_to_vector("behaviour")
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=0.01, maxIter=30, tol=1e-4
    )
    regression.fit(materialize(train_df)).save(model_path)


def score(devices: DataFrame, model_path: str) -> DataFrame:
    """Add ``score``, the abuse probability from 0 to 1 predicted by the saved model."""
    model = LogisticRegressionModel.load(model_path)
    scored = model.transform(
        devices.withColumn("features", array_to_vector("behaviour"))
    )
    return scored.select(
        *devices.columns, vector_to_array("probability")[1].alias("score")
    )


def abuse_device_scores(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = DEFAULT_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Score each device for coupon abuse, flagging those first labelled at or after ``cutoff`` as ``held_out``.

    Reuses the model at ``model_path`` if it exists. Otherwise trains one and saves it there.
    """
    archive = Archive(spark, data_dir)
    devices = materialize(
        build_device_features(
            archive.good(EVENT, "uid", "evid"), archive.good(STARTUP, "uid")
        )
    )
    labels = get_device_labels(archive.device_reviews(), cutoff)
    model_path = model_path or f"{create_scratch_dir(spark, 'abuse')}/model"
    if not HadoopPath(spark, model_path).exists():
        train_abuse_model(devices, labels, model_path)
    scored = score(devices, model_path).join(
        labels.selectExpr("mid", "label IS NULL AS held_out"), "mid", "left"
    )
    return scored.selectExpr(
        "mid", "score", "coalesce(held_out, false) AS held_out", "n_events"
    )
