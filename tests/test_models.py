"""Check model accuracy on held-out data and guard against data leakage."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    at,
    run_reference_sql,
    get_sample_data_dir,
    messages,
    create_archive,
    create_temp_dir,
    read_table_rows,
    to_sorted_tuples,
)
from tillstream.models.abuse import abuse_device_scores
from tillstream.models.forecast import gmv_hourly_forecast
from tillstream.models.gender import user_gender_scores
from tillstream.models.recommendations import recommend, sku_recommendations
from tillstream.models.segments import buyer_segments

DAY_SECONDS = 86_400


def get_large_sample_dir():
    return get_sample_data_dir("sf0.1")


def compute_roc_auc(scores, is_positive):
    """Return the ROC AUC: the probability that a random positive scores higher than a random negative."""
    ranks = pd.Series(scores).rank().to_numpy()
    is_positive = np.asarray(is_positive, bool)
    n_positive = is_positive.sum()
    return (ranks[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~is_positive).sum()
    )


def test_abuse_scores_meet_auc_threshold_on_held_out_devices(spark):
    data_dir = get_large_sample_dir()
    scores = abuse_device_scores(spark, data_dir).toPandas()
    reviews = sorted(
        read_table_rows(data_dir, "device_reviews"),
        key=lambda review: (review[2], review[0]),
    )
    labels = {
        mid: is_abuser for _, mid, _, is_abuser in reviews if is_abuser is not None
    }
    held_out = scores[scores.held_out]
    assert scores.score.between(0, 1).all()
    assert compute_roc_auc(held_out.score, held_out.mid.map(labels)) >= 0.9


def test_detects_synthetic_abusers_despite_duplicates_and_superseded_reviews(spark):
    def generate_events(device):
        is_abuser = device % 4 == 0
        for step in range(4 + device % 5):
            evid = "coupon" if is_abuser or step == 0 else "clickItem"
            yield step, {
                "mid": device,
                "uid": f"{device}-{step * is_abuser}",
                "evid": evid,
                "ts": step,
            }

    events = messages(
        *(event for device in range(40) for event in generate_events(device)),
        (0, None),
        (0, {"ts": 1}),
    )
    reviews = [
        (
            device,
            str(device),
            at(DAY_SECONDS * (1 if device < 24 else 30)),
            device % 4 == 0,
        )
        for device in range(40)
    ]
    reviews += [
        (50, "0", at(0), False),
        (51, "1", at(2 * DAY_SECONDS), None),
        (52, None, at(0), True),
        (53, "x", at(0), True),
    ]
    scores = abuse_device_scores(
        spark, create_archive(spark, event_topic=events * 2, device_reviews=reviews)
    )
    assert_rows_equal(
        scores.selectExpr("mid", "score > 0.5", "held_out", "n_events"),
        [
            (str(device), device % 4 == 0, device >= 24, 4 + device % 5)
            for device in range(40)
        ],
    )


def test_abuse_scores_ignore_later_reviews_and_are_reproducible_from_saved_model(
    spark, sample_dir
):
    logs = {
        name: read_table_rows(sample_dir, name)
        for name in ("event_topic", "startup_topic")
    }
    reviews = read_table_rows(sample_dir, "device_reviews")
    model_path = f"{create_temp_dir(spark)}/model"
    flipped_reviews = [
        (10_000 + review_id, mid, at(30 * DAY_SECONDS), not label)
        for review_id, mid, _, label in reviews
    ]
    original_scores = abuse_device_scores(spark, sample_dir, model_path=model_path)
    n_events = Counter(run_reference_sql("good_events", sample_dir)["mid"].to_pylist())
    assert_rows_equal(original_scores.select("mid", "n_events"), n_events.items())
    for rerun_scores in (
        abuse_device_scores(
            spark,
            create_archive(spark, **logs, device_reviews=reviews + flipped_reviews),
        ),
        abuse_device_scores(
            spark, create_archive(spark, **logs), model_path=model_path
        ),
    ):
        assert_rows_equal(
            rerun_scores.select("mid", "score"),
            to_sorted_tuples(original_scores.select("mid", "score")),
        )


def test_abuse_scores_do_not_require_labels_of_either_class(spark, awkward_dir):
    scores = abuse_device_scores(spark, awkward_dir).toPandas()
    assert scores.score.between(0, 1).all()
    assert list(scores[scores.held_out].mid) == ["d2"]


def test_gender_scores_meet_auc_threshold_on_held_out_users(spark):
    scores = user_gender_scores(spark, get_large_sample_dir()).toPandas()
    held_out = scores[scores.held_out].dropna()
    assert scores.male_score.between(0, 1).all()
    assert compute_roc_auc(held_out.male_score, held_out.known_gender == "M") >= 0.75


def test_gender_scores_depend_on_items_and_ignore_held_out_labels(spark):
    early_users = [
        (-20 * DAY_SECONDS, {"id": uid, "gender": gender})
        for uid, gender in (("1", "M"), ("2", "F"), ("idle", "m"))
    ]
    late_users = [
        (0, {"id": uid, "gender": gender})
        for uid, gender in (("3", "F"), ("4", "M"), ("1", "M"))
    ]
    views = [
        (0, {"mid": "d", "ts": 1, "uid": uid, "itemid": item})
        for uid, item in zip("1234", "xyxx")
    ]
    data_dir = create_archive(
        spark,
        user_topic=messages(*early_users, *late_users),
        event_topic=messages(*views),
    )
    assert_rows_equal(
        user_gender_scores(spark, data_dir),
        [
            ("1", "M", False, 6 / 11),
            ("2", "F", False, 5 / 11),
            ("3", "F", True, 6 / 11),
            ("4", "M", True, 6 / 11),
            ("idle", None, False, 0.5),
        ],
    )


def split_baskets_at_cutoff(data_dir):
    train_baskets = defaultdict(set)
    test_baskets = defaultdict(set)
    for user, sku, time in to_sorted_tuples(
        run_reference_sql("order_lines", data_dir).select(
            ["user_id", "sku_id", "create_time"]
        )
    ):
        if user and sku:
            (train_baskets if time < "2024-03-18" else test_baskets)[user].add(sku)
    return train_baskets, test_baskets


def get_validated_recommendations(spark, data_dir, baskets):
    recs_by_user = defaultdict(list)
    known_skus = set().union(*baskets.values())
    for row in sorted(sku_recommendations(spark, data_dir).collect()):
        recs_by_user[row.user_id].append(row)
    assert recs_by_user.keys() <= baskets.keys()
    for user, basket in baskets.items():
        rows = recs_by_user[user]
        assert [row.rec_rank for row in rows] == list(
            range(1, min(10, len(known_skus - basket)) + 1)
        )
        assert len({row.sku_id for row in rows} & (known_skus - basket)) == len(rows)
        assert all(
            0 < next_row.score <= row.score for row, next_row in zip(rows, rows[1:])
        )
    return {user: {row.sku_id for row in rows} for user, rows in recs_by_user.items()}


def test_recommendations_beat_popularity_baseline_on_held_out_orders(spark):
    train_baskets, test_baskets = split_baskets_at_cutoff(get_large_sample_dir())
    recs_by_user = get_validated_recommendations(
        spark, get_large_sample_dir(), train_baskets
    )
    buyer_counts = Counter(sku for basket in train_baskets.values() for sku in basket)
    popular_skus = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))
    hits = baseline_hits = 0
    for user in train_baskets.keys() & test_baskets.keys():
        hits += bool(test_baskets[user] & recs_by_user[user])
        baseline_hits += bool(
            test_baskets[user].intersection(
                [sku for sku in popular_skus if sku not in train_baskets[user]][:10]
            )
        )
    assert hits >= 1.4 * baseline_hits


def test_top_recommendation_comes_from_similar_buyers(spark):
    skus_by_group = {
        "cook": ["pan", "pot", "wok", "whisk"],
        "hiker": ["tent", "boot", "map", "pole"],
    }
    buyers = {
        f"{group}{i}": (skus, skus[i % 4])
        for group, skus in skus_by_group.items()
        for i in range(200)
    }
    purchases = [
        (user, sku)
        for user, (skus, missing_sku) in buyers.items()
        for sku in skus
        if sku != missing_sku
    ]
    purchases += [
        (f"{group} with all {i}", sku)
        for group, skus in skus_by_group.items()
        for i in (1, 2)
        for sku in skus
    ]
    top_recs = recommend(
        spark.createDataFrame(purchases, "user_id string, sku_id string"),
        n=1,
        n_groups=2,
    )
    expected = [(user, missing_sku) for user, (_, missing_sku) in buyers.items()]
    assert_rows_equal(
        top_recs.where("user_id NOT LIKE '%all%'").select("user_id", "sku_id"), expected
    )


def test_returns_fewer_recommendations_only_when_candidates_run_out(spark):
    tables = generate_edge_case_tables()
    data_dir = create_archive(
        spark,
        order_topic=tables["order_topic"],
        detail_topic=tables["detail_topic"][:60],
    )
    assert any(
        get_validated_recommendations(
            spark, data_dir, split_baskets_at_cutoff(data_dir)[0]
        ).values()
    )


def test_forecast_beats_historical_mean_baseline(spark):
    forecast = gmv_hourly_forecast(spark, get_large_sample_dir()).toPandas()
    orders = (
        run_reference_sql("current_orders", get_large_sample_dir())
        .select(["create_time", "total_amount"])
        .to_pandas()
    )
    history = orders[orders.create_time.between("2024-03-01", "2024-03-19")]
    assert (
        forecast.actual_orders.sum()
        == orders.create_time.between("2024-03-19", "2024-03-22").sum()
    )
    for metric, total, max_error_ratio in (
        ("orders", len(history), 0.5),
        ("amount", float(history.total_amount.sum()), 0.7),
    ):
        actual = forecast[f"actual_{metric}"]
        assert (
            actual - forecast[f"forecast_{metric}"]
        ).abs().sum() <= max_error_ratio * (actual - total / 432).abs().sum()


def test_forecast_trains_only_on_orders_before_cutoff(spark):
    times = [
        "2024-03-18 09:10:00",
        "2024-03-18 09:20:00",
        "2024-03-20 15:00:00",
        "1970-01-01 03:00:00",
    ]
    orders = [
        (0, {"id": time, "create_time": time, "total_amount": 5}) for time in times
    ]
    forecast = gmv_hourly_forecast(
        spark, create_archive(spark, order_topic=messages(*orders))
    )
    forecast = forecast.withColumns(
        {
            column: F.round(column, 5)
            for column in ("forecast_orders", "forecast_amount")
        }
    )
    expected_forecasts = [
        (at(day * DAY_SECONDS - 3 * 3600), 0, 0.0, 2.0, 10.0) for day in (7, 8, 9)
    ]
    expected_actuals = [(at(8 * DAY_SECONDS + 3 * 3600), 1, 5.0, 0.0, 0.0)]
    assert_rows_equal(
        forecast.where("actual_orders + forecast_orders + forecast_amount != 0"),
        expected_forecasts + expected_actuals,
    )


def test_forecast_trains_on_orders_of_any_age(spark):
    times = [f"2023-02-{day:02} 09:00:00" for day in range(1, 20)] * 10
    orders = [
        (0, {"id": order_id, "create_time": time, "total_amount": 5})
        for order_id, time in enumerate(times)
    ]
    forecast = gmv_hourly_forecast(
        spark, create_archive(spark, order_topic=messages(*orders))
    )
    assert_rows_equal(
        forecast.selectExpr("sum(forecast_orders)", "sum(forecast_amount)"),
        [(30.0, 150.0)],
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_assign_buyers_to_nearest_centroid(spark, scale):
    buyers = buyer_segments(spark, get_sample_data_dir(scale)).toPandas()
    features = np.column_stack(
        [buyers.recency_days, np.log(buyers.n_orders), np.log1p(buyers.spend)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(buyers.segment) == set(range(5))
    centroids = np.array(
        [features[buyers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_segment = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_segment == buyers.segment).mean() >= 0.98
    assert ((features - centroids[buyers.segment]) ** 2).sum() <= 0.35 * (
        features**2
    ).sum()


def test_identical_buyers_share_one_segment(spark):
    refund = {"create_time": "2024-03-12 12:00:00", "total_amount": -1}
    orders = [(0, {"id": uid, "user_id": uid, **refund}) for uid in "ab"]
    segments = buyer_segments(
        spark, create_archive(spark, order_topic=messages(*orders))
    )
    assert_rows_equal(segments, [("a", 0, 1, 0.0, 0), ("b", 0, 1, 0.0, 0)])
