"""Test that models outperform simple baselines on held-out data and handle edge-case rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from tallyhouse.functions.times import to_epoch_millis
from tallyhouse.models import propensities
from tallyhouse.models.classifier import fit_then_predict, predict
from tallyhouse.models.forecast import forecast_views, hourly_traffic_forecast
from tallyhouse.models.recommendations import sku_recommendations
from tallyhouse.models.segments import buyer_segments
from tallyhouse.periods import TRAINING_END, TRAINING_START
from tallyhouse.sources.tables import read_table
from tallyhouse.statements import with_shared_definitions
from tests.compare import assert_matches_sql, connect, collect_sorted_rows, run_sql

START = to_epoch_millis(TRAINING_START)
CUT = to_epoch_millis(TRAINING_END)

# Each query selects the key columns, timestamp, label and single baseline feature, in that order.
TRAINING_EXAMPLE_QUERIES = {
    propensities.bounce_model: "seq, ts, outcome <> 'stayed', channel FROM views WHERE is_entry",
    propensities.impression_click_model: "seq, pos, ts, clicked, pos FROM impressions",
    propensities.order_payment_model: "id, create_ts, paid, feight_fee FROM placed_orders",
}


def log_loss(labels: pd.Series, probabilities) -> float:
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


@pytest.mark.parametrize("model", TRAINING_EXAMPLE_QUERIES)
@pytest.mark.parametrize("tables", ["odd", "sample"])
def test_classifier_uses_correct_labels_and_beats_baselines(
    spark, model, tables, odd_dir, data_root
):
    data_dir = odd_dir if tables == "odd" else f"{data_root}/sf0.01"
    examples = run_sql(data_dir, f"SELECT {TRAINING_EXAMPLE_QUERIES[model]}")
    held_out = sorted(
        (*row[:-3], row[-2], str(row[-1])) for row in examples if row[-3] >= CUT
    )
    predictions = collect_sorted_rows(model(spark, data_dir))
    assert [row[:-1] for row in predictions] == [row[:-1] for row in held_out] != []
    assert all(0 < row[-1] < 1 for row in predictions)
    if tables == "sample":
        training_pdf = pd.DataFrame(
            [(row[-2], str(row[-1])) for row in examples if row[-3] < CUT]
        )
        labels, probabilities = (
            pd.Series([row[index] for row in predictions]) for index in (-2, -1)
        )
        baseline_rates = pd.Series([row[-1] for row in held_out]).map(
            training_pdf.groupby(1)[0].mean()
        )
        assert log_loss(labels, probabilities) < log_loss(
            labels, training_pdf[0].mean()
        )
        baseline_auc = area_under_roc(
            labels, baseline_rates.fillna(training_pdf[0].mean())
        )
        assert area_under_roc(labels, probabilities) > baseline_auc


def test_saved_model_reproduces_predictions_without_holdout_leakage(spark, tmp_path):
    examples_df = spark.range(200).selectExpr(
        "id",
        f"{CUT} + id - 100 AS ts",
        "id % 2 = 0 AS even",
        "id % 2 = int(id >= 100) AS won",
    )
    features = {"parity": col("even")}
    model_path = str(tmp_path / "model")
    scored_df = fit_then_predict(examples_df, "won", features, TRAINING_END, model_path)
    assert all(
        (probability > 0.5) != label
        for label, probability in collect_sorted_rows(scored_df, "won", "probability")
    )
    rescored_df = predict(
        PipelineModel.load(model_path), examples_df.where("id >= 100"), features
    )
    assert collect_sorted_rows(rescored_df) == collect_sorted_rows(scored_df)


@pytest.mark.parametrize("tables", ["odd", "sf0.01", "sf0.1"])
def test_recommendations_are_complete_exclude_purchases_and_meet_popularity_baseline(
    spark, tables, odd_dir, data_root
):
    data_dir = odd_dir if tables == "odd" else f"{data_root}/{tables}"
    query = f"""SELECT DISTINCT user_id, sku_id, h.create_ts < {CUT} AS early
                FROM newest_lines l JOIN newest_headers h ON h.id = l.order_id"""
    purchases_pdf = connect(data_dir).sql(with_shared_definitions(query)).df().dropna()
    training_pdf, holdout_pdf = (
        purchases_pdf[purchases_pdf.early == is_training]
        for is_training in (True, False)
    )
    training_skus, holdout_skus = (
        pdf.groupby("user_id").sku_id.apply(set) for pdf in (training_pdf, holdout_pdf)
    )
    buyer_counts = training_pdf.sku_id.value_counts().to_dict()
    popular_skus = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))

    recommendations_by_user = (
        sku_recommendations(spark, data_dir)
        .toPandas()
        .sort_values("place")
        .groupby("user_id")
    )
    assert set(recommendations_by_user.groups) == set(training_skus.index)
    hits = baseline_hits = 0
    for user_id, user_pdf in recommendations_by_user:
        purchased_skus, relevant_skus = training_skus[user_id], holdout_skus.get(
            user_id, set()
        )
        baseline_skus = [
            sku
            for sku in popular_skus[: len(purchased_skus) + 10]
            if sku not in purchased_skus
        ][:10]
        assert list(user_pdf.place) == list(range(1, len(baseline_skus) + 1))
        assert all(
            sku in buyer_counts and sku not in purchased_skus for sku in user_pdf.sku_id
        )
        ranking = list(zip(-user_pdf.score, user_pdf.sku_id))
        assert ranking == sorted(set(ranking))
        hits += not relevant_skus.isdisjoint(user_pdf.sku_id)
        baseline_hits += not relevant_skus.isdisjoint(baseline_skus)
    assert hits >= baseline_hits


def test_segments_are_compact_and_assign_buyers_to_nearest_centroid(spark, data_root):
    buyers_pdf = buyer_segments(spark, f"{data_root}/sf0.01").toPandas()
    features = np.log1p(
        buyers_pdf[["recency_days", "n_orders", "spend"]].astype(float).clip(lower=0)
    )
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(buyers_pdf.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == buyers_pdf.segment) >= 0.95
    assert (
        squared_distances[buyers_pdf.index, buyers_pdf.segment].sum()
        <= (features.to_numpy() ** 2).sum() / 2
    )


def test_segments_cover_all_buyers_in_small_dataset(spark, odd_dir):
    segmented_df = (
        buyer_segments(spark, odd_dir).where("segment BETWEEN 0 AND 4").drop("segment")
    )
    assert assert_matches_sql(
        segmented_df, odd_dir, with_shared_definitions("FROM buyers")
    )


def test_forecast_beats_channel_mean_baseline(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    forecast_pdf = hourly_traffic_forecast(spark, data_dir).toPandas()
    query = f"""SELECT channel, count(*) FILTER (ts < {CUT}) / 504, count(*) FILTER (ts >= {CUT})
                FROM dwd_page_log
                WHERE channel IS NOT NULL AND ts >= {START} AND ts < {CUT} + 168 * 3600000
                GROUP BY channel HAVING min(ts) < {CUT}"""
    reference_pdf = pd.DataFrame(run_sql(data_dir, query)).set_index(0)
    assert (
        forecast_pdf.groupby("channel").actual_views.sum().to_dict()
        == reference_pdf[2].to_dict()
    )
    assert set(forecast_pdf.groupby("channel").hour_start.nunique()) == {168}
    forecast_error, baseline_error = (
        ((forecast_pdf.actual_views - predictions) ** 2).sum()
        for predictions in (
            forecast_pdf.forecast_views,
            forecast_pdf.channel.map(reference_pdf[1]),
        )
    )
    assert forecast_error < baseline_error


def test_forecast_ignores_rows_outside_training_period(spark, odd_dir, tmp_path):
    views_df = read_table(spark, odd_dir, "dwd_page_log")
    training_df = views_df.where(f"ts >= {START} AND ts < {CUT}")
    full_input_forecast, training_only_forecast = (
        collect_sorted_rows(
            forecast_views(df, str(tmp_path / name)).drop("actual_views")
        )
        for name, df in (("whole", views_df), ("trimmed", training_df))
    )
    assert full_input_forecast == training_only_forecast != []
