"""Evaluate models on holdout data and check their exact computations against NumPy."""

import hashlib
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    get_ingredients_by_product,
    frame,
    parse_ingredients,
    collect_rows,
)
from vitrine.ml import forecast, market, predictions, queries
from vitrine.ml.learners import RidgeRegressor
from vitrine.ml.metrics import reports
from vitrine.ml.training import held_out, train_and_score
from vitrine.operators.frames import literal_rows
from vitrine.plans.inputs import load, load_products, load_sales


def is_held_out(name: str) -> bool:
    return hashlib.md5(name.encode()).hexdigest()[0] in "012"


def rmse(predicted, actual) -> float:
    return float(np.sqrt(np.mean((predicted - actual) ** 2)))


def build_ingredient_matrix(
    formulas: list[set[str]], at_least: int
) -> tuple[list[str], np.ndarray]:
    counts = Counter(item for items in formulas for item in items)
    vocabulary = sorted(
        item
        for item, count in counts.items()
        if count >= at_least and count * 100 >= len(formulas)
    )
    return vocabulary, np.array(
        [[item in items for item in vocabulary] for items in formulas], float
    )


def test_price_model_beats_mean_baseline(spark, medium_dir, warehouse):
    cosmetics_df = load(spark, medium_dir, "int_cosmetics_enrichment")
    priced_pdf = cosmetics_df.where("price > 0 AND product_name IS NOT NULL").toPandas()
    holdout_mask = priced_pdf.product_name.map(is_held_out)
    result = predictions.predict_prices(cosmetics_df, warehouse).toPandas()
    log_prices = np.log(result.price.astype(float))
    model_rmse = rmse(np.log(result.predicted_price), log_prices)
    baseline_rmse = rmse(
        np.log(priced_pdf.price[~holdout_mask].astype(float)).mean(), log_prices
    )
    assert (
        sorted(result.product_name) == sorted(priced_pdf.product_name[holdout_mask])
        and model_rmse <= 0.75 * baseline_rmse
    )
    report = reports(warehouse, "price").latest()
    assert (report["model"], report["baseline"]) == pytest.approx(
        (model_rmse, baseline_rmse)
    ) and report["model_path"]


def test_price_predictions_ignore_holdout_prices_and_ingredient_case(
    spark, small_dir, warehouse
):
    cosmetics_df = load(spark, small_dir, "int_cosmetics_enrichment")
    modified_df = cosmetics_df.withColumn(
        "price", F.when(held_out(), F.col("price") * 50).otherwise(F.col("price"))
    )
    modified_df = modified_df.withColumn(
        "ingredients_list", F.lower("ingredients_list")
    )
    before_df, after_df = (
        predictions.predict_prices(df, warehouse).drop("price")
        for df in (cosmetics_df, modified_df)
    )
    assert_same_rows(collect_rows(after_df), collect_rows(before_df))


def test_rank_model_beats_mean_baseline(spark, medium_dir):
    result = queries.rank_model(spark, medium_dir).toPandas()
    rated_pdf = result.dropna(subset="known_rank")
    assert (
        result.predicted_rank.between(1, 5).all()
        and rated_pdf.product_name.map(is_held_out).all()
    )
    assert rmse(rated_pdf.predicted_rank, rated_pdf.known_rank) <= 0.95 * rmse(
        rated_pdf.known_rank.mean(), rated_pdf.known_rank
    )
    skincare_df = load(spark, medium_dir, "int_skincare_enrichment").where(
        "product_name IS NOT NULL"
    )
    assert (result.source == "skincare").sum() == skincare_df.count()


def test_sensitive_skin_classifier_meets_auc_threshold(spark, medium_dir, warehouse):
    result = predictions.predict_sensitive_skin(
        load_products(spark, medium_dir), warehouse
    ).toPandas()
    positive_scores, negative_scores = (
        result.probability[result.known_flag == flag].to_numpy() for flag in (1, 0)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert result.probability.between(0, 1).all() and auc >= 0.65
    assert reports(warehouse, "sensitive_skin").latest()["model"] == pytest.approx(
        auc, abs=1e-3
    )


def test_type_classifier_meets_accuracy_threshold(spark, medium_dir):
    result = queries.product_type_classifier(spark, medium_dir).toPandas()
    labelled_pdf = result.dropna(subset="label_mapped")
    assert (
        result.confidence.between(0, 1).all() and result.predicted_label.notna().all()
    )
    assert (
        labelled_pdf.predicted_label == labelled_pdf.label_mapped
    ).mean() >= 0.6 and len(labelled_pdf) < len(result)


def test_type_classifier_learns_300_classes(spark, warehouse):
    products_df = spark.range(6_000).selectExpr(
        "'cosmetics' AS source",
        "'Acme' AS brand",
        "string(id) AS product_name",
        "concat('water,item', id % 300) AS ingredients_list",
        "concat('type', id % 300) AS label_mapped",
    )
    predictions.predict_types(products_df, warehouse)
    assert reports(warehouse, "product_type").latest()["model"] == 1


def test_ridge_learns_signal_from_rarest_token_in_large_vocabulary(spark, warehouse):
    common_tokens_expr = "transform(sequence(0, 499), n -> string(id % 20 * 500 + n))"
    examples_df = spark.range(2_000).selectExpr(
        "string(id) AS product_name",
        f"if(id < 60, array_append({common_tokens_expr}, 'rare'), {common_tokens_expr}) AS tokens",
        "if(id < 60, 5d, 1d) AS target",
    )
    scored_pdf = train_and_score(
        "rare", RidgeRegressor(1.0, 5.0), examples_df, warehouse
    ).toPandas()
    assert (
        scored_pdf.prediction[scored_pdf.target == 5].min()
        > 3
        > 1.2
        > scored_pdf.prediction[scored_pdf.target == 1].max()
    )
    assert reports(warehouse, "rare").latest()["converged"]


def test_empty_segments_are_filled_without_emptying_others(spark):
    assignments_df = literal_rows(
        spark, [(1, 0), (2, 0), (2, 0), (3, 0), (4, 2)], "vector long, segment int"
    )
    assert collect_rows(market.fill_empty_segments(assignments_df, 5)) == [
        (1, 0),
        (2, 1),
        (2, 1),
        (3, 3),
        (4, 2),
    ]


@pytest.mark.parametrize(
    ("predict", "column", "expected"),
    [
        (predictions.predict_ranks, "predicted_rank", 4.0),
        (predictions.predict_sensitive_skin, "probability", 0.0),
        (predictions.predict_types, "predicted_label", "gel"),
    ],
)
def test_models_train_on_single_row_without_ingredients(
    spark, warehouse, predict, column, expected
):
    column_names = (
        "source brand product_name ingredients_list rank sensitive label_mapped".split()
    )
    labelled_row = {
        "product_name": "b",
        "ingredients_list": " ,",
        "rank": "4",
        "sensitive": "0",
        "label_mapped": "gel",
    }
    unlabelled_row = {"product_name": "c", "ingredients_list": "x,y"}
    products_df = frame(
        spark,
        ", ".join(f"{name} string" for name in column_names),
        [labelled_row, unlabelled_row],
    )
    assert collect_rows(predict(products_df, warehouse).select(column)) == [(expected,)]


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_price_effects_match_closed_form_ridge_solution(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = (
        load(spark, data_dir, "int_cosmetics_enrichment").where("price > 0").collect()
    )
    vocabulary, features = build_ingredient_matrix(
        [parse_ingredients(row.ingredients_list) for row in rows], at_least=10
    )
    x = features - features.mean(axis=0)
    y = np.log([float(row.price) for row in rows])
    coefficients = np.linalg.solve(
        x.T @ x / len(y) + 0.001 * np.eye(len(vocabulary)), x.T @ y / len(y)
    )
    expected = zip(
        vocabulary,
        features.sum(axis=0).astype(int).tolist(),
        np.exp(coefficients).tolist(),
    )
    assert_same_rows(
        collect_rows(queries.ingredient_price_effects(spark, data_dir)), expected
    )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_segment_distances_use_exact_centroids(spark, request, warehouse, folder):
    products_df = load_products(spark, request.getfixturevalue(folder))
    formulas = get_ingredients_by_product(products_df)
    result = market.segment_formulas(products_df, warehouse).toPandas()
    assert sorted(result.product_name) == sorted(formulas) and set(
        result.segment
    ) == set(range(12))
    _, vectors = build_ingredient_matrix(
        [formulas[name] for name in result.product_name], at_least=1
    )
    centroids = np.array(
        [vectors[result.segment == segment].mean(axis=0) for segment in range(12)]
    )
    assert result.common_ingredients.tolist() == vectors.sum(axis=1).tolist()
    assert result.squared_distance.tolist() == pytest.approx(
        ((vectors - centroids[result.segment]) ** 2).sum(axis=1)
    )
    assert (
        result.squared_distance.sum()
        <= 0.98 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )
    assert len(np.unique(vectors, axis=0)) == len(
        np.unique(np.column_stack([vectors, result.segment]), axis=0)
    )
    profiles = warehouse.table("ml", "formula_segments").read().collect()
    assert {row.segment: row.products for row in profiles} == Counter(result.segment)


def test_forecast_beats_flat_baseline(spark, medium_dir, warehouse):
    result = forecast.backtest(load_sales(spark, medium_dir), warehouse).toPandas()
    report = reports(warehouse, "demand").latest()
    assert (result.groupby("country").size() == 28).all() and (
        result.forecast_boxes >= 0
    ).all()
    assert report["model"] == pytest.approx(
        rmse(result.forecast_boxes, result.actual_boxes)
    )
    assert report["model"] <= 0.95 * report["baseline"]
    assert (
        report["clipped_days"]
        == warehouse.table("ml", "demand_clipped_days").read().count()
    )


def test_forecast_reproduces_weekly_seasonality_without_data_leakage(spark):
    start = date(2023, 6, 7)
    days = [start + timedelta(offset) for offset in range(-490, 7)]
    country_scales = {"UK": 3.0, "AT": 1.0}
    seasonal_rows = [
        (country, day, scale * day.weekday())
        for day in days
        for country, scale in country_scales.items()
    ]
    history = [
        (country, day, int(boxes) if day < start else 10**6)
        for country, day, boxes in seasonal_rows
    ]
    daily_df = literal_rows(
        spark, history, "country string, sale_date date, boxes long"
    )
    assert_same_rows(
        collect_rows(forecast.forecast_boxes(daily_df, start, 7)),
        [row for row in seasonal_rows if row[1] >= start],
    )


def test_forecast_is_robust_to_single_outlier(spark):
    start = date(2023, 6, 7)
    history = [
        ("UK", start - timedelta(days_ago), 10**9 if days_ago == 40 else 100)
        for days_ago in range(1, 365)
    ]
    daily_df = literal_rows(
        spark, history, "country string, sale_date date, boxes long"
    )
    assert [
        row.forecast_boxes
        for row in forecast.forecast_boxes(daily_df, start, 7).collect()
    ] == pytest.approx([100] * 7, rel=0.15)


def test_empty_hash_buckets_are_excluded_from_features(spark, warehouse):
    examples_df = spark.range(400, numPartitions=2).selectExpr(
        "string(id) AS product_name",
        "array(string(id % 40)) AS tokens",
        "double(id % 2) AS target",
    )
    scored_df = train_and_score(
        "lean", RidgeRegressor(0.0, 1.0), examples_df, warehouse
    )
    assert (
        PipelineModel.load(reports(warehouse, "lean").latest()["model_path"])
        .stages[-1]
        .numFeatures
        <= 41
    )
    assert scored_df.stat.corr("target", "prediction") > 0.8
