"""Evaluate models on holdout data and on synthetic data with known effects."""

import random
from collections import defaultdict
from datetime import date

import numpy
import pytest
from pyspark.sql.functions import coalesce, col, lit

from tests.support.build import (
    day,
    make_df,
    order_line,
    order,
    make_sales_dfs,
    make_store_series,
)
from tests.support.compare import fetch, sort_rows, collect_rows
from tillbook.plans.models import customers, forecasts
from tillbook.plans.models.anomalies import detect_seasonal_anomalies
from tillbook.plans.models.categories import (
    product_category_prediction,
    suggest_categories,
)
from tillbook.plans.models.discounts import estimate_uplift
from tillbook.plans.models.linear import fit_logistic_regression, fit_linear_regression
from tillbook.plans.models.recommendations import product_recommendations, recommend
from tillbook.sources.tables import ITEMS, ORDERS, PRODUCTS, STORES, read_tables


def sales_before_cutoff(spark, data_dir: str, cutoff: date):
    orders, items = read_tables(spark, data_dir, ORDERS, ITEMS)
    return orders.filter(col("order_date") < cutoff), items


def test_store_forecast_beats_recent_mean_without_data_leakage(spark, sample_dir):
    forecast = collect_rows(forecasts.store_sales_forecast(spark, sample_dir))
    daily_sales = fetch(
        sample_dir,
        """SELECT store_id, sale_date, coalesce(sum(amount), 0)::DOUBLE FROM sales_lines
           WHERE store_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL""",
    )
    actuals = {(store, sale_date): value for store, sale_date, value in daily_sales}
    recent_mean = defaultdict(float)
    for store, sale_date, value in daily_sales:
        if sale_date < forecasts.CUTOFF:
            recent_mean[store] += (
                value / 28 * ((forecasts.CUTOFF - sale_date).days <= 28)
            )

    assert len(forecast) == 28 * len(recent_mean)
    assert all(
        actual == actuals.get((s, sale_date), 0) and predicted >= 0
        for s, sale_date, actual, predicted in forecast
    )
    squared_error = sum((actual - predicted) ** 2 for *_, actual, predicted in forecast)
    assert squared_error < 0.95 * sum(
        (actual - recent_mean[s]) ** 2 for s, _, actual, _ in forecast
    )
    without_holdout = forecasts.forecast_stores(
        *sales_before_cutoff(spark, sample_dir, forecasts.CUTOFF)
    )
    assert [row[3] for row in collect_rows(without_holdout)] == [
        row[3] for row in forecast
    ]


def test_demand_forecast_beats_naive_baseline_without_data_leakage(spark, sample_dir):
    forecast = collect_rows(forecasts.product_demand_forecast(spark, sample_dir))
    assert [row[:3] for row in forecast] == fetch(
        sample_dir,
        """SELECT product_id, coalesce(sum(quantity) FILTER (t BETWEEN -28 AND -1), 0),
               coalesce(sum(quantity) FILTER (t BETWEEN 0 AND 27), 0)
           FROM (SELECT *, order_date - DATE '2024-12-04' AS t FROM sales_lines)
           WHERE product_id IS NOT NULL AND quantity > 0 GROUP BY 1 HAVING min(t) < 0 ORDER BY 1""",
    )
    baseline, actual, predicted = numpy.log1p([row[1:] for row in forecast]).T
    assert predicted.min() >= 0
    assert numpy.mean((predicted - actual) ** 2) < 0.7 * numpy.mean(
        (baseline - actual) ** 2
    )
    without_holdout = forecasts.forecast_demand(
        *sales_before_cutoff(spark, sample_dir, forecasts.CUTOFF)
    )
    assert [row[3] for row in collect_rows(without_holdout)] == [
        row[3] for row in forecast
    ]


def test_return_prediction_meets_auc_and_calibration_targets_without_data_leakage(
    spark, sample_dir
):
    predictions = collect_rows(customers.customer_return_prediction(spark, sample_dir))
    assert [row[:4] for row in predictions] == fetch(
        sample_dir,
        """SELECT customer_id, count(DISTINCT order_id) FILTER (t < 0), -max(t) FILTER (t < 0),
               bool_or(t >= 0 AND year(order_date) = 2024)
           FROM (SELECT *, order_date - DATE '2024-10-01' AS t FROM store_orders)
           WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
           GROUP BY 1 HAVING min(t) < 0 ORDER BY 1""",
    )
    returned, probabilities = (
        numpy.array([row[index] for row in predictions]) for index in (3, 4)
    )
    roc_auc = (
        numpy.sign(probabilities[returned][:, None] - probabilities[~returned]).mean()
        + 1
    ) / 2
    assert roc_auc >= 0.82
    assert probabilities.mean() == pytest.approx(returned.mean(), abs=0.05)
    without_holdout = customers.predict_repeat_purchases(
        sales_before_cutoff(spark, sample_dir, customers.CUTOFF)[0]
    )
    assert [row[4] for row in collect_rows(without_holdout)] == list(probabilities)


def test_segments_are_compact_and_stable(spark, sample_dir):
    buyers = collect_rows(customers.customer_segments(spark, sample_dir))
    assert [row[:4] for row in buyers] == fetch(
        sample_dir,
        """SELECT customer_id, count(DISTINCT order_id) AS n, count(*) / n,
               count(*) FILTER (discount > 0) / count(*)
           FROM sales_lines WHERE customer_id IS NOT NULL GROUP BY 1 ORDER BY 1""",
    )
    features = numpy.array(
        [
            (*numpy.log([n, basket_size]), discount_share)
            for _, n, basket_size, discount_share, _ in buyers
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = numpy.array([row[4] for row in buyers])
    assert set(labels) == set(range(5))
    centroids = numpy.array(
        [features[labels == label].mean(axis=0) for label in range(5)]
    )
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert numpy.mean(nearest == labels) >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.5 * (features**2).sum()


def test_segmentation_handles_fewer_distinct_profiles_than_clusters(spark):
    orders = [order(n, customer=n) for n in range(3)]
    buyers = customers.segment_buyers(
        *make_sales_dfs(
            spark, orders, [order_line(0), order_line(1), order_line(2), order_line(2)]
        )
    )
    first, second, third = (row[4] for row in collect_rows(buyers))
    assert first == second != third


def test_recommendations_approach_popularity_baseline_with_higher_coverage(
    spark, sample_dir
):
    purchases = fetch(
        sample_dir,
        """SELECT DISTINCT customer_id, product_id, order_date < DATE '2024-10-01' FROM sales_lines
           WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL""",
    )
    purchased = defaultdict(set)
    buyer_counts = defaultdict(int)
    holdout = set()
    for customer, product, before_cutoff in purchases:
        if before_cutoff:
            purchased[customer].add(product)
            buyer_counts[product] += 1
        else:
            holdout.add((customer, product))
    by_popularity = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (c, p)
        for c in purchased
        for p in [p for p in by_popularity if p not in purchased[c]][:10]
    }

    result = collect_rows(product_recommendations(spark, sample_dir))
    recommended = {(customer, product) for customer, _, product, _ in result}
    assert [row[:2] for row in result] == [
        (c, n) for c in sorted(purchased) for n in range(1, 11)
    ]
    assert len(recommended) == len(result)
    assert all(
        product in buyer_counts and product not in purchased[c]
        for c, product in recommended
    )
    assert result == sorted(result, key=lambda row: (row[0], -row[3]))
    assert len(recommended & holdout) >= 2 / 3 * len(baseline & holdout)
    assert len({p for _, p in recommended}) >= 2 * len({p for _, p in baseline})


def test_recommends_remaining_products_when_most_are_already_purchased(spark):
    purchased = {1: range(200), 2: range(197), 3: range(150)}
    purchases = [
        (customer, product) for customer in purchased for product in purchased[customer]
    ]
    orders = [order(n, customer=customer) for n, (customer, _) in enumerate(purchases)]
    lines = [order_line(n, product) for n, (_, product) in enumerate(purchases)]
    recommended = collect_rows(
        recommend(*make_sales_dfs(spark, orders, lines)), "customer_id", "product_id"
    )
    assert recommended == [(2, p) for p in range(197, 200)] + [
        (3, p) for p in range(150, 160)
    ]


def test_predicts_most_categories_from_name_and_price(spark, sample_dir):
    predictions = collect_rows(product_category_prediction(spark, sample_dir))
    catalog = fetch(sample_dir, "SELECT product_id, category FROM products")
    assert [row[:2] for row in predictions] == sort_rows(catalog)
    assert all(
        predicted is not None and 0 < confidence <= 1
        for *_, predicted, confidence in predictions
    )
    correct = [
        predicted == label
        for _, label, predicted, _ in predictions
        if label is not None
    ]
    correct_when_confident = [
        predicted == label
        for _, label, predicted, confidence in predictions
        if label is not None and confidence > 0.7
    ]
    assert 0.65 <= numpy.mean(correct) < numpy.mean(correct_when_confident)


def test_category_prediction_has_no_label_leakage(spark):
    def predict_category(label, other_products):
        products = make_df(
            spark, PRODUCTS.schema, [(0, "rare radio", None, 9.0), *other_products]
        )
        labelled = products.withColumn("category", coalesce("category", lit(label)))
        return collect_rows(suggest_categories(labelled))[0][2:]

    other_products = [
        (1, "red radio", "Audio", 9.0),
        (2, "red rake", "Garden", 0.0),
        (3, None, "", None),
    ]
    unlabelled = predict_category(None, other_products)
    assert unlabelled[0] == "Audio"
    assert (
        predict_category("Garden", other_products)
        == predict_category("Unique", other_products)
        == unlabelled
    )
    assert predict_category("Unique", []) == (None, None)


def test_anomalies_exclude_trend_seasonality_and_chain_wide_peaks(spark):
    rng = random.Random(5)

    def simulate_sales(store: int, day_number: int) -> float:
        weekday_factor = 4 if day_number % 7 == store % 7 else 1
        chain_factor = 5 if day_number == 100 else 1
        return round(
            (1000 + 5 * day_number)
            * weekday_factor
            * chain_factor
            * rng.uniform(0.95, 1.05),
            2,
        )

    series = {
        store: {n: simulate_sales(store, n) for n in range(1, 183)}
        for store in range(10)
    }
    series[2][60] *= 3
    del series[4][130]
    series[5][-20_000] = 10.0
    stores = make_df(spark, STORES.schema, [(2, "Harbour", "Dunmore")])
    anomalies = detect_seasonal_anomalies(
        *make_store_series(spark, series), stores
    ).filter("is_anomaly")
    assert collect_rows(
        anomalies.select("store_id", "sale_date", "city", col("score") > 0)
    ) == [
        (2, day(60), "Dunmore", True),
        (4, day(130), None, False),
    ]


def test_flags_temporary_closure_as_outage_without_flagging_reopening(spark):
    """Low-volume stores have sales on about 80% of open days and close one day a week."""
    rng = random.Random(2)

    def simulate_year() -> dict[int, float]:
        sale_days = (n for n in range(1, 367) if rng.random() < 0.8)
        return {n: round(rng.uniform(50, 400), 2) for n in sale_days}

    series = {
        s: {n: sales for n, sales in simulate_year().items() if n % 7 != s % 7}
        for s in range(21)
    }
    series[3] = {n: sales for n, sales in series[3].items() if not 100 <= n < 140}
    series[3] |= {99: 200.0, 140: 200.0}
    scored_days = detect_seasonal_anomalies(
        *make_store_series(spark, series), make_df(spark, STORES.schema, [])
    )
    assert collect_rows(
        scored_days.filter("is_anomaly"), "store_id", "sale_date", "anomaly"
    ) == [(3, day(n), "outage") for n in range(100, 140)]


def test_flags_every_day_of_long_outage_and_permanent_closure(spark):
    series = {store: dict.fromkeys(range(1, 367), 100.0) for store in range(7)}
    series[1] = dict.fromkeys([*range(1, 100), *range(250, 367)], 100.0)
    series[2] = dict.fromkeys(range(1, 30), 100.0)
    scored_days = detect_seasonal_anomalies(
        *make_store_series(spark, series), make_df(spark, STORES.schema, [])
    )
    assert collect_rows(
        scored_days.filter("is_anomaly"), "store_id", "sale_date", "anomaly"
    ) == [
        *((1, day(n), "outage") for n in range(100, 250)),
        *((2, day(n), "closure") for n in range(30, 367)),
    ]


def test_forecasts_store_without_recent_sales(spark):
    old_sales = {1: dict.fromkeys(range(-100, -44), 80.0)}
    forecast = forecasts.forecast_stores(*make_store_series(spark, old_sales))
    assert set(collect_rows(forecast, "forecast_sales")) == {(80.0,)}


def test_regression_fits_small_samples_and_falls_back_on_constant_label(spark):
    training_df = spark.range(5)
    x = col("id")
    fallback = lit(-1.0)
    predictions = training_df.select(
        fit_linear_regression(training_df, {"x": x}, 3 * x + 1, fallback),
        fit_logistic_regression(training_df, {"x": x}, x > 2, fallback) > 0.5,
        fit_linear_regression(training_df, {"x": x}, lit(7), fallback),
    )
    assert collect_rows(predictions) == [
        (pytest.approx(3 * n + 1, abs=0.01), n > 2, -1.0) for n in range(5)
    ]


def test_detects_uplift_for_deep_discounts_and_low_volume_products(spark):
    """Weekly units rise from 10 to 30 at 50% off (product 1) and 1 to 2 at 30% off (product 2)."""
    lines = [order_line(5, 1, 5.0, 1, 0.5)] * 30 + [order_line(5, 2, 7.0, 1, 0.3)] * 2
    for week in (*range(5), *range(6, 12)):
        lines += [order_line(week, 1)] * 9 + [
            order_line(week, 1, discount=0.05),
            order_line(week, 2),
        ]
    tables = make_sales_dfs(
        spark, [order(week, day(7 * week + 1)) for week in range(12)], lines
    )
    catalog = make_df(
        spark, PRODUCTS.schema, [(1, "", "Audio", 10.0), (2, "", "Garden", 10.0)]
    )
    deep_discount, low_volume = (
        estimate_uplift(*tables, catalog).orderBy("product_id").collect()
    )
    assert (
        deep_discount.mean_discount,
        deep_discount.gross_uplift,
        deep_discount.certainty,
    ) == (0.5, 50.0, 1.0)
    assert 0.9 < low_volume.certainty < 1
    assert low_volume.gross_uplift == pytest.approx(4 * low_volume.certainty, abs=0.02)
    assert low_volume.standard_error > deep_discount.standard_error


def test_uplift_adjusts_for_seasonality_and_cannibalization(spark):
    """Promotions sell 20 units at 8.00 instead of 10 at 10.00, cannibalizing 4 units in Audio."""
    orders, lines = [], []
    for week in range(12):
        seasonal_factor, is_promoted = 1 + week // 6, week in (2, 7, 9)
        offer = (20, 8.0, 0.2) if is_promoted else (10, 10.0, 0.0)
        sales_by_product = {
            1: offer,
            2: (6 if is_promoted else 10, 10.0, 0.0),
            3: offer,
            4: (10, 10.0, 0.0),
        }
        orders += [
            order(1000 * week + n, day(7 * week + 1))
            for n in range(20 * seasonal_factor)
        ]
        for product, (count, price, discount) in sales_by_product.items():
            order_ids = range(1000 * week, 1000 * week + count * seasonal_factor)
            lines += [
                order_line(order_id, product, price, 1, discount)
                for order_id in order_ids
            ]
    catalog = [(n, "", "Audio" if n < 3 else None, 10.0) for n in range(1, 5)]
    uplift = estimate_uplift(
        *make_sales_dfs(spark, orders, lines), make_df(spark, PRODUCTS.schema, catalog)
    )
    assert collect_rows(uplift) == [
        (1, "Audio", 3, 0.2, 800.0, 500.0, 300.0, 200.0, 100.0, 0.0, 1.0),
        (3, None, 3, 0.2, 800.0, 500.0, 300.0, 0.0, 300.0, 0.0, 1.0),
    ]
