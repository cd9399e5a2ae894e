"""Segment customers and predict repeat purchases."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count_distinct,
    count_if,
    datediff,
    explode,
    expm1,
    least,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
    when,
)

from tillbook.functions.money import safe_divide, sum_or_zero
from tillbook.operators.sales import (
    count_distinct_orders,
    build_preaggregated_sales,
    sum_measures,
)
from tillbook.plans.models.linear import fit_logistic_regression
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import ITEMS, ORDERS, read_table, read_tables

CUTOFF = date(2024, 10, 1)
QUARTER_DAYS = 92
# Lookback period, in horizons, for measuring a customer's order rate.
RATE_HORIZONS = 4
# A customer who has missed this many expected visits has churned, so the feature is capped here.
CHURN_AFTER_MISSED_VISITS = 8


def segment_buyers(
    orders: DataFrame, items: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster buyers by order frequency, lines per order and share of discounted lines.

    K-means is fitted on distinct feature profiles, weighted by customer count. There are far
    fewer profiles than customers, which keeps its many iterations cheap.
    """
    is_discounted = (col("discount") > 0).alias("on_deal")
    discounted_lines = sum_or_zero(when(col("on_deal"), col("line_count")))
    customer_metrics = (
        build_preaggregated_sales(
            orders.dropna(subset="customer_id"), items, ["customer_id"], [is_discounted]
        )
        .groupBy("customer_id")
        .agg(
            count_distinct_orders(),
            *sum_measures("line_count"),
            discounted_lines.alias("deal_lines")
        )
        .select(
            "customer_id",
            "order_count",
            safe_divide("line_count", "order_count").alias("basket_size"),
            safe_divide("deal_lines", "line_count").alias("deal_share"),
        )
    )
    buyers = materialize(customer_metrics, "buyers")
    raw_features = [log("order_count"), log("basket_size"), col("deal_share")]
    scaled_features = _standardize_features(buyers, raw_features)
    if not scaled_features:
        return buyers.withColumn("segment", lit(0))
    feature_vector = array_to_vector(array(*scaled_features))
    profile_columns = buyers.columns[1:]
    profiles = (
        buyers.groupBy(profile_columns).count().sortWithinPartitions(profile_columns)
    )
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        weightCol="count",
        predictionCol="segment",
        maxIter=100,
        tol=0.01,
    )
    model = kmeans.fit(profiles.withColumn("features", feature_vector))
    return model.transform(buyers.withColumn("features", feature_vector)).drop(
        "features"
    )


def predict_repeat_purchases(
    orders: DataFrame, cutoff: date = CUTOFF, horizon: int = QUARTER_DAYS
) -> DataFrame:
    """Return each existing customer's probability of ordering within the horizon and the outcome.

    A logistic regression is trained on a snapshot from one horizon earlier, whose labels were
    all known by the cutoff. Its features are the customer's visit frequency and the number of
    expected visits missed since their last order.
    """
    snapshots = materialize(
        _build_customer_snapshots(orders, cutoff, horizon), "customers"
    )
    # Smooth with a prior of half an order in half a horizon to stabilize new customers' rates.
    observed_days = least("tenure_days", lit(RATE_HORIZONS * horizon))
    daily_rate = (col("visits") + 0.5) / (observed_days + horizon / 2)
    features = {
        "rate": log(daily_rate),
        "missed_visits": least(
            daily_rate * col("recency_days"), lit(CHURN_AFTER_MISSED_VISITS)
        ),
        "visits": log1p("visits"),
    }
    # Without training data, assume orders follow a Poisson process at the customer's own rate.
    poisson_probability = -expm1(-horizon * daily_rate)
    training_data = snapshots.filter(col("backtest") == 1)
    probability = fit_logistic_regression(
        training_data, features, col("returned"), fallback=poisson_probability
    )
    return snapshots.filter(col("backtest") == 0).select(
        "customer_id",
        "order_count",
        "recency_days",
        "returned",
        probability.alias("return_probability"),
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by order frequency, basket size and discount usage."""
    return segment_buyers(*read_tables(spark, data_dir, ORDERS, ITEMS))


def customer_return_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict which customers will order again in the next quarter."""
    return predict_repeat_purchases(read_table(spark, data_dir, ORDERS), cutoff)


def _standardize_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to mean 0 and variance 1, dropping constant ones."""

    def summarize(feature: Column) -> Column:
        return struct(
            avg(feature), stddev_pop(feature), F.min(feature) < F.max(feature)
        )

    stats = df.agg(*map(summarize, features)).first()
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev, has_variance) in zip(features, stats)
        if has_variance
    ]


def _build_customer_snapshots(
    orders: DataFrame, cutoff: date, horizon: int
) -> DataFrame:
    """Build customer features and labels at the cutoff (``backtest`` 0) and one horizon earlier."""
    age_days = datediff(lit(cutoff), "order_date") - col("backtest") * horizon
    is_historical = age_days > 0
    return (
        orders.dropna(subset=["order_id", "customer_id", "order_date"])
        .withColumn("backtest", explode(lit([0, 1])))
        .groupBy("customer_id", "backtest")
        .agg(
            count_distinct(when(is_historical, col("order_id"))).alias("order_count"),
            F.min(when(is_historical, age_days)).alias("recency_days"),
            F.max(when(is_historical, age_days)).alias("tenure_days"),
            count_if(age_days.between(1, RATE_HORIZONS * horizon)).alias("visits"),
            bool_or(age_days.between(1 - horizon, 0)).alias("returned"),
        )
        .dropna(subset="recency_days")
    )
