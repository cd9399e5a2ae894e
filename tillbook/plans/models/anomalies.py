"""Detect store days whose sales are not explained by weekday, store trend or chain-wide peaks.

Expected sales are ``trend * weekday_factor * chain_factor``. The model is backfitted: each factor
is estimated as a ratio of sums with the others held fixed, in such a way that no day drives its
own estimate. Outliers are winsorized between iterations so that they don't distort the factors
of nearby days. Every window is partitioned by store or by date.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    log,
    median,
    nullifzero,
    pmod,
    regr_slope,
    rint,
    sqrt,
    unix_date,
    variance,
    when,
)

from tillbook.functions.money import amount, safe_divide
from tillbook.plans.reports.core import STORE_DAY_KEYS
from tillbook.plans.stores.trading_days import materialize_store_days, fill_trading_days
from tillbook.sources.tables import ITEMS, ORDERS, STORES, read_tables

# The trend is the store's sales level over a rolling window of this many days on either side.
TREND_DAYS = 28
BACKFIT_ITERATIONS = 2
# The chain factor is the median over pools of stores, making it robust to a single-store outlier.
POOL_COUNT = 7
# With this many other stores trading, the chain factor is shrunk halfway towards 1.
SHRINKAGE_PRIOR_STORES = 2
# Thresholds, in standard deviations, for winsorizing during fitting and for flagging anomalies.
FIT_DEVIATIONS = 3
FLAG_DEVIATIONS = 4
# A run of zero-sales days is an outage if its probability of occurring by chance is below this.
OUTAGE_PROBABILITY_THRESHOLD = 1e-6
# An ongoing outage of at least this many trading days is classified as a closure.
CLOSED_AFTER_DAYS = 90


def detect_seasonal_anomalies(
    orders: DataFrame,
    items: DataFrame,
    stores: DataFrame,
    z_threshold: float = FLAG_DEVIATIONS,
) -> DataFrame:
    """Return each store's trading days with expected sales, factors, a score and an anomaly flag.

    The score is the standardized residual. It uses a square-root transform to stabilize variance
    across low- and high-volume days, and is null for a day with no neighbouring observations.
    A flagged day's ``anomaly`` is peak, slump, outage or closure. A single zero-sales day is not
    significant in a small store, so outages are detected by run length.
    """
    store_days = fill_trading_days(materialize_store_days(orders, items))
    store_days = _with_outages(
        store_days.withColumn("sold", greatest("cents", lit(0)).cast("double"))
    )
    initial_factors = dict.fromkeys(["weekday_factor", "chain_factor"], lit(1.0))
    fitted = store_days.withColumns(
        {"tamed": _mask_outages(col("sold")), **initial_factors}
    )
    fitted = fitted.withColumns(
        {"trend": _estimate_trend(), "least_spread": _min_residual_scale()}
    )
    for _ in range(BACKFIT_ITERATIONS):
        fitted = _run_backfit_iteration(fitted)

    z_score = safe_divide(sqrt("sold") - sqrt("expected") - col("bias"), "spread")
    anomaly = (
        when(col("outage") & col("lasting"), "closure")
        .when(col("outage"), "outage")
        .when(z_score > z_threshold, "peak")
        .when(z_score < -z_threshold, "slump")
    )
    return fitted.join(stores, "store_id", "left").select(
        *STORE_DAY_KEYS,
        "store_name",
        "city",
        amount("cents").alias("day_sales"),
        amount(rint("expected")).alias("expected_sales"),
        amount(rint("trend")).alias("trend"),
        F.round("weekday_factor", 4).alias("weekday_factor"),
        F.round("chain_factor", 4).alias("chain_factor"),
        F.round(z_score, 3).alias("score"),
        anomaly.isNotNull().alias("is_anomaly"),
        anomaly.alias("anomaly"),
    )


def seasonal_store_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the store days that weekly seasonality, trend and chain-wide peaks don't explain."""
    return detect_seasonal_anomalies(
        *read_tables(spark, data_dir, ORDERS, ITEMS, STORES)
    )


def _with_outages(store_days: DataFrame) -> DataFrame:
    """Flag improbable runs of zero-sales days as ``outage`` and long, ongoing runs as ``lasting``.

    The probability of a zero-sales day is the greater of the store's rate for that weekday outside
    the run and the rate across other stores on the same date.
    """
    is_zero_sales = col("sold") == 0
    store_window = Window.partitionBy("store_id")
    date_window = Window.partitionBy("sale_date")
    run_window = Window.partitionBy("store_id", "run")

    def count_outside_run(count: Column) -> Column:
        run_weekday_window = Window.partitionBy(
            "store_id", "run", F.weekday("sale_date")
        )
        return count.over(_store_weekday_window()) - count_if(is_zero_sales).over(
            run_weekday_window
        )

    store_zero_rate = (count_outside_run(count_if(is_zero_sales)) + 1) / (
        count_outside_run(F.count("*")) + 2
    )
    log_probability = F.sum(when(is_zero_sales, log("chance"))).over(run_window)
    is_long_run = count_if(is_zero_sales).over(run_window) >= CLOSED_AFTER_DAYS
    return (
        store_days.withColumn(
            "chance",
            (count_if(is_zero_sales).over(date_window) - 1)
            / F.count("*").over(date_window),
        )
        .withColumn(
            "run", count_if(~is_zero_sales).over(store_window.orderBy("sale_date"))
        )
        .withColumn("chance", greatest("chance", store_zero_rate))
        .withColumn(
            "outage",
            is_zero_sales & (log_probability < math.log(OUTAGE_PROBABILITY_THRESHOLD)),
        )
        .withColumn(
            "lasting", is_long_run & (col("run") == F.max("run").over(store_window))
        )
    )


def _run_backfit_iteration(store_days: DataFrame) -> DataFrame:
    """Fit each factor once to the winsorized sales (``tamed``), then winsorize using the new fit."""
    trend = col("trend")
    weekday = col("weekday_factor")
    chain = col("chain_factor")
    residual = sqrt("tamed") - sqrt("expected")
    bias = avg(residual).over(Window.partitionBy("store_id"))
    weekday_factor = coalesce(
        _leave_one_out_factor(trend * chain, _store_weekday_window()), lit(1.0)
    )

    def clip_bound(sign: int) -> Column:
        sqrt_bound = (
            sqrt("expected") + col("bias") + sign * FIT_DEVIATIONS * col("spread")
        )
        return when(sqrt_bound < 0, 0.0).otherwise(sqrt_bound**2)

    return (
        _with_chain_factor(store_days, trend * weekday)
        .withColumn("weekday_factor", weekday_factor)
        .withColumn("trend", _estimate_trend())
        .withColumn("expected", trend * weekday * chain)
        .withColumns({"bias": bias, "spread": _residual_scale(residual)})
        .withColumn(
            "tamed",
            _mask_outages(least(greatest("sold", clip_bound(-1)), clip_bound(1))),
        )
    )


def _with_chain_factor(store_days: DataFrame, baseline: Column) -> DataFrame:
    """Add the daily chain-wide factor, shrunk further towards 1 when fewer stores traded."""
    date_window = Window.partitionBy("sale_date")
    pool_window = Window.partitionBy("sale_date", pmod("store_id", lit(POOL_COUNT)))
    actual, expected = (
        F.sum(term).over(pool_window) for term in _actual_and_expected_sales(baseline)
    )
    pooled = store_days.withColumn("pooled", safe_divide(actual, expected))
    # Fall back to the mean: in a low-volume chain most pools sell nothing, so the median is 0.
    raw_factor = coalesce(
        nullifzero(median("pooled").over(date_window)), avg("pooled").over(date_window)
    )
    peer_weight = (F.count("pooled").over(date_window) - 1) ** 3
    shrinkage_factor = peer_weight / (peer_weight + SHRINKAGE_PRIOR_STORES**3)
    return pooled.withColumn(
        "chain_factor", coalesce(1 + shrinkage_factor * (raw_factor - 1), lit(1.0))
    )


def _estimate_trend() -> Column:
    rolling_window = (
        Window.partitionBy("store_id")
        .orderBy(unix_date("sale_date"))
        .rangeBetween(-TREND_DAYS, TREND_DAYS)
    )
    return _leave_one_out_factor(
        col("weekday_factor") * col("chain_factor"), rolling_window
    )


def _residual_scale(residual: Column) -> Column:
    """Return the store's residual standard deviation, inflated for heteroscedasticity on busy days."""
    store_window = Window.partitionBy("store_id")
    variance_slope = greatest(
        regr_slope(residual**2, "expected").over(store_window), lit(0.0)
    )
    excess_sales = greatest(
        col("expected") - avg("expected").over(store_window), lit(0.0)
    )
    return greatest(
        sqrt(variance(residual).over(store_window) + variance_slope * excess_sales),
        "least_spread",
    )


def _min_residual_scale() -> Column:
    """Return a floor for the scale, so one typical sale isn't flagged in a low-volume store."""
    store_window = Window.partitionBy("store_id")
    sales = col("tamed")
    median_nonzero_sales = median(when(sales > 0, sales)).over(store_window)
    zero_rate = avg((sales == 0).cast("int")).over(store_window)
    return sqrt(median_nonzero_sales) * greatest(zero_rate / 2, lit(0.005))


def _leave_one_out_factor(baseline: Column, window: WindowSpec) -> Column:
    """Return the ratio of actual to baseline sales over the window, excluding the current row."""
    actual, expected = (
        greatest(F.sum(term).over(window) - term, lit(0.0))
        for term in _actual_and_expected_sales(baseline)
    )
    return safe_divide(actual, expected)


def _actual_and_expected_sales(expected: Column) -> list[Column]:
    """Return a day's winsorized and expected sales, or 0 for both if either is null."""
    has_both = col("tamed").isNotNull() & expected.isNotNull()
    return [when(has_both, term).otherwise(0.0) for term in (col("tamed"), expected)]


def _mask_outages(sales: Column) -> Column:
    return when(~col("outage"), sales)


def _store_weekday_window() -> WindowSpec:
    return Window.partitionBy("store_id", F.weekday("sale_date"))
