"""Forecast four weeks ahead and compare with actuals, training only on sales before the cutoff."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    datediff,
    exp,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    median,
    rint,
    sequence,
    when,
)

from tillbook.functions.money import amount, safe_divide, sum_or_zero
from tillbook.operators.sales import build_line_sales, sale_date, sum_measures
from tillbook.plans.models.linear import fit_linear_regression
from tillbook.plans.reports.core import STORE_DAY_KEYS
from tillbook.plans.stores.trading_days import materialize_store_days, fill_trading_days
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import ITEMS, ORDERS, read_tables

CUTOFF = date(2024, 12, 4)
HORIZON_DAYS = 28

# Half-life of the exponential decay used to weight past days.
HALF_LIFE_DAYS = 56
# Prior weight of the chain's weekly seasonality, in days of a store's own data per weekday.
SEASONALITY_PRIOR_DAYS = 2
# Days with chain sales above this multiple of the median are excluded from training as outliers.
PEAK_FACTOR = 2
# Number of earlier cutoffs, one horizon apart, used to train the demand model.
BACKTESTS = 3

# The chain's median sales are computed per year, so that growth is not mistaken for a peak.
_YEAR_DAYS = 364


def forecast_stores(
    orders: DataFrame,
    items: DataFrame,
    cutoff: date = CUTOFF,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast daily store sales from the cutoff using recent levels and weekly seasonality."""
    store_days = materialize_store_days(orders, items)
    history = store_days.filter(col("sale_date") < lit(cutoff))
    forecast_dates = sequence(lit(cutoff), lit(cutoff + timedelta(horizon - 1)))
    return (
        history.select("store_id")
        .distinct()
        .withColumn("sale_date", explode(forecast_dates))
        .withColumn("weekday", F.weekday("sale_date"))
        .join(
            _estimate_weekday_levels(history, cutoff), ["store_id", "weekday"], "left"
        )
        .join(store_days, STORE_DAY_KEYS, "left")
        .fillna(0, ["cents", "level"])
        .select(
            *STORE_DAY_KEYS,
            amount("cents").alias("actual_sales"),
            amount(rint(greatest("level", lit(0)))).alias("forecast_sales"),
        )
    )


def forecast_demand(
    orders: DataFrame,
    items: DataFrame,
    cutoff: date = CUTOFF,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast each product's units over the horizon starting at the cutoff.

    A single regression across all products is trained on earlier cutoffs to weight recent sales,
    the long-run rate and the time since the last sale. It is fitted on a log scale so that
    slow-moving products matter as much as best sellers.
    """
    periods = _aggregate_demand_periods(orders, items, cutoff, horizon)
    snapshots = materialize(_build_demand_snapshots(periods, horizon), "demand")
    # Effective number of days since the first sale: the integral of the decay weight over them.
    exposure = (
        (1 - _decay_weight(col("days_listed") + 7)) * HALF_LIFE_DAYS / log(lit(2))
    )
    log_baseline = log1p(col("weighted_units") / exposure * horizon)
    missed_lines = col("weighted_lines") / exposure * (col("days_idle") - 1)
    log_recent = log1p("recent_units")
    features = {
        "recent": log_recent,
        "usual": log_baseline,
        "usual_lines": log1p(col("weighted_lines") / exposure * horizon),
        "slowness": exp(-log_baseline),
        "silence": log_baseline * missed_lines / (missed_lines + 5),
    }
    training_data = snapshots.filter(col("backtest") > 0)
    log_units = fit_linear_regression(
        training_data, features, log1p("actual_units"), fallback=log_baseline
    )
    return snapshots.filter(col("backtest") == 0).select(
        "product_id",
        "recent_units",
        "actual_units",
        F.round(expm1(greatest(log_units, lit(0.0))), 3).alias("forecast_units"),
    )


def store_sales_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast every store's daily sales four weeks ahead and compare with actuals."""
    return forecast_stores(*read_tables(spark, data_dir, ORDERS, ITEMS), cutoff)


def product_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast every product's units for the next four weeks and compare with actuals."""
    return forecast_demand(*read_tables(spark, data_dir, ORDERS, ITEMS), cutoff)


def _decay_weight(age_days: Column) -> Column:
    return F.pow(lit(0.5), age_days / HALF_LIFE_DAYS)


def _estimate_weekday_levels(history: DataFrame, cutoff: date) -> DataFrame:
    """Estimate each store's weighted mean cents per weekday, shrunk towards chain seasonality."""
    age_days = datediff(lit(cutoff), "sale_date")
    weekday = F.weekday("sale_date").alias("weekday")
    chain_days = history.groupBy("sale_date", weekday).agg(
        sum_or_zero("cents").alias("cents")
    )
    weekday_year_window = Window.partitionBy("weekday", ceil(age_days / _YEAR_DAYS))
    non_peak_days = chain_days.withColumn(
        "usual", median("cents").over(weekday_year_window)
    )
    non_peak_days = non_peak_days.filter(col("cents") <= PEAK_FACTOR * col("usual"))
    weighted_sums = (
        fill_trading_days(history)
        .join(non_peak_days, "sale_date", "left_semi")
        .groupBy("store_id", weekday)
        .agg(
            F.sum(_decay_weight(age_days) * col("cents")).alias("sold"),
            F.sum(_decay_weight(age_days)).alias("days"),
        )
    )
    weekday_window = Window.partitionBy("weekday")
    store_window = Window.partitionBy("store_id")
    chain_weekday_mean = safe_divide(
        F.sum("sold").over(weekday_window), F.sum("days").over(weekday_window)
    )
    chain_baseline = F.sum(col("days") * col("rhythm")).over(store_window)
    store_scale = coalesce(
        safe_divide(F.sum("sold").over(store_window), chain_baseline), lit(0.0)
    )
    prior_sales = SEASONALITY_PRIOR_DAYS * store_scale * col("rhythm")
    level = (col("sold") + prior_sales) / (col("days") + SEASONALITY_PRIOR_DAYS)
    return weighted_sums.withColumn("rhythm", chain_weekday_mean).select(
        "store_id", "weekday", level.alias("level")
    )


def _aggregate_demand_periods(
    orders: DataFrame, items: DataFrame, cutoff: date, horizon: int
) -> DataFrame:
    """Aggregate sales by product and ``period``: 0 from the cutoff on, 1 for the horizon before it.

    All sales older than the horizon preceding the earliest backtest cutoff form a single period.
    """
    sales = build_line_sales(
        orders.filter(col("order_date") < lit(cutoff + timedelta(horizon))),
        items.dropna(subset="product_id").filter(col("quantity") > 0),
        [sale_date()],
    )
    age_days = datediff(lit(cutoff), "sale_date")
    period = least(ceil(age_days / horizon), lit(BACKTESTS + 2)).alias("period")
    return sales.groupBy("product_id", period).agg(
        *sum_measures("units"),
        F.sum(_decay_weight(age_days) * col("units")).alias("weighted_units"),
        F.sum(_decay_weight(age_days) * col("line_count")).alias("weighted_lines"),
        F.min(age_days).alias("days_idle"),
        F.max(age_days).alias("days_listed"),
    )


def _build_demand_snapshots(periods: DataFrame, horizon: int) -> DataFrame:
    """Build product features and labels as of the cutoff (``backtest`` 0) and earlier cutoffs."""
    relative_period = col("period") - col("backtest")
    offset_days = col("backtest") * horizon

    def mask_future(column: str) -> Column:
        return when(relative_period > 0, col(column))

    return (
        periods.withColumn("backtest", explode(lit(list(range(BACKTESTS + 1)))))
        .groupBy("product_id", "backtest")
        .agg(
            sum_or_zero(when(relative_period == 1, col("units"))).alias("recent_units"),
            sum_or_zero(when(relative_period == 0, col("units"))).alias("actual_units"),
            F.sum(mask_future("weighted_units") / _decay_weight(offset_days)).alias(
                "weighted_units"
            ),
            F.sum(mask_future("weighted_lines") / _decay_weight(offset_days)).alias(
                "weighted_lines"
            ),
            F.min(mask_future("days_idle") - offset_days).alias("days_idle"),
            F.max(mask_future("days_listed") - offset_days).alias("days_listed"),
        )
        .dropna(subset="days_listed")
    )
