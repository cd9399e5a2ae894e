"""Estimate the effect of discounts on quantities and revenue."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    rint,
    sqrt,
    trunc,
    when,
)

from tillbook.functions.money import (
    INTEGER_DECIMAL_TYPE,
    amount,
    to_hundredths,
    safe_divide,
    sum_or_zero,
)
from tillbook.operators.joins import null_safe_join
from tillbook.operators.sales import build_line_sales, sum_measures, with_category
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import ITEMS, ORDERS, PRODUCTS, read_tables

# The quantity response is fitted over the chain's regular discount range.
MAX_DISCOUNT = 0.35

# A product counts as promoted in a week only if nearly all its lines are discounted, since isolated
# discounts occur every week. The prior is the approximate share of weeks with a real promotion.
PROMOTED_SHARE = 0.9
PROMOTION_PRIOR = 0.1


def fit_quantity_response(items: DataFrame, products: DataFrame) -> DataFrame:
    """Fit a least-squares regression of line quantity on discount for each category.

    The sums use exact arithmetic, so zero variance in the discount is detected reliably.
    """
    discount_pct = to_hundredths("discount")
    quantity = col("quantity").cast("bigint")
    frequencies = (
        with_category(_filter_sales_by_max_discount(items, MAX_DISCOUNT), products)
        .groupBy("category", discount_pct.alias("x"), quantity.alias("y"))
        .count()
    )
    weight = col("count").cast(INTEGER_DECIMAL_TYPE)

    def scaled_covariance(col1: str, col2: str) -> Column:
        cross_term = F.sum(weight) * F.sum(weight * col(col1) * col(col2))
        return (
            cross_term - F.sum(weight * col(col1)) * F.sum(weight * col(col2))
        ).cast("double")

    def weighted_mean(column: str) -> Column:
        return F.sum(weight * col(column)).cast("double") / F.sum("count")

    slope_per_pct = safe_divide(
        scaled_covariance("x", "y"), scaled_covariance("x", "x")
    )
    return frequencies.groupBy("category").agg(
        F.sum("count").alias("line_count"),
        (slope_per_pct * 100).alias("slope"),
        (weighted_mean("y") - slope_per_pct * weighted_mean("x")).alias("intercept"),
        (
            slope_per_pct
            * safe_divide(scaled_covariance("x", "y"), scaled_covariance("y", "y"))
        ).alias("r_squared"),
    )


def estimate_uplift(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Estimate each promoted product's incremental revenue during its promotion weeks.

    ``baseline_revenue`` is the expected revenue at the product's regular-week revenue per chain
    order, which controls for seasonality and peak days. ``diverted_revenue`` is the revenue
    cannibalized from the rest of its category. ``standard_error`` applies to ``gross_uplift``; an
    uplift within about two standard errors of zero may be noise. Deferred and pulled-forward
    sales are not modelled.

    A week with few lines can look promoted by chance. Each week's revenue and baseline are
    therefore weighted by its promotion probability, whose mean is ``certainty``, and this
    uncertainty increases the standard error. A product with no regular weeks has a null baseline
    and uplift.
    """
    product_weeks = _with_promotion_probability(
        materialize(_aggregate_product_weeks(orders, items, products), "product-weeks")
    )
    weight = col("certainty")
    traffic = col("traffic")
    exposure = F.sum(weight**2 * traffic) + F.sum(weight * traffic) ** 2 / F.max(
        "regular_traffic"
    )
    classification_variance = F.sum(
        weight * (1 - weight) * (col("cents") - col("baseline")) ** 2
    )
    promotions = (
        product_weeks.filter("promoted")
        .groupBy("product_id", "category")
        .agg(
            count("*").alias("promotion_weeks"),
            (F.sum("percent_lines") / F.sum("line_count") / 100).alias("mean_discount"),
            rint(F.sum(weight * col("cents"))).alias("cents"),
            F.sum(weight * col("baseline")).alias("baseline"),
            (F.max("noise") * exposure + classification_variance).alias("variance"),
            F.round(avg(weight), 4).alias("certainty"),
        )
    )
    gross_uplift = col("cents") - rint("baseline")
    cannibalized = rint(col("diversion") * col("baseline"))
    return null_safe_join(
        promotions, _estimate_cannibalization_rates(product_weeks), ["category"]
    ).select(
        "product_id",
        "category",
        "promotion_weeks",
        "mean_discount",
        amount("cents").alias("promotion_revenue"),
        amount(rint("baseline")).alias("baseline_revenue"),
        amount(gross_uplift).alias("gross_uplift"),
        amount(cannibalized).alias("diverted_revenue"),
        amount(gross_uplift - cannibalized).alias("net_uplift"),
        amount(rint(sqrt("variance"))).alias("standard_error"),
        "certainty",
    )


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the response of line quantity to discount for each category."""
    return fit_quantity_response(*read_tables(spark, data_dir, ITEMS, PRODUCTS))


def promotion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's promotion revenue uplift, net of cannibalization in its category."""
    return estimate_uplift(*read_tables(spark, data_dir, ORDERS, ITEMS, PRODUCTS))


def _filter_sales_by_max_discount(items: DataFrame, max_discount: float) -> DataFrame:
    return items.filter(
        (col("quantity") > 0) & col("discount").between(0, max_discount)
    )


def _aggregate_product_weeks(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate sales by product and week, with chain ``traffic``, ``baseline`` and ``promoted``."""
    dated_orders = orders.dropna(subset="order_date").withColumn(
        "week", trunc("order_date", "week")
    )
    weekly_traffic = dated_orders.groupBy("week").agg(count("*").alias("traffic"))
    line_count = col("line_count")
    discount_pct = col("percent")
    line_keys = ["product_id", to_hundredths("discount").alias("percent")]
    sold_items = _filter_sales_by_max_discount(items.dropna(subset="unit_price"), 1)
    product_weeks = (
        build_line_sales(dated_orders, sold_items, ["week"], line_keys)
        .groupBy("product_id", "week")
        .agg(
            *sum_measures("line_count", "cents"),
            sum_or_zero(when(discount_pct > 0, line_count)).alias("discounted_lines"),
            F.sum(discount_pct * line_count).alias("percent_lines"),
        )
    )
    # Promotions are only observable in weeks with sales, so regular weeks must have sales too.
    # Otherwise selection bias would inflate the uplift of slow-moving products.
    is_promoted = col("discounted_lines") >= PROMOTED_SHARE * line_count

    def sum_over_regular_weeks(term: Column) -> Column:
        return F.sum(when(~is_promoted, term)).over(Window.partitionBy("product_id"))

    regular_traffic = sum_over_regular_weeks(col("traffic"))
    baseline = col("traffic") * safe_divide(
        sum_over_regular_weeks(col("cents")), regular_traffic
    )
    squared_residual = (col("cents") - col("baseline")) ** 2 / col("traffic")
    residual_variance = safe_divide(
        sum_over_regular_weeks(squared_residual), sum_over_regular_weeks(lit(1)) - 1
    )
    with_baseline = (
        product_weeks.join(weekly_traffic, "week")
        .withColumns({"regular_traffic": regular_traffic, "baseline": baseline})
        .withColumns({"noise": residual_variance, "promoted": is_promoted})
    )
    return with_category(with_baseline, products)


def _with_promotion_probability(product_weeks: DataFrame) -> DataFrame:
    """Add the posterior probability that a week was a promotion rather than routine discounting."""
    discounted_share = safe_divide(F.sum("discounted_lines"), F.sum("line_count"))
    base_rate = (
        product_weeks.filter(~col("promoted")).agg(discounted_share).first()[0] or 0.0
    )
    false_positive_probability = (1 - PROMOTION_PRIOR) * F.pow(
        lit(base_rate), "discounted_lines"
    )
    posterior = when(
        col("promoted"),
        PROMOTION_PRIOR / (PROMOTION_PRIOR + false_positive_probability),
    )
    return product_weeks.withColumn("certainty", posterior.otherwise(0.0))


def _estimate_cannibalization_rates(product_weeks: DataFrame) -> DataFrame:
    """Estimate, per category, the revenue other products lose per cent of promoted baseline.

    Weekly category revenue excluding uplift is regressed on the promoted baseline, both per chain
    order. Weeks are weighted by order count, since ratios from low-volume weeks are mostly noise.
    The slope is shrunk towards 0 according to its uncertainty, but never past it.
    """
    traffic = col("traffic")

    def sum_promoted(term: Column) -> Column:
        return sum_or_zero(col("certainty") * term)

    def demean(column: str) -> Column:
        category_window = Window.partitionBy("category")
        mean = F.sum(traffic * col(column)).over(category_window) / F.sum(traffic).over(
            category_window
        )
        # Round off floating-point error so a constant column can't produce a spurious slope.
        return F.round(col(column) - mean, 9)

    def scaled_covariance(col1: str, col2: str) -> Column:
        return F.sum(traffic * col(col1) * col(col2))

    uplift = sum_promoted(col("cents") - col("baseline"))
    category_weeks = product_weeks.groupBy("category", "week", "traffic").agg(
        (sum_promoted(col("baseline")) / traffic).alias("pressure"),
        ((F.sum("cents") - uplift) / traffic).alias("rest"),
    )
    slope = safe_divide(
        scaled_covariance("rest", "pressure"), scaled_covariance("pressure", "pressure")
    )
    r_squared = slope * safe_divide(
        scaled_covariance("rest", "pressure"), scaled_covariance("rest", "rest")
    )
    shrinkage_factor = greatest(
        1 - safe_divide(1 - r_squared, r_squared * (count("*") - 2)), lit(0.0)
    )
    return (
        category_weeks.withColumns(
            {column: demean(column) for column in ("pressure", "rest")}
        )
        .groupBy("category")
        .agg(
            (when(slope < 0, -slope).otherwise(0.0) * shrinkage_factor).alias(
                "diversion"
            )
        )
    )
