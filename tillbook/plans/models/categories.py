"""Predict a product's category from its name and price using naive Bayes.

The model is a table of counts, so each product can be scored with its own label subtracted.
This gives leave-one-out predictions in one pass, where MLlib would need a fit per product. With
no label leakage, a prediction that differs from the catalog suggests the catalog is wrong.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    concat,
    exp,
    explode,
    floor,
    lit,
    log,
    log1p,
    log2,
    lower,
    regexp_extract_all,
    size,
    when,
)

from tillbook.functions.money import sum_or_zero
from tillbook.session import small_tasks
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import PRODUCTS, read_table

# Pseudo-count of products added to each category, following catalog-wide feature frequencies.
# It limits the influence of rare words and rare categories.
SMOOTHING = 100

# A feature present in every product. Its count is a category's size, and it makes every category
# a candidate even for a product without a name or price.
_BIAS_TOKEN = ""


def suggest_categories(products: DataFrame) -> DataFrame:
    """Predict each product's category and its probability; null if no other product is labelled."""
    product_count = max(products.count(), 1)
    features = products.select(
        "product_id", "category", explode(_extract_features()).alias("clue")
    )
    counts = features.groupBy("clue", col("category").alias("label")).count()
    doc_frequency = F.sum("count").over(Window.partitionBy("clue"))
    model = counts.withColumns(
        {"holders": doc_frequency, "made_up": SMOOTHING * doc_frequency / product_count}
    )
    model = materialize(model.dropna(subset="label"), "clue-counts")

    # Scoring fans out to one row per product, feature and category, so size tasks by that count.
    scoring_row_count = model.agg(sum_or_zero("holders")).first()[0]
    with small_tasks(products.sparkSession, scoring_row_count) as num_partitions:
        predictions = materialize(
            _predict_top_category(products, model, min(num_partitions, product_count)),
            "suggestions",
        )
    return products.select("product_id", "category").join(
        predictions, "product_id", "left"
    )


def product_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for every product from its name and price."""
    return suggest_categories(read_table(spark, data_dir, PRODUCTS))


def _predict_top_category(
    products: DataFrame, model: DataFrame, num_partitions: int
) -> DataFrame:
    leave_one_out_count = col("count") - col("label").eqNullSafe(col("category")).cast(
        "int"
    )
    repartitioned = products.repartition(num_partitions, "product_id")
    features = repartitioned.withColumn("clues", _extract_features()).select(
        "product_id",
        "category",
        size("clues").alias("clues"),
        explode("clues").alias("clue"),
    )
    candidates = (
        features.join(model, "clue")
        .filter(leave_one_out_count > 0)
        # Spark skips this shuffle when the model is small enough to broadcast.
        .repartition(num_partitions, "product_id")
        .groupBy("product_id", "clues", "label")
        .agg(
            F.max(when(col("clue") == _BIAS_TOKEN, leave_one_out_count)).alias("size"),
            F.sum(log1p(leave_one_out_count / col("made_up"))).alias("evidence"),
        )
    )
    log_smoothing_weight = log(SMOOTHING / (col("size") + SMOOTHING))
    log_odds = F.round(
        log("size") + col("evidence") + col("clues") * log_smoothing_weight, 8
    )
    max_log_odds = F.max("log_odds").over(Window.partitionBy("product_id"))
    return (
        candidates.withColumn("log_odds", log_odds)
        .withColumn("shortfall", col("log_odds") - max_log_odds)
        .groupBy("product_id")
        .agg(
            F.min(when(col("shortfall") == 0, col("label"))).alias(
                "predicted_category"
            ),
            F.round(1 / F.sum(exp("shortfall")), 6).alias("confidence"),
        )
    )


def _extract_features() -> Column:
    """Return the distinct tokens of the product name, the log2 price bucket and ``_BIAS_TOKEN``."""
    name = lower(coalesce("product_name", lit("")))
    tokens = regexp_extract_all(name, lit(r"[\p{L}\p{M}]+"), 0)
    price_bucket = concat(lit("price "), floor(log2("list_price")))
    return array_compact(array_union(tokens, array(price_bucket, lit(_BIAS_TOKEN))))
