"""Track product price history (SCD Type 2), which the catalog merge would overwrite."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    struct,
    to_date,
    when,
)

from tillbook.operators.joins import union_by_name
from tillbook.plans.feeds.merge import ARRIVAL_COLUMNS, validate_deliveries
from tillbook.sources.parquet import publish
from tillbook.sources.scratch import resolve_output_folder
from tillbook.sources.tables import PRODUCTS, read_landed_lines, read_table


def build_price_history(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per product and list price period, treating null as a distinct price.

    A price is valid from its delivery date until ``valid_to`` (exclusive), and only the last price
    of each day is kept. The initial price has no ``valid_from``, and the current one no
    ``valid_to``. A product missing from the new snapshot is retired: its price expires on the
    date that snapshot first arrived.
    """
    last_price = F.max(struct(*ARRIVAL_COLUMNS, "list_price"))["list_price"]
    daily_prices = updates.groupBy(
        "product_id", to_date("received_at").alias("valid_from")
    ).agg(last_price.alias("list_price"))
    history_window = Window.partitionBy("product_id").orderBy("valid_from")
    # Wrap the price in a struct to distinguish a null price from a missing previous row.
    price = struct("list_price")
    snapshot_date = lit(updates.agg(F.min(to_date("received_at"))).first()[0])
    is_retired = count("valid_from").over(Window.partitionBy("product_id")) == 0
    return (
        union_by_name([products.select("product_id", "list_price"), daily_prices])
        .withColumn("repeated", lag(price).over(history_window).eqNullSafe(price))
        .withColumn("valid_to", when(is_retired, snapshot_date))
        .filter(~col("repeated"))
        .withColumn(
            "valid_to", coalesce(lead("valid_from").over(history_window), "valid_to")
        )
        .drop("repeated")
    )


def catalog_price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each list price's validity period so that historical sales can be audited."""
    updates, _ = validate_deliveries(
        read_landed_lines(spark, data_dir, PRODUCTS), PRODUCTS
    )
    price_history = build_price_history(read_table(spark, data_dir, PRODUCTS), updates)
    return publish(
        price_history,
        f"{resolve_output_folder(spark, output_dir)}/catalog_price_history",
    )
