"""Sales reports. Text grouping keys are normalized so that spelling variants group together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    max_by,
    row_number,
    struct,
    when,
    year,
)

from starkeep.functions.compare import all_not_null
from starkeep.functions.dates import month_index, month_start
from starkeep.functions.money import MONEY_SUM_TYPE, WIDE_MONEY_SUM_TYPE, total
from starkeep.functions.text import normalize_text
from starkeep.operators.cubes import cube_with_distinct_count
from starkeep.operators.relational import lookup_join
from starkeep.operators.temporal import lookup_as_of
from starkeep.operators.views import get_current_members, star_join
from starkeep.plans.inputs import open_tables
from starkeep.retail import CUSTOMERS, PRODUCT_HISTORY, SALES, STORES
from starkeep.sources.warehouse import Snapshot


def join_sales_to_dimensions(
    snapshot: Snapshot, **columns: Sequence[Column | str]
) -> DataFrame:
    """Inner join sales to the dimension for each given role, adding the requested columns."""
    dimensions = {role: snapshot.read(SALES.dimensions[role].table) for role in columns}
    return star_join(snapshot.read(SALES.table), SALES, dimensions, **columns)


def get_sales_with_category(snapshot: Snapshot) -> DataFrame:
    """Return the sales that match a product, with the product's normalized `category`."""
    return join_sales_to_dimensions(
        snapshot, product=[normalize_text("category").alias("category")]
    )


def revenue_as_was_and_as_is(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by the customer's city at load time (as-was) and current city (as-is).

    Customers with no current version fall back to the as-was city, so both views have equal totals.
    """
    snapshot = open_tables(spark, data_dir)
    customers_df = snapshot.read("dim_customers").withColumn(
        "city", normalize_text("city")
    )
    current_df = get_current_members(customers_df, CUSTOMERS, "city").selectExpr(
        "customer_id", "city AS today"
    )
    version_totals_df = (
        snapshot.read("fact_sales")
        .groupBy("customer_sk")
        .agg(count("*").alias("sales"), F.sum("total_amount").alias("revenue"))
        .join(customers_df, "customer_sk")
    )
    city_by_view = {"as_was": col("city"), "as_is": coalesce("today", "city")}
    agg_exprs = (
        total(when(col("view") == view, col(measure)), data_type).alias(
            f"{measure}_{view}"
        )
        for measure, data_type in (("sales", "bigint"), ("revenue", MONEY_SUM_TYPE))
        for view in city_by_view
    )
    return (
        lookup_join(version_totals_df, current_df, ["customer_id"])
        .withColumns(city_by_view)
        .unpivot(["sales", "revenue"], list(city_by_view), "view", "city")
        .groupBy("city")
        .agg(*agg_exprs)
    )


def sales_price_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's charged amount with its value at sale-date and current list prices."""
    snapshot = open_tables(spark, data_dir)
    sales_df = snapshot.read("fact_sales").select(
        "product_id", "sale_date", "quantity", "total_amount"
    )
    history_df = snapshot.read("dim_product_history")
    priced_df = lookup_as_of(
        sales_df.dropna(), history_df, PRODUCT_HISTORY, "sale_date", ["price"]
    )
    list_amount = col("quantity") * col("price")
    product_totals_df = (
        priced_df.where(col("price").isNotNull())
        .groupBy("product_id")
        .agg(
            count("*").alias("sale_count"),
            total("total_amount", WIDE_MONEY_SUM_TYPE).alias("charged"),
            total(list_amount, WIDE_MONEY_SUM_TYPE).alias("at_sale_day_price"),
            total("quantity").alias("units"),
            count_if(col("total_amount") != list_amount).alias("mispriced_sales"),
        )
    )
    current_prices_df = (
        snapshot.read("dim_products").select("product_id", "price").dropna()
    )
    return product_totals_df.join(current_prices_df, "product_id").select(
        "product_id",
        "sale_count",
        "charged",
        "at_sale_day_price",
        (col("units") * col("price"))
        .cast(WIDE_MONEY_SUM_TYPE)
        .alias("at_todays_price"),
        "mispriced_sales",
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of sales totals and distinct customers by month, category and store city."""
    sales_df = join_sales_to_dimensions(
        open_tables(spark, data_dir),
        customer=["customer_id"],
        product=[normalize_text("category").alias("category")],
        store=[normalize_text("city").alias("store_city")],
    )
    sales_df = sales_df.where("sale_date IS NOT NULL").withColumn(
        "sale_month", month_start("sale_date")
    )
    measures = {
        "sale_count": (lit(1), "bigint"),
        "units": (col("quantity"), "bigint"),
        "revenue": (col("total_amount"), MONEY_SUM_TYPE),
    }
    cube_df = cube_with_distinct_count(
        sales_df, ("sale_month", "category", "store_city"), measures, "customer_id"
    )
    return cube_df.withColumnRenamed("members", "customers")


def top_products_by_store_city(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Return the `top` products by revenue for each store city and year.

    Spark limits each group to `top` rows before the window shuffle, so large cities cause no skew.
    """
    snapshot = open_tables(spark, data_dir)
    sales_df = join_sales_to_dimensions(
        snapshot, store=[normalize_text("city").alias("store_city")]
    )
    rank_window = Window.partitionBy("store_city", "sale_year").orderBy(
        desc("revenue"), "product_id"
    )
    return (
        sales_df.where(all_not_null(["sale_date", "total_amount"]))
        .groupBy("store_city", year("sale_date").alias("sale_year"), "product_id")
        .agg(
            total("total_amount", MONEY_SUM_TYPE).alias("revenue"),
            count("*").alias("sale_count"),
        )
        .join(snapshot.read("dim_products"), "product_id")
        .select(
            "store_city",
            "sale_year",
            row_number().over(rank_window).alias("revenue_rank"),
            "product_id",
            "product_name",
            "revenue",
            "sale_count",
        )
        .where(col("revenue_rank") <= top)
    )


def store_sales_across_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's monthly, cumulative and prior-year revenue across its SCD2 versions."""
    snapshot = open_tables(spark, data_dir)
    stores_df = snapshot.read("dim_stores")
    latest_name = max_by("store_name", struct(*STORES.version_order))
    store_names_df = stores_df.groupBy("store_id").agg(
        latest_name.alias("latest_store_name")
    )
    month_window = Window.partitionBy("store_id").orderBy(month_index("sale_month"))
    return (
        snapshot.read("fact_sales")
        .where(col("sale_date").isNotNull())
        .groupBy("store_sk", month_start("sale_date").alias("sale_month"))
        .agg(F.sum("total_amount").alias("revenue"))
        .join(stores_df, "store_sk")
        .groupBy("store_id", "sale_month")
        .agg(
            count("*").alias("versions_used"),
            total("revenue", WIDE_MONEY_SUM_TYPE).alias("revenue"),
        )
        .join(store_names_df, "store_id")
        .select(
            "store_id",
            "sale_month",
            "latest_store_name",
            "versions_used",
            "revenue",
            F.sum("revenue").over(month_window).alias("running_revenue"),
            F.max("revenue")
            .over(month_window.rangeBetween(-12, -12))
            .alias("revenue_year_before"),
        )
    )
