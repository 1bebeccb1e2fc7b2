"""Approximate metrics from sketches and hashes. They scan every row but shuffle little data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    max_by,
    percentile_approx,
    xxhash64,
)

from starkeep.functions.compare import any_of, state
from starkeep.functions.dates import month_start
from starkeep.operators.relational import lookup_join
from starkeep.operators.views import get_current_rows
from starkeep.plans.inputs import open_tables, read_table
from starkeep.plans.reports.sales import (
    get_sales_with_category,
    join_sales_to_dimensions,
)
from starkeep.retail import CUSTOMERS, SALES
from starkeep.spec import LOADED_AT

# 2 ** 14 registers give a standard error of about 0.8%.
HLL_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per store and month, merging the HLL sketches for subtotals."""
    sales = join_sales_to_dimensions(
        open_tables(spark, data_dir), customer=["customer_id"], store=["store_id"]
    )
    buyer_sketch = hll_sketch_agg("customer_id", HLL_REGISTER_BITS)
    return (
        sales.where(col("sale_date").isNotNull())
        .groupBy("store_id", month_start("sale_date").alias("sale_month"))
        .agg(count("*").alias("sales"), buyer_sketch.alias("sketch"))
        .cube("store_id", "sale_month")
        .agg(
            F.sum("sales").alias("sale_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
        )
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sale amount quantiles per category, as thresholds for validating new loads."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "total_amount", list(probabilities.values()), QUANTILE_ACCURACY
    )
    return (
        get_sales_with_category(open_tables(spark, data_dir))
        .where(col("total_amount").isNotNull())
        .groupBy("category")
        .agg(
            count("*").alias("sale_count"),
            F.min("total_amount").alias("min_amount"),
            *(quantiles[i].alias(name) for i, name in enumerate(probabilities)),
            F.max("total_amount").alias("max_amount"),
        )
    )


def approx_hot_keys(spark: SparkSession, data_dir: str, percent: int = 1) -> DataFrame:
    """Find the customer, product and store keys that each appear in at least `percent`% of facts.

    A frequent-items sketch yields a few hundred candidates with no false negatives, and a second
    pass counts only those. Neither pass shuffles the long tail of infrequent keys.
    """
    key_columns = list(SALES.foreign_keys)
    facts = read_table(spark, data_dir, SALES.table).select(*key_columns)
    frequent_items = facts.freqItems(key_columns, support=percent / 200).first()
    is_candidate = any_of(
        (col("column_name") == name) & col("key_value").isin(values)
        for name, values in zip(key_columns, frequent_items, strict=True)
    )
    return (
        facts.unpivot([], key_columns, "column_name", "key_value")
        .where(is_candidate)
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("estimated_rows"))
        .where(col("estimated_rows") * 100 >= facts.agg(count("*")).scalar() * percent)
    )


def approx_change_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of new and changed rows per customer batch, to catch a broken feed early.

    Rows are compared by a 64-bit hash, so no text columns are shuffled. A change is missed only
    on a hash collision.
    """
    tables = open_tables(spark, data_dir)
    row_hash = xxhash64(state(CUSTOMERS.attributes))
    stored = (
        get_current_rows(tables.read("dim_customers"))
        .groupBy("customer_id")
        .agg(max_by(row_hash, "customer_sk").alias("stored"))
    )
    staged = tables.read("stg_customers").where(col("customer_id").isNotNull())
    staged = staged.select(LOADED_AT, "customer_id", row_hash.alias("staged"))
    return (
        lookup_join(staged, stored, ["customer_id"])
        .groupBy(LOADED_AT)
        .agg(
            count("*").alias("staged_rows"),
            (count_if(col("stored").isNull()) / count("*")).alias("new_share"),
            (count_if(col("stored") != col("staged")) / count("*")).alias(
                "changed_share"
            ),
        )
    )
