"""Tests for approximate and ML plans, validated against exact results or held-out data."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from starkeep.learning.categories import predict_labels
from starkeep.learning.demand import forecast_daily
from starkeep.learning.matching import match_new_records
from starkeep.operators.staging import get_latest_members
from starkeep.operators.views import get_current_members
from starkeep.plans.inputs import read_table, open_working_warehouse
from starkeep.plans.insights import models
from starkeep.plans.insights.duplicates import (
    customer_form_resolution,
    learned_customer_matching,
)
from starkeep.plans.reports.estimates import (
    approx_amount_quantiles,
    approx_distinct_buyers,
)
from starkeep.retail import CUSTOMERS
from tests.awkward import write_tables
from tests.support import (
    OPEN_END_DATE,
    STRESS_SETTINGS,
    configured,
    connect_duckdb,
    table,
    collect_tuples,
)

PLANS_WITHOUT_SQL = (
    approx_amount_quantiles,
    approx_distinct_buyers,
    customer_form_resolution,
    learned_customer_matching,
    models.learned_category_fill,
    models.learned_customer_lapse,
    models.learned_customer_segments,
    models.learned_demand_forecast,
)


@pytest.fixture
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_query(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).execute(sql).fetchall()


def test_approx_distinct_buyers_are_within_five_percent(spark, data_dir):
    exact = run_query(
        data_dir,
        """SELECT store_id, date_trunc('month', sale_date)::DATE AS month,
            count(*), count(DISTINCT customer_id)
        FROM fact_sales JOIN dim_customers USING (customer_sk) JOIN dim_stores USING (store_sk)
        WHERE sale_date IS NOT NULL GROUP BY CUBE (store_id, month)""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_tuples(approx_distinct_buyers(spark, data_dir))
    }

    assert len(estimates) == len(exact)
    for store, month, sales, buyers in exact:
        assert estimates[store, month] == (
            sales,
            pytest.approx(buyers, rel=0.05, abs=2),
        )


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    sql = """SELECT lower(rtrim(coalesce(category, ''), ' ')), list_sort(list(total_amount))
        FROM fact_sales JOIN dim_products USING (product_id)
        WHERE total_amount IS NOT NULL GROUP BY 1"""
    exact = dict(run_query(data_dir, sql))
    estimates = collect_tuples(approx_amount_quantiles(spark, data_dir))

    assert [row[0] for row in estimates] == sorted(exact)
    for category, count, min_amount, *quantiles, max_amount in estimates:
        amounts = exact[category]
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for fraction, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert estimate in amounts
            assert bisect_left(amounts, estimate) <= (fraction + 0.002) * count + 1
            assert bisect_right(amounts, estimate) >= (fraction - 0.002) * count - 1


def test_category_prediction_accuracy_on_held_out_products(spark, sample_dir):
    rows = models.learned_category_fill(spark, sample_dir).collect()
    is_correct = [
        row.label == row.predicted_category for row in rows if row.data_split == "test"
    ]

    assert len(is_correct) >= 50 and np.mean(is_correct) >= 0.6
    train_labels = {row.label for row in rows if row.data_split == "train"}
    assert {row.predicted_category for row in rows} <= train_labels


def test_out_of_vocabulary_name_gets_most_frequent_label(spark):
    columns = {"id": "int", "name": "string", "label": "string"}
    train_rows = [(1, "Red pan", "kitchen"), (2, "Red ball", "toys"), (3, None, "toys")]
    rows = [
        (4, "PAN, blue", None),
        (5, None, None),
        (6, "🌿", None),
        (7, "ball", "kitchen"),
    ]
    predictions = predict_labels(
        table(spark, columns, rows),
        table(spark, columns, train_rows),
        "id",
        "name",
        "label",
    )
    expected = [(4, "kitchen"), (5, "toys"), (6, "toys"), (7, "toys")]
    assert collect_tuples(predictions, "id", "prediction") == expected


def test_forecast_beats_category_mean_baseline_on_held_out_days(spark, sample_dir):
    sql = """WITH sales AS (
            SELECT lower(rtrim(coalesce(category, ''), ' ')) AS name, sale_date,
                max(sale_date) OVER () - 27 AS test_from, min(sale_date) OVER () AS first_day
            FROM fact_sales JOIN dim_products USING (product_id))
        SELECT name, count(*) / max(test_from - first_day)
        FROM sales WHERE sale_date < test_from GROUP BY name"""
    means = dict(run_query(sample_dir, sql))
    rows = collect_tuples(models.learned_demand_forecast(spark, sample_dir))

    assert len(rows) == 28 * len(means)
    squared_error = sum((actual - forecast) ** 2 for _, _, actual, forecast in rows)
    assert squared_error <= 0.8 * sum(
        (actual - means[name]) ** 2 for name, _, actual, _ in rows
    )


def test_forecast_captures_weekly_seasonality_and_ignores_future_data(spark):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(364)]
    sales = [("weekend", day, 70) for day in days if day.weekday() == 5]
    sales.append(("future", days[-1] + timedelta(1), 10**6))
    daily_sales = table(
        spark, {"series": "string", "day": "date", "sales": "bigint"}, sales
    )

    forecast = collect_tuples(
        forecast_daily(daily_sales, "series", days[0], days[-1], 7)
    )
    assert [row[2] for row in forecast] == pytest.approx([0, 0, 0, 0, 0, 70, 0], abs=2)


def test_lapse_scores_rank_lapsed_customers_higher_without_data_leakage(
    spark, sample_dir
):
    rows = collect_tuples(models.learned_customer_lapse(spark, sample_dir))
    lapsed, retained = (
        np.array([row[3] for row in rows if row[2] == label]) for label in (True, False)
    )
    assert (np.sign(lapsed[:, None] - retained).mean() + 1) / 2 >= 0.75

    # Some pre-cutoff sales reference later customer versions, so write without foreign keys.
    pre_cutoff_warehouse = open_working_warehouse(spark, sample_dir)
    with pre_cutoff_warehouse.begin() as txn:
        for name, date_column in {
            "fact_sales": "sale_date",
            "dim_customers": "start_date",
        }.items():
            pre_cutoff_df = read_table(spark, sample_dir, name).where(
                f"{date_column} < '2025-04-01'"
            )
            txn.replace(name, pre_cutoff_df.repartition(3))
    rescored = models.learned_customer_lapse(spark, pre_cutoff_warehouse.location)
    scores = {row[0]: row[3] for row in rows}
    assert (
        dict(collect_tuples(rescored, "customer_id", "lapse_score")).items()
        <= scores.items()
    )


def test_lapse_labels_match_sql(spark, data_dir):
    sql = """SELECT customer_id, count(*) FILTER (sale_date < '2025-04-01') AS prior,
            count(*) FILTER (sale_date BETWEEN '2025-04-01' AND '2025-06-30') = 0
        FROM fact_sales JOIN dim_customers USING (customer_sk)
        GROUP BY 1 HAVING prior > 0 ORDER BY 1"""
    rows = collect_tuples(models.learned_customer_lapse(spark, data_dir))

    assert [row[:3] for row in rows] == run_query(data_dir, sql)
    assert all(0 <= row[3] <= 1 for row in rows)


def test_segments_have_low_variance_and_do_not_depend_on_partitioning(spark, data_dir):
    sql = """SELECT customer_id, max(max(sale_date)) OVER () - max(sale_date), count(*),
            greatest(sum(total_amount), 0)
        FROM fact_sales JOIN dim_customers USING (customer_sk)
        WHERE sale_date IS NOT NULL GROUP BY 1 ORDER BY 1"""
    rows = collect_tuples(models.learned_customer_segments(spark, data_dir))
    assert [row[:4] for row in rows] == run_query(data_dir, sql)

    features = np.log1p(np.array([row[1:4] for row in rows], dtype=float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row[4] for row in rows])
    clusters = [features[segments == segment] for segment in range(1, 6)]
    inertia = sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)
    assert set(segments) == {1, 2, 3, 4, 5}
    assert inertia <= 0.3 * (features**2).sum()
    with configured(spark, STRESS_SETTINGS):
        assert collect_tuples(models.learned_customer_segments(spark, data_dir)) == rows


def test_matching_links_duplicate_customers_but_not_new_customers(spark, sample_dir):
    versions = read_table(spark, sample_dir, "dim_customers")
    staged = get_latest_members(
        read_table(spark, sample_dir, "stg_customers"), CUSTOMERS.keys
    )
    attribute_names = CUSTOMERS.attribute_names
    customers = collect_tuples(
        get_current_members(versions, CUSTOMERS, *attribute_names).drop("customer_sk")
    )
    complete_rows = [
        row for row in customers if all(value and value.strip() for value in row[1:])
    ]

    # Synthetic duplicate registrations: a typo, a different city, or a different email domain.
    perturbations = (
        lambda name, city, email: (name[:-1] + "#", city, email),
        lambda name, city, email: (name.upper(), "Elsewhere", email),
        lambda name, city, email: (
            name,
            city,
            email.partition("@")[0] + "@other.example",
        ),
    )
    duplicates = [
        (-key, *perturbations[i % 3](*values))
        for i, (key, *values) in enumerate(random.Random(0).sample(complete_rows, 150))
    ]
    records = staged.select(*CUSTOMERS.member_columns)
    records = records.union(table(spark, CUSTOMERS.member_columns, duplicates))
    result = match_new_records(records, versions, "customer_id")
    accepted_match = when(col("match_score") >= 0.5, col("matched_customer_id"))
    matches = dict(result.select("customer_id", accepted_match).collect())

    assert np.mean([matches[key] == -key for key, *_ in duplicates]) >= 0.9
    assert np.mean([match is None for key, match in matches.items() if key > 0]) >= 0.98


@pytest.mark.parametrize("own_id", [1, 5])
def test_match_score_is_independent_of_ids_and_downweights_common_values(spark, own_id):
    # All names and addresses are synthetic test data.
    existing_rows = [
        (own_id, "Ana Bell", "Oslo", "ana@example.com"),
        (2, "Ana Bell", "Oslo", None),
    ]
    existing_rows += [
        (9, "Ana Bell", "Oslo", None),
        *((20 + i, None, None, f"jo@{i}.example") for i in range(11)),
    ]
    new_rows = [
        (100, "BELL, ana", "Oslo", "ana@example.com"),
        (101, None, None, "jo@other.example"),
    ]
    records, versions = (
        table(spark, CUSTOMERS.member_columns, rows)
        for rows in (new_rows, existing_rows)
    )

    assert collect_tuples(match_new_records(records, versions, "customer_id")) == [
        (100, own_id, "same", "same", "same", 1, pytest.approx(4 / 5)),
        (101, 20, "different", "different", "similar", 11, pytest.approx(1 / 290)),
    ]


def test_form_resolution_does_not_duplicate_existing_customers(
    spark, sample_dir, warehouse
):
    resolved = customer_form_resolution(spark, sample_dir, warehouse.location).collect()
    merged = {
        row.customer_id: row.resolved_customer_id
        for row in resolved
        if row[0] != row[-1]
    }
    existing_ids = {
        key for (key,) in run_query(sample_dir, "SELECT customer_id FROM dim_customers")
    }

    assert merged and len(set(merged.values()) & existing_ids) == len(merged)
    assert not merged.keys() & {
        key for (key,) in collect_tuples(warehouse.read("dim_customers"), "customer_id")
    }


def test_matching_returns_one_row_per_new_id_on_edge_case_data(spark, awkward_dir):
    sql = """SELECT DISTINCT customer_id FROM stg_customers ANTI JOIN dim_customers
        USING (customer_id) WHERE customer_id IS NOT NULL ORDER BY 1"""
    rows = sorted(learned_customer_matching(spark, awkward_dir).collect())

    assert [row[:1] for row in rows] == run_query(awkward_dir, sql)
    assert all(0 <= row.match_score <= 1 for row in rows)


@pytest.mark.parametrize("plan", PLANS_WITHOUT_SQL)
def test_empty_input_returns_no_rows(spark, empty_dir, plan):
    assert plan(spark, empty_dir).collect() == []


def test_models_handle_single_sale(spark, tmp_path):
    day = date(2025, 3, 1)
    created_at = datetime(2025, 2, 1)
    tables = {
        "dim_customers": [(1, 5, None, None, None, day, OPEN_END_DATE, True)],
        "dim_products": [(2, 2, None, "Toys", None, None, created_at, created_at)],
        "fact_sales": [(1, 1, 2, None, day, None, None)],
    }
    data_dir = write_tables(tmp_path, tables)

    assert collect_tuples(models.learned_category_fill(spark, data_dir)) == [
        (2, "test", "toys", None)
    ]
    assert collect_tuples(models.learned_customer_lapse(spark, data_dir)) == [
        (5, 1, True, 0.5)
    ]
    assert collect_tuples(models.learned_customer_segments(spark, data_dir)) == [
        (5, 0, 1, 0, 1)
    ]
    assert collect_tuples(models.learned_demand_forecast(spark, data_dir)) == []
