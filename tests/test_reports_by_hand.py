"""Check the exact reports against hand-calculated results on a small warehouse."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from starkeep.plans.reports import customers, products, sales
from tests.awkward import write_tables
from tests.samples import T1
from tests.support import OPEN_END_DATE, collect_tuples

JAN, FEB, MAR, APR = (date(2024, month, 1) for month in (1, 2, 3, 4))
END_OF_JAN = date(2024, 1, 31)
END_OF_FEB = date(2024, 2, 29)
END_OF_MAR = date(2024, 3, 31)
NEXT_JAN = date(2025, 1, 1)

TABLES = {
    "dim_customers": [
        (1, 1, None, "Oslo", None, JAN, END_OF_FEB, False),
        (2, 1, None, "Bergen", None, END_OF_FEB, OPEN_END_DATE, True),
        (3, 2, None, "OSLO ", None, JAN, MAR, False),
        (4, 2, None, None, None, MAR, OPEN_END_DATE, None),
    ],
    "dim_stores": [
        (1, 1, "Old", "Oslo", JAN, JAN, False),
        (2, 1, "New", "oslo ", JAN, OPEN_END_DATE, True),
    ],
    "dim_products": [
        (1, 1, "Pan", "Home", Decimal(30), None, T1, T1),
        (2, 2, "Pot", None, None, None, T1, T1),
    ],
    "dim_product_history": [
        (1, 1, "Pan", "Home", None, Decimal(10), JAN, FEB, False),
        (2, 1, "PAN ", "Home", "", Decimal(20), FEB, END_OF_MAR, False),
        (3, 1, "Pan", "Cook", None, None, APR, APR, False),
        (4, 1, "Pan", "Cook", None, None, APR, OPEN_END_DATE, True),
        (5, 2, "Pot", None, None, Decimal(1), None, OPEN_END_DATE, True),
    ],
    "fact_sales": [
        (1, 1, 1, 1, END_OF_JAN, 2, Decimal(20)),
        (2, 2, 1, 2, FEB, 1, Decimal(10)),
        (3, 3, 1, 2, END_OF_FEB, -1, Decimal(-20)),
        (4, 2, 2, 2, JAN, None, Decimal(10)),
        (5, 4, 2, 2, NEXT_JAN, 3, None),
        (6, None, 1, 9, None, 5, Decimal(50)),
    ],
}

EXPECTED = {
    sales.revenue_as_was_and_as_is: [
        ("", 1, 1, 0, 0),
        ("bergen", 2, 3, 20, 40),
        ("oslo", 2, 1, 0, -20),
    ],
    sales.sales_price_variance: [(1, 3, 10, 20, 60, 1)],
    sales.top_products_by_store_city: [
        ("oslo", 2024, 1, 1, "Pan", 10, 3),
        ("oslo", 2024, 2, 2, "Pot", 10, 1),
    ],
    sales.store_sales_across_versions: [
        (1, JAN, "New", 2, 30, 30, None),
        (1, FEB, "New", 1, -10, 20, None),
        (1, NEXT_JAN, "New", 1, 0, 20, 30),
    ],
    products.price_change_impact: [
        (2, 1, FEB, 10, 20, 2, 1),
        (3, 1, APR, 20, None, 0, 0),
    ],
    products.time_weighted_prices: [
        (1, JAN, 91, pytest.approx((31 * 10 + 60 * 20) / 91), 10, 20)
    ],
    products.version_churn_by_attribute: [
        (JAN, 1, 1, 0, 0, 0, 0, 0),
        (FEB, 1, 0, 0, 0, 0, 1, 0),
        (APR, 2, 0, 0, 1, 0, 1, 1),
    ],
    customers.customer_city_moves: [("oslo", "bergen", 1, 1, END_OF_FEB, END_OF_FEB)],
    customers.month_end_customer_counts: [
        (END_OF_JAN, "oslo", 2, 2),
        (END_OF_FEB, "bergen", 1, 1),
        (END_OF_FEB, "oslo", 1, 0),
        (END_OF_MAR, "", 1, 1),
        (END_OF_MAR, "bergen", 1, 0),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("tiny"), TABLES)


@pytest.mark.parametrize("report", EXPECTED)
def test_report(spark, data_dir, report):
    assert collect_tuples(report(spark, data_dir)) == EXPECTED[report]


def test_cube_distinguishes_missing_category_from_grand_total(spark, data_dir):
    cube_df = sales.sales_cube(spark, data_dir).where(
        "sale_month IS NULL AND store_city IS NULL"
    )
    assert collect_tuples(cube_df.drop("sale_month", "store_city")) == [
        (None, 5, 5, 20, 2),
        ("", 2, 3, 10, 2),
        ("home", 3, 2, 10, 2),
    ]
