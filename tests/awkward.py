"""Generate a small retail dataset with a high rate of edge cases and invalid data.

All names, addresses and corrupted lines are synthetic.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from starkeep.retail import PRODUCT_FILES, SALES_FILES, TABLES
from tests.support import OPEN_END_DATE, make_arrow_table

ORDER_TABLES = {
    "nation": {"n_nationkey": "int", "n_name": "string"},
    "customer": {"c_custkey": "bigint", "c_name": "string", "c_nationkey": "int"},
    "supplier": {"s_suppkey": "bigint", "s_name": "string", "s_nationkey": "int"},
    "part": {
        "p_partkey": "bigint",
        "p_name": "string",
        "p_type": "string",
        "p_retailprice": "double",
    },
    "orders": {
        "o_orderkey": "bigint",
        "o_custkey": "bigint",
        "o_orderdate": "timestamp_ntz",
    },
    "lineitem": {
        "l_orderkey": "bigint",
        "l_partkey": "bigint",
        "l_suppkey": "bigint",
        "l_linenumber": "int",
        "l_quantity": "double",
        "l_discount": "double",
        "l_tax": "double",
        "l_shipdate": "timestamp_ntz",
    },
}

# The second batch is exactly 30 days after the first, and the third is on the second's date.
BATCHES = (
    datetime(2025, 8, 2),
    datetime(2025, 9, 1),
    datetime(2025, 9, 1, 23, 59, 59, 999999),
)

TEXTS = (
    *(
        "Ana Bell",
        "ANA BELL",
        "ana bell  ",
        " Ana Bell",
        "Ana Bel",
        "Ana Bäll",
        "Ana Blel",
    ),
    *(
        "Жанна",
        "ЖАННА",
        "Zoë",
        "Zoe\N{COMBINING DIAERESIS}",
        "\tAna",
        "Ana\N{NO-BREAK SPACE}",
    ),
    *("🌿", "🌿🌿", "", "  ", None),
)
LONG_TEXTS = ("🌿" * 50, "x" * 51, "x" * 100, "x" * 100 + " ")
PRICES = (None, *map(Decimal, ("0", "0.01", "1.50", "1.50", "19.99", "-3", "50000000")))
QUANTITIES = (None, 0, 1, 1, 2, 3, 7, -1, -2, 2**31 - 1)
DAYS = (
    *(date(2023, 1, 1), date(2023, 12, 31), date(2024, 2, 29), date(2024, 3, 28)),
    *(date(2024, 6, 3), date(2024, 6, 30), date(2024, 7, 1), date(2024, 7, 28)),
    *(date(2024, 12, 31), date(2025, 1, 1), date(2025, 3, 31), date(2025, 4, 1)),
    *(date(2025, 6, 30), date(2025, 9, 20)),
)
FLOATS = (None, 0.0, 0.05, 0.05, 2.675, -7.9, 3e9, 1e12, float("nan"), float("inf"))

INTEGER_FIELDS = (
    "7",
    " 007 ",
    "-3",
    "",
    " ",
    "+1",
    "1.0",
    "\t1",
    "٣",
    "2147483648",
    "9" * 19,
)
PRICE_FIELDS = (
    "1.005",
    " -1.005 ",
    "",
    " ",
    "5.",
    ".5",
    "1e3",
    '"2"',
    "99999999.995",
    "0" * 50,
)
DATE_FIELDS = (
    *(
        "2025-11-02",
        " 2024-02-29 23:59:59 ",
        "2025-02-29",
        "2025-11-02 24:00:00",
        "2025-1-2",
    ),
    *(
        "2025-11-02T10:00:00",
        "0001-01-01",
        "0000-01-01",
        "1582-10-10",
        '"2025-11-02"',
        "",
    ),
)
TEXT_FIELDS = (
    " Pan ",
    '"a,""b"""',
    '""',
    '""""',
    "",
    'a"b',
    '"open',
    ' "a"',
    '"a"b',
    "🌿" * 51,
)


def write_tables(directory: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every table to `directory` as Parquet; tables missing from `tables` are empty."""
    directory.mkdir(exist_ok=True)
    for name, columns in (TABLES | ORDER_TABLES).items():
        pq.write_table(
            make_arrow_table(columns, tables.get(name, ())),
            directory / f"{name}.parquet",
        )
    return str(directory)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = _RandomDataGenerator(seed)
    customers = rng.history(120, rng.texts, 3)
    stores = rng.history(80, rng.texts, 2)
    products = [
        (
            key,
            3 * key + 9,
            name,
            category,
            price,
            supplier,
            *sorted([rng.time(), rng.time()]),
        )
        for key in range(-1, 22)
        for name, category, supplier, price in [rng.product(3)]
    ]
    changes = [
        (
            change_id,
            rng.key(),
            *([None] * 3 if is_deleted else rng.texts(3)),
            is_deleted,
            rng.time(),
        )
        for change_id in rng.sample(range(999), 150)
        for is_deleted in [rng.random() < 0.25]
    ]
    sales = [
        (
            rng.rarely([None, -999], rng.choice(customers)[0]),
            rng.rarely([None], rng.key()),
            rng.rarely([None, -999], rng.choice(stores)[0]),
            rng.sale_day(),
            rng.choice(QUANTITIES),
            rng.choice(PRICES),
        )
        for _ in range(500)
    ]
    valid_products = [(key, *rng.product(4), BATCHES[1]) for key in range(10, 34)]
    tables = {
        "dim_customers": customers,
        "dim_stores": stores,
        "dim_product_history": rng.history(120, rng.product, 3),
        "dim_products": products,
        "fact_sales": [(3 * i, *sale) for i, sale in enumerate(rng.repeated(sales))],
        "customer_change_log": rng.repeated(
            [(*row, rng.choice(BATCHES)) for row in changes]
        ),
        "stg_customers": rng.staged(rng.texts, 3, BATCHES),
        "stg_products": rng.staged(rng.product, 4, BATCHES[::2]) + valid_products,
        "stg_stores": [
            row for row in rng.staged(rng.texts, 2, BATCHES) if row[0] is not None
        ],
        "stg_sales": rng.repeated([rng.staged_sale() for _ in range(400)]),
        "landed_lines": rng.landed_lines(),
        **rng.order_system(),
    }
    return tables | rng.load_records(tables["fact_sales"])


class _RandomDataGenerator(random.Random):
    def rarely(
        self, edge_cases: Sequence, default: object, probability: float = 0.08
    ) -> object:
        return self.choice(edge_cases) if self.random() < probability else default

    def repeated(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows[: len(rows) // 10 + 1], k=len(rows) // 4)
        return self.sample(rows, len(rows))

    def key(self, upper_bound: int = 26) -> int:
        """Return a skewed business key: a third of the values are the same hot key."""
        return self.rarely(
            [7], self.rarely([2**40], self.randrange(-1, upper_bound), 0.03), 1 / 3
        )

    def day(self) -> date | None:
        return self.rarely([None], self.choice(DAYS))

    def sale_day(self) -> date | None:
        return self.rarely(
            [date(1500, 1, 1), date(2024, 5, 17), date(2031, 1, 1)], self.day()
        )

    def time(self) -> datetime:
        midnight = datetime.fromordinal(self.choice(DAYS).toordinal())
        return midnight + self.choice(
            [timedelta(0), timedelta(days=1, microseconds=-1)]
        )

    def texts(self, count: int) -> list[str | None]:
        """Return mostly case and whitespace variants of one value, so unchanged rows are common."""
        return [self.rarely(TEXTS, self.choice(TEXTS[:3]), 0.3) for _ in range(count)]

    def product(self, num_texts: int) -> list:
        return [*self.texts(num_texts), self.rarely(PRICES, Decimal("1.50"), 0.5)]

    def history(self, num_rows: int, make_attributes, num_texts: int) -> list[tuple]:
        return [
            (
                key,
                self.key(),
                *make_attributes(num_texts),
                self.day(),
                self.rarely([OPEN_END_DATE], self.day(), 0.35),
                self.choice([True, True, False, False, None]),
            )
            for key in self.sample(range(1, 999), num_rows)
        ]

    def staged(
        self, make_attributes, num_texts: int, batches: Sequence[datetime]
    ) -> list[tuple]:
        rows = []
        for _ in range(45 * len(batches)):
            values = make_attributes(num_texts)
            index = self.randrange(num_texts)
            values[index] = self.rarely(LONG_TEXTS, values[index], 0.15)
            rows.append(
                (self.rarely([None], self.key(34)), *values, self.choice(batches))
            )
        return self.repeated(rows)

    def staged_sale(self) -> tuple:
        keys = (
            self.rarely([None], self.key(upper_bound), 0.04)
            for upper_bound in (36, 28, 30)
        )
        return (*keys, self.sale_day(), self.choice(QUANTITIES), self.choice(BATCHES))

    def load_records(self, facts: list[tuple]) -> dict[str, list[tuple]]:
        """Generate lineage and corrections. One load runs three times; another is partly rerun."""
        load_times = [datetime(2025, month, 1, 20) for month in range(1, 9)]
        lineage = [(row[0], self.choice(load_times[:5])) for row in facts[20:]]
        first_load, second_load = (
            [row for row in facts if (row[0], ts) in lineage] for ts in load_times[:2]
        )
        facts = list(facts)
        for rows, loaded_at in zip(
            (first_load, first_load, second_load[1:]), load_times[5:], strict=True
        ):
            for row in rows:
                facts.append((3 * len(facts), *row[1:]))
                lineage.append((facts[-1][0], loaded_at))
        corrected_loads = {
            BATCHES[0]: load_times[1:3],
            BATCHES[1]: [load_times[2], BATCHES[0]],
            BATCHES[2]: load_times[2:4],
        }
        sales = (self.staged_sale() for _ in range(150))
        return {
            "fact_sales": facts,
            "fact_lineage": [*lineage, (-1, load_times[0]), (-2, BATCHES[0])],
            "sales_corrections": self.repeated(
                [
                    (*sale[:-1], self.choice(corrected_loads[sale[-1]]), sale[-1])
                    for sale in sales
                ]
            ),
            "customer_forms": self.staged(self.texts, 3, BATCHES),
        }

    def landed_lines(self) -> list[tuple]:
        layouts = {
            SALES_FILES.name: [*[INTEGER_FIELDS] * 3, DATE_FIELDS, INTEGER_FIELDS],
            PRODUCT_FILES.name: [INTEGER_FIELDS, *[TEXT_FIELDS] * 4, PRICE_FIELDS],
        }
        rows = []
        for feed in (SALES_FILES, PRODUCT_FILES):
            for file_name in (
                "007",
                f"{feed.name} 50%.csv",
                f"a/b={feed.name}",
                f"_{feed.name}",
            ):
                lines = ["\ufeff" + feed.header, "", " ", feed.header, "1,2\r3"]
                for _ in range(60):
                    fields = (
                        self.rarely(values, values[0], 0.3)
                        for values in layouts[feed.name]
                    )
                    line = ",".join(fields)
                    lines.append(self.rarely([line + ",", line[:6]], line))
                loaded_at, offset = self.choice(BATCHES), len(rows)
                rows += [
                    (file_name, line_number, feed.name, loaded_at, line)
                    for line_number, line in enumerate(lines, start=offset + 1)
                ]
        return rows

    def order_system(self) -> dict[str, list[tuple]]:
        def make_party_rows() -> list[tuple]:
            names = TEXTS + LONG_TEXTS
            return [
                (key, self.choice(names), self.choice([0, 1, 9, None]))
                for key in range(9)
            ]

        def random_fk(upper_bound: int = 10) -> int | None:
            return self.rarely([None], self.key(upper_bound))

        def random_timestamp() -> datetime | None:
            return self.rarely([None], self.time())

        line_items = [
            (
                self.key(),
                random_fk(),
                random_fk(2),
                random_fk(3) and 1,
                *self.choices(FLOATS, k=3),
                random_timestamp(),
            )
            for _ in range(400)
        ]
        return {
            "nation": [(0, "NORTH"), (1, "SOUTH")],
            "customer": make_party_rows(),
            "supplier": make_party_rows(),
            "part": [
                (key, *self.texts(2), price) for key, price in enumerate(FLOATS[::-1])
            ],
            "orders": [(key, random_fk(), random_timestamp()) for key in range(24)],
            "lineitem": self.repeated(line_items),
        }
