"""Retail warehouse definitions: standalone dimensions, the sales star schema and input tables."""

from __future__ import annotations

from dataclasses import replace

from starkeep.spec import (
    LOADED_AT,
    MONEY,
    TIMESTAMP,
    Columns,
    Compare,
    EndDate,
    Fact,
    Feed,
    OnFault,
    Type1Dimension,
    Type2Dimension,
    money,
    text,
)

# Standalone dimensions, loaded independently of the star schema.

AUDITED_PRODUCTS = Type1Dimension(
    table="dim_products",
    staging_table="stg_products",
    business_key={"product_id": "bigint"},
    surrogate_key="product_sk",
    attributes=(
        text("product_name", 100),
        text("category", 50),
        money("price", Compare.NULL_AS_ZERO),
        text("supplier", 100),
    ),
    audit=True,
    on_fault=OnFault.REFUSE,
)

CLEANED_PRODUCTS = replace(
    AUDITED_PRODUCTS, on_fault=OnFault.QUARANTINE, clean_text=True
)

AUDITED_CUSTOMERS = Type1Dimension(
    table="dim_current_customers",
    staging_table="stg_customers",
    business_key={"customer_id": "bigint"},
    surrogate_key="customer_sk",
    attributes=(text("full_name", 100), text("city", 50), text("email", 100)),
    audit=True,
)

CUSTOMER_HISTORY = Type2Dimension(
    table="dim_customer_history",
    staging_table="stg_customers",
    business_key={"customer_id": "bigint"},
    surrogate_key="customer_sk",
    attributes=AUDITED_CUSTOMERS.attributes,
    end_date=EndDate.INCLUSIVE,
)

PRODUCT_HISTORY = Type2Dimension(
    table="dim_product_history",
    staging_table="stg_products",
    business_key={"product_id": "bigint"},
    surrogate_key="version_sk",
    attributes=(
        text("product_name", 100),
        text("category", 50),
        text("brand", 50),
        money("price"),
    ),
    end_date=EndDate.INCLUSIVE,
)

# Sales star schema.

CUSTOMERS = Type2Dimension(
    table="dim_customers",
    staging_table="stg_customers",
    business_key={"customer_id": "bigint"},
    surrogate_key="customer_sk",
    attributes=(text("full_name", 100), text("city", 100), text("email", 100)),
)

PRODUCTS = Type1Dimension(
    table="dim_products",
    staging_table="stg_products",
    business_key={"product_id": "bigint"},
    surrogate_key="product_sk",
    attributes=(text("product_name", 100), text("category", 100), money("price")),
    audit=True,
    change_test=False,
)

STORES = Type2Dimension(
    table="dim_stores",
    staging_table="stg_stores",
    business_key={"store_id": "bigint"},
    surrogate_key="store_sk",
    attributes=(text("store_name", 100), text("city", 100)),
)

SALES = Fact(
    table="fact_sales",
    staging_table="stg_sales",
    surrogate_key="sale_id",
    dimensions={"customer": CUSTOMERS, "product": PRODUCTS, "store": STORES},
    priced_by="product",
)

# SQL view definitions by name; `{namespace}` is substituted when each view is created.

VIEWS = {
    "customer_versions": "SELECT * FROM {namespace}.dim_customers",
    "customer_status": """SELECT *, IF(is_current, 'Current', 'Historical') AS status
        FROM {namespace}.customer_versions""",
    "active_products": "SELECT * FROM {namespace}.dim_product_history WHERE is_current",
    "stg_products_clean": """SELECT product_id,
            nullif(trim(product_name), '') AS product_name,
            nullif(trim(category), '') AS category,
            nullif(trim(brand), '') AS brand,
            nullif(trim(supplier), '') AS supplier,
            price,
            loaded_at
        FROM {namespace}.stg_products""",
}

# File feeds.

# The strictest length limit that any loader declares for each staged text column.
STAGING_WIDTHS = {
    "stg_customers": CUSTOMER_HISTORY.widths,
    "stg_products": PRODUCT_HISTORY.widths | AUDITED_PRODUCTS.widths,
    "stg_stores": STORES.widths,
}

PRODUCT_FILES = Feed(
    name="products",
    staging_table="stg_products",
    fields={
        "product_id": "bigint",
        "product_name": "string",
        "category": "string",
        "brand": "string",
        "supplier": "string",
        "price": MONEY,
    },
    quoted=True,
    required=("product_id",),
    widths=STAGING_WIDTHS["stg_products"],
)

SALES_FILES = Feed(
    name="sales",
    staging_table="stg_sales",
    fields={**SALES.business_keys, "sale_date": "date", "quantity": "int"},
)

SALES_FROM_FILES = replace(SALES, carried={"file_name": "string"})

# Schemas of the input tables, each stored in the data directory as `<name>.parquet`.

TABLES: dict[str, Columns] = {
    "stg_customers": CUSTOMERS.staging_columns,
    "stg_products": {**PRODUCT_FILES.fields, LOADED_AT: TIMESTAMP},
    "stg_stores": STORES.staging_columns,
    "stg_sales": SALES.staging_columns,
    "dim_customers": CUSTOMERS.columns,
    "dim_products": AUDITED_PRODUCTS.columns,
    "dim_product_history": PRODUCT_HISTORY.columns,
    "dim_stores": STORES.columns,
    "fact_sales": {
        name: data_type
        for name, data_type in SALES.columns.items()
        if name != LOADED_AT
    },
    "fact_lineage": {"sale_id": "bigint", LOADED_AT: TIMESTAMP},
    "sales_corrections": {
        **SALES_FILES.fields,
        "replaces_load": TIMESTAMP,
        LOADED_AT: TIMESTAMP,
    },
    "customer_forms": CUSTOMERS.staging_columns,
    "customer_change_log": {
        "change_id": "bigint",
        **CUSTOMERS.member_columns,
        "is_deleted": "boolean",
        "changed_at": TIMESTAMP,
        LOADED_AT: TIMESTAMP,
    },
    "landed_lines": {
        "file_name": "string",
        "line_no": "int",
        "feed": "string",
        LOADED_AT: TIMESTAMP,
        "raw_text": "string",
    },
}
