"""Retail queries against DuckDB over the same tables, on regular and odd data."""

from __future__ import annotations

import pytest

from ledgerline import runs
from ledgerline.plans import retail
from tests.oracle import assert_same

CASES = [
    ("customer_product_totals", retail.CUSTOMER_PRODUCT_TOTALS_SQL),
    ("favorite_by_quantity", retail.FAVORITE_BY_QUANTITY_SQL),
    ("favorite_by_spend", retail.FAVORITE_BY_SPEND_SQL),
    ("favorite_names", retail.FAVORITE_NAMES_SQL),
    ("product_units_delivered", retail.PRODUCT_UNITS_DELIVERED_SQL),
    ("customer_spend_totals", retail.CUSTOMER_SPEND_TOTALS_SQL),
    ("spend_rank_global", retail.SPEND_RANK_GLOBAL_SQL),
    ("top_buyers_per_product", retail.TOP_BUYERS_PER_PRODUCT_SQL),
    ("favorite_product_popularity", retail.FAVORITE_PRODUCT_POPULARITY_SQL),
    ("favorite_quantity_vs_spend", retail.FAVORITE_QUANTITY_VS_SPEND_SQL),
    ("shoppers_without_favorite", retail.SHOPPERS_WITHOUT_FAVORITE_SQL),
    ("order_status_counts", retail.ORDER_STATUS_COUNTS_SQL),
    ("catalog_never_delivered", retail.CATALOG_NEVER_DELIVERED_SQL),
    ("oversold_products", retail.OVERSOLD_PRODUCTS_SQL),
    ("monthly_favorite_by_quantity", retail.MONTHLY_FAVORITE_BY_QUANTITY_SQL),
    ("inactive_shopper_demand", retail.INACTIVE_SHOPPER_DEMAND_SQL),
    ("orders_before_join", retail.ORDERS_BEFORE_JOIN_SQL),
    ("duplicate_order_lines", retail.DUPLICATE_ORDER_LINES_SQL),
    ("customer_order_span", retail.CUSTOMER_ORDER_SPAN_SQL),
    ("repeat_product_buyers", retail.REPEAT_PRODUCT_BUYERS_SQL),
    ("top_products_per_customer", retail.TOP_PRODUCTS_PER_CUSTOMER_SQL),
    ("delivered_status_variants", retail.DELIVERED_STATUS_VARIANTS_SQL),
    ("shopper_status_normalised", retail.SHOPPER_STATUS_NORMALISED_SQL),
    ("customer_retention", retail.CUSTOMER_RETENTION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(runs, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(runs, name)(spark, odd), odd, sql)
