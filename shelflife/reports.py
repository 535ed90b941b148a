"""Registry of the audits, reports and models that can run on a live warehouse, with their input layers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from shelflife import schemas
from shelflife.analytics import (
    audits,
    category_flows,
    category_prices,
    product_prices,
    sketches,
    turnover,
)
from shelflife.models import categories, forecast, prices, repricing, segments
from shelflife.operators import versions
from shelflife.schemas import PRODUCT
from shelflife.warehouse import Warehouse

_LAYERS = {
    "responses": lambda warehouse: warehouse.raw.responses.read_as(schemas.RESPONSE),
    "feed": lambda warehouse: warehouse.raw.dumps(),
    "staging": lambda warehouse: warehouse.staging.read(),
    "history": lambda warehouse: warehouse.history.read(),
    "open_versions": lambda warehouse: warehouse.history.read_open(),
    "daily_prices": lambda warehouse: warehouse.daily_prices.read(),
    "sketches": lambda warehouse: warehouse.id_sketches.read(),
}

REPORTS = {
    "payload_schema_drift": (audits.payload_fields, "responses"),
    "feed_quality_profile": (audits.feed_profile, "feed"),
    "dump_volume_check": (audits.category_volumes, "feed"),
    "daily_catalog_diff": (turnover.daily_differences, "feed"),
    "relisted_product_groups": (turnover.relisted_groups, "feed"),
    "category_price_index": (category_prices.price_index, "feed"),
    "category_mix_projection": (category_flows.projected_mix, "feed"),
    "approx_price_quantiles": (sketches.price_quantiles, "feed"),
    "approx_frequent_ids": (sketches.frequent_ids, "feed"),
    "approx_catalog_overlap": (sketches.catalog_overlap, "feed"),
    "predict_price_change": (repricing.predict_repricing, "feed"),
    "approx_distinct_products": (sketches.distinct_products_by_week, "sketches"),
    "stale_products": (turnover.stale_products, "staging", "feed"),
    "layer_reconciliation": (audits.reconcile, "staging", "open_versions"),
    "price_outliers": (product_prices.price_outliers, "staging"),
    "weighted_category_ratings": (category_prices.weighted_ratings, "staging"),
    "predict_category": (categories.predict_categories, "staging"),
    "predict_price": (prices.predict_prices, "staging"),
    "product_segments": (segments.segment_products, "staging"),
    "history_integrity_audit": (
        partial(versions.defects, dimension=PRODUCT),
        "history",
    ),
    "history_change_log": (partial(versions.change_log, dimension=PRODUCT), "history"),
    "backfill_daily_prices": (category_prices.daily_prices_from_history, "history"),
    "category_moves": (category_flows.monthly_moves, "history"),
    "time_weighted_prices": (product_prices.time_weighted_prices, "history"),
    "top_price_movers": (product_prices.top_movers, "history"),
    "price_cut_check": (product_prices.checked_price_cuts, "history"),
    "temporary_discounts": (product_prices.temporary_discounts, "history"),
    "price_lifetimes": (product_prices.price_lifetimes, "history"),
    "category_price_trend": (category_prices.price_trend, "daily_prices"),
    "category_month_rollup": (category_prices.month_rollup, "daily_prices"),
    "forecast_category_prices": (
        partial(forecast.forecast_mean_prices, held_out_days=0),
        "daily_prices",
    ),
}


def run_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Run the named report from :data:`REPORTS` without modifying the warehouse."""
    report_fn, *layers = REPORTS[name]
    return report_fn(*(_LAYERS[layer](warehouse) for layer in layers))
