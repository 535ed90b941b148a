"""Bootstrap a warehouse from exported tables so that the daily jobs continue from the existing history."""

from __future__ import annotations

from collections.abc import Sequence

from shelflife.plans.ingest import import_dumps
from shelflife.session import run_in_parallel
from shelflife.sources.datasets import read_dataset
from shelflife.warehouse import Warehouse

_TABLES = {
    "stg_products": lambda warehouse: warehouse.staging,
    "product_history": lambda warehouse: warehouse.history,
    "price_daily_agg": lambda warehouse: warehouse.daily_prices,
}
DATASETS = ("raw_products", *_TABLES)


def restore(
    warehouse: Warehouse, data_dir: str, datasets: Sequence[str] = DATASETS
) -> dict[str, int]:
    """Copy ``datasets`` into their layers as is and return their row counts. Raise if a table was already written."""

    def restore_dataset(dataset: str) -> int:
        df = read_dataset(warehouse.spark, data_dir, dataset)
        if dataset == "raw_products":
            return import_dumps(df, warehouse.raw.root).rows
        table = _TABLES[dataset](warehouse)
        if table.is_written:
            raise FileExistsError(f"{table.name} has been written already")
        return table.replace(df)

    return dict(
        zip(
            datasets,
            run_in_parallel(warehouse.spark, restore_dataset, datasets),
            strict=True,
        )
    )
