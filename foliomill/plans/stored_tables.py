"""Target tables for feed merges, which can also be used as inputs to an advice run."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from foliomill.operators import merges
from foliomill.sources import feeds
from foliomill.sources.feeds import Feed
from foliomill.sources.inputs import Inputs
from foliomill.sources.schemas import conform_to_schema, with_derived_seq
from foliomill.sources.tables import Outputs, Table


def _merge_prices(table: Table, delivered: DataFrame) -> None:
    valid_prices = merges.filter_valid_delivered_prices(delivered)
    partitions = table.partitions_of(valid_prices)
    table.replace(merges.merge_prices(table.read(partitions), valid_prices), partitions)


def _make_overwrite_merge(
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> Callable:
    return lambda table, delivered: table.replace(merge_fn(table.read(), delivered))


# Maps each feed to the functions that initialize its table and merge delivered rows into it.
_MERGE_HANDLERS = {
    feeds.CANDIDATES: (
        merges.stored_candidates,
        _make_overwrite_merge(merges.merge_candidate_lists),
    ),
    feeds.FORECASTS: (
        merges.stored_forecasts,
        _make_overwrite_merge(merges.merge_forecasts),
    ),
    feeds.SENTIMENT: (
        merges.stored_per_ticker,
        _make_overwrite_merge(merges.merge_per_ticker),
    ),
    feeds.PRICES: (merges.stored_prices, _merge_prices),
    feeds.FORECAST_PRICES: (
        merges.stored_predictions,
        _make_overwrite_merge(merges.merge_predictions),
    ),
}


def _get_stored_table(outputs: Outputs, name: str) -> Table:
    return outputs.table(
        f"stored_{name}", "price_month" if name == feeds.PRICES.name else None
    )


def merge_feed(
    inputs: Inputs, feed: Feed, outputs: Outputs, delivered: DataFrame
) -> DataFrame:
    """Merge delivered rows into the feed's stored table, seeded from its input table if absent."""
    init_fn, merge_fn = _MERGE_HANDLERS[feed]
    table = _get_stored_table(outputs, feed.name)
    table.create_if_absent(init_fn(inputs.table(feed.name)))
    merge_fn(table, delivered)
    return table.read()


def with_stored_tables(inputs: Inputs, outputs: Outputs) -> Inputs:
    """Return inputs that read stored feed tables from ``outputs``, falling back to ``inputs``."""

    def load_table(name: str) -> DataFrame:
        table = _get_stored_table(outputs, name)
        if name in (feed.name for feed in _MERGE_HANDLERS) and table.exists():
            return conform_to_schema(with_derived_seq(table.read(), name), name)
        return inputs.table(name)

    return Inputs(load_table)
