"""Jobs that keep stored tables up to date.

The first run initializes a job's table in ``output_dir`` from the inputs. Every run, including the
first, then merges all available feed files into it in a single commit. Merges are idempotent, so
an interrupted job can be resumed by rerunning it.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.distributed.together import run_concurrently
from foliomill.functions.clock import DEFAULT_AS_OF
from foliomill.operators import advice, merges, quotes, triage, valuation
from foliomill.plans.advice_run import RUN_INPUTS, AdviceRun
from foliomill.plans.stored_tables import merge_feed, with_stored_tables
from foliomill.sources import feeds
from foliomill.sources.inputs import read_inputs
from foliomill.sources.tables import Outputs
from foliomill.storage.workspace import materialize


def upsert_price_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming prices into the stored history, rewriting only the affected months.

    Only positive prices are upserted. For duplicate ticker and date keys, the latest file takes
    precedence, then the last line within it.
    """
    merged_df = _ingest_and_merge_feed(spark, input_dir, output_dir, feeds.PRICES)
    return merged_df.selectExpr(
        "ticker", "price_date", "price", "file_name AS source_file"
    )


def upsert_forecasts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming forecasts into a table with one current forecast per ticker.

    A ticker's first line in its latest file replaces its entire row. ``outcome`` is the cumulative
    result of all merges for the ticker: inserted, updated or unchanged.
    """
    return merges.get_forecast_merge_results(
        _ingest_and_merge_feed(spark, input_dir, output_dir, feeds.FORECASTS)
    )


def replace_client_candidates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace each client's candidate list with their latest incoming list, if there is one.

    The entire list is overwritten, so tickers that are no longer offered are removed.
    """
    return merges.build_candidate_lists(
        _ingest_and_merge_feed(spark, input_dir, output_dir, feeds.CANDIDATES)
    )


def advise_from_deliveries(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Merge all five feeds into the stored tables, then use them to advise on every request.

    Each advice row is enriched with the request's target AUM, the ticker's latest stored price, and
    whether the ticker has forecast prices. Profiles, holdings and other tables present in
    ``database`` are read from the catalog by name. Target positions and unserved requests are also
    published.
    """
    inputs = read_inputs(spark, input_dir, (*RUN_INPUTS, "csv_lines"), database)
    outputs = Outputs(spark, output_dir)

    def validate_and_merge(feed: feeds.Feed) -> DataFrame:
        checked_lines = feeds.check_lines(inputs.csv_lines, feed)
        merge_feed(
            inputs, feed, outputs, feeds.parse_accepted_rows(checked_lines, feed)
        )
        return checked_lines

    feeds.quarantine_rejected_lines(
        outputs,
        *run_concurrently(
            spark, *(partial(validate_and_merge, f) for f in feeds.FEEDS)
        ),
    )
    merged_inputs = with_stored_tables(inputs, outputs)
    run = AdviceRun(merged_inputs, as_of)
    run.prepare_with_reasons()
    enriched_advice = advice.enrich_advice(
        run.recommendations,
        run.totals,
        merged_inputs.prices,
        merged_inputs.forecast_prices,
    )
    return run_concurrently(
        spark,
        lambda: outputs.publish("recommendations", enriched_advice),
        lambda: outputs.publish("target_portfolio", run.target_portfolio),
        lambda: outputs.publish(
            "unserved_requests", triage.filter_unserved(run.triaged)
        ),
    )[0]


def revalue_holdings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Revalue the stored holdings at the latest valid market prices.

    ``priced_at`` is the timestamp of the quote used, or null for lots that were never repriced.
    Every run starts from the current ``holdings``, so it picks up new, changed and closed lots.
    """
    inputs = read_inputs(spark, input_dir)
    table = Outputs(spark, output_dir).table("stored_holdings")
    unpriced_lots = inputs.holdings.withColumn(
        "priced_at", F.lit(None).cast("timestamp")
    )
    valid_quotes = quotes.filter_valid_adjusted_closes(
        quotes.filter_as_of(inputs.market_quotes, as_of)
    )
    _, market_prices = run_concurrently(
        spark,
        lambda: table.create_if_absent(unpriced_lots),
        lambda: materialize(quotes.latest_prices(valid_quotes)),
    )
    lots = valuation.with_last_prices(unpriced_lots, table.read())
    table.replace(valuation.revalued(lots, market_prices))
    return table.read()


def refresh_changed_signals(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply incoming forecasts and sentiment to the stored signals, and return the affected lots.

    The result compares each lot's current signal with its baseline before any feed was merged.
    Changes are detected per ticker, so only changed tickers are joined to the holdings. The stored
    signals always reflect the current lots.
    """
    inputs = read_inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    lines = inputs.csv_lines

    def upsert_feed(feed: feeds.Feed) -> tuple[DataFrame, DataFrame]:
        baseline_df = merges.stored_per_ticker(inputs.table(feed.name))
        incoming_df = feeds.parse_accepted_rows(feeds.check_lines(lines, feed), feed)
        table = outputs.table(f"stored_signal_{feed.name}")
        existing_df = table.read() if table.exists() else baseline_df
        table.replace(merges.merge_per_ticker(existing_df, incoming_df))
        return baseline_df, table.read()

    (old_forecasts, new_forecasts), (old_sentiment, new_sentiment) = run_concurrently(
        spark,
        lambda: upsert_feed(feeds.FORECASTS),
        lambda: upsert_feed(feeds.SENTIMENT),
    )
    old_signals, new_signals = run_concurrently(
        spark,
        lambda: materialize(
            merges.compute_signals_by_ticker(old_forecasts, old_sentiment)
        ),
        lambda: materialize(
            merges.compute_signals_by_ticker(new_forecasts, new_sentiment)
        ),
    )
    lots = inputs.holdings.selectExpr("seq AS holding_seq", "client_id", "ticker")

    def update_signals() -> None:
        table = outputs.table("stored_signals")
        table.create_if_absent(merges.with_signal(lots, old_signals))
        stored_signals = materialize(
            table.read().select(*new_signals.columns).distinct()
        )
        updates = materialize(merges.detect_signal_changes(stored_signals, new_signals))
        table.replace(
            merges.apply_signal_changes(
                merges.with_signal(lots, stored_signals), updates
            )
        )

    def publish_changes() -> DataFrame:
        changes = materialize(merges.detect_signal_changes(old_signals, new_signals))
        return outputs.publish("signal_changes", merges.get_changed_lots(lots, changes))

    return run_concurrently(spark, publish_changes, update_signals)[0]


def _ingest_and_merge_feed(
    spark: SparkSession, input_dir: str, output_dir: str | None, feed: feeds.Feed
) -> DataFrame:
    inputs = read_inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    return merge_feed(
        inputs, feed, outputs, feeds.ingest_feed(inputs.csv_lines, feed, outputs)
    )
