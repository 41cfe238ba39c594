"""Dependency graph of the DataFrames in an advice run."""

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.distributed.together import run_concurrently
from foliomill.functions.clock import DEFAULT_AS_OF, yesterday_and_today
from foliomill.operators import advice, portfolio, prices, quotes, triage
from foliomill.sources.inputs import Inputs
from foliomill.storage.workspace import materialize

# Input tables required for request triage, target portfolios, recommendations and a full run.
TRIAGE_INPUTS = ("requests", "client_profiles", "candidates")
TARGET_INPUTS = (*TRIAGE_INPUTS, "holdings", "forecasts")
ADVICE_INPUTS = (*TARGET_INPUTS, "sentiment", "market_quotes")
RUN_INPUTS = (*ADVICE_INPUTS, "prices", "forecast_prices")


class AdviceRun:
    """Point-in-time results for all requests. Each DataFrame is built lazily on first access.

    Assign a stored table to a property to use it for all downstream results.
    """

    def __init__(self, inputs: Inputs, as_of: datetime = DEFAULT_AS_OF):
        self.inputs = inputs
        self.as_of = as_of

    @cached_property
    def triaged(self) -> DataFrame:
        """All requests with their triage status."""
        inputs = self.inputs
        return triage.triage(inputs.requests, inputs.client_profiles, inputs.candidates)

    @cached_property
    def served(self) -> DataFrame:
        """Requests eligible for advice, materialized because most results reuse them."""
        inputs = self.inputs
        return materialize(
            triage.get_served_requests(
                inputs.requests, inputs.client_profiles, inputs.candidates
            )
        )

    @cached_property
    def quoted(self) -> DataFrame:
        """Distinct tickers with a quote at or before ``as_of``, materialized for reuse."""
        quotes_as_of = quotes.filter_as_of(self.inputs.market_quotes, self.as_of)
        return materialize(quotes_as_of.select("ticker").distinct())

    def prepare(self) -> None:
        """Materialize ``served`` and ``quoted`` concurrently instead of on first access."""
        spark = self.inputs.candidates.sparkSession
        run_concurrently(spark, lambda: self.served, lambda: self.quoted)

    def prepare_with_reasons(self) -> None:
        """Like ``prepare``, but materialize all of ``triaged`` for reporting unserved requests."""
        spark = self.inputs.candidates.sparkSession
        triaged = self.triaged
        self.triaged, _ = run_concurrently(
            spark, lambda: materialize(triaged), lambda: self.quoted
        )
        self.served = triage.filter_served(self.triaged)

    @cached_property
    def signals(self) -> DataFrame:
        """Hold or Sell signals per ticker."""
        return advice.compute_ticker_signals(
            self.inputs.forecasts, self.inputs.sentiment
        )

    @cached_property
    def previous_closes(self) -> DataFrame:
        """Each ticker's first close on the day before the run."""
        yesterday, _ = yesterday_and_today(self.as_of)
        return quotes.first_closes(
            quotes.get_closes_for_day(self.inputs.market_quotes, yesterday)
        )

    @cached_property
    def totals(self) -> DataFrame:
        """Served requests with their AUM before and after the recommended buys."""
        inputs = self.inputs
        return portfolio.with_totals(
            self.served, inputs.holdings, inputs.candidates, inputs.forecasts
        )

    def advised_rows(self, *extra_keys: str) -> DataFrame:
        """Return the advised rows for each requested shortlist, with its ``requests`` count."""
        self.prepare()
        inputs = self.inputs
        request_count = F.count("*").alias("requests")
        shortlists = self.served.groupBy(*triage.SHORTLIST_KEY, *extra_keys).agg(
            request_count
        )
        return advice.advised_rows(
            shortlists,
            inputs.candidates,
            inputs.holdings,
            inputs.forecasts,
            self.quoted,
        )

    @cached_property
    def current_portfolio(self) -> DataFrame:
        """Current positions for each client with a profile."""
        return portfolio.current_portfolio(
            self.inputs.client_profiles, self.inputs.holdings
        )

    @cached_property
    def current_aum(self) -> DataFrame:
        """Assets under management for each client with a profile."""
        return portfolio.current_aum(self.inputs.client_profiles, self.inputs.holdings)

    @cached_property
    def request_triage(self) -> DataFrame:
        """The output columns of ``triaged``."""
        return self.triaged.select(*triage.TRIAGE_COLUMNS)

    @cached_property
    def recommendations(self) -> DataFrame:
        """Recommendations for all served requests."""
        self.prepare()
        return advice.recommendations(
            self.served,
            self.inputs.candidates,
            self.inputs.holdings,
            self.signals,
            self.quoted,
        )

    @cached_property
    def target_positions(self) -> DataFrame:
        """The existing and new positions of all served requests, before rounding."""
        inputs = self.inputs
        return portfolio.target_positions(
            self.served,
            inputs.client_profiles,
            inputs.holdings,
            inputs.candidates,
            inputs.forecasts,
        )

    @cached_property
    def target_portfolio(self) -> DataFrame:
        """The ``target_positions`` with market values rounded to whole dollars."""
        return portfolio.with_rounded_market_value(self.target_positions)

    @cached_property
    def target_aum(self) -> DataFrame:
        """The output columns of ``totals``."""
        return portfolio.target_aum(self.totals)

    @cached_property
    def quote_board(self) -> DataFrame:
        """The previous day's close for each recommendation."""
        return advice.quote_board(self.recommendations, self.previous_closes)

    @cached_property
    def price_history(self) -> DataFrame:
        """Price chart data for each advised combination of ticker and horizon."""
        advised_rows = self.advised_rows("horizon_months")
        return prices.price_history(
            advised_rows, self.inputs.prices, self.inputs.forecast_prices
        )
