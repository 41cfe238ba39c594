"""Current and target (post-advice) portfolios and assets under management (AUM).

A holding is counted once per profile row of its client, and values are rounded to whole dollars
before summing. Totals are pre-aggregated per client before any join, which avoids fanning out a
client's lots across their requests only to aggregate them again.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliomill.distributed.joins import (
    flag_matches,
    max_row_per_key,
    skew_join,
    semi_join,
)
from foliomill.functions.labels import (
    AUM_CAPTION,
    CURRENT_TITLE,
    TARGET_TITLE,
    dollar_label,
)
from foliomill.functions.numbers import (
    lot_value,
    zero_if_null,
    sum_where,
    round_to_hundredths,
    round_to_whole,
)
from foliomill.functions.rules import (
    HORIZON_MONTHS,
    equal_share,
    is_buy,
    units_bought,
    value_at_horizon,
)
from foliomill.operators.advice import FROM_HOLDING, get_forecast_prices_by_ticker
from foliomill.operators.triage import (
    SHORTLIST_KEY,
    join_buy_candidates,
    count_shortlist_candidates,
    get_first_profiles,
)

BUY_ORIGIN = "buy"
POSITION_COLUMNS = ["ticker", "units", "unit_price", "market_value"]
TARGET_COLUMNS = ["request_id", "client_id", "origin", "source_seq", *POSITION_COLUMNS]

_MONEY_TYPE = "decimal(38,2)"


def join_client_positions(profiles: DataFrame, holdings: DataFrame) -> DataFrame:
    """Join holdings to profiles on ``client_id``, giving one row per holding and profile row."""
    return skew_join(
        holdings.withColumnRenamed("seq", "holding_seq"),
        profiles.withColumnRenamed("seq", "profile_seq"),
        "client_id",
    )


def with_rounded_market_value(positions: DataFrame) -> DataFrame:
    """Round ``market_value`` to whole dollars."""
    return positions.withColumn("market_value", round_to_whole("market_value"))


def current_portfolio(profiles: DataFrame, holdings: DataFrame) -> DataFrame:
    """Return the positions of all clients with a profile, valued in whole dollars."""
    positions = with_rounded_market_value(join_client_positions(profiles, holdings))
    return positions.select(
        "profile_seq", "holding_seq", "client_id", *POSITION_COLUMNS
    )


def _aggregate_holdings(holdings: DataFrame, *keys: str) -> DataFrame:
    return holdings.groupBy(*keys).agg(
        F.count("*").alias("lots"),
        F.sum(round_to_whole("market_value")).alias("held_value"),
    )


def _scale_by_profile_rows(column_name: str) -> Column:
    return F.col(column_name) * F.col("profile_rows")


def current_aum(profiles: DataFrame, holdings: DataFrame) -> DataFrame:
    """Compute the position count and AUM of each client with a profile and holdings."""
    totals = _aggregate_holdings(holdings, "client_id").join(
        get_first_profiles(profiles), "client_id"
    )
    return totals.select(
        "client_id",
        _scale_by_profile_rows("lots").alias("positions"),
        zero_if_null(_scale_by_profile_rows("held_value")).alias("aum"),
    )


def compute_value_by_ticker(profiles: DataFrame, holdings: DataFrame) -> DataFrame:
    """Compute lot count and value per profiled client and ticker; all-null values sum to null."""
    totals = _aggregate_holdings(holdings, "client_id", "ticker")
    return skew_join(totals, get_first_profiles(profiles), "client_id").select(
        "client_id",
        "ticker",
        _scale_by_profile_rows("lots").alias("lots"),
        _scale_by_profile_rows("held_value").alias("market_value"),
    )


def with_equal_allocation(served_requests: DataFrame) -> DataFrame:
    """Add ``per_stock``, the request amount split equally across its buys."""
    allocation = equal_share(F.col("amount"), F.col("buy_rows"))
    return served_requests.withColumn("per_stock", allocation.cast("double"))


def get_priced_buys(
    served_requests: DataFrame, candidates: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Return each request's buys with their allocation and the ticker's first forecast prices."""
    buys = join_buy_candidates(with_equal_allocation(served_requests), candidates)
    return skew_join(buys, get_forecast_prices_by_ticker(forecasts), "ticker", "left")


def build_new_positions(
    served_requests: DataFrame, candidates: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Build a position per buy, bought at today's price and valued unrounded at the horizon price.

    Buys that cannot be priced are kept with null values and still consume their allocation.
    """
    allocation = F.col("per_stock")
    position_exprs = {
        "origin": F.lit(BUY_ORIGIN),
        "source_seq": F.col("candidate_seq"),
        "units": round_to_hundredths(units_bought(allocation)),
        "unit_price": F.col("day_0"),
        "market_value": value_at_horizon(allocation),
    }
    return (
        get_priced_buys(served_requests, candidates, forecasts)
        .withColumns(position_exprs)
        .select(*TARGET_COLUMNS)
    )


def target_positions(
    served_requests: DataFrame,
    profiles: DataFrame,
    holdings: DataFrame,
    candidates: DataFrame,
    forecasts: DataFrame,
) -> DataFrame:
    """Return each request's existing and new positions, unrounded, including those rated Sell."""
    request_profiles = skew_join(
        served_requests.select("request_id", "client_id"),
        profiles.select("client_id"),
        "client_id",
    )
    existing_positions = skew_join(request_profiles, holdings, "client_id").withColumns(
        {"origin": F.lit(FROM_HOLDING), "source_seq": F.col("seq")}
    )
    return existing_positions.select(*TARGET_COLUMNS).union(
        build_new_positions(served_requests, candidates, forecasts)
    )


def with_bought_value(
    served_requests: DataFrame, candidates: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Add ``per_stock`` and ``bought_value`` (total forecast value of buys) to distinct requests.

    Non-buy candidates are collapsed into one unpriced row per shortlist, so every request matches
    in an inner join. Unlike an outer join, it can be split on the shortlist side to handle skew.
    """
    buy_ticker = F.when(is_buy(), F.col("ticker")).alias("ticker")
    buy_counts = candidates.groupBy(*SHORTLIST_KEY, buy_ticker).count()
    priced_buys = skew_join(
        buy_counts, get_forecast_prices_by_ticker(forecasts), "ticker", "left"
    )
    allocated_requests = with_equal_allocation(served_requests)
    projected_value = F.col("count") * round_to_whole(
        value_at_horizon(F.col("per_stock"))
    )
    return (
        skew_join(allocated_requests, priced_buys, SHORTLIST_KEY)
        .groupBy(*allocated_requests.columns)
        .agg(zero_if_null(F.sum(projected_value)).alias("bought_value"))
    )


def with_totals(
    served_requests: DataFrame,
    holdings: DataFrame,
    candidates: DataFrame,
    forecasts: DataFrame,
) -> DataFrame:
    """Add ``buy_count``, ``per_stock``, and current and target AUM to distinct requests."""
    valued_requests = with_bought_value(served_requests, candidates, forecasts)
    current_value = zero_if_null(_scale_by_profile_rows("held_value"))
    holding_totals = _aggregate_holdings(holdings, "client_id")
    return skew_join(valued_requests, holding_totals, "client_id", "left").withColumns(
        {
            "buy_count": F.col("buy_rows"),
            "has_holdings": F.isnotnull("lots"),
            "current_aum": current_value,
            "target_aum": current_value + F.col("bought_value"),
        }
    )


def target_aum(totals: DataFrame) -> DataFrame:
    """Select the published columns from the output of ``with_totals``."""
    return totals.select(
        "request_id", "client_id", "buy_count", "per_stock", "current_aum", "target_aum"
    )


def build_report_labels(totals: DataFrame) -> DataFrame:
    """Build titles and captions from ``with_totals``. Current labels are null without holdings."""

    def format_title(suffix: str) -> Column:
        return F.concat("client_id", F.lit(suffix))

    def format_caption(aum_column: str) -> Column:
        return dollar_label(AUM_CAPTION, F.col(aum_column))

    return totals.select(
        "request_id",
        F.when(F.col("has_holdings"), format_title(CURRENT_TITLE)).alias(
            "current_title"
        ),
        F.when(F.col("has_holdings"), format_caption("current_aum")).alias(
            "current_caption"
        ),
        format_title(TARGET_TITLE).alias("target_title"),
        format_caption("target_aum").alias("target_caption"),
    )


def compute_target_value_by_ticker(
    served_requests: DataFrame,
    holdings: DataFrame,
    candidates: DataFrame,
    forecasts: DataFrame,
) -> DataFrame:
    """Compute current value, target value after buys, and target weight per request and ticker."""
    existing_positions = skew_join(
        served_requests,
        _aggregate_holdings(holdings, "client_id", "ticker"),
        "client_id",
    )
    new_positions = with_rounded_market_value(
        build_new_positions(served_requests, candidates, forecasts)
    )
    group_keys = ["request_id", "ticker", "client_id"]
    positions = existing_positions.select(
        *group_keys, _scale_by_profile_rows("held_value").alias("held")
    ).unionByName(
        new_positions.select(*group_keys, F.col("market_value").alias("bought")),
        allowMissingColumns=True,
    )
    current_value = zero_if_null(F.sum("held"))
    ticker_values = positions.groupBy(*group_keys).agg(
        current_value.alias("current_value"),
        (current_value + zero_if_null(F.sum("bought"))).alias("target_value"),
    )
    request_totals = ticker_values.groupBy("request_id").agg(
        F.sum("target_value").alias("request_total")
    )
    weight = F.try_divide("target_value", "request_total").alias("target_weight")
    values_with_totals = skew_join(ticker_values, request_totals, "request_id")
    return values_with_totals.select(
        *group_keys, "current_value", "target_value", weight
    )


def build_scenario_grid(
    profiles: DataFrame,
    holdings: DataFrame,
    candidates: DataFrame,
    forecasts: DataFrame,
    amount: int,
) -> DataFrame:
    """Compute each client's totals for investing ``amount`` at each available risk class and horizon.

    ``is_best`` flags the highest target AUM; ties go to the safer class, then the shorter horizon.
    """
    shortlists = count_shortlist_candidates(candidates).where(F.isnotnull("risk_class"))
    scenarios = shortlists.join(get_first_profiles(profiles), "client_id").select(
        *SHORTLIST_KEY,
        "profile_rows",
        "buy_rows",
        F.lit(amount).alias("amount"),
        F.explode(F.lit(HORIZON_MONTHS)).alias("horizon_months"),
    )
    ranking_window = Window.partitionBy("client_id").orderBy(
        F.desc("target_aum"), F.desc("risk_class"), "horizon_months"
    )
    return with_totals(scenarios, holdings, candidates, forecasts).select(
        *SHORTLIST_KEY,
        "horizon_months",
        "buy_count",
        "current_aum",
        "target_aum",
        (F.row_number().over(ranking_window) == 1).alias("is_best"),
    )


def compute_rebalanced_aum(
    served_requests: DataFrame,
    holdings: DataFrame,
    candidates: DataFrame,
    forecasts: DataFrame,
    sell_tickers: DataFrame,
) -> DataFrame:
    """Compute each request's AUM after also selling ``sell_tickers`` and reinvesting the proceeds.

    Only lots with a positive value are sold. If a request has no buys, its funds remain in cash.
    """
    is_sold = F.col("advised_to_sell") & (lot_value() > 0)
    sales = (
        flag_matches(holdings, sell_tickers, "ticker", "advised_to_sell")
        .groupBy("client_id")
        .agg(
            sum_where(is_sold, lot_value()).alias("sold"),
            sum_where(~is_sold, lot_value()).alias("kept"),
        )
    )
    available_funds = F.col("amount") + zero_if_null("sold").try_cast("decimal(30,0)")
    funded_requests = skew_join(served_requests, sales, "client_id", "left").select(
        "request_id",
        *SHORTLIST_KEY,
        "horizon_months",
        "buy_rows",
        available_funds.alias("amount"),
        zero_if_null("sold").alias("proceeds"),
        zero_if_null("kept").alias("kept_value"),
    )
    cash = F.when(F.col("buy_rows") == 0, F.col("amount").cast("double")).otherwise(0.0)
    return with_bought_value(funded_requests, candidates, forecasts).select(
        "request_id",
        "client_id",
        "proceeds",
        "kept_value",
        "bought_value",
        cash.alias("cash"),
        (F.col("kept_value") + F.col("bought_value") + cash).alias("rebalanced_aum"),
    )


def compute_net_order_flow(
    served_requests: DataFrame,
    holdings: DataFrame,
    candidates: DataFrame,
    sell_tickers: DataFrame,
) -> DataFrame:
    """Compute exact buy and sell amounts per ticker from each client's latest served request."""
    latest_requests = max_row_per_key(
        served_requests, "client_id", ["submitted_at", "request_id"]
    )
    allocated_requests = latest_requests.withColumn(
        "buy", equal_share(F.col("amount"), F.col("buy_rows")).cast(_MONEY_TYPE)
    )
    buys = join_buy_candidates(allocated_requests, candidates).select(
        "ticker", "client_id", "buy"
    )
    served_client_lots = semi_join(holdings, served_requests, "client_id")
    sales = semi_join(served_client_lots, sell_tickers, "ticker").select(
        "ticker", "client_id", lot_value().try_cast(_MONEY_TYPE).alias("sale")
    )
    client_orders = (
        buys.unionByName(sales, allowMissingColumns=True)
        .where(F.isnotnull("ticker"))
        .groupBy("ticker", "client_id")
        .agg(F.sum("buy").alias("buy"), F.sum("sale").alias("sale"))
    )
    buy_amount = zero_if_null(F.sum("buy"))
    sell_amount = zero_if_null(F.sum("sale"))
    return client_orders.groupBy("ticker").agg(
        F.count("buy").alias("buyers"),
        F.count("sale").alias("sellers"),
        buy_amount.cast(_MONEY_TYPE).alias("buy_amount"),
        sell_amount.cast(_MONEY_TYPE).alias("sell_amount"),
        (buy_amount - sell_amount).cast(_MONEY_TYPE).alias("net_amount"),
    )
