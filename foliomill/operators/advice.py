"""Buy, hold and sell recommendations for served requests, and the views derived from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.distributed.joins import (
    first_per_key,
    flag_matches,
    min_row_per_key,
    skew_join,
    top_n_per_key,
    semi_join,
)
from foliomill.distributed.ordered import with_row_number
from foliomill.functions.labels import PRICE_PREFIX, dollar_label, trend_color
from foliomill.functions.numbers import (
    positive_or_null,
    relative_change,
    round_to_hundredths,
)
from foliomill.functions.rules import (
    HORIZON_MONTHS,
    HORIZON_PRICES,
    hold_or_sell,
    horizon_price,
    is_buy,
    label_or_neutral,
    rank_or_neutral,
)
from foliomill.operators.triage import SHORTLIST_KEY, join_candidates
from foliomill.storage.workspace import materialize

# Origin of an advice row. Candidates are listed first, matching the sort order of these values.
FROM_CANDIDATE = "candidate"
FROM_HOLDING = "holding"

ADVICE_COLUMNS = [
    "request_id",
    "client_id",
    "origin",
    "source_seq",
    "ticker",
    "trend",
    "predicted_price",
    "risk_class",
    "sentiment",
    "recommendation",
]
_RECOMMENDATION_BY_COUNT_COLUMN = {
    "buy_rows": "Buy",
    "hold_rows": "Hold",
    "sell_rows": "Sell",
}


def with_sentiment(df: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Left join sentiment on ticker, producing one row per match or nulls if there is none."""
    return skew_join(
        df, sentiment.withColumnRenamed("seq", "sentiment_seq"), "ticker", "left"
    )


def with_neutral_defaults(df: DataFrame) -> DataFrame:
    """Fill missing ``sentiment`` and ``ss_rank`` values with their neutral defaults."""
    return df.withColumns(
        {
            "sentiment": label_or_neutral("sentiment"),
            "ss_rank": rank_or_neutral("ss_rank"),
        }
    )


def compute_ticker_signals(forecasts: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Compute a Hold or Sell signal for each combination of a ticker's forecast and sentiment rows.

    The rule depends only on the ticker, so applying it here means the much larger holdings table
    needs only one join.
    """
    outlooks = forecasts.withColumnsRenamed(
        {"seq": "forecast_seq", "trend_180": "trend"}
    )
    enriched = with_neutral_defaults(with_sentiment(outlooks, sentiment))
    return enriched.withColumn(
        "recommendation", hold_or_sell(F.col("trend"), F.col("ss_rank"))
    )


def get_sell_tickers(signals: DataFrame) -> DataFrame:
    """Return the ticker of every Sell signal."""
    return signals.where(F.col("recommendation") == "Sell").select("ticker")


def join_holding_signals(holdings: DataFrame, signals: DataFrame) -> DataFrame:
    """Join holdings to signals on ticker, dropping holdings without a forecast."""
    lots = holdings.select(F.col("seq").alias("holding_seq"), "client_id", "ticker")
    return skew_join(lots, signals, "ticker").select(
        "holding_seq",
        "forecast_seq",
        "sentiment_seq",
        "client_id",
        "ticker",
        "trend",
        "risk_class",
        "sentiment",
        "ss_rank",
        "recommendation",
    )


def build_candidate_advice(served: DataFrame, candidates: DataFrame) -> DataFrame:
    """Build advice rows for each request's shortlist from the candidates' own outlook and buy flag."""
    renamed_candidates = candidates.withColumnsRenamed(
        {"seq": "source_seq", "trend_180": "trend", "buy_flag": "recommendation"}
    )
    return _to_advice_rows(join_candidates(served, renamed_candidates), FROM_CANDIDATE)


def build_holding_advice(
    served: DataFrame, holdings: DataFrame, signals: DataFrame
) -> DataFrame:
    """Build advice rows for the holdings of each request's client, regardless of risk class."""
    lots = holdings.select(F.col("seq").alias("source_seq"), "client_id", "ticker")
    held_lots = skew_join(
        served.select("request_id", "client_id", "horizon_months"), lots, "client_id"
    )
    return _to_advice_rows(skew_join(held_lots, signals, "ticker"), FROM_HOLDING)


def _to_advice_rows(df: DataFrame, origin: str) -> DataFrame:
    priced = df.withColumns(
        {"origin": F.lit(origin), "predicted_price": horizon_price()}
    )
    return priced.select(*ADVICE_COLUMNS)


def filter_quoted(df: DataFrame, quoted_tickers: DataFrame) -> DataFrame:
    """Filter to ``quoted_tickers``, which must be distinct. Only quoted tickers receive advice."""
    return skew_join(df, quoted_tickers, "ticker", "left_semi").select(*df.columns)


def build_all_advice(
    served: DataFrame, candidates: DataFrame, holdings: DataFrame, signals: DataFrame
) -> DataFrame:
    """Union candidate and holding advice for all tickers, including those without quotes."""
    candidate_advice = build_candidate_advice(served, candidates)
    return candidate_advice.unionByName(build_holding_advice(served, holdings, signals))


def recommendations(
    served: DataFrame,
    candidates: DataFrame,
    holdings: DataFrame,
    signals: DataFrame,
    quoted_tickers: DataFrame,
) -> DataFrame:
    """Union candidate and holding advice for ``quoted_tickers``. A ticker may appear in both."""
    candidate_advice = filter_quoted(
        build_candidate_advice(served, candidates), quoted_tickers
    )
    holding_advice = build_holding_advice(
        served, holdings, filter_quoted(signals, quoted_tickers)
    )
    return candidate_advice.unionByName(holding_advice)


def enrich_advice(
    advice: DataFrame, totals: DataFrame, prices: DataFrame, forecast_prices: DataFrame
) -> DataFrame:
    """Add the request's ``target_aum`` and the ticker's ``last_price`` and ``has_forecast`` flag."""
    last_prices = prices.groupBy("ticker").agg(
        F.max_by("price", "price_date").alias("last_price")
    )
    coverage = forecast_prices.select(
        "ticker", F.lit(True).alias("has_forecast")
    ).distinct()
    with_totals = skew_join(
        advice, totals.select("request_id", "target_aum"), "request_id"
    )
    enriched = skew_join(
        with_totals, last_prices.join(coverage, "ticker", "full"), "ticker", "left"
    )
    output_columns = [*ADVICE_COLUMNS, "target_aum", "last_price", "has_forecast"]
    return (
        enriched.fillna(False, ["has_forecast"])
        .select(*output_columns)
        .drop("source_seq")
    )


def _recommendation_counts() -> list[Column]:
    """Return aggregate expressions that count exact Buy, Hold and Sell recommendations."""
    return [
        F.count_if(F.col("recommendation") == recommendation).alias(name)
        for name, recommendation in _RECOMMENDATION_BY_COUNT_COLUMN.items()
    ]


def summarize_requests(
    triaged: DataFrame, advice: DataFrame, totals: DataFrame
) -> DataFrame:
    """Return each request's status, advice row counts and, if served, target AUM."""
    counts = advice.groupBy("request_id").agg(
        F.count("*").alias("advice_rows"), *_recommendation_counts()
    )
    return (
        triaged.select("request_id", "client_id", "status")
        .join(counts, "request_id", "left")
        .fillna(0, ["advice_rows", *_RECOMMENDATION_BY_COUNT_COLUMN])
        .join(totals.select("request_id", "target_aum"), "request_id", "left")
    )


def build_quote_board_entries(advice: DataFrame) -> DataFrame:
    """Build one quote board entry per advice row, colour-coded by trend."""
    color = trend_color(F.col("trend")).alias("color")
    return advice.select("request_id", "client_id", "ticker", "trend", color)


def quote_board(advice: DataFrame, closes: DataFrame) -> DataFrame:
    """Build board entries with the close price rounded to cents and its label, or nulls if missing."""
    price = round_to_hundredths(F.col("close_price"))
    display_prices = closes.select(
        "ticker",
        price.alias("close_price"),
        dollar_label(PRICE_PREFIX, price).alias("price_label"),
    )
    entries = build_quote_board_entries(advice)
    priced = skew_join(entries, display_prices, "ticker", "left")
    return priced.select(*entries.columns, "close_price", "price_label")


def build_daily_quote_board(entries: DataFrame, closes: DataFrame) -> DataFrame:
    """Join board entries to close prices rounded to cents, one row per entry and quote date."""
    price = round_to_hundredths(F.col("close_price")).alias("close_price")
    return skew_join(
        entries, closes.select("ticker", "quote_date", price), "ticker"
    ).select(
        "request_id",
        "client_id",
        "ticker",
        "quote_date",
        "trend",
        "color",
        "close_price",
    )


def advised_rows(
    shortlists: DataFrame,
    candidates: DataFrame,
    holdings: DataFrame,
    forecasts: DataFrame,
    quoted_tickers: DataFrame,
) -> DataFrame:
    """Return the ``origin``, ``seq`` and ``ticker`` of the advised rows for each shortlist.

    Requests with the same shortlist are advised on the same tickers. Joining per shortlist avoids
    a row explosion for clients with both many requests and many rows.
    """
    offered = skew_join(
        shortlists, candidates.select(*SHORTLIST_KEY, "seq", "ticker"), SHORTLIST_KEY
    )
    held = skew_join(
        shortlists, holdings.select("client_id", "seq", "ticker"), "client_id"
    )
    eligible = filter_quoted(forecasts.select("ticker"), quoted_tickers)
    return (
        filter_quoted(offered, quoted_tickers)
        .withColumn("origin", F.lit(FROM_CANDIDATE))
        .unionByName(
            semi_join(held, eligible, "ticker").withColumn(
                "origin", F.lit(FROM_HOLDING)
            )
        )
    )


def get_advised_tickers(served: DataFrame, advised: DataFrame) -> DataFrame:
    """Return each request's distinct tickers, numbered by first occurrence in ``advised_rows``."""
    order_by = ["origin", "seq"]
    ticker_rows = advised.select(*SHORTLIST_KEY, "ticker", *order_by)
    deduplicated = materialize(
        min_row_per_key(ticker_rows, [*SHORTLIST_KEY, "ticker"], order_by)
    )
    numbered = with_row_number(deduplicated, SHORTLIST_KEY, order_by, "position")
    return skew_join(served, numbered, SHORTLIST_KEY).select(
        "request_id",
        "ticker",
        "client_id",
        F.col("position").cast("int").alias("list_position"),
        F.col("origin").alias("first_origin"),
    )


def compute_forecast_coverage(
    advised: DataFrame, prices: DataFrame, forecast_prices: DataFrame
) -> DataFrame:
    """Count requests per advised ticker and flag whether it has forecast and historical prices.

    ``advised`` is the output of ``advised_rows`` for shortlists with a ``requests`` count column.
    """
    request_counts = (
        advised.select(*SHORTLIST_KEY, "requests", "ticker")
        .distinct()
        .groupBy("ticker")
        .agg(F.sum("requests").alias("request_count"))
    )
    coverage = flag_matches(request_counts, forecast_prices, "ticker", "has_forecast")
    return flag_matches(coverage, prices, "ticker", "has_history")


def find_advice_conflicts(
    served: DataFrame,
    candidates: DataFrame,
    holdings: DataFrame,
    signals: DataFrame,
    quoted_tickers: DataFrame,
) -> DataFrame:
    """Find tickers with both a Sell and a Buy or Hold recommendation in the same request.

    Conflicts are computed for one representative request per shortlist, then joined back to all.
    """
    first_requests = min_row_per_key(served, SHORTLIST_KEY, ["request_id"])
    counts = (
        recommendations(first_requests, candidates, holdings, signals, quoted_tickers)
        .groupBy("request_id", "ticker")
        .agg(*_recommendation_counts())
    )
    conflicts = counts.where("sell_rows > 0 AND buy_rows + hold_rows > 0")
    per_shortlist = skew_join(
        conflicts, first_requests.select("request_id", *SHORTLIST_KEY), "request_id"
    )
    requests = served.select("request_id", *SHORTLIST_KEY)
    return skew_join(requests, per_shortlist.drop("request_id"), SHORTLIST_KEY).select(
        "request_id", "ticker", "client_id", *_RECOMMENDATION_BY_COUNT_COLUMN
    )


def top_buy_candidates(
    served: DataFrame, candidates: DataFrame, forecasts: DataFrame, n: int
) -> DataFrame:
    """Return each request's top ``n`` buys by expected gain, using each ticker's first forecast."""
    group_keys = [*SHORTLIST_KEY, "horizon_months"]
    buys = candidates.where(is_buy()).select(*SHORTLIST_KEY, "ticker").distinct()
    gain = relative_change(
        positive_or_null(horizon_price()), positive_or_null(F.col("day_0"))
    )
    gains = (
        skew_join(buys, get_forecast_prices_by_ticker(forecasts), "ticker")
        .withColumn("horizon_months", F.explode(F.lit(HORIZON_MONTHS)))
        .select(*group_keys, "ticker", gain.alias("expected_gain"))
        .where(F.isnotnull("expected_gain"))
    )
    top_buys = top_n_per_key(
        gains, group_keys, [F.desc("expected_gain"), "ticker"], n, "buy_rank"
    )
    return skew_join(served, top_buys, group_keys).select(
        "request_id", "buy_rank", "client_id", "ticker", "expected_gain"
    )


def get_forecast_prices_by_ticker(forecasts: DataFrame) -> DataFrame:
    """Return the four prices from each ticker's first forecast, which is used to price buys."""
    return first_per_key(forecasts, "ticker").select("ticker", "day_0", *HORIZON_PRICES)


def detect_candidate_drift(
    candidates: DataFrame, forecasts: DataFrame, sentiment: DataFrame
) -> DataFrame:
    """Find candidates whose stored outlook differs from their ticker's first forecast or sentiment."""
    labels = first_per_key(sentiment, "ticker").select("ticker", "sentiment")
    outlook = F.struct(*HORIZON_PRICES, "trend_180", "risk_class", "sentiment")
    outlooks = (
        first_per_key(forecasts, "ticker")
        .join(labels, "ticker", "left")
        .select("ticker", outlook.alias("current"))
    )

    def differs(name: str) -> Column:
        return ~F.col(name).eqNullSafe(F.col("current")[name])

    flags = {
        "price_differs": F.greatest(*map(differs, HORIZON_PRICES)),
        "trend_differs": differs("trend_180"),
        "class_differs": differs("risk_class"),
        "sentiment_differs": label_or_neutral("sentiment")
        != label_or_neutral("current.sentiment"),
    }
    compared = skew_join(candidates, outlooks, "ticker").withColumns(flags)
    return compared.where(F.greatest(*flags)).select(
        F.col("seq").alias("candidate_seq"), "client_id", "ticker", *flags
    )
