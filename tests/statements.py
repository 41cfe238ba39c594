"""Reference SQL defining the expected result of each deterministic job."""

from foliomill.plans import (
    advice,
    advice_sql,
    book,
    book_sql,
    loading,
    loading_sql,
    maintenance,
    maintenance_sql,
    market,
    market_sql,
    portfolios,
    portfolios_sql,
    publishing,
    publishing_sql,
    steps,
    steps_sql,
)
from foliomill.streaming import quotes, quotes_sql, requests, requests_sql

SQL_BY_JOB = {
    loading.load_client_positions: loading_sql.CLIENT_POSITIONS,
    loading.load_candidate_files: loading_sql.DELIVERED_CANDIDATES,
    loading.load_forecast_files: loading_sql.DELIVERED_FORECASTS,
    loading.load_sentiment_files: loading_sql.DELIVERED_SENTIMENT,
    loading.load_price_files: loading_sql.DELIVERED_PRICES,
    loading.load_forecast_price_files: loading_sql.DELIVERED_FORECAST_PRICES,
    loading.rejected_csv_lines: loading_sql.REJECTED_LINES,
    loading.load_inferred_csv: loading_sql.INFERRED_CELLS,
    loading.infer_csv_schemas: loading_sql.INFERRED_SCHEMAS,
    loading.input_audit: loading_sql.INPUT_AUDIT,
    loading.near_miss_keys: loading_sql.NEAR_MISS_KEYS,
    loading.double_submits: loading_sql.DOUBLE_SUBMITS,
    advice.request_triage: advice_sql.REQUEST_TRIAGE,
    advice.holding_signals: advice_sql.HOLDING_SIGNALS,
    advice.recommendations: advice_sql.RECOMMENDATIONS,
    advice.quote_board: advice_sql.QUOTE_BOARD,
    advice.price_history: advice_sql.PRICE_HISTORY,
    advice.single_client_advice: advice_sql.SINGLE_CLIENT_ADVICE,
    advice.client_list: advice_sql.CLIENT_LIST,
    advice.risk_profile_list: advice_sql.RISK_PROFILE_LIST,
    advice.advised_tickers: advice_sql.ADVISED_TICKERS,
    advice.forecast_coverage: advice_sql.FORECAST_COVERAGE,
    advice.top_buy_candidates: advice_sql.TOP_BUY_CANDIDATES,
    advice.advice_conflicts: advice_sql.ADVICE_CONFLICTS,
    advice.candidate_drift: advice_sql.CANDIDATE_DRIFT,
    advice.buy_advice_outcomes: advice_sql.BUY_ADVICE_OUTCOMES,
    portfolios.current_portfolio: portfolios_sql.CURRENT_PORTFOLIO,
    portfolios.current_aum: portfolios_sql.CURRENT_AUM,
    portfolios.value_by_ticker: portfolios_sql.VALUE_BY_TICKER,
    portfolios.target_portfolio: portfolios_sql.TARGET_PORTFOLIO,
    portfolios.target_aum: portfolios_sql.TARGET_AUM,
    portfolios.target_value_by_ticker: portfolios_sql.TARGET_VALUE_BY_TICKER,
    portfolios.report_labels: portfolios_sql.REPORT_LABELS,
    portfolios.scenario_grid: portfolios_sql.SCENARIO_GRID,
    portfolios.rebalanced_aum: portfolios_sql.REBALANCED_AUM,
    portfolios.net_order_flow: portfolios_sql.NET_ORDER_FLOW,
    publishing.publish_advice_run: publishing_sql.RUN_MANIFEST,
    publishing.export_wide_prices: publishing_sql.PRICE_SHEETS,
    maintenance.upsert_price_history: maintenance_sql.MERGED_PRICES,
    maintenance.upsert_forecasts: maintenance_sql.MERGED_FORECASTS,
    maintenance.replace_client_candidates: maintenance_sql.CANDIDATE_LISTS,
    maintenance.advise_from_deliveries: maintenance_sql.ADVICE_AFTER_DELIVERIES,
    maintenance.revalue_holdings: maintenance_sql.REVALUED_HOLDINGS,
    maintenance.refresh_changed_signals: maintenance_sql.CHANGED_SIGNALS,
    market.quote_snapshot: market_sql.QUOTE_SNAPSHOT,
    market.quote_range: market_sql.QUOTE_RANGE,
    market.daily_quote_bars: market_sql.DAILY_QUOTE_BARS,
    market.quote_feed_health: market_sql.QUOTE_FEED_HEALTH,
    market.quote_outliers: market_sql.QUOTE_OUTLIERS,
    market.forecast_accuracy: market_sql.FORECAST_ACCURACY,
    market.forecast_window: market_sql.FORECAST_WINDOW,
    market.ticker_series: market_sql.TICKER_SERIES,
    market.filled_price_calendar: market_sql.FILLED_PRICE_CALENDAR,
    market.price_indicators: market_sql.PRICE_INDICATORS,
    market.split_adjusted_prices: market_sql.SPLIT_ADJUSTED_PRICES,
    market.ticker_risk_metrics: market_sql.TICKER_RISK_METRICS,
    market.backtest_trend_advice: market_sql.TREND_BACKTEST,
    market.fit_price_trends: market_sql.PRICE_TRENDS,
    book.ticker_exposure: book_sql.TICKER_EXPOSURE,
    book.portfolio_concentration: book_sql.PORTFOLIO_CONCENTRATION,
    book.risk_suitability: book_sql.RISK_SUITABILITY,
    book.aum_breakdown: book_sql.AUM_BREAKDOWN,
    book.projected_aum: book_sql.PROJECTED_AUM,
    book.portfolio_value_history: book_sql.PORTFOLIO_VALUE_HISTORY,
    book.portfolio_value_at_risk: book_sql.PORTFOLIO_VALUE_AT_RISK,
    book.co_held_pairs: book_sql.CO_HELD_PAIRS,
    book.co_holding_groups: book_sql.CO_HOLDING_GROUPS,
    book.approx_similar_portfolios: book_sql.SIMILAR_PORTFOLIOS,
    quotes.stream_quote_snapshot: quotes_sql.LATEST_PRICES,
    quotes.stream_quote_board: quotes_sql.DAILY_QUOTE_BOARD,
    quotes.stream_quote_archive: quotes_sql.QUOTE_ARCHIVE,
    quotes.stream_five_minute_bars: quotes_sql.FIVE_MINUTE_BARS,
    quotes.stream_quote_spells: quotes_sql.QUOTE_SESSIONS,
    quotes.stream_live_aum: quotes_sql.LIVE_AUM,
    quotes.stream_target_alerts: quotes_sql.TARGET_ALERTS,
    requests.stream_request_advice: requests_sql.ANSWER_SUMMARIES,
    requests.stream_buy_fills: requests_sql.BUY_FILLS,
    steps.scan_table: steps_sql.VALIDATED_HOLDINGS,
    steps.scan_sql: loading_sql.CLIENT_POSITIONS,
    steps.write_results: loading_sql.CLIENT_POSITIONS,
    steps.filter_client: steps_sql.REQUESTERS_HOLDINGS,
    steps.join_client_holdings: steps_sql.PROFILED_HOLDINGS,
    steps.project_columns: steps_sql.REPORTED_POSITIONS,
    steps.round_market_value: steps_sql.ROUNDED_HOLDINGS,
    steps.resolve_risk: steps_sql.RESOLVED_RISK,
    steps.eligible_requests: steps_sql.ELIGIBLE_REQUESTS,
    steps.unserved_requests: steps_sql.UNSERVED_REQUESTS,
    steps.filter_risk: steps_sql.MATCHING_CANDIDATES,
    steps.filter_buys: advice_sql.REQUESTED_BUYS,
    steps.candidate_horizon: advice_sql.CANDIDATE_ADVICE,
    steps.join_sentiment: steps_sql.HOLDING_SENTIMENT,
    steps.sentiment_defaults: steps_sql.DEFAULTED_SENTIMENT,
    steps.join_forecasts: steps_sql.HOLDING_FORECASTS,
    steps.hold_sell_rule: steps_sql.HOLD_OR_SELL,
    steps.holding_horizon: advice_sql.HOLDING_ADVICE,
    steps.union_advice: advice_sql.ALL_ADVICE,
    steps.join_quotes: steps_sql.PRICED_ADVICE,
    steps.buy_count: steps_sql.BUY_COUNTS,
    steps.equal_allocation: steps_sql.EQUAL_ALLOCATIONS,
    steps.lookup_forecast: steps_sql.BUY_FORECASTS,
    steps.units_bought: steps_sql.BUY_UNITS,
    steps.projected_value: steps_sql.BUY_VALUES,
    steps.append_positions: advice_sql.TARGET_POSITIONS,
    steps.history_window: market_sql.HISTORY_WINDOW,
    steps.quote_dates: steps_sql.QUOTE_DATES,
    steps.previous_close: steps_sql.PREVIOUS_CLOSES,
    steps.trend_color: advice_sql.BOARD_ENTRIES,
}


def job_name(job) -> str:
    """Return the job's name for use as a pytest parameter ID."""
    return job.__name__
