"""Name -> job table for command-line runs and the test suite."""

from __future__ import annotations

from tidewater.plans import accounts, housing, housing_incremental, panel, trading
from tidewater.streaming import jobs as streaming

JOBS = {
    "country_panel_rows": panel.country_panel_rows,
    "country_panel_projection": panel.country_panel_projection,
    "states_fatality_rate": panel.states_fatality_rate,
    "infection_rate": panel.infection_rate,
    "peak_infection_by_location": panel.peak_infection_by_location,
    "peak_deaths_by_location": panel.peak_deaths_by_location,
    "peak_deaths_by_continent": panel.peak_deaths_by_continent,
    "daily_world_totals": panel.daily_world_totals,
    "grand_world_totals": panel.grand_world_totals,
    "rolling_vaccinations": panel.rolling_vaccinations,
    "vaccination_coverage": panel.vaccination_coverage,
    "vaccination_coverage_snapshot": panel.vaccination_coverage_snapshot,
    "vaccination_coverage_view": panel.vaccination_coverage_view,
    "coverage_report": panel.coverage_report,
    "peak_coverage_by_location": panel.peak_coverage_by_location,
    "unmatched_vaccination_rows": panel.unmatched_vaccination_rows,
    "panel_repeated_keys": panel.panel_repeated_keys,
    "malformed_count_audit": panel.malformed_count_audit,
    "rolling_weekly_cases": panel.rolling_weekly_cases,
    "coverage_by_continent": panel.coverage_by_continent,
    "fatality_by_coverage": panel.fatality_by_coverage,
    "stored_panel_coverage": panel.stored_panel_coverage,
    "panel_cleaning": panel.panel_cleaning,
    "case_death_lag": panel.case_death_lag,
}

JOBS.update({
    "sale_date_standardized": housing.sale_date_standardized,
    "missing_property_addresses": housing.missing_property_addresses,
    "address_peer_candidates": housing.address_peer_candidates,
    "fill_property_address": housing.fill_property_address,
    "split_property_address": housing.split_property_address,
    "split_owner_address": housing.split_owner_address,
    "sold_as_vacant_counts": housing.sold_as_vacant_counts,
    "recode_sold_as_vacant": housing.recode_sold_as_vacant,
    "sold_as_vacant_counts_cleaned": housing.sold_as_vacant_counts_cleaned,
    "numbered_duplicate_sales": housing.numbered_duplicate_sales,
    "deduplicate_sales": housing.deduplicate_sales,
    "duplicate_sale_groups": housing.duplicate_sale_groups,
    "housing_null_profile": housing.housing_null_profile,
    "housing_cleaning": housing.housing_cleaning,
    "sale_price_summary": housing.sale_price_summary,
    "house_price_index": housing.house_price_index,
    "assessment_ratio_study": housing.assessment_ratio_study,
    "housing_change_feed": housing_incremental.housing_change_feed,
})

JOBS.update({
    "history_closes": trading.history_closes,
    "history_bars": trading.history_bars,
    "bar_freshness": trading.bar_freshness,
    "tick_mid_prices": trading.tick_mid_prices,
    "live_bars": trading.live_bars,
    "bar_series": trading.bar_series,
    "ema_indicators": trading.ema_indicators,
    "rsi_indicator": trading.rsi_indicator,
    "macd_indicator": trading.macd_indicator,
    "strategy_signals": trading.strategy_signals,
    "second_confirmation": trading.second_confirmation,
    "decision_bars": trading.decision_bars,
    "position_orders": trading.position_orders,
    "position_orders_second_confirm": trading.position_orders_second_confirm,
    "order_close_out": trading.order_close_out,
    "current_signal": trading.current_signal,
    "bar_gap_report": trading.bar_gap_report,
    "late_tick_audit": trading.late_tick_audit,
    "trade_report": trading.trade_report,
    "cumulative_pnl": trading.cumulative_pnl,
    "order_fill_reconciliation": trading.order_fill_reconciliation,
    "daily_realised_pnl": trading.daily_realised_pnl,
    "strategy_backtest": accounts.strategy_backtest,
    "strategy_parameter_sweep": accounts.strategy_parameter_sweep,
    "mark_to_market": accounts.mark_to_market,
    "fill_slippage": accounts.fill_slippage,
    "position_pnl_attribution": accounts.position_pnl_attribution,
})


JOBS.update({
    "stream_bars": streaming.stream_bars,
    "stream_signals": streaming.stream_signals,
    "stream_orders": streaming.stream_orders,
    "trading_session": streaming.trading_session,
    "multi_strategy_session": streaming.multi_strategy_session,
    "stream_pnl": streaming.stream_pnl,
    "stream_trade_report": streaming.stream_trade_report,
})
