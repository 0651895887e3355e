"""The jobs whose result a DuckDB SQL statement gives, with that statement."""

from candlewick.plans import (bars, bars_sql, live, live_sql, price_moves, price_moves_sql, profile, profile_sql,
                              repair, repair_sql, replay, replay_sql, serving, serving_sql, streams, streams_sql)
from candlewick.session import job_dir
from candlewick.sinks.files import write_capture


def capture_file(spark, tables_dir: str) -> str:
    """Write the captured trade table as a JSON Lines capture for the replay jobs."""
    path = f"{job_dir(spark, 'test_capture')}/capture"
    write_capture(spark.read.parquet(f"{tables_dir}/captured_trades.parquet"), path)
    return path


WITH_SQL = {
    "ohlcv_1m": (bars.ohlcv_1m, bars_sql.OHLCV_1M_SQL),
    "ohlcv_1h": (bars.ohlcv_1h, bars_sql.OHLCV_1H_SQL),
    "ohlcv_1m_deduped": (bars.ohlcv_1m_deduped, bars_sql.OHLCV_1M_DEDUPED_SQL),
    "kafka_batch_bars": (bars.kafka_batch_bars, bars_sql.KAFKA_BATCH_BARS_SQL),
    "serving_items": (bars.serving_items, bars_sql.SERVING_ITEMS_SQL),
    "archive_bars_by_date": (bars.archive_bars_by_date, bars_sql.ARCHIVE_BARS_BY_DATE_SQL),
    "archive_latest_day": (bars.archive_latest_day, bars_sql.ARCHIVE_LATEST_DAY_SQL),
    "symbol_minute_coverage": (bars.symbol_minute_coverage, bars_sql.SYMBOL_MINUTE_COVERAGE_SQL),
    "symbol_minute_gaps": (bars.symbol_minute_gaps, bars_sql.SYMBOL_MINUTE_GAPS_SQL),
    "overview": (profile.overview, profile_sql.OVERVIEW_SQL),
    "symbol_stats": (profile.symbol_stats, profile_sql.SYMBOL_STATS_SQL),
    "symbol_list": (profile.symbol_list, profile_sql.SYMBOL_LIST_SQL),
    "duplicate_stats": (profile.duplicate_stats, profile_sql.DUPLICATE_STATS_SQL),
    "duplicate_trades": (profile.duplicate_trades, profile_sql.DUPLICATE_TRADES_SQL),
    "null_counts": (profile.null_counts, profile_sql.NULL_COUNTS_SQL),
    "iqr_fences_exact": (profile.iqr_fences_exact, profile_sql.IQR_FENCES_EXACT_SQL),
    "outlier_rows": (profile.outlier_rows, profile_sql.OUTLIER_ROWS_SQL),
    "outlier_counts": (profile.outlier_counts, profile_sql.OUTLIER_COUNTS_SQL),
    "price_after_trades": (price_moves.price_after_trades, price_moves_sql.PRICE_AFTER_TRADES_SQL),
    "return_correlations": (price_moves.return_correlations, price_moves_sql.RETURN_CORRELATIONS_SQL),
    "repair_topic_records": (repair.repair_topic_records, repair_sql.REPAIR_TOPIC_RECORDS_SQL),
    "trade_lag": (profile.trade_lag, profile_sql.TRADE_LAG_SQL),
    "lag_stats_exact": (profile.lag_stats_exact, profile_sql.LAG_STATS_EXACT_SQL),
    "quality_score": (profile.quality_score, profile_sql.QUALITY_SCORE_SQL),
    "quality_score_measured": (profile.quality_score_measured, profile_sql.QUALITY_SCORE_MEASURED_SQL),
    "capture_throughput": (profile.capture_throughput, profile_sql.CAPTURE_THROUGHPUT_SQL),
    "kafka_delivery_lag": (profile.kafka_delivery_lag, profile_sql.KAFKA_DELIVERY_LAG_SQL),
    "replay_delivery_latency": (profile.replay_delivery_latency, profile_sql.REPLAY_DELIVERY_LATENCY_SQL),
    "serving_current": (serving.serving_current, serving_sql.SERVING_CURRENT_SQL),
    "serving_upsert_merge": (serving.serving_upsert_merge, serving_sql.SERVING_UPSERT_MERGE_SQL),
    "dashboard_history": (serving.dashboard_history, serving_sql.DASHBOARD_HISTORY_SQL),
    "bar_history_newest": (serving.bar_history_newest, serving_sql.BAR_HISTORY_NEWEST_SQL),
    "bar_history_all_symbols": (serving.bar_history_all_symbols, serving_sql.BAR_HISTORY_ALL_SYMBOLS_SQL),
    "history_rows": (serving.history_rows, serving_sql.HISTORY_ROWS_SQL),
    "latest_snapshot": (serving.latest_snapshot, serving_sql.LATEST_SNAPSHOT_SQL),
    "dashboard_panel": (serving.dashboard_panel, serving_sql.DASHBOARD_PANEL_SQL),
    "bar_series": (serving.bar_series, serving_sql.BAR_SERIES_SQL),
    "daily_market_report": (serving.daily_market_report, serving_sql.DAILY_MARKET_REPORT_SQL),
    "missed_trades": (profile.missed_trades, profile_sql.MISSED_TRADES_SQL),
    "serving_symbols": (serving.serving_symbols, serving_sql.SERVING_SYMBOLS_SQL),
    "trade_gaps": (replay.trade_gaps, replay_sql.TRADE_GAPS_SQL),
    "retime_trades": (replay.retime_trades, replay_sql.RETIME_TRADES_SQL),
    "retime_trades_fast": (replay.retime_trades_fast, replay_sql.RETIME_TRADES_FAST_SQL),
    "late_arrivals": (replay.late_arrivals, replay_sql.LATE_ARRIVALS_SQL),
    "late_trade_drops": (replay.late_trade_drops, replay_sql.LATE_TRADE_DROPS_SQL),
    "replay_capture_kafka": (lambda s, d: replay.replay_capture_kafka(s, capture_file(s, d)),
                             replay_sql.REPLAY_CAPTURE_KAFKA_SQL),
    "replay_capture_kinesis": (lambda s, d: replay.replay_capture_kinesis(s, capture_file(s, d)),
                               replay_sql.REPLAY_CAPTURE_KINESIS_SQL),
    "stream_bars_kafka": (streams.stream_bars_kafka, streams_sql.STREAM_BARS_KAFKA_SQL),
    "stream_bars_kinesis": (streams.stream_bars_kinesis, streams_sql.STREAM_BARS_KINESIS_SQL),
    "stream_bar_archive": (streams.stream_bar_archive, streams_sql.STREAM_BAR_ARCHIVE_SQL),
    "stream_bars_deduped": (streams.stream_bars_deduped, streams_sql.STREAM_BARS_DEDUPED_SQL),
    "live_outlier_alerts": (live.live_outlier_alerts, live_sql.LIVE_OUTLIER_ALERTS_SQL),
    "late_bar_corrections": (live.late_bar_corrections, live_sql.LATE_BAR_CORRECTIONS_SQL),
    "feed_to_dashboard": (live.feed_to_dashboard, live_sql.FEED_TO_DASHBOARD_SQL),
    "merge_trade_sources": (live.merge_trade_sources, live_sql.MERGE_TRADE_SOURCES_SQL),
    "open_stream_bars": (live.open_stream_bars, live_sql.OPEN_STREAM_BARS_SQL),
    "backfill_bars_from_capture": (streams.backfill_captured_trades, streams_sql.BACKFILL_BARS_FROM_CAPTURE_SQL),
}

# Jobs whose open/close may come from any of several trades tied on (trade_time,
# trade_id); on data with such ties only the bar laws pin them down.
BAR_JOBS = {"ohlcv_1m", "ohlcv_1h", "ohlcv_1m_deduped", "kafka_batch_bars", "serving_items", "archive_bars_by_date",
            "serving_upsert_merge", "archive_latest_day", "stream_bars_kafka", "stream_bars_kinesis", "stream_bar_archive",
            "stream_bars_deduped", "backfill_bars_from_capture", "late_bar_corrections", "open_stream_bars"}
TIED_COLUMNS = ("open", "close")
