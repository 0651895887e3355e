"""Spark-native trade analytics: feed normalisation, OHLCV bars, serving tables,
capture profiling and replay, as composable DataFrame operators for batch and streams."""

__all__ = ["functions", "operators", "plans", "schemas", "session", "sinks", "sources", "streaming"]
