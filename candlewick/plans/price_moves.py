"""Jobs on how prices move, without the capture's bad prints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import price_moves
from candlewick.operators.ordered import materialize
from candlewick.operators.quality import flag_outliers, iqr_fences
from candlewick.plans.common import CAPTURED, table


def _sound_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured trades with a price inside their symbol's exact outlier fences."""
    trades = table(spark, tables_dir, CAPTURED).select("symbol", "price", "trade_time", "buyer_maker", "trade_id")
    return flag_outliers(trades, iqr_fences(trades, rel_error=None)).where("price IS NOT NULL AND NOT is_outlier")


def price_after_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's mean price change one minute after trades of either side."""
    return price_moves.change_after_trades(_sound_trades(spark, tables_dir))


def return_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which symbols move together: the correlation of their hourly returns."""
    returns = materialize(price_moves.hourly_returns(_sound_trades(spark, tables_dir)), "hourly_returns")
    return price_moves.return_correlations(returns)
