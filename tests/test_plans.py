"""Physical plan shape: what stays in the JVM, what shuffles, what reaches the scan."""

from candlewick.plans import bars, serving


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bars_are_one_aggregation_with_map_side_partials_and_no_python(spark, data_root):
    plan = _plan(bars.ohlcv_1m(spark, f"{data_root}/sf0.001"))
    assert "partial_min_by" in plan and "partial_sum" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "ReadSchema: struct<symbol:string,price:double,quantity:double,trade_time:bigint,trade_id:bigint>" in plan


def test_symbol_lookup_reaches_the_scan(spark, data_root):
    plan = _plan(serving.dashboard_history(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(symbol), EqualTo(symbol,QRXUSD)]" in plan


def test_history_for_all_symbols_limits_before_the_shuffle(spark, data_root):
    plan = _plan(serving.bar_history_all_symbols(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan


def test_ordered_scan_shuffles_the_rows_once(spark, data_root):
    from pyspark.sql import functions as F

    from candlewick.operators.ordered import PART, _scanned
    from candlewick.plans.replay import arrival_order
    trades = spark.read.parquet(f"{data_root}/sf0.001/captured_trades.parquet")
    plan = _plan(_scanned(trades, arrival_order(), 4, "trade_time", prev=True).where(F.col(PART) >= 0))
    assert "Exchange" not in plan  # read back from the written scan, nothing left to shuffle
    ranged = trades.repartitionByRange(4, *arrival_order()).sortWithinPartitions(*arrival_order())
    assert _plan(ranged).count("Exchange") == 1


def test_hot_symbol_spreads_over_ranges(spark):
    from pyspark.sql import functions as F

    from candlewick.operators.ordered import PART, range_parts
    # Made-up prices: one symbol holds nine tenths of the rows and most distinct prices.
    hot = F.col("id") % 10 != 0
    df = spark.range(20000).select(
        F.when(hot, F.lit("HOT")).otherwise(F.lit("COLD")).alias("symbol"),
        F.when(hot, F.col("id") % 4999).otherwise(F.col("id") % 50).cast("double").alias("price"))
    counts = df.groupBy("symbol", "price").count()
    ranged = range_parts(counts, [F.col("symbol"), F.col("price")], 8)
    hot_ranges = ranged.where(F.col("symbol") == "HOT").select(PART).distinct().count()
    assert hot_ranges >= 6


def test_newest_archive_day_prunes_other_days(spark, data_root, scratch):
    plan = _plan(bars.archive_latest_day(spark, f"{data_root}/sf0.001", f"{scratch}/archive"))
    assert "PartitionFilters: [isnotnull(bar_date" in plan and "(bar_date#" in plan


def test_scratch_folders_are_removed_after_the_block(spark, data_root):
    import os

    from candlewick.plans.replay import trade_gaps
    from candlewick.session import scratch_folders
    with scratch_folders(spark) as made:
        rows = trade_gaps(spark, f"{data_root}/sf0.001").count()
        local = [p.replace("file:", "", 1) for p in made]
        assert made and all(os.path.isdir(p) for p in local)
    assert rows > 0 and not any(os.path.exists(p) for p in local)
