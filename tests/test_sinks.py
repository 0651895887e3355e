class FailingOnceClient:
    """A fake stream client that fails the first records of its first put."""

    def __init__(self, fail_first: int = 0):
        self.fail_first = fail_first

    def put_records(self, StreamName, Records):
        if self.fail_first:
            n, self.fail_first = min(self.fail_first, len(Records)), 0
            results = [{"ErrorCode": "ProvisionedThroughputExceededException"}] * n + [{}] * (len(Records) - n)
            return {"FailedRecordCount": n, "Records": results}
        return {"FailedRecordCount": 0, "Records": [{} for _ in Records]}


def test_items_are_put_whole_in_store_sized_batches(spark, data_root):
    from decimal import Decimal

    from candlewick.plans.bars import serving_items
    from candlewick.sinks.serving import put_items

    def checking_store():
        class Store:
            """A fake key-value store that checks every item it is given."""

            def put_items(self, items):
                assert 0 < len(items) <= 25
                for item in items:
                    assert item["symbol"] and item["window_start"].endswith("Z")
                    assert item["close"] is None or isinstance(item["close"], Decimal)
        return Store()

    items = serving_items(spark, f"{data_root}/sf0.001")
    counts = put_items(items, checking_store).collect()
    assert sum(r.items for r in counts) == items.count()
    assert sum(r.calls for r in counts) >= items.count() / 25
