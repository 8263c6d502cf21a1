"""Several jobs on one state folder: each starts where the last committed one ended."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from stockflow import jobs
from stockflow.plans import maintenance
from stockflow.plans.state import StateStore
from stockflow.tables import Tables
from tests.builders import CHANNELS, T0, write_tables


def _tables(spark, counts, **more):
    """A snapshot of made-up SKUs on three channels; the stored state knows A at 10 everywhere."""
    names = ["OPENCART", "LAZADA", "SHOPEE"]
    rows = [(ch, sku, n, None, f"{i}", f"{i}", i * 10 + j)
            for i, (sku, per) in enumerate(counts.items()) for j, (ch, n) in enumerate(zip(names, per)) if n is not None]
    more.setdefault("sync_channels", CHANNELS)
    return write_tables(
        spark, channel_listings=rows, stock_master=[("A", 10, 1)], sync_batches=[(1, T0, "test")],
        stock_baseline=[(ch, "A", 10, 1, False) for ch in names], **more)


def _accept(row):
    return {"error_code": "0"}


def _counts(df):
    return {r["sku"]: r["stock"] for r in df.collect()}


def test_jobs_follow_each_other_in_one_folder(spark):
    state = tempfile.mkdtemp(prefix="stockflow-state-")
    store = StateStore(spark, state)
    sold = _tables(spark, {"A": (10, 8, 7), "B": (4, 4, 4)})
    assert _counts(jobs.sync_inventory(spark, sold, state_dir=state, send=_accept)) == {"A": 5, "B": 4}
    # the same snapshot again changes nothing
    assert _counts(jobs.sync_inventory(spark, sold, state_dir=state, send=_accept)) == {"A": 5, "B": 4}
    assert store.committed() == [2]

    forced = _tables(spark, {"A": (5, 5, 5), "B": (4, 4, 4)}, stock_overrides=[("A", 20)])
    assert _counts(jobs.apply_overrides(spark, forced, state_dir=state, send=_accept)) == {"A": 20, "B": 4}
    settled = _tables(spark, {"A": (20, 20, 20), "B": (4, 4, 4)})
    assert _counts(jobs.sync_inventory(spark, settled, state_dir=state, send=_accept)) == {"A": 20, "B": 4}
    assert store.read("outbox", 4).count() == 0

    pruned = _tables(spark, {"A": (20, 20, 20), "B": (None, 4, 4)})
    assert _counts(jobs.cleanup_master(spark, pruned, state_dir=state)) == {"A": 20}
    restored = jobs.restore_to_batch(spark, settled, batch_id=2, state_dir=state, send=_accept)
    assert _counts(restored) == {"A": 5, "B": 4}

    fresh = _tables(spark, {"A": (90, 5, 5)})
    assert _counts(jobs.bootstrap_state(spark, fresh, state_dir=state)) == {"A": 90}
    assert _counts(jobs.sync_inventory(spark, fresh, state_dir=state, send=_accept)) == {"A": 90}
    assert store.committed() == [2, 3, 4, 5, 6, 7, 8]
    assert _counts(store.read("stock_master", 2)) == {"A": 5, "B": 4}


def test_a_catalogue_that_returns_to_an_earlier_state_is_applied(spark):
    state = tempfile.mkdtemp(prefix="stockflow-state-")
    for n, batches in ((10, [2]), (8, [2, 3]), (10, [2, 3, 4]), (10, [2, 3, 4])):  # the last one is a retry
        d = _tables(spark, {"A": (n, n if n == 10 else 10, 10)})
        # only OPENCART sells and restocks; the writes of the other channels are taken as refused
        got = jobs.sync_inventory(spark, d, state_dir=state, send=lambda row: {"error_code": "403"})
        assert _counts(got) == {"A": n} and StateStore(spark, state).committed() == batches


def test_overrides_and_restores_reach_a_further_channel(spark):
    on = [*CHANNELS[:-1], ("MAGENTO", 6, "first", True)]
    d = _tables(spark, {"A": (10, 10, 10)}, sync_channels=on, stock_overrides=[("A", 20)])
    t, store = Tables(spark, d), StateStore(spark, tempfile.mkdtemp(prefix="stockflow-state-"))
    listings = t.channel_listings.unionByName(t.channel_listings.limit(1).withColumn("channel", F.lit("MAGENTO")))
    request = F.struct(F.lit("PUT").alias("method"), F.lit("/stock").alias("endpoint"), F.col("target").cast("string").alias("body"))
    args = (t.stock_overrides, t.stock_master, t.stock_baseline, listings, t.sync_batches, t.channels, store)
    with pytest.raises(ValueError):
        maintenance.override_stock(*args)
    assert os.listdir(store.root) == []
    maintenance.override_stock(*args, extra_requests={"MAGENTO": request})
    sent = {r["channel"]: r["body"] for r in store.read("outbox", 2).collect()}
    assert sent["MAGENTO"] == "20" and len(sent) == 4
    with pytest.raises(ValueError):
        jobs.deliver_outbox(spark, d, _accept)


def test_a_refused_override_keeps_the_observed_count(spark):
    d = _tables(spark, {"A": (10, 10, 10)}, stock_overrides=[("A", 20)])

    def refuse_lazada(row):
        return {"error_code": "403" if row["channel"] == "LAZADA" else "0"}

    got = {r["channel"]: r["stock"] for r in jobs.settle_overrides(spark, d, send=refuse_lazada).collect()}
    assert got == {"OPENCART": 20, "LAZADA": 10, "SHOPEE": 20}


def test_a_killed_delivery_repeats_at_most_one_call_per_task(spark):
    n, calls = 40, tempfile.mkdtemp(prefix="stockflow-calls-")
    d = _tables(spark, {f"S{i}": (10, 7, None) for i in range(n)})  # LAZADA moves from 7 to 10
    state = tempfile.mkdtemp(prefix="stockflow-state-")

    def send(row, die_after=None):
        with open(f"{calls}/{row['sku']}", "a") as f:
            f.write("x")
        if die_after is not None and len(os.listdir(calls)) >= die_after:
            os._exit(1)  # the worker dies before it can save this answer
        return {"error_code": "0"}

    with pytest.raises(Exception):
        jobs.deliver_outbox(spark, d, lambda row: send(row, 15), state_dir=state, partitions=2)
    assert jobs.deliver_outbox(spark, d, send, state_dir=state, partitions=2).count() == n
    sent = [os.path.getsize(f"{calls}/{name}") for name in os.listdir(calls)]
    assert len(sent) == n and sum(sent) <= n + 2


def test_a_channel_without_a_request_is_refused_before_any_write(spark):
    d = write_tables(
        spark, sync_channels=[*CHANNELS[:-1], ("MAGENTO", 6, "first", True)],
        channel_listings=[("OPENCART", "A", 1, None, "1", None, 1)])
    state = tempfile.mkdtemp(prefix="stockflow-state-")
    with pytest.raises(ValueError):
        jobs.sync_inventory(spark, d, state_dir=state)
    assert os.listdir(state) == []
