"""Streams give the batch answer however rows are split, and survive a restart."""

import tempfile
from collections import Counter

from stockflow import jobs
from stockflow.schemas import TABLES
from tests import pages_reference as ref
from tests.compare import duck, norm


def _split_copy(spark, src_dir, name, parts, dest=None):
    """Copy one table into a folder of several files (a stream lands them one by one)."""
    dest = dest or tempfile.mkdtemp(prefix="stockflow-stream-")
    df = spark.read.schema(TABLES[name]).parquet(f"{src_dir}/{name}.parquet")
    df.repartition(parts).write.mode("append").parquet(f"{dest}/{name}.parquet")
    return dest


def test_movement_totals_split_repeats_and_restart(spark, sf001):
    data = _split_copy(spark, sf001, "stock_movements", 4)
    _split_copy(spark, sf001, "stock_movements", 3, data)  # every row lands twice
    state = tempfile.mkdtemp(prefix="stockflow-state-")
    got = jobs.stream_movement_totals(spark, data, state, max_files=2)
    con = duck(sf001)
    want = con.sql("""
        WITH m AS (SELECT DISTINCT * FROM stock_movements)
        SELECT channel, sku, CAST(sum(delta) AS BIGINT), CAST(sum(CASE WHEN delta < 0 THEN -delta ELSE 0 END) AS BIGINT),
               CAST(sum(CASE WHEN delta > 0 THEN delta ELSE 0 END) AS BIGINT), count(*)
        FROM m GROUP BY 1, 2""").fetchall()
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want)
    # a restart with one more file of old rows changes nothing
    _split_copy(spark, sf001, "stock_movements", 1, data)
    again = jobs.stream_movement_totals(spark, data, state, max_files=2)
    assert Counter(tuple(r) for r in again.collect()) == Counter(tuple(r) for r in want)


def test_push_failures_match_batch(spark, sf001):
    data = _split_copy(spark, sf001, "push_audit", 5)
    got = jobs.stream_push_failures(spark, data, tempfile.mkdtemp(), max_files=1)
    want = duck(sf001).sql("""
        SELECT channel, date_trunc('hour', timezone('UTC', logged_at)) AS hour, count(*),
               count(*) FILTER (WHERE error_code <> '0'),
               count(*) FILTER (WHERE error_code = '0' AND trim(coalesce(error_text, ''), ' \t\n\r') <> '')
        FROM push_audit GROUP BY 1, 2""").fetchall()
    assert Counter(tuple(norm(x) for x in r) for r in got.collect()) == Counter(tuple(norm(x) for x in r) for r in want)


def test_page_landing_matches_prefix_checks(spark, odd):
    data = _split_copy(spark, odd, "catalog_pages", 6)
    state = tempfile.mkdtemp()
    got = {(r.run_id, r.channel): r for r in jobs.stream_page_landing(spark, data, state, max_files=1).collect()}
    emitted = [(r.run_id, r.channel) for r in spark.read.parquet(f"{state}/completed_snapshots").collect()]
    assert Counter(emitted) == Counter(key for key, r in got.items() if r.complete_at is not None)  # each once
    pages = ref.load_pages(odd)
    final = {(r[0], r[1]): r[2:] for r in ref.check_snapshot(pages)}
    assert set(got) == set(final)
    for key, r in got.items():
        assert (r.pages_expected, r.pages_ok, r.complete) == final[key], key
        mine = [p for p in pages if (p["run_id"], p["channel"]) == key]
        assert r.first_landed_at == min(p["landed_at"] for p in mine)
        when = None
        for t in sorted({p["landed_at"] for p in mine}):
            prefix = [p for p in mine if p["landed_at"] <= t]
            if dict(((a, b), c) for a, b, *c in ref.check_snapshot(prefix))[key][2]:
                when = t
                break
        assert r.complete_at == when, key


def test_stream_sync_equals_runs_applied_in_order(spark, sf001):
    from pyspark.sql import functions as F

    from stockflow.plans import sync
    from stockflow.plans.state import StateStore
    from stockflow.sources.snapshots import all_listings
    from stockflow.tables import Tables

    state = tempfile.mkdtemp(prefix="stockflow-sync-")
    streamed = Counter(tuple(r) for r in jobs.stream_sync(spark, sf001, state).collect())
    # the same snapshots applied as plain batch runs, one after another
    t = Tables(spark, sf001)
    store = StateStore(spark, tempfile.mkdtemp(prefix="stockflow-batch-"))
    master, baseline, batches = t.stock_master, t.stock_baseline, t.sync_batches
    no_receipts = spark.createDataFrame([], TABLES["push_receipts"])
    runs = sorted(r.run_id for r in t.catalog_pages.select("run_id").distinct().collect())
    for run in runs:
        rows = all_listings(t.catalog_pages.where(F.col("run_id") == run)).where(~F.col("bad_count"))
        lst = rows.drop("run_id", "bad_count")
        b = int(batches.agg(F.max("batch_id")).first()[0]) + 1
        master = sync.sync_inventory(spark, lst, master, baseline, batches, t.channels, store, receipts=no_receipts, warehouse_id="W")
        baseline = store.read("stock_baseline", b)
        batches = batches.unionByName(store.read("sync_batches", b))
    assert streamed == Counter(tuple(r) for r in master.collect())
    # a restart finds every run applied and changes nothing
    again = Counter(tuple(r) for r in jobs.stream_sync(spark, sf001, state).collect())
    assert again == streamed
