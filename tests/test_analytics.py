"""Approximate reports, order statistics, forecasting, restore and whole runs, each checked
against a brute-force answer over the same rows."""

import datetime as dt
import json
import math
import tempfile
import time
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stockflow import jobs
from stockflow.operators import settle
from stockflow.plans.state import StateStore
from stockflow.schemas import TABLES
from stockflow.sources.snapshots import page_facts
from stockflow.tables import Tables, read_state
from tests.builders import CHANNELS, T0, write_tables
from tests.compare import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


def nearest_rank(values, q):
    s = sorted(values)
    return s[max(1, math.ceil(q * len(s))) - 1]


def one(con, sql):
    return con.sql(sql).fetchall()[0][0]


# ---- order statistics -----------------------------------------------------------------


def test_delta_quantiles_within_rank_bounds(spark, data_dir):
    con = duck(data_dir)
    per = defaultdict(list)
    for ch, d in con.sql("SELECT channel, delta FROM stock_movements").fetchall():
        per[ch].append(d)
    got = {r["channel"]: r for r in jobs.approx_delta_quantiles(spark, data_dir).collect()}
    assert set(got) == set(per)
    for ch, vals in per.items():
        assert got[ch]["rows"] == len(vals)
        present = set(vals)
        for col, q in [("q50", 0.5), ("q90", 0.9), ("q99", 0.99)]:
            v = got[ch][col]
            assert v in present
            assert nearest_rank(vals, max(q - 0.01, 0.0)) <= v <= nearest_rank(vals, min(q + 0.01, 1.0))


# ---- sketches and shares --------------------------------------------------------------

def test_distinct_skus_within_two_percent(spark, data_dir):
    con = duck(data_dir)
    valid = "FROM channel_listings WHERE sku IS NOT NULL AND sku <> ''"
    exact = dict(con.sql(f"SELECT channel, count(DISTINCT sku) {valid} GROUP BY channel").fetchall())
    exact["ALL"] = one(con, f"SELECT count(DISTINCT sku) {valid}")
    got = {r["channel"]: r["est_skus"] for r in jobs.approx_distinct_skus(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for ch, n in exact.items():
        assert abs(got[ch] - n) <= 0.02 * n, ch


def test_heavy_hitters_by_exact_share(spark, data_dir):
    con = duck(data_dir)
    total = one(con, "SELECT count(*) FROM stock_movements")
    counts = dict(con.sql("SELECT sku, count(*) FROM stock_movements GROUP BY sku").fetchall())
    got = {r["sku"]: r["est_share"] for r in jobs.heavy_hitter_skus(spark, data_dir).collect()}
    for sku, n in counts.items():
        share = n / total
        if share >= 0.01:
            assert sku in got
        if share < 0.009:
            assert sku not in got
        if sku in got:
            assert abs(got[sku] - share) <= 0.001
    assert set(got) <= set(counts)


def test_sku_variants_match_python_folding(spark, data_dir):
    con = duck(data_dir)
    pairs = con.sql(
        "SELECT DISTINCT sku, channel FROM channel_listings WHERE sku IS NOT NULL AND sku <> ''"
    ).fetchall()
    raw, chans = defaultdict(set), defaultdict(set)
    for sku, ch in pairs:
        folded = unicodedata.normalize("NFC", sku).casefold().strip()
        if folded:
            raw[folded].add(sku)
            chans[folded].add(ch)
    want = {f: (len(s), sorted(s), len(chans[f])) for f, s in raw.items() if len(s) >= 2}
    got = {
        r["folded"]: (r["n_variants"], list(r["variants"]), r["n_channels"])
        for r in jobs.sku_variants(spark, data_dir).collect()
    }
    assert got == want


def test_sku_variants_shuffle_codes_once_by_sku_and_once_by_folded_form(spark):
    codes = [
        ("LAZADA", "ab"), ("LAZADA", "ab"), ("SHOPEE", "AB"), ("LAZADA", " Ab"),  # one product on two channels
        (None, "x"), ("LAZADA", "X"),  # a listing without a channel still counts as a variant
        ("LAZADA", " "), ("LAZADA", "\t"), ("LAZADA", ""), ("LAZADA", None), ("LAZADA", "alone"),
    ]
    listings = [(channel, sku, 1, None, None, None, i) for i, (channel, sku) in enumerate(codes)]
    got = jobs.sku_variants(spark, write_tables(spark, channel_listings=listings))
    assert sorted(tuple(r) for r in got.collect()) == [("ab", 3, [" Ab", "AB", "ab"], 2), ("x", 2, ["X", "x"], 1)]
    plan = got._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan and "Expand" not in plan
    assert plan.count("ArrowEvalPython") == 1  # after the grouping by SKU, not on every listing


# ---- forecasting ----------------------------------------------------------------------

def demand_rates(con, alpha):
    """Daily demand per SKU by the forecast's rule, in pandas; (rates, run table)."""
    b = con.sql("SELECT batch_id, started_at FROM sync_batches").df().sort_values(["started_at", "batch_id"])
    b["prev"] = b["started_at"].shift(1)
    last = b["started_at"].max()
    b = b[b["prev"].notna()].copy()
    b["days"] = (b["started_at"] - b["prev"]).dt.total_seconds() / 86400.0
    b["weight"] = (1.0 - alpha) ** ((last - b["started_at"]).dt.total_seconds() / 86400.0)
    m = con.sql(
        "SELECT DISTINCT * FROM stock_movements WHERE batch_id IN (SELECT batch_id FROM sync_batches)"
    ).df()
    m = m[m["delta"] < 0]
    sales = m.assign(units=-m["delta"]).groupby(["sku", "batch_id"], as_index=False)["units"].sum()
    j = sales.merge(b, on="batch_id")
    j["part"] = j["weight"] * j["units"]
    return j.groupby("sku")["part"].sum() / (b["weight"] * b["days"]).sum(), b


def test_hourly_sales_of_one_unit_forecast_24_a_day(spark):
    from stockflow.operators.forecast import forecast_daily_demand

    start = dt.datetime(2024, 3, 1, 5, tzinfo=dt.timezone.utc)
    runs = spark.createDataFrame([(i, start + dt.timedelta(hours=i), "1") for i in range(1, 60)], TABLES["sync_batches"])
    sold = spark.createDataFrame([(i, "OPENCART", "A", 100 - i, 99 - i, -1) for i in range(2, 60)], TABLES["stock_movements"])
    days = forecast_daily_demand(sold, runs, 2).collect()
    assert [r["forecast_units"] for r in days] == pytest.approx([24.0, 24.0])


def test_forecast_matches_pandas(spark, data_dir):
    horizon = 7
    rate, b = demand_rates(duck(data_dir), 0.3)
    last_day = b["started_at"].max().date()
    got = jobs.forecast_daily_demand(spark, data_dir, horizon).toPandas()
    assert len(got) == len(rate) * horizon
    for r in got.itertuples():
        step = (r.day - last_day).days
        assert 1 <= step <= horizon
        assert r.forecast_units == pytest.approx(rate[r.sku], rel=1e-9)


def test_stockout_risk_matches_pandas(spark, data_dir):
    con = duck(data_dir)
    rate, _b = demand_rates(con, 0.3)
    master = dict(con.sql("SELECT sku, stock FROM stock_master").fetchall())
    got = {r["sku"]: r for r in jobs.stockout_risk(spark, data_dir, 7).collect()}
    want = {sku: r for sku, r in rate.items() if sku in master and r > 0}
    assert set(got) == set(want)
    for sku, r in want.items():
        left = max(master[sku], 0)
        g = got[sku]
        assert g["stock"] == master[sku]
        assert g["daily_units"] == pytest.approx(r, rel=1e-9)
        assert g["days_of_cover"] == pytest.approx(left / r, rel=1e-9)
        assert g["at_risk"] == (r * 7 > left)


# ---- whole runs -----------------------------------------------------------------------

# (sku, master, baseline [(channel, stock, flagged)], listings [(channel, stock)])
RUN_CASES = [
    ("two-sales", 10, [("OPENCART", 10, False), ("LAZADA", 10, False), ("SHOPEE", 10, False)],
     [("OPENCART", 10), ("LAZADA", 8), ("SHOPEE", 7)]),
    ("new-sku", None, [], [("OPENCART", 7), ("LAZADA", 3)]),
    ("flagged", 4, [("OPENCART", 4, False), ("LAZADA", 4, True)], [("OPENCART", 4), ("LAZADA", 9)]),
    ("unseeded", None, [("LAZADA", 6, False)], [("LAZADA", 5)]),
    ("oversold", 2, [("OPENCART", 2, False), ("LAZADA", 2, False), ("SHOPEE", 2, False)],
     [("OPENCART", 2), ("LAZADA", 0), ("SHOPEE", 1)]),
    ("pruned", 9, [("LAZADA", 9, False)], [("LAZADA", 8)]),
]


def _run_tables(spark, master, baseline, listings, batches):
    rows = [(ch, sku, stock, None, f"{ch}-{sku}", None, i) for i, (ch, sku, stock) in enumerate(listings)]
    return write_tables(
        spark, channel_listings=rows, stock_master=master, stock_baseline=baseline, sync_batches=batches,
    )


def _apply_all(row):
    return {"error_code": "0", "error_text": None}


def test_second_run_after_applied_writes_plans_nothing(spark):
    master = [(sku, m, 1) for sku, m, _b, _l in RUN_CASES if m is not None]
    baseline = [(ch, sku, s, 1, f) for sku, _m, base, _l in RUN_CASES for ch, s, f in base]
    listings = [(ch, sku, s) for sku, _m, _b, lst in RUN_CASES for ch, s in lst]
    d1 = _run_tables(spark, master, baseline, listings, [(1, T0, "test")])
    state = tempfile.mkdtemp(prefix="stockflow-run-")
    first = {r["sku"]: (r["stock"], r["batch_id"]) for r in
             jobs.sync_inventory(spark, d1, state_dir=state, send=_apply_all, run_time=T0).collect()}
    assert first == {"two-sales": (5, 2), "new-sku": (7, 2), "flagged": (4, 2), "oversold": (0, 2)}

    store = StateStore(spark, state)
    sent = {(r["channel"], r["sku"]) for r in store.read("outbox", 2).collect()}
    assert sent == {
        ("OPENCART", "two-sales"), ("LAZADA", "two-sales"), ("SHOPEE", "two-sales"),
        ("LAZADA", "new-sku"), ("LAZADA", "flagged"), ("OPENCART", "oversold"), ("SHOPEE", "oversold"),
    }
    journal = {(r["channel"], r["sku"]): r["delta"] for r in store.read("stock_movements", 2).collect()}
    assert journal == {
        ("LAZADA", "two-sales"): -2, ("SHOPEE", "two-sales"): -3, ("LAZADA", "unseeded"): -1,
        ("LAZADA", "oversold"): -2, ("SHOPEE", "oversold"): -1, ("LAZADA", "pruned"): -1,
    }

    # the channels now hold what was written; everything else is unchanged
    targets = {sku: s for sku, (s, _b) in first.items()}
    after = [(ch, sku, targets[sku] if (ch, sku) in sent else s) for ch, sku, s in listings]
    master2 = [tuple(r) for r in store.read("stock_master", 2).select("sku", "stock", "batch_id").collect()]
    baseline2 = [tuple(r) for r in store.read("stock_baseline", 2).collect()]
    batches2 = [(1, T0, "test"), (2, T0 + dt.timedelta(hours=1), "test")]
    d2 = _run_tables(spark, master2, baseline2, after, batches2)
    assert jobs.plan_pushes(spark, d2).count() == 0
    preview = {r["sku"]: r["target"] for r in jobs.preview_sync(spark, d2).collect()}
    assert preview == targets
    flags = {(r["channel"], r["sku"]): r["unreliable"] for r in store.read("stock_baseline", 2).collect()}
    assert flags[("LAZADA", "flagged")] is False
    # an unseeded SKU's baseline never moves, so its change is journalled again
    again = {(r["channel"], r["sku"]): r["delta"] for r in jobs.journal_movements(spark, d2).collect()}
    assert again == {("LAZADA", "unseeded"): -1, ("LAZADA", "pruned"): -1}


def test_prune_refuses_empty_or_disabled_channel(spark):
    # the prune channel has only a listing without a SKU
    empty = write_tables(
        spark,
        channel_listings=[("OPENCART", "", 3, None, None, None, 1), ("LAZADA", "A", 1, None, None, None, 2)],
        stock_master=[("A", 1, 1)],
    )
    disabled_channels = [(c, p, pol, en and c != "OPENCART") for c, p, pol, en in CHANNELS]
    disabled = write_tables(
        spark, sync_channels=disabled_channels,
        channel_listings=[("OPENCART", "A", 3, None, None, None, 1)], stock_master=[("A", 1, 1)],
    )
    for d in (empty, disabled):
        state = tempfile.mkdtemp(prefix="stockflow-prune-")
        with pytest.raises(ValueError):
            jobs.cleanup_master(spark, d, state_dir=state)
        with pytest.raises(ValueError):
            jobs.stale_skus(spark, d)
        with pytest.raises(ValueError):
            jobs.sync_inventory(spark, d, state_dir=state)
        assert not StateStore(spark, state).exists("stock_master")


def test_restore_replays_to_the_batch(spark):
    batches = [(b, T0 + dt.timedelta(days=b), "test") for b in range(1, 5)]
    movements = [
        (2, "LAZADA", "X", 10, 7, -3), (3, "LAZADA", "X", 7, 0, -20), (4, "SHOPEE", "X", 5, 10, 5),
        (2, "LAZADA", "Y", 4, 3, -1),
        (3, "SHOPEE", "Z", 6, 8, 2), (3, "SHOPEE", "Z", 6, 8, 2),  # an exact repeat counts once
    ]
    listings = [("OPENCART", s, 1, None, f"p{s}", None, i) for i, s in enumerate("VWXYZ")]
    d = write_tables(
        spark, sync_batches=batches, stock_movements=movements, channel_listings=listings,
        # V was forced to 6 in batch 3; Y and W were rewritten after it, and only the journal tells of Y
        push_audit=[(3, T0, ch, "V", 1, 6, "0", None) for ch in ("OPENCART", "LAZADA")],
        stock_master=[("V", 9, 4), ("W", 7, 4), ("X", 10, 1), ("Y", 50, 4), ("Z", 1, 1)],
    )
    state = tempfile.mkdtemp(prefix="stockflow-restore-")
    got = {r["sku"]: (r["stock"], r["batch_id"]) for r in
           jobs.restore_to_batch(spark, d, batch_id=3, state_dir=state).collect()}
    # X: 10 - 3 = 7, then 7 - 20 floors at 0; Y: 4 - 1 = 3; Z: 1 + 2 = 3; all under a new batch 5
    assert got == {"V": (6, 5), "W": (7, 4), "X": (0, 5), "Y": (3, 5), "Z": (3, 5)}
    assert [tuple(r) for r in StateStore(spark, state).read("not_restored", 5).collect()] == [("W", 7)]
    box = {(r["channel"], r["sku"]) for r in StateStore(spark, state).read("outbox", 5).collect()}
    assert box == {("OPENCART", s) for s in "VXYZ"}


def test_read_state_by_key_is_exact(spark):
    d = write_tables(
        spark,
        stock_master=[("A", 1, 1), ("a", 2, 1), (" A", 3, 1), ("B", 4, 2)],
        stock_baseline=[("LAZADA", "A", 1, 1, False), ("SHOPEE", "A", 5, 1, True), ("LAZADA", "B", 4, 2, False)],
    )
    assert read_state(spark, d, "stock_master").count() == 4
    wanted = spark.createDataFrame([("A",), ("C",), ("A",)], "sku string")
    assert {tuple(r) for r in read_state(spark, d, "stock_master", wanted).collect()} == {("A", 1, 1)}
    pairs = spark.createDataFrame([("SHOPEE", "A"), ("SHOPEE", "B")], "channel string, sku string")
    got = {tuple(r) for r in read_state(spark, d, "stock_baseline", pairs).collect()}
    assert got == {("SHOPEE", "A", 5, 1, True)}


def test_utc_buckets_ignore_session_time_zone(spark):
    from pyspark.sql import functions as F

    from stockflow.functions import utc_day, utc_hour

    micros = [0, 1, 3_599_999_999, 3_600_000_000, 86_399_999_999, 86_400_000_000, 1_767_225_599_000_000, -1]
    df = spark.createDataFrame([(m,) for m in micros], "m long").select("m", F.timestamp_micros("m").alias("ts"))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")  # a zone with a half-hour offset
        rows = df.select(
            "m", utc_day(F.col("ts")).alias("d"), F.unix_micros(utc_hour(F.col("ts"))).alias("h")
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    for r in rows:
        assert r["d"] == (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=r["m"])).date()
        assert r["h"] == (r["m"] // 3_600_000_000) * 3_600_000_000


def test_flag_streaks_match_python(spark, data_dir):
    con = duck(data_dir)
    per_batch = defaultdict(bool)
    for ch, sku, b, code, text in con.sql(
        "SELECT DISTINCT channel, sku, batch_id, error_code, error_text FROM push_audit"
    ).fetchall():
        key = (ch, sku, b)
        per_batch[key] = per_batch[key] or (code == "0" and (text or "").strip() != "")
    history = defaultdict(list)
    for (ch, sku, b), unconfirmed in per_batch.items():
        history[(ch, sku)].append((b, unconfirmed))
    runs = [b for (b,) in con.sql("SELECT batch_id FROM sync_batches").fetchall()]
    hidden = {
        (r["channel"], r["sku"]): r["suppressed_delta"]
        for r in jobs.stock_deltas(spark, data_dir).collect() if r["status"] == "unreliable"
    }
    want = {}
    for ch, sku in con.sql("SELECT DISTINCT channel, sku FROM stock_baseline WHERE unreliable").fetchall():
        h = history.get((ch, sku), [])
        cleared = max((b for b, u in h if not u), default=None)
        since = min((b for b, u in h if u and (cleared is None or b > cleared)), default=max((b for b, u in h if u), default=None))
        streak = sum(1 for b, u in h if u and (cleared is None or b > cleared))
        n_runs = 0 if since is None else sum(1 for b in runs if b >= since)
        want[(ch, sku)] = (since, n_runs, streak, hidden.get((ch, sku)))
    got = {
        (r["channel"], r["sku"]): (r["flagged_since"], r["runs_flagged"], r["streak"], r["suppressed_delta"])
        for r in jobs.flag_streaks(spark, data_dir).collect()
    }
    assert got == want


def test_new_listing_requests_parse_back(spark, data_dir):
    asked = {r["sku"]: r for r in jobs.cross_list(spark, data_dir).collect()}
    sent = jobs.outbox_new_listings(spark, data_dir).collect()
    assert {r["sku"] for r in sent} == set(asked) and len(sent) == len(asked)
    for r in sent:
        body, want = json.loads(r["body"]), asked[r["sku"]]
        assert body["images"] == [{"url": u} for u in want["images"]]
        assert body["logistics"] == [{"logistic_id": 40013, "enabled": True, "size_id": 1}]
        assert (body["item_sku"], body["name"], body["description"]) == (r["sku"], want["name"], want["description"])
        assert (body.get("price"), body["stock"], body["category_id"], body["weight"]) == (want["price"], want["stock"], 5067, 0.2)


def test_prune_keeps_the_masters_of_earlier_batches(spark, data_dir):
    with tempfile.TemporaryDirectory() as state:
        first = jobs.cleanup_master(spark, data_dir, state_dir=state).count()
        again = jobs.cleanup_master(spark, data_dir, state_dir=state)
        b = settle.next_batch_id(Tables(spark, data_dir).sync_batches)
        store = StateStore(spark, state)
        assert store.read("stock_master", b).count() == store.read("stock_master", b + 1).count() == again.count() == first


def test_a_run_starts_at_the_right_instant_in_any_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "Asia/Bangkok")
    time.tzset()
    try:
        now = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)
        record = settle.record_batch(spark, spark.createDataFrame([], TABLES["sync_batches"]), now, "1")
        assert record.select(F.unix_seconds("started_at")).first()[0] == int(now.timestamp())
    finally:
        monkeypatch.undo()
        time.tzset()


def test_a_product_without_skus_hides_no_bad_count(spark):
    body = json.dumps({"code": "0", "data": {"total_products": 2, "products": [
        {"item_id": 1}, {"item_id": 2, "skus": [{"SellerSku": "A", "SkuId": 3, "quantity": "N/A", "Available": "N/A"}]}]}})
    page = spark.createDataFrame([(1, "LAZADA", "products", 0, 200, {}, body, T0)], TABLES["catalog_pages"])
    assert page_facts(page).first()["bad"]
