"""Jobs over landed runs against a plain-Python reading of the same pages."""

import tempfile
from collections import defaultdict

import pytest

from stockflow import jobs
from stockflow.plans.state import StateStore
from stockflow.schemas import TABLES
from stockflow.sources import snapshots
from stockflow.streaming.sync import refused_runs
from tests import pages_reference as ref
from tests.builders import CHANNELS, page, write_tables
from tests.compare import duck
from tests.conftest import data_root

ENABLED = {c: policy for c, _pos, policy, on in CHANNELS if on}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def landed(request):
    d = f"{data_root()}/{request.param}"
    return d, ref.load_pages(d, "snapshot_pages")


def _listings(pages):
    """(run, channel, order, sku, stock or None) of every listing."""
    out = [(r[0], "OPENCART", (r[1], r[2]), r[3], r[4]) for r in ref.read_opencart(pages)]
    out += [(r[0], "LAZADA", r[1:4], r[4], r[5]) for r in ref.read_lazada(pages)]
    out += [(r[0], "SHOPEE", r[1:3], r[3], r[4]) for r in ref.read_shopee(pages)]
    out += [(r[0], "TIKTOK", r[1:4], r[4], r[5]) for r in ref.read_tiktok(pages)]
    out += [(r[0], "WOOCOMMERCE", (r[1], r[2]), r[3], r[4]) for r in ref.read_woocommerce(pages)]
    return [r for r in out if r[3]]


def _step(listings, master, baseline):
    """One run on plain dicts: (targets, new baseline); every write is accepted."""
    seen = defaultdict(list)
    for _run, ch, order, sku, stock in listings:
        if stock is not None:
            seen[ch, sku].append((order, stock))
    pairs = {k: None if len(v) > 1 and ENABLED[k[0]] == "reject" else min(v)[1] for k, v in seen.items()}
    out = {}
    for sku in {sku for _ch, sku in pairs}:
        mine = {ch: s for (ch, x), s in pairs.items() if x == sku}
        net = sum(s - baseline[ch, sku] for ch, s in mine.items() if s is not None and (ch, sku) in baseline)
        base = master.get(sku) if "OPENCART" in mine else None
        base = mine.get("OPENCART") if base is None else base
        if base is not None:
            out[sku] = (base, net, max(0, base + net))
    settled = {(ch, sku): out[sku][2] for (ch, sku), s in pairs.items() if s is not None and sku in out}
    return out, {**baseline, **settled}


def _whole(pages):
    ready = defaultdict(set)
    for run, ch, _expected, _ok, complete in ref.check_snapshot(pages):
        if complete:
            ready[run].add(ch)
    return ready


def test_rebuild_applies_every_whole_run_in_order(spark, landed):
    data_dir, pages = landed
    rows, want, master, baseline = _listings(pages), set(), {}, {}
    for run in sorted(r for r, chs in _whole(pages).items() if set(ENABLED) <= chs):
        out, baseline = _step([r for r in rows if r[0] == run], master, baseline)
        master = {sku: target for sku, (_b, _n, target) in out.items()}
        want |= {(run, sku, *v) for sku, v in out.items()}
    got = [tuple(r) for r in jobs.rebuild_state(spark, data_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_rebuild_reads_page_bodies_once_and_each_run_apart(spark, tmp_path, monkeypatch):
    parsed = []
    facts = snapshots.page_facts
    monkeypatch.setattr(snapshots, "page_facts", lambda pages, *more: parsed.append(more) or facts(pages, *more))
    jobs.rebuild_state(spark, f"{data_root()}/sf0.001", str(tmp_path / "state"))
    assert parsed == [("body",)]
    applied = {p.name.split("=")[1] for p in (tmp_path / "state" / "stock_master").glob("batch=*")}
    assert applied and {p.name for p in (tmp_path / "state" / "landed_listings").glob("run_id=*")} == {f"run_id={r}" for r in applied}


def test_refused_runs_name_every_reason(spark, landed):
    data_dir, pages = landed
    status = {r[:2]: r[2:] for r in ref.check_snapshot(pages)}
    unread = {r[:1] + (ch,) for ch, read, at in (("OPENCART", ref.read_opencart, 4), ("LAZADA", ref.read_lazada, 5), ("WOOCOMMERCE", ref.read_woocommerce, 4))
              for r in read(pages) if r[at] is None}
    listed, homes = {r[0] for r in ref.read_opencart(pages)}, {r[0] for r in ref.default_warehouse(pages) if r[2]}
    want = set()
    for run in {p["run_id"] for p in pages}:
        for ch in ENABLED:
            if (run, ch) not in status:
                want.add((run, ch, "no_pages"))
                continue
            expected, ok, _complete = status[run, ch]
            found = {
                "missing_pages": expected is None or ok != expected, "bad_count": (run, ch) in unread,
                "empty_catalogue": ch == "OPENCART" and ok > 0 and run not in listed,
                "no_warehouse": ch == "TIKTOK" and run not in homes,
            }
            want |= {(run, ch, reason) for reason, yes in found.items() if yes}
    got = [tuple(r) for r in jobs.refused_runs(spark, data_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def _run_pages(run, stock, warehouse=True, tiktok_stock=None):
    """Made-up pages of one run in which every channel lists the SKU A."""
    kinds = [{"warehouse_id": "W", "warehouse_type": 1}] if warehouse else []
    tiktok = {"id": "1", "skus": [{"id": "1", "seller_sku": "A", "stock_infos": [{"available_stock": tiktok_stock or stock}]}]}
    sku = {"SellerSku": "A", "SkuId": "1", "quantity": stock, "Available": stock}
    pages = [
        ("OPENCART", "products", [{"product_id": "1", "model": "A", "quantity": stock}], {}),
        ("LAZADA", "products", {"code": "0", "data": {"total_products": 1, "products": [{"item_id": "1", "skus": [sku]}]}}, {}),
        ("SHOPEE", "index", {"items": [{"item_id": "1"}], "more": False}, {}),
        ("SHOPEE", "detail", {"item": {"item_id": "1", "item_sku": "A", "stock": stock, "variations": []}}, {}),
        ("TIKTOK", "warehouses", {"data": {"warehouse_list": kinds}}, {}),
        ("TIKTOK", "products", {"data": {"total": 1, "products": [tiktok]}}, {}),
        ("WOOCOMMERCE", "products", [{"id": "1", "sku": "A", "stock_quantity": stock}], {"X-WP-TotalPages": "1"}),
    ]
    return [page(run, ch, kind, 1, body, headers=headers, minutes=run) for ch, kind, body, headers in pages]


def test_the_stream_records_unusable_runs_and_goes_on(spark):
    runs = {1: _run_pages(1, 10), 2: _run_pages(2, 9, warehouse=False), 3: _run_pages(3, 8, tiktok_stock="N/A"), 4: _run_pages(4, 7)[:-1]}
    d, state = write_tables(spark, catalog_pages=runs[1]), tempfile.mkdtemp(prefix="stockflow-stream-")

    def land(rows):
        spark.createDataFrame(rows, TABLES["catalog_pages"]).coalesce(1).write.mode("append").parquet(f"{d}/catalog_pages.parquet")
        return {r["sku"]: r["stock"] for r in jobs.stream_sync(spark, d, state, send=lambda row: {"error_code": "0"}).collect()}

    assert land(runs[2]) == {"A": 10}
    assert [tuple(r) for r in refused_runs(spark, state).collect()] == [(2, "TIKTOK", "no_warehouse")]
    assert land(runs[3] + runs[4]) == {"A": 10}
    # every channel sold one of ten in run 5, which is applied although three runs before it were not
    assert land(_run_pages(5, 9)) == {"A": 5}
    assert {tuple(r) for r in refused_runs(spark, state).collect()} == {
        (2, "TIKTOK", "no_warehouse"), (3, "TIKTOK", "bad_count"), (4, "WOOCOMMERCE", "no_pages")}
    assert StateStore(spark, state).last_run() == 5


def test_tiktok_writes_need_a_warehouse(spark):
    d = write_tables(
        spark, channel_listings=[("OPENCART", "A", 5, None, "1", None, 1), ("TIKTOK", "A", 9, None, "1", "1", 2)], stock_master=[("A", 5, 1)])
    with pytest.raises(ValueError):
        jobs.outbox_tiktok(spark, d)
    assert jobs.outbox_tiktok(spark, d, warehouse_id="W").count() == 1


def test_churn_compares_whole_catalogues(spark, landed):
    data_dir, pages = landed
    gaps = {r[0] for r in ref.join_item_details(pages)}
    skus, want = defaultdict(set), set()
    for run, ch, _order, sku, _stock in _listings(pages):
        skus[run, ch].add(sku)
    ready = _whole(pages)
    for ch in ENABLED:
        runs = sorted(r for r in ready if ch in ready[r] and not (ch == "SHOPEE" and r in gaps))
        for before, run in zip(runs, runs[1:]):
            old, new = skus[before, ch], skus[run, ch]
            want |= {(run, ch, s, "appeared", before) for s in new - old}
            want |= {(run, ch, s, "disappeared", before) for s in old - new}
    got = [tuple(r) for r in jobs.listing_churn(spark, data_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_reserved_units_and_their_moves(spark, landed):
    data_dir, pages = landed
    held = defaultdict(list)
    for r in ref.read_lazada(pages):
        if r[4]:
            held[r[4], r[0]].append(r[6])
    want, last = set(), {}
    for (sku, run), units in sorted(held.items()):
        if None in units:
            continue
        total, before = sum(units), last.get(sku)
        want.add((run, sku, len(units), total, before, None if before is None else total - before))
        last[sku] = total
    got = [tuple(r) for r in jobs.reserved_units(spark, data_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_sync_from_pages_uses_the_newest_whole_run(spark, landed):
    data_dir, pages = landed
    warehouses = {r[0] for r in ref.default_warehouse(pages) if r[2]}
    runs = [r for r, chs in _whole(pages).items() if set(ENABLED) <= chs and r in warehouses]
    state = tempfile.mkdtemp(prefix="stockflow-landed-")
    if not runs:
        with pytest.raises(ValueError):
            jobs.sync_landed_run(spark, data_dir, state_dir=state)
        return
    con = duck(data_dir)
    master = dict(con.sql("SELECT sku, stock FROM stock_master").fetchall())
    baseline = {(ch, sku): n for ch, sku, n in con.sql(
        "SELECT channel, sku, min(stock) FROM stock_baseline GROUP BY ALL "
        "HAVING min(stock) = max(stock) AND NOT bool_or(unreliable)").fetchall()}
    out, _ = _step([r for r in _listings(pages) if r[0] == max(runs)], master, baseline)
    b = con.sql("SELECT max(batch_id) + 1 FROM sync_batches").fetchall()[0][0]
    want = {(sku, target, b) for sku, (_base, _net, target) in out.items()}
    for _ in range(2):  # applied again, the run changes nothing
        got = [tuple(r) for r in jobs.sync_landed_run(spark, data_dir, state_dir=state).collect()]
        assert len(got) == len(want) and set(got) == want
