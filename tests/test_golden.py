"""Hand-derived cases for each branch of the merge, the settle outcomes, reports and replay."""

from collections import Counter

from pyspark.sql import functions as F

from stockflow import jobs
from stockflow.operators.reconcile import Plan
from stockflow.plans.state import StateStore
from stockflow.tables import Tables
from tests.builders import T0, page, write_tables

# One SKU per case. Listings: (channel letter, stock); '!' marks an unreliable baseline.
# case: (master, baseline, listings, target, movements, pushes)
MERGE_CASES = {
    "steady": (10, ["O10", "L10", "S10"], ["O10", "L10", "S10"], 10, {}, set()),
    "two-sales": (10, ["O10", "L10", "S10"], ["O10", "L8", "S7"], 5, {"L": -2, "S": -3}, {"O", "L", "S"}),
    "restock-and-sale": (10, ["O10", "L10"], ["O30", "L9"], 29, {"O": 20, "L": -1}, {"O", "L"}),
    "changes-cancel": (10, ["O10", "L10"], ["O12", "L8"], 10, {"O": 2, "L": -2}, {"O", "L"}),
    "oversold": (2, ["O2", "L2", "S2"], ["O2", "L0", "S1"], 0, {"L": -2, "S": -1}, {"O", "S"}),
    "floor-after-sum": (1, ["O5", "L5"], ["O0", "L9"], 0, {"O": -5, "L": 4}, {"L"}),
    "new-listing": (10, ["O10"], ["O10", "L99"], 10, {}, {"L"}),
    "new-sku": (None, [], ["O7", "L3"], 7, {}, {"L"}),
    "delisted-on-one": (10, ["O10", "L10"], ["O10"], 10, {}, set()),
    "listed-nowhere": (10, ["O10"], [], None, {}, set()),
    "unseeded": (None, ["L5"], ["L4"], None, {"L": -1}, set()),
    "unreliable-channel": (10, ["O10", "L10!"], ["O10", "L4"], 10, {}, {"L"}),
    "flag-stays-set": (10, ["O10", "L10!"], ["O10", "L10"], 10, {}, set()),
    "duplicate-first-wins": (10, ["O10", "S10"], ["O10", "S9", "S50"], 9, {"S": -1}, {"O"}),
    "duplicate-rejected": (10, ["O10", "L10"], ["O9", "L3", "L50"], 9, {"O": -1}, set()),
    "reseed-counts-twice": (None, ["O10"], ["O8"], 6, {"O": -2}, {"O"}),
}

NAMES = {"O": "OPENCART", "L": "LAZADA", "S": "SHOPEE"}


def _merge_tables(spark):
    listings, baseline, master = [], [], []
    seq = 0
    for sku, (m, base, lst, *_rest) in MERGE_CASES.items():
        if m is not None:
            master.append((sku, m, 1))
        for b in base:
            baseline.append((NAMES[b[0]], sku, int(b[1:].rstrip("!")), 1, b.endswith("!")))
        for item in lst:
            seq += 1
            listings.append((NAMES[item[0]], sku, int(item[1:]), None, f"p{seq}", None, seq))
    # a listing without a SKU, and a repeated copy of one listing, change nothing
    listings.append(("OPENCART", None, 3, None, None, None, 999))
    listings.append(("OPENCART", "", 3, None, None, None, 998))
    listings.append(listings[0])
    return write_tables(
        spark, channel_listings=listings, stock_baseline=baseline, stock_master=master,
        sync_batches=[(1, T0, "test")],
    )


def test_merge_cases(spark):
    d = _merge_tables(spark)
    t = Tables(spark, d)
    plan = Plan(t.channel_listings, t.stock_master, t.stock_baseline, t.channels, "OPENCART", None)
    targets = {r.sku: r.target for r in plan.targets.collect()}
    moves = {}
    for r in plan.movements(F.lit(2)).collect():
        moves.setdefault(r.sku, {})[r.channel[0]] = r.delta
    pushes = {}
    for r in plan.pushes.collect():
        pushes.setdefault(r.sku, set()).add(r.channel[0])
    for sku, (_m, _b, _l, target, movements, push) in MERGE_CASES.items():
        assert targets.get(sku) == target, sku
        assert moves.get(sku, {}) == movements, sku
        assert pushes.get(sku, set()) == push, sku


def test_targets_never_negative_and_order_free(spark):
    d = _merge_tables(spark)
    a = Counter(tuple(r) for r in jobs.preview_sync(spark, d).collect())
    t = Tables(spark, d)
    shuffled = t.channel_listings.orderBy("sku", ascending=False).repartition(5)
    plan = Plan(shuffled, t.stock_master, t.stock_baseline, t.channels, "OPENCART", "OPENCART")
    b = Counter(tuple(r) for r in plan.targets.collect())
    assert a == b
    assert all(r[3] >= 0 for r in a)


# Observed 8, target 5, LAZADA flag previously set; one SKU per receipt case.
SETTLE_CASES = {
    "ok-no-readback": (("0", None, None, False), "applied", 5, False, "0"),
    "ok-readback-match": (("0", None, 5, False), "applied", 5, False, "0"),
    "refused": (("403", "no permission", None, False), "rejected", 8, False, "403"),
    "ok-readback-differs": (("0", None, 8, False), "unconfirmed", 5, True, "0"),
    "refused-readback-differs": (("501", "bad", 8, False), "unconfirmed", 5, True, "0"),
    "readback-failed": (("0", None, None, True), "unknown", 8, True, None),
    "no-receipt": (None, "unknown", 8, True, None),
}


def test_settle_outcomes(spark):
    listings, baseline, master, receipts = [], [], [], []
    seq = 0
    for sku, (receipt, *_rest) in SETTLE_CASES.items():
        master.append((sku, 5, 1))
        baseline += [("OPENCART", sku, 5, 1, False), ("LAZADA", sku, 8, 1, True)]
        for ch, s in (("OPENCART", 5), ("LAZADA", 8)):
            seq += 1
            listings.append((ch, sku, s, 0 if ch == "LAZADA" else None, f"i{seq}", f"v{seq}", seq))
        if receipt is not None:
            code, text, readback, failed = receipt
            row = (2, "LAZADA", sku, code, text, readback, failed, T0)
            receipts += [row, row]  # an exact repeat counts once
    d = write_tables(
        spark, channel_listings=listings, stock_baseline=baseline, stock_master=master,
        push_receipts=receipts, sync_batches=[(1, T0, "test")],
    )
    confirmed = {r.sku: r for r in jobs.confirm_pushes(spark, d).collect()}
    new_base = {(r.channel, r.sku): r for r in jobs.upsert_baseline(spark, d).collect()}
    logged = {r.sku: r for r in jobs.log_pushes(spark, d).collect()}
    for sku, (_r, outcome, stock, flag, code) in SETTLE_CASES.items():
        assert confirmed[sku].outcome == outcome, sku
        assert confirmed[sku].observed_stock == 8 and confirmed[sku].target == 5
        assert new_base[("LAZADA", sku)].stock == stock, sku
        assert new_base[("LAZADA", sku)].unreliable == flag, sku
        assert new_base[("LAZADA", sku)].batch_id == 2
        assert new_base[("OPENCART", sku)].stock == 5  # in sync: observed, flag kept
        assert (logged[sku].error_code if sku in logged else None) == code, sku
    assert "read-back" in logged["ok-readback-differs"].error_text


def test_settling_keeps_the_rows_of_other_pairs(spark):
    listings = [("OPENCART", "A", 5, None, None, None, 1), ("OPENCART", "A", 5, None, None, None, 1)]
    new = [("OPENCART", "A", 5, 2, True)]
    replaced = [("OPENCART", "A", 4, 1, False), ("OPENCART", "A", 5, 1, True)]  # conflicting counts
    kept = [
        ("OPENCART", "a", 5, 1, False),  # another SKU: text is exact
        ("LAZADA", "A", 7, 1, False), ("LAZADA", "A", 8, 1, False),  # not listed, conflicting
        ("OPENCART", None, 3, 1, False), (None, "A", 3, 1, False), (None, None, None, None, None),
    ]
    d = write_tables(
        spark, channel_listings=listings, stock_master=[("A", 5, 1)], sync_batches=[(1, T0, "test")],
        stock_baseline=replaced + kept + kept,
    )
    assert Counter(tuple(r) for r in jobs.upsert_baseline(spark, d).collect()) == Counter(new + kept)


def test_settling_reads_the_catalogue_once_without_the_references_of_writes(spark, monkeypatch):
    written = []
    monkeypatch.setattr(StateStore, "write", lambda _self, rows, *_a, **_k: written.append(rows))
    jobs.upsert_baseline(spark, write_tables(spark, channel_listings=[("OPENCART", "A", 5, None, None, None, 1)]))
    plan = written[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("seq:bigint") == 1 and "product_ref" not in plan


def test_confirming_writes_reads_the_catalogue_once(spark):
    d = write_tables(spark, channel_listings=[("OPENCART", "A", 5, None, None, None, 1)])
    plan = jobs.confirm_pushes(spark, d)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("seq:bigint") == 1


REPORT_CASES = {
    "all-equal": (["O5", "L5", "S5"], False, False, False),
    "one-differs": (["O5", "L4", "S5"], True, True, False),
    "shopee-missing": (["O5", "L5"], True, False, True),
    "differs-and-missing": (["O5", "L4"], True, True, True),
    "anchor-only": (["O5"], True, False, False),
    "no-anchor": (["L5"], False, False, False),
}


def test_reports(spark):
    baseline = []
    for sku, (rows, *_r) in REPORT_CASES.items():
        for b in rows:
            baseline.append((NAMES[b[0]], sku, int(b[1:]), 1, False))
            baseline.append((NAMES[b[0]], sku, int(b[1:]), 1, False))  # exact repeat
    d = write_tables(spark, stock_baseline=baseline)
    got = [
        {r.sku for r in fn(spark, d).collect()}
        for fn in (jobs.discrepancies, jobs.listed_discrepancies, jobs.missing_in_channel)
    ]
    for sku, (_rows, *flags) in REPORT_CASES.items():
        assert [sku in g for g in got] == flags, sku
    text = jobs.format_report(spark, d).collect()
    assert all(len(r.sku_text) == 30 and len(r.oc_text) == 5 for r in text)
    assert {r.sh_text for r in text} >= {"NO SH"}


def test_replay_floors_after_each_batch(spark):
    moves = [(b, "LAZADA", "SKU-A", 0, 0, n) for b, n in ((2, -5), (3, 4), (4, -1))]
    moves.append(moves[0])  # an exact repeat counts once
    moves.append((9, "LAZADA", "SKU-A", 0, 0, 100))  # never committed
    d = write_tables(
        spark, stock_master=[("SKU-A", 3, 1)], stock_movements=moves,
        sync_batches=[(b, T0, "t") for b in (1, 2, 3, 4)],
    )
    got = sorted((r.batch_id, r.stock) for r in jobs.replay_movements(spark, d).collect())
    assert got == [(2, 0), (3, 4), (4, 3)]


def test_reader_cases(spark):
    pages = [
        page(1, "OPENCART", "products", 1, [{"product_id": 1, "model": "A", "quantity": "12"},
                                            {"product_id": 2, "model": "B ", "quantity": 12},
                                            {"product_id": 3, "model": "C", "quantity": "N/A"}]),
        page(2, "OPENCART", "products", 1, []),
        page(1, "LAZADA", "products", 1, {"code": "0", "data": {"total_products": 120, "products": [
            {"item_id": 7, "skus": [{"SellerSku": "A", "SkuId": 70, "quantity": 10, "Available": 7},
                                    {"SellerSku": "B", "SkuId": 71, "quantity": "10"}]}]}}),
        page(1, "LAZADA", "products", 2, {"code": "0", "data": {"total_products": 120, "products": []}}),
        page(1, "LAZADA", "products", 3, {"code": "ApiCallLimit", "message": "slow down"}),
        page(1, "SHOPEE", "index", 1, {"items": [{"item_id": 20000000001}, {"item_id": 20000000002},
                                                 {"item_id": 20000000003}], "more": False}),
        page(1, "SHOPEE", "detail", 1, {"item": {"item_id": 20000000001, "item_sku": "P", "stock": 5,
             "variations": [{"variation_id": 81, "variation_sku": "V1", "stock": 1},
                            {"variation_id": 82, "variation_sku": "V2", "stock": "2"}]}}),
        page(1, "SHOPEE", "detail", 2, {"item": {"item_id": 20000000002, "item_sku": "Q", "stock": 4,
             "variations": [{"variation_id": 83, "variation_sku": "V3", "stock": 4}]}}),
        page(1, "SHOPEE", "detail", 3, {"error": "error_server", "msg": "system busy"}),
        page(1, "TIKTOK", "products", 1, {"code": 0, "data": {"total": 3, "products": [
            {"id": "1", "skus": [{"id": "11", "seller_sku": "T1",
                                  "stock_infos": [{"available_stock": 3}, {"available_stock": 4}, {}]}]},
            {"id": "2", "skus": [{"id": "21", "seller_sku": "T2", "stock_infos": []}]},
            {"id": "3"}]}}),
        page(1, "WOOCOMMERCE", "products", 1, [
            {"id": 1, "sku": "W1", "stock_quantity": None}, {"id": 2, "sku": "", "stock_quantity": 3},
            {"id": 3, "sku": "W3", "stock_quantity": 0}], headers={"X-WP-TotalPages": "1"}),
        page(1, "WOOCOMMERCE", "products", 2, "<html>502 Bad Gateway</html>", status=502),
    ]
    d = write_tables(spark, catalog_pages=pages)
    oc = {(r.run_id, r.sku): (r.stock, r.bad_count) for r in jobs.read_opencart(spark, d).collect()}
    assert oc == {(1, "A"): (12, False), (1, "B "): (12, False), (1, "C"): (None, True)}
    lz = {r.sku: (r.stock, r.reserved, r.product_ref, r.variant_ref) for r in jobs.read_lazada(spark, d).collect()}
    assert lz == {"A": (7, 3, "7", "70"), "B": (10, 0, "7", "71")}
    sh = sorted((r.item_pos, r.sub_pos, r.sku, r.stock, r.variant_ref) for r in jobs.read_shopee(spark, d).collect())
    assert sh == [(1, 0, "V1", 1, "81"), (1, 1, "V2", 2, "82"), (2, 0, "Q", 4, None)]
    tk = {r.sku: r.stock for r in jobs.read_tiktok(spark, d).collect()}
    assert tk == {"T1": 7, "T2": 0}
    wc = {r.sku: r.stock for r in jobs.read_woocommerce(spark, d).collect()}
    assert wc == {"W3": 0}
    cls = {(r.channel, r.page, r.kind): (r.failed, r.error_code) for r in jobs.classify_responses(spark, d).collect()}
    assert cls[("SHOPEE", 3, "detail")] == (True, "200")
    assert cls[("LAZADA", 3, "products")] == (True, "ApiCallLimit")
    assert cls[("WOOCOMMERCE", 2, "products")] == (True, "502")
    snap = {(r.run_id, r.channel): (r.pages_expected, r.pages_ok, r.complete) for r in jobs.check_snapshot(spark, d).collect()}
    assert snap[(1, "LAZADA")] == (3, 2, False)
    assert snap[(2, "OPENCART")] == (1, 1, False)  # empty catalogue
    assert snap[(1, "OPENCART")][2] is False  # a count that cannot be read
    assert snap[(1, "TIKTOK")] == (1, 1, True)
    assert snap[(1, "SHOPEE")] == (1, 1, True)
    missing = {(r.item_pos, r.reason) for r in jobs.join_item_details(spark, d).collect()}
    assert missing == {(3, "failed")}
