"""Page readers and snapshot checks against a plain-Python reading of the same pages."""

from collections import Counter

import pytest

from stockflow import jobs
from stockflow.schemas import PAGES
from stockflow.sources import snapshots
from stockflow.sources.pages import classify_responses
from stockflow.tables import Tables
from tests import pages_reference as ref
from tests.compare import norm

CASES = [
    "classify_responses", "read_opencart", "read_lazada", "read_tiktok", "read_woocommerce",
    "read_shopee", "join_item_details", "check_snapshot", "default_warehouse", "dedupe_pages",
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed(request):
    from tests.conftest import data_root

    d = f"{data_root()}/{request.param}"
    return d, ref.load_pages(d)


@pytest.mark.parametrize("name", CASES)
def test_reader_matches_python_reference(spark, landed, name):
    data_dir, pages = landed
    got = Counter(tuple(norm(x) for x in r) for r in getattr(jobs, name)(spark, data_dir).collect())
    want = Counter(tuple(norm(x) for x in r) for r in getattr(ref, name)(pages))
    assert got == want, (
        f"{name}: unexpected {list((got - want).items())[:3]} missing {list((want - got).items())[:3]}"
    )


def test_load_snapshots_splits_reader_rows_by_completeness(spark, landed):
    import tempfile

    data_dir, _pages = landed
    complete = {(r["run_id"], r["channel"]): r["complete"] for r in jobs.check_snapshot(spark, data_dir).collect()}
    readers = {
        "OPENCART": jobs.read_opencart, "LAZADA": jobs.read_lazada, "SHOPEE": jobs.read_shopee,
        "TIKTOK": jobs.read_tiktok, "WOOCOMMERCE": jobs.read_woocommerce,
    }
    want_ok, want_bad = Counter(), Counter()
    for channel, read in readers.items():
        for r in read(spark, data_dir).collect():
            row = (r["run_id"], channel, r["sku"], r["stock"], r["product_ref"])
            (want_ok if complete.get((r["run_id"], channel)) else want_bad)[row] += 1
    state = tempfile.mkdtemp(prefix="stockflow-snap-")
    snap = jobs.load_snapshots(spark, data_dir, state_dir=state)
    got_ok = Counter((r["run_id"], r["channel"], r["sku"], r["stock"], r["product_ref"]) for r in snap.collect())
    quarantined = spark.read.parquet(f"{state}/quarantined_listings").collect()
    got_bad = Counter((r["run_id"], r["channel"], r["sku"], r["stock"], r["product_ref"]) for r in quarantined)
    assert got_ok == want_ok
    assert got_bad == want_bad
    assert all(r["reason"] == "incomplete_snapshot" for r in quarantined)
    keys = Counter((r["run_id"], r["channel"], r["seq"]) for r in snap.collect())
    assert all(n == 1 for n in keys.values())  # seq orders listings uniquely within a run


def test_channel_without_catalogue_pages_expects_one(spark):
    from tests.builders import page, write_tables

    # made-up landed pages: TIKTOK landed only its warehouse list, SHOPEE only a detail record
    pages = [
        page(1, "TIKTOK", "warehouses", 1, {"data": {"warehouse_list": [{"warehouse_id": "W1", "warehouse_type": 1}]}}),
        page(1, "SHOPEE", "detail", 1, {"item": {"item_id": 5, "item_sku": "A", "stock": 3}}),
        page(1, "OPENCART", "products", 1, [{"product_id": 1, "model": "A", "quantity": 3}]),
    ]
    d = write_tables(spark, catalog_pages=pages)
    got = {r["channel"]: (r["pages_expected"], r["pages_ok"], r["complete"]) for r in jobs.check_snapshot(spark, d).collect()}
    assert got == {"TIKTOK": (1, 0, False), "SHOPEE": (None, 0, False), "OPENCART": (1, 1, True)}


def test_all_channels_are_parsed_in_one_scan(spark, landed):
    data_dir, _pages = landed
    pages = Tables(spark, data_dir).catalog_pages
    plan = snapshots.parse_pages(pages)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 1


def test_a_body_that_repeats_a_key_does_not_count_as_json(spark):
    # made-up bodies: what a repeated key means differs between parsers, so the call counts as failed
    bodies = [("OPENCART", '[{"model": "A", "quantity": 1, "quantity": 2}]'), ("OPENCART", '[{"model": "A", "quantity": 1}]')]
    rows = [(1, ch, "products", i, 200, {}, body, None) for i, (ch, body) in enumerate(bodies)]
    found = classify_responses(spark.createDataFrame(rows, PAGES)).orderBy("page").collect()
    assert [(r["failed"], r["error_code"]) for r in found] == [(True, "200"), (False, None)]
