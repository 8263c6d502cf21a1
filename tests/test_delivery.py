"""Outbox encoding parses back, and delivery retries, isolates failures and resumes."""

import json
import tempfile
import xml.etree.ElementTree as ET
from urllib.parse import parse_qs

import pandas as pd
from pyspark import TaskContext

from stockflow import jobs
from stockflow.operators import outbox
from stockflow.operators.outbox import Throttled
from stockflow.schemas import TABLES
from tests.builders import T0, write_tables

# Made-up SKUs with characters that must survive each encoding.
ODD_SKUS = ["A&B=C+D E", "<tag>&amp;", " lead", "ÁO-ĐỎ-01", "tab\there"]


def _pushes(spark):
    rows = []
    for i, sku in enumerate(ODD_SKUS):
        for ch in ["OPENCART", "LAZADA", "SHOPEE", "TIKTOK", "WOOCOMMERCE"]:
            variant = str(80000000000 + i) if ch in ("SHOPEE", "TIKTOK", "LAZADA") and i % 2 == 0 else None
            rows.append((ch, sku, 9, 5, 3 if ch == "LAZADA" else None, str(20000000000 + i), variant))
    return spark.createDataFrame(
        rows, "channel string, sku string, observed_stock long, target long, reserved long, "
              "product_ref string, variant_ref string")


def test_bodies_parse_back(spark):
    box = {(r.channel, r.sku): r for r in outbox.build_outbox(_pushes(spark), 7, "WH1").collect()}
    for sku in ODD_SKUS:
        oc = parse_qs(box[("OPENCART", sku)].body, keep_blank_values=True, strict_parsing=True)
        assert oc == {"model": [sku], "quantity": ["5"]}
        xml = box[("LAZADA", sku)].body
        node = ET.fromstring(xml).find("./Product/Skus/Sku")
        assert node.find("SellerSku").text == sku
        assert node.find("Quantity").text == "8"  # target 5 plus 3 held by open orders
        sh = json.loads(box[("SHOPEE", sku)].body)
        assert sh["stock"] == 5 and isinstance(sh["item_id"], int) and sh["item_id"] > 2**32
        tk = json.loads(box[("TIKTOK", sku)].body)
        assert tk["skus"][0]["stock_infos"] == [{"warehouse_id": "WH1", "available_stock": 5}]
        wc = box[("WOOCOMMERCE", sku)]
        assert json.loads(wc.body) == {"stock_quantity": 5} and wc.endpoint.startswith("products/")
    assert box[("SHOPEE", ODD_SKUS[0])].endpoint.endswith("update_variation_stock")
    assert box[("SHOPEE", ODD_SKUS[1])].endpoint.endswith("update_stock")


def fake_send(row):
    """A made-up channel: throttles a SKU once per attempt until the third, fails another."""
    if row["sku"].startswith("tab"):
        raise ConnectionError("made-up network failure")
    if row["sku"] == " lead" and row["channel"] == "LAZADA":
        raise Throttled("api call limit")
    return {"error_code": "0", "readback_stock": 5 if row["channel"] == "LAZADA" else None}


def test_delivery_retries_and_isolates(spark):
    box = outbox.build_outbox(_pushes(spark), 7, "WH1")
    got = {(r.channel, r.sku): r for r in outbox.deliver_outbox(box, fake_send, partitions=3, retries=3, pause=0).collect()}
    assert len(got) == box.count()
    assert got[("LAZADA", " lead")].error_code == "throttled" and got[("LAZADA", " lead")].attempts == 4
    assert got[("OPENCART", "tab\there")].error_code == "communication_error"
    assert got[("OPENCART", ODD_SKUS[0])].error_code == "0"
    assert got[("LAZADA", ODD_SKUS[0])].readback_stock == 5


def test_channels_are_called_from_tasks_of_their_own(spark):
    def tell_task(row):
        return {"error_code": "0", "error_text": str(TaskContext.get().partitionId())}

    rows = [(1, ch, f"S{i}", "PUT", "/", "") for ch in ("LAZADA", "SHOPEE", "TIKTOK") for i in range(50)]
    box = spark.createDataFrame(rows, TABLES["outbox"])
    tasks = {}
    for r in outbox.deliver_outbox(box, tell_task, partitions=3, limits={"LAZADA": 1}).collect():
        tasks.setdefault(r["channel"], set()).add(r["error_text"])
    assert {ch: len(t) for ch, t in tasks.items()} == {"LAZADA": 1, "SHOPEE": 3, "TIKTOK": 3}
    assert len(set().union(*tasks.values())) == 7
    assert outbox.deliver_outbox(box.limit(0), tell_task).count() == 0


def test_delivery_resumes_without_resending(spark):
    listings = [("OPENCART", f"S{i}", 10, None, str(i), None, i) for i in range(6)]
    listings += [("LAZADA", f"S{i}", 7, 0, str(i), str(i), 100 + i) for i in range(6)]
    baseline = [("OPENCART", f"S{i}", 10, 1, False) for i in range(6)]
    baseline += [("LAZADA", f"S{i}", 10, 1, False) for i in range(6)]
    d = write_tables(spark, channel_listings=listings, stock_baseline=baseline,
                     stock_master=[(f"S{i}", 10, 1) for i in range(6)], sync_batches=[(1, T0, "t")])
    state = tempfile.mkdtemp(prefix="stockflow-deliver-")
    first = jobs.deliver_outbox(spark, d, lambda row: {"error_code": "0"}, state_dir=state, pause=0)
    n = first.count()
    assert n == 6  # OPENCART moves from 10 to the target 7
    again = jobs.deliver_outbox(spark, d, lambda row: (_ for _ in ()).throw(AssertionError("resent")),
                                state_dir=state, pause=0)
    assert again.count() == n


def test_risk_scores_match_pandas(spark, sf001):
    from tests.compare import duck

    got = {(r.channel, r.sku): r.score for r in jobs.predict_unreliable_pairs(spark, sf001).collect()}
    con = duck(sf001)
    audit = con.sql("SELECT DISTINCT * FROM push_audit").df()
    base = con.sql("SELECT channel, sku, bool_or(unreliable) AS flagged FROM stock_baseline GROUP BY 1, 2").df()
    ok = audit[audit.error_code == "0"].copy()
    ok["unc"] = ok.error_text.fillna("").str.strip() != ""
    per = ok.groupby(["channel", "sku"]).agg(writes=("unc", "size"), unconfirmed=("unc", "sum")).reset_index()
    rate = per.groupby("channel").apply(lambda g: g.unconfirmed.sum() / g.writes.sum(), include_groups=False)
    moves = con.sql("SELECT channel, sku, count(*) AS moves FROM (SELECT DISTINCT * FROM stock_movements) GROUP BY 1, 2").df()
    pairs = per.merge(base, on=["channel", "sku"], how="outer").merge(moves, on=["channel", "sku"], how="left")
    pairs = pairs.fillna({"writes": 0, "unconfirmed": 0, "moves": 0})
    pairs["activity"] = [int(m + 1).bit_length() - 1 for m in pairs.moves]
    alike = pairs.groupby(["channel", "activity"])[["writes", "unconfirmed"]].sum()
    for r in pairs.itertuples():
        f = int(r.flagged is True or r.flagged == 1)  # missing (NaN) means not flagged
        n, failed = alike.loc[(r.channel, r.activity)]
        expected = (failed + 100 * rate.get(r.channel, 0.0)) / (n + 100)
        want = (r.unconfirmed + f + 10 * expected) / (r.writes + f + 10)
        assert abs(got[(r.channel, r.sku)] - want) < 1e-9
    assert len(got) == len(pairs)
    assert pd.notna(list(got.values())).all()


def test_pairs_that_move_often_are_scored_by_their_like(spark):
    # busy pairs (7 changes each) fail every other read-back, quiet ones none; NEW and STILL have no write yet
    audit = [(b, T0, "LAZADA", f"{kind}{i}", 5, 4, "0", "mismatch" if kind == "BUSY" and b % 2 else None) for kind in ("BUSY", "QUIET") for i in range(9) for b in range(1, 21)]
    moved = [(b, "LAZADA", sku, 5, 4, -1) for sku in [*(f"BUSY{i}" for i in range(9)), "NEW"] for b in range(1, 8)]
    baseline = [("LAZADA", sku, 4, 20, False) for sku in ("NEW", "STILL")]
    d = write_tables(spark, push_audit=audit, stock_movements=moved, stock_baseline=baseline)
    score = {r.sku: r.score for r in jobs.predict_unreliable_pairs(spark, d).collect()}
    assert len(score) == 20 and score["NEW"] > 2 * score["STILL"] > 0
    assert score["BUSY0"] > 0.4 and score["QUIET0"] < 0.1
