"""Plain-Python reading of landed pages, used to check the Spark readers row by row.

Follows the rules of each channel's pages directly, one page at a time.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict

import duckdb

_WHOLE = re.compile(r"\s*[-+]?[0-9]+\s*")


def load_pages(data_dir: str, table: str = "catalog_pages") -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rel = con.sql(f"SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    cols = rel.columns
    out = []
    for r in rel.fetchall():
        d = dict(zip(cols, r))
        d["landed_at"] = d["landed_at"].replace(tzinfo=None) if d["landed_at"] else None
        d["headers"] = dict(d["headers"] or {})
        out.append(d)
    return out


def as_text(v):
    """How a JSON value reads into a text field: strings as they are, others as JSON."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v)


def whole(v):
    t = as_text(v)
    if t is None or not _WHOLE.fullmatch(t):
        return None
    n = int(t)
    return n if -(2**63) <= n < 2**63 else None


def parse(body):
    try:
        return json.loads(body)
    except (TypeError, ValueError):
        return None


def classify(p) -> tuple[bool, str | None, str | None]:
    j = parse(p["body"])
    status, ch = p["http_status"], p["channel"]
    if j is None and p["body"] != "null":
        return True, str(status), None
    d = j if isinstance(j, dict) else {}
    if ch == "LAZADA":
        code = as_text(d.get("code"))
        if code is not None and code != "0":
            return True, code, as_text(d.get("message"))
        return False, None, None
    if ch == "SHOPEE":
        err = as_text(d.get("error"))
        if status >= 300 or (err is not None and err != ""):
            msg = as_text(d.get("msg"))
            return True, str(status), msg if msg is not None else err
        return False, None, None
    if ch == "WOOCOMMERCE":
        if status >= 300:
            return True, as_text(d.get("code")), as_text(d.get("message"))
        return False, None, None
    if status >= 300:
        return True, str(status), None
    return False, None, None


def kept_good(pages, channel, kind):
    """(run_id, page) -> parsed body of the last landed copy that did not fail."""
    best = {}
    for p in pages:
        if p["channel"] != channel or p["kind"] != kind or classify(p)[0]:
            continue
        key = (p["run_id"], p["page"])
        rank = (p["landed_at"], p["body"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, p)
    return {k: parse(v[1]["body"]) for k, v in best.items()}


def _get(d, *path):
    for k in path:
        if not isinstance(d, dict):
            return None
        d = d.get(k)
    return d


def _list(v):
    return v if isinstance(v, list) else []


def read_opencart(pages):
    rows = []
    for (run, page), body in kept_good(pages, "OPENCART", "products").items():
        for i, e in enumerate(_list(body)):
            e = e if isinstance(e, dict) else {}
            s = whole(e.get("quantity"))
            rows.append((run, page, i, as_text(e.get("model")), s, as_text(e.get("product_id")), s is None))
    return rows


def lazada_counts(q, a):
    qn, an = whole(q), whole(a)
    if a is not None:
        if an is None or qn is None:
            return None, None, True
        return an, qn - an, False
    if qn is None:
        return None, None, True
    return qn, 0, False


def read_lazada(pages):
    rows = []
    for (run, page), body in kept_good(pages, "LAZADA", "products").items():
        for i, prod in enumerate(_list(_get(body, "data", "products"))):
            for j, s in enumerate(_list(_get(prod, "skus"))):
                stock, reserved, bad = lazada_counts(s.get("quantity"), s.get("Available"))
                rows.append((run, page, i, j, as_text(s.get("SellerSku")), stock, reserved,
                             as_text(prod.get("item_id")), as_text(s.get("SkuId")), bad))
    return rows


def read_tiktok(pages):
    rows = []
    for (run, page), body in kept_good(pages, "TIKTOK", "products").items():
        for i, prod in enumerate(_list(_get(body, "data", "products"))):
            for j, s in enumerate(_list(_get(prod, "skus"))):
                total = sum((whole(x.get("available_stock")) or 0) for x in _list(s.get("stock_infos")))
                rows.append((run, page, i, j, as_text(s.get("seller_sku")), total,
                             as_text(prod.get("id")), as_text(s.get("id"))))
    return rows


def read_woocommerce(pages):
    rows = []
    for (run, page), body in kept_good(pages, "WOOCOMMERCE", "products").items():
        for i, e in enumerate(_list(body)):
            sku = as_text(e.get("sku"))
            if not sku or e.get("stock_quantity") is None:
                continue
            s = whole(e.get("stock_quantity"))
            rows.append((run, page, i, sku, s, as_text(e.get("id")), s is None))
    return rows


def shopee_index(pages):
    """run -> list of (position, item_id) over good index pages in page order."""
    by_run = defaultdict(list)
    for (run, page), body in kept_good(pages, "SHOPEE", "index").items():
        by_run[run].append((page, _list(_get(body, "items"))))
    out = {}
    for run, pl in by_run.items():
        pos, items = 0, []
        for _, its in sorted(pl, key=lambda x: x[0]):
            for it in its:
                pos += 1
                items.append((pos, as_text(_get(it, "item_id"))))
        out[run] = items
    return out


def read_shopee(pages):
    details = kept_good(pages, "SHOPEE", "detail")
    rows = []
    for run, items in shopee_index(pages).items():
        for pos, item_id in items:
            body = details.get((run, pos))
            item = _get(body, "item")
            if not isinstance(item, dict):
                continue
            ref = as_text(item.get("item_id")) or item_id
            vs = _list(item.get("variations"))
            if len(vs) >= 2:
                for k, v in enumerate(vs):
                    s = whole(v.get("stock"))
                    rows.append((run, pos, k, as_text(v.get("variation_sku")), s, ref,
                                 as_text(v.get("variation_id")), s is None))
            else:
                s = whole(item.get("stock"))
                rows.append((run, pos, 0, as_text(item.get("item_sku")), s, ref, None, s is None))
    return rows


def join_item_details(pages):
    seen = defaultdict(list)
    for p in pages:
        if p["channel"] == "SHOPEE" and p["kind"] == "detail":
            seen[(p["run_id"], p["page"])].append(not classify(p)[0])
    rows = []
    for run, items in shopee_index(pages).items():
        for pos, item_id in items:
            copies = seen.get((run, pos))
            if not copies:
                rows.append((run, pos, item_id, "missing"))
            elif not any(copies):
                rows.append((run, pos, item_id, "failed"))
    return rows


def check_snapshot(pages):
    keys = {(p["run_id"], p["channel"]) for p in pages}
    out = []
    for run, ch in keys:
        kind = "index" if ch == "SHOPEE" else "products"
        mine = [p for p in pages if p["run_id"] == run and p["channel"] == ch and p["kind"] == kind]
        good = [p for p in mine if not classify(p)[0]]
        kept = kept_good(mine, ch, kind)
        if ch == "SHOPEE":
            ends = [p["page"] for p in good if _get(parse(p["body"]), "more") is False]
            expected = min(ends) if ends else None
        else:
            vals = []
            for p in good:
                b = parse(p["body"])
                if ch == "LAZADA":
                    t = whole(_get(b, "data", "total_products"))
                    v = math.ceil(t / 50) if t is not None else None
                elif ch == "TIKTOK":
                    t = whole(_get(b, "data", "total"))
                    v = math.ceil(t / 100) if t is not None else None
                elif ch == "WOOCOMMERCE":
                    h = p["headers"]
                    v = whole(h.get("X-WP-TotalPages", h.get("x-wp-totalpages")))
                elif ch == "OPENCART":
                    v = 1
                else:
                    v = None
                if v is not None:
                    vals.append(v)
            expected = max([1] + vals)
        ok = len({p["page"] for p in good if expected is not None and 1 <= p["page"] <= expected})
        bad = False
        rows = 0
        for body in kept.values():
            if ch == "OPENCART":
                bad |= any(whole(e.get("quantity")) is None for e in _list(body))
                rows += len(_list(body))
            elif ch == "LAZADA":
                for prod in _list(_get(body, "data", "products")):
                    for s in _list(_get(prod, "skus")):
                        bad |= lazada_counts(s.get("quantity"), s.get("Available"))[2]
            elif ch == "WOOCOMMERCE":
                for e in _list(body):
                    if as_text(e.get("sku")) and e.get("stock_quantity") is not None:
                        bad |= whole(e.get("stock_quantity")) is None
        complete = expected is not None and ok == expected and not bad and (ch != "OPENCART" or rows > 0)
        out.append((run, ch, expected, ok, complete))
    return out


def default_warehouse(pages):
    runs = {p["run_id"] for p in pages if p["channel"] == "TIKTOK" and p["kind"] == "warehouses"}
    kept = {}
    for p in pages:
        if p["channel"] == "TIKTOK" and p["kind"] == "warehouses" and not classify(p)[0]:
            r = (p["landed_at"], p["page"])
            if p["run_id"] not in kept or r > kept[p["run_id"]][0]:
                kept[p["run_id"]] = (r, parse(p["body"]))
    out = []
    for run in runs:
        wid = None
        if run in kept:
            for w in _list(_get(kept[run][1], "data", "warehouse_list")):
                if whole(w.get("warehouse_type")) == 1:
                    wid = as_text(w.get("warehouse_id"))
                    break
        out.append((run, wid, wid is not None))
    return out


def classify_responses(pages):
    return [(p["run_id"], p["channel"], p["kind"], p["page"], p["landed_at"], *classify(p)) for p in pages]


def dedupe_pages(pages):
    groups = defaultdict(list)
    for p in pages:
        groups[(p["run_id"], p["channel"], p["kind"], p["page"])].append(p)
    out = []
    for key, ps in groups.items():
        good = [p for p in ps if not classify(p)[0]]
        pool = good or ps
        k = max(pool, key=lambda p: (p["landed_at"], p["body"]))
        out.append((*key, len(ps), bool(good), k["http_status"], k["landed_at"], k["body"]))
    return out
