"""Generated merge inputs against a plain-Python model of the merge, and plan checks."""

from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stockflow import jobs
from tests.builders import CHANNELS, write_tables

ENABLED = {c: policy for c, _pos, policy, on in CHANNELS if on}
NAMES = [c for c, *_ in CHANNELS]

listing = st.tuples(st.sampled_from(NAMES), st.integers(-3, 40))
baseline_row = st.tuples(st.sampled_from(NAMES[:5]), st.integers(-3, 40), st.booleans())
sku_case = st.fixed_dictionaries({
    "master": st.one_of(st.none(), st.integers(-5, 40)),
    "listings": st.lists(listing, max_size=6),
    "baseline": st.lists(baseline_row, max_size=4),
    "repeat": st.booleans(),
})
# SKU codes include a blank one (a valid SKU) and an empty one (never a SKU)
codes = ["A", "a", "A ", " ", "B-1", "C", "", "FREE"]


def model(cases):
    """Targets and writes of one run, by the rules of the merge, one SKU at a time."""
    listings, baseline, master = defaultdict(list), defaultdict(list), {}
    for sku, case in cases.items():
        if case["master"] is not None:
            master[sku] = case["master"]
        for ch, stock, seq in case["rows"]:
            listings[(ch, sku)].append((seq, stock))
        for ch, stock, flag in case["baseline"]:
            baseline[(ch, sku)].append((stock, flag))
    resolved = {}
    for (ch, sku), rows in listings.items():
        if ch not in ENABLED or sku == "":
            continue
        rows = sorted(set(rows))
        if len(rows) > 1 and ENABLED[ch] == "reject":
            resolved[(ch, sku)] = None  # ambiguous
        else:
            resolved[(ch, sku)] = rows[0][1]
    net, oc = defaultdict(int), {}
    for (ch, sku), obs in resolved.items():
        net[sku] += 0
        base = baseline.get((ch, sku), [])
        if obs is not None and base and len({s for s, _f in base}) == 1 and not any(f for _s, f in base):
            net[sku] += obs - base[0][0]
        if ch == "OPENCART" and obs is not None:
            oc[sku] = obs
    on_oc = {sku for (ch, sku) in resolved if ch == "OPENCART"}
    targets = {}
    for sku in net:
        base = master[sku] if sku in master and sku in on_oc else oc.get(sku)
        if base is not None:
            targets[sku] = max(0, base + net[sku])
    writes = {
        (ch, sku): (obs, targets[sku]) for (ch, sku), obs in resolved.items()
        if obs is not None and sku in targets and obs != targets[sku]
    }
    return targets, writes


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(sku_case, min_size=len(codes), max_size=len(codes)), st.randoms(use_true_random=False))
def test_merge_matches_model(spark, generated, rnd):
    cases, rows, seq = {}, [], 0
    for sku, case in zip(codes, generated):
        mine = []
        for ch, stock in case["listings"]:
            seq += 1
            mine.append((ch, stock, seq))
        cases[sku] = {**case, "rows": mine}
        for ch, stock, s in mine:
            rows.append((ch, sku, stock, None, f"p{s}", None, s))
            if case["repeat"]:
                rows.append((ch, sku, stock, None, f"p{s}", None, s))  # a page landed twice
    # OPENCART must list some valid SKU, or the run refuses to prune
    seq += 1
    rows.append(("OPENCART", "ANCHOR", 1, None, "anchor", None, seq))
    cases["ANCHOR"] = {"master": None, "rows": [("OPENCART", 1, seq)], "baseline": []}
    rnd.shuffle(rows)
    d = write_tables(
        spark,
        channel_listings=rows,
        stock_master=[(s, c["master"], 1) for s, c in cases.items() if c["master"] is not None],
        stock_baseline=[(ch, s, b, 1, f) for s, c in cases.items() for ch, b, f in c["baseline"]],
        sync_batches=[(1, None, "test")],
    )
    want_targets, want_writes = model(cases)
    got_targets = {r["sku"]: r["target"] for r in jobs.preview_sync(spark, d).collect()}
    got_writes = {(r["channel"], r["sku"]): (r["observed_stock"], r["target"]) for r in jobs.plan_pushes(spark, d).collect()}
    assert got_targets == want_targets
    assert got_writes == want_writes
    assert all(t >= 0 for t in got_targets.values())


# Jobs that only compute: their physical plans must hold no cartesian product or
# nested-loop join, and no Python evaluation outside the one Unicode-folding step.
COMPUTING = [
    "classify_responses", "dedupe_pages", "read_opencart", "read_lazada", "read_shopee", "read_tiktok",
    "read_woocommerce", "check_snapshot", "default_warehouse", "join_item_details", "resolve_duplicates",
    "sku_universe", "availability", "lookup_listings", "listing_gaps", "stale_skus", "stock_deltas",
    "net_delta", "seed_master", "unseeded_skus", "preview_sync", "plan_pushes", "confirm_pushes",
    "suppressed_deltas", "returning_skus", "orphan_baselines", "channel_coverage", "discrepancies",
    "listed_discrepancies", "missing_in_channel", "format_report", "daily_channel_sales", "top_moving_skus",
    "push_error_rates", "unconfirmed_pushes", "push_delay_stats", "uncommitted_batches", "detect_count_resets",
    "heavy_hitter_skus", "approx_delta_quantiles", "approx_distinct_skus", "replay_movements",
    "journal_vs_master", "forecast_daily_demand", "predict_unreliable_pairs", "sku_variants",
    "run_summary", "stockout_risk", "flag_streaks", "channel_drift",
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"]


@pytest.mark.parametrize("name", COMPUTING)
def test_plan_has_no_pairs_or_row_python(spark, name):
    from tests.conftest import data_root

    df = getattr(jobs, name)(spark, f"{data_root()}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, (name, op)
    if name != "sku_variants":
        assert "ArrowEvalPython" not in plan, name
