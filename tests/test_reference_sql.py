"""Each query against SQL that states what it returns, over the sf0.01 and odd tables."""

import pytest

from stockflow import jobs
from stockflow.operators import catalog, history, journal, reconcile, reports, settle
from stockflow.plans import maintenance, new_listings, sync
from tests.compare import assert_same, duck

CASES = {
    "resolve_duplicates": (jobs.resolve_duplicates, catalog.RESOLVE_DUPLICATES_SQL),
    "sku_universe": (jobs.sku_universe, catalog.SKU_UNIVERSE_SQL),
    "availability": (jobs.availability, catalog.AVAILABILITY_SQL),
    "lookup_listings": (jobs.lookup_listings, catalog.LOOKUP_LISTINGS_SQL),
    "listing_gaps": (jobs.listing_gaps, catalog.LISTING_GAPS_SQL),
    "stale_skus": (jobs.stale_skus, catalog.STALE_SKUS_SQL),
    "cleanup_master": (jobs.cleanup_master, catalog.CLEANUP_MASTER_SQL),
    "validate_listings": (jobs.validate_listings, catalog.VALIDATE_LISTINGS_SQL),
    "stock_deltas": (jobs.stock_deltas, reconcile.STOCK_DELTAS_SQL),
    "net_delta": (jobs.net_delta, reconcile.NET_DELTA_SQL),
    "seed_master": (jobs.seed_master, reconcile.SEED_MASTER_SQL),
    "unseeded_skus": (jobs.unseeded_skus, reconcile.UNSEEDED_SKUS_SQL),
    "plan_pushes": (jobs.plan_pushes, reconcile.PLAN_PUSHES_SQL),
    "journal_movements": (jobs.journal_movements, reconcile.JOURNAL_MOVEMENTS_SQL),
    "suppressed_deltas": (jobs.suppressed_deltas, reconcile.SUPPRESSED_DELTAS_SQL),
    "returning_skus": (jobs.returning_skus, reconcile.RETURNING_SKUS_SQL),
    "orphan_baselines": (jobs.orphan_baselines, reconcile.ORPHAN_BASELINES_SQL),
    "channel_coverage": (jobs.channel_coverage, reconcile.CHANNEL_COVERAGE_SQL),
    "preview_sync": (jobs.preview_sync, sync.PREVIEW_SYNC_SQL),
    "sync_inventory": (jobs.sync_inventory, sync.SYNC_INVENTORY_SQL),
    "confirm_pushes": (jobs.confirm_pushes, settle.CONFIRM_PUSHES_SQL),
    "upsert_baseline": (jobs.upsert_baseline, settle.UPSERT_BASELINE_SQL),
    "log_pushes": (jobs.log_pushes, settle.LOG_PUSHES_SQL),
    "discrepancies": (jobs.discrepancies, reports.DISCREPANCIES_SQL),
    "listed_discrepancies": (jobs.listed_discrepancies, reports.LISTED_DISCREPANCIES_SQL),
    "missing_in_channel": (jobs.missing_in_channel, reports.MISSING_IN_CHANNEL_SQL),
    "format_report": (jobs.format_report, reports.FORMAT_REPORT_SQL),
    "channel_drift": (jobs.channel_drift, reports.CHANNEL_DRIFT_SQL),
    "daily_channel_sales": (jobs.daily_channel_sales, journal.DAILY_CHANNEL_SALES_SQL),
    "top_moving_skus": (jobs.top_moving_skus, journal.TOP_MOVING_SKUS_SQL),
    "push_error_rates": (jobs.push_error_rates, journal.PUSH_ERROR_RATES_SQL),
    "unconfirmed_pushes": (jobs.unconfirmed_pushes, journal.UNCONFIRMED_PUSHES_SQL),
    "push_delay_stats": (jobs.push_delay_stats, journal.PUSH_DELAY_STATS_SQL),
    "uncommitted_batches": (jobs.uncommitted_batches, journal.UNCOMMITTED_BATCHES_SQL),
    "detect_count_resets": (jobs.detect_count_resets, journal.DETECT_COUNT_RESETS_SQL),
    "run_summary": (jobs.run_summary, journal.RUN_SUMMARY_SQL),
    "replay_movements": (jobs.replay_movements, history.REPLAY_MOVEMENTS_SQL),
    "journal_vs_master": (jobs.journal_vs_master, history.JOURNAL_VS_MASTER_SQL),
    "oversold_units": (jobs.oversold_units, history.OVERSOLD_UNITS_SQL),
    "stock_history": (jobs.stock_history, history.STOCK_HISTORY_SQL),
    "prune_baseline": (jobs.prune_baseline, maintenance.PRUNE_BASELINE_SQL),
    "settle_overrides": (jobs.settle_overrides, maintenance.SETTLE_OVERRIDES_SQL),
    "bootstrap_state": (jobs.bootstrap_state, maintenance.BOOTSTRAP_STATE_SQL),
    "apply_overrides": (jobs.apply_overrides, maintenance.APPLY_OVERRIDES_SQL),
    "cross_list": (jobs.cross_list, new_listings.CROSS_LIST_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    from tests.conftest import data_root

    d = f"{data_root()}/{request.param}"
    return d, duck(d)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables, name):
    data_dir, con = tables
    fn, sql = CASES[name]
    assert_same(fn(spark, data_dir), con, sql, name)
