"""Whole-snapshot checks, and turning all landed pages into listings per run.

A run's catalogue for one channel is whole when every expected page landed at least
once without failing, no kept page has a count the readers cannot parse, and (for the
one-call OPENCART catalogue) it is not empty. An incomplete snapshot must never drive a
sync or a prune: a missing page would read as delisted products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions import coerce_stock, valid_sku, whole_number
from stockflow.session import staged
from stockflow.sources import lazada, opencart, shopee, tiktok, woocommerce
from stockflow.sources.listings import LISTINGS
from stockflow.sources.pages import LAZADA_PAGE_SIZE, TIKTOK_PAGE_SIZE, classify


def _header(name: str) -> Column:
    h = F.col("headers")
    return F.coalesce(h[name], h[name.lower()])


def _all_skus(products):
    """The SKUs of all products; one without ``skus`` would otherwise make the whole list null."""
    return F.flatten(F.transform(F.filter(products, lambda p: p["skus"].isNotNull()), lambda p: p["skus"]))


def page_facts(pages: DataFrame, *more: str) -> DataFrame:
    """Small per-row facts of landed pages; bodies are dropped unless named in ``more``.

    catalog: the row is a catalogue page (products; SHOPEE index), the only kind that
    counts for completeness. expected: page count the page announces; more_false: a
    SHOPEE index page saying there are no more; bad: the page holds a count the reader
    cannot parse; n_rows: listings it yields. Facts are null for failed copies.
    """
    ch = F.col("channel")
    rows = classify(pages)
    catalog = ((ch == "SHOPEE") & (F.col("kind") == "index")) | ((ch != "SHOPEE") & (F.col("kind") == "products"))
    body = F.col("body")
    oc = opencart.items(body)
    lz = lazada.parsed(body)
    tk = F.from_json(body, tiktok.BODY)
    wc = F.from_json(body, woocommerce.BODY)
    sh = F.from_json(body, shopee.INDEX)
    lz_skus = _all_skus(lz["data"]["products"])
    lz_bad = F.exists(lz_skus, lambda s: lazada.sellable_stock(s["quantity"], s["Available"])[2])
    wc_used = F.filter(wc, lambda p: valid_sku(p["sku"]) & p["stock_quantity"].isNotNull())
    expected = (
        F.when(ch == "LAZADA", F.ceil(whole_number(lz["data"]["total_products"]) / LAZADA_PAGE_SIZE))
        .when(ch == "TIKTOK", F.ceil(whole_number(tk["data"]["total"]) / TIKTOK_PAGE_SIZE))
        .when(ch == "WOOCOMMERCE", whole_number(_header("X-WP-TotalPages")))
        .when(ch == "OPENCART", F.lit(1))
    )
    bad = (
        F.when(ch == "OPENCART", F.exists(oc, lambda p: whole_number(p["quantity"]).isNull()))
        .when(ch == "LAZADA", lz_bad)
        .when(ch == "WOOCOMMERCE", F.exists(wc_used, lambda p: whole_number(p["stock_quantity"]).isNull()))
        .when(ch == "TIKTOK", F.exists(_all_skus(tk["data"]["products"]), lambda s: tiktok.unreadable_stock(s["stock_infos"])))
        .otherwise(F.lit(False))
    )
    n_rows = (
        F.when(ch == "OPENCART", F.size(oc))
        .when(ch == "LAZADA", F.size(lz_skus))
        .when(ch == "WOOCOMMERCE", F.size(wc_used))
        .when(ch == "SHOPEE", F.size(sh["items"]))
        .otherwise(F.size(_all_skus(tk["data"]["products"])))
    )
    use = catalog & ~F.col("failed")
    return rows.select(
        "run_id", "channel", "kind", "page", "landed_at", "failed", catalog.alias("catalog"),
        F.when(use, expected).cast("long").alias("expected"),
        F.coalesce(use & (ch == "SHOPEE") & (sh["more"] == F.lit(False)), F.lit(False)).alias("more_false"),
        F.when(use, F.coalesce(bad, F.lit(False))).alias("bad"),
        F.when(use, F.coalesce(n_rows, F.lit(0))).cast("long").alias("n_rows"), *more,
    )


def landed_pages(facts: DataFrame, *more_keys: str, **newest: Column) -> DataFrame:
    """Facts of all copies of a page (see :func:`page_facts`) as one row.

    ``newest`` names further columns: the greatest of an ordered struct among the good copies.
    """
    good = ~F.col("failed")
    return facts.groupBy("run_id", "channel", *more_keys, "page").agg(
        F.bool_or("catalog").alias("catalog"),
        F.bool_or(good).alias("good"),
        F.max(F.col("expected")).alias("expected"),
        F.bool_or("more_false").alias("more_false"),
        # the kept copy: last landed good copy
        F.max_by(F.struct("bad", "n_rows"), F.when(good, F.col("landed_at"))).alias("kept"),
        *(F.max(F.when(good, order)).alias(name) for name, order in newest.items()),
    )


def snapshot_status(facts: DataFrame) -> DataFrame:
    """Completeness per (run_id, channel) from page facts (see :func:`page_facts`)."""
    return status_of_pages(landed_pages(facts.where("catalog")))


def status_of_pages(per_page: DataFrame) -> DataFrame:
    """Completeness per (run_id, channel) from its catalogue pages (see :func:`landed_pages`)."""
    shopee_exp = F.min(F.when(F.col("more_false"), F.col("page")))
    raw_exp = F.when(F.col("channel") == "SHOPEE", shopee_exp).otherwise(F.max("expected"))
    per_run = per_page.groupBy("run_id", "channel").agg(
        raw_exp.alias("raw_expected"),
        F.bool_or(F.coalesce(F.col("kept.bad"), F.lit(False))).alias("any_bad"),
        F.sum(F.coalesce(F.col("kept.n_rows"), F.lit(0))).alias("n_rows"),
    )
    expected = F.when(F.col("channel") == "SHOPEE", F.col("raw_expected")).otherwise(
        F.greatest(F.lit(1), F.col("raw_expected"))
    )
    per_run = per_run.withColumn("pages_expected", expected.cast("long"))
    ok_pages = (
        per_page.where("good")
        .join(per_run.select("run_id", "channel", "pages_expected"), ["run_id", "channel"])
        .where((F.col("page") >= 1) & (F.col("page") <= F.col("pages_expected")))
        .groupBy("run_id", "channel")
        .agg(F.count_distinct("page").alias("pages_ok"))
    )
    j = per_run.join(ok_pages, ["run_id", "channel"], "left")
    pages_ok = F.coalesce(F.col("pages_ok"), F.lit(0)).cast("long")
    complete = (
        F.coalesce(pages_ok == F.col("pages_expected"), F.lit(False))
        & ~F.col("any_bad")
        & ((F.col("channel") != "OPENCART") | (F.col("n_rows") > 0))
    )
    return j.select(
        "run_id", "channel", "pages_expected", pages_ok.alias("pages_ok"), complete.alias("complete"), "any_bad", "n_rows"
    )


def check_snapshot(pages: DataFrame) -> DataFrame:
    """Per run and channel: pages expected, pages landed good, and whether it is whole."""
    return catalogue_status(pages).drop("any_bad", "n_rows")


def catalogue_status(pages: DataFrame) -> DataFrame:
    """:func:`check_snapshot` with its grounds: any unreadable count, and the number of listings.

    Runs and channels that landed only other kinds of pages (SHOPEE details, TIKTOK
    warehouses) still get a row.
    """
    return with_every_channel(pages.select("run_id", "channel").distinct(), snapshot_status(page_facts(pages)))


def with_every_channel(keys: DataFrame, status: DataFrame) -> DataFrame:
    """``status`` (see :func:`status_of_pages`) for all ``keys``, also those without a catalogue page."""
    j = keys.join(status, ["run_id", "channel"], "left")
    # a channel that landed no catalogue page still expects one (SHOPEE's count stays open)
    expected = F.when(F.col("channel") == "SHOPEE", F.col("pages_expected")).otherwise(
        F.coalesce(F.col("pages_expected"), F.lit(1).cast("long"))
    )
    return j.select(
        "run_id", "channel", expected.alias("pages_expected"),
        F.coalesce(F.col("pages_ok"), F.lit(0)).cast("long").alias("pages_ok"),
        F.coalesce(F.col("complete"), F.lit(False)).alias("complete"),
        F.coalesce("any_bad", F.lit(False)).alias("any_bad"), F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
    )


# How each channel's listings are read from the body of a page of the given kind.
READERS = {
    "OPENCART": ("products", opencart.listings), "LAZADA": ("products", lazada.listings),
    "SHOPEE": ("detail", shopee.listings), "WOOCOMMERCE": ("products", woocommerce.listings),
    "TIKTOK": ("products", tiktok.listings),
}
READ_CHANNELS = list(READERS)
LISTING_COLUMNS = ["run_id", "channel", "sku", "stock", "reserved", "product_ref", "variant_ref", "seq", "bad_count"]


def parse_pages(pages: DataFrame) -> DataFrame:
    """All that the landed bodies say, one row per run, channel, kind and page, in one pass over them.

    Besides the landing facts (see :func:`landed_pages`) it holds what the last landed good copy
    lists: ``listings``, or for a SHOPEE index page ``items``, the ids whose details land apart.
    """
    body, channel, kind = F.col("body"), F.col("channel"), F.col("kind")
    listings = F.lit(None).cast(LISTINGS)
    for name, (its_kind, read) in READERS.items():
        listings = F.when((channel == name) & (kind == its_kind), read(body)).otherwise(listings)
    ids = F.from_json(body, shopee.INDEX)["items"]["item_id"]
    return landed_pages(page_facts(pages, "body"), "kind", body=F.struct("landed_at", "body")).withColumn("body", F.col("body.body")).select(
        "*", listings.alias("listings"), F.when((channel == "SHOPEE") & (kind == "index"), ids).alias("items")
    ).drop("body")


def _seq(page: Column, item: Column, sub: Column) -> Column:
    """Listing order within a run: page, then item, then variant, packed in one long.

    Items and variants have 21 bits each, more than one page body can hold.
    """
    return (
        F.shiftleft(page.cast("long"), 42) + F.shiftleft(item.cast("long"), 21) + sub.cast("long")
    )


def _listed(parsed: DataFrame) -> DataFrame:
    """Rows of :func:`parse_pages` with listings; for SHOPEE only details of items in the index."""
    is_shopee = F.col("channel") == "SHOPEE"
    items = shopee.placed_items(parsed.where(is_shopee & (F.col("kind") == "index") & F.col("good")).select("run_id", "page", "items"))
    details = parsed.where(is_shopee & (F.col("kind") == "detail")).select("run_id", F.col("page").alias("item_pos"), "listings")
    columns = ["run_id", "channel", "place", "item_id", "listings"]
    found = details.join(items, ["run_id", "item_pos"]).withColumn("channel", F.lit("SHOPEE")).withColumnRenamed("item_pos", "place")
    others = parsed.where(~is_shopee & F.col("listings").isNotNull()).withColumn("item_id", F.lit(None).cast("string"))
    return others.withColumnRenamed("page", "place").select(*columns).unionByName(found.select(*columns))


def _apart(rows: DataFrame, *more: str) -> DataFrame:
    """One row per listing, its counts read by the channel's rule."""
    rows = rows.select("run_id", "channel", "place", "item_id", *more, F.inline("listings"))
    channel = F.col("channel")
    plain, plain_bad = coerce_stock(F.col("sent"))
    sellable, reserved, sellable_bad = lazada.sellable_stock(F.col("sent"), F.col("available"))
    infos = F.col("stock_infos")
    seq = F.when(channel == "SHOPEE", _seq(F.lit(0), F.col("place"), F.col("sub_pos"))).otherwise(
        _seq(F.col("place"), F.col("item_pos"), F.col("sub_pos"))
    )
    return rows.select(
        "run_id", "channel", "sku",
        F.when(channel == "LAZADA", sellable).when(channel == "TIKTOK", tiktok.warehouse_stock(infos)).otherwise(plain).alias("stock"),
        F.when(channel == "LAZADA", reserved).alias("reserved"),
        F.coalesce("product_ref", "item_id").alias("product_ref"), "variant_ref", seq.alias("seq"),
        F.when(channel == "LAZADA", sellable_bad).when(channel == "TIKTOK", tiktok.unreadable_stock(infos)).otherwise(plain_bad).alias("bad_count"),
        *more,
    )


def all_listings(pages: DataFrame) -> DataFrame:
    """Every channel's listings with run_id and seq. The parsed pages are saved on the way."""
    return _apart(_listed(staged(parse_pages(pages), "parsed-pages")))


def whole_listings(pages: DataFrame, pick) -> tuple[DataFrame, DataFrame]:
    """Every channel's listings of the runs that ``pick`` finds in the catalogues' status, and those runs.

    The page bodies are read once, for the listings and the status alike.
    """
    parsed = staged(parse_pages(pages), "parsed-pages")
    wanted = pick(status_of_pages(parsed.where("catalog")))
    return _apart(_listed(parsed.join(wanted, "run_id", "left_semi"))), wanted


def landed_listings(pages: DataFrame) -> DataFrame:
    """Every channel's listings with whether their (run_id, channel) catalogue is whole.

    The page bodies, the heaviest data, are read once, for the listings and the status alike.
    """
    parsed = staged(parse_pages(pages), "parsed-pages")
    status = status_of_pages(parsed.where("catalog")).select("run_id", "channel", "complete")
    rows = _listed(parsed).join(status, ["run_id", "channel"], "left")  # while a page is still one row
    return _apart(rows.withColumn("complete", F.coalesce("complete", F.lit(False))), "complete")


def split_snapshots(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(snapshot, quarantine) from :func:`landed_listings`: listings of whole catalogues,
    and the listings of incomplete ones with the reason."""
    snapshot = landed.where(F.col("complete")).select(*LISTING_COLUMNS[:-1])
    quarantine = landed.where(~F.col("complete")).select(
        *LISTING_COLUMNS, F.lit("incomplete_snapshot").alias("reason")
    )
    return snapshot, quarantine


def load_snapshots(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(snapshot, quarantine): listings of whole runs per channel, and the rest."""
    return split_snapshots(landed_listings(pages))
