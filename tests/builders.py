"""Builders for small hand-made tables in the stored schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shelfwatch.schemas import PAGE_CAPTURES, PRODUCT_SNAPSHOTS, RUN_LOG, SCRAPED_CARDS, SHOPS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def money(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


def shops_df(spark, rows):
    """rows: (name, enabled, base_url, scraper, fetcher)."""
    return spark.createDataFrame(rows, SHOPS)


def run_log_df(spark, runs):
    """runs: (run_id, source_name, final_status or None, started, fetched, inserted).

    Writes a running row and, for a finished run, its final row, as the ledger does.
    """
    rows, seq = [], 0
    for run_id, source, status, started, fetched, inserted in runs:
        start = ts(started)
        seq += 1
        rows.append((seq, run_id, source, "running", start, None, 0, 0, None, start))
        if status is not None:
            seq += 1
            end = start + dt.timedelta(minutes=2)
            error = "boom" if status == "failed" else None
            f, i = (0, 0) if status == "failed" else (fetched, inserted)
            rows.append((seq, run_id, source, status, start, end, f, i, error, end))
    return spark.createDataFrame(rows, RUN_LOG)


def snapshots_df(spark, rows):
    """rows: (id, run_id, source, external_id, listed, sale, currency, scraped_at[, name])."""
    out = []
    for r in rows:
        sid, run_id, source, ext, listed, sale, currency, scraped = r[:8]
        name = r[8] if len(r) > 8 else f"Product {ext}"
        payload = (
            '{"external_id": "%s", "product_name": "%s", "brand": null, "category": null, '
            '"product_url": "https://shop.test/p/%s", "image_url": null, "currency": "%s", '
            '"listed_price": "%s", "sale_price": %s, "availability": "in_stock"}'
        ) % (ext, name, ext, currency, listed, "null" if sale is None else f'"{sale}"')
        out.append(
            (
                sid,
                run_id,
                source,
                ext,
                name,
                None,
                None,
                f"https://shop.test/p/{ext}",
                currency,
                money(listed),
                money(sale),
                "in_stock",
                payload,
                ts(scraped),
            )
        )
    return spark.createDataFrame(out, PRODUCT_SNAPSHOTS)


def cards_df(spark, rows):
    """rows: dicts of raw card text; keys missing from a dict are null."""
    out = []
    for i, r in enumerate(rows):
        out.append(
            (
                r.get("card_id", i + 1),
                r.get("source_name", "shop_a"),
                r.get("scrape_run_id", 1),
                r.get("page_index", 0),
                r.get("card_index", i),
                *[r.get(name) for name in SCRAPED_CARDS.fieldNames()[5:]],
            )
        )
    return spark.createDataFrame(out, SCRAPED_CARDS)


def pages_df(spark, rows):
    """rows: (page_id, source, run_id, page_type, requested_url, page_url, status, content)."""
    out = [
        (pid, src, run, ptype, req, url, status, "text/html", content, ts("2026-03-21T10:00:00") + dt.timedelta(seconds=pid))
        for pid, src, run, ptype, req, url, status, content in rows
    ]
    return spark.createDataFrame(out, PAGE_CAPTURES)


def write_tables(spark, folder, **frames):
    """Store hand-made tables as Parquet under ``folder`` the way the jobs read them."""
    for name, df in frames.items():
        df.write.mode("error").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def one_shop(spark, name="shop_a", scraper="site_a"):
    return shops_df(spark, [(name, True, "https://shop.test/", scraper, "http")])
