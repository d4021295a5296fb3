"""Stored pages loaded into the clean table, from a JSON snapshot on."""

import datetime as dt
import os

import pytest

from immolake.operators.quality import GateError
from immolake.plans import load_jobs
from immolake.sources.tables import read_bronze_snapshot

AS_OF = "2026-06-01 00:00:00"
SITE = "https://www.annonces-immo.example/"


def page(page_id, prix="4 500 DH", url=None, hour=10, status=200, ville="Rabat"):
    """A made-up listing page."""
    html = f"<h1>Appartement {page_id}</h1><span>{prix}</span><span>Agdal, {ville}</span><div><b>80 m²</b><br>Surface</div>"
    return page_id, f"{SITE}{page_id}.htm" if url is None else url, dt.datetime(2026, 5, 2, hour), status, html


def write_tables(spark, root, folder, pages):
    spark.createDataFrame(pages, "page_id long, url string, fetched_at timestamp_ntz, http_status int, html string").write.parquet(
        os.path.join(folder, "ad_pages.parquet"))
    for name in ("city_aliases", "city_regions"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(os.path.join(folder, f"{name}.parquet"))
    return str(folder)


def test_first_fetch_counts_and_reloads_change_nothing(spark, root, tmp_path):
    again = f"{SITE}1.htm"
    pages = [page(k) for k in range(1, 8)] + [
        page(20, "9 000 DH", again, hour=9), page(21, "8 000 DH", again, hour=9), page(22, "7 000 DH", again, hour=23),
        page(30, status=404), page(31, url=" "), page(32, prix="")]
    folder = write_tables(spark, root, tmp_path, pages)
    wh = str(tmp_path / "wh")
    first = load_jobs.load_pages_to_clean(spark, folder, wh, AS_OF)
    rows = {r.lien: r for r in first.collect()}
    assert {k: r.prix for k, r in rows.items()} == {f"{SITE}{k}.htm": 4500.0 for k in range(2, 8)} | {again: 9000.0}
    assert rows[again].scraped_at == dt.datetime(2026, 5, 2, 9) and rows[again].surface_m2 == 80.0
    clean = load_jobs.Warehouse(spark, wh).clean
    before, version = sorted(map(tuple, clean.read().collect())), clean.latest_version()
    second = load_jobs.load_pages_to_clean(spark, folder, wh, "2026-06-02 00:00:00")
    assert sorted(map(tuple, second.collect())) == sorted(map(tuple, first.collect()))
    assert sorted(map(tuple, clean.read().collect())) == before and clean.latest_version() == version


def test_changed_page_updates_its_listing_only(spark, root, tmp_path):
    wh = str(tmp_path / "wh")
    load_jobs.load_pages_to_clean(spark, write_tables(spark, root, tmp_path / "a", [page(k) for k in range(6)]), wh, AS_OF)
    later = [page(k, "5 000 DH" if k == 3 else "4 500 DH") for k in range(6)]
    load_jobs.load_pages_to_clean(spark, write_tables(spark, root, tmp_path / "b", later), wh, "2026-06-02 00:00:00")
    rows = load_jobs.Warehouse(spark, wh).clean.read().collect()
    assert {r.lien: (r.prix, str(r.loaded_at)[:10]) for r in rows} == {
        f"{SITE}{k}.htm": (5000.0, "2026-06-02") if k == 3 else (4500.0, "2026-06-01") for k in range(6)}


def test_refused_pages_write_nothing_but_the_snapshot(spark, root, tmp_path):
    folder = write_tables(spark, root, tmp_path, [page(k) for k in range(4)])
    wh = load_jobs.Warehouse(spark, str(tmp_path / "wh"))
    with pytest.raises(GateError):
        load_jobs.load_pages_to_clean(spark, folder, wh.path, AS_OF)
    assert wh.staging.read() is None and wh.clean.read() is None
    assert read_bronze_snapshot(spark, os.path.join(wh.path, "bronze")).count() == 4
