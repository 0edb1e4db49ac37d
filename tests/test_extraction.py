"""Resumable page extraction and the whole extraction run."""

import csv
import datetime as dt
import glob
import json
import tempfile

import pytest

from estrela import jobs
from estrela.plans import extraction
from estrela.sinks.csv_text import read_csv_back, write_csv_text


def landed_map(df):
    return {(r.resource_id, r.row_id): r.record for r in df.collect()}


def test_extraction_lands_one_csv_per_slug(spark, sf01):
    report = {r.slug: r for r in jobs.extract_portal_resources(spark, sf01).collect()}
    routes = {r.slug: r for r in jobs.route_resources(spark, sf01).collect()}
    winners = {r.slug: r.resource_id for r in jobs.resolve_slug_collisions(spark, sf01).collect()}
    bad = {r.resource_id for r in jobs.quarantine_bad_files(spark, sf01).collect()}
    for slug, row in report.items():
        assert winners[slug] == row.resource_id
        assert routes[slug].route == row.route
        assert row.resource_id not in bad or row.route == "datastore"
    root = spark.conf.get("spark.sql.warehouse.dir").replace("file:", "")
    for slug, row in report.items():
        parts = glob.glob(f"{root}/estrela/landed/resources/slug={slug}/part-*.txt")
        rows = 0
        for p in parts:
            with open(p, newline="", encoding="utf-8") as fh:
                records = list(csv.reader(fh))
            if records:
                assert len(records[0]) == row.columns
                rows += len(records) - 1
        assert rows == row.rows, slug


def test_one_column_tables_keep_their_empty_rows(spark, tmp_path):
    rows = spark.createDataFrame([("x",), ("",), (None,)], "only string")
    assert write_csv_text(rows, str(tmp_path), "t") == 3
    assert sorted(r["only"] or "" for r in read_csv_back(spark, str(tmp_path), "t").collect()) == ["", "", "x"]
