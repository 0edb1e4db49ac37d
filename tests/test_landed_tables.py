"""Portal tables landed from packages, pages and downloads made up for these tests, and from whole tables."""

import csv
import datetime as dt
import glob
import json

import pytest

from estrela import jobs

NOON = dt.datetime(2025, 1, 1, 12)


def resource(rid, name, url="", active=False):
    return {"id": rid, "name": name, "url": url, "format": "csv", "encoding": "utf-8", "datastore_active": active}


def package(pid, minute, resources):
    body = json.dumps({"success": True, "result": {"resources": resources}})
    return pid, NOON + dt.timedelta(minutes=minute), 200, "application/json", body


def page(fetch_id, rid, offset, records):
    body = '{"success": true, "result": {"total": 3, "records": [%s]}}' % ", ".join(records)
    return fetch_id, rid, offset, 10, NOON, 200, "application/json", body


def download(file_id, rid, content, url=None):
    return file_id, rid, url or f"http://x/{rid}", "text/plain", "utf-8", 200, NOON, bytearray(content.encode())


AWARD = {"_id": "1", "ano": "2023", "instituicaoexecutora_sigla": "ufx", "instituicaoexecutora_nome": "universidade x",
         "programa": "p", "idbolsa": "77", "bolsista": "ana", "valortotalprevisto": "1.50", "datadisponibilizacao": "2023-02-01"}


def award_csv(*changes):
    rows = [AWARD | c for c in changes]
    return "\n".join(",".join(r) for r in [[*AWARD, "extra"], *[[*r.values(), "e"] for r in rows]])


@pytest.fixture(scope="module")
def portal_tables(spark):
    paged, listed_twice = resource("r1", "Paged", active=True), resource("r2", "Twice.csv", "http://x/r2")
    packages = [
        package("p1", 0, [paged, listed_twice, resource("r3", "Nested", "http://x/r3.json"), resource("r4", "Empty", "http://x/r4")]),
        package("p2", 1, [paged, listed_twice, resource("r5", "Broken", "http://x/r5.json"), resource("r6", "Awards", "http://x/r6"),
                          resource("r7", "Second name", "http://x/r2"), resource("r8", "Bolsas", active=True)]),
    ]
    pages = [
        page(1, "r1", 0, ['{"_id": 1, "b": "x", "a": 1.50}', '{"_id": 2, "late": true, "b": null}']),
        page(2, "r1", 2, ['{"_id": 3, "z": "", "a": "null"}']),
        page(3, "r8", 0, [json.dumps(AWARD | {"_id": 9, "ano": 2024}), json.dumps(AWARD | {"_id": 10, "ano": 2024, "bolsista": ""})]),
    ]
    downloads = [
        download(1, "r2", "h1;h2\n1;2\n \n3;4\n"),
        download(2, "r3", '[{"o": {"x": 1, "d": {"k": 2}, "y": 3}, "t": "2023-01-01 10:00:00", "l": [1, 2]}, {"n": null}, 5]', "http://x/r3.json"),
        download(3, "r4", "only,header\n"),
        download(4, "r5", '{"a": NaN}', "http://x/r5.json"),
        download(5, "r6", award_csv({}, {"ano": "NA"}, {"datadisponibilizacao": "2023-02-03T10:20:30.5"}, {"datadisponibilizacao": "2023-02-03 24:00:00"},
                                    {"ano": "null", "valortotalprevisto": ""}, {})),
    ]
    schemas = [
        "package_id string, fetched_at timestamp, http_status int, content_type string, body string",
        "fetch_id long, resource_id string, page_offset long, page_limit int, fetched_at timestamp, http_status int, content_type string, body string",
        "file_id long, resource_id string, url string, content_type string, declared_encoding string, http_status int, fetched_at timestamp, content binary"]
    return [spark.createDataFrame(rows, schema) for rows, schema in zip((packages, pages, downloads), schemas)]


def test_whole_tables_add_up(spark, sf001):
    report = {r.slug: r for r in jobs.extract_portal_resources(spark, sf001).collect()}
    described = jobs.landed_data_dictionary(spark, sf001).collect()
    for slug, r in report.items():
        assert sorted(c.position for c in described if c.slug == slug) == list(range(1, r.columns + 1))
    silver = jobs.silver_from_portal(spark, sf001).count()
    others = {r.slug for r in spark.table("ops.portal_tables_without_awards").collect()}
    assert silver and silver + spark.table("ops.portal_awards_quarantine").count() == sum(r.rows for s, r in report.items() if s not in others)


def test_one_resource_has_one_download(spark, sf001):
    found = jobs.fetch_files(spark, sf001)
    assert found.count() == found.select("resource_id").distinct().count()
