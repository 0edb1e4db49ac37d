"""Downloaded files and record pages, checked on small hand-made inputs and against plain Python."""

import codecs
import csv
import datetime as dt
import io
import json

import pytest

from estrela import jobs

FILES_SCHEMA = (
    "file_id bigint, resource_id string, url string, content_type string, declared_encoding string, "
    "http_status int, fetched_at timestamp, content binary"
)
WHEN = dt.datetime(2026, 1, 5, 10, 0, 0)


def landed(spark, rows):
    """Made-up downloads for the test: (file_id, url, content_type, encoding, status, bytes)."""
    data = [(fid, f"r{fid}", url, ctype, enc, status, WHEN, bytearray(content))
            for fid, url, ctype, enc, status, content in rows]
    return spark.createDataFrame(data, FILES_SCHEMA)


def long_rows(df):
    out = {}
    for r in df.collect():
        out.setdefault((r.file_id, r.row_number), {})[r.column_name] = r.value
    return out


def _python_decode(content, encoding):
    enc = (encoding or "utf-8").lower()
    if enc in ("utf-8", "utf8"):
        return bytes(content).decode("utf-8", errors="replace")
    if enc == "utf-8-sig":
        data = bytes(content)
        return (data[3:] if data.startswith(codecs.BOM_UTF8) else data).decode("utf-8", errors="replace")
    if enc in ("latin1", "latin-1", "iso-8859-1"):
        return bytes(content).decode("latin-1")
    return bytes(content).decode("cp1252", errors="replace")


PAGES_SCHEMA = (
    "fetch_id bigint, resource_id string, page_offset bigint, page_limit int, fetched_at timestamp, "
    "http_status int, content_type string, body string"
)


def page(fid, rid, offset, records, total=25, status=200, success=True, minute=0):
    result = {"records": records}
    if total is not None:
        result["total"] = total
    body = json.dumps({"success": success, "result": result})
    return (fid, rid, offset, 10, WHEN + dt.timedelta(minutes=minute), status, "application/json", body)


def routed_frame(spark, rids):
    return spark.createDataFrame([(r, "datastore") for r in rids], "resource_id string, route string")


def test_paged_records_match_plain_python(spark, sf01):
    """Records landed from the page table equal a plain-Python reading of the same responses."""
    got = {(r.resource_id, r.row_id): r.record for r in jobs.paged_records(spark, sf01).collect()}
    routes = {r.resource_id for r in jobs.route_resources(spark, sf01).collect() if r.route == "datastore"}
    latest = {}
    for r in spark.read.parquet(f"{sf01}/datastore_pages.parquet").collect():
        key = (r.resource_id, r.page_offset)
        if r.resource_id in routes and (key not in latest or (r.fetched_at, r.fetch_id) > latest[key][:2]):
            latest[key] = (r.fetched_at, r.fetch_id, r.body)
    expected = {}
    for (rid, offset), (_, _, body) in sorted(latest.items()):
        doc = json.loads(body, parse_float=str, parse_int=str)
        for rec in doc["result"]["records"]:
            expected[(rid, int(rec["_id"]))] = {
                k: (None if v is None else ("true" if v is True else "false" if v is False else v))
                for k, v in rec.items() if not isinstance(v, (dict, list))
            }
    assert set(got) == set(expected)
    for key, rec in expected.items():
        for k, v in rec.items():
            assert got[key][k] == v, (key, k)


# Made-up response bodies for the test, some deliberately odd or broken.
ODD_BODIES = [
    '{"success": true, "result": {"records": [{"_id": 1, "a": 1.50, "b": -0, "c": 1E+05}]}}',
    '{"result": {"records": [{"_id": 2, "t": true, "f": false, "n": null, "s": "caf\\u00e9 \\"q\\""}]}}',
    '{"result": {"records": [{"_id": 3, "nested": {"x": [1, 2.0]}, "list": [ ]}]}}',
    '{"result": {"records": [{"_id": 4, "k": "first", "k": "second"}]}}',
    '{"result": {"total": 0}, "result": {"records": [{"_id": 5}]}}',
    '{"result": {"records": []}}',
    '{"result": {"total": 3}}',
    '  {"result": {"records": [{"_id": 6, "x": NaN, "y": -Infinity}]}}  ',
    '{"result": {"records": [{"_id": 7}]}} trailing',
    '{"result": null}',
    '{"result": {"records": null}}',
    '{"result": {"records": [1, 2]}}',
    '[{"result": {}}]',
    '{"result": {"records": [{"_id": 8,}]}}',
    '{"result": {"records": [{"_id": 9, "v": "\\ud800"}]}}',
]
