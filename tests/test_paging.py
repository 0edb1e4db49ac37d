"""Reading paged resources through made-up servers that cap pages, hide totals or fail."""

import json

import pytest

from estrela.sources import paging


def server(n, cap, total=True):
    """Answers like a portal that holds ``n`` records and hands out at most ``cap`` at once."""
    def fetch(offset, limit):
        records = [{"_id": i + 1, "a": None if i % 3 else "", "b": f"x{i}"} for i in range(offset, min(n, offset + min(cap, limit)))]
        return json.dumps({"success": True, "result": {"records": records} | ({"total": n} if total else {})})

    return fetch


@pytest.mark.parametrize("total", [True, False])
@pytest.mark.parametrize("n", [0, 1, 7, 8, 100, 257])
def test_each_record_arrives_once(spark, n, total):
    got = paging.read_paged(spark, server(n, 7, total), ["_id", "a", "missing"], limit=10, part_size=40).collect()
    assert sorted((int(r._id), r.a, r.missing) for r in got) == [(i + 1, None if i % 3 else "", None) for i in range(n)]


def test_size_is_found_with_few_requests():
    asked = []

    def counted(offset, limit):
        asked.append(offset)
        return server(1_000_003, 1000, total=False)(offset, limit)

    assert paging.resource_size(counted, 10_000) == 1_000_003
    assert len(asked) < 60


def test_an_error_response_fails(spark):
    def fetch(offset, limit):
        return server(100, 10)(offset, limit) if offset < 50 else '{"success": false, "error": "too busy"}'

    with pytest.raises(Exception, match="error response at offset 50"):
        paging.read_paged(spark, fetch, ["_id"]).collect()


def test_a_resource_that_shrinks_fails():
    with pytest.raises(RuntimeError, match="ends at offset 20"):
        list(paging.part_records(server(20, 10), paging.Part(0, 30), 10))
