"""A portal resource that is handed out in pages, read as one table by many tasks.

The source asks for the resource's size, cuts the range of offsets into parts, and each task pages through its
own part. Offsets advance by the records received, so a server that caps its pages loses nothing.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StringType, StructField, StructType

from estrela.sources import parsing

# Records asked for at once.
PAGE_LIMIT = 10_000
# Records of a part; a small resource has one part, a large one many.
PART_RECORDS = 50_000

Fetch = Callable[[int, int], str]


def http_search(endpoint: str, resource_id: str, timeout: float = 60) -> Fetch:
    """Page requests to a record-search endpoint; an HTTP error fails the task, which Spark then tries again."""
    def fetch(offset: int, limit: int) -> str:
        query = urlencode({"resource_id": resource_id, "offset": offset, "limit": limit})
        with urlopen(f"{endpoint}?{query}", timeout=timeout) as response:
            return response.read().decode()

    return fetch


def page(fetch: Fetch, offset: int, limit: int) -> tuple[list[dict[str, str | None]], int | None]:
    """The records of one response, values as text, and the total it reports. An error response fails."""
    body = fetch(offset, limit)
    envelope = json.loads(body)
    if not (isinstance(envelope, dict) and envelope.get("success") is True):
        raise RuntimeError(f"error response at offset {offset}: {body[:200]}")
    total = envelope["result"].get("total")
    return parsing.page_records(body), None if total is None else int(total)


def resource_size(fetch: Fetch, limit: int) -> int:
    """Number of records: the reported total, else the first offset whose page is empty.

    That offset is found by doubling and halving, with a number of requests that grows with the size's logarithm.
    """
    records, total = page(fetch, 0, limit)
    if total is not None or not records:
        return total or 0
    low, high = len(records), 2 * len(records)  # an offset at or before the end, and one to try
    while page(fetch, high, 1)[0]:
        low, high = high + 1, 2 * high
    while low < high:
        middle = (low + high) // 2
        if page(fetch, middle, 1)[0]:
            low = middle + 1
        else:
            high = middle
    return low


@dataclass
class Part(InputPartition):
    """The records from offset ``start`` up to ``end``."""

    start: int
    end: int


def part_records(fetch: Fetch, part: Part, limit: int) -> Iterator[list[dict[str, str | None]]]:
    """The part's records page by page, each once."""
    offset = part.start
    while offset < part.end:
        records, _ = page(fetch, offset, min(limit, part.end - offset))
        if not records:
            raise RuntimeError(f"the resource ends at offset {offset}, before the {part.end} records it had at first")
        yield records[:part.end - offset]
        offset += len(records)


def read_paged(spark: SparkSession, fetch: Fetch, columns: list[str], limit: int = PAGE_LIMIT, part_size: int = PART_RECORDS) -> DataFrame:
    """All records behind ``fetch`` as text columns, once each.

    ``fetch`` takes an offset and a limit and returns the response's JSON text; it runs in tasks. Keys other than
    ``columns`` are left out, and a record without one has null there. Null and '' stay different.
    """
    fields = StructType([StructField(c, StringType()) for c in columns])

    class Reader(DataSourceReader):
        def partitions(self) -> list[Part]:
            size = resource_size(fetch, limit)
            return [Part(at, min(at + part_size, size)) for at in range(0, size, part_size)] or [Part(0, 0)]

        def read(self, partition: Part) -> Iterator[pa.RecordBatch]:
            for records in part_records(fetch, partition, limit):
                yield pa.RecordBatch.from_arrays([pa.array([r.get(c) for r in records], pa.string()) for c in columns], columns)

    class PagedRecords(DataSource):
        @classmethod
        def name(cls) -> str:
            return "paged_records"

        def schema(self) -> StructType:
            return fields

        def reader(self, schema: StructType) -> Reader:
            return Reader()

    spark.dataSource.register(PagedRecords)
    return spark.read.format("paged_records").load()
