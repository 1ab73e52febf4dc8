"""A Spark data source for paged web APIs: ``spark.read.format("json_pages")``.

    spark.dataSource.register(JsonPages)
    pages = spark.read.format("json_pages").option("last", 500).load("https://host/items?page={page}")

Each task fetches a run of consecutive pages. Every page gives one row; where
nothing usable answers, ``http_status`` is NULL and the job goes on. Reading
the table again fetches again, so write the rows once and work on those.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from strata.sources.fetch import TIMEOUT_SECONDS, fetch_uri

PAGES_PER_TASK = 20


@dataclass
class PageRun(InputPartition):
    """Consecutive page numbers, both ends included."""

    first: int
    last: int


class JsonPages(DataSource):
    """The pages of an address that holds ``{page}``.

    Options: ``first`` (1) and ``last`` (same as ``first``) page number,
    ``pagesPerTask`` (20), and ``timeout`` in seconds for each page (30).
    """

    @classmethod
    def name(cls) -> str:
        return "json_pages"

    def schema(self) -> str:
        return "page_no int, uri string, http_status int, content_type string, body string"

    def reader(self, schema) -> PageReader:
        return PageReader(self.options)


class PageReader(DataSourceReader):
    """Deals the pages over tasks and fetches them there."""

    def __init__(self, options: dict[str, str]):
        self.address = options.get("path") or ""
        self.first = int(options.get("first", 1))
        self.last = int(options.get("last", self.first))
        self.step = int(options.get("pagesPerTask", PAGES_PER_TASK))
        self.timeout = float(options.get("timeout", TIMEOUT_SECONDS))
        if self.step < 1:
            raise ValueError("pagesPerTask must be at least 1")
        if self.last > self.first and "{page}" not in self.address:
            raise ValueError("an address for several pages must hold {page}")

    def partitions(self) -> list[PageRun]:
        starts = range(self.first, self.last + 1, self.step)
        # Spark reads once without a share if there is none; an empty run gives no rows.
        return [PageRun(k, min(k + self.step - 1, self.last)) for k in starts] or [PageRun(1, 0)]

    def read(self, partition: PageRun) -> Iterator[tuple]:
        for page in range(partition.first, partition.last + 1):
            uri = self.address.replace("{page}", str(page))
            yield (page, uri, *fetch_uri(uri, self.timeout))
