"""A paged service as a Spark data source, for batch and streaming reads.

``register_feed`` names a source that fetches numbered pages of records on the executors.  It finds
the end of the feed by itself, with a few requests that grow with the logarithm of its length.  A page
that fails keeps its place as a row with the error, so it can be listed and fetched again.

    register_feed(spark, "incidents", connect)
    pages = spark.read.format("incidents").load()            # or spark.readStream
    rows = feed_records(pages, "id string, latitude string")

A stream remembers the last page and how many records that page had.  When the page grows, the next
batch takes only its new records, so each record arrives once, also after a restart.  A page that
failed in the middle of a stream is not asked for again by the stream: take it from ``failed_pages``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import ArrayType, StructType

#: Returns the records of a page, from 1, as one JSON list; an empty list behind the end.  Raises when it fails.
Fetch = Callable[[int], str]

PAGES = "page bigint, first bigint, last bigint, attempts int, error string, records string"


def register_feed(spark: SparkSession, name: str, connect: Callable[[], Fetch], retries: int = 5,
                  wait_s: float = 1.0, pages_per_task: int = 10, lost_pages: int = 20) -> None:
    """Make the pages that ``connect()`` fetches readable as format ``name``.

    Each task connects once and fetches ``pages_per_task`` pages.  A request is tried ``retries`` times;
    the wait doubles each time from ``wait_s``.  When ``lost_pages`` pages in a row fail while the end is
    searched, the service counts as down and the read fails.
    """
    # The classes are defined in here so that they travel with the tasks.
    def ask(fetch: Fetch, page: int) -> tuple[int, str | None, str | None]:
        import time

        for attempt in range(1, retries + 1):
            try:
                return attempt, None, fetch(page)
            except Exception as exc:  # becomes an error row after the retries
                error = f"{type(exc).__name__}: {exc}"
                if attempt < retries:
                    time.sleep(wait_s * 2 ** (attempt - 1))
        return retries, error, None

    def find_end(known: int) -> tuple[int, int]:
        """The last page and its number of records, given that the feed has ``known`` pages or more."""
        import json

        fetch, sizes = connect(), {}

        def size(page: int) -> int | None:
            if page not in sizes:
                body = ask(fetch, page)[2]
                sizes[page] = None if body is None else len(json.loads(body))
            return sizes[page]

        def answering(page: int) -> int:
            for p in range(page, page + lost_pages):
                if size(p) is not None:
                    return p
            raise ConnectionError(f"pages {page} to {page + lost_pages - 1} all failed")

        there, step = known, 1
        while size(found := answering(there + step)):
            there, step = found, step * 2
        behind = there + step
        while behind - there > 1:
            middle = (there + behind) // 2
            found = answering(middle)
            if size(found):
                there = found
            else:
                behind = middle
        # Pages that fail right before the first empty one belong to the feed as far as anyone can tell.
        while size(there + 1) is None:
            there += 1
        return there, (size(there) or 0) if there else 0

    class Pages(InputPartition):
        def __init__(self, begin: int, end: int, skip: int, last: int | None):
            self.begin, self.end, self.skip, self.last = begin, end, skip, last

    def split(start: tuple[int, int], end: tuple[int, int]) -> list[Pages]:
        """Records behind ``start`` up to ``end``, both a page and its number of records."""
        begin = max(start[0], 1)
        return [Pages(p, min(p + pages_per_task - 1, end[0]), start[1] if p == start[0] else 0,
                      end[1] if p + pages_per_task > end[0] else None)
                for p in range(begin, end[0] + 1, pages_per_task)] if end > start else []

    def fetch_all(part: Pages):
        fetch = connect()
        for page in range(part.begin, part.end + 1):
            attempts, error, body = ask(fetch, page)
            yield (page, part.skip if page == part.begin else 0, part.last if page == part.end else None, attempts,
                   error, body)

    class Reader(DataSourceReader):
        def partitions(self):
            return split((0, 0), find_end(0)) or [Pages(1, 0, 0, None)]

        def read(self, partition):
            return fetch_all(partition)

    class StreamReader(DataSourceStreamReader):
        known = 0

        def initialOffset(self):
            return {"page": 0, "records": 0}

        def latestOffset(self):
            page, records = find_end(max(self.known - 1, 0))
            self.known = page
            return {"page": page, "records": records}

        def partitions(self, start, end):
            self.known = max(self.known, end["page"])
            return split((start["page"], start["records"]), (end["page"], end["records"]))

        def read(self, partition):
            return fetch_all(partition)

    class Feed(DataSource):
        @classmethod
        def name(cls):
            return name

        def schema(self):
            return PAGES

        def reader(self, schema):
            return Reader()

        def streamReader(self, schema):
            return StreamReader()

    spark.dataSource.register(Feed)


def feed_records(pages: DataFrame, schema: StructType | str, options: dict[str, str] | None = None) -> DataFrame:
    """The records of fetched pages, with their ``page``; failed pages give none."""
    kind = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    records = F.from_json("records", ArrayType(kind), options or {})
    wanted = F.slice(records, F.col("first").cast("int") + 1,
                     F.greatest(F.coalesce("last", F.size(records)) - F.col("first"), F.lit(0)).cast("int"))
    return (pages.filter(F.col("error").isNull()).select("page", F.explode(wanted).alias("_record"))
            .select("page", "_record.*"))


def failed_pages(pages: DataFrame) -> DataFrame:
    """Pages that failed every attempt, to be fetched again: ``page, attempts, error``."""
    return pages.filter(F.col("error").isNotNull()).select("page", "attempts", "error")
