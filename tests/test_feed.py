"""A paged service, made up for the test and kept in a folder, read as a batch and as a stream."""

import json

import pytest

from pulsecity.sources.feed import failed_pages, feed_records, register_feed


def _serve(folder, sizes):
    """Pages of ``sizes`` records, numbered through the feed; None for a page that always fails."""
    n = 0
    for page, size in enumerate(sizes, 1):
        (folder / str(page)).write_text("down" if size is None else json.dumps(
            [{"id": i, "v": f"r{i}"} for i in range(n, n + size)]))
        n += size or 10


def _connect(folder):
    def connect():
        asked = set()

        def fetch(page):
            path = folder / str(page)
            if not path.exists():
                return "[]"
            if path.read_text() == "down" or (page % 3 == 0 and page not in asked):
                asked.add(page)
                raise ConnectionError(f"page {page}")
            return path.read_text()
        return fetch
    return connect


def _ids(df):
    return sorted(r["id"] for r in df.collect())


@pytest.mark.parametrize("sizes", [[], [3], [10] * 6 + [4], [10, None, 10, None, None, 10, 10, 10, 2], [10, 10, None]])
def test_batch_gives_every_record_once_and_lists_failed_pages(spark, tmp_path, sizes):
    _serve(tmp_path, sizes)
    register_feed(spark, "made_up_pages", _connect(tmp_path), retries=2, wait_s=0, pages_per_task=2)
    pages = spark.read.format("made_up_pages").load()
    want, n = [], 0
    for size in sizes:
        want += range(n, n + (size or 0))
        n += size or 10
    assert _ids(feed_records(pages, "id int, v string")) == want
    assert [(r["page"], r["attempts"]) for r in failed_pages(pages).orderBy("page").collect()] == [
        (p, 2) for p, size in enumerate(sizes, 1) if size is None]


def test_a_service_that_is_down_fails_the_read(spark, tmp_path):
    _serve(tmp_path, [None] * 5)
    register_feed(spark, "made_up_pages", _connect(tmp_path), retries=1, lost_pages=5)
    with pytest.raises(Exception, match="all failed"):
        spark.read.format("made_up_pages").load().collect()


def test_stream_goes_on_inside_a_page_that_grew(spark, tmp_path):
    served, out = tmp_path / "pages", str(tmp_path / "out")
    served.mkdir()
    register_feed(spark, "made_up_pages", _connect(served), retries=2, wait_s=0, pages_per_task=2)

    def run():
        rows = feed_records(spark.readStream.format("made_up_pages").load(), "id int, v string")
        query = rows.writeStream.option("checkpointLocation", str(tmp_path / "state")).trigger(once=True).start(
            out, format="parquet")
        assert query.awaitTermination(60) and query.exception() is None
        return _ids(spark.read.schema("id int").parquet(out))

    for sizes in ([10, 10, 4], [10, 10, 7], [10, 10, 7], [10, 10, 10, 10, 1], [10, 10, 10, 10, 10, 3]):
        _serve(served, sizes)
        assert run() == list(range(sum(sizes)))
