"""Paged feeds fetched on the executors.

A paged API is read as a table of page requests.  The requests are spread over tasks
(``parallelism`` of them call the feed at once), each task builds one client from the
caller's factory, fetches its pages with retries, and the JSON bodies are parsed back on
the JVM side and exploded into one row per record.  A page that still fails after the
retries stays in the output as an error row, so a bad page never fails the job and can
be fetched again later from its key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from pulsecity.operators.enrich import ClientFactory, infer

PAGE_NOT_A_LIST = "page body is not a JSON list of records"


def fetch_pages(requests: DataFrame, key: str, request: Column, factory: ClientFactory,
                record_schema: StructType, parallelism: int | None = None,
                json_options: dict[str, str] | None = None, batch_size: int = 1, retries: int = 5,
                wait_s: float = 5.0) -> DataFrame:
    """Fetch every requested page and return its records.

    ``factory`` builds a client on each task; the client takes a list of request texts
    and returns one body per request: a JSON list of records of ``record_schema``.

    Output: ``key``, ``attempts``, ``error`` and the record's fields.  A fetched page gives
    one row per record (an empty page gives none); a page that failed, or whose body is not
    a list of records, gives one row with the error and NULL record fields.
    """
    src = requests.repartition(parallelism) if parallelism else requests
    fetched = infer(src, [key], request, factory, batch_size=batch_size, retries=retries, wait_s=wait_s)
    records = F.from_json(F.col("response"), ArrayType(record_schema), json_options or {})
    error = F.when(F.col("error").isNotNull(), F.col("error")) \
        .when(records.isNull(), F.lit(PAGE_NOT_A_LIST))
    parsed = fetched.select(key, "attempts", records.alias("_records"), error.alias("error"))
    # One pass over the fetched pages: a failed page explodes to a single empty record.
    rows = F.when(F.col("error").isNull(), F.col("_records")) \
        .otherwise(F.array(F.lit(None).cast(record_schema)))
    return (parsed.select(key, "attempts", "error", F.explode(rows).alias("_record"))
            .select(key, "attempts", "error", "_record.*"))
