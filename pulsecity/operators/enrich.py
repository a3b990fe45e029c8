"""Enrichment through a caller-supplied model or geocoder, run on the executors.

The caller passes a *factory*: a picklable zero-argument callable that builds a client
inside each task (one connection per task, never one per row).  A client takes a list
of prompts and returns one result per prompt, either the response text or a dict with
``text`` and optionally ``finish_reason``, ``input_tokens`` and ``output_tokens``.

Calls go through ``mapInPandas``: rows reach Python in Arrow batches, are sent in
chunks of ``batch_size`` prompts, and each chunk is retried up to ``retries`` times.
A task can have several calls in flight; they share its rate limit and its pauses after failures.
A chunk that still fails yields rows with the error text instead of a response, so
one bad call never fails the job.  The key columns travel with every row, and the
response is parsed back on the JVM side with ``from_json``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

Client = Callable[[list[str]], list]
ClientFactory = Callable[[], Client]

RESULT_FIELDS = [StructField("response", StringType()), StructField("finish_reason", StringType()),
                 StructField("input_tokens", LongType()), StructField("output_tokens", LongType()),
                 StructField("attempts", IntegerType()), StructField("error", StringType())]

_PLACEHOLDER = re.compile(r"\{(\w+)\}")


def render_prompt(template: str, fields: dict[str, Column]) -> Column:
    """Fill ``{name}`` placeholders of ``template`` from columns.

    ``{{`` and ``}}`` stand for literal braces; a NULL value is written as an empty string.
    """
    def literal(text: str) -> Column:
        return F.lit(text.replace("{{", "{").replace("}}", "}"))

    parts: list[Column] = []
    pos = 0
    for m in _PLACEHOLDER.finditer(template):
        if template[max(0, m.start() - 1):m.start() + 1] == "{{":
            continue
        if m.start() > pos:
            parts.append(literal(template[pos:m.start()]))
        parts.append(F.coalesce(fields[m.group(1)].cast("string"), F.lit("")))
        pos = m.end()
    if pos < len(template):
        parts.append(literal(template[pos:]))
    return F.concat(*parts) if parts else F.lit("")


def joined(col: Column, sep: str = ", ") -> Column:
    """An array column as text, for a prompt."""
    return F.array_join(col, sep)


def _call_partition(keys: Sequence[str], prompt: str, factory: ClientFactory, batch_size: int,
                    retries: int, wait_s: float, in_flight: int, calls_per_s: float | None):
    # Everything the executors run is defined in here, so it is shipped with the task and
    # the executors need not import this package.
    import threading
    import time
    from concurrent.futures import ThreadPoolExecutor

    import pandas

    def unpack(result) -> tuple:
        if isinstance(result, dict):
            return (result.get("text"), result.get("finish_reason"), result.get("input_tokens"),
                    result.get("output_tokens"))
        return (None if result is None else str(result), None, None, None)

    class Gate:
        """Lets the calls of a task start one by one, and none of them during a pause."""

        def __init__(self):
            self.lock, self.free = threading.Lock(), 0.0

        def enter(self) -> None:
            with self.lock:
                start = max(time.monotonic(), self.free)
                self.free = start + (1 / calls_per_s if calls_per_s else 0)
            if (wait := start - time.monotonic()) > 0:
                time.sleep(wait)

        def pause(self, seconds: float) -> None:
            with self.lock:
                self.free = max(self.free, time.monotonic() + seconds)

    def run(batches: Iterator) -> Iterator:
        gate, own = Gate(), threading.local()

        def call(prompts: list[str]) -> list[tuple]:
            for attempt in range(1, retries + 1):
                gate.enter()
                try:
                    if not hasattr(own, "client"):
                        own.client = factory()
                    results = own.client(prompts)
                    if len(results) != len(prompts):
                        raise ValueError(f"{len(results)} results for {len(prompts)} prompts")
                    return [(*unpack(r), attempt, None) for r in results]
                except Exception as exc:  # a failed call becomes an error row after the retries
                    error = f"{type(exc).__name__}: {exc}"
                    if attempt < retries:
                        gate.pause(wait_s)
            return [(None, None, None, None, retries, error)] * len(prompts)

        with ThreadPoolExecutor(in_flight) as pool:
            # Handing each call to a thread and back costs more than a fast client takes to answer.
            call_all = map if in_flight == 1 else pool.map
            for pdf in batches:
                prompts = pdf[prompt].tolist()
                rows = [(None, None, None, None, 0, "empty prompt")] * len(prompts)
                todo = [i for i, p in enumerate(prompts) if isinstance(p, str) and p.strip()]
                chunks = [todo[at:at + batch_size] for at in range(0, len(todo), batch_size)]
                for idx, results in zip(chunks, call_all(call, [[prompts[i] for i in idx] for idx in chunks])):
                    for i, row in zip(idx, results):
                        rows[i] = row
                out = {k: pdf[k].tolist() for k in keys}
                columns = zip(*rows) if rows else [()] * 6
                out.update(zip(("response", "finish_reason", "input_tokens", "output_tokens", "attempts", "error"),
                               map(list, columns)))
                yield pandas.DataFrame(out)

    return run


def infer(df: DataFrame, keys: Sequence[str], prompt: Column, factory: ClientFactory,
          batch_size: int = 10, retries: int = 5, wait_s: float = 60.0, in_flight: int = 1,
          calls_per_s: float | None = None) -> DataFrame:
    """One row per input row: ``keys`` plus response, finish reason, token use, attempts, error.

    Each task has up to ``in_flight`` calls open, each with a client of its own, and starts at most
    ``calls_per_s`` a second.  After a failed call, no call of the task starts for ``wait_s`` seconds.
    """
    keys = list(keys)
    src = df.select(*keys, prompt.alias("_prompt"))
    schema = StructType([src.schema[k] for k in keys] + RESULT_FIELDS)
    return src.mapInPandas(_call_partition(keys, "_prompt", factory, batch_size, retries, wait_s,
                                          in_flight, calls_per_s), schema)


def strip_fences(text: Column) -> Column:
    """Response text without surrounding Markdown code fences."""
    return F.regexp_replace(F.regexp_replace(text, r"^\s*```[A-Za-z]*\s*", ""), r"\s*```\s*$", "")


def parse_response(text: Column, schema: str) -> Column:
    """Typed struct from a JSON response (NULL when it does not parse)."""
    return F.from_json(strip_fences(text), schema, {"mode": "PERMISSIVE"})


def comma_list(text: Column, placeholders: Sequence[str] = ("não informado", "n/a")) -> Column:
    """A comma-separated answer as a clean array: trimmed, no blanks, no placeholder values."""
    items = F.transform(F.split(F.coalesce(text, F.lit("")), ","), lambda s: F.trim(s))
    return F.filter(items, lambda s: (s != "") & ~F.lower(s).isin(*placeholders))
