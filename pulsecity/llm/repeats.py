"""Remove passages that already stand in an earlier document, by super-k-mers of words.

A window is ``width`` consecutive words.  Its minimiser is the least hash among its short word
grams; neighbouring windows mostly share it, so they travel together, as one packed string of
window fingerprints, to the minimiser's bucket.  Sorting a bucket's windows finds, exactly, those
that also start in a document with a smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsecity.llm.texts import Words, batch, mix, range_hashes, stored, word_chunks
from pulsecity.sources.tables import load

WIDTH = 50
GRAM = 8
#: A minimiser in more than this share of the documents has its windows dealt out one by one.
#: A document has a few dozen minimisers, so the list of such minimisers is short at any size.
HOT_SHARE = 0.001
#: Documents looked at, on average, to find those minimisers; this only lays out the work.
HOT_SAMPLE = 50_000
_PACK = 6  # bytes of a fingerprint in a packed string; the bucket's 64-bit key adds to it


def _windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each window: its first word, its row, its minimiser and where that stands."""
    n = len(words.hash)
    row = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    if n < width:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none.astype(np.uint64), none
    gram = min(GRAM, width)
    at = np.arange(n - gram + 1)
    grams = range_hashes(words.hash | np.uint64(1), at, at + gram)
    # The position in the low bits makes the leftmost of equal hashes the least.
    low = np.uint64((1 << n.bit_length()) - 1)
    least, reach, span = (grams & ~low) | at.astype(np.uint64), 1, width - gram + 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    start = np.flatnonzero(row[: n - width + 1] == row[width - 1:])
    where = (least[start] & low).astype(np.int64)
    return start, row[start], grams[where], where


def _packed(batches: Iterator[pa.RecordBatch], width: int, hot: np.ndarray) -> Iterator:
    for b in batches:
        for words in word_chunks(b["text"]):
            start, row, key, where = _windows(words, width)
            if not len(start):
                continue
            calm = ~np.isin(key, hot)
            start, row, key, where = start[calm], row[calm], key[calm], where[calm]
            if not len(start):
                continue
            print_ = range_hashes(words.hash | np.uint64(1), start, start + width)
            new = np.ones(len(start), dtype=bool)
            new[1:] = (where[1:] != where[:-1]) | (start[1:] != start[:-1] + 1)
            head = np.flatnonzero(new)
            data = np.ascontiguousarray(print_.view(np.uint8).reshape(-1, 8)[:, :_PACK]).tobytes()
            ends = np.append(head, len(start)).astype(np.int32) * _PACK
            packed = pa.Array.from_buffers(pa.binary(), len(head),
                                           [None, pa.py_buffer(ends), pa.py_buffer(data)])
            yield batch(PACKED, key[head].view(np.int64),
                        b["doc_id"].take(pa.array(words.first + row[head])),
                        start[head] - words.bounds[row[head]], packed)


PACKED = pa.schema([("minimiser", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()),
                    ("windows", pa.binary())])
SINGLE = pa.schema([("window", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64())])
RANGES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])


def _single(batches: Iterator[pa.RecordBatch], width: int, hot: np.ndarray) -> Iterator:
    """The windows of hot minimisers, one row each."""
    for b in batches:
        for words in word_chunks(b["text"]):
            start, row, key, _ = _windows(words, width)
            found = np.isin(key, hot)
            start, row = start[found], row[found]
            if len(start):
                yield batch(SINGLE, range_hashes(words.hash | np.uint64(1), start,
                                                 start + width).view(np.int64),
                            b["doc_id"].take(pa.array(words.first + row)),
                            start - words.bounds[row])


def _minimisers(batches: Iterator[pa.RecordBatch], width: int) -> Iterator:
    """Each document's distinct minimisers."""
    for b in batches:
        for words in word_chunks(b["text"]):
            _, row, key, where = _windows(words, width)
            _, one = np.unique(where, return_index=True)
            pairs = np.unique(np.stack([row[one].astype(np.uint64), key[one]]), axis=1)
            yield batch(pa.schema([("minimiser", pa.int64())]), pairs[1].view(np.int64))


def _repeated(batches: Iterator[pa.RecordBatch], width: int) -> Iterator:
    """Word ranges that an earlier document has too.  Rows come sorted by minimiser."""
    held: list[pa.RecordBatch] = []

    def found(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        t = pa.Table.from_batches(parts).combine_chunks()
        key, doc, start = (t[c].to_numpy() for c in ("minimiser", "doc_id", "start"))
        data = t["windows"].to_pylist()
        n = np.array([len(x) // _PACK for x in data])
        row = np.repeat(np.arange(len(n)), n)
        prints = np.zeros((len(row), 8), dtype=np.uint8)
        prints[:, :_PACK] = np.frombuffer(b"".join(data), dtype=np.uint8).reshape(-1, _PACK)
        same = mix(prints.reshape(-1).view(np.uint64) + mix(key.view(np.uint64))[row])
        order = np.lexsort((doc[row], same))
        first = np.ones(len(order), dtype=bool)
        first[1:] = same[order][1:] != same[order][:-1]
        least = doc[row[order]][np.flatnonzero(first)][np.cumsum(first) - 1]
        again = np.zeros(len(order), dtype=bool)
        again[order] = least < doc[row[order]]
        at = np.flatnonzero(again)
        place = start[row[at]] + at - (np.cumsum(n) - n)[row[at]]
        new = np.ones(len(at), dtype=bool)
        new[1:] = (np.diff(at) != 1) | (row[at][1:] != row[at][:-1])
        last = np.append(new[1:], True) if len(at) else new
        return batch(RANGES, doc[row[at[new]]], place[new], place[last] + width)

    for b in batches:
        if not b.num_rows:
            continue
        keys = b["minimiser"].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))  # the last minimiser may go on in the next batch
        if cut or (held and held[-1]["minimiser"][-1].as_py() != keys[0]):
            yield found([*held, b.slice(0, cut)])
            held = []
        held.append(b.slice(cut))
    if held:
        yield found(held)


def repeated_ranges(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = WIDTH) -> DataFrame:
    """``(doc_id, start, end)``: word ranges made of windows that start in an earlier document too.

    Ids are whole numbers.  Rows without an id take no part; rows that share one count as the same
    document.  Ranges of a document may overlap.
    """
    ddl = "doc_id bigint, start bigint, end bigint"
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    rows = rows.where("doc_id is not null and text is not null")
    n = docs.count()
    sample = rows if n <= HOT_SAMPLE else rows.sample(HOT_SAMPLE / n, seed=5)
    least = max(20, HOT_SHARE * min(n, HOT_SAMPLE))
    hot = np.array([r[0] for r in sample.mapInArrow(
        lambda b: _minimisers(b, width), "minimiser bigint").groupBy("minimiser").count()
        .where(F.col("count") >= least).collect()], dtype=np.int64).view(np.uint64)

    packed = rows.mapInArrow(lambda b: _packed(b, width, hot),
                             "minimiser bigint, doc_id bigint, start bigint, windows binary")
    ranges = (packed.repartition("minimiser").sortWithinPartitions("minimiser")
              .mapInArrow(lambda b: _repeated(b, width), ddl))
    if len(hot):
        single = stored(rows.mapInArrow(lambda b: _single(b, width, hot),
                                        "window bigint, doc_id bigint, start bigint"), "windows")
        first = (single.groupBy("window").agg(F.min("doc_id").alias("first"),
                                              F.max("doc_id").alias("last"))
                 .where("first < last").select("window", "first"))
        ranges = ranges.union(single.join(first, "window").where("doc_id > first")
                              .select("doc_id", "start", (F.col("start") + width).alias("end")))
    return ranges


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                        ("text", pa.string())])
    for b in batches:
        n_words, n_removed, texts = [], [], []
        for text, starts, ends in zip(b["text"], b["starts"], b["ends"]):
            words = (text.as_py() or "").encode().split()
            n_words.append(len(words))
            if starts.is_valid:
                change = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(change, starts.values.to_numpy(), 1)
                np.add.at(change, ends.values.to_numpy(), -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            n_removed.append(n_words[-1] - len(words))
            texts.append(b" ".join(words).decode())
        yield batch(schema, b["doc_id"], n_words, n_removed, texts)


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 width: int = WIDTH) -> DataFrame:
    """``(doc_id, n_words, n_removed, text)``: the words left, joined by single spaces.

    Every row of ``docs`` gives one row.  A null text has no words and becomes an empty one; texts
    shorter than a window stay whole; of equal texts only that with the least id stays.
    """
    lost = (repeated_ranges(docs, id_col, text_col, width).groupBy("doc_id")
            .agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")))
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return (rows.join(lost, "doc_id", "left").select("doc_id", "text", "starts", "ends")
            .mapInArrow(_without, "doc_id bigint, n_words bigint, n_removed bigint, text string"))


def run_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many stand in repeated windows, and a digest of the rest."""
    out = drop_repeats(load(spark, data_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
