"""Pack documents into training sequences, related ones together.

Documents are dealt into shards by the columns that group them, and in a group by the least hashes
of their words, rare words first, so that related ones lie side by side however large the group is.
A shard builds a BM25 index block by block.  A window starts with a seed document and takes the seed's best unused neighbours until
it is full; a document that does not fit is cut, and its rest seeds the next window.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from pulsecity.llm.texts import Words, mix, stored, word_chunks
from pulsecity.sources.tables import load

LENGTH = 4096
END_ID = 2
#: Text bytes that share one index.
BLOCK_BYTES = 4 << 20
#: A document is looked up by its most telling words.
QUERY_WORDS = 32
K1, B = 1.2, 0.75
#: Least hashes that order a group.
ORDER_KEYS = 3
#: Counters that words share by hash when their occurrences are counted, and those of one packed part.
COUNTERS, _PART = 1 << 20, 1 << 14
#: Words whose ids a task remembers before it starts anew; this bounds memory only.
_REMEMBERED = 1_000_000


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of all ranges, one after another."""
    skipped = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    return skipped + np.arange(len(skipped))


class _Encoder:
    """Token ids of texts, word by word: the tokenizer never joins what white space parts."""

    #: Stands between words that are encoded together.
    _MARK = "\x01"

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        mark = self._ids(self._MARK)
        alone = len(mark) == 1 and self._ids(f"a {self._MARK} a") == [*self._ids("a"), *mark, *self._ids("a")]
        self.mark = mark[0] if alone else None
        self.forget()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)  # hashes of words, rising
        self.place = np.zeros(0, dtype=np.int64)  # of each known word in size
        self.flat = np.array([END_ID], dtype=np.uint32)
        self.size = np.array([1])  # of the end, then of each word as it was met

    def _encode(self, words: list[bytes]) -> np.ndarray:
        """Ids with -1 after each word."""
        text = b"".join([w + b" \x01 " for w in words]).decode()
        if self.mark is None or text.count(self._MARK) > len(words):
            return np.concatenate([[*self._ids(w.decode()), -1] for w in words])
        ids = np.array(self._ids(text))
        return np.where(ids == self.mark, -1, ids)

    def numbers(self, words: Words) -> np.ndarray:
        """Each word's place in ``size``."""
        keys, one, which = np.unique(words.hash, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, keys)
        new = np.append(self.known, np.uint64(0))[at] != keys
        new |= at == len(self.known)
        if new.any():
            fresh = words.take(one[new]).to_numpy(zero_copy_only=False).tolist()
            ids = np.concatenate([self._encode(fresh[i: i + 200]) for i in range(0, len(fresh), 200)])
            place = np.arange(len(fresh)) + len(self.size)
            self.size = np.append(self.size, np.diff(np.flatnonzero(ids == -1), prepend=-1) - 1)
            self.flat = np.append(self.flat, ids[ids != -1].astype(np.uint32))
            self.known = np.insert(self.known, at[new], keys[new])
            self.place = np.insert(self.place, at[new], place)
            at = np.searchsorted(self.known, keys)
        return self.place[at][which] if len(keys) else np.zeros(0, dtype=np.int64)

    def block(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All ids with an end after each text, where each text's begin, and its words."""
        if len(self.known) > _REMEMBERED:
            self.forget()
        word, rows = [], []
        for words in word_chunks(texts):
            word.append(self.numbers(words))
            rows.append(words.rows() + words.first)
        word, rows = np.concatenate(word), np.concatenate(rows)
        begin = np.cumsum(self.size) - self.size
        ends = np.searchsorted(rows, np.arange(len(texts)), "right")
        full = np.insert(word, ends, 0)
        ids = self.flat[_ragged(begin[full], self.size[full])]
        tokens = np.bincount(np.insert(rows, ends, np.arange(len(texts))),
                             weights=self.size[full], minlength=len(texts)).astype(np.int64)
        number = np.cumsum(np.bincount(word, minlength=1) > 0) - 1  # of the words in this block
        return ids, np.append(0, np.cumsum(tokens)), rows, number[word]


_encoders: dict[str, _Encoder] = {}


def _encoder(path: str) -> _Encoder:
    """One for each Python worker, which many tasks share."""
    if path not in _encoders:
        _encoders[path] = _Encoder(path)
    return _encoders[path]


class _Index:
    """A BM25 index of one block."""

    def __init__(self, rows: np.ndarray, word: np.ndarray, n: int):
        n_words = int(word.max()) + 1 if len(word) else 0
        pair, tf = np.unique(rows * max(n_words, 1) + word, return_counts=True)
        doc, term = pair // max(n_words, 1), pair % max(n_words, 1)
        size = np.bincount(doc, weights=tf, minlength=n)
        df = np.bincount(term, minlength=n_words)
        idf = np.log1p((n - df + 0.5) / (df + 0.5))
        norm = K1 * (1 - B + B * size / max(size.mean(), 1)) if n else size
        weight = idf[term] * tf * (K1 + 1) / (tf + norm[doc])
        shared = df[term] > 1
        self.n = n
        self.of_doc = np.searchsorted(doc[shared], np.arange(n + 1))
        self.term, self.telling = term[shared], weight[shared]
        by = np.argsort(self.term, kind="stable")
        self.doc, self.weight = doc[shared][by], weight[shared][by]
        self.of_term = np.append(0, np.cumsum(np.bincount(self.term, minlength=n_words)))

    def neighbours(self, i: int) -> np.ndarray:
        """Documents that share telling words with document ``i``, best first."""
        own = slice(self.of_doc[i], self.of_doc[i + 1])
        terms = self.term[own]
        if len(terms) > QUERY_WORDS:
            terms = terms[np.argpartition(-self.telling[own], QUERY_WORDS)[:QUERY_WORDS]]
        at = _ragged(self.of_term[terms], self.of_term[terms + 1] - self.of_term[terms])
        score = np.bincount(self.doc[at], weights=self.weight[at], minlength=self.n)
        found = np.flatnonzero(score)
        return found[np.argsort(-score[found], kind="stable")]


def _fill(tokens: np.ndarray, index: _Index, length: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, size, window, offset)``.

    The last windows of a block are as long as powers of two allow, so none needs padding.
    """
    left, used = int(tokens.sum()), np.zeros(len(tokens), dtype=bool)
    unseen = iter(range(len(tokens)))
    doc, start, window = None, 0, -1
    while left:
        window, offset = window + 1, 0
        room = min(length, 1 << (left.bit_length() - 1))
        near: Iterator[int] | None = None
        while offset < room:
            if doc is None:
                doc = next((i for i in near or () if not used[i]), None)
                doc = next(i for i in unseen if not used[i]) if doc is None else int(doc)
                used[doc], start = True, 0
            if near is None:
                near = iter(index.neighbours(doc) if tokens[doc] - start < room else ())
            size = min(room - offset, int(tokens[doc]) - start)
            yield doc, start, size, window, offset
            offset, start, left = offset + size, start + size, left - size
            if start == tokens[doc]:
                doc = None


def _word_weights(texts: DataFrame) -> np.ndarray:
    """How telling the words of each counter are; those that occur once are not, as no texts share them.

    The driver gets the counters as packed parts of fixed size, however many words there are.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(COUNTERS, dtype=np.int64)
        for b in batches:
            for words in word_chunks(b["text"], lower=True):
                times += np.bincount((words.hash % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        at = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(at // _PART), pa.array(at), pa.array(times[at])],
                                         names=["part", "at", "n"])

    def packed(table: pa.Table) -> pa.Table:
        times = np.bincount(table["at"].to_numpy() % _PART, weights=table["n"].to_numpy(), minlength=_PART)
        return pa.table({"part": table["part"][:1], "times": [times.tobytes()]})

    counts = (texts.select("text").mapInArrow(count, "part bigint, at bigint, n bigint").groupBy("part", "at")
              .agg(F.sum("n").alias("n")).groupBy("part").applyInArrow(packed, "part bigint, times binary"))
    times = np.zeros((COUNTERS // _PART, _PART))
    for row in counts.collect():
        times[row["part"]] = np.frombuffer(row["times"])
    times = times.reshape(-1)
    return np.where(times > 1, np.log1p(times.sum() / np.maximum(times, 1)), 1e-9)


def _order_keys(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Weighted MinHash: two texts share a key as often as the weight of their words is shared."""
    keys = np.full((ORDER_KEYS, len(texts)), np.inf)
    for words in word_chunks(texts, lower=True):
        full = np.flatnonzero(np.diff(words.bounds))
        if len(full):
            weight = weights[(words.hash % np.uint64(len(weights))).astype(np.int64)]
            for k in range(ORDER_KEYS):
                chance = ((mix(words.hash + np.uint64(k + 1)) >> np.uint64(11)) + 0.5) / 2.0**53
                keys[k, words.first + full] = np.minimum.reduceat(
                    -np.log(chance) / weight, words.bounds[full])
    return keys


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
         group_cols: Sequence[str] = ("lang", "source"), length: int = LENGTH) -> DataFrame:
    """Pieces of documents in sequences of at most ``length`` tokens.

    ``tokenizer`` is a file for the tokenizers library that every executor can open.  Each text's
    ids, with an end after them, lie in exactly one piece each; a null text is an empty one, and so
    only an end.  Returns ``(<id>, start, length, doc_tokens, sequence_id, offset, ids)``, the ids
    as little-endian 32-bit numbers.  Repeated rows are packed like any others.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequence = _encoder(tokenizer), TaskContext.get().partitionId() << 40
        for b in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(b["text"]), 0).to_numpy(
                zero_copy_only=False).astype(np.int64) + 1)
            first = 0
            while first < b.num_rows:
                before = size[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(size, before + BLOCK_BYTES, "right")))
                ids, begin, rows, word = encoder.block(b["text"].slice(first, last - first))
                tokens = np.diff(begin)
                piece = np.array(list(_fill(tokens, _Index(rows, word, last - first), length)))
                doc, start, n, window, offset = piece.T
                data = ids[_ragged(begin[doc] + start, n)].astype("<u4").tobytes()
                ends = np.append(0, np.cumsum(n)).astype(np.int32) * 4
                yield pa.RecordBatch.from_arrays(
                    [b["id"].take(pa.array(doc + first)), *map(pa.array, (
                        start, n, tokens[doc], sequence + window, offset)),
                     pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(ends),
                                                                 pa.py_buffer(data)])],
                    names=["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
                sequence += int(window[-1]) + 1
                first = last

    groups = [F.col(c).alias(f"group{i}") for i, c in enumerate(group_cols)]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *groups)
    weights = _word_weights(rows)
    keys = [f"key{k}" for k in range(ORDER_KEYS)]

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays(
                [*b.columns, *map(pa.array, _order_keys(b["text"], weights))],
                names=[*b.schema.names, *keys])

    schema = StructType([*rows.schema, *(StructField(k, DoubleType()) for k in keys)])
    rows = stored(rows.mapInArrow(keyed, schema), "packing_order")
    order = [*(f"group{i}" for i in range(len(groups))), *keys, "id", F.xxhash64("text")]
    return (rows.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "text")
            .mapInArrow(shards, f"id {kind}, start bigint, length bigint, doc_tokens bigint, "
                                "sequence_id bigint, offset bigint, ids binary")
            .withColumnRenamed("id", id_col))


def word_tokenizer(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, which defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def run_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens went, with a checksum of each piece's ids."""
    out = pack(load(spark, data_dir, "documents"), word_tokenizer())
    return out.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                      "sequence_id", "offset")
