"""Encode texts with a byte-pair tokenizer and decode them, many words at a time.

A task merges the symbols of all words that it has not met before in one flat array.  Each round
looks up every pair of neighbours in the sorted pair keys and merges the lowest-ranked pair of every
word; words without a known pair are finished and leave the array.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from pulsecity.llm.texts import ragged, word_chunks
from pulsecity.sources.tables import load

#: Distinct words, and pieces of words, a worker remembers before it starts anew; this bounds memory only.
REMEMBERED = 200_000
#: New words that are normalised together, and that are merged together.
_TOGETHER, _MERGED = 500, 20_000
#: Tokens and texts that are decoded at once.
_DECODED, _ROWS = 1 << 18, 1000
#: Characters of the byte alphabet lie below this; added tokens stand for themselves above it.
_ADDED = 0x200
_NO_RANK = np.iinfo(np.int64).max


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right.astype(np.int64)


class Merges:
    """Merge rules as sorted pair keys; ``pairs`` and the symbols they give, by rising rank."""

    def __init__(self, pairs: np.ndarray, merged: np.ndarray):
        keys = _pair(pairs[:, 0], pairs[:, 1])
        self.rank = np.argsort(keys)
        self.keys, self.merged = keys[self.rank], merged[self.rank]
        made = np.full(max(pairs.max(initial=0), merged.max(initial=0)) + 1, -1)
        np.maximum.at(made, merged, np.arange(len(merged)))
        # If every rule comes after those that make its symbols, a merge never brings up a pair
        # of lower rank, and all places of a word's lowest pair can be merged at once.
        self.ordered = bool((made[pairs] < np.arange(len(pairs))[:, None]).all())

    def apply(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of many words until no rule fits; ``word`` numbers them, rising."""
        finished = []
        while len(symbols) and len(self.keys):
            key = _pair(symbols[:-1], symbols[1:])
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            fits = (self.keys[at] == key) & (word[:-1] == word[1:])
            rank = np.append(np.where(fits, self.rank[at], _NO_RANK), _NO_RANK)
            first = np.flatnonzero(np.diff(word, prepend=-1))
            size = np.diff(first, append=len(word))
            lowest = np.repeat(np.minimum.reduceat(rank, first), size)
            open_ = lowest < _NO_RANK
            hit = open_ & (rank == lowest)
            place = np.arange(len(hit))
            if self.ordered:  # pairs that overlap, as in "aaa", are merged from the left
                hit &= (place - np.maximum.accumulate(np.where(hit, -1, place))) % 2 == 1
            else:
                begin = np.repeat(np.cumsum(hit)[first] - hit[first], size)
                hit &= np.cumsum(hit) == begin + 1
            at = at[hit[:-1]]
            symbols = symbols.copy()
            symbols[hit] = self.merged[at]
            kept = np.append(True, ~hit[:-1])
            finished.append((symbols[~open_], word[~open_]))
            symbols, word = symbols[open_ & kept], word[open_ & kept]
        finished.append((symbols, word))
        symbols, word = (np.concatenate(x) for x in zip(*finished))
        by = np.argsort(word, kind="stable")
        return symbols[by], word[by]


class Tokenizer:
    """A tokenizer file whose words end at white space and carry an end mark.

    Normalising and cutting words follow the file's own rules; the merges are applied here.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tokenizers

        rules = tokenizers.Tokenizer.from_file(path)
        self.normal, self.cut_rules = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, added = spec["model"], spec["added_tokens"]
        suffix = model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not suffix or any(t["normalized"] for t in added):
            raise ValueError(f"{path} is not a byte-pair tokenizer with marked word ends")
        vocabulary = model["vocab"]
        ids = lambda names: np.array([vocabulary[x] for x in names], dtype=np.int64)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.merges = Merges(np.stack([ids(a for a, _ in pairs), ids(b for _, b in pairs)], axis=1),
                             ids(a + b for a, b in pairs))
        # The symbol of each character, inside a word and at its end.
        self.inner = np.full(_ADDED + len(added), -1)
        self.last = self.inner.copy()
        for c in filter(lambda c: chr(c) in vocabulary, range(_ADDED)):
            self.inner[c], self.last[c] = vocabulary[chr(c)], vocabulary.get(chr(c) + suffix, -1)
        self.inner[_ADDED:] = self.last[_ADDED:] = [t["id"] for t in added]
        self.added = {t["content"]: chr(_ADDED + i) for i, t in enumerate(added)}
        self.added_parts = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if added else None
        self.cut = _plain_cut(spec["pre_tokenizer"])
        self.pieces, self.words = _Lists(), _Lists()

    def _pieces(self, words: list[str]) -> tuple[list[str], np.ndarray]:
        """The pieces that words are cut into before merging, and each piece's word."""
        pieces, owner = [], []
        plain: tuple[list[int], list[int]] = [], []
        for i, w in enumerate(words):
            if len(w.split()) == 1 and not ("<" in w and self.added_parts and self.added_parts.search(w)):
                plain[w.isascii() and w.isprintable()].append(i)
                continue
            for part in self.added_parts.split(w) if self.added_parts else [w]:
                new = [self.added[part]] if part in self.added else [p for p, _ in self.cut_rules(self.normal(part))]
                pieces += new
                owner.append(np.full(len(new), i))
        for simple, at in ((s, at) for s in (0, 1) for at in range(0, len(plain[s]), _TOGETHER)):
            some = np.array(plain[simple][at: at + _TOGETHER])
            text = self.normal(" ".join(words[i] for i in some))
            if simple and self.cut and text.isascii() and text.isprintable():
                cut = self.cut.findall(text)
                gap = np.fromiter((c == " " for c in cut), bool, len(cut))
                pieces += [c for c in cut if c != " "]
                owner.append(some[np.cumsum(gap)[~gap]])
            else:
                cut = self.cut_rules(text)
                ends = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32) == 0x20)
                pieces += [p for p, _ in cut]
                owner.append(some[np.searchsorted(ends, np.array([s for _, (s, _) in cut], dtype=np.int64))])
        return pieces, np.concatenate([np.zeros(0, dtype=np.int64), *owner])

    def _merge(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, one after another, and how many each has."""
        length = np.array(list(map(len, pieces)), dtype=np.int64)
        code = np.frombuffer("".join(pieces).encode("utf-32-le"), dtype=np.uint32)
        symbols = self.inner[code]
        ends = np.cumsum(length) - 1
        symbols[ends] = self.last[code[ends]]
        if (symbols < 0).any():
            raise ValueError("the tokenizer's vocabulary lacks some bytes")
        ids, piece = self.merges.apply(symbols, np.repeat(np.arange(len(pieces)), length))
        return ids, np.bincount(piece, minlength=len(pieces))

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        pieces, owner = self._pieces([w.decode() for w in words])
        by = np.argsort(owner, kind="stable")
        piece = self.pieces.numbers(pieces, self._merge)[by]
        size = self.pieces.size[piece]
        return self.pieces.take(piece), np.bincount(owner[by], weights=size, minlength=len(words)).astype(np.int64)

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, int, pa.Array]]:
        """Lists of ids for rows ``first`` to ``last`` (exclusive); a null has none."""
        for words in word_chunks(texts):
            for lists in (self.pieces, self.words):
                if len(lists.known) > REMEMBERED:
                    lists.forget()
            _, one, which = np.unique(words.hash, return_index=True, return_inverse=True)
            word = self.words.numbers(words.take(one).to_pylist(), self._encode_words)[which]
            ends = np.append(0, np.cumsum(self.words.size[word]))[words.bounds]
            yield words.first, words.last, pa.ListArray.from_arrays(ends.astype(np.int32), self.words.take(word))


def _plain_cut(rules: dict):
    """A pattern for pieces and spaces that cuts printable ASCII text as ``rules`` do, if there is one."""
    match rules:
        case {"type": "Sequence", "pretokenizers": [
                {"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}]}:
            return regex.compile(f"{pattern}| ")
    return None


class _Lists:
    """The ids of each key met so far, in one flat array."""

    def __init__(self):
        self.forget()

    def forget(self) -> None:
        self.known: dict = {}
        self.ids = np.zeros(0, dtype=np.int32)
        self.start = self.size = np.zeros(0, dtype=np.int64)

    def numbers(self, keys: list, encode: Callable) -> np.ndarray:
        """Each key's place; ``encode`` gives the ids of new keys and how many each has."""
        new = list(dict.fromkeys(k for k in keys if k not in self.known))
        for at in range(0, len(new), _MERGED):
            some = new[at: at + _MERGED]
            ids, size = encode(some)
            self.known.update(zip(some, range(len(self.known), len(self.known) + len(some))))
            self.start = np.append(self.start, len(self.ids) + np.cumsum(size) - size)
            self.size = np.append(self.size, size)
            self.ids = np.append(self.ids, ids.astype(np.int32))
        return np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))

    def take(self, at: np.ndarray) -> np.ndarray:
        return self.ids[ragged(self.start[at], self.size[at])]


class TokenTexts:
    """The texts of a tokenizer file's tokens, for decoding."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["decoder"]:
            raise ValueError(f"{path} has a decoder of its own")
        names = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
        text = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            text[i] = name.encode() + b" "
        self.text = np.frombuffer(b"".join(text), dtype=np.uint8)
        self.size = np.array(list(map(len, text)))
        self.start = np.cumsum(self.size) - self.size

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens of each list, joined by spaces, as a file without a decoder asks for."""
        ends = ids.offsets.to_numpy().astype(np.int64)
        flat = ids.values.to_numpy(zero_copy_only=False)[ends[0]: ends[-1]]
        size = self.size[flat]
        data = b"".join(self.text[ragged(self.start[flat[at: at + _DECODED]], size[at: at + _DECODED])].tobytes()
                        for at in range(0, len(flat), _DECODED))
        at = np.append(0, np.cumsum(size))[ends - ends[0]].tolist()
        return pa.array([data[a: max(a, b - 1)] for a, b in zip(at, at[1:])], type=pa.binary()).cast(pa.string())


@lru_cache(maxsize=2)
def _tool(kind: type, path: str):
    """One for each Python worker, which many tasks share."""
    return kind(path)


def _renamed(df: DataFrame, source: str, keep: Sequence[str], out: StructField) -> tuple[DataFrame, StructType]:
    """The source column and those to keep under neutral names, so that names cannot clash."""
    names = [f"kept{i}" for i in range(len(keep))]
    part = df.select(F.col(source).alias("source"), *[F.col(k).alias(n) for k, n in zip(keep, names)])
    return part, StructType([*part.schema.fields[1:], out])


def encode(docs: DataFrame, tokenizer: str, text_col: str = "text", keep: Sequence[str] = ("doc_id",),
           ids_col: str = "ids") -> DataFrame:
    """Token ids of every whole text as an array in ``ids_col``, beside the columns in ``keep``.

    ``tokenizer`` is a file for the tokenizers library that every executor can open; its words must
    end at white space and carry an end mark.  No special tokens are added, but those that stand in
    a text count as such.  A null or blank text has an empty array, repeated rows stay, and a word
    of many thousand letters takes time in proportion to its length times its merges.
    """
    part, schema = _renamed(docs, text_col, keep, StructField("ids", ArrayType(IntegerType())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = _tool(Tokenizer, tokenizer)
        for b in batches:
            for first, last, ids in tool.encode(b["source"]):
                kept = [c.slice(first, last - first) for c in b.columns[1:]]
                yield pa.RecordBatch.from_arrays([*kept, ids], names=schema.names)

    return part.mapInArrow(run, schema).toDF(*keep, ids_col)


def decode(encoded: DataFrame, tokenizer: str, ids_col: str = "ids", keep: Sequence[str] = ("doc_id",),
           text_col: str = "text") -> DataFrame:
    """The text that the tokenizer gives for arrays of ids, beside the columns in ``keep``.

    Tokens are joined by spaces, end marks and special tokens included.  A null array gives an
    empty text.
    """
    ids = encoded.withColumn(ids_col, F.coalesce(ids_col, F.array().cast("array<int>")))
    part, schema = _renamed(ids, ids_col, keep, StructField("text", StringType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = _tool(TokenTexts, tokenizer)
        for b in batches:
            for at in range(0, b.num_rows, _ROWS):
                source, *kept = b.slice(at, _ROWS).columns
                yield pa.RecordBatch.from_arrays([*kept, tool.decode(source)], names=schema.names)

    return part.mapInArrow(run, schema).toDF(*keep, text_col)


def run_encode_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids, and of the text they decode to."""
    from pulsecity.llm.packing import word_tokenizer

    tokenizer = word_tokenizer()
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    encoded = encode(load(spark, data_dir, "documents"), tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), "ids")
    kept = ["doc_id", "n_tokens", "ids_sha256"]
    return decode(encoded, tokenizer, keep=kept).select(*kept, F.sha2("text", 256).alias("decoded_sha256"))
