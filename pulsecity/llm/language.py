"""Name the language of texts with interpolated Kneser-Ney character models.

Each language has a model of the characters of its words: n-gram probabilities in sorted arrays of
hashes.  A text gets the language with the lowest cross-entropy per character; a text that its
language explains worse than nearly all of that language's known texts is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsecity.llm.texts import CHUNK_BYTES, Backoff, batch, in_fold, range_hashes
from pulsecity.sources.tables import load

ORDER = 5
DISCOUNT = 0.75
#: Labelled documents per language that the models are fitted on, on average, and those besides
#: that calibrate rejection and confidence.
FIT_DOCS = 600
CALIBRATE_DOCS = 300
#: Share of a language's own texts that rejection may cost.
REJECT_SHARE = 0.002
_ALPHABET = 1 / 4096  # share of an unseen character
_letters: list[np.ndarray] = []


def _is_letter(points: np.ndarray) -> np.ndarray:
    if not _letters:
        _letters.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    return _letters[0][points]


def _spelled(texts: pa.Array) -> Iterator[tuple]:
    """Chunks of rows: their distinct words as characters between marks, and where each occurs."""
    texts = pc.fill_null(texts, "")
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, before + CHUNK_BYTES // 2, "right")))
        rows = [t.lower() for t in texts.slice(first, last - first).to_pylist()]
        points = np.frombuffer("\n".join(rows).encode("utf-32-le"), dtype=np.uint32)
        ends = np.cumsum([len(t) + 1 for t in rows])
        letter = np.concatenate([[False], _is_letter(points), [False]])
        start = np.flatnonzero(letter[1:-1] & ~letter[:-2])
        end = np.flatnonzero(letter[1:-1] & ~letter[2:]) + 1
        row = np.searchsorted(ends, start, "right")
        hashes = range_hashes(points.astype(np.uint64) + np.uint64(1), start, end)
        _, one, which = np.unique(hashes, return_index=True, return_inverse=True)
        size = end[one] - start[one]
        begin = np.cumsum(size + 2) - size - 2  # a mark stands before and after each word
        word = np.repeat(np.arange(len(one)), size + 2)
        offset = np.arange(len(word)) - begin[word]
        inner = (offset > 0) & (offset <= size[word])
        symbols = np.ones(len(word), dtype=np.uint64)
        symbols[inner] = points[(start[one][word] + offset - 1)[inner]] + np.uint64(2)
        yield first, last, row, which, symbols, word, offset
        first = last


def _levels(symbols: np.ndarray, offset: np.ndarray) -> tuple[np.ndarray, list]:
    """The predicted places, and for every order from the longest: pair, context, existence."""
    at = np.flatnonzero(offset > 0)
    levels = []
    for k in range(ORDER, 0, -1):
        begin = np.maximum(at - k + 1, 0)
        levels.append((range_hashes(symbols, begin, at + 1), range_hashes(symbols, begin, at),
                       offset[at] >= k - 1))
    return at, levels


def _fit(words: pd.DataFrame) -> pd.DataFrame:
    """Kneser-Ney estimates of one language from its words and their counts."""
    text = "\n".join(words["word"])
    rows = []
    for _, _, _, which, symbols, word, offset in _spelled(pa.array([text])):
        times = np.zeros(word[-1] + 1 if len(word) else 0)
        np.add.at(times, which, words["n"].to_numpy())
        at, levels = _levels(symbols, offset)
        rows.append((times[word[at]], [(g, c, e, offset[at] == k - 1)
                                       for (g, c, e), k in zip(levels, range(ORDER, 0, -1))]))
    times = np.concatenate([r[0] for r in rows])
    level = [tuple(np.concatenate(x) for x in zip(*(r[1][i] for r in rows))) for i in range(ORDER)]
    count, seen = {}, {}
    for i, (gram, context, exists, at_start) in enumerate(level):
        keys, one, which = np.unique(gram[exists], return_index=True, return_inverse=True)
        n = np.bincount(which, weights=times[exists], minlength=len(keys))
        if i:  # below the longest order: in how many ways the pair goes on to the left
            start = np.bincount(which, weights=(times * at_start)[exists], minlength=len(keys))
            low = np.searchsorted(keys, seen[i - 1][1])
            n = start + np.bincount(low, minlength=len(keys))
        lower = level[i + 1][0][exists][one] if i + 1 < ORDER else np.zeros(len(keys), np.uint64)
        seen[i], count[i] = (keys, lower, context[exists][one]), n
    out, below = [], None
    for i in range(ORDER - 1, -1, -1):
        keys, lower, context = seen[i]
        owner, which = np.unique(context, return_inverse=True)
        total = np.bincount(which, weights=count[i])
        rest = DISCOUNT * np.bincount(which) / total
        p_low = below[1][np.searchsorted(below[0], lower)] if below else _ALPHABET
        p = np.maximum(count[i] - DISCOUNT, 0) / total[which] + rest[which] * p_low
        below = keys, p
        out += [pd.DataFrame({"kind": 0, "key": keys.view(np.int64), "value": p}),
                pd.DataFrame({"kind": ORDER - i, "key": owner.view(np.int64), "value": rest})]
    return pd.concat(out).assign(lang=words["lang"].iloc[0])[["lang", "kind", "key", "value"]]


class LanguageModel:
    """Per language: a character model, the highest usual cross-entropy; and the sharpness."""

    def __init__(self, models: dict[str, Backoff]):
        self.langs = sorted(models)
        self.models = models
        self.limit = np.full(len(self.langs), np.inf)
        self.sharpness = 10.0

    def entropies(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Chunks of rows: predicted characters, and nats per character under every language."""
        for first, last, row, which, symbols, word, offset in _spelled(texts):
            at, levels = _levels(symbols, offset)
            # Words share most of their n-grams, so every different one is looked up once.
            _, one, same = np.unique(levels[0][0], return_index=True, return_inverse=True)
            levels = [tuple(x[one] for x in level) for level in levels]
            size = np.bincount(word[at])
            chars = np.bincount(row, weights=size[which], minlength=last - first)
            sums = [np.bincount(row, weights=np.bincount(
                word[at], weights=self.models[x].log(levels)[same])[which], minlength=last - first)
                for x in self.langs]
            yield first, last, chars, -np.stack(sums, 1) / np.maximum(chars, 1)[:, None]


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang") -> LanguageModel:
    """Fit the models on labelled documents; rows without text or language are left out.

    A language gives about FIT_DOCS + CALIBRATE_DOCS whole documents, chosen by a hash, whatever
    the size of ``docs``; counts of their words are what is gathered.
    """
    known = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"),
                        F.col(lang_col).alias("lang")).where("lang is not null and text is not null")
    size = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not size:
        raise ValueError("no labelled documents to learn languages from")
    wanted = F.create_map(*[F.lit(x) for lang, n in size.items()
                            for x in (lang, (FIT_DOCS + CALIBRATE_DOCS) / n)])
    draw = F.pmod(F.xxhash64("id", "text"), F.lit(1 << 30)) / (1 << 30)
    sample = known.withColumn("draw", draw / wanted[F.col("lang")]).where("draw < 1")
    cut = FIT_DOCS / (FIT_DOCS + CALIBRATE_DOCS)
    words = (sample.where(F.col("draw") < cut)
             .select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
             .where("word <> ''").groupBy("lang", "word").agg(F.count("*").alias("n")))
    table = words.groupBy("lang").applyInPandas(
        _fit, "lang string, kind int, key bigint, value double").toPandas()
    models = {}
    for lang, rows in table.groupby("lang"):
        grams, rest = rows[rows.kind == 0], rows[rows.kind > 0]
        models[lang] = Backoff(grams.key.to_numpy().view(np.uint64), grams.value.to_numpy(),
                               rest.key.to_numpy().view(np.uint64), rest.value.to_numpy(),
                               _ALPHABET)
    if not models:
        raise ValueError("the labelled documents hold no letters")
    model = LanguageModel(models)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("lang", pa.string()), ("nats", pa.list_(pa.float64()))])
        for b in batches:
            for first, last, chars, nats in model.entropies(b["text"]):
                part = b["lang"].slice(first, last - first).filter(pa.array(chars > 0))
                yield batch(schema, part, list(nats[chars > 0]))

    found = sample.where(F.col("draw") >= cut).select("text", "lang").mapInArrow(
        measure, "lang string, nats array<double>").toPandas()
    found = found[found["lang"].isin(model.langs)]
    if len(found):
        truth = np.array([model.langs.index(x) for x in found["lang"]])
        nats = np.stack(found["nats"])
        own = nats[np.arange(len(nats)), truth]
        for i in np.unique(truth):
            model.limit[i] = np.quantile(own[truth == i], 1 - REJECT_SHARE) * 1.1
        grid = np.array([1, 2, 5, 10, 20, 50])
        loss = [np.mean(np.log(np.exp(-(nats - own[:, None]) * s).sum(1))) for s in grid]
        model.sharpness = float(grid[int(np.argmin(loss))])
    return model


NO_LANGUAGE = "und"


def name_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``(<id>, lang_pred, score, nats, rejected)`` for every row, from its whole text alone.

    ``nats`` is the cross-entropy per character.  A null text or one without a letter gets ``und``
    and score 0.  ``rejected`` marks texts unlike any language known.
    """
    kind = docs.schema[id_col].dataType
    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.langs, NO_LANGUAGE])
        for b in batches:
            for first, last, chars, nats in model.entropies(b["text"]):
                best, least = nats.argmin(1), nats.min(1)
                score = 1 / np.exp(-(nats - least[:, None]) * model.sharpness).sum(1)
                empty = chars == 0
                yield pa.RecordBatch.from_arrays(
                    [b["id"].slice(first, last - first),
                     pa.array(names[np.where(empty, -1, best)].tolist(), pa.string()),
                     pa.array(np.where(empty, 0.0, score)), pa.array(np.where(empty, 0.0, least)),
                     pa.array(~empty & (least > model.limit[best]))],
                    names=["id", "lang_pred", "score", "nats", "rejected"])

    return given.mapInArrow(
        predict, f"id {kind.simpleString()}, lang_pred string, score double, nats double, "
                 "rejected boolean").withColumnRenamed("id", id_col)


def run_name_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones that are not held out."""
    docs = load(spark, data_dir, "documents")
    model = learn_languages(docs.where(~in_fold("doc_id", 4, 2)))
    out = name_languages(docs, model).withColumn("held_out", in_fold("doc_id", 4, 2))
    return out.select("doc_id", "held_out", "lang_pred", "score", "nats", "rejected")
