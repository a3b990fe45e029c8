"""Encoding, ranked search and phrases against plain passes over small tables made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pulsecity.llm import bpe, phrases, search
from pulsecity.llm.packing import word_tokenizer

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_rows(n=260):
    """Made-up texts of few words, so that phrases repeat, with copies and odd rows."""
    r = random.Random(5)
    common = "the of stone river House light walks and a Über straße it's 42".split()
    def text(size):
        marks = ["", "", "", ".", ",", "\n", "\t", " ", "?!"]
        words = [r.choice(common) if r.random() < 0.8 else f"w{r.randrange(400)}" for _ in range(size)]
        for i in range(0, size - 4, 9):
            words[i: i + 3] = ["new", "york", "City"]
        return " ".join(w + r.choice(marks) for w in words)
    texts = [text(r.randrange(5, 90)) for _ in range(n)]
    texts += [texts[0], texts[0], None, "", " \t\n", "...", "é" * 3000, "<|endoftext|>a <|startoftext|>", text(9000),
              "a\x1cb c 　 d", "aaaa" * 50 + " " + "=" * 999]
    return [(None if i == 7 else i, t, [None, "en", "de", "en", "en"][i % 5], "clash", "clash", 1)
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Columns called like those that the operators use themselves must not matter.
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, seed string, source string, n int"
                                 ).repartition(5)


def test_encode_and_decode_as_the_tokenizers_library(docs, rows):
    tokenizer = Tokenizer.from_file(word_tokenizer())
    encoded = bpe.encode(docs, word_tokenizer(), keep=["doc_id", "source", "n"])
    decoded = bpe.decode(encoded, word_tokenizer(), keep=["doc_id", "ids"])
    want = Counter()
    for i, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want[i, tuple(ids), tokenizer.decode(ids, skip_special_tokens=False)] += 1
    assert Counter((r["doc_id"], tuple(r["ids"]), r["text"]) for r in decoded.collect()) == want
    assert encoded.columns == ["doc_id", "source", "n", "ids"]


def test_rules_out_of_order_merge_one_pair_at_a_time():
    # "ab"+"c" ranks after a rule that uses "abc", so the first "abc" takes its neighbour at once.
    a, b, c, ab, bc, abc, last = range(7)
    rules = [((b, c), bc), ((a, bc), abc), ((abc, ab), last), ((ab, c), abc)]
    pairs, merged = np.array([p for p, _ in rules]), np.array([m for _, m in rules])
    merges = bpe.Merges(pairs, merged)
    assert not merges.ordered
    ids, word = merges.apply(np.array([ab, c, ab, c, a, b, c]), np.array([0, 0, 0, 0, 1, 1, 1]))
    assert ids.tolist() == [last, c, abc] and word.tolist() == [0, 0, 1]


def test_merges_are_those_of_the_vocabulary():
    tool = bpe.Tokenizer(word_tokenizer())
    got = [ids for _, _, part in tool.encode(pa.array(["hello hello", None])) for ids in part.to_pylist()]
    assert len(got[0]) == 2 and got[0][0] == got[0][1] and got[1] == []


def best_documents(rows, items, k):
    """Scores of every document for every item, straight from their definition."""
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(FOLD))
    bags = [(i, Counter(terms(t))) for i, t, *_ in rows]
    sizes = [sum(b.values()) for _, b in bags]
    n_texts, length = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in items:
        scores = []
        for (i, bag), size in zip(bags, sizes):
            m = 25 + 75 * size * n_texts // length
            score = sum(math.floor(1000 * math.log((2 * n_texts + 2) / (2 * df[t] + 1)))
                        * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in terms(text) if t in bag)
            if score > 0:
                scores.append((-score, i is not None, i or 0, i))
        out += [(item, rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scores)[:k], 1)]
    return out


def test_search_finds_the_best_documents(spark, docs, rows, monkeypatch):
    monkeypatch.setattr(search, "QUERIES", 7)  # several blocks
    r = random.Random(2)
    items = [(f"q{i}", " ".join(r.choice((t or "x").split() or ["y"]) for _ in range(r.randrange(1, 12))))
             for i, (_, t, *_) in enumerate(rows[:25])]
    items += [("blank", " .. "), ("nothing", None), ("unknown", "zzzz zzzz"), ("all", "the the the of River")]
    queries = spark.createDataFrame(items + items[:1], "item_id string, text string")
    got = search.search(docs, queries)
    assert sorted(map(tuple, got.collect())) == sorted(best_documents(rows, items, 10))
    assert search.search(docs.limit(0), queries).count() == 0
    assert search.search(docs, queries.filter("item_id = 'blank'")).count() == 0


def telling_phrases(rows, least, top):
    """All phrases counted one by one."""
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(FOLD)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i: i + size])] += 1
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if a >= least}
        inside = defaultdict(int)
        for p, a in often.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i: i + size]] = max(inside[p[i: i + size]], a)
        found = []
        for p, a in often.items():
            if len(p) > 1 and inside[p] < a:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, x, y, total[lang], -s)
                for rank, (s, a, p, x, y) in enumerate(sorted(found)[:top], 1)]
    return out


@pytest.mark.parametrize("least, top", [(6, 2000), (20, 5)])
def test_phrases_are_those_of_a_plain_count(docs, rows, least, top):
    got = phrases.collocations(docs, least=least, top=top)
    want = telling_phrases(rows, least, top)
    assert len(want) > 10 and sorted(map(tuple, got.collect())) == sorted(want)


def test_no_stripe_is_built_for_a_rare_phrase_of_frequent_pairs(spark):
    rows = [("a b x",), ("y b c",)] * 5 + [("a b c",), (None,), ("",), ("a",)]
    texts = spark.createDataFrame(rows, "text string").select(
        "text", F.lit("en").alias("group"), F.lit(7).cast("bigint").alias("seed"))
    bits = phrases._frequent_bits(texts, 5, 5)
    built = set()
    for row in phrases._stripes(texts, bits, 5).collect():
        table = pa.ipc.open_stream(row["stripes"]).read_all()
        built |= {*zip(table["prefix"].to_pylist(), table["next"].to_pylist())}
    assert {("a", "b"), ("b", "c"), ("a b", "x"), ("y b", "c")} <= built and ("a b", "c") not in built


def test_scores_of_a_huge_corpus_stay_exact(spark):
    a, n, l, r = 9_000_000_000_007, 90_000_000_000_000_011, 9_000_000_000_019, 9_100_000_000_000
    df = spark.createDataFrame([(a, n, l, r)], "a bigint, n bigint, l bigint, r bigint")
    got = df.select(phrases._score(*map(F.col, ("a", "n", "l", "r")))).first()[0]
    assert got == 1000 * a * n // (l * r)


def test_phrases_of_an_empty_table(docs):
    assert phrases.collocations(docs.limit(0)).count() == 0
