"""The text operators against plain Python passes over small tables made up for the tests."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsecity.llm import (language, leaks, licenses, lines, neardup, packing, quality, repeats,
                           sharding, wordmodel)

GAP = re.compile(r"[\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id bigint, text string, lang string, source string, row int, words string"


def spaced(text):
    return [w for w in GAP.split(text or "") if w]


def plain(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def made_texts():
    """Made-up prose with copies, edits, shared passages and odd rows."""
    r = random.Random(3)
    vocabulary = {"en": ["the", "river", "House", "walks", "of", "stone", "and", "light", "a"],
                  "de": ["der", "Fluß", "Haus", "läuft", "von", "Stein", "und", "Licht", "ein"]}
    def prose(lang, n):
        words = [r.choice(vocabulary[lang]) + r.choice(["", "", ".", "er", "en", str(r.randrange(9))])
                 for _ in range(n)]
        return "\n".join(" ".join(words[i: i + 9]) for i in range(0, n, 9))
    texts = [(prose(lang, r.randrange(40, 160)), lang) for _ in range(40) for lang in vocabulary]
    passage = prose("en", 70)
    texts += [(prose("en", 30) + "\n" + passage + "\n" + prose("en", 20), "en") for _ in range(6)]
    texts += [texts[0]] * 5
    for _ in range(8):
        words = texts[2][0].split(" ")
        words[r.randrange(len(words))] = "changed"
        texts.append((" ".join(words), "en"))
    texts += [(None, None), ("", "en"), (" \t\n ", None), ("one", "en"), ("123 ###", None),
              ("Under the MIT License, or cc-by-nc cc by nc", "en"), (prose("de", 6000), "de"),
              ("x y\x1cz " * 30, None)]
    return [(i, t, lang, None if i % 7 == 0 else f"s{i % 2}", 1, "w") for i, (t, lang) in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_language_of_held_out_texts(docs, empty):
    model = language.learn_languages(docs.where("doc_id % 4 <> 2"))
    got = {r["doc_id"]: r for r in language.name_languages(docs, model).collect()}
    truth = {r["doc_id"]: r for r in docs.collect()}
    for i, r in got.items():
        letters = any(c.isalpha() for c in truth[i]["text"] or "")
        assert (r["lang_pred"] == "und") == (not letters) and 0 <= r["score"] <= 1
        if truth[i]["lang"] and len(spaced(truth[i]["text"])) > 20:
            assert r["lang_pred"] == truth[i]["lang"]
    assert len(got) == docs.count() and language.name_languages(empty, model).isEmpty()
    with pytest.raises(ValueError):
        language.learn_languages(empty)


def test_quality_counts_and_outliers(spark, docs, rows, empty):
    got = {r["doc_id"]: r for r in quality.judge_quality(docs).collect()}
    for i, text, *_ in rows:
        w = spaced(text)
        seen = Counter(zip(w, w[1:], w[2:]))
        again = {k for j in range(len(w) - 2) if seen[tuple(w[j: j + 3])] > 1 for k in (j, j + 1, j + 2)}
        full = [x for x in (text or "").split("\n") if spaced(x)]
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(w), sum(map(len, w)), len(full) - len(set(full)), len(again))
        assert r["base_failed"] == (len(w) < 50 or 100 * len(again) > 50 * len(w))
    r = random.Random(1)
    word = lambda: "".join(r.choices("aeioulmnrst", k=r.randrange(2, 9)))
    good = [(i, " ".join(word() for _ in range(80)) + ".", "en", "s", 1, "") for i in range(150)]
    bad = [(1000 + i, " ".join(word() + "###" for _ in range(80)), "en", "s", 1, "") for i in range(5)]
    kept = {r["doc_id"] for r in quality.keep_good(spark.createDataFrame(good + bad, SCHEMA)).collect()}
    assert kept == set(range(150))
    assert quality.judge_quality(empty).isEmpty()


def test_repeated_runs_of_lines_go(docs, rows, empty):
    got = {r["doc_id"]: r["text"] for r in lines.drop_repeated_runs(docs).collect()}
    seen = set()
    for i, text, *_ in rows:
        full = [(j, x.strip(" ")) for j, x in enumerate((text or "").split("\n")) if re.search(r"[^ \t\n\x0b\f\r]", x)]
        lost = set()
        for k, n in [(k, n) for k in range(len(full)) for n in (1, 2, 3) if k + n <= len(full)]:
            window = tuple(x for _, x in full[k: k + n])
            if n == 3 or n == len(full) or len(spaced(" ".join(window))) >= 50:
                if window in seen:
                    lost |= {j for j, _ in full[k: k + n]}
                seen.add(window)
        want = None if text is None else "\n".join(
            x for j, x in enumerate(text.split("\n")) if j not in lost)
        assert got[i] == want
    assert lines.drop_repeated_runs(docs).columns == docs.columns
    assert lines.drop_repeated_runs(empty).isEmpty()


def test_long_lines_and_short_texts_count_as_runs(spark):
    long, half = " ".join(f"w{i}" for i in range(50)), " ".join(f"v{i}" for i in range(25))
    texts = [f"a\n{long}\nb", f"c\n{long}\nd", f"e\n{half}\n{half} x\nf", f"{half}\n{half} x\ng", f"h\n{half}\ni",
             "one\ntwo", "one\ntwo", "one", "one", "one\nthree", "\u6c34" * 50 + "\nj", "k\n" + "\u6c34" * 50]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r["doc_id"]: r["text"] for r in lines.drop_repeated_runs(rows).collect()}
    changed = {1: "c\nd", 3: "g", 6: "", 8: "", 11: "k"}
    assert got == {i: changed.get(i, text) for i, text in enumerate(texts)}


@pytest.mark.parametrize("hot_share", [0.001, 2.0])
def test_repeated_passages_go(docs, rows, empty, monkeypatch, hot_share):
    monkeypatch.setattr(repeats, "HOT_SHARE", hot_share)  # with and without hot minimisers
    got = {r["doc_id"]: r for r in repeats.drop_repeats(docs).collect()}
    first = {}
    for i, text, *_ in rows:
        w = spaced(text)
        for j in range(len(w) - 49):
            first.setdefault(tuple(w[j: j + 50]), i)
    for i, text, *_ in rows:
        w = spaced(text)
        gone = {k for j in range(len(w) - 49) if first[tuple(w[j: j + 50])] < i for k in range(j, j + 50)}
        left = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["text"]) == (len(w), len(gone), left)
    assert repeats.drop_repeats(empty).isEmpty()


def test_shards_are_even_and_keep_links(spark):
    rows = spark.range(4001).select("id", (F.col("id") % 1000).alias("group"))
    links = rows.where("group < 300 and id >= 1000").select(F.col("id").alias("a"), F.col("group").alias("b"))
    got = sharding.balanced_shards(rows, links, "id").toPandas()
    sizes = got.groupby("shard").slot
    assert sorted(sizes.count()) == [500] * 7 + [501] and (sizes.max() + 1 == sizes.count()).all()
    assert (sizes.nunique() == sizes.count()).all()
    assert (got[got.group < 300].groupby("group").shard.nunique() == 1).mean() > 0.9
    one = spark.range(90).select("id").withColumn("hub", F.lit(0))  # a group larger than a shard
    got = sharding.balanced_shards(one, one.select(F.col("id").alias("a"), F.col("hub").cast("bigint")
                                                   .alias("b")), "id").groupBy("shard").count().collect()
    assert sorted(r["count"] for r in got) == [11] * 6 + [12] * 2


@pytest.mark.parametrize("most", [leaks.BROADCAST_GRAMS, 0])
def test_leaks_are_found_whole(spark, docs, rows, empty, monkeypatch, most):
    monkeypatch.setattr(leaks, "BROADCAST_GRAMS", most)
    items = [(1, " ".join(plain(rows[4][1])[5:30])), (2, "one"), (3, None), (4, ""), (2, "river STONE light")]
    tests = spark.createDataFrame(items, "item_id int, text string")
    windows = defaultdict(set)
    for item, text in items:
        w = plain(text)
        n = min(10, len(w))
        for j in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[j: j + n])].add(str(item))
    got = {r["id"]: r for r in leaks.find_leaks(docs, tests).collect()}
    clean = {r["doc_id"] for r in leaks.drop_leaks(docs, tests).collect()}
    for i, text, *_ in rows:
        w, hit, found = plain(text), set(), set()
        for n in {len(k) for k in windows}:
            for j in range(len(w) - n + 1):
                if tuple(w[j: j + n]) in windows:
                    hit |= set(range(j, j + n))
                    found |= windows[tuple(w[j: j + n])]
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["items"]) == (len(w), len(hit), sorted(found))
        assert (i in clean) == (not hit)
    assert leaks.find_leaks(empty, tests).isEmpty()
    assert leaks.find_leaks(docs, tests.where("false")).where("n_hit > 0").isEmpty()


@pytest.mark.parametrize("most", [leaks.BROADCAST_GRAMS, 0])
def test_leaks_of_null_and_repeated_rows(spark, monkeypatch, most):
    monkeypatch.setattr(leaks, "BROADCAST_GRAMS", most)
    rows = [(1, "a river of light"), (1, "a river of light"), (1, "stone"), (None, "river OF river of"), (None, None),
            (2, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    tests = spark.createDataFrame([("x", "river of"), ("y", "stone"), (None, "of light"), ("z", None)],
                                  "item_id string, text string")
    got = Counter((r["id"], r["n_words"], r["n_hit"], *r["items"]) for r in leaks.find_leaks(docs, tests).collect())
    assert got == Counter([(1, 4, 3, "", "x"), (1, 4, 3, "", "x"), (1, 1, 1, "y"), (None, 4, 4, "x"), (None, 0, 0),
                           (2, 0, 0), (3, 0, 0)])


def test_texts_are_not_shuffled_to_find_leaks(spark, docs, capsys):
    tests = spark.createDataFrame([(1, "the river walks")], "item_id int, text string")
    leaks.find_leaks(docs, tests).explain("formatted")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert moved and not any(re.search(r"\b(text|words)#", columns) for columns in moved)


def test_model_beats_single_counts_on_held_out_texts(docs, rows, empty):
    got = wordmodel.score_texts(docs, F.col("doc_id") % 5 != 0).toPandas().set_index("doc_id")
    tokens = {i: [*[w.translate(LOWER) for w in spaced(t)], ""] for i, t, *_ in rows}
    counts = Counter(w for i, ws in tokens.items() if i % 5 for w in ws)
    n = sum(counts.values())
    for i, ws in tokens.items():
        base = sum(np.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in ws)
        r = got.loc[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(w in counts for w in ws), n)
        assert r.base_score == pytest.approx(base) and r.score < 0
    held_out = got[got.index % 5 == 0]
    assert held_out.score.sum() > held_out.base_score.sum()
    assert wordmodel.score_texts(empty, F.lit(True)).isEmpty()


def test_rare_spellings_do_not_fall_back_to_common_ones(spark, monkeypatch):
    # Made-up words: an ending follows from the four letters before it, half of the texts have random ones.
    rng = np.random.default_rng(3)
    letters = lambda n: "".join(rng.choice([*"abcdefghijklmnop"], n))
    stems = [(letters(4), letters(3)) for _ in range(30)]
    texts = [(i, " ".join(letters(1) + "".join(stems[rng.integers(30)]) if i % 2 else letters(8) for _ in range(8)))
             for i in range(80)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    scores = []
    for share in (0, 2.0**-5):  # every context in all tasks, and only the most common ones
        monkeypatch.setattr(wordmodel, "CONTEXT_SHARE", share)
        scores.append(wordmodel.score_texts(docs, F.lit(True)).toPandas().set_index("doc_id").score.sort_index())
    gap = [s[s.index % 2 == 1].mean() - s[s.index % 2 == 0].mean() for s in scores]
    assert gap[1] == pytest.approx(gap[0], rel=0.1) and abs(scores[1] - scores[0]).mean() < 0.2


def test_licence_rules_and_containment(spark, docs, empty):
    texts = ["Released under the MIT License.", "SPDX-License-Identifier: Apache-2.0",
             "cc-by-nc, cc by nc", "licensed under the GNU General Public License", "mit dem Haus", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r["doc_id"]: r for r in licenses.find_licenses(rows).collect()}
    names = [{x["label"] for x in got[i]["found"]} for i in range(6)]
    assert names == [{"mit"}, {"apache-2"}, {"cc-by-nc"}, {"gpl"}, set(), set()]
    assert sorted(x["first"] for x in got[2]["found"] if x["always"]) == [0, 3]
    assert len(licenses.rules()) > 200 and licenses.find_licenses(empty).isEmpty()


def test_licence_notices_without_the_word_licence(spark):
    texts = [f"{word} under GPL v3" for word in ("Released", "Distributed", "Published", "Available", "Provided")]
    rows = spark.createDataFrame(list(enumerate([*texts, "under the terms of the MIT"])), "doc_id int, text string")
    got = {r["doc_id"]: {x["label"] for x in r["found"]} for r in licenses.find_licenses(rows).collect()}
    assert got == {**{i: {"gpl-3"} for i in range(5)}, 5: {"mit"}}


def test_versions_after_full_licence_names(spark):
    texts = ["GNU General Public License, version 3", "under the GNU General Public License (GPL) v2 or later",
             "licensed under the GNU General Public License, version 3.0", "the GNU General Public License",
             "GNU Lesser General Public License, version 2.1", "GNU Affero General Public License version 3"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r["doc_id"]: [x["label"] for x in r["found"]] for r in licenses.find_licenses(rows).collect()}
    assert got == dict(enumerate([["gpl-3"], ["gpl-2"], ["gpl-3"], ["gpl"], ["lgpl"], ["agpl-3"]]))


def test_near_duplicate_groups(docs, rows, empty):
    got = {r["doc_id"]: r for r in neardup.near_duplicates(docs, words=3, similarity=0.85).collect()}
    sets = {}
    for i, text, *_ in rows:
        w = [x.translate(LOWER) for x in spaced(text)]
        sets[i] = {tuple(w[j: j + 3]) for j in range(len(w) - 2)} or ({tuple(w)} if w else set())
    label = {i: i for i in sets}
    for _ in range(5):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    for i, r in got.items():
        assert (r["n_shingles"], r["component_id"], r["kept"]) == (len(sets[i]), label[i], label[i] == i)
    assert neardup.near_duplicates(empty).isEmpty()


def test_packing_is_an_exact_round_trip(docs, rows, empty):
    from tokenizers import Tokenizer

    got = packing.pack(docs, packing.word_tokenizer()).toPandas()
    tokenizer, ids = Tokenizer.from_file(packing.word_tokenizer()), {}
    for r in got.sort_values(["doc_id", "start"]).itertuples():
        part = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == len(ids.setdefault(r.doc_id, [])) and len(part) == r.length
        ids[r.doc_id] += part
    for i, text, *_ in rows:
        assert ids[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    size = got.groupby("sequence_id").length.sum()
    assert ((size & (size - 1)) == 0).all() and size.max() <= packing.LENGTH
    assert packing.pack(empty, packing.word_tokenizer()).isEmpty()


def test_related_texts_with_distant_ids_are_packed_together(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_BYTES", 1000)  # about ten of these texts
    texts = [" ".join([*(f"topic{i % 100}x{j}" for j in range(8)), "and", "the", f"own{i}"]) for i in range(200)]
    rows = spark.createDataFrame([(i, text, "en", "s", 1, "") for i, text in enumerate(texts)], SCHEMA)
    got = packing.pack(rows, packing.word_tokenizer()).toPandas()
    where = got.groupby("doc_id").sequence_id.agg(set)
    assert np.mean([bool(where[i] & where[i + 100]) for i in range(100)]) > 0.6
