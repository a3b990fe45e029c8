"""Message chunks checked against a greedy packing in plain Python, and the join law."""

import pytest

from pulsecity.plans import reports as P
from pulsecity.sources.tables import load


def _chunks(text, limit=P.CHUNK_LIMIT):
    pieces = []
    for line in text.split("\n"):
        if len(line) <= limit:
            pieces.append(line)
        else:
            pieces.extend(line[i:i + limit] for i in range(0, len(line), limit))
    out, cur = [], None
    for p in pieces:
        if cur is None:
            cur = p
        elif len(cur) + 1 + len(p) <= limit:
            cur = cur + "\n" + p
        else:
            out.append(cur)
            cur = p
    return out + [cur]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_chunks_match_greedy_packing(spark, request, which):
    data_dir = request.getfixturevalue(which)
    messages = P.media_messages(load(spark, data_dir, "media_items"))
    want = {(r["feed"], r["id"], i + 1, c) for r in messages.collect() for i, c in enumerate(_chunks(r["texto"]))}
    got = P.media_text_chunks(messages).collect()
    assert len(got) == len(want)
    assert {tuple(r) for r in got} == want
    assert all(len(r["chunk"]) <= P.CHUNK_LIMIT for r in got)


def test_long_lines_are_cut_and_rejoin(spark):
    # Made-up texts: a line three and a half chunks long, and short lines around it.
    text = "a" * 10 + "\n" + "b" * 7000 + "\n" + "c" * 5
    df = spark.createDataFrame([("news", "1", text)], "feed string, id string, texto string")
    rows = sorted(P.media_text_chunks(df, limit=2000).collect(), key=lambda r: r["chunk_no"])
    assert [len(r["chunk"]) for r in rows] == [10, 2000, 2000, 2000, 1000 + 1 + 5]
    assert rows[0]["chunk"] + "\n" + "".join(r["chunk"] for r in rows[1:4]) + rows[4]["chunk"][:1000] \
        == text.split("\n" + "c")[0]
