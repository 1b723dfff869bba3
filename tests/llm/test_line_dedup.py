from collections import defaultdict
from hashlib import sha256

import numpy as np

from panelwise.llm import line_dedup
from panelwise.llm.line_dedup import PerfectHash, kept_lines, without_shared_lines

LONG = "This line is long enough to be looked at, once."
ROWS = [
    (1, f"{LONG}\nshort\n  {LONG.upper()} \t"),
    (2, f"a\n{LONG}"),
    (3, f"{LONG}\r\nb\n"),
    (4, LONG),
    (9, f"{LONG}\nx\n{LONG.lower()}"),
    (5, "ü" * 39 + "\n" + "ü" * 40),
    *((i, "ü" * 40 + "\n" + "ü" * 39) for i in (6, 7, 8, 10)),
    (11, None),
    (12, ""),
    (13, "\n" * 5),
    (14, "short\n" * 30_000 + "A long line that only four documents have, so it stays."),
    *((i, "A long line that only four documents have, so it stays.") for i in (15, 16, 17)),
]


def expected(rows, least_documents=5):
    def key(line):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))

    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < least_documents or max(holders[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), sha256("\n".join(kept).encode()).hexdigest())
    return out


def test_matches_the_definition(spark, scratch):
    spark.createDataFrame(ROWS, "doc_id long, text string").repartition(5).write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in kept_lines(spark, scratch).collect()}
    assert got == expected(ROWS) and got[1][1] == 2 and got[9][1] == 0


def test_an_index_of_many_shards_takes_several_passes(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 8)
    rows = [(i, "\n".join(f"Line number {(i + j) % 60} which several documents have in common" for j in range(9))) for i in range(90)]
    got = without_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, sha256(r.text.encode()).hexdigest()) for r in got} == expected(rows)


def test_perfect_hash_is_minimal():
    rng = np.random.default_rng(3)
    high, low = rng.integers(0, 2**64, (2, 20_000), np.uint64)
    high[:50] = high[0]  # halves may coincide
    assert sorted(PerfectHash.of(high, low).places(high, low).tolist()) == list(range(20_000))


def test_odd_rows(spark):
    rows = [(None, LONG, 1), (7, LONG, 2), (7, LONG, 3), (3, LONG, 4), (3, LONG, 5)]
    found = without_shared_lines(spark.createDataFrame(rows, "doc_id int, text string, n_lines int")).collect()
    assert sorted((r.doc_id or 0, r.text, r.n_lines) for r in found) == [(0, "", 1), (3, "", 1), (3, "", 1), (7, LONG, 1), (7, LONG, 1)]
    unnamed = spark.createDataFrame([(None, LONG)] * 5, "doc_id long, text string")
    assert {r.text for r in without_shared_lines(unnamed).collect()} == {LONG}
    assert without_shared_lines(unnamed.limit(0)).count() == 0
