import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from panelwise.llm.components import components
from panelwise.llm.simhash import fingerprint_of, linked_fingerprints, near_duplicates, one_of_each


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").translate({i: " " for i in range(9, 14)}).split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def made_up_texts(seed=3):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["ÉTÉ", "a b", "x\ty"]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 3, 60, 300]))) for _ in range(40)]
    for t in texts[:12]:
        parts = t.split(" ")
        parts[rng.randrange(len(parts))] = "changed"
        texts += [" ".join(parts), t.upper(), t]
    return [None, "", " \n", *texts, "long " * 5000]


def test_fingerprints_match_the_plain_definition():
    for text in made_up_texts():
        assert fingerprint_of((text or "").encode()) == plain_fingerprint(text)


def test_components_match_all_pairs(spark):
    texts = made_up_texts()
    rows = [(i, t, "x") for i, t in enumerate(texts, 100)]
    got = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, value string")).collect()}
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert got == groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)


def test_large_clusters_lose_no_link(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 4, dtype=np.int64)
    values = {int(c) ^ int(sum(1 << int(b) for b in rng.choice(63, rng.integers(0, 4), replace=False))) for c in centres for _ in range(150)}
    values |= {int(v) for v in rng.integers(-(1 << 62), 1 << 62, 200, dtype=np.int64)}
    edges = linked_fingerprints(spark.createDataFrame([(v,) for v in values], "value long")).collect()
    mask = (1 << 64) - 1
    assert all(((e.a ^ e.b) & mask).bit_count() <= 4 for e in edges)
    near = {(a, b) for a in values for b in values if a < b and ((a ^ b) & mask).bit_count() <= 4}
    linked = {(min(e.a, e.b), max(e.a, e.b)) for e in edges}
    assert groups(list(values), lambda a, b: (a, b) in linked) == groups(list(values), lambda a, b: (a, b) in near)


def test_components_of_a_long_path(spark):
    edges = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {tuple(r) for r in components(edges).collect()} == {(i, 0) for i in range(60)}


def test_one_row_of_each_group_stays(spark):
    rows = [(3, "one two three four five", 1), (1, "one two three four five", 2), (1, "one two three four five", 2), (7, None, 3), (8, "", 4)]
    kept = one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string, value int"), "").collect()
    assert sorted(r.doc_id for r in kept) == [1, 7] and kept[0].asDict().keys() == {"doc_id", "text", "value"}


def test_different_texts_stay_where_ids_repeat_or_are_null(spark):
    texts = ["one two three four five", "rain falls over the green hill", "a stone in the river", "walks and then some more"]
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (6, texts[3]), (None, texts[3])]
    kept = one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=lambda r: texts.index(r[1])) == rows[:4]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).count() == 0 and one_of_each(spark, empty, "").count() == 0
