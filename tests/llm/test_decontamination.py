import random
import re

from panelwise.llm.decontamination import benchmark_overlap, contamination, without_benchmark

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_overlap(text, items, window=10):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        size = min(window, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            for j in range(len(own) - size + 1):
                if own[j : j + size] == w[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(item)
    return len(own), len(hit), found


def test_matches_brute_force(spark):
    rng = random.Random(1)
    vocabulary = ["of", "the", "Été", "a1", "b", "zebra"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 5, 12, 30])))) for i in range(12)] + [(50, None), (51, "..."), (52, "of the zebra")]
    texts = [" ".join(rng.choices(vocabulary + ["q"] * 6, k=80)) for _ in range(30)]
    texts += [f"x {i[1]}, y {i[1]}!" for i in items] + [None, "", "word " * 3000]
    documents = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = {i: plain_overlap(t, items) for i, t in enumerate(texts)}
    for block_bytes in (8_000_000, 100):  # in one pass, and in several
        found = contamination(documents, benchmark, block_bytes=block_bytes).collect()
        got = {r.row.row: (r.found.n_words, sum(s.stop - s.start for s in r.found.spans), set(r.found["items"])) for r in found}
        assert got == expected


def test_clean_documents_stay(spark, scratch):
    passage = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([(5, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    documents = spark.createDataFrame([(1, f"so {passage}", "x"), (2, passage[:-10], "y"), (3, None, None)], "doc_id long, text string, found string")
    assert [r.doc_id for r in without_benchmark(spark, documents, scratch).collect()] == [2, 3]
    documents.write.parquet(f"{scratch}/documents.parquet")
    assert [(r.doc_id, r.n_hit, r.contaminated) for r in benchmark_overlap(spark, scratch).orderBy("doc_id").collect()] == [(1, 11, True), (2, 0, False), (3, 0, False)]
