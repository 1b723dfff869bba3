from hashlib import sha256

from pyspark.sql import functions as F

from panelwise.llm.fingerprints import edited_fingerprints, likeness, text_sums

TEXTS = ["One two. Three four!\nFive six.", "", None, "😀" * 7, "Same text.\nAnd more.", "Same text.\nAnd more.", "\n\n", " ".join(f"Sentence {i} of a long text." for i in range(3000))]


def test_edit_and_order_match_the_definition(spark, scratch):
    ids = [40, -3, 7, 8, 1 << 60, 12, 9, 100]
    rows = list(zip(ids, TEXTS, strict=True))
    spark.createDataFrame(rows, "doc_id long, text string").repartition(4).write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in edited_fingerprints(spark, scratch).collect()}
    ordered = sorted((i, t or "") for i, t in rows)
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        r = got[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        assert (r.fingerprint == r.edited_fingerprint) == (text == edited)
    assert got[1 << 60].fingerprint == got[12].fingerprint and len({r.fingerprint for r in got.values()}) == 6
    assert got[100].near_edited > 0.3 and got[100].near_next < 0.3


def sums(spark, texts):
    rows = text_sums(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), ["id"]).orderBy("id").collect()
    return [r.sums for r in rows]


def test_paragraphs_add_up_in_any_order(spark):
    ab, ba, a, b = sums(spark, ["First one. And on.\nSecond.", "Second.\nFirst one. And on.", "First one. And on.", "Second."])
    assert ab == ba != a
    assert [x % 2**32 if i < 4 else x for i, x in enumerate(map(sum, zip(a, b, strict=True)))] == ab


def test_likeness_estimates_the_shared_part(spark):
    parts = [f"This is sentence {i}." for i in range(900)]
    texts = [" ".join(parts[:600]), " ".join(parts[150:750]), " ".join(parts[600:] * 2), " ".join(parts[:600])]
    vectors = sums(spark, texts)
    frame = spark.createDataFrame([(vectors[0], v) for v in vectors[1:]], "a array<long>, b array<long>")
    some, none, same = (r[0] for r in frame.select(likeness(F.col("a"), F.col("b"))).collect())
    assert abs(some - 0.75) < 0.15 and none < 0.4 and same == 1


def test_repeated_ids_and_empty_table(spark, scratch):
    spark.createDataFrame([(1, "b"), (1, "a"), (None, "c")], "doc_id long, text string").write.parquet(f"{scratch}/a/documents.parquet")
    assert edited_fingerprints(spark, f"{scratch}/a").count() == 3
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/b/documents.parquet")
    assert edited_fingerprints(spark, f"{scratch}/b").count() == 0
