from hashlib import sha1

from pyspark.sql import functions as F

from panelwise.llm import warc

SCHEMA = "page_id long, url string, html string, size int"


def read_back(spark, rows, scratch):
    path = f"{scratch}/archive"
    warc.write_archives(spark.createDataFrame(rows, SCHEMA).coalesce(2), path)
    return path, {r.record_id: r for r in warc.read_archives(spark, path).collect()}


def test_round_trip_rejects_marks_inside_payloads(spark, scratch):
    # Payloads that hold whole records, with headers that look right, made up for the test.
    fake = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    payloads = [fake, f"a {fake} b {fake}", "WARC/1.", "WARC/1.WARC/1.", None, "", "é\r\n\r\n", "x" * 300_000, "<p>" + fake * 3]
    rows = [(i, f"http://example.org/{i} a\r\n", p, 1) for i, p in enumerate(payloads)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")  # records and marks lie across splits
    try:
        _, records = read_back(spark, rows, scratch)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(records) == len(rows)
    for i, payload in enumerate(payloads):
        raw = (payload or "").encode()
        r = records[f"<urn:page:{i}>"]
        assert (r.bytes, r.digest) == (len(raw), sha1(raw).hexdigest()) == (r.stated_bytes, r.stated_digest[5:])


def test_records_with_marks_do_not_depend_on_the_splits(spark, scratch):
    # Payloads that hold marks, made up for the test.
    rows = [(i, "u", f"{i} WARC/1. " * 2000, 1) for i in range(20)]
    warc.write_archives(spark.createDataFrame(rows, SCHEMA).coalesce(1), f"{scratch}/archive")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        records = warc.read_archives(spark, f"{scratch}/archive")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "70000")
        assert sorted(r.digest for r in records.collect()) == sorted(sha1(p.encode()).hexdigest() for _, _, p, _ in rows)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_equal_payloads_are_stored_once(spark, scratch):
    long, short = "y" * 1000, "y" * 999
    rows = [(4, "u", long, 0), (9, "u", long, 0), (2, None, long, 0), (5, "u", short, 0), (6, "u", short, 0), (9, "u", long, 0)]
    path, records = read_back(spark, rows, scratch)
    assert {k: (r.record_type, r.refers_to) for k, r in records.items()} == {
        "<urn:page:9>": ("response", None),
        "<urn:page:4>": ("revisit", "<urn:page:9>"),
        "<urn:page:2>": ("revisit", "<urn:page:9>"),
        "<urn:page:5>": ("response", None),
        "<urn:page:6>": ("response", None),
    }
    assert warc.read_archives(spark, path).count() == len(rows)


def test_pages_come_back(spark, scratch):
    spark.createDataFrame([(1, "u", "z" * 2000, 0), (2, "u", "z" * 2000, 0), (3, None, None, 0)], SCHEMA).write.parquet(f"{scratch}/pages.parquet")
    got = warc.archived_pages(spark, scratch).orderBy("page_id").collect()
    assert [(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in got] == [(1, 2000, "revisit", 2), (2, 2000, "response", None), (3, 0, "response", None)]
    assert got[0].payload_digest == got[1].payload_digest == sha1(b"z" * 2000).hexdigest()


def test_reachable_follows_long_chains(spark):
    links = spark.range(0, 100).select(F.lit("f").alias("file"), (F.col("id") * 10).alias("offset"), (F.col("id") * 10 + 20).alias("next"))
    assert sorted(r.offset for r in warc.reachable(links).collect()) == list(range(0, 1000, 20))


def test_no_pages(spark, scratch):
    assert read_back(spark, [], scratch)[1] == {}
