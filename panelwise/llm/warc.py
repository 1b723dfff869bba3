"""Web archives (WARC): writing pages, and reading archives of any size in parallel.

An archive is read in splits.  Tasks cut their splits at every record mark and
emit, for each mark, where the record after it would begin according to the
length in its header.  A mark may also stand inside a payload, with a header
that looks right.  Marks that lead from one to the next are joined to runs, and
pointer jumping over the runs, from the start of each file, keeps only the marks
that the chain of records reaches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwise.llm.common import stored, tables
from panelwise.session import shared_dir

MARK = "WARC/1."
BREAK = "\r\n"
BLANK = BREAK + BREAK
# Payloads below this size are always stored in full.
REVISIT_FROM = 1000
# Winners of repeated payloads up to this many rows (some 10 MB) are sent to every task.
SENT_ROWS = 100_000


def write_archives(pages: DataFrame, path: str, revisit_from: int = REVISIT_FROM) -> None:
    """Write one record for each row of ``pages`` (``page_id``, ``url``, ``html``) to archives under ``path``.

    Of rows with equal payloads of at least ``revisit_from`` bytes, those with
    the largest ``page_id`` become response records; the others become revisit
    records, which name it and carry no payload.  A null ``html`` is an empty
    payload; null urls and ids are left empty.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumns(
        {"digest": F.sha1(F.col("html").cast("binary")), "size": F.octet_length("html")}
    )
    repeated = stored(
        rows.where(F.col("size") >= revisit_from).groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "repeated-payloads",
    )
    few = repeated.count() <= SENT_ROWS
    rows = rows.join(F.broadcast(repeated) if few else repeated, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    block = F.concat(
        F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "),
        F.col("size").cast("string"),
        F.lit(BLANK),
        F.when(revisit, "").otherwise(F.col("html")),
    )
    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _page_name("page_id"),
        "WARC-Refers-To": F.when(revisit, _page_name("first")),
        "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "WARC-Date": F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": F.octet_length("block").cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit(BREAK)) for name, value in fields.items()]
    head = F.concat(F.lit(f"{MARK}1{BREAK}"), *(F.coalesce(line, F.lit("")) for line in lines), F.lit(BREAK))
    rows.withColumn("block", block).select(F.concat(head, "block").alias("value")).write.option("lineSep", BLANK).text(path)


def _page_name(column: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))


def _field(name: str) -> Column:
    """A header field of a piece; null where the header lacks it."""
    return F.nullif(F.regexp_extract("head", rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The text after each mark, with its file, split and place within the split."""
    return spark.read.option("lineSep", MARK).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("line"), "value"
    )


def _parsed(pieces: DataFrame) -> DataFrame:
    """Header fields, and size and digest of the payload where the piece holds all of it, instead of the text."""
    head = pieces.withColumn("head", F.substring_index("value", BLANK, 1)).withColumns(
        {"length": F.octet_length("value"), "head_length": F.octet_length("head"), "block_length": _field("Content-Length").try_cast("long")}
    )
    block = F.substring(F.col("value").cast("binary"), F.col("head_length") + 5, F.col("block_length").cast("int"))
    whole = F.col("length") >= F.col("head_length") + 4 + F.col("block_length")
    http = F.coalesce(_field("Content-Type").startswith("application/http"), F.lit(False))
    inner = F.when(http, F.octet_length(F.substring_index(F.col("block").cast("string"), BLANK, 1)) + 4).otherwise(0)
    payload = F.substring(F.col("block"), F.col("inner") + 1, F.octet_length("block"))
    return (
        head.withColumn("block", F.when(whole, block))
        .withColumn("inner", inner)
        .withColumn("payload", payload)
        .select(
            *(c for c in pieces.columns if c != "value"),
            "length",
            (F.col("head_length") + 4 + F.col("block_length") + 4 + len(MARK)).alias("record_length"),
            _field("WARC-Type").alias("record_type"),
            _field("WARC-Record-ID").alias("record_id"),
            _field("WARC-Refers-To").alias("refers_to"),
            _field("WARC-Target-URI").alias("url"),
            _field("WARC-Payload-Digest").alias("stated_digest"),
            F.regexp_extract(F.substring_index(F.col("block").cast("string"), BLANK, 1), r"(?i)\nContent-Length:[ \t]*(\d+)", 1).try_cast("long").alias("stated_bytes"),
            F.sha1("payload").alias("digest"),
            F.octet_length("payload").cast("long").alias("bytes"),
        )
    )


def _placed(parsed: DataFrame) -> DataFrame:
    """Adds ``offset``, the byte at which the mark before each piece begins.

    Lengths are summed within splits, then over the splits of a file, so no
    task needs all records of a large file.  Text before the first mark is
    dropped.
    """
    size = F.col("length") + len(MARK)
    splits = parsed.groupBy("file", "split").agg(F.sum(size).alias("bytes_of_split"))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file", "split", F.coalesce(F.sum("bytes_of_split").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("file", "split").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    placed = parsed.withColumn("offset", F.coalesce(F.sum(size).over(within), F.lit(0))).join(splits, ["file", "split"])
    return placed.withColumn("offset", F.col("offset") + F.col("earlier") - len(MARK)).drop("earlier").where("offset >= 0")


def chains(links: DataFrame) -> DataFrame:
    """Adds ``chain`` to candidates: the first of a run in which each leads to the one after it.

    ``links`` has ``file``, ``split``, ``offset`` and ``next``.  Runs end with
    their split, and before every place that a jump from elsewhere leads to, so
    a run is reached as a whole or not at all.
    """
    order = Window.partitionBy("file", "split").orderBy("offset")
    ordered = links.withColumns({"led": F.coalesce(F.lag("next").over(order) == F.col("offset"), F.lit(False)), "leads": F.coalesce(F.lead("offset").over(order) == F.col("next"), F.lit(False))})
    ordered = stored(ordered, "archive-links")
    jumped = ordered.where("not leads and next is not null").select("file", F.col("next").alias("offset")).distinct().withColumn("target", F.lit(True))
    marked = ordered.join(jumped, ["file", "offset"], "left")
    first = F.when(~F.col("led") | F.col("target").isNotNull(), F.col("offset"))
    return marked.withColumn("chain", F.last(first, ignorenulls=True).over(order)).drop("led", "leads", "target")


def reachable(links: DataFrame) -> DataFrame:
    """``file`` and ``offset`` of the nodes that can be reached from offset 0 of their file.

    ``links`` has ``file``, ``offset`` and ``next`` of every node.  Each round
    doubles the length of the jumps, so n nodes take about log2(n) rounds.
    """
    links = links.checkpoint()
    jumps, reached = links, links.where("offset = 0").select("file", "offset")
    count = reached.count()
    while True:
        landed = reached.join(jumps, ["file", "offset"]).select("file", F.col("next").alias("offset"))
        reached = reached.unionAll(landed.join(links, ["file", "offset"], "left_semi")).distinct().checkpoint()
        if (now := reached.count()) == count:
            return reached
        count = now
        further = jumps.select("file", F.col("offset").alias("next"), F.col("next").alias("beyond"))
        jumps = jumps.join(further, ["file", "next"]).select("file", "offset", F.col("beyond").alias("next")).checkpoint()


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives under ``path``: header fields, and size and SHA-1 of each payload.

    Columns: ``record_type``, ``record_id``, ``refers_to``, ``url``, ``bytes``,
    ``digest``, ``stated_bytes``, ``stated_digest`` (as the headers say).
    Archives may be plain or compressed; plain ones are read in splits.
    """
    # Splits and lines may differ when files are read again, so they are stored with what was found in them.
    parsed = stored(_placed(stored(_parsed(_pieces(spark, path)), "archive-pieces")), "archive-records")
    runs = stored(chains(parsed.select("file", "split", "offset", (F.col("offset") + F.col("record_length")).alias("next"))), "archive-chains")
    ends = runs.groupBy("file", F.col("chain").alias("offset")).agg(F.max_by("next", "offset").alias("next"))
    kept = runs.join(reachable(ends).withColumnRenamed("offset", "chain"), ["file", "chain"], "left_semi").select("file", "offset")
    records = parsed.join(kept, ["file", "offset"], "left_semi")
    whole = records.where("digest is not null")
    if not records.where("digest is null").isEmpty():
        whole = whole.unionByName(_parsed(_joined(spark, path, parsed, kept)), allowMissingColumns=True)
    return whole.select("record_type", "record_id", "refers_to", "url", "bytes", "digest", "stated_bytes", "stated_digest")


def _joined(spark: SparkSession, path: str, parsed: DataFrame, kept: DataFrame) -> DataFrame:
    """Texts of the records whose payload holds marks, put together from their pieces.

    Only these texts are kept.  The archives are read again for them, and pieces
    are known by their offset, which does not depend on the splits.
    """
    marks = parsed.join(kept.withColumn("begins", F.col("offset")), ["file", "offset"], "left")
    owner = F.last("begins", ignorenulls=True).over(Window.partitionBy("file").orderBy("offset"))
    owned = marks.select("file", "offset", "length", "digest", owner.alias("record"))
    torn = owned.where("offset = record and digest is null").select("file", "record")
    parts = stored(owned.join(torn, ["file", "record"], "left_semi").select("file", "offset", "length", "record"), "archive-parts")
    pieces = _pieces(spark, path)
    places = _placed(pieces.select("file", "split", "line", F.octet_length("value").alias("length")))
    texts = stored(pieces.join(places.join(parts, ["file", "offset", "length"]), ["file", "split", "line"]).select("file", "offset", "record", "value"), "archive-texts")
    if texts.count() != parts.count():
        raise OSError(f"the archives under {path} changed while they were read")
    in_order = F.array_sort(F.collect_list(F.struct("offset", "value")))
    return texts.groupBy("file", "record").agg(F.array_join(F.transform(in_order, lambda p: p["value"]), MARK).alias("value"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to archives, read the archives back and report each page's payload."""
    (pages,) = tables(spark, root, "pages")
    path = f"{shared_dir(spark).rstrip('/')}/llm/archives-{uuid.uuid4().hex}"
    write_archives(pages, path)
    page = r"<urn:page:(-?\d+)>"
    revisit = F.col("record_type") == "revisit"
    return read_archives(spark, path).select(
        F.regexp_extract("record_id", page, 1).try_cast("long").alias("page_id"),
        F.when(revisit, F.col("stated_bytes")).otherwise(F.col("bytes")).alias("payload_bytes"),
        F.when(revisit, F.substring_index("stated_digest", ":", -1)).otherwise(F.col("digest")).alias("payload_digest"),
        "record_type",
        F.regexp_extract("refers_to", page, 1).try_cast("long").alias("refers_to"),
    )
