"""Document fingerprints that add up: a homomorphic multiset hash of paragraphs.

Each paragraph is hashed to a vector of numbers and a text's fingerprint is the
sum of its paragraphs' vectors.  The order of paragraphs does not matter, and a
paragraph is inserted or deleted by adding or subtracting its vector.

The vector has two parts.  The first holds hash words of the whole paragraph,
summed modulo 2^32: these tell different texts apart.  The second counts, for
each of 60 hash bits, the clauses of the paragraph that have it, three
counters of 20 bits to a number: the distance of two such sums estimates how
many clauses the texts do not share.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwise.llm.common import tables

CLAUSE_END = r"[.!?,;:|]+(?:\s+|\z)|\n"
COUNTERS = 1 | 1 << 20 | 1 << 40
MIDDLE = 1 << 19
WORD = 0xFFFFFFFF
HASH_WORDS = 4
SHIFTS = 20


def text_sums(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``sums``, the fingerprint vector, of the texts in column ``text``.

    ``keys`` identify a row.  Every text has a paragraph at least; that of an
    empty text is empty.
    """
    paragraphs = F.transform(F.split("text", "\n", -1), lambda p: F.struct(F.lit(True).alias("whole"), p.alias("part")))
    clauses = F.transform(F.filter(F.split("text", CLAUSE_END, -1), lambda s: s != ""), lambda s: F.struct(F.lit(False).alias("whole"), s.alias("part")))
    parts = texts.select(*keys, F.inline(F.concat(paragraphs, clauses))).select(
        *keys, "whole", F.xxhash64("part").alias("h"), F.when(F.col("whole"), F.xxhash64(F.lit("second"), "part")).alias("g")
    )
    words = [F.when(F.col("whole"), w.bitwiseAND(F.lit(WORD))) for h in ("h", "g") for w in (F.col(h), F.shiftrightunsigned(h, 32))]
    bits = [F.when(~F.col("whole"), F.shiftrightunsigned("h", i).bitwiseAND(F.lit(COUNTERS))) for i in range(SHIFTS)]
    count = F.when(~F.col("whole"), 1)
    names = [f"s{i}" for i in range(HASH_WORDS + 1 + SHIFTS)]
    summed = parts.groupBy(*keys).agg(*(F.coalesce(F.sum(v), F.lit(0)).alias(n) for n, v in zip(names, [*words, count, *bits], strict=True)))
    vector = [F.col(n).bitwiseAND(F.lit(WORD)) if i < HASH_WORDS else F.col(n) for i, n in enumerate(names)]
    return summed.select(*keys, F.array(*vector).alias("sums"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of clauses that two fingerprint vectors have in common, 0 to 1; 1 for equal ones.

    A bit counter's distance from half the clauses is a random walk with one
    step for each clause, so the mean square of the differences estimates the
    number of clauses in one text only.
    """
    bias = F.lit(MIDDLE * COUNTERS)
    more = a[HASH_WORDS] - b[HASH_WORDS]
    difference = F.zip_with(F.slice(a, HASH_WORDS + 2, SHIFTS), F.slice(b, HASH_WORDS + 2, SHIFTS), lambda x, y: x - y + bias)

    def square(d: Column, at: int) -> Column:
        step = (F.shiftrightunsigned(d, at).bitwiseAND(F.lit((1 << 20) - 1)) - MIDDLE) * 2 - more
        return (step * step).cast("double")

    apart = F.aggregate(difference, F.lit(0.0), lambda s, d: s + square(d, 0) + square(d, 20) + square(d, 40)) / (3 * SHIFTS)
    both = F.greatest(a[HASH_WORDS] + b[HASH_WORDS], F.lit(1))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), 1 - apart / both))


def hexadecimal(sums: Column) -> Column:
    return F.lower(F.array_join(F.transform(sums, lambda n: F.lpad(F.hex(n), 16, "0")), ""))


def with_next(documents: DataFrame, blocks_per_partition: int = 8) -> DataFrame:
    """``block``, ``doc_id``, ``text`` and ``next_text``, the text of the next document by id.

    The last document is followed by the first.  Null ids come first, equal ids
    follow by text, null texts are empty.  Texts are shuffled once: ids are cut
    into blocks at quantiles, and the first document of each block is also sent
    to the block before it.
    """
    spark = documents.sparkSession
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"))
    rows = rows.withColumn("place", F.col("id").cast("double"))
    n = blocks_per_partition * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(rows.stat.approxQuantile("place", [i / n for i in range(1, n)], 0.25 / n)))
    rows = Bucketizer(splits=[float("-inf"), *(cuts or [0.0]), float("inf")], inputCol="place", outputCol="bucket").transform(rows)
    rows = rows.select("doc_id", "text", "id", F.col("bucket").cast("int").alias("bucket"))
    starts = sorted(tuple(r) for r in rows.groupBy("bucket").agg(F.min("id")).collect())
    before = [(first, starts[i - 1][0]) for i, (_, first) in enumerate(starts)]
    firsts = F.broadcast(spark.createDataFrame(before, "id long, earlier int"))  # a row for each block
    copies = F.array_compact(
        F.array(
            F.struct(F.col("bucket").alias("block"), F.lit(False).alias("copy")),
            F.when(F.col("earlier").isNotNull(), F.struct(F.col("earlier").alias("block"), F.lit(True).alias("copy"))),
        )
    )
    sent = rows.join(firsts, "id", "left").select("doc_id", "text", "id", F.inline(copies))
    order = Window.partitionBy("block").orderBy("copy", "id", "text")
    return sent.withColumn("next_text", F.lead("text").over(order)).where("not copy").select("block", "doc_id", "text", "next_text")


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document before and after an edit that replaces its second half by the start of the next document."""
    (documents,) = tables(spark, root, "documents")
    half = F.floor(F.col("n_chars") / 2)
    rows = (
        with_next(documents)
        .withColumn("n_chars", F.char_length("text").cast("long"))
        .withColumn("edited", F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")), F.substring("next_text", F.lit(1), half.cast("int"))))
        .select("block", F.monotonically_increasing_id().alias("row"), "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "text", "edited", "next_text")
    )
    versions = F.array(*(F.struct(F.lit(i).alias("version"), F.col(c).alias("text")) for i, c in enumerate(("text", "edited", "next_text"))))
    keys = ["block", "row", "doc_id", "n_chars", "edited_sha256"]
    sums = text_sums(rows.select(*keys, F.inline(versions)), [*keys, "version"])
    found = sums.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("version", "sums"))).alias("v"))
    own, edited, following = (F.col("v")[i]["sums"] for i in range(3))
    return found.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        hexadecimal(own).alias("fingerprint"),
        hexadecimal(edited).alias("edited_fingerprint"),
        likeness(own, edited).alias("near_edited"),
        likeness(own, following).alias("near_next"),
    )
