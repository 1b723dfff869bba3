"""Benchmark passages in documents, found by Wu-Manber multi-pattern search over words.

Patterns are windows of consecutive benchmark words.  The search looks at the
last two words of the place where a pattern could end.  A shift table says how
far the next possible end is when no pattern ends with these two words, so most
words of a clean document are never looked at.  Where the shift is zero, the
bucket of these two words lists the patterns to compare word by word.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm.common import stored, tables, text_bytes

# Digits, letters (upper case becomes lower) and all non-ASCII characters make words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
WINDOW = 10


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class PatternTable:
    """Shift table and suffix buckets for patterns of ``length`` words."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], list[int]]):
        self.length, self.block = length, min(2, length)
        self.farthest = length - self.block + 1
        self.shift: dict[bytes, int] = {}
        self.buckets: dict[bytes, list[tuple[list[bytes], list[int]]]] = defaultdict(list)
        for pattern, owners in patterns.items():
            for end in range(self.block, length + 1):
                key = b" ".join(pattern[end - self.block : end])
                self.shift[key] = min(self.shift.get(key, self.farthest), length - end)
            self.buckets[key].append((list(pattern), owners))

    def search(self, words: list[bytes]) -> Iterable[tuple[int, list[int]]]:
        """Start and owners of every occurrence."""
        get, farthest, length, end = self.shift.get, self.farthest, self.length, self.length
        pair, count = self.block == 2, len(words)
        while end <= count:
            key = words[end - 2] + b" " + words[end - 1] if pair else words[end - 1]
            step = get(key, farthest)
            if step:
                end += step
                continue
            place = words[end - length : end]
            for pattern, owners in self.buckets[key]:
                if place == pattern:
                    yield end - length, owners
            end += 1


def pattern_tables(items: Iterable[tuple[int, str]], window: int = WINDOW) -> list[PatternTable]:
    """One table for each pattern length: ``window`` words, or all words of a shorter item."""
    patterns: dict[int, dict[tuple[bytes, ...], list[int]]] = defaultdict(lambda: defaultdict(list))
    for item, text in items:
        words = words_of((text or "").encode())
        length = min(window, len(words))
        for i in range(len(words) - length + 1 if words else 0):
            owners = patterns[length][tuple(words[i : i + length])]
            if item is not None and item not in owners:
                owners.append(item)
    return [PatternTable(length, found) for length, found in sorted(patterns.items())]


FOUND = "n_words long, spans array<struct<start:long,stop:long>>, items array<long>"


def passages(text: Column | str, before: Column, searched: list[PatternTable]) -> Column:
    """Adds what ``searched`` finds to ``before``: merged word ranges that are hit, and items found.

    A null or empty text has no words and no ranges.
    """

    @F.arrow_udf(FOUND)
    def found(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        rows = []
        for raw, old in zip(text_bytes(texts), earlier, strict=True):
            old = old.as_py() or {"spans": [], "items": []}
            words = words_of(raw)
            hits, items = [(s["start"], s["stop"]) for s in old["spans"]], set(old["items"])
            for table in searched:
                for start, owners in table.search(words):
                    hits.append((start, start + table.length))
                    items.update(owners)
            merged: list[list[int]] = []
            for start, stop in sorted(hits):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], stop)
                else:
                    merged.append([start, stop])
            rows.append({"n_words": len(words), "spans": [{"start": a, "stop": b} for a, b in merged], "items": sorted(items)})
        span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("spans", span), ("items", pa.list_(pa.int64()))]))

    return found(text, before)


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = 8_000_000) -> DataFrame:
    """``documents`` as struct ``row`` beside struct ``found`` (``n_words``, ``spans``, ``items``).

    Tasks hold the tables of one block of benchmark text, of about
    ``block_bytes`` bytes.  A larger benchmark is searched block by block, each
    pass adding to what the passes before it found.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    rows = documents.select(F.struct("*").alias("row"), F.lit(None).cast(f"struct<{FOUND.replace(' long', ':long').replace(' array', ':array')}>").alias("found"))
    for n in range(blocks):
        block = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == n) if blocks > 1 else benchmark
        searched = pattern_tables(((r.item_id, r.text) for r in block.select("item_id", "text").collect()), window)
        rows = rows.select("row", passages(F.col("row.text"), F.col("found"), searched).alias("found"))
        if n + 1 < blocks:
            rows = stored(rows, "benchmark-passages")
    return rows


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document lies in passages shared with the benchmark, and with which items."""
    documents, benchmark = tables(spark, root, "documents", "benchmark")
    items = F.array_sort(F.transform("found.items", lambda i: i.cast("string")))
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return (
        contamination(documents.select("doc_id", "text"), benchmark)
        .select("row.doc_id", "found")
        .select(
            "doc_id",
            "found.n_words",
            hit.alias("n_hit"),
            F.size("found.items").cast("long").alias("n_items"),
            F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
            (F.size("found.spans") > 0).alias("contaminated"),
        )
    )


def without_benchmark(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The documents that share no passage with the benchmark, columns unchanged."""
    (benchmark,) = tables(spark, root, "benchmark")
    return contamination(documents, benchmark).where(F.size("found.spans") == 0).select("row.*")
