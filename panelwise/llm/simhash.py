"""Near duplicates by SimHash fingerprints of word shingles.

Two 64-bit fingerprints that differ in at most four bits agree in at least four
of their eight bytes.  Fingerprints are therefore posted in an inverted index
under the bytes they have at fixed positions, taken four positions at a time,
since a list for a single byte would hold 1/256 of the corpus.  For pairs that
meet in a list the equal positional bytes are tallied; a pair that reaches the
guaranteed four is verified by its bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm.common import stored, tables, text_bytes, with_place
from panelwise.llm.components import components

WORDS = 4
DISTANCE = 4
BYTES = 8
# Lists of up to this many fingerprints are compared by shifting; longer ones are searched link by link.
SHORT_LIST = 24


def fingerprint_of(text: bytes, words: int = WORDS, chunk: int = 1 << 16) -> int:
    """SimHash of the shingles of a text, as an unsigned integer; 0 without words."""
    parts = text.lower().split()
    size = max(1, min(words, len(parts)))
    counts, total = np.zeros(64, np.int64), max(0, len(parts) - size + 1)
    digest = partial(xxhash.xxh64_intdigest, seed=42)
    for at in range(0, total, chunk):
        window = parts[at : at + chunk + size - 1]
        shingles = map(b" ".join, zip(*(window[i:] for i in range(size)), strict=False))
        hashes = np.fromiter(map(digest, shingles), np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * counts > total).tolist())


def fingerprint(text: Column | str, words: int = WORDS) -> Column:
    """SimHash of each whole text, as a signed long with the same bits."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint_of(t, words) for t in text_bytes(texts)], np.uint64).view(np.int64))

    return hashed(text)


def _position_sets(distance: int) -> list[tuple[int, ...]]:
    return list(combinations(range(BYTES), BYTES - distance))


def _links(key: np.ndarray, slot: np.ndarray, value: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Verified links within lists of equal ``key``, which lie together."""
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    sizes = np.diff(np.append(starts, len(key)))
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    short = np.repeat(sizes <= SHORT_LIST, sizes)
    sets = np.array([sum(1 << p for p in s) for s in _position_sets(distance)])
    for lag in range(1, min(int(sizes.max(initial=0)), SHORT_LIST)):
        i = np.flatnonzero((key[lag:] == key[:-lag]) & short[lag:])
        a, b = value[i], value[i + lag]
        same = (a ^ b).view(np.uint8).reshape(-1, BYTES) == 0
        # The tally: of all lists that a pair shares, only that of its first equal positions keeps it.
        enough = same.sum(1) >= BYTES - distance
        first = same & (np.cumsum(same, 1) <= BYTES - distance)
        keep = enough & (first @ (1 << np.arange(BYTES)) == sets[slot[i]]) & (np.bitwise_count((a ^ b).view(np.uint64)) <= distance)
        left.append(a[keep])
        right.append(b[keep])
    for start, size in zip(starts[sizes > SHORT_LIST], sizes[sizes > SHORT_LIST], strict=True):
        open_, queue = value[start : start + size], []
        while len(open_) or queue:
            if not queue:
                queue, open_ = [open_[0]], open_[1:]
            node = queue.pop()
            near = np.bitwise_count((open_ ^ node).view(np.uint64)) <= distance
            found, open_ = open_[near], open_[~near]
            queue += found.tolist()
            left.append(np.full(len(found), node, np.int64))
            right.append(found)
    return np.concatenate(left), np.concatenate(right)


def linked_fingerprints(values: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Edges ``a``, ``b`` that connect the distinct 64-bit longs of column ``value`` wherever they differ in at most ``distance`` bits.

    Within a long list the edges form trees instead of all pairs, so their
    number grows with the fingerprints even where thousands are alike; what is
    connected stays connected.
    """
    masks = [sum(0xFF << (8 * p) for p in s) for s in _position_sets(distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    posted = (
        values.select("value", F.posexplode(F.array(*(F.lit(m).cast("long") for m in signed))).alias("slot", "mask"))
        .select(F.xxhash64("slot", F.col("value").bitwiseAND(F.col("mask"))).alias("key"), F.col("slot").cast("short"), "value")
        .repartition("key")
        .sortWithinPartitions("key")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64), np.empty(0, np.int16), np.empty(0, np.int64)]
        for batch in batches:
            held = [np.concatenate([h, c.to_numpy(zero_copy_only=False)]) for h, c in zip(held, batch.columns, strict=True)]
            if len(held[0]) < 200_000:
                continue
            last = int(np.searchsorted(held[0], held[0][-1]))  # the last list may go on
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _links(*(h[:last] for h in held), distance)], ["a", "b"])
            held = [h[last:] for h in held]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in _links(*held, distance)], ["a", "b"])

    return posted.mapInArrow(link, "a long, b long")


def near_duplicates(documents: DataFrame, words: int = WORDS, distance: int = DISTANCE, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``value`` (fingerprint), ``root`` and ``component_id`` of every row of ``documents``, and its columns ``keep``.

    ``component_id`` is the smallest id reachable over links, the row's own
    included.  Equal fingerprints are reduced to one before the search.  Texts
    without words share fingerprint 0 and link like any other; ids that occur
    twice keep a row each; null ids are never the smallest unless alone.  Where
    ids repeat or are null, only ``root`` tells components apart.
    """
    hashed = stored(documents.select("doc_id", *keep, fingerprint("text", words).alias("value")), "simhash")
    distinct = hashed.groupBy("value").agg(F.min("doc_id").alias("least"))
    roots = components(linked_fingerprints(distinct, distance))
    grouped = distinct.join(roots, distinct.value == roots.node, "left").select("value", "least", F.coalesce("root", "value").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    member = stored(grouped.join(smallest, "root").select("value", "root", "component_id"), "simhash-components")
    return hashed.join(member, "value")


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    (documents,) = tables(spark, root, "documents")
    return near_duplicates(documents).select("doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate component, the one with the smallest id, columns unchanged.

    Ids may repeat or be null: rows are told apart by their place in the files
    that hold them.  Documents that do not come straight from Parquet are written first.
    """
    rows = with_place(documents)
    grouped = stored(near_duplicates(rows.select("row.doc_id", "row.text", "place"), keep=("place",)).select("doc_id", "place", "root"), "grouped-documents")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "place"))
    kept = grouped.groupBy("root").agg(first.alias("first")).select("first.place")
    dropped = stored(grouped.join(kept, "place", "left_anti").select("place"), "dropped-documents")
    return rows.join(dropped, "place", "left_anti").select("row.*")
