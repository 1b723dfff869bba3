"""Removal of lines that repeat across documents.

Every line has a 128-bit hash.  Those of lines that many documents share go into
an index of shards.  A shard is a minimal perfect hash, which gives each of its
lines a place of its own in compact arrays: a fingerprint, the number of
documents with the line and the largest id among them.  Documents look their
lines up in these arrays, so neither texts nor lines are joined or shuffled.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm.common import stored, tables, text_bytes

LEAST_LENGTH = 40
LEAST_DOCUMENTS = 5
BLANKS = b" \t\n\v\f\r"
# A shard holds about this many lines in some 24 MB; so many shards are sent to the tasks at once.
SHARD_LINES = 1 << 20
SHARDS_AT_ONCE = 4
UNNAMED = np.iinfo(np.int64).min


def line_key(line: bytes, least: int) -> tuple[int, int] | None:
    """Hash of a line without blanks at its ends, in two halves; None if it has fewer than ``least`` characters.

    The line is to be in lower case.
    """
    line = line.strip(BLANKS)
    if len(line) < least or (not line.isascii() and len(line.decode()) < least):
        return None
    digest = xxhash.xxh3_128_intdigest(line)
    return digest >> 64, digest & 0xFFFFFFFFFFFFFFFF


def _mixed(high: np.ndarray, low: np.ndarray, level: int) -> np.ndarray:
    """A hash of both halves that differs from level to level."""
    x = high + low * np.uint64(2 * level + 1)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@dataclass
class PerfectHash:
    """Places 0 to n - 1 for n different keys.

    Each level is a row of bits.  A key whose bit no other key of the level
    shares rests there; the others go on to the next level.  The place of a key
    is the number of set bits before its own.
    """

    levels: list[tuple[np.ndarray, np.ndarray, int]]  # bits, set bits before each byte, size

    @classmethod
    def of(cls, high: np.ndarray, low: np.ndarray) -> PerfectHash:
        levels, before = [], 0
        while len(high):
            size = 2 * len(high) + 64
            at = (_mixed(high, low, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            bits = np.packbits(alone)
            counts = np.cumsum(np.bitwise_count(bits), dtype=np.int64)
            levels.append((bits, (before + np.append(0, counts[:-1])).astype(np.int32), size))
            before += int(counts[-1])
            high, low = high[~alone[at]], low[~alone[at]]
        return cls(levels)

    def places(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The place of every key; keys that were not built in get any place, or -1."""
        out, left = np.full(len(high), -1, np.int64), np.arange(len(high))
        for level, (bits, before, size) in enumerate(self.levels):
            at = (_mixed(high[left], low[left], level) % np.uint64(size)).astype(np.int64)
            byte, bit = bits[at >> 3], 7 - (at & 7)
            found = (byte >> bit & 1).astype(bool)
            earlier = np.bitwise_count(byte >> (bit + 1))
            out[left[found]] = (before[at >> 3] + earlier)[found]
            left = left[~found]
        return out


@dataclass
class Shard:
    """Shared lines: their perfect hash, and arrays in the order of its places."""

    hash: PerfectHash
    fingerprints: np.ndarray
    documents: np.ndarray
    last: np.ndarray

    @classmethod
    def of(cls, high: np.ndarray, low: np.ndarray, documents: np.ndarray, last: np.ndarray) -> Shard:
        perfect = PerfectHash.of(high, low)
        order = np.argsort(perfect.places(high, low))
        return cls(perfect, low[order], np.minimum(documents[order], np.iinfo(np.int32).max).astype(np.int32), last[order])

    def packed(self) -> bytes:
        return pickle.dumps((self.hash.levels, self.fingerprints, self.documents, self.last))

    @classmethod
    def unpacked(cls, content: bytes) -> Shard:
        levels, *arrays = pickle.loads(content)
        return cls(PerfectHash(levels), *arrays)

    def find(self, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of documents with each line, 0 for lines that are not in the shard, and their largest id."""
        place = self.hash.places(high, low)
        known = (place >= 0) & (self.fingerprints[place] == low)
        return np.where(known, self.documents[place], 0), self.last[place]


def shared_lines(documents: DataFrame, least_length: int = LEAST_LENGTH, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Lines in at least ``least_documents`` rows: ``high``, ``low`` (hash), ``documents`` and ``last``, the largest ``doc_id``."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [{k for line in text.lower().split(b"\n") if (k := line_key(line, least_length))} for text in text_bytes(batch.column(1))]
            halves = np.array([k for keys_ in found for k in keys_], np.uint64).reshape(-1, 2).view(np.int64)
            owner = pa.array(np.repeat(np.arange(len(found)), [len(k) for k in found]))
            yield pa.RecordBatch.from_arrays([pa.array(halves[:, 0]), pa.array(halves[:, 1]), batch.column(0).take(owner)], ["high", "low", "doc_id"])

    lines = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(keys, "high long, low long, doc_id long")
    counted = lines.groupBy("high", "low").agg(F.count("*").alias("documents"), F.max("doc_id").alias("last"))
    return counted.where(F.col("documents") >= least_documents).fillna(int(UNNAMED), ["last"])


def _indexed(lines: DataFrame, shards: int) -> DataFrame:
    """``shard``, its number, and ``content``, a packed ``Shard``, built where its lines are."""

    def build(group: pa.Table) -> pa.Table:
        high, low, documents, last = (group.column(c).to_numpy() for c in ("high", "low", "documents", "last"))
        shard = Shard.of(high.view(np.uint64), low.view(np.uint64), documents, last)
        return pa.table({"shard": group.column("shard")[:1], "content": pa.array([shard.packed()], pa.binary())})

    return lines.withColumn("shard", F.pmod("high", F.lit(shards))).groupBy("shard").applyInArrow(build, "shard long, content binary")


def _dropper(sent: Broadcast[dict[int, Shard]], of: int, least_length: int) -> Column:
    """A column with each text without the lines that its document is to lose to some of ``of`` shards, and the counts."""

    @F.arrow_udf("text string, n_lines long, n_dropped long, most_documents long")
    def dropped(ids: pa.Array, texts: pa.Array) -> pa.Array:
        split = [text.split(b"\n") for text in text_bytes(texts)]
        keys, places = [], []
        for i, lines in enumerate(split):
            for j, line in enumerate(lines):
                if len(line) >= least_length and (key := line_key(line.lower(), least_length)):
                    keys.append(key)
                    places.append((i, j))
        halves = np.array(keys, np.uint64).reshape(-1, 2)
        document, line = np.array(places, np.int64).reshape(-1, 2).T
        doc_id = ids.fill_null(int(UNNAMED)).to_numpy(zero_copy_only=False)[document]
        shard_of = np.mod(halves[:, 0].view(np.int64), of)
        n = np.zeros(len(split), np.int64)
        most = np.zeros(len(split), np.int64)
        for number, shard in sent.value.items():
            here = np.flatnonzero(shard_of == number)
            documents, last = shard.find(halves[here, 0], halves[here, 1])
            lost = (documents > 0) & (last != doc_id[here])
            np.add.at(n, document[here[lost]], 1)
            np.maximum.at(most, document[here[lost]], documents[lost])
            for i, j in zip(document[here[lost]].tolist(), line[here[lost]].tolist(), strict=True):
                split[i][j] = None
        kept = pa.array([b"\n".join(x for x in lines if x is not None) for lines in split], pa.binary()).cast(pa.string())
        return pa.StructArray.from_arrays([kept, *(pa.array(x, pa.int64()) for x in ([len(x) for x in split], n, most))], ["text", "n_lines", "n_dropped", "most_documents"])

    return dropped(F.col("doc_id").cast("long"), F.col("text"))


def without_shared_lines(documents: DataFrame, least_length: int = LEAST_LENGTH, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``documents`` without lines that at least ``least_documents`` of them share.

    Lines are equal if they are so without blanks at their ends and with A to Z
    in lower case; those of fewer than ``least_length`` characters always stay.
    A shared line stays in the document with the largest ``doc_id`` that holds
    it, each time it occurs there; rows that share this id all keep it, and a
    null id is smaller than any other.  A null text is an empty one, which is one
    empty line.  Each row is one document, also where ids repeat.

    Added are ``n_lines`` (before), ``n_dropped``, and ``most_documents``, the
    number of documents with the commonest line that was dropped; columns of
    these names are replaced, other columns stay as they are.

    A bounded number of shards is sent to the tasks at a time.  A larger index
    takes several passes, each over the texts that the one before has left.
    """
    lines = stored(shared_lines(documents, least_length, least_documents), "shared-lines")
    of = max(1, -(-lines.count() // SHARD_LINES))
    index = stored(_indexed(lines, of), "shared-line-index")
    counts = ("n_lines", "n_dropped", "most_documents")
    columns = [c for c in documents.columns if c not in counts]
    for first in range(0, of, SHARDS_AT_ONCE):
        rows = index.where(F.col("shard").between(first, first + SHARDS_AT_ONCE - 1)).collect()
        sent = documents.sparkSession.sparkContext.broadcast({r.shard: Shard.unpacked(r.content) for r in rows})
        found = documents.select(F.struct(*columns).alias("row"), *(counts if first else ()), _dropper(sent, of, least_length).alias("cut"))
        values: Sequence[Column] = [F.col(f"cut.{c}") for c in counts]
        if first:
            values = [F.col("n_lines"), F.col("n_dropped") + values[1], F.greatest("most_documents", values[2])]
        documents = found.select(*(F.col("cut.text") if c == "text" else F.col("row")[c].alias(c) for c in columns), *(v.alias(c) for v, c in zip(values, counts, strict=True)))
        if first + SHARDS_AT_ONCE < of:
            documents = stored(documents, "fewer-shared-lines")
    return documents


def kept_lines(spark: SparkSession, root: str) -> DataFrame:
    """What every document keeps once lines that five or more documents share are dropped."""
    (documents,) = tables(spark, root, "documents")
    kept = without_shared_lines(documents.select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"), "most_documents")
