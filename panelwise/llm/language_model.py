"""Scoring texts with a language model: prediction by partial matching over bytes.

The model is a trie of all byte contexts of up to five bytes that occur in the
training documents, with the counts of the bytes that follow them.  A byte is
predicted from the longest known context; when it has not followed there, the
model escapes to the next shorter one, with a probability that grows with the
number of distinct followers (method C), and excludes the bytes it has already
ruled out.  Texts end with an end symbol, so the scores are probabilities of whole
texts.

The trie grows with the training texts.  It is cut into parts by the two bytes
before each place, and parts of bounded size go to the tasks one after the other;
the logarithms that they give add up.

Beside it stands a smoothed word frequency score, from counts of every word of
the training documents.
"""

from __future__ import annotations

import pickle
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm.common import remainder, stored, tables, text_bytes, with_place

# Neither byte occurs in UTF-8: five starts precede a text, one end follows it.
START, END = 0xFE, 0xFF
SIZE = 5
END_TOKEN = b"\n"
WORD, GRAM = 0, 1
CHUNK = 1 << 20
# Bytes of short texts that are scored together.
TOGETHER = 1 << 17
# Words with at least this share of all tokens are few enough to send to every task.
FREQUENT_SHARE = 1 / (1 << 18)
# About so many contexts with a follower, some 30 MB, make up one part of the trie.
PART_GRAMS = 1 << 20


def _key(word: bytes) -> int:
    """64-bit key of a word, signed."""
    h = xxhash.xxh64_intdigest(word)
    return h - (1 << 64) if h >> 63 else h


def _grams(text: bytes) -> Iterator[np.ndarray]:
    """Each byte of a text and the end, with the five bytes before it, as one number; a chunk at a time."""
    codes = np.frombuffer(bytes((START,) * SIZE) + text + bytes((END,)), np.uint8)
    for at in range(SIZE, len(codes), CHUNK):
        part = codes[at - SIZE : at + CHUNK].astype(np.int64)
        n = len(part) - SIZE
        out = part[:n].copy()
        for i in range(1, SIZE + 1):
            out <<= 8
            out |= part[i : i + n]
        yield out


def _merged(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, and their counts added up."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(n[order], first) if len(keys) else n


def _counted(texts: Iterator[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    words: Counter[bytes] = Counter()
    grams, n, held, size = np.zeros(0, np.int64), np.zeros(0, np.int64), [], 0

    def batch(counts: Counter[bytes]):
        return WORD, np.fromiter(map(_key, counts), np.int64, len(counts)), np.fromiter(counts.values(), np.int64, len(counts))

    for text in texts:
        words.update(text.lower().split())
        words[END_TOKEN] += 1
        for part in _grams(text):
            held.append(part)
            size += len(part)
            if size > 4 * CHUNK:
                found, times = np.unique(np.concatenate(held), return_counts=True)
                grams, n = _merged(np.concatenate([grams, found]), np.concatenate([n, times]))
                held, size = [], 0
        if len(grams) > 4 * CHUNK:
            yield GRAM, grams, n
            grams, n = grams[:0], n[:0]
        if len(words) > 200_000:
            yield batch(words)
            words.clear()
    if held:
        found, times = np.unique(np.concatenate(held), return_counts=True)
        grams, n = _merged(np.concatenate([grams, found]), np.concatenate([n, times]))
    yield GRAM, grams, n
    yield batch(words)


def corpus_counts(documents: DataFrame) -> DataFrame:
    """Counts ``n`` of every word (by its 64-bit key) and of every byte after every context of five bytes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (t for b in batches for t in text_bytes(b.column(0)))
        for kind, keys, n in _counted(texts):
            for at in range(0, len(keys), 100_000):
                part = slice(at, at + 100_000)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys[part]), kind, np.int32)), pa.array(keys[part]), pa.array(n[part])], ["kind", "key", "n"])

    counted = documents.select("text").mapInArrow(count, "kind int, key long, n long")
    return stored(counted.groupBy("kind", "key").agg(F.sum("n").alias("n")), "language-model")


@dataclass
class Level:
    """Contexts of one size.

    ``grams`` are contexts with a follower and ``n`` their counts; of each of the
    ``contexts``, ``total`` counts all followers and ``distinct`` the different
    ones, and ``shorter`` how often these follow the next shorter context.
    """

    grams: np.ndarray
    n: np.ndarray
    contexts: np.ndarray
    total: np.ndarray
    distinct: np.ndarray
    shorter: np.ndarray


def _find(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in sorted ``values``, and whether they are there."""
    if not len(values):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return at, values[at] == wanted


def levels(grams: np.ndarray, n: np.ndarray, pairs: np.ndarray, pairs_n: np.ndarray) -> list[Level]:
    """The trie of ``grams`` of full size, longest contexts first; contexts of one byte and none come from ``pairs``."""
    counts = {}
    for size in range(SIZE, -1, -1):
        if size == 1:
            grams, n = pairs, pairs_n
        grams, n = _merged(grams & ((1 << 8 * (size + 1)) - 1), n)
        counts[size] = grams, n
    out = []
    for size in range(SIZE, -1, -1):
        grams, n = counts[size]
        contexts, place = np.unique(grams >> 8, return_inverse=True)
        shorter = np.zeros(len(grams))
        if size:
            keys, times = counts[size - 1]
            at, there = _find(keys, grams & ((1 << 8 * size) - 1))
            shorter[there] = times[at[there]]
        sums = [np.bincount(place, weights=w, minlength=len(contexts)).astype(np.float32) for w in (n, np.ones(len(n)), shorter)]
        out.append(Level(grams, n.astype(np.float32), contexts, *sums))
    return out


def log10(trie: list[Level], grams: np.ndarray) -> np.ndarray:
    """log10 probability of the last byte of each of ``grams`` after the others."""
    out, left = np.zeros(len(grams)), np.arange(len(grams))
    times, kinds = np.zeros((2, len(grams)))  # of the followers that are ruled out
    for size, level in zip(range(SIZE, -1, -1), trie, strict=True):
        wanted = grams[left] & ((1 << 8 * (size + 1)) - 1)
        context, known = _find(level.contexts, wanted >> 8)
        at, seen = _find(level.grams, wanted)
        if not len(level.contexts):
            continue
        new = np.where(known, level.distinct[context] - kinds, 0)
        whole = np.where(new > 0, level.total[context] - times + new, 1)
        out[left] += np.log10(np.where(seen, level.n[at], np.where(new > 0, new, 1)) / whole)
        times, kinds = np.where(known, level.shorter[context], times), np.where(known, level.distinct[context], kinds)
        left, times, kinds = left[~seen], times[~seen], kinds[~seen]
    out[left] -= np.log10(np.maximum(255 - kinds, 1))  # every byte but the start
    return out


def part_of(grams: np.ndarray, parts: int) -> np.ndarray:
    """The part of the trie that knows each gram, by the two bytes before its last."""
    return (grams >> 8 & 0xFFFF) * 40503 % 65537 % parts


@dataclass
class Trie:
    """Parts of a trie, as rows of ``part`` and packed ``levels``, their number, and all pairs of a byte and the one before it."""

    stored: DataFrame
    parts: int
    pairs: np.ndarray
    pairs_n: np.ndarray

    def packed(self, part: int) -> bytes:
        row = self.stored.where(F.col("part") == part).first()
        none = np.zeros(0, np.int64)
        return row.levels if row else _packed(levels(none, none, self.pairs, self.pairs_n))


def _packed(trie: list[Level]) -> bytes:
    return pickle.dumps([tuple(vars(level).values()) for level in trie])


def unpacked(content: bytes) -> list[Level]:
    return [Level(*fields) for fields in pickle.loads(content)]


def fit(counts: DataFrame) -> Trie:
    """The trie of the training documents, given their ``corpus_counts``."""
    grams = counts.where(F.col("kind") == GRAM)
    pairs = grams.groupBy(F.col("key").bitwiseAND(F.lit(0xFFFF)).alias("key")).agg(F.sum("n").alias("n")).toPandas().sort_values("key")
    keys, n = pairs["key"].to_numpy(np.int64), pairs["n"].to_numpy(np.int64)
    parts = max(1, -(-grams.count() // PART_GRAMS))

    def build(group: pa.Table) -> pa.Table:
        own = levels(group.column("key").to_numpy(), group.column("n").to_numpy(), keys, n)
        return pa.table({"part": group.column("part")[:1], "levels": pa.array([_packed(own)], pa.binary())})

    part = (F.shiftright("key", 8).bitwiseAND(F.lit(0xFFFF)) * 40503 % 65537 % parts).alias("part")
    built = grams.select(part, "key", "n").groupBy("part").applyInArrow(build, "part long, levels binary")
    return Trie(stored(built, "language-model-trie"), parts, keys, n)


def _places_log10(grams: np.ndarray, trie: list[Level]) -> np.ndarray:
    """log10 probability of the last byte of each gram; most are known in full, so the longest contexts are tried first."""
    longest, out = trie[0], np.zeros(len(grams))
    at, seen = _find(longest.grams, grams)
    at = at[seen]
    context = np.searchsorted(longest.contexts, grams[seen] >> 8)
    out[seen] = np.log10(longest.n[at] / (longest.total[context] + longest.distinct[context]))
    out[~seen] = log10(trie, grams[~seen])
    return out


def texts_log10(texts: list[bytes], trie: list[Level], part: int = 0, parts: int = 1) -> np.ndarray:
    """log10 probability of the places of each text that ``part`` of the trie knows; of the whole text and its end if there is one part.

    The texts are looked up together, one after the other with starts between
    them, since most are too short to be worth a search of their own.
    """
    between = bytes((END, *(START,) * SIZE))
    ends = np.cumsum([len(text) + len(between) for text in texts])
    totals, done = np.zeros(len(texts)), 0
    for grams in _grams(between.join(texts)):
        own = grams & 0xFF != START
        if parts > 1:
            own &= part_of(grams, parts) == part
        places = np.flatnonzero(own)
        places = places[np.argsort(grams[places])]
        owners = np.searchsorted(ends, np.arange(done, done + len(grams)), side="right")[places]
        totals += np.bincount(owners, weights=_places_log10(grams[places], trie), minlength=len(texts))
        done += len(grams)
    return totals


def text_log10(text: bytes, trie: list[Level], part: int = 0, parts: int = 1) -> float:
    """``texts_log10`` of a single text."""
    return float(texts_log10([text], trie, part, parts)[0])


def _together(texts: Iterator[bytes]) -> Iterator[list[bytes]]:
    """Successive texts in lists of about ``TOGETHER`` bytes."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= TOGETHER:
            yield held
            held, size = [], 0
    if held:
        yield held


def model_scores(rows: DataFrame, trie: Trie) -> DataFrame:
    """``place`` and ``score``, the log10 probability of each text, for rows ``place`` and ``text``."""
    spark, found, parts = rows.sparkSession, [], trie.parts
    place = rows.schema["place"].dataType.simpleString()
    for part in range(parts):
        sent = spark.sparkContext.broadcast(trie.packed(part))

        def score(batches: Iterator[pa.RecordBatch], sent=sent, part=part) -> Iterator[pa.RecordBatch]:
            own = unpacked(sent.value)
            for batch in batches:
                sums = [texts_log10(texts, own, part, parts) for texts in _together(text_bytes(batch.column(1)))]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([np.zeros(0), *sums]))], ["place", "score"])

        found.append(stored(rows.select("place", "text").mapInArrow(score, f"place {place}, score double"), "language-model-part-scores"))
        sent.destroy()
    return reduce(DataFrame.unionAll, found).groupBy("place").agg(F.sum("score").alias("score"))


def scores(documents: DataFrame, counts: DataFrame, trie: Trie) -> DataFrame:
    """Rows of ``documents`` (``doc_id``, ``text``) with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    Tokens are the words of a text and its end; a null or empty text is the end
    alone.  Frequent words are looked up in the tasks; all others are joined
    with the counts of the whole corpus.
    """
    words = counts.where(F.col("kind") == WORD)
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = {r.key: r.n for r in words.where(F.col("n") >= max(1, total * FREQUENT_SHARE)).collect()}
    logs_of = {k: float(np.log10(n + 0.5)) for k, n in frequent.items()}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, ends = [], [0]
            keys, times = array("q"), array("q")  # of words to look up later; objects would take ten times the memory
            for text in text_bytes(batch.column("text")):
                tally = Counter(text.lower().split())
                tally[END_TOKEN] = 1
                known, base = 0, 0.0
                for word, n in tally.items():
                    key = _key(word)
                    if (value := logs_of.get(key)) is None:
                        keys.append(key)
                        times.append(n)
                    else:
                        known += n
                        base += n * value
                found.append((tally.total(), known, base))
                ends.append(len(keys))
            columns = list(zip(*found, strict=True)) or [[]] * 3
            kinds = [pa.int64(), pa.int64(), pa.float64()]
            words_left = pa.StructArray.from_arrays([pa.array(np.array(x, np.int64)) for x in (keys, times)], ["key", "n"])
            rest = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words_left)
            yield pa.RecordBatch.from_arrays(
                [batch.column("place"), batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True)), rest],
                ["place", "doc_id", "n_tokens", "known", "base", "rest"],
            )

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    rows = with_place(documents.select("doc_id", "text")).select("place", "row.doc_id", "row.text")
    place = rows.schema["place"].dataType.simpleString()
    local = stored(
        rows.mapInArrow(score, f"place {place}, doc_id {doc_id}, n_tokens long, known long, base double, rest array<struct<key:long,n:long>>"),
        "language-model-scores",
    )
    rare = local.select("place", F.inline("rest")).withColumnRenamed("n", "times")
    rare = rare.join(words.select("key", "n"), "key", "left").groupBy("place").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times"))).alias("rare_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_base"),
    )
    whole = float(np.log10(total + 0.5 * (distinct + 1)))
    return local.join(rare, "place", "left").join(model_scores(rows, trie), "place").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) - F.col("n_tokens") * whole).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Model and word frequency scores of every document, learned from ids whose crc32 modulo 5 is not 1."""
    (documents,) = tables(spark, root, "documents")
    held_out = remainder("doc_id", 5) == 1
    training = documents.where(~held_out)
    counts = corpus_counts(training)
    scored = scores(documents.select("doc_id", "text"), counts, fit(counts))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
