"""Text quality from supervised subword embeddings.

Every word contributes hashed vectors: one for itself, one for each of its
character n-grams and, when it repeats the word before it, one for that word
bigram, written as a back-reference so that all repetitions share it.  A
document is the average of its vectors; a softmax layer reads the class off.
Vectors and layer are trained together by stochastic gradient descent.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm.common import labelled_sample, remainder, tables, text_bytes

BUCKETS = 1 << 16
GOOD_FROM = 0.7
CACHED_WORDS = 300_000
# Bytes of a word whose n-grams are held at once; text without blanks is one long word.
PART = 1 << 16


def word_features(word: bytes, shortest: int = 2, longest: int = 4) -> Iterator[list[int]]:
    """Buckets of a word and of all its character n-grams, with marks at both ends, a part of a long word at a time."""
    marked = b"<" + word + b">"
    whole = [crc32(b"w" + word) % BUCKETS]
    for at in range(0, len(marked), PART):
        part = marked[at : at + PART + longest - 1]
        grams = [part[i : i + n] for n in range(shortest, longest + 1) for i in range(min(PART, len(part) - n + 1))]
        yield [*whole, *(crc32(g) % BUCKETS for g in grams)]
        whole = []


REPEATED = crc32(b"a word and the same word again") % BUCKETS
# A repeated word counts as much as the vectors of a word of usual length.
REPEAT_WEIGHT = 16


def document_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and their shares, which sum to 1; none for a text without words."""
    words = text.split()
    counts: Counter[int] = Counter()
    for word, n in Counter(words).items():
        for feature in chain.from_iterable(word_features(word)):
            counts[feature] += n
    if repeats := sum(map(eq, words, words[1:])):
        counts[REPEATED] += repeats * REPEAT_WEIGHT
    ids = np.fromiter(counts.keys(), np.int64, len(counts))
    share = np.fromiter(counts.values(), np.float64, len(counts))
    return ids, share / max(share.sum(), 1.0)


def train(texts: list[str], labels: list[int], size: int = 8, epochs: int = 6, rate: float = 20.0, seed: int = 7) -> tuple[np.ndarray, float]:
    """Logit of each bucket's vector for class 1 against class 0, and the intercept.

    The average and the layer are linear, so a trained vector acts through that
    one number; scoring needs no more.  A sample of one class gives logit 0.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, size))
    layer, bias = rng.normal(0, 0.1, (size, 2)), np.zeros(2)
    if len(set(labels)) < 2:
        return np.zeros(BUCKETS, np.float32), 0.0
    data = [(ids.astype(np.int32), weight.astype(np.float32)) for ids, weight in (document_features(t.encode()) for t in texts)]
    share = np.bincount(labels, minlength=2) / len(labels)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(data)):
            ids, weight = data[i]
            rows = vectors[ids]
            hidden = weight @ rows
            logit = hidden @ layer + bias
            p = np.exp(logit - logit.max())
            p /= p.sum()
            p[labels[i]] -= 1
            p *= 0.5 / share[labels[i]]
            vectors[ids] = rows - step * np.outer(weight, layer @ p)
            layer -= 0.01 * step * np.outer(hidden, p)
            bias -= 0.001 * step * p
    return (vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0])


def quality(text: Column | str, model: tuple[np.ndarray, float]) -> Column:
    """Probability of good quality of each whole text; a text without words gets the intercept's."""
    logits, intercept = model

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        known: dict[bytes, tuple[float, int]] = {}
        out = []
        for raw in text_bytes(texts):
            words = raw.split()
            total, n = 0.0, 0
            for word in words:
                if (value := known.get(word)) is None:
                    if len(known) >= CACHED_WORDS:
                        known.clear()
                    value = (0.0, 0)
                    for ids in word_features(word):
                        value = (value[0] + float(logits[ids].sum()), value[1] + len(ids))
                    known[word] = value
                total += value[0]
                n += value[1]
            repeats = REPEAT_WEIGHT * sum(map(eq, words, words[1:]))
            z = intercept + (total + repeats * float(logits[REPEATED])) / max(n + repeats, 1)
            out.append(1 / (1 + np.exp(-min(max(z, -50.0), 50.0))))
        return pa.array(out, pa.float64())

    return scored(text)


def document_quality(spark: SparkSession, root: str, per_class: int = 2000) -> DataFrame:
    """Quality score of every document.

    Trained on at most ``per_class`` good and as many poor documents, of ids
    whose crc32 modulo 4 is not 2.
    """
    documents, labels = tables(spark, root, "documents", "labels")
    model = train(*labelled_sample(documents, labels, "quality", remainder("doc_id", 4) != 2, per_class))
    return documents.select(
        "doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), quality("text", model).alias("score")
    ).withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
