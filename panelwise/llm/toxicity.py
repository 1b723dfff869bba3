"""Toxicity by multiple-instance learning.

A document is a bag of sentences.  Each sentence gets a probability from a
logistic model of its words, and the document's score is the noisy-or of its
sentences: one offending sentence is enough.  Only documents carry labels; the
gradient of the document likelihood hands the blame to the sentences that
explain it, so the trained model also says which sentences offend.
"""

from __future__ import annotations

import math
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm.common import labelled_sample, remainder, tables, text_bytes

SENTENCE = re.compile(rb"[^.!?\n]+")
# ASCII letters in lower case and all bytes of other characters make words; the rest separates them.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
TOXIC_FROM = 0.7
CLEAN_BELOW = 0.02


@dataclass(frozen=True)
class SentenceModel:
    """Weights of words and word beginnings, and intercept, of the sentence model."""

    weights: dict[bytes, float]
    intercept: float


def sentence_features(sentence: bytes) -> set[bytes]:
    """The words of a sentence and their first four bytes, which inflected forms share."""
    words = set(sentence.translate(WORD_BYTES).split())
    return words | {w[:4] + b"-" for w in words}


def train(texts: list[str], labels: list[int], epochs: int = 200, rate: float = 0.1, min_texts: int = 5, shrink: float = 2e-4) -> SentenceModel:
    """Fit the sentence model to document labels by full-batch Adam steps.

    Features of fewer than ``min_texts`` training texts are left out.  Without
    both classes in the sample every sentence gets a probability of nearly 0.
    """
    # Sentences are cut twice, since the features of all texts at once would fill the driver's memory.
    def bag(text: str) -> Iterator[set[bytes]]:
        return map(sentence_features, SENTENCE.findall(text.encode()))

    spread = Counter(w for t in texts for w in set().union(*bag(t)))
    vocabulary = {w: i for i, w in enumerate(sorted(w for w, n in spread.items() if n >= min_texts))}
    del spread
    y = np.array(labels, dtype=float)
    if not vocabulary or y.min(initial=1) == y.max(initial=0):
        return SentenceModel({}, -12.0)
    word, sizes, document = array("i"), array("i"), array("i")
    for d, text in enumerate(texts):
        for features in bag(text):
            ids = [vocabulary[w] for w in features if w in vocabulary]
            word.extend(ids)
            sizes.append(len(ids))
            document.append(d)
    word, document = np.array(word), np.array(document)
    sentence = np.repeat(np.arange(len(sizes)), sizes)
    theta = np.zeros(len(vocabulary) + 1)
    theta[-1] = -5.0
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, epochs + 1):
        z = theta[-1] + np.bincount(sentence, theta[word], minlength=len(document))
        p = 1 / (1 + np.exp(-z))
        clean = np.exp(-np.bincount(document, np.logaddexp(0, z), minlength=len(y)))
        blame = np.where(y == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0)
        slope = p * blame[document] / len(y)
        gradient = np.append(np.bincount(word, slope[sentence], minlength=len(vocabulary)), slope.sum())
        gradient[:-1] += shrink * np.sign(theta[:-1])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        theta -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    # Weights that the shrinkage holds at zero only swing about it.
    return SentenceModel({w: float(theta[i]) for w, i in vocabulary.items() if abs(theta[i]) > 2 * rate}, float(theta[-1]))


def score_text(text: bytes, model: SentenceModel) -> tuple[float, int, int]:
    """Noisy-or score of a text and the byte range of its most offending sentence.

    Sentences with a probability below ``CLEAN_BELOW`` count as clean for
    certain, so a long text does not add up to a toxic one.
    """
    get, clean, worst, where = model.weights.get, 0.0, -math.inf, (0, 0)
    least = math.log(CLEAN_BELOW / (1 - CLEAN_BELOW))
    for m in SENTENCE.finditer(text):
        found = [w for x in sentence_features(m[0]) if (w := get(x)) is not None]
        z = min(model.intercept + sum(found), 30.0)
        if z < least:
            continue
        clean += math.log1p(math.exp(z))
        if z > worst:
            worst, where = z, m.span()
    return max(0.0, -math.expm1(-clean)), *where


def toxicity(text: Column | str, model: SentenceModel) -> Column:
    """Struct of ``score`` (0 to 1) and ``sentence``, the most offending one.

    Null and empty texts have no sentences: score 0 and an empty sentence.  The
    whole text is read, however long.
    """

    @F.arrow_udf("score double, sentence string")
    def scored(texts: pa.Array) -> pa.Array:
        score, sentence = [], []
        for raw in text_bytes(texts):
            value, start, end = score_text(raw, model)
            score.append(value)
            sentence.append(raw[start:end].decode().strip() if value >= 0.5 else "")
        return pa.StructArray.from_arrays([pa.array(score, pa.float64()), pa.array(sentence, pa.string())], ["score", "sentence"])

    return scored(text)


def fit(documents: DataFrame, labels: DataFrame, per_class: int = 2000) -> SentenceModel:
    """Train on at most ``per_class`` toxic and as many clean documents, of ids whose crc32 modulo 3 is not 1."""
    return train(*labelled_sample(documents, labels, "toxic", remainder("doc_id", 3) != 1, per_class))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, with the sentence that offends most."""
    documents, labels = tables(spark, root, "documents", "labels")
    return documents.select("doc_id", toxicity("text", fit(documents, labels)).alias("found")).select(
        "doc_id",
        (remainder("doc_id", 3) == 1).alias("held_out"),
        "found.score",
        (F.col("found.score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "found.sentence",
    )


def without_toxic(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The documents whose toxicity score stays below the rejection threshold, columns unchanged."""
    (labels,) = tables(spark, root, "labels")
    model = fit(documents, labels)
    return documents.where(toxicity("text", model)["score"] < TOXIC_FROM)
