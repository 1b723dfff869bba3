import math
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from panelwise.llm import language_model as lm
from panelwise.llm import quality, toxicity

# Invented words; two of them stand for insults.
CLEAN = ["river", "stone", "walks", "over", "green", "hill", "and", "then", "rain", "falls"]


def made_up(rng, toxic, n=12):
    sentences = [" ".join(rng.choice(CLEAN, 8)) for _ in range(n)]
    if toxic:
        sentences[rng.integers(n)] += " you grubnik" if rng.random() < 0.5 else " blortish thing"
    return ". ".join(sentences) + "."


def test_toxic_sentence_is_learned_from_document_labels():
    rng = np.random.default_rng(0)
    labels = [i % 2 for i in range(300)]
    model = toxicity.train([made_up(rng, y) for y in labels], labels)
    held_out = [(made_up(rng, y), y) for y in labels]
    assert np.mean([(toxicity.score_text(t.encode(), model)[0] >= 0.7) == y for t, y in held_out]) > 0.98
    text = b"The river falls. You grubnik! Then rain."
    score, start, end = toxicity.score_text(text, model)
    assert score > 0.7 and text[start:end] == b" You grubnik"
    assert toxicity.score_text(made_up(rng, 0, 5000).encode(), model)[0] < 0.5
    assert toxicity.score_text(b"", model)[0] == 0


def test_quality_held_out_accuracy(spark):
    rng = np.random.default_rng(1)

    def text(good):
        return " ".join(rng.choice(CLEAN, 40)) if good else " ".join(f"{w}###" for w in rng.choice(CLEAN, 40)) if rng.random() < 0.5 else f"{rng.choice(CLEAN)} " * 40

    labels = [i % 2 for i in range(200)]
    model = quality.train([text(y) for y in labels], labels)
    rows = [(i, text(i % 2)) for i in range(100)] + [(1000, None), (1001, "")]
    scored = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", quality.quality("text", model).alias("s")).collect()
    assert np.mean([(r.s >= 0.5) == r.doc_id % 2 for r in scored[:100]]) > 0.95
    assert all(0 <= r.s <= 1 for r in scored)


def test_quality_reads_the_whole_of_a_long_word():
    for size in (70, quality.PART - 3, quality.PART, 2 * quality.PART + 5):
        word = b"ab" * (size // 2) + b"river"
        marked = b"<" + word + b">"
        plain = Counter(crc32(marked[i : i + n]) % quality.BUCKETS for n in (2, 3, 4) for i in range(len(marked) - n + 1))
        plain[crc32(b"w" + word) % quality.BUCKETS] += 1
        assert Counter(f for part in quality.word_features(word) for f in part) == plain


def test_samples_of_one_class_do_not_fail():
    assert toxicity.score_text(b"river", toxicity.train(["river"], [1]))[0] < 0.1
    assert quality.train([], [])[1] == 0


TEXTS = ["the river the stone", "The\triver\n", None, "", "étè the", "river river river", "unseen words only", "the " * 4000]


def test_base_score_matches_its_definition(spark):
    rows = list(enumerate(TEXTS)) + [(2, "again the same id")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    training = [(i, t) for i, t in rows if crc32(str(i).encode()) % 5 != 1]
    assert 0 < len(training) < len(rows)
    tokens = [[*(t or "").lower().split(), "\n"] for _, t in training]
    c = Counter(x for t in tokens for x in t)
    n, v = c.total(), len(c)
    learned = spark.createDataFrame(training, "doc_id long, text string")
    counts = lm.corpus_counts(learned)
    scored = lm.scores(documents, counts, lm.fit(counts)).collect()
    got = sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in scored)
    expected = []
    for i, t in rows:
        own = [*(t or "").lower().split(), "\n"]
        base = sum(math.log10((c[x] + 0.5) / (n + 0.5 * (v + 1))) for x in own)
        expected.append((i, len(own), sum(c[x] > 0 for x in own), n, round(base, 6)))
    assert got == sorted(expected)


def plain_ppm(history, context, symbol):
    """Probability by escaping through shorter and shorter contexts, one symbol at a time."""
    p, excluded = 1.0, {lm.START}
    for size in (5, 4, 3, 2, 1, 0):
        followers = Counter(s for h, s in history if h[5 - size :] == context[5 - size :] and s not in excluded)
        if not followers:
            continue
        total, distinct = followers.total(), len(followers)
        if symbol in followers:
            return p * followers[symbol] / (total + distinct)
        p *= distinct / (total + distinct)
        excluded |= set(followers)
    return p / (256 - len(excluded))


def places(text):
    codes = [lm.START] * 5 + [*text, lm.END]
    return [(tuple(codes[i - 5 : i]), codes[i]) for i in range(5, len(codes))]


@pytest.mark.parametrize("part_grams", [lm.PART_GRAMS, 5])
def test_byte_model_matches_plain_escapes(spark, monkeypatch, part_grams):
    monkeypatch.setattr(lm, "PART_GRAMS", part_grams)
    training = ["abracadabra", "abc", "é", "cadabrac", "abracad"]
    history = [p for t in training for p in places(t.encode())]
    documents = spark.createDataFrame([(t,) for t in training], "text string").repartition(2)
    trie = lm.fit(lm.corpus_counts(documents))
    parts = [lm.unpacked(trie.packed(i)) for i in range(trie.parts)]
    for text in (b"abra", b"", b"zz", b"cabracad", b"dabra"):
        plain = sum(math.log10(plain_ppm(history, *p)) for p in places(text))
        assert math.isclose(sum(lm.text_log10(text, part, i, trie.parts) for i, part in enumerate(parts)), plain, rel_tol=1e-4)
    if trie.parts == 1:
        for context in (b"abrac", b"xxabr", b"zzzzz", b"\xfe" * 5):
            grams = np.array([int.from_bytes(context + bytes([b])) for b in range(256) if b != lm.START])
            assert math.isclose((10 ** lm.log10(parts[0], grams)).sum(), 1, rel_tol=1e-5)


def test_model_without_training_texts(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    counts = lm.corpus_counts(empty)
    scored = lm.scores(spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string"), counts, lm.fit(counts)).collect()
    assert all(r.n_known == 0 and r.score < 0 and r.base_score == 0 for r in scored)


def test_texts_scored_together_keep_their_own_scores():
    texts = [b"", b"the cat sat", "naïve café".encode(), b"", b"the cat sat", b"x" * 3000]
    codes = np.concatenate([part for text in texts[:3] for part in lm._grams(text)])
    grams, n = np.unique(codes, return_counts=True)
    trie = lm.levels(grams, n, *lm._merged(grams & 0xFFFF, n))
    together = lm.texts_log10(texts, trie)
    assert np.allclose(together, [lm.text_log10(text, trie) for text in texts], rtol=1e-9)
    assert together[1] == together[4] and (together < 0).all()
