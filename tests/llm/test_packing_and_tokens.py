import random
from itertools import combinations

import tiktoken
from panelwise.llm.token_counts import PATTERN, recounted, token_tree

# A byte-level vocabulary with a few merges, made up for the test.
MERGES = [b"th", b"the", b" the", b"in", b"ing", b"'l", b"  "]
ENCODING = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks={bytes([b]): b for b in range(256)} | {m: 256 + i for i, m in enumerate(MERGES)}, special_tokens={})


def padding(lengths, counts, bounds):
    return sum(n * (min(b for b in bounds if b >= length) - length) for length, n in zip(lengths, counts, strict=True))


def test_counts_after_edits_match_encoding_again(spark):
    rng = random.Random(4)
    words = ["the", " ", "  ", "\n", "thing", "'", "ll", "l", "1234", "é", "!?", " in", "\t ", "😀"]
    rows, expected = [], []
    for i in range(120):
        text = "".join(rng.choices(words, k=rng.choice([0, 1, 30, 900])))
        new, edits = text, []
        for _ in range(rng.randrange(5)):
            at, deleted, inserted = rng.randrange(len(new) + 3), rng.choice([0, 1, 5, 400]), "".join(rng.choices(words, k=rng.choice([0, 1, 20])))
            edits.append((at, deleted, inserted))
            at = min(at, len(new))
            new = new[:at] + inserted + new[at + deleted :]
        rows.append((i, text, edits))
        expected.append((len(ENCODING.encode_ordinary(text)), len(ENCODING.encode_ordinary(new)), len(new)))
    rows.append((120, None, None))
    expected.append((0, 0, 0))
    frame = spark.createDataFrame(rows, "id long, text string, edits array<struct<at:long,deleted:long,inserted:string>>")
    frame = frame.withColumn("tree", token_tree("text", ENCODING)).withColumn("after", recounted("text", "tree", "edits", ENCODING))
    got = frame.orderBy("id").collect()
    assert [(sum(r.tree.tokens), r.after.n_tokens, r.after.n_chars) for r in got] == expected
    assert all(sum(r.after.tree.tokens) == r.after.n_tokens for r in got)


def test_a_small_edit_encodes_a_small_part(spark):
    frame = spark.createDataFrame([("the thing " * 50_000, [(250_000, 3, "in")])], "text string, edits array<struct<at:long,deleted:long,inserted:string>>")
    frame = frame.withColumn("tree", token_tree("text", ENCODING))
    assert frame.select(recounted("text", "tree", "edits", ENCODING)["encoded"]).first()[0] < 2000
