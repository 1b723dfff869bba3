import hashlib

import numpy as np

from panelwise.llm.vector_codes import Balls, compressed_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(x, ids, labels, entries=256, rounds=4):
    """Codes by comparing every part with every entry."""
    parts = np.split(x, 4, 1)
    first = np.argsort(ids, kind="stable")[:entries]
    codebooks = [p[first].copy() for p in parts]

    def nearest(p, book):
        d = np.square(p[:, None, :] - book[None]).sum(2)
        return d.argmin(1), d.min(1)

    for _ in range(rounds):
        for part, book in zip(parts, codebooks, strict=True):
            owner = nearest(part, book)[0]
            for k in np.unique(owner):
                book[k] = part[owner == k].sum(0) // (owner == k).sum()
    found = [nearest(p, b) for p, b in zip(parts, codebooks, strict=True)]
    error = sum(f[1] for f in found)
    of_label = {k: int(error[labels == k].sum()) for k in set(labels)}
    digest = hashlib.sha256(",".join(str(v) for b in codebooks for v in b.ravel()).encode()).hexdigest()
    return {i: ("".join(f"{f[0][n]:02x}" for f in found), int(error[n]), of_label[labels[n]], digest) for n, i in enumerate(ids)}


def codes(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return compressed_embeddings(spark, folder).collect()


def test_matches_comparing_everything(spark, scratch):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((30, 16))
    vectors = (centres[rng.integers(0, 30, 1500)] + 0.05 * rng.standard_normal((1500, 16))).astype(np.float32) / 4
    vectors[900:1300] = vectors[5]  # many copies, also among the first entries
    vectors[10:20] = vectors[3]
    ids = rng.permutation(5000)[:1500]
    labels = rng.integers(0, 4, 1500)
    rows = [(int(i), v.tolist(), int(k) or None) for i, v, k in zip(ids, vectors, labels, strict=True)]
    odd = [(9000, None, 1), (9001, [], 1), (9002, [None] * 16, 1), (9003, [float("nan")] * 16, 1), (9004, [-float("inf")] * 16, None)]
    got = codes(spark, scratch, rows + odd)
    expected = plain(np.floor(1024 * vectors.astype(float)).astype(np.int64), ids, labels)
    assert len(got) == 1500
    assert {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in got} == expected


def test_few_rows(spark, scratch):
    assert codes(spark, f"{scratch}/a", []) == []
    got = codes(spark, f"{scratch}/b", [(None, [0.5] * 4, None), (1, [0.25] * 4, None), (1, [0.25] * 4, 2)])
    assert sorted((r.code, r.error) for r in got) == [("00000000", 0), ("00000000", 0), ("02020202", 0)]


def test_balls_hold_what_they_say():
    points = np.random.default_rng(4).integers(-500, 500, (3000, 3)).astype(float)
    tree = Balls.of(points)
    assert sorted(tree.order.tolist()) == list(range(3000)) and (tree.start[-1], tree.stop[-1]) == (0, 3000)
    for start, stop, sums, radius, left, right in zip(tree.start, tree.stop, tree.sums, tree.radius, tree.left, tree.right, strict=True):
        inside = points[tree.order[start:stop]]
        assert np.array_equal(inside.sum(0), sums)
        assert np.linalg.norm(inside - sums / len(inside), axis=1).max() <= radius * (1 + 1e-12)
        if left >= 0:
            assert (tree.start[left], tree.stop[left], tree.stop[right]) == (start, tree.start[right], stop)


def test_most_balls_are_owned_whole_where_parts_cluster():
    rng = np.random.default_rng(6)
    entries = rng.integers(-1000, 1000, (50, 4)).astype(float)
    points = np.round(entries[rng.integers(0, 50, 5000)] + rng.normal(0, 3, (5000, 4)))
    tree = Balls.of(points)
    ranges = [len(start) for start, _, _ in tree.owned(points[tree.order], entries)]
    assert sum(ranges) < 1000
