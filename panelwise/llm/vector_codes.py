"""Compression of vectors to short codes by product quantization.

Vectors are cut into parts, and each part is replaced by the number of the
nearest entry of a codebook.  Codebooks are learned in rounds: parts are
assigned to entries, and entries move to the mean of their parts.

A round does not compare every part with every entry.  The parts of a block of
vectors lie in a metric tree of balls that keep the sum and the number of their
parts.  The tree is built middle out (anchors hierarchy): anchors far from each
other gather the parts around them, balls of anchors are merged upwards, and the
parts of each anchor are divided again in the same way.  On its way down, a ball
inherits the entries that can still be nearest to anything in it.  Once one entry
is left it owns the ball, and the kept sum and number are all that is needed.
The trees are built once and serve all rounds; results are exact.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm.common import stored, tables
from panelwise.llm.vectors import complete, matrix, summed

STEPS = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
# Balls of up to this many parts are not divided.
LEAF = 24
# Whole numbers up to this keep squared distances exact in double precision.
LARGEST = 1 << 21


def _distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of every point from every entry; exact for whole numbers."""
    return np.square(points).sum(1)[:, None] - 2 * (points @ entries.T) + np.square(entries).sum(1)


def _anchored(points: np.ndarray, count: int) -> np.ndarray:
    """For each point the number of its anchor, out of up to ``count`` that lie far from each other.

    Each new anchor is the point farthest from its own.  It can only win points
    that are more than half as far from their anchor as the new one is.
    """
    owner = np.zeros(len(points), np.int64)
    away = np.sqrt(np.square(points - points[0]).sum(1))
    places = [0]
    for number in range(1, count):
        new = int(np.argmax(away))
        if away[new] == 0:
            break
        apart = np.sqrt(np.square(points[places] - points[new]).sum(1))
        near = np.flatnonzero(2 * away > apart[owner])
        distance = np.sqrt(np.square(points[near] - points[new]).sum(1))
        won = distance < away[near]
        owner[near[won]], away[near[won]] = number, distance[won]
        places.append(new)
    return owner


@dataclass
class Balls:
    """A metric tree.  Ball i holds ``order[start[i]:stop[i]]``; ``left`` and ``right`` are -1 where it is not divided.

    The last ball is the root.
    """

    order: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    left: np.ndarray
    right: np.ndarray
    sums: np.ndarray
    radius: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> Balls:
        """The tree of the rows of ``points``, of which there is at least one."""
        order: list[np.ndarray] = []
        balls: list[tuple[int, int]] = []  # the two balls that make up each ball, or the range of a leaf
        leaf: list[bool] = []

        def add(pair: tuple[int, int], is_leaf: bool) -> int:
            balls.append(pair)
            leaf.append(is_leaf)
            return len(balls) - 1

        def divide(members: np.ndarray) -> int:
            groups = []
            if len(members) > LEAF:
                owner = _anchored(points[members], isqrt(len(members)))
                by_owner = np.argsort(owner, kind="stable")
                groups = np.split(members[by_owner], np.flatnonzero(np.diff(owner[by_owner])) + 1)
            if len(groups) < 2:
                order.append(members)
                return add((len(order) - 1, 0), True)
            return merge([divide(g) for g in groups], groups)

        def merge(roots: list[int], groups: list[np.ndarray]) -> int:
            """Join the two balls whose common ball is smallest until one is left."""
            sums = np.array([points[g].sum(0) for g in groups])
            counts = np.array([len(g) for g in groups], float)
            centres = sums / counts[:, None]
            radii = np.array([np.sqrt(np.square(points[g] - c).sum(1).max()) for g, c in zip(groups, centres, strict=True)])
            gaps = np.sqrt(np.maximum(_distances(centres, centres), 0))
            sizes = gaps + radii[:, None] + radii
            np.fill_diagonal(sizes, np.inf)
            for _ in range(len(roots) - 1):
                i, j = divmod(int(np.argmin(sizes)), len(roots))
                roots[i] = add((roots[i], roots[j]), False)
                sums[i] += sums[j]
                counts[i] += counts[j]
                centres[i] = sums[i] / counts[i]
                radii[i] = sizes[i, j] / 2
                sizes[j, :] = sizes[:, j] = np.inf
                open_ = np.isfinite(sizes[i])
                sizes[i, open_] = np.sqrt(np.square(centres[open_] - centres[i]).sum(1)) + radii[open_] + radii[i]
                sizes[:, i] = sizes[i]
                last = roots[i]
            return last

        divide(np.arange(len(points)))
        # Leaves are put in the order in which a walk meets them, so that every ball is one range.
        start, stop = np.zeros((2, len(balls)), np.int64)
        placed, walk, at = [], [(len(balls) - 1, False)], 0
        while walk:
            ball, below_done = walk.pop()
            first, second = balls[ball]
            if leaf[ball]:
                start[ball], at = at, at + len(order[first])
                stop[ball] = at
                placed.append(order[first])
            elif below_done:
                start[ball], stop[ball] = start[first], stop[second]
            else:
                walk += [(ball, True), (second, False), (first, False)]
        placed_order = np.concatenate(placed)
        ordered = points[placed_order]
        running = np.vstack([np.zeros(points.shape[1], points.dtype), np.cumsum(ordered, 0)])
        sums = running[stop] - running[start]
        centres = sums / (stop - start)[:, None]
        radius = np.array([np.sqrt(np.square(ordered[a:b] - c).sum(1).max()) for a, b, c in zip(start, stop, centres, strict=True)])
        pairs = np.where(np.array(leaf)[:, None], -1, np.array(balls))
        return cls(placed_order, start, stop, pairs[:, 0], pairs[:, 1], sums, radius)

    def owned(self, points: np.ndarray, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ranges of ``order`` and the entry nearest to all parts in them, as arrays ``start``, ``stop`` and ``entry``.

        Of entries at the same distance the first is nearest.  ``points`` are the parts in their order.
        """
        between = np.sqrt(np.maximum(_distances(entries, entries), 0))
        rounding = 1e-12 * (1 + np.square(points).sum(1).max() + np.square(entries).sum(1).max())
        balls = np.array([len(self.start) - 1])
        able = np.ones((1, len(entries)), bool)
        while len(balls):
            centres = self.sums[balls] / (self.stop - self.start)[balls, None]
            distance = np.where(able, _distances(centres, entries), np.inf)
            best = distance.argmin(1)
            # An entry is out if the whole ball lies on the best one's side of the plane half way between them.
            lead = distance - distance[np.arange(len(balls)), best][:, None]
            able &= lead <= 2 * self.radius[balls, None] * between[best] * (1 + 1e-9) + rounding
            single = able.sum(1) == 1
            yield self.start[balls[single]], self.stop[balls[single]], best[single]
            leaf = ~single & (self.left[balls] < 0)
            if leaf.any():
                sizes = (self.stop - self.start)[balls[leaf]]
                at = np.repeat(self.start[balls[leaf]] - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(sizes.sum())
                entry = np.where(np.repeat(able[leaf], sizes, 0), _distances(points[at], entries), np.inf).argmin(1)
                yield at, at + 1, entry
            down = ~single & ~leaf
            balls = np.concatenate([self.left[balls[down]], self.right[balls[down]]])
            able = np.concatenate([able[down], able[down]])


def _blocks(vectors: DataFrame, parts: int) -> DataFrame:
    """Vectors in blocks: their ``rows``, and ``trees`` with the trees and the ordered points of every part."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = matrix(batch.column(1))
                if np.abs(x).max() > LARGEST:
                    raise ValueError(f"entries must lie within {LARGEST // STEPS} of zero")
                trees = []
                for points in np.split(x.astype(float), parts, 1):
                    tree = Balls.of(points)
                    trees.append((vars(tree), points[tree.order].astype(np.int32)))
                rows = pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch.column(0))
                yield pa.RecordBatch.from_arrays([rows, pa.array([pickle.dumps(trees)], pa.binary())], ["rows", "trees"])

    row = vectors.schema["row"].dataType.simpleString()
    return vectors.select("row", "x").mapInArrow(build, f"rows array<{row}>, trees binary")


def _trees(packed: pa.Scalar) -> Iterator[tuple[Balls, np.ndarray]]:
    for fields, points in pickle.loads(packed.as_py()):
        yield Balls(**fields), points.astype(float)


def refined(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks (part, entry, position) after a round: each entry is the mean of its parts, rounded down, or stays if it has none."""
    parts, entries, width = codebooks.shape

    def totals(batch: pa.RecordBatch) -> np.ndarray:
        out = np.zeros((parts, entries, width + 1), np.int64)
        for packed in batch.column(0):
            for part, (tree, points) in enumerate(_trees(packed)):
                running = np.vstack([np.zeros(width), np.cumsum(points, 0)]).astype(np.int64)
                for start, stop, entry in tree.owned(points, codebooks[part].astype(float)):
                    np.add.at(out[part], entry, np.column_stack([running[stop] - running[start], stop - start]))
        return out

    found = summed(blocks.select("trees"), totals, (parts, entries, width + 1), np.int64)
    count = found[:, :, -1:]
    return np.where(count > 0, found[:, :, :-1] // np.maximum(count, 1), codebooks)


def coded(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``row``, ``code`` (two hex digits for each part) and ``error``, the squared distance from the vector that the code stands for."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, rows in zip(batch.column(1), batch.column(0), strict=True):
                codes = np.zeros((len(rows), len(codebooks)), np.uint8)
                error = np.zeros(len(rows), np.int64)
                for part, (tree, points) in enumerate(_trees(packed)):
                    entry = np.zeros(len(points), np.int64)
                    for start, stop, owner in tree.owned(points, codebooks[part].astype(float)):
                        at = np.repeat(start - np.append(0, np.cumsum(stop - start)[:-1]), stop - start) + np.arange((stop - start).sum())
                        entry[at] = np.repeat(owner, stop - start)
                    codes[tree.order, part] = entry
                    error[tree.order] += np.square(points - codebooks[part][entry]).sum(1).astype(np.int64)
                yield pa.RecordBatch.from_arrays([rows.values, pa.array([c.tobytes().hex() for c in codes]), pa.array(error)], ["row", "code", "error"])

    row = blocks.schema["rows"].dataType.elementType.simpleString()
    return blocks.mapInArrow(encode, f"row {row}, code string, error long")


def first_codebooks(vectors: DataFrame, parts: int, entries: int) -> np.ndarray | None:
    """The parts of the ``entries`` vectors with the smallest ids; None if there are no vectors."""
    first = vectors.orderBy(F.col("row.vec_id").asc_nulls_last(), "x").limit(entries).collect()
    if not first:
        return None
    return np.stack(np.split(np.array([r.x for r in first], np.int64), parts, 1))


def compressed_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """A code of eight hex digits for every embedding, with its error and that of all embeddings of its label.

    Rows whose ``embedding`` is null or empty, or holds a null or non-finite
    entry, are left out; the others have one length, a multiple of four, and
    entries within 2,048 of zero.  Tables of fewer than 256 vectors have
    codebooks of as many entries.  Repeated rows are all returned and count each
    time; null ids come last when codebooks are started; null labels are one label.
    """
    (embeddings,) = tables(spark, root, "embeddings")
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS).cast("long"))
    vectors = embeddings.where(complete("embedding")).select(F.struct("vec_id", "label").alias("row"), steps.alias("x"))
    codebooks = first_codebooks(vectors, PARTS, ENTRIES)
    if codebooks is None:
        codebooks = np.zeros((PARTS, 1, 1), np.int64)
    blocks = stored(_blocks(vectors, PARTS), "vector-blocks")
    for _ in range(ROUNDS):
        codebooks = refined(blocks, codebooks)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    codes = stored(coded(blocks, codebooks).select("row.vec_id", "row.label", "code", "error"), "vector-codes")
    of_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(of_label, F.col("label").eqNullSafe(F.col("_label")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
