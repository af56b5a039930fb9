"""Hard negatives: vectors of other labels that score almost as high as an anchor's own.

Scores are inner products with an anchor.  The anchors are linked into minimum
spanning trees.  For a candidate ``c``, the score at an anchor differs from the
score at its parent by at most the length of the edge between them times the
length of ``c``.  Going down a tree, that bounds each score before it is
computed; only candidates whose bounds meet the window of scores that an anchor
still looks for are scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kgcube.llm.common import checkpointed

#: Anchors in one spanning tree, and candidates taken down a tree together.
TREE, TILE = 1_024, 4_096
#: Vectors in one task: every block of anchors meets every block of candidates once.
ANCHOR_BLOCK, CANDIDATE_BLOCK = 16_384, 65_536
#: Scores of longer vectors, after scaling, could leave 64 bits.
MOST_LENGTH = float(2 ** 31)
FOUND = pa.schema([("anchor_id", pa.int64()), ("wish", pa.int32()), ("found_id", pa.int64()), ("score", pa.int64())])


def spanning_tree(points: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The levels of a minimum spanning tree below its root 0: nodes, their parents and the edges' lengths."""
    length = (points ** 2).sum(axis=1)
    nearest, parent = np.full(len(points), np.inf), np.zeros(len(points), np.int64)
    depth, free = np.zeros(len(points), np.int64), np.ones(len(points), bool)
    at = 0
    for _ in range(len(points) - 1):
        free[at] = False
        apart = length + length[at] - 2 * (points @ points[at])
        closer = free & (apart < nearest)
        nearest[closer], parent[closer] = apart[closer], at
        at = int(np.where(free, nearest, np.inf).argmin())
        depth[at] = depth[parent[at]] + 1
    edges = np.sqrt(((points - points[parent]) ** 2).sum(axis=1))
    levels = (np.nonzero(depth == d)[0] for d in range(1, depth.max(initial=0) + 1))
    return [(nodes, parent[nodes], edges[nodes]) for nodes in levels]


class Wishes:
    """What one anchor still looks for: the ``most`` best scores within each of its windows."""

    def __init__(self, windows: list[tuple[int, int]], most: int):
        self.windows, self.most = windows, most
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in windows]

    def reach(self) -> tuple[float, float]:
        """The lowest and highest score that could still change the result."""
        lows = [low if len(scores) < self.most else max(low, int(scores[-1]))
                for (low, _), (scores, _) in zip(self.windows, self.best)]
        return min(lows), max(high for _, high in self.windows)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        for i, ((low, high), (best, known)) in enumerate(zip(self.windows, self.best)):
            fits = (scores >= (low if len(best) < self.most else max(low, int(best[-1])))) & (scores <= high)
            if fits.any():
                best, known = np.append(best, scores[fits]), np.append(known, ids[fits])
                order = np.lexsort((known, -best))[:self.most]
                self.best[i] = best[order], known[order]


def search(anchors: tuple, wishes: list[Wishes], candidates: tuple, same_label: bool) -> None:
    """Offer each anchor of one tree every candidate that its wishes may still want.

    ``anchors`` and ``candidates`` are (ids, labels, vectors); vectors are whole numbers.
    """
    ids, labels, points = anchors
    floats = points.astype(np.float64)
    lengths = np.sqrt((floats ** 2).sum(axis=1))
    levels = [(np.array([0]), np.array([0]), lengths[:1])] + spanning_tree(floats)
    for start in range(0, len(candidates[0]), TILE):
        other_ids, other_labels, others = (c[start:start + TILE] for c in candidates)
        other_lengths = np.sqrt((others.astype(np.float64) ** 2).sum(axis=1))
        # Doubles hold every partial sum exactly while the product of two lengths stays below 2^53.
        exact = np.float64 if lengths.max() * other_lengths.max(initial=0) < 2 ** 52 else np.int64
        left, right = points.astype(exact), others.astype(exact)
        slack = 1e-12 * lengths.max() * other_lengths
        low, high = (np.zeros((len(ids), len(other_ids))) for _ in range(2))
        for nodes, parents, edges in levels:
            spread = edges[:, None] * other_lengths + slack
            low[nodes], high[nodes] = low[parents] - spread, high[parents] + spread
            reach = np.array([wishes[n].reach() for n in nodes], np.float64)
            wanted = (high[nodes] >= reach[:, :1]) & (low[nodes] <= reach[:, 1:])
            wanted &= (labels[nodes][:, None] == other_labels) == same_label
            full = wanted.mean(axis=1) > 0.05
            # A product of whole blocks is cheaper than picking most of their rows one by one.
            whole = left[nodes[full]] @ right.T
            low[nodes[full]] = high[nodes[full]] = whole
            for node, scores, fits in zip(nodes[full], whole, wanted[full]):
                wishes[node].offer(scores[fits].astype(np.int64), other_ids[fits])
            for node, fits in zip(nodes[~full], wanted[~full]):
                if fits.any():
                    scores = right[fits] @ left[node]
                    low[node, fits] = high[node, fits] = scores
                    wishes[node].offer(scores.astype(np.int64), other_ids[fits])


def _vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of a block, near ones next to each other: ordered by the signs of the first coordinates."""
    points = table.column("point").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
    order = np.lexsort((points[:, :16] < 0).T[::-1]) if table.num_rows else np.arange(0)
    return np.asarray(table.column("vec_id"))[order], np.asarray(table.column("label"))[order], points[order]


def match_blocks(anchors: pa.Table, candidates: pa.Table, most: int, same_label: bool) -> pa.Table:
    """The best candidates of one block for each wish of each anchor of another."""
    rows: list[tuple] = []
    if anchors.num_rows and candidates.num_rows:
        windows = dict(zip(anchors.column("vec_id").to_pylist(), anchors.column("windows").to_pylist()))
        ids, labels, points = _vectors(anchors)
        others = _vectors(candidates)
        for at in range(0, len(ids), TREE):
            own = slice(at, at + TREE)
            wishes = [Wishes([(w["low"], w["high"]) for w in windows[i]], most) for i in ids[own].tolist()]
            search((ids[own], labels[own], points[own]), wishes, others, same_label)
            rows += [(anchor, i, other, score) for anchor, wish in zip(ids[own].tolist(), wishes)
                     for i, (scores, known) in enumerate(wish.best) for other, score in zip(known.tolist(), scores.tolist())]
    columns = zip(*rows) if rows else ([], [], [], [])
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, FOUND)], schema=FOUND)


def _best_matches(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], most: int, same_label: bool) -> DataFrame:
    """``anchor_id, wish, found_id, score, rank``: up to ``most`` rows for each window of each anchor, the best first."""
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.expr(f"sequence(0L, {n - 1}L)"))
    left = anchors.withColumn("a", block(blocks[0])).withColumn("c", every(blocks[1]))
    right = rows.withColumn("c", block(blocks[1])).withColumn("a", every(blocks[0]))
    left, right = left.toDF(*left.columns), right.toDF(*right.columns)  # both come from one table
    keys = ["size", "a", "c"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        lambda a, c: match_blocks(a, c, most, same_label), "anchor_id long, wish int, found_id long, score long")
    order = Window.partitionBy("anchor_id", "wish").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 3,
                        least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows where ``is_anchor`` holds.

    ``vectors`` has ``vec_id, label, embedding``.  Each component is multiplied by
    ``scale`` and rounded down; a score is the whole inner product with the anchor.
    An anchor's positives are its ``positives`` best other rows of the same label.
    For each of them come the ``negatives`` best rows of other labels that score
    between ``least_percent`` and ``most_percent`` of it.  The smaller ``vec_id``
    wins ties; an anchor or positive without negatives gives no row.

    Rows without ``vec_id``, label or vector, with an empty vector, or with null or
    non-finite components take no part, nor do vectors that are longer than 2^31
    after scaling.  Of several rows with one ``vec_id`` the greatest (label, vector)
    counts.  Vectors of different sizes never meet.  Other columns are ignored.
    """
    usable = vectors.select("vec_id", "label", "embedding", is_anchor.alias("anchor")).filter(
        """vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0
           AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))""")
    scaled = usable.withColumn("point", F.transform("embedding", lambda x: F.floor(x.cast("double") * F.lit(float(scale)))))
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(x.cast("double") * scale, 2)))
    rows = checkpointed(scaled.filter(length + F.sqrt(F.size("embedding")) < MOST_LENGTH).groupBy("vec_id").agg(
        F.max(F.struct(F.col("label").cast("long").alias("label"), "point", "anchor")).alias("v")).select(
        "vec_id", "v.label", "v.point", F.coalesce("v.anchor", F.lit(False)).alias("anchor"), F.size("v.point").alias("size")))
    n, n_anchors = rows.agg(F.count("*"), F.count_if("anchor")).first()
    least_tasks = rows.sparkSession.sparkContext.defaultParallelism
    blocks = (1 + n_anchors // ANCHOR_BLOCK, max(1 + n // CANDIDATE_BLOCK, min(least_tasks, 1 + n // TILE)))

    anchors, rows = rows.filter("anchor").drop("anchor"), rows.drop("anchor")
    every_score = F.array(F.struct(F.lit(-2 ** 62).alias("low"), F.lit(2 ** 62).alias("high")))
    # An anchor finds itself too, so one more is asked for.
    own = _best_matches(anchors.withColumn("windows", every_score), rows, blocks, positives + 1, True).filter("anchor_id <> found_id")
    order = Window.partitionBy("anchor_id").orderBy("rank")
    own = checkpointed(own.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= positives)
                       .select("anchor_id", (F.col("place") - 1).alias("wish"), F.col("found_id").alias("positive_id"),
                               F.col("score").alias("positive_score")))

    share = lambda percent: F.col("positive_score").cast("decimal(20,0)") * percent / 100
    windows = own.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(F.struct(
        "wish", F.ceil(share(least_percent)).cast("long").alias("low"), F.floor(share(most_percent)).cast("long").alias("high")))).alias("windows"))
    found = _best_matches(anchors.join(windows, "vec_id"), rows, blocks, negatives, False)
    return found.join(own, ["anchor_id", "wish"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
