"""Near-duplicate vectors by an exact similarity join over rotated subspaces.

Unit vectors with cosine c lie at squared distance 2 - 2c.  After one common
random rotation the coordinates are cut into equal blocks; of a pair within the
distance, some block holds no more than its share of the squared distance.
Each block is therefore range-joined on its own under that share, over a grid
of its first coordinates, and every match is verified on the whole vectors.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgcube.llm.common import checkpointed, connected_components, merge_links

BLOCK = 8
GRID_COORDINATES = 3
#: Grid cells with more vectors are split, and each pair of parts is joined by itself.
MOST_IN_CELL = 4_000
PAIRS_AT_ONCE = 1 << 16


def rotation(size: int) -> np.ndarray:
    """The same random orthogonal matrix for every task."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def _share(size: int, cosine: float) -> tuple[float, np.ndarray]:
    """The squared distance allowed for a pair, and the part of it that each block may hold."""
    starts = np.arange(0, size, BLOCK)
    whole = 2 - 2 * cosine
    return whole, whole * (np.minimum(starts + BLOCK, size) - starts) / size + 1e-9


def _low_cells(points: np.ndarray, reach: float) -> np.ndarray:
    """The lowest grid cell within half of ``reach``, for each coordinate."""
    return np.floor((points - reach / 2) / (4 * reach)).astype(np.int64)


def place_vectors(batches, cosine: float):
    """Each vector, scaled to length one and rotated, once for every grid cell near it in every block."""
    turns: dict[int, np.ndarray] = {}
    for batch in batches:
        label, size, ids, copies, vectors = (batch.column(i) for i in range(5))
        rows: list[tuple] = []
        for n in set(size.to_pylist()):
            own = np.nonzero(np.asarray(size) == n)[0]
            points = np.array(vectors.take(pa.array(own)).to_pylist(), np.float64).reshape(-1, n)
            points /= np.abs(points).max(axis=1, keepdims=True)
            points /= np.linalg.norm(points, axis=1, keepdims=True)
            points = points @ turns.setdefault(n, rotation(n))
            for block, share in enumerate(_share(n, cosine)[1]):
                reach = share ** 0.5
                near = points[:, block * BLOCK:(block + 1) * BLOCK][:, :GRID_COORDINATES]
                low, high = _low_cells(near, reach), np.floor((near + reach / 2) / (4 * reach)).astype(np.int64)
                for i, (a, b) in enumerate(zip(low.tolist(), high.tolist())):
                    at = int(own[i])
                    rows += [(label[at].as_py(), n, block, list(cell), ids[at].as_py(), copies[at].as_py(), i)
                             for cell in product(*(range(x, y + 1) for x, y in zip(a, b)))]
                if rows:
                    columns = list(zip(*rows))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(columns[0], label.type), *(pa.array(c) for c in columns[1:3]), pa.array(columns[3], pa.list_(pa.int64())),
                         *(pa.array(c, pa.int64()) for c in columns[4:6]), pa.array(list(points[np.array(columns[6])]), pa.list_(pa.float64()))],
                        names=["label", "size", "block", "cell", "id", "copies", "point"])
                rows = []


def link_cell(key: tuple, table: pa.Table, cosine: float) -> pa.Table:
    """For each linked vector of one cell: how many others it links with, and the first of those it is connected to.

    A pair that meets in several cells or blocks counts only in the first.
    """
    size, block, cell, left, right = key[1].as_py(), key[2].as_py(), np.array(key[3].as_py()), key[4].as_py(), key[5].as_py()
    table = table.combine_chunks()
    ids, copies, part = (np.asarray(table.column(c).combine_chunks()) for c in ("id", "copies", "part"))
    points = table.column("point").combine_chunks().flatten().to_numpy().reshape(-1, size)
    _, shares = _share(size, cosine)
    starts, own = np.arange(0, size, BLOCK), slice(block * BLOCK, (block + 1) * BLOCK)
    near, low = points[:, own], _low_cells(points[:, own][:, :len(cell)], shares[block] ** 0.5)
    length = (near ** 2).sum(axis=1)
    links, labels = np.zeros(len(ids), np.int64), np.arange(len(ids))
    step = max(1, 4 * PAIRS_AT_ONCE // max(1, len(ids)))
    for at in range(0, len(ids), step):
        close = length[at:at + step, None] + length[None, :] - 2 * near[at:at + step] @ near.T <= shares[block] + 1e-9
        first, second = np.nonzero(close)
        first += at
        ordered = first < second if left == right else (part[first] == left) & (part[second] == right)
        first, second = first[ordered], second[ordered]
        for i in range(0, len(first), PAIRS_AT_ONCE):
            a, b = first[i:i + PAIRS_AT_ONCE], second[i:i + PAIRS_AT_ONCE]
            linked = np.einsum("ij,ij->i", points[a], points[b]) >= cosine
            a, b = a[linked], b[linked]
            fits = np.add.reduceat((points[a] - points[b]) ** 2, starts, axis=1) <= shares
            here = (fits.argmax(axis=1) == block) & (np.maximum(low[a], low[b]) == cell).all(axis=1)
            a, b = a[here], b[here]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            labels = merge_links(labels, a, b)
    found = links > 0
    return pa.table({"a": ids[found], "b": ids[labels[found]], "n": links[found]})


def near_vectors(vectors: DataFrame, cosine: float) -> DataFrame:
    """``vec_id, n_links, component_id, kept``: links between vectors of one label with at least this cosine.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest ``vec_id`` reachable, and ``kept`` marks it.  Vectors that are null,
    empty, zero or hold null or non-finite numbers, and rows with a null label or
    ``vec_id``, link with nothing.  Vectors of different lengths never link.
    Repeated rows count as vectors of their own.  Other columns are ignored.
    """
    rows = vectors.select("vec_id", "label", "embedding")
    sound = F.expr("""vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0
        AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))
        AND exists(embedding, x -> x <> 0)""")
    valid = rows.filter(sound)
    classes = checkpointed(valid.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    label_type = rows.schema["label"].dataType.simpleString()
    cells = ["label", "size", "block", "cell"]
    placed = classes.select("label", F.size("embedding").alias("size"), "id", "copies", "embedding").mapInArrow(
        lambda batches: place_vectors(batches, cosine),
        f"label {label_type}, size long, block long, cell array<long>, id long, copies long, point array<double>")
    crowded = placed.groupBy(*cells).count().filter(F.col("count") > MOST_IN_CELL).select(
        *cells, F.ceil(F.col("count") / MOST_IN_CELL).alias("parts"))
    split = (placed.join(crowded, cells, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
             .withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)")))
             .withColumns({"left": F.least("part", "other"), "right": F.greatest("part", "other")}))
    links = checkpointed(split.groupBy(*cells, "left", "right")
                         .applyInArrow(lambda key, table: link_cell(key, table, cosine), "a long, b long, n long"))
    groups, counts = connected_components(links), links.groupBy("a").agg(F.sum("n").alias("n"))
    named = checkpointed(classes.join(counts, classes.id == counts.a, "left").join(groups, classes.id == groups.node, "left")
                         .select("label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                 F.coalesce("component", "id").alias("component_id")))
    linked = valid.join(named, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.filter(F.coalesce(~sound, F.lit(True))).select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
