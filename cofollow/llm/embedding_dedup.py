"""Near-duplicate vectors: pairs of equal label whose cosine reaches a threshold.

Vectors are turned so that the directions with most of their length come first. Two
vectors' leading products are summed first; what the rest can still add is at most the
product of the lengths of what is left of them. Pairs that cannot reach the threshold any
more are given up, most of them after a quarter of the dimensions.

Equal vectors are one class and compared once. Classes of a label are dealt into tiles of
about :data:`TILE`, and each pair of tiles is one task's work. A task answers with one row
for each class it has seen, never with pairs: how many vectors it is linked to, and the
smallest class that it reaches inside the two tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofollow.llm.components import connected_components
from cofollow.llm.storage import stored

TILE = 2048
#: Rounding that a rotated product may be off by; such close cases are computed again plainly.
SLACK = 1e-9


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """The vectors as rows of length one, in double precision."""
    rows = np.stack([np.asarray(v.values.to_numpy(zero_copy_only=False), np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each number of dimensions, its axes as columns, the one with most length first.

    Sums of products are gathered by Spark; only one matrix for each number of
    dimensions, whatever the number of vectors, reaches the driver.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column("embedding")])
            for size in np.unique(sizes):
                rows = unit_rows(batch.column("embedding").filter(pa.array(sizes == size)))
                sums[size] = sums.get(size, 0) + rows.T @ rows
        for size, total in sums.items():
            cells = size * size
            columns = [pa.array(np.full(cells, size, np.int32)), pa.array(np.arange(cells)), pa.array(total.ravel())]
            yield pa.RecordBatch.from_arrays(columns, ["size", "cell", "total"])

    cells = vectors.select("embedding").mapInArrow(products, "size int, cell long, total double")
    matrices: dict[int, np.ndarray] = {}
    for size, cell, total in cells.groupBy("size", "cell").agg(F.sum("total")).collect():
        matrices.setdefault(size, np.zeros(size * size))[cell] = total
    return {size: np.linalg.eigh(m.reshape(size, size))[1][:, ::-1] for size, m in matrices.items()}


def linked_pairs(left: np.ndarray, right: np.ndarray, axes: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of ``left`` and ``right`` of every pair with a cosine of ``least`` or more."""
    a, b = left @ axes, right @ axes
    size = a.shape[1]
    total = np.zeros((len(a), len(b)))
    done = 0
    while done < size:
        step = min(size, max(8, done + size // 4))
        total += a[:, done:step] @ b[:, done:step].T
        rest = np.outer(np.linalg.norm(a[:, step:], axis=1), np.linalg.norm(b[:, step:], axis=1))
        open_pairs = total + rest >= least - SLACK
        done = step
        if np.count_nonzero(open_pairs) * 16 < open_pairs.size:
            break
    i, j = np.nonzero(open_pairs)
    found = total[i, j]
    for at in range(0, len(i), 1 << 16) if done < size else ():
        part = slice(at, at + (1 << 16))
        found[part] += np.einsum("nd,nd->n", a[i[part], done:], b[j[part], done:])
    close = np.flatnonzero(np.abs(found - least) <= SLACK)
    found[close] = np.einsum("nd,nd->n", left[i[close]], right[j[close]])
    keep = found >= least
    return i[keep], j[keep]


def smallest_reachable(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``size`` numbers, the smallest one that the links ``i - j`` lead to."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def vector_groups(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """One row per row of ``vectors (vec_id, embedding, label)``.

    Returns ``vec_id, n_links, component_id, kept``: how many other vectors of its label have
    a cosine of ``least`` or more with it, and the smallest ``vec_id`` reachable over such
    links. Vectors without label, null, empty or all zero, with null or non-finite components
    or without ``vec_id`` link with nothing, and so do vectors of different lengths.
    Repeated rows are linked like any equal vectors. Other columns are ignored, and an
    empty table gives an empty result.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where("vec_id is not null and label is not null").where(finite & F.exists("embedding", lambda x: x != 0))
    classes = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    classes = stored(classes.withColumn("size", F.size("embedding")), "vector_classes")
    axes = vectors.sparkSession.sparkContext.broadcast(principal_axes(classes))

    labels = classes.groupBy("label", "size").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    dealt = classes.join(labels, ["label", "size"]).withColumn("tile", F.pmod(F.xxhash64("node"), "tiles").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    dealt = dealt.withColumn("other", other).select(
        "label", "size", F.least("tile", "other").alias("first"), F.greatest("tile", "other").alias("second"), "tile", "node", "copies", "embedding"
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("node")
        tile, node, copies = (table.column(c).to_numpy() for c in ("tile", "node", "copies"))
        rows = unit_rows(table.column("embedding").combine_chunks())
        one, two = np.flatnonzero(tile == table.column("first")[0].as_py()), np.flatnonzero(tile == table.column("second")[0].as_py())
        i, j = linked_pairs(rows[one], rows[two], axes.value[rows.shape[1]], least)
        i, j = one[i], two[j]
        if tile.min() == tile.max():
            i, j = i[i < j], j[i < j]
        links = np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))
        found = np.flatnonzero(links)
        root = node[smallest_reachable(len(node), i, j)]
        return pa.table({"a": node[found], "b": root[found], "links": links[found].astype(np.int64)})

    answers = dealt.groupBy("label", "size", "first", "second").applyInArrow(compare, "a long, b long, links long")
    answers = stored(answers, "vector_links")
    counts = answers.groupBy("a").agg(F.sum("links").alias("links"))
    components = connected_components(answers)
    found = classes.join(counts, F.col("node") == F.col("a"), "left").join(components, "node", "left")
    found = found.select(
        "label",
        "embedding",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    linked = usable.join(found, ["label", "embedding"]).select("vec_id", "n_links", "component_id").distinct()
    component = F.coalesce("component_id", "vec_id")
    return rows.join(linked, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
