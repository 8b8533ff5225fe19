"""Near duplicates: documents that share three quarters of their five-word shingles.

One hash function orders all shingles. A document's sketch is the :data:`SKETCH`
shingles that come first in that order, so two sketches hold a random sample of the
union of two sets, and their overlap tells how similar the sets are. Inverted lists
of the retained values bring documents together; every link is confirmed on the full
shingle sets.

No list is expanded into all its pairs:

* Documents with the same shingle set are one class and are compared once.
* Of each sketch only the rarest values are listed, as many as a partner must hit at
  least one of. A passage that many documents quote is no rare value.
* Each class is first compared with one central member of its lists. What that links
  needs no further comparison to find its component.
* What is left over, and could still reach the threshold given how many of its shingles
  no other left-over document has, is compared with everything on its lists. Tasks do
  so for tiles of documents at once and return links that join them, not pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cofollow.llm.components import connected_components
from cofollow.llm.embedding_dedup import smallest_reachable
from cofollow.llm.shingles import linked, shingle_set
from cofollow.llm.storage import stored

PERCENT = 75
SKETCH = 64
#: Least share of a union's sample that linked sets have in common: 0.75 less five standard
#: deviations of a sample of 64. A link is missed once in some three million cases.
SAMPLE_SHARE = 0.48
#: Documents and shingles that a tile of a list holds on average; a longer document is a tile's own.
TILE = 512
TILE_SHINGLES = 1 << 18
COLUMNS = 4096


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, sketches = [], [], []
        for text in batch.column("text"):
            hashes = shingle_set(text.as_py())
            sizes.append(len(hashes))
            digests.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest() if len(hashes) else None)
            # With the sign bit turned, Spark's signed numbers keep the order of the hashes.
            sketches.append((hashes[:SKETCH] ^ np.uint64(1 << 63)).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sizes, pa.int64()),
                pa.array(digests, pa.binary()),
                pa.array(sketches, pa.list_(pa.int64())),
            ],
            ["doc_id", "n_shingles", "digest", "sketch"],
        )


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full shingle sets are similar enough."""
    last, known = None, None
    for batch in batches:
        keep = []
        for left, right in zip(batch.column("a_text"), batch.column("b_text")):
            right = right.as_py()
            if right != last:
                last, known = right, shingle_set(right)
            keep.append(linked(shingle_set(left.as_py()), known, PERCENT))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text.as_py()).view(np.int64) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose texts in ``texts (node, text)`` are near duplicates."""
    left = texts.select(F.col("node").alias("a"), F.col("text").alias("a_text"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("b_text"))
    both = pairs.select("a", "b").join(left, "a").join(right, "b")
    return both.mapInArrow(_confirm, "a long, b long")


def _listed(classes: DataFrame) -> DataFrame:
    """``(node, value, n_shingles, shared)``: the rare end of each sketch, by rising frequency.

    A partner holds at least ``need`` values of the sketch, so it holds one of the
    ``size - need + 1`` rarest. Values that no other class has fill the first places.
    """
    values = classes.select("node", "n_shingles", F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("frequency")).where("frequency > 1")
    size = F.least("n_shingles", F.lit(SKETCH))
    full = F.col("n_shingles") * 4 <= 3 * SKETCH
    need = F.when(full, F.ceil(F.col("n_shingles") * PERCENT / 100)).otherwise(
        F.ceil(F.lit(SAMPLE_SHARE * SKETCH))
    )
    own = Window.partitionBy("node")
    found = values.join(common, "value").withColumn("shared", F.count("*").over(own))
    found = found.withColumn("place", F.row_number().over(own.orderBy("frequency", "value")))
    found = found.where((F.col("shared") >= need) & (F.col("place") <= F.col("shared") - need + 1))
    return found.select("node", "value", "n_shingles", (F.col("shared") / size).alias("shared"))


def _likely(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs whose sketches, as a sample of the union of their sets, overlap enough."""
    for side in "ab":
        pairs = pairs.join(classes.select(F.col("node").alias(side), F.col("sketch").alias(f"{side}_sketch")), side)
    union = F.slice(F.array_sort(F.array_union("a_sketch", "b_sketch")), 1, SKETCH)
    both = F.array_intersect(union, F.array_intersect("a_sketch", "b_sketch"))
    return pairs.where(F.size(both) >= SAMPLE_SHARE * F.size(union)).select("a", "b")


def shared_counts(sets: list[np.ndarray], one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """How many shingles each set of ``one`` shares with each of ``two``, both being places in ``sets``.

    A set compared with itself only counts shingles that others have too. Sets are multiplied as zeros and ones, some thousand shingles at a time.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    met = times > 1
    owner, column = owner[met[column]], (np.cumsum(met) - 1)[column[met[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(one), len(two)))
    for first in range(0, int(met.sum()), COLUMNS):
        part = slice(*np.searchsorted(column, (first, first + COLUMNS)))
        matrix = np.zeros((len(sets), COLUMNS), np.float32)
        matrix[owner[part], column[part] - first] = 1
        total += matrix[one] @ matrix[two].T
    return total


def _compare(table: pa.Table) -> pa.Table:
    """Documents of two tiles with links to other components, and the first document these lead to."""
    table = table.combine_chunks().sort_by("node")
    node, tile, component = (table.column(c).to_numpy() for c in ("node", "tile", "component"))
    sets = [x.values.to_numpy() for x in table.column("shingles")]
    one, two = (np.flatnonzero(tile == table.column(side)[0].as_py()) for side in ("first", "second"))
    if not len(one) or not len(two):
        return pa.table({"a": node[:0], "b": node[:0]})
    both = shared_counts(sets, one, two)
    size = np.array([len(s) for s in sets])
    similar = (both > 0) & (100 * both >= PERCENT * (size[one][:, None] + size[two] - both))
    i, j = np.nonzero(similar & (component[one][:, None] != component[two]))
    root = smallest_reachable(len(node), one[i], two[j])
    found = np.flatnonzero(root != np.arange(len(node)))
    return pa.table({"a": node[found], "b": node[root[found]]})


def _mixed(lists: DataFrame) -> DataFrame:
    """The rows of ``lists`` on values that documents of different components have."""
    ends = lists.groupBy("value").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    return lists.join(ends.where("least <> most").select("value"), "value")


def _left_over_links(lists: DataFrame, links: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between components, found by comparing all that share a listed value, tile by tile.

    A list is dealt into tiles of bounded size, and a task takes two of them. It returns a row
    for each document with a link, never the pairs. Lists with the same documents are one.
    """
    labels = connected_components(links)
    placed = lists.join(labels, "node", "left").select(
        "node", "value", "n_shingles", F.coalesce("component", "node").alias("component")
    )
    open_lists = stored(_mixed(placed), "open_lists")
    nodes = open_lists.select("node").distinct()
    sets = texts.join(nodes, "node", "left_semi").select("node", "text")
    sets = stored(sets.mapInArrow(_shingle_sets, "node long, shingles array<long>"), "open_sets")
    alone = sets.select("node", F.explode("shingles").alias("value")).groupBy("value")
    alone = alone.agg(F.min("node").alias("node"), F.count("*").alias("n")).where("n = 1")
    alone = alone.groupBy("node").agg(F.count("*").alias("alone"))
    # Shingles that no other open document has are outside any overlap and inside every union.
    able = open_lists.join(alone, "node", "left").withColumn("alone", F.coalesce("alone", F.lit(0)))
    able = able.where(100 * (F.col("n_shingles") - F.col("alone")) >= PERCENT * F.col("n_shingles"))
    able = stored(_mixed(able.select("value", "node", "component", "n_shingles")), "left_over")

    tiles = F.ceil(F.greatest(F.count("*") / TILE, F.sum("n_shingles") / TILE_SHINGLES)).cast("int").alias("tiles")
    members = [F.bit_xor(F.xxhash64("node", F.lit(i))).alias(f"members_{i}") for i in range(2)]
    different = able.groupBy("value").agg(tiles, *members).groupBy("members_0", "members_1", "tiles")
    dealt = able.join(different.agg(F.min("value").alias("value")).select("value", "tiles"), "value")
    dealt = dealt.withColumn("tile", F.pmod(F.xxhash64("node"), "tiles").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    first, second = F.least("tile", "other").alias("first"), F.greatest("tile", "other").alias("second")
    dealt = dealt.select("value", first, second, "tile", "node", "component").join(sets, "node")
    return dealt.groupBy("value", "first", "second").applyInArrow(_compare, "a long, b long")


def near_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs (doc_id, text)``: its component of near duplicates.

    Returns ``doc_id, n_shingles, component_id, kept``. ``component_id`` is the smallest
    ``doc_id`` reachable over links, the document's own included. Texts without words
    (null, empty, white space) have no shingles and no links. Rows without ``doc_id`` are
    left out, as nothing could name them; repeated rows each get their row. Other
    columns are ignored, and an empty table gives an empty result.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signatures = stored(
        texts.mapInArrow(_signatures, "doc_id long, n_shingles long, digest binary, sketch array<long>"), "signatures"
    )
    classes = signatures.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("node"))
    firsts = signatures.join(classes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    firsts = firsts.dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("node"), "n_shingles", "sketch")
    lists = stored(_listed(firsts), "inverted_lists")

    centre = F.max_by("node", F.struct("shared", -F.col("node"))).alias("centre")
    centres = lists.groupBy("value").agg(centre, F.max(F.struct("shared", -F.col("node"))).alias("rank"))
    offers = lists.join(centres, "value").where("node <> centre")
    nearest = offers.groupBy("node").agg(F.max_by("centre", "rank").alias("centre"))
    listed = lists.select(F.col("node").alias("doc_id")).distinct()
    candidates = texts.join(listed, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    candidates = stored(candidates.select(F.col("doc_id").alias("node"), "text"), "candidates")
    near = _likely(nearest.select(F.col("node").alias("a"), F.col("centre").alias("b")), firsts)
    links = stored(confirmed(near, candidates), "near_links")
    more = stored(_left_over_links(lists, links, candidates), "near_links")
    components = connected_components(links.unionAll(more))

    grouped = classes.join(components, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    result = signatures.select("doc_id", "n_shingles", "digest").join(grouped, "digest", "left")
    component = F.coalesce("component_id", "doc_id")
    return result.select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document left of each component of near duplicates, all columns kept.

    Documents without words and rows without ``doc_id`` stay. Different texts that share a
    ``doc_id`` are documents of their own; rows with the same ``doc_id`` and text stay or go together.
    """
    own = F.xxhash64("doc_id", "text")
    ids = docs.where("doc_id is not null").select("doc_id", own.alias("own")).groupBy("doc_id")
    shared = ids.agg(F.min("own").alias("least"), F.max("own").alias("most")).where("least <> most")
    shared = stored(shared.select("doc_id", F.lit(True).alias("shared")), "shared_ids")
    rows = docs.select("doc_id", "text", F.struct("*").alias("row")).join(shared, "doc_id", "left")
    rows = rows.select(F.when(F.col("shared"), own).otherwise(F.col("doc_id")).alias("doc_id"), "text", "row")
    dropped = near_groups(rows).where("not kept").select("doc_id")
    return rows.join(dropped, "doc_id", "left_anti").select("row.*")
