"""Ranked lexical search by exact inner products over ball trees.

A document is a sparse vector with one number for each term of the items it holds, and the
score of an item is the sum of those numbers over its terms. Each task groups its documents
into balls: a centre, a radius, and how far the ball reaches along each term. No document of a
ball can score more than the centre does plus what the radius allows, so balls are opened from
the most promising one on, until none left can reach the best documents found. Bounds are
rounded up; the documents of an open leaf are scored in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush, heapreplace
from math import floor, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cofollow.llm.storage import stored

TOP = 20
LEAF = 64
#: Characters of items that are searched for at once. What tasks receive is bounded by it.
ITEM_CHARS = 1 << 20

_FOLD = bytes(
    32 if c < 128 and not chr(c).isalnum() else c + 32 if ord("A") <= c <= ord("Z") else c for c in range(256)
)


def terms(text: str | bytes | None) -> list[bytes]:
    """The terms of a text: runs of ASCII digits and letters and all other characters beyond ASCII."""
    data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else text or b""
    return data.translate(_FOLD).split()


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each of ``starts`` on, as many as ``sizes`` says."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class Ball:
    """Documents that lie together, halved until few are left."""

    def __init__(self, docs: np.ndarray, row: np.ndarray, term: np.ndarray, value: np.ndarray):
        """``value`` at ``term`` of document ``docs[row]``, for all terms that the documents hold."""
        order = np.argsort(term, kind="stable")
        row, term, value = row[order], term[order], value[order]
        first = np.flatnonzero(np.concatenate([[True], term[1:] != term[:-1]]))
        self.terms, self.bounds = term[first], np.append(first, len(term))
        code = np.repeat(np.arange(len(first)), np.diff(self.bounds))
        self.centre = np.add.reduceat(value, first) / len(docs)
        self.reach = np.maximum.reduceat(value, first) - self.centre
        real = value.astype(float)
        norm, middle = np.bincount(row, real * real, len(docs)), float(self.centre @ self.centre)

        def distance(point: np.ndarray, square: float) -> np.ndarray:
            return np.maximum(norm - 2 * np.bincount(row, real * point[code], len(docs)) + square, 0)

        away = distance(self.centre, middle)
        # What rounding can hide is added to the radius.
        self.radius = sqrt(away.max() + 1e-9 * (norm.max() + middle))
        self.halves: tuple[Ball, ...] = ()
        if len(docs) <= LEAF:
            self.docs, self.row, self.value = docs, row, value
            return
        one = self._distance_to(int(away.argmax()), row, code, real, norm, distance)
        other = self._distance_to(int(one.argmax()), row, code, real, norm, distance)
        place = np.empty(len(docs), np.int64)
        place[np.argsort(one - other, kind="stable")] = np.arange(len(docs))
        half = len(docs) // 2
        halves = []
        for chosen in (place < half, place >= half):
            inside = chosen[row]
            halves.append(Ball(docs[chosen], (np.cumsum(chosen) - 1)[row[inside]], term[inside], value[inside]))
        self.halves = tuple(halves)

    def _distance_to(self, doc, row, code, real, norm, distance) -> np.ndarray:
        point = np.zeros(len(self.terms))
        own = row == doc
        point[code[own]] = real[own]
        return distance(point, norm[doc])

    def match(self, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the sorted ``term`` occur here, and where."""
        at = np.minimum(np.searchsorted(self.terms, term), len(self.terms) - 1)
        found = self.terms[at] == term
        return found, at[found]

    def bound(self, term: np.ndarray, times: np.ndarray, length: float) -> float:
        """No document here scores more for an item with ``times`` of each ``term``."""
        found, at = self.match(term)
        times = times[found]
        spread = min(length * self.radius, float(times @ self.reach[at]))
        return (float(times @ self.centre[at]) + spread) * (1 + 1e-9) + 1

    def scores(self, term: np.ndarray, times: np.ndarray) -> np.ndarray:
        """The exact scores of a leaf's documents."""
        found, at = self.match(term)
        sizes = self.bounds[at + 1] - self.bounds[at]
        entries = _ranges(self.bounds[at], sizes)
        total = np.zeros(len(self.docs), np.int64)
        np.add.at(total, self.row[entries], self.value[entries] * np.repeat(times[found], sizes))
        return total


def search(tree: Ball, term: np.ndarray, times: np.ndarray, best: list[tuple[int, int]], top: int) -> None:
    """Take up the documents of ``tree`` into ``best``, a heap of at most ``top`` pairs (score, -doc_id)."""
    length = sqrt(float(times @ times))
    turn = 0
    balls = [(-tree.bound(term, times, length), turn, tree)]
    while balls:
        bound, _, ball = heappop(balls)
        if len(best) == top and -bound < best[0][0]:
            return
        for half in ball.halves:
            turn += 1
            heappush(balls, (-half.bound(term, times, length), turn, half))
        if not ball.halves:
            scores = ball.scores(term, times)
            good = np.flatnonzero(scores >= (best[0][0] if len(best) == top else 1))
            for score, doc_id in zip(scores[good].tolist(), ball.docs[good].tolist()):
                if len(best) < top:
                    heappush(best, (score, -doc_id))
                elif (score, -doc_id) > best[0]:
                    heapreplace(best, (score, -doc_id))


def _item_blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """The distinct rows of ``items``, some at a time."""
    block, size = [], 0
    for item_id, text in items.select("item_id", "text").distinct().toLocalIterator():
        block.append((item_id, terms(text)))
        size += len(text or "")
        if size >= ITEM_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _vectors(spark: SparkSession, docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, times`` of every document with terms: how many, and which of ``vocabulary`` how often."""
    shared = spark.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            sizes, ends, found, times = [], [0], [], []
            for text in batch.column("text").cast(pa.binary()):
                words = terms(text.as_py())
                ids, n = np.unique([known[w] for w in words if w in known] or np.zeros(0, np.int32), return_counts=True)
                sizes.append(len(words))
                ends.append(ends[-1] + len(ids))
                found.append(ids.astype(np.int32))
                times.append(n.astype(np.int32))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(x))) for x in (found, times) if x]
            if lists:
                columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "times"])

    return docs.mapInArrow(count, "doc_id long, n long, terms array<int>, times array<int>").where("n > 0")


def _search_block(spark: SparkSession, docs: DataFrame, block: list[tuple], top: int) -> DataFrame:
    """``place, doc_id, score``: for each item of ``block``, the best documents of every partition."""
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*(words for _, words in block))))}
    vectors = stored(_vectors(spark, docs, vocabulary), "term_vectors")
    n_docs, n_terms = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weight = np.zeros(len(vocabulary) + 1, np.int64)
    for term, df in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weight[term] = floor(1000 * log((2 * n_docs + 2) / (2 * df + 1)))
    items = [np.unique([vocabulary[w] for w in words] or np.zeros(0, np.int64), return_counts=True) for _, words in block]
    shared = spark.sparkContext.broadcast((weight, items))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, items = shared.value
        best: list[list[tuple[int, int]]] = [[] for _ in items]
        for batch in batches:
            lists = batch.column("terms")
            term, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy().astype(np.int64)
            row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            length = 75 + 25 * batch.column("n").to_numpy() * n_docs // n_terms
            value = weight[term] * (1_000_000_000 * times // (1000 * times + 12 * length[row]))
            held = value > 0
            if not held.any():
                continue
            rows, row = np.unique(row[held], return_inverse=True)
            tree = Ball(batch.column("doc_id").to_numpy()[rows], row, term[held], value[held])
            for (wanted, n), found in zip(items, best):
                if len(wanted):
                    search(tree, wanted, n, found, top)
        rows = [(place, -doc, score) for place, found in enumerate(best) for score, doc in found]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["place", "doc_id", "score"])

    return vectors.mapInArrow(find, "place long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` highest-scoring documents of ``docs (doc_id, text)`` for each row of ``items (item_id, text)``.

    Returns ``item_id, rank, doc_id, score``. A document's score sums, over the item's terms, how rare
    the term is times how much of the document it makes up; repeated terms of an item count again.
    Only scores above 0 are returned, and equal ones are ranked by ``doc_id``.

    Null and empty texts have no terms; such items find nothing. Repeated documents are ranked one after
    the other, and rows without ``doc_id`` are left out. Items equal in both columns are searched for
    once; different texts under one ``item_id`` are each ranked on their own. Other columns are ignored, and
    empty tables give an empty result.
    """
    spark = docs.sparkSession
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    kind = items.schema["item_id"].dataType.simpleString()
    schema = f"item_id {kind}, rank int, doc_id long, score long"
    results = []
    for block in _item_blocks(items):
        found = _search_block(spark, rows, block, top)
        order = Window.partitionBy("place").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(block)], f"place long, item_id {kind}")
        results.append(stored(ranked.join(names, "place").select("item_id", "rank", "doc_id", "score"), "ranked"))
    if not results:
        return spark.createDataFrame([], schema)
    whole = results[0]
    for part in results[1:]:
        whole = whole.unionAll(part)
    return whole


#: The same result in DuckDB's SQL, over views ``documents`` and ``benchmark``.
RANK_DOCUMENTS_SQL = r"""WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9\x{80}-\x{10FFFF}]+')) AS term
  FROM documents),
tf AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
size AS (SELECT doc_id, count(*) AS n FROM words GROUP BY 1),
total AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM size),
weight AS (SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM tf, total GROUP BY term, docs),
wanted AS (
  SELECT item_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9\x{80}-\x{10FFFF}]+')) AS term
  FROM benchmark),
scores AS (
  SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * docs) // terms))))::BIGINT AS score
  FROM wanted JOIN tf USING (term) JOIN weight USING (term) JOIN size USING (doc_id), total GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank FROM scores WHERE score > 0)
SELECT item_id, rank, doc_id, score FROM ranked WHERE rank <= 20"""
