"""Removing lines that nearly repeat an earlier line of the corpus.

A line is the set of its five-word shingles, its tokens. The join finds every pair of
sets with a Jaccard similarity of three quarters, exactly:

* All lines order their tokens alike, the rarest first, by counts over the whole corpus
  that are kept in a table of fixed size. Similar sets then share one of their first tokens,
  so only that prefix is listed.
* Two lines that meet on a token are compared only if their sizes, and what stands behind
  the token in either, still allow the threshold.
* Their full token sets are then compared.

Equal sets are one class, and a class is first compared with the earliest line that it
meets. Only classes that this leaves in doubt meet all earlier ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cofollow.llm.bitmaps import frequent_keys, marked
from cofollow.llm.rolling import mix
from cofollow.llm.shingles import by_line, line_sets, line_shingles, slices
from cofollow.llm.storage import stored

PERCENT = 75
COUNTERS = 1 << 18
#: Counters that travel in one row.
BLOCK = 1 << 12


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for part in slices(texts):
            tokens = line_shingles(texts[part])[1]
            counts += np.bincount((tokens % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
    yield _blocks(counts)


def _blocks(counts: np.ndarray) -> pa.RecordBatch:
    rows = pa.ListArray.from_arrays(pa.array(np.arange(0, COUNTERS + 1, BLOCK), pa.int32()), pa.array(counts))
    return pa.RecordBatch.from_arrays([pa.array(np.arange(COUNTERS // BLOCK)), rows], ["block", "counts"])


def _sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts")):
            sums[block] = sums.get(block, 0) + counts.values.to_numpy()
    for block, total in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([total], pa.list_(pa.int64()))], ["block", "counts"])


def token_classes(docs: DataFrame) -> np.ndarray:
    """How frequent the tokens of each counter are in ``docs``: 0 to 255, eight classes to a doubling."""
    schema = "block long, counts array<long>"
    sums = docs.select("text").mapInArrow(_count, schema).repartition("block").mapInArrow(_sum, schema)
    counts = np.zeros((COUNTERS // BLOCK, BLOCK), np.int64)
    for block, total in sums.collect():
        counts[block] = total
    return np.minimum(8 * np.log2(counts.ravel() + 1), 255).astype(np.uint8)


def prefix_size(size: np.ndarray) -> np.ndarray:
    """How many first tokens of sets of ``size`` tokens must hold one of any similar set's."""
    return size - -(-PERCENT * size // 100) + 1


def _describe(texts: list[str], classes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every line of ``texts`` that has words: text, line, two sums over its set, size, prefix ends and prefixes."""
    line, tokens = line_shingles(texts)
    # With its class in front, a token sorts by rarity.
    ranks = classes[tokens % np.uint64(COUNTERS)].astype(np.uint64) << np.uint64(56)
    line, tokens = line_sets(line, ranks | tokens >> np.uint64(8))
    numbers, starts, sizes = np.unique(line, return_index=True, return_counts=True)
    sums = [np.add.reduceat(mix(tokens ^ np.uint64(salt)), starts) if len(starts) else tokens for salt in (1, 2)]
    prefixes = prefix_size(sizes)
    first = tokens[np.arange(len(tokens)) - np.repeat(starts, sizes) < np.repeat(prefixes, sizes)]
    begins = np.concatenate([[0], np.cumsum([text.count("\n") + 1 for text in texts])])
    text = np.searchsorted(begins, numbers, side="right") - 1
    return text, numbers - begins[text], *(s.view(np.int64) for s in sums), sizes, np.cumsum(prefixes), first.view(np.int64)


def _similar(left: list[str], right: list[str]) -> np.ndarray:
    """Whether each line of ``left`` is similar to the one at its place in ``right``."""
    sets = [line_sets(*line_shingles(lines)) for lines in (left, right)]
    line, tokens = by_line(*(np.concatenate(parts) for parts in zip(*sets)))
    twice = (line[1:] == line[:-1]) & (tokens[1:] == tokens[:-1])
    both = np.bincount(line[1:][twice], minlength=len(left))
    return (both > 0) & (100 * both >= PERCENT * (np.bincount(line, minlength=len(left)) - both))


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = batch.column("text").to_pylist(), batch.column("early_text").to_pylist()
        for part in slices(left):
            keep = pa.array(_similar(left[part], right[part]))
            yield batch.select(["late"]).slice(part.start, part.stop - part.start).filter(keep)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, text, lines in zip(*(batch.column(c) for c in ("doc_id", "text", "lines"))):
            parts, lines = text.as_py().split("\n"), lines.as_py()
            ids = pa.array([doc_id.as_py()] * len(lines), pa.int64())
            columns = [ids, pa.array(lines, pa.int64()), pa.array([parts[i] for i in lines])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "line", "text"])


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``late`` lines of ``pairs (late, early)`` that are similar to their ``early`` one."""
    early = texts.select(F.col("place").alias("early"), F.col("text").alias("early_text"))
    both = pairs.join(texts.withColumnRenamed("place", "late"), "late").join(early, "early")
    return both.mapInArrow(_confirm, "late struct<doc_id:long,line:long>").distinct()


def _may_match() -> Column:
    """Length and positional filter for two lines, ``a`` and ``b``, that meet on a token.

    Of the tokens that similar lines share, the first is in both prefixes, and all others stand
    behind it. So it is enough to keep a pair where the rest of the shorter part still suffices.
    """
    most = F.least(F.col("a.size") - F.col("a.position"), F.col("b.size") - F.col("b.position"))
    return 100 * most >= PERCENT * (F.col("a.size") + F.col("b.size") - most)


def surviving_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, line)`` of every line with words that no earlier line of ``docs`` resembles."""
    frequency = docs.sparkSession.sparkContext.broadcast(token_classes(docs))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in slices(texts):
                text, line, *sums, size, ends, tokens = _describe(texts[part], frequency.value)
                ids = batch.column("doc_id").take(pa.array(text + part.start))
                prefixes = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(tokens))
                columns = [ids, *map(pa.array, (line, *sums, size)), prefixes]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "line", "sum", "other_sum", "size", "tokens"])

    lines = docs.mapInArrow(describe, "doc_id long, line long, sum long, other_sum long, size long, tokens array<long>")
    classes = lines.groupBy("sum", "other_sum").agg(F.min(F.struct("doc_id", "line", "size", "tokens")).alias("first"))
    classes = stored(classes.select(F.struct("first.doc_id", "first.line").alias("place"), "first.size", "first.tokens"), "lines")
    # A set of one token is similar to no other set.
    several = classes.where("size > 1")
    met = frequent_keys(several.select(F.explode("tokens").alias("key"), F.lit(1).alias("n")), 2)
    met = docs.sparkSession.sparkContext.broadcast(met)

    def list_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens")
            lengths = tokens.value_lengths().to_numpy()
            row, keys = np.repeat(np.arange(len(lengths)), lengths), tokens.flatten().to_numpy()
            position = np.arange(len(keys)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            stays = np.flatnonzero(marked(met.value, keys))
            lines = batch.select(["place", "size"]).take(pa.array(row[stays]))
            columns = [*lines.columns, pa.array(position[stays]), pa.array(keys[stays])]
            yield pa.RecordBatch.from_arrays(columns, ["place", "size", "position", "token"])

    listed = several.mapInArrow(list_tokens, "place struct<doc_id:long,line:long>, size long, position long, token long")
    listed = stored(listed, "likely_tokens")
    shared = listed.groupBy("token").agg(F.count("*").alias("n")).where("n > 1").select("token")
    lists = stored(listed.join(shared, "token"), "line_lists")

    wanted = lists.select("place.doc_id", "place.line").distinct().groupBy("doc_id").agg(F.collect_list("line").alias("lines"))
    texts = docs.join(wanted.hint("shuffle_hash"), "doc_id").mapInArrow(_cut, "doc_id long, line long, text string")
    texts = stored(texts.select(F.struct("doc_id", "line").alias("place"), "text"), "line_texts")

    firsts = lists.groupBy("token").agg(F.min("place").alias("early"))
    offers = lists.join(firsts, "token").where("early < place").groupBy(F.col("place").alias("late")).agg(F.min("early").alias("early"))
    found = stored(_confirmed(offers, texts), "similar_lines")
    open_lists = lists.join(found.withColumnRenamed("late", "place"), "place", "left_anti").alias("a")
    pairs = open_lists.join(lists.alias("b"), (F.col("a.token") == F.col("b.token")) & (F.col("b.place") < F.col("a.place")) & _may_match())
    pairs = pairs.select(F.col("a.place").alias("late"), F.col("b.place").alias("early")).distinct()
    found = found.unionAll(stored(_confirmed(pairs, texts), "similar_lines"))
    return classes.join(found.withColumnRenamed("late", "place"), "place", "left_anti").select("place.*")


def remove_similar_lines(docs: DataFrame) -> DataFrame:
    """``docs (doc_id, text)`` without the lines that resemble an earlier one.

    Returns ``doc_id, n_lines, n_removed, text``. Earlier means in a document with a smaller
    ``doc_id``, or further up in the same one; a line also goes if the line it resembles goes
    itself. Lines of fewer than five words only resemble lines of the same words, A to Z in either
    case. Lines without words stay, and so do null texts, which have no lines, and rows without
    ``doc_id``. ``doc_id`` must be unique. Other columns are ignored, and an empty table gives an
    empty result.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    kept = surviving_lines(rows.where("doc_id is not null and text is not null"))
    kept = kept.groupBy("doc_id").agg(F.collect_list("line").alias("kept"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, kept in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("kept")):
                lines, stay = [] if text.as_py() is None else text.as_py().split("\n"), set(kept.as_py() or ())
                left = [x for i, x in enumerate(lines) if doc_id is None or i in stay or not x.strip(" \t\n\r\x0b\x0c")]
                out.append((len(lines), len(lines) - len(left), None if text.as_py() is None else "\n".join(left)))
            types = (pa.int64(), pa.int64(), pa.string())
            columns = [pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 3, types)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_lines", "n_removed", "text"])

    joined = rows.join(kept.hint("shuffle_hash"), "doc_id", "left")
    return joined.mapInArrow(remove, "doc_id long, n_lines long, n_removed long, text string")
