"""Removing passages that stand elsewhere in the corpus, byte for byte.

Every window of :data:`WIDTH` bytes is known by the smallest hash of the short strings in
it. Equal windows have equal ones, so a window can only stand elsewhere if its smallest hash
does. Neighbouring windows with the same smallest hash at the same place form a context, a row of
some seventy windows:

* A context that stands elsewhere as a whole is settled by counting its hash.
* Contexts that share their smallest hash but are not equal meet in a suffix array, which
  tells window by window what they share. These are the edges of passages and of edits.
* Where more than :data:`GROUP` different contexts meet, say at the edge of a passage that
  millions of documents quote, ranges of their windows are counted instead, which needs no
  task to hold them together. A range is settled if it stands elsewhere as a whole, or if the
  bytes that all its windows have in common do not; only a range in doubt is cut further.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofollow.llm.bpe import blocks
from cofollow.llm.rolling import RangeHash
from cofollow.llm.storage import stored
from cofollow.llm.suffix_array import repeated_windows

WIDTH = 200
ANCHOR = 64
GROUP = 512
#: More than the windows of one context, which all hold the same short string.
RUN = 256
#: How many parts a range of windows in doubt is cut into.
PARTS = 4


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The contexts of every text: first window, number of windows, anchor and hash."""
    for batch in batches:
        ids, at = batch.column("doc_id").to_numpy(zero_copy_only=False), 0
        for block in blocks((x.as_py() or "" for x in batch.column("text")), 1 << 20):
            texts = [text.encode() for text in block]
            own, at = ids[at : at + len(block)], at + len(block)
            ends = np.cumsum([len(t) for t in texts])
            if ends[-1] < WIDTH:
                continue
            hashes = RangeHash(np.frombuffer(b"".join(texts), np.uint8))
            short = hashes.windows(ANCHOR)
            least = sliding_minimum(short, WIDTH - ANCHOR + 1)
            # Windows that reach into the next text do not count.
            text = np.searchsorted(ends, np.arange(len(least)), side="right")
            inside = (np.arange(len(least)) + WIDTH <= ends[text]).astype(np.int64)
            new = np.ones(len(least), bool)
            new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
            # Where a text repeats itself, each place of the smallest hash has windows of its own.
            new[1:] |= short[: len(least) - 1] == least[:-1]
            first = np.flatnonzero(new)
            windows = np.add.reduceat(inside, first)
            first, windows = first[windows > 0], windows[windows > 0]
            columns = [
                pa.array(own[text[first]], pa.int64()),
                pa.array(first - np.append(0, ends)[text[first]]),
                pa.array(windows),
                pa.array(least[first].view(np.int64)),
                pa.array(hashes.of(first, first + windows + WIDTH - 1).view(np.int64)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "windows", "anchor", "context"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each document's open contexts."""
    for batch in batches:
        for doc_id, text, parts in zip(*(batch.column(c) for c in ("doc_id", "text", "parts"))):
            data = text.as_py().encode()
            rows = [(p["anchor"], p["copies"], p["start"], p["many"], data[p["start"] : p["start"] + p["windows"] + WIDTH - 1]) for p in parts.as_py()]
            types = (pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary())
            columns = [pa.array([doc_id.as_py()] * len(rows), pa.int64()), *(pa.array(c, t) for c, t in zip(zip(*rows), types))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "anchor", "copies", "start", "many", "bytes"])


SPAN = "doc_id long, start long, stop long"


def _spans(rows: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
    """The removed stretches of contexts, given which of their windows are repeated."""
    ids, starts, stops = [], [], []
    for doc_id, start, mask in rows:
        change = np.flatnonzero(np.diff(mask.astype(np.int8), prepend=0, append=0))
        ids += [doc_id] * (len(change) // 2)
        starts += (start + change[::2]).tolist()
        stops += (start + change[1::2] + WIDTH - 1).tolist()
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (ids, starts, stops)], ["doc_id", "start", "stop"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find what the contexts of each anchor share; the rows of an anchor follow each other."""

    def settle(groups: list[list[tuple]]) -> pa.RecordBatch:
        masks = repeated_windows([[row[4] for row in group] for group in groups], WIDTH)
        return _spans([(r[1], r[3], m) for g, found in zip(groups, masks) for r, m in zip(g, found) if r[2] == 1])

    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "doc_id", "copies", "start", "bytes"))))
    held, size = [], 0
    for _, group in groupby(rows, key=lambda row: row[0]):
        held.append(list(group))
        size += sum(len(row[4]) for row in held[-1])
        if size >= 1 << 21:
            yield settle(held)
            held, size = [], 0
    if held:
        yield settle(held)


def _reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add how far before its anchor each context starts."""
    for batch in batches:
        reach = []
        for anchor, data in zip(batch.column("anchor").to_pylist(), batch.column("bytes").to_pylist()):
            short = RangeHash(np.frombuffer(data, np.uint8)).windows(ANCHOR).view(np.int64)
            reach.append(int(np.argmax(short == anchor)))
        columns = [*(batch.column(c) for c in ("doc_id", "start", "copies", "bytes")), pa.array(reach, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "copies", "bytes", "reach"])


def _cut_ranges(ranges: DataFrame, width: int) -> DataFrame:
    """Cut ranges of windows into parts of ``width`` neighbouring distances to the anchor.

    Equal windows lie at the same distance, so they fall into parts with the same ``low``,
    and hold the same ``core``: the bytes that all windows of a complete part have in common.
    """
    parts = F.explode(F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda i: F.col("low") + i * width))
    last = F.col("reach") - (F.length("bytes") - WIDTH)
    cut = ranges.select("doc_id", "start", "copies", "bytes", "reach", last.alias("last"), parts.alias("low"))
    cut = cut.withColumn("top", F.least(F.col("low") + width - 1, "reach")).withColumn("last", F.greatest("low", "last"))
    skipped = F.col("reach") - F.col("top")
    cut = cut.where("top >= last").select(
        "doc_id",
        (F.col("start") + skipped).alias("start"),
        "copies",
        F.substring("bytes", (skipped + 1).cast("int"), (F.col("top") - F.col("last") + WIDTH).cast("int")).alias("bytes"),
        F.col("top").alias("reach"),
        "low",
    )
    core = F.substring("bytes", (F.col("reach") - F.col("low") + 1).cast("int"), F.lit(WIDTH - width + 1))
    return cut.withColumn("core", F.md5(core))


def _crowded_spans(contexts: DataFrame) -> list[DataFrame]:
    """What the contexts of crowded anchors share, from whole ranges down to single windows."""
    fields = "doc_id long, start long, copies long, bytes binary, reach long"
    ranges = contexts.mapInArrow(_reach, fields).withColumn("low", F.lit(0).cast("long"))
    width, spans = WIDTH - ANCHOR + 1, []
    while width > 1:
        width = -(-width // PARTS)
        cut = stored(_cut_ranges(ranges, width), "window_ranges")
        if cut.isEmpty():
            break
        # Of a range that stands alone, the smallest id and start are its own.
        sums = [F.sum("copies").alias("copies"), F.min("doc_id").alias("doc_id"), F.min("start").alias("start")]
        kinds = stored(cut.groupBy("core", "low", "reach", "bytes").agg(*sums), "range_kinds")
        again = cut.where("copies = 1").join(kinds.where("copies > 1").select("low", "reach", "bytes"), ["low", "reach", "bytes"], "left_semi")
        spans.append(again.select("doc_id", "start", (F.col("start") + F.length("bytes")).alias("stop")))
        doubt = kinds.groupBy("core").agg(F.count("*").alias("n"), F.min("copies").alias("least"))
        ranges = kinds.join(doubt.where("n > 1 and least = 1").select("core"), "core", "left_semi")
    return spans


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            change = np.zeros(len(data) + 1, np.int64)
            for span in spans.as_py() or ():
                change[span["start"]] += 1
                change[span["stop"]] -= 1
            gone = np.cumsum(change[:-1]) > 0
            runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
            rows.append((len(data), int(gone.sum()), runs, data[~gone].tobytes()))
        types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, types)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``(doc_id, start, stop)`` in bytes: together, all that stands elsewhere in ``texts``.

    Spans may overlap and may be repeated.
    """
    contexts = texts.mapInArrow(_contexts, "doc_id long, start long, windows long, anchor long, context long")
    contexts = contexts.withColumn("place", F.col("start") * RUN + F.col("windows")).drop("start", "windows")
    again = contexts.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    contexts = stored(contexts.join(again, "anchor", "left_semi"), "repeated_anchors")
    start, windows = F.expr(f"place div {RUN}").alias("start"), (F.col("place") % RUN).alias("windows")

    kinds = contexts.groupBy("anchor", "context").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "place")).alias("first")
    )
    kinds = stored(kinds.select("anchor", "context", "copies", "first.*"), "context_kinds")
    whole = contexts.join(kinds.where("copies > 1").select("anchor", "context"), ["anchor", "context"], "left_semi")
    whole = whole.select("doc_id", start, windows).select("doc_id", "start", (F.col("start") + F.col("windows") + WIDTH - 1).alias("stop"))

    met = kinds.groupBy("anchor").agg(F.count("*").alias("n"), F.min("copies").alias("least")).where("n > 1 and least = 1")
    part = kinds.join(met.select("anchor", (F.col("n") > GROUP).alias("many")), "anchor").select("doc_id", "anchor", "copies", "many", start, windows)
    parts = part.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "copies", "start", "windows", "many")).alias("parts"))
    cut = texts.join(parts.hint("shuffle_hash"), "doc_id").mapInArrow(
        _cut, "doc_id long, anchor long, copies long, start long, many boolean, bytes binary"
    )
    cut = stored(cut, "open_contexts")
    few = cut.where("not many").drop("many").repartition("anchor").sortWithinPartitions("anchor")
    edges = few.mapInArrow(_compare, SPAN)

    spans = whole.unionAll(edges)
    for crowded in _crowded_spans(cut.where("many")):
        spans = spans.unionAll(crowded)
    return spans


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs (doc_id, text)`` without any byte of a string of 200 bytes that also starts elsewhere.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``: the text's size in UTF-8, how many bytes
    went, in how many stretches, and what is left, as binary, since a stretch may end inside a
    character. Strings are compared as they stand in the input and never reach from one text into
    the next. Null counts as empty; texts under 200 bytes stay whole. ``doc_id`` must be unique:
    rows that share one are told apart by nothing and lose each other's spans too. Rows without
    ``doc_id`` stay whole. Other columns are ignored, and an empty table gives an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    spans = repeated_spans(rows.where("doc_id is not null and text is not null"))
    spans = spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    joined = rows.join(spans.hint("shuffle_hash"), "doc_id", "left")
    return joined.mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
