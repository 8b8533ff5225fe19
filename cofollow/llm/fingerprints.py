"""Fingerprints of fixed size that tell how much two texts have in common.

One-permutation MinHash: every five-word shingle is hashed once. The upper bits of its hash
choose one of :data:`BINS` bins, and each bin keeps its least hash. An empty bin borrows from
others in an order that depends on the bin alone, so similar texts borrow alike. Of each kept
hash only :data:`BITS` low bits are stored; how often those agree by chance is taken off again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cofollow.llm.rolling import mix
from cofollow.llm.shingles import shingle_set
from cofollow.llm.storage import stored

BINS = 512
BITS = 4
_TRIES = 64

_RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, "
    "near_edited double, near_next double"
)
_FIELDS = [part.split()[0] for part in _RESULT.split(", ")]


@lru_cache(maxsize=256)
def _lenders(turn: int) -> np.ndarray:
    """The bins that each bin tries next, one column a bin, in its ``turn``-th group of tries."""
    first = np.uint64(turn * _TRIES * BINS)
    return (mix(first + np.arange(_TRIES * BINS, dtype=np.uint64)) % np.uint64(BINS)).astype(np.int64).reshape(_TRIES, BINS)


def fingerprint(text: str | None) -> bytes:
    """The packed fingerprint of ``text``; empty for a text without words."""
    hashes = shingle_set(text)
    if not len(hashes):
        return b""
    bins, first = np.unique(hashes >> np.uint64(64 - BINS.bit_length() + 1), return_index=True)
    bins = bins.astype(np.int64)
    source = np.full(BINS, -1)
    source[bins] = bins
    filled = source >= 0
    turn = 0
    while (empty := np.flatnonzero(source < 0)).size:
        tried = _lenders(turn)[:, empty]
        full = filled[tried]
        hit = full.argmax(axis=0)
        columns = np.arange(len(empty))
        source[empty] = np.where(full[hit, columns], tried[hit, columns], -1)
        turn += 1
    least = np.zeros(BINS, np.uint64)
    least[bins] = hashes[first]
    # Bits of the hash mixed with the bin: two hashes that many bins borrow agree by chance in few of them.
    low = (mix(least[source] + np.arange(BINS, dtype=np.uint64)) & np.uint64((1 << BITS) - 1)).astype(np.uint8)
    return (low[::2] << BITS | low[1::2]).tobytes()


def likeness(left: bytes, right: bytes) -> float:
    """The estimated share of common shingles of two texts, from their fingerprints."""
    if left == right:
        return 1.0
    if not left or not right:
        return 0.0
    differ = np.frombuffer(left, np.uint8) ^ np.frombuffer(right, np.uint8)
    equal = (np.count_nonzero(differ >> BITS == 0) + np.count_nonzero(differ & ((1 << BITS) - 1) == 0)) / BINS
    chance = 0.5**BITS
    return max(0.0, (equal - chance) / (1 - chance))


def _compare(doc_id: int, text: str, print_: bytes, next_text: str, next_print: bytes) -> tuple:
    """One row of the result: a text beside its edited form and its successor."""
    tail = len(text) // 4
    edited = text[: len(text) - tail] + next_text[:tail]
    edited_print = print_ if edited == text else fingerprint(edited)
    digest = sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
    return doc_id, len(text), digest, print_, edited_print, likeness(print_, edited_print), likeness(print_, next_print)


_TYPES = (pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.float64(), pa.float64(), pa.string(), pa.string())


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], names)


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document with the next one of its partition; hand on the first and the last."""
    names = [*_FIELDS, "end", "text"]
    blank = (None,) * (len(_FIELDS) - 1)
    last = None
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            text = text.as_py()
            this = (doc_id, text, fingerprint(text))
            rows.append((doc_id, *blank, "first", text) if last is None else (*_compare(*last, *this[1:]), None, None))
            last = this
        if rows:
            yield _batch(rows, names)
    if last:
        yield _batch([(last[0], *blank, "last", last[1])], names)


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            _compare(doc_id, text, fingerprint(text), next_text, fingerprint(next_text))
            for doc_id, text, next_text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "next_text")))
        ]
        if rows:
            yield _batch(rows, _FIELDS)


def fingerprints(docs: DataFrame) -> DataFrame:
    """A fingerprint of every row of ``docs (doc_id, text)``, and what it tells of edits.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``. The edited text has its last quarter replaced by as much of the start of the next
    document, by ``doc_id``; the last document is followed by the first. ``near_edited`` and
    ``near_next`` are the likeness of the document's fingerprint to those of the edited text and of
    the next document.

    Null texts count as empty. Texts without words have an empty fingerprint, like only to another
    empty one. Rows that share a ``doc_id`` follow each other by text and each get their row; rows
    without one are left out. Other columns are ignored, and an empty table gives an empty result.
    """
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    walked = ordered.mapInArrow(_walk, f"{_RESULT}, end string, text string")
    # Range bounds are sampled, so both ends of every partition must come from one evaluation.
    walked = stored(walked.withColumn("part", F.spark_partition_id()), "fingerprints")
    ends = walked.where("end is not null").select("part", "end", "doc_id", "text")
    parts = ends.where("end = 'last'").select("part")
    follow = parts.withColumn("next", F.lead("part").over(Window.orderBy("part")))
    follow = follow.withColumn("next", F.coalesce("next", F.min("part").over(Window.partitionBy())))
    firsts = ends.where("end = 'first'").select(F.col("part").alias("next"), F.col("text").alias("next_text"))
    pairs = ends.where("end = 'last'").join(follow, "part").join(firsts, "next").select("doc_id", "text", "next_text")
    return walked.where("end is null").select(*_FIELDS).unionAll(pairs.mapInArrow(_meet, _RESULT))
