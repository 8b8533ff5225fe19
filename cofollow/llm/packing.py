"""Packing token sequences into as few fixed-length training sequences as possible.

Pieces are dealt into districts of bounded size. A grouping genetic algorithm packs each:
its individuals are whole packings, and a child takes over well-filled sequences of one
parent as they are, gives up those sequences of the other that hold the same pieces, and
puts the displaced pieces where they fit best. Each district is worked on by several
islands, tasks that differ in their random choices; between epochs each island's best
packing migrates to the next island. What the districts could not fill well is dealt anew
into larger districts at the end, so that half-empty sequences do not add up.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cofollow.llm.bpe import blocks
from cofollow.llm.storage import stored

CAPACITY = 4096
END = 1
DISTRICT = 4096
ISLANDS = 2
EPOCHS = 2
POPULATION = 4
CHILDREN = 8
REMEMBERED = 500_000
#: Characters encoded at a time; more only takes more memory.
BLOCK = 1 << 20


class WordTokens:
    """Token ids of texts by a tokenizer for which white space only separates words.

    What stands between spaces and newlines is encoded once and remembered.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._closing = np.zeros(max(vocabulary.values()) + 1, bool)
        self._closing[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids, four little-endian bytes an id."""
        parts = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self._known) > REMEMBERED:
            self._older, self._known = self._known, {}
        new = set().union(*parts).difference(self._known)
        kept = {word: self._older[word] for word in new if word in self._older}
        self._known.update(kept)
        new.difference_update(kept)
        # A comma or full stop behind letters is a token of its own.
        marked = {word for word in new if word[-1:] in (",", ".") and word[:-1].lower().isalpha()}
        plain = new.difference(marked)
        plain.update(part for word in marked for part in (word[:-1], word[-1]) if part not in self._known)
        self._learn(list(plain))
        for word in marked:
            self._known[word] = self._known[word[:-1]] + self._known[word[-1]]
        known = self._known.__getitem__
        return [b"".join(map(known, words)) for words in parts]

    def _learn(self, words: list[str]) -> None:
        """Encode ``words``, those made of letters many at once: each ends in one end-of-word token."""
        letters = [word for word in words if word.lower().isalpha()]
        others = [word for word in words if not word.lower().isalpha()]
        groups = [letters[i : i + 1000] for i in range(0, len(letters), 1000)]
        texts = [" ".join(group) for group in groups]
        for group, found in zip(groups, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            cuts = [0, *(4 * np.flatnonzero(self._closing[ids]) + 4).tolist()]
            if len(cuts) != len(group) + 1:
                others += group
                continue
            data = ids.tobytes()
            self._known.update((word, data[a:b]) for word, a, b in zip(group, cuts, cuts[1:]))
        for word, found in zip(others, self._tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self._known[word] = np.array(found.ids, "<u4").tobytes()


_coders: dict[int, WordTokens] = {}


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """The tokens of ``docs (doc_id, text)`` in pieces of at most ``capacity``.

    Returns ``doc_id, piece, start, length, ids``: only a document with more tokens has more
    than one piece, and all but its last are full. ``ids`` is binary, four little-endian bytes
    a token; an end token closes each document, so a null or empty text is that token alone.
    Repeated rows give repeated pieces. Other columns are ignored. The vocabulary file is
    read once, here, and is of fixed size.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.uint32(END).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = definition.value
        coder = _coders.get(hash(text)) or _coders.setdefault(hash(text), WordTokens(text))
        for batch in batches:
            ids = iter(batch.column("doc_id").to_pylist())
            for block in blocks((x.as_py() or "" for x in batch.column("text")), BLOCK):
                rows = []
                for tokens in coder.encode(block):
                    tokens, doc_id = tokens + end, next(ids)
                    for piece, at in enumerate(range(0, len(tokens), 4 * capacity)):
                        part = tokens[at : at + 4 * capacity]
                        rows.append((doc_id, piece, at // 4, len(part) // 4, part))
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(encode, "doc_id long, piece int, start long, length long, ids binary")


class Packing:
    """One individual: the bin of every piece, and how full each bin is."""

    def __init__(self, bins: np.ndarray, lengths: np.ndarray, capacity: int):
        self.bins = np.unique(bins, return_inverse=True)[1]
        self.fill = np.bincount(self.bins, lengths)
        self.score = (-len(self.fill), float(np.square(self.fill / capacity).sum()))


def best_fit(bins: np.ndarray, order: np.ndarray, lengths: np.ndarray, capacity: int) -> None:
    """Put the pieces of ``order``, one by one, into the fullest bin that has room, or a new one."""
    placed = bins >= 0
    fill = np.bincount(bins[placed], lengths[placed])
    used = np.flatnonzero(fill)
    room = sorted(zip((capacity - fill[used]).astype(int).tolist(), used.tolist()))
    new = len(fill)
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        at = bisect_left(room, (length, -1))
        if at < len(room):
            free, b = room.pop(at)
        else:
            free, b, new = capacity, new, new + 1
        bins[i] = b
        if free > length:
            insort(room, (free - length, b))


def child(left: Packing, right: Packing, lengths: np.ndarray, capacity: int, random: np.random.Generator) -> Packing:
    """``right`` with some of the best-filled bins of ``left`` injected whole."""
    chance = (left.fill / capacity) ** 8
    given = random.random(len(chance)) < chance * random.uniform(0.2, 0.8)
    injected = given[left.bins]
    broken = np.zeros(len(right.fill), bool)
    broken[right.bins[injected]] = True
    # The worst-filled bins are broken up too, or their pieces would never move.
    broken |= right.fill < np.quantile(right.fill, 0.05)
    bins = np.where(broken[right.bins], -1, right.bins)
    bins[injected] = len(right.fill) + left.bins[injected]
    displaced = np.flatnonzero(bins < 0)
    best_fit(bins, displaced[np.argsort(-lengths[displaced], kind="stable")], lengths, capacity)
    return Packing(bins, lengths, capacity)


def evolve(lengths: np.ndarray, seeds: list[np.ndarray], capacity: int, random: np.random.Generator) -> np.ndarray:
    """The best packing found, starting from ``seeds`` and fresh best-fit packings."""
    people = [Packing(seed, lengths, capacity) for seed in seeds]
    least = -(-int(lengths.sum()) // capacity)
    while len(people) < POPULATION:
        noise = random.uniform(1 - 0.1 * len(people), 1, len(lengths))
        bins = np.full(len(lengths), -1)
        best_fit(bins, np.argsort(-lengths * noise, kind="stable"), lengths, capacity)
        people.append(Packing(bins, lengths, capacity))
    for _ in range(CHILDREN):
        people.sort(key=lambda p: p.score, reverse=True)
        if len(people[0].fill) == least:
            break
        a, b = random.choice(len(people), 2, replace=False)
        people[-1] = child(people[a], people[b], lengths, capacity, random)
    return max(people, key=lambda p: p.score).bins


def _epochs(pieces: DataFrame, capacity: int) -> DataFrame:
    """``(district, id, length, bin)`` by the best island of each district of ``pieces``."""
    islands = F.explode(F.array(*[F.lit(i) for i in range(ISLANDS)])).alias("island")
    state = pieces.select("district", "id", "length", islands, F.lit(None).cast("array<int>").alias("seeds"))

    def life(epoch: int):
        def live(table: pa.Table) -> pa.Table:
            table = table.sort_by("id")
            lengths = table.column("length").to_numpy()
            seeds = table.column("seeds").to_pylist()
            start = list(np.array(seeds).T) if seeds[0] else []
            random = np.random.default_rng([epoch, table.column("island")[0].as_py()])
            bins = evolve(lengths, start, capacity, random).astype(np.int32)
            size = pa.array(np.full(len(bins), bins.max() + 1, np.int32))
            return table.drop_columns(["seeds"]).append_column("bin", pa.array(bins)).append_column("bins", size)

        return live

    for epoch in range(EPOCHS):
        schema = "district long, id long, length long, island int, bin int, bins int"
        lived = state.groupBy("district", "island").applyInArrow(life(epoch), schema)
        lived = stored(lived, "islands")
        if epoch < EPOCHS - 1:
            # An island goes on with its own packing and that of the island before it.
            guest = lived.withColumn("island", F.pmod(F.col("island") + 1, F.lit(ISLANDS)))
            both = lived.select("district", "island", "id", "length", F.lit(0).alias("from"), "bin").unionByName(
                guest.select("district", "island", "id", "length", F.lit(1).alias("from"), "bin")
            )
            seeds = F.transform(F.array_sort(F.collect_list(F.struct("from", "bin"))), lambda s: s["bin"]).alias("seeds")
            state = both.groupBy("district", "island", "id", "length").agg(seeds).select(
                "district", "id", "length", "island", "seeds"
            )
    best = lived.groupBy("district").agg(F.min(F.struct("bins", "island")).alias("best"))
    chosen = best.select("district", F.col("best.island").alias("island"))
    return lived.join(chosen, ["district", "island"]).select("district", "id", "length", "bin")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its place in a sequence of ``capacity`` tokens.

    ``pieces`` needs a column ``length`` of 1 to ``capacity``; other columns are carried along,
    but for any named ``sequence_id`` or ``offset``. Every row is placed once, repeated rows too,
    and the places of a sequence follow each other without gaps from 0. Sequence numbers are
    distinct but not dense. An empty table gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    numbered = stored(pieces.withColumn("__id", F.monotonically_increasing_id()), "pieces")
    short = numbered.where(F.col("length") < capacity).select(F.col("__id").alias("id"), "length")
    placed = []
    for turn in range(2):
        districts = max(1, -(-short.count() // DISTRICT))
        dealt = short.withColumn("district", F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(districts)))
        packed = stored(_epochs(dealt, capacity), "packed")
        packed = packed.withColumn("sequence_id", (F.col("district") * DISTRICT * 8 + F.col("bin")) * 4 + turn)
        if turn == 0 and districts > 1:
            fill = packed.groupBy("sequence_id").agg(F.sum("length").alias("fill"))
            loose = fill.where(F.col("fill") < 0.98 * capacity).select("sequence_id")
            short = stored(packed.join(loose, "sequence_id", "left_semi").select("id", "length"), "loose_pieces")
            placed.append(packed.join(loose, "sequence_id", "left_anti").select("id", "sequence_id"))
        else:
            placed.append(packed.select("id", "sequence_id"))
            break
    places = placed[0] if len(placed) == 1 else placed[0].unionAll(placed[1])
    whole = numbered.join(places.withColumnRenamed("id", "__id"), "__id", "left")
    whole = whole.withColumn("sequence_id", F.coalesce("sequence_id", F.col("__id") * 4 + 3))
    before = Window.partitionBy("sequence_id").orderBy("__id").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset")
    return whole.select(*pieces.columns, "sequence_id", offset)
