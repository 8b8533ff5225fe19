"""Byte-pair encoding and decoding of whole texts with a byte-level vocabulary.

A word's encoding is settled by the last token of each of its prefixes: the prefix
before that token is encoded the same way, and a token may follow another exactly if
merging the two tokens' bytes gives the two back. The distinct words of a block of
texts form a trie, walked depth first in sorted order. Each step down adds one prefix
and its last token, and stepping back up keeps what the next word shares, so a common
prefix is encoded once however many words begin with it.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern of byte-level vocabularies; white space in the Unicode sense.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Characters of text that are split and looked up together.
BLOCK = 1 << 22
#: Entries that a worker keeps of each of its look-up tables.
REMEMBERED = 500_000


def byte_characters() -> list[str]:
    """The character that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves; the rest follow from U+0100.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in shown else next(others)) for b in range(256)]


class ByteBpe:
    """A byte-level vocabulary with its merges, read from a tokenizer's JSON text."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        raw = lambda token: bytes(byte_of[c] for c in token)
        self.special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        self.ids = {raw(t): i for t, i in data["model"]["vocab"].items() if t not in self.special}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"])
        self._rank = {(raw(a), raw(b)): rank for rank, (a, b) in enumerate(pairs)}
        self._starts = {token[:n] for token in self.ids for n in range(len(token) + 1)}
        self._special = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        size = max([*self.ids.values(), *self.special.values()]) + 1
        self._bytes = [b""] * size
        for token, i in [*self.ids.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self._bytes[i] = token
        self._packed = [i.to_bytes(4, "little") for i in range(size)]
        self._pairs: dict[int, bool] = {}
        self._pieces: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        # The suffixes of a prefix that may grow into tokens, as states of an automaton that is
        # filled in as it is used. A state's tokens are those that end there, the longest first.
        self._states = {b"": 0}
        self._names = [b""]
        self._tokens: list[list[tuple[int, int]]] = [[]]
        self._steps: dict[int, int] = {}

    def merged(self, data: bytes) -> list[bytes]:
        """The tokens of ``data`` by merging its lowest-ranked pair again and again."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranks = [self._rank.get(pair, len(self._rank)) for pair in zip(parts, parts[1:])]
            best = min(ranks)
            if best == len(self._rank):
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _step(self, state: int, byte: int) -> int:
        """The state after one more byte: the longest suffix that begins a token."""
        name = self._names[state] + bytes([byte])
        while name not in self._starts:
            name = name[1:]
        found = self._states.setdefault(name, len(self._names))
        if found == len(self._names):
            self._names.append(name)
            ends = (name[i:] for i in range(len(name)))
            self._tokens.append([(self.ids[end], len(end)) for end in ends if end in self.ids])
        self._steps[state << 8 | byte] = found
        return found

    def _follows(self, before: int, token: int) -> bool:
        """Whether ``token`` stays apart from ``before`` (-1: nothing) when both are merged anew."""
        parts = [self._bytes[i] for i in (before, token) if i >= 0]
        if len(self._pairs) >= REMEMBERED:
            self._pairs.clear()
        found = self._pairs[before << 20 | token] = self.merged(b"".join(parts)) == parts
        return found

    def encode_words(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """The token ids of each word, four bytes an id, over one walk of the words' trie."""
        found: dict[bytes, bytes] = {}
        steps, pairs, tokens, packed = self._steps, self._pairs, self._tokens, self._packed
        # For each prefix on the way down to the current word: its last token, encoding and state.
        last, codes, states = [-1], [b""], [0]
        above = b""
        for word in sorted(words):
            shared = 0
            for x, y in zip(above, word):
                if x != y:
                    break
                shared += 1
            del last[shared + 1 :], codes[shared + 1 :], states[shared + 1 :]
            state = states[-1]
            for end in range(shared + 1, len(word) + 1):
                byte = word[end - 1]
                known = steps.get(state << 8 | byte)
                state = self._step(state, byte) if known is None else known
                for token, size in tokens[state]:
                    before = last[end - size]
                    fits = pairs.get(before << 20 | token)
                    if fits or fits is None and self._follows(before, token):
                        last.append(token)
                        codes.append(codes[end - size] + packed[token])
                        states.append(state)
                        break
            found[word] = codes[-1]
            above = word
        return found

    def _split(self, text: str) -> list[str]:
        """Pieces of ``text`` that encode independently.

        If single spaces and newlines are its only white space, a piece runs up to the
        next of them; else pieces are words by the split pattern.
        """
        flat = text.replace("\n", " \n").split(" ")
        if text.replace("\n", " ").split(" ") == text.split():
            flat[1:] = [p if p[0] == "\n" else " " + p for p in flat[1:]]
            return flat
        return SPLIT.findall(text)

    def _learn(self, pieces: set[str]) -> None:
        """Make every one of ``pieces`` known, and forget what was not used for long."""
        if len(self._pieces) > REMEMBERED:
            self._older, self._pieces = self._pieces, {}
        new = pieces.difference(self._pieces)
        if self._older:
            kept = {p: self._older[p] for p in new if p in self._older}
            self._pieces.update(kept)
            new.difference_update(kept)
        # A space and letters are one word; anything else is split by the pattern.
        words = {p: SPLIT.findall(p) for p in new if not (p[1:].isalpha() and p[0] == " ")}
        single = new.difference(words)
        single.update(w for split in words.values() for w in split if w not in self._pieces)
        codes = self.encode_words([w.encode() for w in single])
        self._pieces.update((w, codes[w.encode()]) for w in single)
        for piece, split in words.items():
            self._pieces[piece] = b"".join([self._pieces[w] for w in split])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text; the names of special tokens in a text become those tokens."""
        plans, pieces = [], set()
        for text in texts:
            plan: list[list[str] | int] = []
            at = 0
            for found in self._special.finditer(text) if self._special else ():
                plan += [self._split(text[at : found.start()]), self.special[found[0]]]
                at = found.end()
            plan.append(self._split(text[at:]) if at else self._split(text))
            plans.append(plan)
            for part in plan:
                if not isinstance(part, int):
                    pieces.update(part)
        self._learn(pieces)
        known = self._pieces.__getitem__
        return [
            np.frombuffer(
                b"".join(np.int32(p).tobytes() if isinstance(p, int) else b"".join(map(known, p)) for p in plan), np.int32
            )
            for plan in plans
        ]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a token sequence, special tokens by their names."""
        return b"".join(map(self._bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


def blocks(texts: Iterable[str], size: int = BLOCK) -> Iterator[list[str]]:
    """``texts`` in order, in lists of about ``size`` characters."""
    block, held = [], 0
    for text in texts:
        block.append(text)
        held += len(text)
        if held >= size:
            yield block
            block, held = [], 0
    if block:
        yield block


_coders: dict[int, ByteBpe] = {}


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``(doc_id, ids, decoded)`` for every row of ``docs (doc_id, text)``.

    ``ids`` holds the token ids of the whole text and ``decoded`` the text that they
    decode to. A null or empty text has no ids and decodes to the empty text. Repeated
    rows and rows without ``doc_id`` are encoded like any other; other columns are ignored.
    The vocabulary file is read once, here, and is of fixed size.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = definition.value
        coder = _coders.get(hash(text)) or _coders.setdefault(hash(text), ByteBpe(text))
        for batch in batches:
            at = 0
            for block in blocks(x.as_py() or "" for x in batch.column("text")):
                ids = coder.encode(block)
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                columns = [
                    batch.column("doc_id").slice(at, len(block)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                    pa.array([coder.decode(x) for x in ids], pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])
                at += len(block)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(encode, "doc_id long, ids array<int>, decoded string")
