"""Set phrases: neighbouring words that stand together more often than apart.

Phrases are mined level by level over stored relations of occurrences, sorted by place, with
some whole pieces of a document to a row. A relation of one length is merge-joined with itself
on adjacent places of a piece, which gives all phrases one word longer. Their groups are
counted, and only occurrences of groups that can be frequent are stored for the next length: a
phrase is never more frequent than its parts.

That semi-join goes through a bitmap of fixed size. It lets all frequent phrases pass, and a few
others, which the exact counts over the stored relation then leave out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cofollow.llm.bitmaps import frequent_keys, marked
from cofollow.llm.rolling import RangeHash, mix
from cofollow.llm.shingles import slices
from cofollow.llm.storage import stored

SHORTEST, LONGEST = 2, 3
LEAST = 10
_KEYS = np.uint64((1 << 40) - 1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_ROW = 64
#: Phrases end in a line feed each; gaps are the differences of their places, four bytes each.
_RELATION = "lang string, n_words long, gaps binary, phrases string"

_KIND = np.zeros(256, np.int8)
_KIND[[9, 32]] = 1
_KIND[[*b".,;:!?", 10, 11, 12, 13]] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _occurrences(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """The words of ``texts``: where rows begin in the list of all, their texts, places, and the words.

    Places count words and separators, so that the words of a piece, and only they, have
    places without a gap between them. A row takes in further pieces up to about ``_ROW`` words.
    """
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    kind = _KIND[data]
    inside = np.zeros(len(data) + 1, np.int8)
    inside[1:] = kind == 0
    change = np.diff(inside)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    place = np.arange(len(starts)) + np.searchsorted(np.flatnonzero(kind == 2), starts)
    letters, taken = _LOWER[data], kind == 0
    letters[ends], taken[ends] = 10, True
    words = _strings(np.cumsum(ends - starts + 1), letters[taken])
    piece = np.flatnonzero(np.diff(place, prepend=-2) > 1)
    text = np.searchsorted(np.cumsum([len(text) + 1 for text in texts]), starts[piece], side="right")
    new = (np.diff(text, prepend=-1) > 0) | (np.diff(piece // _ROW, prepend=-1) > 0)
    return np.append(piece[new], len(starts)), text[new], place, words


def _strings(ends: np.ndarray, data: np.ndarray, kind: pa.DataType = pa.string()) -> pa.Array:
    offsets = np.append(0, ends).astype(np.int32)
    return pa.Array.from_buffers(kind, len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def _content(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each of ``strings`` begins and ends in their bytes, and those bytes."""
    if not len(strings):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = strings.buffers()
    at = np.frombuffer(offsets, np.int32)[strings.offset : strings.offset + len(strings) + 1].astype(np.int64)
    return at - at[0], np.frombuffer(data or b"", np.uint8)[at[0] : at[-1]]


def _relation(lang: pa.Array, n_words: pa.Array, begins: np.ndarray, place: np.ndarray, phrases: pa.Array) -> pa.RecordBatch:
    gaps = _strings(4 * begins[1:], np.diff(place, prepend=0).astype("<i4").view(np.uint8), pa.binary())
    at, data = _content(phrases)
    return pa.RecordBatch.from_arrays([lang, n_words, gaps, _strings(at[begins[1:]], data)], ["lang", "n_words", "gaps", "phrases"])


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        for part in slices(texts):
            begins, text, place, words = _occurrences(texts[part])
            lang = batch.column("lang").take(pa.array(text + part.start))
            yield _relation(lang, pa.array(np.diff(begins), pa.int64()), begins, place, words)


class _Part:
    """Some rows of a relation: the row, gap and phrase of every occurrence."""

    def __init__(self, batch: pa.RecordBatch):
        self.n_words = batch.column("n_words")
        self.lang = batch.column("lang").dictionary_encode()
        bounds, data = _content(batch.column("phrases"))
        ends = np.flatnonzero(data == 10) + 1
        phrases = _strings(ends, data).dictionary_encode()
        self.known, self.code = phrases.dictionary, phrases.indices.to_numpy().astype(np.int64)
        self.row = np.repeat(np.arange(len(batch)), np.diff(np.searchsorted(ends, bounds, side="right")))
        self.gap = _content(batch.column("gaps"))[1].view("<i4")

    def languages(self, row: np.ndarray) -> np.ndarray:
        return self.lang.indices.to_numpy().astype(np.int64)[row]


class _Joined(_Part):
    """Part of a relation merge-joined with itself on adjacent places: phrases one word longer."""

    def __init__(self, batch: pa.RecordBatch):
        super().__init__(batch)
        at = np.flatnonzero((self.gap[1:] == 1) & (self.row[1:] == self.row[:-1]))
        self.place = np.cumsum(self.gap, dtype=np.int64)[at]
        self.row = self.row[at]
        size = max(1, len(self.known))
        # Occurrences in one language that are of one phrase have one number.
        pairs = (self.languages(self.row) * size + self.code[at]) * size + self.code[at + 1]
        groups, self.group, self.counts = np.unique(pairs, return_inverse=True, return_counts=True)
        rest, self.right = np.divmod(groups, size)
        lang, self.left = np.divmod(rest, size)
        hashes, langs = _hashes(self.known), _hashes(self.lang.dictionary)
        self.keys = (mix(mix(hashes[self.left] * _STEP + hashes[self.right]) + langs[lang]) & _KEYS).astype(np.int64)

    def texts(self, chosen: np.ndarray) -> pa.Array:
        """The phrases of the ``chosen`` groups."""
        last = pc.replace_substring_regex(self.known.take(pa.array(self.right[chosen])), pattern="^.* ", replacement="")
        return pc.binary_join_element_wise(pc.utf8_rtrim(self.known.take(pa.array(self.left[chosen])), "\n"), last, " ")


def _hashes(texts: pa.Array) -> np.ndarray:
    bounds, data = _content(texts)
    return RangeHash(data).of(bounds[:-1], bounds[1:])


def _parts(batches: Iterator[pa.RecordBatch], size: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Some rows at a time, with phrases of about ``size`` bytes."""
    for batch in batches:
        ends = _content(batch.column("phrases"))[0][1:]
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size)))
            yield batch.slice(start, stop - start)
            start = stop


def _key_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in map(_Joined, _parts(batches)):
        yield pa.RecordBatch.from_arrays([pa.array(part.keys), pa.array(part.counts, pa.int64())], ["key", "n"])


def _phrase_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in map(_Part, _parts(batches)):
        size = max(1, len(part.known))
        groups, counts = np.unique(part.languages(part.row) * size + part.code, return_counts=True)
        lang, phrase = np.divmod(groups, size)
        phrases = pc.utf8_rtrim(part.known.take(pa.array(phrase)), "\n")
        columns = [part.lang.dictionary.take(pa.array(lang)), phrases, pa.array(counts, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])


def longer(relation: DataFrame, least: int) -> DataFrame:
    """The occurrences of phrases one word longer than those of ``relation`` that can be frequent."""
    bitmap = relation.sparkSession.sparkContext.broadcast(frequent_keys(relation.mapInArrow(_key_counts, "key long, n long"), least))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in map(_Joined, _parts(batches)):
            likely = marked(bitmap.value, part.keys)
            stays = likely[part.group]
            phrases = part.texts(np.flatnonzero(likely)).take(pa.array((np.cumsum(likely) - 1)[part.group[stays]]))
            begins = np.searchsorted(part.row[stays], np.arange(len(part.lang) + 1))
            lang = part.lang.dictionary.take(part.lang.indices)
            yield _relation(lang, part.n_words, begins, part.place[stays], phrases)

    return relation.mapInArrow(join, _RELATION).where("phrases <> ''")


def _frequent(relation: DataFrame, least: int) -> DataFrame:
    counts = relation.mapInArrow(_phrase_counts, "lang string, phrase string, n long")
    return counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _spans(size: int) -> Column:
    """Every run of ``size`` words inside longer ``words``, as text."""
    runs = F.transform(F.sequence(F.lit(1), F.size("words") - size + 1), lambda at: F.array_join(F.slice("words", at, size), " "))
    return F.when(F.size("words") > size, runs).otherwise(F.array().cast("array<string>"))


def set_phrases(docs: DataFrame, top: int = 2000, least: int = LEAST, longest: int = LONGEST, percent: int = 50) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words of every language in ``docs (text, lang)``.

    Returns ``lang, rank, phrase, a, l, r, n, score``. A phrase lies within a piece between two of
    ``. , ; : ! ?`` or line ends, occurs ``a >= least`` times, and is scored by its weakest cut in two:
    ``1000000 * a * a / (l * r)``, where ``l`` and ``r`` count the occurrences of both sides. ``n``
    counts all words of the language. A phrase inside a longer one that makes up ``percent`` of its
    occurrences is left out. Equal scores go by ``a``, then by phrase.

    A null language is ``und``; a null or empty text has no words. Repeated rows count as often as they
    stand there, other columns are ignored, and an empty table gives an empty result.
    """
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    relation = stored(rows.mapInArrow(_words, _RELATION), "words")
    totals = relation.groupBy("lang").agg(F.sum("n_words").alias("n_words"))
    counts = stored(_frequent(relation, least), "phrase_counts")
    for _ in range(SHORTEST, longest + 1):
        relation = stored(longer(relation, least), "occurrences")
        counts = counts.unionAll(stored(_frequent(relation, least), "phrase_counts"))

    found = counts.withColumn("words", F.split("phrase", " ")).where(F.size("words") >= SHORTEST)
    inner = found.select("lang", F.explode(F.flatten(F.array(*map(_spans, range(SHORTEST, longest))))).alias("phrase"), "n")
    inner = inner.groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    kept = found.join(inner, ["lang", "phrase"], "left").where(F.expr(f"around is null or 100 * around < {percent} * n"))

    side = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", side(F.lit(1), F.col("k")).alias("head"), side(F.col("k") + 1, F.size("words")).alias("rest"))
    for name, count in (("head", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count)), ["lang", name])
    exact = {c: f"cast({c} as decimal(19, 0))" for c in "alr"}
    score = F.expr(f"(1000000 * {exact['a']} * {exact['a']}) div ({exact['l']} * {exact['r']})")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(best))
    ranked = ranked.where(F.col("rank") <= top).join(totals, "lang")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("n_words").alias("n"), "score")


#: The same result in DuckDB's SQL, over a view ``documents``.
SET_PHRASES_SQL = r"""WITH pieces AS (
  SELECT lang, row_number() OVER () AS piece, regexp_extract_all(text, '[^ \t]+') AS w FROM (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
      translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS text
    FROM documents)),
words AS (SELECT lang, piece, unnest(w) AS x, generate_subscripts(w, 1) AS i FROM pieces),
runs AS (
  SELECT lang, x, lead(x) OVER piece AS y, lead(x, 2) OVER piece AS z FROM words WINDOW piece AS (PARTITION BY piece ORDER BY i)),
f AS MATERIALIZED (
  SELECT lang, x AS phrase, count(*) AS n FROM runs GROUP BY ALL
  UNION ALL SELECT lang, x || ' ' || y, count(*) FROM runs WHERE y IS NOT NULL GROUP BY ALL
  UNION ALL SELECT lang, x || ' ' || y || ' ' || z, count(*) FROM runs WHERE z IS NOT NULL GROUP BY ALL),
totals AS (SELECT lang, count(*) AS n FROM words GROUP BY 1),
candidates AS MATERIALIZED (
  SELECT lang, phrase, n, string_split(phrase, ' ') AS w FROM f WHERE n >= 10 AND contains(phrase, ' ')),
inside AS (
  SELECT lang, phrase, max(n) AS n FROM (
    SELECT lang, n, unnest([w[1] || ' ' || w[2], w[2] || ' ' || w[3]]) AS phrase FROM candidates WHERE len(w) = 3) GROUP BY ALL),
cuts AS MATERIALIZED (
  SELECT c.lang, c.phrase, c.n, 1 AS k, w[1] AS head, array_to_string(w[2:], ' ') AS rest FROM candidates c
  UNION ALL SELECT c.lang, c.phrase, c.n, 2, w[1] || ' ' || w[2], w[3] FROM candidates c WHERE len(w) = 3),
scored AS (
  SELECT c.lang, c.phrase, c.n AS a, k, l.n AS l, r.n AS r, (1000000 * c.n::HUGEINT * c.n) // (l.n::HUGEINT * r.n) AS score
  FROM cuts c JOIN f l ON l.lang = c.lang AND l.phrase = c.head JOIN f r ON r.lang = c.lang AND r.phrase = c.rest),
weakest AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1),
kept AS (SELECT w.* FROM weakest w LEFT JOIN inside i USING (lang, phrase) WHERE i.n IS NULL OR 100 * i.n < 50 * a),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, encode(phrase)) AS rank FROM kept)
SELECT lang, rank, phrase, a, l, r, t.n::BIGINT AS n, score::BIGINT AS score FROM ranked JOIN totals t USING (lang) WHERE rank <= 2000"""
