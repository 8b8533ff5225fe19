"""Language identification by error-correcting output codes.

Each language has a codeword of bits. One linear classifier a bit, over hashed byte
trigrams of the lower-cased text, says how strongly the text speaks for a one. The
language whose codeword loses least against these answers wins, each bit weighing as
much as its classifier got right in training, so a few wrong bits do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"
BUCKETS = 4096
#: Labelled documents taken for each language, the bound of what the driver trains on.
SAMPLE = 400
_NO_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def features(text: str) -> np.ndarray:
    """Square roots of trigram frequencies, scaled to length one."""
    data = np.frombuffer(b" " + text.lower().encode("utf-8", "surrogatepass").translate(_NO_LETTERS) + b" ", np.uint8)
    wide = data.astype(np.uint32)
    grams = (wide[:-2] << np.uint32(16)) | (wide[1:-1] << np.uint32(8)) | wide[2:]
    grams = (grams * np.uint32(2654435761)) >> np.uint32(20)
    counts = np.bincount(grams, minlength=BUCKETS)
    return np.sqrt(counts / counts.sum(), dtype=np.float32)


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """A row of -1 and 1 for each language.

    Up to seven languages get every split of them into two parts; more get random splits,
    enough for codewords to differ in many places.
    """
    if languages < 2:
        return np.zeros((languages, 0), np.float32)
    if languages <= 7:
        splits = np.arange(1, 1 << (languages - 1))
        bits = (splits[None, :] >> np.arange(languages)[:, None]) & 1
    else:
        bits = np.random.default_rng(seed).integers(0, 2, (languages, 15 + 10 * int(np.ceil(np.log2(languages)))))
        bits[:2, :] = [[0], [1]]
    return (2 * bits - 1).astype(np.float32)


@dataclass
class Model:
    """Languages, their codewords, and a weight vector, offset and trust for each bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    trust: np.ndarray

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest language of each row of features and the share of belief it holds."""
        answers = rows @ self.weights + self.offsets
        losses = np.logaddexp(0, -answers[:, None, :] * self.codes[None]) @ self.trust
        belief = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return losses.argmin(axis=1), belief.max(axis=1) / belief.sum(axis=1)


def fit(rows: np.ndarray, labels: list[str], steps: int = 300, rate: float = 20.0, decay: float = 1e-5) -> Model:
    """Train one logistic classifier for each bit of the codewords by gradient descent."""
    languages = sorted(set(labels))
    codes = codewords(len(languages))
    goal = codes[[languages.index(x) for x in labels]] if labels else np.zeros((0, 0), np.float32)
    weights = np.zeros((BUCKETS, codes.shape[1]), np.float32)
    offsets = np.zeros(codes.shape[1], np.float32)
    if codes.shape[1]:
        share = np.array([1 / labels.count(x) for x in labels], np.float32)[:, None] / len(languages)
        for _ in range(steps):
            pull = share * goal / (1 + np.exp(np.clip(goal * (rows @ weights + offsets), -30, 30)))
            weights += rate * (rows.T @ pull - decay * weights)
            offsets += rate / 10 * pull.sum(axis=0)
    right = ((rows @ weights + offsets) * goal > 0).mean(axis=0) if codes.shape[1] else offsets
    trust = np.maximum(2 * right - 1, 0.01).astype(np.float32)
    return Model(languages, codes, weights, offsets, trust)


def train(docs: DataFrame, per_language: int = SAMPLE) -> Model:
    """Fit a model on ``docs (doc_id, text, lang)``, rows without ``lang`` or letters left out.

    It takes at most ``per_language`` documents of each language, spread evenly by the hash
    of their ids, and reads their whole texts. Without labelled rows the model knows no language.
    """
    labelled = docs.where("lang is not null and text is not null and doc_id is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
    chosen = chosen.where(F.col("place") <= per_language).select("doc_id").distinct()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(x, y.as_py()) for x, y in zip(batch.column("lang").to_pylist(), batch.column("text"))]
            rows = [(x, features(y).tobytes()) for x, y in rows if LETTER.search(y)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else ([], []), (pa.string(), pa.binary()))], ["lang", "row"])

    sample = labelled.join(chosen, "doc_id", "left_semi").select("lang", "text").mapInArrow(measure, "lang string, row binary")
    found = sorted((r.lang, bytes(r.row)) for r in sample.collect())
    rows = np.frombuffer(b"".join(row for _, row in found), np.float32).reshape(len(found), BUCKETS)
    return fit(rows, [lang for lang, _ in found])


def _answers(texts: pa.Array, model: Model) -> tuple[list[str], list[float]]:
    """The predicted language of each text and the share of belief it holds."""
    names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
    values = [x.as_py() or "" for x in texts]
    known = [i for i, text in enumerate(values) if model.languages and LETTER.search(text)]
    if known:
        best, belief = model.predict(np.stack([features(values[i]) for i in known]))
        for i, k, score in zip(known, best, belief):
            names[i], scores[i] = model.languages[k], float(score)
    return names, scores


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, lang_pred, score, ambiguous)`` for every row of ``docs (doc_id, text)``.

    Only the text is looked at, all of it. ``score`` is the share of belief, 0 to 1, that the
    predicted language holds, and ``ambiguous`` says that it is less than half. A text that is
    null or has no letter is ``und`` with score 0, as is any text if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                names, scores = _answers(batch.column("text"), model)
                columns = [batch.column("doc_id"), pa.array(names), pa.array(scores, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = rows.mapInArrow(predict, "doc_id long, lang_pred string, score double")
    return found.withColumn("ambiguous", F.col("score") < 0.5)


def drop_unidentified(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` without the rows whose text is in no language: null or without a letter.

    All columns stay. An ambiguous text is in some language and stays, as does a row without
    ``doc_id``. If the model knows no language, texts with letters still stay.
    """
    if not model.languages:
        # With a single language to choose from, every text with a letter is in it.
        model = replace(model, languages=["any"], codes=codewords(1))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                _, scores = _answers(batch.column("text"), model)
                ids = batch.column("doc_id")
                yield batch.filter(pa.array([score > 0 or not i.is_valid for i, score in zip(ids, scores)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
