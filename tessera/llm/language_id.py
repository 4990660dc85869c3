"""Language identification by multinomial logistic regression on TF-IDF of character n-grams.

The n-grams of a text's letters are hashed to slots. The weights of the slots are learned by
follow-the-regularised-leader steps, whose two penalties (elastic net) leave rare and useless slots
at exactly zero. A temperature fitted on texts that the weights were not learned from turns the
scores into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize

SLOTS = 1 << 16
LONGEST = 3
SPREAD = np.uint64(0x9E3779B97F4A7C15)
UNKNOWN = "und"


@cache
def is_letter() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), dtype=bool)


def ngram_slots(text: str | None) -> np.ndarray:
    """Slots of all runs of one to three characters in the lower-cased text, whose other
    characters than letters count as one space; without letters there are none."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype="<u4")
    letters = is_letter()[codes]
    if not letters.any():
        return np.zeros(0, np.uint16)
    first = np.append(True, letters[:-1])
    codes = np.concatenate([[32], np.where(letters, codes, 32)[letters | first], [32]]).astype(np.uint64)
    found, key = [], np.zeros(len(codes), np.uint64)
    for n in range(LONGEST):
        key = key[:len(codes) - n] * np.uint64(1 << 21) + codes[n:]
        found.append(((key + np.uint64(n)) * SPREAD) >> np.uint64(48))
        key = key[:-1]
    return np.concatenate(found).astype(np.uint16)


@dataclass(frozen=True)
class LanguageModel:
    """Names of the languages, each slot's IDF and weights, and the temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability."""
        slots = ngram_slots(text)
        if not len(slots) or not self.languages:
            return UNKNOWN, 0.0
        values, times = self.idf[slots], np.bincount(slots, minlength=SLOTS)[slots]
        length = np.sqrt((times * values * values).sum())
        odds = softmax(values @ self.weights[slots] / max(length, 1e-12) / self.temperature)
        best = int(odds.argmax())
        return self.languages[best], float(odds[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def fit_weights(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_labels: int, passes: int = 3,
                rate: float = 0.5, smooth: float = 0.1, sparse: float = 0.02, ridge: float = 0.01, seed: int = 0) -> np.ndarray:
    """Weights of all slots, from rows of distinct slots with their values.

    Every row is one step. A slot's rate falls with the gradients it has seen; ``sparse`` is the
    weight of the absolute and ``ridge`` that of the squared penalty.
    """
    pulls, seen = np.zeros((SLOTS, n_labels)), np.zeros((SLOTS, n_labels))

    def weights(pull: np.ndarray, total: np.ndarray) -> np.ndarray:
        beyond = np.sign(pull) * np.maximum(np.abs(pull) - sparse, 0)
        return -beyond / ((smooth + np.sqrt(total)) / rate + ridge)

    rng = np.random.default_rng(seed)
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            slots, values = rows[i]
            pull, total = pulls[slots], seen[slots]
            now = weights(pull, total)
            error = softmax(values @ now)
            error[labels[i]] -= 1
            slope = values[:, None] * error
            after = total + slope * slope
            pulls[slots] = pull + slope - (np.sqrt(after) - np.sqrt(total)) / rate * now
            seen[slots] = after
    return weights(pulls, seen)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature at which the labels are likeliest, between 1/50 and 50."""
    if not len(labels):
        return 1.0
    loss = lambda t: -np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean()
    return float(min(np.geomspace(0.02, 50, 200), key=loss))


def slot_idf(docs: DataFrame, text: str) -> np.ndarray:
    """Inverse document frequency of every slot over all of ``docs``.

    Each task counts its documents and passes on one row for a slot at most.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(SLOTS, np.int64), 0
        for batch in batches:
            for t in batch.column(0):
                found[np.unique(ngram_slots(t.as_py()))] += 1
                n += 1
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"slot": np.append(held, -1), "n": np.append(found[held], n)})

    counts = docs.select(docs[text]).mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(SLOTS + 1)
    found[counts["slot"]] = counts["n"]
    return np.log((1 + found[-1]) / (1 + found[:-1])) + 1


def language_sample(docs: DataFrame, text: str, lang: str, doc_id: str, max_rows: int) -> DataFrame:
    """``lang`` with the ``slots`` and their ``times`` of at most ``max_rows`` documents.

    Every language has the same share, so rare ones are learned as well. Documents are taken in
    the order of a hash of their id; of rows that share an id one is taken, of those without an
    id none. Only the chosen ids are broadcast.
    """
    named = docs.select(docs[doc_id].alias("id"), docs[lang].cast("string").alias("lang")).where("id is not null and lang is not null")
    counts = materialize(docs.sparkSession, named.groupBy("lang").agg(F.count("*").alias("n")), "language-counts")
    share = max(1, max_rows // max(1, counts.count()))
    # Twice the share by their hashes, so that the ranking sees few rows of any language.
    near = named.join(counts, "lang").where(F.pmod(F.xxhash64("id"), "n") < 2 * share + 50)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= share).select("id").distinct().limit(max_rows)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(ngram_slots(t.as_py()), return_counts=True) for t in batch.column(2)]
            packed = [pa.array([x[k].astype(kind).tobytes() for x in found], pa.binary()) for k, kind in enumerate(("<u2", "<u4"))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *packed], names=["id", "lang", "slots", "times"])

    texts = docs.select(docs[doc_id].alias("id"), docs[lang].cast("string").alias("lang"), docs[text].alias("text")).where("lang is not null")
    kind = texts.schema["id"].dataType.simpleString()
    features = texts.join(F.broadcast(chosen), "id").mapInArrow(measure, f"id {kind}, lang string, slots binary, times binary")
    return features.dropDuplicates(["id"]).orderBy("id").select("lang", "slots", "times")


def train_languages(docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
                    max_rows: int = 4_000) -> LanguageModel:
    """Learn the languages in column ``lang`` from the texts; rows without one are left out.

    The weights are fitted on at most ``max_rows`` documents, a fixed bound at every input size;
    a fifth of them serves to fit the temperature. Document frequencies cover all of ``docs``.
    Without named texts the model knows no language.
    """
    idf = slot_idf(docs.where(docs[lang].isNotNull()), text)
    sample = language_sample(docs, text, lang, doc_id, max_rows).toPandas()
    sample = sample[sample["slots"].map(len) > 0]
    languages = sorted(set(sample["lang"]))
    labels = np.array([languages.index(x) for x in sample["lang"]], dtype=int)
    rows = []
    for slots, times in zip(sample["slots"], sample["times"]):
        slots = np.frombuffer(slots, "<u2")
        values = np.frombuffer(times, "<u4") * idf[slots]
        rows.append((slots, values / np.linalg.norm(values)))
    held = np.arange(len(rows)) % 5 == 4
    learned = np.flatnonzero(~held)
    weights = fit_weights([rows[i] for i in learned], labels[learned], len(languages))
    scores = np.array([rows[i][1] @ weights[rows[i][0]] for i in np.flatnonzero(held)]).reshape(int(held.sum()), len(languages))
    return LanguageModel(languages, idf, weights, fit_temperature(scores, labels[held]))


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Every document as the struct ``row`` with ``lang_pred`` and ``score``, its probability.

    Reads whole texts in one pass without a shuffle. A text without letters, a null among them,
    is ``und`` with a score of 0, as is every text if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    given = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[text].alias("text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x for x, _ in found], pa.string()),
                                              pa.array([p for _, p in found], pa.float64())], names=["row", "lang_pred", "score"])

    return given.mapInArrow(predict, given.select("row").schema.add("lang_pred", "string").add("score", "double"))
