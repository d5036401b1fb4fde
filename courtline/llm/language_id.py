"""Language identification: multinomial logistic regression on TF-IDF character n-grams.

The model is fitted on a bounded sample of labelled documents, taken for each
language by the hash of the identifier. Character n-grams are counted in a
fixed number of hash buckets, and their document frequencies come from all
labelled documents. The weights are learned online by
follow-the-regularised-leader with an elastic-net penalty, which leaves most of
them at zero; a temperature fitted on a part of the sample that the weights
have not seen turns the scores into calibrated probabilities. Every document is
then classified by its whole text and nothing else.

A text that is null or has no letter is of no language (``und``, score 0), and
so is every text where there are no labelled documents. Rows without an
identifier are classified but never learned from.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType
from pyspark.sql.window import Window

from courtline.llm.batches import map_texts
from courtline.sources.tables import read_table

UNDETERMINED = "und"
#: Labelled documents of each language that the model is fitted on, at most.
SAMPLE_PER_LANGUAGE = 800
#: A text is in some language from so many times the probability of a guess. Of 12,820 held-out documents in four languages
#: none scored less (the least had 1.213 times that of a guess); random letters and other scripts mostly did. A model of a few
#: hundred documents that it tells apart without an error is too sure of any text, and then junk stays.
LEAST_OVER_GUESS = 1.2
NGRAMS = (1, 2, 3)
BUCKETS = 1 << 15


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of the character n-grams of ``text``, and how many fall in each."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    hashed = []
    for n in NGRAMS:
        code = np.full(max(0, len(points) - n + 1), n, dtype=np.uint64)
        for i in range(n):
            code = (code ^ points[i: i + len(code)]) * np.uint64(0x9E3779B97F4A7C15)
            code ^= code >> np.uint64(29)
        hashed.append(code)
    counts = np.bincount((np.concatenate(hashed) % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
    buckets = np.flatnonzero(counts)
    return buckets, counts[buckets]


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


class LanguageModel:
    """Weights of each language and bucket, and the temperature."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        self.idf = np.zeros(BUCKETS)
        self.weights = np.zeros((BUCKETS, len(languages)))
        self.temperature = 1.0

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        buckets, counts = ngram_counts(text)
        values = (1 + np.log(counts)) * self.idf[buckets]
        return buckets, values / max(float(np.linalg.norm(values)), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        buckets, values = self.features(text)
        chances = _softmax(values @ self.weights[buckets] / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many texts of ``docs`` each bucket occurs; the last entry is the number of texts."""
    def count(batches):
        found = np.zeros(BUCKETS + 1, dtype=np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                found[ngram_counts(text)[0]] += 1
                found[BUCKETS] += 1
        buckets = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(found[buckets])], names=["bucket", "found"])

    total = np.zeros(BUCKETS + 1, dtype=np.int64)
    for row in docs.select("text").mapInArrow(count, "bucket long, found long").groupBy("bucket").agg(F.sum("found").alias("found")).collect():
        total[row.bucket] = row.found
    return total


def fit(texts: list[str], languages: list[str], frequencies: np.ndarray, epochs: int = 4, rate: float = 1.0, smoothing: float = 1.0,
        l1: float = 0.02, l2: float = 0.01) -> LanguageModel:
    """Fit a model, given the ``document_frequencies``; every fifth text only serves the temperature."""
    model = LanguageModel(sorted(set(languages)))
    target = [model.languages.index(x) for x in languages]
    model.idf = np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1
    rows = [model.features(text) for text in texts]
    order = np.random.default_rng(5).permutation(len(texts))
    held, learned = (order[::5], np.setdiff1d(order, order[::5])) if len(order) >= 10 else (order, order)

    # Per coordinate: z collects the gradients, n their squares; the weights follow from both.
    z, n = np.zeros_like(model.weights), np.zeros_like(model.weights)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((smoothing + np.sqrt(n)) / rate + l2)

    rng = np.random.default_rng(6)
    for _ in range(epochs):
        for i in rng.permutation(learned):
            buckets, values = rows[i]
            zi, ni = z[buckets], n[buckets]
            w = weights(zi, ni)
            error = _softmax(values @ w)
            error[target[i]] -= 1
            gradient = values[:, None] * error
            total = ni + gradient ** 2
            z[buckets] = zi + gradient - (np.sqrt(total) - np.sqrt(ni)) / rate * w
            n[buckets] = total
    model.weights = weights(z, n)

    scores = np.array([rows[i][1] @ model.weights[rows[i][0]] for i in held])
    truth = np.array([target[i] for i in held])
    loss = lambda t: -np.log(_softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean()
    model.temperature = float(min(np.geomspace(0.02, 20, 120), key=loss))
    return model


def sample_per_language(labelled: DataFrame, most: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """``lang`` and ``text`` of about ``most`` documents of each language (``doc_id``, ``lang``, ``text``)."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.select("doc_id", "lang").withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)
    return labelled.join(chosen.select("doc_id").distinct(), "doc_id", "left_semi").select("lang", "text")


def fit_model(labelled: DataFrame, most: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fit a model in one task on the bounded sample; None where no document is labelled."""
    def train(batches):
        rows = sorted((x, t) for b in batches for x, t in zip(b.column("lang").to_pylist(), b.column("text").to_pylist(), strict=True))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit([t for _, t in rows], [x for x, _ in rows], frequencies))])], names=["model"])

    usable = labelled.where("doc_id is not null and lang is not null and text rlike '\\\\p{L}'")
    frequencies = document_frequencies(usable)
    found = sample_per_language(usable, most).repartition(1).mapInArrow(train, "model binary").collect()
    return pickle.loads(found[0].model) if found else None


def with_language(docs: DataFrame, model: LanguageModel | None, text: str = "text", to: str = "lang_pred",
                  score: str = "score") -> DataFrame:
    """``docs`` with the predicted language and its calibrated probability."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = StructType([*docs.schema.fields, StructField(to, StringType()), StructField(score, DoubleType())])

    def classify(batch: pa.RecordBatch) -> pa.RecordBatch:
        known = shared.value
        found = [known.predict(t) if known else (UNDETERMINED, 0.0) for t in batch.column(text).to_pylist()]
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array([x for x, _ in found], pa.string()),
                                           pa.array([s for _, s in found], pa.float64())], names=[*batch.schema.names, to, score])

    return map_texts(docs, text, schema, classify)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: one in four, by the checksum of its identifier."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def in_a_language(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``lang`` and any others) without those of no language.

    These are texts without letters, and texts that are hardly more like one of
    the learned languages than like another. Where nothing can be learned from,
    all texts with letters stay.
    """
    model = fit_model(docs.select("doc_id", "lang", "text").where(~held_out(F.col("doc_id"))))
    if model is None:
        return docs.where(r"text rlike '\\p{L}'")
    to, score = "predicted language", "its probability"
    least = LEAST_OVER_GUESS / len(model.languages) if len(model.languages) > 1 else 0.0
    return with_language(docs, model, to=to, score=score).where((F.col(to) != UNDETERMINED) & (F.col(score) >= least)).drop(to, score)


def languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, by a model that has not seen one document in four."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text", held_out(F.col("doc_id")).alias("held_out"))
    model = fit_model(docs.where("not held_out").drop("held_out"))
    return with_language(docs.select("doc_id", "held_out", "text"), model).drop("text")
