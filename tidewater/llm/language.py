"""Language identification by sparse multinomial logistic regression on character n-grams.

Features are TF-IDF weights of hashed character n-grams. Document frequencies are counted over
all labelled texts; the weights are fitted on a sample of bounded size, one text at a time, by
follow-the-regularised-leader with an elastic-net penalty, which leaves most of them at zero.
A temperature fitted on texts set aside turns the scores into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import map_batches, table

UNKNOWN = "und"
BUCKETS = 1 << 15
FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)

# Most labelled texts that the weights are fitted on, shared out evenly among the languages.
FIT_TEXTS = 6_000


def ngram_counts(text: str) -> np.ndarray:
    """How often each bucket's n-grams of one to three characters occur in the whole text."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    one = (codes + np.uint32(1)) * FACTORS[0]
    two = one[:-1] + (codes[1:] + np.uint32(7)) * FACTORS[1]
    three = two[:-1] + (codes[2:] + np.uint32(13)) * FACTORS[2]
    return sum(np.bincount((part ^ part >> np.uint32(15)) * FACTORS[0] >> np.uint32(17), minlength=BUCKETS) for part in (one, two, three))


@dataclass
class Model:
    """Fitted classifier: languages, inverse document frequencies, weights and temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Buckets with n-grams of the text, and their weights, which have length one."""
        counts = ngram_counts(text)
        at = np.flatnonzero(counts)
        values = (1 + np.log(counts[at])) * self.idf[at]
        return at, values / max(np.linalg.norm(values), 1e-12)

    def scores(self, text: str) -> np.ndarray:
        at, values = self.features(text)
        return values @ self.weights[at] + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without any letter."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        odds = softmax(self.scores(text) / self.temperature)
        best = int(np.argmax(odds))
        return self.languages[best], float(odds[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit_weights(
    model: Model, examples: list[tuple[int, np.ndarray, np.ndarray]], rounds: int = 3,
    rate: float = 0.5, lasso: float = 0.02, ridge: float = 0.1,
) -> None:
    """Fits weights by follow-the-regularised-leader; the last row of the state is the bias."""
    state = np.zeros((2, BUCKETS + 1, len(model.languages)))

    def current(at: np.ndarray) -> np.ndarray:
        pull, squares = state[:, at]
        size = np.maximum(np.abs(pull) - lasso, 0)
        return -np.sign(pull) * size / ((1 + np.sqrt(squares)) / rate + ridge)

    for _ in range(rounds):
        for label, at, values in examples:
            at, values = np.append(at, BUCKETS), np.append(values, 1.0)
            weights = current(at)
            error = softmax(values @ weights)
            error[label] -= 1
            slope = values[:, None] * error
            squares = state[1, at]
            state[0, at] += slope - (np.sqrt(squares + slope**2) - np.sqrt(squares)) / rate * weights
            state[1, at] = squares + slope**2
    weights = current(np.arange(BUCKETS + 1))
    model.weights, model.bias = weights[:-1].astype(np.float32), weights[-1]


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of all texts each bucket occurs, and the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                found[:-1] += ngram_counts(text.as_py()) > 0
                found[-1] += 1
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(found[at], pa.int64())], ["bucket", "n"])

    totals = np.zeros(BUCKETS + 1, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals[:-1], int(totals[-1])


def fit(labelled: DataFrame, most_texts: int = FIT_TEXTS) -> Model:
    """Learns from rows with ``text`` and ``lang``; those with a null in either are left out.

    The weights and the temperature come from up to about ``most_texts`` rows, chosen by a hash of
    the text; everything else is counted over all rows. Without any labelled text, the model
    calls every text ``und``.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    model = Model(languages, np.ones(BUCKETS), np.zeros((BUCKETS, len(languages))), np.zeros(len(languages)))
    if not languages:
        return model
    frequencies, n = document_frequencies(labelled)
    model.idf = np.log((1 + n) / (1 + frequencies)) + 1
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, most_texts / len(languages) / sizes[lang]))))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003))
    chosen = labelled.withColumn("draw", draw).where(F.col("draw") < share[F.col("lang")] * 1_000_003)
    rows = chosen.distinct().collect()  # a text with very many copies is one example
    rows.sort(key=lambda row: (row.draw, row.lang, row.text))
    examples = [(languages.index(row.lang), *model.features(row.text)) for row in rows]
    aside = [x for i, x in enumerate(examples) if i % 5 == 4]
    fit_weights(model, [x for i, x in enumerate(examples) if i % 5 != 4])
    if aside:
        labels = np.array([label for label, *_ in aside])
        scores = np.array([values @ model.weights[at] + model.bias for _, at, values in aside])
        loss = lambda t: -np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean()
        model.temperature = float(min(np.geomspace(0.05, 10, 80), key=loss))
    return model


def language_of(model: Model) -> Callable[[str], Column]:
    """A function of a text column that gives lang_pred and score as a struct, as ``identify``."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(text) for text in texts], columns=["lang_pred", "score"])

    # Else Spark would run it once for each place where the result is used.
    return F.pandas_udf(predict, "lang_pred string, score double").asNondeterministic()


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Gives lang_pred and score for the ``doc_id`` of every row; the whole text is looked at.

    A null text and one without any letter are ``und`` with score 0. Repeated rows get the same
    answer; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [shared.value.predict(text.as_py()) for text in batch.column(1)]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())],
            ["doc_id", "lang_pred", "score"],
        )

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), predict, "doc_id long, lang_pred string, score double")


def held_out(doc_id: str, folds: int) -> Column:
    """Remainder of the id's checksum, by which documents are dealt into ``folds`` parts."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; a fifth of them, set aside by id, is never learned from."""
    docs = table(spark, base_dir, "documents")
    model = fit(docs.where(held_out("doc_id", 5) != 0))
    return identify(docs, model).withColumn("held_out", F.coalesce(held_out("doc_id", 5) == 0, F.lit(False))).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
