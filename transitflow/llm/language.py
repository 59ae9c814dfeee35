"""Language identification with sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed n-grams of one to three characters. The weights are learned
with follow-the-regularised-leader (FTRL-proximal) steps, whose elastic-net penalty keeps most of
them at zero; a temperature, fitted on texts that the weights have not seen, calibrates the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.llm.batches import map_rows, row_slices

UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")


def ngram_counts(text: str, buckets: int) -> np.ndarray:
    """How often n-grams of one to three characters of the lower-cased text fall into each bucket."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    counts = np.zeros(buckets)
    mixed = np.zeros(len(codes), np.uint32)
    for size in range(1, 4):
        if len(codes) < size:
            break
        mixed = (mixed[: len(codes) - size + 1] + codes[size - 1 :] + np.uint32(size)) * np.uint32(0x9E3779B1)
        mixed = mixed ^ (mixed >> np.uint32(15))
        counts += np.bincount(mixed % np.uint32(buckets), minlength=buckets)
    return counts


@dataclass
class LanguageModel:
    """Weights (bucket by language), inverse document frequencies and the temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    idf: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its calibrated probability; `und` and 0 without a letter."""
        if not text or not self.languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        vector = _scaled(ngram_counts(text, len(self.idf)), self.idf)
        p = _softmax((vector @ self.weights + self.bias) / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def _scaled(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vector = np.log1p(counts) * idf
    return vector / max(float(np.linalg.norm(vector)), 1e-9)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def document_frequencies(docs: DataFrame, buckets: int, text: str = "text") -> tuple[int, np.ndarray]:
    """Number of texts, and for each n-gram bucket the number of texts that fill it, over all rows.

    Tasks count their own rows first, so each sends at most `buckets` rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = np.zeros(buckets, np.int64), 0
        for batch in batches:
            for rows in row_slices(batch):
                for x in rows[0].to_pylist():
                    found += ngram_counts(x, buckets) > 0
                    total += 1
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(found[at], total))], ["bucket", "texts"])

    rows = docs.select(F.col(text)).dropna().mapInArrow(count, "bucket bigint, texts bigint").groupBy("bucket").agg(F.sum("texts")).collect()
    found = np.zeros(buckets, np.int64)
    total = 0
    for bucket, texts in rows:
        if bucket < 0:
            total = texts
        else:
            found[bucket] = texts
    return total, found


def fit_language_model(docs: DataFrame, text: str = "text", label: str = "lang", buckets: int = 1 << 14, sample: int = 1200, epochs: int = 3, alpha: float = 2.0, l1: float = 1e-3, l2: float = 1e-3) -> LanguageModel:
    """Learn from the labelled rows of `docs`; rows with a null text or label are not used.

    Document frequencies come from all rows. The weights are fitted on about `sample` texts of each
    language, chosen by a hash of the text; a fifth of these only calibrates the temperature.
    """
    used = docs.select(F.col(text).alias("text"), F.col(label).cast("string").alias("label")).where("text is not null and label is not null")
    total, found = document_frequencies(used, buckets)
    idf = np.log((1 + total) / (1 + found)) + 0.1
    sizes = {r["label"]: r["count"] for r in used.groupBy("label").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((buckets, 0)), np.zeros(0), idf, 1.0)
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, sample / n))])
    chosen = used.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share[F.col("label")] * (1 << 30)).limit(2 * sample * len(languages)).toPandas()
    chosen = chosen.sample(frac=1, random_state=0)
    vectors, labels = [], np.array([languages.index(x) for x in chosen["label"]])
    for x in chosen["text"]:
        vector = _scaled(ngram_counts(x, buckets), idf)
        at = np.flatnonzero(vector)
        vectors.append((at, vector[at]))
    held = np.arange(len(labels)) % 5 == 4 if len(labels) >= 20 else np.ones(len(labels), bool)
    learned = np.flatnonzero(~held) if not held.all() else np.arange(len(labels))
    weights, bias = _follow_leader(vectors, labels, learned, len(languages), buckets, epochs, alpha, l1, l2)
    logits = np.array([v @ weights[at] + bias for at, v in (vectors[k] for k in np.flatnonzero(held))])
    temperatures = np.geomspace(0.05, 20, 120)
    losses = [-np.log(_softmax(logits / t)[np.arange(len(logits)), labels[held]] + 1e-12).mean() for t in temperatures]
    return LanguageModel(languages, weights.astype(np.float32), bias, idf, float(temperatures[int(np.argmin(losses))]))


def _follow_leader(vectors, labels, learned, classes, buckets, epochs, alpha, l1, l2) -> tuple[np.ndarray, np.ndarray]:
    """FTRL-proximal over single texts; the last row of the state is the bias, which has no penalty."""
    z, n = np.zeros((buckets + 1, classes)), np.zeros((buckets + 1, classes))

    def weights_of(at: np.ndarray) -> np.ndarray:
        penalty = np.where(at == buckets, 0.0, 1.0)[:, None]
        kept = np.maximum(np.abs(z[at]) - l1 * penalty, 0) * -np.sign(z[at])
        return kept / ((1.0 + np.sqrt(n[at])) / alpha + l2 * penalty)

    for _ in range(epochs):
        for k in learned:
            at, values = np.append(vectors[k][0], buckets), np.append(vectors[k][1], 1.0)
            w = weights_of(at)
            error = _softmax(values @ w)
            error[labels[k]] -= 1
            gradient = values[:, None] * error
            squares = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(squares) - np.sqrt(n[at])) / alpha * w
            n[at] = squares
    final = weights_of(np.arange(buckets + 1))
    return final[:-1], final[-1]


def predict_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the key, `lang_pred` and `score` (0 to 1), from the whole text alone.

    Null or empty texts and texts without a letter give `und` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[key].dataType.simpleString()

    def predict(rows: pa.RecordBatch) -> pa.RecordBatch:
        found = [shared.value.predict(x) for x in rows["text"].to_pylist()]
        return pa.RecordBatch.from_arrays([rows["key"], pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], [key, "lang_pred", "score"])

    return map_rows(docs, {key: "key", text: "text"}, f"`{key}` {kind}, lang_pred string, score double", predict)
