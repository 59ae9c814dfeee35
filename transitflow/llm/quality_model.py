"""Quality scores from positive and unlabelled texts.

A logistic model on text statistics is fitted with the non-negative unbiased risk of
positive-unlabelled learning: trusted texts are the positives, all other web text is unlabelled,
and the class prior tells how much of it is good. Labels of bad texts serve only to estimate the prior.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitflow.llm.batches import map_rows
from transitflow.llm.wordhash import combine, hash_words, text_slices

#: Statistics of a text, each from 0 to about 1.
STATISTICS = ["length", "word_length", "upper", "digits", "symbols", "exclamations", "other_signs", "variety", "repeated_windows", "echoed_words", "lines"]

_SIGNS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "symbols": b"#*$%&|<>{}[]\\^~=_", "exclamations": b"!?", "other_signs": b".,;:'\"()-/+@`", "lines": b"\n"}
_KINDS = np.zeros((256, len(_SIGNS)), bool)
for _k, _bytes in enumerate(_SIGNS.values()):
    _KINDS[list(_bytes), _k] = True


def _shares(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Share of true flags between consecutive bounds; 0 where nothing lies between them."""
    sums = np.concatenate([[0], np.cumsum(flags)])
    return (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of STATISTICS for each text."""
    parts = []
    for _, data, offsets in text_slices(texts):
        words, starts, _ends = hash_words(data)
        bounds = np.searchsorted(starts, offsets)
        count = np.diff(bounds)
        sizes = np.diff(offsets) - 1
        out = {name: _shares(_KINDS[data, k], offsets) for k, name in enumerate(_SIGNS)}
        owner = np.repeat(np.arange(len(count), dtype=np.uint64), count)
        out["length"] = np.log1p(count) / 10
        out["word_length"] = np.minimum(sizes / np.maximum(count, 1), 40) / 20
        out["variety"] = _distinct_share(words, owner, len(count))
        windows = combine(words, 3)
        inside = owner[2:] == owner[: len(windows)] if len(windows) else np.zeros(0, bool)
        out["repeated_windows"] = 1 - _distinct_share(windows[inside], owner[: len(windows)][inside], len(count))
        echoed = np.zeros(len(words), bool)
        echoed[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
        out["echoed_words"] = _shares(echoed, bounds)
        out["lines"] = np.minimum(out["lines"] * 20, 1)
        parts.append(np.stack([out[name] for name in STATISTICS], axis=1))
    return np.concatenate(parts) if parts else np.zeros((0, len(STATISTICS)))


def _distinct_share(values: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Distinct values of each text, as a share of its values; 1 where it has none."""
    order = np.argsort(values, kind="stable")  # within equal values, owners stay in order
    values, owners = values[order], owner[order].astype(np.int64)
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
    total = np.bincount(owners, minlength=texts)
    return np.where(total, np.bincount(owners[new], minlength=texts) / np.maximum(total, 1), 1.0)


def with_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the key and STATISTICS of its whole text. A null text counts as empty."""
    kind = docs.schema[key].dataType.simpleString()

    def measure(rows: pa.RecordBatch) -> pa.RecordBatch:
        found = text_statistics(rows["text"])
        return pa.RecordBatch.from_arrays([rows["key"], *(pa.array(found[:, k]) for k in range(found.shape[1]))], [key, *STATISTICS])

    return map_rows(docs, {key: "key", text: "text"}, ", ".join([f"`{key}` {kind}", *(f"{x} double" for x in STATISTICS)]), measure)


@dataclass
class QualityModel:
    """A weight for each statistic and each of its squares, after scaling."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def score(self) -> Column:
        """The score as a column over STATISTICS."""
        total = F.lit(float(self.bias))
        for k, name in enumerate(STATISTICS):
            for power, at in ((1, k), (2, k + len(STATISTICS))):
                value = F.col(name) if power == 1 else F.col(name) * F.col(name)
                scaled = (value - float(self.mean[at])) / float(self.scale[at])
                total = total + F.greatest(F.lit(-8.0), F.least(F.lit(8.0), scaled)) * float(self.weights[at])
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def fit_quality_model(statistics: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", sample: int = 30_000, steps: int = 600) -> QualityModel:
    """Learn from rows with label 1 as positives and all of `statistics` as unlabelled text.

    The class prior is the share of label 1 among the labelled rows of `statistics`. At most about
    `sample` positives and as many unlabelled rows, chosen by a hash of their key, are fitted.
    Without any positive row every score is 0.5.
    """
    marked = statistics.join(labels.select(key, F.col(label).alias("_label")).where("_label is not null").dropDuplicates([key]), key, "left")
    total, positive, negative = marked.select(F.count(F.lit(1)), F.count_if(F.col("_label") == 1), F.count_if(F.col("_label") == 0)).first()
    size = 2 * len(STATISTICS)
    if not positive:
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(size), 0.0, 0.5)
    prior = min(max(positive / (positive + negative), 0.01), 0.99)

    def rows(part: DataFrame, count: int) -> np.ndarray:
        chosen = part.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(min(1.0, sample / max(count, 1)) * (1 << 30))).limit(2 * sample)
        x = chosen.select(STATISTICS).toPandas().to_numpy()
        return np.concatenate([x, x * x], axis=1)

    trusted, web = rows(marked.where("_label = 1"), positive), rows(marked, total)
    if not len(trusted):
        trusted = rows(marked.where("_label = 1"), 1)
    mean, scale = web.mean(axis=0), web.std(axis=0) + 1e-3
    p, u = (np.clip((x - mean) / scale, -8, 8) for x in (trusted, web))
    weights, bias = _minimise_risk(p, u, prior, steps)
    return QualityModel(mean, scale, weights, bias, prior)


def _minimise_risk(p: np.ndarray, u: np.ndarray, prior: float, steps: int, rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Adam steps on the non-negative unbiased risk with the sigmoid loss."""
    p, u = (np.column_stack([x, np.ones(len(x))]) for x in (p, u))
    w = np.zeros(p.shape[1])
    w[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        sp, su = (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) for x in (p, u))
        slope_p, slope_u = (sp * (1 - sp)) @ p / len(p), (su * (1 - su)) @ u / len(u)
        as_negative = su.mean() - prior * sp.mean()
        from_negative = slope_u - prior * slope_p
        # A negative estimate of a risk means overfitting: step back along it instead.
        gradient = -prior * slope_p + from_negative if as_negative >= 0 else -from_negative
        gradient = gradient + decay * np.append(w[:-1], 0)
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        w = w - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])
