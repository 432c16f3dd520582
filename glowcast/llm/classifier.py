"""Learn text quality from trusted good examples and unlabelled text alone.

A logistic model is fitted by non-negative positive-unlabelled learning: with
the share of good texts among the unlabelled ones known, the risk on bad texts
follows from the unlabelled and the good ones, and where an estimate of it would
fall below zero the step goes the other way. That share, the class prior, is
estimated first: a plain model of good against unlabelled text ranks held-back
texts, and the lowest ratio of unlabelled to good texts above a threshold bounds
the prior.

A text's features are the hashed shape trigrams of its bytes (letters, capitals
and digits as one sign each) and how often its words and word triples repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glowcast.llm.grams import ngrams, slices, text_bytes, words
from glowcast.llm.scratch import discard, stored

HASHED, EXTRA = 1024, 4
#: Trusted texts that a fit uses at most.
SAMPLE = 6000
#: Steps over all unlabelled texts, and the weight of the penalty on large weights.
STEPS, PENALTY = 4, 1e-4

_SHAPE = np.arange(256, dtype=np.uint32)
_SHAPE[97:123], _SHAPE[65:91], _SHAPE[48:58], _SHAPE[128:] = 97, 65, 48, 97


def features(texts: pa.Array) -> np.ndarray:
    """One row of features per text; each row's hashed part has length 1, or 0 for texts under three bytes."""
    data, offsets = text_bytes(texts)
    out = np.zeros((len(texts), HASHED + EXTRA), dtype=np.float32)
    shape = _SHAPE[data]
    trigrams = np.zeros(len(data), dtype=np.uint32)
    if len(data) > 2:
        trigrams[:-2] = shape[:-2] << 16 | shape[1:-1] << 8 | shape[2:]
    bucket = ((trigrams * np.uint32(0x9E3779B1)) >> np.uint32(22)).astype(np.int64)
    hashes, first = words(texts)
    triples = ngrams(hashes, 3)
    for i, (a, b, v, w) in enumerate(zip(offsets[:-1], offsets[1:], first[:-1], first[1:], strict=True)):
        if b - a > 2:
            counts = np.sqrt(np.bincount(bucket[a : b - 2], minlength=HASHED))
            out[i, :HASHED] = counts / np.sqrt(b - a - 2)
        if w - v > 3:
            again = 1 - len(np.unique(triples[v : w - 2])) / (w - v - 2)
            out[i, HASHED:] = (np.mean(hashes[v + 1 : w] == hashes[v : w - 1]), again, min(1.0, (w - v) / 50), 1.0)
    return out


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float
    prior: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights + self.bias, -30, 30)))


def _descend(good: np.ndarray, mixed: np.ndarray, prior: float | None, steps: int = 1500, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Adam over whole batches; without a prior the unlabelled texts count as bad."""
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    good, mixed = (np.hstack([x, np.ones((len(x), 1), np.float32)]) for x in (good, mixed))
    w = np.zeros(good.shape[1], dtype=np.float64)
    m, v = np.zeros_like(w), np.zeros_like(w)
    draw = np.random.default_rng(0)
    for step in range(1, steps + 1):
        g, u = good[draw.integers(0, len(good), 512)], mixed[draw.integers(0, len(mixed), 512)]
        pg, pu = sigmoid(g @ w), sigmoid(u @ w)
        on_good, on_mixed = (pg - 1) @ g / len(g), pu @ u / len(u)
        if prior is None:
            slope = on_good + on_mixed
        else:
            # Risk of calling bad texts good: what unlabelled text has beyond its good share.
            bad = -np.log1p(-np.minimum(pu, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(pg, 1 - 1e-12)).mean()
            on_bad = on_mixed - prior * (pg @ g / len(g))
            slope = prior * on_good + on_bad if bad >= 0 else -on_bad
        slope = slope + decay * w
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        w -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def _as_rows(packed: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Features of texts from their stored form, with a constant column for the bias."""
    table = np.frombuffer(b"".join(packed.to_pylist()), dtype=np.float16).reshape(-1, HASHED + EXTRA).astype(np.float32)
    return np.hstack([table, np.ones((len(table), 1), np.float32)])


def _all_features(docs: DataFrame) -> DataFrame:
    """``row``: features of every text in 16-bit numbers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.record_batch([part.column("doc_id"), pa.array([r.tobytes() for r in features(part.column("text")).astype(np.float16)], pa.binary())], names=["doc_id", "row"])

    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row binary")


def _total(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``measure`` over all stored rows; each task sends one vector, and they are added up in groups."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = measure(_as_rows(batch.column("row").slice(start, 4096))).astype(np.float64)
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

    sums = rows.select("row").mapInArrow(add, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow().sort_by("place")
    return sums["value"].to_numpy()


def class_prior(good: np.ndarray, sample: np.ndarray, mixed: DataFrame, n_mixed: int) -> float:
    """Share of good texts among all unlabelled ones.

    A model that tells half of the good texts from a sample ranks the other half and every unlabelled text.
    """
    weights, bias = _descend(good[::2, :-1], sample[:, :-1], None, steps=400)
    ranking = np.append(weights, bias)
    g = np.sort(good[1::2] @ ranking)
    if len(g) < 20 or n_mixed < 20:
        return 0.5
    levels = np.quantile(g, np.linspace(0, 0.8, 41))
    above = _total(mixed, lambda rows: ((rows @ ranking)[:, None] >= levels).sum(axis=0)) / n_mixed
    return float(np.clip((above / (1 - np.searchsorted(g, levels) / len(g))).min(), 0.05, 0.98))


def _refined(start: np.ndarray, good: np.ndarray, sample: np.ndarray, mixed: DataFrame, n_mixed: int, prior: float) -> np.ndarray:
    """Weights after steps along the risk's slope over every unlabelled text.

    The sample only supplies the curvature that sets the length of the steps. A step
    that would push the risk on bad texts below zero is halved, and given up if that doesn't help.
    """
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    softplus = lambda x: np.logaddexp(0, np.clip(x, -30, 30))

    def measured(w: np.ndarray) -> tuple[float, float, np.ndarray]:
        def sums(rows: np.ndarray) -> np.ndarray:
            z = rows @ w
            return np.append(sigmoid(z) @ rows, softplus(z).sum())

        found = _total(mixed, sums) / n_mixed
        bad = found[-1] - prior * softplus(good @ w).mean()
        return prior * softplus(-(good @ w)).mean() + bad + PENALTY / 2 * w @ w, bad, found[:-1] - prior * good.mean(axis=0) + PENALTY * w

    w, (risk, _, slope) = start, measured(start)
    for _ in range(STEPS):
        p = sigmoid(sample @ w)
        curve = (sample * (p * (1 - p))[:, None]).T @ sample / len(sample) + PENALTY * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        for share in (1.0, 0.5, 0.25):
            tried = measured(w - share * step)
            if tried[1] >= 0 and tried[0] < risk:
                w, (risk, _, slope) = w - share * step, tried
                break
        else:
            return w
    return w


def fit(docs: DataFrame, good: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit on at most ``sample`` good texts, chosen by a hash of their ids, and on every unlabelled text.

    ``docs`` holds the texts that may be used and ``good`` the ids of trusted ones. The prior
    and the risk on unlabelled text are sums over all of ``docs``; as many of them as there are good ones
    also start the fit. Without any trusted text every score is 0.5.
    """
    every = stored(_all_features(docs.where("doc_id is not null")), "features")
    order = F.xxhash64("doc_id")
    draw = lambda rows: rows.orderBy(order, "doc_id").limit(sample).toArrow().sort_by("doc_id")
    trusted = every.join(good.select("doc_id").distinct(), "doc_id", "left_semi")
    known = _as_rows(draw(trusted)["row"])
    if not len(known):
        return QualityModel(np.zeros(HASHED + EXTRA), 0.0, 0.5)
    shuffle = np.random.default_rng(1).permutation
    mixed = _as_rows(draw(every)["row"])
    known, mixed, n = known[shuffle(len(known))], mixed[shuffle(len(mixed))], every.count()
    prior = class_prior(known, mixed, every, n)
    start = np.append(*_descend(known[:, :-1], mixed[:, :-1], prior))
    weights = _refined(start, known, mixed, every, n, prior)
    discard(every)
    return QualityModel(weights[:-1], float(weights[-1]), prior)


def scored(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score)`` of every row; only the text is looked at, and null counts as empty."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.record_batch([part.column("doc_id"), pa.array(model.scores(features(part.column("text"))), pa.float64())], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
