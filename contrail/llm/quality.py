"""Quality classifier: naive Bayes support vectors over byte n-grams.

Each n-gram that a text holds counts once, scaled by the log ratio of its frequency in good and
bad texts. A linear classifier with hinge loss is fitted to these by dual coordinate descent,
and a logistic curve, fitted on texts set aside, turns its margin into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.labelled_samples import in_fold, labelled_sample
from contrail.llm.text_arrays import slices
from contrail.sources.tables import read_input

PER_LABEL = 3000
GRAM_BYTES = (2, 4)
FEATURE_BITS = 16
GOOD_FROM = 0.3


@dataclass
class QualityModel:
    """``weights`` of n-gram indicators with the log-count ratios worked in; ``ratios`` for the
    length of a text's scaled vector; the logistic curve's slope and shift."""

    weights: np.ndarray
    ratios: np.ndarray
    slope: float
    shift: float

    def margin(self, present: np.ndarray) -> float:
        """``present``: the distinct features of one text."""
        size = np.sqrt(self.ratios[present] @ self.ratios[present])
        return float(self.weights[present].sum() / size) if size else 0.0

    def score(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30)))


def text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct n-gram features of each text."""
    seen = np.zeros(1 << FEATURE_BITS, bool)
    for low, high, data, offsets in slices(texts):
        codes = data.astype(np.uint32) + np.uint32(1)
        hashed, rolled = [], codes
        for n in range(2, max(GRAM_BYTES) + 1):
            rolled = rolled[:-1] * np.uint32(0x01000193) ^ codes[n - 1 :]
            if n in GRAM_BYTES:
                mixed = (rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x9E3779B1)
                hashed.append((n, (mixed >> np.uint32(32 - FEATURE_BITS)).astype(np.int32)))
        for start, end in zip(offsets, offsets[1:]):
            seen[:] = False
            for n, grams in hashed:
                seen[grams[start : max(start, end - n + 1)]] = True
            yield np.flatnonzero(seen)


def _descend(rows: list[np.ndarray], ratios: np.ndarray, good: np.ndarray, cost: float, rounds: int) -> np.ndarray:
    """Weights of the scaled features with least hinge loss plus half their squared length.

    One dual variable a text is set to its optimum at a time. Both classes weigh the same.
    """
    weights, duals = np.zeros(len(ratios)), np.zeros(len(rows))
    signs = np.where(good, 1.0, -1.0)
    limits = cost * np.where(good, len(good) / (2 * good.sum()), len(good) / (2 * (~good).sum()))
    scaled = [ratios[r] / max(np.sqrt(ratios[r] @ ratios[r]), 1e-12) for r in rows]
    random = np.random.default_rng(0)
    for _ in range(rounds):
        for i in random.permutation(len(rows)):
            slope = signs[i] * (weights[rows[i]] @ scaled[i]) - 1
            new = min(max(duals[i] - slope, 0.0), limits[i])  # the scaled vector has length one
            if new != duals[i]:
                weights[rows[i]] += (new - duals[i]) * signs[i] * scaled[i]
                duals[i] = new
    return weights


def fit_quality(texts: pa.Array, good: np.ndarray, share_good: float, cost: float = 1.0, rounds: int = 12) -> QualityModel:
    """``share_good``: the share of good texts where the model will be used; the sample may
    hold another one. With one class only, every text gets that share as its score."""
    size = 1 << FEATURE_BITS
    model = QualityModel(np.zeros(size), np.ones(size), 0.0, float(np.log((share_good + 1e-6) / (1 - share_good + 1e-6))))
    rows = list(text_features(texts))
    aside = np.arange(len(rows)) % 4 == 3
    if not all((good[part] == kind).any() for part in (aside, ~aside) for kind in (True, False)):
        return model
    fitted = [r for r, a in zip(rows, aside) if not a]
    kinds = good[~aside]
    counts = [np.bincount(np.concatenate([r for r, k in zip(fitted, kinds) if k == kind]), minlength=size) + 1.0 for kind in (True, False)]
    model.ratios = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    model.weights = _descend(fitted, model.ratios, kinds, cost, rounds) * model.ratios
    margins = np.array([model.margin(r) for r, a in zip(rows, aside) if a])
    kinds = good[aside]
    weigh = np.where(kinds, share_good / kinds.sum(), (1 - share_good) / (~kinds).sum())
    model.slope = 1.0
    for _ in range(100):  # Newton steps on the weighted log loss
        chance = model.score(margins)
        error, bend = weigh * (kinds - chance), weigh * chance * (1 - chance)
        slope = np.array([error @ margins - 1e-4 * model.slope, error.sum()])
        curve = np.array([[bend @ margins**2 + 1e-4, bend @ margins], [bend @ margins, bend.sum() + 1e-6]])
        step = np.clip(np.linalg.solve(curve, slope), -1, 1)
        model.slope, model.shift = model.slope + step[0], model.shift + step[1]
    return model


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``score``: the chance that a text is good.

    Null and empty texts have no n-grams and get the curve's value at margin zero. Every row of
    ``docs`` gives one row; other columns are not read, so their names do not matter.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = np.array([model.margin(present) for present in text_features(batch.column(1))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(margins), pa.float64())], names=[id_col, "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(run, f"`{id_col}` {kind}, score double")


def train_quality(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> QualityModel:
    """Fit on up to ``per_label`` documents of each value of ``labels.quality``. Documents whose
    id's CRC-32 leaves remainder 0 by 5 are held out for measuring."""
    known = labels.where(~in_fold("doc_id", 5, 0)).select("doc_id", F.col("quality").alias("label"))
    share = known.agg(F.avg("label").alias("share")).first()["share"]
    sample = labelled_sample(docs, known, per_label)
    return fit_quality(sample["text"].combine_chunks(), sample["label"].to_numpy() == 1, 0.5 if share is None else share)


def quality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the chance that it is of good quality, and whether it is worth keeping."""
    docs = read_input(spark, data_dir, "documents")
    scored = score_quality(docs, train_quality(docs, read_input(spark, data_dir, "labels")))
    return scored.select(
        "doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )
