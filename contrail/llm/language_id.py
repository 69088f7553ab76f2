"""Language identification with a small convolutional network over bytes.

A text is read in windows of fixed length. Filters of several widths pass over a window's bytes,
the strongest answer of each filter is kept, and a softmax layer turns the answers into language
chances. A text's chances are the mean over all its windows, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.labelled_samples import in_fold, labelled_sample
from contrail.llm.text_arrays import LOWER, expand, slices
from contrail.sources.tables import read_input

PER_LANGUAGE = 1000
WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """``filters[i][j]``: for filter width i, the weight of each byte at offset j (byte 0 fills
    up short windows and weighs nothing); then the softmax layer."""

    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    shift: np.ndarray

    def strongest(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest answer in each window, at least zero, and its position."""
        answers, places = [], []
        for weights in self.filters:
            span = windows.shape[1] - len(weights) + 1
            sums = weights[0][windows[:, :span]]
            for offset in range(1, len(weights)):
                sums += weights[offset][windows[:, offset : offset + span]]
            answers.append(sums.max(axis=1))
            places.append(sums)
        return np.maximum(np.concatenate(answers, axis=1) + self.bias, 0), places

    def chances(self, answers: np.ndarray) -> np.ndarray:
        logits = answers @ self.output + self.shift
        logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return logits / logits.sum(axis=1, keepdims=True)


def text_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of all texts, the number of each window's text, and its bytes in use."""
    size = np.diff(offsets)
    counts = -(-size // WINDOW_BYTES)
    text = np.repeat(np.arange(len(size)), counts)
    start = offsets[:-1][text] + expand(np.zeros(len(size), np.int64), counts) * WINDOW_BYTES
    used = np.minimum(offsets[1:][text] - start, WINDOW_BYTES)
    padded = np.concatenate([LOWER[data], np.zeros(WINDOW_BYTES, np.uint8)])
    windows = padded[start[:, None] + np.arange(WINDOW_BYTES)]
    windows[np.arange(WINDOW_BYTES) >= used[:, None]] = 0
    return windows, text, used


def fit_languages(texts: pa.Array, labels: list[str], windows_per_text: int = 4, rounds: int = 12) -> LanguageModel:
    """Fit by stochastic gradient descent with per-weight rates. Long texts give up to
    ``windows_per_text`` windows, evenly spaced, so that none outweighs the others."""
    languages = sorted(set(labels))
    random = np.random.default_rng(0)
    count = len(WIDTHS) * FILTERS
    filters = [random.normal(0, 0.3, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
    for weights in filters:
        weights[:, 0] = 0
    model = LanguageModel(
        languages, filters, np.zeros(count, np.float32), random.normal(0, 0.3, (count, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)
    )
    if len(languages) < 2:
        return model
    numbers = np.array([languages.index(x) for x in labels])
    chosen, targets = [], []
    for low, _, data, offsets in slices(texts):
        windows, text, _ = text_windows(data, offsets)
        place = np.arange(len(text)) - np.searchsorted(text, text)
        step = np.maximum(np.bincount(text, minlength=len(offsets) - 1) // windows_per_text, 1)[text]
        keep = (place % step == 0) & (place // step < windows_per_text)
        chosen.append(windows[keep])
        targets.append(numbers[low + text[keep]])
    chosen, targets = np.concatenate(chosen), np.concatenate(targets)
    weights = [*model.filters, model.bias, model.output, model.shift]
    sums = [np.full_like(w, 1e-6) for w in weights]
    for _ in range(rounds):
        for batch in np.array_split(random.permutation(len(chosen)), max(1, len(chosen) // 64)):
            windows = chosen[batch]
            answers, responses = model.strongest(windows)
            error = model.chances(answers)
            error[np.arange(len(batch)), targets[batch]] -= 1
            error /= len(batch)
            back = (error @ model.output.T) * (answers > 0)
            slopes = []
            for number, response in enumerate(responses):
                place = response.argmax(axis=1)
                part = back[:, number * FILTERS : (number + 1) * FILTERS]
                slope = np.zeros_like(model.filters[number])
                for offset in range(len(slope)):
                    found = np.take_along_axis(windows, place + offset, axis=1)
                    np.add.at(slope[offset], (found, np.arange(FILTERS)), part)
                slope[:, 0] = 0
                slopes.append(slope)
            slopes += [back.sum(axis=0), answers.T @ error, error.sum(axis=0)]
            for weight, total, slope in zip(weights, sums, slopes):
                total += slope**2
                weight -= 0.1 * slope / np.sqrt(total)
    return model


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred``, ``score``: the likeliest language and its chance.

    A null text, and one without any letter, is ``und`` with score 0; so is every text if the
    model knows no language. Every row of ``docs`` gives one row; other columns are not read, so
    their names do not matter.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in slices(batch.column(1), 1 << 18):
                chances = np.zeros((high - low, len(model.languages)))
                windows, text, used = text_windows(data, offsets)
                for at in range(0, len(windows), 256):
                    part = slice(at, at + 256)
                    np.add.at(chances, text[part], model.chances(model.strongest(windows[part])[0]) * used[part, None])
                chances /= np.maximum(np.diff(offsets), 1)[:, None]
                best = pa.array(chances.argmax(axis=1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(model.languages).take(best), pa.array(np.minimum(chances.max(axis=1), 1.0)), batch.column(2).slice(low, high - low)],
                    names=[id_col, "lang_pred", "score", "has_letter"],
                )

    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    known = docs.select(id_col, F.col(text_col).cast("string").alias("text"), has_letter)
    if not model.languages:
        return known.select(id_col, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    kind = docs.schema[id_col].dataType.simpleString()
    scored = known.mapInArrow(run, f"`{id_col}` {kind}, lang_pred string, score double, has_letter boolean")
    return scored.select(
        id_col,
        F.when(F.col("has_letter"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("has_letter"), F.col("score")).otherwise(0.0).alias("score"),
    )


def train_languages(docs: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Fit on up to ``per_language`` documents of each value of ``docs.lang``. Documents whose
    id's CRC-32 leaves remainder 0 by 5 are held out for measuring."""
    known = docs.where(~in_fold("doc_id", 5, 0)).select("doc_id", F.col("lang").alias("label"))
    sample = labelled_sample(docs, known, per_language)
    return fit_languages(sample["text"].combine_chunks(), sample["label"].to_pylist())


def language_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its language as the network reads it."""
    docs = read_input(spark, data_dir, "documents")
    return identify_language(docs, train_languages(docs)).select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "lang_pred", "score")
