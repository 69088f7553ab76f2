"""Toxicity: a linear-chain conditional random field tags toxic words.

Labels are given for documents, so word labels are derived first: in a toxic document, a word is
toxic if it, or its beginning, occurs far more often in toxic documents of the same language than
in clean ones, and chance does not explain it. The field is fitted to these tags. Forward-backward marginals give each word's chance of being toxic. Words that are more
likely toxic than not are reported with their offsets, and their summed chances give the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.decontamination import ALPHANUMERIC
from contrail.llm.labelled_samples import in_fold, labelled_sample
from contrail.llm.text_arrays import BYTE_CODES, LOWER, RangeHash, expand, find_words, slices
from contrail.sources.tables import read_input

#: Texts of each label and language that the model is fitted on.
PER_LABEL = 400
FEATURE_BITS = 18
PREFIX_BYTES = (3, 4, 5, 6, 7, 8)
#: Tells the beginning of a longer word from a word that is spelled like it.
LONGER = np.uint64(0x9E3779B97F4A7C15)
#: Expected share of words taken for toxic by chance, and how much more often a toxic word must occur in toxic texts.
FALSE_SHARE = 0.05
LEAST_RATIO = 10
#: Words of one chain; the field has no memory across chains.
CHAIN_WORDS = 64
TEXTS_AT_ONCE = 2048
CHAINS_AT_ONCE = 4096
TOXIC_FROM = 0.7


@dataclass
class ToxicityModel:
    """Weights of word features for the toxic tag, log weights of the four tag pairs, and the
    line that turns a document's expected number of toxic words into log odds."""

    words: np.ndarray
    pairs: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def score(self, expected: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log1p(expected) + self.shift, -30, 30)))


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers (a row for each word: itself and its beginnings), and the words."""
    start, end, first = find_words(LOWER[data], offsets, ALPHANUMERIC)
    hashes = RangeHash(BYTE_CODES[LOWER[data]])
    keys = [hashes.of(start, end)]
    for n in PREFIX_BYTES:
        longer = end - start > n
        keys.append(hashes.of(start, np.where(longer, start + n, end)) ^ np.where(longer, LONGER, np.uint64(0)))
    return (np.stack(keys, axis=1) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32), start, end, first


def _chains(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers laid out as (place in chain, chain), and which of them are real."""
    counts = -(-np.diff(first) // CHAIN_WORDS)
    heads = first[:-1].repeat(counts) + (expand(np.zeros(len(counts), np.int64), counts) * CHAIN_WORDS)
    ends = np.minimum(heads + CHAIN_WORDS, first[1:].repeat(counts))
    places = heads + np.arange(CHAIN_WORDS)[:, None]
    real = places < ends
    return np.where(real, places, 0), real


def marginals(weight: np.ndarray, real: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of the toxic tag at each place of each chain, and the summed chances of the four
    tag pairs. ``weight`` is the log weight of the toxic tag against the clean one."""
    length, chains = weight.shape
    local = np.stack([np.ones_like(weight), np.exp(np.clip(weight, -30, 30))], axis=1)
    step = np.exp(pairs)
    forward, backward = np.empty((length, 2, chains)), np.ones((length, 2, chains))
    forward[0] = local[0] / local[0].sum(axis=0)
    for t in range(1, length):
        now = (step.T @ forward[t - 1]) * local[t]
        forward[t] = np.where(real[t], now / now.sum(axis=0), forward[t - 1])
    seen_pairs = np.zeros((2, 2))
    for t in range(length - 2, -1, -1):
        after = backward[t + 1] * local[t + 1]
        now = step @ after
        backward[t] = np.where(real[t + 1], now / now.sum(axis=0), 1.0)
        joint = forward[t][:, None] * step[:, :, None] * after[None]
        seen_pairs += (joint * (real[t + 1] / joint.sum(axis=(0, 1)))).sum(axis=2)
    both = forward * backward
    chance = both[:, 1] / both.sum(axis=1)
    return np.where(real, chance, 0), seen_pairs


def _telling(bad: np.ndarray, good: np.ndarray, toxic: int, clean: int) -> np.ndarray:
    """Which features mark toxic texts, from the numbers of toxic and clean texts that hold them.

    The chance of so many toxic texts among a feature's texts has the Chernoff bound as its limit, and
    the Benjamini-Hochberg rule keeps the expected share of false finds low. Features in too few
    texts to pass, even if all were toxic, are not tested and do not make the rule stricter.
    """
    if not toxic or not clean:
        return np.zeros(len(bad), bool)
    texts, share = bad + good, toxic / (toxic + clean)
    expected = np.maximum(texts * share, 1e-9), np.maximum(texts * (1 - share), 1e-9)
    excess = bad * np.log(np.maximum(bad, 1) / expected[0]) + good * np.log(np.maximum(good, 1) / expected[1])
    chance = np.where(bad > expected[0], np.exp(-excess), 1.0)
    at_least = np.bincount(texts.astype(np.int64))[::-1].cumsum()[::-1]
    passing = np.flatnonzero(share ** np.arange(1, len(at_least)) * at_least[1:] <= FALSE_SHARE)
    if not len(passing):
        return np.zeros(len(bad), bool)
    tested = texts > passing[0]
    ordered = np.sort(chance[tested])
    found = np.flatnonzero(ordered <= FALSE_SHARE * np.arange(1, len(ordered) + 1) / len(ordered))
    limit = ordered[found[-1]] if len(found) else -1.0
    return tested & (chance <= limit) & (bad / toxic >= LEAST_RATIO * (good + 0.5) / clean)


def _word_tags(features: np.ndarray, text: np.ndarray, toxic: np.ndarray, language: np.ndarray) -> np.ndarray:
    """Toxic words of toxic texts; each language's texts are compared among themselves.

    Copied passages would make any rare word in them look telling, so a text counts for a feature
    only where no earlier text of its label has it between the same two words.
    """
    size = 1 << FEATURE_BITS
    follows = np.concatenate([[False], text[1:] == text[:-1]])
    word = features[:, 0].astype(np.int64)
    before = np.where(follows, np.roll(word, 1), 0)
    after = np.where(np.roll(follows, -1), np.roll(word, -1), 0)
    context = (before * size + after) * 2 + toxic[text]
    tags = np.zeros(len(features), bool)
    for one in np.unique(language):
        words = np.flatnonzero(language[text] == one)
        fresh = []
        for column in features[words].T:
            _, first = np.unique(context[words] * size + column, return_index=True)
            fresh.append(np.unique(text[words][first] * size + column[first]))
        seen = np.unique(np.concatenate(fresh))
        of_text, feature = seen // size, seen % size
        bad = np.bincount(feature[toxic[of_text]], minlength=size)
        good = np.bincount(feature[~toxic[of_text]], minlength=size)
        here = language == one
        tags[words] = _telling(bad, good, (toxic & here).sum(), (~toxic & here).sum())[features[words]].any(axis=1)
    return tags & toxic[text]


def fit_toxicity(texts: pa.Array, toxic: np.ndarray, language: np.ndarray | None = None, rounds: int = 40, rate: float = 0.5) -> ToxicityModel:
    """Fit the field by gradient ascent on the log likelihood of the derived tags. Without
    ``language``, a value for each text, all texts count as one language."""
    model = ToxicityModel(np.zeros(1 << FEATURE_BITS), np.zeros((2, 2)))
    if not len(texts) or toxic.all() or not toxic.any():
        model.slope, model.shift = 0.0, -30.0 if not toxic.any() else 30.0
        return model
    parts = [(word_features(data, offsets), low) for low, _, data, offsets in slices(texts)]
    features = np.concatenate([p[0][0] for p in parts])
    sizes = np.concatenate([np.diff(p[0][3]) for p in parts])
    first = np.concatenate([[0], np.cumsum(sizes)])
    text = np.repeat(np.arange(len(sizes)), sizes)
    tags = _word_tags(features, text, toxic, np.zeros(len(sizes), np.int64) if language is None else language)
    # One column at a time, since all of them at once would take the driver several times the room.
    columns = [np.ascontiguousarray(column) for column in features.T]
    words = len(features)
    del parts, features
    places, real = _chains(first)
    tag = tags[places] & real
    before, after = tag[:-1][real[1:]], tag[1:][real[1:]]
    seen_pairs = np.bincount(before * 2 + after, minlength=4).reshape(2, 2)
    model.pairs = np.log((seen_pairs + 1) / (seen_pairs + 1).sum(axis=1, keepdims=True))
    total_words, total_pairs = np.zeros_like(model.words), np.zeros((2, 2))
    for _ in range(rounds):
        weight = sum(model.words[column] for column in columns)
        error, pairs = np.zeros(words), np.zeros((2, 2))
        for low in range(0, places.shape[1], CHAINS_AT_ONCE):
            part = np.s_[:, low : low + CHAINS_AT_ONCE]
            chance, seen = marginals(weight[places[part]], real[part], model.pairs)
            error[places[part][real[part]]] = (tag[part] - chance)[real[part]]
            pairs += seen
        slope = sum(np.bincount(column, weights=error, minlength=len(model.words)) for column in columns) - 0.01 * model.words
        total_words += slope**2
        model.words += rate * slope / np.sqrt(total_words + 1e-8)
        slope = seen_pairs - pairs - 0.01 * model.pairs
        total_pairs += slope**2
        model.pairs += rate * slope / np.sqrt(total_pairs + 1e-8)
    expected = np.log1p(_tagged(text, _word_chances(model, sum(model.words[column] for column in columns), first), len(sizes)))
    for _ in range(500):
        error = toxic - model.score(np.expm1(expected))
        share = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
        model.slope += 5 * float((share * error * expected).sum())
        model.shift += 5 * float((share * error).sum())
    return model


def _tagged(text: np.ndarray, chances: np.ndarray, texts: int) -> np.ndarray:
    """Summed chances of each text's words that are more likely toxic than not."""
    return np.bincount(text, weights=np.where(chances > 0.5, chances, 0), minlength=texts)


def _word_chances(model: ToxicityModel, weight: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each word's chance of being toxic, from the summed weights of its features; a few thousand
    texts at a time, as chains are padded."""
    chances = np.zeros(len(weight))
    for low in range(0, len(first) - 1, TEXTS_AT_ONCE):
        places, real = _chains(first[low : low + TEXTS_AT_ONCE + 1])
        if real.any():
            chance, _ = marginals(weight[places], real, model.pairs)
            chances[places[real]] = chance[real]
    return chances


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``score``, ``spans``: the chance that a document is toxic, and the (start, end)
    byte offsets in its UTF-8 text of the words that are more likely toxic than not.

    Null and empty texts are scored like texts without toxic words. Every row of ``docs`` gives
    one row; other columns are not read, so their names do not matter.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in slices(batch.column(1)):
                features, start, end, first = word_features(data, offsets)
                chances = _word_chances(model, model.words[features].sum(axis=1), first)
                text = np.repeat(np.arange(high - low), np.diff(first))
                score = model.score(_tagged(text, chances, high - low))
                toxic = np.flatnonzero(chances > 0.5)
                base = offsets[text[toxic]]
                spans = pa.StructArray.from_arrays([start[toxic] - base, end[toxic] - base], names=["start", "end"])
                ends = np.concatenate([[0], np.cumsum(np.bincount(text[toxic], minlength=high - low))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(score), pa.ListArray.from_arrays(ends, spans)],
                    names=[id_col, "score", "spans"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(
        run, f"`{id_col}` {kind}, score double, spans array<struct<start: long, end: long>>"
    )


def train_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> ToxicityModel:
    """Fit on up to ``per_label`` documents of each value of ``labels.toxic`` in each language
    (``docs.lang``), so that a rare language is learned as well as a common one. Documents whose
    id's CRC-32 leaves remainder 1 by 3 are held out for measuring."""
    known = labels.where(~in_fold("doc_id", 3, 1) & F.col("toxic").isNotNull()).join(docs.select("doc_id", "lang"), "doc_id")
    kind = F.concat((F.col("toxic") == 1).cast("int").cast("string"), F.coalesce("lang", F.lit("")))
    sample = labelled_sample(docs, known.select("doc_id", kind.alias("label")), per_label)
    kinds = sample["label"].to_pylist()
    return fit_toxicity(sample["text"].combine_chunks(), np.array([k[0] == "1" for k in kinds], bool), np.array([k[1:] for k in kinds], str))


def toxicity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the chance that it is toxic, and whether that is high."""
    docs = read_input(spark, data_dir, "documents")
    model = train_toxicity(docs, read_input(spark, data_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id",
        in_fold("doc_id", 3, 1).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        F.size("spans").alias("n_toxic_words"),
    )
