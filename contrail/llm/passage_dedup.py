"""Substring dedup on words: remove passages that an earlier document, or an earlier part of
the same one, already holds.

Every window of consecutive words is compared with all others of the corpus. Consecutive
windows with the same minimiser travel to its bucket as one packed string; sorting the
bucket's windows puts equal ones together, and all but the earliest are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.repeated_windows import Runs, Windows, covered_units, repeated_windows
from contrail.llm.text_arrays import BYTE_CODES, NOT_SPACE, RangeHash, expand, find_words, slices, text_of
from contrail.sources.tables import read_input

WINDOW_WORDS = 20
MINIMISER_WORDS = 3


def _window_labels(length: int):
    def label(runs: Runs) -> np.ndarray:
        offsets = np.concatenate([[0], np.cumsum(runs.size)])
        start, end, first = find_words(runs.data, offsets, NOT_SPACE)
        words = RangeHash(RangeHash(BYTE_CODES[runs.data]).of(start, end))
        at = expand(first[:-1], runs.count)
        return words.of(at, at + length)

    return label


def drop_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with repeated passages cut from the text, plus ``n_words`` and ``n_removed``.

    A word (a run of characters other than ASCII white space) goes if a window of ``window``
    consecutive words covers it whose words also start earlier: in a document of smaller id,
    or earlier in the same one. Windows are judged on the text as given. White space after
    a removed word goes with it; other text stays as it is.

    A null text has no words and stays null; a text that is all repeats becomes empty. Rows
    without an id are neither changed nor compared. Rows that repeat an id count as one
    document, so their texts should be the same. Other columns pass through; a column named like a result is
    replaced.
    """
    kind = Windows(length=window, gram=min(MINIMISER_WORDS, window), words=True)
    ranges = repeated_windows(docs, kind, _window_labels(window), id_col, text_col)
    kept = docs.drop("n_words", "n_removed")
    joined = kept.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("doc_id")).join(ranges, "doc_id", "left")
    schema = T.StructType([*kept.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col))
            spans = batch.column(batch.num_columns - 1)
            new, total, removed = [], [], []
            for low, high, data, offsets in slices(texts):
                start, _, first = find_words(data, offsets, NOT_SPACE)
                gone = covered_units(spans.slice(low, high - low), first, window)
                drop = np.zeros(len(data) + 1, np.int8)
                after = np.append(start[1:], len(data))
                text_end = np.repeat(offsets[1:], np.diff(first))
                np.add.at(drop, start[gone], 1)
                np.add.at(drop, np.minimum(after, text_end)[gone], -1)
                stays = np.cumsum(drop[:-1], dtype=np.int8) == 0
                ends = np.concatenate([[0], np.cumsum(stays)])[offsets]
                data = data[stays].tobytes()
                new += [data[a:b] for a, b in zip(ends, ends[1:])]
                total.append(np.diff(first))
                removed.append(np.diff(np.concatenate([[0], np.cumsum(gone)])[first]))
            if not new:
                continue
            text = text_of([x if there else None for x, there in zip(new, texts.is_valid().to_pylist())])
            columns = dict(zip(batch.schema.names[:-1], batch.columns[:-1])) | {text_col: text}
            yield pa.RecordBatch.from_pydict(columns | {"n_words": np.concatenate(total), "n_removed": np.concatenate(removed)})

    return joined.select("row.*", F.col("ranges").alias("_repeated_ranges")).mapInArrow(cut, schema)


def passage_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many were repeats, and a digest of the words kept."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
