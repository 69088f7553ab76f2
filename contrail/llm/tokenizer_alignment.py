"""Which tokens of two tokenizers cover the same text, over a whole corpus.

Both tokenizers cut the same bytes, so a token of one matches a token of the other where both end
at the same byte. Long stretches match one to one: there the two lists of token ends are equal at a
constant index shift, and they are compared in runs of doubling length. Where the tokens differ, the
ends are followed one by one until they meet again, which gives the new shift.

Neither tokenizer joins text across the space before a word, so the distinct words of some texts are
encoded and aligned once, and every occurrence takes over their tokens and links.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.text_arrays import expand, slices
from contrail.operators.lookups import checked_broadcast
from contrail.session import scratch_path
from contrail.sources.tables import read_input

SLICE_BYTES = 1 << 21

#: How byte-level vocabularies of this kind cut a text before they join bytes.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def common_ends(first: list[int], second: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The places in two rising lists at which the values stand that both hold."""
    begins, shifts, lengths = [], [], []
    i = j = 0
    while i < len(first) and j < len(second):
        if first[i] == second[j]:
            begins.append(i)
            shifts.append(j - i)
            width = 1
            while width:
                if i + width <= len(first) and first[i : i + width] == second[j : j + width]:
                    i, j, width = i + width, j + width, width * 2
                else:
                    width //= 2
            lengths.append(i - begins[-1])
        elif first[i] < second[j]:
            i += 1
        else:
            j += 1
    at = expand(np.array(begins, np.int64), np.array(lengths, np.int64))
    return at, at + np.repeat(np.array(shifts, np.int64), lengths)


def _by_number(names: dict[int, bytes]) -> list[bytes]:
    return [names.get(n, b"") for n in range(max(names) + 1)]


class ByteLevelBpe:
    """A byte-level vocabulary stored as JSON. Special tokens in a text are plain text."""

    def __init__(self, path: str):
        from tiktoken import Encoding

        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        # Bytes that print stand for themselves; the others are numbered from 256 on.
        prints = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
        letters = {chr(b): b for b in prints} | {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - set(prints)))}
        special = {token["content"] for token in stored["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, name)): number for name, number in stored["model"]["vocab"].items() if name not in special}
        self.token_bytes = _by_number({number: name for name, number in ranks.items()})
        self.encode_word = Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode(self, words: list[str]) -> list[list[int]]:
        return list(map(self.encode_word, words))


class PieceBpe:
    """A SentencePiece vocabulary that puts a space before the text by itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = [(i, self.model.id_to_piece(i)) for i in range(self.model.get_piece_size())]
        self.token_bytes = [bytes([int(p[3:-1], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        if any(b" " in piece.lstrip(b" ") for piece in self.token_bytes):
            raise ValueError("this vocabulary has pieces that hold more than one word")

    def encode(self, words: list[str]) -> list[list[int]]:
        return self.model.encode([word[1:] for word in words], num_threads=1)


@lru_cache(maxsize=2)
def _load(kind: type, path: str) -> ByteLevelBpe | PieceBpe:
    return kind(path)


class EncodedWords:
    """Words, each of which begins with a space, as tokens of one vocabulary."""

    def __init__(self, vocabulary: ByteLevelBpe | PieceBpe, words: pa.Array):
        spelled = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        tokens = vocabulary.encode(spelled)
        parts = vocabulary.token_bytes
        self.sound = np.ones(len(tokens), bool)
        if b"".join(map(parts.__getitem__, chain.from_iterable(tokens))) != "".join(spelled).encode():
            self.sound[:] = [b"".join(map(parts.__getitem__, t)) == word.encode() for t, word in zip(tokens, spelled)]
        self.tokens, self.widths = tokens, np.array([len(p) for p in parts])

    def keep(self, sound: np.ndarray) -> None:
        """Lay out the tokens of the words that ``sound`` allows; the others have none."""
        if not sound.all():
            self.tokens = [t if good else [] for t, good in zip(self.tokens, sound)]
        self.sizes = np.fromiter(map(len, self.tokens), np.int64, len(self.tokens))
        self.ids = np.fromiter(chain.from_iterable(self.tokens), np.int64, int(self.sizes.sum()))
        self.ends = np.cumsum(self.widths[self.ids])


def spaced_words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Cut texts, each of which begins with a space, before every space between a visible ASCII
    character and a byte that is no white space. Returns the pieces and the number of each text's first."""
    cut = np.zeros(len(data), bool)
    if len(data):
        cut[1:-1] = (data[1:-1] == 0x20) & (data[:-2] > 0x20) & (data[:-2] < 0x7F) & (data[2:] > 0x20)
    cut[offsets[:-1]] = True
    start = np.flatnonzero(cut)
    ends = np.append(start, len(data)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    return words, np.searchsorted(start, offsets)


def spelled_groups(sides: list[EncodedWords], last: tuple[np.ndarray, np.ndarray]) -> list[str]:
    """Each word's groups as ``a1,a2|b1;a3|b2;``. A group ends with the tokens at ``last``."""
    sizes = [np.diff(np.concatenate([[-1], end])) for end in last]
    before = [np.cumsum(n) - n for n in sizes]
    # The tokens of both sides in the order of the text, with what follows each of them.
    order = np.zeros(sum(len(s.ids) for s in sides), np.int64)
    numbers = [list(map(str, range(len(s.widths)))) for s in sides]
    table = [n + mark for side, mark in zip(numbers, "|;") for mark in (",", mark) for n in side]
    base = 0
    for side, end, shift, n in zip(sides, last, (before[1], before[0] + sizes[0]), sizes):
        codes = side.ids + base
        codes[end] += len(side.widths)
        order[np.arange(len(codes)) + np.repeat(shift, n)] = codes
        base += 2 * len(side.widths)
    text = list(map(table.__getitem__, order.tolist()))
    cuts = np.concatenate([[0], np.cumsum(sides[0].sizes + sides[1].sizes)]).tolist()
    return ["".join(text[x:y]) for x, y in zip(cuts, cuts[1:])]


def _align_slice(data: np.ndarray, offsets: np.ndarray, *vocabularies) -> list[pa.Array]:
    words, first_word = spaced_words(data, offsets)
    known = words.dictionary_encode()
    at = known.indices.to_numpy()
    sides = [EncodedWords(v, known.dictionary) for v in vocabularies]
    sound = sides[0].sound & sides[1].sound
    for side in sides:
        side.keep(sound)
    last = common_ends(*(side.ends.tolist() for side in sides))
    first_link = np.searchsorted(last[0], np.concatenate([[0], np.cumsum(sides[0].sizes)]))
    links = np.diff(first_link)

    def by_text(values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values[at])])[first_word])

    # A text has tokens if all its words do. A lone space stands for an empty text.
    whole = (by_text(~sound) == 0) & (np.diff(offsets) > 1)
    taken = at[np.repeat(whole, np.diff(first_word))]
    places = expand(first_link[taken], links[taken])
    n_links = by_text(links) * whole
    cuts = pa.array(np.concatenate([[0], np.cumsum(n_links)]), pa.int32())
    linked = [pa.ListArray.from_arrays(cuts, pa.array(side.ids[end][places], pa.int32())) for side, end in zip(sides, last)]
    groups, order, bounds = spelled_groups(sides, last), at.tolist(), first_word.tolist()
    texts = ("".join(map(groups.__getitem__, order[x:y]))[:-1] if good else "" for x, y, good in zip(bounds, bounds[1:], whole))
    digests = pa.array([sha256(text.encode()).hexdigest() if text else "" for text in texts], pa.string())
    return [*(pa.array(by_text(side.sizes) * whole) for side in sides), pa.array(n_links), digests, *linked]


def align_tokens(docs: DataFrame, first: str, second: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: numbers of tokens and of groups between common ends, a
    digest of the groups, and the linked ids in order as ``first_ids`` and ``second_ids``.

    ``first`` is the path of a byte-level vocabulary (JSON), ``second`` of a SentencePiece model;
    executors read both. Null and empty texts have no tokens, nor have texts that one of the
    tokenizers does not give back exactly: zeros, an empty digest and empty lists. Null ids and
    repeated rows stay as they are. Other columns are not read, so their names do not matter.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = _load(ByteLevelBpe, first), _load(PieceBpe, second)
        for batch in batches:
            texts = pc.fill_null(batch["text"].cast(pa.large_string()), "")
            spaced = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts, pa.scalar(" ", pa.large_string()))
            for low, high, data, offsets in slices(spaced, SLICE_BYTES):
                yield pa.record_batch([batch["id"].slice(low, high - low), *_align_slice(data, offsets, *vocabularies)], names=names)

    names = ["id", "n_a", "n_b", "n_groups", "groups_sha256", "first_ids", "second_ids"]
    kind = docs.schema[id_col].dataType.simpleString()
    shape = f"id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, first_ids array<int>, second_ids array<int>"
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(align, shape).withColumnRenamed("id", id_col)


def token_links(aligned: DataFrame, *keep: str) -> DataFrame:
    """``first_id``, ``second_id`` of every link in the rows of ``align_tokens``, with the columns ``keep``."""
    pairs = F.arrays_zip(F.col("first_ids").alias("first_id"), F.col("second_ids").alias("second_id"))
    return aligned.select(*keep, F.inline(pairs).alias("first_id", "second_id"))


def link_counts(aligned: DataFrame) -> DataFrame:
    """``first_id``, ``second_id``, ``links``, ``best``: how often each pair of tokens is linked, and
    whether no other token of the first vocabulary is linked more often to that of the second."""
    counts = token_links(aligned).groupBy("first_id", "second_id").agg(F.count(F.lit(1)).alias("links"))
    most = counts.groupBy("second_id").agg(F.max("links").alias("most"))
    return counts.join(most, "second_id").select("first_id", "second_id", "links", (F.col("links") == F.col("most")).alias("best"))


def rate_links(aligned: DataFrame, counts: DataFrame, limit: int = 4_000_000) -> DataFrame:
    """Adds ``n_links``, ``n_best`` and ``count_sum``: a row's links, those that are best ones, and
    the sum of their counts. ``counts`` is broadcast if it has ``limit`` rows at most.

    ``aligned`` must be a stored table, since its rows are numbered in reading order.
    """
    rows = aligned.withColumn("row", F.monotonically_increasing_id())
    rated = token_links(rows, "row").join(checked_broadcast(counts, limit), ["first_id", "second_id"])
    sums = rated.groupBy("row").agg(F.count(F.lit(1)).alias("n_links"), F.count_if("best").alias("n_best"), F.sum("links").alias("count_sum"))
    return rows.join(sums, "row", "left").drop("row").fillna(0, ["n_links", "n_best", "count_sum"])


def alignment_query(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary align in every document.
    ``tokenizers`` is the folder of both files, by default that of TOKENIZER_DIR."""
    folder, path = tokenizers or os.environ["TOKENIZER_DIR"], scratch_path(spark, "aligned-tokens")
    align_tokens(read_input(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model").write.parquet(f"{path}/rows")
    aligned = spark.read.parquet(f"{path}/rows")
    link_counts(aligned).write.parquet(f"{path}/counts")
    rated = rate_links(aligned, spark.read.parquet(f"{path}/counts"))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
