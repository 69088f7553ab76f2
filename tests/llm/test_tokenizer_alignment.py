"""Alignment of two tokenizers against a plain version that looks at every pair of tokens."""

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from contrail.llm.tokenizer_alignment import ByteLevelBpe, PieceBpe, align_tokens, common_ends, link_counts, rate_links
from contrail.session import scratch_path

ODD = [
    "It’s a test, isn't it?", " two  spaces   and\ta tab \n\n new line ", "<|endoftext|> stays text", "</s><unk><0x0A>", "▁ is its own sign", "é́ é ﬁ Å", "　wide blank   end",
    "日本語のテキスト、空白なし。", "🙂🙃 naïve 12345 $99.99", " ", "\n", "", None, "a", "\x00\x7f\x85 control", "x" * 3000, "The end. The end.", "The end. The end.",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def texts():
    draw = random.Random(8)
    signs = ["a", "b", "e", "é", "Z", "ß", "7", " ", " ", " ", "\n", "\t", ".", ",", "'s", " ", " ", "語", "🙂", "́", "▁", "-", "the", "ing"]
    return ODD + ["".join(draw.choices(signs, k=draw.randrange(1, 200))) for _ in range(300)]


def tokens_of(files, text):
    """Ids and bytes of both whole texts, by the vocabularies' own libraries."""
    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    names = [ByteLevelBpe(files[0]).token_bytes, PieceBpe(files[1]).token_bytes]
    for t in text:
        ids = (first.encode(" " + t, add_special_tokens=False).ids, second.encode(t)) if t else ([], [])
        parts = [[n[i] for i in side] for n, side in zip(names, ids)]
        yield (ids, parts) if t and all(b"".join(p) == (" " + t).encode() for p in parts) else (([], []), ([], []))


def plain_alignment(files, text):
    rows, counts = [], Counter()
    for ids, parts in tokens_of(files, text):
        ends = [[sum(map(len, p[: n + 1])) for n in range(len(p))] for p in parts]
        shared = sorted(set(ends[0]) & set(ends[1]))
        links = [(a, b) for a, x in zip(ids[0], ends[0]) for b, y in zip(ids[1], ends[1]) if x == y]
        groups, low = [], 0
        for high in shared:
            groups.append("|".join(",".join(str(i) for i, e in zip(side, end) if low < e <= high) for side, end in zip(ids, ends)))
            low = high
        rows.append((len(ids[0]), len(ids[1]), len(groups), sha256(";".join(groups).encode()).hexdigest() if groups else "", links))
        counts.update(links)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(*row[:3], len(row[4]), sum(counts[k] == most[k[1]] for k in row[4]), sum(counts[k] for k in row[4]), row[3]) for row in rows]


def test_documents_match_a_plain_alignment(spark, files):
    text = texts()
    docs = spark.createDataFrame(list(enumerate(text)), "doc_id long, text string").withColumns({"id": F.lit("x"), "row": F.lit(None), "n_a": F.lit(1)})
    path = scratch_path(spark, "test-alignment")
    align_tokens(docs.repartition(3), *files).write.parquet(path)
    aligned = spark.read.parquet(path)
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    expected = dict(enumerate(plain_alignment(files, text)))
    for limit in (10**6, 0):
        got = rate_links(aligned, link_counts(aligned), limit).collect()
        assert {r.doc_id: tuple(r[c] for c in columns) for r in got} == expected


def test_repeated_missing_and_absent_rows(spark, files):
    rows = [(None, "one two"), (1, "one two"), (1, "one two"), (None, None)]
    aligned = align_tokens(spark.createDataFrame(rows, "doc_id long, text string"), *files)
    got = sorted((r.doc_id or 0, r.n_a) for r in aligned.collect())
    assert got == [(0, 0), (0, 2), (1, 2), (1, 2)]
    assert [r.links for r in link_counts(aligned).collect()] == [3, 3]
    none = align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert none.count() == link_counts(none).count() == 0


def test_common_ends_of_random_lists():
    draw = random.Random(9)
    for _ in range(300):
        first, second = (sorted(draw.sample(range(60), draw.randrange(0, 60))) for _ in range(2))
        shared = sorted(set(first) & set(second))
        left, right = common_ends(first, second)
        assert [first[i] for i in left] == [second[j] for j in right] == shared
