"""Classifiers on held-out invented texts, packing rules and HTML text."""

import numpy as np
import pyarrow as pa
import pytest

from contrail.llm.html_text import extract_text
from contrail.llm.language_id import fit_languages, identify_language
from contrail.llm.packing import best_fit, pack_documents, packing_query, same_text, word_count
from contrail.llm.quality import fit_quality, score_quality
from contrail.llm.toxicity import fit_toxicity, marginals, score_toxicity
from pyspark.sql import functions as F

ODD = [(900, None), (901, ""), (902, "12 34 !"), (903, "x" * 50_000)]


def sentences(seed, count, words, extra=()):
    random = np.random.default_rng(seed)
    return [" ".join([*random.choice(words, random.integers(20, 90)), *extra]) for _ in range(count)]


NEUTRAL = [f"{a}{b}" for a in ("ta", "mo", "ri", "pe", "su") for b in ("ner", "lit", "dov", "ka", "ming", "sor")]


def frame(spark, texts):
    return spark.createDataFrame([*enumerate(texts), *ODD], "doc_id long, text string").withColumn("score", F.lit("x"))


def test_toxic_words_are_found(spark):
    # The insult is made up for the test.
    clean, toxic = sentences(1, 60, NEUTRAL), sentences(2, 60, NEUTRAL, ["zorgbat", "zorgbat!"])
    model = fit_toxicity(pa.array(clean + toxic), np.arange(120) >= 60)
    fresh = sentences(3, 20, NEUTRAL) + sentences(4, 20, NEUTRAL, ["Zorgbats", "zorgbat"])
    got = {r.doc_id: r for r in score_toxicity(frame(spark, fresh), model).collect()}
    assert all((got[i].score >= 0.7) == (i >= 20) for i in range(40))
    assert [fresh[25].encode()[s.start : s.end] for s in got[25].spans] == [b"Zorgbats", b"zorgbat"]
    assert all(got[i].score < 0.5 and not got[i].spans for i, _ in ODD)


def test_marginals_match_all_tag_sequences():
    weight = np.array([[0.3], [-1.0], [2.0], [0.5]])
    pairs = np.array([[0.2, -1.0], [0.4, 0.1]])
    total, chance = 0.0, np.zeros(4)
    for number in range(16):
        tags = [number >> i & 1 for i in range(4)]
        mass = np.exp(sum(w[0] for w, t in zip(weight, tags) if t) + sum(pairs[a, b] for a, b in zip(tags, tags[1:])))
        total, chance = total + mass, chance + mass * np.array(tags)
    found, joint = marginals(weight, np.ones((4, 1), bool), pairs)
    np.testing.assert_allclose(found[:, 0], chance / total)
    np.testing.assert_allclose(joint.sum(), 3)


def test_quality_is_learned(spark):
    good, bad = sentences(5, 60, NEUTRAL), [t.replace(" ", "## ") for t in sentences(6, 60, NEUTRAL)]
    model = fit_quality(pa.array(good + bad), np.arange(120) < 60, 0.8)
    fresh = sentences(7, 20, NEUTRAL) + [t.replace(" ", "## ") for t in sentences(8, 20, NEUTRAL)]
    got = {r.doc_id: r.score for r in score_quality(frame(spark, fresh), model).collect()}
    assert all((got[i] >= 0.3) == (i < 20) for i in range(40))
    assert all(0 <= got[i] <= 1 for i, _ in ODD)


def test_languages_are_told_apart(spark):
    words = {"aa": NEUTRAL, "bb": [w[::-1] + "q" for w in NEUTRAL], "cc": [f"é{w}ü" for w in NEUTRAL]}
    texts = [t for n, w in enumerate(words.values()) for t in sentences(n, 60, w)]
    model = fit_languages(pa.array(texts), [k for k in words for _ in range(60)])
    fresh = [t for n, w in enumerate(words.values()) for t in sentences(10 + n, 10, w)]
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_language(frame(spark, fresh), model).collect()}
    assert np.mean([got[i][0] == list(words)[i // 10] for i in range(30)]) > 0.95
    assert [got[i][0] for i in (900, 901, 902)] == ["und"] * 3
    assert all(0 <= s <= 1 for _, s in got.values())
    unknown = identify_language(frame(spark, fresh), fit_languages(pa.array([], pa.string()), []))
    assert {r.lang_pred for r in unknown.collect()} == {"und"}


def test_bins_respect_room_and_conflicts():
    random = np.random.default_rng(9)
    lengths, sources, clusters = (random.integers(0, n, 400).tolist() for n in (60, 5, 90))
    bins, offsets = best_fit(lengths, sources, clusters, 100, 2)
    for chosen in set(bins):
        held = sorted((offsets[i], lengths[i], sources[i], clusters[i]) for i in range(400) if bins[i] == chosen)
        assert all(a[0] + a[1] <= b[0] for a, b in zip(held, held[1:])) and held[-1][0] + held[-1][1] <= 100
        assert len({h[3] for h in held}) == len(held)
        assert max(sum(h[2] == s for h in held) for s in range(5)) <= 2
    assert best_fit([70, 60, 30, 40], [0] * 4, [0, 1, 2, 3], 100, 4)[0] == [0, 1, 0, 1]


def test_every_word_is_packed_once(spark):
    rows = [(1, "s", "a " * 250), (2, None, "b"), (3, "s", None), (3, "s", None), (4, "t", ""), (5, "s", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("bin_id", F.lit(0))
    packed = pack_documents(docs, word_count(), F.xxhash64("text"), capacity=100).collect()
    assert sorted((r.doc_id, r.piece, r.length) for r in packed) == [(1, 0, 100), (1, 1, 100), (1, 2, 50), (2, 0, 1), (3, 0, 0), (3, 0, 0), (4, 0, 0), (5, 0, 1)]
    assert pack_documents(docs.limit(0), word_count(), F.xxhash64("text")).count() == 0


def test_one_source_fills_its_sequences(spark):
    rows = [(n, "s", "w " * 20) for n in range(400)] + [(400 + n, "s", None) for n in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    packed = pack_documents(docs, word_count(), same_text().bitwiseXOR(F.col("doc_id")), capacity=200).collect()
    sequences = {r.bin_id for r in packed}
    assert len(packed) == 700 and 400 * 20 / (200 * len(sequences)) > 0.9


def test_near_copies_are_packed_apart(spark, tmp_path):
    base = [f"w{n}" for n in range(300)]
    rows = [(n, "s", " ".join(base[: 300 - n % 2])) for n in range(6)] + [(6 + n, "t", f"other text {n} " * 9) for n in range(6)] + [(12, None, None)]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    packed = {r.doc_id: r.bin_id for r in packing_query(spark, str(tmp_path)).collect()}
    assert len(packed) == 13 and len({packed[n] for n in range(6)}) == 6


@pytest.mark.parametrize(
    "html, text",
    [
        ("<nav><a href=x>Home</a></nav><article><h1>T &amp; U</h1><p>One <b>two</b>\n three<br>four</article><footer>f</footer>", "T & U\nOne two three four"),
        ('<div class="cookie-notice">We use cookies here</div><div><p>Plain page text of some length.</p></div>', "Plain page text of some length."),
        ("<article><p>Kept</p><form>Name <input></form><section id=comments><p>I like it</p></section></article>", "Kept"),
        ('<article><script>var t="</p>";</script><p>a &lt;b&gt;<!-- no --></p><style>p{}</style></article>', "a <b>"),
        ("no markup at all", "no markup at all"),
        ("<article><p>cut sh", "cut sh"),
        ("", ""),
        (None, ""),
    ],
)
def test_article_text(spark, html, text):
    pages = spark.createDataFrame([(1, "old", html)], "page_id long, text string, html string")
    assert [tuple(r) for r in extract_text(pages).collect()] == [(1, text)]
