"""Stages of the corpus pipeline on small made-up documents."""

from corpus_pipeline import cut_repeated_passages, drop_contaminated, keep_one_of_near_copies, pack_sequences

SHAPE = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts):
    return spark.createDataFrame([(n, t, "en", "web", len(t or "")) for n, t in texts], SHAPE)


def test_repeated_row_is_kept_once(spark):
    texts = {1: "the harbour opens early on market days", 2: "seven owls sat on a wire above the mill", None: "a note without any number at its head"}
    rows = [(n, texts[n], "en", "web", len(texts[n])) for n in (1, 1, 2, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = keep_one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted((n or 0, texts[n]) for n in (1, 2, None, None))


def test_other_stages_keep_clean_documents(spark, tmp_path):
    # Words, benchmark item and documents are made up for the test.
    item, passage = (" ".join(f"{letter}{n}" for n in range(30)) for letter in "qp")
    texts = [(1, f"{passage} first"), (2, f"{passage} second"), (3, passage), (4, f"see {item}"), (5, None), (6, ""), (None, "no number")]
    docs = documents(spark, texts)
    cut = cut_repeated_passages(spark, docs, "")
    assert cut.columns == docs.columns
    assert {r.doc_id: (r.text, r.n_chars) for r in cut.collect()} == {
        1: (texts[0][1], len(texts[0][1])), 2: ("second", 6), 4: (texts[3][1], len(texts[3][1])), 5: (None, 0), 6: ("", 0), None: ("no number", 9)
    }
    spark.createDataFrame([("i1", item), (None, None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = drop_contaminated(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in clean.collect()) == [0, 1, 2, 3, 5, 6]
    assert sorted(r.doc_id or 0 for r in pack_sequences(spark, docs, "").collect()) == [0, 1, 2, 3, 4, 5, 6]
    for stage in (cut_repeated_passages, keep_one_of_near_copies, pack_sequences):
        assert stage(spark, docs.limit(0), "").count() == 0
