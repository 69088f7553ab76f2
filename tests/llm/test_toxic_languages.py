"""Toxic words of a rare language are learned beside a common one."""

import numpy as np

from contrail.llm.toxicity import score_toxicity, train_toxicity

WORDS = {
    "aa": [f"{a}{b}" for a in ("ta", "mo", "ri", "pe", "su") for b in ("ner", "lit", "dov", "ka", "ming", "sor")],
    "bb": [f"{a}{b}" for a in ("qui", "xo", "ze", "fa", "ju") for b in ("bal", "wen", "cho", "hy", "gra", "pun")],
}
#: Insults made up for the test.
INSULTS = {"aa": "zorgbat", "bb": "vlimskor"}


def test_rare_language_is_learned(spark):
    random = np.random.default_rng(11)
    docs, labels = [], []
    for lang, toxic, count in (("aa", 1, 1500), ("aa", 0, 600), ("bb", 1, 24), ("bb", 0, 240)):
        for _ in range(count):
            words = [*random.choice(WORDS[lang], 15), *[INSULTS[lang]] * toxic]
            docs.append((len(docs), " ".join(random.permutation(words).tolist()), lang))
            labels.append((len(labels), toxic))
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    model = train_toxicity(table, spark.createDataFrame(labels, "doc_id long, toxic int"))
    found = {r.doc_id: r.score >= 0.7 for r in score_toxicity(table.where("lang = 'bb'"), model).collect()}
    assert len(found) == 264 and all(found[i] == (labels[i][1] == 1) for i in found)
