"""Turn raw documents into packed training sequences, one written table after the other.

Every stage reads the documents that the one before it kept. All but the last return the
columns of ``documents``; the last returns where each document lies in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.decontamination import find_contamination, is_contaminated
from contrail.llm.packing import pack_documents, same_text, word_count
from contrail.llm.passage_dedup import drop_repeated_passages
from contrail.llm.simhash_dedup import near_duplicate_groups
from contrail.llm.toxicity import TOXIC_FROM, score_toxicity, train_toxicity
from contrail.session import scratch_path
from contrail.sources.tables import read_input


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject, and rows without an id."""
    model = train_toxicity(read_input(spark, sf_dir, "documents"), read_input(spark, sf_dir, "labels"))
    toxic = score_toxicity(docs, model).where(F.col("score") >= TOXIC_FROM).select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest id of each group whose SimHash fingerprints link. An id names one
    document, so repeated rows of it are kept once; rows without an id all stay."""
    copies = near_duplicate_groups(docs).where("doc_id != component_id").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti")
    once = kept.where("doc_id is not null").dropDuplicates(["doc_id"])
    return once.unionByName(kept.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages that an earlier document holds; emptied documents go."""
    cut = drop_repeated_passages(docs).where("n_removed = 0 or n_removed < n_words")
    return cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark text, and rows without an id."""
    found = find_contamination(docs, read_input(spark, sf_dir, "benchmark"))
    return docs.join(found.where(is_contaminated()).select("doc_id"), "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place in the training sequences of every document that is left."""
    return pack_documents(docs, word_count(), same_text())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to shared storage and read again."""
    docs = read_input(spark, sf_dir, "documents")
    folder = scratch_path(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
