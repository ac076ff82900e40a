"""Turn raw documents into packed training sequences, one stored stage at a time.

Each stage takes (spark, docs, data_dir) and returns what the next one reads:
documents in a known language, one of each group of equal texts, one of each
near-duplicate class, those free of benchmark passages, and at last the place
of every piece of them in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.llm import decontaminate, exact_dedup, language, near_duplicates, packing, queries
from incidentlens.session import stored


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any language: null texts and texts without a letter.

    Where no document has a language to learn from, all texts with a letter stay.
    """
    model = language.train(docs)
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, model)
    return found.filter(F.col("lang_pred") != language.UNKNOWN).select(*docs.columns)


def one_of_equal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose texts are equal up to white space."""
    return exact_dedup.drop_duplicates(docs)


def one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class that shares at least 0.8 of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return decontaminate.drop_contaminated(docs, queries.table(spark, data_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of at most 4096 tokens."""
    return packing.pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("exact duplicates", one_of_equal),
    ("near duplicates", one_of_similar),
    ("benchmark passages", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each result is stored in the session's shared folder."""
    docs = queries.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
