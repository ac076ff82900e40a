"""Ready-made corpus jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds ``documents``, ``benchmark``, ``labels``, ``pages`` and
``conversations`` as Parquet. Tokenizer files lie in the folder that the
environment variable TOKENIZER_DIR names, unless ``tokenizer_dir`` is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.llm import decontaminate, exact_dedup, language, main_text, packing, pseudonyms, quality, repeated_text, token_counts
from incidentlens.llm import near_duplicates as near_duplicate_join

TOKEN_LIMIT = 512
GOOD = 2  # grade of a text that is neither toxic (0) nor of low quality (1)
SELECT_AT = 0.15  # grades count equally in fitting, but most texts are good


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in benchmark windows, and the items they come from."""
    return decontaminate.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and byte-level BPE tokens of each document, and whether it exceeds 512 tokens."""
    counts = token_counts.count_tokens(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of texts equal up to white space, and whether it is the one that stays."""
    return exact_dedup.duplicate_groups(table(spark, data_dir, "documents")).drop("row")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document that repeat 100 bytes or more of earlier text, and a digest of the others."""
    found = repeated_text.remove_repeats(table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every document piece in training sequences of at most 4096 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of texts that share at least 0.8 of their five-word shingles."""
    return near_duplicate_join.near_duplicate_classes(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document; a quarter of the labelled documents is held out from learning."""
    share = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4))
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang", F.coalesce(share == 2, F.lit(True)).alias("held_out"))
    model = language.train(docs.filter(~F.col("held_out")))
    return language.identify(docs.drop("lang"), model).drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page, without menus, adverts, comments and the like."""
    return main_text.extract(table(spark, data_dir, "pages"))


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Documents with personal data replaced by keyed pseudonyms; PSEUDONYM_KEY holds the key."""
    secret = key or os.environ.get("PSEUDONYM_KEY", "no secret: set PSEUDONYM_KEY")
    return pseudonyms.pseudonymise(table(spark, data_dir, "documents").select("doc_id", "text"), secret)


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of each document, the probability that it is good, and whether that selects it."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, GOOD)
    model = quality.train(docs, labels.select("doc_id", grade.alias("grade")))
    found = quality.grade_texts(docs, model, GOOD)
    return found.withColumn("selected", F.coalesce(F.col("probability") >= SELECT_AT, F.lit(True)))
