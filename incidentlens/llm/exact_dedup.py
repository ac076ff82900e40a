"""Exact duplicates of whole texts, found by an exchange of compressed fingerprints.

Every partition of the corpus sends the sorted 64-bit fingerprints of its
texts, Golomb-coded, to the owners of their ranges. An owner answers each
partition with a bitmap of the fingerprints that others hold too. Only texts
under such a fingerprint are shuffled, one per task and distinct text, to be
compared byte by byte.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlens.llm.membership import maybe_member, split_by_keys, without_keys
from incidentlens.session import ship_package, work_dir

OWNER_ROWS = 500_000  # fingerprints for which one owner answers, about


def golomb_encode(values: np.ndarray) -> bytes:
    """Code ascending distinct unsigned 64-bit integers by their gaps.

    Quotients by a power of two near the mean gap are unary and come first,
    the remainders follow at fixed width.
    """
    gaps = np.diff(values, prepend=np.uint64(0))
    width = min(63, max(0, int(int(values[-1]) // len(values)).bit_length() - 1)) if len(values) else 0
    quotient = (gaps >> np.uint64(width)).astype(np.int64)
    unary = np.zeros(int(quotient.sum()) + len(gaps), np.uint8)
    unary[np.cumsum(quotient + 1) - 1] = 1
    rest = (gaps[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    head = np.array([len(values), width, len(unary)], "<i8").tobytes()
    return head + np.packbits(unary).tobytes() + np.packbits(rest.astype(np.uint8)).tobytes()


def golomb_decode(code: bytes) -> np.ndarray:
    """The integers that ``golomb_encode`` coded."""
    n, width, size = np.frombuffer(code, "<i8", 3).tolist()
    bits = np.frombuffer(code, np.uint8, offset=24)
    unary = np.unpackbits(bits[: -(-size // 8)], count=size)
    quotient = np.diff(np.flatnonzero(unary), prepend=-1) - 1
    rest = np.unpackbits(bits[-(-size // 8):], count=n * width).reshape(n, width).astype(np.uint64)
    low = (rest << np.arange(width, dtype=np.uint64)).sum(1, dtype=np.uint64)
    return np.cumsum((quotient.astype(np.uint64) << np.uint64(width)) + low, dtype=np.uint64)


def _owner(prints: np.ndarray, owners: int) -> np.ndarray:
    """Equal ranges of the upper 32 bits."""
    return ((prints >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int64)


def shared_fingerprints(prints: DataFrame, owners: int) -> DataFrame:
    """Distinct values of ``print`` (long) that occur more than once; ``part`` names each row's partition.

    A partition's fingerprints must fit one task, as they do when partitions
    are input splits.
    """
    ship_package(prints.sparkSession)

    def send(group: pd.DataFrame) -> pd.DataFrame:
        own = np.unique(group["print"].to_numpy().view(np.uint64))
        owner = _owner(own, owners)
        there, at = np.unique(owner, return_index=True)
        return pd.DataFrame({"part": int(group["part"].iloc[0]), "owner": there, "code": [golomb_encode(x) for x in np.split(own, at[1:])]})

    def answer(group: pd.DataFrame) -> pd.DataFrame:
        held = [golomb_decode(code) for code in group["code"]]
        value, count = np.unique(np.concatenate(held), return_counts=True)
        shared = value[count > 1]
        return pd.DataFrame({"part": group["part"], "owner": group["owner"], "bitmap": [np.packbits(np.isin(x, shared, assume_unique=True)).tobytes() for x in held]})

    def receive(own: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        value, count = np.unique(own["print"].to_numpy().view(np.uint64), return_counts=True)
        marked = count > 1
        sizes = np.bincount(_owner(value, owners), minlength=owners)
        first = np.cumsum(sizes) - sizes
        for owner, bitmap in zip(answers["owner"], answers["bitmap"], strict=True):
            marked[first[owner]: first[owner] + sizes[owner]] |= np.unpackbits(np.frombuffer(bitmap, np.uint8), count=sizes[owner]).astype(bool)
        return pd.DataFrame({"print": value[marked].view(np.int64)})

    sent = prints.groupBy("part").applyInPandas(send, "part long, owner long, code binary")
    answers = sent.groupBy("owner").applyInPandas(answer, "part long, owner long, bitmap binary")
    return prints.groupBy("part").cogroup(answers.groupBy("part")).applyInPandas(receive, "print long").distinct()


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def duplicate_groups(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: its group of equal texts and whether it is the one that stays.

    Returns ``key``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text. Of a group, the row with the
    smallest key stays; null keys come last, and of rows with the same key
    one stays. Other columns are ignored.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "fingerprints")
    texts = docs.select(F.col(key).alias("key"), normalised(F.col(text)).alias("text"))
    texts.select(
        "key", F.spark_partition_id().cast("long").alias("part"), F.monotonically_increasing_id().alias("row"),
        F.xxhash64("text").alias("print"), F.unhex(F.sha2("text", 256)).alias("sha"),
    ).write.parquet(path)
    prints = spark.read.schema(f"key {docs.schema[key].dataType.simpleString()}, part long, row long, print long, sha binary").parquet(path)
    shared = shared_fingerprints(prints.select("part", "print"), max(1, prints.count() // OWNER_ROWS)).checkpoint()

    suspects = maybe_member(texts.select("text"), F.xxhash64("text"), shared, shared.count())
    equal = suspects.groupBy("text").count().filter("count > 1").select(F.unhex(F.sha2("text", 256)).alias("sha"))
    groups = prints.join(equal, "sha", "left_semi").groupBy("sha").agg(
        F.min(F.struct(F.col("key").isNull(), F.col("key"), F.col("row"))).alias("first"), F.count("*").alias("size"))
    one = F.col("size").isNull()
    return prints.join(groups, "sha", "left").select(
        F.col("key").alias(key), F.when(one, F.col("key")).otherwise(F.col("first.key")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"), (one | (F.col("row") == F.col("first.row"))).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"), F.col("row").alias("row"))


def drop_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each group of equal texts; rows with a null key stay."""
    spark = docs.sparkSession
    path = work_dir(spark, "duplicate-keys")
    same = duplicate_groups(docs, text, key).filter((F.col("group_size") > 1) & F.col(key).isNotNull())
    same.groupBy(key, "text_sha256").agg(F.max("kept").alias("kept"), F.count("*").alias("rows")).filter("not kept or rows > 1").write.parquet(path)
    found = spark.read.schema(f"{key} {docs.schema[key].dataType.simpleString()}, text_sha256 string, kept boolean, rows long").parquet(path)
    if found.filter("rows > 1").isEmpty():  # keys are unique: no need to look at the texts again
        return without_keys(docs, found, key)
    unlisted, listed = split_by_keys(docs, found, key)
    same_row = (listed[key] == found[key]) & (F.sha2(normalised(listed[text]), 256) == found["text_sha256"])
    others = unlisted.unionAll(listed.join(found, same_row, "left_anti"))
    repeated = listed.join(found.filter("kept"), same_row, "left_semi")
    digest = "_" * (1 + max(map(len, docs.columns)))  # no column of docs has this name
    return others.unionAll(repeated.withColumn(digest, F.sha2(normalised(F.col(text)), 256)).dropDuplicates([key, digest]).drop(digest))
