"""Exact duplicates by progressive refinement: length, prefix hash, full hash.

Two texts are equal when they agree after removing ASCII white space.  The
first pass keeps a few numbers for each document; only documents that share
both length and prefix hash with another are read in full and hashed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.llm import blocks
from geopanel.sources.tables import read_table

PREFIX_BYTES = 256


def _prints(batches: Iterator[pa.RecordBatch], full: bool, prefix_bytes: int) -> Iterator[pa.RecordBatch]:
    """Row key, original characters, bytes without white space, and the hash of all or of the first of them."""
    for batch in batches:
        texts = batch.column("text").cast(pa.binary()).fill_null(b"")
        sizes, points, digests = [], [], []
        for text in texts:
            raw = text.as_py()
            bare = raw.translate(None, blocks.WHITE)
            sizes.append(len(bare))
            points.append(len(raw.decode("utf-8", "replace")))
            digests.append(hashlib.sha256(bare if full else bare[:prefix_bytes]).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(points, pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests)],
            ["doc_id", "n_points", "bare_bytes", "digest"])


def text_prints(docs: DataFrame, full: bool = True, prefix_bytes: int = PREFIX_BYTES) -> DataFrame:
    """``doc_id, n_points, bare_bytes, digest`` of every document; NULL counts as an empty text."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        lambda it: _prints(it, full, prefix_bytes), f"doc_id {kind}, n_points bigint, bare_bytes bigint, digest string")


def duplicate_groups(docs: DataFrame, prefix_bytes: int = PREFIX_BYTES) -> DataFrame:
    """``doc_id, keep_id, group_size`` of each document whose text another one repeats.

    ``keep_id`` is the document with the most characters in its original text,
    and of these the smallest ``doc_id``.  NULL texts equal empty ones.
    ``doc_id`` must be unique; rows without one are left out.

    Each refinement is a grouping with counts, so a text that a third of all
    rows repeat reaches a reducer as one row for each task.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    light = blocks.staged(text_prints(docs, full=False, prefix_bytes=prefix_bytes), "text-prints")
    same_length = light.groupBy("bare_bytes").count().where("count > 1").select("bare_bytes")
    close = light.join(same_length, "bare_bytes", "left_semi")
    same_prefix = close.groupBy("bare_bytes", "digest").count().where("count > 1").drop("count")
    surviving = close.join(same_prefix, ["bare_bytes", "digest"], "left_semi").select("doc_id")
    survivors = blocks.joined_on(docs.select("doc_id", "text"), blocks.staged(surviving, "survivors"), "doc_id",
                                 "left_semi")
    prints = blocks.staged(text_prints(survivors), "full-prints")
    groups = prints.groupBy("bare_bytes", "digest").agg(
        F.count("*").alias("group_size"),
        F.min(F.struct((-F.col("n_points")).alias("n"), "doc_id"))["doc_id"].alias("keep_id")).where("group_size > 1")
    return prints.join(groups, ["bare_bytes", "digest"]).select("doc_id", "keep_id", "group_size")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one of each group of equal texts, with all their columns."""
    extra = duplicate_groups(docs).where("doc_id <> keep_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stands for its text, and the hash of that text."""
    docs = read_table(spark, folder, "documents")
    groups = duplicate_groups(docs)
    keep = F.coalesce("keep_id", "doc_id")
    return text_prints(docs).join(groups, "doc_id", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        (F.col("doc_id") == keep).alias("kept"), F.col("digest").alias("text_sha256"))
