"""Exact nearest vectors by inner product, with a scan of quantised vectors first.

Every component is cut to one of 256 cells, which makes a vector one byte a
component.  A scan of these approximations bounds each inner product from both
sides.  Exact vectors are read only where the bounds leave a doubt: first for
the candidates with the highest bounds, whose scores then rule out most others.

Equal vectors are searched once.  A class of equal vectors is known by its
smallest ids, as many as a result can hold.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopanel.llm.blocks import staged
from geopanel.sources.tables import read_table

CELLS = 256
#: Approximations and queries that meet in one task, and how many queries it looks at together.
BLOCK_ROWS, GROUP_QUERIES, QUERIES_AT_ONCE = 16384, 4096, 128
QUERY_EVERY = 50


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, vector``: components times ``scale``, rounded down; incomplete vectors and those without an id go."""
    x = F.transform("embedding", lambda c: c.cast("double"))
    unusable = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & ~unusable)
            .select("vec_id", F.transform(x, lambda c: F.floor(c * scale)).alias("vector")))


def equal_vectors(rows: DataFrame, n_ids: int) -> DataFrame:
    """One row for each different vector: ``rep`` (its smallest id), ``vector`` and its ``n_ids`` smallest ids.

    Ids are numbered within a limit, which Spark applies in every task before the
    shuffle, so a vector that very many rows share takes a few rows a task.
    """
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    few = rows.distinct().withColumn("place", place).where(F.col("place") <= n_ids)
    return few.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).select(
        F.element_at("ids", 1).alias("rep"), "vector", "ids")


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = pa.concat_arrays([c.flatten() for c in column.chunks]) if column.num_chunks else pa.array([], pa.int64())
    return flat.to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _approximate(batches, least: int, width: int):
    for batch in batches:
        sizes = np.diff(batch.column("vector").offsets.to_numpy())
        cells = ((batch.column("vector").flatten().to_numpy(zero_copy_only=False) - least) // width).astype(np.uint8)
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        yield pa.record_batch({"rep": batch.column("rep"), "size": pa.array(sizes.astype(np.int32)),
                               "cells": pa.Array.from_buffers(pa.binary(), len(batch), [
                                   None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(cells.tobytes())])})


def _scan(queries: pa.Table, near: pa.Table, least: int, width: int, k: int) -> pa.Table:
    """Pairs whose inner product may be among the ``k`` highest of a query in this block, with its upper bound."""
    out = []
    if len(queries) and len(near):
        raw = np.frombuffer(b"".join(near.column("cells").to_pylist()), np.uint8).reshape(len(near), -1)
        middles = (raw * np.float64(width) + (least + (width - 1) / 2)).T
        reps, asked = near.column("rep").to_numpy(), queries.column("rep").to_numpy()
        vectors = _matrix(queries.column("vector")).astype(np.float64)
        for start in range(0, len(asked), QUERIES_AT_ONCE):
            own = vectors[start:start + QUERIES_AT_ONCE]
            doubt = np.abs(own).sum(1) * (width - 1) / 2
            scores = own @ middles
            kth = np.partition(scores, -k, axis=1)[:, -k] if len(reps) > k else np.full(len(own), -np.inf)
            row, at = np.nonzero(scores + doubt[:, None] >= (kth - doubt)[:, None])
            out.append((asked[start + row], reps[at], scores[row, at] + doubt[row]))
    q, r, high = map(np.concatenate, zip(*out)) if out else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    return pa.table({"query": pa.array(q, pa.int64()), "rep": pa.array(r, pa.int64()), "highest": pa.array(high, pa.float64())})


def candidates(queries: DataFrame, classes: DataFrame, k: int) -> DataFrame:
    """``query, rep, highest``: at least the ``k`` best classes of each query, from approximations alone.

    Queries and approximations meet in blocks of bounded size.  Only vectors of
    the same length are compared.
    """
    span = classes.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector")), F.count("*")).first()
    least, width = int(span[0] or 0), 1 + (int(span[1] or 0) - int(span[0] or 0)) // CELLS
    n_blocks, n_groups = 1 + span[2] // BLOCK_ROWS, 1 + queries.count() // GROUP_QUERIES
    near = staged(classes.select("rep", "vector").mapInArrow(
        partial(_approximate, least=least, width=width), "rep bigint, size int, cells binary"), "approximations")

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("rep"), F.lit(n_own)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))

    keys = ["size", "block", "group"]
    asked = dealt(queries.select("rep", F.size("vector").alias("size"), "vector"), "group", n_groups, "block", n_blocks)
    return asked.groupBy(*keys).cogroup(dealt(near, "block", n_blocks, "group", n_groups).groupBy(*keys)).applyInArrow(
        lambda q, n: _scan(q, n, least, width, k), "query bigint, rep bigint, highest double")


def _inner_product(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0).cast("bigint"), lambda s, x: s + x)


def best_ids(queries: DataFrame, classes: DataFrame, n_ids: int) -> DataFrame:
    """``query, best``: the ``n_ids`` ids with the highest inner products, as structs ``(negative score, id)`` in order."""
    found = staged(candidates(queries, classes, n_ids), "candidates")
    exact = classes.select("rep", F.col("vector").alias("other"), "ids")
    asked = queries.select(F.col("rep").alias("query"), "vector")

    def scored(pairs: DataFrame) -> DataFrame:
        return pairs.join(exact, "rep").join(asked, "query").withColumn("score", _inner_product("vector", "other"))

    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("highest"), "rep"))
    first = found.withColumn("place", place).where(F.col("place") <= n_ids)
    certain = scored(first).groupBy("query").agg(F.min("score").alias("reached"))
    left = found.join(certain, "query").where(F.col("highest") >= F.col("reached"))
    each = scored(left).select("query", F.explode("ids").alias("id"), "score")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return (each.withColumn("place", rank).where(F.col("place") <= n_ids).groupBy("query")
            .agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), "id"))).alias("best")))


def nearest_vectors(vectors: DataFrame, asked: Column, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of every row of ``vectors (vec_id, embedding)`` for which ``asked`` holds.

    Returns ``query_id, rank, vec_id, score`` over whole-numbered vectors (see
    :func:`whole_vectors`); a row isn't its own neighbour, ties go to the smaller
    id, and a query with fewer than ``k`` others gets them all.  NULL vectors and
    those with a NULL or non-finite component take no part, nor do rows without
    an id.  Exact copies of a row count once.  Components must stay below 2 ** 24 after scaling.
    """
    rows = staged(whole_vectors(vectors), "whole-vectors")
    classes = staged(equal_vectors(rows, k + 1), "equal-vectors")
    queries = rows.where(asked).select("vec_id", "vector").distinct()
    asked_once = staged(classes.join(queries.select("vector").distinct(), "vector", "left_semi"), "queries")
    best = best_ids(asked_once, classes, k + 1).join(asked_once.select(F.col("rep").alias("query"), "vector"), "query")
    others = F.slice(F.filter("best", lambda b: b["id"] != F.col("vec_id")), 1, k)
    return queries.join(best, "vector").select(F.col("vec_id").alias("query_id"), F.posexplode(others).alias("place", "b")).select(
        "query_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("b.id").alias("vec_id"), (-F.col("b.below")).alias("score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest of every fiftieth embedding, by id."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
