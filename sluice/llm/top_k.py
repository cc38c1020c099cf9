"""Exact top-k search by inner product, with a uniform threshold in three phases.

A vector's score for a query is the sum of partial scores, one for each group of dimensions.

1. Every partition lists, for each query and group, its k highest partial scores, and gives
   the whole scores of the vectors on these lists.  The k-th highest of them over all
   partitions is a safe cutoff: k vectors reach it.
2. The cutoffs go to all partitions.  A vector that reaches the cutoff has a partial score of
   at least the cutoff divided by the number of groups, so only such entries are collected.
3. Their whole scores are resolved exactly, and the k best of each partition meet.

Queries are taken in blocks of bounded size, each broadcast against all vectors.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import job_dir

#: Queries in a block, about.  With vectors of 1,000 dimensions a block takes 16 MB.
QUERY_BLOCK = 2_000
#: Vectors scored at a time: a block's scores then take 16 MB per group.
ROWS = 1_024
GROUPS = 4
RESULT = "query_id long, vec_id long, score long"


def _partial_scores(queries: np.ndarray, vectors: np.ndarray) -> list[np.ndarray]:
    """Scores by group of dimensions; in floating point only where that is exact."""
    top = lambda x: int(max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0)))))
    if top(queries) * top(vectors) * max(1, queries.shape[1]) * GROUPS < 2 ** 53:
        queries, vectors = queries.astype(np.float64), vectors.astype(np.float64)
    cuts = np.linspace(0, queries.shape[1], GROUPS + 1).astype(int)
    return [queries[:, a:b] @ vectors[:, a:b].T for a, b in zip(cuts, cuts[1:])]


def _blocks(batches: Iterator[pd.DataFrame], queries: dict[int, tuple[np.ndarray, np.ndarray]]):
    """For rows of equal length: their ids, the rows of the queries in the block, partial and whole scores."""
    for batch in batches:
        lengths = batch["vector"].map(len)
        for n, (at, matrix) in queries.items():
            same = batch[lengths == n]
            for k in range(0, len(same), ROWS):
                part = same.iloc[k:k + ROWS]
                ids = part["id"].to_numpy(np.int64)
                partial = _partial_scores(matrix, np.stack(part["vector"].to_numpy()).astype(np.int64))
                yield ids, at, partial, sum(partial)


def _best(found: pd.DataFrame, k: int) -> pd.DataFrame:
    return (found.sort_values(["query", "score", "vec_id"], ascending=[True, False, True])
            .groupby("query", sort=False).head(k))


def top_k(vectors: DataFrame, queries: DataFrame, k: int, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` highest scores of every query: query_id, rank, vec_id, score.

    Both tables have the columns ``id`` (long) and ``vector`` (array of long).  Rows with a null
    in either take no part, vectors are compared with queries of their own length, and a query
    isn't compared with rows of its own id.  Ties go to the smaller id.  Of queries that share
    an id one counts.  Fewer than ``k`` rows give all of them.
    """
    spark = vectors.sparkSession
    whole = lambda df: df.select("id", "vector").where(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", F.isnull))
    vectors, queries = whole(vectors), whole(queries).dropDuplicates(["id"])
    blocks = max(1, -(-queries.count() // query_block))
    out = job_dir(spark, "top_k")
    for number in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).collect()
        names = np.array([r["id"] for r in rows], np.int64)
        by_length: dict[int, list[int]] = {}
        for i, r in enumerate(rows):
            by_length.setdefault(len(r["vector"]), []).append(i)
        block = {n: (np.array(at), np.array([rows[i]["vector"] for i in at], np.int64).reshape(len(at), n))
                 for n, at in by_length.items()}
        shared = spark.sparkContext.broadcast((names, block))

        def local_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            names, block = shared.value
            best = None
            for ids, at, partial, score in _blocks(batches, block):
                own = names[at][:, None] == ids[None, :]
                listed = np.zeros(own.shape, bool)
                for p in partial:
                    p = np.where(own, np.iinfo(np.int64).min, p)
                    rest = max(0, len(ids) - k)
                    top = np.argpartition(p, min(rest, len(ids) - 1), axis=1)[:, rest:]
                    np.put_along_axis(listed, top, True, axis=1)
                q, v = np.nonzero(listed & ~own)
                new = pd.DataFrame({"query": at[q], "vec_id": ids[v], "score": score[q, v].astype(np.int64)})
                best = _best(new if best is None else pd.concat([best, new]), k)
            if best is not None:
                yield best[["query", "score"]]

        scores = vectors.mapInPandas(local_lists, "query long, score long")
        ranked = scores.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"))))
        cutoffs = np.full(len(rows), np.iinfo(np.int64).min)
        for r in ranked.where(F.col("place") == k).collect():  # one row per query of the block
            cutoffs[r["query"]] = r["score"]
        safe = spark.sparkContext.broadcast(cutoffs)

        def sufficient(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            names, block = shared.value
            best = None
            for ids, at, partial, score in _blocks(batches, block):
                cutoff = safe.value[at][:, None]
                enough = np.maximum.reduce(partial) * len(partial) >= cutoff
                q, v = np.nonzero(enough & (score >= cutoff) & (names[at][:, None] != ids[None, :]))
                new = pd.DataFrame({"query": at[q], "vec_id": ids[v], "score": score[q, v].astype(np.int64)})
                best = _best(new if best is None else pd.concat([best, new]), k)
            if best is not None:
                yield pd.DataFrame({"query_id": names[best["query"]], "vec_id": best["vec_id"], "score": best["score"]})

        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        (vectors.mapInPandas(sufficient, RESULT).withColumn("rank", F.row_number().over(order))
         .where(F.col("rank") <= k).write.mode("append").parquet(out))
    return spark.read.schema(RESULT + ", rank int").parquet(out).select("query_id", "rank", "vec_id", "score")
