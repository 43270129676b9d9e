"""The highest inner products of some vectors with all, found exactly.

Vectors are dealt to shards and queries to blocks; every block meets every shard once, and
a last step merges what the shards found. A shard has one posting list for each component,
with the weights of all its vectors.

Within a shard, MaxScore decides how much of the lists a query needs. A component adds at most a
bound to any score, given by its largest weights. The components with the highest bounds
are essential: a vector that gains nothing from them can't reach the best scores found
so far with all others together. The essential lists are gone through in full; the other ones are
only looked up for vectors that can still reach these scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import read_corpus, stored
from ledgerlens.llm.vectors import as_matrix, whole_vectors

SCALE = 256
_SHARD = 1 << 16  # vectors in a shard, and queries in a block, at most about
_LEAST_SHARDS = 32
_STEP = 8  # lists looked up at once


class Shard:
    """Vectors in ascending order of their ids, as one list of weights for each component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        largest = int(np.abs(vectors).max(initial=1))
        # products of whole numbers are exact as doubles up to 2**53, and faster so
        exact = largest**2 * vectors.shape[1] < 1 << 53
        self.lists = np.ascontiguousarray(vectors[order].T, dtype=np.float64 if exact else np.int64)
        self.low, self.high = self.lists.min(axis=1), self.lists.max(axis=1)

    def best(self, query_id: int, query: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """The places and scores of the `top` vectors with the highest inner products, best
        first, ties by id; the vector with the query's own id takes no part."""
        query = query.astype(self.lists.dtype)
        bounds = np.maximum(np.maximum(query * self.low, query * self.high), 0)
        terms = np.argsort(-bounds, kind="stable")
        rest = np.append(np.cumsum(bounds[terms][::-1])[::-1], 0)  # what the terms from each one on add at most

        others = np.flatnonzero(self.ids != query_id)
        done = min(_STEP, len(terms))
        scores = (query[terms[:done]] @ self.lists[terms[:done]])[others]
        if len(others) > top:
            likely = others[np.argpartition(-scores, top - 1)[:top]]
            reached = (query @ self.lists[:, likely]).min()
            essential = min(max(done, int(np.searchsorted(-rest, -reached, side="right"))), len(terms))
            scores = scores + (query[terms[done:essential]] @ self.lists[terms[done:essential]])[others]
            done = essential
            while True:
                competing = scores + rest[done] >= reached
                others, scores = others[competing], scores[competing]
                if done == len(terms):
                    break
                more = terms[done : done + _STEP]
                scores = scores + query[more] @ self.lists[np.ix_(more, others)]
                done += len(more)
        else:
            scores = scores + query[terms[done:]] @ self.lists[np.ix_(terms[done:], others)]
        order = np.lexsort((others, -scores))[:top]
        return others[order], scores[order]


def _search(top: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        ids, scores, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
        query_ids = queries.column("vec_id").to_numpy()
        if vectors.num_rows and queries.num_rows:
            width = vectors.column("width")[0].as_py()
            shard = Shard(vectors.column("vec_id").to_numpy(), as_matrix(vectors.column("vector"), width))
            for query_id, query in zip(query_ids, as_matrix(queries.column("vector"), width)):
                places, found = shard.best(query_id, query, top)
                ids.append(shard.ids[places])
                scores.append(found.astype(np.int64))
                sizes.append(len(places))
        query_ids = np.repeat(query_ids, sizes) if sizes else ids[0]
        return pa.table({"query_id": query_ids, "vec_id": np.concatenate(ids), "score": np.concatenate(scores)})

    return run


def highest_products(vectors: DataFrame, queries: DataFrame, top: int = 5, scale: int = SCALE) -> DataFrame:
    """For each of `queries`, the `top` of `vectors` with the highest inner product.

    Both have vec_id and embedding; components are taken as whole numbers (see `whole_vectors`,
    also for what takes no part). Rows without a vec_id take no part either, a vector is never found for
    a query with its own vec_id, and only vectors of a query's length are compared with it. Returns query_id, rank (from
    1), vec_id and score; ties go to the smaller vec_id. A query with fewer partners has fewer rows.
    """

    def prepared(df: DataFrame, name: str) -> DataFrame:
        whole = whole_vectors(df.where(F.col("vec_id").isNotNull()), scale, F.col("vec_id").cast("bigint").alias("vec_id"))
        return stored(whole.withColumn("width", F.size("vector")), name)

    vectors, queries = prepared(vectors, "vectors"), prepared(queries, "queries")
    shards, blocks = max(_LEAST_SHARDS, -(-vectors.count() // _SHARD)), -(-queries.count() // _SHARD) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = vectors.withColumns({"shard": F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"), "block": every(blocks)})
    asked = queries.withColumns({"block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"), "shard": every(shards)})
    keys = ["width", "shard", "block"]
    found = dealt.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(_search(top), "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def corpus_vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors most like each fiftieth one."""
    vectors = read_corpus(spark, folder, "embeddings")
    return highest_products(vectors, vectors.where("vec_id % 50 = 0"))
