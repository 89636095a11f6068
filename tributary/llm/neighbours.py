"""Nearest neighbours by inner product, searched in learned parts of all vectors.

A router fitted on a sample deals every vector to a part. A query is compared with all vectors of the parts
that most probably hold its neighbours. Vectors and queries of a part meet in blocks of bounded size, so no part
is too large for a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from tributary.llm.partitions import fit_router
from tributary.llm.storage import stored
from tributary.llm.vectors import matrix, sound_vectors

SAMPLE = 10_000
BLOCK_VECTORS, BLOCK_QUERIES = 4096, 1024


def best_of(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector, score): the ``k`` best vectors of each query but itself, ties to smaller ids.

    Products of matrices only choose candidates. Each score is then summed in one fixed order, so that equal
    vectors get equal scores.
    """
    rough = queries @ vectors.T
    rough[query_ids[:, None] == ids] = -np.inf
    least = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -np.inf)
    least = np.where(np.isfinite(least), least - 1e-9 * (1 + np.abs(least)), np.finfo(float).min)
    rows, columns = np.nonzero(rough >= least[:, None])
    score = np.concatenate([np.zeros(0), *((queries[rows[i: i + 65536]] * vectors[columns[i: i + 65536]]).sum(axis=1) for i in range(0, len(rows), 65536))])
    order = np.lexsort((ids[columns], -score, rows))
    rows, columns, score = rows[order], columns[order], score[order]
    kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[kept], columns[kept], score[kept]


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20, parts: int = 32, recall: float = 0.93) -> DataFrame:
    """The ``k`` nearest found of all other vectors of (vec_id, embedding, ...) for each row where ``queries`` holds.

    Returns query_id, rank (from 1), vec_id and score, the inner product in double precision. Ties go to the smaller
    vec_id. The router is fitted on at most ``SAMPLE`` vectors, chosen by a hash of their id; every vector is indexed. A
    query gets as many parts as give ``recall`` on held-out vectors of the sample, and more while they hold too few vectors.
    ``parts`` is a power of two; fewer are used for samples of less than 128 vectors a part.

    Rows without a vec_id take no part, nor do vectors that are NULL, empty, all zero, of another length than that of the
    smallest vec_id, or that hold NULL or non-finite components. Repeated rows are candidates each on their own;
    a repeated query is asked once. Other columns are ignored.
    """
    usable = sound_vectors(vectors.where("vec_id is not null").withColumn("is_query", queries), "vec_id", "is_query")
    usable = usable.where(F.exists("embedding", lambda x: x != 0))
    sample = usable.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    kind = vectors.schema["vec_id"].dataType.simpleString()
    result = f"query_id {kind}, vec_id {kind}, score double"
    if sample.num_rows < 2:
        return vectors.sparkSession.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score double")
    fitting = 1 << max(0, (sample.num_rows // 128).bit_length() - 1)
    router = fit_router(matrix(sample["embedding"], np.float32), min(parts, fitting), recall)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = router.chances(matrix(batch.column("embedding"), np.float32)).argmax(axis=1) if batch.num_rows else np.zeros(0)
            yield batch.append_column("part", pa.array(part, pa.int32())).append_column("turn", pa.array(range(batch.num_rows), pa.int32()))

    item = usable.schema["embedding"].dataType.simpleString()
    index = stored(usable.mapInArrow(deal, f"vec_id {kind}, is_query boolean, embedding {item}, part int, turn int"), "vector-index")
    sizes = np.zeros(router.weights[3].size, np.int64)
    for part, n in index.groupBy("part").count().collect():                # one row a part
        sizes[part] = n

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                order = np.argsort(-router.chances(matrix(batch.column("embedding"), np.float32)), axis=1, kind="stable")
                before = np.cumsum(sizes[order], axis=1) - sizes[order]
                tried = (np.arange(order.shape[1]) < router.probes) | (before <= k)
                ends = np.append(0, np.cumsum(tried.sum(axis=1)))
                yield batch.append_column("tried", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(order[tried], pa.int32())))

    routed = index.where("is_query").dropDuplicates(["vec_id"]).select("vec_id", "embedding", "turn").mapInArrow(
        route, f"vec_id {kind}, embedding {item}, turn int, tried array<int>").select("vec_id", "embedding", "turn", F.explode("tried").alias("part"))
    routed = stored(routed, "routed-queries")
    asked = np.zeros_like(sizes)
    for part, n in routed.groupBy("part").count().collect():
        asked[part] = n

    blocks = lambda counts, size: F.array(*[F.lit(int(max(1, -(-n // size)))) for n in counts])[F.col("part")]
    vector_blocks, query_blocks = blocks(sizes, BLOCK_VECTORS), blocks(asked, BLOCK_QUERIES)
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    candidates = index.select("vec_id", "embedding", "part", (F.col("turn") % vector_blocks).alias("block"), every(query_blocks).alias("query_block"))
    routed = routed.select("vec_id", "embedding", "part", every(vector_blocks).alias("block"), (F.col("turn") % query_blocks).alias("query_block"))

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        ids, others = (t["vec_id"].to_numpy() for t in (asked, held))
        if not len(ids) or not len(others):
            return pa.table({"query_id": asked["vec_id"].slice(0, 0), "vec_id": held["vec_id"].slice(0, 0), "score": pa.array([], pa.float64())})
        rows, columns, score = best_of(matrix(asked["embedding"], np.float64), ids, matrix(held["embedding"], np.float64), others, k)
        return pa.table({"query_id": asked["vec_id"].take(pa.array(rows)), "vec_id": held["vec_id"].take(pa.array(columns)), "score": score})

    keys = ["part", "block", "query_block"]
    found = routed.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(compare, result)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
