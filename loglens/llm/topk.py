"""Exact top-k search over integer vectors with an impact-ordered index.

A vector's components are its postings and their sizes are its impacts. Each
share of the vectors is indexed in segments of falling impact: all postings of at
least half the largest impact first, then those of at least a quarter, and so on.
A query adds up one segment at a time for all vectors of the share. What the
remaining segments can still add is bounded by the length of the rest of both
vectors, so that after each segment it is known which vectors can still be among
the best k. Scoring stops only once that proof leaves few of them, and those are
scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.tables import written

CHUNK = 256  # queries scored together
FEW = 0.02  # share of the vectors that is cheaper to score exactly than with another segment


def matrix(lists: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Rows of a list column, filled up with zeros to `width` components."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def segments(vectors: np.ndarray, kind: type) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(postings of the segment, length of each vector's rest after it), by falling impact."""
    impact, rest = np.abs(vectors), vectors.astype(kind)
    level = int(impact.max(initial=0))
    while level:
        level //= 2
        inside = np.where(impact > level, rest, 0)
        rest = rest - inside
        yield inside, np.sqrt((rest.astype(np.float64) ** 2).sum(axis=1))


def best(queries: np.ndarray, rows: np.ndarray, vectors: np.ndarray, others: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query, vector, score) of each query's k best vectors among other rows; ties go to smaller ids."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(vectors.shape[1], 1)
    kind = np.float64 if largest < 2**53 else np.int64  # floating-point products are exact up to there
    index = list(segments(vectors, kind))
    k_th = min(k, len(vectors)) - 1
    for first in range(0, len(queries), CHUNK):
        asked = queries[first : first + CHUNK]
        own = rows[first : first + CHUNK, None] == others
        length = np.sqrt((asked.astype(np.float64) ** 2).sum(axis=1))[:, None]
        scores = np.zeros((len(asked), len(vectors)), kind)
        possible = ~own
        for inside, rest in index:
            scores += asked.astype(kind) @ inside.T
            slack = length * rest * (1 + 1e-9)
            sure = np.where(own, -np.inf, scores - slack)
            at_least = np.partition(sure, len(vectors) - 1 - k_th, axis=1)[:, [len(vectors) - 1 - k_th]]
            possible = ~own & (scores + slack >= at_least)
            if possible.sum() <= FEW * possible.size:
                break
        query, vector = np.nonzero(possible)
        exact = np.einsum("ij,ij->i", asked[query], vectors[vector])
        order = np.lexsort((ids[vector], -exact, query))
        query, vector, exact = query[order], vector[order], exact[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        yield query[place < k] + first, vector[place < k], exact[place < k]


def top_k(vectors: DataFrame, is_query: Column, vector: str = "vector", vec_id: str = "vec_id", k: int = 20, share: int = 8192) -> DataFrame:
    """`query_id, rank, vec_id, score`: the k highest inner products of each query row with all other rows.

    `vector` is an array of integers; a shorter one counts as filled up with
    zeros. Query rows are those of `vectors` for which `is_query` holds. Every
    row but the query's own is a candidate, equal vectors and repeated ids
    included; ties go to the smaller id. A query with fewer candidates returns
    all. Rows with a null id, a null vector or a null component take no part.
    Scores must fit a long.

    Queries and vectors meet in blocks of `share` rows each; every block returns k
    rows per query, of which the best k are kept.
    """
    usable = vectors.where(F.col(vec_id).isNotNull() & F.col(vector).isNotNull() & ~F.exists(vector, lambda x: x.isNull()))
    rows = written(
        usable.select(
            F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("vector"),
            F.coalesce(is_query, F.lit(False)).alias("asks"), F.monotonically_increasing_id().alias("row"),
        ),
        "vectors",
    )
    n, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, groups = n // share + 1, asking // share + 1
    # both sides' keys have one type: equal numbers of different types are dealt to different tasks
    group, block = (F.pmod(F.xxhash64("row"), F.lit(count)).cast("int") for count in (groups, blocks))
    asked = rows.where("asks").select(
        "id", "row", "vector", group.alias("group"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    )
    # the indexed side gets columns of its own, or Spark drops those that the other side doesn't need
    indexed = rows.select(
        *[F.col(name).alias(name) for name in ("id", "row", "vector")],
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"),
        block.alias("block"),
    )

    def search(asked: pa.Table, indexed: pa.Table) -> pa.Table:
        found: list = []
        if len(asked) and len(indexed):
            width = max(int(np.diff(c.offsets.to_numpy()).max()) for t in (asked, indexed) for c in t.column("vector").chunks if len(c))
            column = {name: (asked.column(name).to_numpy(), indexed.column(name).to_numpy()) for name in ("id", "row")}
            for query, vector, score in best(
                matrix(asked.column("vector"), width), column["row"][0], matrix(indexed.column("vector"), width), column["row"][1], column["id"][1], k
            ):
                found.append((column["row"][0][query], column["id"][0][query], column["id"][1][vector], column["row"][1][vector], score))
        parts = [np.concatenate(part) for part in zip(*found)] if found else [np.empty(0, np.int64)] * 5
        return pa.table(dict(zip(("query", "query_id", "vec_id", "row", "score"), parts)))

    near = asked.groupBy("group", "block").cogroup(indexed.groupBy("group", "block")).applyInArrow(
        search, "query long, query_id long, vec_id long, row long, score long"
    )
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row"))
    return near.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
