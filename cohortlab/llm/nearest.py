"""Exact top-k search by inner product with one KD-tree per shard.

Vectors are dealt to shards of bounded size.  A shard's tree splits at medians
and keeps the tight bounding box of every node.  A query visits nodes in the
order of the best score their box allows, and stops when no box can beat its
k-th score.  Queries first search the shard they are dealt to; the k-th score
found there goes with them to all other shards, where it prunes from the start.
"""

from __future__ import annotations

import heapq
from fractions import Fraction
from math import floor, isfinite

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from cohortlab.llm.tables import read_table
from cohortlab.session import reliable_checkpoint

#: Scores beyond a long's range count as its ends.
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


class KDTree:
    """Median splits down to small leaves; vectors of whole numbers, compared exactly."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf: int = 64) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.points, self.leaf = ids[order], points[order], leaf
        self.nodes: list[tuple[np.ndarray, np.ndarray, np.ndarray | None, int, int]] = []
        self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray) -> int:
        low, high = self.points[rows].min(0), self.points[rows].max(0)
        at = len(self.nodes)
        self.nodes.append((low, high, None, -1, -1))
        wide = int((high - low).argmax())
        if len(rows) <= self.leaf or low[wide] == high[wide]:
            self.nodes[at] = (low, high, np.sort(rows), -1, -1)
        else:
            half = len(rows) // 2
            rows = rows[np.argpartition(self.points[rows, wide], half)]
            self.nodes[at] = (low, high, None, self._build(rows[:half]), self._build(rows[half:]))
        return at

    def _bound(self, node: int, query: np.ndarray) -> float:
        low, high = self.nodes[node][:2]
        return max(np.maximum(query * low, query * high).sum(), LOWEST)

    def search(self, query_id: int, query: np.ndarray, k: int, lowest: int) -> list[tuple[int, int]]:
        """The k best (score, id) but the query's own row, ties to the smaller id; none below ``lowest``."""
        best: list[tuple[int, int]] = []  # least first: (score, -id)
        queue = [(-self._bound(0, query), 0)]
        while queue:
            bound, node = heapq.heappop(queue)
            if -bound < (max(lowest, best[0][0]) if len(best) == k else lowest):
                break
            _, _, rows, left, right = self.nodes[node]
            if rows is None:
                for child in (left, right):
                    heapq.heappush(queue, (-self._bound(child, query), child))
                continue
            scores = self.points[rows] @ query
            if scores.dtype == object:
                scores = np.array([min(max(s, LOWEST), HIGHEST) for s in scores], np.int64)
            least = max(lowest, best[0][0]) if len(best) == k else lowest
            keep = np.flatnonzero((scores >= least) & (self.ids[rows] != query_id))
            if len(keep) > k:
                keep = keep[np.lexsort((-self.ids[rows[keep]], scores[keep]))[-k:]]
            for i in keep:
                found = (int(scores[i]), -int(self.ids[rows[i]]))
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
        return [(s, -i) for s, i in sorted(best, reverse=True)]


def whole_vectors(vectors: list[np.ndarray], scale: float) -> list[np.ndarray]:
    """The matrices times ``scale``, rounded down, in numbers whose products and sums stay exact.

    Those are doubles unless a component is so large that they would round; then they are Python's whole numbers.
    """
    with np.errstate(over="ignore"):
        scaled = [np.floor(v * scale) for v in vectors]
        if max(np.abs(v).max() for v in scaled) ** 2 * vectors[0].shape[1] < 1 << 53:
            return scaled
    exact = lambda x, y: int(y) if isfinite(y) else floor(Fraction(x) * Fraction(scale))
    return [np.array([exact(*pair) for pair in zip(v.ravel().tolist(), y.ravel().tolist())], object).reshape(v.shape)
            for v, y in zip(vectors, scaled)]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.asarray(column.combine_chunks().flatten(), dtype=np.float64).reshape(len(column), -1)


def _search_shards(points: DataFrame, queries: DataFrame, k: int, scale: float) -> DataFrame:
    """The k best rows for each query within each (dims, shard, block) that it is sent to."""
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            points, asked = whole_vectors([_matrix(left["vector"]), _matrix(right["vector"])], scale)
            tree = KDTree(left["id"].to_numpy(), points)
            for query, vector, least in zip(right["id"].to_pylist(), asked, right["floor"].to_pylist()):
                found += [(query, i, s) for s, i in tree.search(query, vector, k, least)]
        return pa.table([pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 3, schema=schema)
    keys = ["dims", "shard", "block"]
    return points.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, is_query: str, k: int = 5, scale: float = 256.0, shard_rows: int = 8192, block_rows: int = 4096,
          id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Return (query_id, rank, vec_id, score): the k highest inner products for each row that meets ``is_query``.

    Components are scaled and rounded down to whole numbers, so scores are
    exact; one beyond a long's range is given as the range's end.  Ties go to the smaller id.  A row is no candidate for its own id.
    Null vectors, empty ones and those with null or non-finite components take
    no part; vectors of different lengths are never compared.  A query with
    fewer than k candidates returns them all.  ``is_query`` is SQL over ``id``.
    """
    single = vectors.select(vector_col).schema[0].dataType == ArrayType(FloatType())  # these take half the room until they are compared
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(f"array<{'float' if single else 'double'}>").alias("v")).where(
        "id IS NOT NULL AND size(v) > 0 AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(double(x)) < double('Infinity'))")
    rows = rows.select("id", F.col("v").alias("vector"),
                       F.size("v").alias("dims"), F.expr(is_query).alias("asks"))
    rows = reliable_checkpoint(rows)
    counts = {r[0]: (r[1], r[2]) for r in rows.groupBy("dims").agg(F.count(F.lit(1)), F.count_if("asks")).collect()}
    if not counts:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    biggest, asking = max(c[0] for c in counts.values()), max(c[1] for c in counts.values())
    shards, blocks = -(-biggest // shard_rows), max(1, -(-asking // block_rows))
    home = rows.withColumns({"shard": F.pmod(F.xxhash64("id"), F.lit(shards)), "home": F.pmod(F.hash("id"), F.lit(blocks))})
    points = home.select("id", "vector", "dims", "shard", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    queries = home.where("asks").select("id", "vector", "dims", "shard", F.col("home").alias("block"), F.lit(LOWEST).alias("floor"))
    found = reliable_checkpoint(_search_shards(points, queries, k, scale))
    if shards > 1:
        floors = found.groupBy(F.col("query_id").alias("id")).agg(
            F.when(F.count(F.lit(1)) >= k, F.min("score")).otherwise(LOWEST).alias("kth"))
        onward = (queries.drop("floor").withColumnRenamed("shard", "home").join(floors, "id", "left")
                         .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard <> home")
                         .select("id", "vector", "dims", F.col("shard").cast("long").alias("shard"), "block",
                                 F.coalesce("kth", F.lit(LOWEST)).alias("floor")))
        found = found.union(_search_shards(points, onward.toDF(*onward.columns), k, scale))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
                 .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 best matches for every embedding whose id is divisible by 50, among all embeddings."""
    return top_k(read_table(spark, base_dir, "embeddings"), "id % 50 = 0")
