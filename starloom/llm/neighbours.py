"""Nearest neighbour search with randomized binary quantization (Gao and Long, "RaBitQ", 2024).

Each vector is centred, randomly rotated and quantized to its sign bits, plus two scalar correction
factors. This gives an unbiased estimate of its inner product with a query, along with an error
bound. Exact distances are computed only for vectors that the bound cannot prune. Each pair of a
query block and an index shard is searched separately, so neither side has to fit into one task or
be broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    spark_partition_id,
    xxhash64,
)

from starloom.llm.workers import ship_library
from starloom.storage.scratch import materialize

# Target size of a block or shard, in vector components or code bits, whichever is larger.
TILE_VALUES = 1 << 23

_CODE_TYPE = "struct<bits: binary, radius: double, alignment: double>"
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERY_BATCH_SIZE = 64


@dataclass(frozen=True)
class Quantizer:
    """Binary quantizer defined by a centroid and a random isometry into one dimension per bit."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centroid: np.ndarray, min_bits: int, seed: int) -> Quantizer:
        """Create a quantizer centred on `centroid`.

        Codes have one bit per dimension and at least `min_bits`. More bits tighten the error bound.
        """
        num_bits = 8 * math.ceil(max(len(centroid), min_bits) / 8)
        q, r = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(num_bits, len(centroid)))
        )
        return cls(centroid, (q * np.sign(np.diag(r))).T)

    def polar(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's distance and rotated unit direction from the centroid."""
        residuals = vectors - self.centre
        radii = np.linalg.norm(residuals, axis=1)
        return (
            radii,
            (residuals / np.where(radii > 0, radii, 1)[:, None]) @ self.rotation,
        )

    def encode(self, vectors: pa.Array) -> pa.Array:
        """Encode each vector as packed sign bits, a radius and an alignment.

        The alignment is the cosine similarity between the sign vector and the true direction.
        """
        radii, directions = self.polar(_to_matrix(vectors))
        bits = [code.tobytes() for code in np.packbits(directions > 0, axis=1)]
        cosines = np.abs(directions).sum(axis=1) / math.sqrt(directions.shape[1])
        return pa.StructArray.from_arrays(
            [pa.array(bits, pa.binary()), radii, np.where(cosines > 0, cosines, 1)],
            ["bits", "radius", "alignment"],
        )

    def lower_bounds(
        self, queries: np.ndarray, codes: pa.StructArray, confidence: float
    ) -> Iterator[np.ndarray]:
        """Yield, for each query, a lower bound on its squared distance to each encoded vector.

        The bound adds `confidence` standard errors to the estimated cosine.
        """
        num_bits = self.rotation.shape[1]
        packed = np.frombuffer(b"".join(codes.field("bits").to_pylist()), np.uint8)
        signs = np.unpackbits(packed).reshape(-1, num_bits) * np.float32(
            2
        ) - np.float32(1)
        radii, alignment = (
            codes.field(name).to_numpy() for name in ("radius", "alignment")
        )
        error = confidence * np.sqrt(
            np.maximum(1 / alignment**2 - 1, 0) / (num_bits - 1)
        )
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_radii, directions = self.polar(
                queries[start : start + _QUERY_BATCH_SIZE]
            )
            products = directions.astype(np.float32) @ signs.T
            for query_radius, product in zip(query_radii, products, strict=True):
                cosine = product / (math.sqrt(num_bits) * alignment) + error
                yield query_radius**2 + radii**2 - 2 * query_radius * radii * cosine


@dataclass(frozen=True)
class BitIndex:
    """Vector index of materialized `rows` (`vec_id`, `embedding`, `code`) and their quantizer."""

    quantizer: Quantizer
    rows: DataFrame

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        exclude_self: bool = True,
        confidence: float = 3.0,
        tile_values: int = TILE_VALUES,
    ) -> DataFrame:
        """Find the `k` nearest neighbours of each query (`vec_id`, `embedding`).

        Returns `query_id`, `rank`, `vec_id` and `score`, the exact Euclidean distance in double
        precision. Ties go to the smaller id, and a query with fewer than `k` candidates returns
        them all. Queries that are invalid for indexing return no rows, and queries with the same
        id share one result list. A higher `confidence` computes more exact distances; at 3, at
        most about one true neighbour in a thousand is missed.
        """
        quantizer = self.quantizer
        valid_queries = _filter_valid_vectors(queries).filter(
            size("embedding") == len(quantizer.centre)
        )
        tile_rows = max(1, tile_values // quantizer.rotation.shape[1])
        num_blocks = math.ceil(valid_queries.count() / tile_rows) or 1
        cores_per_block = (
            valid_queries.sparkSession.sparkContext.defaultParallelism // num_blocks
        )
        num_shards = max(math.ceil(self.rows.count() / tile_rows), cores_per_block, 1)

        def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
            batches = _search_tile(quantizer, block, shard, k, exclude_self, confidence)
            return pa.Table.from_batches(batches, _RESULT_SCHEMA).combine_chunks()

        left = _partition_and_replicate(
            valid_queries, "block", num_blocks, "shard", num_shards
        ).groupBy("block", "shard")
        right = _partition_and_replicate(
            self.rows, "shard", num_shards, "block", num_blocks
        ).groupBy("block", "shard")
        rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return (
            left.cogroup(right)
            .applyInArrow(search_shard, "query_id long, vec_id long, score double")
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(col("rank") <= k)
        )


def build_index(vectors: DataFrame, min_bits: int = 256, seed: int = 0) -> BitIndex:
    """Build an index by quantizing the valid (`vec_id`, `embedding`) rows around their centroid.

    Drops rows with a null id and vectors that are null, empty, all zero, contain a null or
    non-finite component, or differ from the most common dimension (the smaller one in a tie).
    Rows are not deduplicated. Other columns are ignored.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    length_counts = valid_vectors.groupBy(size("embedding").alias("length")).count()
    most_common = length_counts.orderBy(desc("count"), "length").first()
    valid_vectors = valid_vectors.filter(
        size("embedding") == (most_common.length if most_common else 1)
    )
    means = (
        valid_vectors.select(posexplode("embedding"))
        .groupBy("pos")
        .agg(avg("col"))
        .collect()
    )
    centroid = np.array([mean for _, mean in sorted(means)] or [0.0])
    quantizer = Quantizer.around(centroid, min_bits, seed)

    ship_library(vectors.sparkSession)
    encode_udf = arrow_udf(lambda embeddings: quantizer.encode(embeddings), _CODE_TYPE)
    return BitIndex(
        quantizer,
        materialize(valid_vectors.withColumn("code", encode_udf("embedding"))),
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return coalesce(F.abs(value) < math.inf, lit(False))

    is_valid = forall("embedding", is_finite) & exists(
        "embedding", lambda value: value != 0
    )
    df = vectors.select(col("vec_id").cast("long"), "embedding")
    return df.filter(col("vec_id").isNotNull() & is_valid)


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Assign each row a hash partition and replicate it for every partition of the other side."""
    partition_id = pmod(
        xxhash64("vec_id", spark_partition_id()), lit(num_partitions)
    ).cast("int")
    replica_id = explode(sequence(lit(0), lit(num_replicas - 1)))
    return df.withColumn(partition_col, partition_id).withColumn(
        replica_col, replica_id
    )


def _search_tile(
    quantizer: Quantizer,
    block: pa.Table,
    shard: pa.Table,
    k: int,
    exclude_self: bool,
    confidence: float,
) -> Iterator[pa.RecordBatch]:
    if not block.num_rows or not shard.num_rows:
        return
    ids = shard["vec_id"].to_numpy()
    queries, vectors = (
        _to_matrix(side["embedding"].combine_chunks()) for side in (block, shard)
    )
    bounds_per_query = quantizer.lower_bounds(
        queries, shard["code"].combine_chunks(), confidence
    )
    for query_id, query, lower_bounds in zip(
        block["vec_id"].to_pylist(), queries, bounds_per_query, strict=True
    ):
        candidates = np.flatnonzero((ids != query_id) | (not exclude_self))
        if len(candidates) > 2 * k:
            # Prune using the k-th smallest exact distance among the 2k lowest-bound candidates.
            shortlist = candidates[
                np.argpartition(lower_bounds[candidates], 2 * k)[: 2 * k]
            ]
            threshold = np.sort(((vectors[shortlist] - query) ** 2).sum(axis=1))[k - 1]
            candidates = np.union1d(
                shortlist,
                candidates[~(lower_bounds[candidates] > threshold * (1 + 1e-9))],
            )
        distances = np.sqrt(((vectors[candidates] - query) ** 2).sum(axis=1))
        top_k = np.lexsort([ids[candidates], distances])[:k]
        columns = [
            np.full(len(top_k), query_id),
            ids[candidates[top_k]],
            distances[top_k],
        ]
        yield pa.record_batch(columns, _RESULT_SCHEMA)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
