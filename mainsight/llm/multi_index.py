"""Nearest-neighbour search by inner product with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with its own codebook, and the pair of centroids is the vector's cell. A query
probes cells in order of summed distance, which for inner products is the negated product, until it has collected a
given number of candidates. These are then reranked by exact score. There are about as many cells as entries, so long
traversals group centroids into runs of similar distance, which limits the heap to a few hundred steps.

Cells are concatenated and split into equal-sized blocks, so a skewed cell is spread across many tasks. A task keeps
one block in memory and streams the queries that probe it in batches, each query with a bitmask of the block's cells.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mainsight.llm.distribution import bounded_sample
from mainsight.llm.expressions import resize_vector
from mainsight.llm.tasks import iter_key_slices, ship_library, to_list_array, to_matrix
from mainsight.operators.core.selection import keep_first
from mainsight.session import materialize_as_table

_PAIR_SCHEMA = "query_id long, vec_id long, score double, cell int"
_QUERY_BATCH_SCHEMA = (
    "block long, cell int, query_ids array<long>, vector array<double>, visited binary"
)
_QUERIES_PER_PACK, _STEPS_PER_WALK = 64, 256
# Small indexes use small blocks to fill all partitions, but below this size the per-block overhead dominates.
_MIN_BLOCK_SIZE = 512
_KMEANS_ITERATIONS = 12


@dataclass(frozen=True)
class Quantizer:
    """Codebooks for the two halves of a vector. Cell `i * len(back) + j` pairs `front[i]` with `back[j]`."""

    front: np.ndarray
    back: np.ndarray

    @property
    def dimensions(self) -> int:
        return self.front.shape[1] + self.back.shape[1]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        front, back = np.hsplit(vectors, [self.front.shape[1]])
        return (
            _nearest_centroids(front, self.front) * len(self.back)
            + _nearest_centroids(back, self.back)
        ).astype(np.int32)

    def distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the negated inner products of each half of the query with that half's centroids."""
        front, back = np.split(query, [self.front.shape[1]])
        return -(self.front @ front), -(self.back @ back)


@dataclass(frozen=True)
class MultiIndex:
    """The materialised `entries` (`vec_id`, `vector`, `cell`), their quantizer and the entry count per cell."""

    quantizer: Quantizer
    cell_sizes: np.ndarray
    entries: DataFrame


@dataclass(frozen=True)
class SearchBudget:
    """The number of entries to scan per query, and the resulting recall measured against brute-force search."""

    n_entries: int
    recall: float


def multi_sequence_traversal(
    rows: Sequence[float], columns: Sequence[float]
) -> Iterator[tuple[int, int]]:
    """Yield all index pairs of two ascending distance lists, smallest sum first. The heap holds only the frontier."""
    heap = [(rows[0] + columns[0], 0, 0)]
    while heap:
        _, row, column = heapq.heappop(heap)
        yield row, column
        if column == 0 and row + 1 < len(rows):
            heapq.heappush(heap, (rows[row + 1] + columns[0], row + 1, 0))
        if column + 1 < len(columns):
            heapq.heappush(heap, (rows[row] + columns[column + 1], row, column + 1))


def select_valid_vectors(df: DataFrame, column: str = "embedding") -> DataFrame:
    """Return `vec_id` and a double-precision `vector` for the rows that are valid for search.

    Drops null ids, and vectors that are null, empty or all zero or that contain a null or non-finite component.
    Deduplicates by id, keeping the vector that sorts first. Other columns are ignored.
    """
    vectors = df.select(
        F.col("vec_id").cast("long"),
        F.col(column).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda component: component != 0)
    )
    return keep_first(vectors.filter(is_valid), ["vec_id"], ["vector"])


def build_index(
    vectors: DataFrame,
    *,
    sample_size: int = 16384,
    entries_per_cell: int = 1,
    max_centroids: int = 512,
    seed: int = 0,
) -> MultiIndex:
    """Index the output of `select_valid_vectors`, fitting the codebooks on a sample of `sample_size` vectors.

    Vectors are zero-padded to the maximum length, so an inner product covers only the components both vectors have.
    """
    ship_library(vectors.sparkSession)
    vectors = materialize_as_table(vectors)
    dimensions, count = vectors.select(
        F.coalesce(F.max(F.size("vector")), F.lit(0)), F.count("*")
    ).first()
    vectors = vectors.withColumn("vector", resize_vector(F.col("vector"), dimensions))

    sample = to_matrix(
        bounded_sample(vectors, sample_size, "vec_id", seed, count).toArrow()["vector"],
        dimensions,
    )
    n_centroids = max(
        min(round(math.sqrt(count / entries_per_cell)), max_centroids, len(sample)), 1
    )
    quantizer = Quantizer(
        *(
            _fit_kmeans(half, n_centroids)
            for half in np.hsplit(sample, [dimensions // 2])
        )
    )

    @F.arrow_udf("int")
    def assign_cell(vector_batch: pa.Array) -> pa.Array:
        return pa.array(quantizer.cells(to_matrix(vector_batch, dimensions)))

    entries = materialize_as_table(vectors.withColumn("cell", assign_cell("vector")))
    cell_counts = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(n_centroids**2, np.int64)
    sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return MultiIndex(quantizer, sizes, entries)


def tune_search_budget(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    n_trials: int = 256,
) -> SearchBudget:
    """Find the smallest budget at which a sample of up to `n_trials` queries reaches `recall` against a full scan.

    The required budget depends on how clustered the vectors are, so it is measured rather than assumed.
    """
    dimensions = index.quantizer.dimensions
    trials = bounded_sample(
        _resize_queries(queries, index), n_trials, "vec_id", seed=1
    ).toArrow()
    trial_ids = trials["vec_id"].to_numpy()
    trial_vectors = to_matrix(trials["vector"], dimensions)
    if not len(trials):
        return SearchBudget(k + 1, 1.0)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = _Block.of(pa.table(batch), dimensions)
            yield block.best(
                trial_ids, trial_vectors, trial_vectors @ block.vectors.T, k
            )

    ground_truth = _select_top_k(
        index.entries.mapInArrow(brute_force_search, _PAIR_SCHEMA), k
    ).toArrow()
    if not len(ground_truth):
        return SearchBudget(k + 1, 1.0)
    occupied = np.flatnonzero(index.cell_sizes)
    query_ids = ground_truth["query_id"].to_numpy()
    cells = np.searchsorted(occupied, ground_truth["cell"].to_numpy())
    targets = [
        (vector, cells[query_ids == query_id])
        for query_id, vector in zip(trial_ids, trial_vectors, strict=True)
    ]

    def count_preceding_entries(query: np.ndarray) -> np.ndarray:
        order = np.argsort(
            np.add.outer(*index.quantizer.distances(query)).ravel()[occupied]
        )
        sizes = index.cell_sizes[occupied[order]]
        n_preceding = np.empty(len(order), np.int64)
        n_preceding[order] = np.cumsum(sizes) - sizes
        return n_preceding

    # The exact cell order gives an initial estimate. Traversal by runs may need slightly more, so verify the recall.
    required_entries = np.concatenate(
        [
            count_preceding_entries(query)[true_cells] + 1
            for query, true_cells in targets
        ]
    )
    n_entries = max(int(np.quantile(required_entries, recall, method="higher")), k + 1)
    while True:
        router = _QueryRouter(index.quantizer, index.cell_sizes, n_entries)
        measured_recall = float(
            np.concatenate(
                [router.visited(query)[true_cells] for query, true_cells in targets]
            ).mean()
        )
        if measured_recall >= recall:
            return SearchBudget(n_entries, measured_recall)
        n_entries = math.ceil(1.05 * n_entries)


def search(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    n_entries: int,
    entries_per_block: int = 8192,
) -> DataFrame:
    """Return `query_id`, 1-based `rank`, `vec_id` and `score` for each query's top `k` entries, excluding its own id.

    `queries` come from `select_valid_vectors` and are truncated or zero-padded to the index's dimensions. Each query
    probes whole cells until it has scanned `n_entries`, and at least `k + 1`. The score is the inner product summed
    sequentially in double precision, so equal vectors tie exactly. Ties are broken by the smaller id.
    """
    spark = queries.sparkSession
    dimensions = index.quantizer.dimensions
    occupied = np.flatnonzero(index.cell_sizes)
    sizes = index.cell_sizes[occupied]
    entries_per_partition = math.ceil(
        sizes.sum() / int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    entries_per_block = min(
        entries_per_block, max(entries_per_partition, _MIN_BLOCK_SIZE)
    )
    cell_indices = np.arange(len(sizes), dtype=np.int32)
    starts = np.cumsum(sizes) - sizes
    layout = pa.table(
        {
            "cell": occupied.astype(np.int32),
            "number": cell_indices,
            "start": starts,
            "size": sizes,
        }
    )
    position = F.col("start") + F.pmod(F.xxhash64("vec_id"), "size")
    # Safe to broadcast: one row per occupied cell, bounded by `max_centroids`. From here on, `cell` is that row's index.
    entries = index.entries.join(
        F.broadcast(spark.createDataFrame(layout)), "cell"
    ).select(
        "vec_id",
        "vector",
        F.floor(position / entries_per_block).alias("block"),
        F.col("number").alias("cell"),
    )
    router = _QueryRouter(index.quantizer, index.cell_sizes, max(n_entries, k + 1))
    query_batches = _resize_queries(queries, index).mapInArrow(
        lambda batches: router.packs(batches, entries_per_block), _QUERY_BATCH_SCHEMA
    )
    # The sort key `turn` is even for entries and odd for queries, so one sort puts each block right before its queries.
    sorted_df = (
        entries.withColumn("turn", 2 * F.col("block"))
        .unionByName(
            query_batches.withColumn("turn", 2 * F.col("block") + 1),
            allowMissingColumns=True,
        )
        .repartition("block")
        .sortWithinPartitions("turn")
    )
    pairs = sorted_df.mapInArrow(
        lambda batches: _rerank(batches, dimensions, k), _PAIR_SCHEMA
    )
    return _select_top_k(pairs, k).select("query_id", "rank", "vec_id", "score")


class _QueryRouter:
    """Selects cells for each query until they cover `n_entries`, and routes it to the blocks containing them."""

    def __init__(self, quantizer: Quantizer, cell_sizes: np.ndarray, n_entries: int):
        self._quantizer = quantizer
        self._n_entries = n_entries
        self._sizes = cell_sizes.reshape(len(quantizer.front), len(quantizer.back))
        self._occupied = np.nonzero(self._sizes)
        n_cells = cell_sizes.size * min(n_entries / max(cell_sizes.sum(), 1), 1)
        self._run_length = max(math.isqrt(int(n_cells / _STEPS_PER_WALK)), 1)

    def visited(self, query: np.ndarray) -> np.ndarray:
        """Return a boolean mask over the occupied cells, marking those the query probes."""
        rows, columns = (
            _Runs.of(distances, self._run_length)
            for distances in self._quantizer.distances(query)
        )
        sizes = rows.sums(columns.sums(self._sizes.T).T)
        depths = np.zeros(len(sizes), np.intp)
        n_candidates = 0
        for row, column in multi_sequence_traversal(rows.distances, columns.distances):
            depths[row] = column + 1
            if (
                n_candidates := n_candidates + sizes.item(row, column)
            ) >= self._n_entries:
                break
        front_indices, back_indices = self._occupied
        return columns.numbers[back_indices] < depths[rows.numbers][front_indices]

    def packs(
        self, batches: Iterator[pa.RecordBatch], entries_per_block: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield a row per block and batch of queries probing it. `visited` bitmasks start at the block's first `cell`."""
        sizes = self._sizes[self._occupied]
        cell_ends = np.cumsum(sizes)
        block_starts = np.arange(0, sizes.sum(), entries_per_block)
        first_cells = np.searchsorted(cell_ends, block_starts, "right")
        stop_cells = np.searchsorted(
            cell_ends - sizes, block_starts + entries_per_block
        )
        for batch in batches:
            for start in range(0, len(batch), _QUERIES_PER_PACK):
                query_batch = batch.slice(start, _QUERIES_PER_PACK)
                ids, queries = query_batch["vec_id"].to_numpy(), to_matrix(
                    query_batch["vector"], self._quantizer.dimensions
                )
                visited = np.stack([self.visited(query) for query in queries])
                for block, (first_cell, stop_cell) in enumerate(
                    zip(first_cells.tolist(), stop_cells.tolist(), strict=True)
                ):
                    if (
                        probes_block := visited[:, first_cell:stop_cell].any(axis=1)
                    ).any():
                        fields = {
                            "block": [block],
                            "cell": pa.array([first_cell], pa.int32()),
                            "query_ids": to_list_array(ids[probes_block][None]),
                            "vector": to_list_array(
                                queries[probes_block].reshape(1, -1)
                            ),
                            "visited": [
                                np.packbits(
                                    visited[probes_block, first_cell:stop_cell], axis=1
                                ).tobytes()
                            ],
                        }
                        yield pa.record_batch(fields)


@dataclass(frozen=True)
class _Runs:
    """A codebook's centroids, sorted by distance to a query (`order`) and split into runs with mean `distances`.

    `cuts` holds the start offset of each run, and `numbers` maps each centroid to its run index.
    """

    order: np.ndarray
    cuts: np.ndarray
    distances: list[float]
    numbers: np.ndarray

    @classmethod
    def of(cls, distances: np.ndarray, run_length: int) -> "_Runs":
        order = np.argsort(distances)
        run_starts = np.arange(0, len(distances), run_length)
        means = np.add.reduceat(distances[order], run_starts) / np.diff(
            run_starts, append=len(distances)
        )
        return cls(order, run_starts, means.tolist(), np.argsort(order) // run_length)

    def sums(self, per_centroid: np.ndarray) -> np.ndarray:
        return np.add.reduceat(per_centroid[self.order], self.cuts)


@dataclass(frozen=True)
class _Block:
    """The index entries that one task keeps in memory."""

    ids: np.ndarray
    vectors: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table, dimensions: int) -> "_Block":
        return cls(
            entries["vec_id"].to_numpy(),
            to_matrix(entries["vector"], dimensions),
            entries["cell"].to_numpy(),
        )

    def products(
        self, queries: np.ndarray, visited: bytes, first_cell: int
    ) -> np.ndarray:
        """Return each query's inner products with the entries in its probed cells, and `-inf` for all other entries."""
        products = np.full((len(queries), len(self.ids)), -np.inf)
        cell_masks = np.unpackbits(
            np.frombuffer(visited, np.uint8).reshape(len(queries), -1), axis=1
        ).view(bool)
        for query_products, query, entry_mask in zip(
            products,
            queries,
            cell_masks.take(self.cells - first_cell, axis=1),
            strict=True,
        ):
            candidates = np.flatnonzero(entry_mask)
            query_products[candidates] = self.vectors.take(candidates, axis=0) @ query
        return products

    def best(
        self, query_ids: np.ndarray, queries: np.ndarray, products: np.ndarray, k: int
    ) -> pa.RecordBatch:
        """Return the top `k` per query. Matmul rounding varies, so close candidates are rescored by a sequential sum."""
        products[query_ids[:, None] == self.ids] = -np.inf
        kth_index = -min(k, len(self.ids))
        tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(self.vectors).max()
        cutoff = np.partition(products, kth_index, axis=1)[:, kth_index] - tolerance
        rows, columns = np.nonzero(
            products >= np.maximum(cutoff, np.finfo(float).min)[:, None]
        )
        scores = np.zeros(len(rows))
        for query_components, entry_components in zip(
            queries.T, self.vectors.T, strict=True
        ):
            scores += query_components[rows] * entry_components[columns]
        order = np.lexsort((self.ids[columns], -scores, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        pairs = [
            query_ids[rows[top_k]],
            self.ids[columns[top_k]],
            scores[top_k],
            self.cells[columns[top_k]],
        ]
        return pa.record_batch(pairs, names=["query_id", "vec_id", "score", "cell"])


def _rerank(
    batches: Iterator[pa.RecordBatch], dimensions: int, k: int
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[key_slice]
        for batch in batches
        for key_slice in iter_key_slices(batch["turn"].to_numpy())
    )
    block, query_sort_key = None, None
    for sort_key, group in groupby(chunks, key=lambda chunk: chunk["turn"][0].as_py()):
        if sort_key % 2 == 0:
            block = _Block.of(pa.Table.from_batches(group), dimensions)
            query_sort_key = sort_key + 1
        # A cell's entries are hashed across its blocks, which may leave the last block empty.
        elif sort_key == query_sort_key:
            for query_batch in (
                row for chunk in group for row in chunk.to_struct_array()
            ):
                ids = query_batch["query_ids"].values.to_numpy()
                queries = (
                    query_batch["vector"]
                    .values.to_numpy()
                    .reshape(len(ids), dimensions)
                )
                products = block.products(
                    queries, query_batch["visited"].as_py(), query_batch["cell"].as_py()
                )
                yield block.best(ids, queries, products, k)


def _resize_queries(queries: DataFrame, index: MultiIndex) -> DataFrame:
    return queries.select(
        "vec_id",
        resize_vector(F.col("vector"), index.quantizer.dimensions).alias("vector"),
    )


def _select_top_k(pairs: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return pairs.withColumn("rank", rank).filter(F.col("rank") <= k)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def _fit_kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm, seeded with the first points (already shuffled). Empty clusters keep their centroid."""
    if not len(points):
        return np.zeros((n_centroids, points.shape[1]))
    centroids = points[:n_centroids].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroids(points, centroids)
        order = np.argsort(assignments, kind="stable")
        cluster_ids, starts, counts = np.unique(
            assignments[order], return_index=True, return_counts=True
        )
        centroids[cluster_ids] = (
            np.add.reduceat(points[order], starts) / counts[:, None]
        )
    return centroids
