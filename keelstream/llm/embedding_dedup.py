"""Near-duplicate vector detection using spherical k-means cells and blocked cosine similarity.

Identical vectors are deduplicated first. Each distinct vector is assigned to several of its
nearest cells, so that pairs across a cell boundary are still compared; a pair is counted only in
the first cell it shares. Large cells are split into tiles. Each tile emits link counts and a
spanning forest instead of individual pairs.

Large groups of near-duplicates concentrate around one centroid. Vectors within half the threshold
angle of that centroid form a clique: by the triangle inequality they are all linked, so their
links are counted without pairwise comparison.

All links are computed in double precision, so there are no false positives. Pairs that share no
cell are missed; increase ``probes`` to improve recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelstream.llm.components import SpanningForest, connected_components
from keelstream.llm.joins import lookup_join, quoted
from keelstream.llm.tiles import repartition_by_tile, rebatch_by_tile
from keelstream.llm.workspace import Workspace, prepare_workers, shuffle_partitions

_MAX_DOT_PRODUCTS_PER_CHUNK = 1 << 20
_MIN_BLOCK_ROWS = 128


@dataclass(frozen=True)
class CellConfig:
    """Settings for the k-means cells. All vectors are assigned and compared, not just the sample.

    Centroids are fitted on a sample of at most ``sample_values`` values (vectors x dimensions).
    A scope of n vectors gets ``per_root`` * sqrt(n) cells, capped so that the sample has
    ``min_sample_per_cell`` vectors per cell. Each cell is split into blocks of ``block_rows``
    rows, or of the average row count per task if that is smaller.
    """

    probes: int = 4
    per_root: float = 1.0
    sample_values: int = 1 << 23
    min_sample_per_cell: int = 8
    iterations: int = 8
    block_rows: int = 8192


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to float64 rows, scaled losslessly so no square overflows."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_vectors(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Return L2-normalised rows, zero-padding shorter vectors to ``dimensions``."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dimensions))
    for length in np.unique(lengths):
        matrix[lengths == length, :length] = _to_scaled_matrix(
            vectors.filter(lengths == length)
        )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def nearest_cells(points: np.ndarray, centroids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each unit vector's ``k`` most similar centroids, sorted by index."""
    k = min(k, len(centroids))
    cells = np.empty((len(points), k), np.int32)
    chunk_size = max(1, _MAX_DOT_PRODUCTS_PER_CHUNK // len(centroids))
    for start in range(0, len(points), chunk_size):
        cosines = points[start : start + chunk_size] @ centroids.T
        candidates = cosines.argmax(1)[:, None] if k == 1 else cosines.argpartition(-k)
        cells[start : start + chunk_size] = np.sort(candidates[:, -k:])
    return cells


def spherical_kmeans(
    points: np.ndarray, k: int, iterations: int, dedup_threshold: float
) -> np.ndarray:
    """Fit up to ``k`` unit centroids to shuffled unit vectors, initialised from the first ``k``.

    Centroids with a cosine similarity of at least ``dedup_threshold`` are deduplicated, since they
    would split a group of near-duplicates across cells and prevent them from being compared.
    """
    centroids = points[:k]
    for _ in range(iterations):
        is_duplicate = [
            (centroids[:i] @ centroid >= dedup_threshold).any()
            for i, centroid in enumerate(centroids)
        ]
        centroids = centroids[np.logical_not(is_duplicate)]
        labels = nearest_cells(points, centroids, 1).ravel()
        sums = np.stack(
            [np.bincount(labels, feature, len(centroids)) for feature in points.T],
            axis=1,
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _fit_centroids(
    distinct_df: DataFrame, cells: CellConfig, threshold: float
) -> np.ndarray:
    scope_counts_df = distinct_df.groupBy("scope", "dimensions").count()
    total_count, max_scope_size, dimensions = scope_counts_df.agg(
        F.sum("count"), F.max("count"), F.max("dimensions")
    ).first()
    if not total_count:
        return np.ones((1, 1))
    target_cells = math.ceil(cells.per_root * math.sqrt(max_scope_size))
    sample_size = max(
        1,
        min(
            cells.sample_values // dimensions,
            32 * cells.min_sample_per_cell * target_cells,
        ),
    )
    uniform_hash = F.xxhash64("digest") / 2.0**64 + 0.5
    sample_df = (
        distinct_df.filter(uniform_hash <= (1.25 * sample_size + 64) / total_count)
        .orderBy("digest")
        .limit(sample_size)
    )
    points = _normalize_vectors(
        sample_df.select("vector").toArrow()["vector"].combine_chunks(), dimensions
    )
    num_cells = max(1, min(target_cells, len(points) // cells.min_sample_per_cell))
    return spherical_kmeans(points, num_cells, cells.iterations, threshold)


def _assign_cells(
    vector: Column, centroids: Broadcast, probes: int, threshold: float
) -> Column:
    """Return a struct of a vector's ``cells`` and its clique's centroid, if any, as ``centre``."""
    # The margin is far larger than any floating-point rounding error in a cosine.
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-9

    @F.arrow_udf("cells array<int>, centre int")
    def assign_cells_udf(vectors: pa.Array) -> pa.Array:
        points = _normalize_vectors(vectors, centroids.value.shape[1])
        cells = nearest_cells(points, centroids.value, probes)
        cosines = np.einsum("ij,ikj->ik", points, centroids.value[cells])
        nearest = cells[np.arange(len(cells)), cosines.argmax(axis=1)]
        offsets = np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1]
        cell_lists = pa.ListArray.from_arrays(offsets, cells.ravel())
        clique_centroids = pa.array(
            nearest, mask=cosines.max(axis=1) < half_angle_cosine
        )
        return pa.StructArray.from_arrays(
            [cell_lists, clique_centroids], ["cells", "centre"]
        )

    return assign_cells_udf(vector)


def _find_similar_pairs(
    tile: pa.RecordBatch, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield a tile's similar pairs in chunks, skipping those sharing a clique or earlier cell."""
    vectors = _to_scaled_matrix(tile["vector"])
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    cells = tile["cells"].flatten().to_numpy().reshape(len(tile), -1).T[:-1]
    earlier_cells = np.where(cells < tile["cell"][0].as_py(), cells, -1)
    has_clique = tile["clique"].is_valid().to_numpy(zero_copy_only=False)
    cliques = tile["clique"].fill_null(0).to_numpy()

    low_block = tile["low_block"][0].as_py()
    high_block = tile["high_block"][0].as_py()
    low_end = np.count_nonzero(tile["block"].to_numpy() == low_block)
    chunk_size = max(1, _MAX_DOT_PRODUCTS_PER_CHUNK // len(tile))
    for start in range(0, low_end, chunk_size):
        left_slice = slice(start, min(start + chunk_size, low_end))
        right_slice = slice(start if low_block == high_block else low_end, None)
        norms = np.sqrt(np.outer(squared_norms[left_slice], squared_norms[right_slice]))
        left, right = np.nonzero(
            vectors[left_slice] @ vectors[right_slice].T / norms >= threshold
        )
        left = left + left_slice.start
        right = right + right_slice.start
        is_new = (left < right) & ~(
            has_clique[left] & (cliques[left] == cliques[right])
        )
        if is_new.any():
            for left_cells, right_cells in product(
                earlier_cells[:, left], cells[:, right]
            ):
                is_new &= left_cells != right_cells
            yield left[is_new], right[is_new]


def _compare_tiles(threshold: float, batches: Iterator[pa.RecordBatch]):
    """Yield (node, other, links) batches of partial link counts and spanning forest edges."""
    for batch, offsets in rebatch_by_tile(batches):
        nodes = batch["node"].to_numpy()
        copies = batch["copies"].to_numpy()
        forest = SpanningForest()
        link_counts = np.zeros(len(batch), np.int64)
        for start, end in pairwise(offsets):
            for pairs in (
                _find_similar_pairs(batch[start:end], threshold)
                if end - start > 1
                else ()
            ):
                left, right = np.add(pairs, start)
                np.add.at(link_counts, left, copies[right])
                np.add.at(link_counts, right, copies[left])
                forest.add(nodes[left], nodes[right])
        count_records = np.stack((nodes, nodes, link_counts))[:, link_counts > 0]
        edge_records = np.pad(forest.links(), ((0, 1), (0, 0)))
        columns = np.ascontiguousarray(np.hstack((count_records, edge_records)))
        yield pa.record_batch(list(columns), names=["node", "other", "links"])


def _is_valid_vector(vector: Column) -> Column:
    # NaN sorts above infinity, so checking the min and max catches any non-finite component.
    max_abs = F.greatest(F.abs(F.array_max(vector)), F.abs(F.array_min(vector)))
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    return has_no_nulls & (max_abs > 0) & (max_abs < math.inf)


def similar_vector_groups(
    vectors_df: DataFrame,
    threshold: float = 0.93,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    scope_column: str | None = None,
    cells: CellConfig = CellConfig(),
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Returns one row per vector: vec_id, n_links, component_id (the smallest reachable id) and kept.

    Two vectors are linked if their cosine similarity is at least ``threshold`` and they have the
    same dimension and ``scope_column`` value. Rows with a null scope are never linked, nor are
    vectors that are null, empty, all zero or contain a null or non-finite component. Duplicate
    rows are linked to each other, and every row with its group's smallest id is marked ``kept``;
    null ids sort last. Other columns are ignored, and empty input gives an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine between -1 and 1")
    spark = vectors_df.sparkSession
    prepare_workers(spark)
    workspace = Workspace(spark, "embedding-dedup")
    scope, vector = F.col("scope"), F.col("vector")
    # Combine two independent 64-bit hashes to make digest collisions negligible.
    digest = F.struct(
        F.xxhash64(scope, vector).alias("first"),
        F.xxhash64(F.size(vector), vector, scope).alias("second"),
    )
    hashed_df = vectors_df.select(
        quoted(id_column).alias("vec_id"),
        (quoted(scope_column) if scope_column else F.lit(0)).alias("scope"),
        quoted(vector_column).alias("vector"),
    ).withColumn("digest", F.when(scope.isNotNull() & _is_valid_vector(vector), digest))

    distinct_df = (
        hashed_df.filter(F.col("digest").isNotNull())
        .groupBy("digest", "scope", "vector")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumns(
            {"dimensions": F.size(vector), "node": F.monotonically_increasing_id()}
        )
    )
    distinct_df = workspace.save("distinct", distinct_df)

    centroids = spark.sparkContext.broadcast(
        _fit_centroids(distinct_df, cells, threshold)
    )
    assignment = _assign_cells(vector, centroids, cells.probes, threshold)
    clique = F.when(
        assignment["centre"].isNotNull(),
        F.xxhash64(scope, "dimensions", assignment["centre"]),
    )
    assigned_df = distinct_df.withColumns(
        {"cells": assignment["cells"], "clique": clique}
    )
    assigned_df = workspace.save("filed", assigned_df)
    workspace.release(distinct_df)

    members_df = (
        assigned_df.withColumn("cell", F.explode("cells"))
        .withColumn("bucket", F.xxhash64(scope, "dimensions", "cell"))
        .drop("scope", "dimensions", "digest", "first_id")
    )
    clique_size = F.when(F.col("clique").isNotNull(), F.col("count"))
    bucket_sizes_df = (
        members_df.groupBy("bucket", "clique")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            F.max_by("clique", clique_size).alias("main_clique"),
            F.coalesce(F.max(clique_size), F.lit(0)).alias("clique_size"),
        )
    )
    rows_per_task = assigned_df.count() * cells.probes // shuffle_partitions(spark)
    block_rows = min(cells.block_rows, max(rows_per_task, _MIN_BLOCK_ROWS))
    links_df = repartition_by_tile(
        members_df, bucket_sizes_df, block_rows, workspace
    ).mapInArrow(
        partial(_compare_tiles, threshold), "node long, other long, links long"
    )
    links_df = workspace.save(
        "compared", links_df.union(_clique_links(assigned_df, workspace))
    )
    groups_df = _build_groups(assigned_df, links_df, workspace)

    labelled_df = lookup_join(
        hashed_df.select("vec_id", "digest"),
        groups_df,
        "digest",
        "copies",
        F.col("vec_id"),
    )
    component_id = F.coalesce("component_id", "vec_id")
    return labelled_df.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _clique_links(assigned_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the links within cliques, in the output schema of :func:`_compare_tiles`."""
    members_df = assigned_df.filter(F.col("clique").isNotNull()).select(
        "clique", "node", "copies"
    )
    cliques_df = members_df.groupBy("clique").agg(
        F.min("node").alias("other"),
        F.sum("copies").alias("rows"),
        F.count("*").alias("nodes"),
    )
    cliques_df = workspace.save("cliques", cliques_df.filter(F.col("nodes") > 1))
    joined_df = lookup_join(
        members_df, cliques_df, "clique", "nodes", F.col("node")
    ).dropna()
    return joined_df.select(
        "node", "other", (F.col("rows") - F.col("copies")).alias("links")
    )


def _build_groups(
    distinct_df: DataFrame, links_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return (digest, copies, n_links, component_id) for each distinct vector that has a link."""
    link_counts_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    linked_df = (
        distinct_df.join(link_counts_df, "node", "left")
        .join(connected_components(links_df, workspace), "node", "left")
        .select(
            "digest",
            "copies",
            "first_id",
            F.coalesce("root", "node").alias("root"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    linked_df = workspace.save("linked", linked_df.filter(F.col("n_links") > 0))
    component_ids_df = linked_df.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias("nodes")
    )
    labelled_df = lookup_join(
        linked_df,
        workspace.save("names", component_ids_df),
        "root",
        "nodes",
        F.col("digest"),
    )
    return workspace.save(
        "groups", labelled_df.select("digest", "copies", "n_links", "component_id")
    )
