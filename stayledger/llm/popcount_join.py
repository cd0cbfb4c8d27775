"""Match 64-bit fingerprints within a small Hamming distance, using a grid join on per-segment popcounts.

Each fingerprint is embedded as a point with one coordinate per segment: the segment's popcount. Flipping a bit moves
the point by one along one axis, so Manhattan distance is a lower bound on Hamming distance, and points within ``r``
differ on at most ``r`` axes. Each axis gets a non-zero vector of ``r + 1`` bits, and each such vector defines a grid of
unit cells over the axes that are not orthogonal to it. Any ``r`` vectors are orthogonal to some non-zero vector, so
nearby points share a cell in at least one grid. See Pagh, "Locality-sensitive Hashing without False Negatives"
(SODA 2016).

For ``r = 4`` and 2-bit segments there are 31 grids of about 16 axes, and two unrelated fingerprints collide in a given
grid with a probability of about one in nine million. Wider segments are less selective and put more points in a cell.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.llm.batches import Batches, map_batches
from stayledger.operators.components import connected_components
from stayledger.operators.joins import skew_safe_join
from stayledger.runtime.scratch import materialize, write_scratch
from stayledger.runtime.sizes import get_shuffle_partitions

_POINTS_SCHEMA = pa.schema([("fingerprint", pa.int64()), ("point", pa.int64())])
_EDGES_SCHEMA = pa.schema([("left", pa.int64()), ("right", pa.int64())])


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, segment_bits: int = 2, tile_rows: int = 512
) -> DataFrame:
    """Return ``left``, ``right`` edges with the same connected components as all ``fingerprint`` pairs within ``radius``.

    Fingerprints are deduplicated and compared in tiles. Candidate pairs are filtered by the Manhattan bound and then
    by exact Hamming distance, and each tile emits only a spanning forest. A skewed cell, with more than ``tile_rows``
    points, is salted into buckets of about that size, so no task gets an entire large cluster of near-duplicates.

    Each bucket is first matched on its own, which already connects most of such a cluster. Edges within a component
    are redundant, so across buckets only the points outside a cell's largest component are compared with the rest.
    """
    if radius < 0 or segment_bits not in (1, 2, 4, 8, 16, 32):
        raise ValueError(
            "the radius must not be negative, and segments must divide 64 bits"
        )
    cells = _assign_grid_cells(fingerprints, radius, segment_bits)
    bucket_counts = cells.groupBy("cell").agg(
        F.ceil(F.count("*") / tile_rows).alias("parts")
    )
    skewed_cells = write_scratch(bucket_counts.filter(F.col("parts") > 1))
    tile = F.xxhash64("cell", _cell_salt(F.coalesce("parts", F.lit(1)))).alias("tile")
    edges = _links_within(
        skew_safe_join(cells, skewed_cells.rows, ["cell"]).select(tile, "fingerprint"),
        radius,
        segment_bits,
    )
    if not skewed_cells.row_count:
        return edges

    roots = connected_components(edges, "left", "right").toDF("fingerprint", "root")
    skewed_points = skew_safe_join(cells, skewed_cells.rows, ["cell"], "left_semi")
    members = skew_safe_join(skewed_points, roots, ["fingerprint"]).withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    extra_edges = _links_within(
        _build_unmerged_tiles(materialize(members), tile_rows), radius, segment_bits
    )
    return roots.toDF("left", "right").unionByName(extra_edges)


def embed(fingerprints: np.ndarray, segment_bits: int) -> np.ndarray:
    """Replace each segment with its popcount in unary, so that the popcount of an XOR is the Manhattan distance."""
    points = np.zeros_like(fingerprints)
    one = np.uint64(1)
    for shift in range(0, 64, segment_bits):
        count = np.bitwise_count((fingerprints >> shift) & ((1 << segment_bits) - 1))
        points |= ((one << count) - one) << shift
    return points


def grid_masks(radius: int, segment_bits: int) -> np.ndarray:
    """Return the bitmask that selects the axes of each of the ``2 ** (radius + 1) - 1`` grids."""
    vectors = range((2 << radius) - 1, 0, -1)
    segment_mask = (1 << segment_bits) - 1
    axes = [
        (vectors[axis % len(vectors)], segment_mask << axis * segment_bits)
        for axis in range(64 // segment_bits)
    ]
    return np.array(
        [
            sum(mask for vector, mask in axes if (vector & grid).bit_count() % 2)
            for grid in vectors
        ],
        np.uint64,
    )


def _assign_grid_cells(
    fingerprints: DataFrame, radius: int, segment_bits: int
) -> DataFrame:
    """Assign each distinct ``fingerprint`` to one ``cell`` per grid."""

    def embed_batches(batches: Batches) -> Batches:
        for batch in batches:
            points = embed(
                batch["fingerprint"].to_numpy().view(np.uint64), segment_bits
            )
            yield pa.record_batch(
                [batch["fingerprint"], points.view(np.int64)], _POINTS_SCHEMA
            )

    points = materialize(
        map_batches(
            fingerprints.select("fingerprint").distinct(), embed_batches, _POINTS_SCHEMA
        )
    )
    masks = grid_masks(radius, segment_bits).view(np.int64).tolist()
    # Each point explodes into one row per grid, so repartition for more parallelism than the input size would give.
    repartitioned = points.repartition(
        get_shuffle_partitions(points.sparkSession), "fingerprint"
    )
    exploded = repartitioned.select(
        "*", F.posexplode(F.lit(masks).cast("array<long>")).alias("grid", "mask")
    )
    return exploded.select(
        F.xxhash64("grid", F.col("point").bitwiseAND(F.col("mask"))).alias("cell"),
        "fingerprint",
    )


def _cell_salt(parts: Column) -> Column:
    """Return a point's salt bucket. The hash includes the cell, so different points share a bucket in each grid."""
    return F.pmod(F.xxhash64("cell", "fingerprint"), parts)


def _build_unmerged_tiles(members: DataFrame, tile_rows: int) -> DataFrame:
    """Build tiles that pair each unmerged point (one outside its cell's largest component) with the rest of the cell."""
    component_sizes = members.groupBy("cell", "root").count()
    cell_stats = component_sizes.groupBy("cell").agg(
        F.max(F.struct("count", "root"))["root"].alias("main_root"),
        F.ceil(F.max("count") / tile_rows).alias("main_parts"),
        F.ceil((F.sum("count") - F.max("count")) / tile_rows).alias("stray_parts"),
    )
    is_unmerged = F.col("root") != F.col("main_root")
    unmerged_buckets = F.col("stray_parts")
    main_buckets = F.col("main_parts")
    # Unmerged buckets are numbered first. A tile is a pair of buckets, at least one of which holds unmerged points.
    bucket = F.when(is_unmerged, _cell_salt(unmerged_buckets)).otherwise(
        unmerged_buckets + _cell_salt(main_buckets)
    )
    target_buckets = F.sequence(
        F.lit(0), unmerged_buckets + F.when(is_unmerged, main_buckets).otherwise(0) - 1
    )
    paired = skew_safe_join(
        members, materialize(cell_stats.filter(unmerged_buckets > 0)), ["cell"], "inner"
    ).select(
        "cell",
        "fingerprint",
        bucket.alias("own"),
        F.explode(target_buckets).alias("other"),
    )
    tile = F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other"))
    return paired.select(tile.alias("tile"), "fingerprint")


def _links_within(tiled: DataFrame, radius: int, segment_bits: int) -> DataFrame:
    """Return a spanning forest of the ``fingerprint`` pairs within ``radius`` in each ``tile``."""

    def find_partition_edges(batches: Batches) -> Batches:
        tiles = values = np.empty(0, np.int64)
        for batch in batches:
            tiles = np.append(tiles, batch["tile"])
            values = np.append(values, batch["fingerprint"])
            # Buffer the last tile, since it may continue in the next batch.
            last_tile_start = np.searchsorted(tiles, tiles[-1])
            yield _find_tile_edges(
                tiles[:last_tile_start], values[:last_tile_start], radius, segment_bits
            )
            tiles = tiles[last_tile_start:]
            values = values[last_tile_start:]
        yield _find_tile_edges(tiles, values, radius, segment_bits)

    return map_batches(
        tiled.repartition("tile").sortWithinPartitions("tile"),
        find_partition_edges,
        _EDGES_SCHEMA,
    )


def _find_tile_edges(
    tiles: np.ndarray, values: np.ndarray, radius: int, segment_bits: int
) -> pa.RecordBatch:
    """Compare each row with every later row in its tile, and return a spanning forest of the matches."""
    fingerprints = values.view(np.uint64)
    points = embed(fingerprints, segment_bits)
    tile_ends = np.searchsorted(tiles, tiles, side="right")
    parents = np.arange(len(tiles))
    rows = np.arange(len(tiles))
    step = 1
    while len(rows := rows[rows + step < tile_ends[rows]]):
        matches = rows[np.bitwise_count(points[rows] ^ points[rows + step]) <= radius]
        matches = matches[
            np.bitwise_count(fingerprints[matches] ^ fingerprints[matches + step])
            <= radius
        ]
        _union_sets(parents, matches, matches + step)
        step += 1
    non_roots = np.flatnonzero(parents != np.arange(len(tiles)))
    return pa.record_batch(
        [values[non_roots], values[parents[non_roots]]], _EDGES_SCHEMA
    )


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, compressing paths so that every row points to the first row of its set."""
    while (is_disjoint := parents[left] != parents[right]).any():
        left = parents[left[is_disjoint]]
        right = parents[right[is_disjoint]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents[:] = grandparents
