"""Exact Hamming distance self-join using the generalised pigeonhole principle (Qin et al., 2018).

Split the 64 bits into m bit partitions and assign each a threshold of at least -1, such that the thresholds sum to
`distance - m + 1`. Two fingerprints within `distance` are then within the threshold in at least one partition. This
holds for any such assignment, so each fingerprint uses the one with the lowest estimated cost: it skips partitions
where its value is common and uses a larger search radius where its value is rare.
"""

import math
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.batches import slice_by_size, concat_ranges, share, rebatch_by_key
from matchlake.llm.components import EDGE_SCHEMA, contract_edges
from matchlake.operators.partitioning import broadcast_if_small
from matchlake.scratch import stage

FINGERPRINT_BITS = 64
HISTOGRAM_BITS = 16

# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 50

# Skewed buckets are split into tiles of about this many stored fingerprints and this many probes.
TILE_ROWS = 1024
PAIR_BATCH_SIZE = 1 << 20


def _values(fingerprints: np.ndarray, bits: list[int]) -> np.ndarray:
    """Extract the given bits from each fingerprint and pack them into an integer."""
    return sum(((fingerprints >> bit) & 1) << i for i, bit in enumerate(bits))


def _summed(nodes: DataFrame, count: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Apply `count` to each batch of fingerprints and sum the resulting fixed-shape arrays."""
    empty = np.empty(0, np.int64)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (count(batch["fingerprint"].to_numpy()) for batch in batches), count(empty)
        ).ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(sums), "n": sums[sums != 0].astype(np.int64)}
        )

    cell_sums = (
        nodes.select("fingerprint")
        .mapInArrow(compute_partial_sums, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    total = count(empty).astype(np.float64)
    total.flat[cell_sums[0].to_numpy()] = cell_sums[1].to_numpy()
    return total


def _joint_bit_counts(fingerprints: np.ndarray) -> np.ndarray:
    bits = ((fingerprints[:, None] >> np.arange(FINGERPRINT_BITS)) & 1).astype(
        np.float64
    )
    return bits.T @ bits


def _signature_count(width: int, threshold: int) -> int:
    return sum(math.comb(width, flips) for flips in range(threshold + 1))


def choose_partition_count(size: int, distance: int) -> int:
    """Return the number of bit partitions that minimises the cost for uniformly distributed fingerprints.

    Fewer, wider partitions need more probes but produce fewer candidates. The choice does not affect which pairs match.
    """

    def estimate_cost(count: int) -> float:
        width = FINGERPRINT_BITS // count
        n_probes = sum(
            _signature_count(width, (distance - i) // count) for i in range(count)
        )
        return n_probes * (PROBE_COST + size / 2**width)

    return min(range(2, max(2, distance + 1) + 1), key=estimate_cost)


def partition_bits(joint_counts: np.ndarray, size: int, count: int) -> list[list[int]]:
    """Split the bits into near-equal partitions, greedily adding the bit most correlated with each partition.

    This concentrates skew in a few partitions, which threshold allocation can then avoid.
    """
    joint_probs = joint_counts / max(size, 1)
    bit_probs = np.diag(joint_probs)
    stddev = np.sqrt(bit_probs * (1 - bit_probs))
    scale = np.outer(stddev, stddev)
    # Treat constant bits as fully correlated: like duplicate bits, they add no information.
    correlation = np.abs(
        np.divide(
            joint_probs - np.outer(bit_probs, bit_probs),
            scale,
            out=np.ones_like(joint_probs),
            where=scale > 0,
        )
    )
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for width in map(len, np.array_split(range(FINGERPRINT_BITS), count)):
        bits = []
        while len(bits) < width:
            bits.append(
                unassigned.pop(
                    int(
                        correlation[np.ix_(unassigned, bits or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        partitions.append(bits)
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds per partition and fingerprint, using dynamic programming over partitions.

    `costs[p, t + 1, f]` is the cost of threshold t (from -1 to the distance) for fingerprint f in partition p.
    Threshold t uses t + 1 units of budget, and the total must be exactly distance + 1.
    """
    n_partitions, n_levels, size = costs.shape
    min_costs, choices = np.full((n_levels, size), np.inf), []
    min_costs[0] = 0
    for cost in costs:
        options = [
            cost[: budget + 1] + min_costs[budget::-1] for budget in range(n_levels)
        ]
        choices.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])
    remaining = np.full(size, n_levels - 1)
    allocated = np.empty((n_partitions, size), np.int64)
    for partition_idx in reversed(range(n_partitions)):
        allocated[partition_idx] = choices[partition_idx][remaining, np.arange(size)]
        remaining -= allocated[partition_idx]
    return allocated - 1


class CostModel:
    """Estimates candidate counts from exact histograms of up to 16 bits, assumed independent in wider partitions."""

    def __init__(
        self, nodes: DataFrame, size: int, partitions: list[list[int]], distance: int
    ):
        self.size = size
        self.partitions = partitions
        self.distance = distance
        chunks = [
            (partition_idx, bits[start : start + HISTOGRAM_BITS])
            for partition_idx, bits in enumerate(partitions)
            for start in range(0, len(bits), HISTOGRAM_BITS)
        ]

        def compute_histograms(fingerprints: np.ndarray) -> np.ndarray:
            return np.stack(
                [
                    np.bincount(_values(fingerprints, b), minlength=1 << HISTOGRAM_BITS)
                    for _, b in chunks
                ]
            )

        frequencies = _summed(nodes, compute_histograms) / max(size, 1)
        self._pieces = [
            (*chunk, self._by_distance(histogram, len(chunk[1])))
            for chunk, histogram in zip(chunks, frequencies)
        ]

    def _by_distance(self, frequencies: np.ndarray, width: int) -> np.ndarray:
        """Build a table where `[d, v]` is the fraction of fingerprints whose value is at Hamming distance d from v."""
        table = np.zeros((self.distance + 1, 1 << width), np.float32)
        table[0] = frequencies[: 1 << width]
        for bit in range(width):
            table[1:] += table[:-1, np.arange(1 << width) ^ (1 << bit)]
        return table

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate the combined probe and verification costs, in the shape that `allocate_thresholds` expects."""
        distances = range(self.distance + 1)
        candidate_counts = np.zeros(
            (len(self.partitions), len(distances), len(fingerprints))
        )
        candidate_counts[:, 0] = self.size
        for partition_idx, bits, table in self._pieces:
            probs = table[:, _values(fingerprints, bits)]
            candidate_counts[partition_idx] = [
                (candidate_counts[partition_idx, : d + 1] * probs[d::-1]).sum(axis=0)
                for d in distances
            ]
        probe_counts = np.array(
            [
                [_signature_count(len(bits), d) for d in distances]
                for bits in self.partitions
            ]
        )
        return np.pad(
            candidate_counts.cumsum(axis=1) + PROBE_COST * probe_counts[:, :, None],
            ((0, 0), (1, 0), (0, 0)),
        )


def _generate_bucket_entries(
    batch: pa.RecordBatch, model: CostModel
) -> Iterator[pa.RecordBatch]:
    """Emit one row for each bucket that a fingerprint is stored in, and one for each bucket that it probes."""
    nodes = batch["node"].to_numpy()
    fingerprints = batch["fingerprint"].to_numpy()
    for partition_idx, thresholds in enumerate(
        allocate_thresholds(model.costs(fingerprints))
    ):
        bits = model.partitions[partition_idx]
        base_buckets = _values(fingerprints, bits) | partition_idx << (
            FINGERPRINT_BITS // 2
        )
        entry_specs = [(np.arange(len(nodes)), 0, False)]
        entry_specs += [
            (np.flatnonzero(thresholds >= flips), flips, True)
            for flips in range(thresholds.max() + 1)
        ]
        for rows, flips, is_probe in entry_specs:
            masks = np.array(
                [
                    sum(1 << bit for bit in flipped)
                    for flipped in combinations(range(len(bits)), flips)
                ],
                int,
            )
            for chunk in slice_by_size(np.full(len(rows), len(masks)), PAIR_BATCH_SIZE):
                indices = np.repeat(rows[chunk], len(masks))
                buckets = (base_buckets[rows[chunk], None] ^ masks).ravel()
                columns = [
                    buckets,
                    np.full(len(indices), is_probe),
                    nodes[indices],
                    fingerprints[indices],
                ]
                yield pa.record_batch(
                    columns, ["bucket", "probe", "node", "fingerprint"]
                )


def _tile_skewed_buckets(entries: DataFrame) -> DataFrame:
    """Salt skewed buckets into a grid so that each (probe, stored fingerprint) pair in a bucket shares one `tile`."""
    grid_sizes = entries.groupBy("bucket").agg(
        F.ceil(F.count_if(~F.col("probe")) / TILE_ROWS).alias("stored_slices"),
        F.ceil(F.count_if("probe") / TILE_ROWS).alias("probe_slices"),
    )
    skewed_buckets = broadcast_if_small(
        stage(grid_sizes.filter("stored_slices > 1 OR probe_slices > 1"))
    )
    salted_entries = entries.join(skewed_buckets, "bucket", "left").selectExpr(
        "*",
        "pmod(xxhash64(node), coalesce(IF(probe, probe_slices, stored_slices), 1)) AS own",
        "explode(sequence(0L, greatest(IF(probe, stored_slices, probe_slices), 1) - 1)) AS other",
    )
    tile_expr = "xxhash64(bucket, IF(probe, other, own), IF(probe, own, other)) AS tile"
    return salted_entries.selectExpr(tile_expr, "probe", "node", "fingerprint")


def _verified(batch: pa.RecordBatch, distance: int) -> Iterator[np.ndarray]:
    """Yield pairs within `distance` where the probe has the larger node id. Requires complete, sorted tiles."""
    probes = batch.filter(batch["probe"])
    stored = batch.filter(~batch["probe"].to_numpy(zero_copy_only=False))
    (probe_tiles, probe_nodes, probe_fingerprints), (
        stored_tiles,
        stored_nodes,
        stored_fingerprints,
    ) = (
        [side[name].to_numpy() for name in ("tile", "node", "fingerprint")]
        for side in (probes, stored)
    )
    starts = np.searchsorted(stored_tiles, probe_tiles)
    sizes = np.searchsorted(stored_tiles, probe_tiles, "right") - starts
    for chunk in slice_by_size(sizes, PAIR_BATCH_SIZE):
        probe_idx = np.repeat(np.arange(chunk.start, chunk.stop), sizes[chunk])
        stored_idx = concat_ranges(starts[chunk], sizes[chunk])
        is_match = (
            np.bitwise_count(
                (probe_fingerprints[probe_idx] ^ stored_fingerprints[stored_idx]).view(
                    np.uint64
                )
            )
            <= distance
        )
        edges = np.stack(
            [probe_nodes[probe_idx[is_match]], stored_nodes[stored_idx[is_match]]]
        )
        yield edges[:, edges[0] > edges[1]]


def find_hamming_edges(
    nodes: DataFrame, distance: int, partition_count: int | None = None
) -> DataFrame:
    """Return edges with the same connected components as the graph of all fingerprint pairs within `distance` bits.

    `nodes` must be materialised, with a unique `node` and its `fingerprint`, both non-null longs. Each task contracts
    its matching pairs into star graphs, so a large cluster of near-duplicates produces few edges.
    """
    n_nodes = nodes.count()
    n_partitions = partition_count or choose_partition_count(n_nodes, distance)
    if not 2 <= n_partitions <= FINGERPRINT_BITS or distance < 0:
        raise ValueError(
            f"The search needs 2 to {FINGERPRINT_BITS} partitions and a distance of 0 or more"
        )
    partitions = partition_bits(
        _summed(nodes, _joint_bit_counts), n_nodes, n_partitions
    )
    # The model's size depends only on the number of bits, not on the row count.
    model = share(nodes.sparkSession, CostModel(nodes, n_nodes, partitions, distance))

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            entries
            for batch in batches
            for entries in _generate_bucket_entries(batch, model.value)
        )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return contract_edges(
            edges
            for batch in rebatch_by_key(batches, "tile")
            for edges in _verified(batch, distance)
        )

    schema = "bucket long, probe boolean, node long, fingerprint long"
    entries = nodes.select("node", "fingerprint").mapInArrow(generate_entries, schema)
    return (
        _tile_skewed_buckets(entries)
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(verify_candidates, EDGE_SCHEMA)
    )
