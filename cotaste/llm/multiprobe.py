"""Multi-probe LSH for inner product search, using Gaussian (2-stable) projections.

An extra coordinate maps all vectors onto the unit sphere, where a larger inner product with the query means a smaller
Euclidean distance. Each hash function quantizes a random projection into equal-width slots, and a bucket combines one
slot from each of several hash functions. Neighbours that miss the query's bucket usually lie just across the nearest
slot boundaries, so buckets are probed in order of expected success.
"""

import heapq
import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from operator import itemgetter

import numpy as np

# Candidate slot widths for tuning, as multiples of the typical distance to a neighbour.
_BUCKET_WIDTHS = (2, 4, 16)
# A set of slot boundaries (two per hash) must fit in a single integer bitmask.
_MAX_HASHES = 31
# Approximate costs of computing a probe, handling a bucket collision and shuffling a row, relative to scoring one
# candidate.
_PROBE_COST = 0.25
_MEETING_COST = 0.1
_ENTRY_COST = 2


def generate_perturbations(
    num_hashes: int, num_probes: int, costs: Sequence[float] | None = None
) -> np.ndarray:
    """Return the ``num_probes`` lowest-cost sets of slot boundaries to cross as boolean rows, the empty set first.

    Boundaries are indexed from nearest to farthest, so i and ``2 * num_hashes - 1 - i`` belong to the same slot and are
    mutually exclusive. A set's cost is the sum of its boundaries' ``costs``, their expected squared distances from the
    query. The default costs assume that queries are uniformly distributed within their slots.
    """
    if costs is None:
        ranks = np.arange(1, num_hashes + 1)
        near_costs = ranks * (ranks + 1) / (4 * (num_hashes + 1) * (num_hashes + 2))
        costs = [*near_costs, *(1 - ranks / (num_hashes + 1) + near_costs)[::-1]]
    perturbations = [()]
    heap = [(cost, (0,)) for cost in costs[:1]]
    while heap and len(perturbations) < num_probes:
        cost, boundaries = heapq.heappop(heap)
        last = boundaries[-1]
        is_valid = 2 * num_hashes - 1 - last not in boundaries
        if is_valid:
            perturbations.append(boundaries)
        if last + 1 < 2 * num_hashes:
            heapq.heappush(
                heap,
                (cost - costs[last] + costs[last + 1], (*boundaries[:-1], last + 1)),
            )
            if is_valid:
                heapq.heappush(heap, (cost + costs[last + 1], (*boundaries, last + 1)))
    bitmasks = np.array(
        [sum(1 << boundary for boundary in boundaries) for boundaries in perturbations]
    )
    return bitmasks[:, None] >> np.arange(2 * num_hashes) & 1 == 1


@dataclass(frozen=True)
class HashTables:
    """Hash functions and probe sequence (``probes``) of a set of LSH tables, for vectors with norm up to ``longest``.

    ``recall`` is the fraction of true neighbours found during tuning.
    """

    longest: float
    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    probes: np.ndarray
    recall: float = 1.0

    @classmethod
    def draw(
        cls,
        dimension: int,
        max_norm: float,
        num_tables: int,
        num_hashes: int,
        width: float,
        seed: int,
    ) -> "HashTables":
        """Generate random hash tables with one probe each.

        Projection directions are Gaussian, orthogonalized in blocks as large as the dimension allows to avoid redundant
        hashes. A slot wider than the sphere gets a boundary near the sphere's centre; otherwise the hash would be
        constant.
        """
        rng = np.random.default_rng([seed, num_hashes])
        augmented_dim = dimension + 1
        directions = rng.normal(size=(augmented_dim, num_tables * num_hashes))
        for start in range(0, num_tables * num_hashes, augmented_dim):
            block = directions[:, start : start + augmented_dim]
            block[:] = np.linalg.qr(block).Q * np.linalg.norm(block, axis=0)
        multipliers = rng.integers(1 << 62, size=(num_tables, num_hashes + 1)) * 2 + 1
        shifts = (rng.random((num_tables, num_hashes)) - 0.5) * min(1, 0.5 / width)
        return cls(
            max_norm,
            directions / width,
            shifts,
            multipliers,
            generate_perturbations(num_hashes, 1),
        )

    def __len__(self) -> int:
        return len(self.shifts)

    def first(self, num_tables: int) -> "HashTables":
        """Return a copy with only the first ``num_tables`` tables."""
        shifts = self.shifts[:num_tables]
        multipliers = self.multipliers[:num_tables]
        return replace(
            self,
            directions=self.directions[:, : shifts.size],
            shifts=shifts,
            multipliers=multipliers,
        )

    def probing(self, queries: np.ndarray, num_probes: int) -> "HashTables":
        """Return a copy with the ``num_probes`` best probes, estimated from the sample ``queries``."""
        costs = np.square(
            np.sort(_boundary_distances(self._query_positions(queries)), axis=2)
        ).mean(axis=(0, 1))
        return replace(
            self,
            probes=generate_perturbations(
                self.shifts.shape[1], num_probes, costs.tolist()
            ),
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each vector in each table."""
        return self._keys(self._row_positions(vectors))

    def probed_buckets(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys that each query probes in each table, best first."""
        positions = self._query_positions(queries)
        key_deltas = np.concatenate(
            [-self.multipliers[:, 1:], self.multipliers[:, 1:]], axis=1
        )
        sorted_deltas = np.take_along_axis(
            key_deltas[None], np.argsort(_boundary_distances(positions), axis=2), axis=2
        )
        used_mask = self.probes.any(axis=0)
        return self._keys(positions)[:, :, None] + sorted_deltas[
            :, :, used_mask
        ] @ self.probes.T[used_mask].astype(np.int64)

    def visits(
        self, queries: np.ndarray, vectors: np.ndarray, pairs: np.ndarray
    ) -> np.ndarray:
        """Return the index of the probe that finds the vector, for each (query, vector) in ``pairs`` and each table.

        The index is ``len(self.probes)`` if no probe finds it.
        """
        positions = self._query_positions(queries)
        num_hashes = self.shifts.shape[1]
        boundary_bits = 1 << np.argsort(
            np.argsort(_boundary_distances(positions), axis=2), axis=2
        )
        slots = [
            np.floor(pos).astype(np.int32)
            for pos in (positions, self._row_positions(vectors))
        ]
        slot_deltas = slots[1][pairs[:, 1]] - slots[0][pairs[:, 0]]
        pair_masks = np.einsum(
            "ptb,ptb->pt",
            boundary_bits[pairs[:, 0]],
            np.concatenate([slot_deltas < 0, slot_deltas > 0], axis=2),
        )
        probe_masks = self.probes @ (1 << np.arange(2 * num_hashes))
        order = np.argsort(probe_masks)
        probe_indices = order[
            np.searchsorted(probe_masks[order], pair_masks).clip(
                max=len(probe_masks) - 1
            )
        ]
        return np.where(
            (probe_masks[probe_indices] == pair_masks)
            & (np.abs(slot_deltas).max(axis=2) <= 1),
            probe_indices,
            len(probe_masks),
        )

    def _row_positions(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        return self._positions(
            np.column_stack(
                [scaled, np.sqrt(np.maximum(0, 1 - np.square(scaled).sum(axis=1)))]
            )
        )

    def _query_positions(self, queries: np.ndarray) -> np.ndarray:
        unit_queries = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        return self._positions(
            np.column_stack([unit_queries, np.zeros(len(unit_queries))])
        )

    def _positions(self, points: np.ndarray) -> np.ndarray:
        return (points @ self.directions).reshape(
            len(points), *self.shifts.shape
        ) + self.shifts

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        """Hash the slots to a 64-bit bucket key. The hash is linear, so crossing a boundary adds a constant."""
        return self.multipliers[:, 0] + (
            np.floor(positions).astype(np.int64) * self.multipliers[:, 1:]
        ).sum(axis=2)


def _boundary_distances(positions: np.ndarray) -> np.ndarray:
    return np.concatenate([positions % 1, 1 - positions % 1], axis=2)


@dataclass(frozen=True)
class TuningSample:
    """Sample ``queries`` with their ground-truth ``neighbours``, plus a random sample (``others``) of the indexed rows.

    ``rows`` and ``all_queries`` are the row and query counts of the full search, and ``cells`` is the number of cells
    that each table is partitioned into.
    """

    queries: np.ndarray
    neighbours: list[np.ndarray]
    others: np.ndarray
    longest: float
    rows: int
    all_queries: int
    cells: int

    def cheapest(
        self, recall: float, table_counts: Sequence[int], max_probes: int, seed: int
    ) -> HashTables | None:
        """Return the lowest-cost hash tables that reach the target ``recall``, or None if none do."""
        return min(
            self._sufficient(recall, table_counts, max_probes, seed),
            key=itemgetter(0),
            default=(0, None),
        )[1]

    def _sufficient(
        self, recall: float, table_counts: Sequence[int], max_probes: int, seed: int
    ) -> Iterator[tuple[float, HashTables]]:
        """Grid-search table count, hash count and slot width, yielding (cost, tables) wherever ``recall`` is reached.

        Each result uses the fewest probes needed.
        """
        neighbours = np.concatenate(self.neighbours)
        num_queries = len(self.queries)
        query_indices = np.repeat(
            np.arange(num_queries), [len(rows) for rows in self.neighbours]
        )
        unit_queries = self.queries / np.linalg.norm(
            self.queries, axis=1, keepdims=True
        )
        cosines = (neighbours * unit_queries[query_indices]).sum(axis=1) / self.longest
        distance = max(1e-3, np.quantile(np.sqrt(np.maximum(0, 2 - 2 * cosines)), 0.9))
        random_pairs = np.random.default_rng(seed).integers(
            (num_queries, len(self.others)), size=(len(neighbours), 2)
        )
        hash_counts = range(2, min(_MAX_HASHES, self.rows.bit_length() + 2) + 1, 2)
        for num_hashes, width in itertools.product(hash_counts, _BUCKET_WIDTHS):
            tables = HashTables.draw(
                self.queries.shape[1],
                self.longest,
                max(table_counts),
                num_hashes,
                width * distance,
                seed,
            )
            tables = tables.probing(self.queries, max_probes)
            neighbour_probes = tables.visits(
                self.queries,
                neighbours,
                np.column_stack([query_indices, np.arange(len(neighbours))]),
            )
            random_pair_probes = tables.visits(self.queries, self.others, random_pairs)
            for num_tables in table_counts:
                first_hits = neighbour_probes[:, :num_tables].min(axis=1)
                if (
                    num_probes := int(np.quantile(first_hits, recall, method="higher"))
                    + 1
                ) <= len(tables.probes):
                    collisions = random_pair_probes[:, :num_tables] < num_probes
                    candidate_cost = (
                        self.rows
                        * (
                            collisions.any(axis=1).sum()
                            + _MEETING_COST * collisions.sum()
                            + 1
                        )
                        / len(random_pairs)
                    )
                    achieved_recall = float(np.mean(first_hits < num_probes))
                    tuned_tables = replace(
                        tables.first(num_tables),
                        probes=tables.probes[:num_probes],
                        recall=achieved_recall,
                    )
                    yield candidate_cost + self._overhead(
                        num_tables, num_probes
                    ), tuned_tables

    def _overhead(self, num_tables: int, num_probes: int) -> float:
        """Estimate per-query cost excluding candidates: probing in each visited cell plus the amortized index cost."""
        visited_cells = num_tables * min(num_probes, self.cells)
        return (
            _PROBE_COST * num_tables * num_probes * (visited_cells + 1)
            + _ENTRY_COST * num_tables * self.rows / self.all_queries
        )
