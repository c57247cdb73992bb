"""Multi-probe locality-sensitive hashing (LSH) with Gaussian random projections.

See Datar et al., "Locality-Sensitive Hashing Scheme Based on p-Stable Distributions" (2004), and Lv
et al., "Multi-Probe LSH" (2007). Vectors are L2-normalised, so the nearest by Euclidean distance
are those with the highest cosine similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from heapq import heappop, heappush
from itertools import count, islice
from typing import Self

import numpy as np

# Projections per key, ordered from most to least selective.
_PROJECTION_CHOICES = (24, 20, 16, 14, 12, 10, 8, 6, 4)
# Slot width as a multiple of the neighbour search radius.
_BUCKET_WIDTH = 3.0


@dataclass(frozen=True)
class HashFamily:
    """LSH functions that key a vector by its quantised slots along several random projections.

    Attributes:
        lines: Projection vectors divided by slot width, shaped (dimensions, tables, projections).
        shifts: The slot offset of each projection.
        multipliers: A key is the dot product of these and the slot indices, so a step is one add.
        probes: The number of buckets a query probes per table, including its own.
    """

    lines: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    probes: int

    @classmethod
    def draw(
        cls,
        dimensions: int,
        tables: int,
        projections: int,
        width: float,
        probes: int,
        seed: int,
    ) -> Self:
        """Sample a random hash family."""
        rng = np.random.default_rng(seed)
        shape = (tables, projections)
        directions = rng.standard_normal((dimensions, *shape)) / width
        return cls(
            directions, rng.random(shape), rng.integers(2**63, size=shape), probes
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        return self._keys(self._positions(vectors))

    def probed_keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each vector and table, most promising first.

        A neighbour is most likely to lie across the slot boundaries that are closest to the
        vector.
        """
        positions = self._positions(vectors)
        fractions = positions - np.floor(positions)
        boundary_order = np.argsort(
            np.concatenate([fractions, 1 - fractions], axis=-1), axis=-1
        )
        steps = np.concatenate([-self.multipliers, self.multipliers], axis=-1)
        steps = np.take_along_axis(steps[None], boundary_order, axis=-1)
        probe_sets = islice(perturbations(self.shifts.shape[1]), self.probes)
        deltas = np.stack(
            [steps[..., list(indices)].sum(axis=-1) for indices in probe_sets], axis=-1
        )
        return self._keys(positions)[..., None] + deltas

    def _positions(self, vectors: np.ndarray) -> np.ndarray:
        return np.tensordot(vectors, self.lines, 1) + self.shifts

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        return (np.floor(positions).astype(np.int64) * self.multipliers).sum(axis=-1)


def perturbations(projections: int) -> Iterator[tuple[int, ...]]:
    """Yield perturbation sets by increasing expected sum of squared distances, empty set first.

    Each set lists the slot boundaries to cross. Boundaries are indexed nearest first, so i and
    2 * projections - 1 - i bound the same slot and are never crossed together.
    """
    ranks = np.arange(1, projections + 1)
    near_costs = ranks * (ranks + 1) / (4 * (projections + 1) * (projections + 2))
    costs = np.concatenate(
        [near_costs, (1 - ranks / (projections + 1) + near_costs)[::-1]]
    ).tolist()
    max_index = len(costs) - 1
    yield ()
    heap = [(costs[0], (0,))]
    while heap:
        _, indices = heappop(heap)
        if not any(max_index - index in indices for index in indices):
            yield indices
        if indices[-1] < max_index:
            for successor in (
                (*indices[:-1], indices[-1] + 1),
                (*indices, indices[-1] + 1),
            ):
                heappush(heap, (sum(costs[index] for index in successor), successor))


def tune_hash_family(
    queries: np.ndarray,
    neighbours: np.ndarray,
    recall: float,
    tables: int,
    max_probes: int,
    seed: int,
) -> HashFamily:
    """Return the most selective family that reaches ``recall`` on the query-neighbour pairs."""
    dimensions = queries.shape[1]
    if not len(queries):
        return HashFamily.draw(dimensions, tables, 1, _BUCKET_WIDTH, 1, seed)
    radius = max(
        np.quantile(np.linalg.norm(queries - neighbours, axis=1), recall), 1e-3
    )
    for doublings in count():
        for projections in _PROJECTION_CHOICES:
            width = _BUCKET_WIDTH * radius * 2**doublings
            family = HashFamily.draw(
                dimensions, tables, projections, width, max_probes, seed
            )
            hits = (
                family.probed_keys(queries) == family.keys(neighbours)[..., None]
            ).any(axis=1)
            meets_recall = np.logical_or.accumulate(hits, axis=1).mean(axis=0) >= recall
            if meets_recall.any():
                return replace(family, probes=int(meets_recall.argmax()) + 1)
