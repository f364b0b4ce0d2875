"""Plan block transfers between shards based only on their sizes."""

import numpy as np


def min_cost_flow(
    sizes: np.ndarray, capacities: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the bytes to send from each source shard to each target shard, placing all data at minimum total cost.

    ``costs[source, target]`` is the non-negative integer cost per byte. Uses the successive shortest path algorithm,
    in which augmenting paths may cancel earlier flow.
    """
    if sizes.sum() > capacities.sum():
        raise ValueError(
            f"{sizes.sum()} bytes do not fit in shards of {capacities.sum()} bytes together"
        )
    flow = np.zeros(costs.shape, np.int64)
    supply = sizes.copy()
    free_capacity = capacities.copy()
    while supply.any():
        sources, targets = _shortest_path(
            supply > 0, free_capacity > 0, costs, flow > 0
        )
        bottleneck = min(
            supply[sources[0]],
            free_capacity[targets[-1]],
            *flow[sources[1:], targets[:-1]],
        )
        flow[sources, targets] += bottleneck
        flow[sources[1:], targets[:-1]] -= bottleneck
        supply[sources[0]] -= bottleneck
        free_capacity[targets[-1]] -= bottleneck
    return flow


def _shortest_path(
    has_supply: np.ndarray,
    has_capacity: np.ndarray,
    costs: np.ndarray,
    has_flow: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Find the cheapest augmenting path with Bellman-Ford and return its source and target shards in path order."""
    source_dist = np.where(has_supply, 0, np.inf)
    source_pred = np.full(len(has_supply), -1)
    target_dist = np.full(len(has_capacity), np.inf)
    target_pred = np.full(len(has_capacity), -1)

    def relax(
        distances: np.ndarray, predecessors: np.ndarray, candidates: np.ndarray
    ) -> bool:
        improved = candidates.min(axis=1) < distances
        distances[improved], predecessors[improved] = candidates[improved].min(
            axis=1
        ), candidates[improved].argmin(axis=1)
        return improved.any()

    while relax(target_dist, target_pred, source_dist + costs.T):
        relax(source_dist, source_pred, np.where(has_flow, target_dist - costs, np.inf))

    edges = []
    target = np.where(has_capacity, target_dist, np.inf).argmin()
    while target >= 0:
        edges.append((target_pred[target], target))
        target = source_pred[target_pred[target]]
    sources, targets = np.array(edges[::-1]).T
    return sources, targets


def assign_blocks(
    source_shards: np.ndarray, sizes: np.ndarray, flow: np.ndarray
) -> np.ndarray:
    """Return the target shard for each block, approximating ``flow`` without splitting blocks.

    Each shard retains its blocks in input order, so grouping the input by file keeps most files intact. The remaining
    blocks are assigned in descending size order, so small blocks fill the gaps left by large ones.
    """
    remaining_flow = flow.copy()
    free_capacity = flow.sum(axis=0)
    assignments = np.full(len(source_shards), -1)

    def assign(block: int, target: int) -> None:
        assignments[block] = target
        remaining_flow[source_shards[block], target] -= sizes[block]
        free_capacity[target] -= sizes[block]

    for block, source in enumerate(source_shards):
        if (
            source < len(free_capacity)
            and sizes[block] <= remaining_flow[source, source]
        ):
            assign(block, source)
    for block in sorted(np.flatnonzero(assignments < 0), key=lambda i: -sizes[i]):
        eligible_flow = np.where(
            free_capacity >= sizes[block], remaining_flow[source_shards[block]], 0
        )
        assign(
            block,
            (
                eligible_flow.argmax()
                if eligible_flow.max() > 0
                else free_capacity.argmax()
            ),
        )
    return assignments
