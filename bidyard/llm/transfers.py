"""Plan byte transfers from old shards to new shards by solving a minimum-cost flow problem.

Bytes that stay in their shard have zero cost. All others are routed through per-zone hub nodes, so routing needs two
edges per shard and one per pair of zones instead of one per pair of shards.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Hashable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from bidyard.errors import ConstraintError

# A cross-zone move costs less than two moves within a zone, so reducing cross-zone traffic never moves more bytes.
_COST_WITHIN_ZONE = 2
_COST_ACROSS_ZONES = 3
_SOURCE, _SINK = "source", "sink"


class Transfer(NamedTuple):
    """An assignment of ``size`` bytes from an old shard to a new one. If the shards are the same, no data moves."""

    old_shard: int
    new_shard: int
    size: int


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Mapping[int, int],
    zones: Mapping[int, str] | None = None,
) -> list[Transfer]:
    """Plan transfers that fit the old shard ``sizes`` into the new ``capacities`` while moving the fewest bytes.

    Ties are broken by minimising traffic between the shards' ``zones``. Transfers are ordered by old shard, and each
    shard's in-place transfer comes first.
    """
    total_bytes = sum(sizes.values())
    if total_bytes > sum(capacities.values()):
        raise ConstraintError(
            f"The new shards hold {sum(capacities.values())} bytes, but there are {total_bytes}."
        )
    zone_by_shard = defaultdict(str, zones or {})
    network = _FlowNetwork()
    for shard, size in sizes.items():
        network.connect(_SOURCE, ("old", shard), size)
    for shard, capacity in capacities.items():
        network.connect(("new", shard), _SINK, capacity)
        network.connect(("into", zone_by_shard[shard]), ("new", shard), total_bytes)
    for shard in sizes:
        if shard in capacities:
            network.connect(("old", shard), ("new", shard), total_bytes)
        network.connect(("old", shard), ("out of", zone_by_shard[shard]), total_bytes)
    all_zones = sorted(set(zone_by_shard.values()))
    for src_zone in all_zones:
        for dst_zone in all_zones:
            cost = _COST_WITHIN_ZONE if src_zone == dst_zone else _COST_ACROSS_ZONES
            network.connect(("out of", src_zone), ("into", dst_zone), total_bytes, cost)
    network.saturate()
    return [
        Transfer(path[0].head[1], path[-2].head[1], size)
        for path, size in network.take_apart()
    ]


@dataclass(eq=False)
class _FlowEdge:
    head: Hashable
    room: int
    cost: int
    reverse: _FlowEdge = field(init=False, repr=False)


class _FlowNetwork:
    """Successive shortest path solver that augments all paths of equal cost and length in a single phase."""

    def __init__(self) -> None:
        self._residual: dict[Hashable, list[_FlowEdge]] = defaultdict(list)
        self._forward: dict[Hashable, list[_FlowEdge]] = defaultdict(list)

    def connect(
        self, tail: Hashable, head: Hashable, capacity: int, cost: int = 0
    ) -> None:
        edge = _FlowEdge(head, capacity, cost)
        reverse = _FlowEdge(tail, 0, -cost)
        edge.reverse, reverse.reverse = reverse, edge
        self._forward[tail].append(edge)
        self._residual[tail].append(edge)
        self._residual[head].append(reverse)

    def saturate(self) -> None:
        """Compute the minimum-cost maximum flow from source to sink."""
        while _SINK in (distances := self._distances()):
            admissible_edges = {
                node: deque(
                    edge
                    for edge in self._residual[node]
                    if distances.get(edge.head) == _extend_distance(distance, edge)
                )
                for node, distance in distances.items()
            }
            while path := _find_augmenting_path(admissible_edges):
                _augment_flow(path)

    def take_apart(self) -> list[tuple[list[_FlowEdge], int]]:
        """Decompose the flow into source-to-sink paths and their flow amounts. The network is unusable afterwards."""
        for edges in self._forward.values():
            for edge in edges:
                edge.room = edge.reverse.room
        flow_edges = defaultdict(
            deque, {node: deque(edges) for node, edges in self._forward.items()}
        )
        return [
            (path, _augment_flow(path))
            for path in iter(lambda: _find_augmenting_path(flow_edges), [])
        ]

    def _distances(self) -> dict[Hashable, tuple[int, int]]:
        """Return the minimum (cost, hop count) from the source to each node reachable in the residual graph."""
        distances = {_SOURCE: (0, 0)}
        queue = deque([_SOURCE])
        while queue:
            node = queue.popleft()
            for edge in self._residual[node]:
                new_distance = _extend_distance(distances[node], edge)
                if edge.room and (
                    edge.head not in distances or new_distance < distances[edge.head]
                ):
                    distances[edge.head] = new_distance
                    queue.append(edge.head)
        return distances


def _extend_distance(distance: tuple[int, int], edge: _FlowEdge) -> tuple[int, int]:
    cost, hops = distance
    return cost + edge.cost, hops + 1


def _find_augmenting_path(
    adjacency: Mapping[Hashable, deque[_FlowEdge]],
) -> list[_FlowEdge]:
    """Return a source-to-sink path with residual capacity, or an empty list if none exists.

    Saturated and dead-end edges found along the way are permanently removed from ``adjacency``.
    """
    path: list[_FlowEdge] = []
    while (node := path[-1].head if path else _SOURCE) != _SINK:
        while adjacency[node] and not adjacency[node][0].room:
            adjacency[node].popleft()
        if adjacency[node]:
            path.append(adjacency[node][0])
        elif path:
            adjacency[path.pop().reverse.head].popleft()
        else:
            break
    return path


def _augment_flow(path: list[_FlowEdge]) -> int:
    bottleneck = min(edge.room for edge in path)
    for edge in path:
        edge.room -= bottleneck
        edge.reverse.room += bottleneck
    return bottleneck
