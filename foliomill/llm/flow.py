"""Minimum-cost flow on a small network, such as one with a node per shard."""

from collections import defaultdict, deque
from collections.abc import Hashable, Sequence
from typing import NamedTuple


class Arc(NamedTuple):
    """A directed edge with a ``capacity`` and a non-negative ``cost`` per unit of flow."""

    tail: Hashable
    head: Hashable
    capacity: int
    cost: int = 0


def min_cost_max_flow(
    arcs: Sequence[Arc], source: Hashable, sink: Hashable
) -> list[int]:
    """Return each arc's flow in a minimum-cost maximum flow, using successive shortest paths.

    Each shortest-path search is followed by a blocking flow along all equally short paths, so a
    network with few distinct costs needs few searches.
    """
    # Residual arc 2i is arc i, and 2i + 1 is its reverse.
    residual = [edge for a in arcs for edge in (a, Arc(a.head, a.tail, 0, -a.cost))]
    capacity = [arc.capacity for arc in residual]
    outgoing = defaultdict(list)
    for arc_id, arc in enumerate(residual):
        outgoing[arc.tail].append(arc_id)

    def dist_via(arc_id: int) -> tuple[int, int]:
        cost, hops = dist[residual[arc_id].tail]
        return cost + residual[arc_id].cost, hops + 1

    while True:
        dist, queue = {source: (0, 0)}, deque([source])
        while queue:
            for arc_id in outgoing[queue.popleft()]:
                head = residual[arc_id].head
                if capacity[arc_id] and (
                    head not in dist or dist_via(arc_id) < dist[head]
                ):
                    dist[head] = dist_via(arc_id)
                    queue.append(head)
        if sink not in dist:
            return capacity[1::2]

        admissible = {
            node: [
                i
                for i in reversed(outgoing[node])
                if dist_via(i) == dist.get(residual[i].head)
            ]
            for node in dist
        }
        path: list[int] = []
        while admissible[source]:
            node = residual[path[-1]].head if path else source
            if node == sink:
                bottleneck = min(capacity[arc_id] for arc_id in path)
                for arc_id in path:
                    capacity[arc_id] -= bottleneck
                    capacity[arc_id ^ 1] += bottleneck
                path.clear()
            elif not admissible[node]:
                admissible[residual[path.pop()].tail].pop()
            elif capacity[admissible[node][-1]]:
                path.append(admissible[node][-1])
            else:
                admissible[node].pop()
