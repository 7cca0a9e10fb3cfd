"""Minimum-cost flow, for planning transfers between shards."""

from collections import defaultdict, deque
from collections.abc import Hashable, Sequence
from typing import NamedTuple


class Arc(NamedTuple):
    tail: Hashable
    head: Hashable
    capacity: int
    cost: int


def min_cost_flow(arcs: Sequence[Arc], source: Hashable, sink: Hashable) -> list[int]:
    """Return the flow on each arc in a minimum-cost maximum flow, using successive shortest paths.

    Each phase saturates all shortest paths at once, so a network with few distinct path costs
    needs only a few passes over its arcs.
    """
    # Residual arc 2i is the forward arc of arcs[i], and 2i + 1 is its reverse arc.
    heads = [node for arc in arcs for node in (arc.head, arc.tail)]
    residual = [capacity for arc in arcs for capacity in (arc.capacity, 0)]
    outgoing = defaultdict(list)
    for index in range(len(heads)):
        outgoing[heads[index ^ 1]].append(index)
    # Break cost ties by arc count so that the shortest-path subgraph is acyclic.
    scale = len(outgoing) + 1
    lengths = [sign * arc.cost * scale + 1 for arc in arcs for sign in (1, -1)]

    while True:
        distance, queue = {source: 0}, deque([source])
        while queue:
            node = queue.popleft()
            for index in outgoing[node]:
                new_dist = distance[node] + lengths[index]
                if residual[index] and new_dist < distance.get(
                    heads[index], new_dist + 1
                ):
                    distance[heads[index]] = new_dist
                    queue.append(heads[index])
        if sink not in distance:
            return residual[1::2]
        admissible = {
            node: deque(
                i for i in outgoing[node] if dist + lengths[i] == distance.get(heads[i])
            )
            for node, dist in distance.items()
        }
        _push_blocking_flow(admissible, heads, residual, source, sink)


def _push_blocking_flow(
    admissible: dict[Hashable, deque],
    heads: list,
    residual: list[int],
    source: Hashable,
    sink: Hashable,
) -> None:
    """Augment flow along admissible arcs until they contain no augmenting path."""
    path: list[int] = []
    while admissible[source]:
        node = heads[path[-1]] if path else source
        if node == sink:
            bottleneck = min(residual[index] for index in path)
            for index in path:
                residual[index] -= bottleneck
                residual[index ^ 1] += bottleneck
            path.clear()
        elif not admissible[node]:
            admissible[heads[path.pop() ^ 1]].popleft()
        elif residual[admissible[node][0]]:
            path.append(admissible[node][0])
        else:
            admissible[node].popleft()
