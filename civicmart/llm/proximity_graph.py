"""Per-shard directed graph with robust pruning (Subramanya et al., "DiskANN", NeurIPS 2019).

Points are inserted in batches of increasing size. The nodes expanded by a greedy search for each
new point become its candidate neighbours, and pruning selects a diverse subset: a candidate is
dropped if it is closer to a selected neighbour than to the point by a factor of ``alpha``. Search
and pruning are vectorised across each batch.

A graph is stored as a matrix with one adjacency list of out-neighbours per row, padded with -1.
"""

from typing import NamedTuple

import numpy as np

from civicmart.llm.arrays import concat_ranges, run_offsets

BATCH_SIZE = 256
NUM_ENTRY_POINTS = 16


class GraphSettings(NamedTuple):
    """Graph construction parameters: out-degree, beam width and pruning relaxation factor."""

    degree: int = 32
    build_beam: int = 48
    alpha: float = 1.2


def build_graph(points: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Build a proximity graph. The points should be distinct and in random order."""
    # Letting adjacency lists grow to twice the degree avoids most pruning passes.
    graph = np.full((len(points), 2 * settings.degree), -1)
    num_inserted = 1
    while num_inserted < len(points):
        new_nodes = np.arange(
            num_inserted, min(2 * num_inserted, num_inserted + BATCH_SIZE, len(points))
        )
        _, candidates = beam_search(
            points[:num_inserted], graph, points[new_nodes], settings.build_beam
        )
        graph[new_nodes, : settings.degree] = prune_neighbours(
            points, new_nodes, candidates, settings
        )
        _add_reverse_edges(points, graph, new_nodes, settings)
        num_inserted += len(new_nodes)

    _replace_adjacency_lists(
        points, graph, np.flatnonzero(graph[:, settings.degree] >= 0), graph, settings
    )
    # Link each node to its successor so every node is reachable, whichever edges were pruned.
    successors = (np.arange(len(points)) + 1) % len(points)
    has_edge = (graph == successors[:, None]).any(axis=1)
    graph[:, settings.degree] = np.where(has_edge, -1, successors)
    return graph[:, : settings.degree + 1]


def beam_search(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``width`` nearest nodes found and the nodes expanded for each query."""
    beam = np.full((len(queries), width), -1)
    beam_dists = np.full(beam.shape, np.inf)
    # The last column is a sentinel for the -1 padding, marked as seen so it is always skipped.
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, -1] = True
    expanded, search_path = seen.copy(), []

    active = np.arange(len(queries))
    candidates = np.tile(
        np.arange(min(NUM_ENTRY_POINTS, len(points))), (len(queries), 1)
    )
    while len(active):
        rows, columns = np.nonzero(~seen[active[:, None], candidates])
        query_ids = active[rows]
        nodes = candidates[rows, columns]
        seen[query_ids, nodes] = True
        diffs = points.take(nodes, axis=0)
        diffs -= queries.take(query_ids, axis=0)
        new_nodes = np.full(candidates.shape, -1)
        new_dists = np.full(candidates.shape, np.inf)
        new_nodes[rows, columns], new_dists[rows, columns] = nodes, np.einsum(
            "ij,ij->i", diffs, diffs
        )

        merged_dists = np.hstack([beam_dists[active], new_dists])
        top_indices = np.argsort(merged_dists, axis=1)[:, :width]
        beam_dists[active] = np.take_along_axis(merged_dists, top_indices, axis=1)
        beam[active] = np.take_along_axis(
            np.hstack([beam[active], new_nodes]), top_indices, axis=1
        )

        unexpanded = ~expanded[active[:, None], beam[active]]
        has_unexpanded = unexpanded.any(axis=1)
        active = active[has_unexpanded]
        nearest = beam[active, unexpanded[has_unexpanded].argmax(axis=1)]
        expanded[active, nearest] = True
        search_path.append(np.full(len(queries), -1))
        search_path[-1][active] = nearest
        candidates = graph[nearest]
    return beam, np.stack(search_path, axis=1)


def prune_neighbours(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select each node's neighbours from its candidates, nearest first.

    A strict pass (alpha = 1) runs first and a relaxed pass fills the remaining slots, so a cluster
    of near-duplicates cannot use up all of a node's edges.
    """
    diffs = points[candidates] - points[nodes, None]
    gram = diffs @ diffs.transpose(0, 2, 1)
    node_dists = gram.diagonal(axis1=1, axis2=2).copy()
    remaining_dists = np.where(candidates >= 0, node_dists, np.inf)
    dists_to_selected = np.full(node_dists.shape, np.inf)
    selected = np.full((len(nodes), settings.degree), -1)
    degrees = np.zeros(len(nodes), int)
    for alpha in (1.0, settings.alpha):
        while True:
            eligible_dists = np.where(
                alpha**2 * dists_to_selected > node_dists, remaining_dists, np.inf
            )
            rows = np.flatnonzero(
                (eligible_dists.min(axis=1) < np.inf) & (degrees < settings.degree)
            )
            if not len(rows):
                break
            nearest = eligible_dists[rows].argmin(axis=1)
            selected[rows, degrees[rows]] = candidates[rows, nearest]
            degrees[rows] += 1
            remaining_dists[rows, nearest] = np.inf
            dists_to_nearest = (
                node_dists[rows]
                + node_dists[rows, nearest, None]
                - 2 * gram[rows, nearest]
            )
            dists_to_selected[rows] = np.minimum(
                dists_to_selected[rows], dists_to_nearest
            )
    return selected


def _add_reverse_edges(
    points: np.ndarray,
    graph: np.ndarray,
    new_nodes: np.ndarray,
    settings: GraphSettings,
) -> None:
    """Add each new node to its neighbours' adjacency lists and prune any that overflow."""
    rows, columns = np.nonzero(graph[new_nodes] >= 0)
    order = np.argsort(graph[new_nodes[rows], columns], kind="stable")
    targets = new_nodes[rows][order]
    sources = graph[new_nodes[rows], columns][order]
    offsets = run_offsets(sources)
    nodes = sources[offsets[:-1]]
    num_new_edges = np.diff(offsets)
    degrees = (graph[nodes] >= 0).sum(axis=1)
    capacity = graph.shape[1]
    adjacency = np.full(
        (len(graph), max(capacity, (degrees + num_new_edges).max(initial=0))), -1
    )
    adjacency[nodes, :capacity] = graph[nodes]
    adjacency[sources, concat_ranges(degrees, num_new_edges)] = targets
    graph[nodes] = adjacency[nodes, :capacity]
    _replace_adjacency_lists(
        points, graph, nodes[degrees + num_new_edges > capacity], adjacency, settings
    )


def _replace_adjacency_lists(
    points: np.ndarray,
    graph: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> None:
    for start in range(0, len(nodes), BATCH_SIZE):
        batch = nodes[start : start + BATCH_SIZE]
        graph[batch, : settings.degree] = prune_neighbours(
            points, batch, candidates[batch], settings
        )
        graph[batch, settings.degree :] = -1
