"""Proximity graph for searching one shard of vectors (Vamana: Subramanya et al., "DiskANN", 2019).

Points are inserted in batches of increasing size. A greedy search finds candidate neighbours for each new point,
pruning keeps a directionally diverse subset, and reverse edges are added. Each step is vectorized across the batch.
"""

from dataclasses import dataclass

import numpy as np

_BATCH_SIZE = 256
_NUM_ENTRY_POINTS = 16
# A beam entry packs the distance bits, node index and expanded flag into one integer that sorts by distance.
_EMPTY_SLOT = np.iinfo(np.int64).max
_NODE_MASK = (1 << 31) - 1


@dataclass(frozen=True)
class GraphSettings:
    """Graph build parameters. Pruning keeps up to ``degree`` edges and reruns when a node exceeds 1.5 times that.

    An edge is dropped if a selected neighbour is ``relaxation`` times closer to its target than the node is. Values
    above 1 keep some long edges, which shorten searches. ``build_width`` is the beam width for candidate searches.
    """

    degree: int = 32
    relaxation: float = 1.2
    build_width: int = 64


@dataclass(frozen=True)
class ProximityGraph:
    """Directed graph in which row ``i`` of ``edges`` lists the out-neighbours of point ``i``, padded with -1."""

    points: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``beam_width`` nearest nodes found and all expanded nodes for each query, padded with -1."""
        rows = np.arange(len(queries))
        visited = np.zeros((len(queries), len(self.points) + 1), bool)
        visited[:, -1] = True
        beam = np.full((len(queries), beam_width), _EMPTY_SLOT)
        frontier = np.tile(self.entries, (len(queries), 1))
        expanded = []
        while True:
            query_idx, slot = np.nonzero(~visited[rows[:, None], frontier])
            nodes = frontier[query_idx, slot]
            visited[query_idx, nodes] = True
            candidates = np.full(frontier.shape, _EMPTY_SLOT)
            distances = _squared_norms(
                self.points.take(nodes, axis=0) - queries.take(query_idx, axis=0)
            )
            candidates[query_idx, slot] = (
                distances.view(np.int32).astype(np.int64) << 32 | nodes << 1
            )
            beam = np.sort(np.hstack([beam, candidates]))[:, :beam_width]

            nearest_unexpanded = (beam & 1).argmin(axis=1)
            selected = beam[rows, nearest_unexpanded]
            beam[rows, nearest_unexpanded] |= 1
            expanded.append(np.where(selected & 1, -1, selected >> 1 & _NODE_MASK))
            if (expanded[-1] < 0).all():
                return np.where(
                    beam == _EMPTY_SLOT, -1, beam >> 1 & _NODE_MASK
                ), np.column_stack(expanded)
            frontier = np.where(expanded[-1][:, None] < 0, -1, self.edges[expanded[-1]])


def build_graph(points: np.ndarray, settings: GraphSettings) -> ProximityGraph:
    """Build a graph from distinct, shuffled float32 ``points``. Every point is reachable from an entry point.

    Searches use multiple entry points because a single one may lie in a near-duplicate cluster that fills the beam.
    """
    edges = np.full((len(points), settings.degree * 3 // 2), -1)
    num_inserted = 1
    while num_inserted < len(points):
        batch = np.arange(
            num_inserted, min(2 * num_inserted, num_inserted + _BATCH_SIZE, len(points))
        )
        partial_graph = ProximityGraph(
            points, edges, np.arange(min(num_inserted, _NUM_ENTRY_POINTS))
        )
        _, candidates = partial_graph.search(points[batch], settings.build_width)
        edges[batch, : settings.degree] = robust_prune(
            points, batch, candidates, settings
        )
        _add_reverse_edges(points, edges, batch, settings)
        num_inserted = batch[-1] + 1
    return ProximityGraph(points, edges, _select_entry_points(edges))


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select up to ``degree`` neighbours per node from its distinct ``candidates``, padded with -1.

    Candidates are selected nearest first. A candidate is occluded if a selected neighbour is closer to it than the node
    is. Occluded candidates allowed by the relaxation come last, so a dense cluster cannot use up all of a node's edges.
    """
    rows = np.arange(len(nodes))
    deltas = points[candidates] - points[nodes, None]
    node_dists = _squared_norms(deltas)
    dot_products = deltas @ deltas.transpose(0, 2, 1)
    ranks = np.argsort(np.argsort(node_dists, axis=1, kind="stable"), axis=1)
    # 0: not occluded; 1: occluded, but within the relaxation factor; 2: already selected or pruned.
    status = np.where(candidates < 0, 2, 0).astype(np.int8)
    selected = np.full((len(nodes), settings.degree), -1)
    for slot in range(settings.degree):
        best = (status * np.int64(candidates.shape[1]) + ranks).argmin(axis=1)
        selected[:, slot] = np.where(status[rows, best] < 2, candidates[rows, best], -1)
        neighbour_dists = (
            node_dists + node_dists[rows, best, None] - 2 * dot_products[rows, best]
        )
        occlusion = (neighbour_dists < node_dists).astype(np.int8) + (
            settings.relaxation**2 * neighbour_dists < node_dists
        )
        status = np.maximum(status, occlusion * (ranks > ranks[rows, best, None]))
        status[rows, best] = 2
    return selected


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, batch: np.ndarray, settings: GraphSettings
) -> None:
    capacity = edges.shape[1]
    src, slot = np.nonzero(edges[batch] >= 0)
    dst = edges[batch[src], slot]
    order = np.argsort(dst, kind="stable")
    targets, first_idx, row, counts = np.unique(
        dst[order], return_index=True, return_inverse=True, return_counts=True
    )
    degrees = (edges[targets] >= 0).sum(axis=1)
    merged_edges = np.pad(
        edges[targets], ((0, 0), (0, counts.max())), constant_values=-1
    )
    merged_edges[row, degrees[row] + np.arange(len(row)) - first_idx[row]] = batch[
        src[order]
    ]
    edges[targets] = merged_edges[:, :capacity]

    new_degrees = degrees + counts
    over_capacity = np.argsort(new_degrees, kind="stable")[
        np.sum(new_degrees <= capacity) :
    ]
    for start in range(0, len(over_capacity), _BATCH_SIZE):
        chunk = over_capacity[start : start + _BATCH_SIZE]
        edges[targets[chunk]] = -1
        edges[targets[chunk], : settings.degree] = robust_prune(
            points,
            targets[chunk],
            merged_edges[chunk, : new_degrees[chunk].max()],
            settings,
        )


def _select_entry_points(edges: np.ndarray) -> np.ndarray:
    """Select the first nodes as entry points, plus one for each subgraph that pruning left unreachable."""
    visited = np.append(np.zeros(len(edges), bool), True)
    entries = list(range(min(len(edges), _NUM_ENTRY_POINTS)))
    frontier = np.array(entries)
    while True:
        visited[frontier] = True
        neighbours = np.unique(edges[frontier])
        frontier = neighbours[~visited[neighbours]]
        if visited.all():
            return np.array(entries)
        if not len(frontier):
            entries.append(int(visited.argmin()))
            frontier = np.array(entries[-1:])


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)
