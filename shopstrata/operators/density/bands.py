"""The sequential part of the hierarchy, applied to one *band*: a bounded run of the anchors' links, lightest first.

All of this is task code, and a task holds one band.

Links merge two clusters at a time. Where several links weigh the same, the clusters in between live for no time at
all; they are carried along as *transient* nodes and left out at the end, which cuts equal weights together.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from shopstrata.functions.arrays import to_numpy_array, find_roots

NO_NODE = -1

MERGED_SCHEMA = "node bigint, up bigint, until double, turn bigint, top bigint, anchor bigint, weight double, step bigint"
STABILITY_SCHEMA = (
    "node bigint, parent bigint, size bigint, first_key bigint, birth double, end double, stability double, "
    "best double, wins boolean, turn bigint"
)


def merge(links: pa.Table) -> pa.Table:
    """Apply the links in order of weight. Two clusters make a new one, numbered by the link's odd ``split``.

    A link joins the clusters ``node`` and ``target`` that its ends belong to as the band begins. If the target is still
    its ``anchor`` and below that anchor's ``floor``, it is no cluster, and the other one simply goes on.

    The result has a row per node: the place ``up`` of the node that it flows into at the weight ``until``, its ``turn``
    among the clusters that end in this band or else -1, and its ``top`` when the band ends. The row of a link's split
    also tells by what ``step`` the number of the anchor's cluster changes at that ``weight``.
    """
    links = links.sort_by([("weight", "ascending"), ("split", "ascending")])
    ends = np.array(
        [to_numpy_array(links[name]) for name in ("node", "target", "split")]
    )
    nodes, ends = np.unique(ends, return_inverse=True)
    up = np.arange(len(nodes))
    until = np.full(len(nodes), np.inf)
    turn = np.full(len(nodes), -1)
    anchors = np.zeros_like(nodes)
    weights = np.zeros(len(nodes))
    steps = np.zeros_like(nodes)
    leader, closed = up.tolist(), []

    def current(node: int) -> int:
        while leader[node] != node:
            leader[node] = leader[leader[node]]
            node = leader[node]
        return node

    facts = (links[name].to_pylist() for name in ("anchor", "weight", "floor"))
    for one, other, split, anchor, weight, floor in zip(
        *ends.tolist(), *facts, strict=True
    ):
        source, target = current(one), current(other)
        too_small = nodes[target] == anchor and floor >= weight
        merged = source if too_small or source == target else split
        if not too_small:
            closed += {source, target}
        for piece in {source, target} - {merged}:
            leader[piece] = up[piece] = merged
            until[piece] = weight
        anchors[split], weights[split], steps[split] = (
            anchor,
            weight,
            nodes[merged] - nodes[target],
        )
    turn[closed] = np.arange(len(closed))
    flows = {
        "node": nodes,
        "up": up,
        "until": until,
        "turn": turn,
        "top": nodes[find_roots(up)],
    }
    return pa.table({**flows, "anchor": anchors, "weight": weights, "step": steps})


@dataclass(frozen=True)
class Band:
    """Node ``nodes[i]`` flows into ``nodes[up[i]]`` at the weight ``until[i]``.

    ``closed`` lists, children first, the clusters whose life is complete.
    """

    nodes: np.ndarray
    up: np.ndarray
    until: np.ndarray
    closed: np.ndarray

    @classmethod
    def of(cls, merged: pa.Table) -> Self:
        """From the rows that ``merge`` gave, in any order."""
        ordered = merged.sort_by("node")
        nodes, up, until, turn = (
            to_numpy_array(ordered[name]) for name in ("node", "up", "until", "turn")
        )
        return cls(nodes, up, until, np.argsort(turn)[np.count_nonzero(turn < 0) :])

    def weigh(self, totals: pa.Table) -> pa.Table:
        """The closed clusters, given the ``totals`` of their members and of their children in earlier bands.

        ``best`` is the greatest total stability of any choice of clusters in the subtree, and a cluster ``wins`` if
        it is that choice itself. ``turn`` numbers the clusters with children first.
        """

        def per_node(name: str, neutral: float) -> list:
            values = np.full(len(self.nodes), neutral)
            values[np.searchsorted(self.nodes, to_numpy_array(totals["node"]))] = (
                to_numpy_array(totals[name])
            )
            return values.tolist()

        size = per_node("size", 0)
        mass = per_node("mass", 0.0)
        below = per_node("best", 0.0)
        first = per_node("first_key", np.iinfo(np.int64).max)
        end = per_node("end", math.inf)
        rows = []
        for node in self.closed.tolist():
            parent = int(self.up[node])
            birth = float(self.until[node])
            stability = mass[node] - size[node] / birth
            wins = parent != node and end[node] < birth and stability >= below[node]
            best = stability if wins else below[node]
            parent_id = NO_NODE if parent == node else self.nodes[parent]
            rows.append(
                (
                    self.nodes[node],
                    parent_id,
                    size[node],
                    first[node],
                    birth,
                    end[node],
                    stability,
                    best,
                    wins,
                )
            )
            size[parent] += size[node]
            mass[parent] += size[node] / birth
            below[parent] += best
            first[parent], end[parent] = min(first[parent], first[node]), min(
                end[parent], birth
            )
        names = [
            "node",
            "parent",
            "size",
            "first_key",
            "birth",
            "end",
            "stability",
            "best",
            "wins",
        ]
        return pa.table(
            [*map(list, zip(*rows, strict=True)), np.arange(len(rows))],
            names=[*names, "turn"],
        )


class Lineage(NamedTuple):
    """A cluster's lasting ``parent``, its ``depth``, and its ``owner``: the selected cluster at or above it."""

    parent: int = NO_NODE
    depth: int = 0
    owner: int = NO_NODE

    def of_children(self, node: int, transient: bool) -> "Lineage":
        return self if transient else Lineage(node, self.depth + 1, self.owner)


def select(weighed: pa.Table, handed_down: dict[int, Lineage]) -> pa.Table:
    """Give the result of ``Band.weigh`` its lineages, going from parents to children. The highest winner is selected.

    ``handed_down`` holds what the clusters of heavier bands pass to their children.
    """
    handed_down = {NO_NODE: Lineage(), **handed_down}
    birth = to_numpy_array(weighed["birth"])
    end = to_numpy_array(weighed["end"])
    nodes, parents, wins = (
        weighed[name].to_pylist() for name in ("node", "parent", "wins")
    )
    lineages = np.zeros((weighed.num_rows, len(Lineage._fields)), dtype=np.int64)
    for row in np.argsort(-to_numpy_array(weighed["turn"])).tolist():
        lineage = handed_down[parents[row]]
        if wins[row] and lineage.owner == NO_NODE:
            lineage = lineage._replace(owner=nodes[row])
        lineages[row] = lineage
        handed_down[nodes[row]] = lineage.of_children(
            nodes[row], transient=birth[row] == end[row]
        )
    return pa.table(
        {
            "node": nodes,
            **dict(zip(Lineage._fields, lineages.T, strict=True)),
            "transient": birth == end,
            "size": weighed["size"],
            "first_key": weighed["first_key"],
            "birth_lambda": 1 / birth,
            "end_lambda": 1 / end,
            "stability": weighed["stability"],
        }
    )
