"""Reference graph traversals that process one node at a time."""

import sys
from collections import defaultdict

sys.setrecursionlimit(20_000)


class _CycleError(Exception):
    pass


class Graph:
    """A directed graph built from edges listed in priority order."""

    def __init__(self, edges):
        self.down = defaultdict(list)
        self.up = defaultdict(list)
        for source, target in dict.fromkeys(edges):
            self.down[source].append(target)
            self.up[target].append(source)
        self._settled = {}

    def upstream(self, *outlets, max_depth=5000, stop_at=()):
        """Search upstream from the outlets, breadth first, and return the depth of each visited node."""
        return _search(
            outlets, lambda node: () if node in stop_at else self.up[node], max_depth
        )

    def loop_of(self, node):
        """Return the strongly connected component (SCC) containing ``node``."""
        downstream = _search([node], self.down.__getitem__)
        return set(
            _search(
                [node],
                lambda n: [source for source in self.up[n] if source in downstream],
            )
        )

    def component_of(self, node):
        return set(_search([node], lambda n: self.up[n] + self.down[n]))

    def successor(self, node):
        return self.choice(node)[0]

    def path(self, node):
        """Map each node on the downstream path to the step at which it is first visited."""
        steps = {}
        while node not in steps:
            steps[node] = len(steps)
            node = self.successor(node)
        return steps

    def walk(self, node, steps):
        path = list(self.path(node))
        steps = max(steps or 0, 0)
        cycle_start = path.index(self.successor(path[-1]))
        return path[
            (
                steps
                if steps < len(path)
                else cycle_start + (steps - cycle_start) % (len(path) - cycle_start)
            )
        ]

    def rejoin(self, fork):
        """Return ``(rejoin_id, first_steps, second_steps, shorter_id)`` for a divergence's first two branches."""
        first, second = self.down[fork][:2]
        path_a = self.path(first)
        path_b = self.path(second)
        meet_id = min(
            path_a.keys() & path_b.keys(),
            key=lambda node: (path_a[node] + path_b[node], node),
            default=None,
        )
        if meet_id is None:
            return None, None, None, None
        return (
            meet_id,
            path_a[meet_id],
            path_b[meet_id],
            first if path_a[meet_id] <= path_b[meet_id] else second,
        )

    def winner(self, first, second):
        """Choose between any two nodes using the look-ahead rule."""
        path_a, path_b = (
            [self.walk(node, step) for step in range(4)] for node in (first, second)
        )
        for step in (1, 2, 3):
            if path_b[step] in path_a[:step] or path_a[step] in path_b[:step]:
                return first if path_b[step] in path_a[:step] else second
        return first

    def forks(self):
        return [node for node, targets in self.down.items() if len(targets) > 1]

    def choice(self, node):
        """Return the node's successor and the look-ahead step that selected it, if any."""
        try:
            return self._settle(node, ())
        except _CycleError:
            return self.down[node][0], None

    def _settle(self, node, stack):
        if node in stack:
            raise _CycleError
        if node not in self._settled:
            self._settled[node] = self._look_ahead(node, (*stack, node))
        return self._settled[node]

    def _look_ahead(self, node, stack):
        targets = self.down[node]
        if len(targets) < 2:
            return (targets or [node])[0], None
        path_a, path_b = [targets[0]], [targets[1]]
        for step in (1, 2, 3):
            next_a, next_b = (
                self._settle(path[-1], stack)[0] for path in (path_a, path_b)
            )
            if next_b in path_a or next_a in path_b:
                return targets[0 if next_b in path_a else 1], step
            path_a.append(next_a)
            path_b.append(next_b)
        return targets[0], None


def _search(start_nodes, get_neighbours, max_depth=None):
    depths = dict.fromkeys(start_nodes, 0)
    queue = list(depths)
    for node in queue:
        for neighbour in get_neighbours(node) if depths[node] != max_depth else ():
            if neighbour not in depths:
                depths[neighbour] = depths[node] + 1
                queue.append(neighbour)
    return depths
