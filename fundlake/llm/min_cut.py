"""Minimum cuts of small sparse graphs, by blocking flows."""

from __future__ import annotations

from collections import deque


def cheapest_labels(gains: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Label nodes true or false at the least total cost.

    Labelling node ``i`` false costs ``gains[i]`` if that is positive; labelling
    it true costs ``-gains[i]`` if it is negative.  Each tie ``(i, j, cost)`` is
    paid where its ends differ.  The labels are the two sides of a minimum cut
    between a source (true) and a sink (false).
    """
    n = len(gains)
    if not any(gain > 0 for gain in gains):
        return [False] * n
    source, sink = n, n + 1
    ends: list[int] = []
    room: list[float] = []
    at: list[list[int]] = [[] for _ in range(n + 2)]

    def join(a: int, b: int, there: float, back: float) -> None:
        at[a].append(len(ends))
        at[b].append(len(ends) + 1)
        ends.extend((b, a))
        room.extend((there, back))

    for node, gain in enumerate(gains):
        if gain > 0:
            join(source, node, gain, 0.0)
        elif gain < 0:
            join(node, sink, -gain, 0.0)
    for a, b, cost in ties:
        join(a, b, cost, cost)

    while True:
        depth = [-1] * (n + 2)
        depth[source] = 0
        queue = deque([source])
        while queue:
            node = queue.popleft()
            for edge in at[node]:
                if room[edge] > 1e-9 and depth[ends[edge]] < 0:
                    depth[ends[edge]] = depth[node] + 1
                    queue.append(ends[edge])
        if depth[sink] < 0:
            return [level >= 0 for level in depth[:n]]
        following = [0] * (n + 2)
        path: list[int] = []
        node = source
        while True:
            if node == sink:
                flow = min(room[edge] for edge in path)
                for edge in path:
                    room[edge] -= flow
                    room[edge ^ 1] += flow
                # go on from the first edge that is now full
                full = next(i for i, edge in enumerate(path) if room[edge] <= 1e-9)
                node = ends[path[full] ^ 1]
                del path[full:]
                continue
            options = at[node]
            while following[node] < len(options):
                edge = options[following[node]]
                if room[edge] > 1e-9 and depth[ends[edge]] == depth[node] + 1:
                    break
                following[node] += 1
            if following[node] < len(options):
                path.append(options[following[node]])
                node = ends[path[-1]]
            elif path:
                node = ends[path.pop() ^ 1]
                following[node] += 1
            else:
                break
