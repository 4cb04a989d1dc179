"""Connected components by search, for comparison."""

from __future__ import annotations


def least_reached(nodes: list, links: set) -> dict:
    near = {n: {n} for n in nodes}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    out: dict = {}
    for n in sorted(nodes):
        waiting = [] if n in out else [n]
        while waiting:
            m = waiting.pop()
            if m not in out:
                out[m] = n
                waiting += near[m]
    return out
