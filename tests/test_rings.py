"""Connected components and the coupon rings built on them, against a plain graph search."""

from __future__ import annotations

import random
from emporia.operators.components import connected_components


def search(links):
    """Each node's smallest reachable node, found by walking the graph."""
    beside = {}
    for a, b in links:
        beside.setdefault(a, set()).add(b)
        beside.setdefault(b, set()).add(a)
    roots = {}
    for start in sorted(beside):
        waiting = [start]
        while waiting:
            node = waiting.pop()
            if node not in roots:
                roots[node] = start
                waiting.extend(beside[node])
    return roots


def test_components_equal_a_graph_search(spark):
    rng = random.Random(5)
    chain = [f"c{n:03d}" for n in range(200)]
    rng.shuffle(chain)
    links = [*zip(chain, chain[1:]), *((f"r{rng.randrange(400)}", f"r{rng.randrange(400)}") for _ in range(250)),
             *(("hub", f"spoke {n}") for n in range(3000)), ("alone", "alone"), ("é", "z"), ("hub", "spoke 7")]
    found = connected_components(spark.createDataFrame([*links, (None, "x"), ("c000", None)], "a string, b string"))
    rows = found.collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.root for r in rows} == search(links)
