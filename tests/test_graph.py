"""Connected components on made-up graphs against a union-find."""

from strata.operators import graph

from .compare import rows_of
from .test_history import same


def union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return [(m, min(g), len(g)) for g in groups.values() if len(g) > 1 for m in g]


def test_components_of_chains_stars_and_kinds(spark):
    # Made-up memberships: a long chain linked through shared child ids, a hub
    # shared by many entities, the same child id under two kinds (separate
    # spaces), and a child listed twice under one entity.
    rows = [("power", c, c) for c in range(1, 40)] + [("power", c, c + 1) for c in range(1, 40)]
    rows += [("gadget", 500, e) for e in range(100, 130)]
    rows += [("gadget", 7, 1000), ("power", 7, 1001), ("power", 900, 2000), ("power", 900, 2000)]
    df = spark.createDataFrame(rows, "kind string, child_id bigint, entity_id bigint")
    comps = graph.component_sizes(graph.connected_components(graph.star_edges(df, ["kind", "child_id"], "entity_id")))
    pairs = {}
    for kind, child, ent in rows:
        pairs.setdefault((kind, child), set()).add(ent)
    links = [(min(s), x) for s in pairs.values() for x in s if x != min(s)]
    same(rows_of(comps.select("node", "component", "component_size")), union_find(links))


def test_long_chain_with_two_low_ends_settles(spark):
    # Node numbers fall towards both ends, so two roots compete for the chain.
    order = list(range(699, 0, -2)) + list(range(0, 700, 2))
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    labels = {r["node"]: r["component"] for r in graph.connected_components(edges).collect()}
    assert labels == dict.fromkeys(order, 0)
