"""Tests for connected components and single-edit pairs against brute-force results. All names are synthetic."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

from lotledger.operators.graphs import connected_components
from lotledger.operators.spelling import find_single_edit_pairs
from lotledger.session import materialize
from tests.support.compare import to_multiset
from tests.support.frames import create_df


def reference_connected_components(edges):
    components = []
    for edge in edges:
        overlapping = [component for component in components if component & set(edge)]
        components = [
            component for component in components if component not in overlapping
        ] + [frozenset(edge).union(*overlapping)]
    return {component for component in components if len(component) > 1}


def test_connected_components_on_long_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [
        *pairwise(range(1500)),
        *((2000, leaf) for leaf in range(2001, 2400)),
        *((rng.randrange(-400, 0), rng.randrange(-400, 0)) for _ in range(220)),
        *[(5000, 5000), (5001, 5002), (5002, 5001), (5001, 5002)],
    ]
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        create_df(spark, edges, "node bigint, other bigint")
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, reference_connected_components(edges))
    )


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    shorter, longer = sorted([a, b], key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def test_finds_each_single_edit_pair_exactly_once(spark, cluster_like):
    rng = random.Random(4)
    long_text = "".join(rng.choices("abc ", k=3000))
    texts = {
        "".join(rng.choices("abéè👍👎\uffee", k=rng.randrange(1, 6)))
        for _ in range(400)
    }
    texts = sorted(
        texts
        | {
            long_text,
            long_text + "x",
            "x" + long_text[1:],
            long_text[:2000] + "xy" + long_text[2002:],
        }
    )
    pairs_df = find_single_edit_pairs(
        materialize(
            create_df(spark, list(enumerate(reversed(texts))), "id bigint, text string")
        )
    )
    assert to_multiset(pairs_df.select("a.text", "b.text")) == to_multiset(
        [pair for pair in combinations(texts, 2) if is_one_edit_apart(*pair)]
    )
