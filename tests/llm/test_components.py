import random

from holdshort.cluster import create_local_df
from holdshort.llm.components import connected_components
from tests.helpers import assert_rows
from tests.llm.helpers import find_connected_components


def test_path_star_and_random_graphs_match_brute_force(spark):
    rng = random.Random(0)
    shuffled = rng.sample(range(100), 100)
    edges = [
        *zip(shuffled, shuffled[1:]),
        *((node, node + 1) for node in range(100, 164)),
        *((999, node) for node in range(200, 700)),
        *((rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(160)),
    ]
    degenerate_edges = [(None, 1), (5000, None), (5001, 5001), *edges[:5]]
    result = connected_components(
        create_local_df(spark, edges + degenerate_edges, "x long, y long")
    )
    assert_rows(
        result,
        [
            pair
            for pair in find_connected_components(edges).items()
            if pair[0] != pair[1]
        ],
    )
