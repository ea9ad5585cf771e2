import random

from dispatchlake.operators.components import connected_components


def components(spark, links):
    df = spark.createDataFrame(links, "src long, dst long")
    rows = connected_components(df).collect()
    found = {r.node: r.component for r in rows}
    assert len(found) == len(rows)
    return found


def test_a_chain_of_a_thousand_ids_is_one_component(spark):
    order = [1, *range(1000, 1, -1)]
    assert components(spark, list(zip(order, order[1:]))) == dict.fromkeys(range(1, 1001), 1)


def test_random_links_equal_a_union_find(spark):
    rng = random.Random(4)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(None, 1), (7, None), (5, 5)]
    parent = {i: i for i in range(300)}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    linked = {i for a, b in links if a is not None and b is not None and a != b for i in (a, b)}
    for a, b in links:
        if a is not None and b is not None:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    assert components(spark, links) == {i: root(i) for i in linked}


def test_no_links_give_no_components(spark):
    assert components(spark, []) == {}
