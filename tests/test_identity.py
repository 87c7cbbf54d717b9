import random
from itertools import combinations, product

from feedmill import attributes as names
from feedmill.frames import create_local_df
from feedmill.operators.components import connected_components
from feedmill.operators.identity import build_address_networks, resolve_identities
from feedmill.operators.near_duplicates import find_similar_names
from tests.support import make_feed, rows

# All names, birth dates and addresses below are synthetic test data.


def edit_distance(left, right):
    previous = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        current = [row]
        for column, right_char in enumerate(right):
            substitution_cost = previous[column] + (left_char != right_char)
            current.append(
                min(substitution_cost, previous[column + 1] + 1, current[column] + 1)
            )
        previous = current
    return previous[-1]


def misspell(name, rng):
    for _ in range(rng.randrange(3)):
        index = rng.randrange(len(name) + 1)
        name = (
            name[:index]
            + rng.choice(["", "é", "😀"])
            + name[index + rng.randrange(2) :]
        )
    return name


def test_similar_names_match_brute_force_comparison(spark):
    rng = random.Random(3)
    short_names = [
        "".join(chars)
        for length in range(1, 7)
        for chars in product("a垊", repeat=length)
    ]
    blocks = {
        "short": short_names + short_names[:5],
        "usual": [misspell("skindris genvoumar", rng) for _ in range(90)],
        "long": [misspell("velvoth kiorvu " * 5, rng) for _ in range(20)],
        "alone": ["skindris genvoumar"],
    }
    records = [
        (f"{block}{n:03d}", block, name)
        for block in blocks
        for n, name in enumerate(blocks[block])
    ]
    expected = [
        (left[0], right[0], left[1], distance)
        for left, right in combinations(sorted(records), 2)
        if left[1] == right[1] and (distance := edit_distance(left[2], right[2])) <= 2
    ]
    actual_df = find_similar_names(
        create_local_df(spark, records, "key string, block string, name string")
    )
    assert rows(actual_df) == expected


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain_edges = [(node, node + 1) for node in range(999)]
    hub_edges = [(5000, node) for node in range(2000, 3000)]
    edges = [*chain_edges, *hub_edges, (7000, 7001), (7001, 7000), (9000, 9000)]
    components_df = connected_components(create_local_df(spark, edges, "a int, b int"))
    nodes_by_component = {}
    for node, component in components_df.collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(1000)),
        [*range(2000, 3000), 5000],
        [7000, 7001],
        [9000],
    ]


def test_connected_components_is_empty_without_edges(spark):
    assert connected_components(
        create_local_df(spark, [], "a string, b string")
    ).isEmpty()


def test_resolves_identity_across_surname_and_address_changes(spark, dictionary):
    def make_record(key, first_name, last_name, address, day="3"):
        birth_fields = {
            names.BIRTH_YEAR: "1980",
            names.BIRTH_MONTH: "2",
            names.BIRTH_DAY: day,
        }
        name_fields = {names.FIRST_NAME: first_name, names.LAST_NAME: last_name}
        return {"key": key, "address": address, **name_fields, **birth_fields}

    records = [
        make_record("c", "ÉNA", "Vos", "h1"),
        make_record("b", "éna", "Mar", "h1"),
        make_record("a", "Éna", "MAR", "h2"),
        make_record("no_accent", "Ena", "Mar", "h2"),
        make_record("surname_like_an_address", "Éna", "h1", "H1"),
        make_record("no_day_1", "Éna", "Mar", "h2", day=None),
        make_record("no_day_2", "Éna", "Mar", "h2", day=None),
    ]
    singletons = sorted((record["key"], record["key"], 1) for record in records[3:])
    identities_df = resolve_identities(
        make_feed(spark, records, dictionary), dictionary
    )
    assert rows(identities_df) == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        *singletons,
    ]


def test_address_networks_ignore_addresses_over_max_residents(spark):
    residences = [
        "a h1",
        "b h1",
        "b h1",
        "b h2",
        "c h2",
        "c h3",
        "a depot",
        "d depot",
        "e depot",
        "f ",
    ]
    feed = make_feed(
        spark,
        [
            dict(zip(["key", "address"], residence.split(" ")))
            for residence in residences
        ],
    )
    assert rows(build_address_networks(feed, max_residents=2)) == [
        *[(key, "a", 3, 3) for key in "abc"],
        *[(key, key, 1, 0) for key in "def"],
    ]
