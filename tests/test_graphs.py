"""Test connected components and near-duplicate name detection against brute-force implementations."""

import itertools
import random

import pytest

from feedlake.operators import components
from feedlake.operators.near_duplicates import find_one_edit_pairs


def brute_force_roots(memberships: list[tuple]) -> dict[str, str]:
    roots = {member: member for member, _ in memberships}
    edges = [
        (a, b)
        for (a, x), (b, y) in itertools.permutations(memberships, 2)
        if x == y is not None
    ]
    while updates := [(a, b) for a, b in edges if roots[b] < roots[a]]:
        roots |= {a: roots[b] for a, b in updates}
    return {member: root for member, root in roots.items() if member != root}


@pytest.mark.parametrize("edges_per_task", [components.EDGES_PER_TASK, 60])
def test_connected_components_handle_chains_hubs_and_isolated_nodes(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", edges_per_task)
    rng = random.Random(3)
    names = rng.sample([*map(str, range(400)), "", "é", "𠀀", "Ａ"], 404)
    chain = [
        (name, f"step {index + offset}")
        for index, name in enumerate(names[:150])
        for offset in (0, 1)
    ]
    hub = [(name, "hub") for name in names[150:280]]
    random_links = [
        (name, rng.choice([None, rng.choice(names[:60])])) for name in names[280:] * 2
    ]
    memberships = rng.sample(
        chain + hub + random_links, len(chain + hub + random_links)
    )

    memberships_df = spark.createDataFrame(
        memberships, "member string, link string"
    ).repartition(16)
    roots = components.find_member_components(
        memberships_df, "member", "link"
    ).collect()
    assert sorted(map(tuple, roots)) == sorted(brute_force_roots(memberships).items())


def test_find_one_edit_pairs_matches_brute_force(spark):
    rng, alphabet = random.Random(1), "ab 𠀀"
    texts = {"".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(300)}

    def generate_edits(text: str) -> set[str]:
        operations = itertools.product(range(len(text) + 1), (0, 1), ["", *alphabet])
        return {
            text[:pos] + inserted + text[pos + num_deleted :]
            for pos, num_deleted, inserted in operations
        }

    pairs = find_one_edit_pairs(
        spark.createDataFrame([(text,) for text in texts], "text string"), "text"
    ).collect()
    assert sorted((pair.a.text, pair.b.text) for pair in pairs) == sorted(
        (text, other)
        for text in texts
        for other in generate_edits(text) & texts
        if text < other
    )
