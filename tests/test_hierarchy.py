"""Tests for traversing self-referencing tables, checked against a Python reference implementation."""

import random

import pytest

from quietmerge.operators.hierarchy import find_descendants, find_roots
from tests.support import assert_rows, make_df


@pytest.fixture
def parents() -> dict[int, int | None]:
    """Build a deep chain, a high-fan-out node, an orphan, and cycles whose tails have smaller keys."""
    rng = random.Random(5)
    chain = {1000: None} | {key: key - 1 for key in range(1001, 1070)}
    fan_out = dict.fromkeys(range(2000, 2300), 1040)
    cycle_keys = rng.sample(range(500, 537), 37)
    cycle = dict(zip(cycle_keys, cycle_keys[1:] + cycle_keys[:1]))
    tail = {key: key + 1 for key in range(20)} | {20: cycle_keys[0]}
    return chain | fan_out | cycle | tail | {30: 30, 29: 30, 40: 9999, 41: 40, 50: None}


def get_ancestor_path(parents: dict, key: int) -> list[int]:
    path = [key]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


def test_find_roots(split_hot_keys, parents):
    expected = []
    for key in parents:
        path = get_ancestor_path(parents, key)
        next_parent = parents[path[-1]]
        if next_parent in path:
            root = min(path[path.index(next_parent) :])
            kind = "cycle"
        else:
            root = path[-1]
            kind = "thread" if next_parent is None else "orphan"
        expected.append((key, root, path.index(root), kind))

    assert_rows(
        find_roots(make_df("id long, up long", *parents.items()), "id", "up"), *expected
    )


@pytest.mark.parametrize("marked", [{1003, 1050, 510, 7777}, {5}])
def test_find_descendants(parents, marked):
    expected = []
    for key in parents:
        matches = [
            (key, node, depth)
            for depth, node in enumerate(get_ancestor_path(parents, key))
            if node in marked
        ]
        expected += matches[:1]
    df = make_df("id long, up long", *parents.items())

    descendants_df = find_descendants(
        df, "id", "up", make_df("id long", *([key] for key in marked))
    )

    assert_rows(descendants_df, *expected)
