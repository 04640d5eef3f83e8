"""Small synthetic corpora and a reference connected-components implementation for tests."""

from __future__ import annotations

from collections.abc import Hashable, Iterable
from random import Random
from string import ascii_lowercase

from pyspark.sql import DataFrame

from tests.support import make_df


def words(count: int, seed: Hashable) -> list[str]:
    """Generate random words. Different seeds produce almost no words in common."""
    rng = Random(str(seed))
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(4, 8))) for _ in range(count)
    ]


def make_text(count: int, seed: Hashable) -> str:
    """Generate a single line of ``count`` random words."""
    return " ".join(words(count, seed))


def replace_words(text: str, n_edits: int, seed: Hashable) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text`` with random words."""
    tokens = text.split(" ")
    positions = Random(str(seed)).sample(range(len(tokens)), n_edits)
    for position, word in zip(positions, words(n_edits, ("edit", seed)), strict=True):
        tokens[position] = word
    return " ".join(tokens)


def make_corpus(texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with ``doc_id`` numbered from 0."""
    return make_df("doc_id long, text string", *enumerate(texts))


def by_id(rows: DataFrame, column_name: str) -> list:
    """Collect the values of a column, ordered by ``doc_id``."""
    return [
        row[column_name] for row in sorted(rows.select("doc_id", column_name).collect())
    ]


def smallest_reachable(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}
