"""Tests for SimHash, bucketing, connected components and near-duplicate line removal."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quietmerge.llm import fuzzy_lines
from quietmerge.llm.components import connected_components
from quietmerge.llm.fuzzy_lines import drop_fuzzy_lines
from quietmerge.llm.shared_runs import find_shared_ngrams
from quietmerge.llm.simhash import bucket_masks, with_simhash
from tests.llm.corpora import (
    by_id,
    make_corpus,
    replace_words,
    make_text,
    smallest_reachable,
)
from tests.support import assert_rows, make_df

SPARK_SEED = 42

# The JVM does not JIT-compile methods with more bytecode than this.
HUGE_METHOD_BYTES = 8000


def simhash(line: str) -> int:
    weighted_hashes = [
        (xxh64_intdigest(word.encode(), SPARK_SEED), len(word))
        for word in set(line.split())
    ]
    bit_sums = [
        sum(
            weight if value >> bit & 1 else -weight for value, weight in weighted_hashes
        )
        for bit in range(64)
    ]
    return sum(1 << bit for bit, total in enumerate(bit_sums) if total > 0)


def is_fuzzy_match(left: list[str], right: list[str], words_per_edit: int = 5) -> bool:
    costs = list(range(len(right) + 1))
    for row, left_word in enumerate(left, 1):
        prev_costs, costs = costs, [row]
        for (diagonal, up), right_word in zip(pairwise(prev_costs), right, strict=True):
            costs.append(
                min(diagonal + (left_word != right_word), up + 1, costs[-1] + 1)
            )
    return words_per_edit * costs[-1] <= max(len(left), len(right))


def test_simhash_matches_reference_implementation():
    lines = [make_text(count, count) for count in (1, 2, 7, 100, 30_000)]
    lines += ["tied vote", "x" * 70_000]

    hashed_df = with_simhash(make_corpus(lines), F.split("text", " "), ["doc_id"])

    assert [value % 2**64 for value in by_id(hashed_df, "simhash")] == list(
        map(simhash, lines)
    )


def test_simhash_codegen_stays_below_jit_method_size_limit(capsys):
    lines_df = make_corpus(["some words"]).repartition("doc_id")
    hashed_df = with_simhash(
        lines_df, fuzzy_lines.tokenize_line(F.col("text")), ["doc_id"]
    )
    hashed_df.collect()

    hashed_df.explain("codegen")

    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 1000 < max(map(int, method_sizes)) < HUGE_METHOD_BYTES


@pytest.mark.parametrize(
    ("signatures", "tables"), [(0, 4), (10**6, 10), (10**9, 35), (10**12, 84)]
)
def test_signatures_within_hamming_distance_share_a_bucket_at_every_scale(
    signatures, tables
):
    masks = bucket_masks(3, signatures)

    assert len(masks) == tables
    for flipped_bits in combinations([1 << bit for bit in range(64)], 3):
        assert any(not mask & sum(flipped_bits) for mask in masks)


def test_connected_components_on_chains_stars_and_random_edges():
    rng = Random(3)
    edges = [*pairwise(rng.sample(range(100), 100)), *pairwise(range(100, 200)), (7, 7)]
    edges += [(999, leaf) for leaf in range(-50, 0)] * 2
    edges += [tuple(rng.choices(range(200, 400), k=2)) for _ in range(120)]
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)

    components = connected_components(make_df("a long, b long", *edges))

    assert_rows(components, *(pair for pair in expected.items() if pair[0] != pair[1]))


def test_drops_near_duplicates_but_keeps_reordered_and_wordless_lines():
    texts = [
        "Sign up, now!\n}\n\nred green blue",
        "}\nSIGN  UP now\n\nblue green red\nend\nEnd.",
    ]

    assert_rows(
        drop_fuzzy_lines(make_corpus(texts)),
        (0, texts[0], 4, 0),
        (1, "}\n\nblue green red\nend", 6, 2),
    )


@pytest.mark.parametrize("max_distance", [3, 6])
def test_simhash_clusters_match_brute_force(monkeypatch, max_distance):
    monkeypatch.setattr(fuzzy_lines, "SLICE_LINES", 16)
    rng = Random(4)
    lines = [make_text(40, index) for index in range(10)]
    lines += [replace_words(lines[0], 1, index) for index in range(150)]
    for index in range(200):
        lines.append(
            replace_words(rng.choice(lines[1:10] + lines[160:]), 1, ("drift", index))
        )
    lines += [lines[5]] * 40
    rng.shuffle(lines)
    signatures = list(map(simhash, lines))
    edges = [
        (i, j)
        for i, j in combinations(range(len(lines)), 2)
        if (signatures[i] ^ signatures[j]).bit_count() <= max_distance
        and is_fuzzy_match(lines[i].split(), lines[j].split())
    ]
    representatives = set(smallest_reachable(range(len(lines)), edges).values())
    doc_ranges = [range(start, start + 4) for start in range(0, len(lines), 4)]

    docs = make_corpus(
        "\n".join(lines[index] for index in doc_range) for doc_range in doc_ranges
    )

    assert 10 < len(representatives) < len(set(lines))
    assert by_id(drop_fuzzy_lines(docs, max_distance=max_distance), "text") == [
        "\n".join(lines[index] for index in doc_range if index in representatives)
        for doc_range in doc_ranges
    ]


@pytest.mark.parametrize("words_per_edit", [5, 2])
def test_clusters_depend_only_on_edit_similarity(monkeypatch, words_per_edit):
    monkeypatch.setattr(fuzzy_lines, "SLICE_LINES", 16)
    rng = Random(5)
    lines = []
    for index, length in enumerate([*range(1, 31), *range(1, 31), 57]):
        vocabulary = make_text(rng.choice([3, 200]), index % 4).split()
        lines.append(original := rng.choices(vocabulary, k=length))
        # Evenly spaced substitutions, insertions and deletions leave the fewest n-grams intact.
        for n_deleted, n_inserted in [(1, 1), (0, 1), (1, 0)]:
            variant = list(original)
            step = words_per_edit - 1 + n_deleted
            for position in reversed(range(rng.randrange(step), length, step)):
                variant[position : position + n_deleted] = make_text(
                    n_inserted, rng.random()
                ).split()
            lines.append(variant or original)
    rng.shuffle(lines)
    pairs = combinations(range(len(lines)), 2)
    edges = [
        pair
        for pair in pairs
        if is_fuzzy_match(lines[pair[0]], lines[pair[1]], words_per_edit)
    ]
    representatives = set(smallest_reachable(range(len(lines)), edges).values())

    result = drop_fuzzy_lines(
        make_corpus(map(" ".join, lines)), min_similarity=1 - 1 / words_per_edit
    )

    assert 10 < len(representatives) < len(set(map(tuple, lines)))
    assert by_id(result, "n_removed_lines") == [
        index not in representatives for index in range(len(lines))
    ]


@pytest.fixture
def edit_checks(monkeypatch) -> list[int]:
    """Record how many line pairs reach the edit distance check in each search."""
    counts = []
    original_links = fuzzy_lines._BucketMatcher._links

    def links_spy(matcher, probes, members):
        with monkeypatch.context() as patch:
            patch.setattr(fuzzy_lines, "allowed_edits", lambda n_words, _: n_words)
            counts.append(original_links(matcher, probes, members).count())
        return original_links(matcher, probes, members)

    monkeypatch.setattr(fuzzy_lines._BucketMatcher, "_links", links_spy)
    return counts


def test_lines_sharing_only_a_phrase_or_repeated_words_are_not_compared(edit_checks):
    phrase = "extraordinarily longwinded customary salutation"
    lines = [
        f"{make_text(200, index)} {phrase} {make_text(200, -index)}"
        for index in range(1, 41)
    ]
    # Synthetic junk lines in which every word is repeated twenty times.
    base_lines = [
        f"extraordinarily salutation {make_text(4, ('stutter', index))}"
        for index in range(40)
    ]
    lines += [
        " ".join(word for word in line.split() for _ in range(20))
        for line in base_lines
    ]

    result = drop_fuzzy_lines(
        make_corpus([*lines, replace_words(lines[0], 80, "copy")])
    )

    assert by_id(result, "n_removed_lines") == [0] * len(lines) + [1]
    assert sum(edit_checks) < len(lines)


def test_large_cluster_of_variants_is_connected_through_original_line(
    edit_checks, split_hot_keys
):
    original = make_text(9, "crowd")
    lines = [
        *(replace_words(original, 1, index) for index in range(400)),
        original,
        make_text(9, "other"),
    ]

    result = drop_fuzzy_lines(make_corpus(lines))

    assert by_id(result, "n_removed_lines") == [0] + [1] * 400 + [0]
    assert sum(edit_checks) < 2 * len(lines)


def test_clusters_match_brute_force_for_lines_sharing_a_passage():
    passage = make_text(30, "passage")
    lines = [
        [
            *make_text(index % 7, index).split(),
            *replace_words(passage, index % 3, index).split(),
        ]
        + make_text(index % 11, ("after", index % 22)).split()
        for index in range(70)
    ]
    pairs = combinations(range(len(lines)), 2)
    edges = [(i, j) for i, j in pairs if is_fuzzy_match(lines[i], lines[j])]
    representatives = set(smallest_reachable(range(len(lines)), edges).values())

    result = drop_fuzzy_lines(make_corpus(map(" ".join, lines)))

    assert 1 < len(representatives) < len(lines)
    assert by_id(result, "n_removed_lines") == [
        index not in representatives for index in range(len(lines))
    ]


def test_ngrams_are_not_shuffled_as_individual_rows(spark, monkeypatch, capsys):
    original_write = DataFrameWriter.parquet
    original_conf = spark.conf.getAll

    def explain_and_write(writer, *args, **options):
        writer._df.collect()
        writer._df.explain("formatted")
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    n_lines, n_words = 40, 300
    lines = [make_text(n_words, index) for index in range(n_lines)]

    result = drop_fuzzy_lines(make_corpus([*lines, replace_words(lines[0], 5, "copy")]))

    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert by_id(result, "n_removed_lines") == [0] * n_lines + [1]
    assert n_lines < max(map(float, shuffle_row_counts)) < n_lines * n_words / 10
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("width", [1, 4])
def test_shared_ngrams_match_reference_counts(split_hot_keys, width):
    rng, padding = Random(6), [0] * (width - 1)
    texts = [rng.choices(range(1, size), k=size % 23 + 1) for size in range(3, 900, 3)]
    texts += [[7] * 2000, texts[-1], [10**6]]
    lines = {(index % 5 << 33) + index // 5: words for index, words in enumerate(texts)}
    ngrams = {
        line_id: list(
            zip(*((padding + words + padding)[offset:] for offset in range(width)))
        )
        for line_id, words in lines.items()
    }
    counts = Counter(ngram for line_ngrams in ngrams.values() for ngram in line_ngrams)
    expected = {
        line_id: sorted(counts[ngram] for ngram in ngrams[line_id] if counts[ngram] > 1)
        for line_id in ngrams
    }
    rows = ((line_id, words, len(words)) for line_id, words in lines.items())
    lines_df = make_df("line_id long, words array<int>, n_words int", *rows)

    actual = {
        row.line_id: row.runs
        for row in find_shared_ngrams(lines_df, width, F.lit(1)).collect()
    }
    high_overlap_df = find_shared_ngrams(lines_df, width, F.lit(3)).select("line_id")

    id_counts = Counter(
        ngram_id for ngram_ids in actual.values() for ngram_id in ngram_ids
    )
    assert all(ngram_ids == sorted(ngram_ids) for ngram_ids in actual.values())
    assert {
        line_id: sorted(map(id_counts.get, actual.get(line_id, [])))
        for line_id in lines
    } == expected
    assert_rows(
        high_overlap_df,
        *((line_id,) for line_id in lines if len(expected[line_id]) >= 3),
    )


def test_lines_sharing_a_passage_are_assigned_to_few_buckets(monkeypatch):
    counts = []
    original_groups = fuzzy_lines._BucketMatcher.groups

    def groups_spy(matcher):
        counts.append(matcher.members.count())
        return original_groups(matcher)

    monkeypatch.setattr(fuzzy_lines._BucketMatcher, "groups", groups_spy)
    lines = [
        f"{make_text(60, 'passage')} {make_text(40 + 5 * index, index)}"
        for index in range(20)
    ]

    result = drop_fuzzy_lines(make_corpus([*lines, replace_words(lines[0], 3, "copy")]))

    assert by_id(result, "n_removed_lines") == [0] * len(lines) + [1]
    assert len(lines) <= sum(counts) < 3 * len(lines)


def test_edit_distance_is_exact_for_shifted_and_aligned_lines():
    lines = []
    for n_edits in (16, 17):
        shifted, aligned = (
            [f"{prefix}{n_edits}x{index}" for index in range(80)] for prefix in "sa"
        )
        lines += [shifted, shifted[8:] + ["new"] * (n_edits - 8)]
        lines += [aligned, aligned[:-n_edits] + ["new"] * n_edits]

    result = drop_fuzzy_lines(make_corpus(map(" ".join, lines)))

    assert by_id(result, "n_removed_lines") == [0, 1, 0, 1, 0, 0, 0, 0]


def test_tokenizer_extracts_sequences_of_letters_marks_and_digits():
    # Synthetic lines with irregular whitespace and mixed scripts.
    texts = [
        "",
        "  ",
        " A  b ,c.\td\r",
        "İß é\u0301\xa0x²_3 😀𐐀你好、Σ",
        "é1 a" * 30_000,
    ]
    expected_words = F.regexp_extract_all(
        F.lower("text"), F.lit(f"{fuzzy_lines.LETTER}+"), 0
    )

    df = make_corpus(texts).withColumn(
        "words", fuzzy_lines.tokenize_line(F.col("text"))
    )

    assert by_id(df, "words") == by_id(df.withColumn("words", expected_words), "words")


@pytest.fixture
def listed_pairs(monkeypatch) -> list[int]:
    """Record how many candidate line pairs each search shuffles to join them with their words."""
    counts = []
    original_links = fuzzy_lines._BucketMatcher._links

    def links_spy(matcher, probes, members):
        with monkeypatch.context() as patch:
            patch.setattr(fuzzy_lines, "_are_similar", lambda *_: F.lit(True))
            counts.append(original_links(matcher, probes, members).count())
        return original_links(matcher, probes, members)

    monkeypatch.setattr(fuzzy_lines._BucketMatcher, "_links", links_spy)
    return counts


def make_lines_with_shared_suffix(
    prefix_lengths: list[int], n_shared: int
) -> list[str]:
    """Build lines with unique prefixes of the given word counts and an ``n_shared``-word suffix."""
    suffix = [f"shared{position}" for position in range(n_shared)]
    prefixes = (
        [f"own{index}x{position}" for position in range(length)]
        for index, length in enumerate(prefix_lengths)
    )
    return [" ".join(prefix + suffix) for prefix in prefixes]


def test_lines_just_below_similarity_threshold_are_not_candidate_pairs(listed_pairs):
    # Ten edits are allowed, so only the last forty lines match each other.
    lines = make_lines_with_shared_suffix([11] * 300 + [10] * 40, 40)

    result = drop_fuzzy_lines(make_corpus(lines))

    assert by_id(result, "n_removed_lines") == [0] * 301 + [1] * 39
    assert sum(listed_pairs) < 5 * len(lines)


def test_cluster_missed_by_initial_leaders_avoids_all_pairs_comparison(listed_pairs):
    lines = make_lines_with_shared_suffix([30] * 4300 + [5] * 400 + [0], 20)
    singletons = lines[:4300]
    cluster = lines[4300:-1]
    suffix = lines[-1]
    # These lines contain only common n-grams, so they are chosen as leaders but match nothing.
    singletons += [" ".join([suffix] * n_repeats) for n_repeats in (2, 3)]

    result = drop_fuzzy_lines(make_corpus([*singletons, *cluster]))

    assert by_id(result, "n_removed_lines") == [0] * (len(singletons) + 1) + [1] * (
        len(cluster) - 1
    )
    assert sum(listed_pairs) < 40 * len(cluster)


def test_lines_exceeding_inline_word_limit_are_still_matched(monkeypatch):
    monkeypatch.setattr(fuzzy_lines, "CARRIED_WORDS", 24)
    monkeypatch.setattr(fuzzy_lines, "MANY_STRAYS", 8)
    monkeypatch.setattr(fuzzy_lines, "DRAW_GROWTH", 4)
    rng = Random(7)
    suffix = [f"shared{position}" for position in range(16)]
    vocabulary = [f"word{index}" for index in range(12)]
    lines = [rng.choices(vocabulary, k=rng.randint(6, 10)) + suffix for _ in range(120)]
    pairs = combinations(range(len(lines)), 2)
    edges = [(i, j) for i, j in pairs if is_fuzzy_match(lines[i], lines[j])]
    representatives = set(smallest_reachable(range(len(lines)), edges).values())

    result = drop_fuzzy_lines(make_corpus(map(" ".join, lines)))

    assert 10 < len(representatives) < len(lines) - 10
    assert by_id(result, "n_removed_lines") == [
        index not in representatives for index in range(len(lines))
    ]
