"""Check the Jaccard similarity join against a brute-force comparison of all pairs. All texts are synthetic."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from hearthmart.crosscheck import build_sql
from hearthmart.llm import divide_skip, jaccard_join, queries
from hearthmart.llm.jaccard_join import drop_near_duplicates, find_similarity_components
from hearthmart.llm.shingles import (
    SHINGLE_BITS,
    build_frequency_classes,
    hash_shingles,
    get_shingle_tokens,
)
from tests.llm.support import assert_clashing_columns_preserved, documents, random_text
from tests.support import assert_matches_sql, assert_same_rows, make_dataframe


def brute_force(rows, width, threshold):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return (
            {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
            if words
            else set()
        )

    sets = [get_shingles(text) for _, text in rows]
    components = [{n} for n in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= Fraction(str(threshold)) * len(
            sets[a] | sets[b]
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    component_ids = [
        min((rows[n][0] for n in component if rows[n][0] is not None), default=None)
        for component in components
    ]
    return [
        (row[0], len(shingles), component_id, degree)
        for row, shingles, component_id, degree in zip(
            rows, sets, component_ids, degrees
        )
    ]


def make_near_duplicates(seed):
    """Generate near-duplicates above and below any threshold, a chain of overlapping texts, boilerplate and very short texts."""
    rng, texts = random.Random(seed), []
    for base_seed, (num_words, num_copies) in enumerate(
        [(150, 120), (30, 25), (600, 10), (9, 12)]
    ):
        for _ in range(num_copies):
            words = random_text(base_seed, num_words).split()
            for _ in range(rng.randrange(num_words // 30 + 2)):
                position = rng.randrange(len(words))
                words[position : position + rng.randrange(3)] = rng.choice(
                    [[], [f"edit{rng.randrange(5)}"]]
                )
            texts.append(" ".join(words))
    texts += [
        " ".join(random_text(10, 400).split()[start : start + 100])
        for start in range(0, 300, 6)
    ]
    texts += [
        f"{random_text(11, 40)}\n{random_text(100 + n, n // 2)}" for n in range(60)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(1, 9))) for _ in range(40)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("page", [8, 256])
def test_divide_skip_returns_exactly_the_sets_meeting_min_overlap(monkeypatch, page):
    monkeypatch.setattr(divide_skip, "PAGE", page)
    rng = random.Random(page)
    sets = [
        {int(rng.paretovariate(0.6)) % 500 for _ in range(rng.randrange(1, 30))}
        for _ in range(600)
    ]
    index = divide_skip.InvertedIndex(
        np.concatenate([sorted(tokens) for tokens in sets]),
        np.array(list(map(len, sets))),
    )
    for query_id, tokens in enumerate(sets):
        min_overlap = rng.randint(1, len(tokens))
        actual = [
            hit
            for hits in index.search(query_id, min_overlap, query_id)
            for hit in zip(*hits)
        ]
        overlaps = [
            (candidate_id, tokens & sets[candidate_id])
            for candidate_id in range(query_id)
        ]
        assert actual == [
            (candidate_id, len(overlap), min(overlap))
            for candidate_id, overlap in overlaps
            if len(overlap) >= min_overlap
        ]


@pytest.mark.parametrize(
    "width, threshold, block_tokens", [(4, 0.85, 2**18), (5, 0.8, 2500), (1, 0.5, 4000)]
)
def test_components_and_links_match_brute_force(spark, width, threshold, block_tokens):
    rows = make_near_duplicates(width)
    result_df = find_similarity_components(
        documents(spark, rows), width, threshold, block_tokens
    )
    assert_same_rows(result_df, brute_force(rows, width, threshold))


@pytest.mark.parametrize("width, threshold, added", [(4, 0.85, 17), (5, 0.8, 25)])
def test_shingle_beyond_prefix_of_longer_text_distinguishes_near_duplicates(
    spark, width, threshold, added
):
    texts = []
    for seed in range(1, 81):
        base_text = random_text(seed, 98 + width)
        text, variant = (
            f"{base_text} {random_text(seed_offset + seed, 1)}"
            for seed_offset in (1000, 2000)
        )
        texts += [variant, text] if seed % 2 else [text, variant]
        texts += [f"{text} {random_text(3000 + seed, added)}"] * 2
    rows = list(enumerate(texts))
    result_df = find_similarity_components(
        make_dataframe(spark, "doc_id bigint, text string", rows).coalesce(1),
        width,
        threshold,
    )
    assert_same_rows(result_df, brute_force(rows, width, threshold))


LONG_TEXT = random_text(1, 300_000)
EDGE_CASE_ROWS = [
    (-5, None),
    (1, ""),
    (2, " \t\n\x0b\x0c\r"),
    (3, "One TWO"),
    (4, "one\x0btwo "),
    (5, "one\xa0two"),
    (6, "Été"),
    (7, "été"),
    (8, random_text(2, 20)),
    (9, f"{random_text(2, 20)} exactly at threshold"),
    (10, random_text(3, 19)),
    (11, f"{random_text(3, 19)} just below it"),
    (12, "a repeated row"),
    (12, "a repeated row"),
    (12, "another text under that id"),
    (None, "one two"),
    (None, "nobody else has this"),
    (13, LONG_TEXT),
    (14, f"{LONG_TEXT} {random_text(4, 1000)}"),
    (15, f"{LONG_TEXT[:100_000]} {random_text(5, 285_000)}"),
]


def test_handles_edge_cases(spark):
    result_df = find_similarity_components(documents(spark, EDGE_CASE_ROWS), 4, 0.85)
    expected = brute_force(EDGE_CASE_ROWS, 4, 0.85)
    assert {
        (9, 20, 8, 1),
        (11, 19, 11, 0),
        (None, 1, 3, 2),
        (None, 1, None, 0),
        (2, 0, 2, 0),
    } <= set(expected)
    assert_same_rows(result_df, expected)


def test_keeps_one_row_per_component(spark):
    deduplicated_df = drop_near_duplicates(
        documents(spark, EDGE_CASE_ROWS[:-3]), 4, 0.85
    )
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(n,) for n in (-5, 1, 2, 3, 5, 6, 7, 8, 10, 11, 12, 12, None)],
    )
    assert_clashing_columns_preserved(deduplicated_df)


def test_pages_from_same_template_avoid_pairwise_comparison(spark, monkeypatch):
    def count_and_assign_blocks(
        members_df, *args, assign_blocks=jaccard_join._dealt_to_blocks
    ):
        member_counts.append(members_df.count())
        return assign_blocks(members_df, *args)

    member_counts = []
    monkeypatch.setattr(jaccard_join, "_dealt_to_blocks", count_and_assign_blocks)
    text_sql = (
        f"concat('{random_text(1, 60)} ', if(id % 2 = 0, 'page ', 'item '), id) AS text"
    )
    result_df = find_similarity_components(
        spark.range(30_000).selectExpr("id AS doc_id", text_sql)
    )
    assert_same_rows(
        result_df.groupBy("component_id", "n_links").count(), [(0, 29_999, 30_000)]
    )
    # Allow two core sets, plus the rare page whose unique shingle hashes to a frequent one's bucket, each in one or two cells.
    assert member_counts[0] <= 6


def test_boilerplate_shingles_sort_last(spark):
    frequency_classes = build_frequency_classes(
        documents(
            spark,
            [(n, f"{random_text(0, 30)} {random_text(n, 30)}") for n in range(1, 60)],
        ),
        4,
    )
    tokens = get_shingle_tokens(
        f"{random_text(0, 30)} {random_text(1, 30)}".encode(),
        4,
        frequency_classes.value,
    )
    assert set(tokens[-27:] % 2**SHINGLE_BITS) == set(
        hash_shingles(random_text(0, 30).encode(), 4)
    )


def test_query_matches_reference_sql(spark, medium_data_dir):
    result_df = queries.jaccard_components(spark, medium_data_dir)
    assert_matches_sql(result_df, build_sql("jaccard_components"), medium_data_dir)
