"""Check spaced-seed matching against a brute-force search of every alignment. Benchmark items are synthetic."""

import random
import re

import pytest

from hearthmart.llm import decontamination
from hearthmart.llm.decontamination import SeedScheme, with_benchmark_overlaps
from hearthmart.sources.scratch import materialize
from tests.llm.support import (
    assert_clashing_columns_preserved,
    assert_no_python_udfs,
    documents,
    random_text,
)
from tests.support import assert_same_rows, make_dataframe


def brute_force(text, items):
    words = re.findall(r"\w+", text.lower())
    matched_ids = set()
    covered_positions = set()
    for item_id, item_words in (
        (item_id, re.findall(r"\w+", item_text.lower())) for item_id, item_text in items
    ):
        for offset in range(-len(item_words), len(words)):
            match_positions = [
                i
                for i, word in enumerate(item_words, offset)
                if 0 <= i < len(words) and words[i] == word
            ]
            for start in match_positions:
                window = [
                    position
                    for position in match_positions
                    if start <= position < start + 13
                ]
                if len(window) >= min(len(item_words), 11) and len(item_words) >= 7:
                    matched_ids.add(item_id)
                    covered_positions.update(window)
    return bool(matched_ids), sorted(matched_ids), len(covered_positions)


def find_overlaps(spark, rows, items):
    return with_benchmark_overlaps(
        documents(spark, rows),
        make_dataframe(spark, "item_id bigint, text string", items),
    )


@pytest.mark.parametrize(
    "crowded_passages",
    [decontamination.CROWDED_PASSAGES, 0],
    ids=["compared", "hashed"],
)
def test_overlaps_match_brute_force(spark, monkeypatch, crowded_passages):
    monkeypatch.setattr(decontamination, "CROWDED_PASSAGES", crowded_passages)
    rng = random.Random(1)
    items = [
        (n, random_text(n, size))
        for n, size in enumerate([6, 7, 9, 11, 12, 13, 14, 20, 40, 60])
    ]
    rows = []
    for doc_id in range(500):
        words = rng.choice(items)[1].split()[rng.choice([0, 0, 1, 4]) :]
        substitution_rate = rng.choice([0, 0.1, 0.2, 0.3])
        passage = " ".join(
            "swapped" if rng.random() < substitution_rate else word for word in words
        )
        rows.append(
            (
                doc_id,
                f"{random_text(100 + doc_id, rng.choice([0, 9]))} {passage.title()}, {random_text(99, doc_id % 3)}",
            )
        )
    expected = [(doc_id, *brute_force(text, items)) for doc_id, text in rows]
    assert 150 < sum(row[1] for row in expected) < 350
    result_df = find_overlaps(spark, rows, items)
    assert_same_rows(
        result_df.select("doc_id", "contaminated", "item_ids", "overlap_words"),
        expected,
    )


def test_phrase_shared_by_all_items_and_documents_avoids_pairwise_verification(spark):
    phrase = random_text(0, 9)
    items = [(n, f"{phrase} {random_text(n, 6)}") for n in range(1, 1500)]
    rows = [(n, f"{phrase} {random_text(5000 + n, 6)}") for n in range(1, 1500)] + [
        (0, items[41][1])
    ]
    result_df = find_overlaps(spark, rows, items).filter("contaminated")
    assert_same_rows(
        result_df.select("doc_id", "item_ids", "overlap_words"), [(0, [42], 15)]
    )


def test_lists_all_items_sharing_a_passage_regardless_of_count(spark):
    sizes = (decontamination.CROWDED_PASSAGES, decontamination.CROWDED_PASSAGES + 1)
    items = [
        (n, f"{random_text(size, 13)} {random_text(n, 9)}")
        for size in sizes
        for n in range(100 * size, 101 * size)
    ]
    items += [(n, f"{random_text(0, 40)} {random_text(n, 9)}") for n in (1, 2)]
    rows = [*((size, random_text(size, 13)) for size in sizes), (2, random_text(0, 13))]
    expected = [(doc_id, *brute_force(text, items)) for doc_id, text in rows]
    assert [len(row[2]) for row in expected] == [*sizes, 2]
    result_df = find_overlaps(spark, rows, items)
    assert_same_rows(
        result_df.select("doc_id", "contaminated", "item_ids", "overlap_words"),
        expected,
    )


def test_rejects_masks_that_could_miss_an_overlap():
    SeedScheme(masks=("####",))
    with pytest.raises(ValueError, match="would miss"):
        SeedScheme(masks=("#####",))


def test_handles_edge_cases_without_python_udfs(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: assert_no_python_udfs(df) or materialize(df),
    )
    item_text = random_text(1, 20)
    null_id_text = random_text(2, 20)
    items = [
        (7, item_text),
        (3, item_text),
        (3, item_text),
        (4, None),
        (5, ""),
        (None, null_id_text),
    ]
    cases = [
        (1, None, False, [], 0),
        (2, "", False, [], 0),
        (3, f"{random_text(3, 200_000)} {item_text}", True, [3], 20),
        (4, f"{item_text}\n" * 300, True, [3], 6000),
        (5, item_text, True, [3], 20),
        (5, item_text, True, [3], 20),
        (5, random_text(4, 20), False, [], 0),
        (None, null_id_text, True, [], 20),
        (None, " ".join(reversed(item_text.split())), False, [], 0),
    ]
    result_df = find_overlaps(spark, [case[:2] for case in cases], items)
    expected = [(doc_id, *expected_values) for doc_id, _, *expected_values in cases]
    assert_same_rows(
        result_df.select("doc_id", "contaminated", "item_ids", "overlap_words"),
        expected,
    )
    assert_clashing_columns_preserved(result_df)


def test_empty_benchmark_flags_no_documents(spark):
    assert_same_rows(
        find_overlaps(spark, [(1, random_text(1, 20))], []).select("contaminated"),
        [(False,)],
    )
