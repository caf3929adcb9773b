"""Tests for line deduplication against a sequential, single-pass reference implementation."""

import random

import pytest

from hearthmart.llm.line_dedup import remove_repeated_lines
from tests.llm.support import assert_clashing_columns_preserved, documents
from tests.support import assert_same_rows


def brute_force(rows, width):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for indices in zip(*(non_blank_indices[offset:] for offset in range(width))):
            window = tuple(lines[i].strip() for i in indices)
            if window in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        ), len(removed_indices)


@pytest.mark.parametrize("width", [3, 2])
def test_deduplication_matches_brute_force(spark, width):
    rng = random.Random(width)
    lines = ["", " ", "a", "a\r", " b", "ab", "c", "é", *map(str, range(6))]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randrange(25))))
        for n in rng.sample(range(-99, 999), 300)
    ]
    deduped_df = remove_repeated_lines(documents(spark, rows), width)
    assert_same_rows(
        deduped_df.select("doc_id", "text", "removed_lines"), brute_force(rows, width)
    )


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {i}" for i in range(100_000))
    cases = [
        (None, "a\nb\nc", "", [(1, 3)]),
        (1, None, None, []),
        (2, "", "", []),
        (3, "a\nb\nc\nd", "a\nb\nc\nd", []),
        (3, "a\nb\nc\nd", "a\nb\nc\nd", []),
        (4, "x\na\nb\n\nc\nd\ny\nb\nc\nd\n", "x\ny\n", [(2, 6), (8, 10)]),
        (5, "a\nb", "a\nb", []),
        (6, "\n\n\n\n", "\n\n\n\n", []),
        (
            7,
            f"{long_text}\n{long_text}\nend",
            f"{long_text}\nend",
            [(100_001, 200_000)],
        ),
    ]
    deduped_df = remove_repeated_lines(documents(spark, [case[:2] for case in cases]))
    expected = [
        (
            doc_id,
            text,
            [{"first_line": first, "last_line": last} for first, last in spans],
        )
        for doc_id, _, text, spans in cases
    ]
    assert_same_rows(deduped_df.select("doc_id", "text", "removed_spans"), expected)
    assert_clashing_columns_preserved(deduped_df)
