import math
from collections import Counter

import pytest

from hearthmart.crosscheck import build_sql
from hearthmart.llm import queries
from hearthmart.llm.mixing import cycling_weights, mix, named_weights, with_copy_counts
from tests.llm.support import assert_clashing_columns_preserved, documents
from tests.support import assert_matches_sql, assert_same_rows, collect_rows


def make_corpus(**counts):
    sources = Counter(counts).elements()
    return [
        (doc_id, "word " * (5 + doc_id % 2 * 10), source)
        for doc_id, source in enumerate(sources)
    ]


def test_excess_budget_is_redistributed_until_no_source_exceeds_cap(spark):
    """By weight alone, c would get 50,000 words. Redistributing its excess pushes b over its cap as well."""
    mixed_df = with_copy_counts(
        documents(spark, make_corpus(a=8300, b=1500, c=200)), cycling_weights(1, 2, 3)
    )
    rows = collect_rows(mixed_df, "source", "target", "rate", "copies", "text")
    targets = {source: target for source, target, *_ in rows}
    assert targets == pytest.approx({"a": 49_000, "b": 45_000, "c": 6000})
    sampled_word_counts = Counter()
    for source, _, rate, copies, text in rows:
        assert math.floor(rate) <= copies <= math.ceil(rate) <= 3
        sampled_word_counts[source] += copies * len(text.split())
    assert sampled_word_counts == pytest.approx(targets, rel=0.03)


def test_mix_matches_copy_counts_regardless_of_partitioning(spark):
    docs_df = documents(spark, make_corpus(a=300, b=100, unwanted=100))
    weights = named_weights({"a": 1, "b": 1})
    copies = collect_rows(with_copy_counts(docs_df, weights), "doc_id", "copies")
    mixed_df = mix(docs_df.repartition(7, "source"), weights)
    expected = [(doc_id, i + 1) for doc_id, count in copies for i in range(count)]
    assert_same_rows(mixed_df.select("doc_id", "copy_no"), expected)
    assert {count for _, count in copies} == {0, 1, 2, 3} and max(expected)[0] < 400
    assert_clashing_columns_preserved(mixed_df)
    assert sorted(
        collect_rows(with_copy_counts(docs_df, weights, seed=1), "doc_id", "copies")
    ) != sorted(copies)


def test_budget_above_total_capacity_caps_every_source_at_max_rate(spark):
    mixed_df = with_copy_counts(
        documents(spark, make_corpus(a=2, b=2)),
        cycling_weights(1, 9),
        budget=50,
        max_rate=2,
        size="doc_id",
    )
    assert_same_rows(
        mixed_df.select("source", "target", "copies").distinct(),
        [("a", 2.0, 2), ("b", 10.0, 2)],
    )


def test_handles_edge_case_rows(spark, tmp_path):
    rows = [
        (1, None, "Z"),
        (2, "", "Z"),
        (3, "a\x0bb\xa0c", ""),
        (3, "a\x0bb\xa0c", ""),
        (None, "one", None),
    ]
    rows += [
        (4, "w " * 1_000_000, "ｚ"),
        (5, None, None),
        (6, "w " * 100_000, "\U0001f3e0"),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    mixed_df = queries.source_mix(spark, str(tmp_path))
    assert_matches_sql(
        mixed_df.drop("taken", "copies"), build_sql("source_word_targets"), tmp_path
    )
    expected = [(1, 0), (2, 0), (3, 6), (3, 6), (None, 3), (5, 0)]
    assert_same_rows(mixed_df.filter("size < 100").select("doc_id", "taken"), expected)


def test_source_mix_targets_match_reference_sql(spark, medium_data_dir):
    mixed_df = queries.source_mix(spark, medium_data_dir).drop("taken", "copies")
    assert_matches_sql(mixed_df, build_sql("source_word_targets"), medium_data_dir)
