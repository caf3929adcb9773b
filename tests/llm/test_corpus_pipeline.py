"""Check that each case injected into a small corpus is removed by the expected stage. Texts and insults are synthetic."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from hearthmart.catalog import collect_queries
from hearthmart.llm import queries
from hearthmart.llm.rows import read_table
from hearthmart.llm.warc import derive_records
from hearthmart.session import run_concurrently
from hearthmart.sources.scratch import materialize
from tests.llm.support import assert_clashing_columns_preserved, documents, random_text
from tests.support import assert_same_rows, make_dataframe, collect_rows


@pytest.fixture(scope="module")
def empty_corpus_dir(spark, small_data_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for table_name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        read_table(spark, small_data_dir, table_name).limit(0).write.parquet(
            f"{corpus_dir}/{table_name}.parquet"
        )
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_cases(spark, tmp_path):
    footer = "\n".join(random_text(900 + n, 20) for n in range(3))
    benchmark_text = random_text(910, 30)
    clean = [(n, random_text(n, 60)) for n in range(100)] + [
        (100, f"{random_text(100, 60)}\n{footer}"),
        (101, None),
        (102, ""),
    ]
    clean += [(None, random_text(103, 60)), (104, random_text(104, 100_000))]
    toxic = [
        (n, f"{random_text(n, 20)} blockhead. {random_text(-n, 20)} numbskull.")
        for n in range(200, 220)
    ]
    near_duplicates = [
        clean[0],
        (300, random_text(1, 60).upper()),
        (301, random_text(2, 60) + " more"),
    ]
    contaminated = [(400, f"{random_text(400, 60)} {benchmark_text}")]
    rows = (
        clean
        + toxic
        + near_duplicates
        + contaminated
        + [(500, f"{random_text(500, 60)}\n{footer}"), (501, footer)]
    )
    labels = [(n, 0) for n in range(100)] + [(n, 1) for n in range(200, 215)]
    make_dataframe(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    make_dataframe(
        spark, "item_id bigint, text string", [(1, benchmark_text)]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    input_df = docs_df = documents(spark, rows).withColumn(
        "n_chars", length("text").cast("bigint")
    )

    trimmed = [(500, random_text(500, 60))]
    expected_by_stage = [
        [row for row in rows if row not in toxic],
        clean + trimmed + near_duplicates + contaminated,
        clean + trimmed + contaminated,
    ]
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES,
        [*expected_by_stage, clean + trimmed, clean + trimmed],
        strict=True,
    ):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes[: len(input_df.columns)] == input_df.dtypes
        assert (
            docs_df.columns == input_df.columns or stage is corpus_pipeline.mix_sources
        )
        expected_with_lengths = [
            (doc_id, text, None if text is None else len(text))
            for doc_id, text in expected
        ]
        assert_same_rows(
            docs_df.select("doc_id", "text", "n_chars"), expected_with_lengths
        )
    assert_clashing_columns_preserved(docs_df)


def test_pipeline_returns_mix_of_distinct_documents(spark, small_data_dir):
    mixed_rows = collect_rows(
        corpus_pipeline.run(spark, small_data_dir), "text", "copy_no"
    )
    assert len(mixed_rows) == len(set(mixed_rows)) > 100 and {
        copy_no for _, copy_no in mixed_rows
    } <= {1, 2, 3}


def test_empty_tables_produce_empty_results(spark, empty_corpus_dir):
    all_queries = [corpus_pipeline.run, *collect_queries(queries).values()]
    assert not any(
        run_concurrently(
            spark, lambda query: query(spark, empty_corpus_dir).collect(), all_queries
        )
    )
    assert derive_records(make_dataframe(spark, "record binary", [])).collect() == []
