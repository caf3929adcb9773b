"""Build a training mix from raw documents: toxicity filtering, deduplication, decontamination and source mixing.

Each stage takes a session, the previous stage's output, and the data directory from which it
reads `labels` or `benchmark`. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from hearthmart.llm.decontamination import with_benchmark_overlaps
from hearthmart.llm.jaccard_join import drop_near_duplicates
from hearthmart.llm.line_dedup import remove_repeated_lines
from hearthmart.llm.mixing import cycling_weights, mix
from hearthmart.llm.rows import set_default_arrow_batch_size, read_table
from hearthmart.llm.toxicity import train, with_toxicity
from hearthmart.sources.scratch import materialize


def _to_quarantine_records(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the full row in `original`, so output columns cannot overwrite its fields."""
    return docs.selectExpr("doc_id", "text", "struct(*) AS original")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows flagged by a classifier trained on `labels.toxic`.

    Null and empty texts are kept. If there are no labels, all rows are kept.
    """
    set_default_arrow_batch_size(spark)
    model = train(docs, read_table(spark, sf_dir, "labels"))
    return (
        with_toxicity(_to_quarantine_records(docs), model)
        .filter("predicted = 0")
        .select("original.*")
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove three-line spans that occurred earlier, and update `n_chars` for the modified documents.

    Documents left blank are dropped; those already null or empty are kept. Duplicate rows get the same result.
    """
    deduped = remove_repeated_lines(_to_quarantine_records(docs)).filter(
        r"removed_lines = 0 OR text RLIKE r'\S'"
    )
    n_chars = expr("if(removed_lines = 0, original.n_chars, length(text))")
    updated = (
        col("original").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return deduped.select(updated.alias("updated")).select("updated.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents are linked at a Jaccard similarity threshold of 0.8 over five-word shingles. Texts that are
    null or have no words are not clustered and are kept. Duplicate rows are reduced to one.
    """
    set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows that contain a passage from `benchmark`.

    Null and empty texts are kept. Duplicate rows get the same result.
    """
    flagged = with_benchmark_overlaps(
        _to_quarantine_records(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter("NOT contaminated").select("original.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to source weights that cycle through 1, 2 and 3 (null source last), upsampling at most 3x.

    Adds the columns from `mixing.mix`, replacing existing columns with the same names.
    """
    return mix(docs, cycling_weights(1, 2, 3), max_rate=3)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
