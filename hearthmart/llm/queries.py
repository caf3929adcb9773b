"""Queries that run the corpus operators on the tables in a data directory, using production parameters.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic),
`benchmark` (item_id, text), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding).
"""

import os

from pyspark.sql import DataFrame, SparkSession

from hearthmart.llm.decontamination import with_benchmark_overlaps
from hearthmart.llm.inner_products import find_top_inner_products
from hearthmart.llm.jaccard_join import find_similarity_components
from hearthmart.llm.licences import with_licences
from hearthmart.llm.line_dedup import remove_repeated_lines
from hearthmart.llm.mixing import WORD_COUNT, cycling_weights, with_copy_counts
from hearthmart.llm.rows import set_default_arrow_batch_size, read_table
from hearthmart.llm.token_counts import with_token_counts
from hearthmart.llm.toxicity import train, with_toxicity
from hearthmart.llm.wrappers import with_main_text

CONTEXT_TOKENS = 4096
HELD_OUT = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.85 on four-word shingles."""
    set_default_arrow_batch_size(spark)
    return find_similarity_components(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every 50th embedding, quantising values to steps of 1/256."""
    # Integers cannot represent NaN or infinity, so map those to null, which still excludes the vector.
    quantised_sql = "transform(embedding, x -> if(abs(x) < double('inf'), floor(256 * double(x)), NULL)) AS embedding"
    vectors_df = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", quantised_sql
    )
    return find_top_inner_products(
        vectors_df.filter("vec_id % 50 = 0"), vectors_df, k=5
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark passages, with the matching item ids and overlapping word count."""
    overlaps_df = with_benchmark_overlaps(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlaps_df.select("doc_id", "contaminated", "item_ids", "overlap_words")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document, with round-robin source weights 1, 2, 3 and upsampling capped at 3x."""
    mixed_df = with_copy_counts(
        read_table(spark, data_dir, "documents"), cycling_weights(1, 2, 3), max_rate=3
    )
    sizes_df = mixed_df.selectExpr(
        "doc_id", f"bigint({WORD_COUNT}) AS size", "source_size", "target", "copies"
    )
    return sizes_df.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag context overflows. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
    )
    return with_token_counts(
        read_table(spark, data_dir, "documents"), tokenizer_file
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the labels of the 20% `held_out` split."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs, read_table(spark, data_dir, "labels").filter(f"NOT {HELD_OUT}"))
    return with_toxicity(docs, model).selectExpr(
        "doc_id", f"{HELD_OUT} AS held_out", "score", "predicted"
    )


def licence_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, and the best match."""
    return with_licences(read_table(spark, data_dir, "documents")).select(
        "doc_id", "licence", "dice", "licences"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing its host's template boilerplate."""
    extracted_df = with_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any sequence of three or more lines that occurs earlier in the corpus."""
    deduplicated_df = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduplicated_df.select("doc_id", "text", "removed_lines", "removed_spans")
