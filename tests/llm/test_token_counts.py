"""Tests that chunked encoding matches the tokenizer's encoding of the full text."""

import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from hearthmart.llm import queries, token_counts
from hearthmart.llm.rows import read_table
from hearthmart.llm.token_counts import ENCODERS, encode, with_token_counts
from tests.llm.support import assert_clashing_columns_preserved, documents, random_text
from tests.support import assert_same_rows, collect_rows

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    " \t",
    "a",
    "ab",
    "the ",
    "7",
    "=",
    "-=",
    "'s",
    "é",
    "é",
    "漢字",
    "😀",
    "𠀀",
    "▁",
    "\0",
]
SPECIAL_TOKENS = ["<s>", "<|endoftext|>", "<|startoftext|>"]


def tokenizer_file(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


def load_encoder(name):
    return ENCODERS[Path(name).suffix](tokenizer_file(name).read_bytes())


@pytest.mark.parametrize(
    "name", [SENTENCEPIECE_MODEL, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_chunked_encoding_matches_full_text_encoding(name):
    encoder = load_encoder(name)
    rng = random.Random(1)
    for seed in range(250):
        fragments = [
            *EDGE_CASE_FRAGMENTS,
            *SPECIAL_TOKENS,
            random_text(seed, 3),
            random_text(seed, 1),
        ]
        parts = rng.choices(fragments, k=rng.randrange(1, 60))
        text = "".join(part * rng.choice([1, 1, 1, 2, 5, 41, 333]) for part in parts)
        chunk_chars = rng.randrange(100, 400)
        assert encode(
            encoder, text, chunk_chars, rng.randrange(1, 100)
        ).tolist() == encoder.ids(text), repr(text)


def test_overlaps_widen_only_where_alignment_fails(monkeypatch):
    encoder = load_encoder(SENTENCEPIECE_MODEL)
    encode_chunk = token_counts._encode_chunk
    chunk_sizes = []

    def encode_chunk_spy(encoder, text, start, end):
        chunk_sizes.append(min(end, len(text)) - start)
        return encode_chunk(encoder, text, start, end)

    monkeypatch.setattr(token_counts, "_encode_chunk", encode_chunk_spy)
    text = f"{random_text(1, 20_000)} {'a' * 5001} {random_text(2, 20_000)}"
    assert encode(encoder, text, 1000, 131).tolist() == encoder.ids(text)
    assert 1000 < max(chunk_sizes) < 20_000 and sum(chunk_sizes) < 1.4 * len(text)


def test_handles_edge_case_rows(spark):
    tokenizer = SentencePieceProcessor(
        model_file=str(tokenizer_file(SENTENCEPIECE_MODEL))
    )
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (3, " "),
        (None, "<s> a"),
        (4, random_text(1, 200_000)),
        (5, "=" * 300_001),
    ]
    counts_df = with_token_counts(
        documents(spark, rows), str(tokenizer_file(SENTENCEPIECE_MODEL))
    )
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens"),
        [(n, len(tokenizer.encode(text or ""))) for n, text in rows],
    )
    assert_clashing_columns_preserved(counts_df)
    # The invalid UTF-8 byte is synthetic test data.
    invalid_utf8_df = with_token_counts(
        spark.sql("SELECT string(X'61FF') AS text"),
        str(tokenizer_file(SENTENCEPIECE_MODEL)),
    )
    assert collect_rows(invalid_utf8_df, "n_tokens") == [(len(tokenizer.encode("a�")),)]


def test_token_counts_query_matches_tokenizer(spark, medium_data_dir):
    tokenizer = SentencePieceProcessor(
        model_file=str(tokenizer_file(SENTENCEPIECE_MODEL))
    )
    rows = collect_rows(
        read_table(spark, medium_data_dir, "documents"), "doc_id", "text"
    )
    counts = [
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in rows
    ]
    assert_same_rows(
        queries.token_counts(spark, medium_data_dir),
        [(*row, row[2] > 4096) for row in counts],
    )
