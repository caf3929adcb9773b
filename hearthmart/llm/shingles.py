"""Represent texts as sorted sets of hashed word shingles, with the corpus's frequent shingles last.

A token is a shingle's 56-bit hash, with a few higher bits for its frequency class and a short-word score.
Numeric order therefore puts boilerplate last, preceded by sequences of short words that texts share by
chance, keeping both out of the prefixes that a similarity join indexes. The ordering is only an
optimisation: any order produces the same pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from xxhash import xxh3_64_intdigest

from hearthmart.operators.frames import aggregate

_HASH_BITS, _SHORTNESS_BITS = 56, 3
SHINGLE_BITS = _HASH_BITS + _SHORTNESS_BITS
# Shingles with at least this mean word length in bytes get a short-word score of 0.
_LONG_WORD_BYTES = 9
# Size in bytes of the frequency class table, independent of corpus size. The table is kept sparse.
CLASS_SLOTS = 2**24
FREQUENT_SHINGLES = 500_000
# Lossy counting: only shingles that recur within a chunk of the corpus are shuffled.
_SHINGLES_PER_CHUNK = 2**21
_MIN_RECURRENCES = 3


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values in a sorted, non-negative array."""
    return np.flatnonzero(sorted_values != np.concatenate(([-1], sorted_values[:-1])))


def hash_shingles(text: bytes | None, width: int) -> np.ndarray:
    """Return the distinct hashes of all `width`-word shingles. A text with fewer words forms a single shingle.

    Words are split on ASCII whitespace, and only A to Z are lowercased.
    """
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    shingles, shingle_lengths = hashes, word_lengths
    for offset in range(1, min(width, len(words))):
        shingles = shingles[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[offset:]
        shingle_lengths = shingle_lengths[:-1] + word_lengths[offset:]
    short_word_scores = np.minimum(
        np.maximum(_LONG_WORD_BYTES - shingle_lengths // width, 0),
        2**_SHORTNESS_BITS - 1,
    )
    sorted_shingles = np.sort(
        short_word_scores << _HASH_BITS | (shingles >> 64 - _HASH_BITS).view(np.int64)
    )
    return sorted_shingles[find_run_starts(sorted_shingles)]


def _count_recurring_shingles(chunk: list[np.ndarray]) -> pa.RecordBatch:
    shingles = np.concatenate(chunk)
    shingles.sort()
    lag = _MIN_RECURRENCES - 1
    recurring, counts = np.unique(
        shingles[lag:][shingles[lag:] == shingles[:-lag]], return_counts=True
    )
    return pa.record_batch({"shingle": recurring, "texts": counts + lag})


def build_frequency_classes(docs: DataFrame, width: int) -> Broadcast:
    """Broadcast a table of each frequent shingle's log document frequency in the corpus, indexed by hash slot."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, chunk_size = [], 0
        for text in (text for batch in batches for text in batch["text"]):
            chunk.append(hash_shingles(text.as_py(), width))
            # Each array has a memory overhead of about 20 shingles, even when empty.
            chunk_size += len(chunk[-1]) + 20
            if chunk_size >= _SHINGLES_PER_CHUNK:
                yield _count_recurring_shingles(chunk)
                chunk, chunk_size = [], 0
        if chunk:
            yield _count_recurring_shingles(chunk)

    counts_df = docs.selectExpr("binary(text) AS text").mapInArrow(
        count_shingles, "shingle bigint, texts bigint"
    )
    classes_df = aggregate(
        counts_df, ["shingle"], "tinyint(least(ceil(log(4, sum(texts))), 15)) AS class"
    )
    frequent = (
        classes_df.orderBy(desc("class"), "shingle").limit(FREQUENT_SHINGLES).toArrow()
    )
    classes = np.zeros(CLASS_SLOTS, np.int8)
    np.maximum.at(
        classes,
        frequent["shingle"].to_numpy() % CLASS_SLOTS,
        frequent["class"].to_numpy(),
    )
    return docs.sparkSession.sparkContext.broadcast(classes)


def get_shingle_tokens(
    text: bytes | None, width: int, classes: np.ndarray
) -> np.ndarray:
    """Return the text's distinct shingle tokens, rarest first."""
    shingles = hash_shingles(text, width)
    return np.sort(
        classes[shingles & (CLASS_SLOTS - 1)].astype(np.int64) << SHINGLE_BITS
        | shingles
    )
