"""Exact token counts for arbitrarily long texts with byte-pair encoding (BPE) tokenizers.

Tokenizing takes many times the text's size in memory, so large texts are encoded in overlapping chunks.
Adjacent chunks are spliced at a token that both produce at the same offsets, away from the chunk boundaries:

- A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding of its own
  text (see Berglund and van der Merwe, 2023). Splicing at a shared token keeps every pair within one chunk.
- Tokenizers with pre-tokenization encode each word independently, so the shared token must also start a word.

If the chunks share no such token, as in a long run of one character, the overlap is widened until they do.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hearthmart.llm.rows import iter_batch_slices, unicode_texts

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 256
# Distance from a chunk boundary within which normalisation, lookahead or a split special token can affect tokenization.
_EDGE_CHARS = 32


class SentencePieceEncoder:
    """Encoder backed by a SentencePiece `.model` file."""

    def __init__(self, model_bytes: bytes):
        self._model = SentencePieceProcessor(model_proto=model_bytes)
        self.edge = _EDGE_CHARS

    def ids(self, text: str) -> list[int]:
        return self._model.encode(text)

    def ids_with_offsets(
        self, text: str
    ) -> tuple[list[int], list[tuple[int, int]], list[int]]:
        """Return token ids, character offsets and group ids. A group is one character's bytes and must not be split."""
        encoding = self._model.encode(text, out_type="offset_mapping")
        return (
            encoding["ids"],
            encoding["offsets"],
            [start for start, _ in encoding["offsets"]],
        )


class HuggingFaceEncoder:
    """Encoder backed by a Hugging Face tokenizers `.json` file."""

    def __init__(self, model_bytes: bytes):
        self._model = Tokenizer.from_buffer(model_bytes)
        self._model.no_truncation()
        self._model.no_padding()
        added_tokens = self._model.get_added_tokens_decoder().values()
        self.edge = max([_EDGE_CHARS, *(len(token.content) for token in added_tokens)])

    def ids(self, text: str) -> list[int]:
        return self._model.encode(text, add_special_tokens=False).ids

    def ids_with_offsets(
        self, text: str
    ) -> tuple[list[int], list[tuple[int, int]], list[int]]:
        """Return token ids, character offsets and group ids. A group is one word and must not be split."""
        encoding = self._model.encode(text, add_special_tokens=False)
        return encoding.ids, encoding.offsets, encoding.word_ids


Encoder = SentencePieceEncoder | HuggingFaceEncoder
ENCODERS = {".model": SentencePieceEncoder, ".json": HuggingFaceEncoder}


@dataclass
class _Chunk:
    """The tokens of `text[start:end]`. Only `ids[keep_from:keep_to]` go into the final encoding."""

    start: int
    end: int
    ids: np.ndarray
    offsets: np.ndarray
    may_splice: np.ndarray
    keep_from: int = 0
    keep_to: int | None = None

    def splice_points(self, start: int, end: int) -> dict[tuple[int, int, int], int]:
        """Map (start offset, end offset, id) to token index for each retained splice candidate in `text[start:end]`."""
        is_candidate = (
            self.may_splice
            & (self.offsets[:, 0] >= start)
            & (self.offsets[:, 1] <= end)
        )
        indices = self.keep_from + np.flatnonzero(is_candidate[self.keep_from :])
        tokens = np.column_stack([self.offsets[indices], self.ids[indices]]).tolist()
        return dict(zip(map(tuple, tokens), indices.tolist()))


def _encode_chunk(encoder: Encoder, text: str, start: int, end: int) -> _Chunk:
    ids, offsets, group_ids = encoder.ids_with_offsets(text[start:end])
    offsets = np.array(offsets, np.int32).reshape(-1, 2) + start
    is_interior = (offsets[:, 0] >= start + encoder.edge) & (
        offsets[:, 1] <= end - encoder.edge
    )
    return _Chunk(
        start,
        end,
        np.array(ids, np.int32),
        offsets,
        is_interior & (np.diff(group_ids, prepend=-1) != 0),
    )


def _splice_chunks(left: _Chunk, right: _Chunk) -> bool:
    """Splice `left` and `right` in place at their first shared token, and return whether one was found."""
    left_points, right_points = (
        chunk.splice_points(right.start, left.end) for chunk in (left, right)
    )
    token = min(left_points.keys() & right_points.keys(), default=None)
    if token:
        left.keep_to, right.keep_from = left_points[token], right_points[token]
    return token is not None


def encode(
    encoder: Encoder,
    text: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap: int = OVERLAP_CHARS,
) -> np.ndarray:
    """Encode `text` in chunks, returning the same token ids as encoding it in a single call."""
    if len(text) <= chunk_chars:
        return np.array(encoder.ids(text), np.int32)
    chunks = [_encode_chunk(encoder, text, 0, chunk_chars)]
    while (boundary := chunks[-1].end) < len(text):
        width = overlap
        while True:
            chunk = _encode_chunk(
                encoder,
                text,
                max(boundary - width, 0),
                boundary + max(chunk_chars - overlap, width),
            )
            while chunks and chunks[-1].start >= chunk.start:
                chunks.pop()
            if not chunks or _splice_chunks(chunks[-1], chunk):
                break
            width *= 4
        chunks.append(chunk)
    return np.concatenate(
        [chunk.ids[chunk.keep_from : chunk.keep_to] for chunk in chunks]
    )


def with_token_counts(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add `n_tokens`, the token count of the full `text` without BOS/EOS tokens, truncation or padding.

    `tokenizer_file` is read on the driver and shipped in the UDF closure. Rows are counted independently with no
    shuffle, so ids and duplicates have no effect. Null is treated as empty, and invalid UTF-8 bytes as U+FFFD.
    """
    path = Path(tokenizer_file)
    if path.suffix not in ENCODERS:
        raise ValueError(f"a tokenizer file ends in one of {', '.join(ENCODERS)}")
    if not 0 < overlap < chunk_chars:
        raise ValueError("the overlap must be positive and shorter than a chunk")
    encoder_cls = ENCODERS[path.suffix]
    model_bytes = path.read_bytes()

    @arrow_udf("bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_cls(model_bytes)
        for texts in map(unicode_texts, iter_batch_slices(batches)):
            yield pa.array(
                [len(encode(encoder, text, chunk_chars, overlap)) for text in texts],
                pa.int64(),
            )

    return docs.withColumn("n_tokens", count_tokens("text"))
