"""Exact token counts for texts of any length, using overlap resynchronisation.

The tokenizer needs over 100 bytes of memory per character, so long texts are encoded in overlapping
chunks. Tokens near a chunk boundary may be wrong. However, words are split left to right and encoded
independently, so once two chunks start a word at the same offset, their subsequent tokens match. Chunks
are spliced at this synchronisation point; if the overlap contains none, it is widened.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.steps import with_struct_fields
from riskframe.llm.tasks import make_text_udf, sanitize_text
from riskframe.llm.tokenizer_files import (
    PieceCache,
    load_tokenizer,
    read_definition,
    split_pieces,
    supports_piecewise_encoding,
)

CHUNK_CHARACTERS = 16_384
OVERLAP_CHARACTERS = 64
_LOOKAHEAD_CHARACTERS = 4
_SLICE_BYTES = 8 * 1024 * 1024
_PIECES_PER_CALL = 2_000


class _Chunk(NamedTuple):
    """The tokens of ``text[start:end]``, with offsets relative to ``start``."""

    start: int
    end: int
    ids: list[int]
    offsets: list[tuple[int, int]]
    word_numbers: list[int]

    def words(self, low: int, high: int) -> Iterator[tuple[tuple, int]]:
        """Yield ``((start, end, *token_ids), first_token_index)`` for each word within ``text[low:high]``."""
        scan_start = max(bisect_left(self.offsets, (low - self.start,)), 1)
        for word_number, token_indices in groupby(
            range(scan_start, len(self.ids)), self.word_numbers.__getitem__
        ):
            first_index, *_ = token_indices = list(token_indices)
            word_start = self.offsets[first_index][0]
            word_end = self.offsets[token_indices[-1]][1]
            if self.start + word_end > high:
                return
            if (
                self.word_numbers[first_index - 1] != word_number
                and self.offsets[first_index - 1][1] <= word_start
            ):
                yield (
                    self.start + word_start,
                    self.start + word_end,
                    *self.ids[first_index : token_indices[-1] + 1],
                ), first_index


class TokenCounter:
    """Counts tokens exactly as the ``tokenizers`` library does for the full text, without adding special tokens."""

    def __init__(
        self,
        definition: str,
        chunk: int = CHUNK_CHARACTERS,
        overlap: int = OVERLAP_CHARACTERS,
    ) -> None:
        config = json.loads(definition)
        self._tokenizer = load_tokenizer(definition)
        self._chunk = chunk
        self._overlap = overlap
        max_added_token_length = max(
            (len(token["content"]) for token in config["added_tokens"]), default=0
        )
        self._edge = max_added_token_length + _LOOKAHEAD_CHARACTERS
        self._memo = (
            PieceCache(self._count_each, pa.int32(), _PIECES_PER_CALL)
            if supports_piecewise_encoding(config)
            else None
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        is_long = pc.utf8_length(texts).to_numpy() > self._chunk
        counts = np.zeros(len(texts), np.int64)
        counts[~is_long] = self._count_single_chunks(texts.filter(~is_long))
        counts[is_long] = [
            sum(map(len, self.spliced_ids(text.as_py())))
            for text in texts.filter(is_long)
        ]
        return pa.array(counts)

    def spliced_ids(self, text: str) -> Iterator[list[int]]:
        """Yield the token ids between sync points. In the worst case, a chunk grows to the end of a very long word."""
        left = self._encode(text, 0, self._chunk + self._overlap)
        start_index = 0
        split_offset = self._chunk
        overlap = self._overlap
        while left.end < len(text):
            right = self._encode(
                text,
                max(split_offset - overlap, left.start),
                split_offset + overlap + self._chunk,
            )
            sync_point = self._seam(left, right, start_index)
            if sync_point is None:
                overlap *= 2
                left = self._encode(text, left.start, split_offset + overlap)
            else:
                yield left.ids[start_index : sync_point[0]]
                left = right
                start_index = sync_point[1]
                overlap = self._overlap
                split_offset = left.end - overlap
        yield left.ids[start_index:]

    def _seam(
        self, left: _Chunk, right: _Chunk, start_index: int
    ) -> tuple[int, int] | None:
        """Find a word both chunks encode identically, away from their boundaries, and return its token index in each."""
        low = right.start + self._edge
        high = left.end - self._edge
        left_indices = {
            word: index for word, index in left.words(low, high) if index >= start_index
        }
        return next(
            (
                (left_indices[word], index)
                for word, index in right.words(low, high)
                if word in left_indices
            ),
            None,
        )

    def _encode(self, text: str, start: int, end: int) -> _Chunk:
        encoding = self._tokenizer.encode(text[start:end], add_special_tokens=False)
        return _Chunk(start, end, encoding.ids, encoding.offsets, encoding.word_ids)

    def _count_single_chunks(self, texts: pa.Array) -> np.ndarray | list[int]:
        """Count tokens in single-chunk texts. These need no offsets, so counts are cached per piece where supported."""
        if self._memo is None:
            return [self._count_each([text.as_py()])[0] for text in texts]
        pieces, piece_indices = split_pieces(texts)
        return piece_indices.sums(self._memo(pieces).to_numpy()[piece_indices.values])

    def _count_each(self, texts: list[str]) -> list[int]:
        return list(
            map(len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )


def count_tokens(
    docs: DataFrame,
    tokenizer_name: str,
    chunk: int = CHUNK_CHARACTERS,
    overlap: int = OVERLAP_CHARACTERS,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for the full ``text`` of each row.

    ``tokenizer_name`` is resolved by ``read_definition``; special token strings in a text count as their token.
    Null text is treated as empty. Rows are counted independently without a shuffle, so duplicates and empty input
    need no special handling. ``chunk`` and ``overlap``, in characters, limit memory use and never affect counts.
    """
    if chunk < 1 or overlap < 1:
        raise ValueError("chunk and overlap are at least one character")
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_definition(spark, tokenizer_name))
    count_udf = make_text_udf(
        spark,
        lambda texts: _get_token_counter(definition.value, chunk, overlap)(texts),
        "long",
        _SLICE_BYTES,
    )
    byte_count = F.octet_length(sanitize_text()).cast("long")
    return with_struct_fields(
        docs, F.struct(byte_count.alias("n_bytes"), count_udf("text").alias("n_tokens"))
    )


@lru_cache(maxsize=1)
def _get_token_counter(definition: str, chunk: int, overlap: int) -> TokenCounter:
    """Return one shared counter per Python worker so that its piece cache is reused across tasks."""
    return TokenCounter(definition, chunk, overlap)
