"""Helpers for loading tokenizer definitions on executors and splitting text into independently encodable pieces."""

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from riskframe.llm.ragged import Ragged, binary_array, string_bytes
from riskframe.sources.files import read_document

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
_MEMO_BYTES = 24 * 1024 * 1024

# Tokenizer pipeline steps that never use context across a piece boundary (a visible character followed by whitespace).
_WORDS_WITHOUT_SPACE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORDS_WITHOUT_SPACE},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
]
_BYTE_MAPPING = {"type": "ByteLevel", "add_prefix_space": False}


def read_definition(spark: SparkSession, name: str, folder: str | None = None) -> str:
    """Read a ``tokenizers`` JSON file from a local path, a URI, or a name in ``folder`` (default: $TOKENIZER_DIR)."""
    if "://" not in name:
        name = os.path.join(folder or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), name)
    if "://" not in name:
        return Path(name).read_text(encoding="utf-8")
    definition = read_document(spark, name)
    if definition is None:
        raise FileNotFoundError(f"no tokenizer at {name}")
    return json.dumps(definition)


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding. Parallelism is disabled because each task has one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def supports_piecewise_encoding(definition: dict) -> bool:
    """Return whether encoding each piece from ``split_pieces`` in order is known to match encoding the full text."""

    def get_steps(component: str, sequence_key: str) -> list[dict]:
        step = definition.get(component)
        return step.get(sequence_key, [step]) if step else []

    def matches_any(step: dict, specs: list[dict]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    def is_whitespace_safe(token: dict) -> bool:
        return token["content"].split() == [token["content"]] and not (
            token["lstrip"] or token["rstrip"]
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        all(
            matches_any(step, _LOCAL_NORMALIZERS)
            for step in get_steps("normalizer", "normalizers")
        )
        and any(matches_any(step, _WORD_SPLITTERS) for step in pre_tokenizers[:1])
        and all(matches_any(step, [_BYTE_MAPPING]) for step in pre_tokenizers[1:])
        and all(map(is_whitespace_safe, definition["added_tokens"]))
    )


def split_pieces(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Split texts into pieces, returning a dictionary of distinct pieces and each text as indices into it.

    A piece starts where a space or line feed follows a character that is definitely not whitespace. In
    UTF-8, non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    """
    data, text_starts = string_bytes(texts)
    whitespace_offsets = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev1, prev2, prev3 = (
        data.take(whitespace_offsets - lookback, mode="clip") for lookback in (1, 2, 3)
    )
    follows_non_whitespace = (
        (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[whitespace_offsets[follows_non_whitespace]] = is_start[text_starts] = True
    piece_starts = np.flatnonzero(is_start)
    encoded = binary_array(Ragged(data, piece_starts)).dictionary_encode()
    return encoded.dictionary.cast(pa.string()), Ragged(
        encoded.indices.to_numpy(), piece_starts.searchsorted(text_starts)
    )


class PieceCache:
    """A size-limited cache of per-piece results. Entries are never evicted, as frequent pieces tend to appear early."""

    def __init__(
        self,
        compute: Callable[[list[str]], list],
        result_type: pa.DataType,
        batch_size: int,
    ) -> None:
        self._compute = compute
        self._batch_size = batch_size
        self._pieces = pa.array([], pa.string())
        self._results = pa.array([], result_type)

    def __call__(self, pieces: pa.Array) -> pa.Array:
        """Return the result for each of ``pieces``, which must be distinct. Cache misses are computed in sorted batches."""
        indices = pc.index_in(self._pieces, value_set=pieces)
        hits = indices.drop_null().to_numpy()
        misses = np.setdiff1d(np.arange(len(pieces)), hits, assume_unique=True)
        misses = misses[pc.sort_indices(pieces.take(misses)).to_numpy()]
        batches = (
            pieces.take(misses[start : start + self._batch_size])
            for start in range(0, len(misses), self._batch_size)
        )
        computed = [
            pa.array(self._compute(batch.to_numpy(False).tolist()), self._results.type)
            for batch in batches
        ]

        results = pa.concat_arrays(
            [self._results.filter(indices.is_valid()), *computed]
        )
        if self._pieces.nbytes + self._results.nbytes < _MEMO_BYTES:
            self._pieces = pa.concat_arrays([self._pieces, pieces.take(misses)])
            self._results = pa.concat_arrays([self._results, *computed])
        return results.take(np.argsort(np.concatenate([hits, misses])))
