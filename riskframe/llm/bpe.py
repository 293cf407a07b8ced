"""Byte-level BPE encoding by a prefix-sharing trie traversal, and decoding.

Dropping the last token of a BPE encoding leaves the encoding of the remaining prefix, so the only state
needed per prefix is its last token. This is the unique token ending at that position that BPE would not
merge with the preceding token (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
Distinct words are inserted into a trie, and a depth-first traversal computes that token once per shared prefix.
"""

import json
import math
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.ragged import Ragged, binary_array, string_bytes
from riskframe.llm.steps import with_struct_fields
from riskframe.llm.tasks import bounded_slices, make_text_udf, prepare_workers
from riskframe.llm.tokenizer_files import (
    PieceCache,
    load_tokenizer,
    read_definition,
    split_pieces,
    supports_piecewise_encoding,
)

_SLICE_TOKENS = 1_000_000
_PIECES_PER_TRIE = 4_000
_PAIR_CACHE_SIZE = 2**15
# Bytes that map to themselves in a byte-level vocabulary. The rest map to characters starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class MergeTable:
    """Stores a vocabulary's BPE merge rules and uses them to encode words."""

    def __init__(
        self, vocabulary: dict[str, int], merges: Iterable[str | list[str]]
    ) -> None:
        size = max(vocabulary.values()) + 1
        self._ranks: dict[tuple[int, int], int] = {}
        self._made_at = [-1] * size
        self._halves = [(0, 0)] * size
        self._lengths = [1] * size
        self._tokens = {
            text: token for text, token in vocabulary.items() if len(text) == 1
        }
        seen_tokens = set(self._tokens)
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left + right in seen_tokens or not {left, right} <= seen_tokens:
                raise ValueError(
                    "every token must be made by one merge of earlier tokens"
                )
            seen_tokens.add(left + right)
            pair, token = (vocabulary[left], vocabulary[right]), vocabulary[
                left + right
            ]
            # A token is unreachable if BPE would not produce it from its own characters.
            if (
                left in self._tokens
                and right in self._tokens
                and self._stay_apart(*pair)
            ):
                self._tokens[left + right] = token
            self._ranks[pair] = self._made_at[token] = rank
            self._halves[token], self._lengths[token] = pair, len(left + right)
        self._beginnings = {
            text[:end] for text in self._tokens for end in range(1, len(text) + 1)
        }
        self._can_follow = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Map each word to its token ids. Words must be distinct and use the vocabulary's alphabet."""
        encodings = {}
        # For each depth of the current path: the last token, and the earliest start of a possibly incomplete token.
        last_tokens, earliest_starts = [0], [0]
        stack = [(0, edge) for edge in _build_trie(words).values()]
        while stack:
            depth, (word, end, children) = stack.pop()
            del last_tokens[depth + 1 :], earliest_starts[depth + 1 :]
            self._extend(word, end, last_tokens, earliest_starts)
            if end == len(word):
                encodings[word] = self._trace_back(last_tokens)
            stack.extend((end, edge) for edge in children.values())
        return encodings

    def _extend(
        self, word: str, end: int, last_tokens: list[int], earliest_starts: list[int]
    ) -> None:
        """Append the state for each prefix of ``word`` along one trie edge, up to depth ``end``."""
        tokens = self._tokens
        prefixes = self._beginnings
        can_follow = self._can_follow
        earliest = earliest_starts[-1]
        for depth in range(len(last_tokens), end + 1):
            while word[earliest:depth] not in prefixes:
                earliest += 1
            for start in range(earliest, depth):
                token = tokens.get(word[start:depth])
                if token is not None and (
                    start == 0 or can_follow(last_tokens[start], token)
                ):
                    break
            last_tokens.append(token)
            earliest_starts.append(earliest)

    def _trace_back(self, last_tokens: list[int]) -> list[int]:
        ids, depth = [], len(last_tokens) - 1
        while depth:
            ids.append(last_tokens[depth])
            depth -= self._lengths[last_tokens[depth]]
        return ids[::-1]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE leaves two adjacent tokens unmerged.

        Undoes their merges in reverse rank order, checking for an earlier merge across the token boundary.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            if self._made_at[left] > self._made_at[right]:
                rank_limit = self._made_at[left]
                left = self._halves[left][1]
            elif self._made_at[right] >= 0:
                # Rank ties go to the leftmost merge, which here is the one across the boundary.
                rank_limit = self._made_at[right] + 1
                right = self._halves[right][0]
            else:
                return True
        return False


class Encoder:
    """Encodes texts, using ``tokenizers`` only for pre-tokenization. Special tokens map directly to their ids."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        self._merges = MergeTable(config["model"]["vocab"], config["model"]["merges"])
        empty_model_config = config | {
            "model": config["model"] | {"vocab": {}, "merges": []}
        }
        self._split_words = load_tokenizer(
            json.dumps(empty_model_config)
        ).pre_tokenizer.pre_tokenize_str
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._split_specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        self._memo = PieceCache(
            self._encode_pieces, pa.list_(pa.int32()), _PIECES_PER_TRIE
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        pieces, positions = split_pieces(texts)
        return positions.expand(self._memo(pieces)).to_lists()

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        pretokens = [self._units(piece) for piece in pieces]
        encodings = {token: [token] for token in self._specials.values()}
        encodings |= self._merges.encode_words(
            set(chain.from_iterable(pretokens)) - encodings.keys()
        )
        return [
            [token for pretoken in piece for token in encodings[pretoken]]
            for piece in pretokens
        ]

    def _units(self, piece: str) -> list[str | int]:
        """Pre-tokenize a piece into words and special token ids, preserving their order."""
        pretokens = []
        for index, part in enumerate(self._split_specials(piece)):
            pretokens += (
                [self._specials[part]]
                if index % 2
                else [word for word, _ in self._split_words(part)]
            )
        return pretokens


class Decoder:
    """Decodes lists of token ids. Unknown and null ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        char_to_byte = _byte_alphabet()
        id_to_bytes = {
            token: bytes(map(char_to_byte.get, text))
            for text, token in _non_special_tokens(config).items()
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._unknown = max(id_to_bytes) + 1
        self._spellings = pa.array(
            [id_to_bytes.get(token, b"") for token in range(self._unknown + 1)],
            pa.binary(),
        )

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        rows = Ragged.of_lengths(ids, id_lists.value_lengths().fill_null(0).to_numpy())
        token_bytes = string_bytes(
            self._spellings.take(
                np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
            )
        )
        texts = binary_array(
            Ragged(token_bytes.values, token_bytes.offsets[rows.offsets])
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


class BytePairCodec:
    """Column functions for byte-level BPE encoding and decoding that match the ``tokenizers`` library.

    No special tokens are added or skipped. Rows are processed independently, without truncation or a shuffle.
    """

    def __init__(self, spark: SparkSession, tokenizer: str) -> None:
        definition = read_definition(spark, tokenizer)
        _check_supported(json.loads(definition))
        prepare_workers(spark)
        self._spark = spark
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids. Null or empty text yields an empty array."""
        definition = self._definition
        return make_text_udf(
            self._spark,
            lambda texts: _get_encoder(definition.value)(texts),
            "array<int>",
        )(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. A null or empty array yields an empty string."""
        definition = self._definition

        def decode_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for chunk in bounded_slices(
                    id_lists.value_lengths().fill_null(0).to_numpy(), _SLICE_TOKENS
                ):
                    yield _get_decoder(definition.value)(id_lists[chunk])

        return F.arrow_udf(decode_slices, "string")(ids)

    def round_trip(self, text: Column | str, packed: bool = False) -> Column:
        """Encode and decode text, returning a struct of ``token_ids``, ``n_tokens`` and ``decoded_text``.

        Both steps share one Python worker instead of using two. If ``packed`` is set, ids are serialized as
        little-endian unsigned 32-bit integers, the format that training data loaders read.
        """
        definition = self._definition

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            id_lists = _get_encoder(definition.value)(texts)
            ids = Ragged.of_lists(id_lists)
            output_ids = (
                binary_array(Ragged(ids.values.astype("<u4"), ids.offsets))
                if packed
                else id_lists
            )
            fields = [output_ids, ids.lengths, _get_decoder(definition.value)(id_lists)]
            return pa.StructArray.from_arrays(
                fields, ["token_ids", "n_tokens", "decoded_text"]
            )

        schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long, decoded_text string"
        return make_text_udf(self._spark, encode_and_decode, schema)(text)


def encode_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode ``text``, adding ``token_ids`` and ``n_tokens`` columns. Null text is treated as empty."""
    encoded = with_struct_fields(
        docs, F.struct(codec.encode("text").alias("token_ids"))
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


def decode_documents(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``text`` column."""
    return with_struct_fields(
        encoded, F.struct(codec.decode("token_ids").alias("text"))
    )


def round_trip_documents(
    docs: DataFrame, codec: BytePairCodec, packed: bool = False
) -> DataFrame:
    """Add the ``encode_documents`` columns plus ``decoded_text``, for validating token ids before training."""
    return with_struct_fields(docs, codec.round_trip("text", packed))


def _build_trie(words: Iterable[str]) -> dict[str, list]:
    """Build a path-compressed trie.

    Each node maps a character to an edge: [first word using the edge, end depth, child node].
    """
    root: dict[str, list] = {}
    for word in sorted(words):
        node, depth = root, 0
        while edge := node.get(word[depth]):
            edge_word, end, children = edge
            # In sorted order, a word is never a prefix of an earlier one, so it cannot end on this edge.
            while depth < end and edge_word[depth] == word[depth]:
                depth += 1
            if depth < end:
                edge[1:] = depth, {edge_word[depth]: [edge_word, end, children]}
            node = edge[2]
        node[word[depth]] = [word, len(word), {}]
    return root


def _byte_alphabet() -> dict[str, int]:
    unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    return {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(256 + n): byte for n, byte in enumerate(unprintable)
    }


def _non_special_tokens(config: dict) -> dict[str, int]:
    special_ids = {token["id"] for token in config["added_tokens"]}
    return {
        text: token
        for text, token in config["model"]["vocab"].items()
        if token not in special_ids
    }


def _check_supported(config: dict) -> None:
    model = config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain_bpe = (
        model["type"] == "BPE"
        and not any(map(model.get, unsupported_options))
        and not config["normalizer"]
    )
    if not (
        is_plain_bpe
        and supports_piecewise_encoding(config)
        and _byte_alphabet().keys() <= model["vocab"].keys()
    ):
        raise ValueError(
            "expected a byte-level BPE tokenizer without a normalizer, word markers or a prefix space"
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    """Return the Python worker's cached encoder, so its tables and piece cache are reused across tasks."""
    return Encoder(definition)


@lru_cache(maxsize=1)
def _get_decoder(definition: str) -> Decoder:
    return Decoder(definition)
