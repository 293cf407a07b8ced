"""Language identification for mixed-language text.

Each word's script determines its candidate languages, which are scored using character n-grams. Viterbi
decoding then finds the best label sequence, with a penalty for each language switch, to produce spans.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.ragged import (
    Ragged,
    binary_array,
    code_points,
    shingle_hashes,
    string_bytes,
)
from riskframe.llm.steps import with_struct_fields
from riskframe.llm.tasks import (
    make_text_udf,
    prepare_workers,
    run_offsets,
    text_slices,
    sanitize_text,
)
from riskframe.runtime import TooLargeError, collect_small_arrow

UNDETERMINED = "und"
MAX_LANGUAGES = 256
# The Unicode blocks of each script. Letters outside these ranges are grouped into one fallback script.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x036F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_SCRIPT_CODES = len(SCRIPT_RANGES) + 2
_MIN_SCRIPT_SHARE = 0.02
_NGRAM_ORDERS = (1, 2, 3, 4)
_NGRAM_BINS = 2**17
_SMOOTHING = 0.01
_MAX_WORD_EVIDENCE = 6.0
_SLICE_BYTES = 4 * 1024 * 1024
_RESULT_SCHEMA = "struct<lang_pred string, score double, spans array<struct<start int, end int, lang string>>>"


class _Words(NamedTuple):
    """Lowercase words from a batch of texts, where a word is a run of letters in a single script."""

    spellings: Ragged
    by_text: Ragged
    starts: np.ndarray

    @property
    def scripts(self) -> np.ndarray:
        return _script_table()[self.spellings.values[self.spellings.offsets[:-1]]]

    def grams(self) -> Iterator[Ragged]:
        """For each n-gram order, yield the hash bins of every distinct word, padded with a space on both sides."""
        boundaries = np.repeat(self.spellings.offsets, 2)[1:-1]
        padded = Ragged.of_lengths(
            np.insert(self.spellings.values, boundaries, ord(" ")),
            self.spellings.lengths + 2,
        )
        for order in _NGRAM_ORDERS:
            hashes = shingle_hashes(padded, order)
            yield Ragged(
                (hashes.values & np.uint64(_NGRAM_BINS - 1)).view(np.int64),
                hashes.offsets,
            )


@dataclass(frozen=True)
class LanguageModel:
    """Per-language n-gram bin log-probabilities and script usage, ordered by descending training frequency."""

    languages: tuple[str, ...]
    gram_scores: np.ndarray
    uses_script: np.ndarray

    def identify(self, texts: pa.Array, switch_penalty: float) -> pa.StructArray:
        """Return ``lang_pred``, ``score`` and ``spans`` for each text. See ``identify_languages``."""
        words = _tokenize_by_script(
            pc.if_else(pc.match_substring_regex(texts, r"\pL"), texts, "")
        )
        scores = self._word_scores(words)
        word_ids = words.by_text.values
        text_ids = words.by_text.owners
        n_langs = len(self.languages)
        labels = viterbi(scores, words.by_text, switch_penalty)

        word_lengths = words.spellings.lengths[word_ids]
        letter_counts = np.bincount(
            text_ids * n_langs + labels, word_lengths, len(texts) * n_langs
        ).reshape(-1, n_langs)
        dominant_lang = letter_counts.argmax(axis=1)
        posteriors = np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True)
        weighted_sums = words.by_text.sums(
            posteriors[word_ids, dominant_lang[text_ids]] * word_lengths
        )
        score = weighted_sums / np.maximum(letter_counts.sum(axis=1), 1)

        names = pa.array([*self.languages, UNDETERMINED], pa.string())
        runs = run_offsets(text_ids * n_langs + labels)
        first, last = runs[:-1], runs[1:] - 1
        bounds = [
            words.starts[first],
            (words.starts[last] + word_lengths[last]).astype(np.int32),
        ]
        spans = pa.StructArray.from_arrays(
            [*bounds, names.take(labels[first])], ["start", "end", "lang"]
        )
        spans = pa.ListArray.from_arrays(
            first.searchsorted(words.by_text.offsets).astype(np.int32), spans
        )
        predicted = names.take(
            np.where(words.by_text.lengths > 0, dominant_lang, n_langs)
        )
        return pa.StructArray.from_arrays(
            [predicted, score, spans], ["lang_pred", "score", "spans"]
        )

    def _word_scores(self, words: _Words) -> np.ndarray:
        """Return each distinct word's log-likelihood per language, relative to its best candidate language.

        Words in an unknown script score equally for all languages.
        """
        scores = np.zeros(
            (len(words.spellings.lengths), len(self.languages)), np.float32
        )
        for ngrams in words.grams():
            for language, ngram_scores in enumerate(self.gram_scores):
                scores[:, language] += ngrams.sums(ngram_scores[ngrams.values]) / len(
                    _NGRAM_ORDERS
                )
        is_candidate = self.uses_script.T[words.scripts]
        is_unknown = ~is_candidate.any(axis=1)
        is_candidate[is_unknown], scores[is_unknown] = True, 0
        scores -= scores.max(axis=1, where=is_candidate, initial=-np.inf, keepdims=True)
        return np.where(is_candidate, np.maximum(scores, -_MAX_WORD_EVIDENCE), -np.inf)


def viterbi(scores: np.ndarray, sequences: Ragged, penalty: float) -> np.ndarray:
    """Return the best-path state for each value in ``sequences``, vectorized across sequences.

    Each value is a row index into ``scores``.
    """
    longest_first = np.argsort(-sequences.lengths)
    starts = sequences.offsets[longest_first]
    lengths = sequences.lengths[longest_first]
    active_counts = np.searchsorted(
        -lengths, -np.arange(lengths.max(initial=0))
    ).tolist()
    path_scores = np.zeros((len(starts), scores.shape[1]))
    switched = np.empty((len(sequences.values), scores.shape[1]), bool)
    backpointers = np.empty(len(sequences.values), np.int16)
    rows = np.arange(len(starts))
    for step, n_active in enumerate(active_counts):
        positions = starts[:n_active] + step
        active_scores = path_scores[:n_active]
        backpointers[positions] = best_states = active_scores.argmax(axis=1)
        switch_scores = active_scores[rows[:n_active], best_states, None] - penalty
        switched[positions] = active_scores < switch_scores
        np.maximum(active_scores, switch_scores, out=active_scores)
        active_scores += scores.take(sequences.values[positions], axis=0)

    states = path_scores.argmax(axis=1)
    labels = np.empty(len(sequences.values), np.int16)
    for step, n_active in reversed(list(enumerate(active_counts))):
        positions = starts[:n_active] + step
        active_states = states[:n_active]
        labels[positions] = active_states
        np.copyto(
            active_states,
            backpointers[positions],
            where=switched[positions, active_states],
        )
    return labels


def fit_language_model(labelled_docs: DataFrame) -> LanguageModel:
    """Fit a model from n-gram and script counts over the full ``text`` of every row with a non-null ``lang``.

    Counts are pre-aggregated per partition so frequent languages do not become hot keys. Raises an error
    if there are more than ``MAX_LANGUAGES`` languages. If no labelled text contains a letter, the model's
    only language is ``und``.
    """
    prepare_workers(labelled_docs.sparkSession)
    examples = labelled_docs.filter(F.isnotnull("lang")).select(
        "lang", sanitize_text().alias("text")
    )
    totals = (
        examples.mapInArrow(_count_ngrams, "lang string, bin int, count long")
        .groupBy("lang", "bin")
        .agg(F.sum("count").alias("count"))
        .groupBy("lang")
        .agg(
            F.collect_list(F.struct("bin", "count")).alias("bins"),
            F.sum("count").alias("total"),
        )
    )
    totals = collect_small_arrow(totals, "languages", MAX_LANGUAGES)
    totals = totals.sort_by([("total", "descending"), ("lang", "ascending")])
    if not totals.num_rows:
        return LanguageModel(
            (UNDETERMINED,),
            np.zeros((1, _NGRAM_BINS)),
            np.ones((1, _SCRIPT_CODES), bool),
        )

    counts = np.zeros((totals.num_rows, _NGRAM_BINS + _SCRIPT_CODES), np.float32)
    for language, bins in enumerate(totals["bins"]):
        counts[language, bins.values.field("bin").to_numpy()] = bins.values.field(
            "count"
        ).to_numpy()
    ngram_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.split(counts, [_NGRAM_BINS], axis=1)
    )
    smoothed = (1 - _SMOOTHING) * ngram_freqs + _SMOOTHING / _NGRAM_BINS
    return LanguageModel(
        tuple(totals["lang"].to_pylist()),
        np.log(smoothed),
        script_freqs >= _MIN_SCRIPT_SHARE,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 8.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and language ``spans`` computed from each row's full ``text``.

    Spans use zero-based character offsets from ``start`` (inclusive) to ``end`` (exclusive). ``lang_pred`` is
    the language with the most letters, with ties broken by training frequency. ``score`` is its mean
    probability per letter, so mixed-language texts score low. Null text or text without letters yields ``und``,
    score 0 and no spans. Only ``text`` is read, row by row without a shuffle. Empty input yields an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    identify_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: broadcast_model.value.identify(texts, switch_penalty),
        _RESULT_SCHEMA,
        _SLICE_BYTES,
    )
    return with_struct_fields(docs, identify_udf("text"))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each language's counts per n-gram bin, followed by its letter counts per script."""
    totals = defaultdict(lambda: np.zeros(_NGRAM_BINS + _SCRIPT_CODES))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = totals[language]
            if len(totals) > MAX_LANGUAGES:
                raise TooLargeError(f"expected at most {MAX_LANGUAGES} languages")
            for chunk in text_slices(texts, _SLICE_BYTES):
                words = _tokenize_by_script(texts[chunk])
                word_counts = np.bincount(words.by_text.values)
                for ngrams in words.grams():
                    counts[:_NGRAM_BINS] += np.bincount(
                        ngrams.values,
                        np.repeat(word_counts, ngrams.lengths),
                        _NGRAM_BINS,
                    )
                counts[_NGRAM_BINS:] += np.bincount(
                    words.scripts, word_counts * words.spellings.lengths, _SCRIPT_CODES
                )
    for language, counts in totals.items():
        bins = np.flatnonzero(counts).astype(np.int32)
        columns = {
            "lang": pa.repeat(language, len(bins)),
            "bin": bins,
            "count": counts[bins].astype(np.int64),
        }
        yield pa.record_batch(columns)


def _tokenize_by_script(texts: pa.Array) -> _Words:
    characters = code_points(pc.utf8_lower(texts))
    scripts = _script_table()[characters.values]
    is_boundary = np.ones(len(scripts) + 1, bool)
    is_boundary[1:-1] = scripts[1:] != scripts[:-1]
    is_boundary[characters.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = scripts[boundaries[:-1]] > 0
    starts = boundaries[:-1][is_word]

    letters = Ragged.of_lengths(
        characters.values[scripts > 0], np.diff(boundaries)[is_word]
    )
    encoded = binary_array(letters).dictionary_encode()
    vocab = string_bytes(encoded.dictionary)
    by_text = Ragged(
        encoded.indices.to_numpy(), starts.searchsorted(characters.offsets)
    )
    relative_starts = starts - np.repeat(characters.offsets[:-1], by_text.lengths)
    return _Words(
        Ragged(vocab.values.view(np.uint32), vocab.offsets // 4),
        by_text,
        relative_starts.astype(np.int32),
    )


@cache
def _script_table() -> np.ndarray:
    """Build a lookup table from code point to script id. Non-letters map to 0, except marks in listed scripts."""
    all_chars = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    table = np.zeros(len(all_chars), np.uint8)
    is_mark = np.zeros(len(all_chars), bool)
    for run in regex.finditer(r"(\p{L}+)|\p{M}+", all_chars):
        (table if run[1] else is_mark)[run.start() : run.end()] = 1
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=2):
        for first, last in ranges:
            block = slice(first, last + 1)
            table[block][(table[block] > 0) | is_mark[block]] = script_id
    return table
