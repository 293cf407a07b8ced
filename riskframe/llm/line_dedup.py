"""Fuzzy line deduplication across a corpus, using MinHash over character shingles."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.banding import bin_maxima, find_candidate_buckets
from riskframe.llm.linking import (
    JaccardSimilarity,
    fingerprint,
    cluster_similar_texts,
    with_first_occurrence,
)
from riskframe.llm.ragged import Ragged, code_points, shingle_hashes
from riskframe.llm.steps import DOCUMENT_KEY, store, unwrap_rows, wrap_documents
from riskframe.llm.tasks import text_slices, sanitize_text
from riskframe.operators.frames import with_columns_evaluated_once

_SLICE_BYTES = 64 * 1024
_SMALL_CANDIDATE_COUNT = 3


@dataclass(frozen=True)
class LineMinHash(JaccardSimilarity):
    """Jaccard similarity of lines over shingles of length ``characters``, sensitive to case and whitespace.

    Shorter lines produce a single shingle. With 32 bands of width 7, a pair shares a band with probability
    0.9995 at 80% similarity and 0.999996 at 85%.
    """

    percent: int = 80
    characters: int = 5
    bands: int = 32
    band_width: int = 7

    def shingles(self, texts: pa.Array) -> Ragged:
        return shingle_hashes(code_points(texts), self.characters)

    def registers(self, shingles: Ragged) -> np.ndarray:
        """Return the minimum 16-bit hash of each bin, inverted to reserve 0 for empty bins."""
        inverted_hashes = np.maximum(~shingles.values.astype(np.uint16), 1)
        return bin_maxima(shingles, inverted_hashes, self.bands * self.band_width)

    def worth_verifying(
        self, registers: np.ndarray, sizes: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Prefilter candidates by estimated similarity, unless there are so few that verifying them is faster."""
        return (
            candidates
            if len(candidates) <= _SMALL_CANDIDATE_COUNT
            else super().worth_verifying(registers, sizes, row, candidates)
        )

    def signatures(self, batch: pa.RecordBatch) -> np.ndarray:
        """Compute MinHash signatures for a batch's ``text``, in slices that fit the CPU cache."""
        texts = batch["text"]
        return np.concatenate(
            [
                self.registers(self.shingles(texts[chunk]))
                for chunk in text_slices(texts, _SLICE_BYTES)
            ]
        )


def has_content(text: Column) -> Column:
    """Return whether the text contains anything other than ASCII whitespace."""
    return F.ltrim(text, F.lit(" \t\n\v\f\r")) != ""


def find_duplicate_lines(
    docs: DataFrame, measure: LineMinHash = LineMinHash()
) -> DataFrame:
    """Return duplicate lines as ``doc_id``, ``text_hash``, ``line_no``, ``kept_doc_id`` and ``kept_line_no``.

    Exact and near-duplicate lines form connected components, within and across documents. Each component
    keeps the line with the smallest (doc_id, line_no), with null ids first. Line numbers are zero-based,
    and blank lines are ignored.
    """
    lines = (
        with_columns_evaluated_once(
            docs.select("doc_id", "text"), text_hash=F.xxhash64("text")
        )
        .select(
            *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "text")
        )
        .filter(has_content(F.col("text")))
    )
    occurrences = store(lines.select(*DOCUMENT_KEY, "line_no", *fingerprint("text")))
    keyed_lines = lines.select(fingerprint("text")[0], sanitize_text().alias("text"))
    buckets = find_candidate_buckets(
        keyed_lines,
        occurrences.rows,
        measure.signatures,
        measure.bands,
        measure.band_width,
    )

    line_key = F.struct("doc_id", "line_no", "text_hash")
    clustered = with_first_occurrence(
        occurrences.table, cluster_similar_texts(lines, buckets, measure), line_key
    )
    canonical_cols = F.col("first.doc_id").alias("kept_doc_id"), F.col(
        "first.line_no"
    ).alias("kept_line_no")
    return clustered.filter(line_key != F.col("first")).select(
        *DOCUMENT_KEY, "line_no", *canonical_cols
    )


def dedup_lines(docs: DataFrame, measure: LineMinHash = LineMinHash()) -> DataFrame:
    """Remove the lines found by ``find_duplicate_lines`` from ``text``, and add ``n_lines`` and ``n_removed``.

    ``n_lines`` is the count before deduplication. Lines are split on line feeds and compared without
    truncation. Null text stays null and has no lines; empty text is one blank line. Text with every line
    removed becomes empty. Rows with the same id and text are treated as one document and get the same
    result. Empty input yields an empty result.
    """
    return unwrap_rows(
        _with_deduplicated_text(docs, measure),
        text=F.col("text"),
        n_lines=F.coalesce(F.array_size("lines"), F.lit(0)),
        n_removed=F.coalesce(F.array_size("removed"), F.lit(0)),
    )


def drop_duplicate_lines(
    docs: DataFrame, measure: LineMinHash = LineMinHash()
) -> DataFrame:
    """Deduplicate ``text`` like ``dedup_lines`` without adding columns, and drop rows that become blank."""
    deduplicated = _with_deduplicated_text(docs, measure)
    return unwrap_rows(
        deduplicated.filter(F.isnull("removed") | has_content(F.col("text"))),
        text=F.col("text"),
    )


def _with_deduplicated_text(docs: DataFrame, measure: LineMinHash) -> DataFrame:
    """Return wrapped rows with their ``lines``, ``removed`` line numbers (null if none) and deduplicated ``text``."""
    removals = (
        find_duplicate_lines(docs, measure)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set("line_no").alias("removed"))
    )
    docs_with_removals = store(removals).lookup(
        wrap_documents(docs), DOCUMENT_KEY, "left"
    )
    lines, removed = F.col("lines"), F.col("removed")
    retained_line_nos = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
    deduplicated_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
    )
    text = F.when(removed.isNull(), F.col("row.text")).otherwise(deduplicated_text)
    return with_columns_evaluated_once(
        docs_with_removals.withColumn("lines", F.split("row.text", "\n")), text=text
    )
