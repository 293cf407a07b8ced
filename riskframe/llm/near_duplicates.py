"""Near-duplicate detection with HyperMinHash (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2020).

Each 16-bit register encodes the minimum hash of its bucket as a leading-zero count and ten mantissa
bits. Candidates are generated by LSH banding of the registers, pruned with a collision-corrected
similarity estimate, and verified against the full shingle sets.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.banding import bin_maxima, find_candidate_buckets
from riskframe.llm.linking import (
    FINGERPRINT_COLUMNS,
    JaccardSimilarity,
    fingerprint,
    cluster_similar_texts,
    with_first_occurrence,
)
from riskframe.llm.ragged import (
    Ragged,
    binary_array,
    hash_strings,
    shingle_hashes,
    split_words,
    string_bytes,
)
from riskframe.llm.steps import DOCUMENT_KEY, store, unwrap_rows, wrap_documents
from riskframe.llm.tasks import make_text_udf

BUCKETS = 256
MANTISSA_BITS = 10
_FRACTION_BITS = 52
_EXPONENT_BIAS = 1023


@dataclass(frozen=True)
class HyperMinHash(JaccardSimilarity):
    """Jaccard similarity of documents over word shingles of length ``words``.

    Text is tokenised on ASCII whitespace, with A-Z lowercased. A document with fewer words has one
    shingle. With 51 bands of 5 registers, LSH misses a 75 percent similar pair about once in a million.
    """

    percent: int = 75
    words: int = 5
    band_width: int = 5

    def shingles(self, texts: pa.Array) -> Ragged:
        vocabulary, words = split_words(pc.ascii_lower(texts))
        return shingle_hashes(
            Ragged(hash_strings(vocabulary)[words.values], words.offsets), self.words
        )

    def registers(self, shingles: Ragged) -> np.ndarray:
        """Return the 16-bit registers of each text.

        The upper 6 bits hold the leading-zero count plus 1. The mantissa is inverted, so a smaller hash
        gives a larger register value.
        """
        low_bits = shingles.values & np.uint64(2**_FRACTION_BITS - 1) | np.uint64(1)
        exponent_and_mantissa = low_bits.astype(np.float64).view(np.int64) >> (
            _FRACTION_BITS - MANTISSA_BITS
        )
        upper_bound = (_EXPONENT_BIAS + _FRACTION_BITS + 1) << MANTISSA_BITS
        return bin_maxima(
            shingles,
            (upper_bound - 1 - exponent_and_mantissa).astype(np.uint16),
            BUCKETS,
        )

    def chance_matches(
        self, size: int, other_sizes: np.ndarray, filled_bins: np.ndarray
    ) -> np.ndarray:
        """Estimate register collisions, which occur when distinct minima differ by less than the mantissa precision."""
        size_factor = size * other_sizes / np.maximum(size + other_sizes, 1) ** 2
        return filled_bins * size_factor / (2 * np.log(2) * 2**MANTISSA_BITS)

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's distinct shingle count and its registers as bytes."""
        shingles = self.shingles(texts)
        registers = Ragged(
            self.registers(shingles).ravel(), np.arange(len(texts) + 1) * BUCKETS
        )
        fields = [shingles.distinct_counts(), binary_array(registers)]
        return pa.StructArray.from_arrays(fields, ["n_shingles", "registers"])


def sketch_documents(
    docs: DataFrame, measure: HyperMinHash = HyperMinHash()
) -> DataFrame:
    """Return the ``doc_id``, text fingerprint, ``n_shingles`` and ``registers`` (512 bytes) of each row."""
    sketch_udf = make_text_udf(
        docs.sparkSession, measure.sketch, "n_shingles long, registers binary"
    )
    return docs.select(
        "doc_id", *fingerprint("text"), F.inline(F.array(sketch_udf("text")))
    )


def near_duplicate_components(
    docs: DataFrame, measure: HyperMinHash = HyperMinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash`` for every input row.

    ``component_id`` is the smallest id in the document's connected component, and the document with that id
    is ``kept``. A text that is null or has no words has no shingles and no matches. Texts are never truncated.
    Duplicate rows get the same result. Non-null ids take precedence over null ids. Only the ``doc_id`` and
    ``text`` columns are read.
    """
    sketches = store(sketch_documents(docs, measure))
    non_empty = sketches.table.filter("n_shingles > 0")
    num_bands = BUCKETS // measure.band_width
    signatures = non_empty.select("tag", "registers")
    buckets = find_candidate_buckets(
        signatures, sketches.rows, _decode_registers, num_bands, measure.band_width
    )
    components = cluster_similar_texts(docs, buckets, measure)

    duplicates = with_first_occurrence(
        non_empty.select("doc_id", *FINGERPRINT_COLUMNS), components, F.col("doc_id")
    )
    canonical_ids = store(duplicates.select(*FINGERPRINT_COLUMNS, "first").distinct())
    component_id = F.coalesce("first", "doc_id")
    return canonical_ids.lookup(
        sketches.table.drop("registers"), FINGERPRINT_COLUMNS, "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.col("tag").alias("text_hash"),
    )


def drop_near_duplicates(
    docs: DataFrame, measure: HyperMinHash = HyperMinHash()
) -> DataFrame:
    """Return the rows that ``near_duplicate_components`` marks as ``kept``, deduplicated by id and text."""
    status_counts = (
        near_duplicate_components(docs, measure).groupBy(*DOCUMENT_KEY, "kept").count()
    )
    duplicate_keys = store(
        status_counts.filter(~F.col("kept") | (F.col("count") > 1)).drop("count")
    )
    wrapped = wrap_documents(docs)
    deduplicated = duplicate_keys.sifted_lookup(wrapped, DOCUMENT_KEY, "left_anti")

    retained_duplicate_keys = store(duplicate_keys.table.filter("kept"))
    if retained_duplicate_keys.rows:
        row_number = F.row_number().over(
            Window.partitionBy(*DOCUMENT_KEY).orderBy(F.to_json("row"))
        )
        duplicates = retained_duplicate_keys.sifted_lookup(
            wrapped, DOCUMENT_KEY, "left_semi"
        ).withColumn("copy", row_number)
        deduplicated = deduplicated.unionByName(
            duplicates.filter("copy = 1").drop("copy")
        )
    return unwrap_rows(deduplicated)


def _decode_registers(batch: pa.RecordBatch) -> np.ndarray:
    return string_bytes(batch["registers"]).values.view(np.uint16).reshape(-1, BUCKETS)
