"""Benchmark decontamination with spaced seeds, using only built-in DataFrame functions.

A seed hashes the words at a mask's 1 positions and ignores those at its 0 positions, so it tolerates
word substitutions (Ma, Tromp and Li, "PatternHunter", 2002). A seed hit determines the alignment between
a document and a benchmark item, which is then verified by comparing the surrounding words.

Items often share a template, whose seeds would join every document containing it to every such item.
Around these frequent seeds, the join uses full-window masks instead, which match only true overlaps.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.steps import DOCUMENT_KEY, Stored, store, unwrap_rows, wrap_documents

CROWDED_PLACES = 16
_ITEM_KEY = ("item_id", "item_hash")
_WORD = r"[\p{L}\p{N}\p{M}]+"


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced-seed search for overlaps of ``window`` aligned words with at most ``substitutions`` mismatches.

    The masks must detect every such overlap regardless of mismatch positions, which is validated on
    construction. Items shorter than the window must match over their full length, with as many substitutions
    as the masks are guaranteed to tolerate at that length. Items shorter than the masks are too short to
    indicate contamination and are ignored.
    """

    masks: tuple[str, ...] = ("11110011", "11010111")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        if any(len(mask) != self.span or set(mask) - set("01") for mask in self.masks):
            raise ValueError("masks are equally long strings of 0 and 1")
        if self.tolerance(self.window) < self.substitutions:
            raise ValueError(
                f"these masks can miss {self.window} words with {self.substitutions} substitutions"
            )

    @property
    def span(self) -> int:
        return len(self.masks[0])

    def tolerance(self, length: int) -> int:
        """Return the maximum number of substitutions in ``length`` words that still guarantees a seed hit.

        The result is capped at ``substitutions``, and is -1 if no mask fits.
        """
        placements = [
            {start + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for start in range(length - self.span + 1)
        ]
        for count in range(self.substitutions, -1, -1):
            patterns = list(combinations(range(length), count))
            if patterns and all(
                any(seed.isdisjoint(mismatches) for seed in placements)
                for mismatches in patterns
            ):
                return count
        return -1

    def whole_masks(self) -> list[str]:
        """Return a full-window mask for every overlap length and combination of allowed mismatch positions."""
        return [
            "".join("0" if position in ignored else "1" for position in range(length))
            for length in range(self.span, self.window + 1)
            for ignored in combinations(range(length), self.tolerance(length))
        ]

    def seeds(self, texts: DataFrame, position_col: str) -> DataFrame:
        """Explode ``text`` into one ``seed`` row per mask and word position, stored in ``position_col``."""
        keys = [name for name in texts.columns if name != "text"]
        hashes = F.col("hashes")
        start = F.col(position_col)
        starts = F.when(
            F.size(hashes) >= self.span,
            F.sequence(F.lit(0), F.size(hashes) - self.span),
        )
        seed_hashes = [
            F.xxhash64(
                F.lit(mask_index),
                *(
                    hashes[start + offset]
                    for offset, bit in enumerate(mask)
                    if bit == "1"
                ),
            )
            for mask_index, mask in enumerate(self.masks)
        ]
        return (
            texts.select(*keys, _word_hashes("text").alias("hashes"))
            .select(*keys, hashes, F.explode(starts).alias(position_col))
            .select(*keys, position_col, F.explode(F.array(*seed_hashes)).alias("seed"))
        )


def tokenize_words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric words, so matching ignores case, punctuation and line breaks."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    search: SpacedSeeds = SpacedSeeds(),
    every_item: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``item_id`` and the word range for each alignment with a verified overlap.

    ``benchmark`` has an integer ``item_id`` and a ``text``; it is deduplicated by text, keeping the smallest id.
    An alignment's overlaps lie between the document's ``start_word`` (zero-based, inclusive) and ``end_word``
    (exclusive). If ``every_item`` is false, the same documents are found, but a passage shared by many
    items is reported for only one of them.
    """
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    items = store(items.withColumn("item_hash", F.xxhash64("text")))
    texts = wrap_documents(docs).select(*DOCUMENT_KEY, "row.text")
    alignments = _find_candidate_alignments(texts, items, search, every_item)

    start = F.greatest(
        F.col("first_hit") - (search.window - search.span), -F.col("shift"), F.lit(0)
    )
    context_words = F.slice(
        "words", start + 1, F.col("last_hit") + search.window - start
    )
    expected = store(
        items.lookup(alignments, _ITEM_KEY)
        .withColumn("words", tokenize_words("text"))
        .select(
            *DOCUMENT_KEY,
            "item_id",
            (start + F.col("shift")).alias("offset"),
            F.least(F.size("words"), F.lit(search.window)).alias("window"),
            F.array_join(context_words, " ").alias("expected"),
        )
    )
    candidates = store(expected.table.select(*DOCUMENT_KEY).distinct()).sifted_lookup(
        texts, DOCUMENT_KEY, "left_semi"
    )
    tokenized = candidates.select(
        *DOCUMENT_KEY, F.explode(F.array(tokenize_words("text"))).alias("words")
    )
    return _verified(expected.lookup(tokenized, DOCUMENT_KEY), search)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add a ``contaminated`` flag, the sorted matching ``item_ids`` and ``overlap_words`` (the longest overlap).

    Texts are searched in full. Null, empty and too-short texts are never flagged, and an empty benchmark
    flags nothing. Duplicate rows do not affect the result, and duplicate items are listed by their smallest id.
    An item with a null id counts as contamination but is omitted from ``item_ids``.
    """
    overlaps = find_benchmark_overlaps(docs, benchmark, search)
    overlaps_by_doc = overlaps.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set(F.col("item_id").cast("long"))).alias("item_ids"),
        F.max(F.col("end_word") - F.col("start_word")).alias("overlap_words"),
    )
    return unwrap_rows(
        store(overlaps_by_doc).sifted_lookup(
            wrap_documents(docs), DOCUMENT_KEY, "left"
        ),
        contaminated=F.isnotnull("overlap_words"),
        item_ids=F.coalesce("item_ids", F.array().cast("array<long>")),
        overlap_words=F.coalesce("overlap_words", F.lit(0)),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, leaving the rest unchanged."""
    contaminated_keys = store(
        find_benchmark_overlaps(docs, benchmark, search, every_item=False)
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    return unwrap_rows(
        contaminated_keys.sifted_lookup(wrap_documents(docs), DOCUMENT_KEY, "left_anti")
    )


def _word_hashes(text: Column | str) -> Column:
    return F.transform(tokenize_words(text), lambda word: F.xxhash64(word))


def _find_candidate_alignments(
    texts: DataFrame, items: Stored, search: SpacedSeeds, every_item: bool
) -> DataFrame:
    """Group seed hits by document, item and ``shift``, with the ``first_hit`` and ``last_hit`` item positions."""
    alignment_keys = [
        *DOCUMENT_KEY,
        *_ITEM_KEY,
        (F.col("doc_word") - F.col("item_word")).alias("shift"),
    ]
    hit_bounds = F.min("item_word").alias("first_hit"), F.max("item_word").alias(
        "last_hit"
    )
    item_seeds = store(search.seeds(items.table, "item_word"))
    doc_seeds = search.seeds(texts, "doc_word")
    hot_seeds = store(
        item_seeds.table.groupBy("seed")
        .count()
        .filter(F.col("count") > CROWDED_PLACES)
        .select("seed")
    )
    if not hot_seeds.rows:
        return store(
            item_seeds.sifted_lookup(doc_seeds, ["seed"])
            .groupBy(*alignment_keys)
            .agg(*hit_bounds)
        ).table

    # Each hot seed is listed once with null item columns, so one corpus scan finds both rare and hot seed hits.
    rare, frequent = (
        hot_seeds.lookup(item_seeds.table, ["seed"], how)
        for how in ("left_anti", "left_semi")
    )
    hits = store(
        rare.unionByName(hot_seeds.table, allowMissingColumns=True)
    ).sifted_lookup(doc_seeds, ["seed"])
    hot_positions = F.collect_set(
        F.when(F.isnull("item_word"), F.col("doc_word"))
    ).alias("spots")
    grouped_hits = store(
        hits.groupBy(*alignment_keys).agg(*hit_bounds, hot_positions)
    ).table

    doc_positions = store(
        grouped_hits.filter(F.isnull("shift")).select(*DOCUMENT_KEY, "spots")
    )
    item_positions = store(
        frequent.groupBy(*_ITEM_KEY).agg(F.collect_set("item_word").alias("spots"))
    )
    doc_windows = _extract_seed_windows(
        doc_positions.sifted_lookup(texts, DOCUMENT_KEY),
        DOCUMENT_KEY,
        "doc_word",
        search,
    )
    item_windows = _extract_seed_windows(
        item_positions.lookup(items.table, _ITEM_KEY), _ITEM_KEY, "item_word", search
    )
    window_hits = (
        _match_windows(doc_windows, item_windows, search, every_item)
        .groupBy(*alignment_keys)
        .agg(*hit_bounds)
    )

    all_hits = (
        grouped_hits.filter(F.isnotnull("shift")).drop("spots").unionByName(window_hits)
    )
    merged_bounds = F.min("first_hit").alias("first_hit"), F.max("last_hit").alias(
        "last_hit"
    )
    return store(
        all_hits.groupBy(*DOCUMENT_KEY, *_ITEM_KEY, "shift").agg(*merged_bounds)
    ).table


def _extract_seed_windows(
    texts: DataFrame, keys: Sequence[str], position_col: str, search: SpacedSeeds
) -> DataFrame:
    """Return the start position and word ``hashes`` of every window covering a seed at a position in ``spots``.

    Windows are truncated at the end of the text, whose length is returned as ``n_words``.
    """
    words = F.col("words")
    margin = search.window - search.span
    starts = F.transform(
        "spots",
        lambda seed_pos: F.sequence(F.greatest(seed_pos - margin, F.lit(0)), seed_pos),
    )
    start = F.col(position_col)
    return (
        texts.select(
            *keys,
            F.array_distinct(F.flatten(starts)).alias("starts"),
            _word_hashes("text").alias("words"),
        )
        .select(*keys, words, F.explode_outer("starts").alias(position_col))
        .select(
            *keys,
            start,
            F.size(words).alias("n_words"),
            F.slice(words, start + 1, search.window).alias("hashes"),
        )
    )


def _match_windows(
    doc_windows: DataFrame,
    item_windows: DataFrame,
    search: SpacedSeeds,
    every_item: bool,
) -> DataFrame:
    """Join document and item windows that match under a full-window mask. Duplicate windows are searched once."""
    mask = F.col("mask")
    size = F.size("hashes")
    location_cols = [*_ITEM_KEY, "item_word"]
    masks = F.explode(F.lit(search.whole_masks()))
    passage = F.xxhash64("hashes").alias("passage")
    seed = F.xxhash64(
        mask, F.filter("hashes", lambda _, i: F.substring(mask, i + 1, 1) == "1")
    ).alias("seed")

    def index_locations(key: str, df: DataFrame) -> Stored:
        first = (
            df.groupBy(key)
            .agg(F.min(F.struct(*location_cols)).alias("first"))
            .select(key, "first.*")
        )
        return store(df.select(key, *location_cols).distinct() if every_item else first)

    full_windows = item_windows.filter(size == F.least("n_words", F.lit(search.window)))
    index = index_locations(
        "seed",
        full_windows.withColumn("mask", masks)
        .filter(F.length(mask) == size)
        .select(seed, *location_cols),
    )
    probes = (
        doc_windows.select("hashes")
        .distinct()
        .withColumn("mask", masks)
        .filter(F.length(mask) <= size)
    )
    matches = index_locations(
        "passage", index.sifted_lookup(probes.select(passage, seed), ["seed"])
    )
    return matches.lookup(
        doc_windows.select(*DOCUMENT_KEY, "doc_word", passage), ["passage"]
    )


def _verified(aligned: DataFrame, search: SpacedSeeds) -> DataFrame:
    """Keep alignments where a window of the document's ``words`` matches ``expected`` within the mismatch limit."""
    expected = F.split("expected", " ")
    window = F.col("window")
    mismatch_flags = F.col("differs")
    starts = F.col("starts")
    # Slice in a separate step to avoid copying a long document's words for each of its alignments.
    actual = F.explode(F.array(F.slice("words", F.col("offset") + 1, F.size(expected))))
    mismatches = F.zip_with(
        "found",
        F.slice(expected, 1, F.size("found")),
        lambda left, right: left != right,
    )

    max_mismatches = F.lit(
        [search.tolerance(size) for size in range(search.window + 1)]
    )[window]
    matching_starts = F.filter(
        F.when(
            F.size(mismatch_flags) >= window,
            F.sequence(F.lit(0), F.size(mismatch_flags) - window),
        ),
        lambda start: F.size(
            F.array_remove(F.slice(mismatch_flags, start + 1, window), False)
        )
        <= max_mismatches,
    )
    return (
        aligned.withColumn("found", actual)
        .withColumn("differs", mismatches)
        .withColumn("starts", F.explode(F.array(matching_starts)))
        .filter(F.size(starts) > 0)
        .select(
            *DOCUMENT_KEY,
            "item_id",
            (F.col("offset") + F.array_min(starts)).alias("start_word"),
            (F.col("offset") + F.array_max(starts) + window).alias("end_word"),
        )
    )
