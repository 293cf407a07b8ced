"""Cluster similar texts from candidate buckets without materialising every pair in a bucket.

Exact duplicates share one node. The first pass compares the shortest text in each bucket with the other
members, which resolves a group of near duplicates in linear time. Later passes process only the buckets that
still span multiple components. They compare increasingly large batches of members from outside the largest
component with the rest, then drop those members from the bucket. Every pair in a bucket is therefore either
connected or compared. Comparisons run in tiles of bounded byte size, and a tile emits only edges that merge
two components.

Dissimilar texts that share a template can form a large bucket that never merges into one component. Members
of such buckets are rebucketed by their rarest shingles (prefix filtering), which keeps every similar pair
together (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008).
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from riskframe.llm.components import connected_components, find_roots
from riskframe.llm.ragged import Ragged, distinct
from riskframe.llm.steps import Stored, store
from riskframe.llm.tasks import (
    bounded_slices,
    make_text_udf,
    release_memory,
    run_offsets,
    rebatch_by_key,
)

FINGERPRINT_COLUMNS = ("tag", "check")
BLOCK_BYTES = 2 * 1024 * 1024
_SIGNATURE_BYTES = 1024
_SLICE_BYTES = 256 * 1024
_SWEEP_GROWTH = 8
_NON_LEADER_THRESHOLD = 128
_STANDARD_ERRORS = 4.5


@dataclass(frozen=True)
class JaccardSimilarity(ABC):
    """A measure that matches two texts if the Jaccard similarity of their shingle sets is at least ``percent``."""

    percent: int

    @abstractmethod
    def shingles(self, texts: pa.Array) -> Ragged:
        """Return the 64-bit hashes of all shingles in each text."""

    @abstractmethod
    def registers(self, shingles: Ragged) -> np.ndarray:
        """Return each text's signature, with 0 for an empty bin."""

    def shingle_sets(self, texts: pa.Array) -> pa.ListArray:
        """Return the distinct shingles of each text."""
        shingles = self.shingles(texts)
        return pa.array(
            [distinct(shingles.row(row)).view(np.int64) for row in range(len(texts))],
            pa.list_(pa.int64()),
        )

    def chance_matches(
        self, size: int, other_sizes: np.ndarray, filled_bins: np.ndarray
    ) -> np.ndarray | float:
        """Return the expected number of collisions in ``filled_bins`` bins for unrelated sets of the given sizes."""
        return 0.0

    def estimate(
        self, registers: np.ndarray, sizes: np.ndarray, row: int, candidates: np.ndarray
    ) -> tuple:
        """Return the estimated similarity of ``row`` to each candidate and the number of bins each estimate uses."""
        signature = registers[row]
        candidate_signatures = registers[candidates]
        both_empty = ((signature | candidate_signatures) == 0).sum(axis=1)
        filled_bins = np.maximum(len(signature) - both_empty, 1)
        matches = (signature == candidate_signatures).sum(axis=1) - both_empty
        return (
            matches - self.chance_matches(sizes[row], sizes[candidates], filled_bins)
        ) / filled_bins, filled_bins

    def worth_verifying(
        self, registers: np.ndarray, sizes: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Prune candidates by set size and estimated similarity (with an error margin), highest estimate first."""
        smaller = np.minimum(sizes[row], sizes[candidates])
        larger = np.maximum(sizes[row], sizes[candidates])
        candidates = candidates[100 * smaller >= self.percent * larger]
        estimates, bins = self.estimate(registers, sizes, row, candidates)
        threshold = self.percent / 100
        plausible = (
            estimates
            >= threshold
            - _STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold) / bins)
            - 1 / bins
        )
        return candidates[plausible][np.argsort(-estimates[plausible])]

    def verify(self, one: np.ndarray, other: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two sorted shingle sets meets the threshold."""
        overlap = np.count_nonzero(
            other.take(other.searchsorted(one), mode="clip") == one
        )
        return 100 * overlap >= self.percent * (len(one) + len(other) - overlap)


def fingerprint(text: Column | str) -> list[Column]:
    """Return a 128-bit hash of the text as the ``FINGERPRINT_COLUMNS``. ``tag`` alone only identifies candidates."""
    return [
        F.xxhash64(text).alias("tag"),
        F.xxhash64(F.lit("check"), text).alias("check"),
    ]


def cluster_similar_texts(
    texts: DataFrame, buckets: DataFrame, measure: JaccardSimilarity
) -> Stored:
    """Return the fingerprint and ``component`` id of every text that is similar to a different text.

    ``texts`` has a ``text`` column and may contain duplicates. ``buckets`` comes from
    ``banding.find_candidate_buckets``.
    """
    buckets = store(buckets)
    candidates = store(buckets.table.select("tag").distinct())
    candidate_texts = candidates.sifted_lookup(
        texts.select(*fingerprint("text"), "text"), ["tag"], "left_semi"
    )
    indexed_texts = store(
        candidate_texts.distinct().withColumn("node", F.monotonically_increasing_id())
    )
    size_bytes = F.octet_length("text") + _SIGNATURE_BYTES
    nodes = store(
        indexed_texts.table.select(
            *FINGERPRINT_COLUMNS, "node", size_bytes.alias("weight")
        )
    )

    members = nodes.lookup(buckets.table, ["tag"]).select(
        "bucket", "node", "weight", F.col("node").alias("root")
    )
    roots = members.select("node", "root").limit(0)
    node_texts = indexed_texts.select("node", "text")
    leaders = store(_select_bucket_leaders(members))
    reach = 0
    while leaders.rows:
        tile_assignments, members = _seat(
            members, leaders.select("bucket", "leader", "anchor"), reach
        )
        components = connected_components(
            _find_edges_in_tiles(tile_assignments, node_texts, measure)
        )
        roots = find_roots(roots, components, "root").unionByName(components.table)
        members = find_roots(members, components, "root")
        leaders = store(_select_bucket_leaders(members))
        if reach and leaders.rows:
            members = _disperse(members, leaders, node_texts, measure)
            leaders = store(_select_bucket_leaders(members))
        reach = max(reach * _SWEEP_GROWTH, 1)

    linked = roots.select(
        F.explode(F.array("node", "root")).alias("node"),
        F.col("root").alias("component"),
    )
    return store(
        nodes.lookup(linked.distinct(), ["node"]).select(
            *FINGERPRINT_COLUMNS, "component"
        )
    )


def with_first_occurrence(
    occurrences: DataFrame, components: Stored, position: Column
) -> DataFrame:
    """Return rows with an exact or near duplicate, adding their component's minimum ``position`` as ``first``.

    ``occurrences`` has one fingerprinted row per occurrence of a text.
    """
    group_keys = ["group_tag", "group_check"]
    grouped = components.lookup(occurrences, FINGERPRINT_COLUMNS, "left").withColumns(
        {
            "group_tag": F.coalesce("component", "tag"),
            "group_check": F.when(F.isnull("component"), F.col("check")),
        }
    )
    first_occurrences = grouped.groupBy(*group_keys).agg(
        F.min(position).alias("first"), F.count("*").alias("rows")
    )
    return (
        store(first_occurrences.filter("rows > 1").drop("rows"))
        .lookup(grouped, group_keys)
        .drop("component", *group_keys)
    )


def _select_bucket_leaders(members: DataFrame) -> DataFrame:
    """Select each multi-component bucket's largest component as ``leader``, and its shortest text as ``anchor``.

    The ``members`` column is the bucket size, and ``outsiders`` counts the members outside that component.
    """
    component_stats = members.groupBy("bucket", "root").agg(
        F.count("*").alias("size"), F.min(F.struct("weight", "node")).alias("shortest")
    )
    largest = F.min(F.struct(-F.col("size"), "shortest", "root"))
    return (
        component_stats.groupBy("bucket")
        .agg(
            F.sum("size").alias("members"),
            (F.sum("size") - F.max("size")).alias("outsiders"),
            largest.alias("best"),
        )
        .filter("outsiders > 0")
        .withColumns(
            {"leader": F.col("best.root"), "anchor": F.col("best.shortest.node")}
        )
        .drop("best")
    )


def _disperse(
    members: DataFrame, leaders: Stored, texts: Stored, measure: JaccardSimilarity
) -> DataFrame:
    """Return unresolved bucket members that can still match, rebucketed by rare shingles if that saves comparisons.

    If most members are already connected, they keep their buckets: near duplicates share many rare
    shingles, each of which could replicate them to another tile. If there are also few non-leader members,
    comparing them with the rest is cheaper than exploding every shingle, so prefix filtering is skipped.
    """

    def estimate_cost(buckets: DataFrame) -> Row:
        non_leader_count = F.col("outsiders").cast("double")
        size = F.col("members")
        return buckets.agg(
            F.sum(non_leader_count * size).alias("comparisons"),
            F.sum(size).alias("members"),
            (2 * F.sum(non_leader_count) > F.sum(size)).alias("mostly_unlinked"),
        ).first()

    members = store(
        leaders.select("bucket").lookup(members, ["bucket"], "left_semi")
    ).table
    current_cost = estimate_cost(leaders.table)
    if (
        not current_cost.mostly_unlinked
        and current_cost.comparisons <= _NON_LEADER_THRESHOLD * current_cost.members
    ):
        return members
    rebucketed = _bucket_by_rare_shingles(
        members.drop("bucket").distinct(), texts, measure
    )
    if (
        current_cost.mostly_unlinked
        and (estimate_cost(_select_bucket_leaders(rebucketed)).comparisons or 0)
        < current_cost.comparisons
    ):
        return rebucketed
    return store(rebucketed.select("node").distinct()).lookup(
        members, ["node"], "left_semi"
    )


def _bucket_by_rare_shingles(
    nodes: DataFrame, texts: Stored, measure: JaccardSimilarity
) -> DataFrame:
    """Apply prefix filtering to bucket similar nodes from different components by their rarest shared shingle.

    ``rest`` is a text's suffix length from that shingle onward, an upper bound on the intersection size.
    The other text's rarer shingles only add to the union, and the bucket's ``fewest`` is a lower bound on
    their count. Shingles that occur in only one component are treated as the rarest and get no bucket.
    """
    shingle_udf = make_text_udf(nodes.sparkSession, measure.shingle_sets, "array<long>")
    shingled = store(
        texts.lookup(nodes, ["node"]).select(
            *nodes.columns, shingle_udf("text").alias("shingles")
        )
    ).table
    shingles = shingled.select(
        *nodes.columns,
        F.size("shingles").cast("long").alias("size"),
        F.explode("shingles").alias("bucket")
    )

    def join_mixed_bucket_stats(df: DataFrame, agg_expr: Column) -> DataFrame:
        bucket_stats = df.groupBy("bucket").agg(
            agg_expr, (F.min("root") < F.max("root")).alias("mixed")
        )
        return store(bucket_stats.filter("mixed").drop("mixed")).lookup(df, ["bucket"])

    size, suffix_length = F.col("size"), F.col("rest")
    frequency_window = Window.partitionBy("node").orderBy(F.desc("owners"), "bucket")
    with_frequency = join_mixed_bucket_stats(shingles, F.count("*").alias("owners"))
    ranked = with_frequency.withColumn(
        "rest", F.row_number().over(frequency_window).cast("long")
    )
    prefixes = store(
        ranked.filter(100 * suffix_length >= measure.percent * size).drop("owners")
    ).table
    with_bounds = join_mixed_bucket_stats(
        prefixes, F.min(size - suffix_length).alias("fewest")
    )
    can_match = 100 * suffix_length >= measure.percent * (size + F.col("fewest"))
    return store(with_bounds.filter(can_match).select("bucket", *nodes.columns)).table


def _seat(
    members: DataFrame, leaders: Stored, reach: int
) -> tuple[DataFrame, DataFrame]:
    """Return the tile assignments for one pass and the bucket members left for later passes.

    Buckets with the same anchor are merged, so near duplicates are compared once rather than once per band.
    Members are hash-partitioned into blocks, with the ``front`` blocks numbered first. A tile pairs one of the
    first ``reach`` front blocks with a later block. When ``reach`` is 0, only the anchor is marked ``front``.
    """
    in_leader = F.col("root") == F.col("leader")
    anchored = (
        leaders.lookup(members, ["bucket"])
        .withColumn("front", ~in_leader if reach else in_leader)
        .drop("leader")
    )
    anchored = store(anchored).table
    distinct_members = anchored.drop("bucket").distinct()

    def count_blocks(condition: Column) -> Column:
        return F.least(
            F.ceil(F.sum(F.when(condition, F.col("weight"))) / BLOCK_BYTES),
            F.count_if(condition),
        )

    is_front = F.col("front")
    block_counts = store(
        distinct_members.groupBy("anchor").agg(
            count_blocks(is_front).alias("ahead"),
            count_blocks(~is_front).alias("behind"),
        )
    )
    num_front_blocks = F.col("ahead")
    num_back_blocks = F.col("behind")
    node_hash = F.xxhash64("node", F.lit(reach))
    block = F.when(is_front, F.pmod(node_hash, num_front_blocks)).otherwise(
        num_front_blocks + F.pmod(node_hash, num_back_blocks)
    )
    num_pivot_blocks = F.least(num_front_blocks, F.lit(max(reach, 1)))

    paired_block = F.col("partner")
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(block < num_pivot_blocks, num_front_blocks + num_back_blocks).otherwise(
            num_pivot_blocks
        )
        - 1,
    )
    tile_id = F.xxhash64(
        "anchor", F.least(block, paired_block), F.greatest(block, paired_block)
    )
    tile_assignments = (
        block_counts.lookup(distinct_members, ["anchor"])
        .withColumn("partner", F.explode(paired_blocks))
        .filter(paired_block != block)
        .select(
            tile_id.alias("tile"), (block < paired_block).alias("pivot"), "node", "root"
        )
    )
    return tile_assignments, block_counts.lookup(anchored, ["anchor"]).filter(
        block >= num_pivot_blocks
    ).select(*members.columns)


def _find_edges_in_tiles(
    tile_assignments: DataFrame, texts: Stored, measure: JaccardSimilarity
) -> DataFrame:
    tiles = (
        texts.lookup(tile_assignments, ["node"])
        .repartition("tile")
        .sortWithinPartitions("tile", F.desc("pivot"), "node")
    )
    return tiles.mapInArrow(
        partial(_compare_batches, measure=measure), "one long, other long"
    )


def _compare_batches(
    batches: Iterator[pa.RecordBatch], measure: JaccardSimilarity
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        offsets = run_offsets(batch["tile"].to_numpy())
        row_bytes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
            + _SIGNATURE_BYTES
        )
        for tile_slice in bounded_slices(
            np.add.reduceat(row_bytes, offsets[:-1]), _SLICE_BYTES
        ):
            tiles = batch[offsets[tile_slice.start] : offsets[tile_slice.stop]]
            sources, targets = (
                np.array(list(_compare_tiles(tiles, measure)), np.int64)
                .reshape(-1, 2)
                .T
            )
            yield pa.record_batch({"one": sources, "other": targets})
        release_memory()


def _compare_tiles(
    tiles: pa.RecordBatch, measure: JaccardSimilarity
) -> Iterator[tuple[int, int]]:
    """Compare each pivot with the later rows in its tile and yield matching roots, skipping already connected rows."""
    shingles = measure.shingles(tiles["text"])
    registers = measure.registers(shingles)
    shingle_sets = [distinct(shingles.row(row)) for row in range(len(tiles))]
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    roots = tiles["root"].to_numpy().copy()
    is_pivot = tiles["pivot"].to_pylist()
    for start, end in pairwise(run_offsets(tiles["tile"].to_numpy()).tolist()):
        for row in range(start, start + sum(is_pivot[start:end])):
            remaining_roots = roots[row + 1 : end]
            candidates = row + 1 + np.flatnonzero(remaining_roots != roots[row])
            for candidate in measure.worth_verifying(
                registers, sizes, row, candidates
            ).tolist():
                if roots[candidate] != roots[row] and measure.verify(
                    shingle_sets[row], shingle_sets[candidate]
                ):
                    yield roots[row], roots[candidate]
                    remaining_roots[remaining_roots == roots[candidate]] = roots[row]
