"""Locality-sensitive hashing (LSH) banding: find texts whose signatures match on an entire band.

Each text has dozens of bands, and nearly all of them have no match. They are therefore shuffled as 12 bytes
each, packed into one block per target shard, and only members of shared buckets are expanded into rows.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.llm.ragged import (
    Ragged,
    binary_array,
    distinct,
    hash_columns,
    string_bytes,
)
from riskframe.llm.tasks import prepare_workers, release_memory, run_offsets
from riskframe.runtime import get_cluster_parallelism

_BANDS_PER_SHARD = 1_000_000
_MAX_TASKS = 100_000
_KEY_BITS = np.uint64(32)
_LARGE_BUCKET_SIZE = 8
_ROWS_IN_CACHE = 400

Signatures = Callable[[pa.RecordBatch], np.ndarray]


def bin_maxima(shingles: Ragged, hash_values: np.ndarray, num_bins: int) -> np.ndarray:
    """Apply one-permutation hashing: return a row per text with the maximum 16-bit hash value per bin, 0 if empty.

    The top 12 bits of a shingle's hash determine its bin.
    """
    flat_indices = ((shingles.values >> np.uint64(52)).view(np.int64) * num_bins) >> 12
    flat_indices += np.repeat(
        np.arange(len(shingles.lengths)) * num_bins, shingles.lengths
    )
    registers = np.zeros((len(shingles.lengths), num_bins), np.uint16)
    np.maximum.at(registers.ravel(), flat_indices, hash_values)
    return registers


def densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin in its own fixed pseudorandom probe sequence.

    Otherwise short texts would collide on bands of empty bins. Each iteration doubles the number of bins probed.
    """
    by_bin = registers.T.copy()
    rng = np.random.default_rng(0)
    for _ in range(len(by_bin).bit_length() + 4):
        by_bin += by_bin[rng.permutation(len(by_bin))] * (by_bin == 0)
    return by_bin.T


def find_candidate_buckets(
    df: DataFrame, num_rows: int, signatures: Signatures, bands: int, band_width: int
) -> DataFrame:
    """Return ``(bucket, tag)`` rows for every band hash shared by two or more distinct tags.

    ``df`` has ``num_rows`` rows with a ``tag``, equal for duplicates, and the columns that ``signatures`` reads.
    To avoid skew, a bucket that is large within one batch sends only a few members to its shard and is also
    sent in full to a separate route. Small buckets with identical members are deduplicated.
    """
    prepare_workers(df.sparkSession)
    shards = max(
        num_rows * bands // _BANDS_PER_SHARD + 1,
        get_cluster_parallelism(df.sparkSession),
    )
    shard_bands = partial(
        _partition_band_hashes,
        signatures=signatures,
        bands=bands,
        band_width=band_width,
        shards=shards,
    )
    return (
        df.mapInArrow(shard_bands, "route long, shard long, keys binary, tags binary")
        .repartition(min(shards, _MAX_TASKS), "route")
        .groupBy("route")
        .applyInArrow(_filter_shared_buckets, "bucket long, tag long")
        .distinct()
    )


def _partition_band_hashes(
    batches: Iterator[pa.RecordBatch],
    signatures: Signatures,
    bands: int,
    band_width: int,
    shards: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tags, first_indices = np.unique(batch["tag"].to_numpy(), return_index=True)
        registers = signatures(batch.take(first_indices))
        chunks = np.split(
            registers, range(_ROWS_IN_CACHE, len(registers), _ROWS_IN_CACHE)
        )
        hashes = np.hstack(
            [
                hash_columns(*_reshape_by_band(densify(chunk), bands, band_width))
                for chunk in chunks
            ]
        )
        hashes += hash_columns(np.arange(bands, dtype=np.uint64))[:, None]
        buckets = (hashes % (np.uint64(shards) << _KEY_BITS)).ravel()

        order = np.argsort(buckets)
        buckets = buckets[order]
        members = np.tile(tags, bands)[order]
        sizes = np.diff(run_offsets(buckets))
        hot_idx = np.flatnonzero(np.repeat(sizes > _LARGE_BUCKET_SIZE, sizes))
        overflow_idx = hot_idx[_LARGE_BUCKET_SIZE:][
            buckets[hot_idx[_LARGE_BUCKET_SIZE:]]
            == buckets[hot_idx[:-_LARGE_BUCKET_SIZE]]
        ]
        yield _group_by_shard(
            np.delete(buckets, overflow_idx), np.delete(members, overflow_idx)
        )
        yield _group_by_shard(
            buckets[hot_idx], members[hot_idx], route=int(np.bitwise_xor.reduce(tags))
        )
    release_memory()


def _reshape_by_band(signatures: np.ndarray, bands: int, band_width: int) -> np.ndarray:
    return signatures.T[: bands * band_width].reshape(band_width, bands, -1)


def _group_by_shard(
    buckets: np.ndarray, tags: np.ndarray, route: int | None = None
) -> pa.RecordBatch:
    """Pack sorted buckets into one row per shard. The shuffle key is ``route`` if given, otherwise the shard id."""
    shards = (buckets >> _KEY_BITS).view(np.int64)
    offsets = run_offsets(shards)
    shards = shards[offsets[:-1]]
    return pa.record_batch(
        {
            "route": shards if route is None else np.full(len(shards), route),
            "shard": shards,
            "keys": binary_array(Ragged(buckets.astype(np.uint32), offsets)),
            "tags": binary_array(Ragged(tags, offsets)),
        }
    )


def _filter_shared_buckets(group: pa.Table) -> pa.Table:
    keys, tags = (
        string_bytes(group[name].combine_chunks()) for name in ("keys", "tags")
    )
    buckets = np.repeat(
        group["shard"].to_numpy() << int(_KEY_BITS), keys.lengths // 4
    ) | keys.values.view(np.uint32)
    order = np.argsort(buckets)
    sizes = np.diff(run_offsets(buckets[order]))
    order = order[np.repeat(sizes > 1, sizes)]
    buckets = buckets[order]
    tags = tags.values.view(np.int64)[order]

    tags = tags[np.lexsort((tags, buckets))]
    unique_idx = distinct(np.concatenate([run_offsets(buckets), run_offsets(tags)]))[
        :-1
    ]
    buckets = buckets[unique_idx]
    tags = tags[unique_idx]
    offsets = run_offsets(buckets)
    sizes = np.diff(offsets)
    # A bucket smaller than _LARGE_BUCKET_SIZE was not truncated, so the hash of its members can serve as its id.
    member_hashes = np.add.reduceat(
        hash_columns(tags.view(np.uint64)), offsets[:-1]
    ).view(np.int64)
    bucket_ids = np.where(
        sizes < _LARGE_BUCKET_SIZE, member_hashes, buckets[offsets[:-1]]
    )
    return pa.table({"bucket": np.repeat(bucket_ids, sizes), "tag": tags}).filter(
        np.repeat(sizes > 1, sizes)
    )
