"""Tests for near-duplicate document detection, checked against a brute-force comparison of all pairs."""

import random

import numpy as np
import pytest

from riskframe.llm import linking
from riskframe.llm.banding import densify
from riskframe.llm.near_duplicates import (
    BUCKETS,
    HyperMinHash,
    drop_near_duplicates,
    near_duplicate_components,
)
from riskframe.llm.ragged import Ragged
from riskframe.runtime import create_local_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    brute_force_components,
    documents,
    make_edited_text,
    generate_words,
    add_clashing_columns,
    word_shingles,
)
from tests.support import rows


def assert_matches_brute_force(spark, texts):
    shingle_sets = dict(enumerate(map(word_shingles, texts)))
    expected = [
        (n, len(shingle_sets[n]), component_id, n == component_id)
        for n, component_id in brute_force_components(shingle_sets, 75).items()
    ]
    assert (
        rows(near_duplicate_components(documents(spark, texts)).drop("text_hash"))
        == expected
    )
    return [component_id for _, _, component_id, _ in expected]


def test_matches_brute_force_on_edge_case_long_and_borderline_texts(spark):
    seven_words = generate_words(1, 7)
    long_doc_words = generate_words(2, 150_000)
    borderline_texts = [
        " ".join(seven_words),
        " ".join([*seven_words, "more"]),
        " ".join(["x", "y", *seven_words]),
    ]
    normalization_texts = [
        "Same WORDS here",
        "same\twords\n here ",
        "É",
        "é",
        "a\u00a0b",
        "a b",
    ]
    long_texts = [
        make_edited_text(long_doc_words),
        make_edited_text(long_doc_words, 5, 149_990),
        make_edited_text(long_doc_words[:100_000]),
    ]
    component_ids = assert_matches_brute_force(
        spark,
        [
            *borderline_texts,
            *normalization_texts,
            *long_texts,
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ],
    )
    assert component_ids[:12] == [0, 0, 2, 3, 3, 5, 6, 7, 8, 9, 9, 11]


def test_tiling_skewed_buckets_preserves_all_matches(spark, no_broadcasts, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_BYTES", 30_000)
    rng = random.Random(3)
    prefix_words = generate_words(4, 60)
    base_words = generate_words(5, 260)
    shared_prefix_texts = [
        " ".join(prefix_words + generate_words(100 + n, rng.randint(6, 30)))
        for n in range(120)
    ]
    variants = [
        make_edited_text(base_words[:100], *rng.sample(range(100), 2))
        for _ in range(120)
    ]
    chained_texts = [
        " ".join(base_words[start : start + 80])
        for start in rng.sample(range(100, 180, 8), 10)
    ]
    component_ids = assert_matches_brute_force(
        spark, [*shared_prefix_texts, *variants, *chained_texts, *[variants[0]] * 100]
    )
    assert (
        set(component_ids[240:250]) == {240}
        and 50 < len(set(component_ids[:120])) < 120
    )


def test_skips_pairwise_comparison_for_texts_sharing_only_a_template(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "BLOCK_BYTES", 10_000)
    reach_args, original_seat = [], linking._seat
    monkeypatch.setattr(
        linking,
        "_seat",
        lambda *args: reach_args.append(args[-1]) or original_seat(*args),
    )
    texts = [
        " ".join(generate_words(7, 84) + generate_words(100 + n, 20))
        for n in range(300)
    ]
    assert near_duplicate_components(documents(spark, texts)).filter(
        "kept"
    ).count() == 300 and reach_args == [0, 1]


def test_few_outliers_do_not_explode_near_duplicate_cluster_into_shingle_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "BLOCK_BYTES", 5_000)
    stored_steps, original_store = [], linking.store
    monkeypatch.setattr(
        linking,
        "store",
        lambda df: stored_steps.append(original_store(df)) or stored_steps[-1],
    )
    base_words = generate_words(8, 200)
    near_duplicates = [
        make_edited_text(base_words, position) for position in range(5, 195, 2)
    ]
    outliers = [
        " ".join(base_words[:164] + generate_words(300 + n, 36)) for n in range(12)
    ]
    component_ids = assert_matches_brute_force(spark, [*near_duplicates, *outliers])
    assert component_ids == [0] * len(near_duplicates) + list(
        range(len(near_duplicates), len(component_ids))
    )
    assert not any("shingles" in step.table.columns for step in stored_steps)


def test_keeps_one_row_per_component_with_null_or_duplicate_ids_and_clashing_columns(
    spark,
):
    words = generate_words(6, 100)
    records = [
        (5, make_edited_text(words, 9)),
        (3, make_edited_text(words)),
        (3, make_edited_text(words)),
        (None, make_edited_text(words)),
    ]
    records += [(None, "no id"), (5, "the same id"), (7, None), (8, None)]
    deduped_df = drop_near_duplicates(
        add_clashing_columns(
            create_local_table(spark, records, "doc_id long, text string"), "kept"
        )
    )
    assert rows(deduped_df, "doc_id", "text") == [
        records[1],
        records[5],
        (7, None),
        (8, None),
        (None, "no id"),
    ]
    assert_clashing_columns_preserved(deduped_df)


def test_handles_empty_input(spark):
    assert rows(drop_near_duplicates(documents(spark, []))) == []


def test_register_encodes_leading_zeros_and_mantissa_of_min_hash():
    bucket_3_prefix = 3 << 56
    hashes = np.array(
        [bucket_3_prefix | 0b1_0000000101 << 38, bucket_3_prefix | 1 << 51], np.uint64
    )
    (registers,) = HyperMinHash().registers(Ragged.of_lengths(hashes, [2]))
    assert (
        divmod(int(registers[3]), 1024) == (1 + 3, 1023 - 0b101)
        and np.count_nonzero(registers) == 1
    )


def test_jaccard_estimate_corrects_for_random_collisions():
    minhash = HyperMinHash()
    sizes = np.full(600, 3_000)
    hashes = np.random.default_rng(0).integers(0, 2**64, sizes.sum(), np.uint64)
    registers = minhash.registers(Ragged.of_lengths(hashes, sizes))
    candidate_rows = np.arange(300, 600)
    raw_estimate = np.mean(
        [registers[row] == registers[candidate_rows] for row in range(300)]
    )
    corrected_estimate = np.mean(
        [
            minhash.estimate(registers, sizes, row, candidate_rows)[0]
            for row in range(300)
        ]
    )
    assert raw_estimate > 1.5e-4 and abs(corrected_estimate) < raw_estimate / 10


@pytest.mark.parametrize("union", [4, 8, 40, 2_000])
def test_pairs_at_threshold_share_lsh_band_and_pass_estimate_filter(union):
    minhash, num_pairs = HyperMinHash(), 2_000
    hashes = np.random.default_rng(union).integers(
        0, 2**64, (num_pairs, union), np.uint64
    )
    sizes = np.repeat([union, union * 3 // 4], num_pairs)
    registers = minhash.registers(
        Ragged.of_lengths(np.append(hashes, hashes[:, : sizes[-1]]), sizes)
    )
    superset_bands, subset_bands = densify(registers)[:, : BUCKETS - 1].reshape(
        2, num_pairs, minhash.band_width, -1
    )
    assert (superset_bands == subset_bands).all(axis=1).any(axis=1).all()
    assert all(
        len(minhash.worth_verifying(registers, sizes, n, np.array([num_pairs + n])))
        for n in range(num_pairs)
    )
