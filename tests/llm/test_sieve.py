"""Tests for the Bloom filter and for joins that use it to prefilter rows before the shuffle."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskframe.llm import sieve
from riskframe.llm.sieve import build_bloom_filter
from riskframe.llm.steps import store

NOTES = {
    (7, "a"): "hot",
    (None, "a"): "no id",
    (3, None): "no tag",
    (-1, "a"): "unused",
}


def test_bloom_filter_has_no_false_negatives_and_about_one_percent_false_positives(
    spark,
):
    candidates_df, absent_df = build_bloom_filter(
        spark.range(20_000), ["id"], 20_000
    ).split(spark.range(120_000))
    assert absent_df.agg(F.min("id")).first()[0] >= 20_000
    assert candidates_df.count() == 120_000 - absent_df.count() < 21_500


def test_saturated_bloom_filter_has_bounded_size_and_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "_MOST_BLOCKS", 3)
    bloom_filter = build_bloom_filter(spark.range(20_000), ["id"], 20_000)
    assert (
        bloom_filter.table.count() == 3
        and bloom_filter.split(spark.range(20_000))[1].isEmpty()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("notes", [{}, NOTES])
def test_bloom_filtered_lookup_matches_null_safe_join(spark, no_broadcasts, notes, how):
    keys = [(7, "a")] * 4_000 + [
        (number, tag) for number in (None, *range(500)) for tag in ("a", "b", None)
    ]
    expected = {
        "inner": [(*key, notes[key]) for key in keys if key in notes],
        "left": [(*key, notes.get(key)) for key in keys],
        "left_semi": [key for key in keys if key in notes],
        "left_anti": [key for key in keys if key not in notes],
    }
    lookup_df = spark.createDataFrame(
        [(*key, note) for key, note in notes.items()],
        "id long, tag string, note string",
    )
    joined_df = store(lookup_df).sifted_lookup(
        spark.createDataFrame(keys, "id long, tag string"), ["id", "tag"], how
    )
    assert Counter(map(tuple, joined_df.collect())) == Counter(expected[how])
