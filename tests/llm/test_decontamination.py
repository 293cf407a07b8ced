"""Tests for benchmark decontamination, checked against a brute-force comparison of all word windows."""

import random
import re
from itertools import combinations

import pytest

from riskframe.llm import decontamination
from riskframe.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from riskframe.runtime import create_local_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    make_edited_text,
    get_executed_plan,
    generate_words,
    add_clashing_columns,
)
from tests.support import rows

BENCHMARK_ITEM = generate_words(1, 30)


def benchmark(spark, items):
    return create_local_table(spark, items, "item_id long, text string")


def overlaps(text, item):
    doc_words, item_words = (
        re.findall(r"[^\W_]+", part.lower()) for part in (text, item)
    )
    return any(
        sum(
            a != b
            for a, b in zip(
                doc_words[doc_start : doc_start + 13],
                item_words[item_start : item_start + 13],
            )
        )
        <= 2
        for doc_start in range(len(doc_words) - 12)
        for item_start in range(len(item_words) - 12)
    )


def test_flags_overlaps_with_at_most_two_substitutions(spark):
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = [
        f"before it {make_edited_text(BENCHMARK_ITEM[5:18], *positions)} and after"
        for positions in substitutions
    ]
    flagged_df = flag_contaminated(
        documents(spark, texts),
        benchmark(spark, [(7, make_edited_text(BENCHMARK_ITEM))]),
    )
    assert rows(flagged_df, "doc_id", "contaminated") == [
        (n, len(positions) <= 2) for n, positions in enumerate(substitutions)
    ]


def test_matches_brute_force_with_many_random_seed_hits(spark, no_broadcasts):
    rng = random.Random(2)
    texts, items = (
        [" ".join(rng.choices("abc", k=rng.randint(13, 45))) for _ in range(n)]
        for n in (150, 6)
    )
    flagged_df = flag_contaminated(
        documents(spark, texts), benchmark(spark, enumerate(items))
    )
    expected = [
        (n, [i for i, item in enumerate(items) if overlaps(text, item)])
        for n, text in enumerate(texts)
    ]
    assert (
        rows(flagged_df, "doc_id", "item_ids") == expected
        and 20 < sum(bool(ids) for _, ids in expected) < 130
    )


def test_full_mask_fallback_finds_same_overlaps_as_spaced_seeds(
    spark, monkeypatch, no_broadcasts
):
    rng = random.Random(3)
    texts, items = (
        [" ".join(rng.choices("ab", k=rng.randint(7, 22))) for _ in range(n)]
        for n in (120, 20)
    )
    docs = documents(spark, texts)
    items = benchmark(spark, [(None, items[0]), *enumerate(items[1:])])
    expected = rows(find_benchmark_overlaps(docs, items))
    monkeypatch.setattr(decontamination, "CROWDED_PLACES", 1)
    assert rows(find_benchmark_overlaps(docs, items)) == expected
    clean_ids = sorted(set(range(len(texts))) - {doc_id for doc_id, *_ in expected})
    assert (
        rows(drop_contaminated(docs, items), "doc_id") == [(n,) for n in clean_ids]
        and 10 < len(clean_ids) < 110
    )


@pytest.mark.parametrize(("length", "leaks"), [(10, False), (11, True)])
def test_shared_template_is_verified_at_most_once_per_occurrence(
    spark, monkeypatch, length, leaks
):
    def make_templated_text(text_id):
        unique_words = [f"own{text_id}x{position}" for position in range(8)]
        return make_edited_text(
            [*unique_words[:4], *BENCHMARK_ITEM[:length], *unique_words[4:]]
        )

    def spy_verify(candidates_df, search):
        assert candidates_df.count() == (3_400 if leaks else 0)
        return original_verify(candidates_df, search)

    original_verify = decontamination._verified
    monkeypatch.setattr(decontamination, "_verified", spy_verify)
    texts = [
        *map(make_templated_text, range(400)),
        " ".join(map(make_templated_text, range(400, 3_400))),
    ]
    items = benchmark(spark, enumerate(map(make_templated_text, range(5_000, 5_400))))
    assert drop_contaminated(documents(spark, texts), items).count() == (
        0 if leaks else len(texts)
    )


def test_duplicate_items_are_reported_by_smallest_id(spark):
    items = benchmark(
        spark, [(n, make_edited_text(BENCHMARK_ITEM)) for n in range(500, 4, -1)]
    )
    assert rows(
        flag_contaminated(documents(spark, [make_edited_text(BENCHMARK_ITEM)]), items),
        "item_ids",
    ) == [([5],)]


def test_locates_overlap_at_end_of_long_text_ignoring_case_and_punctuation(spark):
    text = (
        make_edited_text(generate_words(3, 200_000))
        + " "
        + ",\n".join(BENCHMARK_ITEM).upper()
    )
    overlaps_df = find_benchmark_overlaps(
        documents(spark, [text]),
        benchmark(spark, [(7, make_edited_text(BENCHMARK_ITEM))]),
    )
    assert rows(overlaps_df.drop("text_hash")) == [(0, 7, 200_000, 200_030)]
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(overlaps_df)
    )


def test_short_items_require_exact_match_and_minimum_length(spark):
    eight_words = generate_words(4, 8)
    seven_words = generate_words(5, 7)
    items = benchmark(
        spark, [(1, make_edited_text(eight_words)), (2, make_edited_text(seven_words))]
    )
    docs = documents(
        spark,
        [
            make_edited_text(eight_words),
            make_edited_text(eight_words, 4),
            f"x {make_edited_text(seven_words)} y",
        ],
    )
    assert rows(drop_contaminated(docs, items), "doc_id") == [(1,), (2,)]


def test_handles_nulls_duplicates_and_clashing_columns(spark):
    leaked_text = make_edited_text(BENCHMARK_ITEM)
    items = benchmark(
        spark,
        [(7, leaked_text), (7, leaked_text), (None, leaked_text), (8, None), (9, "")],
    )
    records = [
        (1, leaked_text),
        (1, leaked_text),
        (1, "clean"),
        (None, leaked_text),
        *((2, text) for text in EDGE_CASE_TEXTS),
    ]
    docs = add_clashing_columns(
        create_local_table(spark, records, "doc_id long, text string"), "Contaminated"
    )
    flagged_df = flag_contaminated(docs, items)
    assert flagged_df.count() == len(records)
    actual = rows(
        flagged_df.filter("contaminated"), "doc_id", "item_ids", "overlap_words"
    )
    assert actual == [(1, [7], 30), (1, [7], 30), (None, [7], 30)]
    assert_clashing_columns_preserved(flagged_df)


def test_handles_empty_corpus_or_benchmark(spark):
    assert rows(
        drop_contaminated(
            documents(spark, [make_edited_text(BENCHMARK_ITEM)]), benchmark(spark, [])
        ),
        "doc_id",
    ) == [(0,)]
    assert (
        rows(
            flag_contaminated(
                documents(spark, []),
                benchmark(spark, [(1, make_edited_text(BENCHMARK_ITEM))]),
            )
        )
        == []
    )


def test_rejects_masks_that_can_miss_overlaps():
    with pytest.raises(ValueError, match="can miss"):
        SpacedSeeds(masks=("111111",))
