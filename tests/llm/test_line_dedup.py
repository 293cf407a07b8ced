"""Tests for fuzzy line deduplication, checked against a brute-force comparison of all line pairs."""

import random

from riskframe.llm import linking
from riskframe.llm.line_dedup import (
    dedup_lines,
    drop_duplicate_lines,
    find_duplicate_lines,
)
from riskframe.runtime import create_local_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    brute_force_components,
    documents,
    make_edited_text,
    generate_words,
    shingles,
    add_clashing_columns,
)
from tests.support import rows


def brute_force_line_dedup(texts):
    lines_by_doc = [[] if text is None else text.split("\n") for text in texts]
    shingle_sets = {
        (doc_id, n): shingles(line)
        for doc_id, lines in enumerate(lines_by_doc)
        for n, line in enumerate(lines)
        if line.strip(" \t\r")
    }
    component_ids = brute_force_components(shingle_sets, 80)
    for doc_id, lines in enumerate(lines_by_doc):
        deduped_lines = [
            line
            for n, line in enumerate(lines)
            if component_ids.get((doc_id, n), (doc_id, n)) == (doc_id, n)
        ]
        yield doc_id, "\n".join(deduped_lines) if lines else None, len(lines), len(
            lines
        ) - len(deduped_lines)


def test_keeps_one_line_per_component(spark, no_broadcasts):
    rng = random.Random(1)
    long_line_words = generate_words(0, 30_000)
    base_lines = [
        generate_words(seed, rng.choice([4, 14, 25])) for seed in range(1, 25)
    ]

    def generate_line():
        words = rng.choice(base_lines)
        return make_edited_text(
            words, *rng.sample(range(len(words)), rng.choice([0, 1, 1, 2]))
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 8))) for _ in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "ab\nab\nAB\n\n\nab ",
        make_edited_text(long_line_words),
        make_edited_text(long_line_words, 29_999),
        "ééééé語語語語語語語x\nééééé語語語語語語",
    ]
    expected = list(brute_force_line_dedup(texts))
    assert rows(dedup_lines(documents(spark, texts))) == expected
    assert 100 < sum(removed for *_, removed in expected)


def test_rebuckets_templated_lines_into_small_buckets_without_missing_matches(
    spark, monkeypatch
):
    def spy_disperse(*args):
        members_df = original_disperse(*args)
        max_bucket_sizes.append(
            members_df.groupBy("bucket").count().agg({"count": "max"}).first()[0] or 0
        )
        return members_df

    max_bucket_sizes = []
    original_disperse = linking._disperse
    rng = random.Random(2)
    monkeypatch.setattr(linking, "BLOCK_BYTES", 30_000)
    monkeypatch.setattr(linking, "_disperse", spy_disperse)
    fields = [
        (rng.randrange(10**7, 10**8), rng.randrange(10**7, 10**8)) for _ in range(600)
    ]
    fields += [
        (order, customer // 10**digits)
        for digits, (order, customer) in zip([1, 3, 5] * 20, fields)
    ]
    template = "Order {} was shipped from our main warehouse to the customer with number {} as agreed."
    texts = [template.format(*pair) for pair in fields]
    expected = list(brute_force_line_dedup(texts))
    assert rows(dedup_lines(documents(spark, texts))) == expected
    assert sum(removed for *_, removed in expected) >= 60 and max(max_bucket_sizes) < 20


def test_threshold_is_inclusive_and_matches_are_transitive(spark):
    # Ordered by length, the lines have 3, 4, 5 and 6 shingles, each adding one to the previous line.
    texts = ["abcdefg\nabcdefghij", "abcdefgh", "abcdefghi"]
    assert rows(find_duplicate_lines(documents(spark, texts)).drop("text_hash")) == [
        (1, 0, 0, 1),
        (2, 0, 0, 1),
    ]


def test_drops_documents_emptied_by_dedup_and_keeps_edge_case_rows(spark):
    records = [
        (1, "first line\nmine"),
        (1, "first line\nmine"),
        (1, "other\nfirst line"),
        (2, "mine\n \nmine"),
    ]
    records += [(None, "no id"), (3, "no id\nrest"), (4, None), (5, "\n")]
    deduped_df = drop_duplicate_lines(
        add_clashing_columns(
            create_local_table(spark, records, "doc_id long, text string")
        )
    )
    assert rows(deduped_df, "doc_id", "text") == [
        *records[:2],
        (1, "other"),
        (3, "rest"),
        (4, None),
        (5, "\n"),
        records[4],
    ]
    assert_clashing_columns_preserved(deduped_df)


def test_handles_empty_input(spark):
    assert rows(dedup_lines(documents(spark, []))) == []
