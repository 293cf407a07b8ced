"""Tests for the token, message, decision and time column expressions."""

import json
import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskframe.functions import clock, decisions, messages, tokens
from tests.awkward import INVALID_TOKENS, MISSING_TOKENS, EDGE_CASE_NUMBERS
from tests.support import parse_utc, evaluate


@pytest.fixture(scope="module")
def x(spark):
    return F.col("x")


def test_parses_numeric_missing_and_invalid_tokens(spark, x):
    parsed = evaluate(
        spark,
        tokens.parse_number_token(x, bad=-99.0),
        EDGE_CASE_NUMBERS + MISSING_TOKENS + INVALID_TOKENS,
    )
    assert parsed == [
        *map(float, EDGE_CASE_NUMBERS),
        *[None] * len(MISSING_TOKENS),
        *[-99.0] * len(INVALID_TOKENS),
    ]


def test_token_positions_are_preserved(spark, x):
    assert evaluate(spark, tokens.payload_to_vector(x), ["1.5,,True", "", None]) == [
        [1.5, None, None],
        [None],
        None,
    ]
    assert evaluate(spark, tokens.token_count(x), ["1.5,,é", "", ",", None]) == [
        3,
        1,
        2,
        None,
    ]
    assert evaluate(spark, tokens.slice_tokens(x, 1, 2), ["a", "a,b", "a,b,c,d,e"]) == [
        ["", ""],
        ["b", ""],
        ["b", "c"],
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.none() | st.floats(allow_nan=False, allow_infinity=False), min_size=1
        ),
        min_size=20,
    )
)
def test_csv_and_json_payloads_round_trip_exactly(spark, x, vectors):
    assert (
        evaluate(
            spark,
            tokens.payload_to_vector(tokens.vector_to_payload(x)),
            vectors,
            "array<double>",
        )
        == vectors
    )
    assert (
        evaluate(
            spark,
            messages.parse_request_vector(messages.build_request_json(x)),
            vectors,
            "array<double>",
        )
        == vectors
    )


def test_normalize_payload_preserves_number_formatting(spark, x):
    assert evaluate(spark, tokens.normalize_payload(x), [", 1E3\t,,NaN,+.5,\n"]) == [
        "nan,1E3,nan,nan,+.5,nan"
    ]


def test_feature_position_rejects_unknown_names():
    assert tokens.feature_position(["a", "b"], "b") == 1
    with pytest.raises(ValueError, match="not in the feature list"):
        tokens.feature_position(["a", "b"], "B")


def test_extract_json_requires_single_complete_object(spark, x):
    # The malformed inputs are synthetic.
    texts = [
        '{"a": 1}',
        ' {"b": [2], "a": 1}\n',
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1},{"a": 1}',
        '[{"a": 1}]',
        "{'a': 1}",
        "",
    ]
    assert evaluate(spark, messages.extract_json(x, "a", "int"), texts) == [
        1,
        1,
        *[None] * 6,
    ]


def test_response_contains_only_probability_and_risk_level(spark, x):
    (response,) = evaluate(
        spark, F.to_json(messages.build_response(x)), [0.5], "double"
    )
    assert json.loads(response) == {"probability_of_default": 0.5, "risk_level": "high"}
    probability = messages.extract_json(x, "probability_of_default", "double")
    assert evaluate(spark, probability, [response, '{"detail": "busy"}', "<html>"]) == [
        0.5,
        None,
        None,
    ]


def test_standard_responses_bypass_json_parser(spark, x, monkeypatch):
    monkeypatch.setattr(messages, "extract_json", lambda *_: F.lit("parsed"))
    probabilities = [0.0, 1.0, 0.1 + 0.2, 1e-7, 5e-324]
    responses = evaluate(
        spark, F.to_json(messages.build_response(x)), probabilities, "double"
    )
    indented = [json.dumps(json.loads(text), indent=2) for text in responses]
    assert (
        evaluate(
            spark,
            tokens.parse_number_token(messages.extract_probability_token(x)),
            responses + indented,
        )
        == probabilities * 2
    )


def test_probability_extraction_matches_json_parser(spark, x):
    # The edge-case and malformed responses are synthetic.
    format_response = '{{"probability_of_default":{},"risk_level":{}}}'.format
    values = [
        "0",
        "7",
        "0.50",
        "-0",
        "-0.0",
        "01",
        "1.",
        ".5",
        "+1",
        "1e",
        "1E-05",
        "1e-999",
        "1e999",
        "NaN",
        "null",
    ]
    values += [
        '"0.5"',
        '" 0.5 "',
        "[0.5]",
        "true",
        "٣",
        "0." + "3" * 99,
        "0." + "3" * 2_000,
    ]
    levels = [
        '"low"',
        '""',
        "null",
        '"é"',
        '"a\\"b"',
        '"a\nb"',
        '"low","probability_of_default":0.75',
    ]
    valid = format_response("0.25", '"low"')
    responses = [format_response(value, level) for value in values for level in levels]
    responses += [
        f" {valid}\n",
        f"\f{valid}",
        f"{valid} x",
        f"[{valid}]",
        valid * 2,
        valid[:-1],
        valid.upper(),
        "",
        None,
    ]
    parsed = messages.extract_json(x, "probability_of_default", "string")
    actual, expected = (
        evaluate(spark, tokens.parse_number_token(token), responses)
        for token in (messages.extract_probability_token(x), parsed)
    )
    assert repr(actual) == repr(expected) and {0.25, 0.5, 0.75, None} < set(actual)


def test_high_risk_threshold_is_inclusive(spark, x):
    probabilities = [0.5, math.nextafter(0.5, 0), None]
    assert evaluate(spark, decisions.predicted_class(x), probabilities, "double") == [
        1,
        0,
        None,
    ]
    assert evaluate(spark, decisions.risk_level(x), probabilities, "double") == [
        "high",
        "low",
        None,
    ]


def test_match_and_drift_thresholds_are_exclusive(spark, x):
    assert evaluate(
        spark, decisions.scores_match(x, F.lit(0.0)), [0.0001, 0.00009], "double"
    ) == [False, True]
    drifted = decisions.has_drifted(decisions.z_score(x, F.lit(10.0), F.lit(2.0)))
    assert evaluate(spark, drifted, [16.0, 16.002, 3.9, None], "double") == [
        False,
        True,
        True,
        False,
    ]


def test_round_report_rounds_half_to_even(spark, x):
    assert evaluate(
        spark, decisions.round_report(x, 2), [0.125, 0.135, 3.001], "double"
    ) == [0.12, 0.14, 3.0]


def test_log_loss_stays_finite_for_extreme_margins(spark, x):
    assert evaluate(spark, decisions.log_loss(x), [0.0, -1000.0, 1000.0], "double") == [
        math.log(2),
        1000.0,
        0.0,
    ]


def test_datetime_functions_use_utc(spark, x):
    timestamps = [
        parse_utc("2026-03-08T02:30:59.999999"),
        parse_utc("1969-12-31T23:59:59.5"),
    ]
    assert evaluate(spark, clock.utc_hour(x), timestamps, "timestamp") == [
        parse_utc("2026-03-08T02:00"),
        parse_utc("1969-12-31T23:00"),
    ]
    assert evaluate(spark, clock.utc_date(x), timestamps, "timestamp") == [
        date(2026, 3, 8),
        date(1969, 12, 31),
    ]
    formatted = evaluate(
        spark, clock.format_timestamp(x), [*timestamps, None], "timestamp"
    )
    assert formatted == ["2026-03-08T02:30:59Z", "1969-12-31T23:59:59Z", None]


def test_only_valid_utc_timestamps_are_parsed(spark, x):
    texts = [
        "2026-03-08T02:30:59Z",
        "2026-02-29T00:00:00Z",
        "2026-03-08T24:00:00Z",
        "2026-03-08T02:30:59Z\n",
        "soon",
    ]
    assert evaluate(spark, clock.parse_timestamp(x), texts) == [
        parse_utc("2026-03-08T02:30:59"),
        *[None] * 4,
    ]
