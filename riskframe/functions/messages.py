"""Parse and build JSON messages for the serving routes and the capture log."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.functions.decisions import risk_level
from riskframe.functions.tokens import (
    INVALID_VALUE,
    parse_number_token,
    vector_to_payload,
)
from riskframe.policy import PROBABILITY_COL

# Match only valid JSON with values within the parser's length limits, so the regex and the parser agree.
_PLAIN_NUMBER = r"[0-9](?:\.[0-9]{1,99})?(?:[eE]-[0-9]{1,3})?"
_PLAIN_RESPONSE = r"[ \t\r\n]*+".join(
    [
        r"\A",
        r"\{",
        f'"{PROBABILITY_COL}"',
        ":",
        f"({_PLAIN_NUMBER})",
        ",",
        '"risk_level"',
        ":",
        r'"\w{0,99}"',
        r"\}",
        r"\z",
    ]
)


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse ``text`` into a struct of type ``schema``; return null unless it is exactly one complete JSON object.

    ``from_json`` alone returns a struct of nulls for truncated input and ignores trailing content.
    To detect both, the text is wrapped in an array and followed by a sentinel element. The sentinel holds
    the text's hash, so input that closes the array early cannot forge it.
    """
    digest = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(',{"_end":'), digest.cast("string"), F.lit("}]")
    )
    element_schema = schema.replace("struct<", "struct<_end: string, ", 1)
    parsed = F.from_json(
        wrapped, f"array<{element_schema}>", {"allowSingleQuotes": "false"}
    )

    def unwrap_if_complete(pair: Column) -> Column:
        is_complete = (F.size(pair) == 2) & (
            F.get(pair, 1)["_end"] == digest.cast("string")
        )
        return F.when(is_complete, pair[0].dropFields("_end"))

    # transform binds the array to a lambda variable, so it is parsed once despite being referenced three times.
    return F.transform(F.array(parsed), unwrap_if_complete)[0]


def extract_json(text: Column, field: str, data_type: str) -> Column:
    """Extract a JSON field; return null if it is missing, has the wrong type, or the text is not a JSON object."""
    return parse_json_object(text, f"struct<{field}: {data_type}>")[field]


def parse_request_vector(body: Column) -> Column:
    """Parse a JSON request's ``features`` array, with null for missing and ``INVALID_VALUE`` for invalid elements.

    Nearly all arrays contain plain numbers and parse four times faster as doubles; only the rest
    fall back to being parsed as strings.
    """
    as_numbers = F.transform(
        extract_json(body, "features", "array<double>"),
        lambda value: F.when(F.abs(value) < math.inf, value).when(
            ~F.isnan(value), INVALID_VALUE
        ),
    )
    # A bare NaN comes back quoted when parsed as a string, so mask escaped quotes inside strings first.
    masked_body = F.regexp_replace(body, r'\\(?:[\\"]|u0022)', "?")
    as_tokens = F.transform(
        extract_json(masked_body, "features", "array<string>"),
        lambda token: F.when(token.isNull(), INVALID_VALUE).when(
            token != '"NaN"', parse_number_token(token, INVALID_VALUE)
        ),
    )
    return F.coalesce(as_numbers, as_tokens)


def build_request_json(vector: Column) -> Column:
    """Build the JSON request for a feature vector, with a bare ``NaN`` for each missing value."""
    return F.concat(
        F.lit('{"features":['), vector_to_payload(vector, missing="NaN"), F.lit("]}")
    )


def build_response(probability: Column) -> Column:
    """Build the struct that serialises to the JSON response."""
    return F.struct(
        probability.alias(PROBABILITY_COL), risk_level(probability).alias("risk_level")
    )


def extract_probability_token(text: Column) -> Column:
    """Extract a response's probability as a string; return null if it is missing or the text is not a JSON object.

    Text in the ``build_response`` format takes a regex fast path, at under half the cost of parsing it.
    Anything else falls back to the JSON parser.
    """
    regex_match = F.get(F.regexp_extract_all(text, F.lit(_PLAIN_RESPONSE)), 0)
    return F.coalesce(regex_match, extract_json(text, PROBABILITY_COL, "string"))
