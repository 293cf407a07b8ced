"""Parse and format payloads: the comma-separated strings used to store, send and log feature vectors.

Ignoring surrounding whitespace, a token is a *number* (a finite decimal in ASCII digits), *missing*
(empty, or case-insensitive ``nan``) or *invalid* (anything else). A plain cast is too lenient to
distinguish them: it also accepts ``inf``, ``1d`` and hexadecimal.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = r"[ \t\r\n]"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Sentinel for an invalid token in a parsed vector. Missing values are null, so NaN is unambiguous.
INVALID_VALUE = math.nan


def _matches(token: Column, pattern: str) -> Column:
    return token.rlike(rf"\A{_SPACE}*+{pattern}{_SPACE}*+\z")


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is empty or contains only whitespace."""
    return _matches(text, "")


def is_missing(token: Column) -> Column:
    """Check whether ``token`` represents a missing value."""
    return _matches(token, "(?i:nan)?")


def parse_number_token(token: Column, bad: float | None = None) -> Column:
    """Parse a token as a double, returning null if it is missing and ``bad`` if it is invalid.

    ``token`` is referenced several times, so pass a plain column rather than an expensive expression.
    """
    value = token.try_cast("double")
    # Fast path: 80% of tokens are 0/1 indicators, which skip both the regex and the cast.
    number = (
        F.when((token == "0.0") | (token == "0"), 0.0)
        .when((token == "1.0") | (token == "1"), 1.0)
        .when(_matches(token, _DECIMAL) & (F.abs(value) < math.inf), value)
    )
    return number if bad is None else number.when(~is_missing(token), bad)


def parse_integer_token(token: Column, data_type: str) -> Column:
    """Parse an optionally signed integer; return null if it is malformed or overflows ``data_type``."""
    return F.when(_matches(token, "[+-]?[0-9]++"), token.try_cast(data_type))


def token_count(payload: Column) -> Column:
    """Count the tokens without splitting the payload."""
    return F.octet_length(payload) - F.octet_length(F.replace(payload, F.lit(","))) + 1


def slice_tokens(payload: Column, first: int, last: int) -> Column:
    """Return tokens ``first`` to ``last`` (zero-based, inclusive), padding short payloads with empty tokens."""
    padded = F.concat(payload, F.lit("," * (last + 1)))
    return F.slice(F.split(padded, ",", last + 2), first + 1, last - first + 1)


def payload_to_vector(payload: Column, bad: float | None = None) -> Column:
    """Parse a payload into an array of doubles, preserving token positions."""
    return F.transform(
        F.split(payload, ","), lambda token: parse_number_token(token, bad)
    )


def has_bad_token(vector: Column) -> Column:
    """Check whether a vector parsed with ``bad=INVALID_VALUE`` contains that sentinel."""
    return F.array_position(vector, INVALID_VALUE) > 0


def vector_to_payload(vector: Column, missing: str = "nan") -> Column:
    """Serialise an array of doubles to a payload, writing nulls as ``missing`` to preserve positions."""
    return F.array_join(vector.cast("array<string>"), ",", missing)


def format_sparse_tokens(vector: Column) -> Column:
    """Format a mostly zero array of doubles as strings, with the same output as a cast.

    Zeros skip the cast because the JVM formats them in one shared buffer, causing contention across cores.
    The sign of the reciprocal distinguishes 0.0 from -0.0.
    """
    return F.transform(
        vector,
        lambda x: F.when((x == 0) & (F.pow(x, -1) > 0), "0.0").otherwise(
            x.cast("string")
        ),
    )


def normalize_payload(payload: Column) -> Column:
    """Strip whitespace and write every missing token as ``nan``. Assumes the payload has no invalid tokens."""
    return F.regexp_replace(
        F.regexp_replace(payload, _SPACE, ""), r"(?<![^,])(?i:nan)?(?![^,])", "nan"
    )


def feature_position(feature_names: Sequence[str], name: str) -> int:
    """Return the zero-based index of a feature in the vector."""
    if name not in feature_names:
        raise ValueError(f"{name!r} is not in the feature list")
    return feature_names.index(name)
