"""The smallest sample tables extended with edge-case rows. All malformed records are synthetic test data."""

import json
import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskframe.schemas import APPLICATIONS, TABLES
from tests.support import parse_utc, make_capture_line

EDGE_CASE_NUMBERS = ["+.5", "5.", "1E3", " -0 ", "\t7\r\n", "007", "1e-400"]
MISSING_TOKENS = ["", " ", "NAN", " nAn\n"]
INVALID_TOKENS = [
    "1e999",
    "-inf",
    "Infinity",
    "1d",
    "2f",
    "0x1p3",
    "1_000",
    "١٢",
    ".",
    "-",
    "1e",
    "+nan",
    "1 2",
    " 1",
]


def make_vector_text(*leading_tokens: str, width: int = 190) -> str:
    """Build a comma-separated vector from ``leading_tokens``, padded with zeros to ``width``."""
    return ",".join([*leading_tokens, *["0"] * (width - len(leading_tokens))])


def write_edge_case_tables(source: str, target: Path) -> None:
    """Copy the tables from ``source`` to ``target``, prepending the edge-case rows."""
    edge_case_rows = {
        "applications": _make_application_rows(),
        "bureau_credits": _make_credit_rows(),
        "bureau_feed": _make_feed_rows(),
        "holdout_lines": _make_holdout_rows(),
        "candidate_scores": _make_score_rows(),
        "scoring_requests": _make_request_rows(),
        "capture_lines": _make_capture_rows(),
        "ab_calls": _make_call_rows(),
    }
    for name, columns in TABLES.items():
        source_table = pq.read_table(f"{source}/{name}.parquet")
        records = [
            row if isinstance(row, dict) else dict(zip(columns, row))
            for row in edge_case_rows.get(name, [])
        ]
        edge_case_table = pa.Table.from_pylist(records, source_table.schema)
        pq.write_table(
            pa.concat_tables([edge_case_table, source_table]),
            target / f"{name}.parquet",
        )


def _make_application_rows() -> list[dict]:
    all_nan = {
        name: math.nan for name, dtype in APPLICATIONS.items() if dtype == "double"
    }
    # The emoji sorts before the fullwidth tilde in UTF-16 order, but after it in code point order.
    employers = ["～", "\U0001f600", "OTHER", " Other", 'a,"b"\\', "null", "#1", "{0}"]
    return [
        {"sk_id_curr": -1, "target": 0},
        {"sk_id_curr": 2**63 - 1, "target": 1, **all_nan},
        *(
            {"sk_id_curr": n, "target": n % 2, "organization_type": name}
            for n, name in enumerate(employers, 1)
        ),
    ]


def _make_credit_rows() -> list[tuple]:
    return [
        (None,) * 10,
        (1, *(None,) * 9),
        (2, 20, "Active", "Card", -5, 0, 0, math.nan, -10.0, None),
        (2, 20, "Active", "Card", -5, 0, 0, math.nan, -10.0, None),
        (2, None, "Active", "Card", -5, 9, 2**31 - 1, 1.0, None, None),
        (2, 21, "active", "Card", -5, None, 2**31 - 1, 1.0, None, None),
        (3, 30, "Active ", "Card", -5, 3, 0, 100.0, 50.0, 0.0),
        (None, 31, "Closed", "Card", -5, 3, 0, 100.0, 50.0, 0.0),
    ]


def _make_feed_rows() -> list[tuple]:
    integers = [
        "+5",
        " 5\t",
        "3.0",
        "2147483647",
        "2147483648",
        "-2147483648",
        "nan",
        "1e2",
        "٣",
        "0" * 30 + "1",
    ]
    files = {
        "only-header.csv": ["SK_ID_CURR,SK_ID_BUREAU"],
        "one-column.csv": ["sk_id_curr", "", "4", "4,4"],
        "integers.csv": [
            "Sk_Id_Bureau,sk_id_curr,DAYS_CREDIT",
            *(f"{40 + n},4,{t}" for n, t in enumerate(integers)),
        ],
        "amounts.csv": [
            "sk_id_curr,sk_id_bureau,amt_credit_sum,credit_type",
            *(
                f"5,{60 + n},{token}, nan "
                for n, token in enumerate(
                    ["+.5", "5.", *MISSING_TOKENS[:3], *INVALID_TOKENS]
                )
            ),
        ],
        "wide-ids.csv": [
            "sk_id_curr,sk_id_bureau",
            "9223372036854775807,90",
            "6,9223372036854775808",
            "6,",
            ",91",
        ],
        "moves-a.csv": ["sk_id_curr,sk_id_bureau", "7,30", "7,31", "7,20"],
        "moves-b.csv": ["sk_id_curr,sk_id_bureau", "7,30", "8,30"],
    }
    return [
        (path, n, parse_utc("2026-03-05"), line)
        for path, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]


def _make_holdout_rows() -> list[tuple]:
    lines = [
        *(
            f"{label},{make_vector_text(*EDGE_CASE_NUMBERS, *MISSING_TOKENS)}"
            for label in ["1.0", " 0 ", "-0", "1e0", "2", "", "x"]
        ),
        *(f"1,{make_vector_text('3', token)}" for token in INVALID_TOKENS),
        "1" + "," * 190,
        f"0,{make_vector_text(width=189)}",
        f"0,{make_vector_text(width=191)}",
        f"1e30,{make_vector_text()}",
        "",
    ]
    return list(enumerate(lines, -len(lines)))


def _make_score_rows() -> list[tuple]:
    scores = {
        "on_the_bar": [(1, 0.65), *((0, n / 10) for n in range(10))],
        "On_the_bar": [(1, 0.65), *((0, n / 10) for n in range(10))],
        "percents": [
            (n % 2, p)
            for n, p in enumerate(
                [0.0, 0.07, 0.29, 0.57, 0.58, math.nextafter(0.5, 0), 0.5, 1.0]
            )
        ],
        "only_defaults": [(1, 0.2), (1, 0.9)],
        "nothing_counts": [(2, 0.5), (None, 0.5), (1, 1.5), (0, math.nan), (0, None)],
    }
    return [
        (n, name, *pair)
        for name, pairs in scores.items()
        for n, pair in enumerate(pairs)
    ]


def _make_request_rows() -> list[tuple]:
    def make_api_body(*leading_tokens: str, width: int = 190) -> str:
        return f'{{"features": [{make_vector_text(*leading_tokens, width=width)}]}}'

    requests = [
        ("API", make_api_body()),
        ("batch", make_vector_text()),
        *(
            ("endpoint", body)
            for body in [
                " \t\r\n",
                ",",
                "," * 189,
                make_vector_text(*EDGE_CASE_NUMBERS, *MISSING_TOKENS) + "\n",
            ]
        ),
        *(("endpoint", make_vector_text("1", token)) for token in INVALID_TOKENS),
        ("endpoint", "1,x"),
        ("endpoint", make_api_body()),
        *(
            ("api", make_api_body("NaN", "1e2", element))
            for element in ["true", "null", "[1]", '{"a": 1}', "1e999", '"1,2"']
        ),
        (
            "api",
            make_api_body("NaN", *map(json.dumps, EDGE_CASE_NUMBERS + MISSING_TOKENS)),
        ),
        ("api", make_api_body("12345678901234567890123", '"NaN"')),
        ("api", make_api_body("true", width=3)),
        *(
            ("api", make_api_body() + suffix)
            for suffix in [" \n", " x", "}", make_api_body(), ",1"]
        ),
        *(
            ("api", body)
            for body in [
                "",
                "null",
                "{}",
                f"[{make_api_body()}]",
                make_api_body().replace('"', "'"),
                '{"features": "1"}',
            ]
        ),
        ("api", '{"inner": {"features": [1]}, ' + make_api_body()[1:]),
    ]
    return [
        (-n, parse_utc("2026-03-08T05:29:59.999999"), *request)
        for n, request in enumerate(requests, 1)
    ]


def _make_capture_rows() -> list[tuple]:
    base_vector = make_vector_text(*EDGE_CASE_NUMBERS, *MISSING_TOKENS)
    outlier_vector = make_vector_text("0", "2", "1e5", "9e6")
    timestamps = [
        "2026-02-30T00:00:00Z",
        "2026-03-08T22:00:00",
        "2026-03-08 22:00:00Z",
        "2026-03-08T22:00:00.5Z",
        "2026-3-8T2:0:0Z",
    ]
    malformed_lines = [
        " ",
        "null",
        "5",
        "[]",
        "{}",
        '{"captureData": 5}',
        '{"CaptureData": {"endpointInput": {"data": "1"}}}',
    ]
    files = {
        ("a/midnight.jsonl", "2026-03-09"): [
            make_capture_line(outlier_vector, "twice", "2026-03-08T22:00:00Z"),
            make_capture_line(
                outlier_vector, "twice", "2026-03-08T21:59:59Z", output=" 0.5 "
            ),
            make_capture_line(
                make_vector_text(*INVALID_TOKENS),
                "Twice",
                "2026-03-08T23:59:59Z",
                output="1e999",
            ),
            make_capture_line("", None, "2026-03-09T00:00:00Z"),
            *(make_capture_line(base_vector, None, time) for time in timestamps),
        ],
        ("b/midnight.jsonl", "2026-03-09"): [
            make_capture_line(base_vector, "twice", "2026-03-08T21:59:59Z")
        ],
        ("just-fresh.jsonl", "2026-03-11T22:00:00"): [
            make_capture_line(outlier_vector, "twice", "2026-03-11T20:00:00Z")
        ],
        ("just-stale.jsonl", "2026-03-12T21:59:59.999999"): [
            make_capture_line(outlier_vector, "late", "2026-03-12T21:00:00Z")
        ],
        ("unreadable.jsonl", "2026-03-14T23:00:00"): [
            *malformed_lines,
            make_capture_line(base_vector) + " x",
            f"[{make_capture_line(base_vector)}]",
        ],
        ("upper.JSONL", "2026-03-20"): [make_capture_line(base_vector)],
        ("writing.jsonl.tmp", "2026-03-20"): [make_capture_line(base_vector)],
    }
    return [
        (path, n, parse_utc(time), line)
        for (path, time), lines in files.items()
        for n, line in enumerate(lines, 1)
    ]


def _make_call_rows() -> list[tuple]:
    def make_call(
        trial_id,
        route,
        response,
        start="10:00:00",
        end="10:00:00.100250",
        logged="10:01:00",
    ):
        response = (
            json.dumps({"probability_of_default": response})
            if route == "api"
            else response
        )
        return (
            trial_id,
            route,
            *(
                time and parse_utc(f"2026-03-05T{time}")
                for time in (start, end, logged)
            ),
            response,
        )

    return [
        *(make_call(-1, "endpoint", "0"), make_call(-1, "api", 0.0001)),
        *(
            make_call(-2, "endpoint", "0.00005"),
            make_call(-2, "api", 0.00014, end="10:00:00.100350"),
        ),
        *(
            make_call(-3, "endpoint", "0.12345", logged="12:00:00"),
            make_call(-3, "api", 0.12355, "10:05:00", "10:05:01", "10:06:00"),
        ),
        *(
            make_call(-4, "endpoint", "0.5", logged="12:00:00.000001"),
            make_call(-4, "api", 0.5),
        ),
        *(
            make_call(-5, "endpoint", "0.5"),
            make_call(-5, "api", 0.5, "09:54:59.999999"),
            make_call(-5, "api", 0.6, "09:55:00"),
        ),
        *(
            make_call(-6, "endpoint", "0.5", end=None),
            make_call(-6, "endpoint", "0.5", end=None),
            make_call(-6, "api", math.nan),
        ),
        make_call(-7, "batch", "0.5"),
    ]
