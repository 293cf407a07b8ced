"""Small synthetic test corpora and pure-Python reference implementations of the operators."""

import random
import re
from collections.abc import Hashable, Iterable, Mapping, Sequence
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.runtime import create_local_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r ",
    "one",
    "It's   \n\n they'LL 12345 ... <|endoftext|>  <|startoftext|>x <|endof",
    "e\u0301\u0323 İstanbul ΟΔΟΣ ǅ \u1100\u1161\u11a8 ß\u00a0 \u2003 \u3000\n\u0085 a\x1c b\x00",
    "日本語のテキスト 👩‍👩‍👧 привет",
    "a" * 3_000,
    " " * 700 + "x" + "\n" * 300,
]
# Column names that the operators use internally for temporary columns.
CLASHING_COLUMNS = [
    "row",
    "tag",
    "check",
    "text_hash",
    "first",
    "lines",
    "removed",
    "words",
    "_salt",
    "odd.`name`",
]

_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "'",
    "'s",
    "'ll",
    "a",
    "the",
    "Ing",
    "7",
    "!",
    "é",
    "e\u0301",
    "\u0323",
    "İ",
    "Σ",
]
_FRAGMENTS += [
    "\u00a0",
    "\u3000",
    "語",
    "🙂",
    "\u1100",
    "\u1161",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|",
    "|>",
]
edge_case_text_strategy = strategies.lists(
    strategies.sampled_from(_FRAGMENTS) | strategies.text(max_size=3), max_size=120
).map("".join)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return create_local_table(spark, enumerate(texts), "doc_id long, text string")


def add_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in [*CLASHING_COLUMNS, *extra_columns]),
    )


def assert_clashing_columns_preserved(result_df: DataFrame) -> None:
    table = result_df.toArrow()
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert all(set(table[name].to_pylist()) == {"mine"} for name in CLASHING_COLUMNS)


def generate_words(seed: int, length: int, letters: str = ascii_lowercase) -> list[str]:
    """Generate random words. Different seeds produce almost no words in common."""
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(length)]


def make_edited_text(words: Sequence[str], *positions: int) -> str:
    """Join ``words`` with spaces, substituting a new word at each of the given positions."""
    return " ".join(
        f"edit{n}x{len(positions)}" if n in positions else word
        for n, word in enumerate(words)
    )


def shingles(tokens: Sequence, width: int = 5) -> set:
    return (
        {tuple(tokens[n : n + width]) for n in range(max(len(tokens) - width + 1, 1))}
        if tokens
        else set()
    )


def word_shingles(text: str | None) -> set:
    lowercased = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return shingles(re.findall(r"[^\x20\x09-\x0D]+", lowercased))


def get_component_ids(nodes: Iterable[Hashable], links: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in links:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_components(
    shingle_sets: Mapping[Hashable, set], threshold_percent: int
) -> dict:
    def is_similar(left: set, right: set) -> bool:
        return bool(left) and 100 * len(left & right) >= threshold_percent * len(
            left | right
        )

    return get_component_ids(
        shingle_sets,
        (
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if is_similar(shingle_sets[a], shingle_sets[b])
        ),
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
