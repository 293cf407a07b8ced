"""Exact order statistics (k-th smallest values) without sorting or shuffling the data.

A quantile sketch with a known rank error gives lower and upper bounds on the target value. Each
subsequent scan sketches only that interval and narrows it by a factor of several hundred, until few
enough values remain to collect. Millions of rows take two scans, a hundred billion take four.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskframe.operators.frames import coalesce_for_sketching
from riskframe.runtime import collect_small

_SKETCH_STEPS = 1_000
_MAX_SERIES = 1_000
MAX_COLLECTED_VALUES = 20_000


def get_values_at_ranks(
    values_df: DataFrame,
    choose_ranks: Callable[[Mapping[Any, int]], Mapping[Any, Sequence[int]]],
    max_collected_values: int = MAX_COLLECTED_VALUES,
) -> dict[Any, list]:
    """Return the values at the chosen ranks for a small number of series, given ``series`` and ``value`` columns.

    ``choose_ranks`` receives the non-null count of each series that has non-null values, and returns
    the 1-based target ranks. Values must be doubles without NaN, or integers that either stay distinct
    when cast to double or are spread as widely as hashes.
    """
    values_df = coalesce_for_sketching(values_df.filter(F.col("value").isNotNull()))
    sketches_df = values_df.groupBy("series").agg(
        F.count("*").alias("size"), _quantile_sketch(F.col("value")).alias("points")
    )
    sketches = {
        row.series: row for row in collect_small(sketches_df, "series", _MAX_SERIES)
    }
    target_ranks = choose_ranks({series: row.size for series, row in sketches.items()})

    searches = [
        _RankSearch(series, rank)
        for series, ranks in target_ranks.items()
        for rank in ranks
    ]
    for search in searches:
        search.narrow(
            search.rank, sketches[search.series].size, sketches[search.series].points
        )
    while pending_searches := [search for search in searches if search.answer is None]:
        probe_results = values_df.agg(
            *(search.probe(max_collected_values) for search in pending_searches)
        ).first()
        for search, result in zip(pending_searches, probe_results):
            search.advance(result)
    return {
        series: [search.answer for search in searches if search.series == series]
        for series in target_ranks
    }


def _quantile_sketch(values: Column) -> Column:
    """Approximate ``_SKETCH_STEPS + 1`` evenly spaced quantiles, each with a rank error of at most half a step."""
    levels = ", ".join(f"{step / _SKETCH_STEPS}D" for step in range(_SKETCH_STEPS + 1))
    return F.percentile_approx(values, F.expr(f"array({levels})"), 2 * _SKETCH_STEPS)


@dataclass
class _RankSearch:
    """Search state for one rank. Its value lies in ``[low, high]``, with at most ``between`` values strictly inside."""

    series: Any
    rank: int
    low: float | None = None
    high: float | None = None
    between: float = math.inf
    answer: float | None = None

    def narrow(self, rank: int, size: int, quantiles: Sequence[float]) -> None:
        """Tighten the bounds using a sketch of ``size`` values, among which the target value has ``rank``."""
        # Pad each side by one step and a few ranks to allow for sketch error and rounding.
        low_index = (rank - 3) * _SKETCH_STEPS // size - 1
        high_index = (rank + 2) * _SKETCH_STEPS // size + 2
        if low_index >= 0:
            self.low = quantiles[low_index]
        if high_index <= _SKETCH_STEPS:
            self.high = quantiles[high_index]
        # The interval only fails to narrow when very few values remain, so collect them in the next scan.
        has_narrowed = low_index >= 0 or high_index <= _SKETCH_STEPS
        self.between = (
            (high_index - low_index + 2) * size / _SKETCH_STEPS if has_narrowed else 0
        )

    def probe(self, max_collected_values: int) -> Column:
        """Build the aggregate expression for the next scan."""
        value = F.when(F.col("series").eqNullSafe(self.series), F.col("value"))
        low, high = F.lit(self.low), F.lit(self.high)
        candidates = F.when(
            (low.isNull() | (value > low)) & (high.isNull() | (value < high)), value
        )
        should_collect = self.between <= max_collected_values
        return F.struct(
            F.count_if(value < low).alias("under_low"),
            F.count_if(value <= low).alias("through_low"),
            F.count_if(value <= high).alias("through_high"),
            F.count(candidates).alias("size"),
            F.lit(should_collect).alias("listed"),
            (
                F.sort_array(F.collect_list(candidates))
                if should_collect
                else _quantile_sketch(candidates)
            ).alias("points"),
        ).alias("probe")

    def advance(self, result: Row) -> None:
        """Apply a scan result. Its exact counts determine the answer; the sketch only guides the next scan."""
        relative_rank = self.rank - result.through_low
        if result.under_low < self.rank <= result.through_low:
            self.answer = self.low
        elif result.through_low + result.size < self.rank <= result.through_high:
            self.answer = self.high
        elif not 1 <= relative_rank <= result.size:
            raise ValueError(
                f"rank {self.rank} of series {self.series!r} is not where it was; has the data changed?"
            )
        elif result.listed:
            self.answer = result.points[relative_rank - 1]
        else:
            self.narrow(relative_rank, result.size, result.points)
