"""Range join of days to any number of overlapping periods, implemented as an equi-join on bins.

The bins form a segment tree: at level `l`, each bin spans `2**l` days and starts at a multiple of its length. A period
is covered exactly by at most two bins per level, and a day falls in one bin per level. The join therefore needs no
post-filter, and rows can be pre-aggregated per bin before they are joined to the periods. The cost scales with the
size of the result, regardless of period length.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainsight.operators.core.lookup import lookup
from mainsight.session import materialize_as_table

START, END = "period_start", "period_end"

_BIN_COLUMNS = ("_level", "_bin")


def aggregate_by_period(
    df: DataFrame,
    periods_df: DataFrame,
    aggregations: Mapping[str, tuple[Callable[[Column | str], Column], Column]],
    *,
    group: Sequence[str],
    day: str,
) -> DataFrame:
    """Return one row per `group` and period containing any of its days, with a column per `name: (agg_fn, value)`.

    Each aggregate function must be able to merge its own partial results, as `min`, `max` and `sum` do. `periods_df`
    has the inclusive dates `period_start` and `period_end`; its other columns are passed through. Duplicate periods
    count once, and a period with a null bound or an end before its start matches no days.
    """
    period_bins_df = (
        periods_df.filter(F.col(START) <= F.col(END))
        .distinct()
        .select("*", F.inline(_covering_bins()))
    )
    period_bins_df = materialize_as_table(period_bins_df)
    levels = F.lit(
        [level for (level,) in period_bins_df.select("_level").distinct().collect()]
        or [0]
    )

    merge_exprs = [
        agg_fn(name).alias(name) for name, (agg_fn, _) in aggregations.items()
    ]
    daily_df = df.groupBy(*group, day).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregations.items())
    )
    enclosing_bins = F.transform(
        levels, lambda level: _bin_struct(level, _shift_right(F.unix_date(day), level))
    )
    binned_df = (
        daily_df.select("*", F.inline(enclosing_bins))
        .groupBy(*group, *_BIN_COLUMNS)
        .agg(*merge_exprs)
    )
    return (
        lookup(binned_df, period_bins_df, _BIN_COLUMNS, "inner", spread_by=group[0])
        .groupBy(*group, *periods_df.columns)
        .agg(*merge_exprs)
    )


def _covering_bins() -> Column:
    """Return the bins contained in the period whose parents are not: the unpaired bins at its two boundaries."""
    start = F.unix_date(START)
    end_exclusive = F.unix_date(END) + 1

    def get_boundary_bins(level: Column) -> Column:
        lower = -_shift_right(-start, level)
        upper = _shift_right(end_exclusive, level)
        boundaries = (lower, lower), (upper, upper - 1)
        return F.array(
            *(
                F.when((lower < upper) & (bound % 2 != 0), _bin_struct(level, index))
                for bound, index in boundaries
            )
        )

    levels = F.sequence(F.lit(0), F.length(F.bin(end_exclusive - start)) - 1)
    return F.array_compact(F.flatten(F.transform(levels, get_boundary_bins)))


def _bin_struct(level: Column, index: Column) -> Column:
    return F.struct(level.alias(_BIN_COLUMNS[0]), index.alias(_BIN_COLUMNS[1]))


def _shift_right(epoch_day: Column, level: Column) -> Column:
    return F.call_function("shiftright", epoch_day, level)
