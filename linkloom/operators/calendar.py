"""Gap filling for daily time series. Inputs are pre-aggregated by day, so the date range bounds the data size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, sequence


def build_date_spine(
    daily_df: DataFrame,
    date_col: str,
    group_cols: Sequence[str] = (),
    common_span: bool = True,
) -> DataFrame:
    """Build a date spine with one row per ``group_cols`` group and day, from the earliest date to the latest.

    If ``common_span`` is true, all groups share the global date range; otherwise each group uses its own.
    """
    date_ranges_df = daily_df.groupBy(*group_cols).agg(
        F.min(date_col).alias("first_day"), F.max(date_col).alias("last_day")
    )
    if group_cols and common_span:
        global_window = Window.partitionBy()
        date_ranges_df = date_ranges_df.withColumns(
            {
                "first_day": F.min("first_day").over(global_window),
                "last_day": F.max("last_day").over(global_window),
            }
        )
    return date_ranges_df.select(
        *group_cols, explode(sequence("first_day", "last_day")).alias(date_col)
    )


def fill_missing_days(
    daily_df: DataFrame,
    date_col: str,
    group_cols: Sequence[str] = (),
    common_span: bool = True,
) -> DataFrame:
    """Join the series to its date spine to add missing days, filling numeric nulls with zero."""
    return (
        build_date_spine(daily_df, date_col, group_cols, common_span)
        .join(daily_df, [*group_cols, date_col], "left")
        .fillna(0)
    )
