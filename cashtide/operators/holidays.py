"""Map series to the holidays that apply to them.

Each series lists its calendars in the ``countries`` array column. Segments, wallets, corridors
and saved models all use this convention.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    collect_list,
    explode,
    expr,
    lit,
    map_from_arrays,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from cashtide.functions.columns import ColumnOrName
from cashtide.presets import DESTINATION_CALENDARS

DEFAULT_COUNTRY = "CO"


def calendar_codes(countries: Column) -> Column:
    """Convert an array of country codes to calendar codes, mapping the treasury's UK to GB."""
    return transform(countries, lambda code: when(code == "UK", "GB").otherwise(code))


def registry_countries(mode: str) -> Column:
    """Return the calendar codes of a registry row for one of the ``HOLIDAY_MODES``.

    A segment with no countries falls back to ``DEFAULT_COUNTRY``.
    """
    codes = calendar_codes(array_compact("holiday_countries"))
    countries = when(size(codes) > 0, codes).otherwise(lit([DEFAULT_COUNTRY]))
    if mode == "union":
        return countries
    return F.slice(countries, -1, {"last": 1, "none": 0}[mode])


def with_registry_countries(
    series: DataFrame, registry: DataFrame, mode: str
) -> DataFrame:
    """Filter to registered segments and add their ``countries``."""
    countries = registry.select("segment", registry_countries(mode).alias("countries"))
    return series.join(countries, "segment")


def destination_countries(
    destination: ColumnOrName, calendars: Mapping[str, str] = DESTINATION_CALENDARS
) -> Column:
    """Return a payout destination's ``countries``: its calendar code, or empty if unmapped."""
    code_map = map_from_arrays(lit(list(calendars)), lit(list(calendars.values())))
    return array_compact(array(try_element_at(code_map, destination)))


def with_holiday_names(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``holiday_names``: the sorted distinct holidays of the row's countries on its ``ds``."""
    holidays_by_day = calendar.groupBy("ds").agg(
        collect_list(struct("country", "holiday")).alias("_feasts")
    )
    matching_names = (
        "filter(_feasts, feast -> array_contains(countries, feast.country)).holiday"
    )
    names = expr(f"coalesce(sort_array(array_distinct({matching_names})), array())")
    return (
        df.join(holidays_by_day, "ds", "left")
        .withColumn("holiday_names", names)
        .drop("_feasts")
    )


def holidays_by_segment(
    registry: DataFrame, calendar: DataFrame, mode: str = "last"
) -> DataFrame:
    """Return all holidays in each segment's countries; ``in_effect`` flags those the model uses."""
    segment_countries = registry.select(
        "segment",
        registry_countries(mode).alias("countries"),
        explode(registry_countries("union")).alias("country"),
    )
    return (
        segment_countries.join(calendar, "country")
        .groupBy("segment", "ds", "holiday")
        .agg(expr("bool_or(array_contains(countries, country)) AS in_effect"))
    )
