"""Rule-based national holiday calendars for payout destination countries, for any range of years."""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_add,
    explode,
    expr,
    get,
    lit,
    make_date,
    sequence,
    year,
)

from cashtide.sources.tables import create_literal_table

# The rules reflect legislation from this year onward and are applied unchanged to earlier years.
FIRST_YEAR = 2008
MONDAY, THURSDAY, SATURDAY = 0, 3, 5

# Offsets in days to the observed date when a holiday falls on a (Saturday, Sunday).
NEAREST_WEEKDAY = (-1, 1)
NEXT_MONDAY = (2, 1)
TWO_DAYS_LATER = (2, 2)
SUNDAY_TO_MONDAY = (0, 1)


@dataclass(frozen=True)
class HolidayRule:
    """A holiday defined by a fixed date or an Easter offset, rolled forward to ``weekday`` if set.

    For example, "the third Monday" is the first Monday on or after the 15th. The rule applies at
    intervals of ``every`` years from ``since`` through ``until``, excluding ``skipped`` years.
    """

    holiday: str
    month: int | None = None
    day: int | None = None
    weekday: int | None = None
    easter: int | None = None
    observed: tuple[int, int] = (0, 0)
    since: int = 1
    until: int = 9999
    every: int = 1
    skipped: tuple[int, ...] = ()


_RULE_SCHEMA = """
    country string, holiday string, month int, day int, weekday int, easter int,
    observed array<int>, since int, until int, every int, skipped array<int>
"""

# Statutory nationwide holidays by country. GB covers England and Wales.
HOLIDAY_RULES = {
    "CO": (
        HolidayRule("Año Nuevo", 1, 1),
        HolidayRule("Día de los Reyes Magos", 1, 6, MONDAY),
        HolidayRule("Día de San José", 3, 19, MONDAY),
        HolidayRule("Jueves Santo", easter=-3),
        HolidayRule("Viernes Santo", easter=-2),
        HolidayRule("Día del Trabajo", 5, 1),
        HolidayRule("Ascensión del Señor", easter=39, weekday=MONDAY),
        HolidayRule("Corpus Christi", easter=60, weekday=MONDAY),
        HolidayRule("Sagrado Corazón", easter=68, weekday=MONDAY),
        HolidayRule("San Pedro y San Pablo", 6, 29, MONDAY),
        HolidayRule("Día de la Independencia", 7, 20),
        HolidayRule("Batalla de Boyacá", 8, 7),
        HolidayRule("La Asunción", 8, 15, MONDAY),
        HolidayRule("Día de la Raza", 10, 12, MONDAY),
        HolidayRule("Todos los Santos", 11, 1, MONDAY),
        HolidayRule("Independencia de Cartagena", 11, 11, MONDAY),
        HolidayRule("Inmaculada Concepción", 12, 8),
        HolidayRule("Navidad", 12, 25),
    ),
    "MX": (
        HolidayRule("Año Nuevo", 1, 1),
        HolidayRule("Día de la Constitución", 2, 1, MONDAY),
        HolidayRule("Natalicio de Benito Juárez", 3, 15, MONDAY),
        HolidayRule("Día del Trabajo", 5, 1),
        HolidayRule("Día de la Independencia", 9, 16),
        HolidayRule("Transmisión del Poder Ejecutivo", 10, 1, since=2024, every=6),
        HolidayRule("Día de la Revolución", 11, 15, MONDAY),
        HolidayRule(
            "Transmisión del Poder Ejecutivo", 12, 1, since=1970, until=2018, every=6
        ),
        HolidayRule("Navidad", 12, 25),
    ),
    "US": (
        HolidayRule("New Year's Day", 1, 1, observed=NEAREST_WEEKDAY),
        HolidayRule("Martin Luther King Jr. Day", 1, 15, MONDAY),
        HolidayRule("Washington's Birthday", 2, 15, MONDAY),
        HolidayRule("Memorial Day", 5, 25, MONDAY),
        HolidayRule("Juneteenth", 6, 19, observed=NEAREST_WEEKDAY, since=2021),
        HolidayRule("Independence Day", 7, 4, observed=NEAREST_WEEKDAY),
        HolidayRule("Labor Day", 9, 1, MONDAY),
        HolidayRule("Columbus Day", 10, 8, MONDAY),
        HolidayRule("Veterans Day", 11, 11, observed=NEAREST_WEEKDAY),
        HolidayRule("Thanksgiving Day", 11, 22, THURSDAY),
        HolidayRule("Christmas Day", 12, 25, observed=NEAREST_WEEKDAY),
    ),
    "BR": (
        HolidayRule("Confraternização Universal", 1, 1),
        HolidayRule("Sexta-feira Santa", easter=-2),
        HolidayRule("Tiradentes", 4, 21),
        HolidayRule("Dia do Trabalhador", 5, 1),
        HolidayRule("Independência do Brasil", 9, 7),
        HolidayRule("Nossa Senhora Aparecida", 10, 12),
        HolidayRule("Finados", 11, 2),
        HolidayRule("Proclamação da República", 11, 15),
        HolidayRule("Dia da Consciência Negra", 11, 20, since=2024),
        HolidayRule("Natal", 12, 25),
    ),
    "PE": (
        HolidayRule("Año Nuevo", 1, 1),
        HolidayRule("Jueves Santo", easter=-3),
        HolidayRule("Viernes Santo", easter=-2),
        HolidayRule("Día del Trabajo", 5, 1),
        HolidayRule("Batalla de Arica y Día de la Bandera", 6, 7, since=2024),
        HolidayRule("San Pedro y San Pablo", 6, 29),
        HolidayRule("Día de la Fuerza Aérea", 7, 23, since=2023),
        HolidayRule("Día de la Independencia", 7, 28),
        HolidayRule("Fiestas Patrias", 7, 29),
        HolidayRule("Batalla de Junín", 8, 6, since=2022),
        HolidayRule("Santa Rosa de Lima", 8, 30),
        HolidayRule("Combate de Angamos", 10, 8),
        HolidayRule("Todos los Santos", 11, 1),
        HolidayRule("Inmaculada Concepción", 12, 8),
        HolidayRule("Batalla de Ayacucho", 12, 9, since=2022),
        HolidayRule("Navidad", 12, 25),
    ),
    "GB": (
        HolidayRule("New Year's Day", 1, 1, observed=NEXT_MONDAY),
        HolidayRule("Good Friday", easter=-2),
        HolidayRule("Easter Monday", easter=1),
        HolidayRule("Early May Bank Holiday", 5, 1, MONDAY, skipped=(2020,)),
        HolidayRule("Early May Bank Holiday", 5, 8, since=2020, until=2020),
        HolidayRule("Spring Bank Holiday", 5, 25, MONDAY, skipped=(2012, 2022)),
        HolidayRule("Spring Bank Holiday", 6, 4, since=2012, until=2012),
        HolidayRule("Spring Bank Holiday", 6, 2, since=2022, until=2022),
        HolidayRule("Summer Bank Holiday", 8, 25, MONDAY),
        HolidayRule("Christmas Day", 12, 25, observed=TWO_DAYS_LATER),
        HolidayRule("Boxing Day", 12, 26, observed=TWO_DAYS_LATER),
        HolidayRule("Royal Wedding", 4, 29, since=2011, until=2011),
        HolidayRule("Diamond Jubilee", 6, 5, since=2012, until=2012),
        HolidayRule("Platinum Jubilee", 6, 3, since=2022, until=2022),
        HolidayRule("State Funeral", 9, 19, since=2022, until=2022),
        HolidayRule("Coronation", 5, 8, since=2023, until=2023),
    ),
    "PA": (
        HolidayRule("Año Nuevo", 1, 1, observed=SUNDAY_TO_MONDAY),
        HolidayRule("Día de los Mártires", 1, 9, observed=SUNDAY_TO_MONDAY),
        HolidayRule("Martes de Carnaval", easter=-47),
        HolidayRule("Viernes Santo", easter=-2),
        HolidayRule("Día del Trabajo", 5, 1, observed=SUNDAY_TO_MONDAY),
        HolidayRule("Toma de Posesión Presidencial", 7, 1, since=2009, every=5),
        HolidayRule("Separación de Colombia", 11, 3, observed=SUNDAY_TO_MONDAY),
        HolidayRule("Día de Colón", 11, 5, observed=SUNDAY_TO_MONDAY),
        HolidayRule("Primer Grito de Independencia", 11, 10, observed=SUNDAY_TO_MONDAY),
        HolidayRule("Independencia de España", 11, 28, observed=SUNDAY_TO_MONDAY),
        HolidayRule("Día de la Madre", 12, 8, observed=SUNDAY_TO_MONDAY),
        HolidayRule(
            "Día de Duelo Nacional", 12, 20, observed=SUNDAY_TO_MONDAY, since=2022
        ),
        HolidayRule("Navidad", 12, 25, observed=SUNDAY_TO_MONDAY),
    ),
}


def easter_sunday(year_col: str) -> Column:
    """Compute Gregorian Easter, the Sunday after the paschal full moon, for a column of years."""
    century = f"({year_col} DIV 100)"
    lunar_term = f"({century} - {century} DIV 4 - (8 * {century} + 13) DIV 25 + 19 * ({year_col} % 19) + 15)"
    full_moon_offset = f"{lunar_term} % 30 - int({lunar_term} % 30 = 29 OR {lunar_term} % 30 = 28 AND {year_col} % 19 > 10)"
    return expr(
        f"next_day(date_add(make_date({year_col}, 3, 21), int({full_moon_offset})), 'Sunday')"
    )


def public_holidays(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """Build a ``holiday_calendar`` for the given years and all countries in ``HOLIDAY_RULES``.

    A holiday observed on another date gets a row for both dates, with the observed one suffixed
    "(observed)".
    """
    rows = [
        {"country": code, **asdict(rule)}
        for code, rules in HOLIDAY_RULES.items()
        for rule in rules
    ]
    # Include one extra year, since New Year's Day can be observed on the preceding December 31.
    active_rules = (
        create_literal_table(spark, rows, _RULE_SCHEMA)
        .withColumn("year", explode(sequence(lit(first_year), lit(last_year + 1))))
        .filter("year BETWEEN since AND until AND (year - since) % every = 0")
        .filter("NOT array_contains(skipped, year)")
    )
    anchor_date = coalesce(
        make_date("year", "month", "day"), date_add(easter_sunday("year"), "easter")
    )
    return (
        active_rules.withColumn("anchor", anchor_date)
        .withColumn(
            "ds", expr("anchor + coalesce(pmod(weekday - weekday(anchor), 7), 0)")
        )
        .withColumn(
            "moved_by", coalesce(get("observed", F.weekday("ds") - SATURDAY), lit(0))
        )
        .selectExpr("*", "explode(array_distinct(array(0, moved_by))) AS shift")
        .selectExpr(
            "country",
            "ds + shift AS ds",
            "holiday || if(shift = 0, '', ' (observed)') AS holiday",
        )
        .filter(year("ds").between(first_year, last_year))
    )
