"""Query and analyse the events table."""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lag,
    lit,
    median,
    struct,
    when,
)

from triplemill import vocabulary as ids
from triplemill.functions import dates
from triplemill.scale.frames import literal_table
from triplemill.scale.ordering import add_row_numbers
from triplemill.scale.pinning import pin

MAX_PLAUSIBLE_AGE = 120

# The start and end predicates for each period type.
PERIODS = {
    "life": (ids.BIRTH_DATE, ids.DEATH_DATE),
    "event": (ids.EVENT_START, ids.EVENT_END_DATE),
}


def filter_events_between(
    events: DataFrame, start: str, end: str, named_only: bool = False
) -> DataFrame:
    """Return events from ``start`` (inclusive) to ``end`` (exclusive), comparing dates as strings.

    For example, ``1986-03`` to ``1986-04`` includes ``1986-03`` and ``1986-03-31``, but not ``1986``.
    """
    in_range = events.where((col("date") >= start) & (col("date") < end))
    return in_range.where(col("subject_name").isNotNull()) if named_only else in_range


def chronological_timeline(events: DataFrame) -> DataFrame:
    """Deduplicate events with valid dates and number them chronologically in ``seq``.

    Dates are parsed because string order is wrong before year 0. ``years_since_previous`` is the number of years
    since the same subject's previous event.
    """
    valid_events = events.where(
        col("subject").isNotNull() & dates.is_valid_date("date")
    )
    date_parts = {
        "year": dates.year_of("date"),
        "month": dates.month_of("date"),
        "day": dates.day_of("date"),
    }
    parsed = (
        valid_events.select("date", "subject", "predicate")
        .distinct()
        .withColumns(date_parts)
    )
    timeline = add_row_numbers(
        parsed, [*date_parts, "date", "subject", "predicate"], "seq"
    )

    # Only a subject's first event in each year can have a non-zero gap. Aggregating by year first caps each
    # window partition at 19,999 rows, regardless of how many events the subject has.
    first_per_year = timeline.groupBy("subject", "year").agg(F.min("seq").alias("seq"))
    gap = col("year") - lag("year").over(Window.partitionBy("subject").orderBy("year"))
    gaps = first_per_year.select("seq", struct(gap.alias("years")).alias("gap"))
    years_since_previous = when(col("gap").isNull(), 0).otherwise(col("gap.years"))
    return timeline.join(gaps, "seq", "left").select(
        "seq", *parsed.columns, years_since_previous.alias("years_since_previous")
    )


def events_per_decade(events: DataFrame) -> DataFrame:
    """Count events, partial dates and distinct subjects per predicate and decade, with a running total of events.

    Null and invalid dates are counted under a null decade.
    """
    has_valid_date = col("decade").isNotNull()
    has_month = dates.month_of("date").isNotNull()
    has_day = dates.day_of("date").isNotNull()
    counts = (
        events.withColumn("year", dates.valid_year("date"))
        .withColumn("decade", dates.decade_of("year"))
        .groupBy("predicate", "decade")
        .agg(
            count("*").alias("event_count"),
            count_if(has_valid_date & ~has_month).alias("year_only"),
            count_if(has_valid_date & has_month & ~has_day).alias("month_only"),
            count_distinct("subject").alias("subjects"),
        )
    )
    running_window = Window.partitionBy("predicate").orderBy(asc_nulls_last("decade"))
    return counts.withColumn(
        "running_total", when(has_valid_date, F.sum("event_count").over(running_window))
    )


def compute_lifespans(events: DataFrame) -> DataFrame:
    """Compute each person's age at death, a ``plausible`` flag, and the median plausible age for their birth decade."""
    age = col("death_year") - col("birth_year")
    lifespans = pin(
        _pivot_earliest_years(
            events, birth_year=ids.BIRTH_DATE, death_year=ids.DEATH_DATE
        )
        .dropna()
        .withColumns({"age": age, "plausible": age.between(0, MAX_PLAUSIBLE_AGE)})
    ).frame
    with_decade = lifespans.withColumn("decade", dates.decade_of("birth_year"))
    # The median buffer holds one count per distinct age, and four-digit years give at most 2,000 decades to broadcast.
    cohorts = (
        with_decade.where("plausible")
        .groupBy("decade")
        .agg(median("age").alias("cohort_median"))
    )
    return with_decade.join(broadcast(cohorts), "decade", "left").drop("decade")


def people_alive_during_events(events: DataFrame) -> DataFrame:
    """Count the known lifespans that overlap each historical event in at least one year.

    Computed as births up to the event's end minus deaths before its start, avoiding a range join of events to people.
    """
    subject_years = pin(
        _pivot_earliest_years(
            events,
            start_year=ids.EVENT_START,
            end_year=ids.EVENT_END_DATE,
            born=ids.BIRTH_DATE,
            died=ids.DEATH_DATE,
        )
    ).frame
    periods = subject_years.where(col("start_year").isNotNull()).select(
        "subject", "start_year", greatest("start_year", "end_year").alias("end_year")
    )
    running_totals = _cumulative_births_and_deaths(subject_years)
    births = running_totals.select("year", "born_by")
    deaths = running_totals.select("year", "died_before")
    return (
        periods.join(
            broadcast(births.withColumnRenamed("year", "end_year")), "end_year"
        )
        .join(broadcast(deaths.withColumnRenamed("year", "start_year")), "start_year")
        .select(
            *periods.columns,
            (col("born_by") - col("died_before")).alias("people_alive"),
        )
    )


def date_conflicts(
    events: DataFrame, periods: Mapping[str, tuple[str, str]] = PERIODS
) -> DataFrame:
    """Return ``(subject, period, problem)`` for each conflict among a period's valid dates.

    Partial dates are treated as ranges, so ``1986`` is consistent with ``1986-03-15``. ``starts_disagree`` and
    ``ends_disagree`` mean that the start or end ranges have no day in common. ``ends_before_start`` means that
    the latest possible end precedes the earliest possible start.
    """
    predicate = col("predicate")
    predicate_roles = literal_table(
        events.sparkSession,
        [
            (id_, period, id_ == bounds[1])
            for period, bounds in periods.items()
            for id_ in bounds
        ],
        "predicate string, period string, is_end boolean",
    )

    def date_key(month: int, day: int) -> Column:
        month = coalesce(dates.month_of("date"), lit(month))
        day = coalesce(dates.day_of("date"), lit(day))
        return dates.year_of("date") * 10_000 + month * 100 + day

    def boundary_value(is_end: bool, column: str) -> Column:
        return when(col("is_end") == is_end, col(column))

    checks = {
        "starts_disagree": F.max(boundary_value(False, "earliest"))
        > F.min(boundary_value(False, "latest")),
        "ends_disagree": F.max(boundary_value(True, "earliest"))
        > F.min(boundary_value(True, "latest")),
        "ends_before_start": F.max(boundary_value(True, "latest"))
        < F.min(boundary_value(False, "earliest")),
    }
    problems = array(
        *(when(condition, problem) for problem, condition in checks.items())
    )
    is_period_predicate = predicate.isin(
        [id_ for bounds in periods.values() for id_ in bounds]
    )
    return (
        events.where(
            is_period_predicate
            & col("subject").isNotNull()
            & dates.is_valid_date("date")
        )
        .join(broadcast(predicate_roles), "predicate")
        .withColumns({"earliest": date_key(1, 1), "latest": date_key(12, 31)})
        .groupBy("subject", "period")
        .agg(problems.alias("problems"))
        .select("subject", "period", explode("problems").alias("problem"))
        .dropna()
    )


def _pivot_earliest_years(events: DataFrame, **predicates: str) -> DataFrame:
    """Pivot events to one row per subject, with a column holding each predicate's earliest valid year."""
    predicate = col("predicate")
    matching_events = events.where(
        col("subject").isNotNull() & predicate.isin(*predicates.values())
    )
    return (
        matching_events.withColumn("year", dates.valid_year("date"))
        .groupBy("subject")
        .agg(
            *(
                F.min(when(predicate == id_, col("year"))).alias(name)
                for name, id_ in predicates.items()
            )
        )
    )


def _cumulative_births_and_deaths(subject_years: DataFrame) -> DataFrame:
    """Compute running totals of births and deaths for each year in the input, collecting at most 19,999 rows."""
    has_valid_lifespan = col("born") <= col("died")
    unpivoted = subject_years.withColumn("lived", has_valid_lifespan).unpivot(
        "lived", subject_years.columns[1:], "moment", "year"
    )
    counts = (
        unpivoted.where(col("year").isNotNull())
        .groupBy("year")
        .agg(
            *(
                count_if(col("lived") & (col("moment") == name)).alias(name)
                for name in ("born", "died")
            )
        )
    )
    rows = sorted(counts.collect())
    born_by = accumulate(row.born for row in rows)
    died_before = accumulate((row.died for row in rows), initial=0)
    totals = zip((row.year for row in rows), born_by, died_before, strict=False)
    return literal_table(
        subject_years.sparkSession,
        totals,
        "year int, born_by bigint, died_before bigint",
    )
