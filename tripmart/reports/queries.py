"""Report entry points: read-only queries on the lake or export at ``folder``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.layout import CAUSE_LIST, COMPANY_LIST, TRIP_LOG, VEHICLE_SKETCHES
from tripmart.plans.gold import STAR_TABLES, Star
from tripmart.reports import (
    companies,
    estimates,
    fleet,
    groups,
    lines,
    reliability,
    service,
)
from tripmart.sources.exports import (
    with_small_partitions,
    open_source,
    read_latest_snapshots,
)
from tripmart.sources.lake import Lake


def trips_by_company_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count trips per company and month from the fact table and both dimensions.

    If the star schema is not stored, compute the equivalent result from the latest snapshots.
    """
    source = open_source(spark, folder)
    if isinstance(source, Lake) and all(
        source.table(table).exists() for table in STAR_TABLES
    ):
        return companies.monthly_trips(Star.stored(source))
    return companies.monthly_trips_of_snapshots(
        *map(source.snapshot, (TRIP_LOG, COMPANY_LIST))
    )


def trips_by_company_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Count monthly trips per company, using the company list and names as of each trip date."""
    source = open_source(spark, folder)
    return companies.monthly_trips_as_of(
        source.snapshot(TRIP_LOG), source.company_runs()
    )


def trips_calendar_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up trip and line counts by month, quarter and year, per company and network-wide."""
    return companies.calendar_rollup(
        *read_latest_snapshots(spark, folder, TRIP_LOG, COMPANY_LIST)
    )


def company_share_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Rank companies by their share of monthly trips, with month-over-month growth."""
    return companies.share_and_growth(
        *read_latest_snapshots(spark, folder, TRIP_LOG, COMPANY_LIST)
    )


def company_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count trips, lines and active days per listed company, including those with no trips."""
    return companies.activity(
        *read_latest_snapshots(spark, folder, TRIP_LOG, COMPANY_LIST)
    )


def top_lines_per_company(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three busiest lines per company and month."""
    return companies.top_lines(
        *read_latest_snapshots(spark, folder, TRIP_LOG, COMPANY_LIST)
    )


def interruption_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of cancelled or interrupted trips per company and month."""
    return companies.interruption_rates(
        *read_latest_snapshots(spark, folder, TRIP_LOG, COMPANY_LIST)
    )


def line_weekday_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot each line's trips by weekday and add its weekend share."""
    return lines.weekday_pivot(*read_latest_snapshots(spark, folder, TRIP_LOG))


def line_daily_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled daily trips per line with a 7-day average and a month-to-date total."""
    return lines.daily_series(*read_latest_snapshots(spark, folder, TRIP_LOG))


def line_service_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of three or more days in which a line logged no trips."""
    return lines.service_gaps(*read_latest_snapshots(spark, folder, TRIP_LOG))


def line_operator_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the months in which a line's main operator changed."""
    return lines.operator_changes(
        *read_latest_snapshots(spark, folder, TRIP_LOG, COMPANY_LIST)
    )


def line_volume_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the days on which a line's trip count is an outlier for that weekday."""
    return lines.volume_outliers(*read_latest_snapshots(spark, folder, TRIP_LOG))


def line_ridership(spark: SparkSession, folder: str) -> DataFrame:
    """Compute riders, distance and riders per kilometre for each line and month."""
    return lines.ridership(*read_latest_snapshots(spark, folder, TRIP_LOG))


def interruption_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the causes of cancelled and interrupted trips, with cumulative shares."""
    return service.interruption_causes(
        *read_latest_snapshots(spark, folder, TRIP_LOG, CAUSE_LIST)
    )


def trip_duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact trip duration percentiles per line and departure hour."""
    return service.duration_percentiles(*read_latest_snapshots(spark, folder, TRIP_LOG))


def line_headways(spark: SparkSession, folder: str) -> DataFrame:
    """Compute headways (intervals between consecutive departures) per line and day."""
    return service.headways(*read_latest_snapshots(spark, folder, TRIP_LOG))


def vehicle_overlapping_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of trips by the same vehicle that overlap in time."""
    return fleet.overlapping_trips(*read_latest_snapshots(spark, folder, TRIP_LOG))


def vehicle_duties(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each vehicle's trips into duties, splitting at gaps of more than an hour."""
    return fleet.duties(*read_latest_snapshots(spark, folder, TRIP_LOG))


def company_peak_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the peak number of vehicles concurrently in service per company and day."""
    source = with_small_partitions(open_source(spark, folder))
    return fleet.peak_fleet(source.snapshot(TRIP_LOG), source.snapshot(COMPANY_LIST))


def fleet_reliability_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each company's survival curve for vehicle distance between trip interruptions."""
    # Double the size estimate: a task holds its sorted trips and their aggregates at once.
    source = with_small_partitions(open_source(spark, folder), weight=2)
    intervals_df = reliability.failure_intervals(
        source.snapshot(TRIP_LOG), source.snapshot(COMPANY_LIST)
    )
    return reliability.survival_curves(intervals_df)


def line_fleet_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of lines connected by shared vehicles."""
    return groups.line_fleets(*read_latest_snapshots(spark, folder, TRIP_LOG))


def company_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign one stable ID to all of a company's codes, across name and code changes."""
    source = open_source(spark, folder)
    return groups.company_identities(
        source.company_runs(), source.snapshot(COMPANY_LIST)
    )


def approx_distinct_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct vehicles per company by day, month and overall from stored daily sketches."""
    source = open_source(spark, folder)
    lake = source.scratch_lake()
    estimates.publish_vehicle_sketches(lake, source)
    return estimates.distinct_vehicles(lake.table(VEHICLE_SKETCHES).read())


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of trip duration per line."""
    return estimates.duration_quantiles(*read_latest_snapshots(spark, folder, TRIP_LOG))


def approx_frequent_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate counts of the company, line and vehicle codes found in at least 0.5% of log rows."""
    return estimates.frequent_codes(*read_latest_snapshots(spark, folder, TRIP_LOG))
