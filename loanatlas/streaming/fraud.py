"""Fraud signals and alerts computed incrementally from the application stream."""

import math
from dataclasses import dataclass
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanatlas.functions.columns import alias_columns
from loanatlas.functions.geo import APP_POINT, EARTH_RADIUS_KM, is_valid_point
from loanatlas.operators import signals
from loanatlas.operators.bursts import BURST_INPUTS, find_application_bursts
from loanatlas.operators.cells import index_cells
from loanatlas.operators.devices import merge_device_usage, aggregate_device_usage
from loanatlas.operators.geocoding import with_origin_province
from loanatlas.operators.hotspots import hotspot_alerts
from loanatlas.operators.signals import DEFAULT_RULES, TRAVEL_INPUTS, FraudRules
from loanatlas.scratch import checkpoint
from loanatlas.sources.schemas import APPLICATIONS, CUSTOMERS
from loanatlas.streaming.live_table import (
    LiveTable,
    BatchScope,
    deduplicate_batch,
    with_hash_slot,
)


@dataclass
class EnrichedApplications(LiveTable):
    """Deduplicated applications with hex cells, origin province and stateless fraud signals."""

    SCHEMA = """
        application_id string, customer_id string, event_ts timestamp_ntz, hex_res7 string,
        hex_res9 string, app_province string, home_distance_km double,
        location_mismatch_flag boolean, foreign_ip_flag boolean, day date"""
    ORDER = ("day",)

    rules: FraudRules = DEFAULT_RULES

    def arrivals(self) -> DataFrame:
        return _read_application_stream(self, *TRAVEL_INPUTS, "ip_country")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        customers_df = self.referenced(
            batch_df, batch_id, CUSTOMERS, "customer_id", *signals.HOME_COLUMNS
        )
        enriched_df = (
            deduplicate_batch(batch_df, batch_id, "application_id", self.table)
            .transform(signals.with_home_distance, customers_df, self.rules, "left")
            .transform(signals.with_foreign_ip, self.rules)
            .transform(index_cells)
            .transform(with_origin_province, self.inputs.provinces())
        )
        self.table.write(batch_id, enriched_df)

    def read(self) -> DataFrame:
        return super().read().drop("day")


@dataclass
class TravelAlerts(LiveTable):
    """Impossible-travel alerts, retracted or updated when a late application invalidates them."""

    SCHEMA = """
        application_id string, customer_id string, event_ts timestamp_ntz,
        prev_application_id string, distance_km double, implied_speed_kmh double"""
    KEY = ("customer_id", "event_ts", "application_id")

    rules: FraudRules = DEFAULT_RULES

    def arrivals(self) -> DataFrame:
        return _read_application_stream(self, *TRAVEL_INPUTS).filter(
            "customer_id IS NOT NULL"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # At the threshold speed, any point on Earth is reachable within this many days. Applications
        # before this horizon cannot trigger an alert, and alerts after it cannot be retracted.
        horizon_days = math.ceil(
            math.pi * EARTH_RADIUS_KM / self.rules.travel_speed_kmh / 24
        )
        new_df, history_df = self.admit(batch_df, batch_id, "application_id")
        scope = BatchScope(new_df, batch_id)
        context_df = scope.keys(
            scope.days(history_df, "day", horizon_days, horizon_days), "customer_id"
        )
        alerts_df = (
            signals.with_travel(context_df, self.rules)
            .filter("impossible_travel_flag")
            .withColumnRenamed("travel_km_from_prev", "distance_km")
        )
        existing_df = scope.days(
            self.table.read(before=batch_id), "date(event_ts)", after=horizon_days
        )
        self.table.write(
            batch_id,
            scope.days(alerts_df, "day", after=horizon_days),
            scope.keys(existing_df, "customer_id"),
        )


@dataclass
class DeviceRings(LiveTable):
    """Devices whose customer count has reached the fraud ring threshold, and when they reached it.

    Each device's state holds running totals and its first few customers. A batch looks up only its
    own devices and device-customer pairs, so history is never rescanned, even for a hot key such as
    a default fingerprint.
    """

    SCHEMA = """
        slot int, device_id string, device_app_count bigint, device_customer_count bigint,
        last_event_ts timestamp_ntz,
        earliest array<struct<first_ts: timestamp_ntz, customer_id: string>>"""
    KEY = ("slot", "device_id")
    ORDER = ("slot",)

    rules: FraudRules = DEFAULT_RULES

    def arrivals(self) -> DataFrame:
        applications_df = _read_application_stream(
            self, "device_id", "customer_id", "event_ts"
        )
        return applications_df.filter("device_id IS NOT NULL")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df, _ = self.admit(batch_df, batch_id, "application_id")
        pair_keys = ["device_id", "customer_id"]
        usage_df = checkpoint(
            with_hash_slot(aggregate_device_usage(new_df), *pair_keys)
        )
        batch_pairs_df = usage_df.select("slot", *pair_keys).dropna()
        pairs_table = self.log("pairs", batch_pairs_df, "slot")
        existing_pairs_df = BatchScope(batch_pairs_df, batch_id).slots(
            pairs_table.read(before=batch_id)
        )
        new_pairs_df = pairs_table.write(
            batch_id, batch_pairs_df.join(existing_pairs_df, pair_keys, "left_anti")
        )
        device_scope = BatchScope(with_hash_slot(usage_df, "device_id"), batch_id)
        previous_totals_df = device_scope.keys(
            device_scope.slots(self.table.read(before=batch_id)), "device_id"
        )
        totals_df = merge_device_usage(
            checkpoint(previous_totals_df),
            usage_df,
            new_pairs_df,
            self.rules.ring_customers,
        )
        self.table.write(batch_id, with_hash_slot(totals_df, "device_id"))

    def read(self) -> DataFrame:
        min_customers = self.rules.ring_customers
        rings_df = super().read().filter(f"device_customer_count >= {min_customers}")
        ring_since_expr = (
            f"get(earliest, {min_customers - 1}).first_ts AS ring_since_ts"
        )
        count_columns = ("device_app_count", "device_customer_count")
        return rings_df.selectExpr(
            "device_id", *count_columns, ring_since_expr, "last_event_ts"
        )


@dataclass
class HotspotAlerts(LiveTable):
    """Alerts for hex cells where fraud is concentrated within a sliding one-day window."""

    SCHEMA = """
        hex_cell string, window_start timestamp_ntz, window_end timestamp_ntz, applications bigint,
        fraud_applications bigint, fraud_amount_idr bigint"""
    KEY = ("hex_cell", "window_start")

    min_fraud: int = 3

    def arrivals(self) -> DataFrame:
        applications_df = _read_application_stream(
            self, "event_ts", "is_fraud", "requested_amount", *APP_POINT
        )
        return applications_df.filter(is_valid_point(APP_POINT))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df, history_df = self.admit(batch_df, batch_id, "application_id")
        scope = BatchScope(index_cells(new_df), batch_id)
        context_df = scope.keys(
            index_cells(scope.days(history_df, "day", 1, 1)), "hex_res7"
        )
        alerts_df = hotspot_alerts(context_df, self.min_fraud)
        # Windows starting outside this range are unaffected and extend beyond the loaded history.
        self.table.write(
            batch_id, scope.days(alerts_df, "date(window_start)", before=1)
        )


@dataclass
class ApplicationBursts(LiveTable):
    """Per-customer sessions of rapid applications. Sessions that extend or merge are replaced."""

    SCHEMA = """
        customer_id string, first_event_ts timestamp_ntz, last_event_ts timestamp_ntz,
        applications bigint, devices bigint, approved bigint, requested_idr bigint"""
    KEY = ("customer_id", "first_event_ts", "last_event_ts")
    ORDER = ("last_event_ts",)

    gap_minutes: int = 30

    def arrivals(self) -> DataFrame:
        return _read_application_stream(self, *BURST_INPUTS).filter(
            "customer_id IS NOT NULL"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df, history_df = self.admit(batch_df, batch_id, "application_id")
        context_df, affected_bursts_df = (
            (new_df, None)
            if batch_id == 0
            else self._affected(new_df, history_df, batch_id)
        )
        self.table.write(
            batch_id,
            find_application_bursts(context_df, self.gap_minutes),
            affected_bursts_df,
        )

    def _affected(
        self, new_df: DataFrame, history_df: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return applications that may share a burst with `new_df`, and their existing bursts."""
        gap = f"INTERVAL {self.gap_minutes} MINUTES"
        scope = BatchScope(new_df, batch_id)
        if not scope.touched_days:
            return new_df, self.table.read(before=0)
        ranges_df = new_df.groupBy("customer_id", "day").agg(
            *alias_columns(
                since=f"min(event_ts) - {gap}", until=f"max(event_ts) + {gap}"
            )
        )
        ranges_df = ranges_df.selectExpr("customer_id AS owner", "since", "until")
        # Both burst timestamps are key columns, so this filter is pushed down to every version's scan.
        date_predicate = " OR ".join(
            f"last_event_ts >= TIMESTAMP_NTZ '{start_date}' - {gap}"
            f" AND first_event_ts <= TIMESTAMP_NTZ '{end_date}' + INTERVAL 1 DAY + {gap}"
            for start_date, end_date in _get_monthly_date_ranges(scope.touched_days)
        )
        overlap_condition = (
            "customer_id = owner AND last_event_ts >= since AND first_event_ts <= until"
        )
        existing_df = (
            self.table.read(before=batch_id).filter(date_predicate).select(*self.KEY)
        )
        affected_bursts_df = checkpoint(
            existing_df.join(ranges_df, F.expr(overlap_condition), "left_semi")
        )
        explode_days_expr = "explode(sequence(date(since), date(until))) AS day"
        daily_ranges_df = checkpoint(
            ranges_df.union(affected_bursts_df).selectExpr("*", explode_days_expr)
        )
        range_condition = (
            "customer_id = owner AND day = covered AND event_ts BETWEEN since AND until"
        )
        candidates_df = BatchScope(daily_ranges_df, batch_id).days(history_df, "day")
        join_ranges_df = daily_ranges_df.withColumnRenamed("day", "covered")
        return (
            candidates_df.join(join_ranges_df, F.expr(range_condition), "left_semi"),
            affected_bursts_df,
        )


def _get_monthly_date_ranges(days: list[date]) -> list[tuple[date, date]]:
    """Return the earliest and latest date in `days` for each month."""
    days_by_month = (
        list(group)
        for _, group in groupby(sorted(days), lambda day: day.replace(day=1))
    )
    return [(month_days[0], month_days[-1]) for month_days in days_by_month]


def _read_application_stream(job: LiveTable, *columns: str) -> DataFrame:
    return job.stream(APPLICATIONS).selectExpr(
        "application_id", *columns, "date(event_ts) AS day"
    )
