"""Check geospatial, fraud and loan reports against plain Python on a random equatorial town."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise
from types import SimpleNamespace

import pytest

from loanatlas.operators import kpis
from loanatlas.plans import devices, grid, hotspots, loans, reports, signals, warehouse
from tests.support import (
    make_application,
    assert_same_rows,
    collect_by_key,
    east,
    make_ring,
    write_tables,
)

# Positions in kilometres east of the town's western edge.
CENTERS = {"West": 0, "East": 301}
HOMES = {f"C{n}": 3.1 * n + 0.02 for n in range(25)}
DISTRICTS = {1: (-50.1, 6.4), 2: (6.4, 100.1), 3: (900, 950)}
K_RING_OFFSETS = [(0, 0), (1, 0), (-1, 0), (0, 1), (0, -1), (1, -1), (-1, 1)]


def rounded(value, *scales):
    value = Decimal(str(value))
    for scale in scales:
        value = value.quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
    return float(value)


def exact_mean(values, scale):
    return rounded(
        sum(Decimal(f"{value:.{scale}f}") for value in values) / len(values), scale
    )


def frauds(rows):
    return sum(row.is_fraud is True for row in rows)


def fraud_metrics(rows):
    return len(rows), frauds(rows), rounded(frauds(rows) / len(rows), 5, 4)


def unrounded_fraud_metrics(rows):
    return len(rows), frauds(rows), frauds(rows) / len(rows)


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def axial(cell):
    return tuple(map(int, cell.split(":")[1:]))


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory):
    """Write the source tables and build enriched reference rows, sorted by submission time."""
    rng = random.Random(8)
    applications = []
    reference_rows = []
    for n in range(300):
        km = rng.choice(
            [rng.randrange(40) / 4, rng.randrange(160) / 4, rng.randrange(600)]
        )
        label = rng.choices([True, False, None], [12 if km < 4 else 1, 8, 1])[0]
        minutes = 30 * 1440 * rng.randrange(3) + 15 * rng.randrange(40)
        fields = (
            f"A{n:03}",
            rng.choice(list(HOMES)),
            minutes,
            east(km),
            f"D{rng.randrange(60)}",
        )
        country = rng.choices(["ID", "SG"], [9, 1])[0]
        overrides = {"is_fraud": label, "requested_amount": n, "ip_country": country}
        applications.append(make_application(*fields, **overrides))
        reference_rows.append(SimpleNamespace(**applications[-1], km=km))
    loan_rows = [
        row
        | {
            "loan_id": f"L{n}",
            "disbursement_date": row["application_date"] + timedelta(n % 3),
        }
        | {"principal_amount": 9 * n, "outstanding_principal": n + 1, "dpd": n % 5 * 30}
        for n, row in enumerate(applications[::4])
    ]
    repayments = []
    for n in range(260):
        loan = loan_rows[n % 70]
        delay = rng.choice([0, 0, 20, 45, 100, None])
        due = loan["disbursement_date"] + timedelta(30 * (1 + n // 70))
        payment = (
            {}
            if delay is None
            else {"paid_date": due + timedelta(delay), "status": "late"}
        )
        ids = {"repayment_id": f"R{n}", "loan_id": loan["loan_id"], "due_date": due}
        amounts = {
            "installment_amount": 10,
            "amount_paid": 7 * bool(payment),
            "status": "missed",
        }
        repayments.append(ids | amounts | payment)
    folder = write_tables(
        tmp_path_factory.mktemp("town"),
        fact_loan_application=applications + applications[:9],
        fact_loan=loan_rows,
        fact_repayment=repayments + repayments[:9],
        dim_customer=[
            {
                "customer_id": name,
                "province": "West",
                "home_lat": 0.0,
                "home_lon": east(km)[1],
            }
            for name, km in HOMES.items()
        ],
        dim_province=[
            {"province": name, "center_lat": 0.0, "center_lon": east(km)[1]}
            for name, km in CENTERS.items()
        ],
        dim_district=[
            {
                "district_id": district_id,
                "boundary": make_ring((a, -1), (b, -1), (b, 1), (a, 1)),
            }
            for district_id, bounds in DISTRICTS.items()
            for (_, a), (_, b) in [map(east, bounds)]
        ],
    )

    reference_rows.sort(key=lambda row: (row.event_ts, row.application_id))
    cells = collect_by_key(grid.index_cells(spark, folder), "hex_res7")
    latest_by_customer = {}
    for row in reference_rows:
        row.cell, row.origin = cells[row.application_id], (
            "West" if row.km < 150.5 else "East"
        )
        row.from_home = abs(row.km - HOMES[row.customer_id])
        row.before = latest_by_customer.get(row.customer_id, row)
        row.leg = abs(row.km - row.before.km)
        row.hours = (row.event_ts - row.before.event_ts) / timedelta(hours=1)
        device_customers = {
            r.customer_id for r in reference_rows if r.device_id == row.device_id
        }
        row.flags = {
            "impossible_travel": row.hours > 0 and row.leg > max(100, 400 * row.hours),
            "location_mismatch": row.from_home > 150,
            "foreign_ip": row.ip_country != "ID",
            "device_ring": len(device_customers) >= 5,
        }
        row.flags["any"], latest_by_customer[row.customer_id] = (
            any(row.flags.values()),
            row,
        )
    by_cell = group_rows(reference_rows, lambda row: row.cell)
    by_k_ring = {
        cell: [
            row
            for dq, dr in K_RING_OFFSETS
            for row in by_cell.get(f"7:{q + dq}:{r + dr}", [])
        ]
        for cell, (q, r) in zip(by_cell, map(axial, by_cell))
    }
    return SimpleNamespace(
        folder=folder,
        rows=reference_rows,
        cells=by_cell,
        near=by_k_ring,
        book=loan_rows,
        bills=repayments,
    )


def test_device_ring_clusters_and_report_match_reference(spark, town):
    expected = {}
    for device_id, rows in group_rows(town.rows, lambda row: row.device_id).items():
        if rows[0].flags["device_ring"]:
            expected[device_id] = (
                len(rows),
                len({row.customer_id for row in rows}),
                frauds(rows),
                rounded(frauds(rows) / len(rows), 4),
                len({row.origin for row in rows}),
                max(row.km for row in rows) - min(row.km for row in rows),
                f"0.0,{exact_mean([row.app_lon for row in rows], 6)}",
                sum(row.requested_amount for row in rows),
            )
    report = reports.report_fraud_rings(spark, town.folder)
    clusters = devices.device_ring_clusters(spark, town.folder)
    assert (
        collect_by_key(report, *report.columns[1:])
        == collect_by_key(clusters, *report.columns[1:])
        == expected
    )


def test_impossible_travel_report_matches_reference(spark, town):
    expected = [
        (
            row.application_id,
            row.customer_id,
            row.event_ts,
            row.before.event_ts,
            float(row.leg),
        )
        + (
            row.hours,
            rounded(row.leg / row.hours, 2),
            "West",
            row.origin,
            row.requested_amount,
        )
        + (row.device_id, row.ip_country)
        for row in town.rows
        if row.flags["impossible_travel"]
    ]
    assert len(expected) > 5
    assert_same_rows(
        reports.report_impossible_travel(spark, town.folder).collect(), expected
    )


def test_grid_steps_equal_shortest_path_length(spark, town):
    for row in grid.cell_distance(spark, town.folder).collect():
        (q, r), steps = (
            a - b for a, b in zip(axial(row.app_cell), axial(row.home_cell))
        ), 0
        while q or r:
            neighbours = ((q + dq, r + dr) for dq, dr in K_RING_OFFSETS)
            q, r = min(neighbours, key=lambda c: c[0] ** 2 + c[0] * c[1] + c[1] ** 2)
            steps += 1
        (reference,) = (
            app for app in town.cells[row.app_cell] if app.application_id == row[0]
        )
        assert (
            row.grid_steps == steps
            and 2.1 * steps - 3 < reference.from_home < 2.45 * steps + 3
        )


def test_coarse_and_fine_distance_bands_match_reference(spark, town):
    def get_coarse_band(row):
        return (
            "<=10km"
            if row.from_home <= 10
            else "10-50km" if row.from_home <= 50 else ">50km"
        )

    def get_fine_band(row):
        edges = pairwise([0, 10, 50, 150, 500])
        return next(
            (f"{a}-{b} km" for a, b in edges if round(row.from_home, 2) < b), "500+ km"
        )

    bands = group_rows(town.rows, get_coarse_band).items()
    expected = [(name, *unrounded_fraud_metrics(rows)) for name, rows in bands]
    assert_same_rows(
        hotspots.coarse_distance_bands(spark, town.folder).collect(), expected
    )
    expected = [
        (name, *fraud_metrics(rows), exact_mean([row.from_home for row in rows], 2))
        for name, rows in group_rows(
            sorted(town.rows, key=lambda row: row.from_home), get_fine_band
        ).items()
    ]
    assert reports.report_distance_bands(spark, town.folder).collect() == expected


def test_cell_and_k_ring_hotspot_reports_match_reference(spark, town):
    metric_cols = ("applications", "fraud_applications", "fraud_rate")
    assert collect_by_key(
        reports.report_fraud_hotspots(spark, town.folder), "province", *metric_cols
    ) == {
        cell: (max(row.origin for row in rows), *fraud_metrics(rows))
        for cell, rows in town.cells.items()
        if frauds(rows)
    }
    smoothed_df = reports.report_hotspots_kring(spark, town.folder)
    assert collect_by_key(smoothed_df, "kring_applications", *metric_cols) == {
        cell: (
            len(rows),
            len(town.cells[cell]),
            frauds(rows),
            rounded(frauds(rows) / len(rows), 4),
        )
        for cell, rows in town.near.items()
        if frauds(rows)
    }


def test_significant_hotspots_and_fraud_prevalence_match_reference(spark, town):
    base_rate = frauds(town.rows) / len(town.rows)
    expected = []
    for cell, rows in town.near.items():
        expected_frauds = len(rows) * base_rate
        if (
            (
                z_score := (frauds(rows) - expected_frauds)
                / math.sqrt(expected_frauds * (1 - base_rate))
            )
            > 3
            <= frauds(rows)
        ):
            expected.append((cell, len(rows), frauds(rows), expected_frauds, z_score))
    assert expected
    assert_same_rows(
        hotspots.significant_hotspots(spark, town.folder).collect(), expected
    )
    prevalence = warehouse.fraud_prevalence(spark, town.folder).first()
    assert prevalence == (300, frauds(town.rows), rounded(100 * base_rate, 2))


def test_emerging_hotspots_match_reference(spark, town):
    counts = Counter(
        (row.event_ts.month, row.cell) for row in town.rows if row.is_fraud
    )
    expected = []
    for month in (3, 4, 5):
        cell_counts = (
            (counts[month, cell], counts[month - 1, cell], cell) for cell in town.cells
        )
        ranked = sorted(
            (prev - curr, -curr, cell)
            for curr, prev, cell in cell_counts
            if curr > prev
        )
        for rank, (neg_delta, neg_count, cell) in enumerate(ranked[:10], 1):
            expected.append(
                (
                    date(2024, month, 1),
                    rank,
                    cell,
                    -neg_count,
                    neg_delta - neg_count,
                    -neg_delta,
                )
            )
    assert_same_rows(hotspots.emerging_hotspots(spark, town.folder).collect(), expected)


def test_signal_scorecard_matches_reference(spark, town):
    expected = []
    for signal in town.rows[0].flags:
        outcomes = group_rows(town.rows, lambda row: (row.flags[signal], row.is_fraud))
        tp, fp, fn, tn = (
            len(outcomes[flag, label]) for flag in (1, 0) for label in (1, 0)
        )
        precision_recall = tp / (tp + fp), tp / (tp + fn)
        detected_amount = sum(row.requested_amount for row in outcomes[True, True])
        expected.append((signal, tp, fp, fn, tn, *precision_recall, detected_amount))
    assert_same_rows(signals.signal_scorecard(spark, town.folder).collect(), expected)


def test_home_province_mismatch_returns_distant_applications(spark, town):
    candidates = [
        (r.application_id, r.customer_id, "West", r.origin, float(r.km))
        for r in town.rows
    ]
    actual = signals.home_province_mismatch(spark, town.folder).collect()
    assert_same_rows(actual, [row for row in candidates if row[-1] > 50])


def test_customer_risk_profiles_match_reference(spark, town):
    expected = {}
    for customer_id, rows in group_rows(town.rows, lambda row: row.customer_id).items():
        loans_by_id = {
            loan["loan_id"]: loan
            for loan in town.book
            if loan["customer_id"] == customer_id
        }
        payments = [
            repayment["amount_paid"]
            for repayment in town.bills
            if repayment["loan_id"] in loans_by_id
        ]
        expected[customer_id] = (
            *(
                len(rows),
                frauds(rows),
                len({row.device_id for row in rows}),
                rows[-1].event_ts,
            ),
            *(sum(row.flags["any"] for row in rows), len(loans_by_id)),
            sum(loan["principal_amount"] for loan in loans_by_id.values()),
            sum(loan["outstanding_principal"] for loan in loans_by_id.values()),
            max((loan["dpd"] for loan in loans_by_id.values()), default=None),
            *(
                payments.count(0),
                sum(payments) / (10 * len(payments)) if payments else None,
            ),
        )
    profiles_df = loans.customer_risk_profile(spark, town.folder)
    assert collect_by_key(profiles_df, *profiles_df.columns[3:]) == expected


def test_arrears_roll_rates_match_reference(spark, town):
    def get_arrears_bucket(repayments, as_of):
        due = [repayment for repayment in repayments if repayment["due_date"] <= as_of]
        dpds = [
            (as_of - r["due_date"]).days
            for r in due
            if r.get("paid_date", date.max) > as_of
        ]
        if dpds:
            return "90+" if max(dpds) >= 90 else "31-89" if max(dpds) > 30 else "0-30"
        return None if not due else "clear" if len(due) < len(repayments) else "closed"

    month_ends = [
        date(2023 + n // 12, n % 12 + 1, 1) - timedelta(1) for n in range(1, 36)
    ]
    transitions = Counter(
        (
            end,
            get_arrears_bucket(repayments, start),
            get_arrears_bucket(repayments, end),
        )
        for repayments in group_rows(
            town.bills, lambda repayment: repayment["loan_id"]
        ).values()
        for start, end in pairwise(month_ends)
        if get_arrears_bucket(repayments, start) not in (None, "closed")
    )
    opening_counts = Counter(key[:2] for key in transitions.elements())
    expected = [
        (*key, count, count / opening_counts[key[:2]])
        for key, count in transitions.items()
    ]
    assert_same_rows(loans.arrears_roll_rates(spark, town.folder).collect(), expected)


def test_calendar_activity_covers_every_date(spark, town):
    expected = []
    for day in (date(2023, 1, 1) + timedelta(n) for n in range(1096)):
        rows = [row for row in town.rows if row.application_date == day]
        disbursed = [
            loan["principal_amount"]
            for loan in town.book
            if loan["disbursement_date"] == day
        ]
        expected.append(
            (
                int(f"{day:%Y%m%d}"),
                day,
                day.day,
                day.month,
                (day.month + 2) // 3,
                day.year,
            )
            + (f"{day:%B}", f"{day:%A}", day.weekday() > 4, f"{day:%Y-%m}")
            + (len(rows), frauds(rows), len(disbursed), sum(disbursed))
            + (sum(r["amount_paid"] for r in town.bills if r.get("paid_date") == day),)
        )
    assert_same_rows(loans.calendar_activity(spark, town.folder).collect(), expected)


def test_chart_series_sums_by_label_and_sorts_nulls_last(spark):
    points = [("b", 2), ("a", 5), ("b", 3), (None, 9), ("c", None), ("Z", 1)]
    df = spark.createDataFrame(points, "kind string, n long")
    by_label = [
        ("Z", 1.0, 1),
        ("a", 5.0, 2),
        ("b", 5.0, 3),
        ("c", None, 4),
        (None, 9.0, 5),
    ]
    by_value = [
        (None, 9.0, 1),
        ("a", 5.0, 2),
        ("b", 5.0, 3),
        ("Z", 1.0, 4),
        ("c", None, 5),
    ]
    assert_same_rows(kpis.chart_series(df, "kind", "n").collect(), by_label)
    assert_same_rows(
        kpis.chart_series(df, "kind", "n", ranked=True).collect(), by_value
    )
