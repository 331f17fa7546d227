"""Test the invariants of estimates, samples and clusters, which have no single correct result."""

import itertools
import math
from collections import Counter, defaultdict

from loanatlas import LendingTables
from loanatlas.plans import (
    devices,
    grid,
    hotspots,
    loans,
    reports_sql,
    signals_sql,
    warehouse,
)
from loanatlas.plans.common_sql import APPLICATIONS, month, with_cell
from tests.support import (
    make_application,
    assert_same_rows,
    collect_by_key,
    run_duckdb_query,
)

APPROVED = f"(FROM {APPLICATIONS} WHERE decision = 'approved')"


def test_approx_applicant_counts_are_within_tolerance_at_every_grain(spark, sample):
    exact_sql = f"""
        SELECT hex_cell, month, count(DISTINCT customer_id), count(DISTINCT device_id)
        FROM (SELECT *, {month("application_date")} AS month FROM {with_cell(APPLICATIONS, 5)})
        WHERE hex_cell IS NOT NULL GROUP BY CUBE (hex_cell, month)"""
    exact_counts = {
        row[:2]: row[2:] for row in run_duckdb_query(sample, exact_sql).fetchall()
    }
    estimates = {
        row[1:3]: row[3:]
        for row in grid.approx_applicant_counts(spark, sample).collect()
    }
    assert estimates.keys() == exact_counts.keys()
    for group, counts in exact_counts.items():
        assert all(
            abs(e - n) <= max(2, 0.05 * n) for e, n in zip(estimates[group], counts)
        )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, sample):
    exact_sql = f"""
        SELECT province, is_fraud, list(home_distance_km ORDER BY home_distance_km)
        FROM ({signals_sql.HOME_DISTANCE}) JOIN {APPLICATIONS} USING (application_id)
        WHERE home_distance_km IS NOT NULL GROUP BY ALL"""
    groups = {row[:2]: row[2] for row in run_duckdb_query(sample, exact_sql).fetchall()}
    for row in hotspots.approx_distance_quantiles(spark, sample).collect():
        values = groups.pop((row.province, row.is_fraud))
        size = len(values)
        assert row.applications == size
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            ranks = [rank for rank, value in enumerate(values, 1) if value == estimate]
            assert any(
                abs(rank - quantile * size) <= 0.001 * size + 1 for rank in ranks
            )
    assert not groups


def test_funding_sample_has_exact_size_and_is_uniform_and_deterministic(spark, sample):
    eligible = dict(
        run_duckdb_query(
            sample, f"SELECT application_id, product_id FROM {APPROVED}"
        ).fetchall()
    )
    sampled = collect_by_key(
        loans.sample_loans_to_fund(spark, sample, size=1000), "product_id"
    )
    assert len(sampled) == 1000 and sampled.items() <= eligible.items()
    for product, count in Counter(eligible.values()).items():
        expected = 1000 * count / len(eligible)
        assert (
            abs(Counter(sampled.values())[product] - expected)
            <= 5 * math.sqrt(expected) + 5
        )
    tables = LendingTables.in_folder(spark, sample)
    shuffled = LendingTables(lambda name: tables.read(name).repartition(5))
    assert (
        collect_by_key(
            loans.sample_loans_to_fund(spark, shuffled, size=1000), "product_id"
        )
        == sampled
    )


def test_booked_loans_match_approval_and_product_terms(spark, awkward_sample):
    terms_sql = f"""
        SELECT application_id, decision_date, requested_amount, tenor_months, interest_rate_pa
        FROM {APPROVED} JOIN dim_product USING (product_id)"""
    approvals = {
        row[0]: row[1:]
        for row in run_duckdb_query(awkward_sample, terms_sql).fetchall()
    }
    booked = loans.book_loans(spark, awkward_sample).collect()
    assert len({loan.loan_id for loan in booked}) == len(booked) == len(approvals)
    for loan in booked:
        decision_date, *expected_terms = approvals[loan.application_id]
        assert [
            loan.principal_amount,
            loan.tenor_months,
            loan.interest_rate_pa,
        ] == expected_terms
        if decision_date is None:
            assert loan.disbursement_date is None
        else:
            assert 1 <= (loan.disbursement_date - decision_date).days <= 6


def test_communities_preserve_rings_and_ignore_public_devices_and_accounts(
    spark, source
):
    sizes = {"A": 6, "B": 13, "C": 24, "D": 30}
    rings = {name: [f"{name}{n}" for n in range(size)] for name, size in sizes.items()}
    unrelated = [f"S{n}" for n in range(20)]
    oversized_ring = {f"H{n}" for n in range(44)}
    edges = [
        (customer, "kiosk")
        for customer in itertools.chain(unrelated, rings["A"], rings["C"])
    ]
    edges += [(customer, "A phone") for customer in rings["A"][:4]]
    edges += [(customer, "A tablet") for customer in rings["A"][2:]]
    for name, customers in {**rings, "A": [], "H": oversized_ring}.items():
        edges += [(customer, f"{name} {n}") for customer in customers for n in range(3)]
    edges += [(f"L{n + step}", f"link {n}") for n in range(100) for step in range(3)]
    edges += [
        (customer, f"own {n}") for n in range(60) for customer in (f"P{n}", "walk-in")
    ]
    rows = [make_application(str(edge), edge[0], device=edge[1]) for edge in edges]
    members = defaultdict(set)
    for row in devices.ring_communities(
        spark, source(fact_loan_application=rows)
    ).collect():
        members[row.community_id, row.community_customers].add(row.customer_id)
    assert all(key == (min(group), len(group)) for key, group in members.items())
    singletons = ({customer} for customer in (*unrelated, "walk-in", "P0"))
    assert all(
        group in members.values() for group in (*map(set, rings.values()), *singletons)
    )
    assert sorted(
        len(group) for group in members.values() if group <= oversized_ring
    ) == [22, 22]
    assert max(map(len, members.values())) <= 30
    assert sum(map(len, members.values())) == len({customer for customer, _ in edges})


def test_communities_split_large_rings_and_ignore_default_fingerprint(spark, source):
    rings = {"A": (31, 1), "B": (40, 1), "C": (61, 2), "D": (100, 1), "E": (44, 1)}
    edges = [
        (f"{name}{n}", f"{name} {device}")
        for name, (size, num_devices) in rings.items()
        for n, device in itertools.product(range(size), range(num_devices))
    ]
    edges += [(f"E{n}", f"own phone {n}") for n in range(44)]
    edges += [(f"K{n}", device) for n in range(70) for device in ("kiosk", f"own {n}")]
    edges += [(f"S{n}", "default") for n in range(400)]
    rows = [make_application(str(edge), edge[0], device=edge[1]) for edge in edges]
    memberships = devices.ring_communities(
        spark, source(fact_loan_application=rows)
    ).collect()
    sizes = defaultdict(list)
    for community, size in Counter(row.community_id for row in memberships).items():
        sizes[community[0]].append(size)
    assert all(row.community_id[0] == row.customer_id[0] for row in memberships)
    assert {name: sorted(group_sizes) for name, group_sizes in sizes.items()} == {
        **{
            "A": [15, 16],
            "B": [20, 20],
            "C": [20, 20, 21],
            "D": [25] * 4,
            "E": [22, 22],
        },
        **{"K": [1] * 70, "S": [1] * 400},
    }


def test_fraud_dashboard_matches_published_reports(spark, awkward_sample):
    panels = {
        "totals": ("'all'", reports_sql.REPORT_PORTFOLIO_OVERVIEW),
        "hotspot_map": ("hex_cell", reports_sql.REPORT_FRAUD_HOTSPOTS),
        "provinces": ("province", reports_sql.REPORT_FRAUD_BY_PROVINCE),
        "impossible_travel": ("application_id", reports_sql.REPORT_IMPOSSIBLE_TRAVEL),
        "device_rings": ("device_id", reports_sql.REPORT_FRAUD_RINGS),
        "distance_bands": ("distance_band", reports_sql.REPORT_DISTANCE_BANDS),
        "monthly_trend": ("application_month", reports_sql.REPORT_FRAUD_BY_MONTH),
    }
    dashboard_values = defaultdict(list)
    for row in warehouse.refresh_fraud_dashboard(spark, awkward_sample).collect():
        dashboard_values[row.panel, row.measure].append((row.item, row.value))
    assert {panel for panel, _ in dashboard_values} == panels.keys()
    for (panel, measure), actual_rows in dashboard_values.items():
        item_expr, report_sql = panels[panel]
        reference_sql = (
            f"SELECT {item_expr}::VARCHAR, {measure}::DOUBLE FROM ({report_sql})"
        )
        assert_same_rows(
            actual_rows, run_duckdb_query(awkward_sample, reference_sql).fetchall()
        )
