"""Check that models outperform simple baselines on out-of-time data without label leakage."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanatlas import LendingTables
from loanatlas.models import credit, fraud, territories
from loanatlas.plans import models, signals
from loanatlas.sources.schemas import APPLICATIONS, LOANS
from tests.support import make_application, collect_by_key


def area_under_curve(scores, is_positive):
    """Return ROC AUC: the probability that a positive row outranks a negative; ties count half."""
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


@pytest.fixture(scope="module")
def tables(spark, sample):
    return LendingTables.in_folder(spark, sample)


@pytest.fixture(scope="module")
def verdicts(spark, tables):
    """Return fraud labels for the reviewed applications in the signal table."""
    labeled_df = signals.fraud_signals(spark, tables).where("is_fraud IS NOT NULL")
    is_new = (F.col("application_date") >= date(2025, 1, 1)).alias("is_new")
    return labeled_df.select(
        "application_id", "is_fraud", "fraud_reason", is_new
    ).toPandas()


def test_fraud_model_outperforms_flag_count_baseline(spark, tables, verdicts):
    scored = models.fraud_model(spark, tables).toPandas().merge(verdicts)
    assert (
        len(scored) == verdicts.is_new.sum() and scored.fraud_score.between(0, 1).all()
    )
    labels = scored.is_fraud
    baseline_auc = area_under_curve(scored.flags_raised, labels)
    assert area_under_curve(scored.fraud_score, labels) > baseline_auc
    base_rate = verdicts.is_fraud[~verdicts.is_new].mean()
    assert ((scored.fraud_score - labels) ** 2).mean() < (
        (base_rate - labels) ** 2
    ).mean()


def test_reason_model_halves_errors_of_majority_class_baseline(spark, tables, verdicts):
    scored = (
        models.fraud_reason_model(spark, tables)
        .toPandas()
        .dropna(subset="fraud_reason")
    )
    majority_class = verdicts.fraud_reason[verdicts.is_fraud & ~verdicts.is_new].mode()[
        0
    ]
    errors = (scored.predicted_reason != scored.fraud_reason).sum()
    assert errors <= (scored.fraud_reason != majority_class).sum() / 2
    assert scored.confidence.between(0, 1).all()


def test_default_model_auc_is_at_least_credit_band_auc(spark, tables):
    closed_loans_df = tables.loans().where(
        "status IN ('paid_off', 'default', 'written_off')"
    )
    scored = (
        models.default_model(spark, tables).join(closed_loans_df, "loan_id").toPandas()
    )
    labels = scored.status != "paid_off"
    band_risk = scored.credit_score_band.map(
        {"Poor": 3, "Good": 1, "Excellent": 0}
    ).fillna(2)
    assert area_under_curve(scored.default_score, labels) >= area_under_curve(
        band_risk, labels
    )


def test_review_queue_is_top_one_percent_with_elevated_fraud_rate(
    spark, tables, verdicts
):
    scored = models.application_anomalies(spark, tables).toPandas()
    ranked = scored.sort_values(
        ["anomaly_score", "application_id"], ascending=[False, True]
    )
    queue_size = math.ceil(len(scored) / 100)
    assert list(ranked.for_review) == [True] * queue_size + [False] * (
        len(scored) - queue_size
    )
    assert (
        scored[scored.for_review].merge(verdicts).is_fraud.mean()
        >= 2 * verdicts.is_fraud.mean()
    )


def test_territories_converge_with_cost_no_higher_than_province_baseline(spark, tables):
    assigned_df = models.fraud_territories(spark, tables)
    cases = assigned_df.join(
        tables.applications("app_lat", "app_lon"), "application_id"
    ).toPandas()
    points = cases[["app_lat", "app_lon"]].values
    centroids = cases[["center_lat", "center_lon"]].values

    def min_squared_distances(centers):
        return ((points[:, None] - centers) ** 2).sum(axis=2).min(axis=1)

    costs = ((points - centroids) ** 2).sum(axis=1)
    means = cases.groupby("territory")[["app_lat", "app_lon"]].transform("mean").values
    provinces = np.array(
        tables.provinces().select("center_lat", "center_lon").collect()
    )
    assert cases.territory.between(0, 49).all()
    assert np.allclose(costs, min_squared_distances(np.unique(centroids, axis=0)))
    assert costs.sum() <= min(
        1.01 * ((points - means) ** 2).sum(), min_squared_distances(provinces).sum()
    )


def test_territories_are_seeded_from_busiest_provinces_and_cover_outlier_tile(
    spark, source
):
    provinces = [
        {"province": f"P{n}", "center_lat": n, "center_lon": 100.0} for n in range(9)
    ]
    points = [(8.0, 100.0)] * 30 + [(7.0, 100.0)] * 20 + [(-40.0, 20.0)]
    rows = [make_application(f"A{n}", at=point) for n, point in enumerate(points)]
    folder = source(fact_loan_application=rows, dim_province=provinces)
    inputs = LendingTables.in_folder(spark, folder)

    def fit_centers(cases_df, num_territories):
        assigned_df = territories.assign_territories(
            cases_df, inputs.provinces(), num_territories
        )
        return set(assigned_df.select("center_lat", "center_lon").collect())

    assert fit_centers(inputs.applications().where("app_lat > 0"), 2) == set(
        points[:-1]
    )
    assert fit_centers(inputs.applications(), 10) == set(points)


def test_reason_model_predicts_rarest_of_many_classes(spark, source):
    def make_fraud_case(case_id, reason, country, days=0):
        fields = {"is_fraud": True, "fraud_reason": reason, "ip_country": country}
        return make_application(
            case_id, case_id, days * 24 * 60, device=case_id, **fields
        )

    rows = [make_fraud_case(f"A{n}", f"reason {n % 120}", "ID") for n in range(360)]
    rows += [
        make_fraud_case(f"B{n}", "rare", "SG", days)
        for n, days in enumerate((0, 0, 400))
    ]
    customers = [{"customer_id": row["customer_id"]} for row in rows]
    folder = source(fact_loan_application=rows, dim_customer=customers)
    assert collect_by_key(
        models.fraud_reason_model(spark, folder), "predicted_reason"
    ) == {"B2": "rare"}


def test_rarest_of_many_employment_types_affects_default_score(spark, source):
    def make_loan(loan_id, job_id, year, status):
        terms = {"disbursement_date": date(year, 1, 1), "status": status}
        return {
            "loan_id": loan_id,
            "application_id": loan_id,
            "customer_id": f"C{job_id}",
            **terms,
        }

    loans = [
        make_loan(f"L{n}", n % 12, 2023, "paid_off" if n >= 36 else "default")
        for n in range(360)
    ]
    loans += [make_loan(f"R{n}", 12, 2023, "default") for n in range(9)]
    loans += [
        make_loan("usual", 0, 2025, "current"),
        make_loan("risky", 12, 2025, "current"),
    ]
    customers = [
        {"customer_id": f"C{n}", "employment_type": f"job {n}"} for n in range(13)
    ]
    scored_df = models.default_model(
        spark, source(fact_loan=loans, dim_customer=customers)
    )
    scores = collect_by_key(scored_df, "default_score")
    assert scores["risky"] > 3 * scores["usual"]


NEW_APPLICATION = f"application_date >= '{fraud.CUTOFF}'"
NEW_LOAN = f"disbursement_date >= '{credit.CUTOFF}'"


@pytest.mark.parametrize(
    "plan, table, label, hidden_if",
    [
        (models.fraud_model, APPLICATIONS, "is_fraud", NEW_APPLICATION),
        (models.fraud_reason_model, APPLICATIONS, "fraud_reason", NEW_APPLICATION),
        (models.default_model, LOANS, "status", NEW_LOAN),
        (models.application_anomalies, APPLICATIONS, "is_fraud", "true"),
    ],
)
def test_scores_ignore_row_order_and_holdout_labels(
    spark, tables, plan, table, label, hidden_if
):
    def read_masked(name):
        df = tables.read(name)
        if name != table:
            return df
        return df.withColumn(
            label, F.expr(f"IF({hidden_if}, NULL, {label})")
        ).repartition(3)

    original_df, masked_df = (
        plan(spark, inputs).drop(label)
        for inputs in (tables, LendingTables(read_masked))
    )
    assert sorted(original_df.collect()) == sorted(masked_df.collect())
