"""Small synthetic tables with a high density of edge cases.

Values are sampled from short lists, so ties, exact boundaries, nulls and near-miss spellings are
common. Locations include the poles and both sides of the antimeridian, and timestamps include
fractional seconds and a daylight saving time transition.
"""

import math
import random
from datetime import date, datetime, timedelta

from tests.support import make_ring

_CUSTOMERS = [f"C{n}" for n in range(60)] + ["", "c1", "É", "\U0001f600", "～"]
_DEVICES = [f"D{n}" for n in range(150)] + ["", " D1", "d1"]
_TOWN_CENTERS = [
    (1, 1),
    (1.5, 2.5),
    (0, 0),
    (-4.5, 110.25),
    (20, 179.999),
    (20, -179.999),
    (89.999, 40),
]
_EDGE_CASE_POINTS = [
    (None, None),
    (1.0, None),
    (math.nan, 1.0),
    (1.0, math.inf),
    (110.0, -4.0),
    (1.0, 999.0),
    (1e300, 1e300),
    (0.0, 0.0),
    (-0.0, -0.0),
    (0.0000005, -0.0000004),
    (90.0, 0.0),
    (-90.0, 180.0),
    (33.0, -180.0),
]
_TIMESTAMPS = [
    datetime(2023, 1, 1),
    datetime(2023, 1, 31, 23),
    datetime(2024, 3, 9, 2),
    datetime(2024, 3, 10, 1),
    datetime(2024, 3, 12, 3),
    datetime(2024, 12, 31, 22),
]
_STATUSES = [
    "current",
    "paid_off",
    "delinquent",
    "default",
    "written_off",
    "Current",
    None,
]
_AMOUNTS = [None, 0, -500, 999, 1000, 2500, 9000, 9001, 10**12]


def tables(seed):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    applications = [_make_application(rng, f"A{n}") for n in range(500)]
    loans = [_make_loan(rng, f"L{n}", rng.choice(applications)) for n in range(200)]
    repayments = [
        _make_repayment(rng, f"R{n}", rng.choice(loans[:120])) for n in range(700)
    ]
    return {
        "dim_province": _make_provinces(),
        "dim_product": _make_products(),
        "dim_customer": [
            _make_customer(rng, customer_id)
            for customer_id in _CUSTOMERS
            if customer_id != "C7"
        ],
        "dim_district": [_make_district(rng, n) for n in range(60)],
        "watch_zone": [_make_zone(rng, n) for n in range(60)],
        "fact_loan_application": _add_duplicates(rng, applications),
        "fact_loan": loans,
        "fact_repayment": _add_duplicates(rng, repayments),
        "application_updates": _add_duplicates(
            rng, [_make_application_update(rng, n) for n in range(80)]
        ),
        "loan_updates": _add_duplicates(
            rng, [_make_loan_update(rng, n) for n in range(200)]
        ),
    }


def _add_duplicates(rng, rows):
    with_duplicates = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 20
    rng.shuffle(with_duplicates)
    return with_duplicates


def _make_provinces():
    centers = {
        "West": (1.0, 0.0),
        "East": (1.0, 2.0),
        "Écart": (1.0, 2.0),
        "Equator": (0.0004, 107.0),
        "To'far": (20.0, 180.0),
        "Nowhere": (95.0, 0.0),
    }
    return [
        {"province": name, "capital": name, "center_lat": lat, "center_lon": lon}
        for name, (lat, lon) in centers.items()
    ]


def _make_products():
    products = [
        ("P1", "Quick", 3, 0.545),
        ("P2", "Quick", 6, 0.36),
        ("P3", "Flexi", 6, 0.335),
    ]
    columns = ("product_id", "product_name", "tenor_months", "interest_rate_pa")
    return [
        {**dict(zip(columns, row)), "min_amount": 1000, "max_amount": 9000}
        for row in products
    ]


def _make_lattice_point(rng):
    """Sample a 0.25-step grid. Its values are exact floats, so points hit edges and vertices."""
    return rng.randrange(13) / 4, rng.randrange(13) / 4


def _make_point(rng):
    selector = rng.random()
    if selector < 0.12:
        return rng.choice(_EDGE_CASE_POINTS)
    if selector < 0.4:
        return _make_lattice_point(rng)
    lat, lon = rng.choice(_TOWN_CENTERS)
    stddev = rng.choice([0.001, 0.001, 0.02])
    return round(rng.gauss(lat, stddev), 6), round(rng.gauss(lon, stddev), 6)


def _make_boundary(rng):
    if rng.random() < 0.15:
        triangle = [(0.0, 0.0), (3.0, 0.0), (0.0, 3.0)]
        invalid = [
            make_ring(*triangle, (1.0, bad_lat)) for bad_lat in (None, math.nan, 91.0)
        ]
        degenerate = [
            make_ring((1.0, 1.0), (2.0, 1.0), (3.0, 1.0)),
            make_ring((1.0, 1.0)) * 3,
        ]
        world = make_ring(
            (-180.0, -90.0), (180.0, -90.0), (180.0, 90.0), (-180.0, 90.0)
        )
        return rng.choice(
            [
                None,
                [],
                make_ring(*triangle[:2]),
                [None] * 3,
                *invalid,
                *degenerate,
                world,
            ]
        )
    (lon, lat), step = _make_lattice_point(rng), rng.choice(
        [1 / 1024, 1 / 16, 1 / 4, 1 / 4]
    )
    vertices = [
        (lon + step * rng.randint(-3, 3), lat + step * rng.randint(-3, 3))
        for _ in range(rng.choice([3, 4, 5, 12]))
    ]
    return make_ring(*vertices, *vertices[: rng.randrange(2)])


def _make_customer(rng, customer_id):
    lat, lon = _make_point(rng)
    return {
        "customer_id": customer_id,
        "province": rng.choice(
            ["West", "East", "Écart", "Equator", "To'far", "west", None]
        ),
        "city": rng.choice(["Town", None]),
        "home_lat": lat,
        "home_lon": lon,
        "credit_score_band": rng.choice(["Poor", "Good", None]),
        "acquisition_channel": rng.choice(["Web", "web ", "Agent", None]),
    }


def _make_district(rng, district_id):
    lat, lon = rng.choice([_make_point(rng), _make_point(rng), (1.25, 1.0)])
    return {
        "district_id": district_id,
        "district_name": f"District {district_id % 50}",
        "province": "West",
        "seat_lat": lat,
        "seat_lon": lon,
        "boundary": _make_boundary(rng),
    }


def _make_zone(rng, zone_id):
    days = [ts.date() for ts in _TIMESTAMPS]
    return {
        "zone_id": zone_id,
        "valid_from": rng.choice(days[:4]),
        "valid_to": rng.choice([None, None, *days]),
        "boundary": _make_boundary(rng),
    }


def _make_application(rng, application_id):
    event_ts = rng.choice(_TIMESTAMPS) + timedelta(
        minutes=15 * rng.randrange(12),
        seconds=rng.choice([0, 0, 0, 0.000001, 0.9, 1, 18]),
    )
    customer_idx = rng.randrange(len(_CUSTOMERS))
    lat, lon = _make_point(rng)
    return {
        "application_id": application_id,
        "customer_id": rng.choices([_CUSTOMERS[customer_idx], "C0", None], [15, 3, 1])[
            0
        ],
        "product_id": rng.choice(["P1", "P1", "P2", "P2", "P3", "p1", None]),
        "application_date": event_ts.date(),
        "event_ts": event_ts,
        "requested_amount": rng.choice(_AMOUNTS),
        "decision": rng.choice(["approved", "approved", "rejected", "Approved", None]),
        "decision_date": rng.choice(
            [event_ts.date(), event_ts.date() + timedelta(days=3), None]
        ),
        "app_lat": lat,
        "app_lon": lon,
        "device_id": rng.choices(
            [
                _DEVICES[customer_idx // 2 + rng.randrange(2)],
                rng.choice(_DEVICES),
                None,
            ],
            [16, 3, 1],
        )[0],
        "ip_country": rng.choice(["ID", "ID", "id", "SG", "", None]),
        "is_fraud": rng.choice(
            [customer_idx < 25, customer_idx < 25, customer_idx < 25, False, None]
        ),
        "fraud_reason": rng.choice(["device_ring", "foreign_ip", None]),
    }


def _make_loan(rng, loan_id, application):
    disbursement_date = application["application_date"] + timedelta(
        days=rng.randint(-1, 10)
    )
    recent_date = date(2025, 12, 15) - timedelta(days=rng.choice([-3, 29, 30, 60]))
    return {
        "loan_id": loan_id,
        "application_id": rng.choices(
            [application["application_id"], "A0", "gone"], [9, 2, 1]
        )[0],
        "customer_id": application["customer_id"],
        "product_id": application["product_id"],
        "disbursement_date": rng.choices(
            [disbursement_date, recent_date, None], [8, 1, 1]
        )[0],
        "principal_amount": rng.choice([None, -9, 0, 3, 9, 15, 10_000, 10_000_000]),
        "tenor_months": rng.choice([None, -1, 0, 1, 2, 6, 6, 36]),
        "interest_rate_pa": rng.choice([None, 0.0, 0.335, 0.36, 0.545]),
        **_make_loan_state(rng),
    }


def _make_loan_state(rng):
    return {
        "status": rng.choice(_STATUSES),
        "outstanding_principal": rng.choice([None, 0, 100, 100, -100, 7000]),
        "dpd": rng.choice([None, 0, 30, 31, 89, 90, 91]),
    }


def _make_repayment(rng, repayment_id, loan):
    start_date = loan["disbursement_date"] or date(2022, 9, 1)
    due_date = start_date + timedelta(
        days=30 * rng.randint(-1, 6) + rng.choice([0, 0, 0, 1])
    )
    paid_date = due_date + timedelta(days=rng.choice([-40, 0, 1, 30, 31, 95, 2000]))
    return {
        "repayment_id": repayment_id,
        "loan_id": rng.choices([loan["loan_id"], "L0", "gone"], [9, 2, 1])[0],
        "due_date": due_date,
        "paid_date": rng.choices([paid_date, None], [9, 1])[0],
        "installment_amount": rng.choice([None, 0, 1000, 1002, 1003, 1_967_000]),
        "amount_paid": rng.choice([None, 0, -1000, 1000, 1_967_000]),
        "status": rng.choice(["on_time", "on_time", "late", "missed", "Missed", None]),
    }


def _make_application_update(rng, update_id):
    return {
        **_make_application(rng, f"A{rng.randrange(480, 520)}"),
        "update_id": update_id,
        "received_ts": datetime(2025, 12, rng.randint(16, 18)),
        "is_deleted": rng.random() < 0.3,
    }


def _make_loan_update(rng, update_id):
    return {
        "update_id": update_id,
        "loan_id": f"L{rng.randrange(150, 210)}",
        "effective_ts": datetime(2025, 12, rng.randint(16, 18)),
        **_make_loan_state(rng),
    }
