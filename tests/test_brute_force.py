"""Test queries on dense random applications against plain Python reference implementations."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations
from statistics import fmean
from types import SimpleNamespace

import pytest

from loanatlas.plans import devices, grid, hotspots, signals
from tests.support import (
    KM_PER_DEGREE,
    make_application,
    assert_same_rows,
    collect_by_key,
    east,
    write_tables,
)

# All points lie on the equator, so distance is proportional to the difference in longitude.
SEATS_KM = {1: -40.0, 2: 3.3, 3: 3.3, 4: 9.1, 5: 700.0}


@pytest.fixture(scope="module")
def rows():
    """Generate applications in submission order.

    Shared devices link customers into chains, with a break after every tenth customer.
    """
    rng, applications = random.Random(3), []
    for n in range(160):
        customer = rng.randrange(30)
        device = customer + 5 * (customer // 10) + rng.randrange(3)
        fields = make_application(
            f"A{n}",
            f"C{customer}",
            minutes=30 * rng.randrange(60),
            at=east(rng.uniform(0, 18)),
            device=f"D{device}",
            is_fraud=customer < 20 and customer % 10 in (0, 1, 2, 3, 9),
        )
        applications.append(SimpleNamespace(**fields))
    return sorted(applications, key=lambda row: (row.event_ts, row.application_id))


@pytest.fixture(scope="module")
def folder(tmp_path_factory, rows):
    districts = [
        {"district_id": n, "seat_lat": 0.0, "seat_lon": east(km)[1]}
        for n, km in SEATS_KM.items()
    ]
    raw_rows = map(vars, rows[::-1] + rows[:20])
    return write_tables(
        tmp_path_factory.mktemp("crowd"),
        fact_loan_application=raw_rows,
        dim_district=districts,
    )


@pytest.fixture(scope="module")
def used(rows):
    """Map each customer to the set of devices they used."""
    customers = sorted({row.customer_id for row in rows})
    return {
        customer: {row.device_id for row in rows if row.customer_id == customer}
        for customer in customers
    }


@pytest.fixture(scope="module")
def fraudsters(rows):
    return {row.customer_id for row in rows if row.is_fraud}


def km_between(a, b):
    return abs(a.app_lon - b.app_lon) * KM_PER_DEGREE


def shortest_path_lengths(start, nodes, is_adjacent):
    """Return the minimum hop count from `start` to each reachable node, using BFS."""
    distances, queue = {start: 0}, [start]
    for node in queue:
        unvisited = [
            other
            for other in nodes
            if other not in distances and is_adjacent(node, other)
        ]
        distances |= dict.fromkeys(unvisited, distances[node] + 1)
        queue += unvisited
    return distances


def customer_hop_counts(customer, customer_devices):
    return shortest_path_lengths(
        customer,
        customer_devices,
        lambda a, b: customer_devices[a] & customer_devices[b],
    )


def test_colocated_applications(spark, folder, rows):
    expected = [
        (
            a.application_id,
            b.application_id,
            gap,
            round(1000 * km, 1),
            a.device_id == b.device_id,
        )
        for a, b in combinations(rows, 2)
        if a.customer_id != b.customer_id
        and (gap := int((b.event_ts - a.event_ts).total_seconds())) <= 1800
        and (km := km_between(a, b)) <= 0.25
    ]
    assert {pair[2] for pair in expected} == {0, 1800}
    assert_same_rows(signals.colocated_applications(spark, folder).collect(), expected)


def test_signals_at_submission(spark, folder, rows):
    def count_as_of(n, key, distinct_column):
        history = [row for row in rows[: n + 1] if vars(row)[key] == vars(rows[n])[key]]
        recent_count = sum(
            rows[n].event_ts - row.event_ts <= timedelta(hours=24)
            for row in history[:-1]
        )
        return recent_count, len({vars(row)[distinct_column] for row in history})

    expected = []
    for n, row in enumerate(rows):
        counts = (
            *count_as_of(n, "customer_id", "device_id"),
            *count_as_of(n, "device_id", "customer_id"),
        )
        expected.append((row.application_id, *counts, counts[-1] >= 5))
    assert_same_rows(signals.signals_at_submission(spark, folder).collect(), expected)


def test_travel_legs(spark, folder, rows):
    latest, expected = {}, []
    for row in rows:
        if previous := latest.get(row.customer_id):
            hours = (row.event_ts - previous.event_ts) / timedelta(hours=1)
            km = km_between(previous, row)
            ids = row.application_id, row.customer_id, previous.application_id
            expected.append(
                (*ids, km, hours, km / hours if hours else None, 0 < 900 * hours < km)
            )
        latest[row.customer_id] = row
    assert_same_rows(signals.travel_legs(spark, folder).collect(), expected)


def test_fraud_density_clusters(spark, folder, rows):
    frauds = {row.application_id: row for row in rows if row.is_fraud}
    neighbors = {
        a: {b for b in frauds if km_between(frauds[a], frauds[b]) <= 0.25}
        for a in frauds
    }
    cores = {a for a in frauds if len(neighbors[a]) >= 5}
    labels = {
        core: min(shortest_path_lengths(core, cores, lambda a, b: b in neighbors[a]))
        for core in cores
    }
    clusters = {
        a: min((labels[core] for core in neighbors[a] & cores), default=None)
        for a in frauds
    }
    sizes = Counter(clusters.values())
    expected = [
        (
            a,
            "core" if a in cores else "border" if label else "noise",
            label,
            label and sizes[label],
        )
        for a, label in clusters.items()
    ]
    assert {row[1] for row in expected} == {"core", "border", "noise"}
    assert_same_rows(hotspots.fraud_density_clusters(spark, folder).collect(), expected)


def test_linked_customer_pairs(spark, folder, used, fraudsters):
    expected = [
        (a, b, shared_count, len({a, b} & fraudsters))
        for a, b in combinations(used, 2)
        if (shared_count := len(used[a] & used[b])) >= 2
    ]
    assert expected
    assert_same_rows(devices.linked_customer_pairs(spark, folder).collect(), expected)


def test_fraud_networks(spark, folder, used, fraudsters):
    expected = []
    for customer in used:
        members = customer_hop_counts(customer, used).keys()
        network_devices = set().union(*map(used.get, members))
        counts = len(members), len(network_devices), len(members & fraudsters)
        expected.append((customer, min(members), *counts))
    assert_same_rows(devices.fraud_networks(spark, folder).collect(), expected)


def test_hops_to_fraud(spark, folder, used, fraudsters):
    expected = []
    for customer in used:
        hops = customer_hop_counts(customer, used)
        if reachable := hops.keys() & fraudsters:
            expected.append(
                (
                    customer,
                    *min((hops[fraudster], fraudster) for fraudster in reachable),
                )
            )
    assert len(expected) < len(used) and max(row[1] for row in expected) > 1
    assert_same_rows(devices.hops_to_fraud(spark, folder).collect(), expected)


def test_propagate_fraud_risk(spark, folder, used, fraudsters):
    scores = {customer: float(customer in fraudsters) for customer in used}
    for _ in range(10):
        device_risk = {
            device: fmean(
                scores[customer] for customer in used if device in used[customer]
            )
            for device in set().union(*used.values())
        }
        scores = {
            customer: 0.85 * fmean(map(device_risk.get, used[customer]))
            + 0.15 * (customer in fraudsters)
            for customer in used
        }
    expected = [
        (customer, customer in fraudsters, score) for customer, score in scores.items()
    ]
    assert_same_rows(devices.propagate_fraud_risk(spark, folder).collect(), expected)


@pytest.fixture(scope="module")
def residents(spark, folder, rows):
    """Group applications by resolution-7 hex cell."""
    cell_by_application = collect_by_key(grid.index_cells(spark, folder), "hex_res7")
    cells = set(cell_by_application.values())
    return {
        cell: [row for row in rows if cell_by_application[row.application_id] == cell]
        for cell in cells
    }


def get_k_ring(cell):
    _, q, r = map(int, cell.split(":"))
    offsets = [(0, 0), (1, 0), (-1, 0), (0, 1), (0, -1), (1, -1), (-1, 1)]
    return [f"7:{q + dq}:{r + dr}" for dq, dr in offsets]


def test_cell_neighbors(spark, folder, residents):
    expected = [
        (cell, neighbor, int(neighbor != cell), len(residents.get(neighbor, [])))
        for cell in residents
        for neighbor in get_k_ring(cell)
    ]
    assert_same_rows(grid.cell_neighbors(spark, folder).collect(), expected)


def test_heatmap_pyramid(spark, folder, rows, residents):
    expected = []
    for cell, cell_rows in residents.items():
        fraud_count = sum(row.is_fraud for row in cell_rows)
        customers = {row.customer_id for row in cell_rows}
        expected.append(
            (
                7,
                cell,
                len(cell_rows),
                len(customers),
                fraud_count,
                fraud_count / len(cell_rows),
                0,
            )
        )
    pyramid = grid.heatmap_pyramid(spark, folder).collect()
    assert_same_rows([cell for cell in pyramid if cell.resolution == 7], expected)
    for level in (5, 6, 8):
        assert sum(
            cell.applications for cell in pyramid if cell.resolution == level
        ) == len(rows)


def test_hotspot_regions(spark, folder, residents):
    fraud_counts = +Counter(
        {
            cell: sum(row.is_fraud for row in cell_rows)
            for cell, cell_rows in residents.items()
        }
    )
    expected = []
    for cell in fraud_counts:
        region = shortest_path_lengths(
            cell, fraud_counts, lambda a, b: b in get_k_ring(a)
        )
        totals = sum(len(residents[member]) for member in region), sum(
            map(fraud_counts.get, region)
        )
        expected.append((cell, fraud_counts[cell], min(region), len(region), *totals))
    assert_same_rows(hotspots.hotspot_regions(spark, folder).collect(), expected)


def test_approx_heavy_devices_counts_all_devices_in_small_table(spark, folder, rows):
    actual = collect_by_key(
        devices.approx_heavy_devices(spark, folder), "approx_applications"
    )
    assert actual == Counter(row.device_id for row in rows)


def test_application_bursts(spark, folder, rows, used):
    sessions = []
    for customer in used:
        history = [row for row in rows if row.customer_id == customer]
        for previous, row in zip([None, *history], history):
            if not previous or row.event_ts - previous.event_ts > timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(row)
    expected = []
    for burst in (session for session in sessions if len(session) > 1):
        time_range = (burst[0].event_ts, burst[-1].event_ts)
        device_ids = {row.device_id for row in burst}
        expected.append(
            (burst[0].customer_id, *time_range, len(burst), len(device_ids), 0, 0)
        )
    assert expected
    assert_same_rows(signals.application_bursts(spark, folder).collect(), expected)
