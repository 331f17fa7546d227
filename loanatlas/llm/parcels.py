"""Shuffle large numbers of small NumPy records between numbered groups as compressed messages.

One Spark row per record would cost many times the size of the record. With thousands of groups,
one message per (sender, destination) pair would also be tiny, so messages are then routed through
relays that each serve a range of senders and a range of destination addresses.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from loanatlas.llm.frames import repartition_round_robin
from loanatlas.llm.ragged import run_starts

MESSAGE_SCHEMA = "address int, records long, width long, parcel binary"
FAN_OUT = 1024


class RoutingPlan:
    """Maps each of a sender's records to a destination address.

    Record order is preserved on every task attempt, so a response can identify a record by its
    position among those sent to the same address.
    """

    def __init__(self, addresses: np.ndarray):
        self.order = np.argsort(
            addresses.astype(np.int64) << 32 | np.arange(len(addresses))
        )
        self.addresses = addresses[self.order]

    def answered(self, senders: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the index of the original record that each response refers to."""
        return self.order[np.searchsorted(self.addresses, senders) + positions]


@dataclass(frozen=True)
class MessageRouter:
    """Routes records between `groups` groups, each sending at most `fan_out` messages."""

    groups: int
    fan_out: int = FAN_OUT

    def send(self, sender: int, plan: RoutingPlan, records: np.ndarray) -> pa.Table:
        """Serialize `records` into a table of messages with `MESSAGE_SCHEMA`."""
        headers = np.column_stack([plan.addresses, np.full(len(records), sender)])
        routes = plan.addresses
        if self._range > 1:
            routes = sender // self._range * self.fan_out + routes // self._range
        rows = records.view(np.uint8).reshape(-1, records.itemsize)
        return _pack_messages(routes, headers, rows.take(plan.order, axis=0))

    def deliver(self, parcels: DataFrame) -> DataFrame:
        """Forward messages through the relays, if any, to their destination addresses."""
        return (
            group_by_address(parcels).applyInArrow(_relay_messages, MESSAGE_SCHEMA)
            if self._range > 1
            else parcels
        )

    @property
    def _range(self) -> int:
        return math.ceil(self.groups / self.fan_out)


def group_by_address(parcels: DataFrame) -> GroupedData:
    """Repartition and group messages by destination address."""
    return repartition_round_robin(parcels, "address").groupBy("address")


def receive_records(
    parcels: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deserialize one group's messages into records, their senders and per-sender positions."""
    headers, payload = _unpack_messages(parcels)
    senders = headers[:, 1].astype(np.int64)
    index = np.arange(len(headers))
    return (
        payload.view(dtype),
        senders,
        index - np.maximum.accumulate(index * run_starts(senders)),
    )


def _relay_messages(parcels: pa.Table) -> pa.Table:
    headers, payload = _unpack_messages(parcels)
    plan = RoutingPlan(headers[:, 0])
    rows = payload.reshape(len(headers), -1)
    return _pack_messages(plan.addresses, headers[plan.order], rows[plan.order])


def _pack_messages(
    routes: np.ndarray, headers: np.ndarray, rows: np.ndarray
) -> pa.Table:
    """Compress each run of `routes` into a message: (address, sender) headers, then the payload."""
    bounds = np.append(np.flatnonzero(run_starts(routes)), len(routes))
    headers, codec = headers.astype(np.int32), pa.Codec("zstd")
    compressed = [
        codec.compress(
            headers[start:end].tobytes() + rows[start:end].tobytes(), asbytes=True
        )
        for start, end in zip(bounds.tolist(), bounds[1:].tolist())
    ]
    return pa.table(
        {
            "address": routes[bounds[:-1]].astype(np.int32),
            "records": np.diff(bounds),
            "width": np.full(len(compressed), rows.shape[1]),
            "parcel": pa.array(compressed, pa.binary()),
        }
    )


def _unpack_messages(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    headers = bytearray()
    payload = bytearray()
    codec = pa.Codec("zstd")
    columns = (parcels[name].to_pylist() for name in ("records", "width", "parcel"))
    for num_records, width, message in zip(*columns):
        raw = codec.decompress(message, num_records * (8 + width), asbytes=True)
        headers += raw[: 8 * num_records]
        payload += raw[8 * num_records :]
    return np.frombuffer(headers, np.int32).reshape(-1, 2), np.frombuffer(
        payload, np.uint8
    )
