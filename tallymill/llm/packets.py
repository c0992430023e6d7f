"""Shuffle large numbers of small records as compressed packets, since one row per record would triple their size.

Records are NumPy structured arrays with a ``bucket`` field. Each task partitions its records at most ``fan_out``
ways to keep packets large; if there are more buckets than that, records are routed through multiple shuffles.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame

PACKET_SCHEMA = "slot long, packet binary"

FAN_OUT = 1024


@dataclass(frozen=True)
class BucketRouter:
    """Routes each record of type ``dtype`` to one of ``buckets`` buckets."""

    dtype: np.dtype
    buckets: int
    fan_out: int = FAN_OUT

    def send(self, records: np.ndarray) -> pa.Table:
        """Pack records into ``PACKET_SCHEMA`` rows. Called from within a task."""
        return self._pack(records, self._strides()[0])

    def receive(
        self, packets: DataFrame, func: Callable[[np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        """Shuffle the packets and call ``func`` once per non-empty bucket with all of its records."""
        for stride in self._strides()[1:]:
            packets = self._per_slot(
                packets,
                lambda records, stride=stride: self._pack(records, stride),
                PACKET_SCHEMA,
            )
        return self._per_slot(packets, func, schema)

    def _strides(self) -> list[int]:
        """Return the number of adjacent buckets packed together at each shuffle stage."""
        strides = [1]
        while strides[0] * self.fan_out < self.buckets:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def _per_slot(
        self, packets: DataFrame, func: Callable[[np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        def process_slot(table: pa.Table) -> pa.Table:
            # Packet order is nondeterministic, so sort to make a retried task emit the same packets.
            return func(self._unpack(sorted(table["packet"].to_pylist())))

        return packets.groupBy("slot").applyInArrow(process_slot, schema)

    def _pack(self, records: np.ndarray, stride: int) -> pa.Table:
        groups = records["bucket"] // stride
        order = np.argsort((groups % self.fan_out).astype(np.uint16), kind="stable")
        groups = groups[order].astype(np.int64)
        rows = (
            records.view(np.uint8).reshape(-1, self.dtype.itemsize).take(order, axis=0)
        )
        compress = zstandard.ZstdCompressor(level=1).compress
        slots, packets = [], []
        for start, end in pairwise(
            np.flatnonzero(np.diff(groups, prepend=-1, append=-1))
        ):
            # Transpose the bytes so the high bytes of small integers are contiguous and compress well.
            packets.append(compress(rows[start:end].T.tobytes()))
            # Hash a group's packets across one slot per bucket, keeping each slot to about one bucket of data.
            first_slot = int(groups[start]) * stride
            slots.append(
                first_slot
                + xxhash.xxh3_64_intdigest(packets[-1])
                % min(stride, self.buckets - first_slot)
            )
        return pa.table(
            {
                "slot": pa.array(slots, pa.int64()),
                "packet": pa.array(packets, pa.binary()),
            }
        )

    def _unpack(self, packets: list[bytes]) -> np.ndarray:
        decompress = zstandard.ZstdDecompressor().decompress
        rows = [
            np.frombuffer(decompress(packet), np.uint8)
            .reshape(self.dtype.itemsize, -1)
            .T.copy()
            for packet in packets
        ]
        return np.concatenate(rows).view(self.dtype).ravel()
