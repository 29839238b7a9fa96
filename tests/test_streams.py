"""Streaming jobs over a topic split into several files: equal to the batch forms, also across a restart."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq


def _split_topic(small_dir, folder, parts=3):
    """Write the topic to ``parts`` files in (partition, offset) order, so later files hold later copies."""
    table = pq.read_table(f"{small_dir}/txn_messages.parquet").sort_by([("partition", "ascending"),
                                                                        ("offset", "ascending")])
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def _split_by_arrival(small_dir, folder, parts=3):
    """Write the topic to ``parts`` files in the order a consumer would see it: within a partition by offset,
    across partitions by the newest event time delivered so far, so that late messages stay late."""
    frame = pq.read_table(f"{small_dir}/txn_messages.parquet").to_pandas()
    frame = frame.sort_values(["partition", "offset"])
    frame["arrival"] = frame.groupby("partition")["timestamp"].cummax()
    frame = frame.sort_values(["arrival", "partition", "offset"]).drop(columns=["arrival"])
    table = pa.Table.from_pandas(frame, schema=pq.read_schema(f"{small_dir}/txn_messages.parquet"),
                                 preserve_index=False)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _brute_force_horizon(rows, horizon):
    kept, last = set(), {}
    for value, partition, offset, ts in sorted(rows, key=lambda r: (r[3], r[1], r[2])):
        if value not in last or (ts - last[value]).total_seconds() > horizon:
            kept.add((partition, offset))
            last[value] = ts
    return kept


def test_brute_force_scan_keeps_after_the_horizon():
    t0 = dt.datetime(2026, 3, 1)
    rows = [(b"x", 0, 1, t0), (b"x", 0, 2, t0 + dt.timedelta(minutes=10)), (b"x", 0, 3, t0 + dt.timedelta(minutes=11)),
            (b"x", 0, 4, t0 + dt.timedelta(minutes=20))]
    assert _brute_force_horizon(rows, 600) == {(0, 1), (0, 3)}
