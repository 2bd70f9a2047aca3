"""Orders released by two joined streams, also when the job stops and starts again in between."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pandas as pd

from stratum.streaming.fulfilment import HEADER, complete_orders_stream, release_complete

HEADERS = "order_id long, line_count string, landed_at timestamp_ntz, src_file string"
LINES = "order_id long, item_seq int, landed_at timestamp_ntz, src_file string"


def test_complete_orders(spark, tmp_path):
    rnd = random.Random(6)
    start = datetime(2025, 3, 1)
    # Made-up landing files, one a day for each feed, with copies, re-sends and unusable counts.
    headers, lines = [], []
    for day in range(4):
        landed = start + timedelta(days=day)
        headers.append([(rnd.randrange(2500), rnd.choice(["1", " 2 ", "3", "0", "n/a", None]), landed, f"h{day}") for _ in range(700)])
        lines.append([(rnd.randrange(2500), rnd.randint(1, 4), landed + timedelta(hours=1), f"l{day}") for _ in range(2500)])
    counts = {}  # the first file's header counts; in one file an order has one header
    for day, rows in enumerate(headers):
        seen = {}
        headers[day] = [r for r in rows if seen.setdefault(r[0], r[1]) == r[1]]
        for order, count, landed, _ in headers[day]:
            counts.setdefault(order, (count, landed))

    folders = {n: str(tmp_path / n) for n in ("headers", "lines", "out", "progress")}
    for days in ((0, 1), (2, 3)):
        for name, schema, files in (("headers", HEADERS, headers), ("lines", LINES, lines)):
            for day in days:
                spark.createDataFrame(files[day], schema).coalesce(1).write.mode("append").parquet(folders[name])
        streams = [spark.readStream.schema(s).option("maxFilesPerTrigger", 1).parquet(folders[n]) for n, s in (("headers", HEADERS), ("lines", LINES))]
        complete_orders_stream(*streams, folders["out"], folders["progress"]).awaitTermination()

    first = {}
    for order, seq, landed, _ in (r for rows in lines for r in rows):
        first.setdefault(order, {}).setdefault(seq, landed)
    want = set()
    for order, (count, landed) in counts.items():
        expected = int(count) if count and count.strip().isdigit() else 0
        arrived = sorted(first.get(order, {}).values())
        if 1 <= expected <= len(arrived):
            last = arrived[expected - 1]
            want.add((order, expected, landed, last, max(landed, last)))
    got = [tuple(r) for r in spark.read.parquet(folders["out"]).collect()]
    assert len(got) == len(want) > 100 and set(got) == want


class _State:
    exists = False

    def update(self, value):
        self.exists, self.get = True, value


def test_closed_orders_take_eight_bytes_of_state_and_stay_closed():
    def rows(*items):
        return iter([pd.DataFrame([(*i, pd.Timestamp(2025, 3, day), "f", 0) for *i, day in items],
                                  columns=["order_id", "item_seq", "expected", "landed_at", "src_file", "state_key"])])

    state = _State()
    out = pd.concat(release_complete((0,), rows((1, HEADER, 1, 1), (2, HEADER, 0, 1), (3, HEADER, 2, 1), (1, 1, 0, 2), (3, 1, 0, 2)), state))
    assert out["order_id"].tolist() == [1]
    assert len(state.get[0]) == 16
    # Orders 1 and 2 come again; order 3 gets the line it waits for.
    out = pd.concat(release_complete((0,), rows((1, HEADER, 2, 3), (1, 2, 0, 3), (2, HEADER, 1, 3), (2, 1, 0, 3), (3, 2, 0, 3)), state))
    assert out["order_id"].tolist() == [3] and out["completed_at"].tolist() == [pd.Timestamp(2025, 3, 3)]
    assert [len(v) for v in state.get] == [24, 0, 0, 0, 0]
