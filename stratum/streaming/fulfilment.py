"""Orders released for fulfilment once their header and all their lines have landed.

Headers and lines arrive as two streams of files. Both feed one keyed state: for a
run of neighbouring order numbers it holds the orders that still wait, with the
lines they have so far, and which orders are closed. An order that completes leaves once.
Waiting and closed orders are kept as packed numbers, as most orders are closed soon and stay so.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stratum.streaming.landing import order_bucket

ORDERS_PER_STATE = 20_000
RELEASED = "order_id long, expected_lines int, header_landed_at timestamp_ntz, lines_landed_at timestamp_ntz, completed_at timestamp_ntz"
WAITING = {"order_id": "int64", "item_seq": "int32", "expected": "int32", "landed_at": "int64"}
STATE = "closed binary, " + ", ".join(f"{c} binary" for c in WAITING)
HEADER, NEVER = -1, 0  # item_seq of a header; expected lines of an order that is never released


def _events(headers: DataFrame, lines: DataFrame) -> DataFrame:
    count = F.trim("line_count")
    expected = F.coalesce(F.when(count.rlike(r"^[0-9]+\z"), count.try_cast("int")), F.lit(NEVER))
    landed = F.col("landed_at").cast("timestamp_ntz").alias("landed_at")
    first = headers.select(F.col("order_id").cast("long").alias("order_id"), F.lit(HEADER).alias("item_seq"), expected.alias("expected"), landed, "src_file")
    # Of a line only the time it landed matters, not the file.
    rows = first.unionByName(lines.select(F.col("order_id").cast("long").alias("order_id"), F.col("item_seq").cast("int").alias("item_seq"),
                                          F.lit(NEVER).alias("expected"), landed, F.lit(None).cast("string").alias("src_file")))
    return rows.withColumn("state_key", order_bucket(F.col("order_id"), ORDERS_PER_STATE))


def release_complete(key: tuple, frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The orders that the new rows complete. Files come in the order in which they landed, so what
    the state knows of a header or line is older than any new row of it."""
    closed, known = np.array([], "int64"), None
    if state.exists:
        packed, *columns = state.get
        closed = np.frombuffer(packed, "int64")
        known = pd.DataFrame({c: np.frombuffer(v, t) for (c, t), v in zip(WAITING.items(), columns)})
    parts = [f[~f["order_id"].isin(closed)] for f in frames]
    new = pd.concat(parts, ignore_index=True)
    new["landed_at"] = new["landed_at"].astype("datetime64[us]").astype("int64")
    is_header = new["item_seq"] == HEADER
    new = pd.concat([new[is_header].sort_values(["landed_at", "src_file"]), new[~is_header].sort_values("landed_at", kind="stable")])
    new = new[list(WAITING)].astype(WAITING)
    rows = (new if known is None else pd.concat([known, new])).drop_duplicates(["order_id", "item_seq"])
    is_header = rows["item_seq"] == HEADER
    headers, lines = rows[is_header], rows[~is_header].sort_values("landed_at", kind="stable")
    nth = lines.assign(expected=lines.groupby("order_id").cumcount() + 1)[["order_id", "expected", "landed_at"]]
    done = headers[headers["expected"] != NEVER].merge(nth, on=["order_id", "expected"], suffixes=("", "_lines"))
    landed, filled = (done[c].astype("datetime64[us]") for c in ("landed_at", "landed_at_lines"))
    yield pd.DataFrame({"order_id": done["order_id"], "expected_lines": done["expected"], "header_landed_at": landed,
                        "lines_landed_at": filled, "completed_at": np.maximum(landed, filled)})
    closing = np.concatenate([done["order_id"], headers.loc[headers["expected"] == NEVER, "order_id"]]).astype("int64")
    waiting = rows[~rows["order_id"].isin(closing)]
    state.update((np.concatenate([closed, closing]).tobytes(), *(waiting[c].to_numpy(t).tobytes() for c, t in WAITING.items())))


def complete_orders_stream(headers: DataFrame, lines: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Append every order once to the folder ``out`` when it completes.

    ``headers`` (order_id, line_count, landed_at, src_file) and ``lines`` (order_id, item_seq, landed_at,
    src_file) are streams of landing files, oldest first. An order's first header says how many
    distinct lines to wait for; without a number of at least 1 the order is never released. Progress and
    waiting orders are in ``checkpoint``, so a new start goes on where the last one stopped.
    """
    released = _events(headers, lines).groupBy("state_key").applyInPandasWithState(
        release_complete, RELEASED, STATE, "append", GroupStateTimeout.NoTimeout)
    return (released.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start())
