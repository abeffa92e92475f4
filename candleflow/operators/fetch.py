"""Calling the market data provider for many symbol ranges in parallel.

Requests are spread over ``parallelism`` tasks (which also bounds the number
of concurrent provider connections). Each task builds its own client once and
calls it per request; a failing call becomes an answer with a NULL status and
the error text, so one failure never stops the others. The answers have the
shape of recorded provider answers and feed the same routing and landing
operators. Persist or checkpoint them before using them twice, or the provider
is called again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candleflow.session import ship_code

# A client takes (symbol, resolution, from, to) and returns the provider's
# answer as a mapping with "s" and, for "ok", the arrays "t", "o", "h", "l", "c", "v"
# (lists, or NumPy arrays, which take a fifth of the memory).
Client = Callable[[str, str, int, int], dict]

ANSWER_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("resolution", T.StringType()),
    T.StructField("req_from", T.LongType()),
    T.StructField("req_to", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("s", T.StringType()),
    T.StructField("t", T.ArrayType(T.LongType())),
    *[T.StructField(x, T.ArrayType(T.DoubleType())) for x in ["o", "h", "l", "c", "v"]],
    T.StructField("error", T.StringType()),
])


def fetch(requests: DataFrame, client_factory: Callable[[], Client], parallelism: int = 8) -> DataFrame:
    """One answer row per request row (``symbol, resolution, range_from, range_to``)."""
    ship_code()
    numbered = requests.select(
        F.xxhash64("symbol", "resolution", "range_from", "range_to").alias("request_id"),
        "symbol", "resolution", "range_from", "range_to",
    )

    def call_all(batches: Iterator) -> Iterator:
        import pyarrow as pa

        client = client_factory()
        times, values = pa.list_(pa.int64()), pa.list_(pa.float64())
        for batch in batches:
            for req in batch.to_pylist():
                asked = [req["symbol"], req["resolution"], req["range_from"], req["range_to"]]
                try:
                    ans = client(*asked)
                    said, error = pa.array([ans.get("s")], pa.string()), None
                    found = [pa.array([ans.get(key)], times if key == "t" else values) for key in ["t", "o", "h", "l", "c", "v"]]
                except Exception as exc:  # a failed call is an answer, not a failed task
                    said, error = pa.nulls(1, pa.string()), f"{type(exc).__name__}: {exc}"
                    found = [pa.nulls(1, times), *[pa.nulls(1, values)] * 5]
                # Each answer leaves on its own, so a worker holds one at a time however many a task asks for.
                yield pa.RecordBatch.from_arrays([
                    pa.array([req["request_id"]], pa.int64()), *[pa.array([x], pa.string()) for x in asked[:2]],
                    *[pa.array([x], pa.int64()) for x in asked[2:]],
                    pa.array([dt.datetime.now(dt.timezone.utc)], pa.timestamp("us", tz="UTC")),
                    said, *found, pa.array([error], pa.string()),
                ], names=ANSWER_SCHEMA.fieldNames())

    return numbered.repartition(parallelism).mapInArrow(call_all, ANSWER_SCHEMA)
