"""Where candles and requests got lost: gaps by cause, outages, and stages compared minute by minute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.functions.parsing import MAX_EPOCH_SECONDS, dash_symbol
from candleflow.functions.timeparts import day_number, utc_day, utc_day_of_timestamp
from candleflow.operators.series import running_sum, with_previous

STAGES = ["answered", "landed", "staged", "loaded"]


def gap_causes(gaps: DataFrame, ledger: DataFrame, step: int = 60) -> DataFrame:
    """Split each gap's missing times into ``answered``, ``no_data`` and ``unrequested``.

    A time counts as answered if any ``ok`` request for one-minute candles covers it, else as without data if a
    ``no_data`` request does. Gap borders and request borders are swept together: between two borders nothing changes, so a
    stretch is counted as a whole, however many minutes it has. Gaps of a symbol must not overlap.
    """
    asked = ledger.where((F.col("resolution") == "1") & (F.col("from") <= F.col("to")) & F.col("result").isin("ok", "no_data"))
    asked = asked.select(dash_symbol(F.col("symbol")).alias("symbol"), "from", (F.col("to") + 1).alias("end"),
                         (F.col("result") == "ok").cast("bigint").alias("ok"))
    end = F.col("gap_from") + (F.col("missing") - 1) * step + 1
    borders = [
        (asked, "from", F.col("ok"), 1 - F.col("ok"), F.lit(0)), (asked, "end", -F.col("ok"), F.col("ok") - 1, F.lit(0)),
        (gaps, "gap_from", F.lit(0), F.lit(0), F.col("gap_from") + 1), (gaps.withColumn("end", end), "end", F.lit(0), F.lit(0), -F.col("gap_from") - 1),
    ]
    parts = [df.select("symbol", F.col(at).alias("point"), ok.cast("bigint").alias("ok"), none.cast("bigint").alias("none"), gap.cast("bigint").alias("gap"))
             for df, at, ok, none, gap in borders]
    points = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    points = points.groupBy("symbol", "point").agg(*[F.sum(c).alias(c) for c in ["ok", "none", "gap"]])
    # Only one gap is open at a time, so the sum names it (by its start plus one; 0 is none).
    points = points.select("symbol", "point", F.struct("ok", "none", "gap").alias("d"))
    state = points.select("symbol", "point", "d.ok", "d.none", "d.gap")
    for c in ["ok", "none", "gap"]:
        state = running_sum(state, ["symbol"], "point", c, f"in_{c}")
    state = state.select("symbol", "point", "in_ok", "in_none", "in_gap")
    stretches = with_previous(state, ["symbol"], "point", ["in_ok", "in_none", "in_gap"]).where(F.col("prev_in_gap") > 0)
    start = F.col("prev_in_gap") - 1

    def times_before(point: Column) -> Column:
        return F.floor((point - start + step - 1) / step)

    times = times_before(F.col("point")) - times_before(F.col("prev_point"))
    cause = F.when(F.col("prev_in_ok") > 0, "answered").when(F.col("prev_in_none") > 0, "no_data").otherwise("unrequested")
    counted = stretches.select("symbol", start.alias("gap_from"), times.alias("times"), cause.alias("cause")).groupBy("symbol", "gap_from").agg(
        *[F.sum(F.when(F.col("cause") == c, F.col("times")).otherwise(0)).cast("bigint").alias(c) for c in ["answered", "no_data", "unrequested"]])
    return gaps.join(counted, ["symbol", "gap_from"]).select("symbol", "gap_from", "gap_to", "missing", "answered", "no_data", "unrequested")


def outages(answers: DataFrame) -> DataFrame:
    """Unbroken runs of failed answers per symbol, in order of receipt.

    ``answers`` has request_id, symbol, received_at and ``failed``. A run's number is the count of run starts so far, summed
    within days and carried across them, so neither a long run nor a busy symbol needs one task. The answers between two
    runs share the number of the one before; the first of them ends the outage (``recovered_at``).
    """
    placed = answers.select("symbol", "failed", "request_id", "received_at", F.struct("received_at", "request_id").alias("place"))
    day = day_number(F.unix_seconds(F.col("received_at")))
    linked = with_previous(placed, ["symbol"], "place", ["failed"], chunk=day)
    starts = linked.withColumn("start", (F.col("failed") & ~F.coalesce("prev_failed", F.lit(False))).cast("bigint"))
    numbered = running_sum(starts, ["symbol"], "place", "start", "run", chunk=day).where("run > 0")
    first, last = F.min(F.when(F.col("failed"), F.col("place"))), F.max(F.when(F.col("failed"), F.col("place")))
    runs = numbered.groupBy("symbol", "run").agg(
        first.alias("first"), last.alias("last"), F.count_if("failed").alias("failures"),
        F.min(F.when(~F.col("failed"), F.col("place"))).alias("next"))
    return runs.select(
        "symbol", F.col("first.request_id").alias("first_request_id"), F.col("first.received_at").alias("started_at"),
        F.col("last.received_at").alias("last_failed_at"), "failures", F.col("next.received_at").alias("recovered_at"))


def outage_notices(runs: DataFrame) -> DataFrame:
    """A message for each outage that has not ended."""
    text = F.format_string("%s has had no answer since request %d: %d failed", F.col("symbol"), F.col("first_request_id"), F.col("failures"))
    return runs.where("recovered_at IS NULL").select("symbol", utc_day_of_timestamp(F.col("started_at")).alias("since"), text.alias("message"))


def daily_lineage(stages: dict[str, DataFrame]) -> DataFrame:
    """Per symbol and UTC day: distinct candle times at each of STAGES, and those that did not reach the next one.

    An hour's minutes are one bit each of a number per stage, merged by OR before and after the shuffle; times off the
    minute grid have numbers of their own. Stages are then compared by counting bits.
    """
    t = F.col("timestamp")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.pmod(t, F.lit(3600)) / 60).cast("int"))
    rows = None
    for name in STAGES:
        bits = [(bit if c == name else F.lit(0).cast("bigint")).alias(c) for c in STAGES]
        part = stages[name].where(t.between(0, MAX_EPOCH_SECONDS)).select(
            "symbol", F.floor(t / 3600).alias("hour"), F.pmod(t, F.lit(60)).alias("second"), *bits)
        rows = part if rows is None else rows.unionByName(part)
    hours = rows.groupBy("symbol", "hour", "second").agg(*[F.bit_or(c).alias(c) for c in STAGES])
    counts = {name: F.bit_count(name) for name in STAGES}
    for before, after in zip(STAGES, STAGES[1:]):
        counts[f"not_{after}"] = F.bit_count(F.col(before).bitwiseAND(F.bitwise_not(after)))
    return hours.groupBy("symbol", utc_day(F.col("hour") * 3600).alias("day")).agg(*[F.sum(c).cast("bigint").alias(n) for n, c in counts.items()])
