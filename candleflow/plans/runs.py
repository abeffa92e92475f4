"""Jobs that write: the transform, the warehouse load, the extract round and exports.

Plain Parquet has no transactions, so every write replaces whole partitions
tagged with the run's id (dynamic partition overwrite). Each job orders its
writes so that a stop between two of them is repaired by rerunning the same
run id: data first, then the record that the data was taken (consumed files,
ledger rows, loaded staging ids). Readers of the record never see a half run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.functions.parsing import landing_file_name
from candleflow.operators import audit, cleaning, files, payloads, quality, rebuild, warehouse
from candleflow.operators.audit import audit_message
from candleflow.operators.fetch import ANSWER_SCHEMA, fetch
from candleflow.operators.ledger import next_ranges
from candleflow.session import checkpoint_root, new_work_dir, path_exists
from candleflow.sources.landing import REQUIRED_COLUMNS, csv_files, write_together
from candleflow.sources.tables import read_ledger
from candleflow.sources.sinks import clustered, replace_partitions, write_csv_folders

TRANSFORM_STAGE = 2
LOAD_STAGE = 3
EXTRACT_STAGE = 1


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _log(df: DataFrame, stage: int, message, at, path: str, run_col: str, run_id: int) -> None:
    logs = df.select(
        F.lit(stage).alias("server_id"),
        message.alias("message"),
        F.lit(at).cast("timestamp").alias("create_time"),
        F.lit(run_id).cast("bigint").alias(run_col),
    )
    replace_partitions(logs, path, [run_col])


STAGED_SCHEMA = (
    "symbol string, resolution string, timestamp bigint, open double, high double, low double, close double, "
    "volume double, replaces bigint, id bigint, isloaded boolean, create_time timestamp, year_month int, run_id bigint"
)


def finished_runs(spark: SparkSession, staging_path: str) -> DataFrame:
    """run_id and next_id (the first staging id after it) of the transform runs whose rows are complete.

    The record lies in the staging folder under a name that readers of its data pass over.
    """
    return _read_or_empty(spark, f"{staging_path}/_runs", "next_id bigint, run_id bigint")


def read_staged(spark: SparkSession, staging_path: str) -> DataFrame:
    """Staged rows of finished runs."""
    rows = _read_or_empty(spark, staging_path, STAGED_SCHEMA)
    return rows.join(F.broadcast(finished_runs(spark, staging_path).select("run_id")), "run_id", "left_semi")


def _claim_files(spark: SparkSession, readable: DataFrame, consumed_path: str, run_id: int, finished: list[int]) -> DataFrame:
    """The files of a run. They are fixed when it first starts, so a rerun stages the same rows whatever has arrived since."""
    claims = _read_or_empty(spark, consumed_path, "file_name string, run_id bigint")
    stopped = claims.where((F.col("run_id") != run_id) & ~F.col("run_id").isin(finished)).select("run_id").first()
    if stopped is not None:
        raise RuntimeError(f"run {stopped[0]} has stopped before its end; repeat it first")
    if not path_exists(spark, f"{consumed_path}/run_id={run_id}"):
        names = readable.distinct().where(files.file_name_valid(F.col("file_name")))
        fresh = names.join(claims.select("file_name"), "file_name", "left_anti")
        replace_partitions(fresh.withColumn("run_id", F.lit(run_id).cast("bigint")), consumed_path, ["run_id"])
    return _read_or_empty(spark, consumed_path, "file_name string, run_id bigint").where(F.col("run_id") == run_id).select("file_name")


def _stage(spark: SparkSession, lines: DataFrame, staging_path: str, run_id: int, first_id: int, now: dt.datetime) -> None:
    # The candles of a run are parsed once; their months then tell which staged rows can matter.
    folder = new_work_dir(spark, "transform")
    warehouse.with_year_month(cleaning.clean_candles(lines)).write.parquet(folder)
    candles = spark.read.parquet(folder)
    months = [r[0] for r in candles.select("year_month").distinct().collect()]
    earlier = read_staged(spark, staging_path).where(F.col("year_month").isin(months))
    rows = warehouse.with_year_month(rebuild.rows_to_stage(candles, earlier))
    staged = warehouse.with_defaults(warehouse.numbered_rows(rows, first_id), {
        "isloaded": False,
        "create_time": F.lit(now).cast("timestamp"),
        "run_id": F.lit(run_id).cast("bigint"),
    })
    replace_partitions(
        clustered(staged, ["year_month", "run_id"], ["symbol", "resolution", "timestamp"]),
        staging_path, ["year_month", "run_id"],
    )


def run_transform(
    spark: SparkSession,
    lines: DataFrame,
    listing: DataFrame,
    staging_path: str,
    consumed_path: str,
    audit_path: str,
    run_id: int,
    now: dt.datetime,
    incomplete: DataFrame | None = None,
    readable: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Stage the landing lines of files not consumed before.

    First the run's files are recorded, then its rows are written (``isloaded`` false, insert time ``now``),
    then the run is recorded as finished, then row counts per symbol are logged. Candles staged by earlier runs
    are not staged again, and a five-minute bucket that gets more candles is staged anew (see
    `candleflow.operators.rebuild`), so the files may arrive in any number of runs. Listed files without lines, and names
    that do not parse, are reported and not consumed. ``incomplete`` (file_name, missing) may say which of them lack columns.
    ``readable`` (file_name) may name the files that have lines more cheaply than ``lines`` itself.

    A run that stopped must be repeated with its ``run_id`` before another starts; it then stages the same rows with
    the same ids. Repeating a finished run changes nothing. Ids continue from those of the runs before.
    """
    ends = {r["run_id"]: r["next_id"] for r in finished_runs(spark, staging_path).collect()}
    readable = lines.select("file_name") if readable is None else readable
    names = _claim_files(spark, readable, consumed_path, run_id, [*ends])
    if run_id not in ends:
        first_id = max(ends.values(), default=0)
        _stage(spark, lines.join(names, "file_name", "left_semi"), staging_path, run_id, first_id, now)
    # One pass over the run's rows gives the counts to log and where its ids end.
    checkpoint_root(spark)
    per_symbol = _read_or_empty(spark, staging_path, STAGED_SCHEMA).where(F.col("run_id") == run_id).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"), F.max("id").alias("last")).checkpoint()
    if run_id not in ends:
        end = per_symbol.agg(F.max("last").alias("last")).select(
            (F.coalesce("last", F.lit(first_id - 1)) + 1).cast("bigint").alias("next_id"), F.lit(run_id).cast("bigint").alias("run_id"))
        replace_partitions(end, f"{staging_path}/_runs", ["run_id"])

    written = read_staged(spark, staging_path).where(F.col("run_id") == run_id)
    unreadable = files.unreadable(listing, readable)
    bad_names = listing.where(~files.file_name_valid(F.col("file_name"))).select("file_name")
    counts = per_symbol.select(audit_message("%d rows of %s saved to staging", F.col("n"), F.col("symbol")).alias("m"))
    skipped = unreadable.select(audit_message("file %s ignored", F.col("file_name")).alias("m"))
    misnamed = bad_names.select(audit_message("file %s has no valid name", F.col("file_name")).alias("m"))
    said = counts.unionByName(skipped).unionByName(misnamed)
    if incomplete is not None:
        said = said.unionByName(incomplete.select(
            audit_message("file %s lacks columns: %s", F.col("file_name"), F.array_join("missing", ", ")).alias("m")))
    _log(said, TRANSFORM_STAGE, F.col("m"), now, audit_path, "run_id", run_id)
    return {"staged": written, "unreadable": unreadable, "bad_names": bad_names}


DIM_SCHEMA = "id bigint, {key} string, create_time timestamp, load_id bigint"


def refresh_dimensions(
    spark: SparkSession, staged: DataFrame, dims_path: str, load_id: int, now: dt.datetime,
    base_symbols: DataFrame | None = None, base_resolutions: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Add the members that ``staged`` brings to both dimensions; returns each one's text and id."""
    # Both dimensions take their members from the few distinct pairs, so the staged rows are read once.
    checkpoint_root(spark)
    pairs = staged.select("symbol", "resolution").distinct().checkpoint()
    dims = {}
    for key, base in [("symbol", base_symbols), ("resolution", base_resolutions)]:
        path = f"{dims_path.rstrip('/')}/{key}"
        schema = DIM_SCHEMA.format(key=key)
        current = _read_or_empty(spark, path, schema).where(F.col("load_id") != load_id)
        if base is not None:
            current = base.select("id", key).unionByName(current.select("id", key))
        fresh = warehouse.new_members(pairs, current, key)
        replace_partitions(
            fresh.withColumns({"create_time": F.lit(now).cast("timestamp"),
                               "load_id": F.lit(load_id).cast("bigint")}),
            path, ["load_id"],
        )
        added = _read_or_empty(spark, path, schema).where(F.col("load_id") == load_id)
        dims[key] = warehouse.member_ids(current.select("id", key), added.select("id", key), key)
    return dims


def _first_fact_id(spark: SparkSession, facts_path: str, loads_path: str) -> int:
    """What is added to a staged row's id to give its fact's.

    It lies above the ids of facts that were there before the first load, and is recorded before that load writes any, so all
    loads and reruns use the same.
    """
    record = f"{loads_path}/_ids"
    if not path_exists(spark, f"{record}/_SUCCESS"):
        last = _read_or_empty(spark, facts_path, "id bigint").agg(F.max("id").alias("last"))
        last.select((F.coalesce("last", F.lit(-1)) + 1).cast("bigint").alias("first_id")).write.mode("overwrite").parquet(record)
    return spark.read.parquet(record).first()["first_id"]


def rows_to_load(spark: SparkSession, staged: DataFrame, loads_path: str, load_id: int) -> DataFrame:
    """Pending staged rows that no other load has recorded and no later row replaces."""
    done = _read_or_empty(spark, loads_path, "staged_id bigint, load_id bigint").where(F.col("load_id") != load_id)
    staged = warehouse.with_year_month(warehouse.with_defaults(staged, {"replaces": F.lit(None).cast("bigint")}))
    todo = warehouse.pending(staged).join(done.select(F.col("staged_id").alias("id")), "id", "left_anti")
    return rebuild.current_rows(todo, among=staged)


def write_facts(spark: SparkSession, todo: DataFrame, dims: dict[str, DataFrame], facts_path: str, loads_path: str,
                load_id: int, now: dt.datetime) -> None:
    """One fact for each row of ``todo``, in place of what ``load_id`` wrote before."""
    first = F.lit(_first_fact_id(spark, facts_path, loads_path)).cast("bigint")
    facts = warehouse.attach_keys(todo, dims["symbol"], dims["resolution"]).select(
        (first + F.col("id")).alias("id"), F.col("id").alias("staged_id"), "symbol_id", "resolution_id", *warehouse.FACT_VALUES,
        "timestamp", (first + F.col("replaces")).alias("replaces"), "year_month", F.lit(now).cast("timestamp").alias("create_time"),
        F.lit(load_id).cast("bigint").alias("load_id"),
    )
    write_month_partitions(facts, facts_path, extra_partitions=["load_id"])


def run_warehouse_load(
    spark: SparkSession,
    staged: DataFrame,
    dims_path: str,
    facts_path: str,
    loads_path: str,
    load_id: int,
    now: dt.datetime,
    base_symbols: DataFrame | None = None,
    base_resolutions: DataFrame | None = None,
    audit_path: str | None = None,
) -> DataFrame:
    """Load pending staged rows into the star schema, once.

    Order: new dimension members (taken from all staged rows), then facts
    partitioned by ``year_month`` and sorted by keys and time, then the load
    record of the staged ids; each stage is logged if ``audit_path`` is given. A row is pending when its flag is false and no
    earlier load recorded it. A failure in the dimension step stops the run
    before any fact is written; rerunning ``load_id`` replaces its own output, wherever it stopped. A fact takes the place
    of the one that its ``replaces`` names: read facts through `read_facts`.
    """
    def log(stage: str) -> None:
        if audit_path is not None:
            said = spark.createDataFrame([(m,) for m in audit.load_messages(stage, int(now.timestamp()))], "m string")
            _log(said, LOAD_STAGE, F.col("m"), now, f"{audit_path.rstrip('/')}/{stage}", "load_id", load_id)

    dims = refresh_dimensions(spark, staged, dims_path, load_id, now, base_symbols, base_resolutions)
    log("dimensions")
    todo = rows_to_load(spark, staged, loads_path, load_id)
    write_facts(spark, todo, dims, facts_path, loads_path, load_id, now)
    # The facts name the staged rows that they come from, so the record needs no second search for what was pending.
    loaded = _read_or_empty(spark, facts_path, FACT_SCHEMA).where(F.col("load_id") == load_id)
    replace_partitions(loaded.select("staged_id", "load_id"), loads_path, ["load_id"])
    log("facts")
    return loaded


FACT_SCHEMA = (
    "id bigint, staged_id bigint, symbol_id bigint, resolution_id bigint, open double, high double, low double, close double, "
    "volume double, timestamp bigint, replaces bigint, create_time timestamp, year_month int, load_id bigint"
)


def read_facts(spark: SparkSession, facts_path: str) -> DataFrame:
    """The facts in force: those that a later load replaced are left out."""
    return rebuild.current_rows(_read_or_empty(spark, facts_path, FACT_SCHEMA))


def loaded_flags(staged: DataFrame, loads: DataFrame) -> DataFrame:
    """Staging flags as the load record sees them: recorded ids are loaded."""
    rec = loads.select(F.col("staged_id").alias("id")).distinct().withColumn("_rec", F.lit(True))
    return staged.join(rec, "id", "left").select(
        "id", F.when(F.col("_rec"), F.lit(True)).otherwise(F.col("isloaded")).alias("isloaded")
    )


def write_month_partitions(facts: DataFrame, path: str, extra_partitions=()) -> None:
    """Facts in UTC-month folders, each sorted by symbol, resolution and time.

    Range partitioning on (month, keys, time) balances tasks even when one
    symbol dominates, and the sort makes Parquet row-group statistics on
    ``symbol_id`` and ``timestamp`` selective for range reads.
    """
    laid = clustered(facts, ["year_month", *extra_partitions], ["symbol_id", "resolution_id", "timestamp"])
    replace_partitions(laid, path, ["year_month", *extra_partitions])


def read_candle_range(spark: SparkSession, facts_path: str, symbol_id: int, resolution_id: int,
                      start: int, end: int) -> DataFrame:
    """Facts of one series in [start, end) from the month layout, touching only its months."""
    first = dt.datetime.fromtimestamp(start, dt.timezone.utc)
    last = dt.datetime.fromtimestamp(max(start, end - 1), dt.timezone.utc)
    months = (F.col("year_month") >= first.year * 100 + first.month) & (
        F.col("year_month") <= last.year * 100 + last.month
    )
    return spark.read.parquet(facts_path).where(
        months
        & (F.col("symbol_id") == symbol_id) & (F.col("resolution_id") == resolution_id)
        & (F.col("timestamp") >= start) & (F.col("timestamp") < end)
    )


def write_quarantine(lines: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Clean candles and rejected lines, each to its own table."""
    cleaning.clean_candles(lines).write.mode("overwrite").parquet(clean_path)
    cleaning.rejected_lines(lines).write.mode("overwrite").parquet(quarantine_path)


def split_staged(staged: DataFrame, accepted_path: str, quarantine_path: str,
                 lower: int | None = None, upper: int | None = None) -> None:
    """Accepted staged rows and rows breaking a staging rule, to separate tables."""
    judged = quality.constraint_check(staged, lower, upper)
    judged.where(F.col("reject_reason").isNull()).drop("reject_reason").write.mode(
        "overwrite").parquet(accepted_path)
    judged.where(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)


def export_csv(labelled: DataFrame, path: str) -> None:
    """One CSV folder per label, with a header and no row index."""
    write_csv_folders(labelled, path)


def run_extract_round(
    spark: SparkSession,
    answers: DataFrame,
    landing_path: str,
    ledger_path: str,
    audit_path: str,
    round_id: int,
    now: dt.datetime,
    together: bool = False,
) -> DataFrame:
    """Land the candles of valid answers, then append ledger rows, then log failures.

    Candles land as CSV, one folder per file label (symbol, request end, last
    candle time), replaced as a whole on a rerun of ``round_id``. With ``together``, which suits very
    many answers, the same files are written together (see `candleflow.sources.landing`). Ledger rows
    follow only once the landing write has succeeded, so a stop in between
    lands nothing twice and records nothing that has not landed.
    """
    landed = payloads.landed_candles(answers).withColumn("round_id", F.lit(round_id).cast("bigint"))
    columns = landed.select("round_id", "label", F.col("close").alias("c"), F.col("high").alias("h"), F.col("low").alias("l"),
                            F.col("open").alias("o"), F.col("timestamp").alias("t"), F.col("volume").alias("v"))
    if together:
        write_together(csv_files(columns.withColumnRenamed("label", "file_name"), REQUIRED_COLUMNS, "t"), landing_path, f"round-{round_id}")
    else:
        (
            columns.repartition("label").sortWithinPartitions("label", "t")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .option("header", True).partitionBy("round_id", "label").csv(landing_path)
        )
    ledger_rows = payloads.ledger_rows(answers).select(
        "at", F.col("range_from").alias("from"), F.col("range_to").alias("to"),
        "symbol", "resolution", "result", "request_id",
        F.lit(round_id).cast("bigint").alias("round_id"),
    )
    replace_partitions(ledger_rows, ledger_path, ["round_id"])
    failed = payloads.failures(answers)
    msg = audit_message("request %d for %s failed: %s %s", F.col("request_id"), F.col("symbol"),
                        F.col("reason"), F.coalesce(F.col("error"), F.lit("")))
    counts = payloads.landed_candles(answers).groupBy("symbol").agg(F.count(F.lit(1)).alias("n"))
    received = audit_message("%d new records received for symbol:%s", F.col("n"), F.col("symbol"))
    logs = failed.select(msg.alias("m")).unionByName(counts.select(received.alias("m")))
    _log(logs, EXTRACT_STAGE, F.col("m"), now, audit_path, "round_id", round_id)
    return landed


def read_landed(spark: SparkSession, landing_path: str, ledger_path: str) -> DataFrame:
    """The candles that extract rounds have landed and recorded, with the round and the symbol as it was requested.

    File names hold symbols in dash form, so the requested text comes from the ledger row of each file.
    """
    files = spark.read.schema("c double, h double, l double, o double, t bigint, v double, round_id bigint, label string")
    asked = read_ledger(spark, ledger_path).where(F.col("result") == "ok").select(
        "round_id", landing_file_name(F.col("symbol"), F.col("at"), F.col("to")).alias("label"), "symbol").distinct()
    return files.option("header", True).option("enforceSchema", False).csv(landing_path).join(asked, ["round_id", "label"]).select(
        F.col("round_id").cast("int").alias("round"), "symbol", F.col("t").alias("timestamp"), F.col("o").alias("open"),
        F.col("h").alias("high"), F.col("l").alias("low"), F.col("c").alias("close"), F.col("v").alias("volume"))


def run_incremental_extract(
    spark: SparkSession,
    catalog: DataFrame,
    ledger_path: str,
    client_factory,
    landing_path: str,
    audit_path: str,
    round_id: int,
    now: int,
    parallelism: int = 8,
) -> DataFrame:
    """One extract round: plan ranges from the ledger, call the provider, land, record.

    Each catalog symbol is requested from just after its last covered second
    (or a first-run lookback). The answers are kept beside the ledger, so landing
    and ledger writes never call the provider a second time, and a round that is repeated
    after a stop lands the same candles in the same files; the ledger rows
    are appended only after the candles have landed.
    """
    kept = f"{ledger_path.rstrip('/')}/_answers/{round_id}"
    if not path_exists(spark, f"{kept}/_SUCCESS"):
        history = read_ledger(spark, ledger_path).drop("round_id")
        fetch(next_ranges(catalog, history, now), client_factory, parallelism).write.mode("overwrite").parquet(kept)
    answers = spark.read.schema(ANSWER_SCHEMA).parquet(kept)
    at = dt.datetime.fromtimestamp(now, dt.timezone.utc)
    run_extract_round(spark, answers, landing_path, ledger_path, audit_path, round_id, at)
    return answers
