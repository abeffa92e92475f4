"""Scheduled upkeep of a warehouse: each round takes what has arrived in the landing folder to the facts."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from candleflow.operators import warehouse
from candleflow.session import computed_once, new_work_dir, use_utc
from candleflow.sources.tables import read_table
from candleflow.plans import runs
from candleflow.sources.archive import move_files
from candleflow.sources.landing import files_missing_columns, files_with_lines, landing_paths, list_landing_folder, read_landing_files, set_apart


@dataclass(frozen=True)
class Folders:
    """Where a warehouse and the stages before it keep their files, below one root."""

    root: str

    def __getattr__(self, name: str) -> str:
        if name in ("landing", "archive", "consumed", "staging", "dimensions", "facts", "loads", "audit", "ledger"):
            return f"{self.root.rstrip('/')}/{name}"
        raise AttributeError(name)


def archive_consumed(spark: SparkSession, folders: Folders) -> int:
    """Move the files that finished runs have consumed to the archive; unreadable ones stay where they are."""
    finished = runs.finished_runs(spark, folders.staging).select("run_id")
    taken = spark.read.schema("file_name string, run_id bigint").parquet(folders.consumed).join(finished, "run_id", "left_semi").select("file_name")
    # Only the names and paths are needed to tell what to move, and they are few beside the files' texts.
    found = computed_once(landing_paths(spark, folders.landing), "landing-paths")
    set_apart(spark, folders.landing, taken, f"left-{uuid.uuid4().hex[:12]}", found)
    return move_files(found.join(taken, "file_name", "left_semi").select("path").distinct(), folders.landing, folders.archive)


def transform_arrived(spark: SparkSession, folders: Folders, run_id: int, now: dt.datetime) -> DataFrame:
    """Stage the candles of the files that have arrived, and archive those files; returns the rows staged.

    Each file is read by its own header. One that lacks a needed column is reported and stays where it is.
    """
    # The transform asks for these more than once, and each time would read the text of all files.
    listing = computed_once(list_landing_folder(spark, folders.landing), "listing")
    readable = computed_once(files_with_lines(spark, folders.landing, complete_only=True), "readable")
    staged = runs.run_transform(
        spark, read_landing_files(spark, folders.landing, complete_only=True), listing,
        folders.staging, folders.consumed, f"{folders.audit}/transform", run_id, now,
        incomplete=files_missing_columns(spark, folders.landing), readable=readable)["staged"]
    archive_consumed(spark, folders)
    return staged


def run_round(
    spark: SparkSession, folders: Folders, round_id: int, now: dt.datetime,
    base_symbols: DataFrame | None = None, base_resolutions: DataFrame | None = None,
) -> None:
    """Transform the files that have arrived, archive them, and load their candles.

    Repeat a round that stopped, with its ``round_id``, before starting the next; repeating a finished one changes nothing.
    """
    transform_arrived(spark, folders, round_id, now)
    runs.run_warehouse_load(
        spark, runs.read_staged(spark, folders.staging), folders.dimensions, folders.facts, folders.loads, round_id, now,
        base_symbols, base_resolutions, audit_path=f"{folders.audit}/load")


def named_facts(
    spark: SparkSession, folders: Folders, base_symbols: DataFrame | None = None, base_resolutions: DataFrame | None = None,
) -> DataFrame:
    """The facts in force with the texts that their keys point to."""
    dims = []
    for key, base in [("symbol", base_symbols), ("resolution", base_resolutions)]:
        added = spark.read.schema(runs.DIM_SCHEMA.format(key=key)).parquet(f"{folders.dimensions}/{key}").select("id", key)
        dims.append(added if base is None else base.select("id", key).unionByName(added))
    return warehouse.resolve_fact_keys(runs.read_facts(spark, folders.facts), *dims, how="left").select(
        "id", "symbol", "resolution", "timestamp", *warehouse.FACT_VALUES)


def answers_to_facts(spark: SparkSession, tables_dir: str, now: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Take recorded provider answers through all stages, landing files included, to warehouse facts."""
    use_utc(spark)
    folders = Folders(new_work_dir(spark, "answers-to-facts"))
    answers = read_table(spark, tables_dir, "api_responses")
    runs.run_extract_round(spark, answers, folders.landing, folders.ledger, f"{folders.audit}/extract", 1, now, together=True)
    run_round(spark, folders, 1, now, read_table(spark, tables_dir, "dim_symbols"), read_table(spark, tables_dir, "dim_resolutions"))
    return runs.read_facts(spark, folders.facts).select(
        "symbol_id", "resolution_id", "timestamp", *warehouse.FACT_VALUES, "year_month")
