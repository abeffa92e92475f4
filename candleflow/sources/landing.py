"""Readers for the landing folder: the listing and the CSV files themselves.

Landing files are small (one provider answer each), so each is read whole and
split into lines inside the task. That binds every file to its own header,
whatever the column order, keeps each line's number in its file, and turns a
file with a header only into no lines at all. Values stay text; cleaning
decides what is acceptable.

A folder of very many files is slow to write, list and move. So files can also be written together: a text file below
TOGETHER then holds many of them, each with its name and its own header. All readers here return them like single files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.session import path_exists

REQUIRED_COLUMNS = ["c", "h", "l", "o", "t", "v"]
# Sub-folder for files written together. Spark passes over names that begin so, unless they are asked for.
TOGETHER = "_together"
# What follows each of them. A line of a landing file cannot hold it.
END_OF_FILE = "\n\x1e\n"
# One field of a CSV line that starts with a comma: quoted (a doubled quote stands for one) or plain.
FIELD = r',("[^"]*(?:""[^"]*)*+"|[^,]*)'


def require_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fail fast, before any job runs, when ``df`` lacks any of ``columns``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df


def landing_name(path: Column) -> Column:
    """The landing file name of a path: the file's own, or that of its ``label=`` folder.

    The extract writes each answer as one file in a folder named by its label.
    """
    label = F.regexp_extract(path, "/label=([^/]+)/[^/]+$", 1)
    return F.when(label != "", F.concat(F.regexp_replace(F.url_decode(label), r"\.csv$", ""), F.lit(".csv"))).otherwise(
        F.element_at(F.split(path, "/"), -1)
    )


def csv_files(lines: DataFrame, columns: list[str], order: str) -> DataFrame:
    """file_name and value (the whole text, with a header) of the landing file that each ``file_name`` of ``lines`` stands for."""
    field = lambda c: F.concat(F.lit('"'), F.replace(F.col(c).cast("string"), F.lit('"'), F.lit('""')), F.lit('"'))
    line = F.concat_ws(",", *[F.coalesce(field(c), F.lit("")) for c in columns])
    texts = lines.groupBy("file_name").agg(F.sort_array(F.collect_list(F.struct(order, line.alias("text")))).alias("lines"))
    return texts.select("file_name", F.concat_ws("\n", F.lit(",".join(columns)), F.col("lines.text")).alias("value"))


def write_together(files: DataFrame, path: str, batch: str) -> None:
    """Land ``files`` (file_name, value) in few large files. A ``batch`` that is written again replaces itself."""
    entry = F.concat_ws("\n", F.url_encode("file_name"), "value")
    files.select(entry.alias("value")).write.mode("overwrite").option("lineSep", END_OF_FILE).text(f"{path}/{TOGETHER}/batch={batch}")


def read_together(spark: SparkSession, path: str) -> DataFrame | None:
    """file_name, value, path (of the file that holds it) and modified_at of each file written together, or None without any."""
    if not path_exists(spark, f"{path}/{TOGETHER}"):
        return None
    name = F.substring_index("value", "\n", 1)
    return _forgiving(spark).option("lineSep", END_OF_FILE).text(f"{path}/{TOGETHER}").select(
        F.url_decode(name).alias("file_name"), F.substr("value", F.length(name) + 2).alias("value"),
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("modified_at"))


def list_landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """The landing folder as a table: file name, size and modification time.

    Of single files only metadata is selected, so no content is read.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    single = listing.select(
        landing_name(F.col("path")).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )
    more = read_together(spark, path)
    return single if more is None else single.unionByName(
        more.select("file_name", F.octet_length("value").cast("bigint").alias("size_bytes"), "modified_at"))


def landing_paths(spark: SparkSession, path: str) -> DataFrame:
    """file_name and full path of every file in the landing folder; files written together share a path."""
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    single, more = listing.select(landing_name(F.col("path")).alias("file_name"), "path"), read_together(spark, path)
    return single if more is None else single.unionByName(more.select("file_name", "path"))


def set_apart(spark: SparkSession, path: str, taken: DataFrame, batch: str, found: DataFrame) -> None:
    """Write files anew that are not ``taken`` (file_name) but were written together with some that are.

    What holds the taken ones can then be moved as it is. Files that an earlier, stopped call has set apart are left out.
    ``found`` is what `landing_paths` returns.
    """
    together = found.where(F.contains("path", F.lit(f"/{TOGETHER}/batch=")))
    mixed = together.join(taken, "file_name", "left_semi").select("path").distinct()
    apart = together.join(mixed, "path", "left_anti").select("file_name")
    left = together.join(mixed, "path", "left_semi").join(taken, "file_name", "left_anti").join(apart, "file_name", "left_anti")
    if not left.isEmpty():
        write_together(read_together(spark, path).join(left, ["path", "file_name"], "left_semi"), path, batch)


def _forgiving(spark: SparkSession):
    return spark.read.options(recursiveFileLookup="true", ignoreMissingFiles="true", ignoreCorruptFiles="true")


def _whole_files(spark: SparkSession, path: str) -> DataFrame:
    single = _forgiving(spark).text(path, wholetext=True).select(landing_name(F.col("_metadata.file_path")).alias("file_name"), "value")
    more = read_together(spark, path)
    return single if more is None else single.unionByName(more.select("file_name", "value"))


def read_landing_files(spark: SparkSession, path: str, complete_only: bool = False) -> DataFrame:
    """Data lines of the landing CSV files as text, one row per line.

    A file that vanishes or cannot be read yields no lines and stops nothing: compare the lines with the listing
    (`candleflow.operators.files.unreadable`) to find such files, which stay for a later run.

    Columns: ``file_name``, ``line`` (data line number from 1), ``c, h, l, o,
    t, v`` as named by each file's header (NULL when the header lacks one)
    and ``note`` (a ``note`` column, or else the first field past the header).
    With ``complete_only``, a file whose header lacks one of REQUIRED_COLUMNS yields no lines.
    """
    whole = _whole_files(spark, path)
    return _named_lines(whole.where(F.size(_missing_columns()) == 0) if complete_only else whole)


def files_with_lines(spark: SparkSession, path: str, complete_only: bool = False) -> DataFrame:
    """file_name of the files that `read_landing_files` returns lines of, found without taking the lines apart."""
    whole = _whole_files(spark, path).where(F.col("value").rlike("[\\r\\n][^\\r\\n]"))
    return (whole.where(F.size(_missing_columns()) == 0) if complete_only else whole).select("file_name")


def _missing_columns() -> Column:
    """The required columns that the header of a whole file (``value``) does not name."""
    header = F.split(F.regexp_extract(F.col("value"), r"^[^\r\n]*", 0), ",")
    return F.array_except(F.array(*[F.lit(c) for c in REQUIRED_COLUMNS]), F.transform(header, lambda h: F.trim(h)))


def csv_fields(line: Column) -> Column:
    """All fields of a CSV line, however many; an empty one is NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1))
    return F.transform(raw, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) > 1),
        F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
    ).when(f != "", f))


def lines_of_files(whole: DataFrame) -> DataFrame:
    """Split whole landing files (text rows with ``_metadata``) into named data lines.

    Works on a batch or a streaming DataFrame alike: every step is a
    per-row expression or a generator.
    """
    return _named_lines(whole.select(landing_name(F.col("_metadata.file_path")).alias("file_name"), "value"))


def _named_lines(whole: DataFrame) -> DataFrame:
    files = whole.select(
        "file_name",
        F.split(F.regexp_replace(F.col("value"), "\r\n?", "\n"), "\n").alias("_lines"),
    )
    header = F.transform(F.split(F.element_at("_lines", 1), ","), lambda h: F.trim(h))
    data = files.select(
        "file_name",
        header.alias("_header"),
        F.posexplode(F.slice("_lines", 2, 1 << 30)).alias("_pos", "_text"),
    ).where(F.length("_text") > 0)
    # A generator keeps the fields from being parsed anew for every column that uses them.
    parsed = data.select("file_name", "_header", "_pos", F.inline(F.array(F.struct(csv_fields(F.col("_text")).alias("_fields")))))

    def named(name: str):
        return F.get("_fields", F.array_position(F.col("_header"), name).cast("int") - 1)

    extra = F.get("_fields", F.size("_header"))
    return parsed.select(
        "file_name",
        (F.col("_pos") + 1).cast("int").alias("line"),
        *[named(c).alias(c) for c in REQUIRED_COLUMNS],
        F.coalesce(named("note"), extra).alias("note"),
    )


def files_missing_columns(spark: SparkSession, path: str) -> DataFrame:
    """Landing files whose header lacks a required column, with the missing names."""
    return _whole_files(spark, path).select(
        "file_name", _missing_columns().alias("missing"),
    ).where(F.size("missing") > 0)
