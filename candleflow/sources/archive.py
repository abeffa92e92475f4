"""Moving consumed files out of the landing folder, from tasks, so that a long list needs no single mover."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

from candleflow.session import ship_code


def store_path(path: str) -> str:
    """A path as a URI that Arrow's file systems open: Spark writes local ones as ``file:/...`` or without a scheme."""
    if re.match(r"^\w+://", path):
        return path
    return "file://" + re.sub(r"^file:", "", path)


def move_files(paths: DataFrame, source: str, target: str, tasks: int = 8) -> int:
    """Move the files of ``paths`` (column ``path``) from folder ``source`` to the same place below ``target``.

    A move is one rename, so a file is always in exactly one of the folders. A file that is no longer in ``source`` has been moved
    before; a stopped call is finished by another with the files that are left. Returns how many were moved.
    """
    ship_code()
    home, away = store_path(source.rstrip("/")), store_path(target.rstrip("/"))

    def move(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(home)
        _, archive = fs.FileSystem.from_uri(away)
        for batch in batches:
            moved = []
            for path in batch["path"].to_pylist():
                here = root + store_path(path)[len(home):]
                there = archive + here[len(root):]
                if store.get_file_info(here).type != fs.FileType.NotFound:
                    store.create_dir(there.rpartition("/")[0], recursive=True)
                    store.move(here, there)
                    moved.append(path)
            yield pa.RecordBatch.from_pydict({"path": pa.array(moved, pa.string())})

    return paths.select("path").repartition(tasks, "path").mapInArrow(move, "path string").count()
