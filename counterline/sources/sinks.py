"""Writing snapshots, change outcomes, reports and exports.

Snapshots always go to a new folder, never over the table being read.  Several
outputs that must appear together (a stock snapshot and the sales it implies)
are written side by side and published by a final ``_COMMITTED`` marker, written
only after every part succeeded; readers take a folder only when it carries the
marker.  Re-running a job rewrites its own folder the same way.
"""

from __future__ import annotations

import json
import os
import re
import shutil
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from counterline.session import is_local_path, local_path

MARKER = "_COMMITTED"


def table_write(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None,
                fmt: str = "parquet", **options) -> str:
    """Persist a snapshot or appended rows.

    Parquet by default.  With ``fmt="jdbc"``, ``path`` is the JDBC URL and the options
    name the table (``dbtable``) and connection settings; each partition writes
    through its own connection (``numPartitions`` caps them).
    """
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "jdbc":
        w = w.format("jdbc").option("url", path)
        for k, v in options.items():
            w = w.option(k, v)
        w.save()
        return path
    for k, v in options.items():
        w = w.option(k, v)
    w.format(fmt).save(path)
    return path


def _write_marker(spark: SparkSession, folder: str, parts: list[str]) -> None:
    body = json.dumps({"parts": parts})
    if is_local_path(folder):
        local = local_path(folder)
        os.makedirs(local, exist_ok=True)
        with open(os.path.join(local, MARKER), "w", encoding="utf-8") as fh:
            fh.write(body)
    else:
        spark.createDataFrame([(body,)], "value string").coalesce(1).write.mode("overwrite").text(
            f"{folder}/{MARKER}")


def commit_together(frames: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Write each frame to ``folder/<name>`` and then publish them together with a marker."""
    if not frames:
        return {}
    spark = next(iter(frames.values())).sparkSession
    # The parts are independent Spark jobs; submitting them together lets the scheduler overlap them.
    with ThreadPoolExecutor(max_workers=min(4, len(frames))) as pool:
        futures = {name: pool.submit(table_write, df, f"{folder}/{name}") for name, df in frames.items()}
        paths = {name: f.result() for name, f in futures.items()}
    _write_marker(spark, folder, list(frames))
    return paths


def is_committed(folder: str) -> bool:
    return os.path.exists(os.path.join(local_path(folder), MARKER))


def report_json(df: DataFrame, path: str) -> str:
    """Write a report (nested or flat) as JSON lines, nulls kept; one file for one-row reports."""
    df.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return path


def write_in_order(lines: DataFrame, folder: str) -> list[str]:
    """Write a sorted frame of one text column with many tasks; the files in turn give the whole text.

    Returns their names in that order, which ``<folder>.order`` also lists, one name a line.
    """
    spark = lines.sparkSession
    lines.write.text(folder)
    files = sorted(spark.read.text(folder).inputFiles(), key=lambda name: int(re.search(r"part-(\d+)", name)[1]))
    names = spark.createDataFrame([(i, file.rsplit("/", 1)[1]) for i, file in enumerate(files)], "i int, name string")
    names.coalesce(1).sortWithinPartitions("i").select("name").write.text(f"{folder}.order")
    return files


def join_files(files: list[str], target: str, last_feed: bool = True) -> str:
    """Copy local files one after the other into ``target``, without the last line feed if so wished."""
    with open(target, "wb") as out:
        for file in files:
            with open(local_path(unquote(file)), "rb") as part:
                shutil.copyfileobj(part, out)
        if not last_feed and out.tell():
            out.truncate(out.tell() - 1)
    return target
