"""Loading the raw sales feed into a de-duplicated, date-partitioned sales table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.errors import PySparkTypeError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from counterline import schemas
from counterline.functions import jsonfields as J
from counterline.operators.sales import distinct_sales
from counterline.session import apply_required_settings

INGESTED_COLUMNS = [*schemas.SALE_COLUMNS, "sale_date", "basket_ok"]


class SchemaMismatch(ValueError):
    """The files do not carry the declared columns and types."""


def _differences(file: str, found: dict[str, str], schema: T.StructType) -> list[str]:
    wanted = {f.name: f.dataType.simpleString() for f in schema.fields}
    return [f"{file}: {name}: expected {kind}, found {found.get(name, 'nothing')}"
            for name, kind in wanted.items() if found.get(name) != kind]


def _footer_types(file: str) -> dict[str, str] | None:
    """Column types of one parquet file, as Spark names them; None where only Spark's readers can open it."""
    try:
        store, path = FileSystem.from_uri(file.replace("s3a://", "s3://", 1))
        with store.open_input_file(path) as opened:
            footer = pq.ParquetFile(opened)
            columns, physical = footer.schema_arrow, footer.schema
    except (pa.ArrowException, OSError):
        return None
    old_times = {physical.column(i).path for i in range(len(physical)) if physical.column(i).physical_type == "INT96"}
    found = {}
    for column in columns:
        kind = column.type.value_type if pa.types.is_dictionary(column.type) else column.type
        try:
            spark_type = from_arrow_type(kind, prefer_timestamp_ntz=column.name not in old_times).simpleString()
        except PySparkTypeError:
            spark_type = str(kind)
        found[column.name] = "timestamp" if column.name in old_times else spark_type
    return found


def check_files(spark: SparkSession, files: list[str], schema: T.StructType, folders: dict[str, str] | None = None) -> None:
    """Raise SchemaMismatch unless every parquet file has the declared columns and types.

    One Spark job reads the footers of all files.  ``folders`` gives the types of columns that are kept in
    folder names.  Files in a store that only Spark's own readers can open are checked one by one.
    """
    if not files:
        return
    folders = folders or {}

    def compare(batches):
        for batch in batches:
            rows = []
            for file in batch.column("file").to_pylist():
                found = _footer_types(file)
                if found is None:
                    rows.append((file, None))
                else:
                    found |= {name: kind for name, kind in folders.items() if f"/{name}=" in file}
                    rows += [(None, problem) for problem in _differences(file, found, schema)]
            unread, problems = zip(*rows, strict=True) if rows else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(unread, pa.string()), pa.array(problems, pa.string())], ["unread", "problem"])

    tasks = min(len(files), 4 * spark.sparkContext.defaultParallelism)
    names = spark.createDataFrame([(file,) for file in files], "file string").repartition(tasks)
    rows = names.mapInArrow(compare, "unread string, problem string").collect()
    problems = [row.problem for row in rows if row.problem]

    def opened_by_spark(file):
        # Spark gives the names of files as encoded URIs and takes them as plain ones.
        found = {f.name: f.dataType.simpleString() for f in spark.read.parquet(unquote(file)).schema.fields}
        return _differences(file, found | {name: kind for name, kind in folders.items() if f"/{name}=" in file}, schema)

    with ThreadPoolExecutor(16) as pool:
        for found in pool.map(opened_by_spark, [row.unread for row in rows if row.unread]):
            problems += found
    if problems:
        more = f" and {len(problems) - 20} more" if len(problems) > 20 else ""
        raise SchemaMismatch("files do not match the declared schema: " + "; ".join(sorted(problems)[:20]) + more)


def read_declared(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read parquet with the declared schema, failing when any file's own schema differs.

    The check reads only the footers, of every file.  Extra columns in the files are ignored.
    """
    apply_required_settings(spark)
    whole = spark.read.parquet(path)
    check_files(spark, whole.inputFiles(), schema, {f.name: f.dataType.simpleString() for f in whole.schema.fields})
    return spark.read.schema(schema).parquet(path)


def basket_ok(items: Column) -> Column:
    """The basket text parses as a JSON array (possibly empty) whose elements are all objects."""
    arr = F.try_variant_get(J.parse(items), "$", "array<variant>")
    return F.coalesce(
        arr.isNotNull() & F.forall(arr, lambda e: F.try_variant_get(e, "$", "map<string,variant>").isNotNull()),
        F.lit(False),
    )


def prepare_sales(raw: DataFrame) -> DataFrame:
    """One row per sale id (copies are identical), with sale_date (UTC) and basket_ok."""
    return distinct_sales(raw).select(
        *schemas.SALE_COLUMNS, F.to_date("created_at").alias("sale_date"), basket_ok(F.col("items")).alias("basket_ok")
    )


def sales_ingest(spark: SparkSession, source: str, target: str, quarantine: str) -> DataFrame:
    """Load the feed at ``source`` into ``target`` (partitioned by sale_date), set unreadable
    baskets aside in ``quarantine`` with their raw text, and return the written table.

    Both folders are overwritten as a whole, so re-running on the same input gives
    the same table.
    """
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range-partition on (sale_date, id): each task holds a run of days, so a day lands in one or
    # two files, and a very busy day is still split across tasks.
    prepared = prepare_sales(read_declared(spark, source, schemas.SALES)).repartitionByRange(
        n, "sale_date", "id").persist()
    prepared.write.mode("overwrite").partitionBy("sale_date").parquet(target)
    (prepared.where(~F.col("basket_ok")).select("id", "created_at", "sale_date", F.col("items").alias("raw_items"))
     .write.mode("overwrite").parquet(quarantine))
    prepared.unpersist()
    return spark.read.parquet(target).select(*INGESTED_COLUMNS)
