"""Table scans with declared schemas (parquet by default, JDBC on request)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from counterline import schemas
from counterline.session import apply_required_settings


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_scan(spark: SparkSession, name: str, source: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read one shop table with its declared schema.

    ``source`` is a folder holding ``<name>.parquet`` (or any Spark path for other
    formats).  For ``fmt="jdbc"``, ``source`` is the JDBC URL and ``options`` carry
    the usual partitioning options (partitionColumn, lowerBound, upperBound,
    numPartitions) so the read is split across executors.
    """
    apply_required_settings(spark)
    schema = schemas.TABLES[name]
    if fmt == "jdbc":
        reader = spark.read.format("jdbc").option("url", source).option("dbtable", options.pop("dbtable", name))
        for k, v in options.items():
            reader = reader.option(k, v)
        loaded = reader.load()
        return loaded.select([loaded[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    path = table_path(source, name) if fmt == "parquet" else source
    return spark.read.schema(schema).options(**options).format(fmt).load(path)


@dataclass(frozen=True)
class Shop:
    """Lazy handles to every table of one shop folder."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return table_scan(self.spark, name, self.root)

    @property
    def sales(self) -> DataFrame:
        return self.table("pos_sales")

    @property
    def items(self) -> DataFrame:
        return self.table("stock_items")

    @property
    def users(self) -> DataFrame:
        return self.table("staff")

    @property
    def locations(self) -> DataFrame:
        return self.table("shop_locations")

    @property
    def offers(self) -> DataFrame:
        return self.table("shop_offers")

    @property
    def settings(self) -> DataFrame:
        return self.table("shop_settings")

    @property
    def requests(self) -> DataFrame:
        return self.table("change_requests")

    @property
    def calls(self) -> DataFrame:
        return self.table("shop_calls")

    @property
    def uploads(self) -> DataFrame:
        return self.table("image_uploads")
