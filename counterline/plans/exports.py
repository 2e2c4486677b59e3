"""The sales export for a date range: valid CSV, or the shop's own hand-made CSV lines.

Rows are built on executors (basket text rendered with ``transform`` and
``array_join``), sorted over all tasks and written by them as parts; a list next to the
parts gives their order.  A single file is only a copy of the parts, one after the other.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterline.functions import jsonfields as J
from counterline.functions.baskets import basket_elements, field_jtext
from counterline.functions.ordering import number_rows
from counterline.operators.sales import distinct_sales, in_range
from counterline.session import is_local_path, local_path
from counterline.sources.sinks import join_files, write_in_order

HEADER = ["ID", "Date", "Cashier", "Payment Method", "Bank", "Total", "Items"]
ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def _element_text(e) -> F.Column:
    """A basket element's field as the shop's export prints it: strings bare, numbers as
    written, ``undefined`` when missing, ``null`` for JSON null."""
    def part(name):
        return J.once(field_jtext(e, name), lambda jt: F.when(jt.isNull(), F.lit("undefined")).when(jt == "null", F.lit("null"))
                      .otherwise(J.text_of(jt)))
    return F.concat(part("name"), F.lit(" ("), part("qty"), F.lit(")"))


def sales_export_rows(sales: DataFrame, users: DataFrame, start, end, whole_end_day: bool = False) -> DataFrame:
    """ID, Date, Cashier, Payment_Method, Bank, Total, Items for sales in range whose cashier
    exists, newest first (then ID descending)."""
    s = distinct_sales(sales.where(in_range(start, end, whole_end_day)),
                       ["created_at", "cashier_id", "payment_method", "payment_bank", "total", "items"])
    u = users.select(F.col("id").alias("_uid"), F.col("email").alias("Cashier"))
    j = s.join(u, s["cashier_id"] == u["_uid"], "inner")
    items = F.coalesce(F.array_join(F.transform(basket_elements(F.col("items")), _element_text), "; "), F.lit(""))
    return j.select(
        F.col("id").alias("ID"),
        F.date_format("created_at", ISO_UTC).alias("Date"),
        "Cashier",
        F.col("payment_method").alias("Payment_Method"),
        F.when(F.col("payment_bank").isNull() | (F.col("payment_bank") == ""), F.lit("N/A"))
        .otherwise(F.col("payment_bank")).alias("Bank"),
        F.col("total").cast("string").alias("Total"),
        items.alias("Items"),
        F.col("created_at").alias("_ts"),
    ).orderBy(F.col("_ts").desc(), F.col("ID").desc()).drop("_ts")


def export_name(start, end) -> str:
    return f"sales_{start}_to_{end}.csv"


def _publish(lines: DataFrame, folder: str, start, end, single_file: bool, last_feed: bool) -> str:
    """Write sorted lines as ordered parts, and as the one file that they make up if that is wanted."""
    name = export_name(start, end)
    parts = write_in_order(lines, f"{folder.rstrip('/')}/{name}.parts")
    if not single_file or not is_local_path(folder):
        return f"{folder.rstrip('/')}/{name}.parts"
    return join_files(parts, os.path.join(local_path(folder), name), last_feed)


def csv_lines(rows: DataFrame) -> DataFrame:
    """The header and one line of valid CSV per row, in the order of ``rows``.

    Values with commas, quotes, line breaks or outer spaces are quoted, and so are empty ones, to keep them
    apart from NULL.
    """
    def cell(name):
        text = F.col(name).cast("string")
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(text.isNull(), F.lit("")).when(text.rlike(r'[",\r\n]|^\s|\s$|^$'), quoted).otherwise(text)

    header = rows.sparkSession.createDataFrame([(",".join(HEADER),)], "line string").coalesce(1)
    return header.union(rows.select(F.concat_ws(",", *[cell(c) for c in rows.columns]).alias("line")))


def sales_export_csv(rows: DataFrame, folder: str, start, end, single_file: bool = True) -> str:
    """Write the export as valid CSV with a header and return its path.

    Many tasks write it as ordered parts below ``folder/sales_<start>_to_<end>.csv.parts``.  With ``single_file``,
    and if ``folder`` is a local path, the parts are also joined into the file of that name.
    """
    return _publish(csv_lines(rows), folder, start, end, single_file, last_feed=True)


def verbatim_lines(rows: DataFrame) -> DataFrame:
    """The shop's own CSV lines: line_no (0 is the header) and line; only Items is quoted and
    nothing is escaped."""
    spark = rows.sparkSession
    body = rows.select(
        F.concat_ws(",", F.col("ID").cast("string"), "Date", F.coalesce("Cashier", F.lit("")),
                    F.coalesce("Payment_Method", F.lit("")), "Bank", "Total",
                    F.concat(F.lit('"'), F.col("Items"), F.lit('"'))).alias("line")
    )
    numbered = number_rows(body, "line_no", start=1).select("line_no", "line")
    header = spark.createDataFrame([(0, ",".join(HEADER))], "line_no long, line string")
    return header.unionByName(numbered)


def sales_export_verbatim(lines: DataFrame, folder: str, start, end, single_file: bool = True) -> str:
    """Write the lines in the same way as ``sales_export_csv``; the joined file has no final line feed."""
    return _publish(lines.orderBy("line_no").select("line"), folder, start, end, single_file, last_feed=False)
