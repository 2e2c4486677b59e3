"""Baskets: the JSON array of ``{id, name, price, qty}`` lines stored inside a sale or offer.

``basket_lines`` unnests a JSON basket column into one row per element and reads
each field from its text, so quoted numbers (``"qty":"3"``) count like plain ones.
``basket_pack`` is the inverse: ordered lines back to the JSON text that is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from counterline.functions import jsonfields as J


def basket_elements(items: Column) -> Column:
    """The basket's elements as ``array<variant>``; NULL when the text is not a JSON array.

    Read their fields with ``field_jtext``, which gives numbers as they are written in the basket.
    """
    return J.once(J.keep_numbers(items), lambda text: F.try_variant_get(J.parse(text), "$", "array<variant>"))


LINES = "v array<struct<id:string,name:string,price:string,qty:string>>"


def basket_texts(items: Column) -> Column:
    """The basket's lines with the text of their four fields; NULL when the text is not a JSON array.

    Most baskets are flat and hold only numbers that parsers print as they were written; those are read in one go.
    """
    whole = F.json_array_length(F.concat(F.lit("["), items, F.lit("]"))) == 1
    flat = F.from_json(F.concat(F.lit('{"v":'), items, F.lit("}")), LINES)["v"]

    def nested(line: Column) -> Column:
        starts = [F.substring(line[name], 1, 1).isin("{", "[") for name in ("id", "name", "price", "qty")]
        return line.isNull() | F.coalesce(*[F.when(s, True) for s in starts], F.lit(False))

    def text(line: Column) -> Column:
        return F.struct(*[J.text_of(field_jtext(line, name)).alias(name) for name in ("id", "name", "price", "qty")])

    return J.once(F.when(whole & ~items.rlike(J.CHANGED_NUMBER), flat), lambda lines: F.when(
        F.coalesce(~F.exists(lines, nested), F.lit(False)), lines).otherwise(F.transform(basket_elements(items), text)))


def field_jtext(element: Column, name: str) -> Column:
    """The JSON text of one field of a basket element; NULL when absent."""
    return J.jtext_as_written(J.field(element, name))


def line_fields(line: Column) -> dict[str, Column]:
    """The four line fields of one element of ``basket_texts``.

    product_id and product_name keep the text exactly (the number ``1.0`` is "1.0", not "1"); qty is a whole number or
    NULL (fractional, non-numeric, absent or null); price is decimal(18,6) or NULL.
    An element that is not an object yields NULL for all four.
    """
    return {
        "product_id": line["id"],
        "product_name": line["name"],
        "qty": J.whole_from_text(line["qty"], "int"),
        "price": J.decimal_from_text(line["price"], "decimal(18,6)"),
    }


def basket_lines(df: DataFrame, items_col: str = "items", keep: list[str] | None = None) -> DataFrame:
    """One row per basket element with ``pos`` (0-based) and the four line fields.

    Rows whose basket is empty, not an array or not JSON produce no lines.  ``keep``
    lists the input columns carried onto every line.
    """
    keep = keep or []
    read = J.with_computed(df, _lines=basket_texts(F.col(items_col)))
    exploded = read.select(*keep, F.posexplode("_lines").alias("pos", "_el"))
    fields = line_fields(F.col("_el"))
    return exploded.select(*keep, F.col("pos").cast("int").alias("pos"), *[c.alias(n) for n, c in fields.items()])


def basket_pack(lines: DataFrame, key: str = "sale_id") -> DataFrame:
    """Pack flat lines back into the ordered JSON basket text, one row per key.

    Baskets are small (a request body is capped in size), so collecting one
    basket's lines into one row is bounded; the shuffle is by key and balanced.
    """
    packed = lines.groupBy(key).agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("pos").alias("pos"),
                    F.col("product_id").alias("id"),
                    F.col("product_name").alias("name"),
                    F.col("price").alias("price"),
                    F.col("qty").alias("qty"),
                )
            )
        ).alias("_lines")
    )
    return packed.select(
        F.col(key),
        F.to_json(F.transform("_lines", lambda x: F.struct(x["id"].alias("id"), x["name"].alias("name"),
                                                              x["price"].alias("price"), x["qty"].alias("qty")))).alias("items"),
    )
