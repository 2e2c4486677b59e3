"""Declared schemas of the shop tables, the change-request log and the upload log.

Tables are always read with these schemas, never inferred, so a file whose columns
or types differ fails at read time instead of flowing on with wrong types.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
RATE = T.DecimalType(7, 4)
LINE_PRICE = T.DecimalType(18, 6)


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "TIMESTAMP": T.TimestampType(),
    "DECIMAL(12,2)": MONEY,
    "DECIMAL(7,4)": RATE,
}


def _schema(columns: str) -> T.StructType:
    """A nullable StructType from ``"name TYPE, ..."`` (no session needed at import time)."""
    fields = []
    for part in columns.replace("(12,2)", "(12;2)").replace("(7,4)", "(7;4)").split(","):
        name, dtype = part.split()
        fields.append(T.StructField(name, _TYPES[dtype.replace(";", ",")], True))
    return T.StructType(fields)


SALES = _schema(
    "id BIGINT, cashier_id BIGINT, items STRING, total DECIMAL(12,2), payment_method STRING, "
    "payment_bank STRING, location_id BIGINT, served_by_cashier_id BIGINT, partner_cashier_id BIGINT, "
    "created_at TIMESTAMP"
)
ITEMS = _schema(
    "id BIGINT, name STRING, description STRING, price DECIMAL(12,2), quantity INT, size STRING, "
    "image_url STRING, location_id BIGINT, initial_cost DECIMAL(12,2), created_at TIMESTAMP"
)
USERS = _schema("id BIGINT, email STRING, role STRING, name STRING, surname STRING, created_at TIMESTAMP")
LOCATIONS = _schema("id BIGINT, name STRING")
OFFERS = _schema(
    "id BIGINT, from_shop STRING, items STRING, requested_discount STRING, payment_method STRING, "
    "cashier_id BIGINT, status STRING, created_at TIMESTAMP, updated_at TIMESTAMP"
)
SETTINGS = _schema(
    "id BIGINT, shop_name STRING, tax_rate DECIMAL(7,4), currency STRING, receipt_header STRING, "
    "receipt_footer STRING, low_stock_threshold INT, locations STRING, updated_at TIMESTAMP"
)
REQUESTS = _schema(
    "seq BIGINT, ts TIMESTAMP, kind STRING, actor_id BIGINT, actor_role STRING, target_id BIGINT, body STRING"
)
UPLOADS = _schema(
    "seq BIGINT, ts TIMESTAMP, item_id BIGINT, path STRING, original_name STRING, mime_type STRING, size_bytes BIGINT"
)
REJECTIONS = _schema("seq BIGINT, status INT, reason STRING")

# Table name in storage -> declared schema.
TABLES = {
    "pos_sales": SALES,
    "stock_items": ITEMS,
    "staff": USERS,
    "shop_locations": LOCATIONS,
    "shop_offers": OFFERS,
    "shop_settings": SETTINGS,
    "change_requests": REQUESTS,
    "shop_calls": REQUESTS,
    "image_uploads": UPLOADS,
}

ITEM_COLUMNS = [f.name for f in ITEMS.fields]
USER_COLUMNS = [f.name for f in USERS.fields]
SALE_COLUMNS = [f.name for f in SALES.fields]
OFFER_COLUMNS = [f.name for f in OFFERS.fields]
SETTINGS_COLUMNS = [f.name for f in SETTINGS.fields]
