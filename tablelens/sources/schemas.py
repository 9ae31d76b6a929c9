"""Declared schemas of the raw tables the jobs read.

All columns are nullable and no key is enforced, as the tables arrive from spreadsheet
feeds and scrapes. Loading under these schemas (``tables.load_declared``) rejects a file
whose columns have other types instead of coercing them.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(18,4)": T.DecimalType(18, 4),
    "decimal(10,2)": T.DecimalType(10, 2),
    "decimal(4,2)": T.DecimalType(4, 2),
}


def _schema(*fields: tuple[str, str]) -> T.StructType:
    return T.StructType([T.StructField(name, _TYPES[kind], True) for name, kind in fields])


ORDER_LINES = _schema(
    ("row_id", "bigint"), ("order_id", "string"), ("order_date", "date"),
    ("ship_mode", "string"), ("customer_id", "string"), ("segment", "string"),
    ("country", "string"), ("state", "string"), ("region", "string"),
    ("product_id", "string"), ("category", "string"), ("sub_category", "string"),
    ("product_name", "string"), ("sales", "decimal(18,4)"), ("quantity", "int"),
    ("discount", "decimal(4,2)"), ("profit", "decimal(18,4)"), ("loaded_at", "timestamp_ntz"),
)

ORDER_RETURNS = _schema(("returned", "string"), ("order_id", "string"))

APP_DATA = _schema(
    ("id", "bigint"), ("app_id", "bigint"), ("title", "string"), ("developer", "string"),
    ("price", "decimal(10,2)"), ("country_code", "string"), ("has_in_app_purchases", "int"),
    ("user_rating_value", "double"), ("user_rating_count", "bigint"),
)

APP_PRIVACY_LABELS = _schema(
    ("app_table_id", "bigint"), ("privacy_type_track", "int"), ("privacy_type_linked", "int"),
    ("privacy_type_not_linked", "int"),
)

APP_GENRE = _schema(("app_table_id", "bigint"), ("genre_code", "string"))

APP_POLICY = _schema(("app_table_id", "bigint"), ("privacy_policy_url", "string"))

ANNUAL_DEATHS = _schema(
    ("entity", "string"), ("code", "string"), ("year", "int"), ("acute_hepatitis", "bigint"),
    ("cirrhosis", "bigint"), ("cardiovascular", "bigint"), ("lower_respiratory", "bigint"),
    ("chronic_respiratory", "bigint"), ("digestive", "bigint"), ("diarrheal", "bigint"),
    ("chronic_kidney", "bigint"),
)

WORLD_POPULATION = _schema(
    ("entity", "string"), ("code", "string"), ("year", "int"), ("population", "bigint")
)

COUNTRY_CONTINENTS = _schema(
    ("continent_name", "string"), ("continent_code", "string"), ("country_name", "string"),
    ("country_code", "string"), ("country_number", "int"),
)

MEDICAL_DOCTORS = _schema(
    ("loc_code", "string"), ("location", "string"), ("period", "int"), ("indicator", "string"),
    ("fact_value", "double"),
)

ORDER_SHIPMENTS = _schema(("order_id", "string"), ("ship_date", "date"))

APP_RATINGS = _schema(
    ("app_table_id", "bigint"), ("scraped_on", "date"), ("user_rating_value", "double"),
    ("user_rating_count", "bigint"),
)

SCHEMAS: dict[str, T.StructType] = {
    "order_lines": ORDER_LINES,
    "order_returns": ORDER_RETURNS,
    "order_shipments": ORDER_SHIPMENTS,
    "app_data": APP_DATA,
    "app_privacy_labels": APP_PRIVACY_LABELS,
    "app_genre": APP_GENRE,
    "app_policy": APP_POLICY,
    "app_ratings": APP_RATINGS,
    "annual_deaths": ANNUAL_DEATHS,
    "world_population": WORLD_POPULATION,
    "country_continents": COUNTRY_CONTINENTS,
    "medical_doctors": MEDICAL_DOCTORS,
}

# Join key of each app table: app_data is keyed by its table id, the others refer to it.
APP_KEYS: dict[str, str] = {
    "app_data": "id",
    "app_privacy_labels": "app_table_id",
    "app_genre": "app_table_id",
    "app_policy": "app_table_id",
}
