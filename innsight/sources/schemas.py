"""Declared schemas of the hotel-marketing star schema.

Each table lists the columns the jobs rely on, with the Spark type they are read
as. Loading checks that these columns exist, casts them to the declared type
(so integer keys or double money columns from another database still work) and
passes every other column through unchanged.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
STRING = T.StringType()
BOOLEAN = T.BooleanType()
DATE = T.DateType()
MONEY = T.DecimalType(18, 2)
TIMESTAMP = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Column lists: (name, type). Money is decimal(18,2); timestamps carry no zone.
SCHEMAS: dict[str, T.StructType] = {
    "hotel": _struct(("id", LONG), ("code", STRING), ("name", STRING),
                     ("is_active", BOOLEAN), ("updated_at", TIMESTAMP)),
    "channel_type": _struct(("id", LONG), ("name", STRING)),
    "traffic_source": _struct(("id", LONG), ("name", STRING)),
    "media_channel": _struct(("id", LONG), ("name", STRING)),
    "paid_media_source": _struct(("id", LONG), ("normalized_source", STRING)),
    "visit_revenue": _struct(("hotel_id", LONG), ("date", DATE), ("traffic", LONG),
                             ("booking", LONG), ("room_nights", LONG), ("revenue", MONEY),
                             ("loaded_at", TIMESTAMP)),
    "channel_mix": _struct(("hotel_id", LONG), ("channel_type_id", LONG), ("date", DATE),
                           ("room_nights", LONG), ("revenue", MONEY), ("loaded_at", TIMESTAMP)),
    "source_traffic": _struct(("hotel_id", LONG), ("source_id", LONG), ("date", DATE),
                              ("visits", LONG), ("booking", LONG), ("revenue", MONEY),
                              ("loaded_at", TIMESTAMP)),
    "top_ref_domain": _struct(("hotel_id", LONG), ("domain", STRING), ("date", DATE),
                              ("visits", LONG), ("booking", LONG), ("room_nights", LONG),
                              ("revenue", MONEY), ("loaded_at", TIMESTAMP)),
    "paid_media": _struct(("hotel_id", LONG), ("media_id", LONG),
                          ("paid_media_source_id", LONG), ("date", DATE),
                          ("impressions", LONG), ("clicks", LONG), ("spend", MONEY),
                          ("loaded_at", TIMESTAMP)),
}

# Columns a job cannot run without. The rest of the declared columns are cast
# when present and tolerated when absent (e.g. loaded_at from an older export).
REQUIRED: dict[str, tuple[str, ...]] = {
    "hotel": ("id", "code", "is_active"),
    "channel_type": ("id", "name"),
    "traffic_source": ("id", "name"),
    "media_channel": ("id", "name"),
    "paid_media_source": ("id", "normalized_source"),
    "visit_revenue": ("hotel_id", "date", "traffic", "booking", "room_nights", "revenue"),
    "channel_mix": ("hotel_id", "channel_type_id", "date", "room_nights", "revenue"),
    "source_traffic": ("hotel_id", "source_id", "date", "visits", "booking", "revenue"),
    "top_ref_domain": ("hotel_id", "domain", "date", "visits", "booking", "room_nights",
                       "revenue"),
    "paid_media": ("hotel_id", "media_id", "paid_media_source_id", "date"),
}

FACT_TABLES = ("visit_revenue", "channel_mix", "source_traffic", "top_ref_domain", "paid_media")
LABEL_TABLES = ("channel_type", "traffic_source", "media_channel", "paid_media_source")
