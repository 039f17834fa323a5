"""Small made-up tables for hand-built cases."""

from datetime import date, datetime

from innsight.sources.tables import Tables

LOADED = datetime(2024, 8, 1)

SCHEMAS = {
    "hotel": "id bigint, code string, name string, is_active boolean, updated_at timestamp_ntz",
    "channel_type": "id bigint, name string",
    "traffic_source": "id bigint, name string",
    "media_channel": "id bigint, name string",
    "paid_media_source": "id bigint, normalized_source string",
    "visit_revenue": "hotel_id bigint, date date, traffic bigint, booking bigint, "
                     "room_nights bigint, revenue decimal(18,2), loaded_at timestamp_ntz",
    "channel_mix": "hotel_id bigint, channel_type_id bigint, date date, room_nights bigint, "
                   "revenue decimal(18,2), loaded_at timestamp_ntz",
    "source_traffic": "hotel_id bigint, source_id bigint, date date, visits bigint, "
                      "booking bigint, revenue decimal(18,2), loaded_at timestamp_ntz",
    "top_ref_domain": "hotel_id bigint, domain string, date date, visits bigint, booking bigint, "
                      "room_nights bigint, revenue decimal(18,2), loaded_at timestamp_ntz",
    "paid_media": "hotel_id bigint, media_id bigint, paid_media_source_id bigint, date date, "
                  "impressions bigint, clicks bigint, spend decimal(18,2), loaded_at timestamp_ntz",
}


def tables(spark, **rows) -> Tables:
    """Tables from row lists; tables not given are empty."""
    frames = {name: spark.createDataFrame(rows.get(name, []), schema)
              for name, schema in SCHEMAS.items()}
    return Tables.frames(spark, frames)


def hotel(id_, code, active=True, name=None):
    return (id_, code, name or f"Hotel {id_}", active, LOADED)


def d(text: str) -> date:
    return date.fromisoformat(text)
