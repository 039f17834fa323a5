"""The thirteen forecast jobs and the four monthly series they read.

A series source names its fact table, its label (a label table joined by id,
or a text column of the fact itself) and the measures it sums. A forecast
preset picks one measure of one source, and whether its series are gap-filled,
gated on non-NULL points and extended into the future.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class SeriesSource:
    name: str
    table: str
    measures: tuple[tuple[str, str], ...]  # (output name, fact column)
    dimension: str | None = None           # output column of the label
    label_table: str | None = None         # label table joined by id ...
    label_key: str | None = None           # ... on this fact column
    label_column: str | None = None        # label text column: in the label table, or the fact


SOURCES: dict[str, SeriesSource] = {s.name: s for s in (
    SeriesSource("visit_revenue", "visit_revenue",
                 (("visits", "traffic"), ("bookings", "booking"),
                  ("room_nights", "room_nights"), ("revenue", "revenue"))),
    SeriesSource("source_traffic", "source_traffic",
                 (("visits", "visits"), ("bookings", "booking"), ("revenue", "revenue")),
                 dimension="source", label_table="traffic_source", label_key="source_id",
                 label_column="name"),
    SeriesSource("ref_domain", "top_ref_domain",
                 (("visits", "visits"), ("bookings", "booking"),
                  ("room_nights", "room_nights"), ("revenue", "revenue")),
                 dimension="domain", label_column="domain"),
    SeriesSource("channel_mix", "channel_mix",
                 (("room_nights", "room_nights"), ("revenue", "revenue")),
                 dimension="channel_type", label_table="channel_type",
                 label_key="channel_type_id", label_column="name"),
)}


@dataclass(frozen=True)
class Preset:
    name: str
    source: str
    measure: str
    chart_folder: str
    gap_fill: bool = False
    gate_non_null: bool = False
    horizon: int = 0
    metrics_folder: str | None = None

    @property
    def dimension(self) -> str | None:
        return SOURCES[self.source].dimension


# Chart and metrics folders of the existing outputs.
PRESETS: dict[str, Preset] = {p.name: p for p in (
    Preset("forecast_visit_revenue_visits", "visit_revenue", "visits", "VNR/Visits"),
    Preset("forecast_visit_revenue_bookings", "visit_revenue", "bookings", "VNR/Bookings"),
    Preset("forecast_visit_revenue_room_nights", "visit_revenue", "room_nights",
           "VNR/RoomNights"),
    Preset("forecast_visit_revenue_revenue", "visit_revenue", "revenue", "VNR/Revenue"),
    Preset("forecast_source_traffic_visits", "source_traffic", "visits", "sourceTraffic/Visits"),
    Preset("forecast_source_traffic_bookings", "source_traffic", "bookings",
           "sourceTraffic/Bookings"),
    Preset("forecast_source_traffic_revenue", "source_traffic", "revenue",
           "sourceTraffic/Revenue"),
    Preset("forecast_ref_domain_visits", "ref_domain", "visits", "TRD/Visits"),
    Preset("forecast_ref_domain_bookings", "ref_domain", "bookings", "TRD/Bookings"),
    Preset("forecast_ref_domain_room_nights", "ref_domain", "room_nights", "TRD/RoomNights"),
    Preset("forecast_ref_domain_revenue", "ref_domain", "revenue", "TRD/Revenue"),
    Preset("forecast_channel_mix_room_nights", "channel_mix", "room_nights",
           "channelMix/RoomNights",
           metrics_folder="brandDotCom/prophet/channelMix/room_nights"),
    Preset("forecast_channel_mix_revenue", "channel_mix", "revenue", "channelMix/Revenue",
           gap_fill=True, gate_non_null=True, horizon=1,
           metrics_folder="brandDotCom/prophet/channelMix/revenue"),
)}

PRESET_ORDER: tuple[str, ...] = tuple(PRESETS)
