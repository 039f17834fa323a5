"""The ten audited feeds.

A feed names its fact table, the measures whose month sums must not all be
zero (none: any row makes the month present), the paid-media channel it is
restricted to, whether an ad-product filter applies, and where its report goes.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    name: str
    table: str
    watched: tuple[str, ...] = ()
    media_channel: str | None = None
    source_filtered: bool = False
    report_folder: str = ""
    report_stem: str = ""

    def report_path(self, root: str, custom: bool) -> str:
        """``<root>/<folder>/<lastXmonths|customMonths>/<stem>[_custom]_summary.csv``."""
        window = "customMonths" if custom else "lastXmonths"
        suffix = "_custom_summary.csv" if custom else "_summary.csv"
        return f"{root.rstrip('/')}/{self.report_folder}/{window}/{self.report_stem}{suffix}"


# Report folders and file stems of the existing reports, kept so downstream
# readers find the files where they always were.
FEEDS: dict[str, Feed] = {f.name: f for f in (
    Feed("channel_mix", "channel_mix", (),
         report_folder="brandDotCom/missingData/channelMix", report_stem="missing_channel_mix"),
    Feed("visit_revenue", "visit_revenue", ("traffic", "revenue"),
         report_folder="brandDotCom/missingData/VNR", report_stem="missing_vnr"),
    Feed("source_traffic", "source_traffic", ("visits", "revenue"),
         report_folder="brandDotCom/missingData/sourceTraffic",
         report_stem="missing_source_traffic"),
    Feed("ref_domain", "top_ref_domain", ("visits", "booking", "room_nights", "revenue"),
         report_folder="brandDotCom/missingData/TRD", report_stem="missing_trd"),
    Feed("paid_search", "paid_media", media_channel="PAID SEARCH",
         report_folder="paidMedia/missingData/PaidSearch", report_stem="missing_paid_search"),
    Feed("paid_social", "paid_media", media_channel="PAID SOCIAL",
         report_folder="paidMedia/missingData/PaidSocial", report_stem="missing_paid_social"),
    Feed("display_ads", "paid_media", media_channel="DISPLAY ADS",
         report_folder="paidMedia/missingData/DisplayAds", report_stem="missing_display_ads"),
    Feed("ota", "paid_media", media_channel="OTA", source_filtered=True,
         report_folder="paidMedia/missingData/OTA", report_stem="missing_OTA"),
    Feed("metasearch", "paid_media", media_channel="METASEARCH", source_filtered=True,
         report_folder="paidMedia/missingData/MetaSearch", report_stem="missing_meta_search"),
    Feed("sponsored_listing", "paid_media", media_channel="SPONSORED LISTING",
         source_filtered=True, report_folder="paidMedia/missingData/SponsoredListing",
         report_stem="missing_sponsored_listing"),
)}

FEED_ORDER: tuple[str, ...] = tuple(FEEDS)
