"""The nine landed feeds and the rules that turn each into a typed current-state table.

A ``Feed`` holds everything one feed needs: its raw columns in file order, the
file encoding and name pattern, how each typed column is cleaned, which rows
are valid, which row wins when a key repeats inside one batch, and which
columns a merge may change.  All nine loads share one implementation driven
by these settings.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratum.functions import columns as C

LOADED_AT = "_loaded_at"
SOURCE_FILE = "_source_file"
LINEAGE = (LOADED_AT, SOURCE_FILE)


@dataclass(frozen=True)
class Feed:
    """Settings of one landed feed and its current-state table."""

    name: str
    raw_columns: tuple[str, ...]
    encoding: str
    raw_cluster: tuple[str, ...]
    # Typed column name -> expression over raw columns, in output order (keys first).
    rules: Callable[[], dict[str, Column]]
    keys: tuple[str, ...]
    # Typed columns that must be non-NULL (keys are always required).
    required: tuple[str, ...] = ()
    # Extra validity checks on typed columns: (reason-free) boolean expressions.
    extra_checks: Callable[[], list[Column]] = lambda: []
    # Ordering that picks one row per key and batch, best first: (expression over raw
    # columns, descending?) pairs; NULL always ranks last.
    rank: Callable[[], list[tuple[Column, bool]]] = lambda: []
    frozen: tuple[str, ...] = ()
    silver_cluster: tuple[str, ...] = ()
    bridge: bool = False

    @property
    def table(self) -> str:
        return f"raw_{self.name}"

    @cached_property
    def typed_columns(self) -> list[str]:
        return list(self.rules().keys())

    @cached_property
    def tracked(self) -> list[str]:
        """Columns a merge compares and updates: everything but keys and frozen columns."""
        return [c for c in self.typed_columns if c not in self.keys and c not in self.frozen]

    def file_pattern(self) -> str:
        """Anchored default pattern: ``<feed>.csv`` or ``<feed>_<digit...>.csv`` in any folder."""
        return rf"^(.*/)?{self.name}(_[0-9][^/]*)?\.csv$"


def _r(name: str) -> Column:
    return F.col(name)


def _int(name: str) -> Column:
    return C.try_integer(_r(name))


def _int_or_missing(name: str, sentinel: int = -1) -> Column:
    return C.null_if_number(C.try_integer(_r(name)), sentinel)


def _dbl(name: str) -> Column:
    return C.try_double(_r(name))


def _dbl_or_missing(name: str) -> Column:
    return C.null_if_number(C.try_double(_r(name)), -1.0)


def _trim(name: str) -> Column:
    return C.trim_text(_r(name))


def _blank(name: str) -> Column:
    return C.blank_to_null(_r(name))


# ---------------------------------------------------------------- categories
CATEGORIES = Feed(
    name="categories",
    raw_columns=("category_id", "category_name", "shortname", "sort_name"),
    encoding="UTF-8",
    raw_cluster=("category_id",),
    rules=lambda: {
        "category_id": _int("category_id"),
        "category_name": _trim("category_name"),
        "short_name": _trim("shortname"),
        "sort_name": _trim("sort_name"),
    },
    keys=("category_id",),
    required=("category_name",),
    rank=lambda: [(C.trim_text("category_name"), False)],
    silver_cluster=("category_id",),
)

# ---------------------------------------------------------------- cities
CITIES = Feed(
    name="cities",
    raw_columns=(
        "city", "city_id", "country", "distance", "latitude", "localized_country_name",
        "longitude", "member_count", "ranking", "state", "zip",
    ),
    encoding="UTF-8",
    raw_cluster=("city_id",),
    rules=lambda: {
        "city_id": _int("city_id"),
        "city_name": _trim("city"),
        "state_code": _blank("state"),
        "country_code": C.upper_code("country"),
        "country_name": _trim("localized_country_name"),
        "latitude": _dbl("latitude"),
        "longitude": _dbl("longitude"),
        "zip_code": _blank("zip"),
        "total_members": _int_or_missing("member_count"),
        "popularity_ranking": _int_or_missing("ranking"),
    },
    keys=("city_id",),
    required=("city_name", "country_code"),
    rank=lambda: [(F.coalesce(_int("member_count"), F.lit(0)), True)],
    frozen=("country_code", "country_name", "latitude", "longitude"),
    silver_cluster=("city_id", "country_code"),
)

# ---------------------------------------------------------------- topics
TOPICS = Feed(
    name="topics",
    raw_columns=("topic_id", "description", "link", "members", "topic_name", "urlkey", "main_topic_id"),
    encoding="ISO-8859-1",
    raw_cluster=("topic_id",),
    rules=lambda: {
        "topic_id": _int("topic_id"),
        "topic_name": _trim("topic_name"),
        "url_key": _trim("urlkey"),
        "description": _blank("description"),
        "topic_url": _blank("link"),
        "total_members": _int_or_missing("members"),
        "parent_topic_id": _int_or_missing("main_topic_id"),
    },
    keys=("topic_id",),
    required=("topic_name",),
    rank=lambda: [(F.coalesce(_int("members"), F.lit(0)), True)],
    frozen=("url_key",),
    silver_cluster=("topic_id",),
)

# ---------------------------------------------------------------- venues
VENUES = Feed(
    name="venues",
    raw_columns=(
        "venue_id", "address_1", "city", "country", "distance", "lat", "localized_country_name",
        "lon", "venue_name", "rating", "rating_count", "state", "zip", "normalised_rating",
    ),
    encoding="UTF-8",
    raw_cluster=("venue_id", "city"),
    rules=lambda: {
        "venue_id": _int("venue_id"),
        "venue_name": _trim("venue_name"),
        "address": _blank("address_1"),
        "city": _trim("city"),
        "state_code": _blank("state"),
        "country_code": C.upper_code("country"),
        "country_name": _trim("localized_country_name"),
        "zip_code": _blank("zip"),
        "latitude": _dbl("lat"),
        "longitude": _dbl("lon"),
        "rating": _dbl_or_missing("rating"),
        "rating_count": _int_or_missing("rating_count"),
        "normalised_rating": _dbl_or_missing("normalised_rating"),
    },
    keys=("venue_id",),
    required=("venue_name",),
    rank=lambda: [(F.coalesce(_dbl("rating"), F.lit(0.0)), True)],
    silver_cluster=("venue_id", "city"),
)

# ---------------------------------------------------------------- groups
GROUPS = Feed(
    name="groups",
    raw_columns=(
        "group_id", "category_id", "category_name", "category_shortname", "city_id", "city", "country",
        "created", "description", "group_photo_base_url", "group_photo_highres_link", "group_photo_id",
        "group_photo_link", "group_photo_thumb_link", "group_photo_type", "join_mode", "lat", "link",
        "lon", "members", "group_name", "organizer_member_id", "organizer_name",
        "organizer_photo_base_url", "organizer_photo_highres", "organizer_photo_id",
        "organizer_photo_link", "organizer_photo_thumb", "organizer_photo_type", "rating", "state",
        "timezone", "urlname", "utc_offset", "visibility", "who",
    ),
    encoding="UTF-8",
    raw_cluster=("group_id", "city_id"),
    rules=lambda: {
        "group_id": _int("group_id"),
        "group_name": _trim("group_name"),
        "description": _blank("description"),
        "city_id": _int_or_missing("city_id"),
        "city": _trim("city"),
        "state_code": _blank("state"),
        "country_code": C.upper_code("country"),
        "category_id": _int_or_missing("category_id"),
        "category_name": _trim("category_name"),
        "join_mode": C.lower_enum("join_mode"),
        "visibility": C.lower_enum("visibility"),
        "latitude": _dbl("lat"),
        "longitude": _dbl("lon"),
        "member_count": _int_or_missing("members"),
        "rating": _dbl_or_missing("rating"),
        "timezone": _blank("timezone"),
        "utc_offset_seconds": _int_or_missing("utc_offset", -99999),
        "url_name": _trim("urlname"),
        "group_url": _trim("link"),
        "organizer_id": _int_or_missing("organizer_member_id"),
        "organizer_name": _blank("organizer_name"),
        "who": _blank("who"),
        "created_at": C.iso_timestamp("created"),
    },
    keys=("group_id",),
    required=("group_name",),
    rank=lambda: [(C.iso_timestamp("created"), True)],
    frozen=("created_at",),
    silver_cluster=("city_id", "category_id"),
)

# ---------------------------------------------------------------- events
EVENTS = Feed(
    name="events",
    raw_columns=(
        "event_id", "created", "description", "duration", "event_url", "fee_accepts", "fee_amount",
        "fee_currency", "fee_description", "fee_label", "fee_required", "group_created", "group_lat",
        "group_lon", "group_id", "group_join_mode", "group_name", "group_urlname", "group_who",
        "headcount", "how_to_find_us", "maybe_rsvp_count", "event_name", "photo_url", "rating_average",
        "rating_count", "rsvp_limit", "event_status", "event_time", "updated", "utc_offset",
        "venue_address_1", "venue_address_2", "venue_city", "venue_country", "venue_id", "venue_lat",
        "venue_localized_country", "venue_lon", "venue_name", "venue_phone", "venue_repinned",
        "venue_state", "venue_zip", "visibility", "waitlist_count", "why", "yes_rsvp_count",
    ),
    encoding="UTF-8",
    raw_cluster=("group_id", "venue_id"),
    rules=lambda: {
        "event_id": _trim("event_id"),
        "event_name": _trim("event_name"),
        "description": _blank("description"),
        "group_id": _int("group_id"),
        "group_name": _trim("group_name"),
        "venue_id": _int_or_missing("venue_id"),
        "venue_name": _blank("venue_name"),
        "venue_city": _blank("venue_city"),
        "venue_country_code": F.upper(C.blank_to_null("venue_country")),
        "venue_latitude": _dbl_or_missing("venue_lat"),
        "venue_longitude": _dbl_or_missing("venue_lon"),
        "event_status": C.lower_enum("event_status"),
        "visibility": C.lower_enum("visibility"),
        "has_fee": C.flag_equals("fee_required", 1),
        "fee_amount": _dbl_or_missing("fee_amount"),
        "fee_currency": C.null_if_text("fee_currency", "not_found"),
        "yes_rsvp_count": _int_or_missing("yes_rsvp_count"),
        "maybe_rsvp_count": _int_or_missing("maybe_rsvp_count"),
        "waitlist_count": _int_or_missing("waitlist_count"),
        "rsvp_limit": _int_or_missing("rsvp_limit"),
        "headcount": _int_or_missing("headcount"),
        "rating_average": _dbl_or_missing("rating_average"),
        "rating_count": _int_or_missing("rating_count"),
        "event_url": _blank("event_url"),
        "how_to_find_us": C.null_if_text("how_to_find_us", "not_found"),
        "duration_minutes": C.duration_minutes("duration", 60),
        "utc_offset_seconds": _int_or_missing("utc_offset", -99999),
        "event_at": C.iso_timestamp("event_time"),
        "created_at": C.iso_timestamp("created"),
    },
    keys=("event_id",),
    required=("event_name", "group_id"),
    rank=lambda: [(F.coalesce(_int("yes_rsvp_count"), F.lit(0)), True)],
    frozen=("group_id", "group_name", "visibility", "duration_minutes", "utc_offset_seconds", "created_at"),
    silver_cluster=("group_id", "event_at"),
)

# ---------------------------------------------------------------- members
MEMBERS = Feed(
    name="members",
    raw_columns=(
        "member_id", "bio", "city", "country", "hometown", "joined", "lat", "link", "lon",
        "member_name", "state", "member_status", "visited", "group_id",
    ),
    encoding="ISO-8859-1",
    raw_cluster=("member_id", "group_id"),
    rules=lambda: {
        "member_id": _int("member_id"),
        "group_id": _int("group_id"),
        "member_name": _trim("member_name"),
        "bio": C.null_if_text("bio", "", "not_found"),
        "city": _trim("city"),
        "state_code": _blank("state"),
        "country_code": C.upper_code("country"),
        "hometown": C.null_if_text("hometown", "", "not_found"),
        "profile_url": _blank("link"),
        "latitude": C.rescale("lat", 1e8),
        "longitude": C.rescale("lon", 1e8),
        "member_status": C.lower_enum("member_status"),
        "joined_at": C.dayfirst_timestamp("joined"),
        "last_visited_at": C.dayfirst_timestamp("visited"),
    },
    keys=("member_id", "group_id"),
    required=("member_name",),
    extra_checks=lambda: [F.col("member_name") != F.lit("not_found")],
    rank=lambda: [(C.dayfirst_timestamp("visited"), True)],
    frozen=("joined_at",),
    silver_cluster=("member_id", "group_id"),
)

# ---------------------------------------------------------------- bridges
GROUPS_TOPICS = Feed(
    name="groups_topics",
    raw_columns=("topic_id", "topic_key", "topic_name", "group_id"),
    encoding="UTF-8",
    raw_cluster=("group_id", "topic_id"),
    rules=lambda: {
        "group_id": _int("group_id"),
        "topic_id": _int("topic_id"),
        "topic_name": _trim("topic_name"),
        "url_key": _trim("topic_key"),
    },
    keys=("group_id", "topic_id"),
    rank=lambda: [(C.trim_text("topic_name"), False), (C.trim_text("topic_key"), False)],
    silver_cluster=("group_id", "topic_id"),
    bridge=True,
)

MEMBERS_TOPICS = Feed(
    name="members_topics",
    raw_columns=("topic_id", "topic_key", "topic_name", "member_id"),
    encoding="UTF-8",
    raw_cluster=("member_id", "topic_id"),
    rules=lambda: {
        "member_id": _int("member_id"),
        "topic_id": _int("topic_id"),
        "topic_name": _trim("topic_name"),
        "url_key": _trim("topic_key"),
    },
    keys=("member_id", "topic_id"),
    rank=lambda: [(C.trim_text("topic_name"), False), (C.trim_text("topic_key"), False)],
    silver_cluster=("member_id", "topic_id"),
    bridge=True,
)

FEEDS: dict[str, Feed] = {
    f.name: f
    for f in (CATEGORIES, CITIES, TOPICS, VENUES, GROUPS, EVENTS, MEMBERS, GROUPS_TOPICS, MEMBERS_TOPICS)
}


def feed(name: str) -> Feed:
    """Look a feed up by name, with or without the ``raw_`` prefix."""
    return FEEDS[name.removeprefix("raw_")]
