"""The feed specification: payload layout, column limits, ladder and colours."""

from __future__ import annotations

from dataclasses import dataclass, field

# Child collections of an entity element: output kind -> payload array key.
CHILD_KINDS = {"power": "starPowers", "gadget": "gadgets"}

# Longest accepted entity or child name, in Unicode code points.
NAME_LIMIT = 100

# The tier ladder, lowest first; a tier's rank is its 1-based position.
TIER_LADDER = (
    "Common",
    "Rare",
    "Super Rare",
    "Epic",
    "Mythic",
    "Legendary",
    "Ultra Legendary",
)

# Chart colour of each tier, matched exactly; anything else gets the fallback.
TIER_COLORS = {
    "Common": "#A0A0A0",
    "Rare": "#00CC44",
    "Super Rare": "#0080FF",
    "Epic": "#800080",
    "Mythic": "#FF00FF",
    "Legendary": "#FFD700",
    "Ultra Legendary": "#FF4500",
}
FALLBACK_COLOR = "#808080"

# Label given to the group of NULL dimension values.
NULL_LABEL = "Unknown"

CHILD_DDL = "struct<id: bigint, name: string, description: string>"

ELEMENT_DDL = (
    "struct<id: bigint, name: string, rarity: struct<name: string>, "
    "class: struct<name: string>, "
    f"starPowers: array<{CHILD_DDL}>, gadgets: array<{CHILD_DDL}>>"
)

# Only the fields the engine reads; everything else in a page is ignored.
PAGE_DDL = f"struct<list: array<{ELEMENT_DDL}>>"

# Narrower page schemas for jobs that read fewer fields: no values are built
# for the rest (long child descriptions in particular).
ENTITY_RULES_DDL = "struct<list: array<struct<id: bigint, name: string>>>"
_CHILD_REF = "array<struct<id: bigint, name: string>>"
RULES_DDL = (
    "struct<list: array<struct<id: bigint, name: string, "
    f"starPowers: {_CHILD_REF}, gadgets: {_CHILD_REF}>>>"
)
VERSION_DDL = (
    "struct<list: array<struct<id: bigint, name: string, "
    "rarity: struct<name: string>, class: struct<name: string>>>>"
)
CHILD_REF_DDL = (
    f"struct<list: array<struct<id: bigint, starPowers: {_CHILD_REF}, gadgets: {_CHILD_REF}>>>"
)

SNAPSHOT_DDL = (
    "snapshot_id bigint, part_no int, source string, "
    "extracted_at timestamp_ntz, payload string, created_at timestamp_ntz"
)
LANDING_DDL = (
    "fetch_id bigint, round_id bigint, source string, uri string, page_no int, "
    "attempt int, requested_at timestamp_ntz, http_status int, "
    "content_type string, body string"
)
ENTITY_DDL = (
    "id bigint, name string, tier string, category string, "
    "created_at timestamp_ntz, updated_at timestamp_ntz"
)
CHILD_TABLE_DDL = (
    "id bigint, entity_id bigint, name string, description string, "
    "created_at timestamp_ntz, updated_at timestamp_ntz"
)
RETIREMENT_DDL = (
    "retirement_id bigint, entity_id bigint, requested_at timestamp_ntz, reason string"
)


@dataclass(frozen=True)
class FeedSpec:
    """Parameters that make the operators work on a particular feed."""

    ladder: tuple[str, ...] = TIER_LADDER
    colors: dict[str, str] = field(default_factory=lambda: dict(TIER_COLORS))
    fallback_color: str = FALLBACK_COLOR
    name_limit: int = NAME_LIMIT
    null_label: str = NULL_LABEL
    child_kinds: dict[str, str] = field(default_factory=lambda: dict(CHILD_KINDS))


DEFAULT_SPEC = FeedSpec()
