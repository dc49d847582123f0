"""Column expressions for match eligibility, rank tiers and change detection."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlake.schemas import MATCH_VALUE_COLUMNS, TEAM_COLUMNS

# The service's codes for the only match type that a sync loads.
ELIGIBLE_CODES = {"lobby_type": 7, "game_mode": 22}

# Valid rank tiers lie in this half-open range. The tens digit is the bracket.
MIN_TIER, MAX_TIER = 10, 90
MIDDLE_TIER = (MIN_TIER + MAX_TIER) // 2
KNOWN_TIER = f"IF(avg_rank_tier >= {MIN_TIER} AND avg_rank_tier < {MAX_TIER}, avg_rank_tier, NULL)"
# Valid tiers scaled to the range -1 to 1, for use as a model feature.
SCALED_TIER = f"({KNOWN_TIER} - {MIDDLE_TIER}) / {MAX_TIER - MIDDLE_TIER}"


def is_eligible(codes: dict[str, int] = ELIGIBLE_CODES) -> Column:
    """Check whether a match is eligible for syncing. False if any code is null."""
    return F.expr(
        " AND ".join(f"{column} <=> {code:d}" for column, code in codes.items())
        or "TRUE"
    )


def known_tier() -> Column:
    """Return `avg_rank_tier` if it is a valid tier, otherwise null."""
    return F.expr(KNOWN_TIER)


def rank_bracket() -> Column:
    """Return the rank bracket (1 to 8), or null if the tier is missing or invalid."""
    return F.floor(known_tier() / 10).cast("int")


def match_values_struct() -> Column:
    """Combine all non-key match columns into a struct, whose fields compare null-safely."""
    return F.struct(*MATCH_VALUE_COLUMNS)


def changed_columns(old: str, new: str) -> Column:
    """Return the field names that differ between two `match_values_struct` values, comma-separated in schema order."""
    name_exprs = ", ".join(
        f"IF({old}.{name} <=> {new}.{name}, NULL, '{name}')"
        for name in MATCH_VALUE_COLUMNS
    )
    return F.expr(f"concat_ws(',', {name_exprs})")


def teams_as_json() -> dict[str, Column]:
    """Return a `withColumns` mapping that serializes both teams as compact JSON, such as [3,null,7], for flat output."""
    return {team: F.to_json(team) for team in TEAM_COLUMNS}
