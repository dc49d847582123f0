"""Import tables exported from another database into a store."""

from matchlake.sources.tables import read_matches_and_heroes
from matchlake.store.match_store import Load, MatchStore


def import_tables(store: MatchStore, export_dir: str) -> Load:
    """Load Parquet exports of matches and heroes with standard key validation. Later syncs resume from this data."""
    matches, heroes = read_matches_and_heroes(store.spark, export_dir)
    load_result = store.append_matches(matches)
    store.replace_heroes(heroes, source="import")
    return load_result
