"""Extract the URL components used to group pages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

URL_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)[^/?#]*(?:/([^/?#]*)/)?"


def extract_host(url: Column | str) -> Column:
    """Return the lowercased host without user info, port or "www." prefix, or null if the URL has no host."""
    return F.nullif(F.regexp_extract(F.lower(url), URL_PATTERN, 1), F.lit(""))


def extract_section(url: Column | str) -> Column:
    """Return the lowercased first directory of the URL path, or an empty string for a top-level page."""
    return F.regexp_extract(F.lower(url), URL_PATTERN, 2)
