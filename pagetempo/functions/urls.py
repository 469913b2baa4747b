"""Column expressions for parsing and normalizing page URLs."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    regexp_extract,
    split,
    substring_index,
    translate,
    when,
)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null. `nullif` would add a projection that prevents nested schema pruning."""
    return when(text != "", text)


def strip_query_string(url: Column) -> Column:
    """Return the part of the URL before the first `?`, or null if that part is empty."""
    return null_if_empty(substring_index(url, "?", 1))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, since host names are case-insensitive only for ASCII."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Return the lowercased text between the first `://` and the next `/` or `#`, or null if there is no `://`."""
    return when(url.contains("://"), ascii_lower(regexp_extract(url, "://([^/#]*)", 1)))


def is_http_url(url: Column) -> Column:
    return url.startswith("http://") | url.startswith("https://")


def path_segments(url: Column) -> Column:
    """Return the non-empty path segments after the host, excluding the fragment."""
    return array_remove(split(regexp_extract(url, "://[^/#]*([^#]*)", 1), "/"), "")
