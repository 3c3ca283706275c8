"""Text tokenization and URL parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    octet_length,
    rtrim,
    split,
    substring_index,
    when,
)


def words(text: Column | str) -> Column:
    """Split ``text`` on single spaces into a non-null array of tokens.

    Leading and interior empty tokens are kept; trailing ones are dropped. An empty string yields one empty
    token, while null or space-only text yields none. Tabs, line breaks, punctuation and case are preserved.
    """
    trimmed = rtrim(text)
    has_words = (octet_length(text) == 0) | (trimmed != "")
    return when(has_words, split(trimmed, " ")).otherwise(array().cast("array<string>"))


def site_of(url: Column | str) -> Column:
    """Extract the site (everything before the first slash) from a URL that has no scheme."""
    return substring_index(url, "/", 1)
