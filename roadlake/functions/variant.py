"""Parse JSON text to VARIANT once per row.

Filters on values derived from a parsed document would otherwise be pushed
below the projection that parses it, with the parse copied into every
reference of the condition. A one-element ``explode`` is a generator that a
filter on its output cannot pass, so the document is parsed exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_parsed(df: DataFrame, text: Column, out: str = "_doc") -> DataFrame:
    """Add ``out`` = try_parse_json(text), computed once per row (null when not JSON)."""
    return df.select("*", F.explode_outer(F.array(F.try_parse_json(text))).alias(out))
