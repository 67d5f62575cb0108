"""Record keys and cell comparison for snapshot diffs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The record key of a calculation ledger row and the text that stands for a
# missing key part.
LEDGER_KEY = ("base_name", "aggregation_name", "tag_id")
UNKNOWN = "未知"

# Columns that identify a snapshot rather than describe a record.
SNAPSHOT_COLUMNS = ("snapshot_name", "exported_at")


def fill_keys(df: DataFrame, keys: Sequence[str] = LEDGER_KEY, sentinel: str = UNKNOWN) -> DataFrame:
    """Replace NULL key parts with ``sentinel``; other values are unchanged.

    A NULL part and a literal sentinel become the same key. Fails when a key
    column is missing.
    """
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns missing: {missing}")
    filled = {k: F.coalesce(F.col(f"`{k}`").cast("string"), F.lit(sentinel)) for k in keys}
    return df.select(*[filled[c].alias(c) if c in filled else F.col(f"`{c}`") for c in df.columns])


def cell_changed(old: Column, new: Column) -> Column:
    """True unless both cells are NULL or their texts are exactly equal."""
    return ~old.cast("string").eqNullSafe(new.cast("string"))


def collapsed(col: str) -> Column:
    """Aggregate: the column's distinct values within a group as one text.

    One distinct value (NULL included) gives that value; several give a JSON
    array sorted by code point with NULL first, such as ``[null,"a","b"]``.
    """
    c = "CAST(`" + col.replace("`", "``") + "` AS STRING)"
    values = f"array_sort(collect_set({c}))"
    has_null = f"max(CAST({c} IS NULL AS INT))"
    listed = f"CASE WHEN {has_null} = 1 THEN concat(array(CAST(NULL AS STRING)), {values}) ELSE {values} END"
    return F.expr(f"CASE WHEN size({values}) + {has_null} <= 1 THEN try_element_at({values}, 1) "
                  f"ELSE to_json({listed}) END")


def content_digest(columns: Sequence[str]) -> Column:
    """A 128-bit digest of the columns' texts that keeps nulls and the ends of texts apart."""
    texts = [F.col("`" + c.replace("`", "``") + "`").cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.length(t), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.md5(F.concat(F.lit(""), *parts).cast("binary")))
