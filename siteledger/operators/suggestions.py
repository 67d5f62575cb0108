"""Suggest dictionary entries for names that find none, by edit distance.

Names and entries are never compared all with all. An entry is cut into one
piece more than edits are allowed. If a name is within that distance, one piece
of the entry is still in it as it was, moved by no more places than there are
edits. So only names and entries that share such a piece are compared.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Joins the parts of a name for the search of shared pieces. No typed name has it.
SEPARATOR = "\x1f"


@F.pandas_udf(StringType())
def folded(names: pd.Series) -> pd.Series:
    """Text in lower case, without accents."""
    def fold(text: str | None) -> str | None:
        return text and "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn").lower()

    return names.map(fold)


def _pieces(text: str, distance: int) -> Column:
    """An entry's pieces, each with the entry's length and the piece's number."""
    n = distance + 1
    return F.expr(f"""transform(sequence(0, {distance}), i -> named_struct('length', length({text}), 'piece', i, 'content',
        substring({text}, cast(floor(i * length({text}) / {n}) as int) + 1,
                  cast(floor((i + 1) * length({text}) / {n}) - floor(i * length({text}) / {n}) as int))))""")


def _possible_pieces(text: str, distance: int) -> Column:
    """The pieces that entries of similar length would have if they shared them with a name."""
    n = distance + 1
    return F.expr(f"""array_distinct(flatten(flatten(
        transform(sequence(greatest(length({text}) - {distance}, 0), length({text}) + {distance}), l ->
            transform(sequence(0, {distance}), i ->
                transform(filter(sequence(cast(floor(i * l / {n}) as int) - {distance}, cast(floor(i * l / {n}) as int) + {distance}),
                                 s -> s >= 0 and s + floor((i + 1) * l / {n}) - floor(i * l / {n}) <= length({text})), s ->
                    named_struct('length', l, 'piece', i, 'content',
                                 substring({text}, s + 1, cast(floor((i + 1) * l / {n}) - floor(i * l / {n}) as int)))))))))""")


def nearest_entries(names: DataFrame, entries: DataFrame, distance: int = 2) -> DataFrame:
    """The nearest entries for each name, if they are within a distance.

    Both tables have ``value1`` and ``value2`` (null for names of one part).
    The distance is the least number of characters to insert, delete or
    replace, added up over both parts, ignoring case and accents. Returns each
    distinct name with ``suggestion1``, ``suggestion2`` and ``distance``, one row for each
    entry at its least distance; names without one are left out.
    """
    def prepared(frame: DataFrame) -> DataFrame:
        parts = frame.select("value1", "value2").distinct()
        parts = parts.withColumn("part1", folded("value1")).withColumn("part2", folded("value2"))
        return parts.withColumn("whole", F.concat_ws(SEPARATOR, "part1", "part2"))

    mine = prepared(names).withColumn("shared", F.explode(_possible_pieces("whole", distance)))
    theirs = prepared(entries).select(F.col("value1").alias("suggestion1"), F.col("value2").alias("suggestion2"), F.col("part1").alias("entry1"),
                                      F.col("part2").alias("entry2"), F.explode(_pieces("whole", distance)).alias("shared"))
    apart = F.levenshtein("part1", "entry1") + F.coalesce(F.levenshtein("part2", "entry2"), F.lit(0))
    close = (mine.join(theirs, "shared").filter(F.col("part2").isNull() == F.col("entry2").isNull())
             .select("value1", "value2", "suggestion1", "suggestion2", apart.alias("distance")).filter(F.col("distance") <= distance).distinct())
    least = close.groupBy(F.col("value1").alias("v1"), F.col("value2").alias("v2")).agg(F.min("distance").alias("least"))
    return (close.join(least, F.col("value1").eqNullSafe(F.col("v1")) & F.col("value2").eqNullSafe(F.col("v2")) & (F.col("distance") == F.col("least")))
            .drop("v1", "v2", "least"))


def suggest_names(unmatched: DataFrame, attributes: DataFrame, workshops: DataFrame, distance: int = 2) -> DataFrame:
    """Each unmatched name (``lookup``, ``site_id``, ``value1``, ``value2``) with
    the nearest entries of its dictionary; nulls where none is near enough."""
    none = F.lit(None).cast("string")
    entries = {"attribute": attributes.select(F.col("name").alias("value1"), none.alias("value2")),
               "workshop": workshops.select(F.col("base_name").alias("value1"), F.col("workshop_name").alias("value2"))}
    rows = None
    for lookup, known in entries.items():
        own = unmatched.filter(F.col("lookup") == lookup).select("lookup", "site_id", "value1", "value2")
        near = nearest_entries(own, known, distance).withColumnsRenamed({"value1": "v1", "value2": "v2"})
        own = own.join(near, F.col("value1").eqNullSafe(F.col("v1")) & F.col("value2").eqNullSafe(F.col("v2")), "left").drop("v1", "v2")
        rows = own if rows is None else rows.unionByName(own)
    return rows
