"""Small profiles of each site's texts, which can be combined for any group of sites.

A profile holds, for each column, a theta sketch of its distinct values and a
quantile sketch of their lengths. Sketches of several sites merge into that of
the group, so overlaps and medians need no further look at the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2**14 values kept for each column: distinct counts are off by about 1 %.
DISTINCT_BITS = 14
#: Size of the quantile sketches: a median is off by less than half a percent of the rows.
QUANTILE_SIZE = 1000


def site_profiles(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row for each site and column: ``site_id``, ``column_name``, ``values``, ``lengths`` and ``known`` (rows with a value)."""
    cells = rows.select("site_id", F.inline(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in columns))))
    return cells.groupBy("site_id", "column_name").agg(
        # Sketches pass over empty texts, so a character is put before each.
        F.expr(f"theta_sketch_agg(concat('=', value), {DISTINCT_BITS})").alias("values"),
        F.expr(f"kll_sketch_agg_bigint(cast(length(value) as bigint), {QUANTILE_SIZE})").alias("lengths"), F.count("value").alias("known"))


def site_overlap(profiles: DataFrame) -> DataFrame:
    """For each pair of sites and each column, estimates of the distinct values of
    both together, of those that both have, and of the median length."""
    # One row for each site and column.
    one, other = profiles.alias("a"), profiles.alias("b")
    pairs = one.join(other, (F.col("a.column_name") == F.col("b.column_name")) & (F.col("a.site_id") < F.col("b.site_id")))
    both = F.expr(f"theta_sketch_estimate(theta_union(a.values, b.values, {DISTINCT_BITS}))").cast("double")
    shared = F.expr("theta_sketch_estimate(theta_intersection(a.values, b.values))").cast("double")
    merged = "case when b.known = 0 then a.lengths when a.known = 0 then b.lengths else kll_sketch_merge_bigint(a.lengths, b.lengths) end"
    some = F.expr("a.known + b.known > 0")
    return pairs.select(F.col("a.site_id").alias("site_a"), F.col("b.site_id").alias("site_b"), "a.column_name",
                        F.when(some, both).otherwise(0.0).alias("distinct_estimate"),
                        F.when(F.expr("a.known > 0 and b.known > 0"), shared).otherwise(0.0).alias("shared_estimate"),
                        F.when(some, F.expr(f"kll_sketch_get_quantile_bigint({merged}, 0.5)")).cast("int").alias("median_length"))
