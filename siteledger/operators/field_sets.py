"""Find which fields tend to change together.

Of all sets of fields that are frequent, only complete ones are reported: those
to which no field can be added that changed every time as well. Each pass takes
the complete sets found so far, adds one more field to each, and sees from all
change sets what always comes with it. So the work depends on the sets that are
reported, not on all their subsets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.session import stored

#: Sets of fields are bits of a 64-bit number.
MOST_FIELDS = 63


def _extended(changes: DataFrame, sets: list[int], width: int) -> dict[int, int]:
    """For each set with one more field: the fields that all change sets with it share, and their number."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks, records = (c.to_numpy() for c in batch.columns)
            found = []
            for own in sets:
                inside = (masks & own) == own
                held, times = masks[inside], records[inside]
                for field in range(width):
                    with_it = (held >> field) & 1 == 1
                    if not own >> field & 1 and with_it.any():
                        found.append((own, field, int(np.bitwise_and.reduce(held[with_it])), int(times[with_it].sum())))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["own", "field", "common", "records"])

    totals = (changes.mapInArrow(count, "own long, field long, common long, records long").groupBy("own", "field")
              .agg(F.bit_and("common").alias("common"), F.sum("records").alias("records")))
    return {r.common: r.records for r in totals.select("common", "records").distinct().collect()}


def field_sets(changes: DataFrame, fields: str, least: float) -> DataFrame:
    """Complete sets of two or more fields that at least a share ``least`` of all change sets contain.

    ``changes`` has the changed fields of one record in each row, as a list.
    Returns ``fields`` in code-point order, ``records`` (how many change sets
    contain them), ``support`` (that number's share of all change sets) and ``confidence`` (its share of
    those that contain the set's most often changed field).
    """
    distinct = stored(changes.select(F.array_sort(F.array_distinct(fields)).alias("fields")).filter(F.size("fields") > 0)
                      .groupBy("fields").agg(F.count("*").alias("records")), "field_sets")
    total = distinct.agg(F.sum("records")).first()[0] or 0
    single = distinct.select(F.explode("fields").alias("field"), "records").groupBy("field").agg(F.sum("records").alias("records"))
    often = {r.field: r.records for r in single.collect() if r.records >= least * total}  # one row for each field
    names = sorted(often)
    if len(names) > MOST_FIELDS:
        raise ValueError(f"more than {MOST_FIELDS} fields change often")
    bits = sum((F.when(F.array_contains("fields", name), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, name in enumerate(names)), F.lit(0).cast("long"))
    masks = stored(distinct.select(bits.alias("mask"), "records").groupBy("mask").agg(F.sum("records").alias("records")), "field_sets")
    known: dict[int, int] = {}
    new = [0]
    while new:
        found = {s: n for s, n in _extended(masks, new, len(names)).items() if n >= least * total}
        new = [s for s in found if s not in known]
        known |= found
    rows = []
    for own, records in known.items():
        members = [name for i, name in enumerate(names) if own >> i & 1]
        if len(members) > 1:
            rows.append((members, records, records / total, records / max(often[m] for m in members)))
    return changes.sparkSession.createDataFrame(rows, "fields array<string>, records long, support double, confidence double")
