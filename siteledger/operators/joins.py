"""Site-scoped lookups: left joins that survive skew, and collated name lookups.

Every lookup keeps each left row once when nothing matches and multiplies it
when several right rows match, like a SQL left outer join.

Two kinds of skew matter in site data:

* NULL keys (points without equipment, links without a point). They never
  match, yet a plain shuffle sends all of them to one partition. They are
  given a salt taken from the row's hash, so they spread over many tasks.
* Hot keys (a site-wide rule linked to a large share of all points). Keys
  with more than ``hot_key_rows`` left rows are found by an aggregation
  (partial counts are combined map-side); their left rows are split over
  ``ceil(rows / hot_key_rows)`` salts and only their right rows are copied
  once per salt. The number of hot keys is at most
  ``left rows / hot_key_rows``, which bounds the broadcast list of them.

Salts come from a hash of the row, never from a random number, so a task that
is re-run after a lost executor sends every row to the same place again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key with more left rows than this is split; about one task's worth of rows.
DEFAULT_HOT_KEY_ROWS = 1_000_000
# Salts that NULL-key rows are spread over. NULL keys never match, so their
# salts need no right-side copies and can be as many as there are tasks.
NULL_SALTS = 1 << 20
# Largest row count of a side that is broadcast after an explicit check.
DEFAULT_BROADCAST_ROWS = 1_000_000

_SALT = "_salt"
_SALTS = "_salts"


def hot_key_rows(spark) -> int:
    """The hot-key threshold, settable as ``siteledger.hotKeyRows``."""
    return int(spark.conf.get("siteledger.hotKeyRows", str(DEFAULT_HOT_KEY_ROWS)))


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger side is returned
    unchanged and joined by a shuffle (or by a broadcast that adaptive
    execution chooses from its measured size).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def _eq(left: Column, right: Column, null_safe: bool) -> Column:
    return left.eqNullSafe(right) if null_safe else left == right


def hot_keys(df: DataFrame, keys: Sequence[str], threshold: int,
             null_safe: bool = False) -> DataFrame:
    """Keys of ``df`` with more than ``threshold`` rows, with their salt count.

    Columns: ``_hot0 .. _hotN`` (the key) and ``_salts``.
    """
    counts = df.groupBy(*[F.col(k).alias(f"_hot{i}") for i, k in enumerate(keys)]).count()
    if not null_safe:
        for i in range(len(keys)):
            counts = counts.where(F.col(f"_hot{i}").isNotNull())
    return (counts.where(F.col("count") > threshold)
            .select(*[f"_hot{i}" for i in range(len(keys))],
                    F.ceil(F.col("count") / threshold).cast("int").alias(_SALTS)))


def spread_left_join(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]], *,
                     hot: DataFrame | None = None, threshold: int | None = None,
                     spread_by: Sequence[str] | None = None, null_safe: bool = False) -> DataFrame:
    """Left outer equi-join of ``left`` to ``right`` on ``pairs`` of columns.

    Column names must be distinct across the two sides. ``hot`` is a result of
    :func:`hot_keys` over the left keys (computed here when omitted);
    ``spread_by`` names the left columns whose hash gives a row its salt (all of
    them when omitted). With ``null_safe`` NULL keys match each other and count
    as ordinary keys.
    """
    lkeys = [l for l, _ in pairs]
    rkeys = [r for _, r in pairs]
    if hot is None:
        hot = hot_keys(left, lkeys, threshold or hot_key_rows(left.sparkSession), null_safe)
    # At most (left rows / threshold) keys: small by construction.
    hot = F.broadcast(hot)
    rh = F.xxhash64(*[F.col(f"`{c}`") for c in spread_by or left.columns])

    def hot_match(df: DataFrame, cols: Sequence[str]) -> DataFrame:
        cond = None
        for i, c in enumerate(cols):
            term = _eq(df[c], hot[f"_hot{i}"], null_safe)
            cond = term if cond is None else cond & term
        return df.join(hot, cond, "left").drop(*[f"_hot{i}" for i in range(len(cols))])

    any_null = None
    for k in lkeys:
        term = F.col(k).isNull()
        any_null = term if any_null is None else any_null | term
    salt = F.when(F.col(_SALTS).isNotNull(), F.pmod(rh, F.col(_SALTS)))
    if not null_safe:
        salt = salt.when(any_null, F.pmod(rh, F.lit(NULL_SALTS)))
    lsalted = (hot_match(left, lkeys)
               .withColumn(_SALT, salt.otherwise(F.lit(0)).cast("int"))
               .drop(_SALTS))
    rsalted = (hot_match(right, rkeys)
               .withColumn(_SALT, F.explode(
                   F.when(F.col(_SALTS).isNull(), F.array(F.lit(0)))
                   .otherwise(F.sequence(F.lit(0), F.col(_SALTS) - 1))))
               .drop(_SALTS)
               .withColumnRenamed(_SALT, "_rsalt"))
    # The salt comes last: rows then leave a sort-merge join in the order of the
    # first key, the site, and are stored by site without sorting them again.
    cond = None
    for l, r in pairs:
        term = _eq(lsalted[l], rsalted[r], null_safe)
        cond = term if cond is None else cond & term
    return lsalted.join(rsalted, cond & (lsalted[_SALT] == rsalted["_rsalt"]), "left").drop(_SALT, "_rsalt")


def plain_left_join(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]],
                    null_safe: bool = False) -> DataFrame:
    """Left outer equi-join without salting, for right sides keyed by fixed dictionaries."""
    cond = None
    for l, r in pairs:
        term = _eq(left[l], right[r], null_safe)
        cond = term if cond is None else cond & term
    return left.join(right, cond, "left")


# ------------------------------------------------------------------ collated lookups

# Names compare ignoring case and accents but not spaces or other characters.
NAME_COLLATION = "UNICODE_CI_AI"


def collated_mapping(names: DataFrame, dictionary: DataFrame,
                     pairs: Sequence[tuple[str, str]], collation: str = NAME_COLLATION) -> DataFrame:
    """Distinct source name tuples joined to every dictionary row they match.

    ``names`` holds the source name columns (left side of ``pairs``); the
    result has those columns, exactly as stored, plus all dictionary columns.
    Matching runs once per distinct name, not once per row, so the large
    table can later join the result on exact equality (a hash join) instead
    of a collated sort-merge join.
    """
    src = names.select(*[l for l, _ in pairs]).distinct()
    for l, _ in pairs:
        src = src.where(F.col(l).isNotNull())
    cond = None
    for l, r in pairs:
        term = F.collate(src[l], collation) == F.collate(dictionary[r], collation)
        cond = term if cond is None else cond & term
    return src.join(dictionary, cond, "inner")
