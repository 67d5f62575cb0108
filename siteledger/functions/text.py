"""Text forms of values, column-name cleaning and type conforming.

Staged site data is text: every value becomes a string the way a JDBC source
client prints it, so that ledgers and snapshots from different sites and
runs compare as plain text. All conversions here are built-in column
expressions that stay inside whole-stage code generation.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SECOND = "yyyy-MM-dd HH:mm:ss"
_MICRO = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def as_text_sql(ref: str, dtype: T.DataType) -> str:
    """SQL text of :func:`as_text` for the SQL expression ``ref``."""
    if isinstance(dtype, T.StringType):
        return ref
    if isinstance(dtype, T.BooleanType):
        return f"CASE WHEN {ref} THEN '1' WHEN NOT {ref} THEN '0' END"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        micro = f"date_format({ref}, '{_MICRO}')"
        return f"CASE WHEN endswith({micro}, '.000000') THEN date_format({ref}, '{_SECOND}') ELSE {micro} END"
    if isinstance(dtype, T.DateType):
        return f"date_format({ref}, 'yyyy-MM-dd')"
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return f"to_json({ref})"
    if isinstance(dtype, T.BinaryType):
        return f"hex({ref})"
    return f"CAST({ref} AS STRING)"


def as_text(col: Column | str, dtype: T.DataType) -> Column:
    """Text of a value of type ``dtype``; NULL stays NULL.

    Integers and decimals print in plain decimal, booleans as 1/0 and
    timestamps as ``yyyy-MM-dd HH:mm:ss`` with six fraction digits only when
    the fraction is not zero. Strings are returned unchanged. ``col`` is a
    column name or a Column.
    """
    if isinstance(col, str):
        return F.expr(as_text_sql(quote(col), dtype))
    c = col
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("1")).when(~c, F.lit("0"))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        whole = F.date_format(c, _SECOND)
        micro = F.date_format(c, _MICRO)
        return F.when(F.endswith(micro, F.lit(".000000")), whole).otherwise(micro)
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    if isinstance(dtype, T.BinaryType):
        return F.hex(c)
    return c.cast("string")


def stringify(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Every column as text (names and order kept), except those in ``keep``."""
    keep = set(keep)
    return df.selectExpr(*[
        quote(f.name) if f.name in keep
        else f"{as_text_sql(quote(f.name), f.dataType)} AS {quote(f.name)}"
        for f in df.schema.fields
    ])


# ---------------------------------------------------------------- column names

def clean_name(name: str) -> str:
    """Keep only Unicode letters, digits and underscore, in order."""
    return "".join(ch for ch in name
                   if ch == "_" or unicodedata.category(ch)[0] in ("L", "N"))


def sanitized_names(names: Iterable[str], renames: Mapping[str, str] | None = None) -> list[str]:
    """Clean names after explicit renames; reject empty or colliding results."""
    renames = dict(renames or {})
    out = []
    for name in names:
        clean = renames[name] if name in renames else clean_name(name)
        if not clean:
            raise ValueError(f"column name {name!r} has no letters, digits or '_'")
        out.append(clean)
    seen = set()
    for name, clean in zip(names, out):
        if clean in seen:
            raise ValueError(f"column name {name!r} collides as {clean!r}")
        seen.add(clean)
    return out


def sanitize_columns(df: DataFrame, renames: Mapping[str, str] | None = None) -> DataFrame:
    """Rename every column of ``df`` to its cleaned name."""
    return df.toDF(*sanitized_names(df.columns, renames))


# ---------------------------------------------------------------- type conforming

_DECIMAL = re.compile(r"^\s*(?:numeric|decimal)\s*(?:\(\s*(\d+)\s*(?:,\s*(\d+)\s*)?\))?\s*$")
_CHAR = re.compile(r"^\s*(?:character varying|varchar|character|char|text|uuid|bpchar)\b")

# Upstream (PostgreSQL) type names and the Spark type each converts to. Names
# compare without regard to case; anything not listed becomes text.
UPSTREAM_TYPES = {
    "smallint": T.ShortType(),
    "int2": T.ShortType(),
    "int": T.IntegerType(),
    "integer": T.IntegerType(),
    "int4": T.IntegerType(),
    "serial": T.IntegerType(),
    "bigint": T.LongType(),
    "int8": T.LongType(),
    "real": T.FloatType(),
    "float": T.FloatType(),
    "float4": T.FloatType(),
    "double precision": T.DoubleType(),
    "float8": T.DoubleType(),
    "boolean": T.BooleanType(),
    "bool": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampNTZType(),
    "timestamp without time zone": T.TimestampNTZType(),
    "bytea": T.BinaryType(),
}


def spark_type_for(type_name: str) -> T.DataType:
    """Spark type for an upstream type name, ignoring case.

    ``numeric(p,s)`` keeps its precision and scale; a bare ``numeric`` is
    decimal(10,2). Character types, JSON, time and unknown names are text.
    """
    name = " ".join(type_name.strip().lower().split())
    m = _DECIMAL.match(name)
    if m:
        precision = int(m.group(1)) if m.group(1) else 10
        scale = int(m.group(2)) if m.group(2) else (0 if m.group(1) else 2)
        return T.DecimalType(precision, scale)
    if _CHAR.match(name):
        return T.StringType()
    return UPSTREAM_TYPES.get(name, T.StringType())


def conform_types(df: DataFrame, type_names: Mapping[str, str]) -> DataFrame:
    """Convert text columns to the types named by an upstream catalog.

    Text that does not convert gives NULL. Columns not in ``type_names`` stay
    as they are.
    """
    cols = []
    for name in df.columns:
        ref = F.col(f"`{name}`")
        if name in type_names:
            dtype = spark_type_for(type_names[name])
            cols.append((ref if isinstance(dtype, T.StringType) else ref.try_cast(dtype)).alias(name))
        else:
            cols.append(ref)
    return df.select(*cols)


# ---------------------------------------------------------------- spreadsheet round trip

# Cell texts that a spreadsheet reader turns into missing values (the default
# missing-value tokens of pandas 2.3).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)$"


def canonical_number(col: Column) -> Column:
    """Plain decimal text without leading zeros or trailing fraction zeros.

    ``007`` becomes ``7``, ``1.50`` becomes ``1.5`` and ``2.0`` becomes ``2``.
    Text that is not a plain decimal number is returned unchanged.
    """
    sign = F.when(F.startswith(col, F.lit("-")), F.lit("-")).otherwise(F.lit(""))
    body = F.regexp_replace(col, r"^[+-]", "")
    int_part = F.regexp_replace(F.split_part(body, F.lit("."), F.lit(1)), r"^0+", "")
    frac_part = F.regexp_replace(F.split_part(body, F.lit("."), F.lit(2)), r"0+$", "")
    int_part = F.when(int_part == "", F.lit("0")).otherwise(int_part)
    text = F.when(frac_part == "", int_part).otherwise(F.concat(int_part, F.lit("."), frac_part))
    signed = F.when(text == "0", text).otherwise(F.concat(sign, text))
    return F.when(col.rlike(_NUMBER), signed).otherwise(col)


def normalize_cell(col: Column | str, spreadsheet: bool = True) -> Column:
    """A cell as a spreadsheet round trip would leave it.

    In spreadsheet mode the missing-value tokens become NULL and numeric text
    its canonical form. Otherwise only ``''`` becomes NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    if not spreadsheet:
        return F.when(c == "", F.lit(None).cast("string")).otherwise(c)
    return F.when(c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(canonical_number(c))


def normalize_cells(df: DataFrame, columns: Iterable[str], spreadsheet: bool = True) -> DataFrame:
    cols = set(columns)
    return df.select(*[normalize_cell(F.col(f"`{c}`"), spreadsheet).alias(c) if c in cols
                       else F.col(f"`{c}`") for c in df.columns])
