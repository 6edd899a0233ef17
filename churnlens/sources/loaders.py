"""Typed loaders for the raw exports.

A loader reads one export (a headered CSV file or folder of CSV files, or
Parquet), binds the schema's columns by header name in any order, ignores
extra columns and fails on a missing one.  Rows are never dropped, merged or
repaired.

CSV values are parsed strictly, on the executors, with built-in expressions:

* an empty field and the tokens ``NA``, ``N/A``, ``NaN`` and ``null`` are NULL;
* dates are ``yyyy-MM-dd``; timestamps ``yyyy-MM-dd HH:mm:ss[.ffffff]`` with
  no zone; booleans ``True``/``False`` in any case; money has at most two
  decimals;
* any other value that does not parse raises an error and fails the job.

Accounts and churn events may hold quoted line breaks in free text and are
read with ``multiLine`` on (one task per file, so large exports should arrive
as many files).  The other exports have no free text, and their files stay
splittable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens import AS_OF
from churnlens.functions.columns import month_start
from churnlens.operators.prepare import subscription_duration
from churnlens.sources import schemas

NULL_TOKENS = ("", "NA", "N/A", "NaN", "null")
"""CSV field values read as missing."""

_INT_RE = r"^[+-]?[0-9]+$"
_NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_MONEY_RE = r"^[+-]?[0-9]+(\.[0-9]{1,2})?$"
_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def _format_of(path: str, fmt: str | None) -> str:
    if fmt:
        return fmt.lower()
    return "csv" if path.lower().rstrip("/").endswith(".csv") else "parquet"


def _parse(raw: Column, name: str, dtype: T.DataType) -> Column:
    """Parse one CSV text column to ``dtype``; malformed values raise."""
    v = F.when(raw.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(raw)
    if isinstance(dtype, T.StringType):
        return v
    if isinstance(dtype, T.LongType):
        parsed = F.when(v.rlike(_INT_RE), v.try_cast("bigint"))
    elif isinstance(dtype, T.DoubleType):
        parsed = F.when(v.rlike(_NUMBER_RE), v.try_cast("double"))
    elif isinstance(dtype, T.DecimalType):
        parsed = F.when(v.rlike(_MONEY_RE), v.try_cast(dtype))
    elif isinstance(dtype, T.BooleanType):
        low = F.lower(v)
        parsed = F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    elif isinstance(dtype, T.DateType):
        parsed = F.when(v.rlike(_DATE_RE), F.try_to_date(v, "yyyy-MM-dd"))
    elif isinstance(dtype, T.TimestampNTZType):
        parsed = F.when(v.rlike(_TS_RE), v.try_cast("timestamp_ntz"))
    else:
        raise TypeError(f"no CSV parser for {dtype.simpleString()}")
    bad = F.raise_error(F.concat(F.lit(f"malformed {dtype.simpleString()} in column {name}: "), v))
    return F.when(v.isNotNull() & parsed.isNull(), bad).otherwise(parsed).cast(dtype)


def read_export(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read one export and bind ``schema`` by column name.

    ``fmt`` is ``csv`` or ``parquet``; by default a path ending in ``.csv``
    is CSV and anything else Parquet.
    """
    kind = _format_of(path, fmt)
    if kind == "csv":
        raw = (
            spark.read.option("header", True)
            .option("multiLine", multi_line)
            .option("escape", '"')
            .option("mode", "FAILFAST")
            .option("inferSchema", False)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    elif kind == "parquet":
        raw = spark.read.parquet(path)
    else:
        raise ValueError(f"unsupported export format {fmt!r}")
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"export {path} lacks columns {missing}")
    if kind == "csv":
        cols = [_parse(F.col(f"`{f.name}`"), f.name, f.dataType).alias(f.name) for f in schema.fields]
    else:
        cols = [F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields]
    return raw.select(*cols)


def load_accounts(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Accounts with ``cohort_month``, the first day of the signup month."""
    df = read_export(spark, path, schemas.ACCOUNTS, fmt)
    return df.withColumn("cohort_month", month_start("signup_date"))


def load_subscriptions(
    spark: SparkSession, path: str, fmt: str | None = None, as_of: str = AS_OF
) -> DataFrame:
    """Subscriptions with ``end_date_filled`` (open ends closed at ``as_of``)
    and ``duration_days`` (negative spans 0, NULL start stays NULL)."""
    df = read_export(spark, path, schemas.SUBSCRIPTIONS, fmt, multi_line=False)
    return add_durations(df, as_of)


def add_durations(subscriptions: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Add ``end_date_filled`` and ``duration_days`` to subscription rows.

    Later end dates are not capped at ``as_of``; it only replaces NULL ends.
    """
    return subscription_duration(subscriptions, as_of)


def load_churn_events(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Churn events, every row kept; feedback text is kept whole."""
    return read_export(spark, path, schemas.CHURN_EVENTS, fmt)


def load_feature_usage(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The feature usage log; a folder of many files is read as their union."""
    return read_export(spark, path, schemas.FEATURE_USAGE, fmt, multi_line=False)


def load_support_tickets(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Support tickets; submitted and closed times are zone-less timestamps."""
    return read_export(spark, path, schemas.SUPPORT_TICKETS, fmt, multi_line=False)


LOADERS = {
    "accounts": load_accounts,
    "subscriptions": load_subscriptions,
    "churn_events": load_churn_events,
    "feature_usage": load_feature_usage,
    "support_tickets": load_support_tickets,
}


def write_typed(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a typed table as Parquet to a new folder; every column is
    parsed on the way.  An existing folder is an error, never replaced."""
    df.write.mode(mode).parquet(path)
