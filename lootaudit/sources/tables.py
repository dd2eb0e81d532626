"""Read the game tables from a folder of ``<table>.parquet`` files or CSVs.

Parquet is read as stored so that Catalyst can push filters and column
selections into the scan.  CSV is read as text and cast to the declared
types, which fails the job on a cell that does not parse (ANSI casts, whole dates
only), keeps a quoted empty string as an empty string and reads an empty cell as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lootaudit.schemas import SCHEMAS, TABLE_NAMES

# A character that never occurs in the data, so that only a truly empty
# (unquoted) CSV cell becomes NULL.
_NO_NULL_TOKEN = "\u0001"

# Dates and times as exports write them; a cast alone would take "2025" for a date.
_WHOLE_DATE = r"^\d{4}-\d{2}-\d{2}$"
_WHOLE_TIME = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?$"

# Columns that older exports lack, and the value they then have.
_DEFAULTS = {"is_refunded": False}


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table from ``folder/<name>.parquet``."""
    if name not in SCHEMAS:
        raise ValueError(f"unknown table {name!r}")
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, names=TABLE_NAMES) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}


def _absent(columns: list[str], name: str) -> list[str]:
    """Columns of the declared table that are missing and have a default."""
    declared = SCHEMAS[name].names
    absent = [n for n in _DEFAULTS if n in declared and n not in columns]
    return absent if len(columns) == len(declared) - len(absent) else []


def conform(df: DataFrame, name: str, from_text: bool = False) -> DataFrame:
    """Select the declared columns by position and cast them to declared types.

    A value that cannot be cast raises an error when the job runs.  With
    ``from_text`` the input columns are CSV text, where ``t``/``f`` are booleans.
    A payments table without ``is_refunded`` gets false.
    """
    schema = SCHEMAS[name]
    absent = _absent(df.columns, name)
    if absent:
        given = iter(df.columns)
        df = df.select(*[F.lit(_DEFAULTS[n]).alias(n) if n in absent else F.col(f"`{next(given)}`") for n in schema.names])
    if len(df.columns) != len(schema.fields):
        raise ValueError(
            f"{name}: expected {len(schema.fields)} columns, found {len(df.columns)}"
        )
    cols = []
    for src, field in zip(df.columns, schema.fields):
        c = F.col(f"`{src}`")
        if not from_text:
            cols.append(c.cast(field.dataType).alias(field.name))
            continue
        if isinstance(field.dataType, T.BooleanType):
            # t/f as written by relational exports, plus true/false.
            c = c.cast("string")
            c = (
                F.when(c.isin("t", "T", "true", "TRUE", "True"), F.lit(True))
                .when(c.isin("f", "F", "false", "FALSE", "False"), F.lit(False))
                .when(c.isNull(), F.lit(None).cast("boolean"))
                .otherwise(c.cast("boolean"))
            )
        elif not isinstance(field.dataType, T.StringType):
            if isinstance(field.dataType, (T.DateType, T.TimestampNTZType)):
                whole = _WHOLE_DATE if isinstance(field.dataType, T.DateType) else _WHOLE_TIME
                error = F.raise_error(F.concat(F.lit(f"{name}.{field.name} is no date or time: "), c))
                c = F.when(c.isNull() | c.rlike(whole), c).otherwise(error)
            c = c.cast(field.dataType)
        else:
            c = c.cast("string")
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A CSV with a header row, columns taken by position, cast strictly."""
    header = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path).columns
    absent = _absent(header, name)
    text_schema = T.StructType([T.StructField(n, T.StringType(), True) for n in SCHEMAS[name].names if n not in absent])
    raw = (
        spark.read.option("header", True)
        .option("nullValue", _NO_NULL_TOKEN)
        .option("emptyValue", "")
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .option("enforceSchema", True)
        .schema(text_schema)
        .csv(path)
    )
    return conform(raw, name, from_text=True)
