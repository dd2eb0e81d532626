"""Put category labels right that differ from a known one only in spaces, case or Unicode form."""

from __future__ import annotations

import re
import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lootaudit import vocabulary as V
from lootaudit.functions.joins import broadcast_if_small
from lootaudit.sources.tables import table_path

GRADES = ("일반", "희귀", "영웅", V.GRADE_LEGENDARY)
#: Table and column, the labels it knows, and English names that stand for one of them.
LABELS = {
    ("users", "platform"): (("android", "ios", "pc"), {}),
    ("users", "country"): (None, {}),
    ("payments", "product_type"): (V.PRODUCT_TYPES, {"random": V.PRODUCT_RANDOM}),
    ("probability_disclosure", "banner_type"): (V.BANNER_TYPES, {}),
    ("probability_disclosure", "item_grade"): (GRADES, {"legendary": V.GRADE_LEGENDARY}),
    ("gacha_results", "item_grade"): (GRADES, {"legendary": V.GRADE_LEGENDARY}),
    ("onboarding_events", "event_type"): (
        (V.EVENT_SIGNUP, V.EVENT_TUTORIAL, V.EVENT_FIRST_PAYMENT),
        {"tutorial_complete": V.EVENT_TUTORIAL},
    ),
}
# The characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r \u0085\u00a0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def label_for(value: str, labels: tuple[str, ...] | None, names: dict[str, str]) -> str | None:
    """The label that ``value`` stands for, or None.  Without ``labels``, any two letters A-Z are one."""
    plain = unicodedata.normalize("NFC", value).strip(WHITE_SPACE).translate(_LOWER)
    if labels is None:
        return plain.upper() if re.fullmatch("[a-z]{2}", plain) else None
    return plain if plain in labels else names.get(plain)


def label_values(df: DataFrame, table: str, column: str) -> DataFrame:
    """Every distinct value of a column with its ``label`` and ``row_count``."""
    labels, names = LABELS[table, column]

    def labelled(parts):
        for part in parts:
            part["label"] = pd.Series([label_for(v, labels, names) for v in part["raw_value"]], index=part.index, dtype=object)
            yield part[["raw_value", "label", "row_count"]]

    # Only distinct values reach Python.
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("row_count"))
    found = counts.mapInPandas(labelled, "raw_value string, label string, row_count bigint")
    return found.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "raw_value", "label", "row_count")


def repair_category_labels(spark: SparkSession, tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Store the tables with repaired labels as ``target/<table>.parquet``; return what each value stands for.

    Values that stand for no label, NULLs and all other columns stay as they are.
    Repairing a repaired table changes nothing.
    """
    report = reduce(DataFrame.unionByName, [label_values(tables[t], t, c) for t, c in LABELS])
    report.write.mode("overwrite").parquet(f"{target}/label_values")
    report = spark.read.parquet(f"{target}/label_values")
    changed = report.where("label IS NOT NULL AND label <> raw_value")
    for table in dict.fromkeys(t for t, _ in LABELS):
        df = tables[table]
        columns = df.columns
        for column in (c for t, c in LABELS if t == table):
            wrong = changed.where((F.col("table_name") == table) & (F.col("column_name") == column))
            wrong = broadcast_if_small(wrong.select(F.col("raw_value").alias("_raw"), F.col("label").alias("_label")))
            df = df.join(wrong, F.col(column) == F.col("_raw"), "left").withColumn(column, F.coalesce("_label", column)).select(*columns)
        df.write.mode("overwrite").parquet(table_path(target, table))
    return report
