"""Keys that tell the rows of a table of documents apart, whatever their doc_id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lootaudit.session import checkpoint_dir

ROW = "_row"


def with_row_keys(documents: DataFrame) -> DataFrame:
    """``documents`` with ``_row``, a number that no two rows share and every read gives again.

    It is a hash of ``doc_id`` and ``text``, which needs no copy of the table.  Only if two
    rows share a hash, as repeated rows do, all rows are numbered and stored instead.
    """
    keyed = documents.withColumn(ROW, F.xxhash64("doc_id", "text"))
    if keyed.groupBy(ROW).count().where("count > 1").isEmpty():
        return keyed
    checkpoint_dir(documents.sparkSession)
    return documents.withColumn(ROW, F.monotonically_increasing_id()).checkpoint()
