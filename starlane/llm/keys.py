"""Keys that tell all documents of a table apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.operators.keys import assign_ids


def with_row_keys(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, str]:
    """The documents, and the name of a column that is distinct and follows the order of ``key``.

    That is the key itself where it never repeats and is never null. Otherwise
    the rows are numbered in its order, nulls first, and written once.
    """
    if docs.groupBy(key).count().where(F.col(key).isNull() | (F.col("count") > 1)).isEmpty():
        return docs, key
    taken = {name.lower() for name in docs.columns}
    number, spread = "row_key", "row_spread"
    while {number, spread} & taken:
        number, spread = f"{number}_", f"{spread}_"
    # Rows with the same key are dealt over several tasks by their texts.
    return assign_ids(docs.withColumn(spread, F.xxhash64(text)), [key, spread], id_col=number).drop(spread), number
