"""Find which columns refer to which keys, from the values alone."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TYPES = {"bigint": "_number", "string": "_text"}


def _entries(name: str, table: DataFrame) -> DataFrame | None:
    """A row (column, _number, _text) for every value of the table's bigint and string columns; nulls have neither."""
    columns = [(c, TYPES[t]) for c, t in table.dtypes if t in TYPES]
    if not columns:
        return None
    empty = {"_number": F.lit(None).cast("bigint"), "_text": F.lit(None).cast("string")}
    cells = [F.struct(F.lit(f"{name}.{c}").alias("column"), F.lit(name).alias("table"),
                      *[v.alias(k) for k, v in (empty | {slot: F.col(f"`{c}`")}).items()]) for c, slot in columns]
    return table.distinct().select(F.explode(F.array(*cells)).alias("_e")).select("_e.*")


def column_references(tables: Mapping[str, DataFrame], least_share: float = 0.95) -> DataFrame:
    """Columns whose values mostly occur in a key of another table.

    Repeated rows of a table count once.  A key is a bigint or string column
    without nulls in which no value occurs twice.  For each column and key of
    the same type in another table: n_refs, the column's rows with a value;
    n_found, those whose value occurs in the key; and share, their ratio.

    All columns are counted by value together.  A value then meets the few
    columns that hold it, never their rows, so one shuffle serves all pairs.
    """
    entries = None
    for name, table in tables.items():
        found = _entries(name, table)
        if found is not None:
            entries = found if entries is None else entries.unionByName(found)
    values = entries.groupBy("column", "table", "_number", "_text").agg(F.count(F.lit(1)).alias("n"))
    filled = F.col("_number").isNotNull() | F.col("_text").isNotNull()
    columns = values.groupBy("column").agg(
        F.sum(F.when(filled, F.col("n")).otherwise(0)).alias("n_refs"), F.bool_and(filled).alias("_filled"),
        F.max("n").alias("_most"))
    # At most one entry for each column of the tables.
    holders = (values.filter(filled).groupBy("_number", "_text")
               .agg(F.collect_list(F.struct("column", "table", "n")).alias("_holders")))
    pairs = (holders.filter(F.size("_holders") > 1)
             .select(F.explode("_holders").alias("_c"), F.filter("_holders", lambda h: h["n"] == 1).alias("_keys"))
             .select("_c", F.explode("_keys").alias("_k")).filter("_c.table <> _k.table")
             .groupBy(F.col("_c.column").alias("column_name"), F.col("_k.column").alias("key_name"))
             .agg(F.sum("_c.n").alias("n_found")))
    keys = columns.filter("_filled AND _most = 1").select(F.col("column").alias("key_name"))
    refs = columns.select(F.col("column").alias("column_name"), "n_refs")
    return (pairs.join(keys, "key_name").join(refs, "column_name")
            .withColumn("share", F.col("n_found") / F.col("n_refs")).filter(F.col("share") >= least_share)
            .select("column_name", "key_name", "n_refs", "n_found", "share"))
