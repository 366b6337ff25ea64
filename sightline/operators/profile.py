"""Data profiling operators: column profiles, value distributions, key checks.

Column profiles turn every row into narrow (column, kind, value) entries,
one per column (and one more per string column for its folded form), count
each distinct entry with a map-side combined aggregation, and then count
per column.  Every count of every column comes out of one scan and two
aggregations over narrow rows; a value that fills a third of a column
collapses to one row per map task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.functions.columns import epoch_micros, fold

RAW, FOLDED = 0, 1


def distinct_key(c: Column, data_type: T.DataType) -> list[Column]:
    """Three typed slots (text, whole number, floating point) that two values
    share exactly when Spark counts them as one distinct value; all three
    are null for a null value.

    Integers, booleans, dates and timestamps become exact longs (timestamps
    as microseconds since the epoch, without any time zone), floating point
    values a double with -0.0 folded into 0.0, and the rest a text form
    (binary in hex, nested values as JSON), so common columns are never
    formatted as text.
    """
    text, whole, real = F.lit(None).cast("string"), F.lit(None).cast("bigint"), F.lit(None).cast("double")
    if isinstance(data_type, T.StringType):
        text = c
    elif isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.BooleanType)):
        whole = c.cast("bigint")
    elif isinstance(data_type, T.DateType):
        whole = F.unix_date(c).cast("bigint")
    elif isinstance(data_type, T.TimestampNTZType):
        whole = epoch_micros(c)
    elif isinstance(data_type, T.TimestampType):
        whole = F.unix_micros(c)
    elif isinstance(data_type, (T.FloatType, T.DoubleType)):
        real = F.when(c == 0, F.lit(0.0)).otherwise(c.cast("double"))
    elif isinstance(data_type, T.BinaryType):
        text = F.hex(c)
    elif isinstance(data_type, (T.ArrayType, T.StructType, T.MapType)):
        text = F.to_json(c)
    else:
        text = c.cast("string")
    return [text.alias("s"), whole.alias("l"), real.alias("d")]


def _column_counts(df: DataFrame, with_folded: bool) -> DataFrame:
    """Per column index ``i``: rows, nulls, distinct non-null values, and for
    the folded forms of string columns their distinct values and how many
    are empty (empty after trimming)."""
    entries = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        entries.append(F.struct(F.lit(i).alias("i"), F.lit(RAW).alias("kind"), *distinct_key(c, field.dataType)))
        if with_folded and isinstance(field.dataType, T.StringType):
            entries.append(F.struct(F.lit(i).alias("i"), F.lit(FOLDED).alias("kind"),
                                    *distinct_key(fold(c), T.StringType())))
    per_value = (df.select(F.inline(F.array(*entries)))
                 .groupBy("i", "kind", "s", "l", "d").agg(F.count(F.lit(1)).alias("_n")))
    raw, folded, n = F.col("kind") == RAW, F.col("kind") == FOLDED, F.col("_n")
    present = F.col("s").isNotNull() | F.col("l").isNotNull() | F.col("d").isNotNull()
    zero = F.lit(0).cast("bigint")
    return per_value.groupBy("i").agg(
        F.coalesce(F.sum(F.when(raw, n)), zero).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(raw & ~present, n)), zero).cast("bigint").alias("n_null"),
        F.count(F.when(raw & present, 1)).alias("n_distinct"),
        F.count(F.when(folded & present, 1)).alias("_folded"),
        F.coalesce(F.sum(F.when(folded & (F.col("s") == ""), n)), zero).cast("bigint").alias("_empty"))


def _columns_of(df: DataFrame) -> DataFrame:
    """One row per column of ``df``: index, name and whether it holds strings."""
    rows = [(i, f.name, isinstance(f.dataType, T.StringType)) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "i int, column_name string, is_string boolean")


def _profile(df: DataFrame, with_folded: bool) -> DataFrame:
    zero = F.lit(0).cast("bigint")
    n_distinct = F.coalesce("n_distinct", zero)
    columns = [F.coalesce("n_rows", zero).alias("n_rows"), F.coalesce("n_null", zero).alias("n_null"),
               n_distinct.alias("n_distinct")]
    if with_folded:
        columns += [F.when(F.col("is_string"), F.coalesce("_folded", zero)).otherwise(n_distinct)
                    .alias("n_distinct_folded"),
                    F.coalesce("_empty", zero).alias("n_empty")]
    return (_columns_of(df).join(_column_counts(df, with_folded), "i", "left")
            .orderBy("i").select("column_name", *columns))


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: n_rows, n_null, n_distinct (non-null, exact comparison)."""
    return _profile(df, with_folded=False)


def folded_column_profile(df: DataFrame) -> DataFrame:
    """``column_profile`` plus label variety after trimming and lower-casing.

    n_distinct_folded counts distinct non-null values of ``fold(value)`` for
    string columns (equal to n_distinct otherwise); n_empty counts string
    values that are empty after trimming.
    """
    return _profile(df, with_folded=True)


def value_distribution(df: DataFrame, column: str) -> DataFrame:
    """Frequency and share of each value of ``column`` (nulls form one value).

    The total row count is a scalar subquery, so no window gathers all values
    into one task and no join is needed.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    return (df.groupBy(F.col(f"`{column}`").cast("string").alias("value"))
              .agg(F.count(F.lit(1)).alias("n"))
              .select("value", "n", (F.col("n") / total).alias("share")))


def duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with their row counts (nulls equal)."""
    return (df.groupBy(*[F.col(f"`{k}`") for k in key_columns])
              .agg(F.count(F.lit(1)).alias("n"))
              .filter(F.col("n") > 1))


def repeated_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Row count, distinct-row count and distinct first-column values of a table."""
    first = df.columns[0]
    grouped = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    return grouped.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_distinct(F.col(f"`{first}`")).alias("n_key_values"),
    ).select(
        F.lit(table_name).alias("table_name"), "n_rows", "n_distinct",
        (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"), "n_key_values")


def orphan_reference_counts(references: DataFrame, parents: DataFrame) -> DataFrame:
    """Orphan counts for many relationships in one pass.

    ``references`` has (relationship, parent, value) for every non-null child
    reference; ``parents`` has (parent, value) for every parent key.  Child
    references are first counted per (relationship, value) map-side, then
    matched to the distinct parent keys with one join on (parent, value).
    """
    refs = references.groupBy("relationship", "parent", "value").agg(F.count(F.lit(1)).alias("_n"))
    keys = parents.distinct().withColumn("_found", F.lit(True))
    orphan = F.col("_found").isNull()
    return (refs.join(keys, ["parent", "value"], "left")
            .groupBy("relationship")
            .agg(F.sum("_n").cast("bigint").alias("n_refs"),
                 F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("n_orphans"),
                 F.count(F.when(orphan, 1)).alias("n_orphan_values")))
