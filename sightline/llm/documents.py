"""Common steps of the operators over a documents table."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def keyed(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          keep_all: bool = False) -> DataFrame:
    """Columns doc, row, text (null: empty) and, on request, ``rest`` with all other input columns.

    ``row`` is a hash of the text.  With ``doc`` it tells apart rows that share
    an id or have none; rows equal in both get equal results.
    """
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    columns = [F.col(f"`{id_column}`").alias("doc"), F.xxhash64(text).alias("row"), text.alias("text")]
    if keep_all:
        others = [F.col(f"`{c}`") for c in docs.columns if c != text_column]
        columns.append(F.struct(*others).alias("rest"))
    return docs.select(*columns)


def with_text(result: DataFrame, docs: DataFrame, text: Column, text_column: str = "text") -> DataFrame:
    """The columns of ``docs`` again, from ``rest`` and a new text."""
    return result.select(*[text.alias(c) if c == text_column else F.col(f"rest.`{c}`") for c in docs.columns])


def attach(left: DataFrame, right: DataFrame) -> DataFrame:
    """``left`` with the columns that ``right`` has for the same row (null where it has none)."""
    renamed = right.withColumnsRenamed({"doc": "_doc", "row": "_row"})
    return left.join(renamed, left["doc"].eqNullSafe(renamed["_doc"]) & (left["row"] == renamed["_row"]),
                     "left").drop("_doc", "_row")


def byte_texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of an Arrow string column."""
    return column.cast(pa.large_binary()).to_pylist()
