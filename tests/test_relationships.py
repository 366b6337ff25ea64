"""Columns that refer to keys, against sets built by hand from the same tables."""

import os
from collections import Counter

import pytest

from sightline.operators.references import column_references
from sightline.sources.tables import read_table


def plain_references(tables, least_share=0.95):
    columns, keys = {}, {}
    for name, df in tables.items():
        rows = {tuple(r) for r in df.collect()}
        for place, (column, kind) in enumerate(df.dtypes):
            if kind in ("bigint", "string"):
                values = [r[place] for r in rows]
                found = Counter(v for v in values if v is not None)
                columns[name, column, kind] = found
                if values and None not in values and max(found.values()) == 1:
                    keys[name, column, kind] = set(found)
    out = {}
    for (table, column, kind), found in columns.items():
        for (other, key, key_kind), values in keys.items():
            n, hits = sum(found.values()), sum(n for v, n in found.items() if v in values)
            if table != other and kind == key_kind and n and hits >= least_share * n:
                out[f"{table}.{column}", f"{other}.{key}"] = (n, hits, pytest.approx(hits / n))
    return out


def test_only_values_decide(spark):
    """Made-up tables: repeated rows, nulls, other types, white space and names that say nothing."""
    people = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, "c")], "`x.y` long, name string")
    visits = spark.createDataFrame([(1, 1, "a "), (1, 2, "a "), (2, None, None), (3, 4, "b")], "p long, q long, r string")
    empty = spark.createDataFrame([], "p long, only_null string")
    tables = {"people": people, "visits": visits, "empty": empty, "numbers": spark.range(4).selectExpr("cast(id as int) p")}
    got = {(r.column_name, r.key_name): tuple(r)[2:] for r in column_references(tables, 0.6).collect()}
    assert got == plain_references(tables, 0.6)
    assert got["visits.p", "people.x.y"] == (4, 4, 1.0)
    assert column_references({"empty": empty}).count() == 0
