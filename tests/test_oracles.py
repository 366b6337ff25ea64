"""Every job with a SQL statement of the same result must match it in DuckDB,
on the regular tables and on the small copy with nulls and repeated rows."""

import importlib
import inspect
import os
import pkgutil

import pytest

import sightline.plans
from tests.compare import compare, duckdb_tables
from tests.conftest import data_root


def _pairs():
    out = []
    for info in pkgutil.iter_modules(sightline.plans.__path__):
        module = importlib.import_module(f"sightline.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if fn.__module__ == module.__name__ and isinstance(sql, str):
                out.append(pytest.param(fn, sql, id=f"{info.name}.{name}"))
    return out


PAIRS = _pairs()


def test_every_plan_module_has_oracles():
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS)
def test_job_matches_sql(spark, job, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    problems = compare(job(spark, data_dir), duckdb_tables(data_dir), sql)
    assert not problems, problems


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_default_sql_report_matches_its_sql(spark, folder):
    from sightline.plans.sql_runner import GIFT_CHANNEL_REPORT_ORACLE_SQL, run_sql_report
    data_dir = os.path.join(data_root(), folder)
    problems = compare(run_sql_report(spark, data_dir), duckdb_tables(data_dir), GIFT_CHANNEL_REPORT_ORACLE_SQL)
    assert not problems, problems
