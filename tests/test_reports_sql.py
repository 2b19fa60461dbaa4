"""Each warehouse report equals its DuckDB statement on the sf0.01 and odd tables."""

import pytest

from basketlab import sql
from basketlab.plans import reports
from tests.compare import assert_same_rows
from tests.conftest import data_root

import os

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sql.names())
def test_report_matches_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    df = getattr(reports, name)(spark, path)
    assert_same_rows(df, path, sql.statement(name))
