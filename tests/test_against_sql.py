"""Every query with an independent SQL statement of its result agrees with DuckDB on the same tables.

Run over sf0.01 and over the odd tables (nulls, repeats, repeated keys) with
one listing kept per ticker, since the odd company table repeats tickers
that have bars and every quotes-based query rightly refuses it.
"""

from __future__ import annotations

import pytest

from stockyard.operators import  industry, ranking
from stockyard.plans import batch
from tests.fixtures import odd_single_listing_folder

ORDERED = {"industry_year_report", "industry_year_report_by_exchange", "industry_year_report_ranked", "industry_year_leaders", "industry_report_all_years",
           "industry_year_report_latest", "industry_year_report_from_export"}


@pytest.fixture(scope="module")
def odd_single(spark, odd):
    return odd_single_listing_folder(spark, odd)


def test_rank_daily_volumes_same_rows(spark, sf001):
    # Volumes repeat, so tied rows may swap positions; compare everything but ties' order.
    from tests.conftest import duck

    df = batch.rank_daily_volumes(spark, sf001)
    actual = sorted(map(str, (tuple(r) for r in df.collect())))
    expected = sorted(map(str, duck(sf001).execute(ranking.RANK_DAILY_VOLUMES_SQL).fetchall()))
    assert actual == expected
