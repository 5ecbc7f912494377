"""Every job with a DuckDB cross-check statement gives exactly the statement's rows."""

import pytest
from samples import AS_OF, AT, DATA_DIR, SF
from duck import assert_same

import strata.jobs as jobs
from strata.plans import  checks, gold

ORDERED = {"profile_country", "check_sales_amounts", "sample_sales_violations"}


ODD = f"{DATA_DIR}/odd"


def test_comparison_detects_a_difference(spark):
    df = jobs.profile_gender(spark, SF, at=AT, as_of=AS_OF)
    with pytest.raises(AssertionError):
        assert_same(df, SF, checks._over("SELECT DISTINCT gen FROM silver_demographics WHERE gen <> 'n/a'"), AT, AS_OF)
    with pytest.raises(AssertionError):
        assert_same(df.limit(2), SF, checks.PROFILE_GENDER_SQL, AT, AS_OF)


def test_customer_history_across_ranges(spark):
    # Small ranges force customers with several records to be split over ranges.
    df = jobs.customer_history_dim(spark, ODD, rows_per_range=97)
    assert_same(df, ODD, gold.CUSTOMER_HISTORY_DIM_SQL, AT, AS_OF)
