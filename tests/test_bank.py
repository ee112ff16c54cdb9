"""Bank contact reports against DuckDB over the same tables, plus small hand-made cases."""

from __future__ import annotations

import os

import pytest

from quarry.plans import bank
from tests.oracle import assert_same

CASES = [
    ("balance_stats_by_age", bank.BALANCE_STATS_BY_AGE_SQL),
    ("balance_stats_text_report", bank.BALANCE_STATS_TEXT_REPORT_SQL),
    ("balance_summary_by_job", bank.BALANCE_SUMMARY_BY_JOB_SQL),
    ("education_count_married_single", bank.EDUCATION_COUNT_MARRIED_SINGLE_SQL),
    ("contacts_by_job_routing", bank.CONTACTS_BY_JOB_ROUTING_SQL),
    ("job_share_within_age", bank.JOB_SHARE_WITHIN_AGE_SQL),
    ("bank_contacts_clean", bank.BANK_CONTACTS_CLEAN_SQL),
    ("client_profiles", bank.CLIENT_PROFILES_SQL),
    ("campaign_months", bank.CAMPAIGN_MONTHS_SQL),
    ("balance_equal_width_bins", bank.BALANCE_EQUAL_WIDTH_BINS_SQL),
    ("category_frequency_index", bank.CATEGORY_FREQUENCY_INDEX_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_against_sql(spark, request, which, name, sql, scratch_dir):
    tables = request.getfixturevalue(which)
    job = getattr(bank, name)
    kwargs = {"out_dir": os.path.join(scratch_dir, name)} if "out_dir" in job.__code__.co_varnames else {}
    assert_same(job(spark, tables, **kwargs), tables, sql)
