import pytest
from oracle import assert_same_rows, duck_rows

from shoplens.plans import audits
from shoplens.plans import audits_sql as A

ORACLES = [
    (audits.sales_quality_audit, A.SALES_QUALITY_AUDIT_SQL),
    (audits.sales_quarantine, A.SALES_QUARANTINE_SQL),
    (audits.dimension_key_audit, A.DIMENSION_KEY_AUDIT_SQL),
    (audits.unmatched_lookup_report, A.UNMATCHED_LOOKUP_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLES, ids=[q.__name__ for q, _ in ORACLES])
def test_audits_match_sql_on_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd).collect(), duck_rows(odd, sql))


def test_quarantine_passes_the_rest_on(spark, small):
    from shoplens.sources.tables import Tables

    sales = Tables(spark, small).daily_sales
    clean, held = audits.split_quarantine(sales)
    positive = sales.where("item_cnt_day > 0").count()
    assert clean.count() + held.count() == positive
    assert held.where("reason IS NULL").count() == 0
