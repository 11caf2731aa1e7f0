"""Test nulls, duplicates and hot keys in jobs that reduce their rows before a shuffle. All test data is synthetic."""

from datetime import date, timedelta

from farmcredit.operators.joins import HOT_KEY_MIN_ROWS
from farmcredit.plans.lending import score_at_loan_issue
from tests.builders import NOON, make_loan, make_report, make_stump, write_tables
from tests.expected import assert_same_rows, index_by_key, run_reference_sql


def test_loans_use_report_known_at_issue_for_hot_and_regular_keys(spark, tmp_path):
    hot_key_row_ids = range(100, 100 + 2 * HOT_KEY_MIN_ROWS)
    late_received_at = NOON + timedelta(30)
    reports = [
        make_report(1, 1),
        make_report(2, 1, farm_size_ha=None, fertilizer_kg="", district_id=None),
        make_report(
            3, 1, reported_at=NOON + timedelta(1), received_at=late_received_at
        ),
        make_report(4, None),
        *(
            make_report(
                i,
                7,
                reported_at=NOON - timedelta(i % 97),
                received_at=NOON + timedelta(i % 9),
            )
            for i in hot_key_row_ids
        ),
    ]
    loans = [
        make_loan(1, 1, 0, issued_on=late_received_at.date()),
        make_loan(2, 1, 1, issued_on=late_received_at.date() + timedelta(1)),
        make_loan(3, 1, 0, issued_on=NOON.date()),
        make_loan(4, 1, None, issued_on=None),
        make_loan(5, None, 0),
        make_loan(6, 2, 0),
        make_loan(7, 7, 0, issued_on=None),
        *(
            make_loan(i, 7, 0, issued_on=date(2024, 6, 1 + i % 12))
            for i in hot_key_row_ids
        ),
    ]
    nodes = make_stump("default_risk", "soil_quality", 5)
    data_dir = write_tables(
        tmp_path, farm_reports=reports * 2, loan_history=loans * 2, forest_nodes=nodes
    )
    actual = score_at_loan_issue(spark, data_dir).toArrow()
    by_loan = index_by_key(actual.to_pylist(), "loan_id")
    assert [by_loan[loan_id]["report_id"] for loan_id in range(1, 8)] == [
        2,
        3,
        None,
        None,
        None,
        None,
        None,
    ]
    assert_same_rows(actual, run_reference_sql("score_at_loan_issue", data_dir))
