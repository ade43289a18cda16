import logging

import pytest
from pyspark.sql import functions as F

from macropanel.operators import checks
from macropanel.operators.declarations import AuditResult, Declaration
from tests.helpers import make_df

SCHEMA = "code string, year int, amount double"
VALID_ROWS = [("a", 2022, 1), ("b", 2023, 5)]
INVALID_ROWS = [
    ("a", 1999, 0),
    ("a", 1999, 9),
    ("z", 2001, None),
    ("z", None, 2),
    (None, 2001, 2),
    (None, 2001, 2),
]


def test_each_check_passes_valid_rows_and_counts_violations(spark):
    codes_df = make_df(spark, zip("ab"), "listed string")
    years_df = make_df(spark, zip([2022, 2023, 2023, None]), "known int")
    suite = [
        (checks.not_null("code"), 2),
        (checks.not_null("amount", where=F.col("code") == "z", name="filled_for_z"), 1),
        (checks.between("year", 2000, 2023), 2),
        (checks.between("amount", low=0, strict=True), 1),
        (checks.unique("code"), 2),
        (checks.accepted_values("year", [2022, 2023]), 2),
        (checks.accepted_values("code", codes_df), 1),
        (checks.relationship("year", years_df), 5),
        (checks.distinct_ratio("code", 0.9, 1.0), 1),
        (checks.max_between("year", 2020, 2024), 1),
    ]
    models = {"sound": VALID_ROWS, "broken": INVALID_ROWS, "empty": []}
    results = checks.run_checks(
        {name: make_df(spark, rows, SCHEMA) for name, rows in models.items()},
        dict.fromkeys(models, [check for check, _ in suite]),
    )
    assert {(r.model, r.check_name, r.column_name): r.failures for r in results} == {
        (model, check.name, check.column): failures if model == "broken" else 0
        for model in models
        for check, failures in suite
    }
    invalid_df = make_df(spark, INVALID_ROWS, SCHEMA)
    assert [check.violations(invalid_df).count() for check, _ in suite] == [
        failures for _, failures in suite
    ]


@pytest.mark.parametrize(
    ("rows", "status", "named"),
    [
        (VALID_ROWS, "pass", "All 2 checks"),
        ([("a", 1990, 1)], "warn", "t.year between"),
        (INVALID_ROWS, "fail", "t.code not_null"),
    ],
)
def test_alert_lists_checks_that_determined_status(spark, caplog, rows, status, named):
    suite = {
        "t": [checks.not_null("code"), checks.between("year", low=2000).as_warning()]
    }
    with caplog.at_level(logging.INFO, "macropanel"):
        assert (
            checks.log_overall_status(
                checks.run_checks({"t": make_df(spark, rows, SCHEMA)}, suite)
            )
            == status
        )
    assert named in caplog.text
    assert ";" not in caplog.text


def test_audit_counts_each_violation_type(spark):
    contract = Declaration(SCHEMA, required=["code", "year"], key=["code", "year"])
    valid_df = make_df(spark, VALID_ROWS, SCHEMA)
    assert contract.audit(valid_df).complies
    assert contract.audit(valid_df.limit(0)) == AuditResult(0, 0, 0, 0)
    assert contract.audit(make_df(spark, INVALID_ROWS, SCHEMA)) == AuditResult(
        0, null_rows=3, duplicate_keys=1, row_count=6
    )

    schema_drift_df = valid_df.selectExpr(
        "code", "string(amount) AS amount", "1 AS extra"
    )
    assert contract.mismatched_columns(schema_drift_df) == ["year", "amount", "extra"]
    assert not contract.audit(schema_drift_df).complies
