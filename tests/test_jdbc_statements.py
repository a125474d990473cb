"""Text of the JDBC merge statements: identifiers quoted, no values, clauses per mode."""

from tidewater.plans.replication import TRIPS_SPEC
from tidewater.sinks.jdbc import merge_statement, quote, staging_name
from tidewater.spec import TableSpec


def test_convergent_statement():
    sql = merge_statement("DRIVER_TRIPS", "STG_1", TRIPS_SPEC)
    assert sql.startswith('MERGE INTO "DRIVER_TRIPS" T USING "STG_1" S ON T."TRIPID" = S."TRIPID" ')
    assert "WHEN MATCHED AND S.\"_action\" = 'DELETE' THEN DELETE" in sql
    assert 'UPDATE SET "DRIVERID" = S."DRIVERID", "TIMECOMPLETED" = S."TIMECOMPLETED"' in sql
    assert sql.endswith('VALUES (S."TRIPID", S."DRIVERID", S."TIMECOMPLETED")')
    assert "_is_update" not in sql


def test_literal_statement_updates_only_on_update_flag():
    sql = merge_statement("DRIVER_TRIPS", "STG_1", TRIPS_SPEC, mode="literal")
    assert "S.\"_is_update\" THEN UPDATE SET" in sql


def test_key_only_table_has_no_update_clause_and_quotes_names():
    spec = TableSpec("s:t", 'odd"name', ("A", "B"), (("A", "INT"), ("B", "VARCHAR")))
    sql = merge_statement(spec.destination, staging_name(spec.destination, "q", 3), spec)
    assert "UPDATE" not in sql
    assert quote('odd"name') == '"odd""name"'
    assert 'T."A" = S."A" AND T."B" = S."B"' in sql
