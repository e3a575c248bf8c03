"""Faults of CSV lines are stored beside the rows; all lines are made up for this test."""

from __future__ import annotations

from carelake.context import RunContext
from carelake.sources.csv_rejects import load_csv

TIME = "2024-05-01T10:00:00.000000Z"
LINES = {
    f'1,7,E11.9,"two\nlines, ""quoted""",1,a.csv,{TIME}': [],
    f"2,,,,,a.csv,{TIME}": [],
    f"3,x1,E11.9,text,1.5,a.csv,{TIME}": [("bad_value", "patient_id", "x1"), ("bad_value", "primary_diagnosis", "1.5")],
    "4,7,E11.9": [("short_line", "diagnosis_description", None)],
    f'5,7,E11.9,"a, b",1,a.csv,{TIME},more,fields': [("long_line", None, "more")],
    '6,7,E11.9,"a, ""b""\nc",1,a.csv,yesterday': [("bad_value", "received_at", "yesterday")],
    f"six,7,E11.9,text,1,a.csv,{TIME}": [("bad_value", "diagnosis_id", "six")],
}


def test_each_fault_gives_a_row(spark, tmp_path):
    header = "diagnosis_id,patient_id,diagnosis_code,diagnosis_description,primary_diagnosis,source_file,received_at"
    (tmp_path / "feed.csv").write_text("\n".join([header, *LINES]) + "\n")
    ctx = RunContext.for_session(spark, "csv-rejects")
    rows, rejects = load_csv(spark, str(tmp_path), "diagnoses", ctx.path("bronze"), ctx.path("rejects"))

    got = sorted(tuple(r) for r in rejects.select("line_text", "problem", "column_name", "field_text").fillna("-").collect())
    assert got == sorted((line, p, c or "-", t or "-") for line, faults in LINES.items() for p, c, t in faults)
    assert {(r["table_name"], r["source_file"]) for r in rejects.collect()} == {("diagnoses", "feed.csv")}
    assert {r["record_id"] for r in rejects.collect()} == {3, 4, 5, 6, None}

    by_id = {r["diagnosis_id"]: r for r in rows.collect()}
    assert len(by_id) == len(LINES)
    assert by_id[1]["diagnosis_description"] == 'two\nlines, "quoted"' and by_id[1]["received_at"] is not None
    assert by_id[3]["patient_id"] is None and by_id[3]["diagnosis_description"] == "text"
    assert by_id[4]["diagnosis_code"] == "E11.9" and by_id[4]["received_at"] is None
