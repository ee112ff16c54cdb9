"""Grade-file jobs against DuckDB, plus the small hand-made grade file."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import grades
from tests.oracle import assert_same

CASES = [
    ("grade_records_validation", grades.GRADE_RECORDS_VALIDATION_SQL),
    ("grade_report_sorted", grades.GRADE_REPORT_SORTED_SQL),
    ("grade_quarantine_counts", grades.GRADE_QUARANTINE_COUNTS_SQL),
    ("students_by_campus", grades.STUDENTS_BY_CAMPUS_SQL),
    ("failures_by_campus_course", grades.FAILURES_BY_CAMPUS_COURSE_SQL),
    ("student_gpa", grades.STUDENT_GPA_SQL),
    ("retake_list", grades.RETAKE_LIST_SQL),
    ("campus_list", grades.CAMPUS_LIST_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_against_sql(spark, request, which, name, sql, scratch_dir):
    tables = request.getfixturevalue(which)
    job = getattr(grades, name)
    kwargs = {"out_dir": os.path.join(scratch_dir, name)} if "out_dir" in job.__code__.co_varnames else {}
    assert_same(job(spark, tables, **kwargs), tables, sql)


def test_approx_students_within_five_percent(spark, sf001):
    exact = dict(grades.students_by_campus(spark, sf001).collect())
    est = dict(grades.approx_students_by_campus(spark, sf001).collect())
    assert exact.keys() == est.keys()
    for campus, n in exact.items():
        assert abs(est[campus] - n) <= 0.05 * n


def _write_lines(spark, folder, lines):
    rows = [tuple(x.split(",")) for x in lines]
    spark.createDataFrame(rows, "roll string, course string, grade string").write.parquet(
        os.path.join(folder, "grade_records.parquet")
    )


SMALL = [
    "95K0002,ML,B", "94K0001,ML,A", "19K0003,ML,F", "00K0001,DB,F",
    "18L0007,DB,A", "18L0007,DB,A", "18L0007,ML,D", "99L0009,DB,F",
    # made-up malformed lines for the quarantine: short roll, bad campus, withdrawn grade
    "18L007,DB,A", "18X0007,DB,A", "18L0008,DB,W",
]


def test_small_grade_file(spark, scratch_dir):
    _write_lines(spark, scratch_dir, SMALL)
    out = os.path.join(scratch_dir, "out")
    report = grades.grade_report_sorted(spark, scratch_dir, out_dir=out).orderBy("position").collect()
    assert [(r.roll, r.course) for r in report] == [
        ("95K0002", "ML"), ("00K0001", "DB"), ("99L0009", "DB"), ("18L0007", "DB"), ("18L0007", "ML"),
    ]
    assert [r.bucket for r in report] == [3, 3, 4, 4, 4]
    assert report[0].line == "(Campus=K,Year=95,RollNo=95K0002,Subject=ML,Grade=B)"
    assert dict(grades.students_by_campus(spark, scratch_dir).collect()) == {"K": 2, "L": 2}
    fails = {(r.campus, r.course): r.n_failures for r in grades.failures_by_campus_course(spark, scratch_dir).collect()}
    assert fails == {("K", "DB"): 1, ("L", "DB"): 1}
    gpa = {r.roll: r.gpa for r in grades.student_gpa(spark, scratch_dir).collect()}
    assert gpa == {"18L0007": 2.5, "95K0002": 3.0, "00K0001": 0.0, "99L0009": 0.0}
    quarantined = spark.read.parquet(os.path.join(out, "quarantine")).select("roll", "reason").collect()
    assert sorted(map(tuple, quarantined)) == [("18L0008", "grade"), ("18L007", "roll"), ("18X0007", "roll")]
    # each bucket folder holds its lines in position order
    written = spark.read.parquet(os.path.join(out, "records")).where("bucket = 4")
    positions = [r.position for r in written.select("position", F.input_file_name()).collect()]
    assert positions == sorted(positions)
