"""Grade-file jobs: validation, the sorted campus report, and per-campus and per-student summaries.

A grade line is ``roll,course,grade``; the roll packs a two-digit entry year, a
campus letter and a four-digit serial (``97K0012``).  Cohorts 95 to 18 wrap the
century, so the kept years are ``year > 94 or year < 19`` and the cohort used for
sorting is ``1900 + year`` for 95..99 and ``2000 + year`` otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import strip_text
from quarry.operators.aggregates import (
    approx_count_distinct_by,
    count_distinct_by,
    count_where,
    mapped_mean,
)
from quarry.operators.relational import split_valid, with_position
from quarry.session import job_dir
from quarry.sources.sinks import write_partitioned, write_report
from quarry.sources.tables import read_table

CAMPUSES = "PIKLF"
GRADES = ["A", "B", "C", "D", "F"]
# Grade points used for the grade point average.
GRADE_POINTS = {"A": 4, "B": 3, "C": 2, "D": 1, "F": 0}
ROLL_PATTERN = r"^[0-9]{2}[PIKLF][0-9]{4}$"
FIRST_YEAR, LAST_YEAR = 95, 18
N_BUCKETS = 8
GRADE_LINE = "(Campus=%s,Year=%s,RollNo=%s,Subject=%s,Grade=%s)"


def grade_checks() -> list:
    """Named checks of a trimmed grade line, in the order they are reported."""
    return [
        ("roll", F.col("roll").rlike(ROLL_PATTERN)),
        ("course", F.length("course") > 0),
        ("grade", F.col("grade").isin(GRADES)),
    ]


def parse_grades(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Trim fields, upper-case the grade and split into (valid, quarantined with ``reason``)."""
    trimmed = raw.select(
        strip_text("roll").alias("roll"),
        strip_text("course").alias("course"),
        F.upper(strip_text("grade")).alias("grade"),
    )
    return split_valid(trimmed, grade_checks(), reason="reason")


def with_roll_parts(df: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Add ``year`` (int), ``campus``, ``serial`` (text, leading zeros kept) and ``in_range``."""
    year = F.substring("roll", 1, 2).cast("int")
    return df.withColumns(
        {
            "year": year,
            "campus": F.substring("roll", 3, 1),
            "serial": F.substring("roll", 4, 4),
            "in_range": (year > F.lit(first - 1)) | (year < F.lit(last + 1)),
        }
    )


def valid_grades(spark: SparkSession, tables_dir: str, quarantine_to: str | None = None) -> DataFrame:
    """Distinct valid (roll, course, grade) rows with roll parts; optionally write the quarantine."""
    valid, bad = parse_grades(read_table(spark, tables_dir, "grade_records"))
    if quarantine_to:
        bad.write.mode("overwrite").parquet(quarantine_to)
    return with_roll_parts(valid.distinct())


def cohort_grades(spark: SparkSession, tables_dir: str, quarantine_to: str | None = None) -> DataFrame:
    """Valid, de-duplicated rows of cohorts 95 to 18."""
    return valid_grades(spark, tables_dir, quarantine_to).where("in_range")


def grade_records_validation(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validated, de-duplicated grade lines with roll parts; malformed lines quarantined with a reason."""
    base = out_dir or job_dir(spark, "grade_records_validation", tables_dir)
    out = valid_grades(spark, tables_dir, quarantine_to=f"{base}/quarantine")
    return out.select("roll", "year", "campus", "serial", "course", "grade", "in_range")


_TRIM = "trim({c}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
_VALID_SQL = f"""
t as (select {_TRIM.format(c='roll')} as roll, {_TRIM.format(c='course')} as course,
             upper({_TRIM.format(c='grade')}) as grade from grade_records),
v as (select distinct roll, course, grade from t
      where regexp_full_match(roll, '[0-9]{{2}}[PIKLF][0-9]{{4}}') and length(course) > 0
        and grade in ('A', 'B', 'C', 'D', 'F')),
p as (select roll, cast(substr(roll, 1, 2) as int) as year, substr(roll, 3, 1) as campus,
             substr(roll, 4, 4) as serial, course, grade from v)
"""

GRADE_RECORDS_VALIDATION_SQL = f"""
with {_VALID_SQL}
select roll, year, campus, serial, course, grade, (year > 94 or year < 19) as in_range from p
"""


def grade_report_sorted(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The full grade job: clean, keep cohorts 95-18, de-duplicate, sort, number and write.

    Writes (1) the labelled lines into one folder per campus bucket
    (``ascii(campus) mod 8``), each file in position order, (2) the distinct students
    per campus, and (3) the quarantined lines.  Positions come from a distributed
    range sort, so no task holds the whole file.
    """
    base = out_dir or job_dir(spark, "grade_report_sorted", tables_dir)
    rows = cohort_grades(spark, tables_dir, quarantine_to=f"{base}/quarantine")
    cohort = F.when(F.col("year") >= FIRST_YEAR, 1900 + F.col("year")).otherwise(2000 + F.col("year"))
    numbered = with_position(
        rows, [F.col("campus"), cohort, F.col("serial"), F.col("course"), F.col("grade")]
    )
    report = numbered.select(
        F.col("position").cast("long").alias("position"),
        F.pmod(F.ascii("campus"), F.lit(N_BUCKETS)).cast("int").alias("bucket"),
        "campus",
        "year",
        "roll",
        "course",
        "grade",
        F.format_string(
            GRADE_LINE, "campus", F.substring("roll", 1, 2), "roll", "course", "grade"
        ).alias("line"),
    )
    write_partitioned(report.select("bucket", "position", "line"), f"{base}/records", "bucket",
                      sort_within=["position"], fmt="parquet")
    counts = count_distinct_by(rows, "campus", "roll").withColumnRenamed("n", "n_students")
    write_report(counts, f"{base}/students_by_campus", ["campus"])
    return report


GRADE_REPORT_SORTED_SQL = f"""
with {_VALID_SQL},
k as (select * from p where year > 94 or year < 19)
select row_number() over (order by campus,
                          case when year >= 95 then 1900 + year else 2000 + year end,
                          serial, course, grade) as position,
       cast(ascii(campus) % 8 as int) as bucket, campus, year, roll, course, grade,
       '(Campus=' || campus || ',Year=' || substr(roll, 1, 2) || ',RollNo=' || roll
       || ',Subject=' || course || ',Grade=' || grade || ')' as line
from k
"""


def grade_quarantine_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Number of quarantined grade lines per reason, written beside the sorted grade report."""
    base = out_dir or job_dir(spark, "grade_report_sorted", tables_dir)
    _, bad = parse_grades(read_table(spark, tables_dir, "grade_records"))
    counts = bad.groupBy("reason").agg(F.count("*").alias("n_lines"))
    write_report(counts, f"{base}/quarantine_counts", ["reason"])
    return spark.read.schema("reason string, n_lines bigint").parquet(f"{base}/quarantine_counts")


GRADE_QUARANTINE_COUNTS_SQL = f"""
with {_VALID_SQL},
f as (select coalesce(regexp_full_match(roll, '[0-9]{{2}}[PIKLF][0-9]{{4}}'), false) as roll_ok,
             coalesce(length(course) > 0, false) as course_ok,
             coalesce(grade in ('A', 'B', 'C', 'D', 'F'), false) as grade_ok from t)
select case when not roll_ok then 'roll' when not course_ok then 'course' else 'grade' end as reason,
       count(*) as n_lines
from f where not (roll_ok and course_ok and grade_ok) group by reason
"""


def students_by_campus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct students per campus among valid lines of cohorts 95 to 18."""
    rows = cohort_grades(spark, tables_dir)
    return count_distinct_by(rows, "campus", "roll").select("campus", F.col("n").alias("n_students"))


STUDENTS_BY_CAMPUS_SQL = f"""
with {_VALID_SQL}
select campus, count(distinct roll) as n_students from p where year > 94 or year < 19 group by campus
"""


def approx_students_by_campus(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct students per campus (relative standard error ``rsd``).

    Each campus keeps a fixed-size sketch, so memory does not grow with the file.
    Repeated lines cannot raise the estimate, so they are not removed first.
    """
    lines, _ = parse_grades(read_table(spark, tables_dir, "grade_records"))
    rows = with_roll_parts(lines).where("in_range")
    est = approx_count_distinct_by(rows, "campus", "roll", rsd=rsd)
    return est.select("campus", F.col("n_est").alias("n_students_est"))


def failures_by_campus_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct failing records per (campus, course); pairs without a failure are absent."""
    rows = cohort_grades(spark, tables_dir)
    out = count_where(rows, ["campus", "course"], F.col("grade") == "F")
    return out.select("campus", "course", F.col("n").alias("n_failures"))


FAILURES_BY_CAMPUS_COURSE_SQL = f"""
with {_VALID_SQL}
select campus, course, count(*) as n_failures from p
where (year > 94 or year < 19) and grade = 'F' group by campus, course
"""


def student_gpa(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted mean grade points per student over the student's distinct records."""
    rows = cohort_grades(spark, tables_dir)
    out = mapped_mean(rows, "roll", "grade", GRADE_POINTS)
    return out.select("roll", F.col("mean").alias("gpa"), F.col("n").alias("n_records"))


STUDENT_GPA_SQL = f"""
with {_VALID_SQL}
select roll, avg(case grade when 'A' then 4 when 'B' then 3 when 'C' then 2 when 'D' then 1
                 else 0 end)::double as gpa, count(*) as n_records
from p where year > 94 or year < 19 group by roll
"""


def campus_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct campus letters among valid lines of cohorts 95 to 18."""
    return cohort_grades(spark, tables_dir).select("campus").distinct()


CAMPUS_LIST_SQL = f"""
with {_VALID_SQL}
select distinct campus from p where year > 94 or year < 19
"""


def retake_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student's failed courses that the student never passed; students without one are absent."""
    passed = F.col("grade") != "F"
    courses = cohort_grades(spark, tables_dir).groupBy("roll", "campus", "course").agg(F.bool_or(passed).alias("_passed"))
    still_open = courses.where(~F.col("_passed"))
    return still_open.groupBy("roll", "campus").agg(F.array_sort(F.collect_list("course")).alias("courses"))


RETAKE_LIST_SQL = f"""
with {_VALID_SQL},
c as (select roll, campus, course from p where year > 94 or year < 19
      group by roll, campus, course having bool_and(grade = 'F'))
select roll, campus, list(course order by course) as courses from c group by roll, campus
"""
