"""Enrolment queries over a university schema.

Inputs (DataFrames):

- ``students``: id, name
- ``transcript``: stud_id, crs_code, semester (one row per course taken; retakes repeat)
- ``courses``: crs_code, dept_id
- ``teaching``: crs_code, semester, prof_id
- ``professors``: id, name

Subqueries are written as semi and anti joins, so Catalyst plans them as
joins (broadcast when a side is small) rather than per-row lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.relational import not_in_join, relational_division


def student_by_id(students: DataFrame, student_id: int) -> DataFrame:
    """Point lookup; the equality reaches the Parquet scan as a pushed filter."""
    return students.where(F.col("id") == F.lit(student_id)).select("id", "name")


def students_in_id_range(students: DataFrame, lo: int, hi: int) -> DataFrame:
    return students.where(F.col("id").between(lo, hi)).select("id", "name")


def students_in_course(students: DataFrame, transcript: DataFrame, course: int) -> DataFrame:
    """Students with at least one transcript row for ``course`` (once each)."""
    takers = transcript.where(F.col("crs_code") == F.lit(course)).select(
        F.col("stud_id").alias("id"))
    return students.join(takers, on="id", how="left_semi").select("id", "name")


def students_of_professor(students: DataFrame, transcript: DataFrame, teaching: DataFrame,
                          professors: DataFrame, name: str) -> DataFrame:
    """Student names per (transcript row, matching teaching row, named
    professor) combination; duplicates are kept."""
    profs = professors.where(F.col("name") == F.lit(name)).select(F.col("id").alias("prof_id"))
    taught = teaching.join(profs, on="prof_id", how="inner").select("crs_code", "semester")
    rows = transcript.join(taught, on=["crs_code", "semester"], how="inner")
    return rows.join(students.select(F.col("id").alias("stud_id"), "name"), on="stud_id",
                     how="inner").select(F.col("name").alias("student_name"))


def _dept_takers(transcript: DataFrame, courses: DataFrame, dept: str) -> DataFrame:
    in_dept = courses.where(F.col("dept_id") == F.lit(dept)).select("crs_code")
    return transcript.join(in_dept, on="crs_code", how="left_semi").select(
        F.col("stud_id").alias("id"))


def students_in_dept_not_other(students: DataFrame, transcript: DataFrame, courses: DataFrame,
                               a: str, b: str) -> DataFrame:
    """Students with a course in department ``a`` and none in ``b``."""
    return (students.join(_dept_takers(transcript, courses, a), on="id", how="left_semi")
                    .join(_dept_takers(transcript, courses, b), on="id", how="left_anti")
                    .select("id", "name"))


def students_not_in_dept_strict(students: DataFrame, transcript: DataFrame, courses: DataFrame,
                                a: str, b: str) -> DataFrame:
    """As ``students_in_dept_not_other`` but with SQL NOT IN semantics: one
    null id in department ``b``'s list empties the result."""
    takers = students.join(_dept_takers(transcript, courses, a), on="id", how="left_semi")
    return not_in_join(takers, _dept_takers(transcript, courses, b), "id").select("id", "name")


def students_with_all_courses(students: DataFrame, transcript: DataFrame, courses: DataFrame,
                              teaching: DataFrame, dept: str) -> DataFrame:
    """Relational division: students whose distinct courses include every
    taught course of ``dept``. Retakes do not count twice; an empty
    requirement gives no rows."""
    required = (teaching.select("crs_code")
                        .join(courses.where(F.col("dept_id") == F.lit(dept)).select("crs_code"),
                              on="crs_code", how="left_semi"))
    pairs = transcript.select(F.col("stud_id").alias("id"), "crs_code")
    complete = relational_division(pairs, required, "id", "crs_code")
    return students.join(complete, on="id", how="left_semi").select("id", "name")
