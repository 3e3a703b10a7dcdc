"""Rebuilding the workforce tables from roster printouts, and merging newer printouts.

Spark's catalog does not enforce keys, lengths or references, so the loader
does: a printed row is *rejected* when it is malformed, has no key, or has
text longer than its column allows; among the accepted rows of one key the
latest printed wins (then the greater sheet id, then the greater line) and
the others are *superseded*.  Departments load first, and an employee whose
department did not load is rejected.  Every rejected row goes to a
quarantine table with its reason.

Tables are external Parquet tables at fixed locations, re-created and
overwritten on every run, so a rerun yields the same tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.ranking import rank_global
from ledgerline.plans import roster
from ledgerline.plans.roster import ROSTER_DEPARTMENT_PARSE_SQL, ROSTER_GRADE_PARSE_SQL, ROSTER_STAFF_PARSE_SQL
from ledgerline.plans.workforce import with_tenure
from ledgerline.sources.catalog import create_table, drop_table, insert_rows, scan_table
from ledgerline.sources.printouts import scan_printouts
from ledgerline.sources.published import PublishedTable
from ledgerline.sources.tables import STAFF, VARCHAR_LIMITS

VERSION_ORDER = ["printed_at", "sheet_id", "line_no"]

EMPLOYEE_COLUMNS = ["emp_id", "emp_name", "job_name", "manager_id", "hire_date", "salary", "commission", "dep_id"]
DEPARTMENT_COLUMNS = ["dep_id", "dep_name", "dep_location"]
GRADE_COLUMNS = ["grade", "min_salary", "max_salary"]

DDL = {
    "department": "dep_id BIGINT NOT NULL, dep_name VARCHAR(20), dep_location VARCHAR(15)",
    "employees": ("emp_id BIGINT NOT NULL, emp_name VARCHAR(15), job_name VARCHAR(10), manager_id BIGINT, "
                  "hire_date DATE, salary DECIMAL(10,2), commission DECIMAL(7,2), dep_id BIGINT"),
    "salary_grade": "grade BIGINT NOT NULL, min_salary INT, max_salary INT",
}


def _too_long(cols) -> Column:
    test = F.lit(False)
    for c in cols:
        test = test | F.coalesce(F.char_length(F.col(c)) > VARCHAR_LIMITS[c], F.lit(False))
    return test


def _screen(parsed: DataFrame, key: str, text_cols) -> DataFrame:
    """Add ``reason``: NULL for an accepted row, else why it is rejected."""
    reason = (F.when(F.col("malformed"), F.lit("malformed"))
              .when(F.col(key).isNull(), F.lit("missing_key"))
              .when(_too_long(text_cols), F.lit("too_long")))
    return parsed.withColumn("reason", reason)


def latest_versions(accepted: DataFrame, key: str, cols) -> DataFrame:
    """One row per key: the latest printed version (a partial aggregate, not a window)."""
    best = accepted.groupBy(key).agg(F.max(F.struct(*VERSION_ORDER, *[c for c in cols if c != key])).alias("w"))
    return best.select(key, *[F.col(f"w.{c}").alias(c) for c in VERSION_ORDER + [c for c in cols if c != key]])


def plan_reload(sheets: DataFrame) -> dict:
    """Screened and resolved rows for each table (no side effects besides checkpoints)."""
    # Each screened table feeds the winners, the counts, the quarantine and the
    # insert, so it is parsed once and checkpointed.
    deps = _screen(roster.parse_departments(sheets), "dep_id", ["dep_name", "dep_location"]).checkpoint(eager=True)
    emps = _screen(roster.parse_staff(sheets), "emp_id", ["emp_name", "job_name"]).checkpoint(eager=True)
    grades = _screen(roster.parse_grades(sheets, with_printed_at=True), "grade", []).checkpoint(eager=True)

    dep_win = latest_versions(deps.filter(F.col("reason").isNull()), "dep_id", DEPARTMENT_COLUMNS)
    grade_win = latest_versions(grades.filter(F.col("reason").isNull()), "grade", GRADE_COLUMNS)
    emp_win = latest_versions(emps.filter(F.col("reason").isNull()), "emp_id", EMPLOYEE_COLUMNS)
    known = dep_win.select(F.col("dep_id").alias("_d"))
    emp_win = emp_win.join(known, emp_win["dep_id"] == known["_d"], "left") \
        .withColumn("reason", F.when(F.col("dep_id").isNotNull() & F.col("_d").isNull(),
                                     F.lit("unknown_department"))).drop("_d")
    return {
        "department": (deps, dep_win.withColumn("reason", F.lit(None).cast("string")), DEPARTMENT_COLUMNS),
        "employees": (emps, emp_win, EMPLOYEE_COLUMNS),
        "salary_grade": (grades, grade_win.withColumn("reason", F.lit(None).cast("string")), GRADE_COLUMNS),
    }


def reload_counts(plan: dict) -> DataFrame:
    """(table_name, loaded, rejected, superseded) for each table, zeros included."""
    tags = None
    for name, (screened, winners, _) in plan.items():
        part = screened.select(F.lit(name).alias("table_name"),
                               F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("kind"))
        won = winners.select(F.lit(name).alias("table_name"),
                             F.when(F.col("reason").isNull(), F.lit("loaded")).otherwise(F.lit("fk")).alias("kind"))
        part = part.unionByName(won)
        tags = part if tags is None else tags.unionByName(part)
    n = lambda *kinds: F.count(F.when(F.col("kind").isin(*kinds), F.lit(1)))
    counts = tags.groupBy("table_name").agg(
        n("loaded").alias("loaded"), n("rejected", "fk").alias("rejected"),
        (n("accepted") - n("loaded") - n("fk")).alias("superseded"))
    names = tags.sparkSession.createDataFrame([(t,) for t in plan], "table_name string")
    return (names.join(counts, "table_name", "left")
            .select("table_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                    for c in ("loaded", "rejected", "superseded")]))


def rejected_rows(plan: dict) -> DataFrame:
    """Quarantine rows: table_name, sheet_id, line_no, reason."""
    out = None
    for name, (screened, winners, _) in plan.items():
        bad = screened.filter(F.col("reason").isNotNull()).select(
            F.lit(name).alias("table_name"), "sheet_id", "line_no", "reason")
        fk = winners.filter(F.col("reason").isNotNull()).select(
            F.lit(name).alias("table_name"), "sheet_id", "line_no", "reason")
        part = bad.unionByName(fk)
        out = part if out is None else out.unionByName(part)
    return out


def reload_workforce(spark: SparkSession, sheets: DataFrame, database: str, location: str) -> DataFrame:
    """Drop, create and load department, employees and salary_grade; return the counts.

    ``location`` is a folder shared by the cluster; each load puts the tables
    and the ``workforce_rejects`` quarantine in a new sub-folder of it, so
    whoever has opened the tables of an earlier load can go on reading them.
    """
    location = f"{location}/{uuid.uuid4().hex}"
    plan = plan_reload(sheets)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in ("employees", "department", "salary_grade", "workforce_rejects"):
        drop_table(spark, f"{database}.{name}")
    for name in ("department", "employees", "salary_grade"):
        create_table(spark, f"{database}.{name}", DDL[name], f"{location}/{name}")
    create_table(spark, f"{database}.workforce_rejects",
                 "table_name STRING, sheet_id BIGINT, line_no INT, reason STRING", f"{location}/workforce_rejects")
    for name in ("department", "employees", "salary_grade"):
        _, winners, cols = plan[name]
        insert_rows(winners.filter(F.col("reason").isNull()).select(*cols), f"{database}.{name}", overwrite=True)
    insert_rows(rejected_rows(plan), f"{database}.workforce_rejects", overwrite=True)
    return reload_counts(plan)


def merge_candidates(sheets: DataFrame, departments: DataFrame) -> DataFrame:
    """Latest valid printed version of each employee, ready to replace the table row."""
    parsed = roster.parse_staff(sheets)
    ok = parsed.filter(~F.col("malformed") & F.col("emp_id").isNotNull() & ~_too_long(["emp_name", "job_name"]))
    deps = departments.select(F.col("dep_id").alias("_d"))
    ok = ok.join(deps, ok["dep_id"] == deps["_d"], "left") \
        .filter(F.col("dep_id").isNull() | F.col("_d").isNotNull()).drop("_d")
    return latest_versions(ok, "emp_id", EMPLOYEE_COLUMNS).select(*EMPLOYEE_COLUMNS)


def merge_staff(staff: DataFrame, candidates: DataFrame) -> DataFrame:
    """Upsert: a candidate replaces its employee's row; other rows are kept; new ids are added."""
    kept = staff.select(*EMPLOYEE_COLUMNS).join(candidates.select("emp_id"), "emp_id", "left_anti")
    return kept.unionByName(candidates.select(*EMPLOYEE_COLUMNS))


def merge_staff_table(table: PublishedTable, sheets: DataFrame, departments: DataFrame) -> DataFrame:
    """Merge newer printouts into the stored employee table; returns the new table.

    The merged rows are written beside the old ones and then published, so a
    stop leaves the old table, and whoever reads it can go on.  Merging the
    same printouts again changes nothing.
    """
    candidates = merge_candidates(sheets, departments).checkpoint(eager=True)
    table.change(lambda now: {"employees": table.write(merge_staff(_stored_staff(table, now), candidates))})
    return _stored_staff(table, table.current()[1])


def store_staff(staff: DataFrame, table: PublishedTable) -> None:
    """Store the employee table for later merges, unless it is there."""
    if not table.current()[0]:
        folder = table.write(staff.select(*EMPLOYEE_COLUMNS))
        table.change(lambda now: None if now else {"employees": folder})


def _stored_staff(table: PublishedTable, content: dict) -> DataFrame:
    return table.spark.read.schema(STAFF).parquet(content["employees"])


def change_log(staff: DataFrame, candidates: DataFrame) -> DataFrame:
    """Every value that merging ``candidates`` changes in ``staff``: emp_id, column, old_value, new_value.

    Values are given as text.  A new employee has NULL in all old columns, the
    id included.  Only rows with a candidate can change, so no others are read
    into the comparison.
    """
    names = {name: f"_old_{name}" for name in EMPLOYEE_COLUMNS}
    old = staff.select(*[F.col(name).alias(as_old) for name, as_old in names.items()])
    both = candidates.join(old, candidates["emp_id"] == old["_old_emp_id"], "left")
    cells = [F.struct(F.lit(name).alias("column"), F.col(as_old).cast("string").alias("old_value"), F.col(name).cast("string").alias("new_value"))
             for name, as_old in names.items()]
    return both.select("emp_id", F.inline(F.array(*cells))).where("not old_value <=> new_value")


def tenure_list(department: DataFrame, employees: DataFrame, as_of=None) -> DataFrame:
    """The loaded staff with department names, ranked and sorted by days employed, unknown hire dates first."""
    named = with_tenure(employees, as_of).join(department.select("dep_id", "dep_name"), "dep_id", "left")
    listed = named.select("emp_id", "emp_name", "job_name", "dep_name", "hire_date", "day_on_work")
    return rank_global(listed, "day_on_work", descending=True, nulls_first=True).orderBy("rank")


def tenure_list_job(spark: SparkSession, files: str, database: str, location: str, as_of=None) -> DataFrame:
    """Load the workforce tables from a folder of printout files, read them back and list the staff by tenure."""
    reload_workforce(spark, scan_printouts(spark, files), database, location)
    return tenure_list(scan_table(spark, f"{database}.department"), scan_table(spark, f"{database}.employees"), as_of)


def _latest_sql(src: str, key: str) -> str:
    return (f"SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY {key} "
            f"ORDER BY printed_at DESC, sheet_id DESC, line_no DESC) AS rn FROM {src} WHERE reason IS NULL) "
            f"WHERE rn = 1")


_LOADED_SQL = f"""
WITH d AS (
  SELECT *, CASE WHEN malformed THEN 'malformed' WHEN dep_id IS NULL THEN 'missing_key'
                 WHEN length(dep_name) > 20 OR length(dep_location) > 15 THEN 'too_long' END AS reason
  FROM ({ROSTER_DEPARTMENT_PARSE_SQL})
), dw AS ({_latest_sql("d", "dep_id")}),
e AS (
  SELECT *, CASE WHEN malformed THEN 'malformed' WHEN emp_id IS NULL THEN 'missing_key'
                 WHEN length(emp_name) > 15 OR length(job_name) > 10 THEN 'too_long' END AS reason
  FROM ({ROSTER_STAFF_PARSE_SQL})
), ew AS ({_latest_sql("e", "emp_id")}),
ef AS (SELECT *, dep_id IS NOT NULL AND dep_id NOT IN (SELECT dep_id FROM dw) AS fk FROM ew),
g AS (
  SELECT gp.*, r.printed_at, CASE WHEN gp.malformed THEN 'malformed' WHEN gp.grade IS NULL THEN 'missing_key' END AS reason
  FROM ({ROSTER_GRADE_PARSE_SQL}) gp JOIN roster_sheets r ON r.sheet_id = gp.sheet_id AND r.line_no = gp.line_no
), gw AS ({_latest_sql("g", "grade")})
"""

WORKFORCE_RELOAD_SQL = f"""{_LOADED_SQL}SELECT 'department' AS table_name, (SELECT COUNT(*) FROM dw) AS loaded,
       (SELECT COUNT(*) FROM d WHERE reason IS NOT NULL) AS rejected,
       (SELECT COUNT(*) FROM d WHERE reason IS NULL) - (SELECT COUNT(*) FROM dw) AS superseded
UNION ALL
SELECT 'employees', (SELECT COUNT(*) FROM ef WHERE NOT fk),
       (SELECT COUNT(*) FROM e WHERE reason IS NOT NULL) + (SELECT COUNT(*) FROM ef WHERE fk),
       (SELECT COUNT(*) FROM e WHERE reason IS NULL) - (SELECT COUNT(*) FROM ew)
UNION ALL
SELECT 'salary_grade', (SELECT COUNT(*) FROM gw), (SELECT COUNT(*) FROM g WHERE reason IS NOT NULL),
       (SELECT COUNT(*) FROM g WHERE reason IS NULL) - (SELECT COUNT(*) FROM gw)
"""

STAFF_MERGE_FROM_ROSTER_SQL = f"""
WITH p AS ({ROSTER_STAFF_PARSE_SQL}), c AS (
  SELECT *, NULL AS reason FROM p
  WHERE NOT malformed AND emp_id IS NOT NULL AND COALESCE(length(emp_name) <= 15, TRUE)
    AND COALESCE(length(job_name) <= 10, TRUE)
    AND (dep_id IS NULL OR dep_id IN (SELECT dep_id FROM departments))
), w AS ({_latest_sql("c", "emp_id")})
SELECT emp_id, emp_name, job_name, manager_id, hire_date, salary, commission, dep_id FROM staff
WHERE emp_id NOT IN (SELECT emp_id FROM w)
UNION ALL
SELECT emp_id, emp_name, job_name, manager_id, hire_date, salary, commission, dep_id FROM w
"""

# Days employed as of 2022-04-01.
TENURE_LIST_SQL = f"""{_LOADED_SQL}, t AS (
  SELECT ef.*, dw.dep_name AS department, CAST(DATE '2022-04-01' - hire_date AS INTEGER) AS day_on_work
  FROM ef LEFT JOIN dw USING (dep_id) WHERE NOT fk
)
SELECT emp_id, emp_name, job_name, department AS dep_name, hire_date, day_on_work, RANK() OVER (ORDER BY day_on_work DESC NULLS FIRST) AS rank FROM t
"""

STAFF_CHANGE_LOG_SQL = f"WITH m AS ({STAFF_MERGE_FROM_ROSTER_SQL}) " + " UNION ALL ".join(
    f"SELECT m.emp_id, '{name}' AS column, CAST(s.{name} AS VARCHAR) AS old_value, CAST(m.{name} AS VARCHAR) AS new_value "
    f"FROM m LEFT JOIN staff s USING (emp_id) WHERE s.{name} IS DISTINCT FROM m.{name}"
    for name in EMPLOYEE_COLUMNS)
