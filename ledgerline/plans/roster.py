"""Roster printouts: padded, pipe-delimited text copies of the workforce tables.

Each ``roster_sheets`` row is one printed line.  Line 1 of a sheet names the
columns; other lines that are not blank are data.  Cells are split on '|'
with no quoting, stripped of spaces and tabs, and a blank cell is NULL.
Cells bind to columns by the header's names, so sheets may order columns
differently.  A typed column accepts only its exact text form:

* ids and integers: an optional '-' and ASCII digits that fit the type;
* dates: an existing ``yyyy-MM-dd`` day;
* money: an optional '-', digits and up to two decimals that fit the
  declared DECIMAL type.

Anything else becomes NULL and marks the row ``malformed``, as does a cell
count that differs from the header's.  The header of each sheet is joined to
its lines by ``sheet_id``, so parsing is one distributed join plus column
expressions, with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.cells import (classify_cell, date_value, decimal_value, exceeds_decimal,
                                        exceeds_varchar, int_value, invalid, long_value, split_cells,
                                        split_trim, strip_pad, with_computed)
from ledgerline.sources.tables import DECIMAL_LIMITS, VARCHAR_LIMITS

SHEET_KEY = ["sheet_id", "line_no"]

# Typed columns of each printout kind: name -> converter of the trimmed cell.
STAFF_COLUMNS = {
    "emp_id": long_value,
    "emp_name": None,
    "job_name": None,
    "manager_id": long_value,
    "hire_date": date_value,
    "salary": lambda c: decimal_value(c, 10, 2),
    "commission": lambda c: decimal_value(c, 7, 2),
    "dep_id": long_value,
}
DEPARTMENT_COLUMNS = {
    "dep_id": long_value,
    "dep_name": None,
    "dep_location": None,
}
GRADE_COLUMNS = {
    "grade": long_value,
    "min_salary": int_value,
    "max_salary": int_value,
}


def headers(sheets: DataFrame) -> DataFrame:
    """(sheet_id, header): the trimmed column names from line 1 of each sheet."""
    return (sheets.filter(F.col("line_no") == 1)
            .select(F.col("sheet_id").alias("_hid"),
                    F.transform(split_cells(F.col("line"), "|"), lambda c: strip_pad(c)).alias("header")))


def data_lines(sheets: DataFrame) -> DataFrame:
    """Lines after line 1 that are not blank, with their sheet's header attached."""
    data = sheets.filter((F.col("line_no") > 1) & (strip_pad(F.col("line")) != ""))
    h = headers(sheets)
    return data.join(h, data["sheet_id"] == h["_hid"], "left").drop("_hid")


def _bind(header: Column, cells: Column, name: str) -> Column:
    pos = F.coalesce(F.array_position(header, F.lit(name)), F.lit(0)).cast("int")
    return F.when(pos > 0, F.try_element_at(cells, pos))


def parse_sheets(sheets: DataFrame, sheet_name: str, columns: dict, keep=("printed_at",)) -> DataFrame:
    """Typed rows of the sheets named ``sheet_name``, one per data line."""
    lines = with_computed(data_lines(sheets.filter(F.col("sheet_name") == sheet_name)),
                          "_cells", split_trim(F.col("line"), "|"))
    header, cells = F.col("header"), F.col("_cells")
    raws = {name: _bind(header, cells, name) for name in columns}
    lines = with_computed(lines, "_typed", F.struct(*[
        (convert(raws[name]) if convert is not None else raws[name]).alias(name)
        for name, convert in columns.items()]))
    outs, bad = [], F.lit(False)
    for name, convert in columns.items():
        typed = F.col(f"_typed.{name}")
        outs.append(typed.alias(name))
        if convert is not None:
            bad = bad | F.coalesce(invalid(raws[name], typed), F.lit(False))
    count_differs = F.coalesce(F.size(cells) != F.size(header), F.lit(True))
    return lines.select(*SHEET_KEY, *keep, *outs, (count_differs | bad).alias("malformed"))


def parse_staff(sheets: DataFrame) -> DataFrame:
    """Employee printouts as typed rows."""
    return parse_sheets(sheets, "employees", STAFF_COLUMNS)


def parse_departments(sheets: DataFrame) -> DataFrame:
    """Department printouts as typed rows."""
    return parse_sheets(sheets, "department", DEPARTMENT_COLUMNS)


def parse_grades(sheets: DataFrame, with_printed_at: bool = False) -> DataFrame:
    """Salary-grade printouts as typed rows."""
    return parse_sheets(sheets, "salary_grade", GRADE_COLUMNS, keep=("printed_at",) if with_printed_at else ())


def cell_kinds(sheets: DataFrame) -> DataFrame:
    """Every cell of every data line: position, header name, trimmed value and kind."""
    lines = data_lines(sheets)
    exploded = lines.select(*SHEET_KEY, "header",
                            F.posexplode(split_cells(F.col("line"), "|")).alias("_pos", "_raw"))
    cell = F.nullif(strip_pad(F.col("_raw")), F.lit(""))
    position = (F.col("_pos") + 1).cast("int")
    return exploded.select(*SHEET_KEY, position.alias("position"),
                           F.try_element_at(F.col("header"), position).alias("column"),
                           cell.alias("cell"), classify_cell(cell).alias("kind"))


def required_values(sheets: DataFrame) -> DataFrame:
    """Parsed printout rows whose key is missing or invalid."""
    staff = parse_staff(sheets).filter(F.col("emp_id").isNull()).select(*SHEET_KEY, F.lit("employees").alias("sheet_name"))
    deps = parse_departments(sheets).filter(F.col("dep_id").isNull()).select(*SHEET_KEY, F.lit("department").alias("sheet_name"))
    grades = parse_grades(sheets).filter(F.col("grade").isNull()).select(*SHEET_KEY, F.lit("salary_grade").alias("sheet_name"))
    return staff.unionByName(deps).unionByName(grades)


def key_violations(sheets: DataFrame) -> DataFrame:
    """Employee ids printed on more than one line of the same sheet."""
    return (parse_staff(sheets).filter(F.col("emp_id").isNotNull())
            .groupBy("sheet_id", "emp_id").agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 1))


def department_orphans(sheets: DataFrame, departments: DataFrame) -> DataFrame:
    """Printed employees whose non-NULL department id is not in the department table."""
    staff = parse_staff(sheets).filter(F.col("dep_id").isNotNull()).select(*SHEET_KEY, "emp_id", "dep_id")
    deps = departments.select(F.col("dep_id").alias("_dep"))
    return staff.join(deps, staff["dep_id"] == deps["_dep"], "left_anti")


def type_bound_violations(sheets: DataFrame) -> DataFrame:
    """Printed cells too long for their VARCHAR or too large for their DECIMAL column."""
    cells = cell_kinds(sheets).filter(F.col("cell").isNotNull())
    limit = F.lit(None).cast("string")
    for name, n in VARCHAR_LIMITS.items():
        limit = F.when((F.col("column") == name) & exceeds_varchar(F.col("cell"), n),
                       F.lit(f"VARCHAR({n})")).otherwise(limit)
    for name, (p, s) in DECIMAL_LIMITS.items():
        limit = F.when((F.col("column") == name) & exceeds_decimal(F.col("cell"), p, s),
                       F.lit(f"DECIMAL({p},{s})")).otherwise(limit)
    return (cells.select(*SHEET_KEY, "column", "cell", limit.alias("limit"))
            .filter(F.col("limit").isNotNull()))


_LINES_CTE = r"""
h AS (
  SELECT sheet_id, list_transform(string_split(line, '|'), lambda x: trim(x, ' ' || chr(9))) AS header
  FROM roster_sheets WHERE line_no = 1
), d AS (
  SELECT r.sheet_id, r.sheet_name, r.printed_at, r.line_no, r.line, h.header,
         list_transform(string_split(r.line, '|'), lambda x: NULLIF(trim(x, ' ' || chr(9)), '')) AS cells
  FROM roster_sheets r LEFT JOIN h ON h.sheet_id = r.sheet_id
  WHERE r.line_no > 1 AND trim(r.line, ' ' || chr(9)) <> ''
)"""


def _cell_sql(name: str) -> str:
    return f"cells[COALESCE(list_position(header, '{name}'), 0)]"


def _long_sql(name: str) -> str:
    c = _cell_sql(name)
    return f"CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"


def _int_sql(name: str) -> str:
    c = _cell_sql(name)
    return f"CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"


def _date_sql(name: str) -> str:
    c = _cell_sql(name)
    return f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({c} AS DATE) END"


def _dec_sql(name: str, p: int) -> str:
    c = _cell_sql(name)
    return (f"CASE WHEN regexp_full_match({c}, '-?[0-9]+([.][0-9]{{1,2}})?') "
            f"THEN TRY_CAST({c} AS DECIMAL({p},2)) END")


def _parse_sql(sheet: str, typed: dict, text: list, keep: str) -> str:
    sel = []
    bad = []
    for name, expr in typed.items():
        sel.append(f"{expr} AS {name}")
        bad.append(f"({_cell_sql(name)} IS NOT NULL AND {expr} IS NULL)")
    for name in text:
        sel.append(f"{_cell_sql(name)} AS {name}")
    return f"""
WITH {_LINES_CTE}, t AS (
  SELECT sheet_id, line_no, {keep} {', '.join(sel)},
         COALESCE(len(cells) <> len(header), TRUE) OR {' OR '.join(bad)} AS malformed
  FROM d WHERE sheet_name = '{sheet}'
)"""


_STAFF_CTE = _parse_sql("employees", {
    "emp_id": _long_sql("emp_id"), "manager_id": _long_sql("manager_id"), "hire_date": _date_sql("hire_date"),
    "salary": _dec_sql("salary", 10), "commission": _dec_sql("commission", 7), "dep_id": _long_sql("dep_id"),
}, ["emp_name", "job_name"], "printed_at,")

_DEPARTMENT_CTE = _parse_sql("department", {"dep_id": _long_sql("dep_id")}, ["dep_name", "dep_location"], "printed_at,")

_GRADE_CTE = _parse_sql("salary_grade", {
    "grade": _long_sql("grade"), "min_salary": _int_sql("min_salary"), "max_salary": _int_sql("max_salary"),
}, [], "")

ROSTER_STAFF_PARSE_SQL = _STAFF_CTE + """
SELECT sheet_id, line_no, printed_at, emp_id, emp_name, job_name, manager_id, hire_date, salary, commission,
       dep_id, malformed FROM t
"""

ROSTER_DEPARTMENT_PARSE_SQL = _DEPARTMENT_CTE + """
SELECT sheet_id, line_no, printed_at, dep_id, dep_name, dep_location, malformed FROM t
"""

ROSTER_GRADE_PARSE_SQL = _GRADE_CTE + """
SELECT sheet_id, line_no, grade, min_salary, max_salary, malformed FROM t
"""

ROSTER_CELL_KINDS_SQL = f"""
WITH {_LINES_CTE}, e AS (
  SELECT sheet_id, line_no, header, UNNEST(string_split(line, '|')) AS raw,
         generate_subscripts(string_split(line, '|'), 1) AS position
  FROM d
)
SELECT sheet_id, line_no, CAST(position AS INTEGER) AS position, header[position] AS "column",
       NULLIF(trim(raw, ' ' || chr(9)), '') AS cell,
       CASE WHEN NULLIF(trim(raw, ' ' || chr(9)), '') IS NULL THEN 'null'
            WHEN regexp_full_match(trim(raw, ' ' || chr(9)), '[0-9]+') THEN 'integer'
            ELSE 'text' END AS kind
FROM e
"""

ROSTER_REQUIRED_VALUES_SQL = f"""
SELECT sheet_id, line_no, 'employees' AS sheet_name FROM ({ROSTER_STAFF_PARSE_SQL}) WHERE emp_id IS NULL
UNION ALL
SELECT sheet_id, line_no, 'department' FROM ({ROSTER_DEPARTMENT_PARSE_SQL}) WHERE dep_id IS NULL
UNION ALL
SELECT sheet_id, line_no, 'salary_grade' FROM ({ROSTER_GRADE_PARSE_SQL}) WHERE grade IS NULL
"""

ROSTER_KEY_VIOLATIONS_SQL = f"""
SELECT sheet_id, emp_id, COUNT(*) AS rows FROM ({ROSTER_STAFF_PARSE_SQL})
WHERE emp_id IS NOT NULL GROUP BY sheet_id, emp_id HAVING COUNT(*) > 1
"""

ROSTER_DEPARTMENT_ORPHANS_SQL = f"""
SELECT sheet_id, line_no, emp_id, dep_id FROM ({ROSTER_STAFF_PARSE_SQL}) s
WHERE dep_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM departments d WHERE d.dep_id = s.dep_id)
"""

ROSTER_TYPE_BOUND_VIOLATIONS_SQL = f"""
WITH k AS ({ROSTER_CELL_KINDS_SQL}), n AS (
  SELECT *, regexp_replace(cell, '^-', '') AS u FROM k WHERE cell IS NOT NULL
), m AS (
  SELECT *, regexp_full_match(cell, '-?[0-9]+([.][0-9]+)?') AS numeric_cell,
         length(ltrim(split_part(u, '.', 1), '0')) AS int_digits,
         length(CASE WHEN position('.' IN u) > 0 THEN split_part(u, '.', 2) ELSE '' END) AS frac_digits
  FROM n
), v AS (
  SELECT sheet_id, line_no, "column", cell,
    CASE
      WHEN "column" = 'commission' AND numeric_cell AND (frac_digits > 2 OR int_digits > 5) THEN 'DECIMAL(7,2)'
      WHEN "column" = 'salary' AND numeric_cell AND (frac_digits > 2 OR int_digits > 8) THEN 'DECIMAL(10,2)'
      WHEN "column" = 'job_name' AND length(cell) > 10 THEN 'VARCHAR(10)'
      WHEN "column" = 'emp_name' AND length(cell) > 15 THEN 'VARCHAR(15)'
      WHEN "column" = 'dep_location' AND length(cell) > 15 THEN 'VARCHAR(15)'
      WHEN "column" = 'dep_name' AND length(cell) > 20 THEN 'VARCHAR(20)'
    END AS "limit"
  FROM m
)
SELECT * FROM v WHERE "limit" IS NOT NULL
"""
