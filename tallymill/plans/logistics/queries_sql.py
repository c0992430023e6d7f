"""DuckDB SQL reference implementations of the logistics queries."""

_ASSIGNED_DATE = r"""
    CASE WHEN regexp_matches(date_assigned, '^\d{4}-\d\d-\d\d') AND date_assigned NOT LIKE '0000%'
         THEN TRY_CAST(date_assigned[:10] AS DATE) END"""

_PERSONNEL_JOIN_UNITS = (
    "logistics_personnel p JOIN logistics_units u ON p.unit_id = u.unit_id"
)
_UNITS_LEFT_JOIN_PERSONNEL = (
    "logistics_units u LEFT JOIN logistics_personnel p ON p.unit_id = u.unit_id"
)
_HEADCOUNT = "(SELECT count(*) FROM logistics_personnel p WHERE p.unit_id = u.unit_id)"

ALL_LOGISTICS_UNITS = "FROM logistics_units"

ALL_PERSONNEL = "FROM logistics_personnel"

HIGH_SUPPLY_UNITS = "FROM logistics_units WHERE supplies_available > 1500"

EASTERN_UNITS = "FROM logistics_units WHERE base_location IN ('Харків', 'Дніпро')"

TOP_SUPPLY_UNITS = """
SELECT row_number() OVER (ORDER BY supplies_available DESC NULLS LAST, unit_id NULLS FIRST,
                                   unit_name NULLS FIRST, base_location NULLS FIRST) AS row_no, *
FROM logistics_units
QUALIFY row_no <= 3
"""

AVERAGE_SUPPLIES = (
    "SELECT avg(supplies_available) AS average_supplies FROM logistics_units"
)

DRIVERS = "FROM logistics_personnel WHERE job_position = 'Водій'"

MANAGERS = "FROM logistics_personnel WHERE contains(job_position, 'Менеджер')"

RECENT_EMPLOYEES = (
    f"FROM logistics_personnel WHERE {_ASSIGNED_DATE} > DATE '2022-03-01'"
)

FIRST_HALF_2022_EMPLOYEES = f"""
SELECT *, row_number() OVER (ORDER BY {_ASSIGNED_DATE}, date_assigned, employee_id NULLS FIRST,
                                      employee_name NULLS FIRST, job_position NULLS FIRST,
                                      unit_id NULLS FIRST) AS row_no
FROM logistics_personnel
WHERE {_ASSIGNED_DATE} BETWEEN DATE '2022-01-01' AND DATE '2022-06-30'
"""

SENIOR_EMPLOYEES = f"""
SELECT row_number() OVER (ORDER BY {_ASSIGNED_DATE} NULLS FIRST, employee_id NULLS FIRST, employee_name NULLS FIRST,
                                   job_position NULLS FIRST, unit_id NULLS FIRST,
                                   date_assigned NULLS FIRST) AS row_no, *
FROM logistics_personnel
QUALIFY row_no <= 5
"""

POSITIONS_COUNT = """
SELECT job_position, count(*) AS employee_count,
       row_number() OVER (ORDER BY count(*) DESC, job_position DESC NULLS LAST) AS row_no
FROM logistics_personnel
GROUP BY job_position
"""

EMPLOYEES_BY_MONTH = f"""
SELECT assigned_month, count(*) AS employee_count,
       row_number() OVER (ORDER BY assigned_month NULLS FIRST) AS row_no
FROM (SELECT strftime({_ASSIGNED_DATE}, '%Y-%m') AS assigned_month FROM logistics_personnel)
GROUP BY assigned_month
"""

EMPLOYEES_WITH_UNITS = f"""
SELECT employee_id, employee_name, job_position, unit_name, base_location FROM {_PERSONNEL_JOIN_UNITS}
"""

CAPITAL_EMPLOYEES = f"""
SELECT employee_id, employee_name, job_position, base_location FROM {_PERSONNEL_JOIN_UNITS} WHERE base_location = 'Київ'
"""

EMPLOYEES_IN_LOW_SUPPLY_UNITS = f"""
SELECT employee_id, employee_name, job_position, unit_name, supplies_available
FROM {_PERSONNEL_JOIN_UNITS}
WHERE supplies_available < ({AVERAGE_SUPPLIES})
"""

EMPLOYEES_PER_UNIT = f"""
SELECT u.unit_id, unit_name, count(employee_id) AS employee_count,
       row_number() OVER (ORDER BY count(employee_id) DESC, u.unit_id DESC NULLS LAST,
                                   unit_name DESC NULLS LAST) AS row_no
FROM {_UNITS_LEFT_JOIN_PERSONNEL}
GROUP BY u.unit_id, unit_name
"""

UNITS_WITH_EMPLOYEE_COUNT = f"""
SELECT unit_name, {_HEADCOUNT} AS employee_count, supplies_available, base_location FROM logistics_units u
"""

UNITS_WITH_EMPLOYEE_NAMES = f"""
SELECT u.unit_id, unit_name, count(employee_id) AS employee_count,
       string_agg(employee_name, ', ' ORDER BY employee_id NULLS FIRST, employee_name) AS employee_names
FROM {_UNITS_LEFT_JOIN_PERSONNEL}
GROUP BY u.unit_id, unit_name
"""

UNITS_WITHOUT_EMPLOYEES = f"FROM logistics_units u WHERE {_HEADCOUNT} = 0"

SENIOR_EMPLOYEES_PER_UNIT = f"""
SELECT unit_id,
       row_number() OVER (PARTITION BY unit_id
                          ORDER BY assigned_day, employee_id NULLS FIRST,
                                   employee_name NULLS FIRST) AS row_no,
       employee_id, employee_name, assigned_day
FROM (SELECT *, {_ASSIGNED_DATE} AS assigned_day FROM logistics_personnel)
WHERE assigned_day IS NOT NULL AND unit_id IN (SELECT unit_id FROM logistics_units)
QUALIFY row_no <= 5
"""

STAFFING_BY_BASE = f"""
SELECT base_location, count(*) AS unit_count,
       count(*) FILTER (headcount = 0) AS unstaffed_units,
       coalesce(sum(supplies_available), 0)::BIGINT AS total_supplies,
       sum(headcount)::BIGINT AS employee_count,
       total_supplies / nullif(employee_count, 0) AS supplies_per_employee
FROM (SELECT *, {_HEADCOUNT} AS headcount FROM logistics_units u)
GROUP BY base_location
"""

ASSIGNMENTS_BY_BASE_AND_PERIOD = f"""
WITH pairs AS (SELECT base_location, {_ASSIGNED_DATE} AS day FROM {_PERSONNEL_JOIN_UNITS} WHERE day IS NOT NULL)
SELECT 'year' AS grain, date_trunc('year', day)::DATE AS period_start, base_location,
       strftime(day, '%Y') AS period_label, count(*) AS employee_count
FROM pairs GROUP BY ALL
UNION ALL
SELECT 'quarter', date_trunc('quarter', day)::DATE, base_location,
       'Q' || quarter(day) || strftime(day, ' %Y'), count(*)
FROM pairs GROUP BY ALL
"""

LOGISTICS_PERSONNEL_EXPORT = """
SELECT employee_id, nullif(employee_name, '') AS employee_name, nullif(job_position, '') AS job_position,
       unit_id, nullif(date_assigned, '') AS date_assigned
FROM logistics_personnel
"""

LOGISTICS_CONSTRAINT_CHECK = """
WITH counts AS (
    SELECT 'logistics_units' AS table_name, count(*) AS checked_rows,
           count(*) - count(unit_id) AS key_missing,
           count(unit_id) - count(DISTINCT unit_id) AS key_repeated,
           count(*) - count(unit_name) AS name_missing,
           NULL AS unit_unknown
    FROM logistics_units
    UNION ALL
    SELECT 'logistics_personnel', count(*), count(*) - count(employee_id),
           count(employee_id) - count(DISTINCT employee_id), count(*) - count(employee_name),
           count(unit_id) FILTER (NOT EXISTS (FROM logistics_units u WHERE u.unit_id = p.unit_id))
    FROM logistics_personnel p
)
SELECT table_name, rule_name, checked_rows, violations
FROM counts UNPIVOT (violations FOR rule_name IN (key_missing, key_repeated, name_missing, unit_unknown))
"""

UNIT_HEADCOUNT_STREAM = f"""
SELECT DISTINCT unit_id, {_HEADCOUNT} AS employee_count FROM logistics_units u WHERE unit_id IS NOT NULL
UNION ALL
SELECT NULL, count(*) FROM logistics_personnel ANTI JOIN logistics_units USING (unit_id)
"""
