"""DuckDB SQL reference queries for the school cases workflow."""

from caseloom.plans.sql import lookup

CODED_CASES = f"""(
    SELECT *, {lookup("school_codes", "school_code")} AS state_code, list_filter(
        list_transform([0, 1, 2, 3], lambda ahead: reported_at::DATE + ahead),
        lambda day: isodow(day) <= 5 AND day + TIME '15:45' >= reported_at
    )[1] AS report_date
    FROM school_cases
)"""
CASE_COUNTS = """count(*) FILTER (person_type = 'Student') AS student_cases,
    count(*) FILTER (person_type = 'Employee') AS employee_cases"""
_IN_WINDOW = "reported_at > TIMESTAMP '2020-12-18 15:45:00' AND reported_at <= TIMESTAMP '2020-12-21 15:45:00'"

DAILY_SCHOOL_REPORT = f"""
SELECT roster.* REPLACE (
    DATE '2020-12-21' AS report_date, coalesce(counts.student_cases, 0) AS student_cases,
    coalesce(counts.employee_cases, 0) AS employee_cases
)
FROM school_roster roster
LEFT JOIN (SELECT state_code, {CASE_COUNTS} FROM {CODED_CASES} WHERE {_IN_WINDOW} GROUP BY ALL) counts
    ON counts.state_code = roster.state_code
"""

SCHOOL_CASE_AUDIT_SUBSETS = f"""
WITH day AS (SELECT case_id, reported_at, person_type, school_code, state_code FROM {CODED_CASES} WHERE {_IN_WINDOW})
SELECT 'with_NA' AS subset, * FROM day
UNION ALL SELECT 'no_NA', * FROM day WHERE state_code IS NOT NULL
UNION ALL SELECT 'Students_no_NA', * FROM day WHERE state_code IS NOT NULL AND person_type = 'Student'
UNION ALL SELECT 'Employees_no_NA', * FROM day WHERE state_code IS NOT NULL AND person_type = 'Employee'
"""

SCHOOL_REPORT_BACKFILL = f"""
WITH cases AS {CODED_CASES}, templates AS (
    SELECT unnest((SELECT list(DISTINCT report_date) FROM cases WHERE reported_at IS NOT NULL)) AS report_date,
        row_no, state_code
    FROM school_roster
)
SELECT report_date, row_no, state_code, {CASE_COUNTS}
FROM templates LEFT JOIN cases USING (report_date, state_code) GROUP BY ALL
"""

SCHOOL_LATE_CASES = f"""
SELECT report_date, count(*) AS case_count, count(*) FILTER (entered_at > report_date + TIME '15:45') AS late_count,
    count(*) - count(entered_at) AS unknown_count,
    max(entered_at) FILTER (entered_at > report_date + TIME '15:45') AS last_entered,
    100 * late_count / case_count AS late_pct
FROM {CODED_CASES} WHERE reported_at IS NOT NULL GROUP BY report_date
"""

SCHOOL_UNMATCHED_CODES = f"""
SELECT school_code, state_code,
    CASE WHEN state_code IS NOT NULL THEN 'not_on_roster' WHEN school_code <> '' THEN 'unmapped'
        ELSE 'no_code' END AS reason,
    count(*) AS case_count, min(reported_at) AS first_reported, max(reported_at) AS last_reported
FROM {CODED_CASES} ANTI JOIN school_roster USING (state_code) GROUP BY ALL
"""

SCHOOL_ROLLING_CASES = f"""
WITH cases AS (
    SELECT state_code, case_id, reported_at::DATE AS day FROM {CODED_CASES} WHERE person_type IN ('Student', 'Employee')
), schools AS (
    SELECT state_code, first(students_enrolled::BIGINT + staff_total ORDER BY row_no) AS population
    FROM school_roster GROUP BY ALL
)
SELECT state_code, case_date, count(DISTINCT case_id) FILTER (day = case_date) AS day_cases,
    count(DISTINCT case_id) AS week_cases, population,
    CASE WHEN population > 0 THEN 1000 * week_cases / population END AS week_rate
FROM (SELECT DISTINCT state_code, day AS case_date FROM cases)
JOIN cases USING (state_code) JOIN schools USING (state_code)
WHERE case_date - day BETWEEN 0 AND 6 GROUP BY state_code, case_date, population
"""
