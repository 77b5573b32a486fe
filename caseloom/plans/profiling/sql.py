"""DuckDB SQL queries for the exact values that the sketches estimate."""

from caseloom.plans.sql import label_blank

EXACT_CONTACTS_REACHED = f"""
SELECT period, record_type, count(*) AS interaction_count, count(DISTINCT contact_id) AS contacts
FROM (
    SELECT strftime(started_at, '%Y-%m') AS period, {label_blank("record_type")} AS record_type, contact_id
    FROM interactions WHERE outcome = 'Completed' AND contact_id IS NOT NULL AND started_at IS NOT NULL
) GROUP BY CUBE (period, record_type) HAVING count(*) > 0
"""

EXACT_FIELD_CARDINALITY = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, field, count(*) FILTER (trim(given, ' ') <> '') AS populated,
        count(DISTINCT given) FILTER (trim(given, ' ') <> '') AS distinct_values
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {table}) UNPIVOT INCLUDE NULLS (given FOR field IN (COLUMNS(*)))
    GROUP BY field
    """ for table in ("contacts", "contact_results", "interactions"))

EXACT_VALUE_COUNTS = """
SELECT field, field_value, count(*) AS occurrences, (SELECT count(*) FROM interactions) AS row_count
FROM (SELECT * EXCLUDE (started_at, duration_seconds, modified_at) FROM interactions)
UNPIVOT (field_value FOR field IN (COLUMNS(*))) GROUP BY field, field_value
"""

SORTED_INTAKE_DELAYS = f"""
SELECT date_trunc('month', intake_completed)::DATE AS month, {label_blank("record_type")} AS record_type,
    list_sort(list((epoch_us(intake_completed) - epoch_us(created_at)) // 1000000)) AS delays
FROM contact_results WHERE intake_completed >= created_at GROUP BY 1, 2
"""
