"""DuckDB SQL for the final output tables of the streaming jobs. Each query is the batch equivalent over the full input."""

from caseloom.plans.accounts.sql import ACCOUNT_INTAKE, ACCOUNT_CTES
from caseloom.plans.extracts.sql import (
    PARSED_EXTRACTS,
    latest_records_sql,
    select_fields_sql,
)
from caseloom.plans.schools.sql import CASE_COUNTS, CODED_CASES
from caseloom.plans.sql import answer, lookup
from caseloom.plans.training.sql import SLOT_TIME_KEY, TRAINING_SLOT_LINKS

STREAM_ACCOUNT_REGISTRY = ACCOUNT_INTAKE

STREAM_DAILY_COUNTERS = f"""
WITH {ACCOUNT_CTES}
SELECT business_date, business_date - 1 + TIME '19:00' AS window_start, business_date + TIME '19:00' AS window_end,
    count(*) AS received_count, count(users) AS submission_count, coalesce(sum(users), 0)::BIGINT AS user_count
FROM outcomes GROUP BY business_date
"""

RESPONSE_STATES = f"""
SELECT response_id, seq AS last_seq, count(*) OVER response AS submission_count, is_live, title,
    if(is_live, {lookup("calendars", "borough")}, NULL) AS calendar, edit_url
FROM (
    SELECT *, {answer("Event Status")} IS DISTINCT FROM 'Canceled' AS is_live, {answer("Event Title")} AS title,
        substr({answer("ZIP Code")}, 9) AS borough
    FROM form_submissions WHERE form_name = 'outreach'
) WINDOW response AS (PARTITION BY response_id) QUALIFY seq = max(seq) OVER response
"""

STREAM_SLOT_ROSTERS = f"""
SELECT * EXCLUDE (slot_order), {lookup("slot_url", SLOT_TIME_KEY)} AS url FROM ({TRAINING_SLOT_LINKS})
"""

STREAM_SCHOOL_COUNTS = f"""
SELECT report_date, state_code, {CASE_COUNTS} FROM {CODED_CASES}
WHERE reported_at IS NOT NULL AND state_code IS NOT NULL AND person_type IN ('Student', 'Employee') GROUP BY ALL
"""

STREAM_EXTRACT_UPSERT = f"""
WITH {PARSED_EXTRACTS}
SELECT {select_fields_sql(["result_id", "contact_id", "record_type", "created_at", "intake_completed", "at_home_testing"])},
    {select_fields_sql(["modified_at"])}, file_date
FROM {latest_records_sql("results", "2021-02-17")}
"""
