"""DuckDB SQL equivalents of the outreach queries."""

from caseloom.plans.demographics.sql import CONTACT_DEMOGRAPHICS
from caseloom.plans.outreach.forms import LIST_QUESTIONS, TEXT_QUESTIONS
from caseloom.plans.sql import (
    answer,
    answer_values,
    is_listed,
    lookup,
    normalize_whitespace,
)

_ANSWER_COLUMNS = [
    f"{answer_values(title)} AS {name}" for name, title in LIST_QUESTIONS.items()
]
_ANSWER_COLUMNS += [
    f"{answer(title)} AS {name}" for name, title in TEXT_QUESTIONS.items()
]


def _utc_to_local(utc_ts: str) -> str:
    return f"timezone('America/New_York', timezone('UTC', {utc_ts}))"


def _local_to_utc(local_ts: str) -> str:
    """Convert to UTC using the DST offset if it round-trips, else standard time. Ambiguous times take the earlier instant."""
    return f"({local_ts} + to_hours(if({_utc_to_local(f'{local_ts} + INTERVAL 4 HOUR')} = {local_ts}, 4, 5)))"


_OUTREACH_CTES = rf"""
answered AS (
    SELECT seq, response_id, submitted_at, respondent_email, edit_url, {", ".join(_ANSWER_COLUMNS)}
    FROM form_submissions WHERE form_name = 'outreach'
), dated AS (
    SELECT *, left(zip_label, 5) AS zip, substr(zip_label, 9) AS borough,
        status IS NOT DISTINCT FROM 'Canceled' AS canceled,
        CASE WHEN regexp_full_match(month_day, '\d\d-\d\d') THEN try_cast(
            (year(submitted_at) + (month_day[:2] < strftime(submitted_at, '%m'))::INT) || '-' || month_day AS DATE
        ) END AS event_date,
        CASE WHEN regexp_full_match(duration, '\d\d:[0-5]\d(:\d\d)?')
            THEN duration[:2]::INT * 60 + duration[4:5]::INT END AS duration_minutes,
        CASE WHEN regexp_full_match(start_time, '([01]\d|2[0-3]):[0-5]\d') THEN start_time::TIME END AS clock
    FROM answered
), started AS (
    SELECT *, {_local_to_utc("event_date + clock")} AS start_instant FROM dated
), forms AS (
    SELECT *, strftime(start_instant, '%Y-%m-%dT%H:%M:%S.000Z') AS start_utc,
        strftime({_local_to_utc(f"{_utc_to_local('start_instant')} + to_minutes(duration_minutes)")},
            '%Y-%m-%dT%H:%M:%S.000Z') AS end_utc,
        {lookup("calendars", "borough")} AS calendar
    FROM started
), current AS (
    FROM forms QUALIFY seq = max(seq) OVER (PARTITION BY response_id) AND NOT canceled
), invited AS (
    SELECT response_id, respondent_email AS email, [0] AS place FROM current
    UNION ALL
    SELECT response_id, {normalize_whitespace("entry_value")}, [1, directory.seq]
    FROM (SELECT response_id, unnest(staff) AS name FROM current)
    JOIN lookup_lists directory ON list_name = 'staff_directory' AND {normalize_whitespace("entry_key")} = name
), guests AS (
    SELECT response_id, row_number() OVER (PARTITION BY response_id ORDER BY min(place))::INT AS guest_no, email
    FROM invited WHERE email <> '' GROUP BY response_id, email
)
"""

OUTREACH_ANSWERS = f"WITH {_OUTREACH_CTES} SELECT * EXCLUDE (submitted_at, respondent_email, edit_url) FROM answered"

OUTREACH_SCHEDULE = f"""
WITH {_OUTREACH_CTES} SELECT seq, response_id, event_date, duration_minutes, start_utc, end_utc FROM forms
"""

OUTREACH_GUEST_LISTS = f"WITH {_OUTREACH_CTES} FROM guests"

OUTREACH_UNINVITED_STAFF = f"""
WITH {_OUTREACH_CTES}
SELECT staff_name, count(DISTINCT response_id) AS event_count
FROM (SELECT response_id, unnest(staff) AS staff_name FROM current)
WHERE NOT EXISTS (
    FROM lookup_lists
    WHERE list_name = 'staff_directory' AND {normalize_whitespace("entry_key")} = staff_name AND {normalize_whitespace("entry_value")} <> ''
) GROUP BY staff_name
"""

CURRENT_EVENTS = f"""
WITH {_OUTREACH_CTES}
SELECT response_id, seq, title, status, zip, borough, calendar,
    coalesce(
        MAP {{'Blue': 7, 'Green': 2, 'Yellow': 5, 'Orange': 6, 'Red': 11}}[{lookup("zip_colors", "zip_label")}], 1
    ) AS color_id,
    start_utc, end_utc, coalesce(emails, []) AS guests, partners, edit_url
FROM current
LEFT JOIN (SELECT response_id, list(email ORDER BY guest_no) AS emails FROM guests GROUP BY ALL) USING (response_id)
"""

CALENDAR_TEXTS = f"""
WITH {_OUTREACH_CTES}
SELECT response_id, coalesce(title, '') AS summary, concat(address, '\n', borough, ', NY ', zip) AS location,
    concat(description, '\n\nEvent Status: ', status, '\n\nUpdate Event: \n', edit_url) AS description
FROM current WHERE end_utc IS NOT NULL
"""

CALENDAR_ACTIONS = f"""
WITH {_OUTREACH_CTES}, targeted AS (
    SELECT seq, response_id, canceled, unnest(['borough', 'citywide']) AS target,
        unnest([calendar, 'cal-citywide']) AS own
    FROM forms
), walked AS (
    SELECT *, lag(canceled) OVER edits AS was_canceled, lag(own) OVER edits AS earlier
    FROM targeted WINDOW edits AS (PARTITION BY response_id, target ORDER BY seq)
)
SELECT seq, target, response_id, was_canceled IS NULL AS is_new,
    CASE WHEN was_canceled IS NOT FALSE THEN if(canceled, if(is_new, 'record', 'none'), 'insert')
        WHEN canceled THEN 'delete' WHEN own IS DISTINCT FROM earlier THEN 'move' ELSE 'update' END AS action,
    CASE WHEN action IN ('insert', 'update', 'move') THEN own WHEN action = 'delete' THEN earlier END AS calendar,
    CASE WHEN action = 'move' THEN earlier END AS previous_calendar
FROM walked
"""

OUTREACH_EVENT_PARTNERS = f"""
WITH {_OUTREACH_CTES}
SELECT response_id, generate_subscripts(partners, 1)::INT AS partner_no, unnest(partners) AS partner, month_day,
    start_time, title, address, borough, zip, description, event_type, initiative, target_market
FROM current
"""

ALERT_ENVELOPES = f"""
WITH {_OUTREACH_CTES}, in_need AS (
    SELECT *, if(
        list_has_any(resource_needs, ['Communications', 'Intergovernmental Affairs', 'Testing Site']),
        'specialist', 'general'
    ) AS audience
    FROM forms WHERE NOT canceled AND len(resource_needs) > 0
)
SELECT seq, response_id, resource_needs AS needs, audience, coalesce((
        SELECT string_agg(nullif({normalize_whitespace("entry_value")}, ''), ',' ORDER BY entry.seq) FROM lookup_lists entry
        WHERE list_name = 'alert_recipients' AND entry_key = audience
    ), '') AS recipients,
    respondent_email AS reply_to, concat(title, ' - Resources Needed') AS subject
FROM in_need
"""

STAFF_DOUBLE_BOOKINGS = f"""
WITH {_OUTREACH_CTES}, bookings AS (
    SELECT DISTINCT unnest(staff) AS staff_name, response_id, start_utc, end_utc FROM current WHERE end_utc > start_utc
)
SELECT this.*, count(*) AS overlap_count
FROM bookings this JOIN bookings other ON other.staff_name = this.staff_name AND other.response_id <> this.response_id
    AND other.start_utc < this.end_utc AND this.start_utc < other.end_utc
GROUP BY ALL
"""

OUTREACH_COVERAGE_BY_ZIP = f"""
WITH {_OUTREACH_CTES}, facts AS (
    SELECT zip, event_date AS day, true AS is_event FROM current
    UNION ALL
    SELECT zip, intake_completed::DATE, false FROM ({CONTACT_DEMOGRAPHICS}) JOIN contact_results USING (contact_id)
    WHERE record_type = 'Exposed'
)
SELECT zip, date_trunc('month', day)::DATE AS month, count(*) FILTER (is_event) AS event_count,
    count(*) FILTER (NOT is_event) AS exposure_count, 1000 * event_count / nullif(exposure_count, 0) AS events_per_1000
FROM facts WHERE day IS NOT NULL AND {is_listed("zip", "zip_main", "zip_backfill")} GROUP BY 1, 2
"""
