"""DuckDB SQL equivalents of the training queries."""

from caseloom.plans.accounts.sql import ACCOUNT_CTES
from caseloom.plans.sql import answer_text, lookup

SLOT_TIME_KEY = "strftime(slot_start, '%-I:%M')"
_SLOT_TEXT = "strftime(slot_start, '%A %-m/%-d/%y at %-I:%M %p')"

TRAINING_ROSTERS = rf"""
SELECT seq, printf('N-%05d', row_number() OVER (ORDER BY seq)) AS uid, slot_label,
    CASE WHEN regexp_full_match(substr(slot_label, 5), '\d\d?/\d\d?/\d\d \d\d?:\d\d [AP]M')
        THEN try_strptime(regexp_replace(substr(slot_label, 5), '/(\d\d) ', '/20\1 '), '%m/%d/%Y %I:%M %p')
    END AS slot_start,
    row_number() OVER (PARTITION BY slot_label ORDER BY seq) AS roster_position,
    strftime(submitted_at, '%-m/%-d/%y %-I:%M %p') AS signed_up,
    first_name, last_name, first_name || ' ' || last_name AS full_name, email, org
FROM (
    SELECT *, {answer_text("Scheduled Trainings")} AS slot_label, {answer_text("First Name")} AS first_name,
        {answer_text("Last Name")} AS last_name, {answer_text("Email")} AS email, {answer_text("Organization")} AS org
    FROM form_submissions WHERE form_name = 'training'
)
"""

TRAINING_SLOT_LINKS = f"""
SELECT slot_label, slot_start, row_number() OVER (ORDER BY slot_start NULLS LAST, slot_label) AS slot_order,
    count(*) AS signup_count, string_agg(email, '; ' ORDER BY seq) AS emails,
    'mailto:coordinator@training.example?bcc=' || emails || '&subject='
        || replace('Training on ' || {_SLOT_TEXT}, ' ', '%20') AS compose_link
FROM ({TRAINING_ROSTERS}) GROUP BY slot_label, slot_start
"""

CONFIRMATION_DETAILS = f"""
SELECT seq, email AS to_address, {_SLOT_TEXT} AS slot_text, {lookup("slot_url", SLOT_TIME_KEY)} AS url,
    {lookup("slot_phone", SLOT_TIME_KEY)} AS phone, {lookup("slot_meeting_id", SLOT_TIME_KEY)} AS meeting_id,
    'pending' AS status
FROM ({TRAINING_ROSTERS}) WHERE slot_start IS NOT NULL
"""

_LINKS = ", ".join(
    f"coalesce({lookup('settings', repr(name))}, '')"
    for name in ("video", "slides", "script", "faq", "roles")
)
_RECIPIENT_CTES = f"""
days AS (
    SELECT slot_start::DATE AS training_day,
        ['coordinator@training.example'] || list(email ORDER BY slot_start, seq) AS given
    FROM ({TRAINING_ROSTERS}) WHERE slot_start IS NOT NULL GROUP BY ALL
), addressed AS (
    SELECT *, list_filter(given, lambda email, place: email <> '' AND list_position(given, email) = place) AS emails
    FROM days
)
"""

DISTINCT_RECIPIENTS = f"""
WITH {_RECIPIENT_CTES}
SELECT training_day, generate_subscripts(emails, 1) AS recipient_no, unnest(emails) AS email FROM addressed
"""

FOLLOW_UP_RECIPIENTS = f"""
WITH {_RECIPIENT_CTES}
SELECT training_day, strftime(training_day, '%a %-m/%-d/%y') AS day_label, array_to_string(emails, ',') AS bcc,
    len(emails) AS recipient_count, [{_LINKS}] AS links, 'pending' AS status
FROM addressed
"""

TRAINED_WITHOUT_ACCOUNT = f"""
WITH {ACCOUNT_CTES}, trained AS (
    SELECT lower(trim(email, ' ')) AS email, arg_max(org, seq) AS org, count(*) AS signup_count,
        max(slot_start) AS last_slot
    FROM ({TRAINING_ROSTERS}) WHERE slot_start < DATE '2021-10-01' GROUP BY 1
)
SELECT *, email IN (SELECT lower(trim(email, ' ')) FROM requests) AS was_requested
FROM trained WHERE email <> '' AND email NOT IN (SELECT lower(trim(email, ' ')) FROM registry)
"""
