"""DuckDB SQL equivalents of the account queries."""

from caseloom.plans.sql import WHITE_SPACE, answer, answer_text, is_listed, lookup


def _cell_value_sql(header: str) -> str:
    return f"coalesce(cells[len(header) + 1 - list_position(list_reverse(header), '{header}')], '')"


def _missing_column_sql(header: str, column: str) -> str:
    return f"if(bool_and({column} <> ''), [], ['{header}'])"


_EMAIL_PART_PATTERN = f"[^{WHITE_SPACE}@]+"

ACCOUNT_CTES = f"""
forms AS (
    SELECT *, (submitted_at + INTERVAL 300 MINUTE)::DATE AS business_date, coalesce(upload_cells[1], []) AS header,
        CASE {answer("How many accounts do you need created?")}
            WHEN 'I need to create more than 1 new user account' THEN 'bulk'
            WHEN 'I need one account created for myself' THEN 'self'
            WHEN 'I do not need to create any accounts at this time.' THEN 'none' ELSE 'other' END AS kind,
        {answer_text("First Name")} AS own_first, {answer_text("Last Name")} AS own_last,
        {answer_text("Email Address")} AS own_email, {answer_text("Name of Organization")} AS own_org,
        {answer_text("Please upload spreadsheet here.")} AS url
    FROM form_submissions WHERE form_name = 'account'
), requests AS (
    SELECT seq, 1 AS row_no, kind AS request_kind, own_first AS first_name, own_last AS last_name, own_email AS email,
        own_org AS org
    FROM forms WHERE kind = 'self'
    UNION ALL
    SELECT seq, 1, kind, {answer_text("User First Name")}, {answer_text("User Last Name")},
        {answer_text("User Email Address")}, {answer_text("Organization Name")}
    FROM forms WHERE kind = 'other'
    UNION ALL
    SELECT seq, place::INT - 1, kind, {_cell_value_sql("First Name")}, {_cell_value_sql("Last Name")}, {_cell_value_sql("Email")},
        {_cell_value_sql("Organization Name")}
    FROM (SELECT seq, kind, header, unnest(upload_cells) cells, generate_subscripts(upload_cells, 1) place FROM forms)
    WHERE kind = 'bulk' AND place > 1
), marked AS (
    SELECT *, NOT {is_listed("org", "approved_orgs")} AS unknown,
        row_no = min(row_no) OVER (PARTITION BY seq, org) AS is_first_use,
        NOT regexp_full_match(email, '{_EMAIL_PART_PATTERN}@{_EMAIL_PART_PATTERN}[.]{_EMAIL_PART_PATTERN}') AS bad_email
    FROM requests
), offenders AS (
    SELECT seq, count(row_no) AS user_rows,
        {_missing_column_sql("First Name", "first_name")} || {_missing_column_sql("Last Name", "last_name")} || {_missing_column_sql("Email", "email")}
            || {_missing_column_sql("Organization Name", "org")} AS missing_columns,
        coalesce(list(first_name || ' ' || last_name ORDER BY row_no)
            FILTER (bad_email AND list_contains(header, 'Email')), []) AS bad_email_names,
        coalesce(list(org ORDER BY row_no)
            FILTER (unknown AND is_first_use AND list_contains(header, 'Organization Name')), []) AS unknown_orgs
    FROM forms LEFT JOIN marked USING (seq) WHERE kind = 'bulk' GROUP BY seq
), verdicts AS (
    SELECT *, len(missing_columns) = 0 AS required_ok, len(bad_email_names) = 0 AS email_ok,
        len(unknown_orgs) = 0 AS org_ok, required_ok AND email_ok AND org_ok AS all_ok
    FROM offenders
), admitted AS (
    SELECT requests.* FROM requests LEFT JOIN verdicts USING (seq) WHERE all_ok IS NOT FALSE
    QUALIFY request_kind = 'bulk' OR seq = min(seq) OVER (PARTITION BY email)
), registry AS (
    SELECT printf('N-%05d', row_number() OVER (ORDER BY seq, row_no)) AS uid, seq, row_no, business_date,
        printf(
            'B-%s-%02d', strftime(business_date, '%m%d'), dense_rank() OVER (PARTITION BY business_date ORDER BY seq)
        ) AS batch_id,
        first_name, last_name, email, org, {lookup("org_ids", "org")} AS org_id
    FROM admitted JOIN forms USING (seq)
), outcomes AS (
    FROM forms LEFT JOIN (SELECT seq, batch_id, count(*) AS users FROM registry GROUP BY ALL) USING (seq)
)
"""

FORM_SUBMISSION_SCAN = """
SELECT seq, item.title AS title, form_name, submitted_at, response_id, item_no, given[1] AS answer,
    given AS answer_values
FROM (
    SELECT *, coalesce(list_filter(item.vals, lambda val: val IS NOT NULL), []) AS given
    FROM (SELECT *, unnest(answers) AS item, generate_subscripts(answers, 1)::INT AS item_no FROM form_submissions)
)
WHERE item.title IS NOT NULL QUALIFY item_no = max(item_no) OVER (PARTITION BY seq, item.title)
"""

ACCOUNT_REQUESTS = f"WITH {ACCOUNT_CTES} FROM requests"

UPLOAD_VALIDATION = f"WITH {ACCOUNT_CTES} FROM verdicts"

UPLOAD_ROW_ERRORS = f"""
WITH {ACCOUNT_CTES}
SELECT * EXCLUDE (fails) FROM (
    SELECT seq, row_no, unnest(['first_name_present', 'last_name_present', 'email_format', 'org_approved']) rule_name,
        unnest([first_name, last_name, email, org]) AS bad_value,
        unnest([first_name = '', last_name = '', bad_email, unknown OR org = '']) AS fails
    FROM marked WHERE request_kind = 'bulk'
) WHERE fails
"""

ACCOUNT_INTAKE = f"WITH {ACCOUNT_CTES} FROM registry"

ACCOUNT_DAY_INDEX = f"""
WITH {ACCOUNT_CTES}
SELECT business_date, count(users) AS submission_count, coalesce(sum(users), 0)::BIGINT AS user_count,
    coalesce(arg_max(submitted_at, seq) FILTER (users > 0), arg_min(submitted_at, seq)) AS last_submitted
FROM outcomes GROUP BY ALL
"""

ACCOUNT_DUPLICATE_REQUESTS = f"""
WITH {ACCOUNT_CTES}
SELECT request.seq, request.email, count(*) OVER (PARTITION BY request.seq) AS match_count, uid AS original_uid,
    batch_id AS original_batch_id, account.first_name AS original_first_name, account.last_name AS original_last_name,
    account.org AS original_org, own_first || ' ' || own_last AS requested_by_name, own_email AS requested_by_email,
    submitted_at AS requested_at
FROM requests request
JOIN registry account ON account.email = request.email AND account.seq < request.seq
JOIN forms ON forms.seq = account.seq
WHERE request_kind <> 'bulk'
QUALIFY row_number() OVER (PARTITION BY request.seq ORDER BY account.seq, account.row_no) = 1
"""

LOGGED_REQUESTS = f"""
WITH {ACCOUNT_CTES}
SELECT seq, strftime(submitted_at, '%-m/%-d/%y %-I:%M %p') AS submitted, business_date,
    coalesce(batch_id, '') AS batch_id, own_first AS first_name, own_last AS last_name, own_email AS email,
    own_org AS org, if(kind = 'bulk', url, 'N/A') AS upload_url, coalesce(required_ok::VARCHAR, 'N/A') AS required_ok,
    coalesce(email_ok::VARCHAR, 'N/A') AS email_ok, coalesce(org_ok::VARCHAR, 'N/A') AS org_ok,
    coalesce(all_ok::VARCHAR, 'N/A') AS all_ok, 'pending' AS message_status
FROM outcomes LEFT JOIN verdicts USING (seq) WHERE kind <> 'none'
"""

REPLY_OUTCOMES = f"""
WITH {ACCOUNT_CTES}
SELECT seq, own_email AS to_address,
    CASE WHEN users > 0 THEN 'success' WHEN kind = 'bulk' THEN 'failure' ELSE 'duplicate' END AS outcome,
    strftime(submitted_at, '%-m/%-d/%y at %-I:%M %p') AS submitted_text,
    CASE WHEN kind <> 'bulk' THEN NULL
        WHEN regexp_full_match(name, '([^%]|%[0-9A-Fa-f]{{2}})*') THEN coalesce(try(url_decode(name)), name)
        ELSE name END AS file_name,
    'pending' AS status
FROM (SELECT *, string_split(url, '/')[-1] AS name FROM outcomes) WHERE kind <> 'none'
"""
