"""DuckDB SQL equivalents of the demographics queries."""

from caseloom.plans.sql import is_listed, lookup, label_blank, parse_strict_date

CONTACT_DEMOGRAPHICS = f"""
SELECT contact_id, first_name || last_name || birth_date AS person_key,
    CASE lower(rtrim(gender, ' '))
        WHEN 'man/boy' THEN 'Male' WHEN 'woman/girl' THEN 'Female'
        WHEN 'a gender identity not listed' THEN 'Other' WHEN 'declined to answer' THEN 'Unknown'
        WHEN '' THEN if(rtrim(sex_at_birth, ' ') = '', 'Unknown', sex_at_birth) ELSE gender END AS gender,
    preferred_language,
    CASE WHEN rtrim(ethnicity, ' ') = '' THEN 'Unknown'
        WHEN ethnicity ILIKE '%another group or groups. please specify%'
            THEN if(rtrim(ethnicity_text, ' ') = '', 'Unknown', ethnicity_text)
        WHEN regexp_matches(
            ethnicity, '(?i)i do not identify as any specific ethnic or cultural group|declined to answer'
        ) THEN 'Unknown' ELSE ethnicity END AS ethnicity,
    (2021 - year({parse_strict_date("birth_date")}))::INT AS age,
    zip, coalesce({lookup("zip_main", "zip")}, permanent_borough) AS borough
FROM (SELECT *, if(current_zip <> '' AND current_zip <> permanent_zip, current_zip, permanent_zip) AS zip FROM contacts)
"""

_EXPOSED_WITH_INTAKE = f"""
SELECT * FROM ({CONTACT_DEMOGRAPHICS}) JOIN contact_results USING (contact_id)
WHERE record_type = 'Exposed' AND intake_completed IS NOT NULL
    AND contact_id IN (SELECT contact_id FROM interactions WHERE record_type = 'Contact Intake')
"""
_FILLED_BOROUGH = f"coalesce(nullif(borough, ''), {lookup('zip_backfill', 'zip')})"
_AGE_GROUP = """CASE WHEN age BETWEEN 0 AND 14 THEN '0-14' WHEN age BETWEEN 75 AND 120 THEN '75+'
    WHEN age BETWEEN 15 AND 74 THEN ((age - 5) // 10 * 10 + 5) || '-' || ((age - 5) // 10 * 10 + 14) END"""

MONTHLY_EXPOSED_COHORT = f"""
SELECT DISTINCT person_key, gender, preferred_language, ethnicity, if(race = '', 'Missing', race) AS race, age, zip,
    borough, at_home_testing, intake_completed
FROM ({_EXPOSED_WITH_INTAKE}) LEFT JOIN contact_races USING (contact_id)
WHERE strftime(intake_completed, '%Y-%m') = '2020-12'
"""

BOROUGH_MISSINGNESS_FUNNEL = f"""
SELECT count(*) AS total_rows, count(*) FILTER (lacks) AS missing_borough,
    count(*) FILTER (lacks AND zip <> '') AS missing_with_zip,
    count(*) FILTER (lacks AND zip <> '' AND filled <> '') AS recovered, missing_borough - recovered AS still_missing
FROM (SELECT zip, coalesce(borough, '') = '' AS lacks, {_FILLED_BOROUGH} AS filled FROM ({MONTHLY_EXPOSED_COHORT}))
"""

MONTHLY_DEMOGRAPHIC_REPORT = f"""
WITH placed AS (
    SELECT *, {_FILLED_BOROUGH} AS place, {label_blank("at_home_testing")} AS reply FROM ({MONTHLY_EXPOSED_COHORT})
), by_column AS (
    SELECT *, unnest([place, NULL]) AS column_key FROM placed WHERE place <> ''
), by_dimension AS (
    SELECT reply, column_key, unnest(['Overall', 'Gender', 'Preferred Language', 'Race', 'Age Group']) AS dimension,
        unnest([NULL, gender, preferred_language, race, {_AGE_GROUP}]) AS detail
    FROM by_column
), cells AS (
    SELECT dimension, level, if(level > 0, reply, NULL) AS answer, if(level > 1, detail, NULL) AS category,
        column_key AS borough, count(*) AS n
    FROM (SELECT *, unnest(if(dimension = 'Overall', [0, 1], [0, 1, 2])) AS level FROM by_dimension) GROUP BY ALL
)
SELECT cells.*, 100 * n / total AS pct,
    printf('%d.%d%%', (2000 * n + total) // (2 * total) // 10, (2000 * n + total) // (2 * total) % 10) AS pct_label
FROM cells JOIN (SELECT column_key, count(*) AS total FROM by_column GROUP BY ALL)
    ON borough IS NOT DISTINCT FROM column_key
"""

DEMOGRAPHIC_REPORT_OUTLINE = f"""
WITH report AS ({MONTHLY_DEMOGRAPHIC_REPORT}), lines AS (
    SELECT dimension, level, answer, category, map(list(coalesce(borough, '')), list(pct_label)) AS labels,
        (SELECT list(DISTINCT borough ORDER BY borough) FROM report WHERE borough IS NOT NULL) AS boroughs
    FROM report GROUP BY dimension, level, answer, category
)
SELECT dimension,
    row_number() OVER (PARTITION BY dimension ORDER BY answer NULLS LAST, level, category NULLS LAST)::INT AS row_no,
    level, ['Total', answer, ''][level + 1] AS answer_label,
    if(level = 2, coalesce(category, 'NA'), '') AS category_label, boroughs || ['Total'] AS headers,
    list_transform(boroughs || [''], lambda name: coalesce(labels[name], '-')) AS cells
FROM lines
"""

MONTHLY_TESTING_TREND = f"""
WITH monthly AS (
    SELECT date_trunc('month', intake_completed)::DATE AS month, place AS borough, count(*) AS intakes,
        count(*) FILTER (at_home_testing = 'Yes') AS yes_count, 100 * yes_count / intakes AS yes_pct
    FROM (SELECT *, {_FILLED_BOROUGH} AS place FROM ({_EXPOSED_WITH_INTAKE})) WHERE place <> '' GROUP BY 1, 2
)
SELECT this.*, earlier.yes_pct AS previous_yes_pct
FROM monthly this
LEFT JOIN monthly earlier ON earlier.borough = this.borough AND earlier.month + INTERVAL 1 MONTH = this.month
"""

CROSSTAB_CUSTOM_MEASURE = f"""
WITH cells AS (
    SELECT record_type, outcome, count(*) AS n
    FROM (SELECT {label_blank("record_type")} AS record_type, {label_blank("outcome")} AS outcome FROM interactions)
    GROUP BY CUBE (record_type, outcome) HAVING n > 0
)
SELECT cell.*, 100 * cell.n / by_row.n AS row_pct, 100 * cell.n / by_column.n AS column_pct,
    row_pct / (100 * by_column.n / (SELECT count(*) FROM interactions)) AS lift
FROM cells cell
JOIN cells by_row ON by_row.record_type IS NOT DISTINCT FROM cell.record_type AND by_row.outcome IS NULL
JOIN cells by_column ON by_column.outcome IS NOT DISTINCT FROM cell.outcome AND by_column.record_type IS NULL
"""

ZIP_BOROUGH_CONFLICTS = f"""
WITH stated AS (
    SELECT permanent_zip AS zip, nullif(permanent_borough, '') AS borough,
        {lookup("zip_main", "permanent_zip")} AS main_borough,
        {lookup("zip_backfill", "permanent_zip")} AS backfill_borough,
        count(*) OVER (PARTITION BY permanent_zip, permanent_borough) AS votes
    FROM contacts WHERE permanent_zip <> ''
)
SELECT zip, main_borough, backfill_borough, count(*) AS contact_count, count(borough) AS stated_count,
    first(borough ORDER BY votes DESC, borough) FILTER (borough IS NOT NULL) AS top_stated_borough,
    count(*) FILTER (borough <> coalesce(main_borough, backfill_borough)) AS conflict_count
FROM stated GROUP BY ALL
"""

CONTACT_RULE_COUNTS = f"""
WITH tested AS (
    SELECT *, {is_listed("permanent_zip", "zip_main", "zip_backfill")} AS listed FROM contacts
), outcomes AS (
    SELECT date_trunc('month', modified_at)::DATE AS month,
        unnest(['last_name_present', 'birth_date_valid', 'zip_format', 'zip_listed']) AS rule_name,
        unnest([last_name, birth_date, permanent_zip, permanent_zip]) AS given,
        unnest([
            last_name <> '', {parse_strict_date("birth_date")} <= modified_at::DATE,
            regexp_full_match(permanent_zip, '[0-9]{{5}}'), listed
        ]) IS NOT TRUE AS fails
    FROM tested
)
SELECT month, rule_name, count(*) AS checked, count(*) FILTER (fails) AS failed,
    count(DISTINCT [given]) FILTER (fails) AS distinct_bad_values, failed = 0 AS passed
FROM outcomes GROUP BY month, rule_name
"""
