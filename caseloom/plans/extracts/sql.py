"""DuckDB SQL equivalents of the extracts queries."""

from collections.abc import Sequence

from caseloom.plans.extracts.queries import INTERACTION_FIELDS
from caseloom.plans.sql import parse_strict_date

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\r\n][^,\r\n]*|)'
_FILE_NAME_PATTERN = r"'(?:^|/)(interactions|results|contacts)_(\d{4}-\d\d-\d\d)\.csv$'"
_DELIVERY_ORDER_DESC = "file_date DESC, file_path DESC, line_no DESC"


def field(name_expr: str) -> str:
    """Return SQL that looks up a field in a parsed line; ``name_expr`` is a SQL expression for the field name."""
    return f"nullif(fields[list_position(header, {name_expr})], '')"


def select_fields_sql(names: Sequence[str]) -> str:
    """Return a SELECT list that extracts the named fields from a parsed line."""
    return ", ".join(f"{field(repr(name))} AS {name}" for name in names)


def latest_records_sql(root: str, start: str) -> str:
    """Return a subquery for the last accepted line per record in the ``root`` feed's files from ``start`` onward."""
    return f"""(
        SELECT *, {parse_strict_date(f"left({field(repr('modified_at'))}, 10)")} AS modified_date
        FROM accepted WHERE root = '{root}' AND file_date >= DATE '{start}'
        QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY {_DELIVERY_ORDER_DESC}) = 1
    )"""


def _unpivot_table_sql(table: str, start: str) -> str:
    return f"""(
        FROM (SELECT modified_at::DATE AS day, COLUMNS(*)::VARCHAR FROM {table} WHERE modified_at >= DATE '{start}')
        UNPIVOT INCLUDE NULLS (given FOR field IN (COLUMNS(* EXCLUDE (day))))
    )"""


def _table_columns_sql(table: str) -> str:
    return f"""(SELECT list(column_name ORDER BY ordinal_position) FROM information_schema.columns
        WHERE table_name = '{table}')"""


PARSED_EXTRACTS = f"""
split_lines AS (
    SELECT file_path, line_no,
        CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN list_transform(
            regexp_extract_all(',' || line_text, ',({_CSV_FIELD_PATTERN})', 1),
            lambda raw: if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw)
        ) END AS fields
    FROM (SELECT * REPLACE (if(line_no = 1, ltrim(line_text, chr(65279)), line_text) AS line_text) FROM extract_lines)
), files AS (
    SELECT file_path, try_cast(regexp_extract(file_path, {_FILE_NAME_PATTERN}, 2) AS DATE) AS file_date,
        if(file_date IS NULL, NULL, regexp_extract(file_path, {_FILE_NAME_PATTERN}, 1)) AS root,
        regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder,
        coalesce(any_value(fields) FILTER (line_no = 1), []) AS header
    FROM split_lines GROUP BY file_path
), lines AS (
    SELECT *, fields IS NULL OR len(fields) > len(header) AS malformed, {field("root[:-2] || '_id'")} AS record_id
    FROM split_lines JOIN files USING (file_path) WHERE line_no > 1
), accepted AS (FROM lines WHERE NOT malformed AND record_id IS NOT NULL)
"""

CSV_STRING_SCAN = f"""
WITH {PARSED_EXTRACTS}
SELECT file_date, file_path, line_no,
    {", ".join(f"nullif({field(repr(name))}, 'NA') AS {name}" for name in INTERACTION_FIELDS)}
FROM accepted WHERE root = 'interactions'
"""

EXTRACT_SNAPSHOT = f"""
WITH {PARSED_EXTRACTS}
SELECT {select_fields_sql(INTERACTION_FIELDS)}, modified_date, file_date FROM {latest_records_sql("interactions", "2021-08-24")}
"""

SNAPSHOT_PREVIEW = f"""
WITH {PARSED_EXTRACTS}, winners AS {latest_records_sql("interactions", "2021-08-24")}, ends AS (
    (SELECT 'head' AS side, * FROM winners ORDER BY file_date, file_path, line_no LIMIT 5)
    UNION ALL (SELECT 'tail', * FROM winners ORDER BY {_DELIVERY_ORDER_DESC} LIMIT 5)
)
SELECT side, row_number() OVER (PARTITION BY side ORDER BY file_date, file_path, line_no)::INT AS row_no,
    {select_fields_sql(["interaction_id", "modified_at"])}, file_path, line_no
FROM ends
"""

_PERIOD_COUNTS = ", ".join(
    f"""count(day) FILTER (side = 'extract' AND day::VARCHAR LIKE '{month}%') AS {period}_extract,
        count(day) FILTER (side = 'sql' AND day::VARCHAR LIKE '{month}%') AS {period}_sql,
        {period}_extract - {period}_sql AS {period}_variance"""
    for period, month in [("overall", ""), ("aug", "2021-08"), ("sep", "2021-09")]
)
FIELD_QC_REPORT = f"""
WITH {PARSED_EXTRACTS}, delivered AS (
    SELECT *, unnest(list_distinct(header)) AS field FROM {latest_records_sql("interactions", "2021-08-24")}
    WHERE modified_date >= DATE '2021-08-24'
), populated AS (
    SELECT 'extract' AS side, field, modified_date AS day FROM delivered WHERE trim({field("field")}, ' ') <> ''
    UNION ALL SELECT 'sql', field, day FROM {_unpivot_table_sql("interactions", "2021-08-24")} WHERE trim(given, ' ') <> ''
)
SELECT 'interactions' AS table_name, field, {_PERIOD_COUNTS}
FROM (SELECT DISTINCT unnest(header) AS field FROM files WHERE root = 'interactions' AND file_date >= DATE '2021-08-24')
LEFT JOIN populated USING (field) GROUP BY field
"""

EXTRACT_FIELD_COMPLETENESS = f"""
WITH {PARSED_EXTRACTS}, in_periods AS (
    SELECT record_id, header, fields, unnest([strftime(modified_date, '%Y-%m'), 'Overall']) AS period
    FROM {latest_records_sql("contacts", "2021-02-17")} WHERE modified_date >= DATE '2021-02-01'
    UNION ALL BY NAME SELECT 'Overall' AS period
), by_field AS (
    SELECT *, unnest(['contact_id', 'modified_at', 'birth_date', 'phone', 'permanent_zip', 'ethnicity_text']) AS field
    FROM in_periods
)
SELECT field, period, count(record_id) AS row_count,
    count(*) FILTER (trim({field("field")}, ' ') NOT IN ('', 'NA', 'N/A', 'unknown')) AS populated
FROM by_field GROUP BY ALL
"""

DATABASE_FIELD_COMPLETENESS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, field, coalesce(strftime(month, '%Y-%m'), 'Overall') AS period,
        list_position({_table_columns_sql(table)}, field) AS field_position,
        coalesce(strftime(month, '%b'), 'Overall') AS period_label,
        count(day) AS row_count, count(*) FILTER (trim(given, ' ') <> '') AS populated
    FROM (
        SELECT *, unnest([date_trunc('month', day), NULL]) AS month FROM {_unpivot_table_sql(table, "2020-08-24")}
        UNION ALL BY NAME SELECT unnest({_table_columns_sql(table)}) AS field
    ) GROUP BY field, month
    """ for table in ("contacts", "contact_results", "interactions"))

EXTRACT_FILE_MANIFEST = f"""
WITH {PARSED_EXTRACTS}
SELECT file_path, root, file_date, len(header)::INT AS column_count, count(line_no) AS data_lines,
    count(*) FILTER (malformed) AS malformed_lines,
    if(root IS NULL, NULL, count(*) FILTER (NOT malformed AND record_id IS NULL)) AS keyless_lines,
    if(root IS NULL, NULL, count(record_id) FILTER (NOT malformed)) AS accepted_lines,
    if(root IS NULL, NULL, count(DISTINCT record_id) FILTER (NOT malformed)) AS distinct_keys
FROM files LEFT JOIN (SELECT file_path, line_no, malformed, record_id FROM lines) USING (file_path)
GROUP BY file_path, root, file_date, header
"""

EXTRACT_COLUMN_DRIFT = f"""
WITH {PARSED_EXTRACTS}, expected AS (
    SELECT *, CASE root WHEN 'interactions' THEN {_table_columns_sql("interactions")}
        WHEN 'results' THEN {_table_columns_sql("contact_results")} ELSE {_table_columns_sql("contacts")} END AS wanted
    FROM files WHERE root IS NOT NULL
)
SELECT file_path, root, file_date,
    list_filter(wanted, lambda name: list_contains(header, name)) AS present_columns,
    list_filter(wanted, lambda name: NOT list_contains(header, name)) AS missing_columns,
    list_filter(
        header, lambda name, place: NOT list_contains(wanted, name) AND list_position(header, name) = place
    ) AS extra_columns,
    coalesce(header <> lag(header) OVER (PARTITION BY folder, root ORDER BY file_date), false) AS header_changed
FROM expected
"""

EXTRACT_MISSING_DAYS = f"""
WITH {PARSED_EXTRACTS}, missed AS (
    SELECT folder, root, DATE '2021-08-24' + unnest(range(38))::INT AS day FROM files WHERE root IS NOT NULL
    EXCEPT SELECT folder, root, file_date FROM files
)
SELECT folder, root, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS gap_days
FROM (SELECT *, day - row_number() OVER (PARTITION BY folder, root ORDER BY day)::INT AS run FROM missed)
GROUP BY folder, root, run
"""

EXTRACT_COMPLETENESS_DROPS = f"""
WITH {PARSED_EXTRACTS}, daily AS (
    SELECT root, field, file_date, count(*) AS line_count,
        count(*) FILTER (trim({field("field")}, ' ') <> '') AS populated
    FROM accepted
    JOIN (SELECT DISTINCT root, unnest(header) AS field FROM files WHERE file_date >= DATE '2021-08-17') USING (root)
    WHERE file_date >= DATE '2021-08-17' GROUP BY ALL
), compared AS (
    SELECT this.*, coalesce(sum(past.line_count), 0)::BIGINT AS baseline_lines,
        coalesce(sum(past.populated), 0)::BIGINT AS baseline_populated
    FROM daily this LEFT JOIN daily past
        ON past.root = this.root AND past.field = this.field AND this.file_date - past.file_date BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT *, 2 * populated * baseline_lines < baseline_populated * line_count AS dropped FROM compared
"""

_DAILY_LINES = f"""(
    FROM accepted WHERE file_date >= DATE '2021-02-17'
    QUALIFY row_number() OVER (PARTITION BY root, record_id, file_date ORDER BY {_DELIVERY_ORDER_DESC}) = 1
)"""

EXTRACT_INCREMENTAL_MERGE = f"""
WITH {PARSED_EXTRACTS}, contents AS (
    SELECT root, record_id, file_date, list_sort(list_filter(
        list_transform(list_distinct(header), lambda name: [name, fields[list_position(header, name)]]),
        lambda pair: pair[2] <> ''
    )) AS content
    FROM {_DAILY_LINES}
), effects AS (
    SELECT root, file_date, count(content) FILTER (earlier IS NULL) AS inserted,
        count(*) FILTER (earlier <> content) AS updated, count(*) FILTER (earlier = content) AS unchanged
    FROM (SELECT DISTINCT root, file_date FROM files WHERE file_date >= DATE '2021-02-17')
    LEFT JOIN (SELECT *, lag(content) OVER (PARTITION BY root, record_id ORDER BY file_date) AS earlier FROM contents)
        USING (root, file_date)
    GROUP BY ALL
)
SELECT *, sum(inserted) OVER (PARTITION BY root ORDER BY file_date)::BIGINT AS snapshot_rows FROM effects
"""

EXTRACT_VERSION_HISTORY = f"""
WITH {PARSED_EXTRACTS}, states AS (
    SELECT record_id AS result_id, file_date,
        {select_fields_sql(["contact_id", "record_type", "intake_completed", "at_home_testing"])},
        [contact_id, record_type, intake_completed, at_home_testing] AS state
    FROM {_DAILY_LINES} WHERE root = 'results'
), changes AS (FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY result_id ORDER BY file_date))
SELECT result_id, (row_number() OVER by_date)::INT AS version_no, contact_id, record_type, intake_completed,
    at_home_testing, file_date AS valid_from, lead(file_date) OVER by_date AS valid_to
FROM changes WINDOW by_date AS (PARTITION BY result_id ORDER BY file_date)
"""

RESULTS_AS_OF_DAY = f"""
FROM ({EXTRACT_VERSION_HISTORY}) WHERE valid_from <= DATE '2021-09-15'
QUALIFY version_no = max(version_no) OVER (PARTITION BY result_id)
"""

EXTRACT_STALE_OVERWRITES = rf"""
WITH {PARSED_EXTRACTS}, timed AS (
    SELECT *, left({field("'modified_at'")}, 19) AS stamp,
        CASE WHEN regexp_full_match(stamp, '\d{{4}}-\d\d-\d\d[ T]\d\d:\d\d:\d\d')
            THEN try_strptime(replace(stamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS modified
    FROM accepted WHERE file_date >= DATE '2021-02-17'
)
SELECT root, record_id, first(file_path ORDER BY {_DELIVERY_ORDER_DESC}) AS winner_file,
    first(modified ORDER BY {_DELIVERY_ORDER_DESC}) AS winner_modified, max(modified) AS newest_modified, count(*) AS line_count
FROM timed GROUP BY root, record_id HAVING winner_modified < newest_modified
"""

_COMPARED_FIELDS = (
    "agent_id",
    "channel",
    "contact_id",
    "outcome",
    "record_type",
    "symptoms",
)
_DIFFERENCES = ", ".join(
    f"""if(own.{name} IS DISTINCT FROM kept.{name} AND trim(concat(own.{name}, kept.{name}), ' ') <> '',
        ['{name}'], [])"""
    for name in _COMPARED_FIELDS
)
EXTRACT_RECORD_RECONCILIATION = f"""
FROM (
    SELECT interaction_id,
        CASE WHEN kept.modified_at IS NULL THEN 'extract_only' WHEN file_date IS NULL THEN 'database_only'
            ELSE 'different' END AS status,
        if(status = 'different', flatten([{_DIFFERENCES}]), []) AS differing_fields, file_date
    FROM ({EXTRACT_SNAPSHOT}) own FULL JOIN (SELECT DISTINCT * FROM interactions) kept USING (interaction_id)
    WHERE modified_date >= DATE '2021-08-24' OR kept.modified_at >= DATE '2021-08-24'
) WHERE status <> 'different' OR len(differing_fields) > 0
"""


def _table_check_sql(table: str, root: str, fields: Sequence[str] = ()) -> str:
    start = "2021-02-17"
    selected_fields = [f"{root[:-1]}_id", "modified_at", *fields]
    delivered_fields_sql = f"SELECT DISTINCT unnest(header) AS field FROM files WHERE root = '{root}' AND file_date >= '{start}'"
    return f"""(
        WITH checked AS ({f"SELECT unnest({selected_fields}) AS field" if fields else delivered_fields_sql}), cells AS (
            SELECT 'extract' AS side, modified_date AS day, field, {field("field")} AS given
            FROM {latest_records_sql(root, start)}, checked WHERE modified_date >= '{start}'
            UNION ALL SELECT 'table', day, field, given FROM {_unpivot_table_sql(table, start)}
        ), counts AS (
            SELECT field, period, count(*) FILTER (side = 'extract' AND trim(given, ' ') != '') AS in_extract,
                count(*) FILTER (side = 'table' AND trim(given, ' ') != '') AS in_table
            FROM (SELECT *, unnest([strftime(day, '%Y-%m'), 'Overall']) AS period FROM cells) GROUP BY ALL
        )
        SELECT '{table}' AS table_name, field, period, coalesce(in_extract, 0) AS extract_populated,
            coalesce(in_table, 0) AS table_populated, extract_populated - table_populated AS variance
        FROM checked CROSS JOIN (SELECT period FROM counts UNION SELECT 'Overall')
        LEFT JOIN counts USING (field, period) WHERE field != ''
    )"""


CATALOG_TABLE_CHECKS = f"""
WITH {PARSED_EXTRACTS}
FROM {_table_check_sql("contacts", "contacts", ["birth_date", "phone", "ethnicity_text"])}
UNION ALL FROM {_table_check_sql("contact_results", "results")}
UNION ALL FROM {_table_check_sql("interactions", "interactions", ["outcome", "referral", "vaccine_status"])}
"""
