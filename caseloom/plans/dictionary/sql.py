"""DuckDB SQL queries for the data dictionary outputs."""

from caseloom.plans.extracts.sql import PARSED_EXTRACTS
from caseloom.plans.sql import lookup, trim_whitespace

_BASE_PROPERTY_NAMES = (
    "['Heading', 'API Name', 'Field Name', 'Field Type', 'Object', 'Notes']"
)


def _property_value_sql(name: str) -> str:
    return f"any_value(property_value) FILTER (property = '{name}')"


_DICTIONARY_CTES = f"""
marked AS (
    SELECT *, {trim_whitespace("element_text")} AS line,
        (kind = 'paragraph' AND heading_level = 1 OR kind = 'text' AND font_size > 12) IS TRUE AS is_heading
    FROM doc_elements
), located AS (
    SELECT *, (count(*) FILTER (kind = 'rule') OVER reading)::INT AS segment,
        last_value(if(is_heading, nullif(line, ''), NULL) IGNORE NULLS) OVER reading AS last_heading
    FROM marked WINDOW reading AS (PARTITION BY doc_id ORDER BY pos)
), segments AS (
    SELECT doc_id, segment, min(pos) AS start_pos, count(*) - 1 AS element_count,
        first(last_heading ORDER BY pos) AS heading,
        CASE WHEN bool_or(located.kind = 'table') THEN 'table'
            WHEN bool_or(located.kind = 'paragraph' AND element_text <> '') THEN 'text' ELSE 'empty' END AS kind
    FROM located WHERE segment > 0 GROUP BY doc_id, segment
), split AS (
    SELECT doc_id, pos, segment, {trim_whitespace("split_part(line, ':', 1)")} AS raw_property,
        {trim_whitespace("substr(line, strpos(line, ':') + 1)")} AS property_value
    FROM located SEMI JOIN (FROM segments WHERE kind = 'text') USING (doc_id, segment)
    WHERE kind IN ('paragraph', 'text') AND NOT is_heading AND contains(line, ':') AND NOT starts_with(line, '*')
), properties AS (
    SELECT doc_id, pos, segment, raw_property,
        coalesce({lookup("property_corrections", "raw_property")}, raw_property) AS property, property_value
    FROM split
), table_rows AS (
    SELECT doc_id, segment, pos, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place
    FROM located WHERE kind = 'table'
), dictionary AS (
    SELECT doc_id, segment, 1 AS row_no, heading, coalesce({_property_value_sql("API Name")}, '.') AS api_name,
        {_property_value_sql("Field Name")} AS field_name, {_property_value_sql("Field Type")} AS field_type,
        {_property_value_sql("Object")} AS object_name, {_property_value_sql("Notes")} AS notes,
        coalesce(list(struct_pack(property, property_value) ORDER BY property)
            FILTER (NOT list_contains({_BASE_PROPERTY_NAMES}, property)), []) AS extra
    FROM segments
    LEFT JOIN (FROM properties QUALIFY pos = max(pos) OVER (PARTITION BY doc_id, segment, property))
        USING (doc_id, segment)
    WHERE kind = 'text' GROUP BY doc_id, segment, heading
    UNION ALL
    SELECT doc_id, segment, row_number() OVER (PARTITION BY doc_id, segment ORDER BY pos, place)::INT, heading,
        cell[3], cell[2], cell[4], cell[1], '', []
    FROM table_rows JOIN segments USING (doc_id, segment) WHERE place > 1
)
"""

DICTIONARY_SEGMENTS = f"WITH {_DICTIONARY_CTES} FROM segments"

DICTIONARY_PROPERTIES = f"WITH {_DICTIONARY_CTES} FROM properties"

DATA_DICTIONARY = f"WITH {_DICTIONARY_CTES} FROM dictionary"

DICTIONARY_PROPERTY_CATALOG = f"""
WITH {_DICTIONARY_CTES}
SELECT property,
    row_number() OVER (ORDER BY list_position({_BASE_PROPERTY_NAMES}, property) NULLS LAST, min([doc_id, pos])) AS column_no,
    count(pos) AS line_count, count(DISTINCT doc_id) AS doc_count
FROM (FROM properties UNION ALL BY NAME SELECT unnest({_BASE_PROPERTY_NAMES}) AS property) GROUP BY property
"""

DICTIONARY_EXTRACT_COVERAGE = f"""
WITH {_DICTIONARY_CTES}, {PARSED_EXTRACTS}, mentions AS (
    SELECT lower(object_name) || 's' AS root, lower(api_name) AS field, doc_id, field_type
    FROM dictionary WHERE object_name IN ('Contact', 'Result', 'Interaction') AND api_name <> '.'
    UNION ALL BY NAME SELECT root, lower(unnest(header)) AS field, file_path FROM files WHERE root IS NOT NULL
)
SELECT root, field,
    CASE WHEN count(doc_id) = 0 THEN 'undocumented' WHEN count(file_path) = 0 THEN 'undelivered'
        ELSE 'documented' END AS status,
    count(doc_id) AS record_count, count(DISTINCT file_path) AS file_count,
    coalesce(list(DISTINCT field_type ORDER BY field_type) FILTER (field_type <> ''), []) AS field_types
FROM mentions WHERE field <> '' GROUP BY root, field
"""
