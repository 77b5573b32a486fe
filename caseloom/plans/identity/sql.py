"""DuckDB SQL equivalents of the identity queries."""

CROSSWALK_CONFLICTS = """
SELECT source_id, count(*) AS match_count, first(person_id ORDER BY seq) AS first_person_id,
    last(person_id ORDER BY seq) AS current_person_id, list_sort(list_distinct(list(person_id))) AS person_ids
FROM person_matches WHERE source_id IS NOT NULL GROUP BY source_id HAVING count(DISTINCT [person_id]) > 1
"""

PERSON_IDENTITY_CLUSTERS = """
WITH RECURSIVE traits AS (
    SELECT contact_id, [person_id] AS trait FROM contacts JOIN person_matches ON source_id = contact_id
    WHERE person_id IS NOT NULL
    UNION
    SELECT contact_id, list_transform([first_name, last_name, birth_date], lambda part: lower(trim(part, ' ')))
    FROM contacts WHERE trim(first_name, ' ') <> '' AND trim(last_name, ' ') <> '' AND trim(birth_date, ' ') <> ''
), reached AS (
    SELECT contact_id, contact_id AS other FROM contacts
    UNION
    SELECT reached.contact_id, onward.contact_id
    FROM reached JOIN traits here ON here.contact_id = reached.other JOIN traits onward ON onward.trait = here.trait
)
SELECT contact_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY contact_id
"""
