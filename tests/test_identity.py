"""Tests for duplicate detection and record linkage. All personal data is synthetic."""

import datetime as dt
from collections import defaultdict
from itertools import combinations
from random import Random

import pytest

from caseloom.plans.identity import linkage, queries
from caseloom.plans.identity.linkage import (
    generate_candidate_pairs,
    build_contact_profiles,
)
from caseloom.plans.sql import parse_strict_date
from caseloom.session import materialize
from caseloom.sources.store import Store
from tests.support import (
    NOON,
    assert_rows,
    collect_dicts,
    edit_distance,
    run_duckdb_query,
    table,
    write_tables,
)


def test_near_duplicates_match_brute_force(spark, data_dir):
    blocks = defaultdict(list)
    for contact in run_duckdb_query(
        data_dir,
        f"FROM contacts WHERE {parse_strict_date('birth_date')} IS NOT NULL ORDER BY contact_id",
    ):
        names = [
            (contact[column] or "").strip(" ").lower()
            for column in ("first_name", "last_name")
        ]
        if all(names) and contact["permanent_zip"]:
            blocks[contact["birth_date"], contact["permanent_zip"]].append(
                (contact["contact_id"], " ".join(names))
            )
    expected = [
        (left[0], right[0], *blocking_key, distance)
        for blocking_key, members in blocks.items()
        for left, right in combinations(members, 2)
        if (distance := edit_distance(left[1], right[1])) <= 2
    ]
    assert expected
    assert_rows(queries.near_duplicate_contacts(spark, data_dir), expected)


def test_linkage_recovers_holdout_matches_without_linking_relatives(
    spark, tmp_path, output_dir
):
    rng = Random(5)
    contacts = []
    matches = []
    holdout = {}
    for i in range(200):
        person = {
            "first_name": "".join(rng.choices("abcdefgh", k=6)),
            "last_name": "".join(rng.choices("abcdefgh", k=7)),
            "birth_date": str(dt.date(1950, 1, 1) + dt.timedelta(rng.randrange(9000))),
            "phone": f"000-555-{i:04d}",
            "permanent_zip": f"{rng.randrange(20):05d}",
            "modified_at": dt.datetime(2021, rng.choice([5, 5, 9]), 1),
        }
        misspelled = person | {
            "first_name": person["first_name"][1:],
            "phone": rng.choice([person["phone"], None]),
        }
        same_name_child = person | {"birth_date": f"2010-01-{rng.randint(10, 28)}"}
        for id_prefix, contact, person_id in [
            ("a", person, f"p{i}"),
            ("b", misspelled, f"p{i}"),
            ("c", same_name_child, f"q{i}"),
        ]:
            contacts.append(contact | {"contact_id": f"{id_prefix}{i}"})
            if id_prefix == "a" or i < 150:
                matches.append(
                    {
                        "seq": len(matches),
                        "source_id": f"{id_prefix}{i}",
                        "person_id": person_id,
                    }
                )
            elif id_prefix == "b":
                holdout[f"{id_prefix}{i}"] = person_id

    data_dir = write_tables(
        tmp_path / "data", contacts=contacts, person_matches=matches
    )
    linkage_df = queries.probabilistic_person_linkage(
        spark, data_dir, output_dir=output_dir
    )
    assert_rows(
        linkage_df.filter("proposed").select("contact_id", "person_id"), holdout.items()
    )
    assert Store(spark, output_dir).read("linkage_quality").first().precision == 1.0


def test_linkage_proposes_only_for_unmatched_contacts(spark, data_dir):
    latest_sql = "SELECT source_id, last(person_id ORDER BY seq) AS person_id FROM person_matches GROUP BY ALL"
    person_by_contact = {
        row["source_id"]: row["person_id"]
        for row in run_duckdb_query(data_dir, latest_sql)
    }
    proposals = collect_dicts(queries.probabilistic_person_linkage(spark, data_dir))
    assert 0 < len(proposals) == len({row["contact_id"] for row in proposals})
    for row in proposals:
        assert person_by_contact.get(row["contact_id"]) is None
        assert person_by_contact[row["matched_contact_id"]] == row["person_id"]
        assert 0 < row["match_probability"] < 1


def test_duplicate_placeholders_do_not_explode_candidate_pairs(spark):
    placeholder = {
        "first_name": "No",
        "last_name": "Name",
        "birth_date": "1900-01-01",
        "modified_at": NOON,
    }
    contacts_df = table(
        spark,
        "contacts",
        [placeholder | {"contact_id": str(n), "phone": str(n)} for n in range(1000)],
    )
    matches_df = table(
        spark,
        "person_matches",
        [{"seq": n, "source_id": str(n), "person_id": str(n)} for n in range(900)],
    )
    assert (
        1000
        <= generate_candidate_pairs(
            build_contact_profiles(contacts_df, matches_df)
        ).count()
        <= 2000
    )


def test_contacts_without_candidates_are_not_materialized_per_blocking_key(
    spark, monkeypatch
):
    materialized = []
    monkeypatch.setattr(
        linkage,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    people = [
        {
            "contact_id": f"c{n}",
            "first_name": "Al",
            "last_name": f"One{n}",
            "birth_date": str(dt.date(1950, 1, 1) + dt.timedelta(n)),
            "phone": str(n),
            "permanent_zip": "00001",
            "modified_at": NOON,
        }
        for n in range(500)
    ]
    misspelled = people[7] | {"contact_id": "new", "first_name": "All"}
    contacts_df = table(spark, "contacts", [*people, misspelled, misspelled])
    matches_df = table(
        spark,
        "person_matches",
        [{"seq": n, "source_id": f"c{n}", "person_id": str(n)} for n in range(500)],
    )
    pairs_df = generate_candidate_pairs(build_contact_profiles(contacts_df, matches_df))
    assert_rows(
        pairs_df.select("own.contact_id", "other.person_id", "share", "name_distance"),
        [("new", "7", 1.0, 1)],
    )
    assert sum(df.count() for df in materialized) < 600


@pytest.mark.parametrize("persons", ["XPPPPPPPPY", "PPPPYXPPPP"])
def test_linkage_proposes_majority_person_regardless_of_contact_id_order(
    spark, tmp_path, persons
):
    profile = {
        "first_name": "Al",
        "last_name": "Ike",
        "birth_date": "1980-01-01",
        "phone": "1",
        "modified_at": NOON,
    }
    contacts = [profile | {"contact_id": f"c{n:02d}"} for n in range(11)]
    matches = [
        {"seq": n, "source_id": f"c{n:02d}", "person_id": person_id}
        for n, person_id in enumerate(persons)
    ]
    data_dir = write_tables(tmp_path, contacts=contacts, person_matches=matches)
    linkage_df = queries.probabilistic_person_linkage(spark, data_dir)
    assert_rows(
        linkage_df.select("contact_id", "person_id", "support_share", "proposed"),
        [("c10", "P", 0.8, True)],
    )
