"""Entry points of the identity workflow."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from caseloom.plans.identity import crosswalk, duplicates, linkage
from caseloom.session import removes_its_steps
from caseloom.sources.store import Store
from caseloom.sources.tables import load


def crosswalk_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source IDs with conflicting crosswalk mappings, whose responses may be attributed to the wrong person."""
    return crosswalk.find_match_conflicts(load(spark, data_dir, "person_matches"))


def near_duplicate_contacts(
    spark: SparkSession, data_dir: str, *, max_distance: int = 2
) -> DataFrame:
    """Find duplicate contacts with slightly different names, which the monthly report double-counts."""
    return duplicates.find_fuzzy_duplicates(
        load(spark, data_dir, "contacts"), max_distance
    )


def person_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster contacts into persons by transitively linking crosswalk matches and identical names and birth dates."""
    return duplicates.build_identity_clusters(
        load(spark, data_dir, "contacts"), load(spark, data_dir, "person_matches")
    )


@removes_its_steps
def probabilistic_person_linkage(
    spark: SparkSession,
    data_dir: str,
    *,
    test_from: dt.date = dt.date(2021, 8, 1),
    threshold: float = 0.5,
    output_dir: str | None = None,
) -> DataFrame:
    """Find the most likely registry person for each unmatched contact, whose responses are currently dropped."""
    contacts = load(spark, data_dir, "contacts")
    person_matches = load(spark, data_dir, "person_matches")
    return linkage.propose_person_matches(
        contacts, person_matches, test_from, threshold, Store.at(spark, output_dir)
    )
