"""Detect and cluster duplicate contacts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, count, lit

from caseloom.functions.dates import iso_date
from caseloom.functions.text import blank_to_null, normalize_text, concat_or_null
from caseloom.operators.components import connected_components
from caseloom.operators.joins import salted_join
from caseloom.operators.similarity import find_near_duplicates
from caseloom.session import materialize


def normalize_full_name() -> Column:
    """Return a contact's full name normalized for matching, or null if the first or last name is missing."""
    return concat_or_null(
        *[blank_to_null(normalize_text(name)) for name in ("first_name", "last_name")],
        separator=" "
    )


def find_fuzzy_duplicates(contacts: DataFrame, max_distance: int = 2) -> DataFrame:
    """Find contact pairs with the same birth date and permanent ZIP whose names are within ``max_distance`` edits."""
    valid_df = contacts.filter(
        iso_date("birth_date").isNotNull() & (col("permanent_zip") != "")
    )
    pairs_df = find_near_duplicates(
        valid_df.withColumn("name", normalize_full_name()),
        "contact_id",
        "name",
        max_distance,
        ["birth_date", "permanent_zip"],
    )
    return pairs_df.withColumnsRenamed({"id_a": "contact_id_a", "id_b": "contact_id_b"})


def build_identity_clusters(
    contacts: DataFrame, person_matches: DataFrame
) -> DataFrame:
    """Cluster contacts that are transitively linked by a shared registry person, or the same name and birth date."""
    contact_ids_df = contacts.select("contact_id")
    key_columns = [
        blank_to_null(normalize_text(name))
        for name in ("first_name", "last_name", "birth_date")
    ]
    name_keys_df = contacts.filter(concat(*key_columns).isNotNull()).select(
        "contact_id", array(*key_columns).alias("trait")
    )
    matches_df = person_matches.dropna(subset=["source_id", "person_id"]).select(
        col("source_id").alias("contact_id"), array("person_id").alias("trait"), "seq"
    )
    valid_matches_df = salted_join(
        matches_df, contact_ids_df, ["contact_id"], ["seq"], "left_semi"
    )
    match_keys_df = materialize(
        name_keys_df.union(valid_matches_df.drop("seq").distinct())
    )
    # Link each contact to the minimum contact ID with the same match key (``trait``) to avoid generating all pairs.
    hubs_df = match_keys_df.groupBy("trait").agg(
        F.min("contact_id").alias("hub"), count("*").alias("holders")
    )
    edges_df = salted_join(
        match_keys_df, hubs_df.filter(col("holders") > 1), ["trait"], ["contact_id"]
    )

    components_df = connected_components(edges_df, "contact_id", "hub").toDF(
        "contact_id", "cluster_id"
    )
    cluster_sizes_df = components_df.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    members_df = salted_join(
        components_df, cluster_sizes_df, ["cluster_id"], ["contact_id"]
    )
    clustered_df = members_df.unionByName(
        cluster_sizes_df.withColumn("contact_id", col("cluster_id"))
    )
    singleton_defaults = {
        "cluster_id": coalesce("cluster_id", "contact_id"),
        "cluster_size": coalesce("cluster_size", lit(1)),
    }
    return contact_ids_df.join(clustered_df, "contact_id", "left").withColumns(
        singleton_defaults
    )
