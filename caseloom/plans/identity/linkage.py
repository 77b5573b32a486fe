"""Probabilistic record linkage of unmatched contacts to registry persons.

The crosswalk provides the training labels: two matched contacts are a positive pair if they map to the same person.
A classifier learns how to weight agreement on name, birth date, phone and ZIP, then scores each unmatched
contact's candidates.
"""

import datetime as dt
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    floor,
    get,
    levenshtein,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    transform,
    trim,
    try_divide,
    when,
    xxhash64,
)

from caseloom.functions.dates import iso_date, timestamp_ntz_literal
from caseloom.functions.recode import matching_condition_names, map_codes
from caseloom.functions.text import blank_to_null, extract_digits
from caseloom.operators.classifier import Classifier
from caseloom.operators.joins import count_by, salted_join, hint_shuffle_join, skew_join
from caseloom.operators.keyed import latest_per_key
from caseloom.operators.similarity import edit_distance_join
from caseloom.plans.identity.crosswalk import get_current_matches
from caseloom.plans.identity.duplicates import normalize_full_name
from caseloom.session import materialize
from caseloom.sources.store import Replace, Store

MAX_NAME_DISTANCE = 2
DETAILS = ("birth_date", "phone", "zip")
# Blocking rules: a candidate must match on exact name, on fuzzy name plus one of these fields, or on all DETAILS.
ANCHORS = ("birth_date", "phone")
FEATURES = (
    "name_agreement",
    *(f"{detail}_agreement" for detail in DETAILS),
    "share_in_quarters",
)


def build_contact_profiles(contacts: DataFrame, person_matches: DataFrame) -> DataFrame:
    """Return each contact's normalized name, birth date, phone and ZIP, with its current ``person_id`` if matched."""
    normalized_df = contacts.select(
        "contact_id",
        "modified_at",
        normalize_full_name().alias("name"),
        iso_date("birth_date").cast("string").alias("birth_date"),
        blank_to_null(extract_digits("phone")).alias("phone"),
        blank_to_null(trim("permanent_zip")).alias("zip"),
    )
    current_matches_df = get_current_matches(person_matches).withColumnRenamed(
        "source_id", "contact_id"
    )
    return normalized_df.join(
        hint_shuffle_join(current_matches_df), "contact_id", "left"
    )


def _build_blocking_key(fields: Sequence[str], name: Column) -> Column:
    """Hash ``name`` and ``fields`` into a blocking key, which is null if any input is null."""
    return when(
        concat(name, *fields).isNotNull(),
        xxhash64(lit(",".join(fields)), name, *fields),
    )


def _build_blocking_keys(name: str) -> Column:
    """Build blocking keys for the ``name`` column with each subset of ``DETAILS``, plus one for all ``DETAILS`` alone."""
    subsets = [
        fields
        for size in range(len(DETAILS) + 1)
        for fields in combinations(DETAILS, size)
    ]
    return array(
        *[_build_blocking_key(fields, col(name)) for fields in subsets],
        _build_blocking_key(DETAILS, lit("")),
    )


def _with_similar_names(profiles_df: DataFrame) -> DataFrame:
    """Pair each contact with every similar but non-identical ``other_name`` that shares an ``ANCHORS`` value."""
    anchor_keys = array(*[_build_blocking_key([field], lit("")) for field in ANCHORS])
    blocked_df = profiles_df.withColumn("anchor", explode(anchor_keys)).dropna(
        subset=["anchor", "name"]
    )
    names_df = blocked_df.select("anchor", "name")
    shared_anchors_df = (
        names_df.groupBy("anchor").count().filter(col("count") > 1).drop("count")
    )
    names_df = materialize(
        salted_join(
            names_df,
            hint_shuffle_join(shared_anchors_df),
            ["anchor"],
            ["name"],
            "left_semi",
        ).distinct()
    )
    symmetric_pairs = array(
        array("left_text", "right_text"), array("right_text", "left_text")
    )
    similar_names_df = (
        edit_distance_join(names_df, None, "name", MAX_NAME_DISTANCE, ["anchor"])
        .filter(col("distance") > 0)
        .select("anchor", explode(symmetric_pairs).alias("pair"))
        .select(
            "anchor", get("pair", 0).alias("name"), get("pair", 1).alias("other_name")
        )
    )
    return skew_join(
        blocked_df, hint_shuffle_join(similar_names_df), ["anchor", "name"]
    ).drop("anchor")


def _find_shared_blocking_keys(profiles_df: DataFrame) -> DataFrame:
    """Return each contact ``row`` and shared blocking ``key``, with the row's ``own_vote`` and the key's vote ``total``.

    A matched contact casts one vote per key built from its own profile, and none for fuzzy-name keys. Most keys
    belong to a single contact and cannot produce a pair, so they are dropped, as are keys with no votes.
    """
    name_variants_df = materialize(
        _with_similar_names(profiles_df)
        .select("row", "name", "other_name", *DETAILS)
        .distinct()
    )
    own_vote = col("person_id").isNotNull().cast("int").alias("own_vote")
    exact_keys_df = profiles_df.select(
        "row", explode(_build_blocking_keys("name")).alias("key"), own_vote
    )
    fuzzy_keys_df = name_variants_df.select(
        "row",
        explode(
            array_except(
                _build_blocking_keys("other_name"), _build_blocking_keys("name")
            )
        ),
        lit(0),
    )
    keys = exact_keys_df.union(fuzzy_keys_df).filter(col("key").isNotNull())
    key_counts_df = keys.groupBy("key").agg(
        count("*").alias("holders"), F.sum("own_vote").alias("total")
    )
    shared_keys_df = key_counts_df.filter(
        (col("holders") > 1) & (col("total") > 0)
    ).drop("holders")
    return skew_join(keys, hint_shuffle_join(shared_keys_df), ["key"])


def _with_agreement_features(pairs_df: DataFrame) -> DataFrame:
    distance_labels = {
        distance: str(distance) for distance in range(MAX_NAME_DISTANCE + 1)
    }
    feature_columns = [map_codes("name_distance", distance_labels, "far")]
    for field in DETAILS:
        is_equal = col(f"own.{field}") == col(f"other.{field}")
        feature_columns.append(
            map_codes(is_equal, {True: "same", False: "differs"}, "unknown")
        )
    with_distance_df = pairs_df.withColumn(
        "name_distance", levenshtein("own.name", "other.name")
    )
    return with_distance_df.withColumns(dict(zip(FEATURES, feature_columns)))


def _get_top_candidates_per_key(keys: DataFrame) -> DataFrame:
    """Return the two persons with the most votes for each blocking key, in the ``leaders`` column.

    Two are enough for leave-one-out voting, since excluding one contact can only promote the runner-up. Likewise,
    each person carries the row IDs of its newest and oldest contacts, in case one is the excluded contact.
    """
    contact_struct = struct("modified_at", "name", *DETAILS, "contact_id", "row")
    votes_df = keys.filter(col("own_vote") == 1)
    person_votes_df = votes_df.groupBy("key", "person_id").agg(
        count("*").alias("support"),
        F.max(contact_struct)["contact_id"].alias("newest_id"),
        F.max(contact_struct)["row"].alias("newest_row"),
        F.min(contact_struct)["row"].alias("oldest_row"),
    )
    # Spark also applies the rank limit before the shuffle, so each task emits at most two rows per key.
    rank = row_number().over(
        Window.partitionBy("key").orderBy(desc("support"), desc("person_id"))
    )
    top_candidates_df = person_votes_df.withColumn("rank", rank).filter(
        col("rank") <= 2
    )
    return top_candidates_df.groupBy("key").agg(
        collect_list(struct(*person_votes_df.drop("key").columns)).alias("leaders")
    )


def generate_candidate_pairs(profiles_df: DataFrame) -> DataFrame:
    """Pair each contact (``own``) with a representative contact (``other``) of each candidate person, and add features.

    For each blocking key, all matched contacts except ``own`` vote for their person. The person with the most votes
    becomes a candidate, with its vote ``share``. Duplicate contacts therefore add weight without multiplying pairs.

    A contact has many keys but few candidates, so a surrogate row ID replaces its profile until pairs are formed.
    """
    indexed_df = materialize(
        profiles_df.withColumn("row", monotonically_increasing_id())
    )
    keys = materialize(
        _find_shared_blocking_keys(indexed_df).join(
            hint_shuffle_join(indexed_df), "row"
        )
    )
    probe_keys_df = keys.select(
        "key", "row", "contact_id", "person_id", "own_vote", "total"
    )

    def exclude_own_vote(candidate: Column) -> Column:
        is_own_person = candidate["person_id"].eqNullSafe(col("person_id")).cast("int")
        is_newest = candidate["newest_id"] == col("contact_id")
        return struct(
            (candidate["support"] - is_own_person * col("own_vote")).alias("support"),
            candidate["person_id"],
            when(is_newest, candidate["oldest_row"])
            .otherwise(candidate["newest_row"])
            .alias("other_row"),
        )

    candidates_df = skew_join(
        probe_keys_df, hint_shuffle_join(_get_top_candidates_per_key(keys)), ["key"]
    )
    best_per_key_df = candidates_df.withColumn(
        "winner", array_max(transform("leaders", exclude_own_vote))
    ).filter("winner.support > 0")
    vote_share = col("winner.support") / (col("total") - col("own_vote"))
    pairs_df = best_per_key_df.groupBy(
        col("row").alias("own_row"), "winner.other_row"
    ).agg(F.max(vote_share).alias("share"))
    for side in ("own", "other"):
        profile_lookup_df = indexed_df.select(
            col("row").alias(f"{side}_row"), struct(*profiles_df.columns).alias(side)
        )
        pairs_df = skew_join(
            pairs_df, hint_shuffle_join(profile_lookup_df), [f"{side}_row"]
        )
    # Deduplicate pairs, since a contact that was loaded twice has two row IDs.
    pairs_df = pairs_df.groupBy("own", "other").agg(F.max("share").alias("share"))
    return _with_agreement_features(pairs_df).withColumn(
        "share_in_quarters", floor(col("share") * 4)
    )


def propose_person_matches(
    contacts: DataFrame,
    person_matches: DataFrame,
    test_from: dt.date,
    threshold: float,
    store: Store,
) -> DataFrame:
    """Write and return each unmatched contact's most likely person, marked ``proposed`` if it reaches ``threshold``.

    Matched contacts modified on or after ``test_from`` are held out of training. ``linkage_quality`` reports how
    often their proposed person agrees with the crosswalk.
    """
    pairs_df = materialize(
        generate_candidate_pairs(build_contact_profiles(contacts, person_matches))
    )
    is_test = col("own.modified_at") >= timestamp_ntz_literal(test_from)
    is_same_person = col("own.person_id") == col("other.person_id")
    train_df = pairs_df.filter(
        ~is_test & (col("other.modified_at") < timestamp_ntz_literal(test_from))
    )
    classifier = Classifier.fit(
        train_df.withColumn("label", is_same_person.cast("int")), FEATURES
    )

    scored_df = classifier.score(pairs_df).select(
        "own.contact_id",
        "other.person_id",
        col("other.contact_id").alias("matched_contact_id"),
        col("probabilities")[1].alias("match_probability"),
        col("share").alias("support_share"),
        "name_distance",
        matching_condition_names(
            {name: col(f"{name}_agreement") == "same" for name in DETAILS}
        ).alias("agreeing_details"),
        is_same_person.alias("is_right"),
        is_test.alias("is_test"),
    )
    ranking_columns = [
        "match_probability",
        "support_share",
        "person_id",
        "matched_contact_id",
    ]
    best_matches_df = latest_per_key(scored_df, ["contact_id"], ranking_columns)
    best_matches_df = best_matches_df.withColumn(
        "proposed", col("match_probability") >= threshold
    )
    is_proposed = col("proposed")
    is_correct = col("is_right")
    metric_conditions = {
        "with_candidate": lit(True),
        "proposed": is_proposed,
        "right": is_proposed & is_correct,
    }
    metrics_df = count_by(
        best_matches_df.filter(col("is_test") & is_correct.isNotNull()),
        [],
        metric_conditions,
    )
    store.commit(
        {
            "person_proposals": Replace(
                best_matches_df.filter(is_correct.isNull()).drop("is_right", "is_test")
            ),
            "linkage_quality": Replace(
                metrics_df.withColumn("precision", try_divide("right", "proposed"))
            ),
        }
    )
    return store.read("person_proposals")
