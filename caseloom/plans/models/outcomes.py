"""Models for at-home testing uptake and call completion. Each trains on earlier rows and scores later ones."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, weekday, when

from caseloom.functions.dates import timestamp_ntz_literal
from caseloom.functions.recode import map_codes
from caseloom.functions.text import blank_to_null, normalize_text
from caseloom.operators.classifier import Classifier, evaluate_binary_classifier
from caseloom.operators.joins import skew_join
from caseloom.plans.demographics.cohort import exposures, with_contact
from caseloom.plans.demographics.contacts import age_group, backfill_boroughs
from caseloom.session import materialize
from caseloom.sources.store import Replace, Store

UPTAKE_FEATURES = ("age_group", "gender", "language", "borough", "race")
CALL_FEATURES = ("record_type", "channel", "hour", "weekday", "age_group", "language")


def _select_demographic_features(contacts: DataFrame) -> DataFrame:
    language = normalize_text("preferred_language").alias("language")
    return contacts.select(
        "contact_id", age_group().alias("age_group"), "gender", language, "borough"
    )


def build_uptake_examples(
    contacts: DataFrame, results: DataFrame, races: DataFrame, lookup_lists: DataFrame
) -> DataFrame:
    """Return one row per exposure with its timestamp, label and recoded contact features, where available."""
    reported_race = blank_to_null("race")
    race_category = when(
        F.min(reported_race) != F.max(reported_race), "several"
    ).otherwise(F.min(reported_race))
    race_by_contact = races.groupBy("contact_id").agg(race_category.alias("race"))
    labels = exposures(results).select(
        "result_id",
        "contact_id",
        col("intake_completed").alias("at"),
        map_codes("at_home_testing", {"Yes": 1, "No": 0}).alias("label"),
    )
    features = _select_demographic_features(
        backfill_boroughs(contacts, lookup_lists)
    ).join(race_by_contact, "contact_id", "left")
    return with_contact(labels, features, "left")


def build_call_examples(contacts: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return one row per interaction with its timestamp, label and only the features known before the call."""
    attempts = interactions.select(
        "interaction_id",
        "contact_id",
        col("started_at").alias("at"),
        (blank_to_null("outcome") == "Completed").cast("int").alias("label"),
        normalize_text("record_type").alias("record_type"),
        normalize_text("channel").alias("channel"),
    ).distinct()
    with_time_features = attempts.withColumns(
        {"hour": hour("at"), "weekday": weekday("at")}
    )
    return skew_join(
        with_time_features,
        _select_demographic_features(contacts),
        ["contact_id"],
        "left",
    )


def train_and_score(
    examples: DataFrame,
    key: str,
    features: Sequence[str],
    split_date: dt.date,
    probability_column: str,
    store: Store,
) -> DataFrame:
    """Train on examples before ``split_date``, save the model, then reload it to score the later examples.

    Writes ``scores`` and their ``quality`` metrics on labeled rows to the store, with the model path as commit metadata.
    """
    examples = materialize(examples.select(key, "at", "label", *features))
    is_training = col("at") < timestamp_ntz_literal(split_date)
    model_path = Classifier.fit(examples.filter(is_training), features).save(
        f"{store.root}/models"
    )
    scored = Classifier.load(model_path, features).score(examples.filter(~is_training))
    scores = scored.select(
        key, "label", col("probabilities")[1].alias(probability_column)
    )
    store.commit(
        {
            "scores": Replace(scores),
            "quality": Replace(evaluate_binary_classifier(scores, probability_column)),
        },
        {"model": model_path},
    )
    return store.read("scores")
