"""Borough imputation for contacts whose ZIP code is not in any lookup list."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    regexp_extract,
    sort_array,
    try_element_at,
)

from caseloom.functions.columns import string_array_literal
from caseloom.functions.dates import timestamp_ntz_literal
from caseloom.functions.text import normalize_text, extract_digits
from caseloom.operators.classifier import Classifier
from caseloom.operators.joins import with_lookup
from caseloom.session import checkpoint
from caseloom.sources.store import Replace, Store

FEATURES = ("phone_exchange", "language", "ethnicity")


def build_borough_examples(contacts: DataFrame, lookup_lists: DataFrame) -> DataFrame:
    """Return each contact's ``known_borough``, looked up by permanent ZIP code, and its non-address features."""
    enriched = with_lookup(contacts, lookup_lists, "zip_main", "permanent_zip", "main")
    enriched = with_lookup(
        enriched, lookup_lists, "zip_backfill", "permanent_zip", "backfill"
    )
    return enriched.select(
        "contact_id",
        "modified_at",
        coalesce("main", "backfill").alias("known_borough"),
        # Keep the area code and exchange, which are assigned geographically.
        regexp_extract(extract_digits("phone"), r"(\d{3,6})\d{4}\z", 1).alias(
            "phone_exchange"
        ),
        normalize_text("preferred_language").alias("language"),
        normalize_text("ethnicity").alias("ethnicity"),
    )


def impute_boroughs(
    examples: DataFrame, split_date: dt.date, store: Store
) -> DataFrame:
    """Train on contacts with a known borough that were modified before ``split_date``, and predict the rest.

    Writes ``predictions`` to the store, along with their ``accuracy`` on held-out contacts with a known borough.
    """
    is_training = col("known_borough").isNotNull() & (
        col("modified_at") < timestamp_ntz_literal(split_date)
    )
    training = examples.filter(is_training)
    to_score = examples.filter(~is_training)
    # Safe to collect: known boroughs come from the manually maintained ZIP lists, so cardinality is low.
    borough_names = training.agg(sort_array(collect_set("known_borough"))).first()[0]
    borough_array = string_array_literal(borough_names)
    if borough_names:
        labeled = training.withColumn(
            "label", array_position(borough_array, col("known_borough")) - 1
        )
        scored = Classifier.fit(labeled, FEATURES, len(borough_names)).score(to_score)
    else:
        scored = to_score.withColumn("probabilities", lit(None).cast("array<double>"))

    confidence = array_max("probabilities")
    predicted_borough = try_element_at(
        borough_array, array_position("probabilities", confidence).cast("int")
    )
    prediction_columns = [
        predicted_borough.alias("predicted_borough"),
        confidence.alias("confidence"),
    ]
    predictions = checkpoint(
        scored.select("contact_id", "known_borough", *prediction_columns)
    )
    is_correct = (col("known_borough") == col("predicted_borough")).cast("int")
    accuracy = predictions.agg(
        count("known_borough").alias("test_rows"), avg(is_correct).alias("accuracy")
    )
    store.commit({"predictions": Replace(predictions), "accuracy": Replace(accuracy)})
    return predictions
