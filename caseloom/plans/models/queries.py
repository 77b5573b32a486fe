"""Model entry points. Each model is trained on rows before ``split`` and evaluated on rows from that date onward."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from caseloom.plans.models import boroughs, outcomes
from caseloom.session import removes_its_steps
from caseloom.sources.store import Store
from caseloom.sources.tables import load

SPLIT_DATE = dt.date(2021, 8, 1)


def borough_imputation_model(
    spark: SparkSession,
    data_dir: str,
    *,
    split: dt.date = SPLIT_DATE,
    output_dir: str | None = None
) -> DataFrame:
    """Predict a borough from phone, language and ethnicity for contacts with no match in the ZIP lists."""
    examples = boroughs.build_borough_examples(
        load(spark, data_dir, "contacts"), load(spark, data_dir, "lookup_lists")
    )
    return boroughs.impute_boroughs(examples, split, Store.at(spark, output_dir))
