"""Entry points for sketch-based profiling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.dates import month_key, month_start
from caseloom.functions.text import fill_missing
from caseloom.operators.shape import filter_rows, union_by_name
from caseloom.sources.tables import read_with_inferred_schema, load
