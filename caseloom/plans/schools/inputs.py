"""Read the case list and the state's school roster from their source workbooks.

Headers are free text, so columns are selected by position. Cells that cannot be cast to the schema type become null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from caseloom.operators.shape import select_by_position
from caseloom.sources.folders import scan_folder
from caseloom.sources.tables import SCHEMAS
from caseloom.sources.workbooks import read_range

# Sheet and cell range of each table in its workbook.
CASE_RANGE = {"sheet": 1, "columns": "D:O", "skip_rows": 1}
ROSTER_RANGE = {"sheet": "State template", "columns": "A:S", "skip_rows": 2}


def _cast_to_table_schema(
    cells: DataFrame, start_position: int, table_name: str
) -> DataFrame:
    schema = StructType.fromDDL(SCHEMAS[table_name])
    renamed = select_by_position(cells, start_position, schema.names)
    return renamed.select(
        *[
            col(field.name).try_cast(field.dataType).alias(field.name)
            for field in schema
        ]
    )


def read_case_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Read a case workbook, or a folder of them, using the ``school_cases`` schema."""
    return _cast_to_table_schema(
        read_range(scan_folder(spark, path).select("file_bytes"), **CASE_RANGE),
        2,
        "school_cases",
    )


def read_roster_workbook(spark: SparkSession, path: str) -> DataFrame:
    """Read the state's template using the ``school_roster`` schema. ``row_no`` is the row number in the sheet."""
    return _cast_to_table_schema(
        read_range(scan_folder(spark, path).select("file_bytes"), **ROSTER_RANGE),
        1,
        "school_roster",
    )
