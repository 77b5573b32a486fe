"""Schemas and readers for the source tables, each a Parquet file or folder at ``<data_dir>/<name>.parquet``."""

import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Timestamps are local wall-clock times. Codes are strings to preserve leading zeros.
SCHEMAS = {
    "contacts": """
        contact_id STRING, first_name STRING, last_name STRING, birth_date STRING, gender STRING,
        sex_at_birth STRING, preferred_language STRING, ethnicity STRING, ethnicity_text STRING,
        permanent_zip STRING, current_zip STRING, permanent_borough STRING, phone STRING,
        modified_at TIMESTAMP_NTZ""",
    "contact_results": """
        result_id STRING, contact_id STRING, record_type STRING, created_at TIMESTAMP_NTZ,
        intake_completed TIMESTAMP_NTZ, at_home_testing STRING, modified_at TIMESTAMP_NTZ""",
    "interactions": """
        interaction_id STRING, contact_id STRING, record_type STRING, channel STRING, agent_id STRING,
        started_at TIMESTAMP_NTZ, outcome STRING, duration_seconds INT, symptoms STRING, referral STRING,
        notes STRING, modified_at TIMESTAMP_NTZ""",
    "contact_races": "contact_id STRING, race STRING",
    "person_matches": "seq BIGINT, source_id STRING, person_id STRING",
    "extract_lines": "file_path STRING, line_no BIGINT, line_text STRING",
    "sms_files": "file_name STRING, arrived_at TIMESTAMP_NTZ, file_bytes BINARY",
    "school_cases": """
        case_id BIGINT, case_status STRING, reported_at TIMESTAMP_NTZ, entered_at TIMESTAMP_NTZ,
        person_type STRING, grade STRING, test_date DATE, school_code STRING, building STRING,
        last_on_site DATE, reported_by STRING, remarks STRING""",
    "school_roster": """
        row_no BIGINT, state_code STRING, school_name STRING, district STRING, borough STRING,
        school_type STRING, grades STRING, report_date DATE, teaching_mode STRING, students_enrolled INT,
        students_on_site INT, staff_total INT, staff_on_site INT, students_tested INT, staff_tested INT,
        student_cases INT, student_tests_pending INT, employee_cases INT, staff_tests_pending INT,
        remarks STRING""",
    "school_files": "file_id BIGINT, file_path STRING, file_bytes BINARY",
    "form_submissions": """
        seq BIGINT, form_name STRING, submitted_at TIMESTAMP_NTZ, response_id STRING, respondent_email STRING,
        edit_url STRING, answers ARRAY<STRUCT<title: STRING, vals: ARRAY<STRING>>>,
        upload_cells ARRAY<ARRAY<STRING>>""",
    "doc_elements": """
        doc_id BIGINT, pos BIGINT, kind STRING, element_text STRING, heading_level INT, font_size DOUBLE,
        cells ARRAY<ARRAY<STRING>>""",
    "lookup_lists": "seq BIGINT, list_name STRING, entry_key STRING, entry_value STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, for checks that must detect new columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def register_view(spark: SparkSession, data_dir: str, name: str) -> str:
    """Register a table as a temporary view and return the view name, suffixed to avoid shadowing other tables."""
    view_name = f"{name}_{uuid.uuid5(uuid.NAMESPACE_URL, data_dir).hex[:12]}"
    read_with_inferred_schema(spark, data_dir, name).createOrReplaceTempView(view_name)
    return view_name


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame of parameters or metadata without starting Python workers."""
    pa_schema = to_arrow_schema(StructType.fromDDL(schema))
    if not rows:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
        ),
        schema,
    )
