"""Parse account request forms and validate their uploaded spreadsheets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    get,
    lit,
    posexplode,
    regexp_replace,
    struct,
    transform,
    try_element_at,
    when,
)

from caseloom.functions.columns import collect_list_sorted, null_to_empty_array
from caseloom.functions.dates import business_date
from caseloom.functions.forms import answer, get_answer_text, array_last_position
from caseloom.functions.recode import matching_condition_names, map_codes
from caseloom.functions.text import (
    EMAIL_PATTERN,
    normalize_text,
    concat_or_null,
    null_to_empty_string,
    percent_decode,
)
from caseloom.operators.joins import get_lookup_keys, hint_shuffle_join, skew_join
from caseloom.operators.keyed import first_per_key
from caseloom.operators.rules import ValidationRule, rule_failures
from caseloom.operators.shape import with_columns_evaluated_once
from caseloom.operators.similarity import edit_distance_join
from caseloom.session import materialize
from caseloom.sources.forms import filter_by_form
from caseloom.sources.workbooks import read_first_sheets

BULK = "bulk"
SELF = "self"
OTHER = "other"
NONE = "none"
USER_FIELDS = ("first_name", "last_name", "email", "org")
# Form questions, answer options and upload headers. The tuples are in USER_FIELDS order.
REQUEST_KIND_QUESTION = "How many accounts do you need created?"
REQUEST_KIND_BY_ANSWER = {
    "I need to create more than 1 new user account": BULK,
    "I need one account created for myself": SELF,
    "I do not need to create any accounts at this time.": NONE,
}
RESPONDENT_QUESTIONS = (
    "First Name",
    "Last Name",
    "Email Address",
    "Name of Organization",
)
OTHER_USER_QUESTIONS = (
    "User First Name",
    "User Last Name",
    "User Email Address",
    "Organization Name",
)
UPLOAD_QUESTION = "Please upload spreadsheet here."
UPLOAD_HEADERS = ("First Name", "Last Name", "Email", "Organization Name")
# Added to the timestamp to derive the business date, which therefore rolls over at 19:00.
BUSINESS_DATE_OFFSET_MINUTES = 300

# Maps each upload rule's pass/fail column to the column that lists its violations.
UPLOAD_RULES = {
    "required_ok": "missing_columns",
    "email_ok": "bad_email_names",
    "org_ok": "unknown_orgs",
}


def _user_struct(values: Sequence[Column]) -> Column:
    return struct(*[value.alias(name) for name, value in zip(USER_FIELDS, values)])


def full_name(user: Column) -> Column:
    """Concatenate a user's first and last name."""
    return concat_or_null(user["first_name"], user["last_name"], separator=" ")


def attach_uploads(submissions: DataFrame, files: DataFrame) -> DataFrame:
    """Fill null ``upload_cells`` from the workbook whose ``file_path`` matches the path of the upload URL."""
    url_path = percent_decode(
        regexp_replace(answer(UPLOAD_QUESTION), r"\A\w+://[^/]*/", "")
    )
    sheets = read_first_sheets(files.select("file_path", "file_bytes"))
    joined = skew_join(
        submissions.withColumn("file_path", url_path), sheets, ["file_path"], "left"
    )
    return joined.withColumn("upload_cells", coalesce("upload_cells", "grid")).drop(
        "file_path", "grid"
    )


def parse_account_forms(submissions: DataFrame) -> DataFrame:
    """Return one row per account form with its ``respondent``, ``request_kind`` and requested ``users``.

    ``upload_columns`` holds each user field's column position in the upload, or null if the column is missing.
    """
    header = get("upload_cells", 0)
    forms = with_columns_evaluated_once(
        filter_by_form(submissions, "account"),
        request_kind=map_codes(
            answer(REQUEST_KIND_QUESTION), REQUEST_KIND_BY_ANSWER, OTHER
        ),
        respondent=_user_struct(
            [get_answer_text(title) for title in RESPONDENT_QUESTIONS]
        ),
        upload_columns=_user_struct(
            [array_last_position(header, title) for title in UPLOAD_HEADERS]
        ),
    )
    uploaded_users = transform(
        F.slice("upload_cells", 2, array_size("upload_cells")),
        lambda row: _user_struct(
            [
                null_to_empty_string(try_element_at(row, f"upload_columns.{name}"))
                for name in USER_FIELDS
            ]
        ),
    )
    other_user = _user_struct(
        [get_answer_text(title) for title in OTHER_USER_QUESTIONS]
    )
    users = map_codes(
        "request_kind",
        {BULK: uploaded_users, SELF: array("respondent"), OTHER: array(other_user)},
    )
    return with_columns_evaluated_once(forms, users=null_to_empty_array(users)).select(
        "seq",
        "submitted_at",
        business_date("submitted_at", BUSINESS_DATE_OFFSET_MINUTES).alias(
            "business_date"
        ),
        "request_kind",
        "respondent",
        get_answer_text(UPLOAD_QUESTION).alias("upload_url"),
        "upload_columns",
        "users",
    )


def explode_requested_users(
    forms: DataFrame, keep_columns: Sequence[str] = ("request_kind",)
) -> DataFrame:
    """Return one row per requested user, with a 1-based ``row_no`` within each form."""
    exploded = forms.select("seq", *keep_columns, posexplode("users"))
    return exploded.select(
        "seq", (col("pos") + 1).alias("row_no"), *keep_columns, "col.*"
    )


def with_upload_validation(forms: DataFrame, lookup_lists: DataFrame) -> DataFrame:
    """Add each upload rule's violations and pass/fail flag, plus ``all_ok``. All are null for non-bulk forms.

    A rule passes if its column is missing from the upload; the required-columns rule reports that instead.
    """
    is_bulk = col("request_kind") == BULK

    def has_column(name: str) -> Column:
        return col(f"upload_columns.{name}").isNotNull()

    orgs = forms.filter(is_bulk & has_column("org")).select(
        "seq", posexplode(array_distinct("users.org")).alias("pos", "org")
    )
    # Each group comes from a single input row, so the collected list is bounded by that row's size.
    unapproved_orgs = (
        skew_join(
            orgs,
            get_lookup_keys(lookup_lists, "approved_orgs", name="org"),
            ["org"],
            "left_anti",
        )
        .groupBy("seq")
        .agg(collect_list_sorted("org", "pos").alias("unapproved"))
    )
    missing_value_checks = {
        header: (array_size("users") == 0) | array_contains(f"users.{name}", "")
        for name, header in zip(USER_FIELDS, UPLOAD_HEADERS)
    }
    invalid_email_users = F.filter(
        "users", lambda user: has_column("email") & ~user["email"].rlike(EMAIL_PATTERN)
    )
    violations = [
        matching_condition_names(missing_value_checks),
        transform(invalid_email_users, full_name),
        null_to_empty_array("unapproved"),
    ]
    return (
        forms.join(hint_shuffle_join(unapproved_orgs), "seq", "left")
        .withColumns(
            {
                name: when(is_bulk, values)
                for name, values in zip(UPLOAD_RULES.values(), violations)
            }
        )
        .withColumns(
            {
                flag_column: array_size(error_column) == 0
                for flag_column, error_column in UPLOAD_RULES.items()
            }
        )
        .withColumn("all_ok", col("required_ok") & col("email_ok") & col("org_ok"))
        .drop("unapproved", "upload_columns")
    )


def validate_uploads(forms: DataFrame, lookup_lists: DataFrame) -> DataFrame:
    """Return one row per bulk form with the validation results for its upload."""
    return with_upload_validation(
        forms.filter(col("request_kind") == BULK), lookup_lists
    ).select(
        "seq",
        array_size("users").cast("long").alias("user_rows"),
        *UPLOAD_RULES.values(),
        *UPLOAD_RULES,
        "all_ok",
    )


def find_row_errors(forms: DataFrame, lookup_lists: DataFrame) -> DataFrame:
    """Return one row per uploaded row and failed rule, with the invalid value. Missing columns are treated as empty."""
    approved_orgs = get_lookup_keys(
        lookup_lists, "approved_orgs", name="org"
    ).withColumn("is_approved", lit(True))
    upload_rows = skew_join(
        explode_requested_users(forms.filter(col("request_kind") == BULK)),
        approved_orgs,
        ["org"],
        "left",
    )
    rules = [
        ValidationRule("first_name_present", "first_name", col("first_name") != ""),
        ValidationRule("last_name_present", "last_name", col("last_name") != ""),
        ValidationRule("email_format", "email", col("email").rlike(EMAIL_PATTERN)),
        ValidationRule("org_approved", "org", col("is_approved") & (col("org") != "")),
    ]
    return rule_failures(upload_rows, rules, ["seq", "row_no"])


def suggest_organizations(
    users: DataFrame, lookup_lists: DataFrame, max_distance: int = 3
) -> DataFrame:
    """For each unapproved organization, suggest the closest approved name within edit distance ``max_distance``."""
    approved_orgs = get_lookup_keys(lookup_lists, "approved_orgs", name="org")
    requested_orgs = (
        users.filter(col("org") != "")
        .groupBy("org")
        .agg(count("*").alias("request_count"))
    )
    unapproved_orgs = materialize(
        requested_orgs.join(approved_orgs, "org", "left_anti").withColumn(
            "text", normalize_text("org")
        )
    )
    # Deduplicate approved names by normalized text; only the one that sorts first can be suggested.
    candidates = approved_orgs.groupBy(normalize_text("org").alias("text")).agg(
        F.min("org").alias("suggestion")
    )
    matches = (
        edit_distance_join(
            unapproved_orgs.select("text").distinct(), candidates, "text", max_distance
        )
        .join(candidates.withColumnRenamed("text", "right_text"), "right_text")
        .select(col("left_text").alias("text"), "suggestion", "distance")
    )
    best_matches = first_per_key(matches, ["text"], ["distance", "suggestion"])
    return unapproved_orgs.join(best_matches, "text", "left").drop("text")
