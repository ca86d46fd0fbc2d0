"""Labelled CSV extracts for business users.

Columns are written in the listing's order under their display labels.  Text
is written whole; values holding the delimiter, quotes or line breaks are
quoted (quotes doubled), dates are ``yyyy-MM-dd`` and NULL is an empty field,
so :func:`read_extract` returns the written rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Display labels of the vacancy detail listing, by column.
VACANCY_DETAIL_LABELS = {
    "vacancy_id": "Vacancy ID",
    "property_id": "Property ID",
    "property_number": "Property Number",
    "property_short_address": "Property Address",
    "entity": "Entity",
    "ownership": "Ownership",
    "housing_program": "Housing Program",
    "property_type": "Property Type",
    "property_program": "Property Program",
    "current_stage": "Property Current Stage",
    "property_source": "Property Source",
    "vacancy_origin": "Vacancy Origin",
    "vacancy_reason": "Vacancy Reason",
    "property_has_exception_flag": "Property Has Exception",
    "has_exception_flag": "Has Exception",
    "property_start_date": "Property Start Date",
    "property_end_date": "Property End Date",
    "vacancy_start_tenancy_id": "Previous Tenancy ID",
    "vacancy_start_tenancy_end_date": "Previous Tenancy End Date",
    "vacancy_start_date": "Vacancy Start Date",
    "vacancy_end_exclusive": "Vacancy End Boundary",
    "vacancy_end_tenancy_id": "Next Tenancy ID",
    "vacancy_end_tenancy_start_date": "Next Tenancy Start Date",
    "void_id": "Void ID",
    "void_reference": "Void Reference",
    "void_start_date": "Selected Void Start Date",
    "void_end_date": "Selected Void End Date",
    "void_reason": "Void Reason",
    "overlap_void_start_date": "Overall Void Start Date",
    "overlap_void_end_date": "Overall Void End Date",
    "exception_count": "Exception Count",
    "exception_types": "Exception Types",
    "vacancy_days": "Vacancy Days",
    "tenantable_days": "Tenantable Days",
    "untenantable_days": "Untenantable Days",
    "other_days": "Other Days",
    "key_id": "Keys Record ID",
    "key_reference": "Keys Reference",
    "key_vacancy_exemptions_code": "Vacancy Exemption Code",
    "key_vacancy_exemptions_desc": "Vacancy Exemption",
    "key_property_condition_code": "Property Condition Code",
    "key_property_condition": "Property Condition",
    "key_contractor_notified_date": "Contractor Notified Date",
    "key_to_lockbox_onsite": "Lockbox On Site",
    "key_contractor_collect_key_date": "Contractor Collected Key Date",
    "key_contractor_name_comments": "Contractor Comments",
    "key_contractor_return_key_date": "Contractor Returned Key Date",
}

# Display labels of the exception monitor listing, by column.
EXCEPTION_LABELS = {
    "exception_id": "Exception ID",
    "property_id": "Property ID",
    "entity": "Entity",
    "ownership": "Ownership",
    "tenancy_id": "Tenancy ID",
    "void_id": "Void ID",
    "overlap_start_date": "Overlap Start Date",
    "overlap_end_date": "Overlap End Date",
    "overlap_days": "Overlap Days",
    "exception_summary": "Summary",
}

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "multiLine": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def labelled(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    return df.select(*[F.col(c).alias(labels.get(c, c)) for c in df.columns])


def write_extract(df: DataFrame, labels: dict[str, str], path: str) -> str:
    """Write ``df`` as a CSV data set with one header row of display labels."""
    labelled(df, labels).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path


# Marker for a quoted empty field while reading, so that empty text and NULL stay apart.
_EMPTY_MARK = "\u0000"


def read_extract(spark: SparkSession, path: str, schema: T.StructType, labels: dict[str, str]) -> DataFrame:
    """Read an extract back with the listing's own column names and types.

    An unquoted empty field is NULL; a quoted empty field (``""``) is empty text.
    """
    label_schema = T.StructType([T.StructField(labels.get(f.name, f.name), f.dataType, True) for f in schema.fields])
    df = spark.read.schema(label_schema).options(**CSV_OPTIONS).option("emptyValue", _EMPTY_MARK).csv(path)
    out = []
    for f in schema.fields:
        col = F.col(f"`{labels.get(f.name, f.name)}`")
        if isinstance(f.dataType, T.StringType):
            col = F.when(col == _EMPTY_MARK, F.lit("")).otherwise(col)
        out.append(col.alias(f.name))
    return df.select(*out)
