"""Fixed parameters of the indicator data model.

Every value here is a default; the operators take them as arguments so other
layouts (other survey years, another footer size) work unchanged.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Survey years carried as one text column each in delivered files, in order.
SURVEY_YEARS: tuple[int, ...] = (2011, 2014, 2017, 2021, 2022)


def year_column(year: int) -> str:
    """Name of the wide column that holds a survey year."""
    return f"y{year}"


YEAR_COLUMNS: tuple[str, ...] = tuple(year_column(y) for y in SURVEY_YEARS)

# Lines the sender appends at the end of each file.
FOOTER_LINES = 5

# Label of stray header lines repeated inside files.
HEADER_LABEL = "Series Name"

# File extensions (lower-cased, with the dot) and the Spark reader each selects.
READER_BY_EXTENSION: dict[str, str] = {
    ".csv": "csv",
    ".json": "json",
    ".parquet": "parquet",
}

# Facet rules of the label grammar: for each facet, the marker phrases in
# priority order (first found wins) and the member each gives, then the
# member used when no marker is found.
FACET_RULES: dict[str, tuple[tuple[tuple[str, str], ...], str | None]] = {
    "age_category": (((", young", "young"), (", older", "older")), "all adults"),
    "gender": (((", male", "male"), (", female", "female")), None),
    "income_level": (
        ((", income, poorest 40%", "poorest 40%"), (", income, richest 60%", "richest 60%")),
        None,
    ),
    "geography": (((", rural", "rural"), (", urban", "urban")), None),
    "employment_status": (
        ((", in labor force", "in labor force"), (", out of labor force", "out of labor force")),
        None,
    ),
    "education_level": (
        (
            (", primary education or less", "primary education or less"),
            (", secondary education or more", "secondary education or more"),
        ),
        None,
    ),
}

FACETS: tuple[str, ...] = tuple(FACET_RULES)

# The twelve demographic marker phrases, in the order of FACET_RULES.
MARKERS: tuple[str, ...] = tuple(m for rules, _ in FACET_RULES.values() for m, _ in rules)

# Response text used when a label has no response part.
NO_RESPONSE = "no response"

# Paired demographic slices compared by the gap report: (marker A, marker B, facet).
MARKER_PAIRS: tuple[tuple[str, str, str], ...] = (
    (", female", ", male", "gender"),
    (", income, richest 60%", ", income, poorest 40%", "income"),
    (", urban", ", rural", "geography"),
    (", secondary education or more", ", primary education or less", "education"),
    (", in labor force", ", out of labor force", "employment"),
)

# Input tables, read with these fixed schemas (never inferred).
ECONOMIES_SCHEMA = T.StructType(
    [
        T.StructField("country_code", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("income_group", T.StringType()),
        T.StructField("is_aggregate", T.BooleanType()),
        T.StructField("adult_population", T.LongType()),
    ]
)

SERIES_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("series_code", T.StringType()),
        T.StructField("series_name", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("definition", T.StringType()),
        T.StructField("source_note", T.StringType()),
        T.StructField("keywords", T.ArrayType(T.StringType())),
        T.StructField("last_updated", T.TimestampType()),
    ]
)

DELIVERIES_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("declared_rows", T.LongType()),
    ]
)

SERIES_WIDE_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("series_name", T.StringType()),
        T.StructField("series_code", T.StringType()),
    ]
    + [T.StructField(c, T.StringType()) for c in YEAR_COLUMNS]
)

SERIES_REVISIONS_SCHEMA = T.StructType(
    [
        T.StructField("revision_id", T.LongType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("series_code", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("revised_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "economies": ECONOMIES_SCHEMA,
    "series_catalog": SERIES_CATALOG_SCHEMA,
    "deliveries": DELIVERIES_SCHEMA,
    "series_wide": SERIES_WIDE_SCHEMA,
    "series_revisions": SERIES_REVISIONS_SCHEMA,
}

# Staged line: one typed row per kept delivered line.
STAGING_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("series_name", T.StringType()),
        T.StructField("series_code", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in YEAR_COLUMNS]
)

STAGING_COLUMNS: tuple[str, ...] = tuple(STAGING_SCHEMA.fieldNames())

LONG_COLUMNS: tuple[str, ...] = (
    "delivery_id",
    "line_no",
    "country_code",
    "series_name",
    "series_code",
    "year",
    "value",
    "indicator",
    "response_type",
    *FACETS,
    "measurement_description",
)

FACT_COLUMNS: tuple[str, ...] = (
    "fact_id",
    "indicator_id",
    "response_type_id",
    "demographic_id",
    "time_id",
    "value",
    "measurement_description",
    "country_code",
)

FLAT_COLUMNS: tuple[str, ...] = (
    "time_id",
    "demographic_id",
    "response_type_id",
    "indicator_id",
    "fact_id",
    "value",
    "measurement_description",
    "indicator_name",
    "response_type_name",
    *FACETS,
    "year",
    "country_code",
)
