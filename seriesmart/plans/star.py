"""Star schema jobs: current staging -> long observations -> dimensions and fact -> flat table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart import spec
from seriesmart.functions.labels import label_attribute_columns, normalize_indicator, parse_indicator
from seriesmart.operators import star as ops
from seriesmart.plans.staging import current_staging, store_for, upsert_current_staging
from seriesmart.session import checkpoint_dir
from seriesmart.sources.store import MartStore
from seriesmart.sources.tables import Tables

# Catalog layer and table name of every table the mart writes.
STAGING_TABLE = ("stg", "indicator_lines")
DIMENSION_TABLES = {
    "time": ("dim", "time"),
    "indicator": ("dim", "indicators"),
    "response_type": ("dim", "response_type"),
    "demographics": ("dim", "demographics"),
}
FACT_TABLE = ("fact", "indicator_observations")
FLAT_TABLE = ("mart", "denormalized_indicators")


def split_series_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Indicator, response and measurement description of every catalog label."""
    cat = Tables(spark, source_dir).series_catalog
    attrs = label_attribute_columns("series_name")
    return cat.select("series_code", attrs[0], attrs[1], attrs[-1])


def classify_label_facets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six demographic facets of every catalog label."""
    cat = Tables(spark, source_dir).series_catalog
    return cat.select("series_code", *label_attribute_columns("series_name")[2:8])


def normalized_indicator_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed indicator and the indicator cut at its first demographic marker, trimmed."""
    cat = Tables(spark, source_dir).series_catalog
    indicator = parse_indicator("series_name")
    return cat.select(
        "series_code", indicator.alias("indicator"), normalize_indicator(indicator).alias("normalized_indicator")
    )


def parse_long_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current staged lines unpivoted to one row per line and survey year, with parsed attributes."""
    return ops.long_observations(current_staging(spark, source_dir))


def _validated_labels(staged: DataFrame) -> DataFrame:
    """The label dictionary, once it is known that every label gives an indicator. Staging is computed only once."""
    checkpoint_dir(staged.sparkSession)
    labels = ops.label_dictionary(staged).checkpoint()
    if not labels.filter(F.col("indicator").isNull()).isEmpty():
        raise ops.StarValidationError("staging holds lines with a NULL label (NULL indicator)")
    return labels


def dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Survey years present in the long observations; time_id is the year."""
    return ops.dim_time(current_staging(spark, source_dir))


def dim_indicator(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct indicator texts with their stable hashed key."""
    return ops.dim_indicator(_validated_labels(current_staging(spark, source_dir)))


def dim_response_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct response texts with their stable hashed key (a NULL label gives 'no response')."""
    return ops.dim_response_type(ops.label_dictionary(current_staging(spark, source_dir)))


def dim_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed combinations of the six facets with their stable hashed key."""
    return ops.dim_demographics(ops.label_dictionary(current_staging(spark, source_dir)))


def write_star(store: MartStore, staged: DataFrame) -> dict[str, DataFrame]:
    """Validate current staging, then write the four dimensions and the fact.

    The distinct labels are parsed once and written as a small label table;
    the dimensions derive from it, the fact from staging directly.
    Returns the written tables, read back.
    """
    ops.validate_staging(staged)
    labels = store.write(ops.label_dictionary(staged), "stg", "label_attributes")
    out = {
        "time": store.write(ops.dim_time(staged), *DIMENSION_TABLES["time"]),
        "indicator": store.write(ops.dim_indicator(labels), *DIMENSION_TABLES["indicator"]),
        "response_type": store.write(ops.dim_response_type(labels), *DIMENSION_TABLES["response_type"]),
        "demographics": store.write(ops.dim_demographics(labels), *DIMENSION_TABLES["demographics"]),
    }
    out["fact"] = store.write(ops.fact_observations(staged), *FACT_TABLE)
    return out


def read_star(store: MartStore) -> dict[str, DataFrame]:
    out = {k: store.read(*v) for k, v in DIMENSION_TABLES.items()}
    out["fact"] = store.read(*FACT_TABLE)
    return out


def publish_star(store: MartStore, star: dict[str, DataFrame]) -> DataFrame:
    """Write the flat reporting table from the star, register it for ad hoc SQL and return it."""
    flat = ops.denormalize(
        star["fact"], star["indicator"], star["response_type"], star["demographics"], star["time"]
    )
    written = store.write(flat, *FLAT_TABLE)
    written.createOrReplaceTempView("denormalized_indicators")
    return written.select(*spec.FLAT_COLUMNS)


def build_star_schema(spark: SparkSession, source_dir: str, store: MartStore | None = None) -> DataFrame:
    """Refresh current staging, then write the star; returns the fact table.

    A staged line without a label stops the job before any table of the star is written.
    """
    store = store or store_for(spark, source_dir)
    staged = upsert_current_staging(spark, source_dir, store)
    return write_star(store, staged)["fact"].select(*spec.FACT_COLUMNS)


def publish_flat_indicators(spark: SparkSession, source_dir: str, store: MartStore | None = None) -> DataFrame:
    """Build the star from the current input and publish the flat reporting table."""
    store = store or store_for(spark, source_dir)
    return publish_star(store, write_star(store, upsert_current_staging(spark, source_dir, store)))


def refresh_indicator_mart(spark: SparkSession, source_dir: str, store: MartStore | None = None) -> DataFrame:
    """Full refresh in one job: current staging, star schema, flat table. Any failure raises."""
    store = store or store_for(spark, source_dir)
    staged = upsert_current_staging(spark, source_dir, store)
    star = write_star(store, staged)
    return publish_star(store, star)


def check_star_integrity(spark: SparkSession, source_dir: str, store: MartStore | None = None) -> DataFrame:
    """Build the star, then count violations of key uniqueness, foreign keys and fact count."""
    store = store or store_for(spark, source_dir)
    staged = upsert_current_staging(spark, source_dir, store)
    star = write_star(store, staged)
    return ops.integrity_checks(
        star["fact"],
        star["indicator"],
        star["response_type"],
        star["demographics"],
        star["time"],
        ops.long_observations(staged),
    )


def write_fact_partitioned_by_year(
    spark: SparkSession, source_dir: str, year: int = 2022, store: MartStore | None = None
) -> DataFrame:
    """Write the fact partitioned by time_id and read back only one year's partition."""
    store = store or store_for(spark, source_dir)
    fact = build_star_schema(spark, source_dir, store)
    written = store.write(fact, "fact", "indicator_observations_by_year", partition_by=["time_id"])
    back = written.filter(F.col("time_id") == year)
    return back.select(*spec.FACT_COLUMNS)


def publish_layered_catalog(spark: SparkSession, source_dir: str, store: MartStore | None = None) -> DataFrame:
    """Refresh the mart and report each catalog table written: layer, name and row count."""
    store = store or store_for(spark, source_dir)
    staged = store.write(upsert_current_staging(spark, source_dir, store), *STAGING_TABLE)
    star = write_star(store, staged)
    written = {STAGING_TABLE: staged, FACT_TABLE: star["fact"], FLAT_TABLE: publish_star(store, star)}
    written |= {table: star[key] for key, table in DIMENSION_TABLES.items()}
    counts = None
    for (layer, name), df in written.items():
        part = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts
