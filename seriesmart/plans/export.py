"""Export the mart to a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from seriesmart import spec
from seriesmart.operators import star as ops
from seriesmart.plans.staging import read_current_staging, store_for
from seriesmart.plans.star import DIMENSION_TABLES, FACT_TABLE, FLAT_TABLE, read_star, refresh_indicator_mart
from seriesmart.session import checkpoint_dir
from seriesmart.sources.jdbc import JdbcStore, embedded_derby, normalise_columns
from seriesmart.sources.store import MartStore

JDBC_URL_CONF = "spark.seriesmart.jdbc.url"
JDBC_USER_CONF = "spark.seriesmart.jdbc.user"
JDBC_PASSWORD_CONF = "spark.seriesmart.jdbc.password"
JDBC_DRIVER_CONF = "spark.seriesmart.jdbc.driver"
JDBC_CONNECTIONS_CONF = "spark.seriesmart.jdbc.connections"


def database_for(spark: SparkSession, store: MartStore) -> JdbcStore:
    """The database named by the session's ``spark.seriesmart.jdbc.*`` settings; without them an
    embedded Derby database next to the mart (seen only by this driver process)."""
    url = spark.conf.get(JDBC_URL_CONF, None)
    if not url:
        return embedded_derby(spark, store.root + "/derby")
    props = {}
    for key, conf in (("user", JDBC_USER_CONF), ("password", JDBC_PASSWORD_CONF), ("driver", JDBC_DRIVER_CONF)):
        value = spark.conf.get(conf, None)
        if value:
            props[key] = value
    return JdbcStore(spark, url, props, num_partitions=int(spark.conf.get(JDBC_CONNECTIONS_CONF, "8")))


def export_mart(store: MartStore, db: JdbcStore, reporting_namespace: str = "mart") -> DataFrame:
    """Overwrite staging, dimensions, fact and flat table in the database; read staging back in parallel."""
    db.ensure_namespaces("stg", "dim", "fact", reporting_namespace)
    db.write(read_current_staging(store), "stg", "indicator_lines")
    star = read_star(store)
    for key, (layer, name) in DIMENSION_TABLES.items():
        db.write(star[key], layer, name)
    db.write(star["fact"], *FACT_TABLE)
    db.write(store.read(*FLAT_TABLE), reporting_namespace, FLAT_TABLE[1])
    back = db.read("stg", "indicator_lines", split_column="line_no")
    return normalise_columns(back, list(spec.STAGING_COLUMNS))


def export_mart_to_database(
    spark: SparkSession, source_dir: str, reporting_namespace: str = "mart", store: MartStore | None = None
) -> DataFrame:
    """Refresh the mart, write its tables to the database and return staging as read back from it."""
    store = store or store_for(spark, source_dir)
    refresh_indicator_mart(spark, source_dir, store)
    return export_mart(store, database_for(spark, store), reporting_namespace)


def rebuild_mart(db: JdbcStore, years: tuple[int, ...], source: tuple[str, str] = ("stg", "indicator_lines"), reporting_namespace: str = "mart") -> DataFrame:
    """Build the star for ``years`` from staging held in the database, store it there, and publish the flat table from the stored star.

    The database is the only input. Staging is validated before the first write. New tables take the old ones' places
    together at the end, so a run that fails leaves the old mart as it was. Returns the flat table as stored.
    """
    columns = tuple(spec.year_column(y) for y in years)
    typed = T.StructType([f for f in spec.STAGING_SCHEMA.fields if f.name not in spec.YEAR_COLUMNS] + [T.StructField(c, T.DoubleType()) for c in columns])
    stored = db.read(*source, split_column="line_no")
    missing = set(typed.fieldNames()) - {c.lower() for c in stored.columns}
    if missing:
        raise ops.StarValidationError(f"staging in the database lacks the columns {sorted(missing)}")
    checkpoint_dir(db.spark)
    staged = normalise_columns(stored, typed.fieldNames()).checkpoint()
    ops.validate_staging(staged, columns)
    labels = ops.label_dictionary(staged)
    if not labels.filter("indicator is null").isEmpty():
        raise ops.StarValidationError("staging in the database holds labels without an indicator")
    star = {
        "time": ops.dim_time(staged, years),
        "indicator": ops.dim_indicator(labels),
        "response_type": ops.dim_response_type(labels),
        "demographics": ops.dim_demographics(labels),
        "fact": ops.fact_observations(staged, years, columns),
    }
    places = DIMENSION_TABLES | {"fact": FACT_TABLE}
    db.ensure_namespaces("dim", "fact", reporting_namespace)
    for name, (layer, table) in places.items():
        db.write(star[name], layer, f"{table}_next")
    split = {"fact": "fact_id"}
    back = {name: normalise_columns(db.read(layer, f"{table}_next", split.get(name)), star[name].columns) for name, (layer, table) in places.items()}
    flat = ops.denormalize(back["fact"], back["indicator"], back["response_type"], back["demographics"], back["time"])
    db.write(flat, reporting_namespace, f"{FLAT_TABLE[1]}_next")
    db.switch([*places.values(), (reporting_namespace, FLAT_TABLE[1])])
    return normalise_columns(db.read(reporting_namespace, FLAT_TABLE[1], "fact_id"), list(spec.FLAT_COLUMNS))
