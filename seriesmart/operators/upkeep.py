"""Keeping a stored mart and a stored value history up to date, economy by economy.

Both jobs find out which economies the new input concerns, compute those anew and switch to
the result in one step. The rows of all other economies are neither read nor written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmart import spec
from seriesmart.operators import history, star
from seriesmart.operators.staging import current_deliveries, stage_current_lines, stage_lines, supported_deliveries
from seriesmart.session import checkpoint_dir
from seriesmart.sources.economy_tables import EconomyTables
from seriesmart.sources.store import MartStore

LINES, FACTS, FLAT = ("stg", "mart_lines"), ("fact", "mart_observations"), ("mart", "mart_indicators")
DIMENSIONS = {
    "indicator": ("dim", "mart_indicators"),
    "response_type": ("dim", "mart_responses"),
    "demographics": ("dim", "mart_demographics"),
    "time": ("dim", "mart_times"),
}
FILES, SENT_ROWS, VERSIONS = ("hist", "merged_files"), ("hist", "sent_rows"), ("hist", "value_versions")

FACT_COLUMNS = (
    "fact_id bigint, indicator_id bigint, response_type_id bigint, demographic_id bigint, time_id int, value double, "
    "measurement_description string, country_code string"
)
FLAT_COLUMNS = (
    "time_id int, demographic_id bigint, response_type_id bigint, indicator_id bigint, fact_id bigint, value double, measurement_description string, "
    f"indicator_name string, response_type_name string, {', '.join(f'{c} string' for c in spec.FACETS)}, year int, country_code string"
)
FILE_COLUMNS = "country_code string, delivery_id bigint, exported_at timestamp, log string"
VERSION_KEY = ("country_code", "series_code", "year", "valid_from", "delivery_id")
VERSION_COLUMNS = (
    "country_code string, series_code string, year int, valid_from timestamp, valid_to timestamp, value double, delivery_id bigint, is_current boolean"
)


def mart_tables(store: MartStore) -> EconomyTables:
    columns = "delivery_id bigint, exported_at timestamp, lines bigint, delivery_number int"
    return EconomyTables(store, ("mart", "economy_state"), columns, {LINES: spec.STAGING_SCHEMA, FACTS: FACT_COLUMNS, FLAT: FLAT_COLUMNS})


def read_mart(store: MartStore) -> dict[str, DataFrame]:
    """Staging, fact, flat table and dimensions as of the last refresh."""
    tables = mart_tables(store)
    now = store.versions(*tables.name)[-1]
    dimension = lambda table: max(v for v in store.versions(*table) if v <= now)
    found = {"staging": tables.rows(LINES), "fact": tables.rows(FACTS), "flat": tables.rows(FLAT)}
    return found | {name: store.spark.read.parquet(store.path(*table, dimension(table))) for name, table in DIMENSIONS.items()}


def refresh_changed_economies(store: MartStore, series_wide: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Bring the mart in line with the input and report each economy whose current delivery changed.

    A line without a label stops the job before anything is written. The first run builds the mart.
    """
    tables = mart_tables(store)
    tables.compact()
    checkpoint_dir(store.spark)
    before = tables.state()
    old = before.select("country_code", F.col("delivery_id").alias("previous_delivery_id"), "lines")
    changed = old.join(current_deliveries(deliveries), "country_code", "full_outer")
    changed = changed.filter(~F.col("previous_delivery_id").eqNullSafe(F.col("delivery_id"))).checkpoint()
    current = changed.filter(F.col("delivery_id").isNotNull()).select("country_code", "delivery_id", "exported_at")
    staged = stage_current_lines(series_wide, deliveries, current).checkpoint()
    if not changed.isEmpty():
        star.validate_staging(staged)
        version, kept = store.new_version(), before.join(changed, "country_code", "left_anti")
        numbers = star.delivery_numbers(staged, taken=kept).checkpoint()
        lines = tables.add(staged, LINES, version)
        facts = tables.add(star.fact_observations(lines, numbers=numbers), FACTS, version)
        labels = lines.select("series_name").union(tables.rows(LINES, kept).select("series_name"))
        parsed = star.label_dictionary(labels).checkpoint()
        members = [star.dim_indicator(parsed), star.dim_response_type(parsed), star.dim_demographics(parsed), star.dim_time(parsed)]
        for table, rows in zip(DIMENSIONS.values(), members, strict=True):
            store.add_version(rows, *table, version)
        written = [store.spark.read.parquet(store.path(*table, version)) for table in DIMENSIONS.values()]
        tables.add(star.denormalize(facts, *written), FLAT, version)
    counts = staged.groupBy("country_code").agg(F.count(F.lit(1)).alias("new_lines"))
    report = changed.join(counts, "country_code", "left").fillna(0, ["lines", "new_lines"]).checkpoint()
    if not changed.isEmpty():
        named = report.filter(F.col("delivery_id").isNotNull()).drop("lines").withColumnRenamed("new_lines", "lines")
        named = named.drop("previous_delivery_id").join(numbers, "delivery_id", "left").withColumn("version", F.lit(version))
        tables.publish(kept.unionByName(named), version)
    facts_of = lambda lines: (F.col(lines) * len(spec.SURVEY_YEARS)).cast("bigint")
    return report.select(
        "country_code", "previous_delivery_id", "delivery_id", facts_of("lines").alias("facts_removed"), facts_of("new_lines").alias("facts_added")
    )


def history_tables(store: MartStore) -> EconomyTables:
    return EconomyTables(store, ("hist", "economy_state"), "files bigint", {FILES: FILE_COLUMNS, VERSIONS: VERSION_COLUMNS})


def merge_history(store: MartStore, series_wide: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Bring the stored value history in line with ``deliveries``, and return the versions that this changed.

    Only the lines of deliveries that are new to the history are read; what earlier ones sent is kept in a log, so a
    late file finds its place between them. Economies whose files are all known keep their history as it is. Each
    changed version is 'added', 'removed' or 'revised' (ends at another time).
    """
    tables = history_tables(store)
    tables.compact()
    checkpoint_dir(store.spark)
    state, version, file = tables.state(), store.new_version(), ["country_code", "delivery_id"]
    wanted = supported_deliveries(deliveries).withColumnRenamed("exported_at", "now")
    files = tables.rows(FILES).join(wanted.select(*file, "now", "file_name"), file, "full_outer").checkpoint()
    touched = files.filter(~F.col("exported_at").eqNullSafe(F.col("now"))).select("country_code").distinct().checkpoint()
    before = tables.rows(VERSIONS, state.join(touched, "country_code", "left_semi"))
    if touched.isEmpty():
        return version_changes(before, before)
    new = files.filter(F.col("log").isNull()).drop("log")
    sent = history.series_rows_per_delivery(stage_lines(series_wide, new, copies=True)).withColumn("log", F.lit(version))
    store.add_version(sent, *SENT_ROWS, version)
    kept = files.filter(F.col("now").isNotNull()).join(touched, "country_code", "left_semi")
    known = tables.add(kept.select(*file, F.col("now").alias("exported_at"), F.coalesce("log", F.lit(version)).alias("log")), FILES, version)
    logs = sorted(r.log for r in known.select("log").distinct().collect())
    rows = store.read_versions(*SENT_ROWS, logs, sent.schema).join(F.broadcast(known), [*file, "log"])
    after = tables.add(history.cell_versions(rows), VERSIONS, version)
    counts = known.groupBy("country_code").agg(F.count(F.lit(1)).alias("files")).withColumn("version", F.lit(version))
    tables.publish(state.join(touched, "country_code", "left_anti").unionByName(counts), version)
    return version_changes(before, after)


def version_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Versions that only one of two histories holds, or that end at another time, with what holds now (or held last)."""
    told = lambda df, name: df.select(*VERSION_KEY, F.struct("value", "valid_to", "is_current").alias(name))
    both = told(before, "old").join(told(after, "new"), list(VERSION_KEY), "full_outer").filter(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("revised")
    return both.select(*VERSION_KEY, change.alias("change"), F.inline(F.array(F.coalesce("new", "old"))))


def values_in_force(requests: DataFrame, moment: str, versions: DataFrame, key: tuple[str, ...], width_days: int = 32) -> DataFrame:
    """Each request with ``in_force``, the version of its cell that held at its ``moment`` (null if none did).

    ``versions`` have valid_from, value and delivery_id, and each holds until the next one of its ``key`` starts. Time is cut
    into spans: a request looks for the latest version in its own span, and only if there is none for the last one of
    an earlier span. So a cell with very many versions or requests is shared by many tasks.
    """
    span = lambda time: F.floor(F.unix_micros(time) / (width_days * 86_400_000_000)).alias("_span")
    version, request = F.struct("valid_from", "delivery_id", "value"), F.struct(*requests.columns)
    none = lambda df, value: F.lit(None).cast(df.select(value.alias("x")).schema["x"].dataType)
    dated = versions.select(*key, span("valid_from"), F.col("valid_from").alias("_time"), version.alias("_version"), none(requests, request).alias("_request"))
    asked = requests.select(*key, span(moment), F.col(moment).alias("_time"), none(versions, version).alias("_version"), request.alias("_request"))
    latest = F.max("_version").over(Window.partitionBy(*key, "_span").orderBy("_time").rangeBetween(Window.unboundedPreceding, 0))
    met = dated.unionByName(asked).withColumn("_version", latest).filter(F.col("_request").isNotNull()).drop("_time")
    last = versions.groupBy(*key, span("valid_from")).agg(F.max(version).alias("_last"))
    earlier = F.max("_last").over(Window.partitionBy(*key).orderBy("_span").rangeBetween(Window.unboundedPreceding, -1))
    spans = last.unionByName(requests.select(*key, span(moment)).distinct().withColumn("_last", none(versions, version)))
    carried = spans.groupBy(*key, "_span").agg(F.max("_last").alias("_last")).withColumn("_last", earlier)
    found = met.join(carried, [*key, "_span"], "left")
    return found.select("_request.*", F.coalesce("_version", "_last").alias("in_force"))
