"""Long observations, the star schema (four dimensions and a fact) and the flat reporting table.

Design
- Labels are parsed once per staged line, before the unpivot, so each regular
  expression runs once per line rather than once per year.
- Dimension keys are hashes of the member's attributes (``functions.keys``).
  The fact therefore computes its foreign keys row by row: building the fact
  needs no join with a dimension, and a member keeps its key on every rerun.
- Dimensions are built from the distinct labels of staging, which are far
  fewer than lines; the fact is a narrow projection of staging.
- ``fact_id`` packs (delivery_id, line_no, period index) into one BIGINT, so it
  is unique and the same on every rerun. Deliveries whose ids are too large (or
  negative) are numbered first, and the number is packed in place of the id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmart import spec
from seriesmart.functions.keys import GROUP_BITS, PLACE_BITS, member_key, observation_id, observation_id_in_range
from seriesmart.functions.labels import label_attribute_columns

LABEL_ATTRIBUTES: tuple[str, ...] = ("indicator", "response_type", *spec.FACETS, "measurement_description")


def unpivot_periods(
    df: DataFrame,
    ids: list[str],
    periods: tuple[int, ...] = spec.SURVEY_YEARS,
    period_columns: tuple[str, ...] = spec.YEAR_COLUMNS,
    keep_index: bool = False,
) -> DataFrame:
    """One row per input row and period with (year, value); NULL values are kept,
    so the output has exactly ``len(periods)`` rows per input row."""
    cells = F.array(
        *[
            F.struct(
                F.lit(i).alias("_period"), F.lit(y).cast("int").alias("year"), F.col(c).alias("value")
            )
            for i, (y, c) in enumerate(zip(periods, period_columns))
        ]
    )
    out = df.select(*ids, F.inline(cells))
    return out if keep_index else out.drop("_period")


def parse_labels(df: DataFrame, label: str = "series_name") -> DataFrame:
    """Add the nine label attributes to every row."""
    return df.select(*df.columns, *label_attribute_columns(label))


def long_observations(
    staged: DataFrame,
    periods: tuple[int, ...] = spec.SURVEY_YEARS,
    period_columns: tuple[str, ...] = spec.YEAR_COLUMNS,
    keep_index: bool = False,
) -> DataFrame:
    """Unpivot staged lines into (line, year) rows carrying the nine parsed attributes."""
    parsed = parse_labels(staged)
    ids = ["delivery_id", "line_no", "country_code", "series_name", "series_code", *LABEL_ATTRIBUTES]
    long = unpivot_periods(parsed, ids, periods, period_columns, keep_index)
    extra = ["_period"] if keep_index else []
    return long.select(*spec.LONG_COLUMNS, *extra)


def indicator_key(col: str = "indicator") -> Column:
    return member_key(col)


def response_type_key(col: str = "response_type") -> Column:
    return member_key(col)


def demographic_key(cols=spec.FACETS) -> Column:
    return member_key(*cols)


def label_dictionary(staged: DataFrame) -> DataFrame:
    """Distinct labels of staging with their parsed attributes."""
    return parse_labels(staged.select("series_name").distinct())


def dim_time(staged: DataFrame, periods: tuple[int, ...] = spec.SURVEY_YEARS) -> DataFrame:
    """Every period once if any line is staged, nothing otherwise; time_id is the year."""
    years = staged.limit(1).select(F.explode(F.array(*[F.lit(y).cast("int") for y in periods])).alias("year"))
    return years.select(F.col("year").alias("time_id"), "year")


def dim_indicator(labels: DataFrame) -> DataFrame:
    return (
        labels.select("indicator")
        .distinct()
        .select(indicator_key().alias("indicator_id"), F.col("indicator").alias("indicator_name"))
    )


def dim_response_type(labels: DataFrame) -> DataFrame:
    return (
        labels.select("response_type")
        .distinct()
        .select(response_type_key().alias("response_type_id"), F.col("response_type").alias("response_type_name"))
    )


def dim_demographics(labels: DataFrame) -> DataFrame:
    return labels.select(*spec.FACETS).distinct().select(demographic_key().alias("demographic_id"), *spec.FACETS)


def delivery_numbers(staged: DataFrame, taken: DataFrame | None = None) -> DataFrame:
    """A number for each delivery with lines that its own id can't identify (delivery_id, delivery_number).

    Deliveries are dealt to groups by a hash and counted there. The numbers in ``taken`` (delivery_number) are
    left to the deliveries that have them.
    """
    group = F.pmod(F.xxhash64("delivery_id"), F.lit(1 << GROUP_BITS)).alias("_group")
    new = staged.filter(~observation_id_in_range("delivery_id", "line_no")).select("delivery_id").distinct().select("delivery_id", group)
    place = F.row_number().over(Window.partitionBy("_group").orderBy("delivery_id")) - 1
    if taken is not None:
        number = F.col("delivery_number")
        last = taken.filter(number.isNotNull()).groupBy(F.shiftright(number, PLACE_BITS).cast("bigint").alias("_group"))
        used = last.agg(F.max(number.bitwiseAND((1 << PLACE_BITS) - 1)).alias("_last"))
        new, place = new.join(used, "_group", "left"), place + F.coalesce(F.col("_last") + 1, F.lit(0))
    placed = new.select("delivery_id", "_group", place.alias("_place"))
    full = F.raise_error(F.lit("too many deliveries whose ids are too large for observation ids"))
    number = F.when(F.col("_place") < (1 << PLACE_BITS), F.shiftleft("_group", PLACE_BITS) + F.col("_place")).otherwise(full.cast("bigint"))
    return placed.select("delivery_id", number.cast("int").alias("delivery_number"))


def fact_observations(
    staged: DataFrame,
    periods: tuple[int, ...] = spec.SURVEY_YEARS,
    period_columns: tuple[str, ...] = spec.YEAR_COLUMNS,
    numbers: DataFrame | None = None,
) -> DataFrame:
    """One fact per staged line and period, with hashed foreign keys and a packed fact_id.

    ``numbers`` are the ``delivery_numbers`` of staging (counted anew if not given): at most one row for each
    economy, so they are broadcast.
    """
    numbers = delivery_numbers(staged) if numbers is None else numbers
    long = long_observations(staged, periods, period_columns, keep_index=True)
    return long.join(F.broadcast(numbers), "delivery_id", "left").select(
        observation_id("delivery_id", "line_no", F.col("_period"), "delivery_number").alias("fact_id"),
        indicator_key().alias("indicator_id"),
        response_type_key().alias("response_type_id"),
        demographic_key().alias("demographic_id"),
        F.col("year").alias("time_id"),
        "value",
        "measurement_description",
        "country_code",
    )


class StarValidationError(ValueError):
    pass


REQUIRED_STAGING_TYPES = {
    "delivery_id": "bigint",
    "line_no": "int",
    "country_code": "string",
    "series_name": "string",
    "series_code": "string",
}


def validate_staging(staged: DataFrame, period_columns=spec.YEAR_COLUMNS) -> dict:
    """Check types and required columns with one aggregate; raise before any write.

    Fails when a label is NULL (its indicator would be NULL) or when a line
    cannot get a fact_id because it lacks its delivery_id or line_no.
    """
    types = dict(staged.dtypes)
    wanted = {**REQUIRED_STAGING_TYPES, **{c: "double" for c in period_columns}}
    bad = {c: types.get(c) for c, t in wanted.items() if types.get(c) != t}
    if bad:
        raise StarValidationError(f"staging columns missing or mistyped: {bad}")
    row = staged.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("series_name").isNull()).alias("null_labels"),
        F.count_if(F.col("delivery_id").isNull() | F.col("line_no").isNull()).alias("bad_ids"),
    ).first()
    stats = row.asDict()
    if stats["null_labels"]:
        raise StarValidationError(f"{stats['null_labels']} staged lines have a NULL label (NULL indicator)")
    if stats["bad_ids"]:
        raise StarValidationError(f"{stats['bad_ids']} staged lines have no delivery_id or no line_no")
    return stats


def denormalize(
    fact: DataFrame,
    indicators: DataFrame,
    responses: DataFrame,
    demographics: DataFrame,
    times: DataFrame,
) -> DataFrame:
    """Left-join the fact to its four dimensions; orphan facts keep NULL attributes.

    Time and demographics have a fixed bound (periods; 3**6 facet combinations)
    and are broadcast. Indicators and responses grow with the catalog, so
    Spark's run-time size check picks broadcast or a shuffle join for them.
    """
    flat = (
        fact.join(indicators, "indicator_id", "left")
        .join(responses, "response_type_id", "left")
        .join(F.broadcast(demographics), "demographic_id", "left")
        .join(F.broadcast(times), "time_id", "left")
    )
    return flat.select(*spec.FLAT_COLUMNS)


def integrity_checks(
    fact: DataFrame,
    indicators: DataFrame,
    responses: DataFrame,
    demographics: DataFrame,
    times: DataFrame,
    long_rows: DataFrame,
) -> DataFrame:
    """One row per named check with its number of violations; all zero for a valid star."""

    def dup_rows(df: DataFrame, key: str) -> DataFrame:
        counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        return counts.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("v"))

    def orphans(key: str, dim: DataFrame) -> DataFrame:
        known = dim.select(key).filter(F.col(key).isNotNull()).distinct()
        missing = fact.select(key).join(known, key, "left_anti")
        return missing.agg(F.count(F.lit(1)).cast("bigint").alias("v"))

    def named(name: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(name).alias("check_name"), F.col("v").alias("violations"))

    signed = fact.select(F.lit(1).alias("s")).unionByName(long_rows.select(F.lit(-1).alias("s")))
    fact_count = signed.agg(F.abs(F.coalesce(F.sum("s"), F.lit(0))).cast("bigint").alias("v"))
    parts = [
        named("fact_id_unique", dup_rows(fact, "fact_id")),
        named("indicator_fk", orphans("indicator_id", indicators)),
        named("response_type_fk", orphans("response_type_id", responses)),
        named("demographic_fk", orphans("demographic_id", demographics)),
        named("time_fk", orphans("time_id", times)),
        named("indicator_key_unique", dup_rows(indicators, "indicator_id")),
        named("response_type_key_unique", dup_rows(responses, "response_type_id")),
        named("demographic_key_unique", dup_rows(demographics, "demographic_id")),
        named("time_key_unique", dup_rows(times, "time_id")),
        named("fact_count", fact_count),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
