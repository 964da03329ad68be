"""Catalog and reference-data quality: name resolution, label variants, orphans, identity groups."""

from __future__ import annotations

import re

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmart import spec
from seriesmart.functions.cells import normalize_name
from seriesmart.functions.labels import parse_measurement


def resolve_names(series_wide: DataFrame, economies: DataFrame) -> DataFrame:
    """Map each raw economy name of delivered lines to a code by normal form (case and white space ignored)."""
    names = (
        series_wide.filter(F.col("series_name").isNotNull() & F.col("country_name").isNotNull())
        .groupBy(F.col("country_name").alias("raw_name"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    )
    codes = economies.groupBy(normalize_name("country_name").alias("_norm")).agg(
        F.min("country_code").alias("country_code")
    )
    return names.join(codes, normalize_name("raw_name") == F.col("_norm"), "left").select(
        "raw_name", "country_code", "lines"
    )


def label_variants(catalog: DataFrame) -> DataFrame:
    """Normal forms shared by two or more distinct raw labels, with the codes carrying them."""
    rows = catalog.filter(F.col("series_name").isNotNull()).select(
        normalize_name("series_name").alias("normalized_label"), "series_name", "series_code"
    )
    return (
        rows.groupBy("normalized_label")
        .agg(
            F.countDistinct("series_name").cast("bigint").alias("variants"),
            F.countDistinct("series_code").cast("bigint").alias("series_codes"),
        )
        .filter(F.col("variants") >= 2)
    )


def orphan_series(staged: DataFrame, catalog: DataFrame) -> DataFrame:
    """Delivered codes missing from the catalog (with staged line counts) and catalog codes never delivered."""
    delivered = (
        staged.filter(F.col("series_code").isNotNull())
        .groupBy("series_code")
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    )
    known = catalog.select("series_code").distinct()
    unknown = delivered.join(known, "series_code", "left_anti").select(
        "series_code", F.lit("not_in_catalog").alias("kind"), "lines"
    )
    never = known.join(delivered, "series_code", "left_anti").select(
        "series_code", F.lit("never_delivered").alias("kind"), F.lit(0).cast("bigint").alias("lines")
    )
    return unknown.unionByName(never)


def keyword_counts(catalog: DataFrame) -> DataFrame:
    """Distinct series per keyword after expanding the keyword lists (NULLs contribute nothing)."""
    pairs = catalog.select("series_code", F.explode("keywords").alias("keyword")).filter(
        F.col("keyword").isNotNull()
    )
    return pairs.groupBy("keyword").agg(F.countDistinct("series_code").cast("bigint").alias("series"))


def stratified_sample(catalog: DataFrame, per_stratum: int = 20, seed: int = 17) -> DataFrame:
    """Uniform sample without replacement of up to ``per_stratum`` series per topic (NULL topic is a stratum).

    Each series gets a seeded random key and the smallest keys per topic win;
    the rank filter runs as a partial limit per task, so a large topic is
    never gathered in one task.
    """
    codes = catalog.select("topic", "series_code").distinct()
    keyed = codes.withColumn("_key", F.xxhash64(F.col("series_code"), F.lit(seed)))
    w = Window.partitionBy("topic").orderBy("_key", "series_code")
    return (
        keyed.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") <= per_stratum)
        .select("topic", "series_code")
    )


# White space of any kind, the non-breaking space included.
BLANK = r"\p{IsWhite_Space}"


def grammar_violations(series_catalog: DataFrame, markers=spec.MARKERS) -> DataFrame:
    """One row for each catalog label and grammar rule that it breaks."""
    label = F.col("series_name")
    loose = [re.escape(m).replace("\\ ", f"{BLANK}*") for m in markers]
    capital, spaced = F.lit(False), F.lit(False)
    for marker, pattern in zip(markers, loose):
        written = F.regexp_extract_all(label, F.lit(f"(?i){pattern}"), F.lit(0))
        capital = capital | F.exists(written, lambda x: x.rlike("[A-Z]"))
        spaced = spaced | ~F.forall(written, _is_text(marker))
    rules = {
        "no_unit": F.coalesce(parse_measurement(label), F.lit("")).rlike(rf"\A{BLANK}*\z"),
        "two_brackets": label.rlike(r"\([^(]*\("),
        "no_space_before_bracket": label.rlike(rf"\A[^(]*[^({BLANK}]\("),
        "text_after_bracket": label.rlike(rf"\)[^)]*[^){BLANK}][^)]*\z"),
        "marker_case": capital,
        "marker_space": spaced,
    }
    broken = F.filter(F.array(*[F.when(test, F.lit(rule)) for rule, test in rules.items()]), lambda r: r.isNotNull())
    return series_catalog.select("series_code", F.explode(broken).alias("rule"), "series_name")


def _is_text(text: str):
    return lambda found: F.lower(found) == text


def recovered_codes(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each staged line without a code: how many catalog series carry its label, case and white space aside, and the code if one does."""
    named = catalog.groupBy(normalize_name("series_name").alias("_form")).agg(F.count(F.lit(1)).alias("_n"), F.min("series_code").alias("_code"))
    open_lines = lines.filter(F.col("series_code").isNull()).select("delivery_id", "line_no", "series_name", normalize_name("series_name").alias("_form"))
    return open_lines.join(named, "_form", "left").select(
        "delivery_id",
        "line_no",
        "series_name",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("_n") == 1, F.col("_code")).alias("series_code"),
    )


def line_problems(lines: DataFrame, catalog: DataFrame, year_columns=spec.YEAR_COLUMNS) -> DataFrame:
    """What is wrong with staged lines: no code, a code that the catalog lacks or that a later line repeats, shares outside 0 to 100."""
    known = catalog.select("series_code", F.lit(True).alias("_known")).distinct()
    last = lines.groupBy("delivery_id", "series_code").agg(F.max("line_no").alias("_last"))
    outside = F.exists(F.array(*year_columns), lambda x: (x < 0) | (x > 100)) & parse_measurement("series_name").startswith("%")
    coded = F.col("series_code").isNotNull()
    tests = {
        "no_code": ~coded,
        "unknown_code": coded & F.col("_known").isNull(),
        "repeated_code": F.col("line_no") < F.col("_last"),
        "out_of_range": outside,
    }
    told = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in tests.items()]))
    joined = lines.join(known, "series_code", "left").join(last, ["delivery_id", "series_code"], "left")
    return joined.select("country_code", "delivery_id", "line_no", F.explode(told).alias("problem"), "series_code")


def frequent_keywords(catalog: DataFrame, least_share: float) -> DataFrame:
    """Sets of two or more keywords that at least ``least_share`` of all series carry together, by frequent-pattern trees."""
    lists = catalog.select(F.array_distinct(F.array_compact(F.coalesce("keywords", F.array().cast("array<string>")))).alias("items")).cache()
    found = FPGrowth(itemsCol="items", minSupport=least_share, numPartitions=lists.rdd.getNumPartitions()).fit(lists).freqItemsets
    return found.filter(F.size("items") >= 2).crossJoin(F.broadcast(lists.agg(F.count(F.lit(1)).alias("_all")))).select(
        F.array_sort("items").alias("keywords"), F.col("freq").alias("support"), (F.col("freq") / F.col("_all")).alias("share")
    )


# Runs of letters and decimal digits of any script.
WORD = r"([\p{L}\p{Nd}]+)"


def word_postings(catalog: DataFrame) -> DataFrame:
    """Search index of the catalog: how often each word occurs in a series' label and definition, and how many words these hold."""
    text = F.concat_ws(" ", "series_name", "definition")
    words = catalog.select("series_code", F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(1)), F.lower).alias("words"))
    each = words.select("series_code", F.size("words").alias("length"), F.explode("words").alias("word"))
    return each.groupBy("word", "series_code", "length").agg(F.count(F.lit(1)).alias("times"))


def search(postings: DataFrame, totals: DataFrame, phrases: list[str], best: int = 10) -> DataFrame:
    """The ``best`` series for each phrase, ranked by BM25 (k1 1.2, b 0.75). ``totals`` has one row: series, mean_length.

    Only the postings of the phrases' words are read.
    """
    asked = postings.sparkSession.createDataFrame([(p,) for p in phrases], "phrase string")
    words = F.array_distinct(F.transform(F.regexp_extract_all("phrase", F.lit(WORD), F.lit(1)), F.lower))
    asked = asked.select("phrase", F.explode(words).alias("word"))
    met = postings.filter(F.col("word").isin([r.word for r in asked.select("word").distinct().collect()]))
    rare = met.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    length = 1.2 * (0.25 + 0.75 * F.col("length") / F.col("mean_length"))
    weight = F.log(1 + (F.col("series") - F.col("n") + 0.5) / (F.col("n") + 0.5)) * 2.2 * F.col("times") / (F.col("times") + length)
    scored = met.join(F.broadcast(rare), "word").join(F.broadcast(asked), "word").crossJoin(F.broadcast(totals))
    scored = scored.groupBy("phrase", "series_code").agg(F.round(F.sum(weight), 6).alias("score"))
    place = F.row_number().over(Window.partitionBy("phrase").orderBy(F.desc("score"), "series_code"))
    return scored.withColumn("position", place).filter(F.col("position") <= best).select("phrase", "position", "series_code", "score")
