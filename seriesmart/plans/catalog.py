"""Catalog quality and delivery history jobs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.operators import catalog as ops
from seriesmart.operators import history, upkeep
from seriesmart.operators.graph import connected_components
from seriesmart.operators.staging import current_deliveries, stage_lines
from seriesmart.plans.staging import bad_lines, current_staging, load_report, staged_lines, store_for
from seriesmart.session import checkpoint_dir
from seriesmart.sources.store import MartStore
from seriesmart.sources.tables import Tables


def resolve_economy_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Economy code of each raw economy name written in delivered lines."""
    t = Tables(spark, source_dir)
    return ops.resolve_names(t.series_wide, t.economies)


def label_variants_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog labels equal apart from case and white space."""
    return ops.label_variants(Tables(spark, source_dir).series_catalog)


def orphan_series_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered codes missing from the catalog and catalogued codes never delivered."""
    return ops.orphan_series(staged_lines(spark, source_dir), Tables(spark, source_dir).series_catalog)


def series_identity_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of series codes connected through shared labels."""
    t = Tables(spark, source_dir)
    cat = t.series_catalog.select("series_code", "series_name")
    wide = t.series_wide.select("series_code", "series_name")
    checkpoint_dir(spark)
    # Every round joins the links; the raw lines are read for them only here.
    both = cat.unionByName(wide).filter(F.col("series_code").isNotNull()).distinct().checkpoint()
    nodes = both.select("series_code").distinct()
    links = both.filter(F.col("series_name").isNotNull())
    return connected_components(nodes, links)


def stratified_review_sample(spark: SparkSession, source_dir: str, per_topic: int = 20, seed: int = 17) -> DataFrame:
    """Uniform sample of up to 20 series per topic for manual review."""
    return ops.stratified_sample(Tables(spark, source_dir).series_catalog, per_topic, seed)


def series_per_keyword(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog series per keyword."""
    return ops.keyword_counts(Tables(spark, source_dir).series_catalog)


def delivery_freshness_by_economy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files, current export and out-of-order arrivals per economy."""
    return history.freshness(Tables(spark, source_dir).deliveries)


def scd2_series_history(spark: SparkSession, source_dir: str, store: MartStore | None = None) -> DataFrame:
    """Merge new deliveries into the stored version history of every delivered value, and return the history."""
    store = store or store_for(spark, source_dir)
    t = Tables(spark, source_dir)
    upkeep.merge_history(store, t.series_wide, t.deliveries)
    return upkeep.history_tables(store).rows(upkeep.VERSIONS)


def delivery_diff_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Series added, removed or changed by each export since the economy's previous export."""
    t = Tables(spark, source_dir)
    return history.delivery_diff(staged_lines(spark, source_dir), t.deliveries)


def stale_staging_economies(
    spark: SparkSession, source_dir: str, moment: datetime = datetime(2026, 1, 1, tzinfo=timezone.utc), limit_days: float = 365
) -> DataFrame:
    """Economies whose current export is older than ``limit_days`` at ``moment``, for chasing senders."""
    return history.stale_economies(current_deliveries(Tables(spark, source_dir).deliveries), moment, limit_days)


def label_grammar_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog labels that break the label grammar, with the rule broken."""
    return ops.grammar_violations(Tables(spark, source_dir).series_catalog)


def recover_missing_series_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The catalog code, where there is just one, of each current line that was delivered without a code."""
    return ops.recovered_codes(current_staging(spark, source_dir), Tables(spark, source_dir).series_catalog)


def sender_feedback_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Everything wrong with each economy's current export, in one list to send back to its sender."""
    t = Tables(spark, source_dir)
    current = current_deliveries(t.deliveries)
    files = t.deliveries.join(current.select("delivery_id"), "delivery_id", "left_semi")
    checkpoint_dir(spark)
    staged = stage_lines(t.series_wide, files).checkpoint()
    key = ["country_code", "delivery_id"]
    counted = load_report(t.series_wide, files, staged).filter("count_mismatch").join(current.select(*key), "delivery_id")
    counted = counted.select(*key, F.lit(None).cast("int").alias("line_no"), F.lit("line_count").alias("problem"), F.lit(None).cast("string").alias("series_code"))
    codes = t.series_wide.select("delivery_id", "line_no", "series_code").distinct()
    unusable = bad_lines(t.series_wide, files).join(codes, ["delivery_id", "line_no"]).join(current.select(*key), "delivery_id")
    unusable = unusable.select(*key, "line_no", F.col("reason").alias("problem"), "series_code")
    return counted.union(unusable).union(ops.line_problems(staged, t.series_catalog))


def frequent_keyword_sets(spark: SparkSession, source_dir: str, least_share: float = 0.005) -> DataFrame:
    """Keywords that the catalog often uses together, for building its search filters."""
    return ops.frequent_keywords(Tables(spark, source_dir).series_catalog, least_share)


PHRASES = ("mobile money account", "Emergency funds from family", "school fees in cash")


def search_series_catalog(
    spark: SparkSession, source_dir: str, phrases: tuple[str, ...] = PHRASES, store: MartStore | None = None
) -> DataFrame:
    """Index the catalog's words, and return the ten series that best match each phrase by label and definition.

    The stored index is sorted by word, so a search reads only the file parts that may hold its words.
    """
    store = store or store_for(spark, source_dir)
    catalog = Tables(spark, source_dir).series_catalog
    index = store.write(ops.word_postings(catalog).repartitionByRange("word", "series_code").sortWithinPartitions("word"), "idx", "catalog_words")
    words = index.agg(F.sum("times").alias("words"))
    totals = catalog.agg(F.count(F.lit(1)).alias("series")).crossJoin(words).select("series", (F.col("words") / F.col("series")).alias("mean_length"))
    return ops.search(index, totals, list(phrases))


def series_delivered_per_rolling_year(spark: SparkSession, source_dir: str, store: MartStore | None = None) -> DataFrame:
    """Store a sketch of each delivery's series, and estimate from these how many each economy delivered in the year up to each month."""
    store = store or store_for(spark, source_dir)
    sketches = history.series_sketches(staged_lines(spark, source_dir), Tables(spark, source_dir).deliveries)
    return history.rolling_distinct_series(store.write(sketches, "hist", "series_sketches"))
