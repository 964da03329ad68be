"""Removal of personal data, and of terms that give away whose data it was.

Direct identifiers (e-mail addresses, IP addresses, card and phone numbers) are found
by pattern and check digit. Each identifier is a protected entity. Words that keep
appearing in the texts of one entity and hardly anywhere else reveal it: how strongly is
measured as the pointwise mutual information of word and entity over the whole corpus, as a
share of the entity's own information (1: the word appears only with that entity). The first
text that holds both is no evidence, since any rare word is in some text; so an entity needs
two different texts before anything can be told to reveal it. Words above
the lower threshold are generalised to a label in the texts that hold the entity; above
the upper one they are removed.

Everything is a DataFrame expression: a text is split at a pattern, and the lengths of
parts and matches give the positions, in code points.

Defined results: a null or empty text has no spans; repeated rows get equal results;
copies of one text count once, so they reveal nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.llm.storage import saved, text_key

# A possessive quantifier (++) never backtracks and never recurses, so long runs of digits are safe;
# the look-behinds start each search at the first character that could belong to a match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
KINDS = [*PATTERNS, "term"]
BYTE = "0*(?:[0-9]|[1-9][0-9]|1[0-9][0-9]|2[0-4][0-9]|25[0-5])"
WORD_GAP = r"[^\p{L}]+"
SIGNATURES = 6


def _matches(text: Column, kind: str, pattern: Column, hint: str = "") -> Column:
    """For each match in order: how much was skipped before it, and its text."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    parts = F.transform(
        F.arrays_zip(F.split(text, pattern, -1), found),
        lambda x: F.struct(
            F.lit(kind).alias("kind"),
            F.length(x["0"]).alias("skipped"),
            x["1"].alias("value"),
        ),
    )
    return F.when(F.contains(text, F.lit(hint)) & (F.size(found) > 0), parts)


def _luhn(value: Column) -> Column:
    digits = F.reverse(F.split(F.regexp_replace(value, "[^0-9]", ""), ""))
    worth = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((2 * d.cast("int")) % 9 + F.when(d == "9", 9).otherwise(0)))
    return F.aggregate(worth, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid() -> Column:
    digits = F.length(F.regexp_replace("value", "[^0-9]", ""))
    return (
        F.when(F.col("kind") == "ip", F.col("value").rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$"))
        .when(F.col("kind") == "card", _luhn(F.col("value")))
        .when(F.col("kind") == "phone", digits.between(8, 15))
        .otherwise(True)
    )


def _placed(found: DataFrame) -> DataFrame:
    """Start and end of every match in ``found`` (row, matches)."""
    in_order = Window.partitionBy("row", "kind").orderBy("i")
    rows = found.select("row", F.posexplode("matches").alias("i", "m")).select("row", "i", "m.*")
    ends = F.sum(F.col("skipped") + F.coalesce(F.length("value"), F.lit(0))).over(in_order)
    return (
        rows.select("row", "kind", "value", ends.alias("end"))
        .filter(F.col("value").isNotNull())
        .select("row", "kind", "value", (F.col("end") - F.length("value")).alias("start"), "end")
    )


def _signatures(text: Column) -> Column:
    """Smallest hashes, by several functions, of three words in a row; near copies share nearly all."""
    words = F.split(F.lower(text), WORD_GAP)
    windows = F.arrays_zip(words, F.slice(words, 2, F.size(words)), F.slice(words, 3, F.size(words)))
    return F.array(*[F.array_min(F.transform(windows, lambda w, k=k: F.xxhash64(w, F.lit(k)))) for k in range(SIGNATURES)])


def revealing_terms(docs: DataFrame, held: DataFrame, count: int, threshold: float = 0.8) -> DataFrame:
    """Terms (``entity``, ``term``, ``disclosure``) that reveal an entity at least as strongly as ``threshold``.

    ``held`` has a row for each entity in each of the ``count`` texts of ``docs``, with ``row_key``
    (equal for copies), ``signatures`` (nearly all equal for near copies) and the text's ``terms``.
    """
    texts, different = F.count_distinct("row_key"), F.count_distinct("signature")
    # A passage that all texts of an entity share can hide their differences from some functions: the best one counts.
    entities = (
        held.select("entity", "row_key", F.posexplode("signatures").alias("function", "signature"))
        .groupBy("entity", "function")
        .agg(texts.alias("entity_texts"), different.alias("different"))
        .groupBy("entity")
        .agg(F.max("entity_texts").alias("entity_texts"), F.max(F.struct("different", "function")).alias("best"))
        .filter("best.different > 1")
    )
    pairs = saved(
        held.join(entities, "entity")
        .select("row_key", F.get("signatures", F.col("best.function")).alias("signature"), "entity", "entity_texts", F.explode("terms").alias("term"))
        .filter(F.length("term") >= 3)
        .groupBy("entity", "entity_texts", "term")
        .agg(F.count(F.lit(1)).alias("rows"), texts.alias("together"), different.alias("different"))
        .filter("different > 1")
    )
    words = F.explode(F.array_distinct(F.split(F.lower("text"), WORD_GAP)))
    spread = docs.select(words.alias("term")).join(pairs.select("term").distinct(), "term", "left_semi")
    frequency = spread.groupBy("term").agg(F.count(F.lit(1)).alias("texts"))
    usual = F.least(F.col("entity_texts") / F.lit(float(count)), F.lit(0.5))
    # Chance of the entity in a further text with the term, drawn towards its usual chance by one text's weight.
    chance = (F.col("different") - 1 + usual) / (F.col("texts") - F.col("rows") + F.col("together"))
    return (
        pairs.join(frequency, "term")
        .select("entity", "term", (F.log2(chance / usual) / -F.log2(usual)).alias("disclosure"))
        .filter(F.col("disclosure") >= threshold)
    )


def personal_spans(docs: DataFrame, threshold: float = 0.8, removal: float = 0.95) -> tuple[DataFrame, DataFrame]:
    """All rows (``row``, ``doc_id``, ``row_key``), and their spans (``row``, ``kind``, ``start``, ``end``, ``removed``)."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_distinct(F.split(F.lower(text), WORD_GAP))
    base = F.array(*[_matches(text, kind, F.lit(p), HINTS[kind]) for kind, p in PATTERNS.items()])
    found = saved(
        docs.select("doc_id", "text", text_key("text").alias("row_key"), F.flatten(F.filter(base, lambda x: x.isNotNull())).alias("matches"))
        .select("doc_id", "row_key", "matches", F.when(F.size("matches") > 0, words).alias("terms"), F.when(F.size("matches") > 0, _signatures(text)).alias("signatures"))
        .withColumn("row", F.monotonically_increasing_id())
    )
    identifiers = saved(_placed(found.filter(F.size("matches") > 0)).filter(_valid()))
    held = identifiers.select("row", F.lower("value").alias("entity")).distinct().join(found.select("row", "row_key", "signatures", "terms"), "row")
    terms = revealing_terms(docs, held, max(found.count(), 2), threshold)
    wanted = saved(
        identifiers.select("row", F.lower("value").alias("entity"))
        .join(terms, "entity")
        .groupBy("row")
        .agg(F.array_sort(F.collect_set(F.when(F.col("disclosure") >= removal, F.col("term")))).alias("removed"),
             F.array_join(F.array_sort(F.collect_set("term")), "|").alias("terms"))
        .join(found.select("row", "doc_id", "row_key"), "row")
    )
    texts = docs.select(F.col("doc_id").alias("_id"), text_key("text").alias("_key"), "text").dropDuplicates(["_id", "_key"])
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}@._%+-])(?:"), "terms", F.lit(r")(?![\p{L}\p{N}@_%+-]|\.\p{L})"))
    hits = wanted.join(texts, (F.col("row_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id"))).select(
        "row", "removed", _matches(F.col("text"), "term", pattern).alias("matches")
    )
    term_spans = _placed(hits).join(wanted.select("row", "removed"), "row")
    spans = identifiers.select("row", "kind", "start", "end", F.lit(False).alias("removed")).unionByName(
        term_spans.select("row", "kind", "start", "end", F.array_contains("removed", F.lower("value")).alias("removed"))
    )
    return found.select("row", "doc_id", "row_key"), spans


def span_lists(docs: DataFrame, **thresholds) -> DataFrame:
    """One row for each of ``docs``: ``doc_id``, ``row_key`` and its ``spans`` by kind and start."""
    rows, spans = personal_spans(docs, **thresholds)
    rank = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind")).cast("int")
    listed = spans.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(rank.alias("rank"), "start", "end", "kind", "removed"))).alias("spans"))
    return rows.join(listed, "row", "left").drop("row")


def without_personal_data(docs: DataFrame, **thresholds) -> DataFrame:
    """``docs`` with every identifier and generalised term replaced by a label, and removed terms cut."""
    rows, spans = personal_spans(docs, **thresholds)
    earlier = Window.partitionBy("row").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        spans.withColumn("done", F.coalesce(F.max("end").over(earlier), F.lit(0)))
        .filter("end > done")
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("start", "end", "done", "kind", "removed"))).alias("_cuts"))
        .join(rows, "row")
        .select(F.col("doc_id").alias("_id"), F.col("row_key").alias("_key"), "_cuts")
        .dropDuplicates(["_id", "_key"])
    )
    label = lambda c: F.when(c["removed"], "").otherwise(F.concat(F.lit("["), F.upper(c["kind"]), F.lit("]")))
    piece = lambda c: F.concat(
        F.substring(F.col("text"), c["done"].cast("int") + 1, F.greatest(c["start"] - c["done"], F.lit(0)).cast("int")), label(c)
    )
    rest = F.substring(F.col("text"), F.element_at("_cuts", -1)["end"].cast("int") + 1, F.length("text"))
    clean = F.concat(F.array_join(F.transform("_cuts", piece), ""), rest)
    return (
        docs.withColumn("_text_key", text_key("text"))
        .join(cuts, (F.col("_text_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left")
        .withColumn("text", F.when(F.col("_cuts").isNotNull(), clean).otherwise(F.col("text")))
        .select(*docs.columns)
    )
