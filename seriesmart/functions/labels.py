"""The compound series label grammar as Spark column expressions.

A label packs an indicator, an optional response, demographic markers and a
unit into one string::

    <indicator>[: <response>][, <marker>]... (<measurement description>)
    Emergency funds: savings, rural (% age 15+)

Each function maps a label column to one attribute. Nothing is trimmed and all
tests are case-sensitive, so the attributes keep the exact text of the label
(``"Account "`` and ``"Account"`` stay different members).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriesmart import spec

# Longest prefix free of ':', '(' and ')' that ends before ':' or '('; when the
# prefix runs into ')' or the end, regex backtracking yields the text before
# its last comma instead.
INDICATOR_PATTERN = r"^([^:()]+)[:(,]"

# After the first usable ':' skip white space and take the run up to the next
# ',' or '('; backtracking returns the last white-space character when the
# run would be empty.
RESPONSE_PATTERN = r":\s*([^,(]+)"

# Text inside the first '(' that has a ')' later on the same line.
MEASUREMENT_PATTERN = r"\(([^)\r\n]*)\)"

WHITESPACE_EDGES = r"^\s+|\s+$"


def _col(label: Column | str) -> Column:
    return F.col(label) if isinstance(label, str) else label


def parse_indicator(label: Column | str) -> Column:
    """Indicator part of the label, untrimmed and including any markers."""
    return F.regexp_extract(_col(label), INDICATOR_PATTERN, 1)


def parse_response_type(label: Column | str, no_response: str = spec.NO_RESPONSE) -> Column:
    """Response part after the first ':'; ``no_response`` when there is none (also for NULL)."""
    c = _col(label)
    return F.when(c.contains(":"), F.regexp_extract(c, RESPONSE_PATTERN, 1)).otherwise(
        F.lit(no_response)
    )


def parse_measurement(label: Column | str) -> Column:
    """Measurement description: text of the first one-line parenthesised group, '' if none."""
    return F.regexp_extract(_col(label), MEASUREMENT_PATTERN, 1)


def classify(label: Column | str, rules, default: str | None) -> Column:
    """First rule whose marker occurs in the label wins; ``default`` when none does."""
    c = _col(label)
    expr = None
    for marker, member in rules:
        cond = c.contains(marker)
        expr = F.when(cond, F.lit(member)) if expr is None else expr.when(cond, F.lit(member))
    fallback = F.lit(default) if default is not None else F.lit(None).cast("string")
    return fallback if expr is None else expr.otherwise(fallback)


def facet(label: Column | str, name: str, facet_rules=None) -> Column:
    """One demographic facet of the label, by the rules of ``facet_rules`` (default grammar)."""
    rules, default = (facet_rules or spec.FACET_RULES)[name]
    return classify(label, rules, default)


def facet_columns(label: Column | str, facet_rules=None) -> list[Column]:
    """All six facets, aliased with their names."""
    rules = facet_rules or spec.FACET_RULES
    return [facet(label, name, rules).alias(name) for name in rules]


def label_attribute_columns(label: Column | str, facet_rules=None) -> list[Column]:
    """The nine attributes of a label, aliased, in long-table order."""
    return [
        parse_indicator(label).alias("indicator"),
        parse_response_type(label).alias("response_type"),
        *facet_columns(label, facet_rules),
        parse_measurement(label).alias("measurement_description"),
    ]


def trim_whitespace(c: Column) -> Column:
    """Remove white space (space, tab, line breaks) at both ends."""
    return F.regexp_replace(c, WHITESPACE_EDGES, "")


def normalize_indicator(indicator: Column | str, markers=spec.MARKERS) -> Column:
    """Cut the indicator at its earliest demographic marker and trim white space.

    Slices of one indicator (``Account, female``, ``Account, young``) then share
    the name ``Account``. NULL stays NULL.
    """
    pattern = "(?s)(" + "|".join(re.escape(m) for m in markers) + ").*"
    return trim_whitespace(F.regexp_replace(_col(indicator), pattern, ""))
