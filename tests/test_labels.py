"""The label grammar on hand-written labels, including labels that break it."""

import pytest
from pyspark.sql import functions as F

from seriesmart import spec
from seriesmart.functions.labels import label_attribute_columns, normalize_indicator, parse_indicator

# label, indicator, response_type, measurement_description, non-default facets
CASES = [
    ("Account (% age 15+)", "Account ", "no response", "% age 15+", {}),
    ("Account, female (% age 15+)", "Account, female ", "no response", "% age 15+", {"gender": "female"}),
    ("Account, male (% age 15+)", "Account, male ", "no response", "% age 15+", {"gender": "male"}),
    ("Account, young (% ages 15-24)", "Account, young ", "no response", "% ages 15-24", {"age_category": "young"}),
    ("Account, older (% age 25+)", "Account, older ", "no response", "% age 25+", {"age_category": "older"}),
    ("Saved, income, poorest 40% (%)", "Saved, income, poorest 40% ", "no response", "%", {"income_level": "poorest 40%"}),
    ("Saved, income, richest 60% (%)", "Saved, income, richest 60% ", "no response", "%", {"income_level": "richest 60%"}),
    ("Wages, in labor force (%)", "Wages, in labor force ", "no response", "%", {"employment_status": "in labor force"}),
    ("Wages, out of labor force (%)", "Wages, out of labor force ", "no response", "%", {"employment_status": "out of labor force"}),
    ("Card, primary education or less (%)", "Card, primary education or less ", "no response", "%", {"education_level": "primary education or less"}),
    ("Card, secondary education or more (%)", "Card, secondary education or more ", "no response", "%", {"education_level": "secondary education or more"}),
    ("Funds: savings (%)", "Funds", "savings ", "%", {}),
    ("Funds: savings, rural (%)", "Funds", "savings", "%", {"geography": "rural"}),
    ("Funds: family, friends, urban (%)", "Funds", "family", "%", {"geography": "urban"}),
    ("Funds:", "Funds", "", "", {}),
    ("Funds: (%)", "Funds", " ", "%", {}),
    ("Borrowed (past year), female (%)", "Borrowed ", "no response", "past year", {"gender": "female"}),
    ("Index (base: 2010)", "Index ", "2010)", "base: 2010", {}),
    ("Rate (a (b) c)", "Rate ", "no response", "a (b", {}),
    ("Population, adult, total", "Population, adult", "no response", "", {}),
    ("Population", "", "no response", "", {}),
    ("(%) Account", "", "no response", "%", {}),
    ("Account, Female (%)", "Account, Female ", "no response", "%", {}),
    ("Account, female, male (%)", "Account, female, male ", "no response", "%", {"gender": "male"}),
    ("Account, younger, rural (%)", "Account, younger, rural ", "no response", "%", {"age_category": "young", "geography": "rural"}),
    ("", "", "no response", "", {}),
    (None, None, "no response", None, {}),
    # made-up label with a non-breaking space after the comma: no marker matches
    ("Account,\u00a0female (%)", "Account,\u00a0female ", "no response", "%", {}),
    ("Unit (a\nb) (c)", "Unit ", "no response", "c", {}),
]

DEFAULTS = {"age_category": "all adults"}


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i INT, series_name STRING")
    rows = df.select("i", *label_attribute_columns("series_name")).collect()
    return {r["i"]: r.asDict() for r in rows}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_label_attributes(parsed, i):
    label, indicator, response, measurement, facets = CASES[i]
    got = parsed[i]
    assert got["indicator"] == indicator
    assert got["response_type"] == response
    assert got["measurement_description"] == measurement
    for name in spec.FACETS:
        assert got[name] == facets.get(name, DEFAULTS.get(name)), (label, name)


def test_normalized_indicator(spark):
    rows = [("Account, female, rural ",), ("  Saved, income, poorest 40% ",), ("Account ",), (None,)]
    df = spark.createDataFrame(rows, "indicator STRING")
    got = [r[0] for r in df.select(normalize_indicator("indicator")).collect()]
    assert got == ["Account", "Saved", "Account", None]


def test_indicator_of_label_ending_in_parenthesis_close(spark):
    df = spark.createDataFrame([("a, b) c",), (", x)",)], "s STRING")
    assert [r[0] for r in df.select(parse_indicator("s")).collect()] == ["a", ""]
