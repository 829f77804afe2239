"""Username rules pinned on known names and edge cases."""

import pytest

from rosterline.functions import text

NBSP = " "

# (first, last, scheduled rule, lower-first rule)
CASES = [
    ("Jiří", "Dvořák", "jiri_dvorak", "jiri_dvorak"),
    ("Marie", "Svobodová", "marie_svobodova", "marie_svobodova"),
    ("František", "Němec", "frantisek_nemec", "frantisek_nemec"),
    ("Jan", "Novák", "jan_novak", "jan_novak"),
    ("Petra", "Svobodová", "petra_svobodova", "petra_svobodova"),
    ("Petr", "Černý", "petr_černy", "petr_cerny"),
    ("Lucie", "Dvořáková", "lucie_dvorakova", "lucie_dvorakova"),
    ("Tomáš", "Procházka", "tomas_prochazka", "tomas_prochazka"),
    ("Kateřina", "Veselá", "katerina_vesela", "katerina_vesela"),
    ("Eva", "Benešová", "eva_benesova", "eva_benesova"),
    ("Šimon", "Říha", "šimon_řiha", "simon_riha"),
    ("Jürgen", "Marić", "jurgen_maric", "jürgen_marić"),
    ("Zoë", "O'Neil-Holý", "zoë_o'neil-holy", "zoë_o'neil-holy"),
    (None, "Holý", "holy", None),
    (None, None, "", None),
    ("", "Holý", "_holy", "_holy"),
    ("Anna  Marie", "van Dijk", "anna_marie_van_dijk", "anna_marie_van_dijk"),
    (" Ivo ", "Holý", "_ivo__holy", "_ivo__holy"),
    ("Anna" + NBSP + "Marie", "Holý", "anna" + NBSP + "marie_holy", "anna_marie_holy"),
    ("Radka", "Nováčková", "radka_novackova", "radka_novackova"),
    ("Čeněk", "Hájek", "čenek_hajek", "cenek_hajek"),
    ("A\tB\x0bC", "D\x1cE", "a_b_c_d\x1ce", "a_b_c_d_e"),
]


@pytest.fixture(scope="module")
def names(spark):
    return spark.createDataFrame([(i, c[0], c[1]) for i, c in enumerate(CASES)], "i int, first_name string, last_name string")


def test_make_username(names):
    got = {r.i: r.u for r in names.select("i", text.make_username("first_name", "last_name").alias("u")).collect()}
    assert got == {i: c[2] for i, c in enumerate(CASES)}


def test_make_username_lower_first(names):
    got = {r.i: r.u for r in names.select("i", text.make_username_lower_first("first_name", "last_name").alias("u")).collect()}
    assert got == {i: c[3] for i, c in enumerate(CASES)}


def test_fold_maps_are_aligned():
    assert len(text.FOLD_FROM_24) == len(text.FOLD_TO_24) == 24
    assert len(text.FOLD_FROM_15) == len(text.FOLD_TO_15) == 15


def test_lowercase_unicode(spark):
    df = spark.createDataFrame([("İSTANBUL ΟΔΟΣ",), (None,)], "t string")
    got = [r.l for r in df.select(text.lowercase("t").alias("l")).collect()]
    assert got == ["İSTANBUL ΟΔΟΣ".lower(), None]


def test_collapse_whitespace_keeps_unicode_spaces(spark):
    df = spark.createDataFrame([(" a \t\r\n b__c" + NBSP + "d ",)], "t string")
    got = df.select(text.collapse_whitespace("t").alias("c")).first().c
    assert got == "_a_b__c" + NBSP + "d_"


def test_username_plan_has_no_python_and_no_shuffle(names):
    plan = names.select(text.make_username("first_name", "last_name"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
