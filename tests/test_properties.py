"""Properties: username rules against plain Python, and plan shapes."""

import contextlib
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rosterline.functions import text
from rosterline.operators import checks, ids
from rosterline.operators.users import transform_users

# Letters from both folding maps, their capitals, letters outside the maps,
# ASCII and Unicode white space, separators and underscores.
ALPHABET = (
    "abcxyzABCXYZ"
    + text.FOLD_FROM_24
    + text.FOLD_FROM_24.upper()
    + "äöľłñßÄÖĽŁÑ"
    + " \t\n\x0b\f\r  　\x1c\x1f_'-"
)
NAMES = st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12))


def py_make_username(first, last):
    fold = str.maketrans(text.FOLD_FROM_24, text.FOLD_TO_24)
    joined = "_".join(p.translate(fold).lower() for p in (first, last) if p is not None)
    out, run = [], False
    for ch in joined:
        if ch in " \t\n\x0b\f\r":
            if not run:
                out.append("_")
            run = True
        else:
            out.append(ch)
            run = False
    return "".join(out)


def py_make_username_lower_first(first, last):
    if first is None or last is None:
        return None
    fold = str.maketrans(text.FOLD_FROM_15, text.FOLD_TO_15)
    joined = first.lower().translate(fold) + "_" + last.lower().translate(fold)
    out, run = [], False
    for ch in joined:
        if ch.isspace():
            if not run:
                out.append("_")
            run = True
        else:
            out.append(ch)
            run = False
    return "".join(out)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(NAMES, NAMES), min_size=1, max_size=60))
def test_username_rules_match_plain_python(spark, pairs):
    df = spark.createDataFrame([(i, f, l) for i, (f, l) in enumerate(pairs)], "i int, f string, l string")
    got = df.select(
        "i", text.make_username("f", "l").alias("a"), text.make_username_lower_first("f", "l").alias("b")
    ).collect()
    for r in got:
        f, l = pairs[r.i]
        assert r.a == py_make_username(f, l)
        assert r.b == py_make_username_lower_first(f, l)


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_transform_has_no_shuffle_and_no_python(spark):
    import datetime as dt

    df = spark.createDataFrame([("a", "b", "c")], "first_name string, last_name string, email string")
    plan = _plan(transform_users(df, dt.datetime(2026, 1, 1)))
    assert "Exchange" not in plan and "Python" not in plan and "BatchEvalPython" not in plan


def test_checks_use_no_windows_and_no_python(spark):
    # A made-up one-row batch; only the plan's shape matters.
    batch = spark.createDataFrame(
        [("d", 1, None, "a", "b", "x@y", "a_b")],
        "drop_name string, line_no bigint, landed_at timestamp_ntz, first_name string, last_name string, "
        "email string, username string",
    )
    stored = spark.createDataFrame([(1, "a_b", "x@y")], "id bigint, username string, email string")
    plan = _plan(checks.annotate_rules(batch, stored))
    assert "Window" not in plan and "Python" not in plan


def test_id_numbering_never_uses_one_partition(spark):
    df = spark.range(0, 1000).select((F.col("id") % 97).alias("k"))
    plan = _plan(ids.number_rows(df, [F.col("k")], partitions=4))
    assert "SinglePartition" not in plan and "Window" not in plan
