"""Keys that are one character apart, found without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _shortened(key: str) -> Column:
    """The key without its 1st, 2nd, ... character."""
    places = F.when(F.char_length(key) > 0, F.sequence(F.lit(1), F.char_length(key))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(F.col(key), F.lit(1), i - 1), F.substring(F.col(key), i + 1, F.char_length(key))))


def _forms(df: DataFrame, key: str, whole: int, shortened: int) -> DataFrame:
    """Each row once for every form of its key under which a neighbour has the same one.

    Replacing a character leaves both keys equal without it, at the same place. Adding
    one makes the shorter key a shortened form of the longer.
    """
    entry = lambda place, form: F.struct(place.cast("int").alias("place"), form.alias("form"))
    same_place = F.transform(_shortened(key), lambda form, i: entry(i + 1, form))
    longer = F.transform(F.array_distinct(_shortened(key)), lambda form: entry(F.lit(shortened), form))
    return df.select("*", F.inline(F.concat(same_place, longer, F.array(entry(F.lit(whole), F.col(key))))))


def one_apart(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """Pairs of rows whose keys differ by one inserted, removed or replaced character.

    Characters are code points, case and accents count, and equal keys are no pair.
    Each pair comes once if keys are unique on both sides. Columns must differ in name.
    The join is on forms of the keys, as many for a key as it has characters, twice. Spark
    takes them to be as few as the keys, so it is told not to send them all to every executor.
    """
    forms = _forms(right, right_key, -1, 0).hint("merge")
    pairs = _forms(left, left_key, 0, -1).join(forms, ["place", "form"])
    return pairs.where(F.col(left_key) != F.col(right_key)).drop("place", "form")
