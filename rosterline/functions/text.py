"""Column functions for names: accent folding, case, joining and white space.

Every function takes and returns a :class:`pyspark.sql.Column` and is built
only from Spark's built-in expressions, so it runs inside whole-stage code
generation with no Python in the hot path.

Two username rules exist side by side:

* :func:`make_username` is the scheduled rule. It replaces 24 lower-case
  accented letters with ASCII *before* lower-casing, so an accented capital
  such as ``Č`` keeps its accent (``Černý`` gives ``černy``). It never returns
  NULL.
* :func:`make_username_lower_first` lower-cases first and then replaces 15
  Czech letters, so ``Černý`` gives ``cerny``. It returns NULL when either name
  is missing and treats all Unicode white space as a separator.

Usernames are a unique key of the users table, so switching rules would give
existing people second identities; both are kept and callers choose.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letter map of the scheduled rule: the 24 lower-case accented letters and
# their ASCII replacements, position by position.
FOLD_FROM_24 = "áčćďđéěèíìňóôřŕšśťúůüýžź"
FOLD_TO_24 = "accddeeeiinoorrsstuuuyzz"

# Letter map of the lower-first rule: 15 Czech lower-case letters and their
# ASCII replacements, position by position.
FOLD_FROM_15 = "áčďéěíňóřšťúůýž"
FOLD_TO_15 = "acdeeinorstuuyz"

# The six ASCII white-space characters (space, tab, line feed, vertical tab,
# form feed, carriage return), as one run-matching Java pattern.
ASCII_WHITESPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"

# Characters with the Unicode White_Space property plus the four information
# separators U+001C to U+001F, as one run-matching Java pattern.
UNICODE_WHITESPACE_RUN = "[\\p{IsWhite_Space}\\x{1C}-\\x{1F}]+"
UNICODE_WHITESPACE_CHAR = "[\\p{IsWhite_Space}\\x{1C}-\\x{1F}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowercase(c: Column | str) -> Column:
    """Unicode default full lower-casing; NULL stays NULL."""
    return F.lower(_col(c))


def fold_accents(
    c: Column | str, from_letters: str = FOLD_FROM_24, to_letters: str = FOLD_TO_24
) -> Column:
    """Replace the mapped lower-case letters, then lower-case the result.

    Only precomposed code points match, and capitals are lower-cased after the
    replacement, so ``Š`` becomes ``š`` rather than ``s``.
    """
    return F.lower(F.translate(_col(c), from_letters, to_letters))


def fold_accents_lower_first(
    c: Column | str, from_letters: str = FOLD_FROM_15, to_letters: str = FOLD_TO_15
) -> Column:
    """Lower-case, then replace the mapped letters, so ``Š`` becomes ``s``."""
    return F.translate(F.lower(_col(c)), from_letters, to_letters)


def join_name_parts(first: Column | str, last: Column | str) -> Column:
    """``first + '_' + last``, skipping NULL parts; both NULL give ``''``."""
    return F.concat_ws("_", _col(first), _col(last))


def collapse_whitespace(c: Column | str) -> Column:
    """Replace each run of ASCII white space by one underscore, without trimming."""
    return F.regexp_replace(_col(c), ASCII_WHITESPACE_RUN, "_")


def collapse_unicode_whitespace(c: Column | str) -> Column:
    """Replace each run of Unicode white space (and U+001C..U+001F) by ``_``."""
    return F.regexp_replace(_col(c), UNICODE_WHITESPACE_RUN, "_")


def make_username(
    first: Column | str,
    last: Column | str,
    from_letters: str = FOLD_FROM_24,
    to_letters: str = FOLD_TO_24,
) -> Column:
    """The scheduled username rule; never NULL.

    Each name is folded by :func:`fold_accents`, the parts are joined by
    :func:`join_name_parts` and runs of ASCII white space become ``_``.
    """
    return collapse_whitespace(
        join_name_parts(
            fold_accents(first, from_letters, to_letters),
            fold_accents(last, from_letters, to_letters),
        )
    )


def make_username_lower_first(
    first: Column | str,
    last: Column | str,
    from_letters: str = FOLD_FROM_15,
    to_letters: str = FOLD_TO_15,
) -> Column:
    """The lower-first username rule; NULL when either name is NULL.

    Both names are folded by :func:`fold_accents_lower_first`, joined with one
    underscore and runs of Unicode white space become ``_``.
    """
    first, last = _col(first), _col(last)
    return F.when(first.isNull() | last.isNull(), F.lit(None).cast("string")).otherwise(
        collapse_unicode_whitespace(
            F.concat(
                fold_accents_lower_first(first, from_letters, to_letters),
                F.lit("_"),
                fold_accents_lower_first(last, from_letters, to_letters),
            )
        )
    )


def trimmed_length(c: Column | str) -> Column:
    """Length in code points after removing trailing U+0020 spaces.

    Trailing spaces beyond a column's limit are cut on load rather than
    rejected, so they never count against the limit.
    """
    return F.char_length(F.rtrim(_col(c)))


# The same rules as DuckDB SQL expressions over columns first_name and
# last_name, for checking results with an independent engine. DuckDB's \s
# leaves out vertical tab, so it is listed.
MAKE_USERNAME_SQL = (
    "regexp_replace(concat_ws('_', "
    f"lower(translate(first_name, '{FOLD_FROM_24}', '{FOLD_TO_24}')), "
    f"lower(translate(last_name, '{FOLD_FROM_24}', '{FOLD_TO_24}'))), "
    "'[\\s\\x0b]+', '_', 'g')"
)
MAKE_USERNAME_LOWER_FIRST_SQL = (
    "CASE WHEN first_name IS NULL OR last_name IS NULL THEN NULL ELSE regexp_replace("
    f"translate(lower(first_name), '{FOLD_FROM_15}', '{FOLD_TO_15}') || '_' || "
    f"translate(lower(last_name), '{FOLD_FROM_15}', '{FOLD_TO_15}'), "
    "'[\\s\\x0b\\x1c-\\x1f\\x85\\p{Z}]+', '_', 'g') END"
)
