import pytest

#: Texts made up for the tests: white space, marks, other scripts, NULL and empty ones.
ODD_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "  two  spaces ",
    "a",
    "a",
    "Ahoj, světe! 😀 ▁ ＡＢ\t\x00 end\n\n",
    "word " * 3000,
    "x" * 20000,
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with NULLs in every column, repeated rows and clashing extra columns."""
    rows = [(None if i == 3 else i, t, None if i % 3 == 0 else f"s{i % 3}", i) for i, t in enumerate(ODD_TEXTS)]
    rows.append(rows[5])
    kinds = "doc_id bigint, text string, source string, n_tokens int"
    return spark.createDataFrame(rows, kinds).selectExpr("*", "'x' AS lang", "0 AS size", "'y' AS spans", "1 AS part")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
