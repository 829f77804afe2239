from datetime import date

from rosterline.operators.analysis import sender_rejection_trend
from rosterline.plans import table_jobs


def test_shares_by_sender_and_date(spark):
    marked = [("p_20250101.csv", True), ("p_20250101.csv", False), ("q20250102", False), ("r99999999", False), ("x", True)]
    senders = [("p_20250101.csv", " Brno"), ("q20250102", "BRNO "), ("r99999999", "brno"), ("x", " ")]
    found = sender_rejection_trend(
        spark.createDataFrame(marked, "drop_name string, valid boolean"),
        spark.createDataFrame(senders, "drop_name string, sender string"),
    )
    assert {tuple(r) for r in found.collect()} == {
        ("brno", date(2025, 1, 1), 2, 1, 0.5, None),
        ("brno", date(2025, 1, 2), 1, 1, 1.0, 0.5),
        ("brno", None, 1, 1, 1.0, None),
        (None, None, 1, 0, 0.0, None),
    }


def test_every_row_counts_once(spark, sf001):
    total = table_jobs.sender_rejection_trend(spark, sf001).groupBy().sum("rows").first()[0]
    assert total == spark.read.parquet(f"{sf001}/person_rows.parquet").count()
