"""rosterline: load and check user records at scale on Apache Spark.

People arrive as CSV drops in a landing area. rosterline parses them, derives
login names from accented names, stamps and numbers the rows, enforces the
users table's required, length and uniqueness rules on whole batches, and
publishes the result all-or-nothing, with freshness checks, quality reports,
run metrics and archived inputs. Everything is expressed with the DataFrame,
SQL and Structured Streaming APIs.
"""

__version__ = "0.1.0"
