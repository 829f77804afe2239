"""The landing area: CSV drops of people, held as a table of landed files.

A landing table has one row per landed file: ``file_name``, ``landed_at``,
``modified_at`` and the whole text as ``content``. :func:`landing_from_folder`
builds one from a folder of real files; a watcher can also append to one.

Parsing runs entirely in the JVM. One Java regular expression splits a file's
text into records (a quoted field may hold commas, line breaks and doubled
quotes); a second splits each record into fields. Both are applied with
``regexp_extract_all`` and higher-order array functions, so no row leaves the
JVM and each file is parsed by the task that holds it, in parallel with all
other files. Headers differ between files, so columns are bound by header name
per file rather than by position.

CSV rules:

* UTF-8 text; a leading byte order mark is dropped; lines end in LF or CRLF;
  empty lines are not records; the first record is the header.
* A field starting with ``"`` runs to its matching quote and may hold commas,
  line breaks and doubled quotes (each one quote); anything after the closing
  quote up to the next comma (normally spaces) is ignored. An unmatched quote
  runs to the end of the file.
* Other fields are taken as written, spaces and stray quotes included.
* An unquoted empty field is NULL, a quoted empty field is ``''`` and the text
  ``NA`` stays text.
* Header names match after trimming spaces, ignoring case. Records short of
  fields get NULL for the missing last ones; extra fields are dropped;
  columns a header lacks are NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.functions.stamps import ntz_lit
from rosterline.operators.materialize import materialize

# Columns a drop may carry, in output order.
KNOWN_COLUMNS = ["id", "first_name", "last_name", "email", "phone", "address", "gender", "country"]
REQUIRED_COLUMNS = ["first_name", "last_name", "email"]

LANDING_SCHEMA = "file_name string, landed_at timestamp_ntz, modified_at timestamp_ntz, content string"

# Pieces of the CSV grammar as Java regular expressions.
_CR_OK = "(?:[^,\\r\\n]++|\\r(?!\\n))"  # text up to a comma or line break; lone CR allowed
_QUOTED = '"(?:[^"]++|"")*+"' + _CR_OK + "*+"  # quoted field, then ignored text
_UNCLOSED = '"(?:[^"]++|"")*+\\z'  # quote never closed: runs to the end
_PLAIN = '(?:[^",\\r\\n]|\\r(?!\\n))' + _CR_OK + "*+"  # unquoted, non-empty
FIELD = f"(?>{_QUOTED}|{_UNCLOSED}|{_PLAIN}|)"
# One record and its line break; group 1 is the record's text.
RECORD = f"({FIELD}(?:,{FIELD})*+)(?:\\r?\\n|\\z)"
# One field of a record prefixed with a comma; group 1 is the raw field.
FIELD_AFTER_COMMA = f",({FIELD})"
_QUOTED_BODY = '^"((?:[^"]++|"")*+)'


def is_landed_csv(name: Column) -> Column:
    """Names ending in ``.csv`` in any case; others (``.csv.part``) are unfinished."""
    return F.lower(name).endswith(".csv")


#: Up to this many files, their names and times are sent to every task (some 100 MB at most).
BROADCAST_FILES = 1_000_000


def latest_landings(files: DataFrame) -> DataFrame:
    """Each ``.csv`` name once with its latest landed_at and how many rows list that landing."""
    listed = files.where(is_landed_csv(F.col("file_name"))).groupBy("file_name", "landed_at").agg(F.count("*").alias("listed"))
    latest = listed.groupBy("file_name").agg(F.max(F.struct("landed_at", "listed")).alias("latest"))
    return latest.select("file_name", "latest.*")


def landing_area(files: DataFrame) -> DataFrame:
    """The current files of the landing area: one row per ``.csv`` name.

    A name listed more than once is one file, taken from its latest landing. That is
    chosen by names and times alone, so contents stay where they lie; only those of a
    landing that is itself listed more than once are brought together.
    """
    latest = materialize(latest_landings(files))
    if latest.count() <= BROADCAST_FILES:
        latest = F.broadcast(latest)
    found = files.join(latest, ["file_name", "landed_at"]).select("file_name", "landed_at", "modified_at", "content", "listed")
    repeated = found.where("listed > 1").groupBy("file_name", "landed_at").agg(
        F.min(F.struct("modified_at", "content")).alias("f")
    )
    return found.where("listed = 1").drop("listed").union(repeated.select("file_name", "landed_at", "f.*"))


def utf8_length(content: Column) -> Column:
    return F.octet_length(content).cast("bigint")


def check_data_availability(files: DataFrame, fail: bool = True) -> DataFrame:
    """List the landing area's files: path, byte length and modification time.

    With ``fail`` the job raises when no file is present, before any reading
    of contents. This triggers one small job over the file names.
    """
    csv = files.where(is_landed_csv(F.col("file_name")))
    # The length is taken where the content lies, so no content is moved.
    entry = F.struct("landed_at", utf8_length(F.col("content")).alias("length"), F.col("modified_at").alias("modification_time"))
    listing = csv.select(F.col("file_name").alias("path"), entry.alias("f")).groupBy("path").agg(F.max("f").alias("f"))
    listing = listing.select("path", "f.length", "f.modification_time")
    if fail and files.select("file_name").where(is_landed_csv(F.col("file_name"))).isEmpty():
        raise FileNotFoundError("no input file in the landing area")
    return listing


def field_value(f: Column) -> Column:
    """Raw field text to its value: unquote, undouble quotes, empty to NULL."""
    return (
        F.when(f.startswith('"'), F.replace(F.regexp_extract(f, _QUOTED_BODY, 1), F.lit('""'), F.lit('"')))
        .when(f == "", F.lit(None).cast("string"))
        .otherwise(f)
    )


def split_fields(record: Column) -> Column:
    """A record's raw fields, in order."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_AFTER_COMMA), 1)


def parsed_files(files: DataFrame) -> DataFrame:
    """Per file: header names as read, raw records after the header.

    Columns: ``file_name``, ``landed_at``, ``header`` (array, trimmed and
    lower-cased; empty for an empty file) and ``records`` (array of record
    texts without line breaks, blank lines removed).
    """
    text = F.regexp_replace(F.col("content"), "^\\x{FEFF}", "")
    records = F.filter(F.regexp_extract_all(text, F.lit(RECORD), 1), lambda r: r != "")
    keep = [c for c in files.columns if c not in ("content", "modified_at")]
    staged = files.select(*keep, records.alias("all_records"))
    header_raw = F.get(F.col("all_records"), 0)
    header = F.when(
        header_raw.isNull(), F.array().cast("array<string>")
    ).otherwise(F.transform(split_fields(header_raw), lambda f: F.lower(F.trim(field_value(f)))))
    return staged.select(
        *keep,
        F.coalesce(header, F.array().cast("array<string>")).alias("header"),
        F.when(F.size("all_records") > 1, F.slice("all_records", 2, F.size("all_records") - 1))
        .otherwise(F.array().cast("array<string>"))
        .alias("records"),
    )


def exploded_records(parsed: DataFrame) -> DataFrame:
    """One row per record: file, record number from 1, raw text and field values."""
    keep = [c for c in parsed.columns if c not in ("header", "records")]
    rows = parsed.select(*keep, "header", F.posexplode("records").alias("pos", "raw"))
    raw_fields = split_fields(F.col("raw"))
    return rows.select(
        *keep,
        "header",
        (F.col("pos") + 1).cast("bigint").alias("record_no"),
        "raw",
        F.transform(raw_fields, field_value).alias("values"),
    )


def bind_columns(records: DataFrame, columns=KNOWN_COLUMNS) -> list[Column]:
    """Field values bound to known columns by header position, NULL if absent."""
    out = []
    for c in columns:
        pos = F.array_position("header", F.lit(c)).cast("int")
        out.append(F.when(pos > 0, F.try_element_at("values", pos)).cast("string").alias(c))
    return out


def csv_scan(files: DataFrame, keep_landed_at: bool = False) -> DataFrame:
    """Every record of the given files as text columns, bound by header name.

    ``files`` should already be the landing area (see :func:`landing_area`).
    One row per record: ``file_name``, ``record_no`` and the eight known
    columns as strings.
    """
    recs = exploded_records(parsed_files(files))
    extra = ["landed_at"] if keep_landed_at else []
    return recs.select("file_name", *extra, "record_no", *bind_columns(recs))


def csv_scan_bad_records(files: DataFrame) -> DataFrame:
    """Records whose field count differs from their header's."""
    recs = exploded_records(parsed_files(files))
    return recs.where(F.size("values") != F.size("header")).select(
        "file_name",
        "record_no",
        F.size("values").cast("int").alias("fields"),
        F.size("header").cast("int").alias("expected"),
        "raw",
    )


def csv_header_drift(files: DataFrame) -> DataFrame:
    """Per file: header as read, missing required columns, unknown columns, records."""
    parsed = parsed_files(files)
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    known = F.array(*[F.lit(c) for c in KNOWN_COLUMNS])
    return parsed.select(
        "file_name",
        F.col("header").alias("header_columns"),
        F.filter(required, lambda c: ~F.coalesce(F.array_contains(F.col("header"), c), F.lit(False))).alias("missing_required"),
        F.filter("header", lambda c: ~F.array_contains(known, c)).alias("unknown"),
        F.size("records").cast("bigint").alias("records"),
    )


def content_sha256(content: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of ``content``."""
    return F.sha2(F.encode(content, "UTF-8"), 256)


def duplicate_drop_content(files: DataFrame) -> DataFrame:
    """Groups of two or more files with byte-identical content.

    Files are grouped by content hash, so only 64-character digests and names
    are shuffled, never contents.
    """
    return (
        files.select("file_name", content_sha256(F.col("content")).alias("sha256"))
        .groupBy("sha256")
        .agg(F.sort_array(F.collect_list("file_name")).alias("file_names"))
        .withColumn("copies", F.size("file_names").cast("bigint"))
        .where(F.col("copies") >= 2)
    )


def archive_stem(name: Column) -> Column:
    """The file name without its final ``.csv`` (any case)."""
    return F.regexp_replace(name, "(?i)\\.csv$", "")


def archive_manifest(files: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Per file: archive name ``archive/<stem>_<yyyyMMdd_HHmmss>.csv``, length and checksum."""
    stamp = F.date_format(ntz_lit(run_ts), "yyyyMMdd_HHmmss")
    return files.select(
        F.col("file_name").alias("source_name"),
        F.concat(F.lit("archive/"), archive_stem(F.col("file_name")), F.lit("_"), stamp, F.lit(".csv")).alias(
            "archive_name"
        ),
        utf8_length(F.col("content")).alias("length"),
        content_sha256(F.col("content")).alias("sha256"),
    )


def landing_from_folder(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """A landing table from a folder of files, read with the ``binaryFile`` source.

    ``landed_at`` and ``modified_at`` are both the file's modification time.
    """
    raw = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    return raw.select(
        F.regexp_extract("path", "([^/]*)$", 1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.decode("content", "UTF-8").alias("content"),
    )
