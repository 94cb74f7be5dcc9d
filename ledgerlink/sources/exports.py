"""Portal CSV export files: selection by name, and parsing into staged records.

A portal export starts with three leading records (a title, a recipient line
or a blank line, and the header), then one record per invoice. Spark's CSV
reader cannot skip a fixed number of records per file and drops blank lines,
which count among the three, so each file is read whole and split into
records with a regular expression, all inside the JVM: one row per file, then
one row per record. Files are small (tens of invoices) and many, so the work
spreads across tasks by file.

The CSV rules are those of Python's ``csv`` module with its default dialect:
comma separated, double-quote quoting with doubled quotes, quotes special
only at the start of a field, and CRLF, CR or LF ending a record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.functions.parse import portal_date_or_null
from ledgerlink.functions.text import strip_whitespace
from ledgerlink.sources.files import decoded_name

LEADING_RECORDS = 3

# One CSV field: quoted (doubled quotes inside; text after the closing quote
# joins the field), unquoted (no comma or line break), or empty.
FIELD = r'(?:"(?:[^"]|"")*+(?:"[^,\r\n]*+)?|[^,\r\n"][^,\r\n]*+|)'
# One record: fields separated by commas, ended by a line break or the end.
RECORD = rf"({FIELD}(?:,{FIELD})*+)(?:\r\n|\r|\n|$)"
# A field followed by its comma (or the end of the record).
FIELD_IN_RECORD = rf"({FIELD})(?:,|$)"

# Header texts of the third leading record, at fields 0, 1, 3 and 4.
HEADER_FIELDS = {0: "GSTIN of supplier", 1: "Invoice number", 3: "Invoice Date", 4: "Invoice Value"}
RECIPIENT_LABEL = "GSTIN of recipient"

# Export names that tell the registration and the return period.
EXPORT_NAME = r"(?s)^GSTR2A_([^_]*)_([^_]*)_.*$"

# Fields of a data record that the staged portal table keeps, by position.
STAGED_FIELDS = {"gstin": 0, "number": 1, "date": 3, "value": 4}


def file_is_read(path: Column) -> Column:
    """Files a run reads: directly in the folder, ending in ``.csv`` (case-sensitive),
    and not hidden or a lock file (names starting with ``~``, ``_`` or ``.``)."""
    name_ok = ~(path.startswith("~") | path.startswith("_") | path.startswith("."))
    return ~F.contains(path, F.lit("/")) & path.endswith(".csv") & name_ok


def select_export_files(files: DataFrame) -> DataFrame:
    """The export files a run reads; ``files`` has ``path`` relative to the folder."""
    return files.where(file_is_read(F.col("path")))


def scan_export_dir(files: DataFrame) -> DataFrame:
    """Selected files with their UTF-8 size in bytes."""
    return select_export_files(files).select("path", F.octet_length("content").cast("bigint").alias("bytes"))


def unquote(field: Column) -> Column:
    """The value of one CSV field: outer quotes removed, doubled quotes halved."""
    inner = F.regexp_replace(F.regexp_extract(field, r'^"((?:[^"]|"")*+)', 1), '""', '"')
    tail = F.regexp_extract(field, r'^"(?:[^"]|"")*+"(.*)$', 1)
    return F.when(field.startswith('"'), F.concat(inner, tail)).otherwise(field)


def split_fields(record: Column) -> Column:
    """Array of the raw fields of a record (a trailing empty one may follow)."""
    return F.regexp_extract_all(record, F.lit(FIELD_IN_RECORD), 1)


def field_at(fields: Column, index: int) -> Column:
    """Field ``index`` (zero-based) unquoted, or ``''`` when the record is shorter."""
    return F.coalesce(unquote(F.try_element_at(fields, F.lit(index + 1))), F.lit(""))


def export_records(files: DataFrame) -> DataFrame:
    """Every CSV record of every file: ``path``, ``record_no`` (from 0), ``record``."""
    records = F.regexp_extract_all(F.col("content"), F.lit(RECORD), 1)
    return files.select("path", F.posexplode(records).alias("record_no", "record"))


def data_records(files: DataFrame, leading: int = LEADING_RECORDS) -> DataFrame:
    """Records after the leading ones, blank records dropped."""
    recs = export_records(files)
    return recs.where((F.col("record_no") >= leading) & (F.col("record") != ""))


def parse_exports(files: DataFrame, leading: int = LEADING_RECORDS) -> DataFrame:
    """Staged portal rows of the selected files: path and four stripped fields."""
    recs = data_records(select_export_files(files), leading).withColumn("_fields", split_fields(F.col("record")))
    return recs.select(
        "path",
        *[strip_whitespace(field_at(F.col("_fields"), i)).alias(name) for name, i in STAGED_FIELDS.items()],
    )


def layout_check(files: DataFrame, leading: int = LEADING_RECORDS) -> DataFrame:
    """Per selected file: whether the header record is as expected, the recipient
    GSTIN from the second record, and the number of data records."""
    recs = export_records(select_export_files(files)).withColumn("_fields", split_fields(F.col("record")))

    def f(i: int) -> Column:
        return strip_whitespace(field_at(F.col("_fields"), i))

    header_ok = F.lit(True)
    for i, text in HEADER_FIELDS.items():
        header_ok = header_ok & (f(i) == text)
    n = F.col("record_no")
    per_file = recs.groupBy("path").agg(
        F.max(F.when(n == leading - 1, header_ok)).alias("header_ok"),
        F.max(F.when((n == 1) & (f(0) == RECIPIENT_LABEL), f(1))).alias("recipient"),
        F.count_if((n >= leading) & (F.col("record") != "")).alias("records"),
    )
    # Files whose content yields no record at all still get a row.
    every = select_export_files(files).select("path")
    out = every.join(per_file, "path", "left")
    return out.select(
        "path",
        F.coalesce("header_ok", F.lit(False)).alias("header_ok"),
        "recipient",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
    )


def duplicate_files(files: DataFrame) -> DataFrame:
    """Selected files whose content is identical to another selected file's.

    Contents are compared by SHA-256 digest and length, so only digests move
    in the shuffle; ``same_as`` is the least path sharing the content.
    """
    sel = select_export_files(files).select(
        "path", F.sha2(F.col("content"), 256).alias("_digest"), F.octet_length("content").alias("_len")
    )
    groups = sel.groupBy("_digest", "_len").agg(F.min("path").alias("same_as"), F.count(F.lit(1)).alias("copies"))
    groups = groups.where(F.col("copies") >= 2)
    return sel.join(groups, ["_digest", "_len"]).select("path", "same_as", F.col("copies").cast("bigint"))


def period_coverage(files: DataFrame, expected_periods: DataFrame) -> DataFrame:
    """Per registration and return period, whether its export was downloaded.

    ``expected_periods`` lists (recipient, period). A period also appears when
    a selected file is named for it, or when a file of the recipient holds
    invoices of that month: one file may cover several months. It is missing
    when it is expected and neither a file nor a record was found.
    """
    sel = select_export_files(files)

    def named(path: Column, part: int) -> Column:
        return F.regexp_extract(path, EXPORT_NAME, part)

    of_form = F.regexp_like("path", F.lit(EXPORT_NAME))
    month = F.date_format(portal_date_or_null(F.col("date")), "MMyyyy")
    path = F.col("path")
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    found = sel.where(of_form).select(
        named(path, 1).alias("recipient"), named(path, 2).alias("period"),
        F.lit(False).alias("expected"), one.alias("files"), none.alias("records"),
    )
    records = parse_exports(sel.where(of_form)).select(
        named(path, 1).alias("recipient"), month.alias("period"),
        F.lit(False).alias("expected"), none.alias("files"), one.alias("records"),
    )
    listed = expected_periods.select(
        "recipient", "period", F.lit(True).alias("expected"), none.alias("files"), none.alias("records")
    )
    every = listed.unionByName(found).unionByName(records.where(F.col("period").isNotNull()))
    return (
        every.groupBy("recipient", "period")
        .agg(F.bool_or("expected").alias("expected"), F.sum("files").alias("files"), F.sum("records").alias("records"))
        .withColumn("missing", F.col("expected") & (F.col("files") == 0) & (F.col("records") == 0))
    )


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The files directly in an export folder as ``path`` (the file name) and ``content``.

    Only names matching the read rule are listed: the glob keeps the scan to
    the folder itself (no subfolders) and to ``.csv`` names not starting with
    ``~``, ``_`` or ``.``. A folder without such files gives no rows. Each file becomes one row, decoded as UTF-8.
    """
    df = spark.read.text(folder, wholetext=True, pathGlobFilter="[!~_.]*.csv")
    return df.select(decoded_name(F.col("_metadata.file_name")).alias("path"), F.col("value").alias("content"))
