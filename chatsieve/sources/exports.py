"""Read and parse uploaded CSV exports of the chat log.

Spark's CSV reader applies one header to a whole folder, cannot number records, and reads a file
with quoted line breaks in a single task. Each export has its own header, so exports are parsed with
column expressions instead, in two steps:

1. files are split into *records*: (file_name, record_no, record) plus the column layout derived
   from the file's header, where record 0 is the header itself;
2. ``parse_records`` converts each record into typed columns.

A file has malformed quoting if its quotes are unbalanced, or if a record spans more than
``MAX_RECORD_LINES`` lines. Its record boundaries are then ambiguous, so each line becomes a rejected
record. Results do not depend on file size or compression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatsieve.frames import with_columns_once, collect_bounded
from chatsieve.functions.text import null_to_empty
from chatsieve.sources import files, scratch

# Field values that are parsed as null.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Compressed files and files above this size are read line by line, in parallel where splittable.
MAX_WHOLE_FILE_BYTES = 32 * 1024 * 1024
COMPRESSED_FILE_PATTERN = r"\.(?:gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"

MAX_RECORD_LINES = 250_000
MAX_EXTRA_COLUMNS = 1000

POSITION_COLUMNS = ("file_name", "record_no")
EXTRAS_COLUMNS = ("extra_names", "extra_values")
POSITION_SCHEMA = "file_name string, record_no bigint"
EXTRAS_SCHEMA = "extra_names array<string>, extra_values array<string>"
QUARANTINE_SCHEMA = f"{POSITION_SCHEMA}, fields array<string>"

# Column names reserved by the jobs. Source columns that collide with them get a prefix.
_RESERVED_COLUMNS = (
    *POSITION_COLUMNS,
    *EXTRAS_COLUMNS,
    *(
        "id",
        "text",
        "datetime",
        "phrase",
        "cleaned",
        "copies",
        "is_relevant",
        "removal_reason",
    ),
    *("vector_index", "vector_file"),
)

_LAYOUT_COLUMNS = (
    "n_columns",
    "text_column",
    "text_at",
    "id_at",
    "datetime_at",
    "extra_at",
    "extra_names",
)

# Possessive quantifiers keep matching linear-time and non-recursive on input of any length.
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"|"|\r(?!\n|\z))++'
_LINE_PATTERN = r"(?:[^\r\n]++|\r(?!\n|\z))++"
_FIELD_PATTERN = r'((?:[^",]++|"[^"]*+"|")*+),'
_BOM_PATTERN = r"\A\x{feff}"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def _split_fields(record: Column | str) -> Column:
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(F.contains(record, F.lit('"')), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)


def _with_layout(
    df: DataFrame, header: Column | str, text_column: str | None
) -> DataFrame:
    """Add the header layout: column count, 1-based positions of the known columns, and extra columns."""
    names = F.col("_names")

    def find_position(name: str) -> Column:
        return F.nullifzero(F.array_position(names, name)).cast("int")

    default_text_position = F.coalesce(
        find_position("text"), F.least(F.array_size(names), F.lit(2))
    )
    layout_df = with_columns_once(
        with_columns_once(df, _names=F.transform(_split_fields(header), _unquote)),
        n_columns=F.zeroifnull(F.array_size(names)),
        text_at=(
            default_text_position if text_column is None else find_position(text_column)
        ),
        id_at=find_position("id"),
        datetime_at=find_position("datetime"),
    )
    extra_positions = F.array_except(
        F.transform(names, lambda _, i: i + 1),
        F.array("text_at", "id_at", "datetime_at"),
    )
    return with_columns_once(
        layout_df,
        text_column=F.try_element_at(names, "text_at"),
        extra_at=extra_positions,
        extra_names=F.transform(
            extra_positions, lambda position: F.try_element_at(names, position)
        ),
    )


def _count_char(text: Column | str, char: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(char)))


def split_files(exports: DataFrame, text_column: str | None = None) -> DataFrame:
    """Split a table of (file_name, content) into records. Even an empty file produces record 0.

    ``text_column`` defaults to 'text', falling back to the second column and then the first.
    """
    bodies_df = with_columns_once(
        exports, body=F.regexp_replace(null_to_empty("content"), _BOM_PATTERN, "")
    )
    split_df = with_columns_once(
        bodies_df, records=F.regexp_extract_all("body", F.lit(_RECORD_PATTERN), 0)
    )
    exceeds_line_limit = (_count_char("body", "\n") >= MAX_RECORD_LINES) & F.exists(
        "records", lambda record: _count_char(record, "\n") >= MAX_RECORD_LINES
    )
    flagged_df = with_columns_once(
        split_df, broken=(_count_char("body", '"') % 2 == 1) | exceeds_line_limit
    )
    raw_records = F.when(
        F.col("broken"), F.regexp_extract_all("body", F.lit(_LINE_PATTERN), 0)
    ).otherwise(F.col("records"))
    records = (
        _with_layout(
            with_columns_once(flagged_df, pieces=raw_records),
            F.get("pieces", 0),
            text_column,
        )
        .select(
            "file_name",
            "broken",
            *_LAYOUT_COLUMNS,
            F.posexplode_outer("pieces").alias("record_no", "record"),
        )
        .withColumn("record_no", F.zeroifnull("record_no").cast("bigint"))
    )
    # Upload sizes vary widely, so repartition to avoid skew in downstream stages.
    return records.repartition(*POSITION_COLUMNS)


def _relative_file_name(spark: SparkSession, folder: str) -> Column:
    """Return the path of each row's source file, relative to ``folder``."""
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    relative_path = F.substr(
        path, F.lit(len(files.qualify_path(spark, folder).rstrip("/")) + 2)
    )
    return F.coalesce(F.nullif(relative_path, F.lit("")), "_metadata.file_name").alias(
        "file_name"
    )


def _number_lines(lines_df: DataFrame) -> DataFrame:
    """Assign each line of a large file a ``record_no``, and set ``is_piece`` on lines of multiline records.

    A line continues a record if an odd number of quotes precede it in the file. Each file split counts
    its records for both cases: starting outside quotes and starting inside them. A small table of
    per-split totals then determines which count applies and the split's record offset. ``filled_no``
    numbers the non-empty lines.
    """
    split_keys = ["file_name", "split_start"]
    running_window = (
        Window.partitionBy(*split_keys)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_splits_window = (
        Window.partitionBy("file_name")
        .orderBy(*split_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_non_empty = ~F.col("line").isin("", "\r")
    counts = {
        f"starts_{p}": F.count_if(is_non_empty & (F.col("parity") == p)).over(
            running_window
        )
        for p in (0, 1)
    }
    counted_df = scratch.materialize(
        lines_df.withColumn("quotes", _count_char("line", '"'))
        .withColumn(
            "parity", (F.sum("quotes").over(running_window) - F.col("quotes")) % 2
        )
        .withColumns({**counts, "is_filled": is_non_empty})
    )
    record_count = F.when(F.col("first_parity") == 0, F.col("starts_0")).otherwise(
        F.col("starts_1")
    )
    non_empty_count = F.col("starts_0") + F.col("starts_1")
    offsets_df = (
        counted_df.groupBy(*split_keys)
        .agg(
            F.sum("quotes").alias("quotes"),
            *(F.max(name).alias(name) for name in counts),
        )
        .withColumn(
            "first_parity", F.zeroifnull(F.sum("quotes").over(prior_splits_window)) % 2
        )
        .select(
            *split_keys,
            "first_parity",
            F.zeroifnull(F.sum(record_count).over(prior_splits_window)).alias(
                "records_before"
            ),
            F.zeroifnull(F.sum(non_empty_count).over(prior_splits_window)).alias(
                "filled_before"
            ),
        )
    )
    is_continuation = F.col("parity") != F.col("first_parity")
    return counted_df.join(
        scratch.broadcast_if_small(offsets_df), split_keys
    ).withColumns(
        {
            "record_no": F.col("records_before") + record_count - 1,
            "filled_no": F.col("filled_before") + non_empty_count - 1,
            "is_piece": is_continuation | (F.col("quotes") % 2 == 1),
        }
    )


def _join_lines(lines_df: DataFrame, text_column: str | None) -> DataFrame:
    """Reassemble the lines of large files into records. Only well-formed multiline records are merged."""
    numbered_df = _number_lines(lines_df)
    malformed_files_df = (
        numbered_df.filter("is_piece")
        .groupBy(*POSITION_COLUMNS)
        .agg(
            ((F.sum("quotes") % 2 == 1) | (F.count("*") > MAX_RECORD_LINES)).alias(
                "broken"
            )
        )
        .filter("broken")
        .select("file_name", "broken")
        .distinct()
    )
    flagged_df = numbered_df.join(
        scratch.broadcast_if_small(malformed_files_df), "file_name", "left"
    ).fillna(False, "broken")
    needs_merge = F.col("is_piece") & ~F.col("broken")
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("split_start", "line_no", "line"))
    )
    multiline_df = (
        flagged_df.filter(needs_merge)
        .groupBy(*POSITION_COLUMNS, "broken")
        .agg(F.array_join(sorted_lines["line"], "\n").alias("line"))
    )
    single_line_df = (
        flagged_df.filter(~needs_merge & F.col("is_filled"))
        .withColumn("record_no", F.expr("if(broken, filled_no, record_no)"))
        .select(multiline_df.columns)
    )
    line = F.col("line")
    record = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(
        line
    )
    records = single_line_df.union(multiline_df).select(
        *POSITION_COLUMNS, "broken", record.alias("record")
    )
    layouts_df = _with_layout(
        records.filter("record_no = 0"), "record", text_column
    ).select("file_name", *_LAYOUT_COLUMNS)
    return records.join(scratch.broadcast_if_small(layouts_df), "file_name")


def read_folder(
    spark: SparkSession,
    folder: str,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    only: Sequence[str] | None = None,
    text_column: str | None = None,
) -> DataFrame:
    """Read records from a UTF-8 CSV file or folder, optionally restricted to the paths in ``only``."""
    files.require_path(spark, folder, "CSV input")
    paths = [files.escape_glob(path) for path in ([folder] if only is None else only)]
    file_name = _relative_file_name(spark, folder)
    read_by_line = (F.col("_metadata.file_size") > whole_file_bytes) | F.col(
        "_metadata.file_name"
    ).rlike(COMPRESSED_FILE_PATTERN)

    files_df = spark.read.format("binaryFile").load(paths, recursiveFileLookup=True)
    content = F.col("content").cast("string").alias("content")
    records = split_files(
        files_df.filter(~read_by_line).select(file_name, content), text_column
    )
    if files_df.filter(read_by_line).isEmpty():
        return records

    lines_df = (
        spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
        .filter(read_by_line)
        .select(
            file_name,
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("line_no"),
            F.col("value").alias("line"),
        )
    )
    return records.unionByName(_join_lines(lines_df, text_column))


def require_text_column(records: DataFrame, name: str) -> None:
    """Raise ``ValueError`` if any file with a header is missing the requested text column."""
    invalid_headers_df = records.filter(
        "record_no = 0 and n_columns > 0 and text_at is null"
    )
    if file_name := invalid_headers_df.agg(F.min("file_name")).first()[0]:
        raise ValueError(f"Column '{name}' not found in {file_name}")


def _value(place: Column | str) -> Column:
    field = _unquote(F.try_element_at("fields", place))
    return F.when(~F.col("rejected") & ~field.isin(*NULL_MARKERS), field)


def _with_typed_columns(records: DataFrame) -> DataFrame:
    fields_df = with_columns_once(records, fields=_split_fields("record")).withColumn(
        "rejected", F.col("broken") | (F.array_size("fields") > F.col("n_columns"))
    )
    untyped_df = with_columns_once(
        fields_df,
        id=_value("id_at"),
        text=_value("text_at"),
        datetime=_value("datetime_at"),
    )
    utc_timestamp = F.concat("datetime", F.lit("Z")).try_cast("timestamp")
    return untyped_df.withColumns(
        {
            "id": F.when(
                F.col("id").rlike(_INTEGER_PATTERN), F.col("id").try_cast("bigint")
            ),
            "datetime": F.when(
                F.col("datetime").rlike(_TIMESTAMP_PATTERN), utc_timestamp
            ),
        }
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse data records into position, rejected, id, text, datetime, ``EXTRAS_COLUMNS`` and fields.

    A record with more fields than its header, or from a file with malformed quoting, is rejected: its
    values are null and ``fields`` holds its contents. Missing fields, null markers and invalid IDs or
    timestamps become null. The extras hold the names and values of the file's remaining columns.
    """
    return _with_typed_columns(records.filter("record_no > 0")).select(
        "file_name",
        "record_no",
        "rejected",
        "id",
        "text",
        "datetime",
        F.when(~F.col("rejected"), F.col("extra_names")).alias("extra_names"),
        F.when(~F.col("rejected"), F.transform("extra_at", _value)).alias(
            "extra_values"
        ),
        F.when(F.col("rejected"), F.transform("fields", _unquote)).alias("fields"),
    )


def accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed records that conform to their file's header."""
    return parsed_df.filter("not rejected").drop("rejected", "fields")


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the records to quarantine, with the position and fields needed to locate and repair them."""
    return parsed_df.filter("rejected").select(*POSITION_COLUMNS, "fields")


def expand_extra_columns(records: DataFrame) -> DataFrame:
    """Expand the extras of accepted records into one string column per distinct name across all files."""
    names_df = records.select(F.explode("extra_names")).distinct()
    used_names, columns = set(_RESERVED_COLUMNS), []
    for name in sorted(
        collect_bounded(names_df, MAX_EXTRA_COLUMNS, "The list of CSV columns")[
            0
        ].to_pylist()
    ):
        alias = name
        while not alias or alias.lower() in used_names:
            alias = f"source_{alias}"
        used_names.add(alias.lower())
        position = F.nullifzero(F.array_position("extra_names", name)).cast("int")
        columns.append(F.try_element_at("extra_values", position).alias(alias))
    return records.select("*", *columns).drop(*EXTRAS_COLUMNS)


def audit_files(records: DataFrame) -> DataFrame:
    """Return each file's text column and its counts of records, rejected records and null values."""
    is_data = F.col("record_no") > 0
    is_accepted = is_data & ~F.col("rejected")
    return (
        _with_typed_columns(records)
        .groupBy("file_name", "n_columns", "text_column")
        .agg(
            F.count_if(is_data).alias("n_records"),
            F.count_if(is_data & F.col("rejected")).alias("n_rejected"),
            *(
                F.count_if(is_accepted & F.isnull(column)).alias(f"n_null_{column}")
                for column in ("text", "id", "datetime")
            ),
        )
    )
