"""Select logger files, classify their channels and parse their readings.

A series file `12_02.csv` has a `Site Name` line, a header `"Time","<label>","<unit>"` and `time,value` lines. A
counter file `12_02_INX.csv` has a header `Date - Heure<TAB><label>` and `time<TAB>value` lines. Everything is derived
from each file's own row with built-in functions, so no joins or Python UDFs are needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainsight.functions.dates import parse_logger_time
from mainsight.functions.encoding import decode_text, detect_encoding
from mainsight.functions.keys import channel_code, zero_pad
from mainsight.functions.logic import first_match, map_values
from mainsight.functions.numbers import parse_number
from mainsight.functions.text import contains_any, trim_whitespace, strip_quotes
from mainsight.operators.core.frames import union_all, with_columns_no_pushdown
from mainsight.sensor_rules import DEFAULT_RULES, FeedRules, SensorRules
from mainsight.session import is_below_split_per_core, repartition_if_small
from mainsight.sources.landing import OVERSIZED, PathFilter

# Skip alarm lists, logs, lock files and folders that contain no readings.
SKIPPED_NAME_PARTS = ("_ALM", "_LOG", "~$")
SKIPPED_FOLDERS = ("BACKUP", "LOG")

# Default unit per kind, used when the label identifies the kind but the header's unit is empty.
DEFAULT_UNITS = {"PRESSION": "m", "DEBIT": "m3/hr", "INDEX": "m3", "VOLUME": "m3"}

LINES_PER_PIECE = 20_000

_SERIES_HEADER_PATTERN = r"(?md)^(?=.*,)(?=.*(?i:time))(?!.*Site Name).*"
_COUNTER_HEADER_PATTERN = r"(?md)^(?=.*\t)(?=.*(?i:date)).*"
_SITE_LINE_PATTERN = r"(?md)^.*Site Name.*"
_NON_BLANK_LINE_PATTERN = r"(?dU)\S.*"


def build_path_filter(rules: SensorRules = DEFAULT_RULES) -> PathFilter:
    """Build a filter for files with readings and the folders to traverse. Skip rules ignore the root's own name."""
    path = F.col("file_path")
    relative_path = first_match(
        (path.startswith(f"{root}/"), F.substr(path, F.lit(len(root) + 1)))
        for root in rules.logger_roots
    )

    def is_in_skipped_folder(subpath: Column) -> Column:
        return contains_any(
            F.upper(subpath), (f"/{folder}/" for folder in SKIPPED_FOLDERS)
        )

    return PathFilter(
        files=relative_path.isNotNull()
        & path.endswith(".csv")
        & ~contains_any(F.upper(F.substring_index(path, "/", -1)), SKIPPED_NAME_PARTS)
        & ~is_in_skipped_folder(relative_path),
        folders=~is_in_skipped_folder(F.concat(relative_path, F.lit("/"))),
    )


def build_file_inventory(
    files: DataFrame, rules: SensorRules = DEFAULT_RULES
) -> DataFrame:
    """List the logger files to load with their point, channel number, encoding and non-blank line count."""
    return _decode_files(repartition_if_small(files, "file_path"), rules).select(
        "file_path",
        "source_code",
        "point_code",
        "channel_no",
        "is_counter",
        "encoding",
        F.regexp_count("text", F.lit(_NON_BLANK_LINE_PATTERN))
        .cast("bigint")
        .alias("line_count"),
    )


def extract_file_lines(
    files: DataFrame, rules: SensorRules = DEFAULT_RULES
) -> DataFrame:
    """Return the decoded non-blank lines of the logger files. `line_no` is 1-based and counts blank lines too."""
    lines = _explode_lines(_decode_files(files, rules), is_below_split_per_core(files))
    return lines.filter(trim_whitespace("line") != "").select(
        "file_path", "line_no", "encoding", "line"
    )


def extract_file_channels(
    files: DataFrame, rules: SensorRules = DEFAULT_RULES
) -> DataFrame:
    """Return the kind, channel, unit and regulator side of each logger file that has a header."""
    classified = _classify_channels(
        _with_header(_decode_files(repartition_if_small(files, "file_path"), rules)),
        rules.logger,
    )
    return classified.select(
        "file_path", "kind", "channel", "unit", "is_upstream", "is_downstream"
    )


def parse_file_readings(
    files: DataFrame, rules: SensorRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per valid line after a file's header, along with the file's metadata.

    A line is valid if it has a valid timestamp and either a number or `nan`, which is parsed as null.
    """
    classified = _classify_channels(
        _with_header(_decode_files(files, rules)), rules.logger
    ).withColumns(
        {
            "header_line_no": F.array_position("lines", F.col("header")),
            "site_name": F.when(
                ~F.col("is_counter"),
                _get_csv_field(F.regexp_extract("text", _SITE_LINE_PATTERN, 0), 1),
            ),
        }
    )
    # Split series lines only once to preserve a decimal comma in the value.
    line = trim_whitespace("line")
    fields = F.when(F.col("is_counter"), F.split(line, "\t", 3)).otherwise(
        F.split(line, ",", 2)
    )
    lines = _explode_lines(classified, is_below_split_per_core(files))
    lines = lines.filter(F.col("line_no") > F.col("header_line_no")).withColumn(
        "fields", fields
    )
    raw_readings = lines.withColumns(
        {
            "time_text": strip_quotes(F.get("fields", 0)),
            "value_text": strip_quotes(F.get("fields", 1)),
        }
    )
    parsed = with_columns_no_pushdown(
        raw_readings,
        read_at=parse_logger_time(F.col("time_text")),
        raw_value=parse_number("value_text"),
    )
    is_valid = F.col("read_at").isNotNull() & (
        F.col("raw_value").isNotNull() | (F.lower("value_text") == "nan")
    )
    return parsed.filter(is_valid).select(
        "file_path",
        "line_no",
        "read_at",
        "raw_value",
        "site_name",
        "modified_at",
        "source_code",
        "point_code",
        "kind",
        "channel",
        "unit",
        "header_label",
        "is_upstream",
        "is_downstream",
    )


def _decode_files(files: DataFrame, rules: SensorRules) -> DataFrame:
    """Filter to logger files and add their decoded text, lines and path-derived metadata."""
    path = F.col("file_path")
    file_name = F.substring_index(path, "/", -1)
    source_code = first_match(
        (path.startswith(f"{root}/"), code) for root, code in rules.logger_roots.items()
    )
    logger_files = files.filter(build_path_filter(rules).files)
    name_parts = F.split(F.regexp_replace(file_name, r"(?i:_INX)?\.csv\z", ""), "_")
    with_metadata = logger_files.withColumns(
        {
            "source_code": source_code,
            "point_code": zero_pad(name_parts[0], 4),
            "channel_no": F.coalesce(zero_pad(F.get(name_parts, 1), 2), F.lit("01")),
            "is_counter": F.upper(file_name).contains("_INX"),
            "encoding": detect_encoding(F.col("content")),
        }
    )
    decoded = with_metadata.withColumn(
        "text", decode_text(F.col("content"), F.col("encoding"))
    ).drop("content")
    return decoded.withColumn("lines", F.split("text", "\n"))


def _with_header(decoded: DataFrame) -> DataFrame:
    """Add the `header` line and drop files that have none."""
    header = F.when(
        F.col("is_counter"), F.regexp_extract("text", _COUNTER_HEADER_PATTERN, 0)
    ).otherwise(F.regexp_extract("text", _SERIES_HEADER_PATTERN, 0))
    return with_columns_no_pushdown(decoded, header=header).filter(
        F.col("header") != ""
    )


def _classify_channels(files_with_header: DataFrame, rules: FeedRules) -> DataFrame:
    """Add kind, channel, unit and upstream/downstream flags. Counter files are always INDEX in m3 with neither flag."""
    series_header = F.when(~F.col("is_counter"), F.col("header"))
    labelled = files_with_header.withColumns(
        {
            "header_label": _get_csv_field(series_header, 1),
            "unit": F.coalesce(_get_csv_field(series_header, 2), F.lit("m3")),
        }
    ).withColumn(
        "label", F.lower(F.coalesce(trim_whitespace("header_label"), F.lit("")))
    )
    label, unit = F.col("label"), F.col("unit")
    kind_by_keyword = first_match(
        (contains_any(label, keywords), kind)
        for kind, keywords in rules.kind_words.items()
    )
    kind_by_unit = first_match(
        (F.lower(unit).isin(*units), kind) for kind, units in rules.kind_units.items()
    )
    return labelled.withColumns(
        {
            "kind": F.coalesce(
                F.when(F.col("is_counter"), "INDEX"),
                kind_by_keyword,
                kind_by_unit,
                F.lit("AUTRE"),
            ),
            "unit": F.when(
                unit == "", map_values(kind_by_keyword, DEFAULT_UNITS, "")
            ).otherwise(unit),
            "is_upstream": contains_any(label, rules.upstream_words),
            "is_downstream": contains_any(label, rules.downstream_words),
        }
    ).withColumn("channel", channel_code("kind", "channel_no"))


def _explode_lines(decoded: DataFrame, is_small_input: bool) -> DataFrame:
    """Explode files into lines. Oversized files are repartitioned in chunks; the rest stay in the task that read them.

    Input without the oversized flag keeps its input splits, which avoids a second scan to find the largest files. Its
    chunks are repartitioned only if there are fewer splits than cores, as Spark does not account for parsing cost.
    """
    chunk_starts = F.sequence(F.lit(1), F.size("lines"), F.lit(LINES_PER_PIECE))
    with_chunk_start = decoded.drop("text").withColumn(
        "first_line_no", F.explode(chunk_starts)
    )
    chunks = with_chunk_start.withColumn(
        "lines", F.slice("lines", F.col("first_line_no"), LINES_PER_PIECE)
    )
    repartitioned = chunks.repartition(
        decoded.sparkSession.sparkContext.defaultParallelism,
        "file_path",
        "first_line_no",
    )
    if OVERSIZED in decoded.columns:
        chunks = union_all(
            [chunks.filter(~F.col(OVERSIZED)), repartitioned.filter(OVERSIZED)]
        )
    elif is_small_input:
        chunks = repartitioned
    lines = chunks.select("*", F.posexplode_outer("lines").alias("line_no", "line"))
    return lines.withColumn("line_no", F.col("first_line_no") + F.col("line_no")).drop(
        "lines"
    )


def _get_csv_field(line: Column, index: int) -> Column:
    return strip_quotes(F.get(F.split(line, ","), index))
