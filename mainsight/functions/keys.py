"""Business keys used to join data across feeds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mainsight.functions.text import folded, trim_to_null

SCADA_POINT_PREFIX = "PCWIN_"
CUSTOM_CODE_PREFIX = "CUSTOM_"


def zero_pad(code: Column, width: int) -> Column:
    """Left-pad an all-digit code with zeros to at least `width`. Other codes are unchanged."""
    return F.when(
        code.rlike(rf"^[0-9]{{1,{width}}}\z"), F.lpad(code, width, "0")
    ).otherwise(code)


def logger_point_code(logger_id: Column) -> Column:
    """Build the point code for a logger ID, e.g. `0007` for logger 7."""
    return F.when(logger_id.isNotNull(), F.format_string("%04d", logger_id))


def scada_point_code(station_id: Column) -> Column:
    """Build the point code for a SCADA station ID, e.g. `PCWIN_57` for station 57."""
    return F.concat(F.lit(SCADA_POINT_PREFIX), station_id.cast("string"))


def channel_code(channel_type: Column | str, channel_no: Column | str) -> Column:
    """Build a channel code from its type and number, e.g. `DEBIT_02` for flow channel 02."""
    return F.concat(channel_type, F.lit("_"), channel_no)


def area_code(locality: Column, sector_no: Column) -> Column:
    """Build a billing area code like `10_100`, normalizing spreadsheet `010` or `10.0`; null if a part is null."""
    raw_code = F.concat(locality, F.lit("_"), sector_no)
    return F.regexp_replace(
        raw_code, r"^0*([0-9]+)(?:\.0)?_0*([0-9]+)(?:\.0)?\z", "$1_$2"
    )


def custom_type_code(title: Column | str) -> Column:
    """Hash a free-text title to a deterministic code, ignoring case, accents and punctuation.

    Return null if the title has no letters or digits.
    """
    normalized_title = trim_to_null(F.regexp_replace(folded(title), "[^a-z0-9]+", " "))
    return F.concat(
        F.lit(CUSTOM_CODE_PREFIX), F.upper(F.md5(normalized_title).substr(1, 8))
    )
