"""Encoding detection and decoding for text files."""

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark cannot decode cp1252, which differs from Latin-1 only in bytes 0x80-0x9F, five of which are undefined.
_CP1252 = {
    chr(byte): bytes([byte]).decode("cp1252", errors="ignore")
    for byte in range(0x80, 0xA0)
}
_CP1252_DEFINED = {byte: char for byte, char in _CP1252.items() if char}
_CP1252_UNDEFINED = "".join(byte for byte, char in _CP1252.items() if not char)


def detect_encoding(content: Column) -> Column:
    """Return the first of `utf-8`, `cp1252` and `latin-1` that can decode the entire content."""
    return (
        F.when(F.is_valid_utf8(content.cast("string")), "utf-8")
        .when(
            ~F.decode(content, "ISO-8859-1").rlike(f"[{_CP1252_UNDEFINED}]"), "cp1252"
        )
        .otherwise("latin-1")
    )


def decode_text(content: Column, encoding: Column) -> Column:
    """Decode bytes to text, stripping a leading byte order mark (BOM) and normalizing line endings to LF."""
    bom = codecs.BOM_UTF8
    has_bom = content.substr(1, len(bom)) == F.lit(bom)
    body = F.when(has_bom, F.substr(content, F.lit(len(bom) + 1))).otherwise(content)
    latin1_text = F.decode(body, "ISO-8859-1")
    text = (
        F.when(encoding == "utf-8", body.cast("string"))
        .when(
            encoding == "cp1252",
            F.translate(
                latin1_text, "".join(_CP1252_DEFINED), "".join(_CP1252_DEFINED.values())
            ),
        )
        .otherwise(latin1_text)
    )
    return F.regexp_replace(text, "\r\n?", "\n")
