"""Decode and clean manually entered text."""

import codecs
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import btrim, decode, lit, nullif, substring, translate, trim

from cashtide.functions.columns import ColumnOrName, as_column

# Characters treated as cell padding: tabs, line breaks, Unicode spaces and the byte order mark.
PADDING = (
    "\t\n\v\f\r \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)

# Maximum length of a worksheet name.
MAX_SECTION_LENGTH = 31


def decode_text(raw_bytes: ColumnOrName, encoding: str) -> Column:
    """The text of bytes in UTF-8, or in a one-byte extension of ASCII such as windows-1252.

    Spark knows only Latin-1 among those, so the characters that differ from it are translated.
    """
    if codecs.lookup(encoding).name in ("utf-8", "utf-8-sig"):
        return as_column(raw_bytes).cast("string")
    decoder = codecs.getincrementaldecoder(encoding)
    decoding_table = "".join(
        decoder("replace").decode(bytes([byte])) for byte in range(256)
    )
    latin1_table = bytes(range(256)).decode("latin-1")
    if len(decoding_table) != 256 or decoding_table[:128] != latin1_table[:128]:
        raise ValueError(
            f"{encoding} is neither UTF-8 nor a one-byte extension of ASCII"
        )
    latin1_text = decode(as_column(raw_bytes).cast("binary"), "ISO-8859-1")
    return translate(latin1_text, latin1_table[128:], decoding_table[128:])


def trim_padding(text: ColumnOrName) -> Column:
    return btrim(text, lit(PADDING))


def blank_to_null(text: ColumnOrName) -> Column:
    """Trim padding and return null if the result is empty."""
    return nullif(trim_padding(text), lit(""))


def tidy_code(code: ColumnOrName) -> Column:
    """Normalize a routing code by trimming spaces and uppercasing ASCII letters."""
    return translate(trim(code), ascii_lowercase, ascii_uppercase)


def section_label(name: ColumnOrName) -> Column:
    """Sanitize a display name for a worksheet: truncate, replace slashes with dashes, drop *?[]."""
    return translate(substring(name, 1, MAX_SECTION_LENGTH), "/\\*?[]", "--")
