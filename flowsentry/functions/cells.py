"""SQL expressions for parsing raw CSV lines and cells. Whitespace means spaces and tabs."""

from flowsentry.functions.sql import is_in, literal

# Tokens treated as missing values.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None")
# Characters that replace the dash in a label when a file is decoded with the wrong encoding.
MISENCODED_DASHES = "\ufffd\u2013\u0096"

# Stricter than a cast, which would also accept Java's 12d, 1.0f and hexadecimal forms.
_NUMBER_PATTERN = r"\A[ \t]*+[+-]?+(?:(?:\d++(?:\.\d*+)?+|\.\d++)(?:[eE][+-]?+\d++)?+|(?i:inf(?:inity)?+))[ \t]*+\z"

# Match a cell and its trailing comma. Inside quotes, a doubled quote is an escaped quote.
_QUOTED_TEXT_PATTERN = r'[ \t]*+"((?:[^"]++|"")*+)"[ \t]*+'
_QUOTED_CELL_PATTERN = rf"((?:{_QUOTED_TEXT_PATTERN}(?=,))|[^,]*+),"

# Windows-1252 differs from Latin-1 only in this range; its five unassigned bytes fall back to Latin-1.
_LATIN_1_RANGE = "".join(chr(code) for code in range(0x80, 0xA0))
_WINDOWS_RANGE = "".join(
    char.encode("latin-1").decode("cp1252", "ignore") or char for char in _LATIN_1_RANGE
)


def strip_bom_and_cr(raw_line: str) -> str:
    """Strip a leading byte order mark and a trailing carriage return from a binary line."""
    bom_length = f"IF(startswith({raw_line}, X'EFBBBF'), 3, 0)"
    cr_length = f"IF(endswith({raw_line}, X'0D'), 1, 0)"
    return f"substring({raw_line}, {bom_length} + 1, length({raw_line}) - {bom_length} - {cr_length})"


def decode_windows_1252(content: str) -> str:
    """Decode bytes as Windows-1252, which Spark does not support natively."""
    return f"translate(decode({content}, 'ISO-8859-1'), {literal(_LATIN_1_RANGE)}, {literal(_WINDOWS_RANGE)})"


def split_csv_line(line: str, quoted: bool) -> str:
    """Split a line into cells. With ``quoted``, double-quoted cells may contain commas and are unquoted."""
    if not quoted:
        return f"split({line}, ',')"
    quoted_regex = literal(rf"\A{_QUOTED_TEXT_PATTERN}\z")
    unquoted = f"""IF(cell RLIKE {quoted_regex}, replace(regexp_extract(cell, {quoted_regex}), '""', '"'), cell)"""
    return f"transform(regexp_extract_all({line} || ',', {literal(_QUOTED_CELL_PATTERN)}), cell -> {unquoted})"


def trim_whitespace(text: str) -> str:
    return f"btrim({text}, ' \\t')"


def normalize_whitespace(text: str) -> str:
    """Trim the text and collapse each run of whitespace to a single space."""
    return f"regexp_replace({trim_whitespace(text)}, '[ \\t]+', ' ')"


def is_missing_cell(cell: str) -> str:
    return f"({cell} IS NULL OR {is_in(trim_whitespace(cell), MISSING_TOKENS)})"


def cell_as_double(cell: str) -> str:
    """Parse a cell as a double, returning null for missing values and NaN for non-numeric text."""
    return (
        f"CASE WHEN {cell} RLIKE {literal(_NUMBER_PATTERN)} THEN CAST({cell} AS DOUBLE) "
        f"WHEN NOT {is_missing_cell(cell)} THEN double('nan') END"
    )


def cell_as_float(number: str) -> str:
    """Cast the result of ``cell_as_double`` to a float; non-numeric text becomes null."""
    return f"CAST(nanvl({number}, NULL) AS FLOAT)"


def cell_as_bigint(cell: str, number: str) -> str:
    """Convert a cell to a bigint given its ``cell_as_double`` value; null unless it is an integer in range."""
    # Doubles lose integer precision from 2^53 on, so parse those values from the original text.
    return (
        f"CASE WHEN abs({number}) < {literal(2.0**53)} THEN IF({number} = rint({number}), bigint({number}), NULL) "
        f"WHEN abs({number}) < 1E19 THEN try_cast(try_cast({cell} AS DECIMAL(20)) AS BIGINT) END"
    )


def normalize_label(cell: str) -> str:
    """Normalize the dashes and whitespace in a label cell; missing labels become null."""
    dashes_fixed = f"translate({cell}, {literal(MISENCODED_DASHES)}, {literal('-' * len(MISENCODED_DASHES))})"
    return f"IF({is_missing_cell(cell)}, NULL, {normalize_whitespace(dashes_fixed)})"
