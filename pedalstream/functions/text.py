"""Text expressions for the wire format of trip lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of every field: U+0000 to U+0020, which
# covers spaces, tabs and carriage returns (but not U+00A0 or U+FEFF).
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# The feed wraps a field holding a comma (a duration with a thousands separator
# or a station name) in doubled quotes.
DOUBLED_QUOTE = '""'


def decode_utf8(payload: Column) -> Column:
    """Decode UTF-8 bytes; each maximal ill-formed subsequence becomes U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def _without(text: Column, mark: str) -> Column:
    """Delete a character; ``translate`` would look up every character of the text."""
    return F.replace(text, F.lit(mark), F.lit(""))


def repair_line(line: Column) -> Column:
    """Undo the feed's quoting.

    If the line holds a doubled quote, the commas between the first doubled
    quote and the closing one are deleted (only this first span); then every quote
    character is deleted.  The closing mark may share a quote with the first one:
    three quotes in a row close the span at once, and no comma is deleted.
    ``split`` with a limit of 3 cuts the line at two doubled quotes that share
    none, so the span is the middle part unless this begins with a quote.
    """
    parts = F.split(line, DOUBLED_QUOTE, 3)
    spliced = F.when(
        (F.size(parts) == 3) & ~F.startswith(F.get(parts, 1), F.lit('"')),
        F.concat(
            F.get(parts, 0),
            _without(F.get(parts, 1), ","),
            F.get(parts, 2),
        ),
    ).otherwise(line)
    return _without(spliced, '"')


def repair_every_quote(line: Column) -> Column:
    """Undo the quoting of every quoted part, not of the first one only.

    Parts lie between the 1st and 2nd mark, the 3rd and 4th and so on, where a
    mark is a doubled quote if the line holds one, else a single quote; a last
    mark without a partner opens nothing.  Commas inside parts are deleted, then
    every quote character.
    """
    parts = F.when(F.contains(line, F.lit(DOUBLED_QUOTE)), F.split(line, DOUBLED_QUOTE, -1)).otherwise(
        F.split(line, '"', -1)
    )

    def unquoted(part: Column, i: Column) -> Column:
        return F.when((i % 2 == 1) & (i < F.size(parts) - 1), _without(part, ",")).otherwise(part)

    return _without(F.array_join(F.transform(parts, unquoted), ""), '"')


def split_line(repaired: Column) -> Column:
    """Split at every comma, keeping empty fields (n commas give n+1 fields)."""
    return F.split(repaired, ",", -1)


def trim_controls(text: Column) -> Column:
    """Trim U+0000-U+0020 from both ends."""
    return F.trim(text, F.lit(CONTROL_AND_SPACE))


def trimmed_field(fields: Column, index: int) -> Column:
    """Field ``index`` of a split line, trimmed; missing or empty gives NULL."""
    return F.nullif(trim_controls(F.get(fields, index)), F.lit(""))
