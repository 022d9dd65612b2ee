"""Whitespace handling that matches Unicode-aware stripping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed around text: the Unicode White_Space characters (tab to carriage
# return, space, next line, no-break space, ogham space mark, en quad to hair space, line
# and paragraph separators, narrow no-break space, medium mathematical space, ideographic
# space) plus the ASCII information separators 1C-1F, the same set as Python's str.strip.
WHITE_SPACE = "".join(chr(c) for c in (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
    0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008, 0x2009, 0x200A,
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000))


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (Unicode aware, unlike ``trim``), without a regex."""
    return F.btrim(col, F.lit(WHITE_SPACE))
