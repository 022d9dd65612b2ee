"""Money text to integer paise.

Accounting exports write amounts as text in many styles: Indian (1,23,456.50) or western
grouping, currency prefixes, Dr/Cr suffixes, parentheses and padding. The rule below turns
such text into paise without rounding, and marks text it cannot read as a reject:

1. null, or nothing left after stripping white space, is null;
2. one leading ``-`` makes the value negative and is removed;
3. every character except ASCII digits, ``.`` and ``-`` is dropped; an empty rest is null;
4. an empty whole part is 0; the fraction is cut (not rounded) to two characters and
   right-padded with zeros; each part must then be digits, with at most one ``-`` before
   them, which makes that part negative; paise = sign * (whole * 100 + fraction);
5. any other part, more than one ``.``, any non-ASCII digit, or a value beyond the range
   of a long is a reject.

Parentheses and Dr/Cr suffixes do not change the sign, ``Rs. 500`` reads as 50 paise,
because the dot of ``Rs.`` becomes the decimal point, and ``INR -5.50`` as -450, because only
its whole part is negative.

The parser is a chain of projections rather than one nested expression, so every step
is evaluated once per value and the generated code stays small; it ends in a one-row
generator so that filters on its results are not pushed back into the steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import strip_ws

# Any Unicode decimal digit that is not one of the ASCII digits 0-9.
_NON_ASCII_DIGIT = r"[\p{Nd}&&[^0-9]]"


def with_paise(df: DataFrame, text_col: str, paise_col: str, rejected_col: str) -> DataFrame:
    """Add the paise value and the reject flag of money text column ``text_col``.

    ``rejected_col`` is false for readable and for empty text; ``paise_col`` is null for
    rejects and for empty text.
    """
    t = f"__{paise_col}"
    text = F.col(text_col)
    df = df.withColumns({f"{t}_s": strip_ws(text), f"{t}_foreign": text.rlike(_NON_ASCII_DIGIT)})
    s = F.col(f"{t}_s")
    df = df.withColumns({
        f"{t}_neg": s.startswith("-"),
        f"{t}_c": F.regexp_replace(F.when(s.startswith("-"), F.substring(s, 2, 1 << 30)).otherwise(s),
                                   r"[^0-9.\-]", ""),
    })
    c = F.col(f"{t}_c")
    df = df.withColumns({
        f"{t}_blank": text.isNull() | (s == ""),
        f"{t}_empty": c == "",
        f"{t}_dots": F.size(F.split(c, r"\.", -1)) > 2,
        f"{t}_whole": F.split_part(c, F.lit("."), F.lit(1)),
        f"{t}_frac": F.rpad(F.substring(F.split_part(c, F.lit("."), F.lit(2)), 1, 2), 2, "0").try_cast("long"),
    })
    whole_text, fraction = F.col(f"{t}_whole"), F.col(f"{t}_frac")
    df = df.withColumn(f"{t}_whole", F.when(whole_text == "", F.lit(0).cast("long")).otherwise(whole_text.try_cast("long")))
    whole, sign = F.col(f"{t}_whole"), F.when(F.col(f"{t}_neg"), F.lit(-1)).otherwise(F.lit(1)).cast("long")
    paise = F.try_add(F.try_multiply(whole, sign * 100), fraction * sign)
    # Only next to the limits of a long may a step exceed it though the result fits.
    exact = ((whole.cast("decimal(19,0)") * 100 + fraction) * sign).try_cast("long")
    df = df.withColumn(f"{t}_signed", F.coalesce(paise, exact))
    signed = F.col(f"{t}_signed")
    blank, empty = F.col(f"{t}_blank"), F.col(f"{t}_empty")
    unreadable = ~blank & (F.col(f"{t}_foreign") | (~empty & (F.col(f"{t}_dots") | signed.isNull())))
    result = F.struct(unreadable.alias(rejected_col),
                      F.when(blank | unreadable | empty, F.lit(None).cast("long")).otherwise(signed).alias(paise_col))
    keep = [c for c in df.columns if not c.startswith(f"{t}_")]
    # The one-row generator is a boundary for predicate pushdown: a filter on the results
    # stays above it instead of being rewritten into the parse steps, which would repeat
    # them many times over inside one filter expression.
    return df.select(*keep, F.inline(F.array(result)))
