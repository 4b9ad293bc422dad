"""Text and number column functions shared by the report jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing runs of Unicode white space (tabs, line breaks, no-break
# spaces included); Spark's trim() only removes the ASCII space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# A finite decimal number as written by hand: optional sign, digits with an
# optional fraction or a fraction alone, optional exponent.
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Winner spellings accepted by the summary, by the colour or result they mean.
WHITE_WORDS = ["white", "blanc"]
BLACK_WORDS = ["black", "noir"]
DRAW_WORDS = ["draw", "nulle", "null", "remis", "remise", "tie"]

# Display marks of the game summary.
WHITE_MARK = "⚪ "
BLACK_MARK = "⚫ "
DRAW_MARK = "½–½"
DASH = "—"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def parse_clock(c: Column) -> Column:
    """Read clock text as a finite number of seconds; anything else is NULL."""
    t = strip_space(c.cast("string"))
    num = F.when(t.rlike(_DECIMAL_TEXT), t.try_cast("double"))
    return F.when(~F.isnan(num) & (F.abs(num) != F.lit(float("inf"))), num)


def normalize_winner(c: Column) -> Column:
    """Map free-text winners to ``white``, ``black`` or ``draw``; NULL becomes ''."""
    s = F.lower(strip_space(c))
    return (
        F.when(c.isNull(), F.lit(""))
        .when(s.isin(*WHITE_WORDS), F.lit("white"))
        .when(s.isin(*BLACK_WORDS), F.lit("black"))
        .when(s.isin(*DRAW_WORDS), F.lit("draw"))
        .otherwise(s)
    )


def winner_label(winner: Column, white_player: Column, black_player: Column) -> Column:
    """Pretty winner: the winning side's mark and name, the draw mark, or a dash."""
    w = normalize_winner(winner)
    return (
        F.when((w == "white") & white_player.isNotNull(), F.concat(F.lit(WHITE_MARK), white_player))
        .when((w == "black") & black_player.isNotNull(), F.concat(F.lit(BLACK_MARK), black_player))
        .when(w == "draw", F.lit(DRAW_MARK))
        .otherwise(F.lit(DASH))
    )


def clamp_duration(start_wc: Column, start_bc: Column, end_wc: Column, end_bc: Column) -> Column:
    """Drop of both clocks between two readings, floored at zero (increments ignored)."""
    d = start_wc + start_bc - end_wc - end_bc
    return F.when(d < 0, F.lit(0.0)).otherwise(d)


def format_duration(seconds: Column) -> Column:
    """Seconds as ``MM:SS`` after rounding half to even; minutes may pass 99."""
    # Kept as doubles, which hold any finite clock; adding zero drops the sign of a negative zero.
    s = F.bround(seconds.cast("double"), 0) + F.lit(0.0)
    rest = F.pmod(s, F.lit(60.0))
    return F.when(F.abs(seconds) < F.lit(float("inf")), F.format_string("%02.0f:%02.0f", (s - rest) / 60, rest))


def count_tokens(c: Column) -> Column:
    """Number of maximal runs of non-white-space characters."""
    return F.regexp_count(c, F.lit(r"(?U)\S+"))
