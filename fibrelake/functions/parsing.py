"""Lenient parsing of the publisher's numeric text.

The raw files carry counts and years as text such as ``"12"``, ``" 7 "``,
``"2024.0"`` or ``"1.083"`` and speeds with a decimal comma (``"0,512"``).
The rules follow a non-ANSI string-to-number cast, stated here as explicit
expressions so the result does not depend on the session's ANSI flag.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends before an integer is read: ASCII space,
# the C0 control characters and DEL.
_EDGE = r"[\x00-\x20\x7f]"

# An optional sign, then digits with an optional fraction, or a bare fraction.
_INT_TEXT = r"^[+-]?(\d+\.?\d*|\.\d*)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int_lenient(c: Column | str) -> Column:
    """Text to a 32-bit int; a fraction is cut off, anything else is NULL.

    ``"12.7"`` gives 12, ``"-3.9"`` gives -3, ``".5"`` and ``"."`` give 0,
    surrounding spaces and control characters are ignored. Exponents,
    thousands separators, junk and values beyond 32 bits give NULL.
    """
    c = _col(c)
    trimmed = F.regexp_replace(c, rf"^{_EDGE}+|{_EDGE}+$", "")
    # Keep the sign and the integer digits, with a leading zero so that an
    # empty integer part (".5") still reads as a number.
    integral = F.regexp_replace(trimmed, r"^([+-]?)(\d*).*$", "$10$2")
    lenient = F.when(trimmed.rlike(_INT_TEXT), integral.try_cast("int"))
    # Plain integers take the cast alone; the patterns only run for the few
    # values it rejects. Both paths agree on every value the cast accepts.
    return F.coalesce(c.try_cast("int"), lenient)


def parse_decimal_comma(c: Column | str) -> Column:
    """Text with a decimal comma to a 32-bit float, NULL when unreadable.

    Every ``,`` becomes ``.`` before the cast, so ``"0,512"`` is 0.512 and a
    thousands separator (``"1.234,5"``) makes the value unreadable. Type
    suffixes, hexadecimal numbers and infinities, which a cast would accept,
    are unreadable too; ``NaN`` stays NaN.
    """
    text = F.translate(_col(c), ",", ".")
    return F.when(~text.rlike("(?i)[dfxpi]"), text.try_cast("float"))
