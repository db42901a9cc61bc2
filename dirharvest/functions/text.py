"""Column expressions for the text rules of the directory: all JVM-side, inside whole-stage codegen.

Java regular expressions differ from Python's in two places that matter here: ``$`` also matches before a
final line break (so ``\\z`` is used for "end of text"), and ``\\s`` only covers Unicode white space with
the ``(?U)`` flag. Python's ``str.strip`` also removes the separators U+001C-U+001F, so they are added.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace sees it: Unicode White_Space plus U+001C-U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"
_WS_CHARACTERS = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
_RUN_OF_WS = rf"(?U){_WS}{{2,}}"
ANY_WS = rf"(?U){_WS}"
SPLIT_ON_WS = rf"(?U){_WS}+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Strip Unicode white space (tab, newline, no-break space, U+001C-U+001F included) from both ends."""
    return F.trim(_col(c), F.lit(_WS_CHARACTERS))


def collapse_whitespace(c) -> Column:
    """Replace each run of two or more white-space characters by one space; single ones stay."""
    return F.regexp_replace(_col(c), _RUN_OF_WS, " ")


def digits_to_id(c, none_value: int | None = 0) -> Column:
    """All ASCII digits of the text, in order, as a long; ``none_value`` when there are none.

    NULL when the digits do not fit a signed 64-bit integer (or the input is NULL).
    """
    digits = F.regexp_replace(_col(c), "[^0-9]", "")
    as_long = digits.try_cast("long")
    if none_value is None:
        return as_long
    return F.when(digits == "", F.lit(none_value).cast("long")).otherwise(as_long)


def between_parentheses(c) -> Column:
    """Text between the first '(' and the first ')'.

    Without '(' the text starts at the first character; without ')' it ends before the last character;
    it is '' when that end is not after the start.
    """
    s = _col(c)
    i = F.instr(s, "(")
    j = F.instr(s, ")")
    start = i  # 0-based start: just after '(' or 0
    end = F.when(j > 0, j - 1).otherwise(F.length(s) - 1)  # 0-based exclusive end
    return F.when(s.isNull(), F.lit(None).cast("string")).when(end > start, F.substring(s, start + 1, end - start)).otherwise(F.lit(""))


def split_title(c) -> tuple[Column, Column, Column]:
    """Split a region title at every hyphen or en dash.

    Returns (code, name, full): part 0 trimmed, part 1 trimmed (NULL without a dash) and the title with
    every en dash turned into a hyphen.
    """
    parts = F.split(_col(c), "[-–]")
    return trim_ws(F.get(parts, 0)), trim_ws(F.get(parts, 1)), F.translate(_col(c), "–", "-")


def title_code(c) -> Column:
    """Text before the first hyphen or en dash, trimmed."""
    return trim_ws(F.get(F.split(_col(c), "[-–]"), 0))


def split_last(c) -> tuple[Column, Column]:
    """Split at the last ASCII hyphen into (before, after), both trimmed; NULL, NULL without a hyphen."""
    s = _col(c)
    pattern = r"(?s)^(.*)-([^-]*)\z"
    has = s.contains("-")
    before = F.when(has, trim_ws(F.regexp_extract(s, pattern, 1)))
    after = F.when(has, trim_ws(F.regexp_extract(s, pattern, 2)))
    return before, after


def label_value(c, drop_parentheses: bool = True) -> Column:
    """Value of a 'Label: value' line: text between the first and second ':' (to the end with one ':').

    Parentheses are removed (when asked) and the result trimmed; NULL when the text has no ':'.
    """
    s = _col(c)
    value = F.get(F.split(s, ":"), 1)
    if drop_parentheses:
        value = F.translate(value, "()", "")
    return F.when(F.instr(s, ":") > 0, trim_ws(value))


def strip_one_terminator(c) -> Column:
    """Remove one trailing ';'."""
    return F.regexp_replace(_col(c), r";\z", "")


def strip_all_terminators(c) -> Column:
    """Remove every trailing ';'."""
    return F.regexp_replace(_col(c), r";+\z", "")


def split_address(c) -> dict[str, Column]:
    """Split 'street - CEP zip - town - state'.

    The street is the text before the first ' - CEP ' (the whole text without it); the rest, split on
    ' - ', gives zip, town and state. ``parts`` counts the pieces of the rest (0 without ' - CEP ').
    """
    s = _col(c)
    head = F.split(s, " - CEP ", 2)
    rest = F.get(head, 1)
    pieces = F.split(rest, " - ")
    parts = F.when(rest.isNull(), F.lit(0)).otherwise(F.size(pieces))
    return {
        "lougradouro": F.get(head, 0),
        "cep": F.get(pieces, 0),
        "municipio": F.get(pieces, 1),
        "uf": F.get(pieces, 2),
        "parts": F.when(s.isNotNull(), parts),
    }


def first_number(c) -> Column:
    """First run of ASCII digits, optionally followed by '.' and digits, as a double; NULL when none."""
    m = F.regexp_extract(_col(c), r"([0-9]+(?:\.[0-9]+)?)", 1)
    return F.when(m != "", m.try_cast("double"))


def to_integer(c) -> Column:
    """Strict integer: optional sign and ASCII digits after trimming, fitting a long; else NULL."""
    t = trim_ws(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("long"))


def is_plain_integer(c) -> Column:
    """True for a non-empty run of ASCII digits (after the caller's trimming)."""
    return _col(c).rlike(r"^[0-9]+\z")


def split_sector_label(c) -> tuple[Column, Column]:
    """Split '<sector>|<building>' at the pipe, without trimming.

    The sector is the text before the first pipe (the whole label without one); the building is the text
    between the first and second pipe, to the end with one pipe, and NULL without a pipe.
    """
    parts = F.split(_col(c), "[|]")
    return F.get(parts, 0), F.get(parts, 1)
