"""Text cleaning expressions used throughout the ledger, survey and text jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters a JVM-style ``trim`` removes: U+0000 through U+0020 (controls, tab, CR, LF, space).
# U+00A0 (no-break space) and U+3000 (ideographic space) are not among them.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ctrl_trim(c: Column | str) -> Column:
    """Remove characters at or below U+0020 from both ends; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def clean_header(c: Column | str) -> Column:
    """Normalise one raw header cell.

    Trim, cut before the first ``(`` or full-width ``（``, trim again and turn every
    space into ``_``: ``" Sales (USD)"`` gives ``Sales``, ``"Net  Sales"`` gives ``Net__Sales``.
    """
    head = F.regexp_extract(ctrl_trim(c), r"^([^(（]*)", 1)
    return F.translate(ctrl_trim(head), " ", "_")


def dash_date(c: Column | str) -> Column:
    """Trim a slash-separated date and turn every ``/`` into ``-`` without parsing it."""
    return F.translate(ctrl_trim(c), "/", "-")


# A plain decimal number: digits, optionally a point and more digits ("816.5"; not "1,618").
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"


def plain_number(c: Column | str) -> Column:
    """Read text that is a plain decimal number as a double; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))


def space_split(c: Column | str) -> Column:
    """Split at every U+0020, keeping empty pieces (``limit=-1``)."""
    return F.split(_col(c), " ", -1)


def space_tokens(c: Column | str) -> Column:
    """The non-empty pieces of a line split at every U+0020."""
    return F.filter(space_split(c), lambda piece: piece != "")


def legacy_space_tokens(c: Column | str) -> Column:
    """Split at U+0020 the way ``String.split(" ")`` does on the JVM.

    Empty pieces before and between words are kept, trailing empty pieces are dropped;
    an empty line gives one empty piece and an all-space line none.
    """
    c = _col(c)
    stripped = F.regexp_replace(c, r" +\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )


# Unicode white space (the White_Space property), the separator for normalised words.
WHITE_SPACE_RUN = r"\p{IsWhite_Space}+"


def normalize_word(piece: Column | str) -> Column:
    """Lower-case a piece by Unicode default case mapping and strip characters that are
    neither letters nor digits (categories L and N) from both ends."""
    return F.regexp_replace(F.lower(_col(piece)), r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
