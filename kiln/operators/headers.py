"""Header handling for raw spreadsheet exports read as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame


def clean_header_text(raw: str) -> str:
    """The plain-Python twin of ``kiln.functions.text.clean_header`` for column names:
    trim characters at or below U+0020, cut before the first ``(`` or ``（``, trim again,
    and turn each space into ``_``."""
    controls = "".join(chr(code) for code in range(0x21))
    text = raw.strip(controls)
    cuts = [i for i in (text.find("("), text.find("（")) if i >= 0]
    if cuts:
        text = text[: min(cuts)]
    return text.strip(controls).replace(" ", "_")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column of a CSV export to its cleaned header.

    Fails, naming the headers, when a cleaned name is empty or when two cleaned names are
    equal ignoring case (Spark resolves column names without regard to case).
    """
    cleaned = [clean_header_text(name) for name in df.columns]
    empty = [raw for raw, name in zip(df.columns, cleaned) if not name]
    if empty:
        raise ValueError(f"headers that clean to nothing: {empty}")
    seen: dict[str, str] = {}
    for raw, name in zip(df.columns, cleaned):
        key = name.lower()
        if key in seen:
            raise ValueError(f"headers {seen[key]!r} and {raw!r} both clean to {name!r}")
        seen[key] = raw
    return df.toDF(*cleaned)
