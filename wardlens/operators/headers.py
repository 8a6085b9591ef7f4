"""Convert a DataFrame's column names to a consistent naming style."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardlens.schema import RECORD_COLUMNS, SchemaError


def _underscore(header: str) -> str:
    return header.replace(" ", "_")


def _title(header: str) -> str:
    return header.replace("_", " ").title()


def _canonical(header: str) -> str:
    name = _underscore(header)
    return name.lower() if name.lower() in RECORD_COLUMNS else name


_STYLES = {"underscore": _underscore, "title": _title, "canonical": _canonical}


def rename_headers(df: DataFrame, style: str) -> DataFrame:
    """Rename every column. From ``Date of Admission`` the styles give:

    - ``underscore``: ``Date_of_Admission``
    - ``title``: ``Date Of Admission``
    - ``canonical``: ``date_of_admission``; columns unknown to the library keep their case

    Raises ``SchemaError`` if names become equal, ignoring case as Spark does.
    """
    new_names = format_headers(df.columns, style)
    return df if new_names == df.columns else df.toDF(*new_names)


def format_headers(headers: Sequence[str], style: str) -> list[str]:
    """Return the headers formatted in the given style (see ``rename_headers``)."""
    if style not in _STYLES:
        raise ValueError(f"style must be one of {', '.join(_STYLES)}, not {style!r}")
    new_names = [_STYLES[style](header) for header in headers]
    name_counts = Counter(name.lower() for name in new_names)
    collisions = [
        header
        for header, name in zip(headers, new_names)
        if name_counts[name.lower()] > 1
    ]
    if collisions:
        raise SchemaError(f"headers become equal when renamed: {', '.join(collisions)}")
    return new_names
