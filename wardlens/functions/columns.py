"""Column helpers that safely handle special characters in column names."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINGERPRINT_COLUMNS = ("fingerprint_a", "fingerprint_b")


def quoted(name: str) -> str:
    """Backtick-quote a column name so that dots are not parsed as struct field access."""
    return "`" + name.replace("`", "``") + "`"


def column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.expr(quoted(value)) if isinstance(value, str) else value


def get_unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def row_hash(names: Iterable[str], seed: int = 0) -> Column:
    """Hash columns to 64 bits, distinguishing (null, x) from (x, null) unlike plain ``xxhash64``."""
    hash_args = "".join(f", {quoted(name)} IS NULL, {quoted(name)}" for name in names)
    return F.expr(f"xxhash64({int(seed)}L{hash_args})")


def fingerprint(
    names: Sequence[str], aliases: Sequence[str] = FINGERPRINT_COLUMNS
) -> list[Column]:
    """Return a 128-bit fingerprint of the columns as two longs, for equality comparisons.

    A fingerprint takes 16 bytes in a shuffle, versus about 300 for a full record. The probability
    of any collision among a trillion distinct records is about 1e-15.
    """
    return [
        row_hash(names, seed).alias(alias)
        for seed, alias in enumerate(aliases, start=1)
    ]


def fingerprint_hex(names: Sequence[str]) -> Column:
    """Return the fingerprint as 32 hexadecimal digits, for use as an ID."""
    return F.concat(*(F.lpad(F.hex(row_hash(names, seed)), 16, "0") for seed in (1, 2)))


def nulls_last_sort_key(names: Iterable[str]) -> Column:
    """Build a struct sort key that orders nulls last and keeps the column names as field names."""
    fields = (
        f"{name} IS NULL AS _null_{i}, {name}"
        for i, name in enumerate(map(quoted, names))
    )
    return F.expr(f"struct({', '.join(fields)})")


def stack(columns: Mapping[str, Column], label: str, value: str) -> Column:
    """Unpivot columns using a generator that emits one (label, value) row per entry."""
    label, value = F.lit(label), F.lit(value)
    entries = (
        F.named_struct(label, F.lit(name), value, expr)
        for name, expr in columns.items()
    )
    return F.inline(F.array(*entries))
