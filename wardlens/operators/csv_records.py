"""Parse CSV lines into records using each file's own header.

The input has one row per line, with ``line_no`` and ``line_text``; any other columns identify the
file. Blank lines are skipped, and a file's first non-blank line is its header. Headers are joined to
the lines, so a large file can be parsed in parallel across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from wardlens.functions import csv_fields
from wardlens.functions.columns import column
from wardlens.operators.joins import join_on, look_up
from wardlens.schema import RECORD_COLUMNS, RECORD_SCHEMA, REQUIRED_COLUMNS
from wardlens.scratch import stage_to_parquet


def file_columns(lines: DataFrame) -> list[str]:
    """Return the columns that identify a line's source file."""
    return [name for name in lines.columns if name not in ("line_no", "line_text")]


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Filter out blank lines."""
    return lines.where(~csv_fields.is_blank(F.col("line_text")))


def get_header_lines(lines: DataFrame) -> DataFrame:
    """Return the header line of each file that has one."""
    file_cols = file_columns(lines)
    first_line = F.min(F.struct("line_no", "line_text")).alias("first")
    return (
        drop_blank_lines(lines)
        .groupBy(*file_cols)
        .agg(first_line)
        .select(*file_cols, "first.*")
    )


def infer_column_types(df: DataFrame, columns: Sequence[str]) -> dict[str, DataType]:
    """Infer the narrowest type that fits each given string column; all-null columns stay string."""
    if not columns:
        return {}
    string_cols = map(column, columns)
    type_index_exprs = (
        F.max(F.when(col.isNotNull(), csv_fields.infer_type_index(col)))
        for col in string_cols
    )
    type_indices = df.agg(*type_index_exprs).first()
    type_names = (
        csv_fields.TYPE_WIDENING_ORDER[-1 if idx is None else idx]
        for idx in type_indices
    )
    return dict(zip(columns, map(DataType.fromDDL, type_names)))


class CsvFiles:
    """A set of CSV files, with their parsed header metadata in ``layouts``.

    If ``headers`` is passed separately, ``lines`` holds only data lines and needs no line numbers.
    """

    def __init__(self, lines: DataFrame, headers: DataFrame | None = None):
        self._lines = lines
        self._is_numbered = headers is None
        headers = get_header_lines(lines) if headers is None else headers
        self.file = file_columns(headers.drop("n_records"))
        required_sql = ", ".join(map(repr, REQUIRED_COLUMNS))
        self.layouts = stage_to_parquet(
            headers.withColumn("headers", csv_fields.split_fields(F.col("line_text")))
            .withColumnsRenamed({"line_no": "header_no", "line_text": "header_text"})
            .withColumn("names", F.transform("headers", _normalize_header))
            .select("*", _column_positions(RECORD_COLUMNS))
            .selectExpr(
                "*",
                f"array_join(array_except(array({required_sql}), names), ',') AS missing_columns",
                "size(array_distinct(names)) < size(names) AS header_clash",
            )
            .withColumn("accepted", F.expr("missing_columns = '' AND NOT header_clash"))
        )

    def records(self) -> DataFrame:
        """Return one typed raw record per line. Missing, empty and unparseable fields are null."""
        return self._aligned(self.layouts).select(*self.file, *_typed_fields())

    def records_with_extras(self) -> tuple[DataFrame, dict[str, str]]:
        """Return the records with a column for each unknown header, and a mapping of their names.

        Headers can contain arbitrary text, so the columns are aliased ``extra_0`` and so on, and the
        mapping gives each alias's header name. A column is numeric if all its values in all files are.
        """
        name_rows = self.layouts.select(F.explode("names")).distinct().collect()
        extra_names = sorted({name for (name,) in name_rows} - set(RECORD_COLUMNS))
        name_by_alias = {f"extra_{i}": name for i, name in enumerate(extra_names)}
        layouts = self.layouts.drop("positions").select(
            "*", _column_positions([*RECORD_COLUMNS, *extra_names])
        )
        indexed_aliases = enumerate(name_by_alias, len(RECORD_COLUMNS))
        extra_cols = (
            F.get("aligned", idx).alias(alias) for idx, alias in indexed_aliases
        )
        df = self._aligned(layouts).select(*_typed_fields(), *extra_cols)
        for alias, data_type in infer_column_types(df, list(name_by_alias)).items():
            df = df.withColumn(alias, csv_fields.parse_field(F.col(alias), data_type))
        return df, name_by_alias

    def checked_records(self) -> DataFrame:
        """Return the records with their source line, the file's ``accepted`` flag and any ``fault``.

        The fault is ``malformed`` if the quoting is invalid or the field count differs from the
        header's; otherwise it is ``bad_number`` if a numeric field is non-empty but unparseable.
        """
        is_malformed = F.expr("size(fields) <> size(headers)")
        is_malformed |= ~csv_fields.has_valid_quoting(F.col("line_text"))
        bad_number_sql = " OR ".join(
            f"({_field_sql(field.name)} IS NOT NULL AND {field.name} IS NULL)"
            for field in RECORD_SCHEMA
            if isinstance(field.dataType, NumericType)
        )
        fault = F.when(is_malformed, "malformed").when(
            F.expr(bad_number_sql), "bad_number"
        )
        typed_df = self._aligned(self.layouts).select("*", *_typed_fields())
        return typed_df.select(
            *self.file,
            "line_no",
            "line_text",
            "accepted",
            fault.alias("fault"),
            *RECORD_COLUMNS,
        )

    def column_types(self) -> DataFrame:
        """Return the raw and normalized header and the inferred type per file and column position."""
        values = (
            self._fields(self.layouts)
            .selectExpr(
                *self.file, "posexplode(slice(fields, 1, size(headers))) AS (i, field)"
            )
            .where("field <> ''")
            .select(
                *self.file,
                "i",
                csv_fields.infer_type_index(F.col("field")).alias("rung"),
            )
        )
        headers = self.layouts.selectExpr(
            *self.file, "posexplode(headers) AS (i, header)"
        )
        column_stats = values.groupBy(*self.file, "i").agg(
            F.count("*").alias("n_values"), F.max("rung").alias("rung")
        )
        type_name = F.get(F.lit(list(csv_fields.TYPE_WIDENING_ORDER)), "rung")
        return join_on(headers, column_stats, [*self.file, "i"], "left").select(
            *self.file,
            (F.col("i") + 1).alias("position"),
            "header",
            csv_fields.underscore_header(F.col("header")).alias("underscore_name"),
            csv_fields.title_header(F.col("header")).alias("title_name"),
            F.coalesce("n_values", F.lit(0)).alias("n_values"),
            F.coalesce(type_name, F.lit("string")).alias("inferred_type"),
        )

    def _fields(self, layouts: DataFrame) -> DataFrame:
        """Return the data lines, each split into ``fields`` in its file's column order."""
        data_lines = look_up(
            drop_blank_lines(self._lines), layouts, file_columns(self._lines)
        )
        data_lines = (
            data_lines.where("line_no > header_no") if self._is_numbered else data_lines
        )
        return data_lines.withColumn(
            "fields", csv_fields.split_fields(F.col("line_text"))
        )

    def _aligned(self, layouts: DataFrame) -> DataFrame:
        """Return the data lines with their fields ``aligned`` to the layout; empty ones become null.

        The single-row generator prevents downstream filters from re-evaluating the line split.
        """
        aligned_sql = (
            "transform(positions, position -> nullif(get(fields, position), ''))"
        )
        return self._fields(layouts).selectExpr(
            "*", f"explode(array({aligned_sql})) AS aligned"
        )


def _column_positions(columns: Sequence[str]) -> Column:
    """Return each column's first zero-based position in the file's header, or -1 if missing."""
    positions = F.transform(
        F.lit(list(columns)), lambda name: F.array_position("names", name) - 1
    )
    return positions.cast("array<int>").alias("positions")


def _normalize_header(header: Column) -> Column:
    return F.lower(csv_fields.underscore_header(header))


def _field_sql(name: str) -> str:
    return f"get(aligned, {RECORD_COLUMNS.index(name)})"


def _typed_fields() -> list[Column]:
    return [
        csv_fields.parse_field(F.expr(_field_sql(field.name)), field.dataType).alias(
            field.name
        )
        for field in RECORD_SCHEMA
    ]
