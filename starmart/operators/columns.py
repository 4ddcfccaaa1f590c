"""Column validation and schema transformations. Nothing here triggers a Spark job."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit
from pyspark.sql.types import DataType, StructType


class MissingColumnsError(ValueError):
    """Raised when inputs lack required columns; ``missing`` lists them per input."""

    def __init__(self, missing: Mapping[str, Sequence[str]]):
        self.missing = dict(missing)
        details = "; ".join(
            f"{name} lacks {', '.join(cols)}" for name, cols in missing.items()
        )
        super().__init__(f"Required columns are absent: {details}")


def quoted(name: str) -> str:
    """Quote a column name with backticks so that ``select`` treats dots literally."""
    return "`" + name.replace("`", "``") + "`"


def rename_if_absent(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns, skipping any whose new name already exists."""
    existing = set(df.columns)
    return df.withColumnsRenamed(
        {
            old: new
            for old, new in renames.items()
            if old in existing and new not in existing
        }
    )


def require_columns(inputs: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> None:
    """Raise a single error listing any missing columns across all inputs (case-sensitive)."""
    missing = {
        name: missing_cols
        for name, (df, required) in inputs.items()
        if (missing_cols := [column for column in required if column not in df.columns])
    }
    if missing:
        raise MissingColumnsError(missing)


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match the schema, filling missing ones with null."""
    source_types = {field.name: field.dataType for field in df.schema}

    def align_column(name: str, data_type: DataType) -> Column | str:
        if source_types.get(name) == data_type:
            return quoted(name)
        value = F.col(quoted(name)) if name in source_types else lit(None)
        return value.cast(data_type).alias(name)

    return df.select([align_column(field.name, field.dataType) for field in schema])


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that blocks predicate pushdown, so downstream filters do not recompute it.

    Spark pushes a filter below a projection by inlining the projected expressions and all their
    dependencies. It does not do this for the output of a generator.
    """
    return df.withColumn(name, explode(array(value)))


def flatten(df: DataFrame, separator: str = ".") -> DataFrame:
    """Flatten nested structs to one column per leaf, named by its path. Arrays are left intact."""

    def iter_leaves(col: Column, path: str, data_type: DataType) -> Iterator[Column]:
        if isinstance(data_type, StructType):
            for child in data_type:
                yield from iter_leaves(
                    col[child.name], path + separator + child.name, child.dataType
                )
        else:
            yield col.alias(path)

    leaf_groups = (
        iter_leaves(F.col(quoted(f.name)), f.name, f.dataType) for f in df.schema
    )
    return df.select([leaf for group in leaf_groups for leaf in group])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
