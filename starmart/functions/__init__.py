"""Column expressions for feed text, money and dates, using only built-in Spark functions."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def complex_literal(value: Any, data_type: str) -> Column:
    """Build one literal from a list or mapping; ``F.lit`` would make a JVM call per element."""
    return from_json(lit(json.dumps(value, default=str)), data_type)


def sql_string_literal(text: str) -> str:
    """Escape and quote a Spark SQL string literal, for statements that cannot be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
