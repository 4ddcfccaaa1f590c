"""Schema evolution: add a dimension or a measure to an existing warehouse."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from starmart.model import BIGINT, CREATED_AT, FACT_SALES, Dimension, Field, Table
from starmart.operators.lookup import join_lookup_tables
from starmart.operators.sizing import hint_shuffle_hash_join
from starmart.plans.dimensions import insert_members
from starmart.quality.integrity import find_orphan_keys
from starmart.star import with_net_amount
from starmart.storage.scratch import materialize
from starmart.storage.warehouse import Transaction, Snapshot, Warehouse

DIM_CITY = Dimension(
    name="dim_city",
    comment="One row per city that a customer lives in",
    key="city_key",
    natural_key=("country", "city"),
    fields=(
        Field("city_key", BIGINT, required=True),
        Field("country", required=True, max_length=100),
        Field("city", required=True, max_length=100),
        CREATED_AT,
    ),
)

# Snapshot metadata key that lists the added dimensions, each with its source and natural key.
_ADDED_DIMENSIONS_KEY = "added_dimensions"


def add_dimension(
    warehouse: Warehouse, dimension: Dimension, source: Dimension, load_time: datetime
) -> None:
    """Promote attributes of ``source`` to a new dimension with a foreign key in the fact table.

    The foreign key is null if the fact's source member is unknown or one of the attributes is null.
    Later loads insert new members and populate the key for their facts.
    """
    with warehouse.change() as draft:
        spec = {"source": source.name, "natural_key": list(dimension.natural_key)}
        draft.notes[_ADDED_DIMENSIONS_KEY] = {
            **draft.notes.get(_ADDED_DIMENSIONS_KEY, {}),
            dimension.name: spec,
        }
        draft.create(dimension)
        key_map = hint_shuffle_hash_join(
            _load_added_dimension(draft, dimension, source, load_time)
        )
        facts = draft.read(FACT_SALES).drop(dimension.key)
        draft.add_columns(FACT_SALES, Field(dimension.key, BIGINT))
        draft.replace(
            FACT_SALES,
            join_lookup_tables(facts, {source.key: key_map}, row_id=["sale_key"]),
        )
        check_added_keys(draft)


def load_added_dimensions(draft: Transaction, load_time: datetime) -> list[DataFrame]:
    """Insert new members into each added dimension and return the source-to-dimension key maps."""
    return [
        _load_added_dimension(draft, *added, load_time)
        for added in _iter_added_dimensions(draft)
    ]


def with_added_keys(
    draft: Transaction, facts: DataFrame, row_id: Sequence[str], load_time: datetime
) -> DataFrame:
    """Insert new members into each added dimension and add its foreign key to incoming facts."""
    for key_map in load_added_dimensions(draft, load_time):
        facts = join_lookup_tables(facts, {key_map.columns[0]: key_map}, row_id=row_id)
    return facts


def check_added_keys(draft: Transaction) -> None:
    """Raise if a fact written in this transaction has an orphan key for an added dimension."""
    for dimension, _ in _iter_added_dimensions(draft):
        written = draft.read_folders(
            FACT_SALES, draft.folders_after(FACT_SALES, draft.base.number)
        )
        non_null = written.filter(isnotnull(dimension.key))
        if not find_orphan_keys(
            non_null, {dimension.key: draft.read(dimension)}
        ).isEmpty():
            raise RuntimeError(
                f"Some facts hold a {dimension.key} that {dimension.name} lacks"
            )


def backfill_net_amount(warehouse: Warehouse) -> None:
    """Backfill missing ``net_amount`` values with the discounted amount; nothing else changes."""
    with warehouse.change() as draft:
        draft.replace(FACT_SALES, with_net_amount(draft.read(FACT_SALES)))


def _iter_added_dimensions(snapshot: Snapshot) -> Iterator[tuple[Dimension, Table]]:
    for name, spec in snapshot.notes.get(_ADDED_DIMENSIONS_KEY, {}).items():
        table, source = (
            snapshot.tables[table_name].table for table_name in (name, spec["source"])
        )
        yield Dimension(
            **vars(table) | {"natural_key": tuple(spec["natural_key"])}
        ), source


def _load_added_dimension(
    draft: Transaction, dimension: Dimension, source: Table, load_time: datetime
) -> DataFrame:
    """Insert missing members and return a mapping from source keys to the dimension's keys."""
    natural_key = dimension.natural_key
    source_rows = draft.read(source).select(source.key, *natural_key).dropna()
    insert_members(
        draft, dimension, source_rows.select(*natural_key).distinct(), load_time
    )
    members = draft.read(dimension).select(*natural_key, dimension.key)
    key_map = join_lookup_tables(
        source_rows, {natural_key: members}, row_id=[source.key]
    )
    return materialize(key_map.select(source.key, dimension.key), "keys")
