"""Initialize the catalog for a lake."""

from __future__ import annotations

from pyspark.sql import DataFrame

from triplake.lake import Lake
from triplake.schemas import YELLOW, YELLOW_RAW_TYPES, to_ddl
from triplake.sources import catalog, storage

# airport_fee was added to the source schema later than the other columns, so the raw table doesn't declare it.
RAW_TABLE_TYPES = {
    name: data_type
    for name, data_type in YELLOW_RAW_TYPES.items()
    if name != "airport_fee"
}


def set_up_lake(lake: Lake, yellow_folder: str) -> DataFrame:
    """Create the three databases and register the raw yellow trip files as an external table. Idempotent.

    The table only supports months whose types match its schema; ``sources.monthly.read_dataset`` reads any month.
    """
    lake.create()
    storage.make_folder(lake.raw.spark, yellow_folder)
    return catalog.register_external_table(
        lake.raw.spark,
        lake.raw.database,
        YELLOW,
        to_ddl(RAW_TABLE_TYPES),
        yellow_folder,
    )
