"""The five input tables, each a ``<name>.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from stormledger.schemas import SOURCE_TYPES, to_ddl

INPUT_TYPES = {
    # Raw records from the yearly files, with source file metadata.
    "storm_events": {
        **SOURCE_TYPES,
        "source_year": "int",
        "source_file": "string",
        "loaded_at": "timestamp_ntz",
    },
    # Individual reports: new events and full-row updates to existing events.
    "storm_arrivals": {
        "arrival_id": "bigint",
        **SOURCE_TYPES,
        "issued_at": "timestamp_ntz",
        "arrived_at": "timestamp_ntz",
    },
    # Archived landing directory, with one row per staged file.
    "landing_files": {
        "file_name": "string",
        "modified_at": "timestamp_ntz",
        "content": "string",
    },
    "state_lookup": {
        "state": "string",
        "state_abbr": "string",
        "state_region": "string",
    },
    "event_type_lookup": {"event_type": "string", "event_category": "string"},
}


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid a schema inference scan."""
    return spark.read.schema(to_ddl(INPUT_TYPES[table_name])).parquet(
        input_path(data_dir, table_name)
    )
