"""Readers and writers: source tables, CSV seeds, the vitals lake,
the message topics and the relational vitals sink."""

from wardline.sources.tables import read_table, seed_path, table_path, workspace
from wardline.sources.seeds import (
    ADMISSIONS_COLUMNS,
    CAPACITY_COLUMNS,
    PLACEKEY_COLUMNS,
    load_seed,
    normalise_header,
)
from wardline.sources.lake import (
    LAKE_EVENT_FIELDS,
    LAKE_SCHEMA,
    clustered_write,
    ingest_lake,
    lake_scan,
    partitioned_write,
    stream_files,
)

__all__ = [
    "ADMISSIONS_COLUMNS",
    "CAPACITY_COLUMNS",
    "LAKE_EVENT_FIELDS",
    "LAKE_SCHEMA",
    "PLACEKEY_COLUMNS",
    "clustered_write",
    "ingest_lake",
    "lake_scan",
    "load_seed",
    "normalise_header",
    "partitioned_write",
    "read_table",
    "seed_path",
    "stream_files",
    "table_path",
    "workspace",
]
