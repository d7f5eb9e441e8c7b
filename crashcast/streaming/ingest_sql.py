"""DuckDB reference SQL for the export stream's output after all lines are processed."""

from crashcast.plans.ingest_sql import LATEST_RECORDS

CURRENT_ACCIDENTS = LATEST_RECORDS
