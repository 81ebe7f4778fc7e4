"""An in-memory database embedded in the Spark process, requiring no server or port."""

from __future__ import annotations

from starloom.schemas import Source

_SQL_TYPES = {"string": "VARCHAR(99)", "timestamp_ntz": "TIMESTAMP"}
