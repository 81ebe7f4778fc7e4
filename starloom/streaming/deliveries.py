"""Streaming ingestion of CSV deliveries from an inbox folder."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from itertools import takewhile
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from starloom.ingest.load import load_deliveries
from starloom.ingest.records import DELIVERY_SIZE_RULE
from starloom.operators.checks import SizeRule
from starloom.sources.deliveries import Delivery, describe_deliveries
from starloom.sources.tables import NO_FILE_AGE_LIMIT, create_inline_table
from starloom.storage import files
from starloom.storage.table import Batch
from starloom.storage.warehouse import Warehouse
from starloom.streaming.job import StreamJob

# Tracks which stream and micro-batch claimed each delivery, so a replay loads the same deliveries.
CLAIMS = "watched_deliveries"

_CLAIM_SCHEMA = (
    StructType()
    .add("writer", "string")
    .add("number", "long")
    .add("file_name", "string")
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def create_load_job(
    warehouse: Warehouse,
    inbox: str,
    rule: SizeRule = DELIVERY_SIZE_RULE,
    register: DataFrame | None = None,
    files_per_batch: int = 1000,
) -> StreamJob:
    """Create a job that loads each new delivery once. Deliveries must be moved in atomically.

    The stream contains only new file paths, not their contents. The batch loader reads the files,
    so each uses its own header and is validated as a whole, and large files are split across tasks.
    A micro-batch also claims every pending delivery that precedes one of its own, so deliveries
    load in order of arrival time and ID, and `files_per_batch` never affects deduplication.
    """
    spark = warehouse.spark
    claims = warehouse.table(CLAIMS)
    file_stream = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
            **NO_FILE_AGE_LIMIT,
        )
        .load(files.get_file_entry(spark, inbox).location)
        .select("_metadata.file_path")
    )

    def load_batch(new_files: DataFrame, batch: Batch) -> None:
        writer_claims = claims.read_or_empty(_CLAIM_SCHEMA).filter(
            col("writer") == batch.writer
        )
        batch_by_file = {row.file_name: row.number for row in writer_claims.collect()}
        is_replay = claims.has_applied(batch)
        replay_number = batch.number if is_replay else None
        entries = [
            e
            for e in files.list_folder(spark, inbox)
            if batch_by_file.get(e.name) == replay_number
        ]
        deliveries = describe_deliveries(spark, entries, None, register)
        if not is_replay:
            deliveries = _get_ready_deliveries(
                deliveries, {unquote(row.file_path) for row in new_files.collect()}
            )
            new_claims = [
                vars(batch) | {"file_name": delivery.file_name}
                for delivery in deliveries
            ]
            claims.append(
                create_inline_table(spark, new_claims, _CLAIM_SCHEMA).coalesce(1), batch
            )
        load_deliveries(warehouse, deliveries, rule, batch)

    return StreamJob(warehouse, "trip_load", file_stream, load_batch)


def _get_ready_deliveries(
    pending: Sequence[Delivery], batch_paths: Collection[str]
) -> list[Delivery]:
    """Return pending deliveries through the last one in the batch, plus empty ones right after it.

    A zero-byte file triggers a micro-batch like any other file, but Spark emits no row for it.
    """
    positions = (
        n
        for n, delivery in enumerate(pending, 1)
        if any(p in batch_paths for p in delivery.parts)
    )
    cutoff = max(positions, default=0)
    return [
        *pending[:cutoff],
        *takewhile(lambda delivery: not delivery.parts, pending[cutoff:]),
    ]
