"""Streams records from the files listed in an archive's manifest."""

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.frames import arrow_schema_of, materialise
from tillstream.llm.warc.files import MANIFEST, MANIFEST_SCHEMA, open_file
from tillstream.llm.warc.records import (
    PAGE_ID_HEADER,
    RESPONSE,
    REVISIT,
    Record,
    read_records,
)
from tillstream.operators.joins import join_null_safe
from tillstream.sources.folders import Folder

_RECORD_SCHEMA = """page_id long, url string, record_type string, record_id string, refers_to_record string, payload binary,
    file string, offset long, length long"""

# Approximate compressed size of each batch of records passed to Spark.
_BATCH_BYTES = 1 << 20
_MAX_TASKS = 20_000


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Read a committed archive's manifest: ``file``, ``shard``, ``part``, page ``records``, ``bytes``, ``sha256``."""
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{location}/{MANIFEST}")


def read_archive(spark: SparkSession, location: str) -> DataFrame:
    """Read response records with their ``payload``, and revisit records with the id of the record they refer to.

    Each row has ``page_id``, ``url``, ``record_type`` and ``record_id``, plus the ``file``, ``offset`` and ``length``
    of its gzip member. The read fails on a digest mismatch, or if a file's record count differs from the manifest.
    """
    manifest = read_manifest(spark, location).select("file", "records")
    files = manifest.repartition(min(max(manifest.count(), 1), _MAX_TASKS))
    return files.mapInArrow(
        partial(
            _read_files, Folder(spark, location).uri(), arrow_schema_of(_RECORD_SCHEMA)
        ),
        _RECORD_SCHEMA,
    )


def index_archive(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per page, with ``payload_bytes`` and SHA-1 ``payload_digest`` computed from the stored payload.

    A revisit takes both values from the response it references, whose ``page_id`` is given in ``refers_to``.
    """
    payload_cols = {
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    records = materialise(
        read_archive(spark, location).withColumns(payload_cols).drop("payload")
    )
    responses, revisits = (
        records.where(F.col("record_type") == record_type)
        for record_type in (RESPONSE, REVISIT)
    )
    originals = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", *payload_cols
    ).distinct()
    resolved = join_null_safe(
        revisits.drop(*payload_cols), originals, "refers_to_record"
    )
    pages = responses.unionByName(resolved, allowMissingColumns=True)
    return pages.select(
        "page_id", *payload_cols, "record_type", "refers_to", "file", "offset", "length"
    )


def _read_files(
    folder_uri: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (row for batch in batches for row in batch.to_pylist()):
        name, count = entry["file"], 0
        with open_file(folder_uri, name) as file:
            pages = (
                record
                for record in read_records(file)
                if record.fields["WARC-Type"] in (RESPONSE, REVISIT)
            )
            for _, records in groupby(
                pages, lambda record: record.offset // _BATCH_BYTES
            ):
                batch = pa.RecordBatch.from_pylist(
                    [_record_to_row(name, record) for record in records], schema
                )
                count += len(batch)
                yield batch
        if count != entry["records"]:
            raise ValueError(
                f"{name} has {count} records, but the manifest lists {entry['records']}"
            )


def _record_to_row(file_name: str, record: Record) -> dict:
    fields = record.fields
    return {
        "page_id": int(fields[PAGE_ID_HEADER]) if PAGE_ID_HEADER in fields else None,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "record_id": fields["WARC-Record-ID"],
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload": record.payload() if fields["WARC-Type"] == RESPONSE else None,
        "file": file_name,
        "offset": record.offset,
        "length": record.length,
    }
