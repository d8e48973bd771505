"""Writes pages to a sorted, sharded archive that is byte-identical regardless of input partitioning.

Spark's range partitioning samples randomly. This writer instead samples pages by key hash, with probability
proportional to size, and uses every Nth sampled key as a shard boundary. Records are compressed map-side, shuffled
once and sorted within each shard. The manifest is written last, and only the files it lists belong to the archive.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.frames import (
    ColumnBatch,
    arrow_schema_of,
    flat_map_chunks,
    materialise,
    sanitised_text,
)
from tillstream.llm.warc.files import MANIFEST, MANIFEST_SCHEMA, write_file
from tillstream.llm.warc.reader import read_manifest
from tillstream.llm.warc.records import (
    Capture,
    build_warcinfo_record,
    build_page_record,
)
from tillstream.operators.joins import join_null_safe, broadcast_if_small
from tillstream.sources.folders import Folder

_SAMPLES_PER_SHARD = 8
_HEADER_BYTES = 500


@dataclass(frozen=True)
class ArchiveLayout:
    """Sharding, file size and metadata settings for an archive.

    A shard is the key range written by one task: about ``shard_bytes`` uncompressed, or more if the shard count would
    exceed ``max_shards``. A shard rolls over to a new file when the next record would take the compressed size past
    ``file_bytes``. ``date`` is the capture time of all records.
    """

    name: str = "pages"
    date: str = "1970-01-01T00:00:00Z"
    shard_bytes: int = 48 << 20
    max_shards: int = 20_000
    file_bytes: int = 16 << 20
    min_revisit_bytes: int = 1000
    gzip_level: int = 3


def write_archive(
    pages: DataFrame, location: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, sorted by URL, and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the response and
    the others become revisits of it. A null ``html`` is written as an empty payload, a null or empty ``url`` as
    ``urn:unknown``, and a null id sorts first. Rows tied for the largest id are all responses, and duplicate rows
    produce identical records. A record over the file size limit gets its own file. Other columns are ignored, and
    empty input produces an empty manifest.

    ``location`` must not already contain an archive, and must be on a file system that both Spark and Arrow can access.
    """
    folder = Folder(pages.sparkSession, location)
    if (folder / MANIFEST).exists():
        raise FileExistsError(f"{location} already holds an archive")
    folder.create()
    pages = _prepare_pages(pages)
    metadata = materialise(pages.drop("text"))
    boundaries = _compute_shard_boundaries(metadata, layout)
    originals = materialise(_find_revisit_originals(metadata, layout.min_revisit_bytes))

    pages = join_null_safe(
        pages, broadcast_if_small(originals, originals.count()), "digest"
    )
    records = flat_map_chunks(
        pages,
        partial(_compress, layout, boundaries),
        "shard int, key string, record binary",
    )
    shards = (
        records.repartitionById(len(boundaries) + 1, "shard")
        .sortWithinPartitions("key")
        .drop("key")
    )
    write_partition = partial(
        _write_shards, folder.uri(), layout, arrow_schema_of(MANIFEST_SCHEMA)
    )
    folder.write_once(
        MANIFEST, shards.mapInArrow(write_partition, MANIFEST_SCHEMA).write.json
    )
    return read_manifest(pages.sparkSession, location)


def _prepare_pages(pages: DataFrame) -> DataFrame:
    """Select each page's payload as ``text``, and add its ``digest``, ``size`` and a deterministic sort ``key``."""
    text_cols = sanitised_text("url").alias("url"), sanitised_text("html").alias("text")
    pages = pages.select(F.col("page_id").cast("long"), *text_cols)
    pages = pages.withColumns(
        {"digest": F.sha1("text"), "size": F.octet_length("text")}
    )
    padded_id = F.lpad(F.coalesce(F.col("page_id").cast("string"), F.lit("")), 20, " ")
    return pages.withColumn("key", F.concat_ws("\0", "url", padded_id, "digest"))


def _compute_shard_boundaries(metadata: DataFrame, layout: ArchiveLayout) -> list[str]:
    """Return the start key of every shard except the first. Collects about eight keys per shard to the driver."""
    size = F.col("size").cast("long") + _HEADER_BYTES
    shard_bytes = max(
        layout.shard_bytes,
        (metadata.agg(F.sum(size)).first()[0] or 0) // layout.max_shards,
    )
    is_sampled = (
        F.pmod(F.xxhash64("key"), F.lit(max(shard_bytes // _SAMPLES_PER_SHARD, 1)))
        < size
    )
    sampled_keys = sorted(
        row.key for row in metadata.where(is_sampled).select("key").distinct().collect()
    )
    return sampled_keys[_SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD]


def _find_revisit_originals(metadata: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``digest`` and ``original`` page of each duplicated payload of at least ``min_bytes``."""
    payloads = metadata.where(F.col("size") >= min_bytes).groupBy("digest")
    payloads = payloads.agg(
        F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("pages")
    )
    return payloads.where(F.col("pages") > 1).drop("pages")


def _compress(
    layout: ArchiveLayout, boundaries: Sequence[str], chunk: pa.RecordBatch
) -> ColumnBatch:
    def build_record(row: dict, payload: bytes) -> bytes:
        page = Capture(row["page_id"], row["url"], bytes.fromhex(row["digest"]))
        original_row = row["original"]
        is_revisit = original_row and original_row["page_id"] != page.page_id
        original = (
            Capture(original_row["page_id"], original_row["url"], page.digest)
            if is_revisit
            else None
        )
        return build_page_record(
            page, payload, original, layout.date, layout.gzip_level
        )

    rows = chunk.select(["page_id", "url", "digest", "original"]).to_pylist()
    return {
        "shard": [bisect_right(boundaries, key) for key in chunk["key"].to_pylist()],
        "key": chunk["key"],
        "record": list(
            map(build_record, rows, chunk["text"].cast(pa.large_binary()).to_pylist())
        ),
    }


def _write_shards(
    folder_uri: str,
    layout: ArchiveLayout,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        (shard.as_py(), record.as_py())
        for batch in batches
        for shard, record in zip(*batch.columns)
    )
    for shard, shard_rows in groupby(rows, itemgetter(0)):
        for part, part_rows in groupby(
            _assign_file_parts(layout, shard, map(itemgetter(1), shard_rows)),
            itemgetter(0),
        ):
            name = _file_name(layout, shard, part)
            entry = write_file(
                folder_uri,
                name,
                _build_file_header(layout, shard, part),
                map(itemgetter(1), part_rows),
            )
            yield pa.RecordBatch.from_pylist(
                [{**entry, "shard": shard, "part": part}], schema
            )


def _assign_file_parts(
    layout: ArchiveLayout, shard: int, records: Iterable[bytes]
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(part, record)`` pairs, rolling over to a new part file when a record does not fit."""
    part, remaining_bytes = -1, 0
    for record in records:
        if len(record) > remaining_bytes:
            part += 1
            remaining_bytes = layout.file_bytes - len(
                _build_file_header(layout, shard, part)
            )
        remaining_bytes -= len(record)
        yield part, record


def _file_name(layout: ArchiveLayout, shard: int, part: int) -> str:
    return f"{layout.name}-{shard:05d}-{part:05d}.warc.gz"


def _build_file_header(layout: ArchiveLayout, shard: int, part: int) -> bytes:
    return build_warcinfo_record(
        _file_name(layout, shard, part), layout.date, layout.gzip_level
    )
