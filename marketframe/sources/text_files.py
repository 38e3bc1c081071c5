"""Read and write directories of text files, preserving file names and line order.

Spark's text writer generates its own file names, so tasks write the files directly
through Arrow's file systems (local, HDFS, S3, GCS and Azure).
"""

from __future__ import annotations

import posixpath
import re
import uuid
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketframe.functions.text import percent_decode
from marketframe.session import changed_settings
from marketframe.sources.filesystem import make_arrow_folder
from marketframe.sources.scratch import checkpoint

FILE_KEY = ("subfolder", "file_name")
LINES_PER_BLOCK = 1000
FILES_PER_REPORT = 1000

# Each row is a whole block, so Spark's default batch of 10,000 rows would load most of a task's text at once.
WRITER_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**20)}

# Names too long for a file system are split into nested directories. Plus signs mark the split points,
# since they never occur in encoded names.
MAX_NAME_BYTES = 240
NAME_SEPARATOR = "+/+"


def read_text_files(
    spark: SparkSession, folder: str, pattern: str, *, skip_unreadable: bool = False
) -> DataFrame:
    """Read the lines of all files under ``folder`` whose names match the glob ``pattern``.

    Returns ``subfolder`` (the parent directory name), ``file_name``, ``section``, ``position`` and ``line``.
    Sorting by section and position restores a file's line order, even when it is read by multiple tasks.
    """
    return _scan(spark, "text", folder, pattern, skip_unreadable).select(
        _get_path_segment(2).alias("subfolder"),
        _get_path_segment(1).alias("file_name"),
        F.expr("_metadata.file_block_start AS section"),
        F.expr("monotonically_increasing_id() AS position"),
        F.expr("value AS line"),
    )


def find_unreadable_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return the ``file_name`` of each matching file that cannot be read in full."""
    all_files = _scan(spark, "binaryFile", folder, pattern).select(
        "path", _get_path_segment(1).alias("file_name")
    )
    readable_files = _scan(
        spark, "binaryFile", folder, pattern, skip_unreadable=True
    ).where("length(content) >= 0")
    return checkpoint(
        all_files.join(readable_files.select("path"), "path", "left_anti")
        .select("file_name")
        .distinct()
    )


def write_text_files(
    lines: DataFrame,
    folder: str,
    *,
    header: str | None = None,
    replace: bool = True,
    tallies: Sequence[str] = (),
    bounded: bool = False,
) -> DataFrame:
    """Write each ``line`` to ``<folder>/<subfolder>/<file_name>``, ordered by ``section`` and numeric ``position``.

    Duplicate rows are written once. A null line adds no content but still creates its file.

    Lines are sorted and concatenated into blocks across the cluster, so the task that writes a file only
    copies bytes. Set ``bounded`` to skip that shuffle for files of bounded size. Each file is streamed to a
    hidden temporary path and then renamed, so it is never held in memory or visible half written, and task
    retries are idempotent. Existing files are overwritten unless ``replace`` is false.

    Returns one row per file: ``subfolder``, ``file_name``, ``line_count``, the count of true values for each
    boolean column in ``tallies``, and ``failure``. A file that cannot be written has its error message in
    ``failure`` and null counts, and does not block the other files.
    """
    uri = make_arrow_folder(lines.sparkSession, folder)
    header_bytes = b"" if header is None else f"{header}\n".encode()
    count_cols = ["line_count", *tallies]
    result_schema = pa.schema(
        dict.fromkeys([*FILE_KEY, "failure"], pa.string())
        | dict.fromkeys(count_cols, pa.int64())
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        results = []
        for names, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            key=itemgetter(*FILE_KEY),
        ):
            file_key = dict(zip(FILE_KEY, names))
            target_path = posixpath.join(root, *map(_encode_name, names))
            try:
                if replace or fs.get_file_info(target_path).type == FileType.NotFound:
                    results.append(
                        file_key
                        | _publish(fs, target_path, header_bytes, rows, count_cols)
                    )
            except OSError as error:
                results.append(file_key | {"failure": str(error)})
            if len(results) == FILES_PER_REPORT:
                yield pa.RecordBatch.from_pylist(results, result_schema)
                results = []
        yield pa.RecordBatch.from_pylist(results, result_schema)

    lines = lines.repartition(*FILE_KEY) if bounded else lines
    blocks = lines.groupBy(
        *FILE_KEY, "section", F.expr(f"position div {LINES_PER_BLOCK} AS block")
    ).agg(
        F.expr(
            "sort_array(collect_set(if(line IS NULL, NULL, struct(position, line)))) AS rows"
        ),
        *(F.count_if(name).alias(name) for name in tallies),
    )
    text_expr = "binary(array_join(array_append(rows.line, ''), chr(10))) AS text"
    blocks = blocks.selectExpr("* EXCEPT (rows)", text_expr, "size(rows) AS line_count")
    partitioned = blocks if bounded else blocks.repartition(*FILE_KEY)
    sorted_blocks = partitioned.sortWithinPartitions(
        *FILE_KEY, "section", "block"
    ).select(*FILE_KEY, "text", *count_cols)
    with changed_settings(lines.sparkSession, WRITER_SETTINGS):
        return checkpoint(
            sorted_blocks.mapInArrow(write_partition, from_arrow_schema(result_schema))
        )


def require_written(write_results: DataFrame) -> DataFrame:
    """Raise ``OSError`` if ``write_text_files`` reported a failure; otherwise return ``write_results``."""
    if (
        error_message := write_results.where("failure IS NOT NULL")
        .agg(F.min("failure"))
        .first()[0]
    ):
        raise OSError(error_message)
    return write_results


def _scan(
    spark: SparkSession,
    file_format: str,
    folder: str,
    pattern: str,
    skip_unreadable: bool = False,
) -> DataFrame:
    reader = spark.read.options(
        ignoreCorruptFiles=skip_unreadable, ignoreMissingFiles=skip_unreadable
    )
    return reader.load(
        str(folder), file_format, pathGlobFilter=pattern, recursiveFileLookup=True
    )


def _get_path_segment(index_from_end: int) -> Column:
    path_expr = f"replace(_metadata.file_path, '{NAME_SEPARATOR}', '')"
    encoded = F.expr(
        f"substring_index(substring_index({path_expr}, '/', {-index_from_end}), '/', 1)"
    )
    # Decode twice: Spark reports paths as URIs, which adds a layer of encoding to the on-disk name.
    return F.when(
        encoded.contains("%"), percent_decode(percent_decode(encoded))
    ).otherwise(encoded)


def _encode_name(name: str) -> str:
    """Percent-encode characters that allow path traversal, hide a file from Spark or are unsafe in file names.

    This includes all non-ASCII characters, since a JVM can list such names only under a Unicode locale.
    """
    encoded = re.sub(
        "^[._]", lambda match: f"%{ord(match[0]):02X}", quote(name, safe=" ()")
    )
    chunk_ends = range(len(encoded), 0, -MAX_NAME_BYTES)
    return NAME_SEPARATOR.join(
        encoded[max(end - MAX_NAME_BYTES, 0) : end] for end in reversed(chunk_ends)
    )


def _publish(
    system: FileSystem,
    target_path: str,
    header_bytes: bytes,
    blocks: Iterable[dict],
    count_cols: Sequence[str],
) -> dict[str, int]:
    parent_dir = posixpath.dirname(target_path)
    system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    counts = dict.fromkeys(count_cols, 0)
    with system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(header_bytes)
        for block in blocks:
            if stream.tell() == 0 and block["text"].startswith(BOM_UTF8):
                # Readers strip one leading byte order mark, so write an extra one to preserve the line's own.
                stream.write(BOM_UTF8)
            stream.write(block["text"])
            for name in count_cols:
                counts[name] += block[name]
    system.move(temp_path, target_path)
    return counts
