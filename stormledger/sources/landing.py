"""Access to the landing directory, where feeds stage their yearly CSV files.

A feed must finish writing a file before renaming it to its final name.
"""

import hashlib
import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.sql import matches
from stormledger.operators.columns import derive_columns
from stormledger.sources.csv_records import parse_by_header, parse_records
from stormledger.sources.files import Folder
from stormledger.sources.layout import DEFAULT_LAYOUT, FileLayout
from stormledger.sources.record_texts import (
    split_contents_into_records,
    read_records_in_blocks,
)
from stormledger.workspace import materialize, new_scratch_path

# Files above this size are read in parallel blocks. Both read paths produce the same records.
SPLIT_BYTES = 32 * 2**20

_FILES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 8 * 2**20
_BYTES_PER_TASK = 128 * 2**20


class LandingFolder:
    """Read-only access to the top-level files in a landing directory.

    ``landed_at`` (``file_name``, ``modified_at``) overrides the modification times when the
    directory was restored to a file system that cannot set them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: FileLayout = DEFAULT_LAYOUT,
        split_bytes: int = SPLIT_BYTES,
        landed_at: DataFrame | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.layout = layout
        self.split_bytes = split_bytes
        self._landed_at = landed_at

    def listing(self) -> DataFrame:
        """Return a snapshot of each file's name, size and UTC modification time.

        A single task streams the listing into a table. Spark's built-in file sources would
        collect it on the driver and skip empty and hidden files.
        """
        file_system, root = self.folder.for_tasks()
        if not self.folder.exists("."):
            raise FileNotFoundError(f"there is no folder {self.folder.uri}")

        def list_entries(_: Iterator[pa.RecordBatch]) -> Iterable[arrow_fs.FileInfo]:
            if isinstance(file_system, arrow_fs.LocalFileSystem):
                return (
                    file_system.get_file_info(entry.path) for entry in os.scandir(root)
                )
            return file_system.get_file_info(arrow_fs.FileSelector(root))

        return materialize(
            self._describe(self.spark.range(1, numPartitions=1), list_entries)
        )

    def look_up(self, file_names_df: DataFrame) -> DataFrame:
        """List only the files matching the given ``file_name`` values."""
        file_system, root = self.folder.for_tasks()

        def list_entries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterable[arrow_fs.FileInfo]:
            for batch in batches:
                paths = [f"{root}/{name}" for name in batch["file_name"].to_pylist()]
                yield from file_system.get_file_info(paths)

        return self._describe(file_names_df, list_entries)

    def inventory(self) -> DataFrame:
        """Return each file's size, modification time and MD5, hashing in constant memory."""
        md5_udf = self._per_file(
            lambda stream: hashlib.file_digest(stream, "md5").hexdigest()
        )
        files_df = self.listing()
        num_tasks = self._task_count(files_df.agg(F.sum("file_size_bytes")).first()[0])
        # Assign files round-robin in size order to balance bytes across tasks.
        partition_id = (F.monotonically_increasing_id() % num_tasks).cast("int")
        assigned_df = files_df.sortWithinPartitions(
            "file_size_bytes", "file_name"
        ).withColumn("turn", partition_id)
        return assigned_df.repartitionById(num_tasks, "turn").select(
            F.col("file_name").alias("stage_path"),
            "file_size_bytes",
            F.round(F.col("file_size_bytes") / 2**20, 2).alias("file_size_mb"),
            md5_udf("file_name").alias("md5"),
            F.col("file_modified_at").alias("last_modified"),
        )

    def screen(self, files_df: DataFrame) -> DataFrame:
        """Validate listed files, adding their parsed file name components and a ``status``.

        The status is ``bad_name``, ``bad_header`` or ``loaded``. Only header lines are read.
        """
        name_pattern = self.layout.name_pattern
        feed, year, stamp = (
            rf"nullif(regexp_extract(file_name, r'\A{name_pattern}\z', {group}), '')"
            for group in (1, 2, 3)
        )
        status = (
            f"CASE WHEN NOT {matches('file_name', name_pattern)} THEN 'bad_name' "
            f"WHEN header = '{self.layout.header}' THEN 'loaded' ELSE 'bad_header' END"
        )
        column_exprs = {
            "source_year": f"int({year})",
            "feed": feed,
            "stamp": stamp,
            "status": status,
        }
        return derive_columns(self._with_first_line(files_df), column_exprs).drop(
            "header"
        )

    def records(self, files_df: DataFrame) -> DataFrame:
        """Parse records from the listed files, whose headers must match the layout."""
        return parse_records(
            self.record_texts(files_df).filter("NOT is_header"), self.layout.columns
        )

    def record_texts(self, files_df: DataFrame) -> DataFrame:
        """Read unparsed records from the listed files; see ``sources.record_texts`` for the schema.

        No other files are opened. The job fails if a listed file is missing or has changed size.
        """
        files_df = files_df.select("file_name", "file_size_bytes")
        file_size = F.col("file_size_bytes")
        is_small = file_size <= self.split_bytes
        small_file_bytes, large_file_count = files_df.agg(
            F.sum(F.when(is_small, file_size)), F.count_if(~is_small)
        ).first()
        small_files_df = files_df.filter(is_small).repartition(
            self._task_count(small_file_bytes)
        )
        records_df = split_contents_into_records(self._contents(small_files_df))
        if not large_file_count:
            return records_df
        sizes = dict(files_df.filter(~is_small).collect())
        return records_df.unionByName(
            read_records_in_blocks(files_df.sparkSession, self.folder.uri, sizes)
        )

    def read_by_header(self) -> DataFrame:
        """Read every ``.csv`` file into string columns named by its own header.

        Intended for exploring files with different schemas; columns are matched by name. A record
        that does not match its header has its raw text in ``bad_record``.
        """
        records_df = self.record_texts(
            self.listing().filter("endswith(lower(file_name), '.csv')")
        )
        headers_df = materialize(
            records_df.filter("is_header").selectExpr("source_file", "text AS header")
        )
        return parse_by_header(records_df.filter("NOT is_header"), headers_df)

    def _task_count(self, total_bytes: int | None) -> int:
        """Return the number of tasks to use for reading ``total_bytes``."""
        tasks_by_size = math.ceil((total_bytes or 0) / _BYTES_PER_TASK)
        return max(tasks_by_size, self.spark.sparkContext.defaultParallelism)

    def _contents(self, files_df: DataFrame) -> DataFrame:
        """Read the listed files as ``source_file`` and ``content``. Each must fit in one row."""
        file_system, root = self.folder.for_tasks()

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows, batch_bytes = [], 0
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with file_system.open_input_file(
                    f"{root}/{entry['file_name']}"
                ) as file:
                    if file.size() != entry["file_size_bytes"]:
                        raise OSError(
                            f"{entry['file_name']} changed while it was being loaded"
                        )
                    rows.append(
                        {"source_file": entry["file_name"], "content": file.read()}
                    )
                batch_bytes += entry["file_size_bytes"]
                if batch_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, batch_bytes = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

        return files_df.mapInArrow(read_files, "source_file string, content binary")

    def _describe(self, source_df: DataFrame, list_entries: Callable) -> DataFrame:
        """Build a file listing by running ``list_entries`` on each partition of ``source_df``."""

        def read_metadata(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for file_infos in batched(
                (f for f in list_entries(batches) if f.is_file), _FILES_PER_BATCH
            ):
                yield pa.record_batch(
                    {
                        "file_name": [f.base_name for f in file_infos],
                        "file_size_bytes": [f.size for f in file_infos],
                        "file_modified_at": pa.array(
                            [f.mtime_ns // 1000 for f in file_infos], pa.timestamp("us")
                        ),
                    }
                )

        files_df = source_df.mapInArrow(
            read_metadata,
            "file_name string, file_size_bytes bigint, file_modified_at timestamp_ntz",
        )
        if self._landed_at is None:
            return files_df
        restored_df = files_df.join(self._landed_at, "file_name", "left")
        mtime_override = {"file_modified_at": "coalesce(modified_at, file_modified_at)"}
        return derive_columns(restored_df, mtime_override).drop("modified_at")

    def _with_first_line(self, files_df: DataFrame) -> DataFrame:
        """Add a ``header`` column with just enough of the first line to validate it."""
        max_header_bytes = len(self.layout.header + "\r\n")

        def read_first_line(stream: pa.NativeFile) -> str:
            line, line_feed, _ = stream.read(max_header_bytes).partition(b"\n")
            return (line.removesuffix(b"\r") if line_feed else line).decode(
                errors="replace"
            )

        # Only open files with matching names: an in-progress file may be renamed at any time.
        valid_name = F.expr(
            f"IF({matches('file_name', self.layout.name_pattern)}, file_name, NULL)"
        )
        return files_df.withColumn(
            "header", self._per_file(read_first_line)(valid_name)
        )

    def _per_file(self, read_fn: Callable[[pa.NativeFile], str]) -> Callable:
        """Build a UDF that opens a file by name and applies ``read_fn`` to its stream."""
        file_system, root = self.folder.for_tasks()

        def read_file(name: str) -> str:
            with file_system.open_input_stream(
                f"{root}/{name}", compression=None
            ) as stream:
                return read_fn(stream)

        def read_files(names: pa.Array) -> pa.Array:
            return pa.array(
                [name and read_file(name) for name in names.to_pylist()], pa.string()
            )

        return F.arrow_udf(read_files, "string").asNondeterministic()


def restore_landing_folder(
    archive_df: DataFrame, path: str | None = None
) -> LandingFolder:
    """Restore archived files (``file_name``, ``modified_at``, ``content``) to a landing directory.

    Each file is written to a temporary path and then moved into place, so task retries and
    concurrent loaders never see a partial file. Existing files are left unchanged.
    """
    spark = archive_df.sparkSession
    folder = Folder(spark, path or new_scratch_path(spark, "landing"))
    file_system, root = folder.for_tasks()
    temp_dir = f"{root}/_drafts-{uuid.uuid4().hex}"
    file_system.create_dir(temp_dir)
    preserves_mtime = isinstance(
        file_system, arrow_fs.LocalFileSystem
    ) and _supports_precise_mtime(temp_dir)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, mtime_us, content in zip(*batch.columns):
                temp_path = f"{temp_dir}/{uuid.uuid4().hex}"
                final_path = f"{root}/{name.as_py()}"
                if file_system.get_file_info(final_path).is_file:
                    continue
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                if preserves_mtime:
                    os.utime(temp_path, ns=(mtime_us.value * 1000,) * 2)
                file_system.move(temp_path, final_path)
            yield batch.select(["file_name"])

    validated_name_expr = (
        "IF(contains(file_name, '/') OR file_name IN ('', '.', '..'), "
        "raise_error('not a plain file name: ' || file_name), file_name) AS file_name"
    )
    written_df = archive_df.selectExpr(
        validated_name_expr, "modified_at", "content"
    ).mapInArrow(write_files, "file_name string")
    written_df.write.format("noop").mode("append").save()
    landed_at = (
        None if preserves_mtime else archive_df.select("file_name", "modified_at")
    )
    return LandingFolder(spark, folder.uri, landed_at=landed_at)


def _supports_precise_mtime(path: str) -> bool:
    """Check whether a mount preserves modification times to the microsecond, as not all do."""
    probe_mtime_ns = 1_000_000_000_123_456_000
    try:
        os.utime(path, ns=(probe_mtime_ns, probe_mtime_ns))
    except OSError:
        return False
    return os.stat(path).st_mtime_ns == probe_mtime_ns
