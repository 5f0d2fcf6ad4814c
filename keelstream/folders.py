"""Write-once Parquet folders on any Hadoop file system or object store.

Each part of a folder is written to a unique path and then published by adding a small entry file
to ``_manifest``. Readers resolve paths through the manifest, so parts become visible atomically and
files left by a crashed writer are never read. Directories are never renamed.
"""

import os
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_MANIFEST = "_manifest"
_ENTRIES_READ_DIRECTLY = 64
# File systems that expose partially written files but support atomic renames.
_ATOMIC_RENAME_SCHEMES = {"hdfs", "viewfs", "webhdfs", "swebhdfs", "abfs", "abfss"}
# Skip the _SUCCESS file, since the manifest already marks a write as complete.
_NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class Folder:
    """A path to a folder or small file, with the file system operations that the sinks need."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The last segment of the path."""
        return self.path.rpartition("/")[2]

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._location)

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._location)

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every machine."""
        return self._files.makeQualified(self._location).toString()

    def scheme(self) -> str:
        """Return the file system scheme, such as 'file', 'hdfs' or 's3a'."""
        return self._files.getUri().getScheme()

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._files.getContentSummary(self._location).getLength()

    def names(self) -> list[str]:
        """List the entry names in sorted order, skipping hidden ones as Spark's readers do."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def numbers(self, column: str) -> list[int]:
        """List the partition values of the ``column=number`` subfolders, in ascending order."""
        prefix = f"{column}="
        names = [name for name in self.names() if name.startswith(prefix)]
        return sorted(int(name.removeprefix(prefix)) for name in names)

    def read_bytes(self) -> bytes:
        """Read the contents of the small file at this path."""
        stream = self._files.open(self._location)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write a small file to this path, which must not already exist."""
        builder = self._files.createFile(self._location).overwrite(False).recursive()
        stream = builder.opt("fs.option.create.conditional.overwrite", "true").build()
        try:
            stream.write(content)
        finally:
            stream.close()

    def claim(self, content: bytes) -> bool:
        """Atomically create a small file at this path. Return False if one already exists."""
        scheme = self.scheme()
        if scheme == "file":
            return _link_if_absent(
                Path(self._files.pathToFile(self._location).getPath()), content
            )
        if scheme in _ATOMIC_RENAME_SCHEMES:
            temp_file = Folder(
                self.spark, f"{self.path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
            )
            temp_file.write_bytes(content)
            renamed = not self.exists() and self._files.rename(
                temp_file._location, self._location
            )
            self._files.delete(temp_file._location, False)
            if not (renamed or self.exists()):
                raise OSError(f"cannot rename {temp_file} to {self}")
            return renamed
        try:
            self.write_bytes(content)
        except Py4JJavaError:
            if not self.exists():
                raise
            # A retried request can conflict with its own first attempt.
            return self.read_bytes() == content
        return True

    def write(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``rows`` to this folder, which must not already exist, and read them back."""
        rows.write.partitionBy(*partition_by).parquet(self.path)
        return self._scan(rows.schema, [self])

    def read(self, schema: StructType, parts: Sequence[str] | None = None) -> DataFrame:
        """Read the given ``parts``, or all published parts by default.

        A folder without a manifest is read as plain Parquet, and a missing folder as an empty
        DataFrame. The result is a snapshot that excludes parts published later.
        """
        return self._scan(schema, self.published(parts))

    def _scan(self, schema: StructType, folders: Sequence["Folder"]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        quoted_columns = ["`" + name.replace("`", "``") + "`" for name in schema.names]
        return reader.parquet(*(folder.path for folder in folders)).select(
            *quoted_columns
        )

    def published(self, parts: Sequence[str] | None = None) -> list["Folder"]:
        """Return the data folders that :meth:`read` would scan."""
        manifest = self / _MANIFEST
        if parts is None:
            if not manifest.exists():
                return [self] if self.exists() else []
            if len(self._files.listStatus(manifest._location)) > _ENTRIES_READ_DIRECTLY:
                return [
                    self / path
                    for (path,) in self.spark.read.text(manifest.path).collect()
                ]
            parts = manifest.names()
        return [self / (manifest / part).read_bytes().decode() for part in parts]

    def has(self, part: str) -> bool:
        """Return whether ``part`` has been published."""
        return (self / _MANIFEST / part).exists()

    def draft(self, part: str) -> "Draft":
        """Return a new staging folder for ``part``, which readers ignore until it is published."""
        (self / _MANIFEST).create()
        return Draft(self / part)

    def publish(self, part: str, draft: "Draft") -> bool:
        """Commit ``draft`` to the manifest as ``part``. Return False if the part already exists."""
        return (self / _MANIFEST / part).claim(f"{part}/{draft.name}".encode())

    @contextmanager
    def adding(
        self,
        part: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> Iterator["Draft"]:
        """Stage ``rows`` on entry and publish them as ``part`` if the block exits without an error.

        An existing part is left unchanged. The rows are computed either way, because a replayed
        stateful micro-batch must run in full to bring its state up to date.
        """
        draft = self.draft(part)
        with draft.discarded_on_error():
            draft.store(rows, partition_by, options)
            yield draft
        if not self.publish(part, draft):
            draft.discard()

    def add_once(
        self,
        part: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> bool:
        """Idempotently publish ``rows`` as ``part``. Return False if the part already exists."""
        with self.adding(part, rows, partition_by, options) as draft:
            pass
        return not draft.discarded

    def keep(self, part: str, rows: DataFrame) -> DataFrame:
        """Read ``part``, first materializing it from ``rows`` if it does not exist."""
        if not self.has(part):
            self.add_once(part, rows)
        return self.read(rows.schema, [part])


class Draft(Folder):
    """A uniquely named staging subfolder. No other kind of folder is ever deleted."""

    def __init__(self, parent: Folder):
        super().__init__(parent.spark, f"{parent}/write_id=w{uuid.uuid4().hex[:20]}")
        self.discarded = False

    def store(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Write ``rows`` to the staging folder as Parquet."""
        writer = rows.write.options(**_NO_SUCCESS_MARKER, **(options or {}))
        writer.partitionBy(*partition_by).parquet(self.path)

    def discard(self) -> None:
        """Delete the staged files. The draft must not have been published."""
        self._files.delete(self._location, True)
        self.discarded = True

    @contextmanager
    def discarded_on_error(self) -> Iterator[None]:
        """Discard the draft if the block raises an exception."""
        try:
            yield
        except BaseException:
            self.discard()
            raise


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows to be empty."""
    return spark.sql("SELECT 1 WHERE false").to(schema)


def _link_if_absent(target: Path, content: bytes) -> bool:
    """Atomically create ``target`` on a mounted file system. Return False if it already exists.

    Uses a hard link, which fails on an existing target, whereas a rename would overwrite it.
    """
    target.parent.mkdir(parents=True, exist_ok=True)
    temp_path = target.with_name(f"_{uuid.uuid4().hex}")
    try:
        with temp_path.open("xb") as file:
            file.write(content)
            file.flush()
            os.fsync(file.fileno())
        os.link(temp_path, target)
    except FileExistsError:
        return False
    finally:
        temp_path.unlink(missing_ok=True)
    return True
