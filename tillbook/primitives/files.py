"""File utilities for any Hadoop-compatible file system (HDFS, object store or local)."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tillbook.errors import TillbookError

# Markers, staging folders and checksums that Spark leaves after a completed or interrupted write.
WRITE_ARTIFACT_PATTERNS = ("_SUCCESS", "_temporary", ".spark-staging-*", ".*.crc")


class FileSystemClient:
    """File operations that DataFrame readers and writers lack, such as listing, renaming and small-file I/O."""

    def __init__(self, spark: SparkSession):
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._gateway = spark.sparkContext._gateway

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def uri(self, path: str) -> str:
        """Return the `qualified` path as a percent-encoded URI, as required by non-Spark readers."""
        return self._path(self.qualified(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def glob(self, pattern: str) -> list[str]:
        """Return the matching paths, sorted by name."""
        fs, hadoop_path = self._locate(pattern)
        return sorted(
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        )

    def any_match(self, pattern: str) -> bool:
        fs, hadoop_path = self._locate(pattern)
        return bool(fs.globStatus(hadoop_path))

    def require_replaceable(self, folder: str, output_pattern: str) -> None:
        """Raise if the folder contains anything but write artifacts and previous output matching `output_pattern`.

        Spark empties a folder when overwriting it, so a wrong path would otherwise delete unrelated files.
        """
        fs, hadoop_path = self._locate(folder)
        if fs.exists(hadoop_path):
            glob_filter = self._hadoop.GlobFilter(
                "{" + ",".join([output_pattern, *WRITE_ARTIFACT_PATTERNS]) + "}"
            )
            if len(fs.listStatus(hadoop_path, glob_filter)) < len(
                fs.listStatus(hadoop_path)
            ):
                raise TillbookError(
                    f"{folder} holds more than an earlier result; give the job another folder"
                )

    def remove_own(self, path: str) -> None:
        """Recursively delete a file or folder. Use only on paths that the caller created in this run."""
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")

    def write_text(self, path: str, text: str, *, replace: bool = False) -> None:
        self.write_bytes(path, text.encode("utf-8"), replace=replace)

    def write_bytes(self, path: str, content: bytes, *, replace: bool = False) -> None:
        """Write a small file atomically by staging it and renaming it into place."""
        with self.temporary_folder(parent_path(path)) as staging_dir:
            fs, hadoop_path = self._locate(f"{staging_dir}/content")
            with closing(fs.create(hadoop_path)) as stream:
                stream.write(content)
            self.rename(f"{staging_dir}/content", path, replace=replace)

    def rename(self, source: str, target: str, *, replace: bool = False) -> None:
        """Move a file or folder. Raise if the target exists, unless `replace` is set to overwrite that file."""
        fs, target_path = self._locate(target)
        if not fs.exists(target_path):
            if not fs.rename(self._path(source), target_path):
                raise OSError(f"could not move {source} to {target}")
        elif replace:
            self._replace(fs, self._path(source), target_path)
        else:
            raise FileExistsError(f"{target} already exists")

    def _replace(self, fs, source, target) -> None:
        """Overwrite a file with an atomic rename, falling back to a copy if the file system lacks support."""
        try:
            context = self._hadoop.FileContext.getFileContext(fs.getUri(), self._conf)
        except Py4JJavaError:
            self._hadoop.FileUtil.copy(fs, source, fs, target, False, True, self._conf)
            return
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context.rename(source, target, options)

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a new folder under `parent` that is hidden from Spark's readers and deleted on exit."""
        path = f"{parent}/_pending-{uuid.uuid4().hex}"
        self.make_folder(path)
        try:
            yield path
        finally:
            self.remove_own(path)

    def session_folder(self, parent: str) -> str:
        """Create a folder under `parent` that is deleted when the application ends."""
        path = f"{parent}/tillbook-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return path


def parent_path(path: str) -> str:
    return posixpath.dirname(path) or "."
