"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from py4j.java_gateway import JavaObject, get_java_class
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

SCHEME_AND_HOST_PATTERN = "^[^:]+:(//[^/]*)?"

_STATUS_GETTERS = ("isDirectory", "getPath", "getLen", "getModificationTime")


class FileInfo(NamedTuple):
    """A file's absolute path, size in bytes and modification time in milliseconds."""

    path: str
    size: int
    modified: int


def strip_scheme_and_host(path: str) -> str:
    """Strip the scheme and host, which have several equivalent forms, from an absolute path."""
    return re.sub(SCHEME_AND_HOST_PATTERN, "", path)


def scanned_path(uri: str) -> str:
    """Convert a file URI from scan metadata to a decoded path without scheme or host."""
    return unquote(strip_scheme_and_host(uri))


def get_compression_suffixes(spark: SparkSession) -> tuple[str, ...]:
    """Return the lowercase file extensions that Spark's text reader decompresses."""
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    class_names = [
        codec.getName()
        for codec in codec_factory.getCodecClasses(hadoop_conf).toArray()
    ]
    codecs = map(codec_factory(hadoop_conf).getCodecByClassName, class_names)
    return (
        ".gzip",
        ".zstd",
        *(codec.getDefaultExtension().lower() for codec in codecs),
    )


def load_files(reader: DataFrameReader, paths: Sequence[str]) -> DataFrame:
    """Load files like ``reader.load(paths)``, but without a JVM call for every path."""
    return DataFrame(
        reader._jreader.load(_to_java_array(reader._spark, paths)), reader._spark
    )


def _to_java_array(spark: SparkSession, paths: Sequence[str]) -> JavaObject:
    return spark._jvm.org.apache.commons.lang3.StringUtils.split("\0".join(paths), "\0")


class Location:
    """A file or directory, addressed with the same path syntax as Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list for a missing directory."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def files(self) -> list[FileInfo]:
        """Recursively list all files at this location, including those Spark's readers skip.

        Each directory level is listed and fetched in bulk, since one JVM call per file would take
        far longer than the listing itself.
        """
        apache = self._spark._jvm.org.apache
        string_utils = apache.commons.lang3.StringUtils
        iter_utils = apache.commons.collections4.IteratorUtils
        to_paths = apache.hadoop.util.StringUtils.stringToPath
        getters = self._status_getters()

        def fetch_values(statuses: JavaObject, getter: JavaObject) -> list[str]:
            joined = string_utils.join(
                iter_utils.transformedIterator(
                    iter_utils.arrayIterator(statuses), getter
                ),
                "\0",
            )
            return joined.split("\0") if joined else []

        file_infos, pending_dirs = [], [self.path]
        while pending_dirs:
            statuses = self._fs.listStatus(
                to_paths(_to_java_array(self._spark, pending_dirs))
            )
            pending_dirs = []
            for is_dir, path, size, modified in zip(
                *(fetch_values(statuses, g) for g in getters)
            ):
                if is_dir == "true":
                    pending_dirs.append(path)
                else:
                    file_infos.append(FileInfo(path, int(size), int(modified)))
        return file_infos

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob, without fetching the others."""
        matches = self._fs.globStatus(self._path.suffix(f"/{pattern}"))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically so that readers never see a partial write."""
        temp_file = Location(
            self._spark, f"{self._path.getParent().toString()}/.{uuid4().hex}"
        )
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename to ``target``, failing if it already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    @contextmanager
    def temporary_child(self) -> Iterator["Location"]:
        """Create a uniquely named subdirectory and delete it on exit."""
        temp_dir = self / f"scratch-{uuid4().hex}"
        temp_dir.make_folder()
        try:
            yield temp_dir
        finally:
            self._fs.delete(temp_dir._path, True)

    def _status_getters(self) -> list[JavaObject]:
        """Wrap Hadoop's ``FileStatus`` getters as transformers that the JVM can map over a list."""
        invoke = self._spark._jvm.java.lang.invoke
        apache = self._spark._jvm.org.apache
        status_class = get_java_class(apache.hadoop.fs.FileStatus)
        transformer_class = get_java_class(apache.commons.collections4.Transformer)
        lookup = invoke.MethodHandles.publicLookup()
        proxies = invoke.MethodHandleProxies
        handles = (
            lookup.unreflect(status_class.getMethod(name, None))
            for name in _STATUS_GETTERS
        )
        return [
            proxies.asInterfaceInstance(transformer_class, handle) for handle in handles
        ]
