"""File utilities that use the same Hadoop file systems and credentials as Spark."""

from collections.abc import Iterable, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from gzip import BadGzipFile

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

# Parquet pages have their own checksums. On a mounted disk, Hadoop would add a checksum file for every
# data file, which nearly doubles the time to write many small files. Other file systems ignore these options.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

_GZIP_SIGNATURE = b"\x1f\x8b"


@dataclass(frozen=True)
class FileInfo:
    """A file's path and size in bytes."""

    path: str
    size: int

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = _hadoop_class(spark, "fs.Path")(str(path))
    return hadoop_path.getFileSystem(_hadoop_conf(spark)), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, including its scheme."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is on a local or network disk rather than in HDFS or an object store."""
    fs, _ = resolve(spark, path)
    return fs.getUri().getScheme() == "file"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def find_existing_paths(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> list[str]:
    """Resolve `names` relative to `folder` and return the paths that exist."""
    fs, _ = resolve(spark, folder)
    path_class = _hadoop_class(spark, "fs.Path")
    return [path for name in names if fs.exists(path_class(path := f"{folder}/{name}"))]


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a file."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_files(spark: SparkSession, path: str) -> list[FileInfo]:
    """List the files directly in a folder, sorted by name. If `path` is a file, list only that file."""
    file_infos = [
        FileInfo(status.getPath().toString(), status.getLen())
        for status in _list_status(spark, path)
        if status.isFile()
    ]
    return sorted(file_infos, key=lambda file: file.path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    return sorted(status.getPath().getName() for status in _list_status(spark, folder))


def has_data(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains anything besides the hidden entries that Spark's readers skip."""
    return any(
        not status.getPath().getName().startswith(("_", "."))
        for status in _list_status(spark, folder)
    )


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read only the first line of a text file, inferring the compression codec from its extension."""
    fs, hadoop_path = resolve(spark, path)
    codec = _hadoop_class(spark, "io.compress.CompressionCodecFactory")(
        fs.getConf()
    ).getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        if (
            path.endswith(".gz")
            and stream.readNBytes(len(_GZIP_SIGNATURE)) != _GZIP_SIGNATURE
        ):
            raise BadGzipFile(path)
        if codec is not None:
            stream.seek(0)
            stream = codec.createInputStream(stream)
        line = _hadoop_class(spark, "io.Text")()
        _hadoop_class(spark, "util.LineReader")(stream).readLine(line)
        return line.toString()
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file as a string."""
    return read_bytes(spark, path).decode()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file in place. An interrupted write can leave it empty."""
    fs, hadoop_path = resolve(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(bytearray(content))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    write_bytes(spark, f"{path}.part", text.encode())
    publish(spark, f"{path}.part", path)


def publish(spark: SparkSession, source: str, target: str) -> None:
    """Atomically rename a completed file to its final path, so that readers never see a partial file.

    If `target` already exists, it must be a zero-byte placeholder file.
    """
    fs, source_path = resolve(spark, source)
    target_path = _hadoop_class(spark, "fs.Path")(target)
    if fs.exists(target_path):
        target_status = fs.getFileStatus(target_path)
        if not target_status.isFile() or target_status.getLen() > 0:
            raise FileExistsError(target)
        update(spark, {target: source})
    elif not (
        fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)
    ):
        raise OSError(f"could not rename {source} to {target}")


def update(spark: SparkSession, versions: Mapping[str, str]) -> None:
    """Replace existing files, atomically per file. `versions` maps each target path to its replacement's path."""
    if not versions:
        return
    first_target = next(iter(versions))
    path_class = _hadoop_class(spark, "fs.Path")
    (fs, _), mounted = resolve(spark, first_target), is_mounted(spark, first_target)
    if mounted:
        # On a mounted disk, only LocalFileSystem both overwrites on rename and removes the stale checksum file.
        local_fs = _hadoop_class(spark, "fs.LocalFileSystem")()
        local_fs.initialize(fs.getUri(), fs.getConf())
        fs = local_fs
    for target, source in versions.items():
        if not mounted:
            _rename_with_overwrite(spark, fs, path_class(source), path_class(target))
        elif not fs.rename(path_class(source), path_class(target)):
            raise OSError(f"could not rename {source} to {target}")


def supports_native_concat(spark: SparkSession, path: str) -> bool:
    """Return whether the file system can concatenate files natively, as HDFS does without copying data."""
    fs, hadoop_path = resolve(spark, path)
    return fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")


def concat_native(spark: SparkSession, parts: Sequence[str], whole: str) -> None:
    """Natively concatenate `parts` into the new file `whole`, which must be in the same folder."""
    # Some file systems append to the target and others overwrite it. An empty target gives the same result on both.
    write_bytes(spark, whole, b"")
    (fs, target), path_class = resolve(spark, whole), _hadoop_class(spark, "fs.Path")
    sources = spark.sparkContext._gateway.new_array(path_class, len(parts))
    for index, path in enumerate(parts):
        sources[index] = path_class(path)
    fs.concat(target, sources)


def _rename_with_overwrite(
    spark: SparkSession, system: JavaObject, source: JavaObject, target: JavaObject
) -> None:
    rename_enum = _hadoop_class(spark, "fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    _hadoop_class(spark, "fs.FileContext").getFileContext(
        system.getUri(), system.getConf()
    ).rename(source, target, options)


def _list_status(spark: SparkSession, path: str) -> list[JavaObject]:
    fs, hadoop_path = resolve(spark, path)
    return list(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []


def _hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")


def _hadoop_conf(spark: SparkSession) -> JavaObject:
    return spark._jsparkSession.sessionState().newHadoopConf()
