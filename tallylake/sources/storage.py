"""File and directory operations on any Hadoop-compatible file system (local, HDFS, object stores)."""

from pyspark.sql import SparkSession


def join_path(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _open(spark, location)
    return file_system.exists(path)


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, with the scheme and host that Spark resolves it to."""
    file_system, path = _open(spark, location)
    return file_system.makeQualified(path).toUri().toString()


def size(spark: SparkSession, location: str) -> int:
    file_system, path = _open(spark, location)
    return file_system.getFileStatus(path).getLen()


def make_dir(spark: SparkSession, folder: str) -> None:
    file_system, path = _open(spark, folder)
    file_system.mkdirs(path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    file_system, path = _open(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def find_first_file_name(spark: SparkSession, location: str) -> str:
    """Return the name of the first data file found at or under a path or glob, without listing every file."""
    file_system, pattern = _open(spark, location)
    for match in file_system.globStatus(pattern) or []:
        files = file_system.listFiles(match.getPath(), True)
        while files.hasNext():
            name = files.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return name
    raise FileNotFoundError(f"there are no data files at {location}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory. Fails if the target already exists."""
    file_system, source_path = _open(spark, source)
    _, target_path = _open(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, location: str) -> str:
    return read_bytes(spark, location).decode()


def read_bytes(spark: SparkSession, location: str) -> bytes:
    file_system, path = _open(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    write_bytes(spark, location, text.encode())


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small new file. Never overwrites an existing file."""
    file_system, path = _open(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def _open(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
