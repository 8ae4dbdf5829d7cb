"""File and folder helpers for any Hadoop-compatible file system available to the session."""

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `location`."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return `location` as a fully qualified URI."""
    fs, path = resolve(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    fs, path = resolve(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is a file."""
    fs, path = resolve(spark, location)
    return fs.isFile(path)


def list_folder(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, path = resolve(spark, location)
    return (
        sorted(entry.getPath().getName() for entry in fs.listStatus(path))
        if fs.exists(path)
        else []
    )


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder if it does not exist."""
    fs, path = resolve(spark, location)
    fs.mkdirs(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file."""
    fs, path = resolve(spark, location)
    fs.createNewFile(path)


def write_new_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, path = resolve(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
