"""All files below a folder as numbered lines ``(file_name, line_no, line)``.

Every file counts, at any depth and whatever its name: Spark's own readers leave out names that
start with ``_`` or ``.`` and unpack those that end in ``.gz``. Only a line feed ends a line, so
carriage returns, byte-order marks and blanks stay for the parser to judge.

Large files are cut into chunks that are read in parallel. A first pass counts the lines that
start in each chunk; with the sums of the chunks before, the second one numbers them.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.session import ship_package

CHUNK = 64 << 20   # bytes that one task reads at a time
BATCH = 8 << 20    # bytes of lines that a task hands on at once
LINES = "file_name string, line_no int, line string"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a local path or a URI, and the folder's path on it."""
    local = path[5:] if path.startswith("file:/") and not path.startswith("file://") else path
    system, base = fs.FileSystem.from_uri(local)
    return system, base.rstrip("/")


def line_starts(file, start: int, end: int) -> int:
    """How many lines start at the bytes from ``start`` to before ``end``."""
    count = int(start == 0)
    at = max(start - 1, 0)
    file.seek(at)
    while at < end - 1:
        block = file.read(min(1 << 20, end - 1 - at))
        count += block.count(b"\n")
        at += len(block)
    return count


def lines_from(file, start: int, end: int) -> Iterator[bytes]:
    """The lines that start at the bytes from ``start`` to before ``end``, each read to its own end."""
    at = max(start - 1, 0)
    file.seek(at)
    if start:
        at += len(file.readline())  # the end of a line that an earlier chunk holds
    while at < end:
        line = file.readline()
        at += len(line)
        yield line.removesuffix(b"\n")


def read_lines(spark: SparkSession, folder: str, chunk: int = CHUNK) -> DataFrame:
    """One row for each line of each file below ``folder``, numbered from 1 in its file. Names are
    relative to the folder; bytes that are not UTF-8 become the replacement character."""
    ship_package(spark)
    system, base = open_folder(folder)
    files = [(f.path[len(base) + 1:], f.size) for f in system.get_file_info(fs.FileSelector(base, recursive=True))
             if f.type == fs.FileType.File and f.size]
    tasks = sum(size for _, size in files) // chunk + spark.sparkContext.defaultParallelism
    chunks = spark.createDataFrame(files, "file_name string, size long").select(
        "file_name", "size", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(chunk))).alias("start"))

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        source, root = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with source.open_input_file(f"{root}/{row['file_name']}") as raw:
                    yield row, io.BufferedReader(raw, 1 << 20), min(row["start"] + chunk, row["size"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, file, end in spans(batches):
            yield pa.RecordBatch.from_pylist([row | {"n": line_starts(file, row["start"], end)}])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(name: str, first: int, texts: list[str]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([name] * len(texts)), pa.array(range(first, first + len(texts)), pa.int32()),
                                               pa.array(texts, pa.string())], names=["file_name", "line_no", "line"])

        for row, file, end in spans(batches):
            first, texts, held = row["before"] + 1, [], 0
            for line in lines_from(file, row["start"], end):
                texts.append(line.decode("utf-8", "replace"))
                held += len(line) + 50
                if held > BATCH:
                    yield packed(row["file_name"], first, texts)
                    first, texts, held = first + len(texts), [], 0
            if texts:
                yield packed(row["file_name"], first, texts)

    # A row here is a chunk; a fixed number of partitions keeps Spark from merging such small rows into one task.
    counted = chunks.repartition(tasks, "file_name", "start").mapInArrow(count, "file_name string, size long, start long, n long")
    earlier = Window.partitionBy("file_name").orderBy("start")
    numbered = counted.select("file_name", "size", "start", (F.sum("n").over(earlier) - F.col("n")).alias("before"))
    return numbered.repartition(tasks, "file_name", "start").mapInArrow(read, LINES)
