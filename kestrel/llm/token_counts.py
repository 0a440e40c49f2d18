"""Document lengths from flat token files that have no index.

A token file is a plain sequence of token numbers in which an end-of-document number closes
each document. It is read in blocks that know nothing of documents. Each block reports where
it holds the separator; a running maximum and a running count over the blocks of a file then
tell every block where the document that it begins in started, and how many came before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.staging import staged

BLOCK_TOKENS = 4 << 20


def _scanner(separator: int, width: int, block_tokens: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, size, block in zip(*(batch.column(c).to_pylist() for c in ("file", "bytes", "block"))):
                files, path = pafs.FileSystem.from_uri(name)
                start = block * block_tokens
                with files.open_input_file(path) as source:
                    raw = source.read_at(min(block_tokens * width, size - start * width), start * width)
                tokens = np.frombuffer(raw, dtype=f"<u{width}")
                ends = np.flatnonzero(tokens == separator) + start
                last = start + len(tokens)
                if last * width == size and len(tokens) and tokens[-1] != separator:
                    ends = np.append(ends, last)  # the file stops inside a document
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name]), pa.array([block], pa.int64()),
                     pa.array([bool(last * width == size and len(tokens) and tokens[-1] != separator)]),
                     pa.array([ends.tolist()], pa.list_(pa.int64()))], names=["file", "block", "open", "ends"])
    return scan


def token_counts(spark: SparkSession, folder: str, separator: int, width: int = 2,
                 block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row for each document in the ``*.bin`` files below ``folder``.

    Tokens are unsigned little-endian numbers of ``width`` bytes. Returns ``file``,
    ``ordinal`` (place of the document in its file, from 0), ``start`` (place of its first
    token in the file), ``n_tokens`` (without the separator) and ``closed``.

    Two separators in a row enclose an empty document. Tokens after the last separator are
    a document that is not ``closed``. Empty files hold none. A file whose size is not a
    multiple of ``width`` is damaged and raises an error.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.bin").option("recursiveFileLookup", "true")
             .load(folder).select(F.col("path").alias("file"), F.col("length").alias("bytes")).where("bytes > 0"))
    whole = F.when(F.col("bytes") % width == 0, F.ceil(F.col("bytes") / (width * block_tokens))).otherwise(
        F.raise_error(F.concat(F.lit("not a whole number of tokens: "), "file")).cast("long"))
    blocks = files.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), whole - 1)))
    found = staged(blocks.repartition("file", "block").mapInArrow(
        _scanner(separator, width, block_tokens), "file string, block long, open boolean, ends array<long>"), "separators")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # The scan over a file's blocks passes two numbers for each, not the separators themselves.
    carried = found.select("file", "block", F.array_max("ends").alias("last"), F.size("ends").alias("n")).select(
        "file", "block", F.coalesce(F.max("last").over(before) + 1, F.lit(0)).alias("begins"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    stitched = found.join(carried, ["file", "block"])
    documents = stitched.select("file", "begins", "earlier", "open", "ends", F.posexplode("ends").alias("i", "end"))
    start = F.when(F.col("i") == 0, F.col("begins")).otherwise(F.get("ends", F.col("i") - 1) + 1)
    return documents.select(
        "file", (F.col("earlier") + F.col("i")).alias("ordinal"), start.alias("start"),
        (F.col("end") - start).alias("n_tokens"),
        (~F.col("open") | (F.col("i") < F.size("ends") - 1)).alias("closed"))
