"""Document lengths from flat token files without an index.

A file holds nothing but fixed-width little-endian token ids; each document
ends with a separator id, and a document may run on into the next file.
Files of any size are read in ranges.  Spark's text reader makes the ranges: it
cuts a file wherever some byte occurs that is not in the separator, so no
separator is cut.  The blocks of bytes are searched for separators on their
own.  Where a block begins among all tokens, which of its finds stand on whole
ids, where its first document began and how many came before it then follow from
sums over the blocks before.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.llm.batches import raw_text
from ratelens.session import checkpoint_root

_KEYS = ["path", "begin", "part"]
_SCHEMA = "path string, begin long, part int, file_size long, size long, ends array<int>"


def _find_separators(data: np.ndarray, separator: int, width: int) -> np.ndarray:
    """Where the separator's bytes begin, at any offset; ids need not start at the first byte."""
    found = []
    for shift in range(width):
        whole = (len(data) - shift) // width * width
        if whole > 0:
            found.append(np.flatnonzero(data[shift : shift + whole].view(f"<u{width}") == separator) * width + shift)
    return np.sort(np.concatenate(found)).astype(np.int32) if found else np.zeros(0, np.int32)


def document_lengths(spark: SparkSession, path: str, separator: int, width: int = 2) -> DataFrame:
    """One row per document in the files below ``path``, taken in order of their names.

    ``document`` counts from 0, ``start`` is its first token's place among all
    tokens, separators included, and ``n_tokens`` its length without the
    separator.  Tokens behind the last separator form a last document.  Two
    separators in a row enclose an empty document.  A file must hold whole ids,
    else the job fails.
    """
    end = separator.to_bytes(width, "little")
    cut = next(byte for byte in range(10, 128) if byte not in end)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, batch in enumerate(batches):
            data, bounds = raw_text(batch["line"])
            begin = np.asarray(batch["begin"])
            names = batch["path"].dictionary_encode().indices.to_numpy()
            data = np.insert(data, bounds[1:], cut)  # the reader takes the byte off
            bounds = bounds + np.arange(len(bounds))
            firsts = np.flatnonzero(np.insert((np.diff(begin) != 0) | (np.diff(names) != 0), 0, True)[: len(batch)])
            for first, last in zip(firsts.tolist(), [*firsts[1:].tolist(), len(batch)], strict=True):
                block = data[bounds[first] : bounds[last]]
                ends = pa.array([_find_separators(block, separator, width)], pa.list_(pa.int32()))
                own = batch.slice(first, 1)
                yield pa.RecordBatch.from_arrays(
                    [own["path"], own["begin"], pa.array([part], pa.int32()), own["file_size"], pa.array([len(block)]), ends],
                    ["path", "begin", "part", "file_size", "size", "ends"],
                )

    checkpoint_root(spark)
    lines = spark.read.option("lineSep", chr(cut)).text(path).select(
        F.col("value").cast("binary").alias("line"), F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("begin"), F.col("_metadata.file_size").alias("file_size"),
    )
    blocks = lines.mapInArrow(scan, _SCHEMA).checkpoint()  # a number per document and little more
    return _stitch(blocks, width)


def _stitch(blocks: DataFrame, width: int) -> DataFrame:
    """Place the separators of every block among all tokens; one small row per block meets in the windows."""
    before = Window.orderBy(*_KEYS).rowsBetween(Window.unboundedPreceding, -1)
    in_file = Window.partitionBy("path").orderBy("begin", "part").rowsBetween(Window.unboundedPreceding, -1)

    def so_far(total: Column, window: Window) -> Column:
        return F.coalesce(total.over(window), F.lit(0))

    # The last line of a file may have had no cutting byte behind it.
    size = F.least("size", F.col("file_size") - so_far(F.sum("size"), in_file))
    whole = F.when(F.col("file_size") % width != 0, F.raise_error(F.concat(F.lit("No whole ids: "), "path"))).otherwise(size)
    offsets = blocks.select(*_KEYS, whole.cast("long").alias("size")).select("*", so_far(F.sum("size"), before).alias("offset"))
    aligned = F.filter("ends", lambda end: (F.col("offset") + end) % width == 0)
    places = F.transform(aligned, lambda end: (F.col("offset") + end) / width).cast("array<long>")
    placed = blocks.drop("size").join(offsets, _KEYS).select(*_KEYS, "size", places.alias("ends"))

    sums = placed.select(*_KEYS, "size", F.size("ends").alias("n"), (F.try_element_at("ends", F.lit(-1)) + 1).alias("next"))
    carried = sums.select(*_KEYS, so_far(F.sum("n"), before).alias("document"), so_far(F.max("next"), before).alias("start"))
    spans = F.transform("ends", lambda end, i: F.struct(F.when(i == 0, F.col("start")).otherwise(F.get("ends", i - 1) + 1).alias("first"), end.alias("end")))
    found = placed.join(carried, _KEYS).select("document", F.posexplode(spans).alias("place", "span"))
    rows = found.select((F.col("document") + F.col("place")).alias("document"), F.col("span.first").alias("start"), (F.col("span.end") - F.col("span.first")).alias("n_tokens"))
    # Tokens behind the last separator of all end where the files do.
    tail = sums.agg(F.sum("n").alias("document"), F.coalesce(F.max("next"), F.lit(0)).alias("start"), (F.sum("size") / width).cast("long").alias("total"))
    return rows.union(tail.where("start < total").select("document", "start", F.col("total") - F.col("start")))
