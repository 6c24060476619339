"""Token files: frequency-ranked ids in a variable number of bytes, with separate control bytes.

A token file set is a folder with two Parquet tables. ``ranks`` lists the token ids from
the most to the least frequent. ``tokens`` has one row per document, in ascending order of
id within its files and from each numbered file to the next: ``control`` holds two bits per token, the number of bytes of its rank
less one, and ``data`` the ranks' bytes, lowest first. Both are padded with the rank 0 to a
multiple of four tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tabkit.llm.encoding import row_encoder
from tabkit.session import new_output_path
from tabkit.sources.tables import write_result

#: Bytes of each of the four values that a control byte describes, by control byte.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1).astype(np.uint8)
#: Documents in a file part, about.
PART_DOCS = 20_000
#: Values that are packed or unpacked at a time; a longer document comes alone.
RUN_VALUES = 1 << 19


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Byte strings ``data[offsets[i]:offsets[i + 1]]``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(pa.binary())


def _parts(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of byte strings, and where each string begins."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, int)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data.view(kind), (offsets - offsets[0]) // np.dtype(kind).itemsize


def _runs(ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of whole documents with about ``RUN_VALUES`` values each."""
    first = 0
    while first < len(ends) - 1:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + RUN_VALUES, "right")) - 1)
        yield first, last
        first = last


def pack_values(values: np.ndarray, ends: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """(control bytes, data bytes) of documents with the unsigned 32-bit values ``ends[i]`` to ``ends[i + 1]``."""
    sizes = np.diff(ends)
    places = np.append(0, np.cumsum(-(-sizes // 4) * 4))
    padded = np.zeros(places[-1], "<u4")
    padded[np.arange(len(values)) + np.repeat(places[:-1] - ends[:-1], sizes)] = values
    extra, width = (padded > 0xFF).astype(np.uint8), 2
    if padded.max(initial=0) > 0xFFFF:
        extra, width = extra + (padded > 0xFFFF) + (padded > 0xFFFFFF), 4
    control = extra[::4] | extra[1::4] << 2 | extra[2::4] << 4 | extra[3::4] << 6
    data = padded.astype(f"<u{width}").view(np.uint8).reshape(-1, width)[np.arange(width, dtype=np.uint8) <= extra[:, None]]
    lengths = np.append(0, np.cumsum(extra + np.int64(1)))
    return _binary(control, places // 4), _binary(data, lengths[places])


def unpack_values(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """The values behind control bytes, padding included."""
    lengths = LENGTHS[control].ravel()
    at = np.cumsum(lengths, dtype=np.int64) - lengths
    found = data[at].astype("<u4")
    for byte in range(1, lengths.max(initial=1)):
        longer = np.flatnonzero(lengths > byte)
        found[longer] |= data[at[longer] + byte].astype("<u4") << np.uint32(8 * byte)
    return found


def _counts_with(total: np.ndarray, ids: pa.Array) -> np.ndarray:
    """``total``, how often each id has occurred, with a column of ids added."""
    found = np.bincount(_parts(ids, "<u4")[0], minlength=len(total))
    found[: len(total)] += total
    return found


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        total = _counts_with(total, batch.column(0))
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token_id", "n"])


def count_ids(tokens: DataFrame) -> DataFrame:
    """How often each id occurs in the column ``ids``: ``token_id``, ``n``, in several rows for each id."""
    tasks = 4 * tokens.sparkSession.sparkContext.defaultParallelism
    return tokens.select("ids").coalesce(tasks).mapInArrow(_count_ids, "token_id long, n long")


def frequency_ranks(counts: DataFrame) -> np.ndarray:
    """Token ids from the most to the least frequent; there are only as many as the vocabulary has."""
    counts = counts.groupBy("token_id").agg(F.sum("n").alias("n")).toPandas()
    return counts.sort_values(["n", "token_id"], ascending=[False, True])["token_id"].to_numpy(np.int64)


def _part_edges(tokens: DataFrame) -> list[int]:
    """The ids at which the parts of a file set begin, from a sketch of all ids.

    Range partitioning would find such borders too, but by packing everything twice.
    """
    n = -(-tokens.count() // PART_DOCS)
    if n < 2:
        return []
    return sorted({int(x) for x in tokens.approxQuantile("doc_id", [k / n for k in range(1, n)], 0.1 / n)})


def write_texts(
    docs: DataFrame, tokenizer: str, end_id: int, path: str, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode texts as ``token_ids`` does and write them as a token file set.

    The ranks need the counts of all texts, so ids are counted as they are made and stored in between.
    """
    encode, key = row_encoder(docs.sparkSession, tokenizer, end_id), docs.schema[id_col].dataType
    key_type, names = to_arrow_type(key), ["doc_id", "ids", "token_id", "n"]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The encoded rows, followed by one row for each id that they use."""
        total = np.zeros(0, np.int64)
        for batch in encode(batches):
            total = _counts_with(total, batch.column(1))
            yield pa.RecordBatch.from_arrays([*batch.columns, *[pa.nulls(len(batch), pa.int64())] * 2], names)
        used = np.flatnonzero(total)
        blank = [pa.nulls(len(used), key_type), pa.nulls(len(used), pa.binary())]
        yield pa.RecordBatch.from_arrays([*blank, pa.array(used), pa.array(total[used])], names)

    rows = docs.select(id_col, text_col).mapInArrow(counted, f"doc_id {key.simpleString()}, ids binary, token_id long, n long")
    stored = new_output_path(docs.sparkSession, "token_ids")
    rows.write.option("compression", "zstd").parquet(stored)
    rows = docs.sparkSession.read.parquet(stored)
    counts = rows.where("token_id IS NOT NULL").select("token_id", "n")
    write_token_files(rows.where("token_id IS NULL").select("doc_id", "ids"), path, counts)


def write_token_files(tokens: DataFrame, path: str, counts: DataFrame | None = None) -> None:
    """Write the columns ``doc_id`` (a whole number) and ``ids`` (32-bit integers as bytes) as a token file set.

    ``path`` must not exist yet. Documents that share an id stand next to each other. ``counts`` is
    what ``count_ids`` gives for ``tokens``, if it is known.
    """
    spark = tokens.sparkSession
    order = frequency_ranks(count_ids(tokens) if counts is None else counts)
    ranks = np.zeros(int(order.max(initial=0)) + 1, np.uint32)
    ranks[order] = np.arange(len(order))
    shared = spark.sparkContext.broadcast(ranks)
    names = ["doc_id", "n_tokens", "control", "data"]
    edges = _part_edges(tokens)

    def parts(ids: pa.Array) -> pa.Array:
        numbers = np.searchsorted(edges, ids.cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy(), "right")
        return pa.array(numbers, pa.int32())

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, ends = _parts(batch.column(1), "<u4")
            for first, last in _runs(ends):
                own = ends[first : last + 1]
                control, data = pack_values(shared.value[ids[own[0] : own[-1]]], own - own[0])
                columns = [batch.column(0).slice(first, last - first), pa.array(np.diff(own)), control, data]
                yield pa.RecordBatch.from_arrays([*columns, parts(columns[0])], [*names, "part"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    rows = tokens.select("doc_id", "ids").mapInArrow(packed, f"doc_id {kind}, n_tokens long, control binary, data binary, part int")
    # Each part becomes the file of its number; a hash of the part would mix up their order.
    ordered = rows.repartitionById(len(edges) + 1, "part").sortWithinPartitions("doc_id")
    ordered.write.option("compression", "none").parquet(f"{path}/tokens")
    table = pa.table({"rank": np.arange(len(order)), "token_id": order}).to_pandas()
    spark.createDataFrame(table, "rank long, token_id long").coalesce(1).write.parquet(f"{path}/ranks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a token file set: ``doc_id``, ``part``, ``n_tokens``, ``ids`` as they were written."""
    order = spark.read.parquet(f"{path}/ranks").orderBy("rank").toPandas()["token_id"].to_numpy(np.uint32)
    shared = spark.sparkContext.broadcast(order)

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (control, places), (data, ends) = _parts(batch.column(3), "u1"), _parts(batch.column(4), "u1")
            sizes = batch.column(2).to_numpy()
            for first, last in _runs(4 * places):
                found = unpack_values(control[places[first] : places[last]], data[ends[first] : ends[last]])
                size = sizes[first:last]
                starts = 4 * (places[first:last] - places[first])
                place = np.arange(size.sum()) + np.repeat(starts - (np.cumsum(size) - size), size)
                ids = shared.value[found[place]].view(np.uint8)
                own = batch.slice(first, last - first)
                columns = [*own.columns[:3], _binary(ids, 4 * np.append(0, np.cumsum(size)))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "n_tokens", "ids"])

    rows = spark.read.parquet(f"{path}/tokens").select("doc_id", "part", "n_tokens", "control", "data")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(unpacked, f"doc_id {kind}, part int, n_tokens long, ids binary")


def document_offsets(tokens: DataFrame) -> DataFrame:
    """Per document of a token file set: ``start`` (ids of all documents before it), length and CRC-32 of its ids."""
    rows = tokens.select("doc_id", "part", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    rows = write_result(rows, "token_file_rows")
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row per file part
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    within = F.sum("n_tokens").over(
        Window.partitionBy("part").orderBy("doc_id", "ids_crc32").rowsBetween(Window.unboundedPreceding, 0)
    )
    starts = parts.select("part", before.alias("before"))
    return rows.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("before") + within - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32"
    )
