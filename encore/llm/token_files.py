"""Token ids in packed files: every id takes as many bits as the vocabulary needs.

Documents are encoded with a ``tokenizers`` file, ordered by id and written as
Parquet rows of packed blocks.  A block holds whole documents, about
``BLOCK_IDS`` ids, and lists where each of them starts.  Eight ids of w bits fill w
bytes exactly, so numpy packs and unpacks all groups of eight at once, and any id
can be read without the ones before it.  The smallest and largest document id of
a block stand beside it, so Parquet statistics find a document's block.

* A null text counts as empty: it holds the end id alone.
* Documents with a null id come first.  Documents with the same id follow one
  another, ordered by text.
* An empty table gives files without rows, which read back as an empty table.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from encore.llm.pretokens import SPLIT_BYTES, PieceCache, split_pieces
from encore.llm.text_bytes import pieces, text_bytes
from encore.session import fresh_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
BLOCK_IDS = 1 << 16
# Distinct pieces of text that a worker keeps the ids of.
KEPT_PIECES = 1 << 21


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """``ids``, each below 2**width, in ``width`` bits each."""
    lanes = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    lanes.reshape(-1)[:len(ids)] = ids
    out = np.zeros((len(lanes), width), np.uint8)
    for lane in range(8):
        byte, shift = divmod(lane * width, 8)
        value = lanes[:, lane] << np.uint64(shift)
        for i in range(-(-(shift + width) // 8)):
            out[:, byte + i] |= (value >> np.uint64(8 * i)).astype(np.uint8)
    return out.tobytes()


def unpack_bits(packed: bytes, width: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start`` of packed ids; reads only their bytes."""
    first, last = start // 8, -(-(start + count) // 8)
    groups = np.frombuffer(packed, np.uint8, (last - first) * width, first * width).reshape(-1, width)
    out = np.zeros((last - first, 8), np.uint32)
    for lane in range(8):
        byte, shift = divmod(lane * width, 8)
        value = np.zeros(len(groups), np.uint64)
        for i in range(-(-(shift + width) // 8)):
            value |= groups[:, byte + i].astype(np.uint64) << np.uint64(8 * i)
        out[:, lane] = (value >> np.uint64(shift)) & np.uint64((1 << width) - 1)
    return out.reshape(-1)[start - 8 * first:start - 8 * first + count]


def _encoder(tokenizer_json: str):
    """A function that encodes distinct pieces of text with the tokenizers library."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker for each core
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return lambda found: [e.ids for e in tokenizer.encode_batch_fast([p.decode() for p in found], add_special_tokens=False)]


@lru_cache(1)
def _known_pieces(tokenizer_json: str) -> PieceCache:
    """The ids of pieces met so far, kept from task to task while the Python worker lives."""
    return PieceCache(_encoder(tokenizer_json), KEPT_PIECES)


def write_token_files(docs: DataFrame, tokenizer_json: str, folder: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode ``docs`` and write their ids below ``folder`` in ascending order of ``id_col``.

    ``tokenizer_json`` is the text of a byte-level BPE file that splits texts as
    ``pretokens`` does; ``end_id`` is put after each document.
    """
    from tokenizers import Tokenizer
    width = max(1, (max(Tokenizer.from_str(tokenizer_json).get_vocab_size() - 1, end_id)).bit_length())
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("first", T.LongType()),
        T.StructField("n_ids", T.LongType()), T.StructField("width", T.IntegerType()),
        T.StructField("lowest", id_type), T.StructField("highest", id_type),
        T.StructField("documents", T.ArrayType(id_type)), T.StructField("starts", T.ArrayType(T.LongType())),
        T.StructField("packed", T.BinaryType())])
    arrow = to_arrow_schema(schema)

    def run(batches):
        cache = _known_pieces(shared.value)
        part, first = TaskContext.get().partitionId(), 0
        names, sizes, ids, held = [], [], [], 0

        def block():
            ends = np.cumsum(sizes)
            row = [part, first, held, width, names[0], names[-1], names, (ends - sizes).tolist(),
                   pack_bits(np.concatenate(ids), width)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, arrow)], schema=arrow)

        for batch in batches:
            for piece in pieces(batch, 1, SPLIT_BYTES):
                data, offsets = text_bytes(piece.column(1))
                begin, row_first = split_pieces(data, offsets)
                found, count = cache.lookup(data, begin, np.append(begin[1:], len(data)))
                cuts = np.concatenate([[0], np.cumsum(count, dtype=np.int64)])[row_first].tolist()
                for name, a, b in zip(piece.column(0).to_pylist(), cuts, cuts[1:]):
                    if held and held + b - a + 1 > BLOCK_IDS:
                        yield block()
                        first, names, sizes, ids, held = first + held, [], [], [], 0
                    names.append(name)
                    sizes.append(b - a + 1)
                    ids += [found[a:b], [end_id]]
                    held += b - a + 1
        if held:
            yield block()

    # Spark samples the key of the range on the driver, so a hash stands for the text there.
    key = [F.col(id_col), F.xxhash64(text_col)]
    ordered = docs.select(id_col, text_col).repartitionByRange(*key)
    ordered.sortWithinPartitions(*key, text_col).mapInArrow(run, schema).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """Every document of written files: ``id_col``, ``start`` (ids of all documents before
    it), ``n_tokens`` (with the end id) and ``ids``, little-endian unsigned 32-bit integers."""
    blocks = spark.read.parquet(folder)
    # One row for each written file, so the window and the broadcast stay small.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("_n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("before"))
    placed = blocks.join(F.broadcast(parts), "part").select(
        (F.col("before") + F.col("first")).alias("first"), "n_ids", "width", "documents", "starts", "packed")
    schema = T.StructType([T.StructField(id_col, blocks.schema["documents"].dataType.elementType),
                           T.StructField("start", T.LongType()), T.StructField("n_tokens", T.LongType()),
                           T.StructField("ids", T.BinaryType())])
    arrow = to_arrow_schema(schema)

    def run(batches):
        for batch in batches:
            first, n_ids, width = (batch.column(i).to_pylist() for i in range(3))
            for i in range(batch.num_rows):
                starts = np.array(batch.column(4)[i].values, np.int64)
                ids = unpack_bits(batch.column(5)[i].as_buffer(), width[i], 0, n_ids[i])
                cuts = np.append(starts, n_ids[i])
                texts = pa.Array.from_buffers(pa.binary(), len(starts), [
                    None, pa.py_buffer((cuts * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(3)[i].values, pa.array(starts + first[i]), pa.array(np.diff(cuts)), texts], schema=arrow)

    return placed.mapInArrow(run, schema)


def read_document(spark: SparkSession, folder: str, document) -> list[list[int]]:
    """The ids of each document with this id, read from the blocks that can hold it."""
    # A block whose lowest id is null begins with rows without an id.
    reaches = (F.col("lowest").isNull() | (F.col("lowest") <= F.lit(document))) & (F.col("highest") >= F.lit(document))
    near = spark.read.parquet(folder).where(reaches)
    out = []
    for row in near.orderBy("part", "first").collect():
        for name, a, b in zip(row["documents"], row["starts"], [*row["starts"][1:], row["n_ids"]]):
            if name == document:
                out.append(unpack_bits(row["packed"], row["width"], a, b - a).tolist())
    return out


def packed_token_ids(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write every document as packed token ids, read the files back, and return where each
    document lies in them, with a checksum of its ids."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    folder = fresh_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_json, folder, end_id=2)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
