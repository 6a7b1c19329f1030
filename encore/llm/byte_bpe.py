"""Byte-level BPE: texts to token ids and back, for a given table of ranks.

Texts are split into pieces (``pretokens``), and each distinct piece is merged
once and kept, so a task merges few pairs.  Tokens cover every byte of a text, so
the byte offsets of tokens are sums of their lengths.

* A null text counts as empty: no ids, and it decodes to the empty string.
* A long run without any boundary is merged with a heap, in n log n steps.
* Repeated rows give repeated results.  Other columns of the input are carried
  only if named in ``keep``.
"""

from __future__ import annotations

import base64
import heapq
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.pretokens import SPLIT_BYTES, PieceCache, split_pieces
from encore.llm.text_bytes import list_array, map_texts, text_bytes

RANK_FILE = "byte_bpe_50k.tiktoken"
# Ids decoded at a time, unless one text has more.
DECODED_IDS = 1 << 17


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """The tokens of a rank file (``base64 rank`` lines) in order of rank."""
    if "://" in path:
        lines = [r[0].split() for r in spark.read.text(path).collect()]
    else:
        with open(path) as file:
            lines = [line.split() for line in file if line.strip()]
    tokens = sorted((int(rank), base64.b64decode(token)) for token, rank in lines)
    if [rank for rank, _ in tokens] != list(range(len(tokens))):
        raise ValueError(f"ranks in {path} are not 0 to {len(tokens) - 1}")
    return [token for _, token in tokens]


def default_rank_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: merge the adjacent pair of lowest rank until none is known."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > 100:
        return _merge_long(piece, ranks)
    parts = [piece[i:i + 1] for i in range(len(piece))]
    none = len(ranks)
    pairs = [ranks.get(piece[i:i + 2], none) for i in range(len(piece) - 1)]
    while pairs and (low := min(pairs)) < none:
        at = pairs.index(low)
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
        del pairs[at]
        if at:
            pairs[at - 1] = ranks.get(parts[at - 1] + parts[at], none)
        if at < len(pairs):
            pairs[at] = ranks.get(parts[at] + parts[at + 1], none)
    return [ranks[p] for p in parts]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """As ``merge_pairs``, with the pairs in a heap and the parts in a linked list."""
    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n))
    heap = [(ranks[p], i, i + 2) for i in range(n - 1) if (p := piece[i:i + 2]) in ranks]
    heapq.heapify(heap)
    alive = [True] * n + [False]

    def push(left: int) -> None:
        right = end[left]
        if right < n and (rank := ranks.get(piece[left:end[right]])) is not None:
            heapq.heappush(heap, (rank, left, end[right]))

    while heap:
        _, left, stop = heapq.heappop(heap)
        right = end[left]
        if not alive[left] or right >= n or end[right] != stop:
            continue  # one of its parts has been merged since
        alive[right], end[left] = False, stop
        if stop < n:
            before[stop] = left
        push(left)
        if left:
            push(before[left])
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:end[at]]])
        at = end[at]
    return ids


def encode(docs: DataFrame, tokens: list[bytes], text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Token ids of each whole text.

    Returns the ``keep`` columns, ``ids`` array<int> and ``token_starts`` array<int>,
    the byte offset of each token in the UTF-8 text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokens)

    def start():
        ranks = {token: i for i, token in enumerate(shared.value)}
        sizes = np.fromiter(map(len, shared.value), np.int64, len(ranks))
        cache = PieceCache(lambda found: [merge_pairs(p, ranks) for p in found])

        def compute(column: pa.Array) -> list:
            data, offsets = text_bytes(column)
            begin, row_first = split_pieces(data, offsets)
            ids, count = cache.lookup(data, begin, np.append(begin[1:], len(data)))
            first = np.concatenate([[0], np.cumsum(count, dtype=np.int64)])[row_first]
            widths = sizes[ids]
            at = np.cumsum(widths) - widths - np.repeat(offsets[:-1], np.diff(first))
            return [list_array(ids, first), list_array(at.astype(np.int32), first)]

        return compute

    keep = ["doc_id"] if keep is None else keep
    return map_texts(docs, text_col, keep, "ids array<int>, token_starts array<int>", start, SPLIT_BYTES)


def decode(encoded: DataFrame, tokens: list[bytes], ids_col: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ids stand for, in place of the ids."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)
    rest = [c for c in encoded.columns if c not in (ids_col, "decoded")]
    schema = encoded.select(*rest, F.lit(b"").alias("decoded")).schema

    def run(batches):
        sizes = np.fromiter(map(len, shared.value), np.int64, len(shared.value))
        starts = np.cumsum(sizes) - sizes
        flat = np.frombuffer(b"".join(shared.value), np.uint8)
        for batch in batches:
            ids_column = batch.column(len(rest)).fill_null([]) if batch.column(len(rest)).null_count else batch.column(len(rest))
            offsets, to = ids_column.offsets.to_numpy(), 0
            while to < batch.num_rows:
                at, to = to, max(to + 1, int(np.searchsorted(offsets, offsets[to] + DECODED_IDS, "right")) - 1)
                part = ids_column.slice(at, to - at)
                ids = part.flatten().to_numpy(zero_copy_only=False)
                first = part.offsets.to_numpy()
                first = first - first[0]
                ends = np.concatenate([[0], np.cumsum(sizes[ids])])
                where = np.repeat(starts[ids] - ends[:-1], sizes[ids]) + np.arange(ends[-1])
                text = pa.Array.from_buffers(pa.binary(), len(part), [
                    None, pa.py_buffer(ends[first].astype(np.int32)), pa.py_buffer(flat[where])])
                yield pa.RecordBatch.from_arrays(
                    [c.slice(at, to - at) for c in batch.columns[:len(rest)]] + [text], [*rest, "decoded"])

    return encoded.select(*rest, ids_col).mapInArrow(run, schema)


def token_digests(spark: SparkSession, data_dir: str, rank_path: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return digests of the ids and of the bytes.

    ``ids_sha256`` is over the decimal ids joined by a space, ``decoded_sha256`` over
    the decoded bytes, so both can be compared with any other tokenizer's output.
    """
    tokens = read_ranks(spark, rank_path or default_rank_path())
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    encoded = encode(docs, tokens).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), "ids")
    return decode(encoded, tokens).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
