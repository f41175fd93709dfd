"""Stores tokenized documents compactly and in order, for training to read back.

Documents are range-partitioned and sorted by id, and each task writes blocks of whole
documents. Within a block token ids are replaced by their frequency rank, so that common
tokens take one byte: two control bits per value, kept apart from the data bytes, tell how
many bytes it has. Readers decode a whole block with a numpy table lookup. Blocks are rows
of Parquet files, so Spark commits them, also to remote storage and after lost executors.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainlens.llm import textarrays as ta

BLOCK_TOKENS = 1 << 20
CACHED_PIECES = 1_000_000
#: The split pattern of byte-level vocabularies; pieces are encoded independently.
_PIECE = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_BLOCK = ("shard int, start long, doc_ids array<{id}>, sizes array<int>, vocabulary binary, "
          "control binary, data binary, checksum long")

#: Byte lengths of the four values that a control byte describes.
_LENGTHS = np.array([[1 + (byte >> shift & 3) for shift in (0, 2, 4, 6)] for byte in range(256)],
                    np.uint8)


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of non-negative 32-bit values."""
    values = values.astype(np.uint32)
    extra = ((values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF))
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[:len(values)] = extra
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1)
    present = np.arange(4) <= extra[:, None]
    return control.astype(np.uint8).tobytes(), values.view(np.uint8).reshape(-1, 4)[present].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The values that ``pack`` wrote."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count].astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    raw = np.frombuffer(data + bytes(3), np.uint8)
    values = raw[starts].astype(np.uint32)
    for place in (1, 2, 3):
        longer = np.flatnonzero(lengths > place)
        values[longer] |= raw[starts[longer] + place].astype(np.uint32) << np.uint32(8 * place)
    return values


class _PieceEncoder:
    """Encodes texts with the ``tokenizers`` library, each distinct piece once per worker."""

    def __init__(self, description: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [token.content for token in
                        self.tokenizer.get_added_tokens_decoder().values()]
        self.cache: dict[str, bytes] = {}

    def _direct(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(one.ids, "<u4").tobytes() for one in found]

    def encode(self, texts: list[str]) -> list[bytes]:
        plain = [not any(token in text for token in self.special) for text in texts]
        pieces = [_PIECE.findall(text) if cut else [] for text, cut in zip(texts, plain)]
        if len(self.cache) > CACHED_PIECES:
            self.cache.clear()
        new = list({piece for found in pieces for piece in found}.difference(self.cache))
        self.cache.update(zip(new, self._direct(new)))
        return [b"".join(map(self.cache.__getitem__, found)) if cut else self._direct([text])[0]
                for text, found, cut in zip(texts, pieces, plain)]


_encoders: dict[int, _PieceEncoder] = {}


def _encoder(description: str) -> _PieceEncoder:
    key = hash(description)
    if key not in _encoders:
        _encoders[key] = _PieceEncoder(description)
    return _encoders[key]


def _block(shard: int, start: int, doc_ids: list, parts: list[bytes]) -> tuple:
    ids = np.frombuffer(b"".join(parts), "<u4")
    counts = np.bincount(ids)
    ranked = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    ranks = np.zeros(len(counts), np.uint32)
    ranks[ranked] = np.arange(len(ranked))
    control, data = pack(ranks[ids])
    return (shard, start, doc_ids, [len(part) // 4 for part in parts],
            ranked.astype("<u4").tobytes(), control, data, zlib.crc32(data))


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str, end_id: int) -> None:
    """Encodes all documents and writes them to ``path`` in ascending order of doc_id.

    The file is a byte-level BPE description of the ``tokenizers`` library; ``end_id``
    follows each document. A null or empty text has this id only. Null doc_ids come first;
    rows with equal ids follow one another. Other columns are not stored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = _BLOCK.format(id=docs.schema["doc_id"].dataType.simpleString())
    end = int(end_id).to_bytes(4, "little")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = _encoder(shared.value), TaskContext.get().partitionId()
        start, held, doc_ids, parts = 0, 0, [], []

        def full() -> pa.RecordBatch:
            row = _block(shard, start, doc_ids, parts)
            kinds = (pa.int32(), pa.int64(), pa.list_(id_type), pa.list_(pa.int32()), pa.binary(),
                     pa.binary(), pa.binary(), pa.int64())
            names = [field.split()[0] for field in schema.split(", ")]
            return pa.RecordBatch.from_arrays(
                [pa.array([value], kind) for value, kind in zip(row, kinds)], names)

        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for part in ta.text_slices(batch):
                texts = [text or "" for text in part["text"].to_pylist()]
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.encode(texts)):
                    doc_ids.append(doc_id)
                    parts.append(ids + end)
                    held += len(ids) // 4 + 1
                    if held >= BLOCK_TOKENS:
                        yield full()
                        start, held, doc_ids, parts = start + held, 0, [], []
        if parts:
            yield full()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(blocks, schema).write.option("compression", "zstd").parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids of every stored document.

    ``start`` counts the ids of all documents before it and ``ids`` are packed as
    little-endian 32-bit integers. Raises if a block's data bytes are damaged.
    """
    stored = spark.read.parquet(path)
    id_type = stored.schema["doc_ids"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1)
                shard, start, _, _, vocabulary, control, data, checksum = (
                    column[0] if name == "doc_ids" or name == "sizes" else column[0].as_py()
                    for name, column in zip(row.schema.names, row.columns))
                if zlib.crc32(data) != checksum:
                    raise ValueError(f"damaged token block in shard {shard} at token {start}")
                sizes = row["sizes"].flatten().to_numpy().astype(np.int64)
                ranks = unpack(control, data, int(sizes.sum()))
                ids = np.frombuffer(vocabulary, "<u4")[ranks]
                bounds = np.append(0, np.cumsum(sizes))
                packed = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(sizes),
                    [None, pa.py_buffer(4 * bounds), pa.py_buffer(ids.tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(sizes), shard, np.int32)), row["doc_ids"].flatten(),
                     pa.array(start + bounds[:-1]), pa.array(sizes), packed.cast(pa.binary())],
                    ["shard", "doc_id", "start", "n_tokens", "ids"])

    tokens = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n)
    totals = stored.groupBy("shard").agg(F.sum(tokens).alias("n")).orderBy("shard").collect()
    before = np.cumsum([0, *[row.n for row in totals]]).tolist()
    offsets = spark.createDataFrame([(row.shard, n) for row, n in zip(totals, before)],
                                    "shard int, before long")
    return (stored.mapInArrow(documents, f"shard int, doc_id {id_type}, start long, "
                                         "n_tokens long, ids binary")
            .join(F.broadcast(offsets), "shard")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids"))
