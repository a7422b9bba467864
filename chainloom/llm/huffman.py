"""Token ids as canonical Huffman code, in blocks that decode by themselves.

The corpus is encoded once, in order of document ids, and the counts of all ids
give one code of at most 20 bits. Documents are then packed into blocks, each
a row of a Parquet table: the ids and sizes of its documents, the packed bits,
and the bit at which every 128th token begins. A reader needs the code and any
one block; it decodes from all of a block's checkpoints at once by a table.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainloom.llm.piece_bpe import TextCoder, slices
from chainloom.session import new_work_path, shuffle_partitions

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
MOST_BITS = 20
STRIDE = 128
BLOCK_TOKENS = 1 << 18


class TokenizerCoder(TextCoder):
    """Encodes texts with a tokenizer file; special tokens' strings are ordinary text."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        # A token's text has one character for each of its bytes.
        sizes = [0] * (1 << 16)
        for token, place in self.tokenizer.get_vocab().items():
            sizes[place] = len(token)
        super().__init__("<u2", sizes)

    def encode_joined(self, texts: list[str]) -> np.ndarray:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.fromiter(chain.from_iterable(x.ids for x in encoded), self.kind)


@lru_cache(1)
def tokenizer_coder(definition: str) -> TokenizerCoder:
    """The coder of a Python worker, which keeps what it remembers from task to task."""
    return TokenizerCoder(definition)


def code_lengths(counts: np.ndarray, most: int = MOST_BITS) -> np.ndarray:
    """The best code lengths of at most ``most`` bits for symbols with these counts; 0 for a count of 0.

    Coins of each width are merged in pairs with those of the next width; how
    many of the cheapest a level spends gives how many symbols get one bit more.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 3:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << most:
        raise ValueError(f"{len(used)} symbols do not fit codes of {most} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    coins = counts[order].astype(np.float64)
    pairs, levels = np.zeros(0), []
    for _ in range(most):
        both = np.concatenate([coins, pairs])
        rank = np.argsort(both, kind="stable")
        levels.append(rank < len(coins))
        merged = both[rank]
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    spend = 2 * len(order) - 2
    for single in reversed(levels):
        own = int(single[:spend].sum())
        lengths[order[:own]] += 1
        spend = 2 * (spend - own)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length and symbol, each the one before plus one."""
    codes = np.zeros(len(lengths), np.uint64)
    used = np.flatnonzero(lengths)
    order = used[np.lexsort((used, lengths[used]))]
    # Read as fractions of the code space, codes are the running sum of the space taken.
    space = np.uint64(1) << (np.uint64(MOST_BITS) - lengths[order].astype(np.uint64))
    start = np.cumsum(space) - space
    codes[order] = start >> (np.uint64(MOST_BITS) - lengths[order].astype(np.uint64))
    return codes


def pack(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bits of ``ids``, and the bit at which every ``STRIDE``-th one begins."""
    size = lengths[ids].astype(np.int64)
    at = np.cumsum(size) - size
    word = at >> 5
    value = codes[ids] << (64 - size - (at & 31)).astype(np.uint64)
    first = np.flatnonzero(np.diff(word, prepend=-1))
    joined = np.bitwise_or.reduceat(value, first)
    out = np.zeros(int(word[-1]) + 3, np.uint64)
    out[word[first]] = joined >> np.uint64(32)
    out[word[first] + 1] |= joined & np.uint64(0xFFFFFFFF)
    return out.astype(">u4").tobytes(), at[::STRIDE].astype(np.int32)


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbol and the length of the code at the head of every run of ``MOST_BITS`` bits."""
    used = np.flatnonzero(lengths)
    order = used[np.lexsort((used, lengths[used]))]
    space = 1 << (MOST_BITS - lengths[order].astype(np.int64))
    symbols = np.zeros(1 << MOST_BITS, np.uint32)
    symbols[: space.sum()] = np.repeat(order, space)
    return symbols, lengths[symbols]


def unpack(bits: bytes, checkpoints: np.ndarray, count: int, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The ``count`` ids of a block, decoded from all checkpoints side by side."""
    data = np.frombuffer(bits, np.uint8).astype(np.uint32)
    window = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
    at = checkpoints.astype(np.int64)
    out = np.zeros((STRIDE, len(at)), np.uint32)
    for step in range(STRIDE):
        head = (window[np.minimum(at >> 3, len(window) - 1)] << (at & 7).astype(np.uint32)) >> np.uint32(32 - MOST_BITS)
        out[step] = table[0][head]
        at += table[1][head]
    return out.T.reshape(-1)[:count]


def encode_in_order(docs: DataFrame, definition: str) -> DataFrame:
    """``part, at, id, ids`` for ``id, text`` rows: documents in ascending order of id, nulls first.

    ``part`` numbers stretches of the order and ``at`` counts the ids before
    the document in its stretch. ``ids`` holds 16-bit integers, ``END_ID`` last.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, at = tokenizer_coder(shared.value), 0
        end = np.array([END_ID], "<u2").tobytes()
        for batch in batches:
            for part in slices(batch, 2):
                ids = [x + end for x in coder.encode(part.column("text"))]
                sizes = np.array([len(x) // 2 for x in ids])
                starts = at + np.cumsum(sizes) - sizes
                at += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [part.column("part"), pa.array(starts), part.column("id"), pa.array(ids, pa.binary())], ["part", "at", "id", "ids"]
                )

    ordered = docs.repartitionByRange(shuffle_partitions(docs.sparkSession), "id").sortWithinPartitions("id")
    return ordered.select(F.spark_partition_id().alias("part"), "id", "text").mapInArrow(encode, "part int, at bigint, id bigint, ids binary")


def count_ids(encoded: DataFrame, vocabulary: int) -> np.ndarray:
    """How often each id occurs: what reaches the driver is bounded by the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                held = batch.column(0).slice(low, 256)
                total += np.bincount(np.frombuffer(b"".join(held.to_pylist()), "<u2"), minlength=vocabulary)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token", "n"])

    counts = np.zeros(vocabulary, np.int64)
    sums = encoded.select("ids").mapInArrow(count, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))
    for row in sums.collect():
        counts[row["token"]] = row["n"]
    return counts


def write_blocks(encoded: DataFrame, counts: np.ndarray, path: str) -> None:
    """Write the documents of :func:`encode_in_order` as blocks, with the code lengths beside them in ``path``."""
    lengths = code_lengths(counts)
    session = encoded.sparkSession
    session.createDataFrame([(lengths.tobytes(),)], "lengths binary").coalesce(1).write.parquet(f"{path}/code")
    shared = session.sparkContext.broadcast((lengths, canonical_codes(lengths)))

    def block(rows: list[tuple[int, int, int | None, bytes]]) -> dict:
        bits, checkpoints = pack(np.frombuffer(b"".join(r[3] for r in rows), "<u2"), *shared.value)
        sizes = [len(r[3]) // 2 for r in rows]
        return {"part": rows[0][0], "at": rows[0][1], "ids": [r[2] for r in rows], "sizes": sizes, "checkpoints": checkpoints, "bits": bits}

    schema = pa.schema(
        [("part", pa.int32()), ("at", pa.int64()), ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
         ("checkpoints", pa.list_(pa.int32())), ("bits", pa.binary())]
    )

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, due = [], 0, None
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                # A block holds documents that follow each other in the order.
                if held and (size >= BLOCK_TOKENS or (row[0], row[1]) != due):
                    yield pa.RecordBatch.from_pylist([block(held)], schema)
                    held, size = [], 0
                held.append(row)
                size += len(row[3]) // 2
                due = (row[0], row[1] + len(row[3]) // 2)
        if held:
            yield pa.RecordBatch.from_pylist([block(held)], schema)

    encoded.mapInArrow(
        blocks, "part int, at bigint, ids array<bigint>, sizes array<bigint>, checkpoints array<int>, bits binary"
    ).write.parquet(f"{path}/blocks")


def read_blocks(session, path: str, id_col: str = "doc_id") -> DataFrame:
    """``id_col, start, n_tokens, ids_crc32`` of each document, decoded from the blocks in ``path``.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own,
    and ``ids_crc32`` is the checksum of these as little-endian 32-bit integers.
    """
    lengths = np.frombuffer(session.read.parquet(f"{path}/code").first()["lengths"], np.uint8)
    shared = session.sparkContext.broadcast(lengths)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoding_table(shared.value)
        for batch in batches:
            for part, at, ids, sizes, checkpoints, bits in zip(*batch.columns):
                size = sizes.values.to_numpy()
                ends = np.cumsum(size)
                tokens = unpack(bits.as_buffer(), checkpoints.values.to_numpy(), int(ends[-1]), table).astype("<u4")
                sums = [zlib.crc32(tokens[end - n : end]) for n, end in zip(size, ends)]
                parts = pa.array(np.full(len(size), part.as_py(), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [parts, pa.array(at.as_py() + ends - size), ids.values, pa.array(size), pa.array(sums, pa.int64())],
                    ["part", "at", "id", "n_tokens", "ids_crc32"],
                )

    blocks = session.read.parquet(f"{path}/blocks")
    sizes = blocks.groupBy("part").agg(F.sum(F.expr("aggregate(sizes, 0L, (s, x) -> s + x)")).alias("n"))
    # One row for each stretch, of which there are as many as shuffle partitions.
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    rows = blocks.mapInArrow(decode, "part int, at bigint, id bigint, n_tokens bigint, ids_crc32 bigint")
    return rows.join(F.broadcast(before), "part").select(
        F.col("id").alias(id_col), (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"
    )


def read_tokenizer(tokenizer_dir: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The definition of a tokenizer in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def store_documents(docs: DataFrame, definition: str, path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode ``docs`` and write their ids to the new folder ``path``.

    A null text counts as empty and has the end id alone. Repeated rows are
    written each; a null id comes first. An empty table gives an empty folder
    of blocks. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    held = new_work_path(docs.sparkSession, "token-ids")
    # Ids of whole documents hardly recur, so a dictionary of them would be built in vain.
    encode_in_order(texts, definition).write.options(**{"compression": "lz4_raw", "parquet.enable.dictionary": "false"}).parquet(held)
    encoded = docs.sparkSession.read.parquet(held)
    write_blocks(encoded, count_ids(encoded, 1 << 16), path)
