"""Byte-level BPE through a sentencepiece model written straight from a rank file.

A rank file lists byte strings by the order in which they were merged. Each
becomes a piece whose characters stand for its bytes and whose score is its
negative rank, so that sentencepiece, which merges the best-scored pair first,
makes the same merges. The model is a protocol buffer of a few fields and is
written as such; nothing is trained. Texts are cut by the vocabulary's split
pattern, each match is encoded by itself, and ids are decoded by the table of
byte strings. Words recur, so each is encoded once and then looked up.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANK_FILE = "byte_bpe_50k.tiktoken"
#: The split pattern of the vocabulary, with white space as Unicode defines it.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Encoded units that a worker remembers before it keeps only the latest.
REMEMBERED = 1 << 20
#: Most units that are encoded as one text.
JOINED = 500
#: Bytes of text that are encoded at a time.
SLICE_BYTES = 16 << 20
#: Signs that often follow a word at once.
SIGNS = frozenset(",.;:!?")
#: The spaces before which a text is cut; a word follows.
WORD_SPACE = re.compile(r" (?=\S)")
#: Found in texts with a space that no word follows, for RE2, whose \s knows ASCII only.
SPACES = r" (?:[\t-\r\x{85}\p{Z}]|\z)"
#: A character for each byte: none is a space or changed by normalisation.
FIRST_CHARACTER = 0x4E00


def read_ranks(content: bytes) -> list[bytes]:
    """The byte strings of a rank file, by rank; each line holds one in base 64 and its rank."""
    pairs = sorted((int(rank), base64.b64decode(piece)) for piece, rank in map(bytes.split, content.splitlines()) if piece)
    if [rank for rank, _ in pairs] != list(range(len(pairs))):
        raise ValueError("the ranks of the file are not 0, 1, 2, ...")
    return [piece for _, piece in pairs]


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _block(field: int, value: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(value)) + value


def spell(data: bytes) -> str:
    """One character for each byte."""
    return data.decode("latin-1").translate(_SPELLING)


_SPELLING = {byte: FIRST_CHARACTER + byte for byte in range(256)}


def piece_model(pieces: Sequence[bytes]) -> bytes:
    """A serialised sentencepiece BPE model with the id of each piece its rank.

    Fields of a model: 1 pieces (1 text, 2 score, 3 kind), 2 training settings
    (3 kind of model, 4 number of pieces, 40 to 43 ids of the unknown piece,
    beginning, end and padding), 3 normalisation (1 name, 3 to 5 the handling of spaces).
    """
    absent = (1 << 64) - 1
    entries = [_block(1, _block(1, spell(p).encode()) + b"\x15" + struct.pack("<f", -rank)) for rank, p in enumerate(pieces)]
    unknown = _block(1, _block(1, b"<unk>") + b"\x15" + struct.pack("<f", 0.0) + _number(3, 2))
    training = _number(3, 2) + _number(4, len(pieces) + 1)
    training += _number(40, len(pieces)) + b"".join(_number(field, absent) for field in (41, 42, 43))
    normalising = _block(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return b"".join(entries) + unknown + _block(2, training) + _block(3, normalising)


class TextCoder:
    """Encodes texts unit by unit, remembering what it has encoded.

    A unit goes from a space that a word follows to the next such space. The split
    pattern always cuts there, so a unit has the same ids in every text, and units that
    are encoded together come apart again by the sizes of their bytes. Ids are unsigned integers of
    ``kind``; ``sizes`` has the number of bytes that each stands for.
    """

    def __init__(self, kind: str, sizes: Sequence[int]):
        self.kind = kind
        self.sizes = np.array(sizes, np.int64)
        self.known: dict[str, bytes] = {}

    def encode_joined(self, texts: list[str]) -> np.ndarray:
        """The ids of all ``texts``, one text after the other."""
        raise NotImplementedError

    def learn(self, units: list[str]) -> None:
        """Encode units that are not known yet, each word without the sign behind it, where the pattern cuts as well."""
        signed = [x for x in units if x[-1] in SIGNS and x[-2:-1].isalpha()]
        parts = set(units).difference(signed).union([x[:-1] for x in signed], SIGNS)
        self.learn_whole([x for x in parts if x not in self.known])
        self.known.update((x, self.known[x[:-1]] + self.known[x[-1]]) for x in signed)

    def learn_whole(self, units: list[str]) -> None:
        if not units:
            return
        # A unit without a space before its word may only begin a text.
        alone = [x for x in units if not WORD_SPACE.match(x)]
        words = [x for x in units if WORD_SPACE.match(x)]
        units = alone + words
        ids = self.encode_joined(alone + ["".join(words[i : i + JOINED]) for i in range(0, len(words), JOINED)]).astype(self.kind)
        ends = np.cumsum(pc.binary_length(pa.array(units, pa.string()).cast(pa.binary())).to_numpy())
        reached = np.append(0, np.cumsum(self.sizes[ids]))
        places = np.searchsorted(reached, ends)
        if reached[-1] != ends[-1] or (reached[places] != ends).any():
            raise ValueError("the ids do not stand for the bytes of the text")
        flat, width = ids.tobytes(), ids.itemsize
        places = (places * width).tolist()
        self.known.update((x, flat[low:high]) for x, low, high in zip(units, [0, *places], places))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text, as the bytes of little-endian integers; a null text has none."""
        if not len(texts):
            return []
        texts = texts.fill_null("")
        # Most texts have single spaces only, and are cut at each.
        spaced = pc.match_substring_regex(texts, SPACES)
        plain = pc.split_pattern(texts.filter(pc.invert(spaced)), " ")
        other = pa.array([WORD_SPACE.split(x) for x in texts.filter(spaced).to_pylist()], plain.type)
        lists = pa.concat_arrays([plain, other])
        bounds = lists.offsets.to_numpy()
        units = lists.values.dictionary_encode()
        starts = lists.values.take(pa.array(bounds[:-1])).to_pylist()
        words = pc.binary_join_element_wise("", units.dictionary, " ").to_pylist() + starts
        new = [x for x in dict.fromkeys(words) if x and x not in self.known]
        if new:
            self.learn(new)
        self.known[""] = b""
        places = units.indices.to_numpy().copy()
        places[bounds[:-1]] = len(words) - len(starts) + np.arange(len(starts))
        ids = pa.array([self.known[x] for x in words], pa.large_binary()).take(pa.array(places))
        ends = np.frombuffer(ids.buffers()[1], np.int64)[: len(ids) + 1][bounds].tolist()
        flat = memoryview(ids.buffers()[2] or b"")
        out = [bytes(flat[low:high]) for low, high in zip(ends, ends[1:])]
        if len(self.known) > REMEMBERED:
            self.known = {x: self.known[x] for x in words}
        order = np.argsort(spaced.to_numpy(zero_copy_only=False), kind="stable")
        return [out[i] for i in np.argsort(order).tolist()]


def slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``SLICE_BYTES`` of text each, or one longer text."""
    size = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    part = np.cumsum(size, dtype=np.int64) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    return (batch.slice(low, high - low) for low, high in zip(cuts, cuts[1:]) if high > low)


class PieceCoder(TextCoder):
    """Encodes texts with a sentencepiece model of the pieces, and decodes ids."""

    def __init__(self, pieces: Sequence[bytes]):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=piece_model(pieces))
        self.matches = regex.compile(PATTERN).findall
        self.pieces = pa.array(pieces, pa.large_binary())
        super().__init__("<u4", list(map(len, pieces)))

    def encode_joined(self, texts: list[str]) -> np.ndarray:
        matches = pa.array(list(chain.from_iterable(map(self.matches, texts))), pa.string()).dictionary_encode()
        ids = self.model.encode([spell(x.encode()) for x in matches.dictionary.to_pylist()], num_threads=1)
        return pa.array(ids, pa.large_list(pa.uint32())).take(matches.indices).flatten().to_numpy()

    def decode(self, ids: list[bytes]) -> list[memoryview]:
        """The bytes that the ids of each text stand for."""
        found = self.pieces.take(pa.array(np.frombuffer(b"".join(ids), self.kind)))
        bounds = np.cumsum([0, *map(len, ids)]) // 4
        ends = np.frombuffer(found.buffers()[1], np.int64)[: len(found) + 1][bounds].tolist() if len(found) else [0] * len(bounds)
        flat = memoryview(found.buffers()[2] or b"")
        return [flat[low:high] for low, high in zip(ends, ends[1:])]


@lru_cache(1)
def piece_coder(pieces: tuple[bytes, ...]) -> PieceCoder:
    """The coder of a Python worker, which keeps what it remembers from task to task."""
    return PieceCoder(pieces)


def read_rank_file(tokenizer_dir: str | None = None, name: str = RANK_FILE) -> list[bytes]:
    """The byte strings of a rank file in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return read_ranks(file.read())


def encode_documents(
    docs: DataFrame, pieces: list[bytes], id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True
) -> DataFrame:
    """``id_col, n_tokens, ids_sha256, decoded_sha256`` for each row, and ``ids`` if wanted.

    ``ids`` holds little-endian unsigned 32-bit integers. The digests are in
    lower-case hexadecimal, the first of ``ids``, the second of the bytes
    decoded from them. A null text counts as empty, which has no ids. Repeated
    rows give repeated results. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(pieces))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(shared.value)
        for batch in batches:
            for part in slices(batch, 1):
                ids = coder.encode(part.column(1))
                counts = [len(x) // 4 for x in ids]
                digests = [hashlib.sha256(x).hexdigest() for x in ids]
                decoded = [hashlib.sha256(x).hexdigest() for x in coder.decode(ids)]
                columns = [part.column(0), pa.array(counts, pa.int64()), pa.array(digests), pa.array(decoded)]
                names = ["id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if with_ids:
                    columns, names = [*columns, pa.array(ids, pa.binary())], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(columns, names)

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids binary" * with_ids
    return texts.mapInArrow(encode, schema).withColumnRenamed("id", id_col)
