"""Token ids in length-delimited binary record files, with an offset index for shuffled reads.

A record file is a sequence of frames::

    length   8 bytes, little-endian, of the payload
    check    4 bytes, masked CRC-32 of the length bytes
    payload
    check    4 bytes, masked CRC-32 of the payload

A payload is one document: a byte that tells whether its id is known, the id in
8 bytes, then its token ids as little-endian unsigned integers of 2 bytes (4
for vocabularies over 65,536). The checksum is masked (rotated and shifted by a
constant) so that a payload that itself holds frames can't pass for a frame.
Beside each ``.rec`` file an ``.idx`` file holds the token width and then every
frame's offset, 8 bytes each, so a reader can take frames in any order.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.corpus import stored
from starloom.session import shuffle_partitions

_LENGTH, _CHECK, _HEAD = struct.Struct("<Q"), struct.Struct("<I"), struct.Struct("<?q")
#: Most pieces, and most words, whose ids a task keeps.
_CACHED = 600_000
_ACCENTED = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿß"
_PLAIN = re.compile(rf"([A-Za-z{_ACCENTED}{_ACCENTED[:-2].upper()}]+)([.,]?)")


class RecordError(ValueError):
    """A record file that is cut off or whose bytes don't match their checksum."""


def masked_crc(data: bytes) -> int:
    """CRC-32 rotated right by 15 bits plus a constant."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One payload with its length and checksums."""
    length = _LENGTH.pack(len(payload))
    return b"".join([length, _CHECK.pack(masked_crc(length)), payload, _CHECK.pack(masked_crc(payload))])


def read_frame(file: BinaryIO) -> bytes | None:
    """The payload at the file's position, or None at its end."""
    head = file.read(12)
    if not head:
        return None
    if len(head) < 12 or _CHECK.unpack(head[8:])[0] != masked_crc(head[:8]):
        raise RecordError("damaged record length")
    size = _LENGTH.unpack(head[:8])[0]
    body = file.read(size + 4)
    if len(body) < size + 4 or _CHECK.unpack(body[size:])[0] != masked_crc(body[:size]):
        raise RecordError("damaged record")
    return body[:size]


class TokenRecord(NamedTuple):
    """One document read back from a record file."""

    doc_id: int | None
    ids: np.ndarray


def unpack(payload: bytes, width: int) -> TokenRecord:
    known, doc_id = _HEAD.unpack_from(payload)
    return TokenRecord(doc_id if known else None, np.frombuffer(payload, f"<u{width}", offset=_HEAD.size))


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system behind a path or URI, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def read_index(path: str) -> tuple[int, np.ndarray]:
    """Token width and frame offsets of a record file."""
    store, local = open_store(path.removesuffix(".rec") + ".idx")
    with store.open_input_stream(local) as f:
        width, *offsets = np.frombuffer(f.read(), "<u8")
    return int(width), np.array(offsets, np.int64)


def read_record(path: str, offset: int, width: int) -> TokenRecord:
    """The document whose frame starts at ``offset``."""
    store, local = open_store(path)
    with store.open_input_file(local) as f:
        f.seek(int(offset))
        return unpack(read_frame(f), width)


class Encoder:
    """Token ids of texts, with the pieces between spaces encoded once and kept.

    No token of the vocabulary spans a space or a line end, so a text's ids are
    those of its pieces in a row. Plain words, with or without a full stop or
    comma, skip the normaliser and splitter, which would leave them as they are
    but for case, and go to the tokenizer's model at once.
    """

    def __init__(self, tokenizer_file: str, end_id: int) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self.width = 2 if self._tokenizer.get_vocab_size() <= 1 << 16 else 4
        self._end = self._bytes([end_id])
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._letters = {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in _ACCENTED}
        self._marks = {mark: self._whole(mark) for mark in ("", ".", ",")}
        self._pieces: dict[str, bytes] = {"": b""}
        self._words: dict[str, bytes] = {}
        # Only for vocabularies that lower-case words and split marks off.
        self._direct = all(self._word(w.lower()) + self._marks[m] == self._whole(w + m)
                           for w in ("Word", "ÉTÉ", "straße", "unlikeliest") for m in self._marks)

    def _bytes(self, ids: list[int]) -> bytes:
        return np.array(ids, f"<u{self.width}").tobytes()

    def _whole(self, text: str) -> bytes:
        return self._bytes(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _word(self, word: str) -> bytes:
        ids = self._words.get(word)
        if ids is None:
            if len(self._words) >= _CACHED:
                self._words.clear()
            letters = word if word.isascii() else word.translate(self._letters)
            ids = self._words[word] = self._bytes([t.id for t in self._tokenizer.model.tokenize(letters)])
        return ids

    def _piece(self, piece: str) -> bytes:
        plain = _PLAIN.fullmatch(piece) if self._direct else None
        return self._word(plain[1].lower()) + self._marks[plain[2]] if plain else self._whole(piece)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text and the end id, packed."""
        pieces = text.replace("\n", " ").split(" ")
        if len(self._pieces) >= _CACHED:
            self._pieces = {"": b""}
        for piece in set(pieces).difference(self._pieces):
            self._pieces[piece] = self._piece(piece)
        return b"".join([*map(self._pieces.__getitem__, pieces), self._end])


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str, end_id: int) -> Encoder:
    return Encoder(tokenizer_file, end_id)


def _write_part(batches: Iterator[pa.RecordBatch], out_dir: str, tokenizer_file: str,
                end_id: int) -> Iterator[pa.RecordBatch]:
    """Write one partition's documents to a record file and its index, and describe them."""
    encoder = _encoder(tokenizer_file, end_id)
    part = TaskContext.get().partitionId()
    store, folder = open_store(out_dir)
    store.create_dir(folder, recursive=True)
    name = f"part-{part:06d}-{uuid.uuid4().hex[:12]}"
    offsets, at, tokens = [encoder.width], 0, 0
    with store.open_output_stream(f"{folder}/{name}.rec") as out:
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encoder.encode(text or "")
                record = frame(_HEAD.pack(doc_id is not None, doc_id or 0) + ids)
                out.write(record)
                offsets.append(at)
                at += len(record)
                tokens += len(ids) // encoder.width
    with store.open_output_stream(f"{folder}/{name}.idx") as out:
        out.write(np.array(offsets, "<u8").tobytes())
    yield pa.RecordBatch.from_pydict({"part": [part], "path": [f"{out_dir}/{name}.rec"],
                                      "documents": [len(offsets) - 1], "tokens": [tokens]})


def write_token_records(docs: DataFrame, out_dir: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write the ids of every text in ascending doc_id order; one row per finished file.

    The rows (part, path, documents, tokens) are stored before they are returned.
    A retried task writes new files under names of its own, and only the files of
    the attempt that finished are listed. Null ids come first; rows that share an
    id are ordered by text, and an id with very many rows may span files.
    """
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text").asc()]

    ordered = (docs.select("doc_id", "text")
               .repartitionByRange(shuffle_partitions(docs.sparkSession), *order).sortWithinPartitions(*order))
    return stored(ordered.mapInArrow(lambda b: _write_part(b, out_dir, tokenizer_file, end_id),
                                     "part bigint, path string, documents bigint, tokens bigint"), "token-files")


def _read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of record files, each given with the number of ids before it."""
    for batch in batches:
        for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            width, offsets = read_index(path)
            store, local = open_store(path)
            with store.open_input_stream(local, buffer_size=1 << 20) as f:
                for at in range(0, len(offsets), 4096):
                    rows = []
                    for _ in offsets[at:at + 4096]:
                        doc_id, ids = unpack(read_frame(f), width)
                        rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                     names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_records(files: DataFrame) -> DataFrame:
    """Every document of the listed files: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it over all files in order;
    ``ids_crc32`` is taken over the ids as little-endian unsigned 32-bit integers.
    """
    before = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")

    listed = files.where(F.col("documents") > 0).select("path", before.alias("start"))
    return (listed.repartition(shuffle_partitions(files.sparkSession))
            .mapInArrow(lambda b: _read_parts(b), "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))
