"""Documents as token ids in seekable Zstandard files.

Each document is one independent Zstandard frame of its ids, and one more frame
holds the ids of the documents.  A table at the end of the file (a skippable
frame, in the published seekable format) has the sizes and the XXH64 checksum
of every frame, so a reader fetches and decompresses only the documents it is
asked for, and plain Zstandard tools can still unpack the whole file.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnkit.llm.text import arrow_batches, stored
from churnkit.llm.words import text_pieces
from churnkit.session import scratch_path

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
END_ID = 0
#: More text at a time repeats more words, which saves encoding, but takes more memory.
BLOCK_BYTES = 4 << 20
#: Encoded words that an encoder remembers before it starts anew.
KNOWN_WORDS = 1_000_000
#: Documents that a task holds at a time.
BATCH_ROWS = 1000
NO_ID = np.iinfo(np.int64).min
MANIFEST = "path string, part int, width int, n_docs long, n_tokens long"


class Encoder:
    """Encodes texts exactly as the tokenizer would, but remembers the words it has encoded.

    The tokenizer never joins characters across the start of a single space
    that follows a visible character, so a text may be cut there.  Texts with a
    space next to other white space are encoded whole.
    """

    _WHOLE = r"^ | $| [\s\x0b\x{85}\p{Z}]|[\s\x0b\x{85}\p{Z}] "

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        self.width = 2 if size <= 1 << 16 else 4
        self.opens_word = np.zeros(size, bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.opens_word[i] = token.startswith("Ġ")
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids, self.starts = {}, np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _numbers(self, words: list[str]) -> np.ndarray:
        """A number for each of some distinct words; ``ids[starts[number]:starts[number + 1]]`` encodes it after a space."""
        new = [word for word in words if word not in self.known]
        if len(self.known) + len(new) > KNOWN_WORDS:
            self._forget()
            new = words
        if new:
            ids = np.concatenate(self._whole([" " + " ".join(new[i : i + 500]) for i in range(0, len(new), 500)]))
            opens = np.flatnonzero(self.opens_word[ids])
            self.starts = np.concatenate([self.starts[:-1], len(self.ids) + np.append(opens, len(ids))])
            self.ids = np.concatenate([self.ids, ids])
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        out, group, size = [], [], 0
        for i, text in enumerate(texts):
            group.append(text)
            size += len(text)
            if size > 100_000 or i == len(texts) - 1:
                out += [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(group, add_special_tokens=False)]
                group, size = [], 0
        return out

    def _by_word(self, texts: pa.Array) -> list[np.ndarray]:
        split = pc.split_pattern(texts, " ")
        words = split.flatten().dictionary_encode()
        bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
        codes, distinct = words.indices.to_numpy(), words.dictionary.to_pylist()
        firsts = np.unique(codes[bounds[:-1]])  # the first word of a text has no space before it
        numbers = self._numbers(distinct)
        first_ids = self._whole([distinct[i] for i in firsts])
        first_lengths = np.array([len(x) for x in first_ids])
        starts = np.concatenate([self.starts[numbers], len(self.ids) + np.cumsum(first_lengths) - first_lengths])
        lengths = np.concatenate([self.starts[numbers + 1] - self.starts[numbers], first_lengths])
        ids = np.concatenate([self.ids, *first_ids])
        codes = codes.copy()
        codes[bounds[:-1]] = len(distinct) + np.searchsorted(firsts, codes[bounds[:-1]])
        out = []
        for rows in np.array_split(np.arange(len(texts)), len(codes) // 200_000 + 1):
            if len(rows):
                some = codes[bounds[rows[0]] : bounds[rows[-1] + 1]]
                ends = np.concatenate([[0], np.cumsum(lengths[some])])
                flat = ids[np.repeat(starts[some] - ends[:-1], lengths[some]) + np.arange(ends[-1])]
                out += np.split(flat, ends[bounds[rows[1:]] - bounds[rows[0]]])
        return out

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn; at most about ``BLOCK_BYTES`` of text are worked on at a time."""
        for block in text_pieces(texts, BLOCK_BYTES):
            yield from self._encode(pc.fill_null(texts.slice(block.first_row, len(block.offsets) - 1), ""))

    def _encode(self, texts: pa.Array) -> list[np.ndarray]:
        whole = pc.or_(pc.match_substring_regex(texts, self._WHOLE), pc.equal(pc.binary_length(texts), 0)).to_numpy(zero_copy_only=False)
        out: list[np.ndarray] = [None] * len(texts)
        for rows, encoded in (
            (np.flatnonzero(whole), lambda t: self._whole(t.to_pylist())),
            (np.flatnonzero(~whole), self._by_word),
        ):
            if len(rows):
                for row, ids in zip(rows, encoded(texts.take(pa.array(rows))), strict=True):
                    out[row] = ids
        return out


@cache
def _encoder(path: str) -> Encoder:
    """One encoder for each worker process.  It starts no threads, since Spark runs a task on every core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(path)


def _file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (pyarrow.fs.LocalFileSystem(), path)


class FrameWriter:
    """Writes frames to an open file, and the seek table when closed."""

    def __init__(self, file):
        self.file, self.table, self.frames = file, bytearray(), 0
        self.compressor = zstandard.ZstdCompressor(level=3)

    def add(self, data: bytes) -> None:
        packed = self.compressor.compress(data)
        self.file.write(packed)
        self.table += struct.pack("<III", len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF)
        self.frames += 1

    def close(self) -> None:
        footer = struct.pack("<IBI", self.frames, 0x80, SEEKABLE_MAGIC)
        self.file.write(struct.pack("<II", SKIPPABLE_MAGIC, len(self.table) + len(footer)) + self.table + footer)
        self.file.close()


class FrameReader:
    """Reads single frames of a file through its seek table."""

    def __init__(self, file):
        self.file = file
        size = file.size()
        file.seek(size - 9)
        frames, _, magic = struct.unpack("<IBI", file.read(9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("no seek table at the end of the file")
        file.seek(size - 9 - 12 * frames)
        self.table = np.frombuffer(file.read(12 * frames), np.dtype([("packed", "<u4"), ("size", "<u4"), ("check", "<u4")]))
        self.starts = np.concatenate([[0], np.cumsum(self.table["packed"], dtype=np.int64)])
        self.decompressor = zstandard.ZstdDecompressor()

    def frame(self, i: int) -> bytes:
        self.file.seek(int(self.starts[i]))
        size, check = int(self.table["size"][i]), int(self.table["check"][i])
        data = self.decompressor.decompress(self.file.read(int(self.table["packed"][i])), max_output_size=size)
        if len(data) != size or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != check:
            raise ValueError(f"frame {i} is damaged")
        return data


def write_token_files(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write ``docs`` in ascending ``doc_id`` order to the shared folder; returns the list of files.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    A null text is encoded as an empty one, and ``END_ID`` ends every document.
    Each attempt of a task writes a file of its own, and only files of finished
    tasks are listed.
    """
    folder = scratch_path(docs.sparkSession, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, doc_ids, total = None, None, [], 0
        part = TaskContext.get().partitionId()
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                encoder = _encoder(tokenizer)
                path = f"{folder}/part-{part:05d}-{uuid.uuid4().hex}.zst"
                fs, local = _file_system(path)
                fs.create_dir(local.rpartition("/")[0], recursive=True)
                writer = FrameWriter(fs.open_output_stream(local, compression=None))
            doc_ids.append(pc.fill_null(batch.column("doc_id"), NO_ID).to_numpy())
            for ids in encoder.encode(batch.column("text")):
                writer.add(np.append(ids, END_ID).astype(f"<u{encoder.width}").tobytes())
                total += len(ids) + 1
        if writer is not None:
            doc_ids = np.concatenate(doc_ids)
            writer.add(doc_ids.astype("<i8").tobytes())
            writer.close()
            row = {"path": path, "part": part, "width": encoder.width, "n_docs": len(doc_ids), "n_tokens": total}
            yield pa.RecordBatch.from_pylist([row], pa.schema([("path", pa.string()), ("part", pa.int32()), ("width", pa.int32()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    with arrow_batches(docs.sparkSession, BATCH_ROWS):
        return stored(ordered.mapInArrow(write, MANIFEST), "token-manifest")


def read_token_files(files: DataFrame, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id, start, ids`` of all documents, or of those asked for.

    ``ids`` has the token ids as little-endian unsigned 32-bit integers, and
    ``start`` counts the ids of all documents before this one.
    """
    wanted = None if doc_ids is None else np.array(doc_ids, np.int64)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                fs, local = _file_system(row["path"])
                with fs.open_input_file(local) as file:
                    reader = FrameReader(file)
                    ids = np.frombuffer(reader.frame(row["n_docs"]), "<i8")
                    counts = reader.table["size"][:-1].astype(np.int64) // row["width"]
                    starts = row["before"] + np.cumsum(counts) - counts
                    frames = np.arange(len(ids)) if wanted is None else np.flatnonzero(np.isin(ids, wanted))
                    for some in np.array_split(frames, max(1, len(frames) // 500)):
                        data = [np.frombuffer(reader.frame(i), f"<u{row['width']}").astype("<u4").tobytes() for i in some]
                        yield pa.record_batch(
                            [pa.array(ids[some], mask=ids[some] == NO_ID), pa.array(starts[some]), pa.array(data, pa.binary())],
                            ["doc_id", "start", "ids"],
                        )

    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.withColumn("before", F.coalesce(before, F.lit(0)))
    return placed.repartition(max(1, files.count()), "path").mapInArrow(read, "doc_id long, start long, ids binary")
