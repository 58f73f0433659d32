"""Token ids in files of compressed byte planes.

Ids go out in chunks of a fixed number of ids. Each chunk is transposed, so that all first
bytes of its ids lie together, then all second bytes and so on, and every plane is
compressed on its own: the high planes hardly vary and shrink to almost nothing. A file ends
with an index of its chunks and of its documents, so any document can be read alone.

    chunk planes ... | index (zstandard) | index length (8 bytes) | b"IDPLANE1"

The index is three arrays of 64-bit numbers: the counts of chunks and documents, the planes'
lengths, and for each document its id (null as the least number) and how many ids it has.
"""

from __future__ import annotations

import os
import re
import struct
import unicodedata
import zlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronofold.llm import files

MAGIC = b"IDPLANE1"
CHUNK_IDS = 1 << 18
PLANES = 4
NULL_ID = -(1 << 63)
#: Words whose ids a task remembers; the memory starts anew beyond it (about 400 MB).
MOST_WORDS = 2_000_000
#: Stands between words that are encoded in one go.
SEPARATOR = b"|"
#: Letters with marks after them. The marks are a piece of their own.
_MARKED = re.compile(rb"([a-z\x80-\xff]+)([!#$%&*,.:;?]+)")
#: Words on which a tokenizer shows that it parts letters from marks and does nothing else to them.
_SAMPLES = ["word", "straße", "été", "слово", "word$$$", "été.", "a,"]


class WordEncoder:
    """Encodes texts word by word with a tokenizer that never joins across white space.

    Ids of words seen before are looked up, which gives the same ids as encoding whole texts
    for tokenizers that split at white space and lower-case.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer, self.known = Tokenizer.from_file(path), {}
        alone = np.frombuffer(self._ids(SEPARATOR.decode()), "<u4")
        self.separator = alone[0] if len(alone) == 1 else None
        # The same model without the steps that clean and part texts, which plain words don't need.
        self.letters = Tokenizer.from_file(path)
        self.letters.normalizer = None
        self.letters.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.parts_marks = all(self._ids(w) == b"".join(self._ids(p, self.letters) for p in re.findall(r"\w+|\W+", w)) for w in _SAMPLES)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        split = []
        for text in texts:
            raw = (text or "").encode("utf-8", "replace")
            # Special tokens are case-sensitive, so texts that may hold one stay as they are.
            split.append((raw if b"<|" in raw else raw.lower()).split())
        if len(self.known) > MOST_WORDS:
            self.known.clear()
        new = [w for w in set().union(*split) if w not in self.known]
        marked = [(w, m[1], m[2]) for w in new if (m := _MARKED.fullmatch(w)) and m[1].decode().isalpha()] if self.parts_marks else []
        wanted = set(new).difference(w for w, _, _ in marked).union(p for _, *parts in marked for p in parts if p not in self.known)
        letters = {w for w in wanted if self._is_plain(w.decode())} if self.parts_marks else set()
        plain = [w for w in wanted - letters if SEPARATOR not in w and b"<|" not in w]
        simple = [w for w in letters if w.isascii()]
        model = self.letters.model
        for w in simple:
            ids = [t.id for t in model.tokenize(w.decode())]
            self.known[w] = struct.pack(f"<{len(ids)}I", *ids)
        for group, tokenizer in ((list(letters.difference(simple)), self.letters), (plain, self.tokenizer)):
            for at in range(0, len(group), 500):
                self._encode_together(group[at:at + 500], tokenizer)
        self.known.update((w, self.known[word] + self.known[marks]) for w, word, marks in marked)
        for w in set(new).difference(self.known) if len(plain) + len(letters) < len(wanted) else ():
            self.known[w] = self._ids(w.decode())
        return [b"".join(map(self.known.__getitem__, ws)) for ws in split]

    @staticmethod
    def _is_plain(word: str) -> bool:
        """Whether a word is one run of letters that lower-casing and composing leave as it is."""
        return word.isalpha() and word == word.lower() and unicodedata.is_normalized("NFC", word)

    def _ids(self, text: str, tokenizer=None) -> bytes:
        return np.array((tokenizer or self.tokenizer).encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def _encode_together(self, words: list[bytes], tokenizer) -> None:
        """Encode words in one text, which costs less than one by one, and cut its ids at the separators."""
        ids = np.frombuffer(self._ids((b" " + SEPARATOR + b" ").join(words).decode(), tokenizer), "<u4")
        cuts = np.nonzero(ids == self.separator)[0] if self.separator is not None else []
        if len(cuts) == len(words) - 1:
            data, ends = ids.tobytes(), [*(4 * cuts).tolist(), 4 * len(ids)]
            self.known.update((w, data[a:b]) for w, a, b in zip(words, [0, *(e + 4 for e in ends)], ends))
        else:
            self.known.update((w, self._ids(w.decode(), tokenizer)) for w in words)


#: Kept by each Python worker over its tasks.
_encoders: dict[str, WordEncoder] = {}


class PlaneWriter:
    """Writes one file of documents' ids."""

    def __init__(self, out):
        self.out, self.held, self.size = out, [], 0
        self.lengths: list[int] = []
        self.documents: list[tuple[int, int]] = []
        self.packer = zstandard.ZstdCompressor(level=3)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.documents.append((NULL_ID if doc_id is None else doc_id, len(ids) // 4))
        self.held.append(ids)
        self.size += len(ids)
        if self.size >= 4 * CHUNK_IDS:
            data = b"".join(self.held)
            whole = len(data) - len(data) % (4 * CHUNK_IDS)
            for at in range(0, whole, 4 * CHUNK_IDS):
                self._chunk(data[at:at + 4 * CHUNK_IDS])
            self.held, self.size = [data[whole:]], len(data) - whole

    def _chunk(self, data: bytes) -> None:
        for plane in np.frombuffer(data, np.uint8).reshape(-1, PLANES).T:
            packed = self.packer.compress(plane.tobytes())
            self.lengths.append(len(packed))
            self.out.write(packed)

    def close(self) -> None:
        if self.size:
            self._chunk(b"".join(self.held))
        index = np.concatenate([np.array([len(self.lengths) // PLANES, len(self.documents), *self.lengths], "<i8"),
                                np.array(self.documents, "<i8").reshape(-1)]).tobytes()
        packed = self.packer.compress(index)
        self.out.write(packed + len(packed).to_bytes(8, "little") + MAGIC)
        self.out.close()


def read_file(path: str) -> Iterator[tuple[int | None, int, bool, bytes]]:
    """The documents of a file in order, as (doc_id, ids in all, whether this is the last part,
    ids). A document that spans chunks comes in parts, so one chunk is held at a time."""
    unpack = zstandard.ZstdDecompressor()
    with files.open_random(path) as data:
        size = data.size()
        data.seek(size - 16)
        tail = data.read(16)
        if tail[8:] != MAGIC:
            raise ValueError(f"{path} is not a complete file of token ids")
        length = int.from_bytes(tail[:8], "little")
        data.seek(size - 16 - length)
        index = np.frombuffer(unpack.decompress(data.read(length)), "<i8")
        chunks, documents = int(index[0]), int(index[1])
        lengths = index[2:2 + chunks * PLANES].reshape(-1, PLANES).tolist()
        data.seek(0)
        ids, at = b"", 0
        chunk = iter(lengths)
        for doc_id, n in index[2 + chunks * PLANES:].reshape(documents, 2).tolist():
            own, left = None if doc_id == NULL_ID else doc_id, 4 * n
            while True:
                part = ids[at:at + left]
                at, left = at + len(part), left - len(part)
                yield own, n, not left, part
                if not left:
                    break
                planes = [np.frombuffer(unpack.decompress(data.read(k)), np.uint8) for k in next(chunk)]
                ids, at = np.stack(planes, axis=1).tobytes(), 0


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 2, as_stored: bool = False) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) and write their ids in ascending doc_id order.

    Every document ends with ``end_id``; null and empty texts have only that. Rows that share
    a doc_id stay rows of their own, in the order of their texts; null doc_ids come first.
    Returns a row per file: ``path``, ``first_id``, ``file_no`` and ``start``, the number of ids
    in all files before it. Files are ranges of doc_ids, so only this small table is ranked.

    With ``as_stored``, ``docs`` must be read from Parquet files, and their order is kept
    instead: files by name, then rows by place. No text is shuffled; each unbroken run of
    rows that a task reads becomes a file of ids.
    """
    ending = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _encoders:
            _encoders[tokenizer] = WordEncoder(tokenizer)
        encoder = _encoders[tokenizer]
        writer = path = first = begun = last = None
        n = 0

        def finish() -> pa.RecordBatch:
            writer.close()
            return pa.RecordBatch.from_pydict({"path": [path], "part": [begun[0]], "place": pa.array([begun[1]], pa.int64()),
                                               "first_id": pa.array([first], pa.int64()), "n_ids": [n]})

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                keys = part["doc_id"].to_pylist()
                places = zip(part["part"].to_pylist(), part["place"].to_pylist()) if as_stored else repeat(("", TaskContext.get().partitionId()))
                for key, place, ids in zip(keys, places, encoder.encode(part["text"].to_pylist())):
                    if writer is None or (as_stored and place != (last[0], last[1] + 1)):
                        if writer is not None:
                            yield finish()
                        path, out = files.create(folder, ".ids")
                        writer, first, begun, n = PlaneWriter(out), key, place, 0
                    writer.add(key, ids + ending)
                    n += len(ids) // 4 + 1
                    last = place
        if writer is not None:
            yield finish()

    if as_stored:
        ordered = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("part"), F.col("_metadata.row_index").alias("place"))
    else:
        ordered = docs.select("doc_id", "text").repartitionByRange(F.col("doc_id").asc_nulls_first()).sortWithinPartitions(
            F.col("doc_id").asc_nulls_first(), "text")
    written = ordered.mapInArrow(write, "path string, part string, place long, first_id long, n_ids long").checkpoint()
    order = Window.orderBy("part", "place")
    return written.select("path", "first_id", F.row_number().over(order).alias("file_no"),
                          (F.sum("n_ids").over(order) - F.col("n_ids")).alias("start"))


def read_documents(token_files: DataFrame) -> DataFrame:
    """Every document in the files: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                rows, crc = [], 0
                for doc_id, n, last, ids in read_file(path):
                    crc = zlib.crc32(ids, crc)
                    if last:
                        rows.append((doc_id, start, n, crc))
                        start, crc = start + n, 0
                    if len(rows) == 50_000:
                        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), schema.types)], schema=schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), schema.types)], schema=schema)

    spread = token_files.select("path", "start").repartition(F.col("path"))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
