"""Token ids as equal-length sequences in Arrow stream files.

Documents are range-partitioned and sorted by doc_id; every partition becomes
one stream file of sequences. A sequence is a fixed-size list of ids next to
a fixed-size list of mask bits (false for the padding at a file's end). All
record batches but the last have the same number of sequences, and nothing is compressed, so a
memory-mapped file gives any sequence without a copy. A second, small stream
file lists the documents with their token counts. Files are written under a
name of the attempt and then renamed, so a task that runs again replaces its own file whole.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.splitting import CharacterClasses, Splitter, added_tokens, character_classes, check_supported

BATCH_SEQUENCES = 256
# A worker forgets the pieces it knows beyond this size, and starts to learn them again.
KNOWN_BYTES = 48 << 20


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct piece of text only once."""

    def __init__(self, tokenizer_json: str, classes: CharacterClasses, end_id: int) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark has a task for every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.added = added_tokens(check_supported(tokenizer_json))
        self.splitter = Splitter(classes)
        self.dtype = np.uint16 if max(self.tokenizer.get_vocab_size(), end_id) <= 65536 else np.uint32
        self.end = end_id
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_binary())
        self.ids = pa.array([], pa.large_list(pa.from_numpy_dtype(self.dtype)))

    def _places(self, pieces: pa.Array) -> np.ndarray:
        """Where in ``self.ids`` the ids of each of these distinct pieces are."""
        if self.known.nbytes + self.ids.nbytes > KNOWN_BYTES:
            self._forget()
        places = pc.fill_null(pc.index_in(pieces, value_set=self.known), -1).to_numpy().astype(np.int64)
        unknown = np.flatnonzero(places < 0)
        places[unknown] = len(self.known) + np.arange(len(unknown))
        new = pieces.take(pa.array(unknown))
        strings, learnt = new.cast(pa.large_string()), [self.ids]
        for at in range(0, len(new), 10_000):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(strings.slice(at, 10_000).to_pylist(), add_special_tokens=False)]
            learnt.append(pa.LargeListArray.from_arrays(np.r_[0, np.cumsum([*map(len, found)])],
                                                        np.fromiter(chain.from_iterable(found), self.dtype)))
        self.known, self.ids = pa.concat_arrays([self.known, new]), pa.concat_arrays(learnt)
        return places

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of every text with the end id behind them; a null text has the end id alone."""
        encoded = [np.array([self.end], self.dtype)] * len(texts)
        for strings, parts in self.splitter.shared_pieces(texts):
            places = self._places(strings)
            sizes = pc.list_value_length(self.ids).to_numpy()[places]
            for first, order, before in parts:
                bounds = np.r_[0, np.cumsum(sizes[order])][before]
                flat = np.insert(self.ids.take(pa.array(places[order])).flatten().to_numpy(), bounds[1:], self.end)
                bounds = bounds + np.arange(len(bounds))
                encoded[first:first + len(before) - 1] = map(flat.__getitem__, map(slice, bounds[:-1], bounds[1:]))
        if self.added:
            for row in np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, self.added.pattern), False)):
                whole = self.tokenizer.encode(texts[row].as_py(), add_special_tokens=False)
                encoded[row] = np.array([*whole.ids, self.end], self.dtype)
        return encoded


_encoders: dict[tuple[str, int], TextEncoder] = {}


def _encoder(key: tuple[str, int], tokenizer_json: str, classes: CharacterClasses) -> TextEncoder:
    """This worker process's encoder, kept for its next tasks."""
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(tokenizer_json, classes, key[1])
    return _encoders[key]


def _schema(dtype: type, length: int) -> pa.Schema:
    return pa.schema([("input_ids", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length))])


class _SequenceFile:
    """Cuts ids into sequences and writes them in batches of ``BATCH_SEQUENCES``."""

    def __init__(self, sink, dtype: type, length: int) -> None:
        self.schema, self.length, self.size = _schema(dtype, length), length, length * BATCH_SEQUENCES
        self.writer = pa.ipc.new_stream(sink, self.schema)
        self.dtype, self.parts, self.held = dtype, [], 0

    def add(self, ids: np.ndarray) -> None:
        self.parts.append(ids)
        self.held += len(ids)
        if self.held >= self.size:
            joined = np.concatenate(self.parts)
            full = len(joined) - len(joined) % self.size
            for at in range(0, full, self.size):
                self._write(joined[at:at + self.size])
            self.parts, self.held = [joined[full:].copy()], len(joined) - full

    def _write(self, ids: np.ndarray) -> None:
        padding = -len(ids) % self.length
        mask = np.arange(len(ids) + padding) < len(ids)
        ids = np.concatenate([ids, np.zeros(padding, self.dtype)])
        self.writer.write_batch(pa.record_batch([pa.FixedSizeListArray.from_arrays(pa.array(a), self.length)
                                                 for a in (ids, mask)], schema=self.schema))

    def close(self) -> None:
        if self.held:
            self._write(np.concatenate(self.parts))
        self.writer.close()


def write_sequences(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, length: int = 2048) -> DataFrame:
    """Write the texts of ``docs`` below ``folder``; gives (part, file, first_token, n_tokens, n_docs) per file.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Every
    text's ids are followed by ``end_id``; a null text counts as empty, and so
    is only that id. Documents lie in ascending order of doc_id over the files in
    order of ``part``; ``first_token`` counts the ids in earlier files, without
    padding. ``folder`` must be reachable from every executor. An empty table writes no file.
    """
    key, classes = (sha256(tokenizer_json.encode()).hexdigest(), end_id), character_classes(tokenizer_json)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, ids, counts = TaskContext.get().partitionId(), [], []
        store, root = fs.FileSystem.from_uri(folder)
        name = f"{root}/part-{part:06d}"
        attempt = f"{root}/.part-{part:06d}-{uuid.uuid4().hex}"
        sink = target = None
        for batch in batches:
            if not len(batch):
                continue
            if target is None:
                encoder = _encoder(key, tokenizer_json, classes)
                store.create_dir(root, recursive=True)
                sink = store.open_output_stream(f"{attempt}.arrow")
                target = _SequenceFile(sink, encoder.dtype, length)
            ids.extend(batch.column("doc_id").to_pylist())
            for tokens in encoder.encode(batch.column("text")):
                target.add(tokens)
                counts.append(len(tokens))
        if target is None:
            return
        target.close()
        sink.close()
        listing = pa.table({"doc_id": pa.array(ids, pa.int64()), "n_tokens": pa.array(counts, pa.int64())})
        with store.open_output_stream(f"{attempt}.docs.arrow") as out, pa.ipc.new_stream(out, listing.schema) as writer:
            writer.write_table(listing, max_chunksize=65536)
        for ending in (".docs.arrow", ".arrow"):
            store.move(attempt + ending, name + ending)
        yield pa.record_batch([[part], [f"part-{part:06d}"], [sum(counts)], [len(ids)]],
                              ["part", "file", "n_tokens", "n_docs"])

    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    written = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
               .mapInArrow(write, "part long, file string, n_tokens long, n_docs long").collect())
    rows, first = [], 0
    for r in sorted(written):  # one row per file
        rows.append((r.part, r.file, first, r.n_tokens, r.n_docs))
        first += r.n_tokens
    return spark.createDataFrame(rows, "part long, file string, first_token long, n_tokens long, n_docs long")


def sequence(folder: str, file: str, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
    """(ids, mask) of one sequence of a file; on a local disk both are views of the mapped file.

    All batches before a file's last have the same length in bytes, so the batch's place is computed, not searched.
    """
    store, root = fs.FileSystem.from_uri(folder)
    path = f"{root}/{file}.arrow"
    with pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path) as source:
        schema = pa.ipc.read_schema(source)
        start = source.tell()
        if number >= BATCH_SEQUENCES:
            pa.ipc.read_message(source)
            source.seek(start + number // BATCH_SEQUENCES * (source.tell() - start))
        batch = pa.ipc.read_record_batch(pa.ipc.read_message(source), schema)
    row = number % BATCH_SEQUENCES
    return batch.column("input_ids")[row].values.to_numpy(), batch.column("mask")[row].values


def read_documents(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, from the files alone.

    ``files`` is what ``write_sequences`` gave. ``start`` counts the ids of all
    documents before; ``ids_crc32`` is the unsigned CRC-32 of a document's ids as
    little-endian 32-bit integers. A file is read batch by batch.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for files_batch in batches:
            for file in files_batch.to_pylist():
                start = file["first_token"]
                with (store.open_input_file(f"{root}/{file['file']}.arrow") as a, pa.ipc.open_stream(a) as sequences,
                      store.open_input_file(f"{root}/{file['file']}.docs.arrow") as b, pa.ipc.open_stream(b) as listing):
                    ids, at = np.zeros(0, np.uint32), 0
                    for docs in listing:
                        sums = []
                        for count in docs.column("n_tokens").to_pylist():
                            total = 0
                            while count:
                                if at == len(ids):
                                    batch = sequences.read_next_batch()
                                    mask = batch.column("mask").flatten().to_numpy(zero_copy_only=False)
                                    ids, at = batch.column("input_ids").flatten().to_numpy()[mask].astype("<u4"), 0
                                here = ids[at:at + count]
                                total = zlib.crc32(here, total)
                                at, count = at + len(here), count - len(here)
                            sums.append(total)
                        counts = docs.column("n_tokens").to_numpy()
                        starts = start + np.cumsum(counts) - counts
                        start += int(counts.sum())
                        yield pa.record_batch([docs.column("doc_id"), pa.array(starts), docs.column("n_tokens"),
                                               pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (files.repartition(max(files.count(), 1))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
