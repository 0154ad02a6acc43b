"""Token ids in Arrow files of equal-length sequences.

Each file holds record batches with two fixed-size-list columns, the ids and
the mask of real tokens, so that sequence ``i`` is found by arithmetic and read
without copying. A smaller index file beside it says where each document lies.
Documents follow each other in ascending id over all files; only the last
sequence of a file is padded.
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskstream.llm.storage import read_corpus, spread_files, stored, texts
from riskstream.session import new_run_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
END = array("H", [END_ID]).tobytes()
SEQUENCE, SEQUENCES_PER_BATCH = 1024, 256

SCHEMA = pa.schema([("input_ids", pa.list_(pa.uint16(), SEQUENCE)),
                    ("attention_mask", pa.list_(pa.bool_(), SEQUENCE))])
INDEX = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
MANIFEST = "path string, first_id bigint, n_tokens bigint"


#: The tokenizer's split of Latin-1 text, with its spaces, letters and numbers spelt out.
LATIN = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-zªµºÀ-ÖØ-öø-ÿ]+| ?[0-9²³¹¼½¾]+"
    r"| ?[^\t-\r \x85\xa0A-Za-zªµºÀ-ÖØ-öø-ÿ0-9²³¹¼½¾]+"
    r"|[\t-\r \x85\xa0]+(?![^\t-\r \x85\xa0])|[\t-\r \x85\xa0]+")
#: Texts with control or further characters, or with what may be a special token.
OTHER = re.compile(r"[\x00-\x08\x0E-\x1F\x7F\u0100-\U0010FFFF]|<[|]")
#: Encoded words that a worker keeps; beyond it, it starts afresh.
MAX_WORDS = 1_000_000


class WordEncoder:
    """Encodes texts with the tokenizer, each distinct word of plain text once."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("H", e.ids).tobytes() for e in found]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as unsigned 16-bit integers."""
        parts = [None if OTHER.search(t) else LATIN.findall(t) for t in texts]
        if len(self.words) > MAX_WORDS:
            self.words.clear()
        new = [*set().union(*filter(None, parts)).difference(self.words)]
        self.words.update(zip(new, self._encode(new)))
        whole = iter(self._encode([t for t, part in zip(texts, parts) if part is None]))
        known = self.words.__getitem__
        return [next(whole) if part is None else b"".join(map(known, part)) for part in parts]


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """The encoder of this worker; its words serve all tasks that it runs."""
    return WordEncoder(path)


def record_batch(ids: np.ndarray) -> pa.RecordBatch:
    """Ids as whole sequences; what the last one lacks is padded and masked."""
    mask = np.zeros(-(-len(ids) // SEQUENCE) * SEQUENCE, bool)
    mask[:len(ids)] = True
    padded = np.zeros(len(mask), np.uint16)
    padded[:len(ids)] = ids
    return pa.record_batch([pa.FixedSizeListArray.from_arrays(pa.array(x), SEQUENCE)
                            for x in (padded, mask)], schema=SCHEMA)


def _write(batches: Iterator[pa.RecordBatch], folder: str, tokenizer_file: str
           ) -> Iterator[pa.RecordBatch]:
    """Write one file for the rows of a task, under a name of this attempt alone."""
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    path, size = f"{root}/{uuid.uuid4().hex}", SEQUENCE * SEQUENCES_PER_BATCH
    doc_ids, lengths, waiting, held = [], [], [], 0
    with store.open_output_stream(f"{path}.arrow") as out, pa.ipc.new_file(out, SCHEMA) as writer:
        for batch in batches:
            doc_ids += batch["doc_id"].to_pylist()
            for encoded in encoder(tokenizer_file).encode(batch["text"].to_pylist()):
                ids = np.frombuffer(encoded + END, np.uint16)
                lengths.append(len(ids))
                waiting.append(ids)
                held += len(ids)
            if held >= size:
                ids = np.concatenate(waiting)
                for start in range(0, held - held % size, size):
                    writer.write_batch(record_batch(ids[start:start + size]))
                waiting, held = [ids[held - held % size:]], held % size
        if held:
            writer.write_batch(record_batch(np.concatenate(waiting)))
    if doc_ids:
        ends = np.cumsum(lengths)
        index = pa.table([pa.array(doc_ids, pa.int64()), ends - lengths, lengths], schema=INDEX)
        with store.open_output_stream(f"{path}.index.arrow") as out:
            with pa.ipc.new_file(out, INDEX) as writer:
                writer.write_table(index)
        yield pa.record_batch([[f"{folder}/{path.rsplit('/', 1)[1]}"], pa.array(doc_ids[:1], pa.int64()),
                               ends[-1:]], ["path", "first_id", "n_tokens"])


class TokenFile:
    """Random access to the sequences and documents of one file."""

    def __init__(self, path: str):
        store, own = fs.FileSystem.from_uri(path)
        local = isinstance(store, fs.LocalFileSystem)
        opened = (lambda p: pa.memory_map(p)) if local else store.open_input_file
        self.reader = pa.ipc.open_file(opened(f"{own}.arrow"))
        self.index = pa.ipc.open_file(opened(f"{own}.index.arrow")).read_all()
        self.opened: tuple[int, np.ndarray] | None = None

    def batch(self, number: int) -> np.ndarray:
        """Ids of one record batch; the last one stays open for the next document."""
        if self.opened is None or self.opened[0] != number:
            self.opened = number, self.reader.get_batch(number).column(0).flatten().to_numpy()
        return self.opened[1]

    def sequence(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Ids and mask of one sequence, without copying them."""
        batch, row = divmod(number, SEQUENCES_PER_BATCH)
        ids, mask = self.reader.get_batch(batch).columns
        return ids[row].values.to_numpy(), mask[row].values

    def tokens(self, start: int, count: int) -> np.ndarray:
        """Ids ``start`` to ``start + count`` of the file."""
        size = SEQUENCE * SEQUENCES_PER_BATCH
        first, last = start // size, (start + count - 1) // size
        parts = [self.batch(i) for i in range(first, last + 1)]
        joined = parts[0] if len(parts) == 1 else np.concatenate(parts)
        return joined[start - first * size:start - first * size + count]


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str) -> DataFrame:
    """Write the documents' ids below ``folder``; return the files in order.

    Null and empty texts have only the end id; documents without an id come
    first. The result names only files of
    tasks that succeeded, with the number of ids in all files before each.
    """
    ordered = texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = stored(ordered.mapInArrow(partial(_write, folder=folder,
                                              tokenizer_file=tokenizer_file), MANIFEST),
                   "token-file-list")
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("before", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, before in (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))):
        file = TokenFile(path)
        starts, counts = (file.index[name].to_numpy() for name in ("start", "n_tokens"))
        sums = [crc32(file.tokens(start, count).astype("<u4").tobytes())
                for start, count in zip(starts.tolist(), counts.tolist())]
        yield from pa.table([file.index["doc_id"], starts + before, counts, pa.array(sums, pa.int64())],
                            ["doc_id", "start", "n_tokens", "ids_crc32"]).to_batches()


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's ids lie in the written token files, with their checksum."""
    files = write_token_files(read_corpus(spark, data_dir), new_run_dir(spark, "token-files"),
                              os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return spread_files(files.select("path", "before")).mapInArrow(
        _read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
