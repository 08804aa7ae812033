"""Token ids of a corpus in ORC files, in document order.

Each file holds one range of document ids. ORC stores the ids run-length encoded in stripes that are
read in parallel; row indexes and a Bloom filter on the document id let a reader skip the stripes and
row groups that lack the documents it wants.
"""

from __future__ import annotations

import hashlib
import json
import os
import sys
import zlib
from collections.abc import Iterator
from types import ModuleType
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from pyspark.sql.window import Window

from gapmap.llm.pieces import PieceStore, slices, take_ids

#: Pieces of text that each worker knows the ids of at most, before it starts afresh.
KNOWN_PIECES = 300_000

#: Texts are encoded in slices of about this many bytes, which bounds the memory of a task.
SLICE_BYTES = 4 << 20

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.create.index": "true",
    "orc.row.index.stride": "10000",
    "orc.stripe.size": str(64 << 20),
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}

SCHEMA = "doc_id long, token_ids array<int>, n_tokens int, block int, block_offset long"


class ChunkEncoder:
    """Encodes texts with the tokenizers library, each distinct chunk between spaces once.

    Right for tokenizers that read lower case and whose words never contain a space or a line break, nor
    marks after letters or digits, so that the ids of the pieces in a row are those of the text.
    """

    #: Marks that end a chunk and are encoded apart from the letters or digits before them.
    MARKS = "!#$%&*,.:;?|"

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # words of the letters a to z need no normalizing and are never split, which saves half the time
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = WhitespaceSplit()
        vocabulary = self.tokenizer.get_vocab()
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.store = PieceStore(self._learn, KNOWN_PIECES)

    def _split(self, chunks: pa.Array) -> tuple[pa.Array, pa.Array]:
        """The chunks without the marks at their ends, and these marks."""
        stems = pc.utf8_rtrim(chunks, characters=self.MARKS)
        apart = pc.match_substring_regex(stems, "[0-9A-Za-z]$").to_numpy(zero_copy_only=False).copy()
        unsure = ~apart & pc.not_equal(stems, chunks).to_numpy(zero_copy_only=False)
        # a combining mark would join the marks
        apart[unsure] = [normalize("NFC", s).lower()[-1:].isalnum() for s in stems.filter(pa.array(unsure)).to_pylist()]
        marks = pc.if_else(pa.array(apart), pc.replace_substring_regex(chunks, f"(?s)^.*[^{self.MARKS}]", ""), "")
        stems = pc.if_else(pa.array(apart), stems, chunks)
        return pc.if_else(pc.ascii_is_alpha(stems), pc.ascii_lower(stems), stems), marks

    @staticmethod
    def _ids(tokenizer, texts: list[str], at_once: int) -> Iterator[np.ndarray]:
        """The ids of each text. The library's results take much memory, so only some are held at once."""
        for i in range(0, len(texts), at_once):
            for encoded in tokenizer.encode_batch_fast(texts[i : i + at_once], add_special_tokens=False):
                yield np.array(encoded.ids, dtype=np.int32)

    def _learn(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece. Words are encoded many at a time and told apart by the tokens that end a word."""
        found: dict[str, bytes] = {}
        words = [p for p in pieces if p.isalpha()]
        plain, accented = [w for w in words if w.isascii()], [w for w in words if not w.isascii()]
        for tokenizer, alike in ((self.plain, plain), (self.tokenizer, accented)):
            groups = [alike[i : i + 256] for i in range(0, len(alike), 256)]
            for group, ids in zip(groups, self._ids(tokenizer, [" ".join(g) for g in groups], 16)):
                ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
                if len(ends) == len(group):
                    data = ids.tobytes()
                    found.update((word, data[a:b]) for word, a, b in zip(group, [0, *ends], ends))
        others = [p for p in pieces if p not in found]
        found.update((piece, ids.tobytes()) for piece, ids in zip(others, self._ids(self.tokenizer, others, 4096)))
        return [found[p] for p in pieces]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin (and the last one's end)."""
        texts = texts.fill_null("").cast(pa.large_string())
        chunks = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = chunks.flatten().dictionary_encode()
        pieces = pa.concat_arrays(self._split(coded.dictionary)).dictionary_encode()
        stems_then_marks = self.store.find(pieces.dictionary)[pieces.indices.to_numpy()]
        ids, bounds = self.store.spell(stems_then_marks.reshape(2, -1).T.ravel())
        ids, bounds = take_ids(ids, bounds[::2], coded.indices.to_numpy())
        offsets = chunks.offsets.to_numpy()
        return ids, bounds[offsets - offsets[0]]


def worker_encoder(definition: str) -> ChunkEncoder:
    """The encoder of this Python worker. Workers serve many tasks, so the words they know are kept between them."""
    kept = vars(sys.modules.setdefault("_kept_token_encoders", ModuleType("_kept_token_encoders")))
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in kept:
        kept[key] = ChunkEncoder(definition)
    return kept[key]


def encode_slices(batches: Iterator[pa.RecordBatch], definition: str, end_id: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """(ids of documents, token ids in a row, bounds) for batches of (id, text), each text ended by `end_id`."""
    encoder = worker_encoder(definition)
    for batch in batches:
        for at, many in slices(batch.column(1), SLICE_BYTES):
            ids, bounds = encoder.encode(batch.column(1).slice(at, many))
            bounds = bounds + np.arange(len(bounds))
            ended = np.full(bounds[-1], end_id, dtype=np.int32)
            inside = np.ones(len(ended), dtype=bool)
            inside[bounds[1:] - 1] = False
            ended[inside] = ids
            yield batch.column(0).slice(at, many), ended, bounds


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encodes every whole text, ends it with `end_id`, and writes ORC files in ascending id order.

    A null text counts as empty. Rows without an id come first; rows with equal ids are ordered by
    text. Every row is written once. `folder` must not exist yet.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, written = TaskContext.get().partitionId(), 0
        for doc_ids, ids, bounds in encode_slices(batches, definition, end_id):
            columns = {
                "doc_id": doc_ids,
                "token_ids": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)),
                "n_tokens": pa.array(np.diff(bounds).astype(np.int32)),
                "block": pa.array(np.full(len(doc_ids), block, np.int32)),
                "block_offset": pa.array(written + bounds[:-1]),
            }
            yield pa.RecordBatch.from_pydict(columns)
            written += int(bounds[-1])

    chosen = docs.select(F.col(f"`{id_column}`").cast("long").alias("doc_id"), F.col(f"`{text_column}`").alias("text"))
    ordered = chosen.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, SCHEMA).write.options(**ORC_OPTIONS).orc(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, token_ids, n_tokens and `start`: how many ids the documents before it have in all files."""
    files = spark.read.schema(SCHEMA).orc(folder)
    blocks = files.groupBy("block").agg(F.sum("n_tokens").alias("size"))  # one row per file
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begins = blocks.select("block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("begin"))
    # one row per file: small enough to be sent to every executor, so that the ids stay where they are
    return files.join(F.broadcast(begins), "block").select("doc_id", (F.col("begin") + F.col("block_offset")).alias("start"), "n_tokens", "token_ids")


@F.arrow_udf(LongType())
def ids_crc32(rows: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of each row's ids as little-endian unsigned 32-bit integers."""
    bounds = rows.offsets.to_numpy()
    data = memoryview(np.ascontiguousarray(rows.values.to_numpy(zero_copy_only=False), dtype="<i4")).cast("B")
    return pa.array([zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.int64())
