"""Token-ID output: documents as compressed, checksummed blocks of token ids.

Documents are put in id order over many tasks; each task encodes its texts and closes
a block once it holds enough ids.  A block never splits a document.  The blocks are
rows of a Parquet table, which Spark writes and commits, so the files can be on any
store and a lost executor leaves no half-written output.
"""

from __future__ import annotations

import functools
import os
import string
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit, Sequence

from wafertrace.llm.id_coder import decode_block, encode_block
from wafertrace.llm.shared import read_table, stored, texts

#: A block is closed once it holds this many ids.
BLOCK_IDS = 1 << 20
END_OF_TEXT = 2
#: Lower-case Latin letters, and a word of them.
LETTERS = string.ascii_lowercase + "".join(map(chr, [*range(0xE0, 0xF7), *range(0xF8, 0x100)]))
PLAIN = f"^[{LETTERS}]+$"
#: Texts are taken in runs of about this many bytes; a run's different words are encoded once.
TOGETHER = 1_000_000
#: Plain words that one call of the tokenizer takes as one text.
JOINED_WORDS = 10_000
#: Bytes of words and their ids that a worker keeps for later texts before it starts anew.
KEPT_BYTES = 6_000_000


class WordIds:
    """The ids of texts as packed 32-bit integers.

    For byte-level tokenizers that drop white space, ignore case and part letters from
    marks: there, a text's ids are those of its words in turn, ASCII capitals can be
    lowered first, and a plain word (lower-case Latin letters) needs none of the
    tokenizer's preparation.  A text that may hold a special token is encoded whole.
    """

    def __init__(self, tokenizer_file: str) -> None:
        # Every core has a task of its own, so the tokenizer need not start threads.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = Sequence([CharDelimiterSplit(" "), ByteLevel(add_prefix_space=False, use_regex=False)])
        #: Whether an id ends a word; without such ids, joined words could not be told apart.
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        if suffix := getattr(self.tokenizer.model, "end_of_word_suffix", None):
            self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.nothing = pa.array([], pa.string()), pa.array([], pa.list_(pa.uint32()))
        self.kept = self.nothing

    def encode(self, text: bytes) -> bytes:
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    def of(self, text: bytes) -> bytes:
        return next(self.of_each([text]))

    def of_each(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        """The ids of each text, from runs of neighbouring texts."""
        run: list[bytes] = []
        size = 0
        for text in texts:
            run.append(text)
            size += len(text)
            if size >= TOGETHER:
                yield from self.of_run(run)
                run.clear()
                size = 0
                pa.default_memory_pool().release_unused()
        if run:
            yield from self.of_run(run)

    def of_run(self, texts: list[bytes]) -> Iterator[bytes]:
        whole = [b"<|" in text for text in texts]
        parted = pa.array([b"" if w else text for w, text in zip(whole, texts, strict=True)], pa.string())
        words = pc.ascii_split_whitespace(pc.ascii_lower(parted))
        known = words.values.dictionary_encode()
        ids = self.of_words(known.dictionary).take(known.indices)
        edges = (4 * ids.offsets.to_numpy().astype(np.int64)[words.offsets.to_numpy()]).tolist()
        packed = memoryview(ids.values.to_numpy().astype("<u4", copy=False)).cast("B")
        for w, text, start, end in zip(whole, texts, edges, edges[1:], strict=False):
            yield self.encode(text) if w else packed[start:end].tobytes()

    def of_words(self, words: pa.StringArray) -> pa.ListArray:
        """The ids of each word: those of its letters, then those of its marks, or those of the word if it is not plain."""
        letters = pc.ascii_rtrim(words, characters=string.punctuation)
        plain = pc.match_substring_regex(letters, PLAIN)
        marks = pc.if_else(plain, pc.utf8_ltrim(words, characters=LETTERS), "")
        parts = pa.concat_arrays([pc.if_else(plain, letters, words), marks]).dictionary_encode()
        ids = self.of_parts(parts.dictionary).take(pa.array(parts.indices.to_numpy().reshape(2, -1).T.ravel()))
        return pa.ListArray.from_arrays(ids.offsets[::2], ids.values)

    def of_parts(self, parts: pa.StringArray) -> pa.ListArray:
        """The ids of different words or marks, from those kept where possible."""
        words, ids = self.kept
        at = pc.index_in(parts, value_set=words)
        new = at.is_null().to_numpy(zero_copy_only=False)
        words = pa.concat_arrays([words, parts.filter(pa.array(new))])
        ids = pa.concat_arrays([ids, self.of_new(words[len(ids) :])])
        found = ids.take(pa.array(np.where(new, len(ids) - new.sum() + np.cumsum(new) - 1, at.fill_null(0).to_numpy())))
        for kept in ((words, ids), (parts, found), self.nothing):
            if kept[0].nbytes + kept[1].nbytes <= KEPT_BYTES:
                self.kept = kept
                break
        return found

    def of_new(self, parts: pa.StringArray) -> pa.ListArray:
        """Encode different words or marks, many plain words in one call."""
        plain = pc.match_substring_regex(parts, PLAIN).to_numpy(zero_copy_only=False) & self.ends.any()
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        words = parts.take(pa.array(order)).to_pylist()
        words, others = words[: plain.sum()], words[plain.sum() :]
        joined = [" ".join(words[i : i + JOINED_WORDS]) for i in range(0, len(words), JOINED_WORDS)]
        found = [np.array(e.ids, np.uint32) for e in self.plain.encode_batch_fast(joined, add_special_tokens=False)]
        ids = np.concatenate([np.empty(0, np.uint32), *found])
        edges = np.concatenate([[0], np.flatnonzero(self.ends[ids]) + 1]).astype(np.int32)
        rest = [e.ids for e in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        lists = pa.concat_arrays([pa.ListArray.from_arrays(edges, ids), pa.array(rest, pa.list_(pa.uint32()))])
        return lists.take(pa.array(np.argsort(order)))


@functools.lru_cache(maxsize=1)
def word_ids(tokenizer_file: str) -> WordIds:
    return WordIds(tokenizer_file)


def id_blocks(
    docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text", end: int = END_OF_TEXT
) -> DataFrame:
    """Blocks of ids in document order: (part, block, first_id, n_ids, doc_ids, n_tokens, ids).

    ``part`` numbers the tasks in id order and ``first_id`` counts the ids before the
    block in its part.  Every document ends with the id ``end``, so a null or empty text
    has that one id.  Rows with equal ids stay separate, and their order is not defined.
    An empty table gives no blocks.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, words, last = TaskContext.get().partitionId(), word_ids(tokenizer_file), np.array([end], "<u4").tobytes()
        names: list = []
        lengths: list[int] = []
        pending: list[bytes] = []
        state = {"block": 0, "first": 0}

        def closed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(pending), "<u4")
            row = pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()),
                    pa.array([state["block"]], pa.int32()),
                    pa.array([state["first"]], pa.int64()),
                    pa.array([len(ids)], pa.int64()),
                    pa.array([names], pa.list_(names_kind)),
                    pa.array([lengths], pa.list_(pa.int64())),
                    pa.array([encode_block(ids)], pa.binary()),
                ],
                ["part", "block", "first_id", "n_ids", "doc_ids", "n_tokens", "ids"],
            )
            state["block"] += 1
            state["first"] += len(ids)
            names.clear(), lengths.clear(), pending.clear()
            return row

        size = 0
        for batch in batches:
            names_kind = batch.column(0).type
            for name, found in zip(batch.column(0), words.of_each(texts(batch, "text")), strict=True):
                ids = found + last
                names.append(name.as_py())
                lengths.append(len(ids) // 4)
                pending.append(ids)
                size += len(ids) // 4
                if size >= BLOCK_IDS:
                    yield closed()
                    size = 0
        if names:
            yield closed()

    ordered = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = f"part int, block int, first_id long, n_ids long, doc_ids array<{kind}>, n_tokens array<long>, ids binary"
    return ordered.mapInArrow(blocks, schema)


def read_blocks(blocks: DataFrame) -> DataFrame:
    """Decode the blocks: (doc_id, start, n_tokens, ids) with the ids of each document as packed 32-bit integers."""
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return with_starts(blocks).mapInArrow(
        functools.partial(decoded, digest=False), f"doc_id {kind}, start long, n_tokens long, ids binary"
    )


def read_checksums(blocks: DataFrame) -> DataFrame:
    """Decode the blocks: (doc_id, start, n_tokens, ids_crc32), for comparing files without moving their ids."""
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return with_starts(blocks).mapInArrow(
        functools.partial(decoded, digest=True), f"doc_id {kind}, start long, n_tokens long, ids_crc32 long"
    )


def with_starts(blocks: DataFrame) -> DataFrame:
    """Count ``first_id`` from the first document of all; there is one total for each writing task."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return blocks.join(parts, "part").select(
        (F.col("before") + F.col("first_id")).alias("start"), "doc_ids", "n_tokens", "ids"
    )


def decoded(batches: Iterator[pa.RecordBatch], digest: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            start, names, lengths = (batch.column(c)[i] for c in ("start", "doc_ids", "n_tokens"))
            ids = decode_block(batch.column("ids")[i].as_py()).tobytes()
            lengths = lengths.values.to_numpy()
            ends = np.cumsum(lengths)
            each = [ids[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
            last = pa.array(map(zlib.crc32, each), pa.int64()) if digest else pa.array(each, pa.binary())
            yield pa.RecordBatch.from_arrays(
                [names.values, pa.array(start.as_py() + ends - lengths), pa.array(lengths), last],
                ["doc_id", "start", "n_tokens", "ids_crc32" if digest else "ids"],
            )


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as id blocks, read them back, and list each document's place and checksum."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_checksums(stored(id_blocks(read_table(spark, tables_dir, "documents"), tokenizer)))
