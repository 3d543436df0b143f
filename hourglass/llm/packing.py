"""Packing of documents into token sequences of a fixed length.

Every document becomes token ids and an end id.  Only documents longer than a
sequence are cut.  The pieces are packed by hierarchical best fit: each
partition packs its own pieces and sets nearly full sequences aside; the
underfull ones are then gathered into fewer partitions and packed again as
items, level by level, until one partition holds them or nothing merges.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.storage import checkpointed
from hourglass.llm.token_counts import PART_OVERHEAD, REMEMBERED_CHARS, by_bytes

SEQUENCE_TOKENS = 1024
END_ID = 2
#: A sequence with at most this many free tokens is full.
SLACK = 8
#: Underfull sequences that one task packs on the next level.
BINS_PER_TASK = 100_000

#: The split pattern of byte-level vocabularies: contractions, letters, digits, signs, white space.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A space that starts a word.  No token crosses it.
WORD_SPACE = re.compile(r" (?=\S)")

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Token ids by the tokens' bytes.

    Byte-level vocabularies write visible bytes as their own characters and the
    others, in order, as the characters from 256 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
    return {bytes(map(byte.__getitem__, token)): i for token, i in vocabulary.items()}


class Encoder:
    """Token ids of texts as little-endian 32-bit bytes, for byte-level vocabularies whose ids follow the order of merges.

    Tokens never cross a space that starts a word, so a word met before is not
    encoded again.  Texts that hold a special token's string go through the
    tokenizer file's own rules as wholes.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        ranks = byte_ranks(self.tokenizer.get_vocab(with_added_tokens=False))
        self.words = tiktoken.Encoding("words", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}
        self.held = 0

    def _ids(self, text: str) -> bytes:
        return array("I", self.words.encode_ordinary(text)).tobytes()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            if any(s in text for s in self.special):
                yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
                continue
            first, *words = WORD_SPACE.split(text)
            new = set(words).difference(self.known)
            if new:
                size = sum(map(len, new)) + 2 * PART_OVERHEAD * len(new)
                if self.held + size > REMEMBERED_CHARS:
                    self.known, self.held = {}, 0
                    new = set(words)
                self.held += size
                self.known.update((w, self._ids(" " + w)) for w in new)
            yield self._ids(first) + b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def cut(doc_id: int | None, ids: bytes, most: int) -> Iterator[tuple]:
    """Pieces of one document: full ones of `most` tokens, after a first piece with the rest."""
    n = len(ids) // 4
    start, piece = 0, 0
    while start < n:
        length = (n - start) % most or most
        yield doc_id, piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])
        start, piece = start + length, piece + 1


def document_pieces(docs: DataFrame, tokenizer_file: str, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of every piece of every document."""
    end = np.array([END_ID], dtype="<u4").tobytes()
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file).encode
        for batch in batches:
            ids = iter(batch.column("doc_id").to_pylist())
            for texts in by_bytes(batch.column("text")):
                rows = [row for tokens in encode(texts) for row in cut(next(ids), tokens + end, most)]
                yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECE)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item, by best fit from the longest item to the shortest."""
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_sizes = 0  # bit k is set where a bin has k free tokens
    bins = np.empty(len(lengths), dtype=np.int64)
    n = 0
    for item in np.argsort(-lengths, kind="stable"):
        length = int(lengths[item])
        if fits := open_sizes >> length:
            room = length + (fits & -fits).bit_length() - 1
            bin_ = free[room].pop()
            if not free[room]:
                open_sizes ^= 1 << room
        else:
            room, bin_ = capacity, n
            n += 1
        bins[item] = bin_
        if room > length:
            free[room - length].append(bin_)
            open_sizes |= 1 << (room - length)
    return bins


def pack_partition(capacity: int):
    """An Arrow function that merges the sequences of a partition by best fit."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= 2 * BINS_PER_TASK:
                yield packed(held)
                held = []
        if held:
            yield packed(held)

    def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        load = table["load"].to_numpy()
        bins = best_fit(load, capacity)
        order = np.argsort(bins, kind="stable")
        items = table["pieces"].combine_chunks().take(pa.array(order))
        items = items.chunk(0) if isinstance(items, pa.ChunkedArray) else items
        sizes = np.bincount(bins, weights=items_per_row(table["pieces"])).astype(np.int64)
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), type=pa.int32())
        lists = pa.ListArray.from_arrays(offsets, items.flatten())
        loads = np.bincount(bins, weights=load).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(loads), lists], names=["load", "pieces"])

    def items_per_row(lists: pa.ChunkedArray) -> np.ndarray:
        import pyarrow.compute as pc

        return pc.list_value_length(lists).to_numpy()

    return merge


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, slack: int = SLACK) -> DataFrame:
    """The pieces with the sequence_id each is in and its offset there.

    Every sequence holds at most `capacity` tokens, without gaps.  Each level
    writes its sequences to the shared checkpoint folder, and only underfull ones
    go on to the next.
    """
    schema = f"load long, pieces array<struct<{', '.join(c.replace(' ', ':', 1) for c in PIECE.split(', '))}>>"
    items = pieces.select(F.col("length").alias("load"), F.array(F.struct(*pieces.columns)).alias("pieces"))
    done: list[DataFrame] = []
    before, tasks = None, 0
    while True:
        level = checkpointed(items.mapInArrow(pack_partition(capacity), schema))
        underfull = level.where(F.col("load") < capacity - slack)
        left, held = underfull.agg(F.count("load"), F.sum(F.size("pieces"))).first()
        if tasks == 1 or left < 2 or (before is not None and left > 0.98 * before):
            done.append(level)
            break
        done.append(level.where(F.col("load") >= capacity - slack))
        before, tasks = left, -(-max(left, held // 8) // BINS_PER_TASK)
        key = F.col("pieces")[0]
        items = underfull.repartition(tasks, F.xxhash64(key["doc_id"], key["piece"], key["ids_crc32"]))
    sequences = reduce(DataFrame.unionAll, done)
    offset = F.expr("aggregate(slice(pieces, 1, at), 0L, (sum, p) -> sum + p.length)")
    return (
        sequences.select(F.monotonically_increasing_id().alias("sequence_id"), F.col("pieces"))
        .select("sequence_id", "pieces", F.posexplode("pieces").alias("at", "p"))
        .select("p.*", "sequence_id", offset.alias("offset"))
    )


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Every piece of every document with its place in a sequence.

    A null or empty text is a document of the end id alone.  Rows with the same
    or no doc_id are packed as documents of their own; an empty table gives no
    rows, and other columns are ignored.
    """
    return pack_pieces(checkpointed(document_pieces(docs, tokenizer_file)))


def packed_sequences(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All `documents` packed into sequences of 1,024 tokens of the 50k byte vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), f"{folder}/byte_bpe_50k.json")
