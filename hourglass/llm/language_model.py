"""Scores of texts under a language model learned from the corpus.

The model is a weighted backoff automaton.  Its states are the last two words, the
last word and no word.  Each has an arc for every word, or end of a text, that
followed it in the training text, and a failure arc to the next shorter context,
with as much weight as it has different followers.  The state without a word fails
to the spelling states, with as much weight as there are different words.  The spelling
states are the smoothed n-grams of the bytes of words, each counted once a text: contexts
of up to CONTEXT bytes that make up a large enough share of them.  Where a context never
met the next byte, its own failure arc leads to the next shorter context.

The log-probability of a word is that of the word alone, plus the failure weights of
its contexts, plus a gain for each context that the word is known to follow.  So a
text's score is a sum over its words, pairs and triples of words, and each of these
can be looked up by itself.

A text that the model has learned from is scored without its own share of the counts of
its words, arcs and contexts, so that its score can be compared with those of other texts.

At most FREQUENT words, pairs and triples and STATES contexts of a length can be large
enough to be held in each task, whatever the corpus; the values of all others are joined.

Beside it stands a plain word model with add-one smoothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.storage import checkpointed, passing, written
from hourglass.llm.words import chunks, mix, word_hashes, word_spans

CONTEXT = 4
#: A context becomes a state if it makes up 1 / STATES of the training text.
STATES = 8192
#: A word is frequent if it makes up 1 / FREQUENT of the training tokens.
FREQUENT = 1 << 18
#: Words that occur less often than this are never worth holding in each task.
LEAST_FREQUENT = 20
#: Documents with this remainder of crc32(doc_id) by FOLDS are held out.
FOLDS, HELD_OUT = 7, 2
#: Text that is scored side by side is cut into stretches of this many symbols.
STRETCH = 512
END = 0x0A
#: Counts that a task holds before it passes them on.
HELD_COUNTS = 2_000_000

#: Pairs and triples of words are handled in so many parts, one after another, each of which
#: shuffles its share of them only.
PARTS = 3
#: Training tokens whose pairs and triples are handled at once.
BUCKET_TOKENS = 1 << 19
#: Text bytes whose pairs and triples are made at once; small enough for the processor's cache.
RUN_BYTES = 1 << 20

#: Stand for the start and the end of a text, and for what follows the end, among the hashes of words.
TEXT_START, TEXT_END, NOTHING = 0x5354415254, 0x454E44, 0x4E4F4E45
RUN_BASE = np.uint64(0x9E3779B185EBCA87)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def spelled(body: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words as symbols: CONTEXT spaces, the lower-cased bytes, END; and the offsets of the words."""
    sizes = ends - starts
    first = np.concatenate([[0], np.cumsum(sizes + CONTEXT + 1)])
    out = np.full(first[-1], 0x20, dtype=np.uint8)
    nth = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(first[:-1] + CONTEXT, sizes) + nth] = _LOWER[body[np.repeat(starts, sizes) + nth]]
    out[first[1:] - 1] = END
    return out, first


def grams(stream: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each symbol with the CONTEXT symbols before it, as one number."""
    code = np.zeros(max(len(stream) - CONTEXT, 0), dtype=np.int64)
    for k in range(CONTEXT + 1):
        code = (code << 8) | stream[k : len(code) + k]
    real = np.ones(len(stream), dtype=bool)
    for k in range(CONTEXT):
        real[first[:-1] + k] = False
    return code[real[CONTEXT:]]


def listed(codes: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each code in a sorted array, and whether it is there."""
    if not len(among):
        return np.zeros(len(codes), dtype=np.int64), np.zeros(len(codes), dtype=bool)
    place = np.minimum(np.searchsorted(among, codes), len(among) - 1)
    return place, among[place] == codes


def word_codes(body: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    starts, ends, _ = word_spans(body, offsets)
    return word_hashes(body, starts, ends).view(np.int64)


def counted(text: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, code and number of occurrences of each text's different codes, and where one of them stands."""
    order = np.lexsort((code, text))
    text, code = text[order], code[order]
    new = np.ones(len(code), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (code[1:] != code[:-1])
    at = np.flatnonzero(new)
    return text[at], code[at], np.diff(np.append(at, len(code))), order[at]


def text_words(body: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, code and number of occurrences of each text's different words, and start and end of one of them."""
    starts, ends, at = word_spans(body, offsets)
    text, word, times, one = counted(np.repeat(np.arange(len(at) - 1), np.diff(at)), word_hashes(body, starts, ends).view(np.int64))
    return text, word, times, starts[one], ends[one]


def spelling_codes(body: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return grams(*spelled(body, *text_words(body, offsets)[3:]))


def corpus_counts(docs: DataFrame, codes: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """code and n: how often each code occurs in the texts of `docs`, counted in each task first."""

    def total(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        code, at = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
        return code, np.bincount(at, weights=np.concatenate([n for _, n in parts])).astype(np.int64)

    def rows(code: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(code), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(code[at : at + 100_000]), pa.array(n[at : at + 100_000])], names=["code", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for _, body, offsets in chunks(batch.column("text")):
                held.append(np.unique(codes(body, offsets), return_counts=True))
                if sum(len(c) for c, _ in held) > HELD_COUNTS:
                    held = [total(held)]
                    if len(held[0][0]) > HELD_COUNTS // 2:
                        yield from rows(*held.pop())
        if held:
            yield from rows(*total(held))

    return docs.select("text").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def in_range(code: np.ndarray, size: int) -> np.ndarray:
    """A number below `size` for each code; the same as `in_range_column`."""
    return (((code.view(np.uint64) >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)).astype(np.int64)


def in_range_column(code: str, size: int) -> Column:
    return F.shiftrightunsigned(F.shiftrightunsigned(code, 32) * F.lit(size).cast("long"), 32).cast("int")


def joined(*words: np.ndarray) -> np.ndarray:
    """One code for each run of words."""
    code = words[0].view(np.uint64)
    for word in words[1:]:
        code = code * RUN_BASE + word.view(np.uint64)
    return mix(code).view(np.int64)


def word_runs(body: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text and codes of all three words that follow each other.

    Two TEXT_START stand before the words of a text, TEXT_END and NOTHING behind them.
    So each pair of words, the end included, begins one run.
    """
    starts, ends, at = word_spans(body, offsets)
    size = np.diff(at) + 4
    first = np.concatenate([[0], np.cumsum(size)])
    words = np.full(first[-1], TEXT_START, dtype=np.int64)
    words[np.arange(len(starts)) + np.repeat(4 * np.arange(len(size)) + 2, size - 4)] = word_hashes(body, starts, ends).view(np.int64)
    words[first[1:] - 2] = TEXT_END
    words[first[1:] - 1] = NOTHING
    inside = np.ones(len(words), dtype=bool)
    inside[first[1:] - 1] = inside[first[1:] - 2] = False
    at = np.flatnonzero(inside)
    return np.repeat(np.arange(len(size)), size - 2), words[at], words[at + 1], words[at + 2]


def groups(code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal codes together, and where each code begins in it."""
    order = np.argsort(code)
    code = code[order]
    new = np.ones(len(code), dtype=bool)
    new[1:] = code[1:] != code[:-1]
    return order, np.flatnonzero(new)


def lists(bucket: np.ndarray, columns: dict[str, np.ndarray]) -> dict[str, pa.Array]:
    """A row for each bucket, with a list of its values from each column; `bucket` is sorted."""
    at = np.flatnonzero(np.diff(bucket, prepend=-1))
    ends = pa.array(np.append(at, len(bucket)), type=pa.int32())
    return {"bucket": pa.array(bucket[at], type=pa.int32())} | {name: pa.ListArray.from_arrays(ends, pa.array(c)) for name, c in columns.items()}


def values_of(table: pa.Table, column: str) -> np.ndarray:
    """All lists of a column end to end."""
    parts = [part.flatten().to_numpy(zero_copy_only=False) for part in table[column].chunks]
    return np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64)


def run_counts(docs: DataFrame, frequent: Broadcast, buckets: int, part: int) -> DataFrame:
    """Counts of a part of all pairs and triples of words in the training texts.

    A pair has `before` and `last`, and in `kinds` the number of different words that
    follow it.  A triple has its last pair as `last`, and the `kinds` of its first pair.
    Both are left out if they occur once in all texts, as they change no score then.
    The other rows have the number of different words that follow the word `code`.

    The pairs that begin with a rare word are counted in one place, and those of a
    frequent word in many.
    """

    def dealt(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        bucket, x, y, z, n = (np.concatenate(column) for column in zip(*held, strict=True))
        order, at = groups(joined(x, y, z))
        one = order[at]
        every, n = np.diff(np.append(at, len(order))), np.add.reduceat(n[order], at)
        by_bucket = np.argsort(bucket[one], kind="stable")
        one, n, every = one[by_bucket], n[by_bucket].astype(np.int32), every[by_bucket].astype(np.int32)
        return pa.RecordBatch.from_pydict(lists(bucket[one], {"x": x[one], "y": y[one], "z": z[one], "n": n, "every": every}))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            held_out = batch.column("held_out").to_numpy(zero_copy_only=False)
            for first, body, offsets in chunks(batch.column("text"), RUN_BYTES):
                text, x, y, z = word_runs(body, offsets)
                bucket = in_range(np.where(listed(x, frequent.value)[1], joined(x, y), x), PARTS * buckets)
                chosen = np.flatnonzero(bucket // buckets == part)
                if len(chosen):
                    held.append((bucket[chosen], x[chosen], y[chosen], z[chosen], (~held_out[first + text[chosen]].astype(bool)).astype(np.int64)))
                if sum(len(h[0]) for h in held) > HELD_COUNTS:
                    yield dealt(held)
                    held = []
        if held:
            yield dealt(held)

    def count(table: pa.Table) -> pa.Table:
        x, y, z, n, every = (values_of(table, c) for c in ("x", "y", "z", "n", "every"))
        triple = joined(x, y, z)
        order, at = groups(triple)
        one = order[at]
        n, every = np.add.reduceat(n[order].astype(np.int64), at), np.add.reduceat(every[order].astype(np.int64), at)
        x, y, z, triple = x[one], y[one], z[one], triple[one]
        pair = joined(x, y)
        order, at = groups(pair)
        first = order[at]
        follows = (n > 0) & (z != NOTHING)
        pair_n, pair_every, kinds = (np.add.reduceat(v[order].astype(np.int64), at) for v in (n, every, follows))
        kinds_before = np.empty(len(order), dtype=np.int64)
        kinds_before[order] = np.repeat(kinds, np.diff(np.append(at, len(order))))
        pairs = np.flatnonzero((pair_n > 0) & (pair_every > 1))
        triples = np.flatnonzero(follows & (every > 1))
        word, different = np.unique(x[first][(pair_n > 0) & (y[first] != TEXT_START)], return_counts=True)
        none = lambda rows: pa.nulls(len(rows), pa.int64())
        columns = [
            [pair[first][pairs], triple[triples], word],
            [x[first][pairs], none(triples), none(word)],
            [y[first][pairs], joined(y[triples], z[triples]), none(word)],
            [pair_n[pairs], n[triples], none(word)],
            [kinds[pairs], kinds_before[triples], different],
        ]
        return pa.table([pa.chunked_array([pa.array(c, type=pa.int64()) for c in column]) for column in columns], names=["code", "before", "last", "n", "kinds"])

    many = "bucket int, x array<long>, y array<long>, z array<long>, n array<int>, every array<int>"
    return docs.select("held_out", "text").mapInArrow(deal, many).groupBy("bucket").applyInArrow(count, "code long, before long, last long, n long, kinds long")


def gains(times: np.ndarray, held_out: np.ndarray, n: np.ndarray, below: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """What pairs and triples of words add to the score of a text that has them `times` times."""
    others = n - np.where(held_out, 0, times)
    return times * (np.log10(1 + others / below) - np.where(kinds > 0, np.log10(1 + others / np.maximum(kinds, 1)), 0))


def run_scores(docs: DataFrame, values: DataFrame, frequent: Broadcast, buckets: int, part: int) -> DataFrame:
    """doc_id and what a part of all pairs and triples of words add to the score of a text.

    The values of frequent ones are held in each task, those of others are joined.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            held_out = batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
            for first, body, offsets in chunks(batch.column("text"), RUN_BYTES):
                size = len(offsets) - 1
                text, x, y, z = word_runs(body, offsets)
                real = z != NOTHING
                code, text = np.concatenate([joined(x, y), joined(x[real], y[real], z[real])]), np.concatenate([text, text[real]])
                bucket = in_range(code, PARTS * buckets)
                chosen = np.flatnonzero(bucket // buckets == part)
                if not len(chosen):
                    continue
                code, text, bucket = code[chosen], text[chosen], bucket[chosen]
                order, at = groups(joined(text, code))
                one, times = order[at], np.diff(np.append(at, len(order)))
                place, common = listed(code[one], frequent.value[0])
                at, of, often = place[common], text[one[common]], times[common]
                sums = np.bincount(of, weights=gains(often, held_out[first + of], *(v[at] for v in frequent.value[1:])), minlength=size)
                one, times = one[~common], times[~common]
                key = bucket[one] * size + text[one]
                order = np.argsort(key)
                one, times, key = one[order], times[order], key[order]
                new = np.flatnonzero(np.diff(key, prepend=-1))
                of = first + key[new] % size
                texts = {"doc_id": ids[of], "held_out": held_out[of], "size": np.diff(np.append(new, len(key))).astype(np.int32), "known": np.zeros(len(of))}
                yield pa.RecordBatch.from_pydict(lists(key[new] // size, texts) | lists(bucket[one], {"code": code[one], "times": times.astype(np.int32)}))
                # What the frequent ones add goes along, without codes to look up.
                some = np.flatnonzero(sums)
                texts = {"doc_id": ids[first + some], "held_out": held_out[first + some], "size": np.zeros(len(some), dtype=np.int32), "known": sums[some]}
                if len(some):
                    no_codes = {"code": pa.array([[]], pa.list_(pa.int64())), "times": pa.array([[]], pa.list_(pa.int32()))}
                    yield pa.RecordBatch.from_pydict(lists(np.full(len(some), bucket[-1]), texts) | no_codes)

    def add(values: pa.Table, texts: pa.Table) -> pa.Table:
        doc_id, held_out, size, known, code, times = (values_of(texts, c) for c in ("doc_id", "held_out", "size", "known", "code", "times"))
        among = values["code"].to_numpy()
        order = np.argsort(among)
        place, found = listed(code, among[order])
        at = order[place[found]]
        of = np.repeat(np.arange(len(size)), size)[found]
        gained = gains(times[found], held_out[of].astype(bool), *(values[c].to_numpy()[at] for c in ("n", "below", "kinds")))
        sums = known + np.bincount(of, weights=gained, minlength=len(size))
        some = np.flatnonzero(sums)
        return pa.table({"doc_id": pa.array(doc_id[some], type=pa.int64()), "value": pa.array(sums[some], type=pa.float64())})

    many = "bucket int, doc_id array<long>, held_out array<boolean>, size array<int>, known array<double>, code array<long>, times array<int>"
    looked_up = docs.select("doc_id", "held_out", "text").mapInArrow(deal, many).groupBy("bucket")
    bucket = in_range_column("code", PARTS * buckets)
    known = values.withColumn("bucket", bucket).where(F.col("bucket").between(part * buckets, (part + 1) * buckets - 1))
    return known.groupBy("bucket").cogroup(looked_up).applyInArrow(add, "doc_id long, value double").groupBy("doc_id").agg(F.sum("value").alias("value"))


def run_values(runs: DataFrame, firsts: DataFrame, lasts: DataFrame) -> DataFrame:
    """code, n, below and kinds of the pairs and triples in the result of `run_counts`.

    `firsts` has the count of each word and how many different words follow it, `lasts`
    its chance by itself.  The smoothing is that of the spelling states (Witten and Bell).
    `below` is the weight against which a pair or triple gains, and `kinds` the weight of
    the failure arc of a pair.
    """
    below = F.col("kinds_before") * F.col("chance")
    chance = (F.col("n") + below) / (F.col("n_before") + F.col("kinds_before"))
    pairs = runs.where("before is not null").join(firsts, "before").join(lasts, "last").select("code", "n", below.alias("below"), "kinds", chance.alias("chance"))
    with passing(pairs) as pairs:
        chances = pairs.select(F.col("code").alias("last"), "chance")
        triples = runs.where("before is null and last is not null").join(chances, "last")
        triples = triples.select("code", "n", (F.col("kinds") * F.col("chance")).alias("below"), F.lit(0).cast("long").alias("kinds"))
        return written(pairs.drop("chance").unionAll(triples))


@dataclass
class Automaton:
    """For each state and next symbol: the log10 probability and the next state."""

    log10: np.ndarray
    following: np.ndarray

    def score(self, stream: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The log10 probability of each word of a stream.

        Long words are cut into stretches that start CONTEXT symbols early, which
        gives the same state as reading on from the start.
        """
        size = np.diff(first) - CONTEXT
        pieces = -(-size // STRETCH)
        text = np.repeat(np.arange(len(size)), pieces)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        length = np.minimum(size[text] - nth * STRETCH, STRETCH)
        order = np.argsort(-length, kind="stable")
        text, length = text[order], length[order]
        begin = first[text] + nth[order] * STRETCH
        state = np.zeros(len(text), dtype=np.int64)
        total = np.zeros(len(text))
        log10, following = self.log10.ravel(), self.following.ravel()
        for k in range(CONTEXT + (int(length[0]) if len(length) else 0)):
            live = len(length) if k < CONTEXT else int(np.searchsorted(-length, CONTEXT - k, side="left"))
            arc = (state[:live] << 8) + stream[begin[:live] + k]
            if k >= CONTEXT:
                total[:live] += log10[arc]
            state[:live] = following[arc]
        return np.bincount(text, weights=total, minlength=len(size))


def build_automaton(orders: list[tuple[np.ndarray, np.ndarray]]) -> Automaton:
    """The automaton of smoothed n-grams.

    orders[k] has the codes and counts of the symbols after each kept context of k
    symbols.  The smoothing gives each context as much weight for its shorter
    context as it has different next symbols (Witten and Bell).
    """
    log_rows, next_rows = [], []
    below = np.full((1, 256), 1 / 256), np.zeros((1, 256), dtype=np.int64), np.zeros(1, dtype=np.int64)
    known = np.zeros(1, dtype=np.int64)
    done = 0
    for k, (code, n) in enumerate(orders):
        contexts = np.unique(code >> 8) if k else np.zeros(1, dtype=np.int64)
        row = np.searchsorted(contexts, code >> 8)
        counts = np.zeros((len(contexts), 256))
        counts[row, code & 255] = n
        shorter = np.searchsorted(known, contexts & ((1 << (8 * (k - 1))) - 1)) if k > 1 else np.zeros(len(contexts), dtype=np.int64)
        kinds = np.maximum((counts > 0).sum(1), 1)[:, None]
        chance = (counts + kinds * below[0][shorter]) / (counts.sum(1)[:, None] + kinds)
        following = below[1][shorter].copy()
        if k + 1 < len(orders):
            longer = np.unique(orders[k + 1][0] >> 8)
            at = np.searchsorted(contexts, longer >> 8)
            met = (at < len(contexts)) & (contexts[np.minimum(at, len(contexts) - 1)] == longer >> 8)
            following[at[met], longer[met] & 255] = done + len(contexts) + np.flatnonzero(met)
        log_rows.append(np.log10(chance))
        next_rows.append(following)
        below, known, done = (chance, following), contexts, done + len(contexts)
    return Automaton(np.concatenate(log_rows).astype(np.float32), np.concatenate(next_rows).astype(np.int32))


def learn_automaton(full: DataFrame) -> Automaton:
    """The automaton of counts of symbols with their contexts.

    Only contexts above the size limit's share come to the driver, at most STATES
    of each length.
    """
    size = full.agg(F.sum("n")).first()[0] or 0
    part = lambda k: F.struct(F.lit(k).alias("k"), F.col("code").bitwiseAND((1 << (8 * (k + 1))) - 1).alias("code"))
    every = full.select(F.explode(F.array(*map(part, range(CONTEXT + 1)))).alias("g"), "n").groupBy("g.k", "g.code").agg(F.sum("n").alias("n"))
    arcs = checkpointed(every.withColumn("context", F.shiftright("code", 8)))
    kept = arcs.groupBy("k", "context").agg(F.sum("n").alias("total")).where(F.col("total") >= size / STATES).drop("total")
    table = arcs.join(kept, ["k", "context"]).select("k", "code", "n").toArrow()
    k, code, n = (table[c].to_numpy() for c in ("k", "code", "n"))
    order = np.lexsort((code, k))
    k, code, n = k[order], code[order], n[order]
    return build_automaton([(code[k == j], n[k == j]) for j in range(CONTEXT + 1)])


def word_spellings(docs: DataFrame, spelling: Broadcast) -> DataFrame:
    """code and spelling: the log10 probability of each different word by its spelling."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, body, offsets in chunks(batch.column("text")):
                starts, ends, _ = word_spans(body, offsets)
                word, one = np.unique(word_hashes(body, starts, ends).view(np.int64), return_index=True)
                scores = spelling.value.score(*spelled(body, starts[one], ends[one]))
                yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(scores.astype(np.float32))], names=["code", "spelling"])

    return docs.select("text").mapInArrow(score, "code long, spelling float").groupBy("code").agg(F.min("spelling").alias("spelling"))


def score_texts(docs: DataFrame) -> DataFrame:
    """Model score and plain word score of each text, with counts of its tokens.

    Learning leaves out the held-out documents.  A null or empty text is its end
    token alone.  doc_id must be unique; an empty table gives no rows, and other
    columns are ignored.  With nothing to learn from, every next byte is as likely.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT
    docs = docs.select(F.col("doc_id").cast("long"), "text", held_out.alias("held_out"))
    training = docs.where("not held_out")
    words = written(corpus_counts(training, word_codes))
    ends = training.count()
    n_words, different = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    tokens = n_words + ends
    limit = max(tokens / FREQUENT, LEAST_FREQUENT)
    weight = max(different, 1)
    total = float(tokens + weight + 1)
    broadcast = docs.sparkSession.sparkContext.broadcast
    spelling = broadcast(learn_automaton(corpus_counts(training, spelling_codes)))
    by_spelling = float(np.log10(weight)) + F.col("spelling")
    buckets = int(tokens / BUCKET_TOKENS / PARTS) + 1
    often = words.where(F.col("n") >= limit).select("code").toArrow()["code"].to_numpy()
    often = broadcast(np.sort(np.append(often, TEXT_START)))
    with ExitStack() as until_valued:
        runs = reduce(DataFrame.unionAll, [until_valued.enter_context(passing(run_counts(docs, often, buckets, part))) for part in range(PARTS)])
        kinds = runs.where("last is null").groupBy("code").agg(F.sum("kinds").alias("kinds"))
        words = written(words.join(word_spellings(training, spelling), "code").join(kinds, "code"))
        kinds_first = (kinds.where(F.col("code") == TEXT_START).first() or (0, 0))[1]
        one = docs.sparkSession.range(1)
        firsts = words.select(F.col("code").alias("before"), F.col("n").alias("n_before"), F.col("kinds").alias("kinds_before"))
        lasts = words.select(F.col("code").alias("last"), ((F.col("n") + F.pow(F.lit(10.0), by_spelling)) / total).alias("chance"))
        # The start of a text follows nothing, so a pair of two starts never gains.
        edges = [(TEXT_END, (ends + 1) / total), (TEXT_START, float("inf"))]
        values = run_values(
            runs,
            firsts.unionAll(one.select(*(F.lit(x).cast("long") for x in (TEXT_START, ends, kinds_first)))),
            reduce(DataFrame.unionAll, [one.select(F.lit(code).cast("long"), F.lit(chance)) for code, chance in edges], lasts),
        )
    table = values.where(F.col("n") >= limit).orderBy("code").toArrow()
    common_runs = broadcast(tuple(table[c].to_numpy() for c in ("code", "n", "below", "kinds")))
    rare_runs = values.where(F.col("n") < limit)
    contexts = [written(run_scores(docs, rare_runs, common_runs, buckets, part)) for part in range(PARTS)]
    table = words.where(F.col("n") >= limit).orderBy("code").toArrow()
    shared = broadcast(tuple(table[c].to_numpy() for c in ("code", "n", "spelling", "kinds")))
    first_word = [float(np.log10(1 + n / max(kinds_first, 1))) for n in (max(ends - 1, 0), ends)]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, n, spellings, kinds = shared.value
        for batch in batches:
            held_out = batch.column("held_out").to_numpy(zero_copy_only=False)
            for first, body, offsets in chunks(batch.column("text")):
                size = len(offsets) - 1
                text, word, times, starts, ends = text_words(body, offsets)
                place, common = listed(word, frequent)
                at, rare = place[common], ~common
                sum_of = lambda chosen, x: np.bincount(text[chosen], weights=x, minlength=size).astype(float)
                by_spelling = np.log10(weight) + spellings[at].astype(float)
                others = n[at] - np.where(held_out[first + text[common]], 0, times[common])
                chance = np.where(others > 0, np.log10(np.maximum(others, 1) + 10.0**by_spelling), by_spelling)
                _, one, back = np.unique(word[rare], return_index=True, return_inverse=True)
                scores = spelling.value.score(*spelled(body, starts[rare][one], ends[rare][one]))[back].astype(np.float32)
                words_left = [pa.array(word[rare]), pa.array(scores), pa.array(times[rare].astype(np.int32))]
                left_at = pa.array(np.concatenate([[0], np.cumsum(np.bincount(text[rare], minlength=size))]), type=pa.int32())
                lists = pa.ListArray.from_arrays(left_at, pa.StructArray.from_arrays(words_left, names=["code", "spelling", "times"]))
                ids = batch.slice(first, size)
                every = np.ones(len(text), dtype=bool)
                yield pa.RecordBatch.from_arrays(
                    [ids.column("doc_id"), ids.column("held_out"), pa.array(sum_of(every, times).astype(np.int64) + 1),
                     pa.array(sum_of(common, times[common]).astype(np.int64)), pa.array(sum_of(common, times[common] * np.log10(n[at] + 1.0))),
                     lists, pa.array(sum_of(common, times[common] * chance)),
                     pa.array(-sum_of(common, times[common] * np.log10(1 + others / kinds[at])) - np.where(held_out[first : first + size], first_word[1], first_word[0]))],
                    names=["doc_id", "held_out", "n_tokens", "known", "sum", "rare", "score", "value"],
                )

    schema = "doc_id long, held_out boolean, n_tokens long, known long, sum double, rare array<struct<code:long,spelling:float,times:int>>, score double, value double"
    scored = written(docs.mapInArrow(score, schema))
    times, n = F.col("times"), F.coalesce("n", F.lit(0))
    own = lambda x: F.when(F.col("held_out"), 0).otherwise(x)
    chance = F.when(n > own(times), F.log10(n - own(times) + F.pow(F.lit(10.0), by_spelling))).otherwise(by_spelling)
    seldom = (
        scored.select("doc_id", "held_out", F.inline("rare"))
        .join(words.where(F.col("n") < limit).select("code", "n", "kinds"), "code", "left")
        .groupBy("doc_id")
        .agg(F.sum(F.when(F.col("n") > 0, times)).alias("known_rare"), F.sum(times * F.log10(n + 1)).alias("sum_rare"), F.sum(times * (chance - F.when(n > 0, F.log10(1 + (n - own(times)) / F.col("kinds"))).otherwise(0))).alias("score_rare"))
    )
    contexts = reduce(DataFrame.unionAll, contexts, scored.select("doc_id", "value")).groupBy("doc_id").agg(F.sum("value").alias("context"))
    denominator = float(np.log10(tokens + different + (ends > 0) + 1))
    none = lambda c: F.coalesce(F.col(c), F.lit(0))
    end_score = F.log10(ends + 1 - own(F.lit(1))) - F.col("n_tokens") * F.log10(total - own(F.col("n_tokens")))
    return scored.drop("rare", "value").join(seldom, "doc_id", "left").join(contexts, "doc_id").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + none("known_rare") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("sum") + none("sum_rare") + float(np.log10(ends + 1)) - F.col("n_tokens") * denominator).alias("base_score"),
        (F.col("score") + none("score_rare") + end_score + F.col("context")).alias("score"),
    )


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Language-model scores of all `documents`."""
    return score_texts(spark.read.parquet(f"{tables}/documents.parquet"))
