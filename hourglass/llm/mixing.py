"""Mixing documents to target shares of domains.

A classifier fitted on a labelled table gives each document a probability for
every domain: clean prose, low quality and toxic text.  Each document then gets a
rate, the expected number of its copies, so that the expected tokens of each
domain match the targets.  The rates are found by projected gradient steps on
the weighted squared errors; one step is one aggregation over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.storage import checkpointed, written
from hourglass.llm.words import chunks, mix, word_hashes, word_spans

DOMAINS = ("clean", "low_quality", "toxic")
#: Share of the mixed tokens that each domain should have.
TARGETS = {"clean": 0.95, "low_quality": 0.05, "toxic": 0.0}
#: Labelled documents that the classifier is fitted on, at most.
LABELLED_ROWS = 12_000
#: A word or word ending is a feature if it occurs in this many of them.
LEAST_DOCUMENTS = 8
#: Parts of the labelled texts, one for each step of a pass of the classifier's fit.
PARTS = 12
STEPS = 25

_SIGNS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def text_features(body: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and hash of each word without its signs and of each word's last three bytes; and the words of each text."""
    starts, ends, at = word_spans(body, offsets)
    endings = word_hashes(body, np.maximum(starts, ends - 3), ends) ^ np.uint64(0x5851F42D4C957F2D)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(at))
    first, last, bare = word_spans(body, offsets, _SIGNS)
    bare_text = np.repeat(np.arange(len(offsets) - 1), np.diff(bare))
    return np.concatenate([bare_text, text]), np.concatenate([word_hashes(body, first, last), mix(endings)]), np.diff(at)


class DomainClassifier:
    """Logistic regression on which words and word endings a text has."""

    def __init__(self) -> None:
        self.features = np.zeros(0, dtype=np.uint64)
        self.weights = np.zeros((1, len(DOMAINS)))

    def present(self, body: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text and feature number of each known feature, once a text."""
        text, code, n_words = text_features(body, offsets)
        if not len(self.features):
            return text[:0], text[:0], n_words
        at = np.minimum(np.searchsorted(self.features, code), len(self.features) - 1)
        known = self.features[at] == code
        pair = np.unique(text[known] * len(self.features) + at[known])
        return pair // len(self.features), pair % len(self.features), n_words

    def fit(self, features: np.ndarray, row: np.ndarray, column: np.ndarray, domains: np.ndarray, passes: int = 10, rate: float = 0.02, shrink: float = 1e-3) -> None:
        """Fit to texts given as pairs of text and feature number, in the order of texts, and each text's domain."""
        if not len(domains):
            return
        self.features = features
        self.weights = np.zeros((len(features) + 1, len(DOMAINS)))
        goal = np.eye(len(DOMAINS))[domains]
        mean, square = np.zeros_like(self.weights), np.zeros_like(self.weights)
        size = -(-len(domains) // PARTS)
        starts = list(range(0, len(domains), size)) * passes
        for step, start in enumerate(starts, 1):
            want = goal[start : start + size]
            low, high = np.searchsorted(row, [start, start + len(want)])
            text, feature = row[low:high] - start, column[low:high]
            error = (self.chances(text, feature, len(want)) - want) / len(want)
            slope = shrink * self.weights
            slope[-1] = error.sum(0)
            for d in range(len(DOMAINS)):
                slope[:-1, d] += np.bincount(feature, weights=error[text, d], minlength=len(self.features))
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            self.weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)

    def chances(self, row: np.ndarray, column: np.ndarray, texts: int) -> np.ndarray:
        """Probability of each domain for each text."""
        sums = np.stack([np.bincount(row, weights=self.weights[column, d], minlength=texts) for d in range(len(DOMAINS))], axis=1)
        sums = sums + self.weights[-1]
        sums = np.exp(sums - sums.max(axis=1, keepdims=True))
        return sums / sums.sum(axis=1, keepdims=True)


def fit_classifier(docs: DataFrame, labels: DataFrame, most: int = LABELLED_ROWS) -> DomainClassifier:
    """A classifier fitted on a random sample of at most `most` labelled documents.

    Tasks find the features of the sample, and one task fits the classifier to them, 4 bytes each.
    The driver gets the common features and their weights alone.
    """
    domain = F.when(F.col("toxic") == 1, 2).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 0)
    known = labels.select(F.col("doc_id"), domain.alias("domain")).where("domain is not null").dropDuplicates(["doc_id"])
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("domain", "text")

    def distinct_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, body, offsets in chunks(batch.column("text")):
                text, code, _ = text_features(body, offsets)
                order = np.lexsort((code, text))
                text, code = text[order], code[order]
                new = np.ones(len(code), dtype=bool)
                new[1:] = (code[1:] != code[:-1]) | (text[1:] != text[:-1])
                ends = np.searchsorted(text[new], np.arange(len(offsets))).astype(np.int32)
                codes = pa.ListArray.from_arrays(pa.array(ends), pa.array(code[new].view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("domain").slice(first, len(codes)), codes], names=["domain", "codes"])

    marked = written(texts.mapInArrow(distinct_features, "domain int, codes array<long>"))
    common = marked.select(F.explode("codes").alias("code")).groupBy("code").count().where(F.col("count") >= LEAST_DOCUMENTS).select("code")
    features = np.sort(common.toArrow()["code"].to_numpy().view(np.uint64))
    shared = docs.sparkSession.sparkContext.broadcast(features)

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code = batch.column("codes").flatten().to_numpy().view(np.uint64)
            text = np.repeat(np.arange(len(batch)), np.diff(batch.column("codes").offsets.to_numpy()))
            known = np.isin(code, shared.value)
            ends = np.searchsorted(text[known], np.arange(len(batch) + 1)).astype(np.int32)
            numbers = np.searchsorted(shared.value, code[known]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(numbers))
            yield pa.RecordBatch.from_arrays([batch.column("domain"), lists], names=["domain", "features"])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = [b for b in batches if len(b)]
        if not filled:
            return
        table = pa.Table.from_batches(filled)
        table = table.take(np.random.default_rng(0).permutation(len(table))).combine_chunks()
        lists = table["features"].combine_chunks()
        row = np.repeat(np.arange(len(table), dtype=np.int32), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        model = DomainClassifier()
        model.fit(shared.value, row, lists.flatten().to_numpy(), table["domain"].to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.ravel()])], names=["weights"])

    sample = marked.mapInArrow(numbered, "domain int, features array<int>")
    weights = sample.repartition(1).mapInArrow(fitted, "weights array<double>").toArrow()["weights"].combine_chunks()
    model = DomainClassifier()
    if len(weights):
        model.features, model.weights = features, weights.flatten().to_numpy().reshape(-1, len(DOMAINS))
    return model


def domain_chances(docs: DataFrame, model: DomainClassifier) -> DataFrame:
    """doc_id, n_tokens (its words) and the probability of each domain."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, body, offsets in chunks(batch.column("text")):
                row, column, n_words = shared.value.present(body, offsets)
                chances = shared.value.chances(row, column, len(n_words))
                ids = batch.column("doc_id").slice(first, len(n_words))
                yield pa.RecordBatch.from_arrays([ids, pa.array(n_words), *map(pa.array, chances.T.copy())], names=["doc_id", "n_tokens", *DOMAINS])

    schema = ", ".join(["doc_id long", "n_tokens long", *(f"{d} double" for d in DOMAINS)])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(classify, schema)


def document_rate(chances: DataFrame, targets: Mapping[str, float], steps: int = STEPS) -> Column:
    """Each document's rate as a column, such that expected tokens match the targets.

    `chances` has each document's likeliest domain.  Documents of the domain with the
    largest target are used whole and set the size of the mix; those of a domain
    without a share are left out.  All other rates start at one, move against the
    errors and stay between zero and one, so a domain too scarce for its share is
    used whole too, not repeated.
    """
    totals = lambda rate: [x or 0.0 for x in chances.agg(*(F.sum(F.col("n_tokens") * F.col(d) * rate) for d in DOMAINS)).first()]
    main = max(DOMAINS, key=lambda d: targets[d])
    unwanted = [d for d in DOMAINS if targets[d] == 0]
    bounded = lambda rate: F.when(F.col("domain") == main, 1.0).when(F.col("domain").isin(unwanted), 0.0).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), rate)))
    supply = totals(F.lit(1.0))
    rate = bounded(F.lit(1.0))
    for _ in range(steps):
        now = totals(rate)
        size = now[DOMAINS.index(main)] / targets[main]
        errors = {d: (x - min(targets[d] * size, s)) / s for d, x, s in zip(DOMAINS, now, supply, strict=True) if s > 0 and d != main}
        if all(abs(e) < 1e-3 for e in errors.values()):
            break
        rate = bounded(rate - sum((F.col(d) * e for d, e in errors.items()), F.lit(0.0)))
    return rate


def mix_documents(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float] = TARGETS) -> DataFrame:
    """doc_id, n_tokens, domain probabilities, likeliest domain, rate and copies of each document.

    Copies are the rate rounded up or down at random by its fraction, from a hash
    of doc_id, so that on average they equal the rate.  A null or empty text has no tokens.  Without labels all domains are equally likely.  Rows are
    neither merged nor dropped; an empty table gives no rows, and other columns
    are ignored.
    """
    likeliest = F.greatest(*DOMAINS)
    domain = F.coalesce(*(F.when(F.col(d) == likeliest, d) for d in DOMAINS))
    chances = checkpointed(domain_chances(docs, fit_classifier(docs, labels)).withColumn("domain", domain))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    return chances.withColumn("rate", document_rate(chances, targets)).withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def keep_mixed(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float] = TARGETS) -> DataFrame:
    """The rows of `docs` that the mix has copies of, once each, with all their columns."""
    left_out = mix_documents(docs, labels, targets).where("copies = 0").select("doc_id")
    return docs.join(left_out, "doc_id", "left_anti").select(*docs.columns)


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Rates of all `documents` for the target shares of domains."""
    return mix_documents(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet"))
