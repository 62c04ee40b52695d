"""Score texts by masked pseudo-likelihood.

A small network predicts every word from the two words on either side; the sum
of the log-probabilities scores a document.  Words come from the corpus: the
most frequent ones have a number of their own, the rest share hashed numbers.
A number is predicted in two steps of 32 choices each.  How often a word stands
for its shared number is counted in the whole corpus and kept as a table.

The network is trained on all documents.  Every task trains its own copy on its
own texts, and Spark averages the copies piece by piece, so that nothing that
grows with the corpus meets in one place.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import Workspace
from tidemark.llm.textblocks import LOWER, WHITE_SPACE_ENDS, blocks, mix, span_hashes, utf8, word_bounds

OWN_NUMBERS, CHOICES, HIDDEN = 768, 32, 16
NUMBERS = CHOICES * CHOICES
NEIGHBOURS = (-2, -1, 1, 2)
BATCH = 4096
RATE = 0.1
PIECE = 512

#: What an unseen word counts beside the words of its number; every seen word counts this much more than it occurs.
UNSEEN = 0.5

#: Shapes of the network's weights: per neighbour and number, hidden bias, and the two steps of the choice.
SHAPES = {
    "near": (len(NEIGHBOURS), NUMBERS + 1, HIDDEN),
    "bias": (HIDDEN,),
    "first": (HIDDEN + 1, CHOICES),
    "second": (HIDDEN + 1, CHOICES),
    "given": (CHOICES, CHOICES),
}


def initial_weights() -> np.ndarray:
    """All weights in one array; only the neighbours' start off random."""
    weights = np.zeros(sum(int(np.prod(s)) for s in SHAPES.values()), dtype=np.float32)
    near = int(np.prod(SHAPES["near"]))
    weights[:near] = np.random.default_rng(10).normal(0, 0.3, near)
    return weights


def _parts(weights: np.ndarray) -> dict[str, np.ndarray]:
    parts, at = {}, 0
    for name, shape in SHAPES.items():
        size = int(np.prod(shape))
        parts[name] = weights[at : at + size].reshape(shape)
        at += size
    return parts


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def _predict(net: dict[str, np.ndarray], around: np.ndarray, word: np.ndarray):
    """Hidden values with a constant one, and the log-probabilities of both steps."""
    total = net["bias"] + sum(net["near"][i][around[i]] for i in range(len(NEIGHBOURS)))
    hidden = np.concatenate([np.tanh(total), np.ones((len(word), 1), dtype=np.float32)], axis=1)
    return hidden, _log_softmax(hidden @ net["first"]), _log_softmax(hidden @ net["second"] + net["given"][word // CHOICES])


def log_likelihoods(weights: np.ndarray, numbers: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Log-probability of the numbers at the places ``at``, each given its neighbours."""
    net, out = _parts(weights), np.zeros(len(at))
    for low in range(0, len(at), BATCH):
        here = at[low : low + BATCH]
        word = numbers[here]
        _, first, second = _predict(net, numbers[here + np.array(NEIGHBOURS)[:, None]], word)
        rows = np.arange(len(here))
        out[low : low + BATCH] = first[rows, word // CHOICES] + second[rows, word % CHOICES]
    return out


def train(weights: np.ndarray, squares: np.ndarray, numbers: np.ndarray, at: np.ndarray) -> None:
    """One pass of AdaGrad steps over the places ``at``; changes ``weights`` and ``squares``."""
    net = _parts(weights)
    for low in range(0, len(at), BATCH):
        here = at[low : low + BATCH]
        word, around = numbers[here], numbers[here + np.array(NEIGHBOURS)[:, None]]
        hidden, first, second = _predict(net, around, word)
        rows = np.arange(len(here))
        errors = [np.exp(first), np.exp(second)]
        errors[0][rows, word // CHOICES] -= 1
        errors[1][rows, word % CHOICES] -= 1
        gradient = np.zeros_like(weights)
        parts = _parts(gradient)
        parts["first"][:], parts["second"][:] = hidden.T @ errors[0], hidden.T @ errors[1]
        chosen = np.zeros((len(here), CHOICES), dtype=np.float32)
        chosen[rows, word // CHOICES] = 1
        parts["given"][:] = chosen.T @ errors[1]
        back = errors[0] @ net["first"][:HIDDEN].T + errors[1] @ net["second"][:HIDDEN].T
        back *= 1 - hidden[:, :HIDDEN] ** 2
        parts["bias"][:] = back.sum(axis=0)
        for unit, column in enumerate(back.T.astype(np.float64)):
            for i in range(len(NEIGHBOURS)):
                parts["near"][i, :, unit] = np.bincount(around[i], weights=column, minlength=NUMBERS + 1)
        squares += gradient**2
        weights -= RATE * gradient / np.sqrt(squares + 1e-6)


def _hashes(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8(block.column("text"))
    data = LOWER[data]
    starts, ends, words = word_bounds(data, offsets, WHITE_SPACE_ENDS)
    return span_hashes(data, starts, ends), words


def _numbered(block: pa.RecordBatch, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of all words with gaps between texts, the places of the words, the texts' n + 1 offsets, and the words' hashes."""
    hashes, offsets = _hashes(block)
    signed = hashes.view(np.int64)
    found = np.minimum(np.searchsorted(known, signed), max(len(known) - 1, 0))
    other = OWN_NUMBERS + (hashes % np.uint64(NUMBERS - OWN_NUMBERS)).astype(np.int64)
    number = np.where(known[found] == signed, found, other) if len(known) else other
    gap = max(NEIGHBOURS)
    at = np.arange(len(number)) + gap * (1 + np.repeat(np.arange(block.num_rows), np.diff(offsets)))
    numbers = np.full(len(number) + gap * (block.num_rows + 1), NUMBERS)
    numbers[at] = number
    return numbers, at, offsets, signed


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        words, counts = np.unique(_hashes(block)[0].view(np.int64), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], ["word", "n"])


def _unseen_words(counts: DataFrame, known: np.ndarray) -> np.ndarray:
    """Log-probability of an unseen word given its number, for all numbers; 0 for words with a number of their own."""
    shared = NUMBERS - OWN_NUMBERS
    sums = counts.where(~F.col("word").isin(known.tolist())).groupBy(F.pmod("word", F.lit(shared)).alias("number"))
    out = np.zeros(NUMBERS)
    for row in sums.agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        out[OWN_NUMBERS + row["number"]] = np.log(UNSEEN / (row["n"] + UNSEEN * (row["words"] + 1)))
    return out


def train_network(docs: DataFrame, rounds: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray, DataFrame]:
    """Learn from the ``text`` of all documents: numbered words, weights, chances of unseen words, and the counts of all words.

    In each round every task trains a copy on all of its texts; the copies are
    averaged by the number of words they saw.
    """
    texts = docs.select("text")
    words = texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = Workspace(docs, "words").save(words)
    known = np.array(sorted(r["word"] for r in words.orderBy(F.desc("n"), "word").limit(OWN_NUMBERS).collect()), dtype=np.int64)
    weights = initial_weights()
    for _ in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast((known, weights))

        def fit(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            known, start = shared.value
            own, squares, seen = start.copy(), np.zeros_like(start), 0
            for block in blocks(batches):
                numbers, at, _, _ = _numbered(block, known)
                train(own, squares, numbers, at)
                seen += len(at)
            if seen:
                pieces = [own[i : i + PIECE].astype(float) * seen for i in range(0, len(own), PIECE)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(pieces))), pa.array([seen] * len(pieces)), pa.array(pieces, pa.list_(pa.float64()))],
                    ["piece", "seen", "weights"],
                )

        copies = texts.mapInArrow(fit, "piece long, seen long, weights array<double>")
        sums = (
            copies.select("piece", "seen", F.posexplode("weights").alias("place", "weight"))
            .groupBy("piece", "place").agg((F.sum("weight") / F.sum("seen")).alias("weight"))
        )
        rows = sums.groupBy("piece").agg(F.array_sort(F.collect_list(F.struct("place", "weight"))).alias("weights"))
        found = sorted(rows.select("piece", "weights.weight").collect())
        if found:
            weights = np.concatenate([row["weight"] for row in found]).astype(np.float32)
    return known, weights, _unseen_words(words, known), words


def score_texts(docs: DataFrame, network: tuple[np.ndarray, np.ndarray, np.ndarray, DataFrame]) -> DataFrame:
    """Masked pseudo-likelihood of every text.

    Takes ``doc_id`` and ``text``; returns a row per input row: ``doc_id``,
    ``n_words``, ``log_likelihood`` (sum over the words) and ``per_word``
    (their mean).  A null or empty text has no words, log-likelihood 0 and a
    null mean.  Repeated rows and null ids are kept.

    A word that shares its number has the probability of the number times its
    own share of it.  All such words are first scored as unseen; a join with the
    counts then adds what the seen ones are more likely.
    """
    *bounded, counts = network
    shared = docs.sparkSession.sparkContext.broadcast(bounded)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights, unseen = shared.value
        for block in blocks(batches):
            numbers, at, offsets, words = _numbered(block, known)
            sums = np.concatenate([[0.0], np.cumsum(log_likelihoods(weights, numbers, at) + unseen[numbers[at]])])
            total, n = np.diff(sums[offsets]), np.diff(offsets)
            rows = block.column("row").to_numpy()
            # A row for each text, with any key for the join, and one for each of its words that share a number.
            yield pa.RecordBatch.from_arrays(
                [block.column("row"), block.column("row"), pa.array(np.zeros(len(n), dtype=np.int64)), block.column("doc_id"), pa.array(n), pa.array(total)],
                names,
            )
            rare = np.flatnonzero(~np.isin(words, known))
            owner = np.repeat(np.arange(len(n)), n)[rare]
            pairs = mix(words[rare].view(np.uint64) + mix(owner.astype(np.uint64)))
            _, first, times = np.unique(pairs, return_index=True, return_counts=True)
            none = [pa.nulls(len(first), kind) for kind in (block.column("doc_id").type, pa.int64(), pa.float64())]
            yield pa.RecordBatch.from_arrays([pa.array(rows[owner[first]]), pa.array(words[rare[first]]), pa.array(times), *none], names)

    names = ["row", "word", "times", "doc_id", "n_words", "score"]
    parts = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")).mapInArrow(
        run, f"row long, word long, times long, doc_id {id_type}, n_words long, score double"
    )
    gain = F.col("times") * F.coalesce(F.log1p(F.col("n") / UNSEEN), F.lit(0.0))
    sums = parts.join(counts, "word", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"),
        F.sum(F.coalesce("score", F.lit(0.0)) + gain).alias("log_likelihood"),
    )
    mean = F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))
    return sums.select("doc_id", "n_words", "log_likelihood", mean.alias("per_word"))


def document_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """Train on all documents and score all documents."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return score_texts(docs, train_network(docs))
