"""Language identification by cross-parsing entropy.

Every language is a suffix automaton of labelled text.  A document is cut
from left to right into the longest phrases that each occur somewhere in that
text; text of the same language takes few, long phrases, other text many short
ones.  The language with the fewest phrases wins, normalised as in the
Ziv-Merhav estimate: phrases * log2(size of the labelled text) / characters.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tidemark.llm.textblocks import blocks, code_points, utf8

UNDETERMINED = "und"
SYMBOLS = 64

#: Texts of a language are sampled from so many buckets.
BUCKETS = 64

#: Documents are parsed in pieces of this many characters, many pieces at a time.
PIECE = 512


@lru_cache(maxsize=1)
def _symbol_of() -> np.ndarray:
    """Symbol of every code point: 0 for anything but letters, 1-26 for a-z in either case, 27-63 for other letters."""
    out = np.zeros(0x110000, dtype=np.uint8)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            out[point] = low - 96 if 97 <= low <= 122 else 27 + low % 37
    return out


def symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of each text with runs of non-letters folded into one, their n + 1 offsets, and the letters per text."""
    points, offsets = code_points(data, offsets)
    codes = _symbol_of()[points]
    keep = codes > 0
    letters = np.concatenate([[0], np.cumsum(keep)])
    keep[1:] |= codes[:-1] > 0
    kept = np.concatenate([[0], np.cumsum(keep)])
    return codes[keep], kept[offsets], np.diff(letters[offsets])


def suffix_automaton(text: np.ndarray) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts exactly the substrings of ``text``; state 0 is the start."""
    moves, link, length, last = [{}], [-1], [0], 0
    for symbol in text.tolist():
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[target] == length[at] + 1:
                link[state] = target
            else:
                split = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[state] = split
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = split
                    at = link[at]
        last = state
    return moves


@dataclass
class LanguageModel:
    """Automata of all languages in one table.

    ``table[state * SYMBOLS + symbol]`` holds twice the next position in the
    table, plus one where the symbol ends a phrase and begins the next.
    """

    languages: list[str]
    table: np.ndarray
    starts: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, texts: dict[str, str]) -> LanguageModel:
        parts, starts, bits, base = [], [], [], 0
        for text in texts.values():
            data = np.frombuffer(text.encode(), dtype=np.uint8)
            codes, _, _ = symbols(data, np.array([0, len(data)]))
            moves = suffix_automaton(codes)
            restart = np.array([moves[0].get(c, 0) for c in range(SYMBOLS)]) * SYMBOLS
            part = np.tile((restart + base) * 2 + 1, (len(moves), 1))
            for state, own in enumerate(moves):
                part[state, list(own)] = [(target * SYMBOLS + base) * 2 for target in own.values()]
            parts.append(part.reshape(-1))
            starts.append(base)
            bits.append(np.log2(len(codes) + 2))
            base += part.size
        table = np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64)
        return cls(list(texts), table.astype(np.int32 if 2 * base < 2**31 else np.int64), np.array(starts), np.array(bits))

    def entropies(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Normalised phrases per symbol, a row for each document and a column for each language."""
        sizes = np.diff(offsets)
        pieces = -(-sizes // PIECE)
        owner = np.repeat(np.arange(len(sizes)), pieces)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start, length = offsets[owner] + number * PIECE, np.minimum(sizes[owner] - number * PIECE, PIECE)
        order = np.argsort(-length, kind="stable")
        start, length, owner = start[order], length[order], owner[order]
        state = np.repeat(self.starts.astype(self.table.dtype)[:, None], len(start), axis=1)
        phrases = np.ones(state.shape, dtype=np.int32)
        active = np.searchsorted(-length, -np.arange(PIECE), side="left")
        for step in range(int(length[0]) if len(length) else 0):
            n = active[step]
            moved = self.table[state[:, :n] + codes[start[:n] + step]]
            phrases[:, :n] += moved & 1
            state[:, :n] = moved >> 1
        total = np.array([np.bincount(owner, weights=row, minlength=len(sizes)) for row in phrases]).T
        return total * self.bits / np.maximum(sizes, 1)[:, None]


def learn_languages(labelled: DataFrame, sample_documents: int = 100, sample_chars: int = 20_000) -> LanguageModel:
    """Build the automata from ``text`` and ``lang`` of labelled documents.

    The model is fitted on a bounded sample: from each language
    ``sample_documents`` documents picked by a hash of their text, and an equal
    share of ``sample_chars`` characters from a hashed place in each.  Copies
    count as one document.  Rows without a text or a label are not used.
    """
    share = sample_chars // sample_documents
    mark = F.xxhash64("text")
    place = F.pmod(mark, F.greatest(F.length("text") - share, F.lit(1))).cast("int") + 1
    rows = labelled.where("text is not null and lang is not null").select(
        "lang", mark.alias("mark"), F.substring("text", place, F.lit(share)).alias("piece")
    ).distinct()
    # The first of a language are among the first of its buckets, so no task has to rank a whole language.
    bucketed = Window.partitionBy("lang", F.pmod("mark", F.lit(BUCKETS))).orderBy("mark", "piece")
    firsts = rows.withColumn("rank", F.row_number().over(bucketed)).where(F.col("rank") <= sample_documents)
    ranked = firsts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("mark", "piece")))
    texts: dict[str, list[str]] = {}
    for row in ranked.where(F.col("rank") <= sample_documents).orderBy("lang", "rank").collect():
        texts.setdefault(row["lang"], []).append(row["piece"])
    return LanguageModel.of({lang: "\n".join(pieces) for lang, pieces in texts.items()})


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to all documents; existing columns of these names are replaced.

    Only ``text`` is read for the prediction.  ``score`` (0 to 1) is the
    relative distance of the winner to the next language; 1 if there is no
    other.  A null text, one without a letter, and any text when no language
    was learned are ``und`` with score 0.  Ties go to the first language by
    name.  Repeated rows are judged each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())]))
    def predict(text: pa.Array) -> pa.Array:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        best, scores = [np.zeros(0, dtype=int)], [np.zeros(0)]
        for block in blocks([pa.RecordBatch.from_arrays([text], ["text"])]):
            codes, offsets, letters = symbols(*utf8(block.column("text")))
            known = letters > 0 if model.languages else np.zeros(block.num_rows, dtype=bool)
            if model.languages:
                rates = model.entropies(codes, offsets)
                ranked = np.sort(np.column_stack([rates, np.full(len(rates), np.inf)]), axis=1)
                scores.append(np.where(known, 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-9), 0.0))
                best.append(np.where(known, rates.argmin(axis=1), len(model.languages)))
            else:
                scores.append(np.zeros(block.num_rows))
                best.append(np.zeros(block.num_rows, dtype=int))
        found = pa.array(names[np.concatenate(best)], pa.string())
        return pa.StructArray.from_arrays([found, pa.array(np.concatenate(scores))], ["lang_pred", "score"])

    # Spark repeats a deterministic function for every filter on its result.
    predicted = docs.withColumn("_predicted", predict.asNondeterministic()("text"))
    return predicted.withColumns({c: F.col(f"_predicted.{c}") for c in ("lang_pred", "score")}).drop("_predicted")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones.

    The rest, chosen by the checksum of the id, is marked ``held_out`` and
    measures the accuracy.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
