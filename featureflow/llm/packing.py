"""Best-fit packing of documents into sequences, planned over a histogram of lengths.

Best-fit needs the documents' lengths only, and there are at most ``capacity`` different ones.
So the plan works on counts: it places all pieces of one length at once, longest first, each
into the fullest sequences that still have room. Pieces then take planned places by a join on
their rank within their length. The plan grows with ``capacity``, not with the corpus.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.llm.shared import kept, rank_within
from featureflow.session import read_table

CAPACITY = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"


class TokenBytes(dict):
    """Token ids of text between white space, as little-endian 32-bit integers.

    The vocabulary's tokens never cross white space, so a text's ids are those of its stretches
    between white space in turn. Natural text repeats its words, and looking one up is far
    cheaper than tokenising it again. A Python worker keeps its filled table between tasks.
    """

    LIMIT = 1_000_000  # entries; emptied beyond it, which costs time and changes no result

    def __init__(self, tokenizer_json: str):
        super().__init__()
        from tokenizers import Tokenizer

        self.source = tokenizer_json
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model

    @classmethod
    def of_worker(cls, tokenizer_json: str) -> TokenBytes:
        # This class reaches the workers anew with every task; an installed module stays.
        import tokenizers

        found = getattr(tokenizers, "_featureflow_words", None)
        if found is None or found.source != tokenizer_json:
            found = tokenizers._featureflow_words = cls(tokenizer_json)
        return found

    def __missing__(self, word: bytes) -> bytes:
        # Letter case and a closing full stop or comma don't change the tokens of the rest, so
        # such words share an entry. Special tokens ("<|...|>") are the exception.
        plain = word if b"<|" in word else word.lower()
        core = plain.rstrip(b".,")
        if plain != word:
            ids = self[plain]
        elif core and core != plain and b"<|" not in word and core.decode().lower()[-1].isalnum():
            ids = self[core] + self[plain[len(core):]]
        else:
            if word.isalpha():  # ASCII letters, already in lower case: one word for the model as it is
                found = [t.id for t in self.model.tokenize(word.decode())]
            else:
                found = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
            ids = b"".join([i.to_bytes(4, "little") for i in found])
        if len(self) >= self.LIMIT:
            self.clear()
        self[word] = ids
        return ids


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and cut documents longer than ``capacity``.

    Returns doc_id, piece (from 0), start (the document's tokens before it), length and
    ids_crc32. A document is its text's tokens and then one end token, so a null or empty text
    gives one piece of length 1. Repeated rows give repeated pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end, size = END_ID.to_bytes(4, "little"), 4 * capacity

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = TokenBytes.of_worker(shared.value)
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = b"".join(map(words.__getitem__, (text.as_py() or b"").split())) + end
                out += [(doc_id, i // size, i // 4, (min(len(ids), i + size) - i) // 4,
                         zlib.crc32(ids[i:i + size])) for i in range(0, len(ids), size)]
            columns = list(zip(*out)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, as runs.

    A run (length, first, last, sequence, offset) sends the pieces of that length with ranks
    first..last - 1 to consecutive sequences from ``sequence`` on, each at ``offset``.
    """
    plan: list[tuple[int, int, int, int, int]] = []
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs of sequences (first, how many)
    free: list[int] = []  # the keys of room, ascending
    opened = 0

    def leave(tokens: int, first: int, many: int) -> None:
        if tokens and many:
            if tokens not in room:
                room[tokens] = []
                insort(free, tokens)
            room[tokens].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(free, length)
            if at < len(free):
                tokens = free[at]
                first, many = room[tokens].pop()
                if not room[tokens]:
                    del room[tokens], free[at]
            else:
                tokens, first, many = capacity, opened, -(-left // (capacity // length))
                opened += many
            fits = tokens // length  # the fullest sequence stays the fullest until it has no room
            full = min(many, left // fits)
            for k in range(fits if full else 0):
                plan.append((length, rank, rank + full, first, capacity - tokens + k * length))
                rank += full
            left -= full * fits
            leave(tokens - fits * length, first, full)
            if full < many and left:  # fewer than ``fits`` remain: one sequence takes them all
                for k in range(left):
                    plan.append((length, rank + k, rank + k + 1, first + full, capacity - tokens + k * length))
                leave(tokens - left * length, first + full, 1)
                full, left = full + 1, 0
            leave(tokens, first + full, many - full)
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (with length from 1 to ``capacity``).

    Every piece gets a place, places don't overlap, and sequences have no gaps. An empty table
    stays empty. Which of the pieces of one length gets which place depends on doc_id and piece.
    """
    pieces = kept(pieces)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = pieces.sparkSession.createDataFrame(
        best_fit_plan(counts, capacity), "_length long, _first long, _last long, _sequence long, _offset long")
    ranked = rank_within(pieces, ["length"], [F.col("doc_id"), F.col("piece"), F.col("ids_crc32")], "_rank")
    place = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_last"))
    return ranked.join(F.broadcast(plan), place).select(
        *pieces.columns,
        (F.col("_sequence") + F.col("_rank") - F.col("_first")).alias("sequence_id"),
        F.col("_offset").alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise and pack ``docs``; one row per piece. The folder defaults to $TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return pack(token_pieces(docs, f.read(), capacity), capacity)


def packed_documents_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pack the documents table into sequences of at most 4,096 tokens."""
    return pack_documents(read_table(spark, table_dir, "documents"))
