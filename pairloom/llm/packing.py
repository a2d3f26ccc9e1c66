"""Packing tokenised documents into sequences of fixed capacity: the sum-of-squares rule.

Each document goes into the open sequence (or a new one) that makes the sum,
over all gaps, of the squared number of open sequences with that gap smallest.
This keeps a stock of different gaps, so that whatever comes next finds a place
that it fills well.

Packers run side by side, each on its share of the pieces. What they leave in
sequences that are not full is packed again by fewer packers, until one is
enough; so only the last few sequences of the whole corpus waste space. Where
short pieces are too scarce to fill the gaps, packing again changes nothing, and
the sequences stay as they are. Only lengths take part; the texts are tokenised
where they are read.
"""

from __future__ import annotations

import os
import string
import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from pairloom.llm.words import LOWER, SLICE_BYTES, byte_class, row_slices, text_bytes
from pairloom.session import materialize, read_table

CAPACITY = 2048
PACKER_PIECES = 20_000  # pieces for each packer; more change the result little and take longer
FULL_GAP = 8  # a sequence with at most this many free tokens is finished
LEAST_FINISHED = 0.1  # share of the pieces that packing again must finish to be worth another time
CACHED_WORDS = 300_000  # about 50 MB for each Python worker
_PUNCTUATION = ~byte_class(string.punctuation.replace("'", ""))  # an apostrophe can belong to what precedes it


class WordTokenizer(dict):
    """Token ids of whole texts, four little-endian bytes each, put together from the ids of their words.

    For vocabularies that lower-case, drop white space and split letters from
    punctuation before they merge. Such rules never look across a word's end, so
    a text's ids are those of its words in order. Most words recur: the ids of
    ``CACHED_WORDS`` of them are kept. The merges are the tokenizer's own.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core already
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.spelling = self.tokenizer.model, {}
        self.as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, word: bytes) -> bytes:
        text = unicodedata.normalize("NFC", word.decode()).lower()
        if text.isalpha() and max(text) < "\u0250":  # Latin letters only: one run, whose merges need no other rule
            ids = [token.id for token in self.model.tokenize("".join(map(self._spelled, text)))]
        else:
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        found = array("I", ids).tobytes()
        if len(self) < CACHED_WORDS:
            self[word] = found
        return found

    def _spelled(self, letter: str) -> str:
        """The letter's bytes as the vocabulary writes them."""
        if letter not in self.spelling:
            self.spelling[letter] = self.as_bytes.pre_tokenize_str(letter)[0][0]
        return self.spelling[letter]

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        data, bounds = text_bytes(texts)
        original, data = data, LOWER[data]
        ends = np.flatnonzero((data[:-1] >= ord("a")) & (data[:-1] <= ord("z")) & _PUNCTUATION[data[1:]]) + 1
        spaced = np.insert(data, ends, ord(" ")).tobytes()
        places = bounds + np.searchsorted(ends, bounds)
        for start, end, first, last in zip(bounds, bounds[1:], places, places[1:]):
            text = original[start:end].tobytes()
            if b"<|" in text:  # may spell a special token, which is matched before anything is split
                ids = self.tokenizer.encode(text.decode(), add_special_tokens=False).ids
                yield array("I", ids).tobytes()
            else:
                yield b"".join(map(self.__getitem__, spaced[first:last].split()))


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker, so that later tasks find its words."""
    return WordTokenizer(path)


def token_pieces(documents: DataFrame, tokenizer_json: str, end_id: int = 0, capacity: int = CAPACITY,
                 with_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` (and ``ids``) of every document's tokens and an end token.

    Only documents of more than ``capacity`` tokens are cut, into pieces of that
    length; their last piece may be shorter. A null or empty text is the end
    token alone.
    """
    end, width = int(end_id).to_bytes(4, "little"), 4 * capacity

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_json)
        for batch in batches:
            for rows in row_slices(batch.column(1), SLICE_BYTES):
                part = batch.slice(rows.start, rows.stop - rows.start)
                owners, pieces, starts, chunks = [], [], [], []
                for row, ids in enumerate(tokenizer.encode(part.column(1))):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), width)):
                        owners.append(row)
                        pieces.append(piece)
                        starts.append(at // 4)
                        chunks.append(ids[at : at + width])
                columns = [part.column(0).take(pa.array(owners)), pa.array(pieces, pa.int32()),
                           pa.array(starts, pa.int64()), pa.array([len(x) // 4 for x in chunks], pa.int64()),
                           pa.array(map(zlib.crc32, chunks), pa.int64())]
                if with_ids:
                    tokens = pa.array(np.frombuffer(b"".join(chunks), dtype="<u4").astype(np.int32))
                    edges = np.concatenate([[0], np.cumsum([len(x) // 4 for x in chunks])]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(edges), tokens))
                yield pa.RecordBatch.from_arrays(columns, names=[field.name for field in schema])

    schema = T.StructType([T.StructField("doc_id", documents.schema["doc_id"].dataType),
                           T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
                           T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType())])
    if with_ids:
        schema.add("ids", T.ArrayType(T.IntegerType()))
    return documents.select("doc_id", "text").mapInArrow(tokenize, schema)


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place lengths of 1 to ``capacity`` by the sum-of-squares rule.

    Longer ones come first, since short ones fit anywhere. Returns each one's
    sequence and its offset there, and the free space left in each sequence.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_with = np.zeros(capacity + 1, dtype=np.int64)  # number of open sequences by gap; full ones do not count
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    gaps: list[int] = []
    for item in np.argsort(-lengths, kind="stable"):
        size = int(lengths[item])
        # Moving a sequence from gap g to g - size changes the sum by 2 (N[g - size] - N[g] + 1).
        change = 2 * (open_with[: capacity + 1 - size] - open_with[size:] + 1)
        change[0] -= 1  # a sequence that becomes full leaves the count
        change[open_with[size:] == 0] = np.iinfo(np.int64).max
        best = int(np.argmin(change))
        if change[best] <= 2 * open_with[capacity - size] + 1:
            gap = best + size
            chosen = by_gap[gap].pop()
            open_with[gap] -= 1
        else:
            gap, chosen = capacity, len(gaps)
            gaps.append(capacity)
        sequence[item], offset[item] = chosen, capacity - gap
        gaps[chosen] = gap - size
        if gap > size:
            by_gap[gap - size].append(chosen)
            open_with[gap - size] += 1
    return sequence, offset, np.array(gaps, dtype=np.int64)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    The pieces of a sequence follow each other without gaps. Rows need no key,
    so repeated rows are packed one by one. No rows give no sequences.
    """
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType()), T.StructField("gap", T.LongType())])

    def packer(turn: int):
        def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            frames = [frame for frame in batches if len(frame)]
            if frames:
                frame = pd.concat(frames, ignore_index=True)
                sequence, offset, gaps = pack_lengths(frame["length"].to_numpy(), capacity)
                first = (turn << 56) + (TaskContext.get().partitionId() << 32)
                yield frame.assign(sequence_id=first + sequence, offset=offset, gap=gaps[sequence])

        return pack

    left, count, finished, turn = pieces, pieces.count(), None, 0
    while True:
        packers = -(-count // PACKER_PIECES)
        packed = materialize(left.repartition(max(packers, 1)).mapInPandas(packer(turn), schema), "packed")
        left, before = packed.filter(F.col("gap") > FULL_GAP), count
        count = left.count()
        last = packers <= 1 or count > (1 - LEAST_FINISHED) * before
        done = packed if last else packed.filter(F.col("gap") <= FULL_GAP)
        finished = done if finished is None else finished.union(done)
        if last:
            return finished.drop("gap")
        left, turn = left.select(*pieces.columns), turn + 1


def pack_documents(documents: DataFrame, tokenizer_json: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise the documents and give every piece its sequence and offset."""
    return pack_pieces(materialize(token_pieces(documents, tokenizer_json, capacity=capacity), "pieces"), capacity)


def default_vocabulary() -> str:
    """The lower-casing word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document of the whole ``documents`` table in sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), default_vocabulary())
