"""Packing tokenized documents into training sequences by vector best-fit."""

from __future__ import annotations

import os
import string
import zlib
from array import array
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from districtlens.llm.ordering import bound_text_batches, kept_by_worker, release_memory
from districtlens.session import materialize


MARKS = string.punctuation.encode()


class ChunkIds(dict):
    """Token ids, as little-endian 32-bit bytes, of chunks of text without ASCII white space.

    For tokenizers that lower-case, drop white space, never join text across
    it, and mark the last token of each word or run of punctuation with
    ``</w>``. Their ids of a text are then those of its chunks. A chunk is
    encoded once. New words in Latin letters go straight to the tokenizer's
    model, and others are encoded together, which are much faster ways.
    Beyond ``most`` chunks, those met first stay, the frequent ones among them.
    """

    def __init__(self, tokenizer_file: str, most: int = 150_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.most = Tokenizer.from_file(tokenizer_file), most
        self.closes_word = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.closes_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.model, self.letters = self.tokenizer.model, self._latin_letters()

    def __missing__(self, chunk: bytes) -> bytes:
        word = chunk.rstrip(MARKS)
        if word != chunk and word.decode().isalpha():
            found = self[word] + self[chunk[len(word):]]
        else:
            ids = self.tokenizer.encode(chunk.decode(), add_special_tokens=False).ids
            found = np.array(ids, dtype="<u4").tobytes()
        self[chunk] = found
        return found

    def _latin_letters(self) -> dict[int, str]:
        """What the model gets for each letter below U+0100: these never combine with the letters beside them."""
        normalizer, splitter, letters = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer, {}
        for letter in filter(str.isalpha, map(chr, range(256))):
            plain = normalizer.normalize_str(letter) if normalizer else letter
            letters[ord(letter)] = "".join(part for part, _ in splitter.pre_tokenize_str(plain)) if splitter else plain
        return letters

    def learn(self, chunks: Iterable[bytes]) -> None:
        """Encode the words among new ``chunks``."""
        others = []
        for word in {chunk.rstrip(MARKS) for chunk in chunks}:
            if word not in self and (text := word.decode()).isalpha():
                if text.isascii() or max(text) < "\u0100":
                    ids = [token.id for token in self.model.tokenize(text.translate(self.letters))]
                    self[word] = array("I", ids).tobytes()
                else:
                    others.append(word)
        for at in range(0, len(others), 10_000):
            self._encode(others[at:at + 10_000])

    def _encode(self, words: list[bytes]) -> None:
        text = b" ".join(words).decode()
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
        ends = (4 * (np.flatnonzero(self.closes_word[ids]) + 1)).tolist() if len(ids) else []
        if len(ends) == len(words):  # else lower-casing has split a word, and each is encoded by itself
            data = ids.tobytes()
            self.update((word, data[start:end]) for word, start, end in zip(words, [0, *ends], ends))

    def of(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text."""
        split = []
        for text in texts:
            data = text.encode()
            # Special tokens such as <|endoftext|> are known in lower case only.
            split.append((data if b"<|" in data else data.lower()).split())
        for chunk in list(islice(self, self.most, None)):
            del self[chunk]
        self.learn(chunk for chunk in set().union(*split) if chunk not in self)
        return (b"".join(map(self.__getitem__, chunks)) for chunks in split)


def text_runs(texts: Iterable[str], most_chars: int = 1_000_000) -> Iterator[list[str]]:
    """``texts`` in runs of about ``most_chars`` characters, which bounds the memory that splitting them takes."""
    run, chars = [], 0
    for text in texts:
        run.append(text)
        chars += len(text)
        if chars >= most_chars:
            yield run
            run, chars = [], 0
    yield run


def token_pieces(documents: DataFrame, tokenizer_file: str, limit: int, end_id: int) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of each document's ids, closed by ``end_id``.

    Documents of more than ``limit`` ids are cut into pieces of that length,
    of which the last may be shorter. A null text is empty.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        # Tasks after the first one start with the frequent words.
        chunks = kept_by_worker(f"ids of {tokenizer_file}", lambda: ChunkIds(tokenizer_file))
        for batch in batches:
            rows = []
            texts = (text.as_py() or "" for text in batch["text"])
            found_ids = (found for some in text_runs(texts) for found in chunks.of(some))
            for doc_id, found in zip(batch["doc_id"].to_pylist(), found_ids):
                ids = found + end
                for piece, at in enumerate(range(0, len(ids), 4 * limit)):
                    part = ids[at:at + 4 * limit]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(
                    zip(*rows) if rows else [[]] * 5, (id_type, pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])
        release_memory(done=False)

    bound_text_batches(documents.sparkSession)
    id_name = documents.schema["doc_id"].dataType
    id_type = pa.string() if id_name.typeName() == "string" else pa.int64()
    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_name.simpleString()}, piece int, start long, length long, ids_crc32 long")


def best_fit(sizes: np.ndarray, capacity: Sequence[float], rule: str = "norm",
             weights: Sequence[float] | None = None) -> np.ndarray:
    """The bin of each row of ``sizes`` (items by dimensions), taken in the given order.

    An item goes to an open bin that can hold it in every dimension: the one
    that it leaves with the least weighted norm of residual capacity
    (``norm``), or whose residual has the largest weighted dot product with
    the item (``dot``). If none can, it opens a bin. Ties go to the older bin.
    """
    capacity = np.asarray(capacity, dtype=float)
    scaled = sizes / capacity
    weight = np.ones(len(capacity)) if weights is None else np.asarray(weights, dtype=float)
    least = np.minimum.accumulate(scaled[::-1], axis=0)[::-1]  # of the items from each one on
    left, names = np.empty((len(capacity), 256)), np.empty(256, dtype="int64")
    bins, open_bins, made = np.empty(len(sizes), dtype="int64"), 0, 0
    slack = 1e-9
    for i, item in enumerate(scaled):
        if i % 128 == 0 and open_bins:  # bins too full for anything that is still to come are closed
            keep = np.flatnonzero((left[:, :open_bins] + slack >= least[i][:, None]).all(axis=0))
            left[:, :len(keep)], names[:len(keep)], open_bins = left[:, keep], names[keep], len(keep)
        after = left[:, :open_bins] - item[:, None]
        fits = np.flatnonzero(after.min(axis=0) >= -slack) if open_bins else ()
        if len(fits):
            if rule == "dot":
                best = fits[np.argmax((weight * item) @ left[:, fits])]
            else:
                best = fits[np.argmin(weight @ np.square(after[:, fits]))]
        else:
            if open_bins == left.shape[1]:
                left, names = np.concatenate([left, left], axis=1), np.concatenate([names, names])
            best, names[open_bins] = open_bins, made
            left[:, best] = 1.0
            open_bins, made = open_bins + 1, made + 1
        left[:, best] -= item
        bins[i] = names[best]
    return bins


def pack_pieces(pieces: DataFrame, tokens: int, documents: int, attention: float, rule: str = "norm",
                weights: Sequence[float] = (1.0, 0.0, 0.0), group_rows: int = 20_000) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``, its place in that sequence.

    A sequence holds up to ``tokens`` ids, ``documents`` pieces and
    ``attention`` of attention cost, which is a piece's length squared.
    Pieces that fill a sequence need no company; the others are dealt evenly
    over groups of about ``group_rows`` and packed there, longest first. A
    group leaves about one sequence part-filled, so thousands of pieces a
    group lose next to nothing against packing all at once.
    """
    pieces = materialize(pieces, "pieces")
    groups = max(1, -(-pieces.count() // group_rows))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        parts = [batch for batch in batches if len(batch)]
        if not parts:
            return
        rows = pd.concat(parts).sort_values(["length", "doc_id", "piece"], ascending=[False, True, True],
                                            ignore_index=True)
        length = rows["length"].to_numpy("float64")
        bins = best_fit(np.stack([length, np.ones(len(rows)), length ** 2], axis=1),
                        (tokens, documents, attention), rule, weights)
        rows["sequence_id"] = bins + (TaskContext.get().partitionId() << 33)
        rows["offset"] = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
        yield rows

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return materialize(pieces.repartition(groups).mapInPandas(
        pack, f"{schema}, sequence_id long, offset long"), "packed")


def pack_documents(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """The place of every piece of ``documents`` in sequences of up to 4,096 tokens.

    Each document ends with the id 1. The tokenizer's file defaults to
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names, which
    every executor must have. Repeated rows are packed as often as they come.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(documents, path, limit=4096, end_id=1)
    return pack_pieces(pieces, tokens=4096, documents=4096, attention=4096.0 ** 2)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into as few training sequences of 4,096 tokens as best-fit finds."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
