"""Cut documents into training sequences whose lengths are powers of two.

A document's tokens fill sequences of the longest length first, and the rest
is cut by the binary digits of its length. Sequences of one length form a
bucket, so a batch takes equal lengths, nothing is padded, and no sequence
holds two documents.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm.tables import in_arrow

MAX_LENGTH = 2048
END_ID = 1
MEMO_WORDS = 1_000_000
# Characters that composing leaves alone and that have one lower-case form.
_PLAIN = regex.compile(r"[!-~À-ÖØ-öø-įı-ſ]{1,64}")


class WordIds(dict):
    """Token ids of texts, as bytes of 32-bit numbers, with each word encoded once.

    The tokenizer never joins characters across white space, so a text's ids
    are those of its words in turn. Words of plain letters and signs go to its
    model piece by piece; any other word goes through the whole tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.pieces = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
        visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        hidden = [b for b in range(256) if b not in set(visible)]
        self.letters = {b: b for b in visible} | {b: 256 + i for i, b in enumerate(hidden)}
        self.known: dict[str, bytes] = {}

    def piece(self, piece: str) -> bytes:
        ids = self.known.get(piece)
        if ids is None:
            spelled = piece.encode().decode("latin-1").translate(self.letters)
            ids = self.known[piece] = np.array([t.id for t in self.model.tokenize(spelled)], dtype="<u4").tobytes()
        return ids

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if text.isascii() and text.isalpha() and len(text) <= 64:
            ids = self.piece(text.lower())
        elif _PLAIN.fullmatch(text) and "<|" not in text:
            ids = b"".join(map(self.piece, self.pieces.findall(text.lower())))
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        if len(word) <= 64:
            if len(self) >= MEMO_WORDS:
                self.clear()
                self.known.clear()
            self[word] = ids
        return ids

    def encode(self, text: bytes | None) -> bytes:
        """The ids of a UTF-8 text."""
        return b"".join(map(self.__getitem__, (text or b"").split()))


def piece_lengths(n: int, longest: int) -> list[int]:
    """n as full pieces of ``longest`` and then one piece for each binary digit of the rest."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def sequences(docs: DataFrame, tokenizer_file: str | None = None, longest: int = MAX_LENGTH,
              end_id: int = END_ID) -> DataFrame:
    """One row per sequence: doc_id, start, length, ids, doc_tokens and sequence_id.

    ``ids`` holds little-endian unsigned 32-bit token ids, ready to append to a
    file per length. ``start`` counts the document's ids before the sequence;
    each document ends with ``end_id``, also a null or empty one. Repeated rows
    give sequences of their own. ``longest`` is a power of two. The tokenizer
    file must part words at white space and lower-case them, as
    word_bpe_49k.json in TOKENIZER_DIR does.
    """
    with open(tokenizer_file or default_tokenizer(), encoding="utf-8") as f:
        tokenizer_json = f.read()
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordIds(tokenizer_json)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = []
                part = batch.slice(at, 200)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).cast(pa.binary()).to_pylist(), strict=True):
                    ids, start = encoder.encode(text) + end, 0
                    total = len(ids) // 4
                    for length in piece_lengths(total, longest):
                        rows.append((doc_id, start, length, ids[4 * start:4 * (start + length)], total))
                        start += length
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()), strict=True)],
                    names=["doc_id", "start", "length", "ids", "doc_tokens"])

    out = in_arrow(docs.select(F.col("doc_id").cast("bigint"), "text"), run,
                   "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint")
    return out.withColumn("sequence_id", F.monotonically_increasing_id())


def write_buckets(packed: DataFrame, path: str) -> None:
    """Store the sequences in one folder per length."""
    packed.write.partitionBy("length").parquet(path)
