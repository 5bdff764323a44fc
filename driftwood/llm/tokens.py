"""Token ids of whole texts, cut into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from driftwood.llm.textblocks import blocks

#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def _byte_of_symbol() -> dict[str, int]:
    """The byte each printable vocabulary symbol stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Encoder:
    """Ids as ``tokenizers`` gives them for a byte-level vocabulary file, several times faster.

    Both libraries merge by the same ranks and split by the same pattern, but
    their Unicode tables may differ in rare scripts, and only one knows the
    special tokens of the file. Texts with a character beyond Latin, or with
    a special token, therefore go to ``tokenizers`` itself.
    """

    def __init__(self, definition: str):
        self.exact = Tokenizer.from_str(definition)
        model = json.loads(definition)
        symbols = _byte_of_symbol()
        self.special = [t["content"] for t in model.get("added_tokens", [])]
        ranks = {bytes(symbols[c] for c in token): rank for token, rank in model["model"]["vocab"].items()
                 if token not in self.special}
        self.fast = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> np.ndarray:
        plain = text.isascii() or max(text) < "ɐ"
        if plain and not any(s in text for s in self.special):
            return np.array(self.fast.encode_ordinary(text), dtype="<u4")
        return np.array(self.exact.encode(text, add_special_tokens=False).ids, dtype="<u4")


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 0,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every document followed by ``end_id``, in pieces of at most ``size``.

    Only a document longer than ``size`` is cut; then its first piece takes
    the remainder and the others are full, so at most one piece per document
    needs a partner when packing. Null text is empty text: one piece holding
    ``end_id`` alone. Other columns are ignored. ``ids`` holds little-endian
    unsigned 32-bit numbers.

    The vocabulary (about 1.5 MB, independent of the corpus) is read on the
    driver and shipped to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(definition.value)
        for block in blocks(batches, "text"):
            doc_ids, pieces, starts, lengths, ids = [], [], [], [], []
            for doc, value in zip(block.column("doc_id").to_pylist(), block.column("text").to_pylist()):
                own = np.append(encode(value) if value else np.zeros(0, "<u4"), np.array([end_id], "<u4"))
                edges = [0, *range((len(own) - 1) % size + 1, len(own) + 1, size)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                    doc_ids.append(doc)
                    pieces.append(piece)
                    starts.append(a)
                    lengths.append(b - a)
                    ids.append(own[a:b].astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(cut, PIECES)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
