"""Order-preserving packing: token windows cut by dynamic programming.

Documents are tokenised in the order of their partition and joined into one stream
of ids, an end mark after each.  A cut may fall after a document (free), after a
sentence (a small penalty) or, within a long sentence, after any ``STRIDE`` tokens (a
larger one).  The windows minimise padding plus penalties:
``cost[j] = penalty[j] + min(cost[i] + size - (tokens between i and j))`` over all cuts
``i`` at most ``size`` tokens back, and a monotone queue gives each minimum in constant
time.  Every partition is packed on its own, so only its last window can be short of
documents; memory holds one block of windows and one Arrow batch.

A null text is packed as an empty one: its end mark alone.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END = 1
SENTENCE_PENALTY = 4
INNER_PENALTY = 64
STRIDE = 32
BLOCK_WINDOWS = 64
# How the byte-level vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A text that is one token of its own, with the id after those of the merge ranks.
END_OF_TEXT = "<|endoftext|>"

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


@lru_cache(maxsize=1)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer whose merge ranks are the lines of a ``.tiktoken`` file."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("pack", pat_str=SPLIT, special_tokens={END_OF_TEXT: len(merges)}, mergeable_ranks=merges)


@lru_cache(maxsize=1)
def sentence_ends(ranks: bytes) -> np.ndarray:
    """For each id, whether its token ends a sentence or a line."""
    codec = encoding(ranks)
    return np.array([codec.decode_single_token_bytes(i).endswith((b".", b"!", b"?", b"\n")) for i in range(codec.n_vocab)])


def cut_windows(ends: np.ndarray, penalty: np.ndarray, size: int) -> list[int]:
    """Positions in ``ends`` where the cheapest windows end.

    ``ends`` are the token counts before each possible cut, rising, the last one the
    end of the stream, with no gap above ``size``; ``penalty`` is the price of each.
    """
    at, price = [0, *ends.tolist()], [0, *penalty.tolist()]
    cost, before = [0] * len(at), [0] * len(at)
    queue = deque([0])  # cuts that can still start a window, the cheapest first
    for j in range(1, len(at)):
        while at[j] - at[queue[0]] > size:
            queue.popleft()
        i = queue[0]
        cost[j], before[j] = cost[i] + size - at[j] + at[i] + price[j], i
        key = cost[j] + at[j]
        while queue and cost[queue[-1]] + at[queue[-1]] >= key:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(j - 1)
        j = before[j]
    return cuts[::-1]


class Stream:
    """Tokenised documents of one partition that are not yet packed."""

    def __init__(self, size: int, first_sequence: int, sentence: np.ndarray):
        self.size, self.sequence, self.sentence = size, first_sequence, sentence
        self.docs: list[tuple] = []  # doc_id, all ids, ids packed before
        self.waiting = 0

    def add(self, doc_id, ids: np.ndarray) -> None:
        self.docs.append((doc_id, ids, 0))
        self.waiting += len(ids)

    def pack(self, last: bool) -> pd.DataFrame:
        """Pieces of all windows; unless ``last``, the final window stays for the next call."""
        rest = [ids[done:] for _, ids, done in self.docs]
        ids, doc_ends = np.concatenate(rest), np.cumsum([len(r) for r in rest])
        price = np.where(self.sentence[ids], SENTENCE_PENALTY, 0)
        price[STRIDE - 1::STRIDE] = np.where(price[STRIDE - 1::STRIDE], SENTENCE_PENALTY, INNER_PENALTY)
        price[doc_ends - 1] = -1
        ends = np.flatnonzero(price) + 1
        cuts = cut_windows(ends, np.maximum(price[ends - 1], 0), self.size)
        bounds = ends[cuts if last or len(cuts) == 1 else cuts[:-1]]
        rows, window, begin, at = [], 0, 0, 0
        for (doc_id, whole, done), end in zip(self.docs, doc_ends.tolist()):
            while at < end and window < len(bounds):
                stop = min(end, int(bounds[window]))
                n = stop - at
                piece = whole[done:done + n]
                rows.append((doc_id, done, n, zlib.crc32(piece.tobytes()), len(whole), self.sequence, at - begin))
                done, at = done + n, stop
                if stop == bounds[window]:
                    window, begin, self.sequence = window + 1, stop, self.sequence + 1
        packed = int(bounds[-1])
        kept = []
        for (doc_id, whole, done), end in zip(self.docs, doc_ends.tolist()):
            if end > packed:
                kept.append((doc_id, whole, len(whole) - min(end - packed, len(whole) - done)))
        self.docs, self.waiting = kept, len(ids) - packed
        return pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")]).astype(
            {"doc_id": "Int64"})


def pack(documents: DataFrame, tokenizer_dir: str | None = None, size: int = 2048) -> DataFrame:
    """Pieces of every document in sequences of at most ``size`` tokens.

    Per piece: ``doc_id``; ``start``, the ids of its document before it; ``length``;
    ``ids_crc32`` over its ids as little-endian unsigned 32-bit integers;
    ``doc_tokens``, the ids of the whole document with its end mark;
    ``sequence_id``; ``offset`` in the sequence.  ``tokenizer_dir`` (by default the
    folder named in ``TOKENIZER_DIR``) holds ``byte_bpe_50k.tiktoken``.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())  # under 1 MB

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec, stream = encoding(ranks.value), None
        for batch in batches:
            for doc_id, text, part in batch.itertuples(index=False):
                stream = stream or Stream(size, int(part) << 33, sentence_ends(ranks.value))
                ids = codec.encode(text or "", allowed_special="all")
                stream.add(None if pd.isna(doc_id) else int(doc_id), np.array([*ids, END], "<u4"))
                if stream.waiting >= BLOCK_WINDOWS * size:
                    yield stream.pack(last=False)
        if stream and stream.waiting:
            yield stream.pack(last=True)

    return documents.select("doc_id", "text", F.spark_partition_id().alias("part")).mapInPandas(run, PIECES)
