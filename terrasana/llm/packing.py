"""Packing of token streams into sequences of a fixed length, in document order.

Documents follow each other as one token stream per task. The stream is cut into
windows of at most ``length`` tokens at document or sentence ends. Each window
costs its padding and a penalty for the place of its cut, and the cheapest set
of cuts is found by dynamic programming:

    cost(j) = penalty(j) + length - at(j) + min(cost(i) + at(i))

over the earlier cuts ``i`` that are at most ``length`` tokens away. These form a
sliding window, so a monotone queue yields the minimum in constant time.
"""

from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from terrasana.llm.word_tokens import word_ids

PIECES = ("doc_id {id}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
SENTENCE_CUT, FREE_CUT, FREE_STEP = 4, 12, 32
BLOCK_TOKENS = 2_000_000


@lru_cache(maxsize=2)
def sentence_ends(path: str) -> np.ndarray:
    """For each token id, whether it closes a sentence."""
    vocabulary = word_ids(path).tokenizer.get_vocab()
    ends = np.zeros(max(vocabulary.values()) + 1, bool)
    for token, i in vocabulary.items():
        mark = token.removesuffix("</w>")
        ends[i] = mark != "" and mark[-1] in ".!?" and not any(map(str.isalnum, mark))
    return ends


def cut_places(ids: np.ndarray, doc_ends: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the stream may be cut, ascending from 0 to its end, and the penalty of each place."""
    places = np.union1d(np.flatnonzero(ends[np.minimum(ids, len(ends) - 1)]) + 1, np.append(doc_ends, 0))
    gaps = np.diff(places)
    wide = np.flatnonzero(gaps > FREE_STEP)
    free = [np.arange(places[i] + FREE_STEP, places[i + 1], FREE_STEP) for i in wide]
    if free:
        free = np.concatenate(free)
        both = np.concatenate([places, free])
        order = np.argsort(both, kind="stable")
        penalties = np.concatenate([np.full(len(places), SENTENCE_CUT), np.full(len(free), FREE_CUT)])[order]
        places = both[order]
    else:
        penalties = np.full(len(places), SENTENCE_CUT)
    penalties[np.searchsorted(places, doc_ends)] = 0
    return places, penalties


def cheapest_cuts(places: list[int], penalties: list[int], length: int) -> list[int]:
    """Cuts from the first place to the last, none over ``length`` apart, of the least total cost."""
    came_from, queue = [0] * len(places), deque([(places[0], places[0], 0)])
    for j in range(1, len(places)):
        at = places[j]
        while queue[0][1] < at - length:
            queue.popleft()
        best, _, came_from[j] = queue[0]
        value = best + penalties[j] + length  # the cost up to this cut, plus its place
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, at, j))
    cuts, j = [], len(places) - 1
    while j:
        cuts.append(places[j])
        j = came_from[j]
    return cuts[::-1]


def pack_sequences(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack the ids of every text of ``docs`` (doc_id, text) into sequences of at most ``length`` tokens.

    Each document's ids end with ``end_id``. Returns one row per piece of a document: ``start`` in the
    document, ``length``, ``doc_tokens``, the ``sequence_id`` and ``offset`` that it has there, and its
    ``ids`` as little-endian unsigned 32-bit numbers. Sequences are to be padded to ``length``; the last one of
    each task takes what is left. A null or empty text is a document of the end id alone; repeated rows are packed each; an
    empty table gives no rows; other columns are ignored.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 36
        encoder, ends = word_ids(tokenizer_path), sentence_ends(tokenizer_path)
        names: list = []    # documents of the block, the first of which may have begun in the last block
        streams: list[np.ndarray] = []
        begun, waiting = 0, 0

        def windows(last: bool) -> pa.RecordBatch:
            nonlocal names, streams, begun, next_id, waiting
            sizes = np.array([len(s) for s in streams])
            doc_ends = np.cumsum(sizes) - begun
            ids = np.concatenate(streams)[begun:]
            places, penalties = cut_places(ids, doc_ends, ends)
            cuts = cheapest_cuts(places.tolist(), penalties.tolist(), length)
            cuts = np.array(cuts if last else cuts[:-1])
            stops = np.union1d(doc_ends[doc_ends <= cuts[-1]], cuts)
            starts = np.append(0, stops[:-1])
            doc, sequence = np.searchsorted(doc_ends, starts, "right"), np.searchsorted(cuts, starts, "right")
            doc_starts = doc_ends - sizes
            raw = ids.tobytes()
            out = pa.RecordBatch.from_arrays([
                pa.array([names[i] for i in doc.tolist()], id_type), pa.array(starts - doc_starts[doc]),
                pa.array(stops - starts), pa.array(sizes[doc]), pa.array(sequence + next_id),
                pa.array(starts - np.append(0, cuts)[sequence]),
                pa.array([raw[4 * a:4 * b] for a, b in zip(starts.tolist(), stops.tolist())], pa.binary()),
            ], ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            next_id += len(cuts)
            first = int(np.searchsorted(doc_ends, cuts[-1], "right"))
            begun = int(cuts[-1] - doc_starts[first]) if first < len(sizes) else 0
            names, streams = names[first:], streams[first:]
            waiting = sum(map(len, streams)) - begun
            return out

        id_type = None
        for batch in batches:
            id_type = batch.schema.field(0).type
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                names += part.column(0).to_pylist()
                found = [np.frombuffer(ids + end, "<u4") for ids in encoder.encode(part.column(1).to_pylist())]
                streams += found
                waiting += sum(map(len, found))
                if waiting >= BLOCK_TOKENS:
                    yield windows(last=False)
        if streams:
            yield windows(last=True)

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES.format(id=docs.schema["doc_id"].dataType.simpleString()))
