"""Token sequences of bounded length packed from documents in their order."""

from __future__ import annotations

import base64
import os
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm.workers import ship_package

# The split pattern that belongs to the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
# Tokens whose cuts are planned together; bounds a task's memory.
PLANNED_TOKENS = 2_000_000

SCHEMA = "id {id}, start long, length long, ids array<int>, doc_tokens long, sequence_id long, offset long"

_encoders: dict[tuple[str, bool], tuple[Encoder, np.ndarray]] = {}


class Encoder:
    """Token ids of whole texts. A special token's name in a text is that token if ``read_specials``,
    else ordinary text.

    Of two libraries that share the vocabulary, the faster one takes all texts but those whose
    white space is too long for its split pattern."""

    def __init__(self, tokenizer_dir: str, ranks: dict[bytes, int], read_specials: bool):
        self.full = Tokenizer.from_file(os.path.join(tokenizer_dir, VOCABULARY))
        self.full.encode_special_tokens = not read_specials
        self.specials = {token.content: i for i, token in self.full.get_added_tokens_decoder().items()} if read_specials else {}
        self.fast = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.specials)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special=set(self.specials), disallowed_special=())
        except ValueError:  # the pattern ran out of stack
            return np.array(self.full.encode(text, add_special_tokens=False).ids, np.uint32)


def encoder(tokenizer_dir: str, read_specials: bool = False) -> tuple[Encoder, np.ndarray]:
    """The encoder, and for each token id whether its text ends a sentence or line. Loaded once
    per Python worker."""
    key = tokenizer_dir, read_specials
    if key not in _encoders:
        with open(os.path.join(tokenizer_dir, RANKS), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encoding = Encoder(tokenizer_dir, ranks, read_specials)
        ends = np.zeros(max([*ranks.values(), *encoding.specials.values()]) + 1, bool)
        ends[[rank for token, rank in ranks.items() if token.rstrip(b"\"')")[-1:] in (b".", b"!", b"?", b"\n")]] = True
        _encoders[key] = encoding, ends
    return _encoders[key]


def padding(length: int, limit: int) -> int:
    """Tokens of padding: none if the length is a power of two, else up to ``limit``."""
    return 0 if length & (length - 1) == 0 else limit - length


def plan_cuts(stops: list[int], penalties: list[int], limit: int) -> list[int]:
    """The cheapest cuts of a token stream into windows of at most ``limit`` tokens.

    ``stops`` are the positions at which a cut is allowed, ascending, at most ``limit`` apart,
    the last one at the stream's end; ``penalties`` are the tokens that a cut there costs. The
    cost of a plan is its padding and its penalties. A window from i to j is padded by
    ``limit - (j - i)``, so the best i for each j minimises ``cost(i) + i`` over the window
    behind j: a queue kept in rising order has it at its front. Windows as long as a power of
    two need no padding and are looked up directly."""
    cost, came = {0: 0}, {}
    queue = deque([(0, 0)])  # (cost(i) + i, i)
    powers = [1 << k for k in range(limit.bit_length()) if 1 << k <= limit]
    for stop, penalty in zip(stops, penalties, strict=True):
        while queue[0][1] < stop - limit:
            queue.popleft()
        best, start = queue[0]
        best += limit - stop
        for power in powers:
            exact = cost.get(stop - power)
            if exact is not None and exact < best:
                best, start = exact, stop - power
        best += penalty
        cost[stop], came[stop] = best, start
        while queue and queue[-1][0] >= best + stop:
            queue.pop()
        queue.append((best + stop, stop))
    cuts, at = [], stops[-1]
    while at:
        cuts.append(at)
        at = came[at]
    return cuts[::-1]


def allowed_stops(ids: np.ndarray, ends: np.ndarray, bounds: np.ndarray, limit: int, sentence_cost: int,
                  word_cost: int) -> tuple[list[int], list[int]]:
    """Where a stream may be cut and what each cut costs: nothing at the end of a document,
    ``sentence_cost`` after a sentence, and ``word_cost`` at the positions ``limit`` apart that
    are put in where no sentence ends."""
    marks = np.flatnonzero(ends[ids]) + 1
    stops = np.union1d(marks, bounds)
    gaps = np.diff(stops, prepend=0)
    forced = [np.arange(stops[i] - gaps[i] + limit, stops[i], limit) for i in np.flatnonzero(gaps > limit)]
    cost = np.full(len(stops), sentence_cost)
    cost[np.searchsorted(stops, bounds)] = 0
    if forced:
        extra = np.concatenate(forced)
        stops, cost = np.concatenate([stops, extra]), np.concatenate([cost, np.full(len(extra), word_cost)])
        order = np.argsort(stops, kind="stable")
        stops, cost = stops[order], cost[order]
    return stops.tolist(), cost.tolist()


def pieces_of(doc_ids: list, streams: list[np.ndarray], ends: np.ndarray, limit: int, sentence_cost: int,
              word_cost: int, first_sequence: int) -> tuple[list[tuple], pa.ListArray, int]:
    """The pieces of one planned run of documents, their token ids, and the next free sequence
    number."""
    ids = np.concatenate(streams)
    bounds = np.cumsum([len(s) for s in streams])
    cuts = plan_cuts(*allowed_stops(ids, ends, bounds, limit, sentence_cost, word_cost), limit)
    out, doc, at, sequence = [], 0, 0, first_sequence
    for cut in cuts:
        start = at
        while at < cut:
            stop, opened = min(cut, int(bounds[doc])), int(bounds[doc]) - len(streams[doc])
            out.append((doc_ids[doc], at - opened, stop - at, len(streams[doc]), sequence, at - start))
            at = stop
            doc += at == bounds[doc]
        sequence += 1
    edges = np.cumsum([0, *[length for _, _, length, *_ in out]]).astype(np.int32)
    return out, pa.ListArray.from_arrays(edges, ids.astype(np.int32)), sequence


def pack(docs: DataFrame, tokenizer_dir: str, limit: int = 1024, sentence_cost: int = 8, word_cost: int = 32,
         read_specials: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every document into sequences of at most ``limit`` tokens, in the documents' order.

    A document is its text's tokens and one end token (id 0). Each task packs the documents of
    its own input partition, so no text is shuffled. Within a task the cuts are those that
    minimise padding plus truncation penalties: ``sentence_cost`` for a cut inside a document
    after a sentence, ``word_cost`` elsewhere. A long document is spread over as many sequences
    as it needs. ``tokenizer_dir`` must be readable by the executors. The name of a special token
    in a text is ordinary text, so that no text can end its own document, unless ``read_specials``.

    One row per piece: the id, ``start`` and ``length`` in the document's tokens, ``ids``, those
    tokens, ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. The ``ids`` of a
    sequence's pieces, joined by ``offset``, are the sequence. A null text counts as empty and gives one end token; repeated
    rows are packed each; an empty table gives no rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, ends = encoder(tokenizer_dir, read_specials)
        sequence = TaskContext.get().partitionId() << 33
        doc_ids, streams, held = [], [], 0

        def flush():
            nonlocal sequence, doc_ids, streams, held
            rows, ids, sequence = pieces_of(doc_ids, streams, ends, limit, sentence_cost, word_cost, sequence)
            doc_ids, streams, held = [], [], 0
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)]
            return pa.RecordBatch.from_arrays([*columns[:3], ids, *columns[3:]], names)

        for batch in batches:
            types = [batch.schema.field(0).type, *[pa.int64()] * 5]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoding.encode(text.as_py() or "")
                doc_ids.append(doc_id)
                streams.append(np.append(ids, END_OF_DOCUMENT).astype("<u4"))
                held += len(streams[-1])
                if held >= PLANNED_TOKENS:
                    yield flush()
        if doc_ids:
            yield flush()

    ship_package(docs.sparkSession)
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return (chosen.mapInArrow(run, SCHEMA.format(id=chosen.schema["id"].dataType.simpleString()))
            .withColumnRenamed("id", id_col))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``ids_crc32`` in place of ``ids``: the CRC-32 of the tokens as little-endian
    32-bit numbers."""
    at = pieces.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(at)
            edges, tokens = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")
            sums = [zlib.crc32(tokens[a:b].tobytes()) for a, b in zip(edges[:-1], edges[1:], strict=True)]
            yield batch.set_column(at, "ids_crc32", pa.array(sums, pa.int64()))

    ship_package(pieces.sparkSession)
    kinds = ["`ids_crc32` long" if name == "ids" else f"`{name}` {kind}" for name, kind in pieces.dtypes]
    return pieces.mapInArrow(run, ", ".join(kinds))
