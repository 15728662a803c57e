"""Best-fit packing of tokenised documents into training sequences of one length.

Best fit runs over the histogram of piece lengths, not over pieces: its input and
its plan are bounded by the sequence length, whatever the corpus size.  Each piece
then takes the planned place of its rank among the pieces of equal length.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.tables import read_table, saved

SEQUENCE_TOKENS = 2048
END_ID = 0
RANK_SHARDS = 64
# About so many packed sequences are put in order together, in one task.
ORDERED_TOGETHER = 500

# How the public byte-level BPE vocabulary splits text before it merges bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def vocabulary_file() -> str:
    """The default vocabulary: byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    lines = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


def token_pieces(
    docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, carried: tuple[str, ...] = ()
) -> DataFrame:
    """Each document's token ids and a closing ``END_ID``, cut where longer than a sequence.

    Returns doc_id, piece (from 0), start, length and ids (little-endian unsigned
    32-bit).  Only the first piece of a cut document is shorter than ``capacity``.
    Special tokens written in a text are ordinary text.  A null or empty text is
    the closing id alone.  Each piece also has the ``carried`` columns of its document.
    """
    with open(vocabulary, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(ranks.value).encode_ordinary
        for batch in batches:
            rows: list[tuple] = []
            owners: list[int] = []
            documents = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            for owner, (doc_id, text) in enumerate(documents):
                ids = np.array([*encode(text), END_ID], "<u4")
                first = len(ids) % capacity or capacity
                cuts = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
                    owners.append(owner)
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            own = [batch.column(2 + i).take(pa.array(owners, pa.int64())) for i in range(len(carried))]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, t) for c, t in zip(columns, types, strict=True)), *own],
                ["doc_id", "piece", "start", "length", "ids", *carried],
            )

    text = F.coalesce("text", F.lit("")).alias("text")
    schema = ", ".join([PIECES, *(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carried)])
    return docs.select(F.col("doc_id").cast("long"), text, *carried).mapInArrow(pieces, schema)


def plan_places(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best fit, longest first, over counts of piece lengths.

    Returns runs (length, first rank, pieces, first sequence, offset): the pieces of
    that length from that rank on go to consecutive sequences, each at that offset.
    """
    plan: list[tuple[int, int, int, int, int]] = []
    room: dict[int, list[tuple[int, int]]] = {}
    rooms: list[int] = []
    opened = 0

    def put(space: int, first: int, sequences: int) -> None:
        if space and sequences:
            if space not in room:
                room[space] = []
                insort(rooms, space)
            room[space].append((first, sequences))

    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                more = -(-left // (capacity // length))
                put(capacity, opened, more)
                opened += more
                continue
            space = rooms[at]
            first, sequences = room[space].pop()
            if not room[space]:
                del room[space]
                rooms.pop(at)
            each = min(space // length, left)
            used = min(sequences, left // each)
            for turn in range(each):
                plan.append((length, rank, used, first, capacity - space + turn * length))
                rank += used
            left -= each * used
            put(space - each * length, first, used)
            put(space, first + used, sequences - used)
    return plan


def placed(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the sequence_id and offset that the plan gives each of them.

    Needs doc_id, piece and length from 1 to ``capacity``; other columns pass
    through.  Repeated rows are packed one by one; no pieces give no rows.
    """
    pieces = saved(
        pieces.withColumn("_shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_SHARDS))), "pieces"
    )
    before = Window.partitionBy("length").orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    counts = pieces.groupBy("length", "_shard").agg(F.count(F.lit(1)).alias("_n"))
    first_ranks = saved(counts.withColumn("_first", F.coalesce(F.sum("_n").over(before), F.lit(0))), "ranks")
    histogram = {r[0]: r[1] for r in first_ranks.groupBy("length").agg(F.sum("_n")).collect()}
    runs = np.array(plan_places(histogram, capacity), np.int64).reshape(-1, 5)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    plan = pieces.sparkSession.sparkContext.broadcast(runs)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        runs = plan.value
        starts = runs[:, 0] << 48 | runs[:, 1]
        run = runs[np.searchsorted(starts, length.to_numpy() << 48 | rank.to_numpy(), "right") - 1]
        return pd.DataFrame({"sequence_id": run[:, 3] + rank.to_numpy() - run[:, 1], "offset": run[:, 4]})

    in_shard = Window.partitionBy("length", "_shard").orderBy("doc_id", "piece")
    return (
        pieces.withColumn("_place", F.row_number().over(in_shard) - 1)
        .join(F.broadcast(first_ranks.drop("_n")), ["length", "_shard"])
        .withColumn("_place", place("length", F.col("_first") + F.col("_place")))
        .select(*[c for c in pieces.columns if c != "_shard"], "_place.*")
    )


def order_like(corpus: np.ndarray, sequences: np.ndarray) -> np.ndarray:
    """The place of each sequence in an order whose sources run as in the corpus.

    Both hold tokens by source: ``corpus`` those of equal parts of the mixed corpus, one
    after the other, and ``sequences`` those of as many sequences.  The next sequence is
    always the one that brings the sums of all sources closest to the corpus.
    """
    place = np.empty(len(sequences), np.int64)
    size = (sequences**2).sum(axis=1)
    ahead = np.zeros(sequences.shape[1])
    for turn, part in enumerate(corpus):
        ahead -= part
        best = np.argmin(size + 2 * (sequences @ ahead))
        ahead += sequences[best]
        size[best] = np.inf
        place[best] = turn
    return place


def placed_in_order(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` as ``placed`` packs them, with sequences numbered along the mixed corpus.

    Needs a saved table that also has the source, mix_slot and mix_place of each piece's
    document.  Best fit runs over all pieces; only the numbers of the sequences change.  Every
    n-th sequence goes to one of n groups, each a small picture of the corpus, and a group's
    sequences share out the numbers that it had, so that its sources run as in the mixed order.
    """
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    groups = 1 + tokens // (capacity * ORDERED_TOGETHER)

    def number(table: pa.Table) -> pa.Table:
        slot, start, piece, length, packed = (
            table.column(c).to_numpy() for c in ("mix_slot", "mix_place", "piece", "length", "sequence_id")
        )
        source = pd.factorize(table.column("source").to_pandas(), use_na_sentinel=False)[0]
        ids, sequence = np.unique(packed, return_inverse=True)
        order = np.lexsort((piece, start, slot))
        middle = np.cumsum(length[order]) - length[order] / 2
        part = (middle * len(ids) / length.sum()).astype(np.int64)
        corpus, sequences = np.zeros((2, len(ids), source.max() + 1))
        np.add.at(corpus, (part, source[order]), length[order])
        np.add.at(sequences, (sequence, source), length)
        numbers = ids[order_like(corpus, sequences)][sequence]
        return table.set_column(table.column_names.index("sequence_id"), "sequence_id", pa.array(numbers))

    packed = placed(pieces, capacity)
    return packed.groupBy(F.col("sequence_id") % groups).applyInArrow(number, packed.schema)


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """(sequence_id, ids): the token ids of each sequence, joined from its placed pieces."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return pieces.groupBy("sequence_id").agg(joined.alias("ids"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with its ids' CRC-32."""
    pieces = token_pieces(read_table(spark, base_dir, "documents"), vocabulary_file())
    return placed(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
