"""Pack tokenized documents into training sequences of several context lengths.

Based on "Hierarchical Balance Packing" (Yao et al., 2025). Documents are randomly assigned to
pools of bounded size, and each pool is packed independently:

1. Assign each document to the smallest tier (context length) that fits it. Documents longer than
   the largest tier are first split into full windows and a remainder.
2. Starting with the largest tier, pack windows with that tier's pieces, longest first.
3. Fill the remaining space from smaller tiers. Split a piece only if no pending piece fits.
4. Group sequences of the same tier and similar attention cost into steps, balanced across devices.

Every sequence is exactly full except the last in each pool, which is padded to the largest tier.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caserelay.llm.arrays import binary_column, flat_values
from caserelay.llm.batches import WorkerSingleton
from caserelay.llm.blocks import assign_blocks
from caserelay.llm.tokenizing import TextEncoder

# Number of candidate pieces to check, longest first, for one whose gap another piece fills exactly.
LOOK_AHEAD = 32

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, ids binary, "
    "sequence_id long, offset long, tier long, step_id long, device long"
)


class Piece(NamedTuple):
    """A contiguous span of a document's token ids. Pieces sort by length."""

    length: int
    doc: int
    start: int


class Placement(NamedTuple):
    """A piece and its assigned sequence, offset, tier, step and device."""

    length: int
    doc: int
    start: int
    sequence: int
    offset: int
    tier: int
    step: int
    device: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    *,
    tiers: Sequence[int] = (512, 1024, 2048, 4096),
    devices: int = 8,
    pool_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece.

    Every token belongs to exactly one piece. A piece covers ``length`` of its document's
    ``doc_tokens`` tokens beginning at ``start``, stored in ``ids`` as little-endian uint32 values.
    It is placed at ``offset`` in ``sequence_id``, a sequence of ``tier`` tokens that ``device``
    trains on in ``step_id``. Each device's token budget per step equals the largest tier. Sequence
    and step ids are unique but not consecutive.

    Null or empty text encodes to just the end id. Duplicate rows and rows with a null ``doc_id``
    are packed normally; ties are broken by ``doc_id``, then text. Other columns are ignored, and
    empty input produces no pieces. The result is independent of the input partitioning.
    """
    tiers = sorted(set(tiers))
    if devices < 1 or not tiers or any(tier < 1 or tiers[-1] % tier for tier in tiers):
        raise ValueError(
            "there must be a device, and every tier must divide the largest"
        )
    encoder = WorkerSingleton(
        docs.sparkSession, TextEncoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ids, offsets = flat_values(encoder.get().encode(pool["text"], end_id))
        lengths = np.diff(offsets)
        placements = Placement(
            *np.array(list(place(lengths.tolist(), tiers, devices)), np.int64).T
        )
        starts = offsets[placements.doc] + placements.start
        bounds = np.append(np.sort(starts), len(ids))
        base_id = pool["block"][0].as_py() << 32
        return pa.table(
            {
                "doc_id": pool["doc_id"].take(placements.doc),
                "start": placements.start,
                "length": placements.length,
                "doc_tokens": lengths[placements.doc],
                "ids": binary_column(ids.astype("<u4"), bounds).take(
                    bounds.searchsorted(starts)
                ),
                "sequence_id": base_id + placements.sequence,
                "offset": placements.offset,
                "tier": placements.tier,
                "step_id": base_id + placements.step,
                "device": placements.device,
            }
        )

    pools = assign_blocks(docs.select(F.col("doc_id").cast("long"), "text"), pool_bytes)
    return pools.grouped.applyInArrow(pack_pool, PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame, pad_id: int) -> DataFrame:
    """Return one row per sequence: ``ids`` padded to its tier and piece offsets in ``starts``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    concatenated = F.aggregate(
        parts["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(pad_id.to_bytes(4, "little"))
    padded = F.call_function(
        "rpad", concatenated, (4 * F.col("tier")).cast("int"), padding
    )
    return pieces.groupBy("step_id", "device", "sequence_id", "tier").agg(
        padded.alias("ids"),
        parts["offset"].alias("starts"),
        F.sum("length").alias("n_tokens"),
    )


def place(
    lengths: Sequence[int], tiers: Sequence[int], devices: int
) -> Iterator[Placement]:
    """Yield placements for one pool, given its document lengths and tiers in ascending order."""
    pending = _PendingPieces(tiers)
    for doc, length in enumerate(lengths):
        for start in range(0, length, tiers[-1]):
            pending.route(Piece(min(tiers[-1], length - start), doc, start))

    windows_by_tier: dict[int, list[list[Piece]]] = {
        tier: [] for tier in reversed(tiers)
    }
    for tier, windows in windows_by_tier.items():
        windows_per_step = devices * tiers[-1] // tier
        while pending.queues[tier] or (pending and len(windows) % windows_per_step):
            window = pending.fill(tier)
            n_tokens = sum(piece.length for piece in window)
            windows_by_tier.get(n_tokens, windows_by_tier[tiers[-1]]).append(window)

    sequence = 0
    for step, (tier, step_windows) in enumerate(
        _group_into_steps(windows_by_tier, devices * tiers[-1])
    ):
        loads = [0] * devices
        for round_start in range(0, len(step_windows), devices):
            for device, window in zip(
                np.argsort(loads, kind="stable"), step_windows[round_start:]
            ):
                loads[device] += _attention_cost(window)
                offset = 0
                for piece in window:
                    yield Placement(*piece, sequence, offset, tier, step, device)
                    offset += piece.length
                sequence += 1


def _group_into_steps(
    windows_by_tier: dict[int, list], step_tokens: int
) -> Iterator[tuple[int, list]]:
    """Yield each tier's windows in step-sized groups, by descending attention cost."""
    for tier, windows in windows_by_tier.items():
        windows = sorted(windows, key=_attention_cost, reverse=True)
        for start in range(0, len(windows), step_tokens // tier):
            yield tier, windows[start : start + step_tokens // tier]


def _attention_cost(window: list[Piece]) -> int:
    return sum(piece.length**2 for piece in window)


class _PendingPieces:
    """Pieces not yet assigned to a window, held in one sorted queue per tier."""

    def __init__(self, tiers: Sequence[int]):
        self._tiers = tiers
        self.queues: dict[int, list[Piece]] = {tier: [] for tier in tiers}

    def __bool__(self) -> bool:
        return any(self.queues.values())

    def route(self, piece: Piece) -> None:
        insort(self._queue_for(piece.length), piece)

    def fill(self, capacity: int) -> list[Piece]:
        """Dequeue pieces until they total ``capacity`` tokens or none remain."""
        window = []
        while capacity and self:
            window.append(self._take_whole(capacity) or self._take_part(capacity))
            capacity -= window[-1].length
        return window

    def _queue_for(self, length: int) -> list[Piece]:
        return self.queues[self._tiers[bisect_left(self._tiers, length)]]

    def _take_whole(self, capacity: int) -> Piece | None:
        for queue in reversed(self.queues.values()):
            if n_fitting := bisect_left(queue, (capacity + 1,)):
                candidates = range(n_fitting)[::-1][:LOOK_AHEAD]
                exact_fits = (
                    i for i in candidates if self._can_close(capacity, queue[i].length)
                )
                return queue.pop(next(exact_fits, n_fitting - 1))
        return None

    def _can_close(self, capacity: int, length: int) -> bool:
        gap = capacity - length
        queue = self._queue_for(gap)
        n_matches = bisect_left(queue, (gap + 1,)) - bisect_left(queue, (gap,))
        return not gap or n_matches > (gap == length)

    def _take_part(self, capacity: int) -> Piece:
        shortest = next(filter(None, self.queues.values())).pop(0)
        self.route(
            Piece(shortest.length - capacity, shortest.doc, shortest.start + capacity)
        )
        return shortest._replace(length=capacity)
