"""An adaptive context-mixing range coder for token ids.

Ids are coded in blocks that start with fresh models, so each can be read alone.
Within a block two tables hold the id that last followed the last id (order 1)
and the last two (order 2), each with how often it came true lately. Weights that
adapt to this confidence share the code space between both predictions and the
order-0 model, which codes an id by its two bytes with counts of the block so far.

All blocks of a call advance together, one id a step, as lanes of numpy arrays.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np

BLOCK_IDS = 4096
MAX_ID = (1 << 16) - 1
_TOTAL_BITS = 16
_TOTAL = 1 << _TOTAL_BITS
_FLOOR = 16  # the least share of a byte
_REBUILD = 128  # steps between updates of the byte shares
_SLOTS = 4096  # of each prediction table
_STATE = (1 << 48) - 1
_TOP, _LEAST = 1 << 32, 1 << 24


class _Bytes:
    """Adaptive shares of the 256 byte values in every lane."""

    def __init__(self, lanes: int):
        self.counts = np.zeros((lanes, 256), np.int32)
        self.ends = np.empty((lanes, 257), np.int64)
        self.flat = self.ends.reshape(-1)
        self.rows = np.arange(lanes) * 257
        self.cells = np.arange(lanes) * 256
        self.rebuild()

    def rebuild(self) -> None:
        counts = self.counts + 1e-3
        shares = counts * ((_TOTAL - 256 * _FLOOR) / counts.sum(1, keepdims=True))
        self.ends[:, 0] = 0
        self.ends[:, 1:] = np.cumsum(shares.astype(np.int64) + _FLOOR, 1)
        self.ends[:, 256] = _TOTAL

    def span(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = self.rows + values
        return self.flat[at], self.flat[at + 1]

    def find(self, target: np.ndarray, scale: np.ndarray | int) -> np.ndarray:
        """The value whose span, scaled, holds ``target``."""
        at = self.rows.copy()
        for step in (128, 64, 32, 16, 8, 4, 2, 1):
            at += step * (self.flat[at + step] * scale >> _TOTAL_BITS <= target)
        return at - self.rows

    def add(self, values: np.ndarray, used: np.ndarray) -> None:
        self.counts.reshape(-1)[self.cells + values] += used


class _Model:
    """The predictions of all lanes and the weights that mix them."""

    def __init__(self, lanes: int):
        self.tables = [np.zeros(lanes * _SLOTS, np.int32) for _ in range(2)]
        self.weights = np.full((2, lanes * 16), _TOTAL // 16, np.int32)
        self.high, self.low = _Bytes(lanes), _Bytes(lanes)
        self.last = np.zeros(lanes, np.int64)
        self.last_two = np.zeros(lanes, np.int64)
        self.rows = np.arange(lanes) * _SLOTS
        self.contexts = np.arange(lanes) * 16
        self.steps = 0

    def predict(self) -> None:
        """Sets the predicted ids and the shares of the code space that go to them."""
        self.at = (
            self.rows + (self.last * 40503 >> 4) % _SLOTS,
            self.rows + ((self.last_two * 48271 + self.last * 40503) >> 5) % _SLOTS,
        )
        self.slots = [table[at] for table, at in zip(self.tables, self.at, strict=True)]
        self.ids = [slot >> 2 for slot in self.slots]
        self.context = self.contexts + ((self.slots[0] & 3) << 2 | self.slots[1] & 3)
        self.first, self.second = (np.clip(w[self.context], 32, 27000).astype(np.int64) for w in self.weights[::-1])
        self.rest = _TOTAL - self.first - self.second

    def update(self, ids: np.ndarray, choice: np.ndarray) -> None:
        """``choice``: 0 if order 2 was right, 1 if order 1 was, 2 otherwise."""
        for weights, chosen in ((self.weights[1], choice == 0), (self.weights[0], choice == 1)):
            now = weights[self.context]
            weights[self.context] = now + ((chosen * _TOTAL - now) >> 5)
        for table, at, slot, known in zip(self.tables, self.at, self.slots, self.ids, strict=True):
            sure = slot & 3
            # a wrong prediction loses confidence first and its place after that
            wrong = np.where(sure > 0, slot - 1, ids << 2)
            table[at] = np.where(known == ids, slot + (sure < 3), wrong)
        coded = choice == 2
        self.high.add(ids >> 8, coded)
        self.low.add(ids & 255, coded)
        self.last_two, self.last = self.last, ids
        self.steps += 1
        if self.steps % _REBUILD == 0 or self.steps in (8, 32):
            self.high.rebuild()
            self.low.rebuild()


def _narrow(low: np.ndarray, size: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unit = size >> _TOTAL_BITS
    return low + unit * start, unit * (end - start)


def _settled(low: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Lanes whose top 16 bits are final. A small range across a border is cut at the border."""
    done = (low ^ (low + size)) < _TOP
    small = ~done & (size < _LEAST)
    if small.any():
        size[small] = -low[small] & (_LEAST - 1)
        done |= small
    return np.flatnonzero(done)


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Codes the columns of ``ids``, one block each, all of the same length."""
    steps, lanes = ids.shape
    model = _Model(lanes)
    low, size = np.zeros(lanes, np.int64), np.full(lanes, _STATE, np.int64)
    words = np.zeros((lanes, 3 * steps + 8), "<u2")
    used = np.zeros(lanes, np.int64)

    def put(start: np.ndarray, end: np.ndarray) -> None:
        nonlocal low, size
        low, size = _narrow(low, size, start, end)
        low &= _STATE
        while len(done := _settled(low, size)):
            words[done, used[done]] = low[done] >> 32
            used[done] += 1
            low[done] = low[done] << 16 & _STATE
            size[done] <<= 16

    for now in ids.astype(np.int64):
        model.predict()
        choice = np.where(now == model.ids[1], 0, np.where(now == model.ids[0], 1, 2))
        start, end = model.high.span(now >> 8)
        known = model.first + model.second
        start, end = known + (start * model.rest >> _TOTAL_BITS), known + (end * model.rest >> _TOTAL_BITS)
        put(np.choose(choice, (0, model.first, start)), np.choose(choice, (model.first, known, end)))
        start, end = model.low.span(now & 255)
        literal = choice == 2
        put(start * literal, np.where(literal, end, _TOTAL))
        model.update(now, choice)
    for shift in (32, 16, 0):
        words[np.arange(lanes), used] = low >> shift & 0xFFFF
        used += 1
    return [words[i, :n].tobytes() for i, n in enumerate(used)]


def decode_blocks(blocks: list[bytes], steps: int) -> np.ndarray:
    """The columns that ``encode_blocks`` was given."""
    lanes = len(blocks)
    words = np.zeros((lanes, max(map(len, blocks)) // 2 + 4), np.int64)
    for i, block in enumerate(blocks):
        words[i, : len(block) // 2] = np.frombuffer(block, "<u2")
    model = _Model(lanes)
    low, size = np.zeros(lanes, np.int64), np.full(lanes, _STATE, np.int64)
    code = words[:, 0] << 32 | words[:, 1] << 16 | words[:, 2]
    used = np.full(lanes, 3)
    found = np.empty((steps, lanes), np.int64)

    def target() -> np.ndarray:
        return np.minimum((code - low & _STATE) // (size >> _TOTAL_BITS), _TOTAL - 1)

    def take(start: np.ndarray, end: np.ndarray) -> None:
        nonlocal low, size
        low, size = _narrow(low, size, start, end)
        low &= _STATE
        while len(done := _settled(low, size)):
            code[done] = (code[done] << 16 & _STATE) | words[done, used[done]]
            used[done] += 1
            low[done] = low[done] << 16 & _STATE
            size[done] <<= 16

    for step in range(steps):
        model.predict()
        value, known = target(), model.first + model.second
        choice = np.where(value < model.first, 0, np.where(value < known, 1, 2))
        literal = choice == 2
        high = model.high.find(np.maximum(value - known, 0), model.rest)
        start, end = model.high.span(high)
        start, end = known + (start * model.rest >> _TOTAL_BITS), known + (end * model.rest >> _TOTAL_BITS)
        take(np.choose(choice, (0, model.first, start)), np.choose(choice, (model.first, known, end)))
        byte = model.low.find(target(), _TOTAL)
        start, end = model.low.span(byte)
        take(start * literal, np.where(literal, end, _TOTAL))
        now = np.choose(choice, (model.ids[1], model.ids[0], high << 8 | byte)).astype(np.int64)
        model.update(now, choice)
        found[step] = now
    return found


def encode(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> list[tuple[int, int, bytes]]:
    """``(number of ids, crc32, data)`` of every block of ``ids``, in order. The checksum is of the
    ids as little-endian 32-bit integers."""
    if len(ids) and int(ids.max()) > MAX_ID:
        raise ValueError(f"ids above {MAX_ID} don't fit the format")
    if not len(ids):
        return []
    steps = min(block_ids, len(ids))
    sizes = [min(steps, len(ids) - i) for i in range(0, len(ids), steps)]
    padded = np.zeros(len(sizes) * steps, np.uint32)
    padded[: len(ids)] = ids
    blocks = padded.reshape(-1, steps)
    data = encode_blocks(np.ascontiguousarray(blocks.T))
    return [(n, crc32(b[:n].astype("<u4").data), d) for n, b, d in zip(sizes, blocks, data, strict=True)]


def decode(blocks: list[tuple[int, int, bytes]]) -> np.ndarray:
    """The ids of consecutive blocks. A block that doesn't match its checksum is an error."""
    if not blocks:
        return np.zeros(0, np.uint32)
    columns = decode_blocks([data for *_, data in blocks], max(n for n, *_ in blocks)).T.astype("<u4")
    parts = [column[:n] for column, (n, *_) in zip(columns, blocks, strict=True)]
    for i, (part, (_, check, _)) in enumerate(zip(parts, blocks, strict=True)):
        if crc32(np.ascontiguousarray(part).data) != check:
            raise ValueError(f"block {i} is damaged")
    return np.concatenate(parts)
