"""Context-mixing range coder for token ids, vectorized over independently coded blocks.

A segment of ids is cut into blocks that are coded side by side, one id of every block per step.
Each block starts from the same fresh state, so any block decodes without the others. For every
id the model mixes three predictions: the id that last followed the same two ids in the block
(order 2), the id that mostly follows the last one in the segment (order 1), and the segment's id
frequencies (order 0). Order 2 gets its share of the range by how often it has been right in the
block so far, order 1 by how often that successor follows. The segment's figures are stored with it.

A block's range is at most 2**62 wide. Once it is down to 2**30, the encoder puts out the next 32
bits of its lower end. These may carry into the bits before them, which is settled when all are known.
"""

from __future__ import annotations

import zlib

import numpy as np

MIX_BITS, FREQUENCY_BITS, SLOTS = 12, 18, 512
LEAST_ORDER_0 = 96  # of 4096: the share that order 0 always keeps, so that every id can be coded
_WIDEST, _NARROW_BITS, _SPAN_BITS = 1 << 62, 30, 25
_NARROW, _WORD = (1 << _NARROW_BITS), (1 << 32) - 1


class CorruptBlock(ValueError):
    """A stored block does not match its checksum."""


def _entry_type(entries: int) -> type:
    """The smallest type for numbers up to ``entries``: small tables stay in the processor's cache."""
    return np.uint16 if entries < 1 << 16 else np.int32


class _Contexts:
    """The predictions of all blocks. Ids are numbered by their place in the segment's vocabulary."""

    def __init__(self, blocks: int, follower: np.ndarray, certainty: np.ndarray):
        self.followers = follower << MIX_BITS | certainty
        self.rows = np.arange(blocks, dtype=np.int64) * SLOTS
        self.none = len(follower)
        self.after_two = np.full(blocks * SLOTS, self.none, _entry_type(self.none))
        self.trust = np.full(blocks, 1 << 13, np.int64)
        self.last = self.before = np.zeros(blocks, np.int64)

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Order-2 and order-1 predictions and the shares of the range (of 4096) they get."""
        self.slot = self.rows + (self.last * 40503 + self.before * 2654435761 >> 5 & SLOTS - 1)
        by_two = self.after_two[self.slot].astype(np.int64)
        self.seen = by_two - self.none >> 63  # all bits set where order 2 predicts anything, else none
        share_two = 16 + (self.trust * ((1 << MIX_BITS) - LEAST_ORDER_0 - 64) >> 16) & self.seen
        by_one = self.followers[self.last]
        share_one = 8 + ((by_one & (1 << MIX_BITS) - 1) * ((1 << MIX_BITS) - LEAST_ORDER_0 - 8 - share_two) >> MIX_BITS)
        return by_two, by_one >> MIX_BITS, share_two, share_one

    def update(self, now: np.ndarray, right: np.ndarray) -> None:
        """Take in the ids ``now``; ``right`` lists the blocks where order 2 predicted them."""
        self.trust -= self.trust >> 5 & self.seen
        self.trust[right] += (1 << 11) - 1
        self.after_two[self.slot] = now.astype(self.after_two.dtype)
        self.before, self.last = self.last, now


def _followers(entries: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vocabulary entry the one that mostly follows it, and how often it does (of 4096)."""
    bits = 8 * entries.itemsize  # narrow pairs sort faster
    pairs = entries[:-1].astype(np.uint32 if bits == 16 else np.int64)
    pairs <<= bits
    pairs |= entries[1:]
    pairs, times = np.unique(pairs, return_counts=True)
    first, second = np.divmod(pairs.astype(np.int64), 1 << bits)
    order = np.lexsort((second, times, first))  # the last of each entry is its most frequent
    last = order[np.flatnonzero(np.diff(first[order], append=-1))]
    follower, certainty = np.zeros(len(counts), np.int64), np.zeros(len(counts), np.int64)
    follower[first[last]] = second[last]
    certainty[first[last]] = np.minimum((times[last] << MIX_BITS) // counts[first[last]], (1 << MIX_BITS) - 1)
    return follower, certainty


def _frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to sum to a power of two, 2**18 unless there are very many, with none below 1."""
    total = 1 << max(FREQUENCY_BITS, len(counts).bit_length() + 1)
    if total > 1 << 24:
        raise ValueError("a segment may hold at most 4194303 different ids")
    scaled = np.maximum(1, counts * (total - len(counts)) // counts.sum())
    scaled[np.argmax(scaled)] += total - scaled.sum()
    return scaled


def _spans(share0: np.ndarray) -> np.ndarray:
    """Where each entry's part of the order-0 range begins, and its size, in one number."""
    return np.cumsum(share0) - share0 << _SPAN_BITS | share0


def encode_segment(ids: np.ndarray) -> dict:
    """Code ``ids`` (any non-negative 32-bit ids) into checksummed blocks."""
    ids = np.asarray(ids, np.uint32)
    block = 1 << int(np.clip(np.log2(max(len(ids), 1)) / 2 - 0.5, 5, 11))
    blocks = -(-len(ids) // block)
    if not blocks:
        return {"block_ids": block, "n_ids": 0, "vocabulary": b"", "block_words": [], "block_crc32": [], "payload": b""}
    if ids.max() < 1 << 22:
        counts = np.zeros(int(ids.max()) + 1, np.int64)
        for part in np.array_split(ids, 1 + (len(ids) >> 18)):
            found = np.bincount(part)
            counts[: len(found)] += found
        values = np.flatnonzero(counts).astype(np.uint32)
        rank, counts = (np.cumsum(counts > 0) - 1).astype(_entry_type(len(values)))[ids], counts[values]
    else:
        values, rank, counts = np.unique(ids, return_inverse=True, return_counts=True)
        rank = rank.astype(_entry_type(len(values)))
    share0, followers = _frequencies(counts), _followers(rank, counts)
    bits = int(share0.sum()).bit_length() - 1
    vocabulary = zlib.compress(np.concatenate([np.diff(values, prepend=0), share0, *followers]).astype("<u4").tobytes(), 1)
    spans, span = _spans(share0), (1 << _SPAN_BITS) - 1
    padded = np.zeros(blocks * block, rank.dtype)
    padded[: len(ids)] = rank
    low, size = np.zeros(blocks, np.int64), np.full(blocks, _WIDEST)
    # The blocks' words lie side by side, as the blocks fill at about the same pace.
    words, at = np.zeros((block + 2) * blocks, np.int64), np.arange(blocks)
    contexts = _Contexts(blocks, *followers)
    for now in padded.reshape(blocks, block).T.copy():
        now = now.astype(np.int64)
        guess_two, guess_one, share_two, share_one = contexts.predict()
        by_two = now == guess_two
        guessed = np.flatnonzero(by_two | (now == guess_one))
        part, shares = size >> MIX_BITS, share_two + share_one
        unit = part * ((1 << MIX_BITS) - shares) >> bits
        place = spans[now]
        skipped, size = part * shares + unit * (place >> _SPAN_BITS), unit * (place & span)
        two, part, share = by_two[guessed], part[guessed], share_two[guessed]
        skipped[guessed] = part * share * ~two
        size[guessed] = part * np.where(two, share, share_one[guessed])
        low += skipped
        due = np.flatnonzero(size <= _NARROW)
        ready, to = low[due], at[due]
        words[to] = ready >> _NARROW_BITS
        at[due] = to + blocks
        low[due] = (ready & _NARROW - 1) << 32
        size[due] <<= 32
        contexts.update(now, guessed[two])
    words[at] = low >> _NARROW_BITS
    words[at + blocks] = (low & _NARROW - 1) << 32 - _NARROW_BITS
    used = at // blocks + 2
    longest = int(used.max())
    words = words.reshape(-1, blocks)[:longest].T[np.arange(longest) < used[:, None]]
    while (carry := words >> 32).any():  # never out of a block's first word
        words &= _WORD
        words[:-1] += carry[1:]
    payload, ends = words.astype("<u4").tobytes(), 4 * np.cumsum(used)
    sums = [zlib.crc32(memoryview(payload)[end - 4 * n : end]) for end, n in zip(ends.tolist(), used.tolist())]
    return {"block_ids": block, "n_ids": len(ids), "vocabulary": vocabulary, "block_words": used.tolist(), "block_crc32": sums, "payload": payload}


def decode_segment(segment: dict) -> np.ndarray:
    """The ids of a segment; raises ``CorruptBlock`` when a block fails its checksum."""
    used, block = np.asarray(segment["block_words"], np.int64), segment["block_ids"]
    if not len(used):
        return np.zeros(0, np.uint32)
    payload, ends = memoryview(segment["payload"]), np.cumsum(used)
    for i, (end, n, crc) in enumerate(zip(ends.tolist(), used.tolist(), segment["block_crc32"])):
        if zlib.crc32(payload[4 * (end - n) : 4 * end]) != crc:
            raise CorruptBlock(f"block {i} does not match its checksum")
    gaps, share0, *followers = np.frombuffer(zlib.decompress(segment["vocabulary"]), "<u4").astype(np.int64).reshape(4, -1)
    bits = int(share0.sum()).bit_length() - 1
    values = np.cumsum(gaps).astype(np.uint32)
    entry_of = np.repeat(np.arange(len(values), dtype=_entry_type(len(values))), share0)
    spans, span = _spans(share0), (1 << _SPAN_BITS) - 1
    words = np.frombuffer(payload, "<u4").astype(np.int64)
    # The range starts 62 bits wide, so the words are read two bits late. A block's last two bits are 0.
    words[1:] |= (words[:-1] & 3) << 32
    words >>= 2
    at = ends - used
    code = words[at] << 32 | words[at + 1]
    at += 2
    blocks = len(used)
    size = np.full(blocks, _WIDEST)
    out = np.zeros((block, blocks), entry_of.dtype)
    contexts = _Contexts(blocks, *followers)
    for decoded in out:
        guess_two, guess_one, share_two, share_one = contexts.predict()
        part = size >> MIX_BITS
        end_two, end_one = part * share_two, part * (share_two + share_one)
        guessed = np.flatnonzero(code < end_one)
        unit = (part << MIX_BITS) - end_one >> bits
        rest = code - end_one
        target = np.minimum(rest.view(np.uint64) // unit.view(np.uint64), np.uint64((1 << bits) - 1)).view(np.int64)
        now = entry_of[target].astype(np.int64)
        place = spans[now]
        rest -= unit * (place >> _SPAN_BITS)
        size = unit * (place & span)
        inside, end_two = code[guessed], end_two[guessed]
        two = inside < end_two
        now[guessed] = np.where(two, guess_two[guessed], guess_one[guessed])
        rest[guessed] = inside - end_two * ~two
        size[guessed] = np.where(two, end_two, end_one[guessed] - end_two)
        decoded[:] = now
        code = rest
        due = np.flatnonzero(size <= _NARROW)
        to = at[due]
        code[due] = code[due] << 32 | words[to]
        at[due] = to + 1
        size[due] <<= 32
        contexts.update(now, guessed[two])
    return values[out.T.reshape(-1)[: segment["n_ids"]]]
