"""Array steps used inside tasks: texts as one byte buffer, hashes of spans, and a flat hash table."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skillgrade.session import register_module_by_value

register_module_by_value(__name__)

CHUNK_BYTES = 1 << 20

# The constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
LOW_32_MASK = LOW_BYTE_MASKS[4]


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, one after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """The number of the run that each element of consecutive runs lies in."""
    return np.repeat(np.arange(len(lengths)), lengths)


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before. The first does."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def find_true_runs(
    flags: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of true flags that cross none of ``bounds``."""
    continues = np.zeros(len(flags) + 1, bool)
    continues[1:-1] = flags[1:] & flags[:-1]
    continues[bounds] = False
    return (
        np.flatnonzero(flags & ~continues[:-1]),
        np.flatnonzero(flags & ~continues[1:]) + 1,
    )


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each ``width`` consecutive hashes, the position of the one with the least high half, leftmost on ties."""
    least = hashes & ~LOW_32_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        least = np.minimum(least[:-shift], least[shift:])
        covered = covered + shift
    return (least & LOW_32_MASK).view(np.int64)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The eight bytes that start at each position, as one number. Bytes past the end count as zero."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, which depends on nothing but these bytes."""
    loads = sliding_uint64(data)
    hashes = mix64(
        (loads[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    longer = np.flatnonzero(lengths > 8)
    n_more = (lengths[longer] - 1) // 8
    span = np.repeat(longer, n_more)
    shift = 8 * concat_ranges(1, n_more)
    parts = (
        loads[starts[span] + shift]
        & LOW_BYTE_MASKS[np.minimum(lengths[span] - shift, 8)]
    )
    hashes[longer] += np.add.reduceat(
        mix64(parts + shift.astype(np.uint64) * _MIX_MULTIPLIERS[0]),
        lengths_to_offsets(n_more)[:-1],
    )
    return hashes


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Consecutive runs of ``values`` as an Arrow column of lists."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The bytes of consecutive runs of ``values`` as an Arrow column."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices whose sizes add up to about ``limit``. No element is split."""
    cuts = np.flatnonzero(changes(lengths_to_offsets(sizes)[:-1] // limit)).tolist()
    return map(slice, cuts, [*cuts[1:], len(sizes)])


def iter_chunks[Rows: (pa.RecordBatch, pa.Table)](
    batches: Iterable[Rows], column: str = "text"
) -> Iterator[Rows]:
    """The same rows in batches of about ``CHUNK_BYTES`` of text, which bounds a task's working memory."""
    for batch in batches:
        # A reused worker would otherwise keep the high-water mark of every job that it has run.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        for rows in slice_by_size(
            pc.binary_length(batch[column]).to_numpy(), CHUNK_BYTES
        ):
            yield batch[rows]


class TextBuffer:
    """A column of non-null texts as one buffer: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        array = column.cast(pa.large_binary())
        array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.bounds = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def count(self, positions: np.ndarray) -> np.ndarray:
        """How many of the ascending ``positions`` lie in each text."""
        return np.diff(np.searchsorted(positions, self.bounds))

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and hash of each run of bytes between ASCII white space. The hash reads A-Z as a-z."""
        data = self.data
        starts, ends = find_true_runs(
            (data != ord(" ")) & (data - np.uint8(ord("\t")) > 4), self.bounds
        )
        lowered = data | (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(32)
        return starts, ends, hash_spans(lowered, starts, ends - starts)


class HashTable:
    """Maps 64-bit keys to positive numbers by open addressing, for whole arrays of keys at a time."""

    def __init__(self, capacity: int, value_type: type = np.int64):
        slots = 2 << max(capacity - 1, 1).bit_length()
        self.keys = np.zeros(slots, np.uint64)
        self.values = np.zeros(slots, value_type)

    @classmethod
    def over(cls, keys: np.ndarray, values: np.ndarray) -> "HashTable":
        """The table whose slots are these two arrays, as taken from another table."""
        table = cls(0)
        table.keys, table.values = keys, values
        return table

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys * GOLDEN_RATIO_64 >> 65 - len(self.keys).bit_length()).view(
            np.int64
        )

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or 0 where it is absent."""
        slots = self._home(keys)
        found = self.values[slots]
        pending = np.flatnonzero((self.keys[slots] != keys) & (found != 0))
        slots = slots[pending]
        while len(pending):
            slots = (slots + 1) & (len(self.keys) - 1)
            found[pending] = values = self.values[slots]
            goes_on = (self.keys[slots] != keys[pending]) & (values != 0)
            pending, slots = pending[goes_on], slots[goes_on]
        return found

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert distinct new keys. Together with the earlier ones they must not exceed the capacity."""
        slots = self._home(keys)
        while len(keys):
            is_free = self.values[slots] == 0
            self.keys[slots[is_free]] = keys[is_free]
            placed = is_free & (self.keys[slots] == keys)
            self.values[slots[placed]] = values[placed]
            keys = keys[~placed]
            values = values[~placed]
            slots = (slots[~placed] + 1) & (len(self.keys) - 1)
