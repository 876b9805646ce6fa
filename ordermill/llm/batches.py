"""Texts inside a task: zero-copy views of Arrow batches, cut to a bounded number of bytes.

A text is never cut, so a task's memory follows the slice size or the longest single text.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SPACE = ord(" ")


def release_memory() -> None:
    """Hand freed memory back to the system. A reused worker would otherwise stay at its peak."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Where runs of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several runs, one run after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each run; zero for an empty one."""
    sums = np.zeros(len(offsets) - 1, dtype)
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled], dtype=dtype)
    return sums


def iter_segment_batches(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive runs that hold about ``size`` elements each."""
    _, firsts = np.unique(offsets[:-1] // size, return_index=True)
    return pairwise([*firsts.tolist(), len(offsets) - 1])


def binary_view(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """The runs of an array as binary values, without copying them."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def factorize(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """A number for each value, equal only for equal values, and the values by their numbers."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space: the space, and tab to carriage return."""
    return (data == SPACE) | (data - np.uint8(9) < 5)


@dataclass(frozen=True)
class Words:
    """The words of some texts, each led by one space, as a single run of bytes."""

    data: np.ndarray
    byte_offsets: np.ndarray
    text_offsets: np.ndarray

    def values(self) -> pa.LargeBinaryArray:
        return binary_view(self.data, self.byte_offsets)


class Texts:
    """Strings as one run of UTF-8 bytes with offsets. Null reads as the empty text."""

    def __init__(self, strings: pa.Array):
        self.strings = strings.cast(pa.large_string()).fill_null("")
        _, offsets, data = self.strings.buffers()
        offsets = np.frombuffer(
            offsets, np.int64, len(strings) + 1, 8 * self.strings.offset
        )
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.strings)

    def slices(self, size: int) -> Iterator[tuple[slice, Texts]]:
        """Consecutive texts of about ``size`` bytes at a time, with their row numbers."""
        for first, end in iter_segment_batches(self.offsets, size):
            yield slice(first, end), Texts(self.strings[first:end])

    def words(self) -> Words:
        """The runs of bytes between ASCII white space."""
        data = np.insert(self.data, self.offsets[:-1], SPACE)
        white = is_whitespace(data)
        leads = np.flatnonzero(white[:-1] & ~white[1:])
        data[leads], white[leads] = SPACE, False
        spaced = data[~white]
        return Words(
            spaced,
            np.append(np.flatnonzero(spaced == SPACE), len(spaced)),
            np.searchsorted(leads, self.offsets + np.arange(len(self) + 1)),
        )


def apply_text_udf(
    text: Column | str,
    compute: Callable[[Texts], Mapping[str, ArrayLike]],
    schema: str,
    slice_bytes: int = 2**20,
) -> Column:
    """A struct column with the fields of ``schema``, which ``compute`` fills a slice at a time.

    Only the text crosses to Python, with bytes that are not UTF-8 replaced. The function is marked
    as non-deterministic only so that Spark never evaluates it twice to push a filter below it.
    """
    struct = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct)

    def as_struct(fields: Mapping[str, ArrayLike]) -> pa.StructArray:
        arrays = [pa.array(fields[field.name], field.type) for field in arrow_type]
        return pa.StructArray.from_arrays(arrays, type=arrow_type)

    def evaluate(strings: pa.Array) -> pa.Array:
        parts = [
            as_struct(compute(part)) for _, part in Texts(strings).slices(slice_bytes)
        ]
        release_memory()
        return pa.chunked_array(parts, arrow_type).combine_chunks()

    evaluate.__name__ = compute.__name__.lstrip("_")
    return F.arrow_udf(evaluate, struct).asNondeterministic()(F.make_valid_utf8(text))
