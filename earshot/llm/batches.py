"""Utilities for processing text in Spark tasks as Arrow arrays, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# Target bytes of text per slice. A single text that exceeds this is not split.
SLICE_BYTES = 2 * 2**20
# Per-worker cache limits: the number of distinct words, and the total size of words and their results.
CACHE_MAX_ENTRIES = 600_000
CACHE_MAX_BYTES = 24 * 2**20
_CACHE_MAX_CHUNKS = 256
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``mapInArrow`` to text data, setting a low Arrow batch size limit if the session has none.

    Spark's default allows batches of up to 64 MB, and the JVM and the worker each hold several copies.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, 2 * SLICE_BYTES)
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Sequence], fields_ddl: str
) -> DataFrame:
    """Replace the ``text`` column with the columns in ``fields_ddl``, computed by ``func``.

    ``func`` receives null texts as empty strings and must return one sequence per new column.
    """
    added_schema = StructType.fromDDL(fields_ddl)
    arrow_schema = to_arrow_schema(added_schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(batches):
            passthrough = batch.drop_columns("text")
            new_columns = [
                pa.array(values, field.type)
                for values, field in zip(func(texts), arrow_schema, strict=True)
            ]
            yield pa.record_batch(
                [*passthrough.columns, *new_columns],
                names=[*passthrough.schema.names, *arrow_schema.names],
            )

    return map_batches(
        df,
        transform_batches,
        StructType([*df.drop("text").schema, *added_schema]).toNullable(),
    )


def filter_texts(
    df: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the rows whose ``text`` satisfies ``predicate``, unchanged."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.filter(predicate(texts)) for batch, texts in iter_text_slices(batches)
        )

    return map_batches(df, filter_batches, df.schema)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield non-empty slices with about ``SLICE_BYTES`` of ``text``, each with its texts (nulls as empty strings)."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff(np.cumsum(sizes) // SLICE_BYTES, prepend=-1)
        ).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            batch_slice = batch.slice(start, end - start)
            yield batch_slice, batch_slice["text"].fill_null("")
            # Arrow's pool would otherwise retain freed memory, even while the worker is idle in later stages.
            pa.default_memory_pool().release_unused()


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for tasks that calls ``factory`` once per Python worker and caches the result for the stage."""
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["build"])()
        return cache["built"]

    return get_or_create


class ArrowCache:
    """Cache for a function that maps a list of keys to a list of values, each list all bytes or all numbers.

    Entries are stored in Arrow columns because Python objects would use several times as much memory.
    """

    def __init__(
        self, compute: Callable[[list], Iterable], capacity: int = CACHE_MAX_ENTRIES
    ):
        self._compute, self._capacity = compute, capacity
        self._known: pa.Table | None = None

    def __call__(self, keys: list) -> list:
        if not keys:
            return []
        requested = pa.array(keys).dictionary_encode()
        values = np.empty(len(requested.dictionary), object)
        is_missing = np.ones(len(requested.dictionary), bool)
        if self._known:
            # Build the hash table on the smaller set of requested keys and probe it with the cached keys.
            matches = pc.index_in(self._known["key"], requested.dictionary)
            hit_indices = matches.drop_null().to_numpy()
            values[hit_indices], is_missing[hit_indices] = (
                self._known["value"].filter(matches.is_valid()).to_numpy(),
                False,
            )
        if is_missing.any():
            new_keys = requested.dictionary.filter(is_missing)
            new_values = pa.array(
                list(self._compute(new_keys.to_numpy(zero_copy_only=False).tolist()))
            )
            self._remember(pa.table({"key": new_keys, "value": new_values}))
            values[is_missing] = new_values.to_numpy(zero_copy_only=False)
        return values[requested.indices.to_numpy()].tolist()

    def _remember(self, entries: pa.Table) -> None:
        cached = pa.concat_tables([self._known, entries]) if self._known else entries
        while len(cached) > self._capacity or cached.nbytes > CACHE_MAX_BYTES:
            # Evict the newest entries: frequent words appear early, so later ones are less likely to be reused.
            # Filtering frees their memory, whereas slicing would retain the underlying buffers.
            cached = cached.filter(
                np.arange(len(cached)) < min(len(cached), self._capacity) * 3 // 4
            )
        self._known = (
            cached.combine_chunks()
            if cached["key"].num_chunks > _CACHE_MAX_CHUNKS
            else cached
        )


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. Text ``i`` is ``distinct[code]`` for each of ``codes[offsets[i]:offsets[i + 1]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array, offsets: np.ndarray) -> TokenizedTexts:
        encoded = tokens.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def from_lists(cls, token_lists: pa.ListArray) -> TokenizedTexts:
        """Build from one list of tokens per text, dropping empty tokens."""
        tokens = token_lists.flatten()
        is_non_empty = pc.binary_length(tokens).to_numpy() > 0
        return cls.of(
            tokens.filter(is_non_empty),
            lengths_to_offsets(is_non_empty)[token_lists.offsets.to_numpy()],
        )

    @classmethod
    def words(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on ASCII whitespace."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def cut(
        cls, texts: pa.Array, is_token_start: Callable[[np.ndarray], np.ndarray]
    ) -> TokenizedTexts:
        """Split before each UTF-8 byte flagged by ``is_token_start``. The split is lossless and zero-copy."""
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = np.append(is_token_start(data), True)
        is_boundary[text_offsets] = True
        token_offsets = np.flatnonzero(is_boundary)
        tokens = pa.Array.from_buffers(
            pa.large_binary(),
            len(token_offsets) - 1,
            [None, pa.py_buffer(token_offsets), pa.py_buffer(data)],
        )
        return cls.of(tokens, np.searchsorted(token_offsets, text_offsets))

    def rows(self) -> np.ndarray:
        """Return the row index of the text that each token belongs to."""
        return offsets_to_row_indices(self.offsets)

    def joined_ids(self, packed_ids: list[bytes]) -> pa.ListArray:
        """Concatenate the IDs for each text, given each distinct token's IDs as packed 32-bit integers."""
        data, byte_offsets = get_bytes_and_offsets(
            pa.array(packed_ids, pa.large_binary()).take(self.codes)
        )
        return to_list_array(byte_offsets[self.offsets] // 4, data.view(np.int32))


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``strings`` and their start offsets, including the final end offset."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_byte_strings(strings: pa.Array) -> list[bytes]:
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def to_python_strings(strings: pa.Array) -> list[str]:
    """Decode to Python strings, replacing invalid UTF-8 with U+FFFD."""
    return [string.decode(errors="replace") for string in to_byte_strings(strings)]


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_byte_strings(strings)), np.uint64, len(strings)
    )


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, end)`` for each pair of ``starts`` and ``ends``."""
    offsets = lengths_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
