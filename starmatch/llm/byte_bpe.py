"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

Spark applies the ranked merges to the bytes of each distinct word, looking up ranks in a literal map. The common words
of the corpus are encoded once and sent to every task. Each task then packs every block of documents into one row that
holds the block's distinct rare words and each document as a list of segments. A segment is either a run of known token
ids or an index into the rare words. Spark encodes the rare words and reassembles the documents. Only distinct words
are shuffled, never their occurrences, so frequent words and large documents cannot cause shuffle skew.
"""

from __future__ import annotations

import base64
import heapq
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from starmatch.llm.pretokenizer import Pretokenizer
from starmatch.llm.rows import let, slice_batch, unique_column_name, text_or_empty
from starmatch.plans.staging import scratch_scope, stage

# A task needs about 20 times the block size in memory.
BLOCK_BYTES = 3 << 20
# Maximum number of pre-encoded words sent to every task, about 40 bytes each. Neither size setting affects results.
MAX_COMMON_WORDS = 500_000
# Merging natively in Spark is quadratic in word length. Longer words are rare and use a heap-based merge instead.
MAX_NATIVE_WORD_BYTES = 250

# A merge key packs a rank and a position within the word into one integer.
_POSITION_BITS = 8
_NO_MERGE = 2**31 - 2**_POSITION_BITS
_WORDS_PER_ROW = 20_000
_RANK_ENTRIES_TYPE = "ARRAY<ARRAY<STRUCT<k: BINARY, v: INT>>>"
_WORD_IDS_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.list_(pa.int32())})


@dataclass(frozen=True)
class ByteBPE:
    """A byte-level BPE tokenizer. A token's rank is also its id, and lower-ranked tokens are merged first."""

    ranks: dict[bytes, int]

    def __post_init__(self) -> None:
        if not all(bytes([byte]) in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        if max(self.ranks.values()) >= _NO_MERGE >> _POSITION_BITS:
            raise ValueError(f"Ranks must be below {_NO_MERGE >> _POSITION_BITS}")

    @classmethod
    def load(cls, path: str | Path) -> ByteBPE:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        fields = Path(path).read_bytes().split()
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in zip(fields[::2], fields[1::2])
            }
        )

    def encode(
        self,
        docs: DataFrame,
        block_bytes: int = BLOCK_BYTES,
        common_words: int = MAX_COMMON_WORDS,
    ) -> DataFrame:
        """Replace ``text`` with its ``token_ids``. Special token strings are encoded as ordinary text.

        Null and empty texts produce no tokens, and ties between merges of equal rank go to the leftmost. All rows,
        including duplicates, keep their other columns, except that an existing ``token_ids`` column is replaced. Text
        is never truncated, and empty input gives empty output.
        """
        passthrough = F.struct("*").withField("text", F.lit(""))
        input_df = docs.drop("token_ids").select(
            text_or_empty().alias("text"), passthrough.alias("row")
        )
        segment_schema = StructType.fromDDL("ids ARRAY<INT>, position INT")
        doc_schema = StructType([input_df.schema["row"]]).add(
            "parts", ArrayType(segment_schema)
        )
        block_schema = StructType.fromDDL(
            "words ARRAY<BINARY>, pairs ARRAY<ARRAY<INT>>"
        ).add("documents", ArrayType(doc_schema))
        common_word_shards = self._common_words(
            input_df.select("text"), block_bytes, common_words
        )
        pack_blocks = partial(
            _pack_blocks,
            block_bytes=block_bytes,
            lots=common_word_shards,
            ranks=self.ranks,
        )

        def encode_words(ranks: Column) -> Column:
            return F.zip_with(
                "words",
                "pairs",
                lambda word, pair_keys: _apply_bpe_merges(
                    word, ranks, len(self.ranks), pair_keys
                ),
            )

        def assemble_document(doc: Column) -> Column:
            segment_ids = F.transform(
                doc.parts,
                lambda segment: F.coalesce(
                    segment.ids, F.col("encoded")[segment.position]
                ),
            )
            return F.struct(
                doc.row.alias("row"), F.flatten(segment_ids).alias("token_ids")
            )

        return (
            self._add_by_ranks(
                input_df.mapInArrow(pack_blocks, block_schema.toNullable()),
                "encoded",
                encode_words,
            )
            .select(F.inline(F.transform("documents", assemble_document)))
            .select("row.*", "token_ids")
            .drop("text")
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Add or replace ``decoded``, the concatenated bytes of the ``token_ids``.

        Null input decodes to null, and out-of-vocabulary ids decode to the bytes of U+FFFD.
        """
        id_to_token = [None] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            id_to_token[rank] = token
        # Only strings can be concatenated in linear time. The round-trip cast preserves the bytes, even invalid UTF-8.
        vocab_col = unique_column_name(df, "pieces")
        vocab = _large_array_literal(
            df.sparkSession, pa.array(id_to_token), "ARRAY<STRING>"
        )
        decoded = F.array_join(
            F.transform("token_ids", lambda token_id: F.get(vocab_col, token_id)),
            "",
            "\ufffd",
        )
        return (
            df.withColumn(vocab_col, vocab)
            .withColumn("decoded", decoded.cast("binary"))
            .drop(vocab_col)
        )

    def _add_by_ranks(
        self, df: DataFrame, output_col: str, build_expr: Callable[[Column], Column]
    ) -> DataFrame:
        """Add ``output_col`` by applying ``build_expr`` to the literal rank lookup table.

        Spark map lookups are linear scans, so the table is hash-bucketed into an array of small maps.
        """
        bucket_by_token = {
            token: zlib.crc32(token) % len(self.ranks) for token in self.ranks if token
        }
        tokens = sorted(bucket_by_token, key=bucket_by_token.get)
        entries = pa.record_batch(
            {
                "k": tokens,
                "v": [self.ranks[token] << _POSITION_BITS for token in tokens],
            }
        )
        bucket_offsets = np.searchsorted(
            sorted(bucket_by_token.values()), np.arange(len(self.ranks) + 1)
        )
        buckets = pa.ListArray.from_arrays(bucket_offsets, entries.to_struct_array())
        with_ranks_df = df.withColumn(
            "ranks", _large_array_literal(df.sparkSession, buckets, _RANK_ENTRIES_TYPE)
        )
        rank_maps = F.transform("ranks", lambda bucket: F.map_from_entries(bucket))
        return with_ranks_df.withColumn(output_col, let(rank_maps, build_expr)).drop(
            "ranks"
        )

    def _common_words(
        self, texts: DataFrame, block_bytes: int, limit: int
    ) -> list[bytes]:
        """Encode up to ``limit`` words that occur in the most blocks, as compressed shards of ``word`` and ``ids``."""

        def encode_words(ranks: Column) -> Column:
            return F.transform(
                "word", lambda word: _apply_bpe_merges(word, ranks, len(self.ranks))
            )

        with scratch_scope(texts.sparkSession):
            words_df = texts.mapInArrow(
                partial(_distinct_words_per_block, block_bytes=2 * block_bytes),
                "word BINARY",
            )
            recurring_df = stage(
                words_df.groupBy("word")
                .agg(F.count("*").alias("blocks"))
                .filter("blocks > 1")
            )
            # Bin the counts on a log scale so that only a few hundred histogram rows are collected.
            frequency_bin, min_bin, num_words = F.floor(8 * F.log("blocks")), None, 0
            for bin_id, count in sorted(
                recurring_df.groupBy(frequency_bin).count().collect(), reverse=True
            ):
                if num_words + count > limit:
                    break
                min_bin, num_words = bin_id, num_words + count
            num_shards = 1 + num_words // _WORDS_PER_ROW
            common_df = recurring_df.filter(frequency_bin >= F.lit(min_bin)).withColumn(
                "lot", F.pmod(F.xxhash64("word"), F.lit(num_shards))
            )
            by_shard = common_df.repartition(num_shards, "lot").groupBy("lot")
            shards_df = by_shard.agg(F.sort_array(F.collect_list("word")).alias("word"))
            encoded_df = self._add_by_ranks(shards_df, "ids", encode_words)
            return [
                row.lot
                for row in encoded_df.drop("lot")
                .mapInArrow(_compress_batches, "lot BINARY")
                .collect()
            ]


def _large_array_literal(
    spark: SparkSession, elements: pa.Array, data_type: str
) -> Column:
    """Return a large constant array as a scalar subquery, because Spark prints a ``lit`` in every query plan."""
    table = pa.table({"value": pa.ListArray.from_arrays([0, len(elements)], elements)})
    return spark.createDataFrame(table).select(F.col("value").cast(data_type)).scalar()


def _apply_bpe_merges(
    word: Column, ranks: Column, num_buckets: int, pair_keys: Column | None = None
) -> Column:
    """Return a word's token ids: its own id if it is in the vocabulary, else the ids left after all possible merges.

    The state holds one merge key per token. The high bits are the rank of merging that token with the next, and the
    low bits are its start position, so the minimum key is the next merge and ties go to the leftmost. Sentinel keys
    pad both ends. Their positions make any substring that extends beyond the word empty, so it has no rank.
    ``pair_keys`` optionally supplies precomputed keys for all bytes except the last, to avoid looking them up.
    """
    length = F.length(word)

    def lookup_rank(token: Column) -> Column:
        return F.try_element_at(ranks[F.crc32(token) % num_buckets], token)

    def make_key(token: Column, position: Column) -> Column:
        return F.coalesce(lookup_rank(token), F.lit(_NO_MERGE)).bitwiseOR(position)

    def get_start(key: Column) -> Column:
        return key.bitwiseAND(2**_POSITION_BITS - 1)

    def slice_word(start: Column, end: Column) -> Column:
        return F.substring(word, start, end - start)

    def bind(value: Column, keys: Column, body: Callable[[Column], Column]) -> Column:
        # With ``let``, Spark would recompute the data type of the whole body at every step.
        return F.aggregate(F.array(value), keys, lambda _, bound: body(bound))

    def merge_into_previous(keys: Column, index: Column) -> Column:
        def recompute_keys(starts: Column) -> Column:
            return F.array(
                *(
                    make_key(slice_word(starts[i], starts[i + 2]), starts[i])
                    for i in (0, 1)
                )
            )

        starts = F.array(
            *(get_start(keys[index + offset]) for offset in (-2, -1, 1, 2))
        )
        before = F.slice(keys, 1, index - 2)
        after = F.slice(keys, index + 2, MAX_NATIVE_WORD_BYTES + 2)
        return F.flatten(F.array(before, bind(starts, keys, recompute_keys), after))

    def merge_best_pair(keys: Column, _: Column) -> Column:
        # When no merges remain, this searches for a value that matches no key and returns 0.
        best_index = F.array_position(
            keys, F.least(F.array_min(keys), F.lit(_NO_MERGE - 1))
        ).cast("int")
        return bind(
            best_index,
            keys,
            lambda index: F.when(index > 0, merge_into_previous(keys, index)).otherwise(
                keys
            ),
        )

    def extract_tokens(keys: Column) -> Column:
        unpadded = F.slice(keys, 2, F.size(keys) - 3)
        return F.transform(
            unpadded, lambda key, i: slice_word(get_start(key), get_start(keys[i + 2]))
        )

    if pair_keys is None:
        pair_keys = F.transform(
            F.sequence(F.lit(1), length - 1),
            lambda pos: make_key(F.substring(word, pos, 2), pos),
        )
    padding = F.array(length + _NO_MERGE, length + 1 + _NO_MERGE, F.lit(_NO_MERGE))
    initial_keys = F.flatten(
        F.array(F.array(length + 1 + _NO_MERGE), pair_keys, padding)
    )
    # An out-of-vocabulary word ends up as at least two tokens, so length - 2 merge steps are enough.
    merged_tokens = F.aggregate(
        F.array_repeat(F.lit(0), length - 2),
        initial_keys,
        merge_best_pair,
        extract_tokens,
    )
    tokens = F.when(F.isnull(lookup_rank(word)), merged_tokens).otherwise(F.array(word))
    return F.transform(
        tokens, lambda token: F.shiftright(lookup_rank(token), _POSITION_BITS)
    )


def _blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
    """Yield each block of rows together with the pretokenized words of its texts."""
    pretokenizer = Pretokenizer()
    for batch in batches:
        for block in slice_batch(batch, block_bytes):
            yield block, pa.concat_arrays(
                [pretokenizer.split(texts) for texts in slice_batch(block["text"])]
            )


def _distinct_words_per_block(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for _, words in _blocks(batches, block_bytes):
        distinct = words.values.unique()
        yield pa.record_batch(
            {
                "word": distinct.filter(
                    pc.less_equal(pc.binary_length(distinct), MAX_NATIVE_WORD_BYTES)
                )
            }
        )


def _compress_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, _WORD_IDS_SCHEMA, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            writer.write(
                pa.table(
                    [column.flatten() for column in batch.columns],
                    schema=_WORD_IDS_SCHEMA,
                )
            )
        yield pa.record_batch({"lot": [sink.getvalue().to_pybytes()]})


def _pack_blocks(
    batches: Iterable[pa.RecordBatch],
    block_bytes: int,
    lots: Sequence[bytes],
    ranks: Mapping[bytes, int],
) -> Iterator[pa.RecordBatch]:
    common_words = pa.concat_tables(
        [
            _WORD_IDS_SCHEMA.empty_table(),
            *(pa.ipc.open_stream(shard).read_all() for shard in lots),
        ]
    )
    common_words = common_words.combine_chunks()
    pair_ranks = np.full((256, 256), _NO_MERGE)
    for token in (token for token in ranks if len(token) == 2):
        pair_ranks[*token] = ranks[token] << _POSITION_BITS
    for block, words in _blocks(batches, block_bytes):
        dict_encoded = words.values.dictionary_encode()
        distinct = dict_encoded.dictionary
        long_words = distinct.filter(
            pc.greater(pc.binary_length(distinct), MAX_NATIVE_WORD_BYTES)
        )
        long_ids = [
            _apply_bpe_merges_with_heap(word, ranks) for word in long_words.to_pylist()
        ]
        # Use the block's words as the build side and probe with the common words, so hash tables stay block-sized.
        common_in_block = common_words.filter(pc.is_in(common_words["word"], distinct))
        encoded_words = pa.concat_tables(
            [common_in_block, pa.table([long_words, long_ids], schema=_WORD_IDS_SCHEMA)]
        )
        token_ids = (
            encoded_words["ids"]
            .take(pc.index_in(distinct, encoded_words["word"]))
            .combine_chunks()
        )
        segments = _split_at_unencoded_words(
            words.offsets.to_numpy(), dict_encoded.indices.to_numpy(), token_ids
        )
        rare_words = distinct.filter(token_ids.is_null())
        columns = {
            "words": rare_words,
            "pairs": _build_initial_merge_state(rare_words, pair_ranks),
            "documents": pa.StructArray.from_arrays(
                [block["row"], segments], ["row", "parts"]
            ),
        }
        yield pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in columns.items()
            }
        )


def _build_initial_merge_state(words: pa.Array, pair_ranks: np.ndarray) -> pa.ListArray:
    """Return each word's initial merge keys for :func:`_apply_bpe_merges`."""
    data = np.frombuffer(b"".join(words.to_pylist()), np.uint8)
    pair_counts = pc.binary_length(words).to_numpy() - 1
    offsets = np.append(0, np.cumsum(pair_counts))
    word_indices = np.repeat(np.arange(len(words)), pair_counts)
    pair_indices = np.arange(len(word_indices))
    keys = (
        pair_ranks[
            data[pair_indices + word_indices], data[pair_indices + word_indices + 1]
        ]
        + pair_indices
        - offsets[word_indices]
        + 1
    )
    return pa.ListArray.from_arrays(offsets, keys.astype(np.int32))


def _split_at_unencoded_words(
    text_offsets: np.ndarray, word_indices: np.ndarray, token_ids: pa.ListArray
) -> pa.ListArray:
    """Split dictionary-encoded texts around words with null ``token_ids``, so Spark does not visit every word."""
    is_rare = token_ids.is_null().to_numpy(zero_copy_only=False)
    id_offsets = token_ids.offsets.to_numpy()
    lengths = np.diff(id_offsets).take(word_indices)
    word_offsets = np.append(0, np.cumsum(lengths))
    flat_ids = token_ids.values.to_numpy().take(
        np.repeat(id_offsets.take(word_indices) - word_offsets[:-1], lengths)
        + np.arange(word_offsets[-1])
    )
    rare_positions = np.flatnonzero(is_rare.take(word_indices))
    boundaries = np.unique(
        np.concatenate([text_offsets, rare_positions, rare_positions + 1])
    )
    first_words = word_indices[boundaries[:-1]]
    segment_ids = pa.ListArray.from_arrays(
        word_offsets[boundaries], flat_ids, mask=pa.array(is_rare[first_words])
    )
    rare_word_indices = np.cumsum(is_rare, dtype=np.int32)[first_words] - 1
    segments = pa.StructArray.from_arrays(
        [segment_ids, rare_word_indices], ["ids", "position"]
    )
    return pa.ListArray.from_arrays(np.searchsorted(boundaries, text_offsets), segments)


def _apply_bpe_merges_with_heap(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Return the same ids as :func:`_apply_bpe_merges`, in O(n log n) time for an n-byte word."""
    if word in ranks:
        return [ranks[word]]
    end_of = list(range(1, len(word) + 1))
    start_of = list(range(-1, len(word)))
    heap = []

    def push_candidate(boundary: int) -> None:
        if (
            0 < boundary < len(word)
            and (token := word[start_of[boundary] : end_of[boundary]]) in ranks
        ):
            heapq.heappush(
                heap, (ranks[token], start_of[boundary], boundary, end_of[boundary])
            )

    for boundary in range(len(word)):
        push_candidate(boundary)
    while heap:
        _, start, boundary, end = heapq.heappop(heap)
        if end_of[start] == boundary and end_of[boundary] == end:
            end_of[start], end_of[boundary], start_of[end] = end, None, start
            push_candidate(start)
            push_candidate(end)
    return [ranks[word[start:end]] for start, end in enumerate(end_of) if end]
