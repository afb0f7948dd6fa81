"""Document scoring with an unpruned trigram model trained on the corpus.

The model is a directory of Elias-Fano tries (:mod:`ngram_trie`), sharded by each trigram's leading
word pair. It grows with the corpus, so it is never broadcast. Instead, the distinct trigrams of
each document chunk are shuffled to the tasks that memory-map the tries, which return one-byte codes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from versewood.errors import SizeLimitError
from versewood.llm import task_files
from versewood.llm.batches import to_binary_array, sizes_to_offsets
from versewood.llm.ngram_trie import (
    ABSENT,
    ID_BITS,
    ProbabilityCodes,
    Trie,
    Trigrams,
    pack_ids,
    unpack_ids,
)
from versewood.llm.smoothing import Smoothing
from versewood.llm.staging import ScratchTables, store
from versewood.llm.token_chunks import (
    BYTE_PLANES_TYPE,
    apply_vocabulary,
    find_shard_bounds,
    build_vocabulary,
    from_byte_planes,
    iter_single_row_batches,
    to_byte_planes,
    tokenize,
    trains_on,
    values,
)
from versewood.llm.words import mix64
from versewood.sources import files
from versewood.sources.small import create_small_dataframe

# Caps the hot pair list sent to every task. A hot pair has frequency at least 1 / MAX_HOT_PAIRS.
MAX_HOT_PAIRS = 1 << 18

_BLOCK_SCHEMA = f"shard long, chunk long, first {BYTE_PLANES_TYPE}, second {BYTE_PLANES_TYPE}, third {BYTE_PLANES_TYPE}"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
_SUMMARY_SCHEMA = (
    "shards long, hot_count long, bigram_prior double, trigram_prior double"
)


@dataclass(frozen=True)
class ModelSettings:
    """Priors (see :mod:`smoothing`) and per-task size limits. The limits do not affect scores."""

    bigram_prior: float = 1000.0
    trigram_prior: float = 1000.0
    chunk_bytes: int = 4 << 20
    shard_tokens: int = 1 << 19


@dataclass(frozen=True)
class _ShardRouter:
    """Routes each trigram to a shard by its first two words.

    A *hot* pair, seen more than ``hot_count`` times, has its trigrams salted across several shards.
    """

    shards: int
    hot_count: int
    hot_pairs: np.ndarray
    hot_totals: np.ndarray

    def totals(self, pairs: np.ndarray) -> np.ndarray:
        """Return each pair's count if it is hot, else 0. ``pairs`` must be sorted and distinct."""
        totals = np.zeros(len(pairs), np.int64)
        indices = np.searchsorted(pairs, self.hot_pairs)
        is_present = np.searchsorted(pairs, self.hot_pairs, side="right") > indices
        totals[indices[is_present]] = self.hot_totals[is_present]
        return totals

    def route(self, trigrams: Trigrams) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort the trigrams by shard, and the sorted shard ids."""
        keys = mix64(trigrams.pairs)[trigrams.contexts]
        extra_shards = (self.totals(trigrams.pairs) // self.hot_count)[
            trigrams.contexts
        ]
        hot_indices = np.flatnonzero(extra_shards)
        keys[hot_indices] += mix64(trigrams.words[hot_indices]) % (
            extra_shards[hot_indices] + 1
        ).astype(np.uint64)
        shard_ids = (keys % self.shards).astype(np.min_scalar_type(self.shards))
        order = np.argsort(shard_ids, kind="stable")
        return order, shard_ids[order]


@dataclass(frozen=True)
class LanguageModel:
    """A trigram model stored in ``folder`` as the ``vocabulary``, ``hot_pairs``, ``shards`` and
    ``summary`` tables, plus one file per shard under ``tries``."""

    spark: SparkSession
    folder: str
    smoothing: Smoothing
    router: _ShardRouter

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> LanguageModel:
        """Load a model that :func:`train_and_score` saved to ``model_dir``."""
        summary = spark.read.parquet(f"{model_dir}/summary").first()
        vocab_df = spark.read.parquet(f"{model_dir}/vocabulary")
        hot_pairs_df = spark.read.parquet(f"{model_dir}/hot_pairs")
        return cls(
            spark,
            files.qualify_path(spark, model_dir),
            _build_smoothing(vocab_df, summary.bigram_prior, summary.trigram_prior),
            _build_router(hot_pairs_df, summary.shards, summary.hot_count),
        )

    def score(
        self,
        docs_df: DataFrame,
        output_dir: str | None = None,
        settings: ModelSettings = ModelSettings(),
    ) -> DataFrame:
        """Score additional documents like :func:`train_and_score`, writing to a new ``output_dir``."""
        vocab_df = self.spark.read.parquet(f"{self.folder}/vocabulary")
        with ScratchTables(self.spark) as scratch:
            chunks_df = scratch.store(
                "chunks", tokenize(docs_df, lit(False), settings.chunk_bytes)
            )
            vocab_size = self.smoothing.words
            num_shards = _count_vocabulary_shards(chunks_df, settings, vocab_size)
            chunks_df = scratch.store(
                "chunks", apply_vocabulary(chunks_df, vocab_df, vocab_size, num_shards)
            )
            scores_df = self._score_chunks(chunks_df, scratch, settings)
            return store(
                scores_df, output_dir or files.new_work_dir(self.spark, "lm-scores")
            )

    def _score_chunks(
        self, chunks_df: DataFrame, scratch: ScratchTables, settings: ModelSettings
    ) -> DataFrame:
        tries_dir = f"{self.folder}/tries"
        smoothing = self.smoothing
        router = self.router

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_single_row_batches(batches):
                trigrams, _ = Trigrams.among(
                    *_extract_trigrams(from_byte_planes(chunk["tokens"]))
                )
                yield _blocks(chunk, trigrams, router)

        def look_up_codes(blocks: pa.Table, shard: pa.Table) -> pa.Table:
            trigrams, inverse_indices = _unpack_trigrams(blocks)
            codes = np.full(
                (len(trigrams.words), len(ProbabilityCodes._fields)), ABSENT, np.uint8
            )
            if len(shard) and len(blocks):
                trie = Trie.view(
                    task_files.map_into_memory(f"{tries_dir}/{shard['file'][0]}")
                )
                codes = np.column_stack(trie.look_up(trigrams))
            sizes = pc.binary_length(blocks["third"].flatten()[0]).to_numpy()
            packed_codes = to_binary_array(
                codes[inverse_indices].ravel(), sizes_to_offsets(sizes * codes.shape[1])
            )
            return blocks.select(["shard", "chunk"]).append_column(
                "codes", packed_codes
            )

        def score_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
            return _score_documents(chunk, responses, smoothing, router)

        # If the input is much larger than the training set, salt each shard's lookups across tasks.
        num_tokens = chunks_df.agg(F.sum(octet_length("tokens.b3"))).first()[0] or 0
        num_salts = max(1, round(num_tokens / (router.shards * settings.shard_tokens)))
        requests_df = chunks_df.select("chunk", "tokens").mapInArrow(
            build_requests, _BLOCK_SCHEMA
        )
        shards_df = self.spark.read.parquet(f"{self.folder}/shards")
        all_salts = explode(sequence(lit(0).cast("long"), lit(num_salts - 1)))
        responses_df = (
            requests_df.withColumn("turn", pmod(xxhash64("chunk"), lit(num_salts)))
            .groupBy("shard", "turn")
            .cogroup(shards_df.withColumn("turn", all_salts).groupBy("shard", "turn"))
            .applyInArrow(look_up_codes, "shard long, chunk long, codes binary")
        )
        # Materialize the responses to release the much larger requests before shuffling the chunks.
        responses_by_chunk = scratch.store("answers", responses_df).groupBy("chunk")
        return (
            chunks_df.groupBy("chunk")
            .cogroup(responses_by_chunk)
            .applyInArrow(score_chunk, _SCORES_SCHEMA)
        )


def train_and_score(
    docs_df: DataFrame,
    is_training: Column,
    model_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> tuple[LanguageModel, DataFrame]:
    """Train on the rows matching ``is_training``, then score all rows.

    Each output row has ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and the log10
    probability of the full text under the unigram (``base_score``) and trigram (``score``) models.
    A null or empty text consists of just the end token. Rows with null or duplicate ids are trained
    on and scored as usual. With no training rows every score is 0, and empty input returns no rows.
    The model and scores are written to ``model_dir``, a new directory that defaults to one on
    shared storage.
    """
    spark = docs_df.sparkSession
    model_dir = files.qualify_path(
        spark, model_dir or files.new_work_dir(spark, "language-model")
    )
    with ScratchTables(spark) as scratch:
        chunks_df = scratch.store(
            "chunks", tokenize(docs_df, is_training, settings.chunk_bytes)
        )
        num_shards = _count_vocabulary_shards(chunks_df, settings)
        vocab_df = store(
            build_vocabulary(chunks_df, num_shards, scratch), f"{model_dir}/vocabulary"
        )
        smoothing = _build_smoothing(
            vocab_df, settings.bigram_prior, settings.trigram_prior
        )
        encoded_df = apply_vocabulary(chunks_df, vocab_df, smoothing.words, num_shards)
        chunks_df = scratch.store("chunks", encoded_df)

        router = _plan_shards(chunks_df, smoothing, model_dir, settings)
        store(
            _build_tries(chunks_df, smoothing, router, f"{model_dir}/tries"),
            f"{model_dir}/shards",
        )
        summary = (
            router.shards,
            router.hot_count,
            settings.bigram_prior,
            settings.trigram_prior,
        )
        store(
            create_small_dataframe(spark, [summary], _SUMMARY_SCHEMA),
            f"{model_dir}/summary",
        )

        model = LanguageModel(spark, model_dir, smoothing, router)
        return model, store(
            model._score_chunks(chunks_df, scratch, settings), f"{model_dir}/scores"
        )


def _count_vocabulary_shards(
    chunks_df: DataFrame, settings: ModelSettings, vocab_size: int = 0
) -> int:
    num_lookups = (chunks_df.agg(F.sum(octet_length("words"))).first()[0] or 0) // 8
    return 1 + (num_lookups + vocab_size) // settings.shard_tokens


def _build_smoothing(
    vocab_df: DataFrame, bigram_prior: float, trigram_prior: float
) -> Smoothing:
    """Build the smoothing model from the vocabulary's word counts.

    Collects one row per distinct count to the driver: fewer than sqrt(2N) rows for N tokens.
    """
    tiers = vocab_df.groupBy("count").agg(count("*").alias("words")).toArrow()
    tiers = tiers.sort_by([("count", "descending")])
    tier_ends = np.cumsum(np.append(tiers["words"].to_numpy(), 1))
    if tier_ends[-1] >> ID_BITS:
        raise SizeLimitError(f"The vocabulary has over 2 ** {ID_BITS} words")
    return Smoothing(
        tier_ends, np.append(tiers["count"].to_numpy(), 0), bigram_prior, trigram_prior
    )


def _build_router(
    hot_pairs_df: DataFrame, num_shards: int, hot_threshold: int
) -> _ShardRouter:
    pairs, totals = (column.to_numpy() for column in hot_pairs_df.toArrow().columns)
    order = np.argsort(pairs.view(np.uint64))
    return _ShardRouter(
        num_shards, hot_threshold, pairs.view(np.uint64)[order], totals[order]
    )


def _plan_shards(
    chunks_df: DataFrame, smoothing: Smoothing, model_dir: str, settings: ModelSettings
) -> _ShardRouter:
    """Find the hot pairs and build the router. Both words of a hot pair must exceed the threshold."""
    hot_threshold = 1 + max(
        settings.shard_tokens // 4, smoothing.tokens // MAX_HOT_PAIRS
    )
    frequent_id_limit = smoothing.tier_ends[smoothing.tier_counts > hot_threshold].max(
        initial=0
    )

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_single_row_batches(batches):
            tokens = from_byte_planes(chunk["tokens"])
            is_frequent = tokens < frequent_id_limit
            indices = np.flatnonzero(
                is_frequent & np.roll(is_frequent, 1) & trains_on(chunk)
            )
            pairs, counts = np.unique(
                pack_ids(tokens[indices - 1], tokens[indices]), return_counts=True
            )
            yield pa.record_batch({"pair": pairs.view(np.int64), "count": counts})

    partial_counts_df = chunks_df.mapInArrow(count_pairs, "pair long, count long")
    totals_df = partial_counts_df.groupBy("pair").agg(F.sum("count").alias("count"))
    hot_pairs_df = store(
        totals_df.filter(col("count") > hot_threshold), f"{model_dir}/hot_pairs"
    )
    return _build_router(
        hot_pairs_df, 1 + smoothing.tokens // settings.shard_tokens, hot_threshold
    )


def _build_tries(
    chunks_df: DataFrame, smoothing: Smoothing, router: _ShardRouter, tries_dir: str
) -> DataFrame:
    """Write a trie for each non-empty ``shard`` and return a manifest with its ``file`` name."""

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_single_row_batches(batches):
            pairs, next_tokens = _extract_trigrams(from_byte_planes(chunk["tokens"]))
            is_training = trains_on(chunk)
            trigrams, inverse_indices = Trigrams.among(
                pairs[is_training], next_tokens[is_training]
            )
            yield _blocks(chunk, trigrams, router, counts=np.bincount(inverse_indices))

    def write_trie(blocks: pa.Table) -> pa.Table:
        trigrams, inverse_indices = _unpack_trigrams(blocks)
        counts = np.bincount(inverse_indices, from_byte_planes(blocks["counts"]))
        totals = np.maximum(
            np.bincount(trigrams.contexts, counts), router.totals(trigrams.pairs)
        )
        codes = ProbabilityCodes(
            *smoothing.pair_codes(trigrams.pairs, totals),
            smoothing.trigram_codes(counts, totals[trigrams.contexts]),
        )
        shard_id = blocks["shard"][0].as_py()
        file_name, stream = task_files.create(
            tries_dir, f"shard-{shard_id:07d}", ".arrow"
        )
        with stream:
            Trie.build(trigrams, codes).write(stream)
            file_size = stream.tell()
        return pa.table(
            [[shard_id], [file_name], [len(counts)], [file_size]], output_cols
        )

    output_cols = ["shard", "file", "trigrams", "bytes"]
    blocks_by_shard = chunks_df.mapInArrow(
        count_trigrams, f"{_BLOCK_SCHEMA}, counts {BYTE_PLANES_TYPE}"
    ).groupBy("shard")
    return blocks_by_shard.applyInArrow(
        write_trie, "shard long, file string, trigrams long, bytes long"
    )


def _extract_trigrams(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed (previous, current) token pair and the next token at each position.

    A chunk's last token is the end token, which wraps around to serve as its start token. An end
    token's successor is always another end token.
    """
    next_tokens = np.where(tokens == tokens[-1], tokens, np.roll(tokens, -1))
    return pack_ids(np.roll(tokens, 1), tokens), next_tokens


def _blocks(
    chunk: pa.RecordBatch,
    trigrams: Trigrams,
    router: _ShardRouter,
    **extra_columns: np.ndarray,
) -> pa.RecordBatch:
    """Pack the chunk's trigrams into one row per shard."""
    order, sorted_shards = router.route(trigrams)
    shard_ids, offsets = find_shard_bounds(sorted_shards)
    first, second = unpack_ids(trigrams.pairs[trigrams.contexts[order]])
    columns = {"first": first, "second": second, "third": trigrams.words[order]}
    columns |= {name: array[order] for name, array in extra_columns.items()}
    encoded_columns = {
        name: to_byte_planes(array, offsets) for name, array in columns.items()
    }
    chunk_ids = pa.repeat(chunk["chunk"][0], len(shard_ids))
    return pa.record_batch({"shard": shard_ids, "chunk": chunk_ids, **encoded_columns})


def _unpack_trigrams(blocks: pa.Table) -> tuple[Trigrams, np.ndarray]:
    first, second, third = (
        from_byte_planes(blocks[name]) for name in ("first", "second", "third")
    )
    return Trigrams.among(pack_ids(first, second), third)


def _gather_token_codes(
    tokens: np.ndarray, responses: pa.Table, smoothing: Smoothing, router: _ShardRouter
) -> ProbabilityCodes:
    """Map the returned codes back to token order. Relies on responses preserving request order."""
    trigrams, inverse_indices = Trigrams.among(*_extract_trigrams(tokens))
    order, _ = router.route(trigrams)
    codes = np.empty((len(order), len(ProbabilityCodes._fields)), np.uint8)
    codes[order] = values(responses.sort_by("shard")["codes"], np.uint8).reshape(
        codes.shape
    )
    # Recompute hot pair codes: a shard that received none of a pair's trigrams has no entry for it.
    totals = router.totals(trigrams.pairs)[trigrams.contexts]
    hot_indices = np.flatnonzero(totals)
    hot_pairs = trigrams.pairs[trigrams.contexts[hot_indices]]
    codes[hot_indices, 0], codes[hot_indices, 1] = smoothing.pair_codes(
        hot_pairs, totals[hot_indices]
    )
    return ProbabilityCodes(*codes.take(inverse_indices, axis=0).T)


def _score_documents(
    chunk: pa.Table, responses: pa.Table, smoothing: Smoothing, router: _ShardRouter
) -> pa.Table:
    tokens = from_byte_planes(chunk["tokens"])
    doc_lengths = values(chunk["sizes"], np.int64)
    codes = _gather_token_codes(tokens, responses, smoothing, router)
    counts = smoothing.counts(tokens)
    doc_offsets = sizes_to_offsets(doc_lengths)[:-1]
    probabilities = smoothing.interpolate(counts, codes, doc_offsets)
    return pa.table(
        {
            "doc_id": chunk["doc_ids"].combine_chunks().flatten(),
            "n_tokens": doc_lengths,
            "n_known": np.add.reduceat(counts > 0, doc_offsets, dtype=np.int64),
            "base_score": np.add.reduceat(
                np.log10(smoothing.unigram(counts)), doc_offsets
            ),
            "score": np.add.reduceat(np.log10(probabilities), doc_offsets),
        }
    )
