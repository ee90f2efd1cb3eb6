"""Score documents with a hierarchical Pitman-Yor language model (Teh, 2006).

In Chinese restaurant process terms, each context word has a restaurant whose customers are the tokens
that follow it. Each table adds a customer to a shared parent restaurant, whose base distribution is
uniform over the vocabulary plus one unknown word. Gibbs sweeps resample the table counts, and a token's
probability is its mean predictive probability over the samples retained after burn-in.

The model holds every bigram in the training text, so it stays partitioned and is never collected:

- a *shard* holds the bigrams of a subset of contexts, with frequent contexts salted across shards;
- a *registry* holds the totals for a hash range of words and tracks which shards use each word.

In each sweep, all shards resample their table counts in parallel using the previous sweep's totals (as
in Newman et al., 2009). The registries then aggregate the counts, resample the parent and send back the
new totals. Data is shuffled as serialized pages, and each block of documents is pre-aggregated to
distinct bigrams before the shuffle.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, length, lit, xxhash64

from leadlight.llm import pages
from leadlight.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    iter_groups,
    factorize_keys,
    parent_indices,
    concat_ranges,
    run_offsets,
    stable_argsort,
    sum_by,
)
from leadlight.llm.corpus import (
    ColumnBatch,
    iter_chunks,
    choose_group_count,
    map_groups,
    map_partitions,
    sample_texts,
    checkpoint_to_storage,
    texts,
    as_utf8_bytes,
)
from leadlight.llm.seating import draw_tables
from leadlight.llm.words import TokenizedWords, hashes_of
from leadlight.sources.scratch import drop_stored_tables

_BLOCK_BYTES = 8 << 20
_CONTEXT_SLOTS = 1 << 18
# Logarithms are summed as fixed-point integers so that document totals do not depend on summation order.
_COUNT_SCALE, _SCORE_SCALE = 1 << 32, 1 << 24

# Message kinds. Messages that hold sampler state also carry their sweep number.
(
    _PAIRS,
    _DOCUMENTS,
    _DISHES,
    _WORDS,
    _DIRECTORY,
    _READERS,
    _EXTRA_TABLES,
    _TABLES,
    _SEATING,
    _TOTALS,
    _SUMS,
) = range(11)
_MESSAGE_SCHEMA = (
    "to int, kind int, sender long, page binary, sweep int, census array<long>"
)


@dataclass(frozen=True)
class PitmanYorConfig:
    """Hyperparameters for the context and parent restaurants, and Gibbs sampler settings."""

    discount: float = 0.8
    strength: float = 30.0
    parent_discount: float = 0.6
    parent_strength: float = 100.0
    burn_in_sweeps: int = 2
    samples: int = 3
    seed: int = 0
    shard_bytes: int = 12 << 20

    def __post_init__(self) -> None:
        discounts_valid = 0 < self.discount < 1 and 0 < self.parent_discount < 1
        if (
            not discounts_valid
            or min(self.strength, self.parent_strength, self.samples) <= 0
            or self.burn_in_sweeps < 0
        ):
            raise ValueError(f"not a usable model: {self}")


class _Message(NamedTuple):
    to: int
    kind: int
    sender: int
    page: bytes
    sweep: int = 0
    census: list[int] | None = None


class _WordTotals(NamedTuple):
    """Per-word counts: occurrences, tables in its own restaurant, tables serving it, and parent tables."""

    count: np.ndarray
    own_tables: np.ndarray
    serving_tables: np.ndarray
    parent_tables: np.ndarray


class _GlobalCounts(NamedTuple):
    """Model-wide counts: training tokens, distinct words, tables across all contexts, and parent tables."""

    tokens: int
    words: int
    tables: int
    parent_tables: int

    def parent_weights(
        self, totals: _WordTotals, model: PitmanYorConfig
    ) -> tuple[np.ndarray, float]:
        """Return the parent's predictive probability for each word as numerators and a common denominator."""
        base_weight = (
            model.parent_strength + model.parent_discount * self.parent_tables
        ) / (self.words + 1)
        weights = (
            totals.serving_tables
            - model.parent_discount * totals.parent_tables
            + base_weight
        )
        return weights, model.parent_strength + self.tables


class _Sharding(NamedTuple):
    """The shard count and each context's salting factor, indexed by the low bits of the context hash."""

    shards: int
    spreads: np.ndarray

    @classmethod
    def balancing(cls, sample: list[bytes], shards: int) -> _Sharding:
        """Choose salting factors that limit a context to about 1/8 of a shard, using add-3 smoothed sample counts."""
        vocabulary, tokens, _ = _tokenize([*sample, b""])
        slot_counts = np.bincount(
            hashes_of(vocabulary).view(np.int64)[tokens] % _CONTEXT_SLOTS,
            minlength=_CONTEXT_SLOTS,
        )
        salt_factors = np.minimum(
            np.ceil(8 * shards * (slot_counts + 3) / len(tokens)), shards
        )
        return cls(shards, salt_factors.astype(np.min_scalar_type(shards)))

    def shard_of(self, context_hash: np.ndarray, word_hash: np.ndarray) -> np.ndarray:
        """Return the shard id for each (context hash, word hash) pair."""
        salt = (
            combine_hashes(context_hash, word_hash)
            % self.spreads[context_hash.view(np.int64) % _CONTEXT_SLOTS]
        )
        return ((context_hash >> np.uint64(24)) + salt) % np.uint64(self.shards)


def score_documents(
    docs: DataFrame, training: Column, model: PitmanYorConfig = PitmanYorConfig()
) -> DataFrame:
    """Train on the rows where ``training`` is true, then score the full text of every row.

    Text is split on ASCII whitespace, ASCII letters are lowercased, and an end token is appended. A null
    or empty text contains only the end token. Returns one row per input row: ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability under an add-one unigram model), ``score`` (log10 probability under this model) and
    ``perplexity``. Rows with a null ``training`` value are held out, and duplicate rows are each counted.
    With no training rows, every token is the unknown word and has probability 1. Scores are
    deterministic for the same input and partitioning.
    """
    input_df = texts(docs, coalesce(training, lit(False)).alias("training")).select(
        "doc_id", "training", as_utf8_bytes()
    )
    (total_bytes,) = input_df.agg(F.sum(length("text") + 8)).first()
    shards = choose_group_count(docs.sparkSession, total_bytes or 0, model.shard_bytes)
    sharding = _Sharding.balancing(sample_texts(input_df), shards)

    def scatter_pairs(scoring: bool) -> DataFrame:
        # Sort so that a retried task produces the same blocks.
        sorted_df = input_df.sortWithinPartitions(
            "doc_id", "training", xxhash64("text")
        )
        return map_partitions(
            sorted_df,
            lambda batches: _scatter_batches(batches, sharding, scoring),
            _MESSAGE_SCHEMA,
        )

    def run_stage(
        handler: Callable[..., Iterable[_Message]],
        message_dfs: Sequence[DataFrame],
        *args: object,
    ) -> DataFrame:
        messages_df = functools.reduce(DataFrame.union, message_dfs)
        return map_groups(
            messages_df,
            "to",
            shards,
            lambda me, letters: _messages_to_columns(handler(me, letters, *args)),
            _MESSAGE_SCHEMA,
        )

    def filter_kinds(messages_df: DataFrame, *kinds: int) -> DataFrame:
        return messages_df.filter(col("kind").isin(*kinds))

    counts_df = checkpoint_to_storage(
        run_stage(_count_pairs, [scatter_pairs(scoring=False)], shards)
    )
    layout_df = state_df = checkpoint_to_storage(
        run_stage(_register_words, [counts_df])
    )
    drop_stored_tables(counts_df)
    state_dfs = []
    global_counts = [_aggregate_global_counts(state_df)]
    for sweep in range(1, model.burn_in_sweeps + model.samples + 1):
        resampled_df = run_stage(
            _resample_table_counts,
            [filter_kinds(layout_df, _DISHES), filter_kinds(state_df, _TOTALS)],
            model,
            global_counts[-1],
            sweep,
        )
        state_df = checkpoint_to_storage(
            run_stage(
                _update_totals,
                [filter_kinds(layout_df, _DIRECTORY), resampled_df],
                model,
                global_counts[-1],
                sweep,
            )
        )
        state_dfs.append(state_df)
        global_counts.append(_aggregate_global_counts(state_df))
    drop_stored_tables(*state_dfs[: -model.samples])

    retained_counts = dict(list(enumerate(global_counts))[-model.samples :])
    sample_dfs = [
        filter_kinds(state_df, _SEATING, _TABLES)
        for state_df in state_dfs[-model.samples :]
    ]
    sampled_totals_df = run_stage(
        _send_sampled_totals,
        [filter_kinds(layout_df, _READERS), *sample_dfs],
        list(retained_counts),
    )
    partial_sums_df = run_stage(
        _score_pairs,
        [scatter_pairs(scoring=True), sampled_totals_df],
        model,
        retained_counts,
        shards,
    )
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, score double"
    scores_df = map_groups(
        partial_sums_df,
        "to",
        shards,
        lambda _, letters: _sum_document_scores(letters),
        schema,
    )
    train_tokens = global_counts[0].tokens
    vocab_size = global_counts[0].words
    return scores_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(train_tokens).cast("long").alias("train_tokens"),
        (
            col("log_counts")
            - col("n_tokens") * math.log10(train_tokens + vocab_size + 1)
        ).alias("base_score"),
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def _messages_to_columns(letters: Iterable[_Message]) -> ColumnBatch:
    letters = list(letters)
    return {
        name: [getattr(message, name) for message in letters]
        for name in _Message._fields
    }


def _unpack_messages(
    letters: pa.Table, kind: int, sweep: int | None = None
) -> tuple[list[int], list[list[pages.PageColumn]]]:
    """Return the senders and deserialized pages of the messages of one kind, sorted by sender."""
    mask = (letters["kind"].to_numpy() == kind) & (
        sweep is None or letters["sweep"].to_numpy() == sweep
    )
    selected = letters.filter(mask).sort_by("sender")
    return selected["sender"].to_pylist(), list(pages.unpack_pages(selected["page"]))


def _forward_messages(letters: pa.Table, kind: int) -> list[_Message]:
    return [
        _Message(**message)
        for message in letters.filter(letters["kind"].to_numpy() == kind).to_pylist()
    ]


def _aggregate_global_counts(state_df: DataFrame) -> _GlobalCounts:
    sums = state_df.agg(
        *[F.sum(get("census", i)) for i in range(len(_GlobalCounts._fields))]
    ).first()
    return _GlobalCounts(*[total or 0 for total in sums])


def _scatter_batches(
    batches: Iterator[pa.RecordBatch], sharding: _Sharding, scoring: bool
) -> Iterator[ColumnBatch]:
    for chunk_index, chunk in enumerate(iter_chunks(batches, _BLOCK_BYTES)):
        yield _messages_to_columns(
            _scatter_block(
                chunk,
                chunk_index << 32 | TaskContext.get().partitionId(),
                sharding,
                scoring,
            )
        )


def _scatter_block(
    chunk: pa.RecordBatch, block_id: int, sharding: _Sharding, scoring: bool
) -> Iterator[_Message]:
    """Send each distinct bigram in a block to its shard with its training count and, if scoring, its documents."""
    vocabulary, tokens, lengths = _tokenize(chunk["text"].to_pylist())
    training = chunk["training"].to_numpy(zero_copy_only=False)
    # Each document's end token also serves as the context for the next document's first token.
    pairs = np.roll(tokens, 1) * len(vocabulary) + tokens
    order = stable_argsort(pairs)
    pairs = pairs[order]
    doc_indices = parent_indices(lengths).astype(np.int32)[order]
    offsets = run_offsets(pairs)
    context, word = np.divmod(pairs[offsets[:-1]], len(vocabulary))
    pair_counts = np.diff(offsets)
    train_counts = np.diff(lengths_to_offsets(training[doc_indices])[offsets])

    hashes = hashes_of(vocabulary)
    for shard, indices in iter_groups(sharding.shard_of(hashes[context], hashes[word])):
        word_ids = np.concatenate([context[indices], word[indices]])
        first_indices, local_ids = factorize_keys(word_ids)
        columns = [
            vocabulary.take(word_ids[first_indices]),
            np.diff(local_ids[: len(indices)], prepend=0),
            local_ids[len(indices) :],
            train_counts[indices],
        ]
        if scoring:
            columns += [
                pair_counts[indices],
                doc_indices[concat_ranges(offsets[indices], pair_counts[indices])],
            ]
        yield _Message(shard, _PAIRS, block_id, pages.pack(*columns))
    if scoring:
        doc_ids = chunk["doc_id"].fill_null(0).to_numpy()
        has_id = chunk["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        documents_page = pages.pack(doc_ids.view(np.uint64), has_id, training, lengths)
        yield _Message(block_id % sharding.shards, _DOCUMENTS, block_id, documents_page)


def _tokenize(documents: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, token ids and per-document token counts. The end token is the empty string."""
    words = TokenizedWords([text.lower() for text in documents])
    vocabulary, ids = words.encode()
    tokens = np.insert(ids, words.bounds[1:], len(vocabulary))
    vocabulary = pa.concat_arrays([vocabulary, pa.array([b""], vocabulary.type)])
    # A sorted vocabulary compresses better.
    order = pc.sort_indices(vocabulary).to_numpy()
    return vocabulary.take(order), stable_argsort(order)[tokens], words.counts + 1


class _Shard:
    """The deduplicated bigrams received by one shard. Word ids are assigned in hash order."""

    def __init__(self, pair_pages: Sequence[Sequence[pages.PageColumn]]):
        hashes = [hashes_of(page[0]) for page in pair_pages]
        first_indices, word_ids = factorize_keys(np.concatenate(hashes))
        self.hashes = np.concatenate(hashes)[first_indices]
        vocab_size = len(first_indices)
        word_ids_by_page = np.split(
            word_ids, np.cumsum([len(page_hashes) for page_hashes in hashes])
        )
        keys = [
            ids[np.cumsum(page[1])] * vocab_size + ids[page[2]]
            for ids, page in zip(word_ids_by_page, pair_pages)
        ]
        first_indices, pair_ids = factorize_keys(np.concatenate(keys))
        self.context, self.word = np.divmod(
            np.concatenate(keys)[first_indices], vocab_size
        )
        self.count = sum_by(
            pair_ids,
            np.concatenate([page[3] for page in pair_pages]),
            len(first_indices),
        )
        self.pairs_by_page = np.split(
            pair_ids, np.cumsum([len(page_keys) for page_keys in keys])
        )
        # Only bigrams with a training count above 1 have more than one possible table count.
        self.repeated = np.flatnonzero(self.count > 1)


def _count_pairs(me: int, letters: pa.Table, registries: int) -> Iterator[_Message]:
    """Store a shard's repeated bigrams and emit its initial word totals, assuming one table per training bigram."""
    shard = _Shard(_unpack_messages(letters, _PAIRS)[1])
    vocab_size = len(shard.hashes)
    in_training = shard.count > 0
    repeated = shard.repeated
    # Sweeps only involve the words of repeated bigrams, so those words get their own dense ids.
    is_resampled = np.zeros(vocab_size, bool)
    is_resampled[shard.context[repeated]] = is_resampled[shard.word[repeated]] = True
    dense_ids = np.cumsum(is_resampled) - 1
    repeated_pairs = (
        dense_ids[shard.context[repeated]],
        dense_ids[shard.word[repeated]],
        shard.count[repeated],
    )
    yield _Message(me, _DISHES, me, pages.pack(*repeated_pairs))
    aggregations = [
        (shard.word, shard.count),
        (shard.context, in_training),
        (shard.word, in_training),
    ]
    columns = [
        shard.hashes,
        is_resampled,
        *[sum_by(word_ids, values, vocab_size) for word_ids, values in aggregations],
    ]
    # Registries are range-partitioned by hash, so their responses, sorted by sender, match the shard's word id order.
    for registry, indices in iter_groups(
        (shard.hashes >> np.uint64(32)) * np.uint64(registries) >> np.uint64(32)
    ):
        yield _Message(
            registry, _WORDS, me, pages.pack(*[column[indices] for column in columns])
        )


def _register_words(me: int, letters: pa.Table) -> Iterator[_Message]:
    """Aggregate a registry's initial word totals and record which shards use each word."""
    yield from _forward_messages(letters, _DISHES)
    shard_ids, word_pages = _unpack_messages(letters, _WORDS)
    if word_pages:
        hashes, is_resampled, *partial_totals = pages.concat_pages(word_pages)
        first_indices, word_ids = factorize_keys(hashes.view(np.uint64))
        count, own_tables, serving_tables = (
            sum_by(word_ids, values, len(first_indices)) for values in partial_totals
        )
        sizes, resampled_sizes = np.array(
            [(len(page[1]), page[1].sum()) for page in word_pages]
        ).T
        yield _Message(
            me, _READERS, me, pages.pack(np.array(shard_ids), sizes, word_ids)
        )
        routes = np.array(shard_ids), resampled_sizes, word_ids[is_resampled == 1]
        yield _Message(
            me, _DIRECTORY, me, pages.pack(count, own_tables, serving_tables, *routes)
        )
        yield from _send_word_totals(
            me,
            _WordTotals(count, own_tables, serving_tables, np.minimum(count, 1)),
            *routes,
            sweep=0,
        )


def _send_word_totals(
    me: int,
    totals: _WordTotals,
    shards: np.ndarray,
    sizes: np.ndarray,
    word_ids: np.ndarray,
    sweep: int,
) -> Iterator[_Message]:
    """Send each shard its word totals. Only the first message carries this registry's share of the global counts."""
    count_columns = (
        totals.count,
        totals.count > 0,
        totals.serving_tables,
        totals.parent_tables,
    )
    partial_counts = [int(column.sum()) for column in count_columns]
    # Own and serving table counts are close to the word count, so they compress far better as deltas.
    delta_encoded = np.stack(
        [totals.count, *(totals.count - totals[1:3]), totals.parent_tables]
    )
    for shard, shard_word_ids in zip(
        shards.tolist(), np.split(word_ids, np.cumsum(sizes))
    ):
        yield _Message(
            shard,
            _TOTALS,
            me,
            pages.pack(*delta_encoded.take(shard_word_ids, axis=1)),
            sweep,
            partial_counts,
        )
        partial_counts = None


def _receive_word_totals(
    letters: pa.Table, sweep: int
) -> tuple[_WordTotals, list[int], np.ndarray]:
    """Return a shard's word totals after a sweep, the sending registries, and each registry's end offset."""
    registry_ids, totals_pages = _unpack_messages(letters, _TOTALS, sweep)
    count, own_delta, serving_delta, parent_tables = pages.concat_pages(totals_pages)
    end_offsets = np.cumsum([len(page[0]) for page in totals_pages])
    return (
        _WordTotals(count, count - own_delta, count - serving_delta, parent_tables),
        registry_ids,
        end_offsets,
    )


def _resample_table_counts(
    me: int,
    letters: pa.Table,
    model: PitmanYorConfig,
    census: _GlobalCounts,
    sweep: int,
) -> Iterator[_Message]:
    """Sample new table counts for a shard's repeated bigrams.

    The counts are conditionally independent given an auxiliary gamma variable per restaurant and a
    sample of the parent's word distribution.
    """
    rng = np.random.default_rng([model.seed, sweep, me, _TABLES])
    ((context, word, customers),) = _unpack_messages(letters, _DISHES)[1]
    totals, registry_ids, end_offsets = _receive_word_totals(letters, sweep - 1)
    new_table_rate = model.discount * rng.gamma(
        model.strength / model.discount + totals.own_tables
    )
    weights, total_weight = census.parent_weights(totals, model)
    tables = draw_tables(
        customers,
        new_table_rate[context] * rng.gamma(weights)[word] / total_weight,
        model.discount,
        rng,
    )
    yield _Message(me, _TABLES, me, pages.pack(tables), sweep)
    extra_own, extra_serving = (
        np.split(sum_by(word_ids, tables - 1, end_offsets[-1]), end_offsets)
        for word_ids in (context, word)
    )
    for registry, *extra_tables in zip(registry_ids, extra_own, extra_serving):
        yield _Message(registry, _EXTRA_TABLES, me, pages.pack(*extra_tables), sweep)


def _update_totals(
    me: int,
    letters: pa.Table,
    model: PitmanYorConfig,
    census: _GlobalCounts,
    sweep: int,
) -> Iterator[_Message]:
    """Aggregate the new table counts for a registry's words and resample their parent table counts."""
    yield from _forward_messages(letters, _TABLES)
    for (
        count,
        own_tables,
        serving_tables,
        shard_ids,
        sizes,
        word_ids,
    ) in _unpack_messages(letters, _DIRECTORY)[1]:
        extra_own, extra_serving = pages.concat_pages(
            _unpack_messages(letters, _EXTRA_TABLES)[1]
        )
        own_tables = own_tables + sum_by(word_ids, extra_own, len(count))
        serving_tables = serving_tables + sum_by(word_ids, extra_serving, len(count))
        discount = model.parent_discount
        shared_rng = np.random.default_rng([model.seed, sweep])
        rate = (
            discount
            * shared_rng.gamma(model.parent_strength / discount + census.parent_tables)
            / (census.words + 1)
        )
        rng = np.random.default_rng([model.seed, sweep, me, _TOTALS])
        parent_tables = draw_tables(
            serving_tables, np.full(len(count), rate), discount, rng
        )
        totals = _WordTotals(count, own_tables, serving_tables, parent_tables)
        yield _Message(me, _SEATING, me, pages.pack(*totals), sweep)
        yield from _send_word_totals(me, totals, shard_ids, sizes, word_ids, sweep)


def _send_sampled_totals(
    me: int, letters: pa.Table, sweeps: list[int]
) -> Iterator[_Message]:
    """Send each shard the totals of all its words for every retained sample."""
    yield from _forward_messages(letters, _TABLES)
    for routes, sweep in itertools.product(
        _unpack_messages(letters, _READERS)[1], sweeps
    ):
        (totals,) = _unpack_messages(letters, _SEATING, sweep)[1]
        yield from _send_word_totals(me, _WordTotals(*totals), *routes, sweep)


def _score_pairs(
    me: int,
    letters: pa.Table,
    model: PitmanYorConfig,
    censuses: dict[int, _GlobalCounts],
    shards: int,
) -> Iterator[_Message]:
    """Average each bigram's probability over the retained samples and emit per-document partial sums by block."""
    yield from _forward_messages(letters, _DOCUMENTS)
    block_ids, pair_pages = _unpack_messages(letters, _PAIRS)
    if not pair_pages:
        return
    shard, probability = _Shard(pair_pages), 0.0
    for sweep, global_counts in censuses.items():
        totals = _receive_word_totals(letters, sweep)[0]
        tables = np.minimum(shard.count, 1)
        ((tables[shard.repeated],),) = _unpack_messages(letters, _TABLES, sweep)[1]
        weights, total_weight = global_counts.parent_weights(totals, model)
        new_table_weight = (model.strength + model.discount * totals.own_tables)[
            shard.context
        ]
        weight = (
            shard.count
            - model.discount * tables
            + new_table_weight * weights[shard.word] / total_weight
        )
        probability += (
            weight / (model.strength + totals.count[shard.context]) / len(censuses)
        )

    count = totals.count[shard.word]
    scaled_logs = [
        np.log10(count + 1) * _COUNT_SCALE,
        np.maximum(-np.log10(probability), 0) * _SCORE_SCALE,
    ]
    metrics = [count == 0, *[np.rint(log).astype(np.int64) for log in scaled_logs]]
    for block_id, (*_, pair_counts, doc_indices), pair_ids in zip(
        block_ids, pair_pages, shard.pairs_by_page
    ):
        unique_docs, doc_indices = np.unique(doc_indices, return_inverse=True)
        sums = [
            sum_by(
                doc_indices, np.repeat(metric[pair_ids], pair_counts), len(unique_docs)
            )
            for metric in metrics
        ]
        yield _Message(
            block_id % shards,
            _SUMS,
            block_id,
            pages.pack(np.diff(unique_docs, prepend=0), *sums),
        )


def _sum_document_scores(letters: pa.Table) -> ColumnBatch:
    """Combine the partial sums from all shards into one row per document for a group of blocks."""
    blocks = []
    for _, indices in iter_groups(letters["sender"].to_numpy()):
        block_messages = letters.take(indices)
        (documents,) = _unpack_messages(block_messages, _DOCUMENTS)[1]
        sums = np.zeros((3, len(documents[0])), np.int64)
        for index_deltas, *partial_sums in _unpack_messages(block_messages, _SUMS)[1]:
            sums[:, np.cumsum(index_deltas)] += partial_sums
        blocks.append([*documents, *sums])
    doc_ids, has_id, training, lengths, unknown_counts, log_counts, neg_log_prob = (
        pages.concat_pages(blocks)
    )
    return {
        "doc_id": pa.array(doc_ids, mask=has_id == 0),
        "held_out": training == 0,
        "n_tokens": lengths,
        "n_known": lengths - unknown_counts,
        "log_counts": log_counts / _COUNT_SCALE,
        "score": -neg_log_prob / _SCORE_SCALE,
    }
