"""A Katz backoff language model, trained on a full corpus and stored in sharded tables.

The probability of a stored n-gram is its Good-Turing discounted count divided by the count of its context. Any other
n-gram gets the probability of its suffix times the context's backoff weight: the mass freed by discounting divided by
the mass that the suffix assigns to the words not stored for that context. The probabilities for any context therefore
sum to one (Katz, "Estimation of probabilities from sparse data", 1987).

Tokens are the words of a text with A to Z lower-cased, followed by an end-of-text token, which also serves as the
context of the first word. All out-of-vocabulary words map to one token, which gets the mass freed by discounting the
unigrams. Words are identified by 64-bit hashes.

N-grams are co-located with their context, so each backoff weight is aggregated locally and a single lookup returns
either a token's probability or its backoff weight. Only tokens that back off are looked up in the next table. Hot
contexts, those frequent enough to skew a shard, are salted into buckets. There are few, so every task gets a copy.

The key of an n-gram is its context, nearest word first, followed by its last word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.arrays import (
    split_batches_by_bytes,
    dense_ranks,
    expand_lengths,
    hash_rows,
    lengths_to_offsets,
    find_run_boundaries,
    hash_words,
)
from kerbline.llm.shards import (
    PAYLOAD_SCHEMA,
    Columns,
    LookupRequest,
    Shards,
    CountAggregator,
    find_key_indices,
    look_up,
    map_shards,
    pack,
    build_shard_row,
    unpack,
)
from kerbline.llm.tables import stage, select_texts
from kerbline.plans.staging import release

# Counts above this are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5
_N_COUNT_CLASSES = MAX_DISCOUNTED_COUNT + 3
_END_HASH = 0
# A shard has room for this many salt buckets of hot contexts, which keeps shards roughly balanced.
_PIECES_PER_SHARD = 16


@dataclass(frozen=True)
class Contexts:
    """Contexts of the same length: their ``words``, nearest first, and their total counts.

    Each also has a pseudocount, ``spare`` (see ``_backoff_pseudocount``), and a log10 backoff weight as float32 bits.
    """

    words: Columns
    totals: np.ndarray
    spare: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, columns: Columns) -> Contexts:
        return cls(columns[:-3], *columns[-3:])

    @classmethod
    def unweighted(cls, words: Columns, totals: np.ndarray) -> Contexts:
        return cls(words, totals, *np.zeros((2, len(totals)), np.int32))

    def columns(self) -> Columns:
        return [*self.words, self.totals, self.spare, self.weights]

    def locate(self, words: Columns) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of ``words`` that match a context, and the indices of the matching contexts."""
        indices = (
            pc.index_in(hash_rows(*words), pa.array(hash_rows(*self.words)))
            .fill_null(-1)
            .to_numpy()
        )
        rows = np.flatnonzero(indices >= 0)
        return rows, indices[rows].astype(np.int64)

    def weighted(
        self, discounted_totals: np.ndarray, suffix_mass: np.ndarray
    ) -> Contexts:
        """Return a copy with backoff weights, given the discounted counts and suffix mass of the stored next words."""
        pseudocounts = _backoff_pseudocount(discounted_totals, self.totals).astype(
            np.int32
        )
        weights = np.log10(
            (1 - discounted_totals / (self.totals + pseudocounts)) / (1 - suffix_mass)
        ).astype(np.float32)
        return replace(self, spare=pseudocounts, weights=weights.view(np.int32))


@dataclass(frozen=True)
class KatzModel:
    """A fitted model. ``vocabulary`` maps each word hash to an ID, assigned from 1 in descending order of count.

    A word's count can therefore be derived from ``word_classes``: the distinct counts and how many words have each.
    For k >= 2, ``tables[k - 2]`` holds the k-gram contexts, the number of next words for each, and those words with
    their counts. ``crowds[k - 2]`` holds the hot contexts, seen more than ``piece`` times, and overrides their
    per-bucket statistics. ``discounts[k - 1][c]`` is the fraction of a count c that a k-gram retains.
    """

    vocabulary: Shards
    tables: list[Shards]
    word_classes: Columns
    crowds: list[Contexts]
    piece: int
    discounts: list[list[float]]
    n_tokens: int
    n_words: int
    unknown_count: float
    unigram_total: float

    def ngrams(self, order: int) -> DataFrame:
        """Return one row per n-gram with its word IDs, raw and discounted counts, pseudocount and backoff weight."""
        discounts = self.discounts[order - 1]
        word_classes = self.word_classes
        hot_contexts = self.crowds

        def to_list_array(words: Columns) -> pa.Array:
            offsets = np.arange(len(words[0]) + 1, dtype=np.int32) * order
            return pa.ListArray.from_arrays(
                offsets, np.column_stack(words).ravel().astype(np.int64)
            )

        def decode_counts(_: int, table: Columns) -> pa.Table:
            if order == 1:
                keys = table[1:]
                counts = _word_counts(word_classes, table[1])
            else:
                keys, counts = _get_ngram_keys(table), table[-1]
            words = to_list_array([*reversed(keys[:-1]), keys[-1]])
            return pa.table(
                {
                    "words": words,
                    "count": counts,
                    "kept": _apply_discounts(counts, discounts),
                }
            )

        def decode_weights(_: int, table: Columns) -> pa.Table:
            contexts = _build_contexts(table, hot_contexts[order - 1])
            stats = {
                "spare": contexts.spare.astype(np.int64),
                "log10_backoff": contexts.weights.view(np.float32),
            }
            return pa.table({"words": to_list_array(contexts.words[::-1]), **stats})

        current_table, *higher_order_tables = [self.vocabulary, *self.tables][
            order - 1 :
        ]
        counts_df = map_shards(
            current_table.rows,
            decode_counts,
            "words array<long>, count long, kept double",
        )
        if not higher_order_tables:
            return counts_df.selectExpr("*", "0L AS spare", "0F AS log10_backoff")
        weights_df = map_shards(
            higher_order_tables[0].rows,
            decode_weights,
            "words array<long>, spare long, log10_backoff float",
        )
        return counts_df.join(weights_df.distinct(), "words", "left").fillna(0)

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        tables = [self.vocabulary, *self.tables]
        for order, table in enumerate(tables, 1):
            table.rows.select("shard", "payload").write.parquet(
                f"{path}/tables/order={order}"
            )
        metadata = {
            name: value
            for name, value in vars(self).items()
            if name not in ("vocabulary", "tables", "crowds")
        }
        packed = [
            pack(metadata.pop("word_classes")),
            *[pack(contexts.columns()) for contexts in self.crowds],
        ]
        row = pa.Table.from_pylist(
            [metadata | {"n_shards": [table.n for table in tables], "packed": packed}]
        )
        self.vocabulary.rows.sparkSession.createDataFrame(row).write.parquet(
            f"{path}/facts"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KatzModel:
        metadata = spark.read.parquet(f"{path}/facts").first().asDict()
        if "packed" not in metadata:
            raise ValueError(
                f"the model in {path} is not stored by context; fit it again"
            )
        vocabulary, *tables = (
            Shards(
                spark.read.schema(PAYLOAD_SCHEMA).parquet(
                    f"{path}/tables/order={order}"
                ),
                n,
            )
            for order, n in enumerate(metadata.pop("n_shards"), 1)
        )
        word_classes, *hot_contexts = (
            unpack(pa.array([bytes(payload)])) for payload in metadata.pop("packed")
        )
        return cls(
            vocabulary,
            tables,
            word_classes,
            [Contexts.of(columns) for columns in hot_contexts],
            **metadata,
        )


def good_turing_discounts(counts_of_counts: list[int], min_count: int) -> list[float]:
    """Return the discount ratio for each count from 0 to ``MAX_DISCOUNTED_COUNT + 1``; the last covers larger counts.

    If the counts of counts are too irregular to give a ratio between 0 and 1, an absolute discount of 0.5 is used.
    """
    discounts = [0.0]
    for count in range(1, MAX_DISCOUNTED_COUNT + 1):
        try:
            correction = (
                (MAX_DISCOUNTED_COUNT + 1)
                * counts_of_counts[MAX_DISCOUNTED_COUNT + 1]
                / counts_of_counts[1]
            )
            ratio = (
                (count + 1)
                * counts_of_counts[count + 1]
                / (count * counts_of_counts[count])
                - correction
            ) / (1 - correction)
        except ZeroDivisionError:
            ratio = 0.0
        discounts.append(
            0.0 if count < min_count else ratio if 0 < ratio < 1 else 1 - 0.5 / count
        )
    return [*discounts, 1.0]


def _apply_discounts(counts: np.ndarray, discounts: list[float]) -> np.ndarray:
    return counts * np.take(discounts, counts, mode="clip")


def _backoff_pseudocount(
    discounted_total: np.ndarray | float, total: np.ndarray | int
) -> np.ndarray | bool:
    """Return a pseudocount of 1 where discounting freed no mass, so unseen words do not get zero probability."""
    return discounted_total >= total


def _tokenize_blocks(docs: DataFrame) -> tuple[DataFrame, Shards]:
    """Return tokenized blocks, staged and as shards: document IDs, lengths, tokens and the hashes the tokens index."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            words, offsets = hash_words(batch["text"])
            tokens, hashes, _ = dense_ranks(np.insert(words, offsets[1:], _END_HASH))
            payload = pack(
                [batch["doc_id"].to_numpy(), np.diff(offsets) + 1, tokens, hashes]
            )
            yield pa.record_batch(
                {
                    "payload": [payload],
                    "n_tokens": [len(tokens)],
                    "n_words": [len(hashes)],
                }
            )

    blocks_df = select_texts(docs).mapInArrow(
        tokenize, "payload binary, n_tokens long, n_words long"
    )
    row_index = F.monotonically_increasing_id() % (1 << 33)
    staged_df = stage(
        blocks_df.withColumns({"task": F.spark_partition_id(), "place": row_index})
    )
    n_partitions, max_partition_rows = staged_df.selectExpr(
        "coalesce(max(task), 0) + 1", "coalesce(max(place), 0) + 1"
    ).first()
    return staged_df, Shards(
        staged_df.withColumn("shard", F.col("place") * n_partitions + F.col("task")),
        n_partitions * max_partition_rows,
    )


def _map_to_word_ids(blocks: Shards, vocabulary: Shards) -> Shards:
    """Return ``blocks`` as document IDs, lengths and word IDs, using 0 for out-of-vocabulary words."""

    def get_word_ids(hashes: Columns, table: Columns) -> Columns:
        return [
            (
                np.append(table[1], 0)[find_key_indices(hashes, table[:1])]
                if table
                else np.zeros_like(hashes[0])
            )
        ]

    def encode_block(block_id: int, columns: Columns, response: Columns) -> pa.Table:
        (doc_ids, lengths, tokens, _), (word_ids,) = columns, response
        word_ids = word_ids.astype(np.int32) if word_ids.max() < 1 << 31 else word_ids
        return build_shard_row(block_id, [doc_ids, lengths, word_ids[tokens]])

    request = LookupRequest(vocabulary, lambda columns: columns[3:], get_word_ids, 1)
    return Shards(look_up(blocks, request, encode_block, PAYLOAD_SCHEMA), blocks.n)


def _build_vocabulary(blocks: Shards, n_shards: int) -> tuple[Shards, Columns]:
    """Return the vocabulary and its count classes. N tokens have fewer than sqrt(2N) distinct counts."""
    aggregator = CountAggregator(n_shards)
    count_desc = [("count", "descending")]

    def rank_words(partial_counts: pa.Table) -> pa.Table:
        (hashes,), counts = aggregator.receive(partial_counts)
        classes = dict(zip(("count", "size"), np.unique(counts, return_counts=True)))
        return build_shard_row(
            partial_counts["shard"][0].as_py(),
            [hashes[np.lexsort([hashes, -counts])]],
            **classes,
        )

    def assign_word_ids(shard_rows: pa.Table, shard_classes: pa.Table) -> pa.Table:
        shard_counts, shard_sizes, shard_offsets = (
            shard_classes.sort_by(count_desc)[name].to_numpy()
            for name in ("count", "size", "before")
        )
        first_ids = (
            lengths_to_offsets(sizes)[np.searchsorted(-counts, -shard_counts)]
            + shard_offsets
            + 1
        )
        word_class, index_in_class = expand_lengths(shard_sizes)
        return build_shard_row(
            shard_rows["shard"][0].as_py(),
            [*unpack(shard_rows["payload"]), first_ids[word_class] + index_in_class],
        )

    partial_counts_df = map_shards(
        blocks.rows,
        lambda _, block: aggregator.send(block[3:], np.bincount(block[2])),
        PAYLOAD_SCHEMA,
    )
    ranked_df = stage(
        aggregator.group(partial_counts_df).applyInArrow(
            rank_words, f"{PAYLOAD_SCHEMA}, count array<long>, size array<long>"
        )
    )
    shard_offset = F.expr("sum(size) OVER (PARTITION BY count ORDER BY shard) - size")
    classes_df = stage(
        ranked_df.selectExpr("shard", "inline(arrays_zip(count, size))").withColumn(
            "before", shard_offset
        )
    )
    global_classes = (
        classes_df.groupBy("count").sum("size").toArrow().sort_by(count_desc)
    )
    counts, sizes = (column.to_numpy() for column in global_classes.columns)
    words_by_shard = ranked_df.select("shard", "payload").groupBy("shard")
    vocabulary_df = stage(
        words_by_shard.cogroup(classes_df.groupBy("shard")).applyInArrow(
            assign_word_ids, PAYLOAD_SCHEMA
        )
    )
    release(ranked_df, classes_df)
    return Shards(vocabulary_df, n_shards), [counts, sizes]


def _word_counts(word_classes: Columns, word_ids: np.ndarray) -> np.ndarray:
    """Return the training count of each word, using a lookup array for frequent words and binary search otherwise."""
    counts = np.append(0, word_classes[0])
    boundaries = lengths_to_offsets(word_classes[1])
    frequent_counts = np.repeat(
        counts, np.diff(np.minimum(boundaries, len(word_ids)), prepend=-1)
    )
    word_counts = frequent_counts.take(word_ids, mode="clip")
    rare_rows = np.flatnonzero(word_ids >= len(frequent_counts))
    word_counts[rare_rows] = counts[np.searchsorted(boundaries, word_ids[rare_rows])]
    return word_counts


def _extract_ngrams(order: int, block: Columns) -> Columns:
    """Return the key of the n-gram ending at each token. Positions before a text's start marker are padded with 0."""
    _, lengths, tokens = block
    words = [tokens]
    for lag in range(1, order):
        words.append(np.roll(words[-1], 1))
        if lag > 1:
            words[-1][lengths_to_offsets(lengths)[:-1]] = 0
    return [*words[1:], tokens]


def _suffixes(keys: Columns) -> Columns:
    return [*keys[:-2], keys[-1]]


def _has_context(keys: Columns) -> np.ndarray:
    """Return a mask of keys whose context words are all known. Other contexts are not stored and back off for free."""
    return np.all([words > 0 for words in keys[:-1]], axis=0)


def _filter_known_contexts(keys: Columns) -> Columns:
    has_context = _has_context(keys)
    return [words[has_context] for words in keys]


def _home(crowds: list[Contexts], piece: int, keys: Columns) -> np.ndarray:
    """Return each n-gram's partition hash, based on the shortest suffix of its context that is not hot.

    This co-locates most n-grams with their suffix. Hot contexts (``crowds``) are salted by the next word of the key.
    """
    partition_hashes, rows = hash_rows(keys[0]), np.flatnonzero(
        keys[0] <= len(crowds[0].totals)
    )
    for length, hot_contexts in enumerate(crowds, 1):
        if length == 1:
            indices = keys[0][rows] - 1
        else:
            matched_rows, indices = hot_contexts.locate(
                [words[rows] for words in keys[:length]]
            )
            rows = rows[matched_rows]
        partition_hashes[rows] = hash_rows(
            indices * len(crowds) + length,
            keys[length][rows] % (hot_contexts.totals // piece + 1)[indices],
        )
    return partition_hashes


def _get_ngram_keys(table: Columns) -> Columns:
    """Return the keys of the n-grams in a shard."""
    *contexts, n_next_words, next_words, _ = table
    return [
        *[words.repeat(n_next_words) for words in Contexts.of(contexts).words],
        next_words,
    ]


def _build_contexts(table: Columns, hot_contexts: Contexts) -> Contexts:
    """Return the contexts in a shard, replacing the partial statistics of hot contexts with their global values."""
    contexts = Contexts.of(table[:-3])
    rows, indices = hot_contexts.locate(contexts.words)
    for local_stats, global_stats in zip(
        contexts.columns()[-3:], hot_contexts.columns()[-3:]
    ):
        local_stats[rows] = global_stats[indices]
    return contexts


def _build_ngram_lookup(
    model: KatzModel, order: int, get_keys: Callable[[Columns], Columns]
) -> LookupRequest:
    """Build a lookup for each n-gram's count and denominator, or its context's backoff weight if it is not stored."""
    hot_contexts = model.crowds[order - 2]

    def look_up_in_shard(keys: Columns, table: Columns) -> Columns:
        table = table or list(np.zeros((order + 5, 0), np.int32))
        contexts, (n_next_words, _, counts), indices = (
            _build_contexts(table, hot_contexts),
            table[-3:],
            find_key_indices(keys, _get_ngram_keys(table)),
        )
        totals = (contexts.totals + contexts.spare).repeat(n_next_words)
        weights = np.zeros(len(indices), np.int32)
        unmatched_rows = np.flatnonzero(indices < 0)
        context_keys = [words[unmatched_rows] for words in keys[:-1]]
        # A hot context is missing from a shard if no word in that salt bucket ever followed it.
        for known_contexts in (contexts, hot_contexts):
            context_indices = find_key_indices(context_keys, known_contexts.words)
            weights[unmatched_rows[context_indices >= 0]] = known_contexts.weights[
                context_indices[context_indices >= 0]
            ]
        return [np.append(counts, 0)[indices], np.append(totals, 0)[indices], weights]

    partitioner = partial(_home, model.crowds[: order - 1], model.piece)
    return LookupRequest(
        model.tables[order - 2], get_keys, look_up_in_shard, 3, partitioner
    )


def _count_ngrams(
    blocks: Shards, crowds: list[Contexts], piece: int, min_count: int, n_shards: int
) -> Shards:
    """Build the n-gram count table of order ``len(crowds) + 1``, without backoff weights.

    Each shard also reports its counts of counts, with all large counts in the last bin, and its hot n-grams.
    """
    order = len(crowds) + 1
    aggregator = CountAggregator(n_shards, partial(_home, crowds, piece))

    def build_shard(partial_counts: pa.Table) -> pa.Table:
        keys, counts = aggregator.receive(partial_counts)
        counts_of_counts = np.bincount(
            np.minimum(counts, _N_COUNT_CLASSES - 1), minlength=_N_COUNT_CLASSES
        )
        hot_rows = np.flatnonzero(counts > piece)
        hot_ngrams = np.column_stack(
            [column[hot_rows] for column in [keys[-1], *keys[:-1], counts]]
        ).ravel()
        boundaries = find_run_boundaries(*keys[:-1])
        meets_min_count = counts >= min_count
        totals, n_next_words = (
            np.diff(lengths_to_offsets(values)[boundaries])
            for values in (counts, meets_min_count)
        )
        nonempty = np.flatnonzero(n_next_words)
        contexts = Contexts.unweighted(
            [words[boundaries[nonempty]] for words in keys[:-1]], totals[nonempty]
        )
        table = [
            *contexts.columns(),
            n_next_words[nonempty],
            keys[-1][meets_min_count],
            counts[meets_min_count],
        ]
        return build_shard_row(
            partial_counts["shard"][0].as_py(),
            table,
            classes=counts_of_counts,
            crowded=hot_ngrams,
        )

    partial_counts_df = map_shards(
        blocks.rows,
        lambda _, block: aggregator.send(
            _filter_known_contexts(_extract_ngrams(order, block))
        ),
        PAYLOAD_SCHEMA,
    )
    schema = f"{PAYLOAD_SCHEMA}, classes array<long>, crowded array<long>"
    return Shards(
        stage(aggregator.group(partial_counts_df).applyInArrow(build_shard, schema)),
        n_shards,
    )


def _extend_model(
    model: KatzModel,
    ngram_counts: Shards,
    hot_contexts: Contexts,
    discounts: list[float],
) -> KatzModel:
    """Compute backoff weights for ``ngram_counts`` and return ``model`` extended with that next-order table."""
    order = len(model.tables) + 2
    suffix_discounts = model.discounts[-1]
    word_classes = model.word_classes
    unigram_total = model.unigram_total

    def compute_weights(
        shard_id: int, table: Columns, suffix_stats: Columns | None = None
    ) -> pa.Table:
        contexts, (n_next_words, next_words, counts) = (
            Contexts.of(table[:-3]),
            table[-3:],
        )
        suffix_counts, suffix_totals, *_ = suffix_stats or (
            _word_counts(word_classes, next_words),
            unigram_total,
        )
        masses = (
            _apply_discounts(counts, discounts),
            _apply_discounts(suffix_counts, suffix_discounts) / suffix_totals,
        )
        discounted_totals, suffix_mass = (
            np.add.reduceat(mass, lengths_to_offsets(n_next_words)[:-1])
            for mass in masses
        )
        rows, indices = hot_contexts.locate(contexts.words)
        table = [
            *contexts.weighted(discounted_totals, suffix_mass).columns(),
            *table[-3:],
        ]
        return build_shard_row(
            shard_id,
            table,
            place=indices,
            kept=discounted_totals[rows],
            by_suffix=suffix_mass[rows],
        )

    schema = f"{PAYLOAD_SCHEMA}, place array<long>, kept array<double>, by_suffix array<double>"
    if order == 2:
        weighted_df = stage(map_shards(ngram_counts.rows, compute_weights, schema))
    else:
        weighted_df = look_up(
            ngram_counts,
            _build_ngram_lookup(
                model, order - 1, lambda table: _suffixes(_get_ngram_keys(table))
            ),
            compute_weights,
            schema,
        )
    partial_sums_df = weighted_df.selectExpr(
        "inline(arrays_zip(place, kept, by_suffix))"
    )
    sums = np.zeros((len(hot_contexts.totals), 2))
    for context_index, *context_sums in (
        partial_sums_df.groupBy("place").sum("kept", "by_suffix").collect()
    ):
        sums[context_index] = context_sums
    return replace(
        model,
        tables=[*model.tables, Shards(weighted_df, ngram_counts.n)],
        crowds=[*model.crowds, hot_contexts.weighted(*sums.T)],
        discounts=[*model.discounts, discounts],
    )


def fit_katz(
    docs: DataFrame,
    order: int = 3,
    singleton_order: int | None = None,
    shard_records: int = 800_000,
) -> KatzModel:
    """Count every n-gram of ``docs`` up to ``order``, and derive discounts and backoff weights from the counts.

    By default every n-gram is kept with its Good-Turing discount. If ``singleton_order`` is set, longer n-grams seen
    only once are pruned and handled by backoff. Tables are split into shards of about ``shard_records`` records.
    """
    staged_df, blocks = _tokenize_blocks(docs)
    n_tokens, n_block_words = staged_df.selectExpr(
        "coalesce(sum(n_tokens), 0)", "coalesce(sum(n_words), 0)"
    ).first()
    vocabulary, word_classes = _build_vocabulary(
        blocks, n_block_words // shard_records + 1
    )
    blocks = _map_to_word_ids(blocks, vocabulary)
    release(staged_df)

    (counts, sizes), hot_threshold = word_classes, max(
        1, shard_records // _PIECES_PER_SHARD
    )
    counts_of_counts = [
        int(sizes[np.minimum(counts, _N_COUNT_CLASSES - 1) == count].sum())
        for count in range(_N_COUNT_CLASSES)
    ]
    discounts = good_turing_discounts(counts_of_counts, 1)
    freed_count = sum(
        count * n * (1 - ratio)
        for count, (n, ratio) in enumerate(zip(counts_of_counts, discounts))
    )
    pseudocount = float(_backoff_pseudocount(n_tokens - freed_count, n_tokens))
    model = KatzModel(
        vocabulary,
        [],
        word_classes,
        [],
        hot_threshold,
        [discounts],
        n_tokens,
        sum(counts_of_counts),
        freed_count + pseudocount,
        n_tokens + pseudocount,
    )

    totals = counts[counts > hot_threshold].repeat(sizes[counts > hot_threshold])
    words = [np.arange(len(totals)) + 1]
    for length in range(2, order + 1):
        min_count = 1 if singleton_order is None or length <= singleton_order else 2
        hot_contexts = Contexts.unweighted(words, totals)
        ngram_counts = _count_ngrams(
            blocks,
            [*model.crowds, hot_contexts],
            hot_threshold,
            min_count,
            n_tokens // shard_records + 1,
        )
        if length == order:
            release(blocks.rows)
        else:
            hot_ngrams = pc.list_flatten(
                ngram_counts.rows.select("crowded").toArrow()["crowded"]
            )
            *words, totals = hot_ngrams.to_numpy().reshape(-1, length + 1).T
        class_sizes = ngram_counts.rows.selectExpr(
            *[f"coalesce(sum(classes[{n}]), 0)" for n in range(_N_COUNT_CLASSES)]
        ).first()
        model = _extend_model(
            model,
            ngram_counts,
            hot_contexts,
            good_turing_discounts(list(class_sizes), min_count),
        )
        release(ngram_counts.rows)
    if order < 2:
        release(blocks.rows)
    return model


def score_documents(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``score`` and ``base_score`` for each row.

    ``score`` is the model's log10 probability of the text, and ``base_score`` is that of a unigram model with add-0.5
    smoothing. An empty text has only the end-of-text token. A model trained on no data knows no tokens and scores
    every text 0.
    """
    discounts = model.discounts
    unknown_count = model.unknown_count
    unigram_total = model.unigram_total
    word_classes = model.word_classes
    max_order = len(model.discounts)
    base_total = model.n_tokens + 0.5 * (model.n_words + 1)

    # Below the highest order, a block holds its documents' partial results, with doubles stored as int64 bits,
    # followed by the document index and key of each token that has backed off.
    def get_keys(order: int, block: Columns) -> Columns:
        return _extract_ngrams(order, block) if order == max_order else block[-order:]

    def get_partial_results(order: int, block: Columns) -> Columns:
        if order < max_order:
            return block[:-order]
        doc_ids, lengths, tokens = block
        counts = _word_counts(word_classes, tokens)
        starts = lengths_to_offsets(lengths)[:-1]
        n_known = np.add.reduceat(np.minimum(counts, 1), starts)
        base_scores = np.add.reduceat(np.log10((counts + 0.5) / base_total), starts)
        doc_indices = np.arange(len(lengths), dtype=np.int32).repeat(lengths)
        return [
            doc_ids,
            lengths,
            n_known,
            base_scores.view(np.int64),
            np.zeros_like(lengths),
            doc_indices,
        ]

    def get_lookup_keys(order: int, block: Columns) -> Columns:
        return _filter_known_contexts(get_keys(order, block))

    def score_ngrams(
        order: int, block_id: int, block: Columns, response: Columns
    ) -> pa.Table:
        (*results, scores, doc_indices), keys = get_partial_results(
            order, block
        ), get_keys(order, block)
        (counts, totals, weights), has_context = response, _has_context(keys)
        discounted_counts = _apply_discounts(counts, discounts[order - 1])
        log_terms = weights.view(np.float32).astype(np.float64)
        np.log10(
            discounted_counts / np.maximum(totals, 1),
            out=log_terms,
            where=discounted_counts > 0,
        )
        scores = scores.view(np.float64) + np.bincount(
            doc_indices[has_context], log_terms, len(scores)
        )
        needs_backoff = ~has_context
        needs_backoff[has_context] = discounted_counts == 0
        backoff_columns = [
            column[needs_backoff] for column in [doc_indices, *_suffixes(keys)]
        ]
        return build_shard_row(
            block_id, [*results, scores.view(np.int64), *backoff_columns]
        )

    def score_unigrams(_: int, block: Columns) -> pa.Table:
        doc_ids, lengths, n_known, base_scores, scores, doc_indices = (
            get_partial_results(1, block)
        )
        discounted_counts = _apply_discounts(
            _word_counts(word_classes, *get_keys(1, block)), discounts[0]
        )
        log_terms = np.log10(
            np.where(discounted_counts > 0, discounted_counts, unknown_count)
            / unigram_total
        )
        scores = scores.view(np.float64) + np.bincount(
            doc_indices, log_terms, len(scores)
        )
        sums = {
            "n_known": n_known,
            "base_score": base_scores.view(np.float64),
            "score": scores,
        }
        return pa.table({"doc_id": doc_ids, "n_tokens": lengths, **sums})

    staged_df, blocks = _tokenize_blocks(docs)
    blocks = _map_to_word_ids(blocks, model.vocabulary)
    release(staged_df)
    for order in range(max_order, 1, -1):
        backoff_df = look_up(
            blocks,
            _build_ngram_lookup(model, order, partial(get_lookup_keys, order)),
            partial(score_ngrams, order),
            PAYLOAD_SCHEMA,
        )
        release(blocks.rows)
        blocks = Shards(backoff_df, blocks.n)
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    scores_df = stage(map_shards(blocks.rows, score_unigrams, schema))
    release(blocks.rows)
    return scores_df
