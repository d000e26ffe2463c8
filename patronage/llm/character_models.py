"""Distributed character n-gram models with interpolated Kneser-Ney smoothing, one per language.

Spark counts the n-grams of all texts and derives the continuation counts of the lower orders. N-grams are not pruned:
they are hash-partitioned by context into shards of bounded size, and each shard is stored as sorted arrays of hashes.

The *costs* (negative log probabilities) of the most frequent n-grams are precomputed and broadcast, so most characters
are scored map-side. The remaining n-grams are deduplicated and shuffled to the shards for lookup. Costs are
fixed-point integers, so a text's cross-entropy does not depend on which path scores its n-grams.
"""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.arrays import lengths_to_offsets, mix64, segment_sum, to_list_array
from patronage.llm.batches import (
    Batches,
    Columns,
    with_arrow_columns,
    map_batches,
    map_groups,
    slice_batches,
    find_run_offsets,
)
from patronage.llm.texts import encode_characters, digest
from patronage.operators.joins import skew_join
from patronage.workspace import StagingArea

_GAP = 1
_MAX_BUFFERED_COUNTS = 1 << 20
_COST_UNITS_PER_BIT = 1 << 24
_MODEL_ARRAYS_SCHEMA = "shard long, lang long, grams array<long>, shares array<double>, contexts array<long>, rests array<double>"
_TERMS_SCHEMA = "length int, gram long, shares array<double>, rests array<double>"


@dataclass(frozen=True)
class Alphabet:
    """Packs ``order`` characters into an integer, with the last in the lowest bits. Texts are left-padded with zeros."""

    order: int

    @property
    def bits(self) -> int:
        return min(60 // self.order, 15)

    def code(self, character: str) -> int:
        """Return the code of a lowercased letter or mark, or ``_GAP`` for any other character.

        Codes can collide only in the upper half of the code space.
        """
        if unicodedata.category(character)[0] not in "LM":
            return _GAP
        code_point = ord(character.lower()[0])
        half_range = 1 << self.bits - 1
        return (
            code_point
            if code_point < half_range
            else half_range + code_point % half_range
        )

    def grams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram ending at each letter or word end, with the offsets of each text."""
        codes, offsets = encode_characters(
            pc.binary_join_element_wise(texts.fill_null(""), "", " "), self.code
        )
        keep_mask = codes != _GAP
        keep_mask[1:] |= codes[:-1] != _GAP
        codes = codes[keep_mask]
        offsets = lengths_to_offsets(segment_sum(keep_mask, offsets))
        grams = np.zeros(len(codes), np.int64)
        for lag in reversed(range(min(self.order, len(codes)))):
            grams <<= self.bits
            grams[lag:] |= codes[: len(codes) - lag]
        for prefix_length in range(1, self.order):
            indices = (
                offsets[:-1][np.diff(offsets) >= prefix_length] + prefix_length - 1
            )
            grams[indices] = (
                self.last(grams[indices], prefix_length)
                | _GAP << prefix_length * self.bits
            )
        return grams, offsets

    def last(self, grams: np.ndarray, length: int) -> np.ndarray:
        return grams & (1 << length * self.bits) - 1


@dataclass(frozen=True)
class SortedHashIndex:
    """A lookup table of sorted hashes, each mapped to a value or a row of values."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, values: np.ndarray) -> SortedHashIndex:
        order = np.argsort(hashes)
        return cls(hashes[order], values[order])

    def fill(self, hashes: np.ndarray, out: np.ndarray) -> np.ndarray:
        """Look up ``hashes``, write the matching values to ``out`` in place, and return a mask of the matches."""
        indices = np.searchsorted(self.hashes, hashes)
        found = indices < len(self.hashes)
        found[found] = self.hashes[indices[found]] == hashes[found]
        out[found] = self.values[indices[found]]
        return found


@dataclass(frozen=True)
class CharacterModels:
    """One fitted model for each of ``languages``, with the precomputed costs of the ``frequent`` n-grams.

    ``arrays`` has one row per shard and language. It holds the discounted probability of each n-gram given its
    context (``shares``) and the backoff weight of each context (``rests``).
    """

    alphabet: Alphabet
    languages: list[str]
    shards: int
    arrays: DataFrame
    frequent: SortedHashIndex

    def cross_entropies(self, texts: DataFrame, stage: StagingArea) -> DataFrame:
        """Return ``text_key``, ``length`` and per-language ``entropies`` for each distinct ``text``.

        ``length`` is the number of scored characters, or 0 if there are no letters. Entropies are in bits per character.
        """
        alphabet = self.alphabet
        broadcast_index = texts.sparkSession.sparkContext.broadcast(self.frequent)
        scored = with_arrow_columns(
            texts.select(text_key(), "text"),
            ["text"],
            lambda text_batch: _score_frequent_ngrams(
                alphabet, broadcast_index.value, text_batch
            ),
            "length long, costs array<long>, rare array<long>",
        )
        deduplicated = stage(scored.drop("text").dropDuplicates(["text_key"]))
        broadcast_index.unpersist()

        rare_grams = deduplicated.select("text_key", F.explode("rare").alias("gram"))
        rare_costs = skew_join(
            rare_grams, stage(self.costs(rare_grams, stage)), ["gram"]
        ).drop("gram")
        all_costs = deduplicated.drop("rare").unionByName(
            rare_costs, allowMissingColumns=True
        )
        denominator = F.greatest(F.max("length"), F.lit(1)) * _COST_UNITS_PER_BIT
        entropies = F.array(
            *(
                F.sum(F.col("costs")[lang]) / denominator
                for lang in range(len(self.languages))
            )
        )
        return all_costs.groupBy("text_key").agg(
            F.max("length").alias("length"), entropies.alias("entropies")
        )

    def costs(self, grams: DataFrame, stage: StagingArea) -> DataFrame:
        """Return each distinct ``gram`` with its per-language ``costs``."""
        costs = F.transform(
            "probabilities",
            lambda prob: F.rint(-F.log2(prob) * _COST_UNITS_PER_BIT).cast("long"),
        )
        return self.probabilities(grams, stage).select("gram", costs.alias("costs"))

    def probabilities(self, grams: DataFrame, stage: StagingArea) -> DataFrame:
        """Return each distinct ``gram`` with the per-language ``probabilities`` of its last character given its context."""
        alphabet, length = self.alphabet, F.col("length")
        suffixes = (
            _explode_ngram_lengths(grams, alphabet)
            .select("length", _ngram_suffix(alphabet, length).alias("gram"))
            .distinct()
        )
        # Use empty arrays rather than nulls: Spark's Arrow writer is slow on long runs of null lists.
        empty_arrays = {
            name: F.array().cast(dtype)
            for name, dtype in self.arrays.drop("shard", "lang").dtypes
        }
        queries = suffixes.withColumns(
            {"shard": _shard_id(alphabet, self.shards), **empty_arrays}
        )
        copartitioned = self.arrays.unionByName(
            queries, allowMissingColumns=True
        ).repartition("shard")
        arrays_first = copartitioned.sortWithinPartitions("shard", F.isnotnull("gram"))
        terms = stage(
            map_batches(
                arrays_first,
                partial(_lookup_terms, alphabet, len(self.languages)),
                _TERMS_SCHEMA,
            )
        )

        interpolated = F.transform(
            "lower",
            lambda lower_prob, lang: F.col("shares")[lang]
            + F.col("rests")[lang] * lower_prob,
        )
        current_terms = terms.filter(length == 1).withColumn(
            "lower", F.lit([0.5**alphabet.bits] * len(self.languages))
        )
        for order in range(1, alphabet.order):
            next_terms = terms.filter(length == order + 1).withColumn(
                "suffix", _ngram_suffix(alphabet, F.lit(order))
            )
            current_terms = skew_join(
                next_terms,
                current_terms.select(
                    F.col("gram").alias("suffix"), interpolated.alias("lower")
                ),
                ["suffix"],
            )
        return current_terms.select("gram", interpolated.alias("probabilities"))


def text_key() -> Column:
    """Return the digest of ``text`` used as the join key for model results. Null text is treated as empty."""
    return digest(F.coalesce("text", F.lit(""))).alias("text_key")


def count_ngrams(labelled: DataFrame, alphabet: Alphabet) -> DataFrame:
    """Count the n-grams in ``labelled`` (lang, text, aside) by language.

    Returns lang, gram, the total count ``n``, and ``n_rest``, which excludes the held-out (``aside``) texts.
    """
    partial_counts = map_batches(
        labelled,
        partial(_count_partition_ngrams, alphabet),
        "lang string, aside boolean, gram long, n long",
    )
    training_count = F.when(~F.col("aside"), F.col("n")).otherwise(0)
    return partial_counts.groupBy("lang", "gram").agg(
        F.sum("n").alias("n"), F.sum(training_count).alias("n_rest")
    )


def fit_character_models(
    counts: DataFrame,
    alphabet: Alphabet,
    grams_per_shard: int,
    max_broadcast_costs: int,
    stage: StagingArea,
) -> CharacterModels:
    """Fit one model per language from materialized ``counts`` (lang, gram, n). ``stage`` owns the model arrays.

    Each shard holds about ``grams_per_shard`` n-grams. At most ``max_broadcast_costs`` costs are collected to the driver.
    """
    with StagingArea(counts.sparkSession) as scratch:
        adjusted_counts = scratch(_compute_kneser_ney_counts(counts, alphabet))
        singletons, doubletons = (
            F.count_if(F.col("n") == frequency) for frequency in (1, 2)
        )
        stats_df = adjusted_counts.groupBy("lang", "length").agg(
            F.count("*").alias("grams"),
            ((singletons + 1) / (singletons + 2 * doubletons + 2)).alias("discount"),
        )
        stats = sorted(stats_df.collect())
        languages = sorted({row.lang for row in stats})
        discounts = np.reshape(
            [row.discount for row in stats], (len(languages), alphabet.order)
        )
        num_shards = max(
            1, math.ceil(sum(row.grams for row in stats) / grams_per_shard)
        )

        lang_index = (
            F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
        )
        sharded = adjusted_counts.withColumns(
            {"shard": _shard_id(alphabet, num_shards), "lang": lang_index}
        )
        arrays = stage(
            map_groups(
                sharded,
                ["shard", "lang"],
                partial(_build_model_arrays, alphabet, discounts),
                _MODEL_ARRAYS_SCHEMA,
            )
        )
        empty_index = SortedHashIndex(
            np.zeros(0, np.int64), np.zeros((0, len(languages)))
        )
        models = CharacterModels(alphabet, languages, num_shards, arrays, empty_index)
        if not languages:
            return models
        frequent_grams = _select_frequent_ngrams(
            counts, max_broadcast_costs // len(languages), scratch
        )
        cost_table = models.costs(frequent_grams, scratch).toArrow()
    costs = pc.list_flatten(cost_table["costs"]).to_numpy().reshape(-1, len(languages))
    return replace(
        models,
        frequent=SortedHashIndex.of(
            _hash_ngrams(cost_table["gram"].to_numpy(), alphabet.order), costs
        ),
    )


def _hash_ngrams(grams: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    return mix64(grams << 3 | lengths).view(np.int64)


def _explode_ngram_lengths(grams: DataFrame, alphabet: Alphabet) -> DataFrame:
    return grams.withColumn(
        "length", F.explode(F.sequence(F.lit(1), F.lit(alphabet.order)))
    )


def _ngram_suffix(alphabet: Alphabet, length: Column) -> Column:
    return F.col("gram") % F.call_function(
        "shiftleft", F.lit(1).cast("long"), length * alphabet.bits
    )


def _shard_id(alphabet: Alphabet, num_shards: int) -> Column:
    """Assign a shard by context. Skew is bounded because a context has at most one n-gram per alphabet character."""
    return F.pmod(
        F.xxhash64("length", F.shiftright("gram", alphabet.bits)), F.lit(num_shards)
    )


def _count_partition_ngrams(alphabet: Alphabet, batches: Batches) -> Iterator[Columns]:
    """Count the highest-order n-grams of a partition, aggregating map-side and flushing when the buffer fills up."""
    buffer: dict[tuple[str, bool], list[tuple[np.ndarray, np.ndarray]]] = defaultdict(
        list
    )

    def buffer_size() -> int:
        return sum(len(grams) for parts in buffer.values() for grams, _ in parts)

    def merge_counts() -> None:
        for key, parts in buffer.items():
            grams, counts = map(np.concatenate, zip(*parts))
            distinct_grams, inverse = np.unique(grams, return_inverse=True)
            buffer[key] = [
                (distinct_grams, np.bincount(inverse, counts).astype(np.int64))
            ]

    def flush() -> Iterator[Columns]:
        while buffer:
            (lang, is_held_out), [(grams, counts)] = buffer.popitem()
            yield pa.repeat(lang, len(grams)), pa.repeat(
                is_held_out, len(grams)
            ), grams, counts

    for batch in slice_batches(batches, "text"):
        indices_by_key = defaultdict(list)
        for i, key in enumerate(
            zip(batch["lang"].to_pylist(), batch["aside"].to_pylist())
        ):
            indices_by_key[key].append(i)
        for key, indices in indices_by_key.items():
            buffer[key].append(
                np.unique(
                    alphabet.grams(batch["text"].take(indices))[0], return_counts=True
                )
            )
        if buffer_size() > _MAX_BUFFERED_COUNTS:
            merge_counts()
            if buffer_size() > _MAX_BUFFERED_COUNTS // 2:
                yield from flush()
    merge_counts()
    yield from flush()


def _compute_kneser_ney_counts(counts: DataFrame, alphabet: Alphabet) -> DataFrame:
    """Return lang, length, gram and n. For lower orders, n is the continuation count (distinct preceding characters)."""
    length = F.col("length")
    extended_gram = _ngram_suffix(alphabet, F.least(length + 1, F.lit(alphabet.order)))
    left_extensions = (
        _explode_ngram_lengths(counts, alphabet)
        .groupBy("lang", "length", extended_gram.alias("gram"))
        .agg(
            F.max(F.when(length == alphabet.order, F.col("n")).otherwise(1)).alias("n")
        )
    )
    return left_extensions.groupBy(
        "lang", "length", _ngram_suffix(alphabet, length).alias("gram")
    ).agg(F.sum("n").alias("n"))


def _select_frequent_ngrams(
    counts: DataFrame, max_grams: int, stage: StagingArea
) -> DataFrame:
    """Select the most frequent n-grams, using the lowest power-of-two count threshold that keeps at most ``max_grams``."""
    bucketed = stage(
        counts.groupBy("gram").agg(F.length(F.bin(F.sum("n"))).alias("magnitude"))
    )
    histogram = sorted(bucketed.groupBy("magnitude").count().collect(), reverse=True)
    running_totals = accumulate(num_grams for _, num_grams in histogram)
    cutoff = next(
        (
            magnitude
            for (magnitude, _), total in zip(histogram, running_totals)
            if total > max_grams
        ),
        0,
    )
    return bucketed.filter(F.col("magnitude") > cutoff)


def _build_model_arrays(
    alphabet: Alphabet, discounts: np.ndarray, batch: pa.RecordBatch, groups: np.ndarray
) -> Iterator[Columns]:
    columns = [
        batch[name].to_numpy() for name in ("shard", "lang", "length", "gram", "n")
    ]
    for start, end in pairwise(groups):
        shard, lang, length, gram, n = (column[start:end] for column in columns)
        discount = discounts[lang, length - 1]
        context_hashes, context_indices = np.unique(
            _hash_ngrams(gram >> alphabet.bits, length), return_inverse=True
        )
        context_totals = np.bincount(context_indices, n)
        discounted_probs = SortedHashIndex.of(
            _hash_ngrams(gram, length), (n - discount) / context_totals[context_indices]
        )
        backoff_weights = np.bincount(context_indices, discount) / context_totals
        yield shard[:1], lang[:1], [discounted_probs.hashes], [
            discounted_probs.values
        ], [context_hashes], [backoff_weights]


def _lookup_terms(
    alphabet: Alphabet, languages: int, batches: Batches
) -> Iterator[Columns]:
    """Load one shard's arrays at a time and stream the query rows that follow them, looking up each n-gram's terms."""
    current_shard, shard_models = None, []
    for batch in batches:
        shards = batch["shard"].to_numpy()
        is_query = batch["gram"].is_valid().to_numpy(zero_copy_only=False)
        for start, end in pairwise(find_run_offsets(shards, is_query)):
            if shards[start] != current_shard:
                current_shard, shard_models = shards[start], []
            run = batch.slice(start, end - start)
            if not is_query[start]:
                shard_models += zip(
                    run["lang"].to_pylist(),
                    _stored(run, "grams", "shares"),
                    _stored(run, "contexts", "rests"),
                )
                continue
            length = run["length"].to_numpy()
            gram = run["gram"].to_numpy()
            gram_hashes = _hash_ngrams(gram, length)
            context_hashes = _hash_ngrams(gram >> alphabet.bits, length)
            discounted_probs = np.zeros((len(run), languages))
            backoff_weights = np.ones((len(run), languages))
            for lang, gram_index, context_index in shard_models:
                gram_index.fill(gram_hashes, discounted_probs[:, lang])
                context_index.fill(context_hashes, backoff_weights[:, lang])
            yield length, gram, _matrix_to_list_array(
                discounted_probs
            ), _matrix_to_list_array(backoff_weights)


def _stored(
    arrays: pa.RecordBatch, hash_col: str, value_col: str
) -> list[SortedHashIndex]:
    return [
        SortedHashIndex(*(cell.values.to_numpy() for cell in row))
        for row in zip(arrays[hash_col], arrays[value_col])
    ]


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _score_frequent_ngrams(
    alphabet: Alphabet, frequent_index: SortedHashIndex, texts: pa.Array
) -> Columns:
    """Return each text's length, the per-language total cost of its frequent n-grams, and its remaining rare n-grams."""
    grams, offsets = alphabet.grams(texts)
    encoded = pa.array(grams).dictionary_encode()
    distinct_grams = encoded.dictionary.to_numpy()
    inverse = encoded.indices.to_numpy().astype(np.intp)
    costs = np.zeros((frequent_index.values.shape[1], len(distinct_grams)))
    rare_indices = np.flatnonzero(
        ~frequent_index.fill(_hash_ngrams(distinct_grams, alphabet.order), costs.T)[
            inverse
        ]
    )
    totals = np.stack(
        [segment_sum(lang_costs[inverse], offsets) for lang_costs in costs], axis=1
    ).astype(np.int64)
    has_letter = (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    return (
        np.diff(offsets) * has_letter,
        _matrix_to_list_array(totals),
        to_list_array(grams[rare_indices], np.searchsorted(rare_indices, offsets)),
    )
