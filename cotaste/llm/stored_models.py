"""Kneser-Ney models that are too large for one task: their counts stay in a table, and texts are scored by joins."""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.frames import union_by_name, aggregate_by
from cotaste.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    offsets_to_parent_indices,
    iter_text_batches,
)
from cotaste.llm.kneser_ney import (
    NUM_CODE_POINTS,
    DISCOUNT,
    BYTES_PER_CODE_POINT,
    NGrams,
)
from cotaste.scaling.joins import lookup_join
from cotaste.scaling.staging import stage

_DIGEST_EXPR = "unhex(sha2(coalesce(text, ''), 256)) AS digest"


class DistributedModels:
    """Distributed equivalent of ``KneserNey`` for ``languages``, built from their full ``counts`` (lang, gram, count).

    The bit costs of the most frequent n-grams, at most ``max_broadcast_values`` numbers, are sent to every task and
    summed map-side. Only a text's remaining n-grams, whether seen in training or not, are shuffled.
    """

    def __init__(
        self,
        counts: DataFrame,
        languages: list[str],
        order: int,
        max_broadcast_values: int,
    ):
        self._languages = languages
        self._order = order
        self._tallies = stage(_tallies(counts, order))
        self._common = self._bits(
            _most_frequent_ngrams(counts, max_broadcast_values // len(languages))
        ).toArrow()

    def with_entropies(self, df: DataFrame) -> DataFrame:
        """Add an ``entropies`` column with the bits per character of ``text`` in each language."""
        lang_indices = range(len(self._languages))
        common_scores_df = df.selectExpr(_DIGEST_EXPR, "text").mapInArrow(
            partial(
                _score_common_ngrams,
                common=self._common,
                order=self._order,
                languages=len(lang_indices),
            ),
            "digest binary, size long, bits array<double>, rare array<struct<gram binary, uses long>>",
        )
        deduped_df = stage(common_scores_df.dropDuplicates(["digest"])).frame
        rare_df = deduped_df.selectExpr("digest", "inline(rare)")
        rare_scores_df = lookup_join(
            rare_df, self._bits(rare_df.select("gram").distinct()), "gram", rescan=True
        )
        partial_scores_df = union_by_name(
            deduped_df.selectExpr("digest", "size", "1L AS uses", "bits"),
            rare_scores_df.drop("gram"),
        )
        mean_exprs = ", ".join(
            f"sum(uses * bits[{lang_index}]) / max(size)" for lang_index in lang_indices
        )
        entropies_df = aggregate_by(
            partial_scores_df, "digest", entropies=f"array({mean_exprs})"
        )
        return lookup_join(
            df.selectExpr("*", _DIGEST_EXPR), entropies_df, "digest", rescan=True
        ).drop("digest")

    def _bits(self, ngrams_df: DataFrame) -> DataFrame:
        """Compute the per-language ``bits`` of each distinct n-gram from its suffixes and their contexts."""
        key_exprs, prob_expr = [], f"1D / {NUM_CODE_POINTS}"
        for length in range(1, self._order + 1):
            start = BYTES_PER_CODE_POINT * (self._order - length) + 1
            suffix_stats, context_stats = (
                f"try_element_at(try_element_at(found, {len(key_exprs) + offset}), lang)"
                for offset in (0, 1)
            )
            key_exprs += [
                f"substring(gram, {start}, {BYTES_PER_CODE_POINT * n_code_points})"
                for n_code_points in (length, length - 1)
            ]
            discounted_prob = (
                f"float(({suffix_stats}.count - {DISCOUNT}D) / {context_stats}.total)"
            )
            backoff_weight = (
                f"float({DISCOUNT}D * {context_stats}.kinds / {context_stats}.total)"
            )
            prob_expr = f"coalesce(double({discounted_prob}), 0D) + coalesce(double({backoff_weight}), 1D) * ({prob_expr})"
        lookup_keys_df = ngrams_df.selectExpr(
            "gram", f"posexplode(array({', '.join(key_exprs)})) AS (place, piece)"
        )
        joined_df = lookup_join(lookup_keys_df, self._tallies, "piece", "left")
        stats_df = aggregate_by(
            joined_df,
            "gram",
            found="map_from_entries(collect_list(struct(place, tallies)))",
        )
        with_languages_df = stats_df.withColumn("languages", F.lit(self._languages))
        return with_languages_df.selectExpr(
            "gram", f"transform(languages, lang -> -log2({prob_expr})) AS bits"
        )


def _tallies(counts: DataFrame, order: int) -> DataFrame:
    """Compute, per language, the count and the total and distinct successors of each n-gram of any order (``piece``)."""
    counts_by_order = [counts]
    for _ in range(order - 1):
        suffixes_df = counts_by_order[-1].selectExpr(
            "lang", f"substring(gram, {BYTES_PER_CODE_POINT + 1}) AS gram"
        )
        counts_by_order.append(
            aggregate_by(suffixes_df, ["lang", "gram"], count="count(*)")
        )
    context_expr = f"substring(gram, 1, length(gram) - {BYTES_PER_CODE_POINT})"
    unpivot_expr = f"stack(2, gram, count, NULL, {context_expr}, NULL, count) AS (piece, own, later)"
    stats_expr = "struct(sum(own) AS count, sum(later) AS total, count(later) AS kinds)"
    by_language_df = aggregate_by(
        union_by_name(*counts_by_order).selectExpr("lang", unpivot_expr),
        ["piece", "lang"],
        tally=stats_expr,
    )
    return aggregate_by(
        by_language_df,
        "piece",
        tallies="map_from_entries(collect_list(struct(lang, tally)))",
    )


def _most_frequent_ngrams(counts: DataFrame, max_rows: int) -> DataFrame:
    """Return the most frequent n-grams, taking as many whole log-frequency bins as fit in ``max_rows`` rows."""
    binned_df = aggregate_by(counts, "gram", grade="floor(4 * log2(sum(count)))")
    bins = sorted(
        aggregate_by(binned_df, "grade", size="count(*)").collect(), reverse=True
    )
    excluded_bins = (
        row.grade
        for row, total in zip(bins, accumulate(row.size for row in bins))
        if total > max_rows
    )
    return binned_df.where(f"grade > {next(excluded_bins, -1)}").select("gram")


def _score_common_ngrams(
    batches: Iterator[pa.RecordBatch], common: pa.Table, order: int, languages: int
) -> Iterator[pa.RecordBatch]:
    """Sum the bits of each text's ``common`` n-grams and count the occurrences of its remaining n-grams."""
    common_grams = common["gram"].cast(pa.binary())
    bits = pc.list_flatten(common["bits"]).to_numpy().reshape(-1, languages)
    for batch, texts in iter_text_batches(batches, 2 << 20):
        ngrams = NGrams.of(texts, order)
        keys, frequencies = np.unique(
            offsets_to_parent_indices(ngrams.bounds) << 32 | ngrams.running,
            return_counts=True,
        )
        text_indices, codes, grams = keys >> 32, keys & 0xFFFFFFFF, ngrams.as_bytes()
        common_indices = (
            pc.index_in(grams, common_grams).fill_null(-1).to_numpy()[codes]
        )
        is_common = common_indices >= 0
        bit_sums = [
            np.bincount(
                text_indices[is_common],
                frequencies[is_common] * lang_bits[common_indices[is_common]],
                len(batch),
            )
            for lang_bits in bits.T
        ]
        rare = pa.StructArray.from_arrays(
            [grams.take(codes[~is_common]), frequencies[~is_common]], ["gram", "uses"]
        )
        yield pa.record_batch(
            {
                "digest": batch["digest"],
                "size": np.diff(ngrams.bounds),
                "bits": to_list_array(
                    np.arange(len(batch) + 1) * languages,
                    np.column_stack(bit_sums).astype(float).ravel(),
                ),
                "rare": to_list_array(
                    sizes_to_offsets(
                        np.bincount(text_indices[~is_common], minlength=len(batch))
                    ),
                    rare,
                ),
            }
        )
