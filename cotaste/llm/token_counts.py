"""Count tokens per document using a pre-token lookup table, without materialising each document's token ids."""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cotaste.frames import union_by_name, aggregate_by
from cotaste.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    offsets_to_parent_indices,
    iter_text_batches,
)
from cotaste.llm.tables import TEXTS_SCHEMA
from cotaste.llm.tokenizer import Tokenizer
from cotaste.scaling.staging import Staged, stage
from cotaste.schemas import enforce_schema

_ENTRY_BYTES_EXPR = "octet_length(pre_token) + 12"


def count_tokens(
    docs: DataFrame, tokenizer_path: str, max_broadcast_bytes: int = 8 << 20
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row of ``docs`` (doc_id, text), without added tokens.

    Subword pieces are counted once per distinct pre-token in the corpus, and that table is joined to each document's
    pre-token frequencies. Its most frequent rows, up to ``max_broadcast_bytes``, are sent to every task and summed
    map-side. They include every hot key, so only rare pre-tokens are shuffled. The split does not affect the result.

    Null text is treated as empty, and long text is not truncated. Duplicate rows and rows with null ids each get
    their own output row. Extra columns are ignored, and empty input returns an empty result.
    """
    tokenizer = Tokenizer(tokenizer_path)
    texts_df = enforce_schema(docs, TEXTS_SCHEMA, "docs").selectExpr(
        "*", "xxhash64(text) AS edition"
    )
    piece_counts = stage(count_pre_token_pieces(texts_df, tokenizer))
    common_counts_df = stage(
        texts_df.mapInArrow(
            partial(
                _count_common_tokens,
                tokenizer=tokenizer,
                common=_most_frequent_pre_tokens(piece_counts, max_broadcast_bytes),
            ),
            "doc_id long, edition long, n_bytes long, n_tokens long, rare array<struct<pre_token string, uses long>>",
        )
    ).frame
    rare_df = common_counts_df.selectExpr("doc_id", "edition", "inline(rare)").join(
        piece_counts.frame, "pre_token"
    )
    partial_counts_df = union_by_name(
        common_counts_df.drop("rare"),
        rare_df.selectExpr("doc_id", "edition", "uses * pieces AS n_tokens"),
    )
    totals_df = aggregate_by(
        partial_counts_df,
        ["doc_id", "edition"],
        rows="count(n_bytes)",
        size="max(n_bytes)",
        total="sum(n_tokens)",
    )
    # Duplicate rows were aggregated together, so divide their total evenly and emit one row for each.
    per_row_count_expr = "explode(array_repeat(total DIV rows, int(rows))) AS n_tokens"
    return totals_df.selectExpr("doc_id", "size AS n_bytes", per_row_count_expr)


def count_pre_token_pieces(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each distinct ``pre_token`` with its corpus ``frequency`` and its number of subword ``pieces``."""

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, texts in iter_text_batches(batches, 8 << 20):
            yield pa.record_batch(
                tokenizer.split(texts)[0].value_counts().flatten(),
                ["pre_token", "frequency"],
            )

    def add_piece_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "pieces",
                tokenizer.encode(batch["pre_token"]).value_lengths().cast(pa.int64()),
            )

    batch_counts_df = docs.select("text").mapInArrow(
        count_frequencies, "pre_token string, frequency long"
    )
    frequencies_df = aggregate_by(
        batch_counts_df, "pre_token", frequency="sum(frequency)"
    )
    return frequencies_df.mapInArrow(
        add_piece_counts, "pre_token string, frequency long, pieces long"
    )


def _most_frequent_pre_tokens(piece_counts: Staged, max_bytes: int) -> pa.Table:
    """Collect the most frequent pre-tokens with their piece counts, in whole log-frequency bins up to ``max_bytes``."""
    binned_df = piece_counts.frame.selectExpr(
        "pre_token", "pieces", "floor(4 * log2(frequency)) AS grade"
    )
    bins = sorted(
        aggregate_by(binned_df, "grade", size=f"sum({_ENTRY_BYTES_EXPR})").collect(),
        reverse=True,
    )
    excluded_bins = (
        row.grade
        for row, total in zip(bins, accumulate(row.size for row in bins))
        if total > max_bytes
    )
    return (
        binned_df.where(f"grade > {next(excluded_bins, -1)}")
        .drop("grade")
        .toArrow()
        .combine_chunks()
    )


def _count_common_tokens(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer, common: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Count the tokens in each document's ``common`` pre-tokens and the occurrences of its remaining pre-tokens."""
    for batch, texts in iter_text_batches(batches):
        pre_tokens, offsets = tokenizer.split(texts)
        encoded = pre_tokens.dictionary_encode()
        keys, frequencies = np.unique(
            offsets_to_parent_indices(offsets) << 32 | encoded.indices.to_numpy(),
            return_counts=True,
        )
        doc_indices, codes = keys >> 32, keys & 0xFFFFFFFF
        common_indices = pc.index_in(
            encoded.dictionary, common["pre_token"].cast(pa.string())
        )
        piece_counts = (
            common["pieces"].take(common_indices).fill_null(-1).to_numpy()[codes]
        )
        is_rare = piece_counts < 0
        rare = pa.StructArray.from_arrays(
            [encoded.dictionary.take(codes[is_rare]), frequencies[is_rare]],
            ["pre_token", "uses"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "edition": batch["edition"],
                "n_bytes": pc.binary_length(texts).cast(pa.int64()),
                "n_tokens": np.bincount(
                    doc_indices, frequencies * piece_counts.clip(0), len(batch)
                ).astype(np.int64),
                "rare": to_list_array(
                    sizes_to_offsets(
                        np.bincount(doc_indices[is_rare], minlength=len(batch))
                    ),
                    rare,
                ),
            }
        )
