"""Resample corpus sources to target weights using Sainte-Lague apportionment of fixed-size word blocks."""

import heapq
import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.frames import aggregate_by
from cotaste.llm.tables import WORD_PATTERN, stash_columns, restore_columns
from cotaste.scaling.joins import lookup_join
from cotaste.scaling.staging import stage

Weights = Mapping[str | None, float] | Sequence[float]

_MAX_BLOCK_SIZE = 1024
_BLOCKS_IN_SMALLEST_TARGET = 1000


def allocate_sainte_lague(
    weights: Sequence[int | Fraction], num_units: int
) -> list[int]:
    """Allocate ``num_units`` in proportion to ``weights`` using the Sainte-Lague method.

    Each unit goes to the entry with the highest quotient ``weight / (2 * allocated + 1)``, the lowest index on ties.
    """
    total_weight = sum(weights)
    if not total_weight:
        return [0] * len(weights)
    # Start by rounding the shares of a smaller total. This agrees with the highest quotients and never over-allocates.
    initial_units = max(0, num_units - len(weights))
    allocated = [
        int((2 * weight * initial_units + total_weight) // (2 * total_weight))
        for weight in weights
    ]
    quotients = [
        (-Fraction(weight) / (2 * allocated[index] + 1), index)
        for index, weight in enumerate(weights)
    ]
    heapq.heapify(quotients)
    for _ in range(num_units - sum(allocated)):
        index = quotients[0][1]
        allocated[index] += 1
        heapq.heapreplace(
            quotients, (-Fraction(weights[index]) / (2 * allocated[index] + 1), index)
        )
    return allocated


def allocate_capped_targets(
    weights: Sequence[float], caps: Sequence[int], budget: Fraction
) -> list[Fraction]:
    """Split ``budget`` in proportion to ``weights``, limiting each target to its cap and redistributing the excess."""
    positive_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight > 0
    }
    targets = [Fraction(0)] * len(weights)
    remaining_weight = sum(positive_weights.values())
    for index in sorted(
        positive_weights, key=lambda index: caps[index] / positive_weights[index]
    ):
        targets[index] = min(
            Fraction(caps[index]), budget * positive_weights[index] / remaining_weight
        )
        budget -= targets[index]
        remaining_weight -= positive_weights[index]
    return targets


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    shard_docs: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``taken`` and ``copies`` to ``docs`` (doc_id, text, source).

    Sizes are in words. The total budget is ``share`` of the corpus, split across sources by ``weights``. This is either
    a mapping keyed by source, where missing sources get zero weight, or a sequence cycled over the sources in code
    point order, nulls last. No source is repeated more than ``max_repeats`` times; excess budget goes to the others.

    The budget is divided into equal blocks of at most a thousandth of the smallest target. The Sainte-Lague method
    allocates blocks to sources, then to each source's shards of about ``shard_docs`` documents. Each shard is treated
    as a circular sequence of documents in seeded random order, and its quota of consecutive blocks is sampled from a
    seeded starting block. ``taken`` is the number of a document's words in those blocks, including repeats; at most two
    documents per shard are split. ``copies`` is the whole-document equivalent: the number of times the blocks cover
    the document's middle word. The result is deterministic.

    Null is treated as a separate source. Null or blank text has size 0 and is never sampled. Long text is counted in
    full and may span many blocks. Duplicate rows are separate documents. The five new columns overwrite any with the
    same name. Empty input produces empty output. The list of sources must be small enough to broadcast; skewed sources
    add no extra cost.
    """
    spark = docs.sparkSession
    source_counts = _collect_source_counts(docs)
    source_ids = pa.array(range(len(source_counts)), pa.int32())
    source_names = pa.array([row.source for row in source_counts], pa.string())
    shard_counts = pa.array(
        [math.ceil(row.docs / shard_docs) for row in source_counts], pa.int64()
    )
    source_lookup = spark.createDataFrame(
        pa.table({"name": source_names, "party": source_ids, "shards": shard_counts})
    )
    sharded_docs = (
        stash_columns(
            docs,
            "string(source) AS source",
            f"bigint(regexp_count(coalesce(text, ''), {WORD_PATTERN})) AS size",
            f"xxhash64({seed}, doc_id, text) AS draw",
        )
        .join(F.broadcast(source_lookup), F.expr("source <=> name"))
        .selectExpr("*", "pmod(draw, shards) AS shard")
    )
    shards = stage(
        aggregate_by(sharded_docs, ["party", "shard"], words="sum(size)")
    ).frame
    source_sizes = [
        row.words
        for row in sorted(aggregate_by(shards, "party", words="sum(words)").collect())
    ]

    caps = [max_repeats * size for size in source_sizes]
    targets = allocate_capped_targets(
        _resolve_weights(weights, source_names.to_pylist()),
        caps,
        Fraction(share) * sum(source_sizes),
    )
    block_size = max(
        1,
        min(
            _MAX_BLOCK_SIZE,
            min(filter(None, targets), default=0) // _BLOCKS_IN_SMALLEST_TARGET,
        ),
    )
    source_allocations = {
        "party": source_ids,
        "source_size": pa.array(source_sizes, pa.int64()),
        "target": pa.array(map(float, targets), pa.float64()),
        "seats": pa.array(
            allocate_sainte_lague(targets, round(sum(targets) / block_size)), pa.int64()
        ),
    }
    with_allocations = shards.join(
        F.broadcast(spark.createDataFrame(pa.table(source_allocations))), "party"
    )
    quotas = with_allocations.groupBy("party").applyInArrow(
        _compute_shard_quotas, f"{with_allocations.schema.toDDL()}, quota long"
    )
    sample_ranges = quotas.selectExpr(
        "* EXCEPT (words, seats, quota)",
        "greatest(words, 1) AS ring",
        f"pmod(xxhash64({seed}, party, shard), greatest(words DIV {block_size}, 1)) * {block_size} AS run_start",
        f"least(quota * {block_size}, {max_repeats} * words) AS run_length",
    )

    offset_expr = "sum(size) OVER (PARTITION BY party, shard ORDER BY draw ROWS UNBOUNDED PRECEDING) - size AS before"
    with_offsets = lookup_join(
        sharded_docs, sample_ranges, ["party", "shard"], rescan=True
    ).selectExpr("*", offset_expr)
    plan = with_offsets.selectExpr(
        "*",
        f"{_covered_words_expr('before', 'size')} AS taken",
        f"int({_covered_words_expr('before + size DIV 2', 'least(size, 1)')}) AS copies",
    )
    return restore_columns(
        plan, docs.columns, "size", "source_size", "target", "taken", "copies"
    )


def mix_sources(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Resample whole documents according to ``plan_mix``, emitting each row of ``docs`` unchanged ``copies`` times."""
    plan = plan_mix(
        docs.selectExpr("doc_id", "text", "source", "struct(* EXCEPT (text)) AS rest"),
        weights,
        **options,
    )
    repeated = plan.selectExpr("text", "explode(array_repeat(rest, copies)) AS rest")
    return repeated.select(
        *(
            name if name == "text" else F.col("rest")[name].alias(name)
            for name in docs.columns
        )
    )


def _collect_source_counts(docs: DataFrame) -> list:
    """Collect document counts as (source, docs) rows, sorted by source in code point order, nulls last."""
    counts = stage(
        aggregate_by(
            docs.selectExpr("string(source) AS source"), "source", docs="count(*)"
        )
    )
    if not counts.fits_broadcast:
        raise ValueError(
            f"{counts.rows} sources are too many to weigh one by one; group them first"
        )
    return sorted(
        counts.frame.collect(), key=lambda row: (row.source is None, row.source)
    )


def _resolve_weights(weights: Weights, sources: list[str | None]) -> list[float]:
    if isinstance(weights, Mapping):
        return [weights.get(source, 0) for source in sources]
    return list(islice(cycle(weights), len(sources)))


def _compute_shard_quotas(shards: pa.Table) -> pa.Table:
    shards = shards.sort_by("shard")
    quotas = allocate_sainte_lague(
        shards["words"].to_pylist(), shards["seats"][0].as_py()
    )
    return shards.append_column("quota", pa.array(quotas, pa.int64()))


def _covered_words_expr(start: str, length: str) -> str:
    """Build SQL that counts the sampled words in a span of a shard, including repeats from wrapping around."""

    def covered_before(end: str) -> str:
        return f"(({end}) DIV ring * {length} + least(greatest(({end}) % ring - ({start}), 0), {length}))"

    return f"{covered_before('run_start + run_length')} - {covered_before('run_start')}"
