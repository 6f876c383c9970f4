"""Approximate nearest neighbour search by inner product, using multiprobe locality-sensitive hashing (LSH).

Buckets are grouped into cells of bounded size. A query is shuffled only to the cells that contain a bucket it probes.
A cell with too many rows or queries is split into a grid of tiles, so bucket sizes do not need to be capped.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from cotaste.frames import union_by_name, aggregate_by
from cotaste.llm.batches import iter_equal_runs, to_list_array, spans
from cotaste.llm.multiprobe import HashTables, TuningSample
from cotaste.llm.reranking import PROBE_BATCH_SIZE, as_matrix, top_k_in_tile
from cotaste.scaling.budgets import task_rows
from cotaste.scaling.joins import lookup_join
from cotaste.scaling.staging import stage

_CANDIDATES_SCHEMA = (
    "query_id long, found array<struct<loss double, vec_id long>>, n_scored long"
)
_RESULT_COLUMNS = ["query_id", "rank", "vec_id", "score"]
_NORM_EXPR = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * double(x)))"
_VISITED_CELL_FILTER = "height > 0 AND width > 0"
# The low bits of a bucket's linear hash are poorly mixed, so they are dropped when assigning it to a cell.
_WEAK_BITS = 16


def filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return (vec_id, vector) for the ``rows`` (vec_id, embedding) with a non-null id and a finite, non-zero vector."""
    # Without a match, array_contains returns null if the array contains a null, so this also drops those vectors.
    no_nan_or_null = "NOT array_contains(embedding, float('nan'))"
    max_abs = "greatest(double(array_max(embedding)), -double(array_min(embedding)))"
    valid_df = rows.where(
        f"vec_id IS NOT NULL AND {no_nan_or_null} AND {max_abs} > 0 AND {max_abs} < double('inf')"
    )
    return valid_df.selectExpr("bigint(vec_id) AS vec_id", "embedding AS vector")


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    count: int = 20,
    recall: float = 0.94,
    tables: Sequence[int] = (2, 3, 4),
    max_probes: int = 1024,
    tuning_queries: int = 200,
    tile_bytes: int = 8 << 20,
    seed: int = 0,
    costs: bool = False,
) -> DataFrame:
    """Find the ``count`` approximate nearest neighbours in ``rows`` for each of ``queries``, both (vec_id, embedding).

    Returns (query_id, rank, vec_id, score), where the score is the exact inner product in double precision and ties
    are broken by the smaller id. A query never matches its own id. Setting ``costs`` adds ``n_scored``, the number of
    rows scored against the query, and ``tuned_recall``.

    Every row is hashed into every table, and a row that collides with a query in several tables is scored only in the
    first. The number of ``tables``, their hashes, the slot width and the number of probes (up to ``max_probes``) are
    tuned on a hash-based sample of ``tuning_queries`` queries and as many rows. The cheapest configuration that reaches
    the target ``recall`` of those queries' exact neighbours is used. If none does, the search falls back to brute
    force, as it does for any query with too few candidates. The speedup from LSH depends on how well neighbours are
    separated from other rows.

    Rows and queries are dropped if their id is null, or their vector is null, zero, or has a null or non-finite
    component. Shorter vectors are zero-padded. Duplicate rows count once. Other columns are ignored, and the result is
    empty if either input is empty.
    """
    corpus = _Corpus.of(rows, count, tile_bytes)
    query_df = filter_valid_vectors(queries).toDF("query_id", "vector")
    tuning_sample = _build_tuning_sample(corpus, query_df, tuning_queries, seed)
    lsh = tuning_sample and tuning_sample.cheapest(recall, tables, max_probes, seed)
    ranked_df = _ranked(
        _lsh_search(corpus, query_df, lsh) if lsh else corpus.exhaustive(query_df)
    )
    return (
        ranked_df.withColumn("tuned_recall", F.lit(lsh.recall if lsh else 1.0))
        if costs
        else ranked_df[_RESULT_COLUMNS]
    )


def _lsh_search(corpus: "_Corpus", query_df: DataFrame, lsh: HashTables) -> DataFrame:
    num_tables = len(lsh)
    count = corpus.count
    dimension = corpus.dimension
    num_cells = num_tables * corpus.cells

    def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = lsh.buckets(as_matrix(batch["vector"], dimension))
            yield batch.append_column(
                "buckets",
                to_list_array(np.arange(len(batch) + 1) * num_tables, buckets.ravel()),
            )

    def explode_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in spans(
                np.full(len(batch), num_tables * len(lsh.probes)), PROBE_BATCH_SIZE
            ):
                yield _explode_probed_cells(batch[span], lsh, num_cells, dimension)

    index = stage(
        corpus.vectors.mapInArrow(
            add_buckets, f"{corpus.vectors.schema.toDDL()}, buckets array<long>"
        )
    )
    entries = index.frame.selectExpr(
        "vec_id", "vector", "explode(buckets) AS bucket"
    ).selectExpr("*", f"pmod(shiftright(bucket, {_WEAK_BITS}), {num_cells}) AS cell")
    probes = stage(
        query_df.mapInArrow(explode_by_cell, f"{query_df.schema.toDDL()}, cell long")
    )
    candidates = stage(corpus.search(entries, probes.frame, lsh))
    index.discard()
    probes.discard()

    complete_df = candidates.frame.where(f"size(found) = {count}")
    incomplete = stage(query_df.join(complete_df, "query_id", "left_anti"))
    return (
        complete_df.unionByName(corpus.exhaustive(incomplete.frame))
        if incomplete.rows
        else complete_df
    )


def exact_neighbours(
    rows: DataFrame, queries: DataFrame, count: int = 20, tile_bytes: int = 8 << 20
) -> DataFrame:
    """Run a tiled brute-force version of ``nearest_neighbours``, giving the ground truth for measuring recall."""
    query_df = filter_valid_vectors(queries).toDF("query_id", "vector")
    return _ranked(_Corpus.of(rows, count, tile_bytes).exhaustive(query_df))[
        _RESULT_COLUMNS
    ]


@dataclass(frozen=True)
class _Corpus:
    """The valid ``vectors`` and their statistics, with methods to search them for the top ``count`` matches."""

    vectors: DataFrame
    size: int
    dimension: int
    longest: float
    count: int
    tile_rows: int

    @classmethod
    def of(cls, rows: DataFrame, count: int, tile_bytes: int) -> "_Corpus":
        vectors = filter_valid_vectors(rows)
        stats_df = vectors.selectExpr(
            "count(*)", "coalesce(max(size(vector)), 1)", f"max({_NORM_EXPR})"
        )
        size, dimension, max_norm = stats_df.first()
        return cls(
            vectors,
            size,
            dimension,
            max_norm,
            count,
            max(1, tile_bytes // (8 * dimension)),
        )

    @property
    def cells(self) -> int:
        """The number of cells per hash table."""
        return math.ceil(self.size / self.tile_rows)

    def exhaustive(self, queries: DataFrame) -> DataFrame:
        """Run a brute-force search by assigning all rows to a single bucket."""
        height = self.cells
        width = math.ceil(queries.count() / self.tile_rows)
        grid_exprs = "0L AS cell", f"{height}L AS height", f"{width}L AS width"
        entries = self.vectors.selectExpr("*", "0L AS bucket", *grid_exprs).where(
            _VISITED_CELL_FILTER
        )
        return self._best(
            entries,
            queries.selectExpr("*", *grid_exprs).where(_VISITED_CELL_FILTER),
            height,
        )

    def search(
        self, entries: DataFrame, probes: DataFrame, lsh: HashTables
    ) -> DataFrame:
        """Return each query's top ``entries`` from the cells of its ``probes``, as the sorted array ``found``."""
        tagged_df = union_by_name(
            entries.selectExpr("cell", "true AS is_entry"),
            probes.selectExpr("cell", "false AS is_entry"),
        )
        grids = aggregate_by(
            tagged_df,
            "cell",
            height=f"ceil(count_if(is_entry) / {self.tile_rows})",
            width=f"ceil(count_if(NOT is_entry) / {self.tile_rows})",
        )
        grids = stage(
            grids, keep=_VISITED_CELL_FILTER, most_lists="coalesce(sum(height), 0)"
        )
        entries, probes = (
            lookup_join(df, grids, "cell", rescan=True) for df in (entries, probes)
        )
        return self._best(entries, probes, grids.measures["most_lists"], lsh)

    def _best(
        self,
        entries: DataFrame,
        probes: DataFrame,
        max_lists_per_query: int,
        lsh: HashTables | None = None,
    ) -> DataFrame:
        """Search every tile and merge each query's top-k lists, with salting if they could exceed a task's row budget."""
        count, dimension = self.count, self.dimension
        tiles = _group_by_tile(entries, "vec_id", "height", "width").cogroup(
            _group_by_tile(probes, "query_id", "width", "height")
        )
        candidates_df = tiles.applyInArrow(
            lambda rows, queries: top_k_in_tile(rows, queries, count, dimension, lsh),
            _CANDIDATES_SCHEMA,
        )
        # Duplicates are adjacent after sorting, which avoids array_distinct's pairwise comparison of structs.
        distinct_top_k = f"slice(filter(pairs, (pair, i) -> NOT pair <=> get(pairs, i - 1)), 1, {count})"
        top_k_expr = f"transform(array(sort_array(flatten(collect_list(found)))), pairs -> {distinct_top_k})[0]"
        merge_aggs = {"found": top_k_expr, "n_scored": "sum(n_scored)"}
        num_salts = math.ceil(
            max_lists_per_query * count / task_rows(entries.sparkSession)
        )
        if num_salts > 1:
            salted_df = candidates_df.selectExpr(
                "*", f"pmod(xxhash64(found), {num_salts}) AS lane"
            )
            candidates_df = aggregate_by(salted_df, ["query_id", "lane"], **merge_aggs)
        return aggregate_by(candidates_df, "query_id", **merge_aggs)


def _group_by_tile(
    rows: DataFrame, key: str, hash_axis: str, replicate_axis: str
) -> GroupedData:
    """Group ``rows`` by tile, hash-partitioning along one axis of their cell's grid and replicating along the other."""
    # Both sides may come from the same table, so re-alias the columns to avoid ambiguous references in the cogroup.
    tiled_df = rows.selectExpr(
        *(
            f"{name} AS {name}"
            for name in rows.columns
            if name not in (hash_axis, replicate_axis)
        ),
        f"pmod(xxhash64({key}), {hash_axis}) AS {hash_axis}_at",
        f"explode(sequence(0, {replicate_axis} - 1)) AS {replicate_axis}_at",
    )
    return tiled_df.groupBy("cell", "height_at", "width_at")


def _build_tuning_sample(
    corpus: _Corpus, query_df: DataFrame, sample_size: int, seed: int
) -> TuningSample | None:
    """Sample queries with their exact neighbours, plus as many corpus rows. Return None if there are no neighbours."""
    sampled_queries = stage(
        query_df.orderBy(F.expr(f"xxhash64({seed}, query_id, vector)")).limit(
            sample_size
        )
    ).frame
    ground_truth = corpus.exhaustive(sampled_queries).selectExpr(
        "query_id", "explode(found.vec_id) AS vec_id"
    )
    pairs = aggregate_by(
        corpus.vectors.join(F.broadcast(ground_truth), "vec_id"),
        ["query_id", "vec_id"],
        vector="max(vector)",
    )
    pairs = pairs.toArrow().sort_by(
        [("query_id", "ascending"), ("vec_id", "ascending")]
    )
    if not len(pairs):
        return None
    neighbours = [
        as_matrix(pairs["vector"][run], corpus.dimension)
        for run in iter_equal_runs(pairs["query_id"].to_numpy())
    ]
    sampled_queries = sampled_queries.toArrow()
    vectors_by_id = dict(
        zip(
            sampled_queries["query_id"].to_pylist(),
            as_matrix(sampled_queries["vector"], corpus.dimension),
        )
    )
    queries = np.array(
        [vectors_by_id[query_id] for query_id in pairs["query_id"].unique().to_pylist()]
    )
    sampled_rows = (
        corpus.vectors.orderBy(F.expr(f"xxhash64({seed + 1}, vec_id, vector)"))
        .limit(sample_size)
        .toArrow()
    )
    sampled_rows = as_matrix(sampled_rows["vector"], corpus.dimension)
    return TuningSample(
        queries,
        neighbours,
        sampled_rows,
        corpus.longest,
        corpus.size,
        query_df.count(),
        corpus.cells,
    )


def _explode_probed_cells(
    queries: pa.RecordBatch, lsh: HashTables, num_cells: int, dimension: int
) -> pa.RecordBatch:
    """Return one row per query and distinct ``cell`` containing a bucket that the query probes."""
    buckets = lsh.probed_buckets(as_matrix(queries["vector"], dimension)).reshape(
        len(queries), -1
    )
    query_cell_keys = np.unique(
        np.arange(len(queries))[:, None] * num_cells
        + (buckets >> _WEAK_BITS) % num_cells
    )
    return queries.take(query_cell_keys // num_cells).append_column(
        "cell", pa.array(query_cell_keys % num_cells)
    )


def _ranked(candidates_df: DataFrame) -> DataFrame:
    exploded_df = candidates_df.selectExpr(
        "query_id", "n_scored", "posexplode(found) AS (place, pair)"
    )
    return exploded_df.selectExpr(
        "query_id",
        "place + 1 AS rank",
        "pair.vec_id",
        "0D - pair.loss AS score",
        "n_scored",
    )
