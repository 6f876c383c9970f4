"""Matrix factorization by alternating least squares (ALS), for any number of ids and any degree of skew.

With one side fixed, an id's factors solve normal equations that are sums over its observations. Users are partitioned
into blocks once. In each iteration, a block fetches each item vector it needs once, solves for its users, and
pre-aggregates their contributions ("shares") to the item equations. This avoids shuffling a vector per observation,
and a hot item receives one partial sum per block. When items have most of their observations in a single block (their
home block), they are solved in that block and its partial sums are not shuffled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cotaste.frames import union_by_name, aggregate_by
from cotaste.models.blocks import UserBlocks
from cotaste.scaling.joins import single_pass_join, lookup_join
from cotaste.scaling.staging import Staged, adopt, stage, ensure_staged, staging_scope
from cotaste.sources.tables import write_table

_BIAS_PENALTY = 5.0
# ``kind`` is ``share`` (part of an id's normal equations), ``user`` (user weights) or ``gram`` (a block's Gram matrix).
_RESULT_SCHEMA = "kind string, id long, home int, w array<double>"
_WEIGHTS_SCHEMA = "id long, w array<double>"

Batches = Iterator[pa.RecordBatch]
BlockTask = Callable[[pa.Table, pa.Table], pa.Table]
# Maps the fixed side's weights and the observed values to training examples: features followed by the target.
ExampleBuilder = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Factors:
    """Latent factor tables: ``users`` (user_id, factors, ...) and ``items`` (item_id, factors, ...)."""

    users: DataFrame
    items: DataFrame

    def save(self, path: str) -> "Factors":
        """Write both tables under ``path`` and return factors backed by the written files."""
        return Factors(
            write_table(self.users, f"{path}/users"),
            write_table(self.items, f"{path}/items"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Factors":
        return cls(
            spark.read.parquet(f"{path}/users"), spark.read.parquet(f"{path}/items")
        )


@dataclass(frozen=True)
class _SolverTasks:
    """Solver functions that run on the executors, where they require only NumPy and Arrow."""

    solve_block: Callable[..., BlockTask]
    condense: Callable[[Batches], Batches]
    solve_shares: Callable[[Batches], Batches]


@dataclass(frozen=True)
class _LossSpec:
    """Regularized squared-error loss over ``examples``.

    ``fixed`` is a constant penalty, ``per_row`` a penalty per observation, and ``unobserved`` the weight of
    unobserved pairs.
    """

    examples: ExampleBuilder
    fixed: np.ndarray
    per_row: np.ndarray
    unobserved: float = 0.0

    def tasks(
        self, vectors: DataFrame | None, block_grams: DataFrame | None = None
    ) -> _SolverTasks:
        """Build the tasks that solve one side, given the fixed side's ``vectors`` and per-block Gram matrices."""
        gram = np.zeros(self.fixed.shape)
        if self.unobserved and vectors is not None:
            gram += _gram_matrix(vectors, len(gram))
        if self.unobserved and block_grams is not None:
            entries = aggregate_by(
                block_grams.selectExpr("posexplode(w) AS (place, cell)"),
                "place",
                cell="sum(cell)",
            )
            for index, value in entries.collect():
                gram.flat[index] += value
        return _make_least_squares_tasks(
            self.examples, self.fixed + self.unobserved * gram, self.per_row
        )


class FactorTrainer:
    """ALS trainer that prepares observations (user_id, item_id, value), one per pair, once for multiple fits.

    Weights are initialized from a hash of the ids, so results do not depend on partitioning or size limits.
    """

    def __init__(self, observations: DataFrame | Staged):
        self.blocks = UserBlocks(ensure_staged(observations))

    def fit_values(self, rank: int, regularization: float, passes: int = 4) -> Factors:
        """Fit an explicit-feedback model: value = user ``bias`` + item ``bias`` + dot product of their ``factors``.

        The L2 penalty on an id's factors is ``regularization`` times its number of observations.
        """

        def build_examples(weights: np.ndarray, values: np.ndarray) -> np.ndarray:
            return np.column_stack(
                [np.ones(len(values)), weights[:, 1:], values - weights[:, 0]]
            )

        loss = _LossSpec(
            build_examples,
            np.diag([_BIAS_PENALTY] + [0] * rank),
            np.diag([0] + [regularization] * rank),
        )
        init_expr = _random_vector_expr(rank + 1)
        return Factors(
            *self._alternate(
                init_expr,
                passes,
                loss,
                f"slice(w, 2, {rank}) AS factors",
                "w[0] AS bias",
            )
        )

    def fit_presence(
        self, rank: int, regularization: float, confidence: float, passes: int = 4
    ) -> Factors:
        """Fit implicit-feedback ``factors`` whose dot product approximates 1 for observed pairs and 0 for the rest.

        Observed pairs have weight 1 + ``confidence`` and unobserved pairs have weight 1.
        """
        init_expr, loss = self._presence(rank, regularization, confidence)
        return Factors(*self._alternate(init_expr, passes, loss, "w AS factors"))

    def fit_item_presence(
        self, rank: int, regularization: float, confidence: float, passes: int = 4
    ) -> DataFrame:
        """Return the item factors of ``fit_presence`` without materializing factors for users that fit in a block."""
        init_expr, loss = self._presence(rank, regularization, confidence)
        return self._alternate(
            init_expr, passes, loss, "w AS factors", with_users=False
        )[0]

    def _presence(
        self, rank: int, regularization: float, confidence: float
    ) -> tuple[str, _LossSpec]:
        """Return the SQL expression for the initial item weights and the loss used by ``fit_presence``."""

        def build_examples(weights: np.ndarray, values: np.ndarray) -> np.ndarray:
            return np.column_stack([weights, np.full(len(values), 1 + 1 / confidence)])

        loss = _LossSpec(
            build_examples,
            np.zeros((rank, rank)),
            np.eye(rank) * regularization / confidence,
            1 / confidence,
        )
        # Initialize items along a shared first axis, scaled by popularity. Otherwise the long tail of rare
        # items would outweigh the popular ones in early iterations, increasingly so for larger catalogues.
        scale_expr = f"sqrt(observations / {self.blocks.items.measures['most']})"
        init_expr = f"transform({_random_vector_expr(rank, first=1)}, value -> value * {scale_expr})"
        return init_expr, loss

    def _alternate(
        self,
        init_expr: str,
        passes: int,
        loss: _LossSpec,
        *columns: str,
        with_users=True,
    ) -> list[DataFrame]:
        """Run ``passes`` ALS iterations and select ``columns`` from the user (if requested) and item weights."""
        items = self.blocks.items.frame.withColumnRenamed("item_id", "id")
        weights = [stage(items.selectExpr("id", f"{init_expr} AS w"))]
        with self.blocks.dealt() as users:
            for remaining in reversed(range(passes)):
                previous = weights[-1]
                with staging_scope() as scope:
                    weights = list(
                        map(
                            scope.keep,
                            self._pass(
                                users, previous, loss, with_users and not remaining
                            ),
                        )
                    )
                previous.discard()
        sides = zip(("user", "item") if with_users else ("item",), map(adopt, weights))
        return [
            table.frame.selectExpr(f"id AS {side}_id", *columns)
            for side, table in sides
        ]

    def _pass(
        self, users: DataFrame, items: Staged, loss: _LossSpec, with_users: bool
    ) -> list[Staged]:
        """Run one ALS iteration and return the user weights (id, w), if requested, and the updated item weights."""
        tasks = loss.tasks(vectors=items.frame)
        solve_locally = self.blocks.mostly_home
        routed = single_pass_join(items.frame, self.blocks.routes, "id")
        if solve_locally:
            routed = routed.persist()
        item_vectors = routed.selectExpr("explode(blocks) AS block", "id", "home", "w")
        results = self._in_blocks(
            users,
            item_vectors,
            tasks.solve_block(with_users, emit_local=not solve_locally),
            _RESULT_SCHEMA,
        )
        if with_users or loss.unobserved:
            results = results.persist()
        try:
            partials, user_weights, heavy_weights = (
                results.where("kind = 'share'"),
                results.where("kind = 'user'"),
                None,
            )
            if self.blocks.heavy:
                heavy_weights = self._solved(
                    self._heavy_shares("user_id", "item_id", items, tasks), tasks
                )
                partials = union_by_name(
                    partials,
                    self._heavy_shares("item_id", "user_id", heavy_weights, tasks),
                )
                user_weights = union_by_name(user_weights, heavy_weights.frame)
            item_tasks = loss.tasks(
                heavy_weights and heavy_weights.frame, results.where("kind = 'gram'")
            )
            if solve_locally:
                # Solving a block's users again shuffles less data than sending their partial sums to the same block.
                block_inputs = union_by_name(
                    item_vectors, partials.selectExpr("home AS block", "id", "w")
                )
                next_items = stage(
                    self._in_blocks(
                        users,
                        block_inputs,
                        _make_local_item_solver(tasks, item_tasks),
                        _WEIGHTS_SCHEMA,
                    )
                )
            else:
                next_items = self._solved(partials, item_tasks)
            return (
                [stage(user_weights.select("id", "w")), next_items]
                if with_users
                else [next_items]
            )
        finally:
            results.unpersist()
            routed.unpersist()

    def _in_blocks(
        self, users: DataFrame, rows: DataFrame, task: BlockTask, schema: str
    ) -> DataFrame:
        """Cogroup ``users`` and ``rows`` by block and apply ``task``, without shuffling ``users``."""
        partitioned = rows.repartitionById(self.blocks.tasks, "block")
        return (
            users.groupBy("block")
            .cogroup(partitioned.groupBy("block"))
            .applyInArrow(task, schema)
        )

    def _heavy_shares(
        self, id_col: str, other_col: str, other_weights: Staged, tasks: _SolverTasks
    ) -> DataFrame:
        """Compute partial normal equations per ``id_col`` from the observations of users too large for a block."""
        rows = lookup_join(
            self.blocks.heavy,
            other_weights.select(f"id AS {other_col}", "w"),
            other_col,
        )
        partials = rows.selectExpr(f"bigint({id_col}) AS id", "w", "value").mapInArrow(
            tasks.condense, _RESULT_SCHEMA
        )
        home_expr = f"int(pmod(xxhash64(id), {self.blocks.count}))"
        if id_col == "item_id":
            partials = single_pass_join(
                partials.drop("home"),
                self.blocks.routes.select("id", "home"),
                "id",
                "left",
            )
            home_expr = f"coalesce(home, {home_expr})"
        return partials.selectExpr("id", f"{home_expr} AS home", "w")

    def _solved(self, partials: DataFrame, tasks: _SolverTasks) -> Staged:
        """Sum each id's partial normal equations and solve for its weights (id, w)."""
        partitioned = (
            partials.select("id", "home", "w")
            .repartitionById(self.blocks.tasks, "home")
            .sortWithinPartitions("id")
        )
        return stage(partitioned.mapInArrow(tasks.solve_shares, _WEIGHTS_SCHEMA))


def _make_local_item_solver(
    user_tasks: _SolverTasks, item_tasks: _SolverTasks
) -> BlockTask:
    """Build a task that solves items in their home block, from the block's users and its shuffled input rows.

    Input rows with a ``home`` are the vectors of those users' items; the rest are partial sums computed elsewhere.
    """
    compute_local_partials = user_tasks.solve_block(False, emit_remote=False)
    solve_partials = item_tasks.solve_shares
    schema = pa.schema({"id": pa.int64(), "w": pa.list_(pa.float64())})

    def task(users: pa.Table, block_inputs: pa.Table) -> pa.Table:
        parts = [block_inputs.filter(block_inputs["home"].is_null())]
        if len(users):
            parts.append(
                compute_local_partials(
                    users, block_inputs.filter(block_inputs["home"].is_valid())
                )
            )
        partials = pa.concat_tables(
            part.select(schema.names).cast(schema) for part in parts
        ).sort_by("id")
        return pa.Table.from_batches(
            [batch for batch in solve_partials(partials.to_batches()) if len(batch)],
            schema,
        )

    return task


def _random_vector_expr(dim: int, first: float | None = None) -> str:
    """Return SQL for ``dim`` small pseudorandom values seeded by ``id``, optionally fixing the ``first`` one."""
    values = [
        f"xxhash64({index}, id) / {2.0**63}D" if index or first is None else first
        for index in range(dim)
    ]
    return f"array({', '.join(f'{value} / {dim**0.5}D' for value in values)})"


def _make_least_squares_tasks(
    build_examples: ExampleBuilder,
    fixed_penalty: np.ndarray,
    row_penalty: np.ndarray,
    chunk_size: int = 2048,
) -> _SolverTasks:
    """Build tasks for normal equations with ``fixed_penalty`` added once and ``row_penalty`` once per observation.

    A partial result is either a single example or, when more compact, the count of several examples followed by the
    upper triangle of their summed outer products.
    """
    dim = len(fixed_penalty)
    upper = np.triu_indices(dim + 1)
    packed_size = 1 + len(upper[0])
    packed_index = np.zeros((dim + 1, dim + 1), int)
    packed_index[upper] = packed_index.T[upper] = np.arange(1, packed_size)

    def to_matrix(lists: pa.Array, num_columns: int) -> np.ndarray:
        return lists.flatten().to_numpy().reshape(len(lists), num_columns)

    def to_list_array(matrix: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32),
            matrix.ravel(),
        )

    def make_batch(
        kind: str, ids: np.ndarray, home_blocks: np.ndarray, values: np.ndarray
    ) -> pa.RecordBatch:
        columns = (
            pa.repeat(kind, len(ids)),
            ids.astype(np.int64),
            home_blocks.astype(np.int32),
            to_list_array(values),
        )
        return pa.record_batch(list(columns), ["kind", "id", "home", "w"])

    def pack_outer_products(examples: np.ndarray) -> np.ndarray:
        columns = examples.T.copy()
        return np.vstack(
            [np.ones(len(examples)), columns[upper[0]] * columns[upper[1]]]
        )

    def sum_by_id(
        chunks: Iterator[tuple[np.ndarray, np.ndarray]],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield distinct ids and their sums from chunks of sorted ids, each id with a column of packed products."""
        ids = np.empty(0, np.int64)
        sums = np.empty((0, packed_size))
        for keys, products in chunks:
            chunk_ids, starts = np.unique(keys, return_index=True)
            chunk_sums = np.add.reduceat(products, starts, axis=1).T
            if len(ids) and ids[-1] == chunk_ids[0]:
                chunk_sums[0] += sums[-1]
                ids, sums = ids[:-1], sums[:-1]
            yield ids, sums
            ids, sums = chunk_ids, chunk_sums
        yield ids, sums

    def accumulate_equations(
        id_idx: np.ndarray,
        weights: np.ndarray,
        other_idx: np.ndarray,
        values: np.ndarray,
    ) -> Iterator[tuple]:
        slices = (
            slice(start, start + chunk_size)
            for start in range(0, len(id_idx), chunk_size)
        )
        return sum_by_id(
            (
                id_idx[rows],
                pack_outer_products(
                    build_examples(weights[other_idx[rows]], values[rows])
                ),
            )
            for rows in slices
        )

    def solve(sums: np.ndarray) -> np.ndarray:
        counts = sums[:, :1, None]
        equations = sums[:, packed_index[:-1]]
        return np.linalg.solve(
            equations[:, :, :-1] + fixed_penalty + counts * row_penalty,
            equations[:, :, -1:],
        )[:, :, 0]

    def compute_partials(
        ids: np.ndarray,
        home_blocks: np.ndarray,
        id_idx: np.ndarray,
        *observations: np.ndarray,
    ) -> Batches:
        weights, other_idx, values = observations
        is_raw = np.bincount(id_idx)[id_idx] * (dim + 1) <= packed_size
        examples = build_examples(weights[other_idx[is_raw]], values[is_raw])
        yield make_batch(
            "share", ids[id_idx[is_raw]], home_blocks[id_idx[is_raw]], examples
        )
        order = np.flatnonzero(~is_raw)[np.argsort(id_idx[~is_raw], kind="stable")]
        for indices, sums in accumulate_equations(
            id_idx[order], weights, other_idx[order], values[order]
        ):
            yield make_batch("share", ids[indices], home_blocks[indices], sums)

    def make_block_solver(
        with_users: bool, emit_local: bool = True, emit_remote: bool = True
    ) -> BlockTask:
        """Build a task that solves a block's users and emits their contributions to the item equations.

        ``emit_local`` covers items whose home is this block; ``emit_remote`` covers the rest and the Gram matrix.
        """

        def task(users: pa.Table, items: pa.Table) -> pa.Table:
            users = users.sort_by("user_id")
            items = items.sort_by("id")
            ids = items["id"].to_numpy()
            vectors = to_matrix(items["w"].combine_chunks(), dim)
            item_lists = users["item_id"].combine_chunks()
            values = users["value"].combine_chunks().flatten().to_numpy()
            user_idx = item_lists.value_parent_indices().to_numpy()
            item_idx = np.searchsorted(ids, item_lists.flatten().to_numpy())
            user_weights = np.vstack(
                [
                    solve(sums)
                    for _, sums in accumulate_equations(
                        user_idx, vectors, item_idx, values
                    )
                ]
            )
            home_blocks = items["home"].to_numpy()
            mask = np.where(
                home_blocks == users["block"][0].as_py(), emit_local, emit_remote
            )[item_idx]
            results = list(
                compute_partials(
                    ids,
                    home_blocks,
                    item_idx[mask],
                    user_weights,
                    user_idx[mask],
                    values[mask],
                )
            )
            if emit_remote:
                gram = np.einsum("ui,uj->ij", user_weights, user_weights).reshape(1, -1)
                results.append(make_batch("gram", np.zeros(1), np.zeros(1), gram))
            if with_users:
                results.append(
                    make_batch(
                        "user",
                        users["user_id"].to_numpy(),
                        np.zeros(len(users)),
                        user_weights,
                    )
                )
            return pa.Table.from_batches(
                [batch for batch in results if len(batch)], results[0].schema
            )

        return task

    def pre_aggregate(batches: Batches) -> Batches:
        for batch in batches:
            ids, id_idx = np.unique(batch["id"].to_numpy(), return_inverse=True)
            observations = (
                to_matrix(batch["w"], dim),
                np.arange(len(batch)),
                batch["value"].to_numpy(),
            )
            yield from compute_partials(ids, np.zeros(len(ids)), id_idx, *observations)

    def decode_partials(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        is_raw = batch["w"].value_lengths().to_numpy() < packed_size
        products = np.empty((packed_size, len(batch)))
        products[:, is_raw] = pack_outer_products(
            to_matrix(batch["w"].filter(is_raw), dim + 1)
        )
        products[:, ~is_raw] = to_matrix(batch["w"].filter(~is_raw), packed_size).T
        return batch["id"].to_numpy(), products

    def solve_partials(batches: Batches) -> Batches:
        chunks = (
            batch[start : start + chunk_size]
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        )
        for ids, sums in sum_by_id(map(decode_partials, chunks)):
            yield pa.record_batch({"id": ids, "w": to_list_array(solve(sums))})

    return _SolverTasks(make_block_solver, pre_aggregate, solve_partials)


def _gram_matrix(weights: DataFrame, rank: int) -> np.ndarray:
    """Return the Gram matrix: the sum of the outer products of all vectors ``w``."""
    rows = weights.selectExpr("w", "posexplode(w) AS (place, value)")
    sums = aggregate_by(
        rows,
        "place",
        cells=f"array({', '.join(f'sum(value * w[{k}])' for k in range(rank))})",
    )
    return np.array(
        [row.cells for row in sorted(sums.collect())] or np.zeros((rank, rank))
    )
