"""Scoring: the sparse product of ratings and the normalised co-occurrence matrix.

A rating r of item i and a cell (i, j, cnt) give the candidate j the term (r * cnt) / total(j), where
total(j) is the sum of the candidate's own row. Each term is rounded to two decimals, and a user's
score for j is the exact sum of those rounded terms.

Terms outnumber ratings by a factor of the matrix row length, so the plan avoids shuffling them:
ratings are shuffled by user once, and terms are generated, summed and filtered within that stage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.frames import ITEM_PAIR_KEYS, USER_ITEM_KEYS, union_by_name, aggregate_by
from cotaste.functions.numbers import round_to_hundredths
from cotaste.operators.matrix import cooccurrence, with_totals
from cotaste.scaling.budgets import task_count, task_rows
from cotaste.scaling.groups import split_heavy_groups
from cotaste.scaling.joins import fan_out, lookup_join, select_hot_keys, tiled_join
from cotaste.scaling.pairs import max_light_group_size
from cotaste.scaling.staging import Staged, stage, ensure_staged

# Multiply before dividing: a precomputed weight cnt / total can differ in the last bit and flip a tie.
RAW_TERM = "(rating * cnt) / total"

_ROUNDED_SUM = {
    "hundredths": f"sum({round_to_hundredths('raw_term')} * (times * copies))"
}
_SCORE_EXPR = "hundredths / 100D AS score"

# Placeholder block for a seen pair: a single candidate that contributes zero to the sums.
_SEEN_BLOCK = "struct(array(seen_item) AS items, array(0L) AS counts, array(1L) AS totals, 0L AS copies)"

# A cell with small values is bit-packed into 64 bits: 36 for its item, 20 for its total and 8 for its count.
_IS_PACKABLE = f"item_b BETWEEN {-(2**35)} AND {2**35 - 1} AND total BETWEEN 0 AND {2**20 - 1} AND cnt BETWEEN 0 AND 255"
_PACKED_CELL_EXPR = "shiftleft(bigint(item_b), 28) | shiftleft(bigint(total), 8) | cnt"
_CELL_ITEM_TEMPLATE = "IF(place < size({counts}), cell, shiftright(cell, 28))"
_UNPACKED_CELL_COLUMNS = (
    f"{_CELL_ITEM_TEMPLATE.format(counts='counts')} AS item_id",
    "IF(place < size(counts), counts[place], cell & 255) AS cnt",
    f"IF(place < size(counts), totals[place], shiftright(cell, 8) & {2**20 - 1}) AS total",
)

# The ``fetched`` block, filtered to cells whose item is in ``wanted``.
_FILTERED_BLOCK = f"""struct(
    filter(fetched.items, (cell, place) -> array_contains(wanted, {_CELL_ITEM_TEMPLATE.format(counts="fetched.counts")})) items,
    filter(fetched.counts, (cnt, place) -> array_contains(wanted, fetched.items[place])) counts,
    filter(fetched.totals, (total, place) -> array_contains(wanted, fetched.items[place])) totals,
    fetched.copies)"""


def join_candidate_cells(ratings: DataFrame, cells: DataFrame) -> DataFrame:
    """Join each rating to every cell in its item's row, as ``source_item`` and the candidate ``item_id``.

    Duplicates on either side multiply the output; a ``seq`` column that distinguishes them lets them spread over tasks.
    """
    source_ratings = ratings.withColumnsRenamed(
        {"item_id": "source_item", "seq": "rating_seq"}
    )
    candidate_cells = cells.withColumnsRenamed(
        {"item_a": "source_item", "item_b": "item_id", "seq": "cell_seq"}
    )
    value_columns = [
        column for column in cells.columns if column not in (*ITEM_PAIR_KEYS, "seq")
    ]
    return fan_out(source_ratings, candidate_cells, "source_item").select(
        "user_id", "source_item", "item_id", "rating", *value_columns
    )


def weighted_terms(ratings: DataFrame, cells: DataFrame) -> DataFrame:
    """Return every scoring term as an unrounded ``raw_term``, along with its input values."""
    return join_candidate_cells(ratings, with_totals(cells)).selectExpr(
        "*", f"{RAW_TERM} AS raw_term"
    )


def with_rounded_terms(terms: DataFrame) -> DataFrame:
    """Add ``term_hundredths``: ``raw_term`` rounded as it is for scoring, or null on 64-bit overflow."""
    # Scale the integer part with integer arithmetic, which stays exact where a double would lose precision.
    with_fraction = terms.selectExpr("*", "raw_term - rint(raw_term) AS fraction")
    scaled_integer_part = "try_multiply(try_cast(rint(raw_term) AS bigint), 100)"
    return with_fraction.selectExpr(
        *terms.columns,
        f"try_add({scaled_integer_part}, try_cast({round_to_hundredths('fraction')} AS bigint)) AS term_hundredths",
    )


class Scorer:
    """Scores ratings against a prepared co-occurrence matrix.

    ``cells`` may have a ``copies`` column with each cell's multiplicity. ``totals`` (item_id, total)
    defaults to the cells' row sums; pass the full matrix's totals if the cells are pruned.
    """

    def __init__(
        self, cells: DataFrame | Staged, totals: DataFrame | Staged | None = None
    ):
        self.cells = ensure_staged(cells)
        if "copies" not in self.cells.frame.columns:
            self.cells = self.cells.select("*", "1L AS copies")
        cells_by_item = self.cells.frame.withColumnRenamed("item_a", "item_id")
        self._row_sizes = stage(
            aggregate_by(
                cells_by_item, "item_id", total="sum(cnt * copies)", degree="count(*)"
            ),
            longest="coalesce(max(degree), 0)",
            typical="coalesce(ceil(sum(pow(degree, 2)) / sum(degree)), 1)",
        )
        self._totals = self._row_sizes if totals is None else ensure_staged(totals)
        self._block_cells = max_light_group_size(cells_by_item)
        self._blocks = stage(self._packed_rows())

    @classmethod
    def from_ratings(cls, ratings: DataFrame) -> "Scorer":
        """Build a scorer from the co-occurrence matrix of ``ratings``."""
        return cls(cooccurrence(ratings))

    @classmethod
    def from_stored(cls, cells: DataFrame) -> "Scorer":
        """The scorer for a matrix from elsewhere. A repeated cell gives separate terms, each rounded alone."""
        return cls(aggregate_by(cells, [*ITEM_PAIR_KEYS, "cnt"], copies="count(*)"))

    def scores(self, ratings: DataFrame, seen: DataFrame | None = None) -> DataFrame:
        """Return the ``score`` of every user-candidate pair that has a term, excluding the pairs in ``seen``."""
        return self.score_hundredths(ratings, seen).selectExpr(
            *USER_ITEM_KEYS, _SCORE_EXPR
        )

    def score_hundredths(
        self, ratings: DataFrame, seen: DataFrame | None = None
    ) -> DataFrame:
        """Like ``scores``, but return integer ``hundredths``, which can be summed exactly across runs."""
        return (
            self._sum_terms(ratings, seen, **_ROUNDED_SUM)
            .where("unseen")
            .drop("unseen")
        )

    def marked_scores(self, ratings: DataFrame, seen: DataFrame) -> DataFrame:
        """Like ``scores``, but keep the pairs in ``seen`` and add an ``unseen`` flag that is false for them."""
        sums = self._sum_terms(
            ratings, seen, **_ROUNDED_SUM, has_term="some(seen_item IS NULL)"
        )
        return sums.where("has_term").selectExpr(*USER_ITEM_KEYS, _SCORE_EXPR, "unseen")

    def unrounded_scores(
        self, ratings: DataFrame, seen: DataFrame | None = None
    ) -> DataFrame:
        """Like ``scores``, but without rounding the terms."""
        sums = self._sum_terms(
            ratings, seen, score="sum(rating * cnt * (times * copies)) / max(total)"
        )
        return sums.where("unseen").drop("unseen")

    def contributions(self, ratings: DataFrame, shortlists: DataFrame) -> DataFrame:
        """Return the ``hundredths`` that each ``source_item`` adds to the score of each item in users' ``shortlists``."""
        items_by_user = aggregate_by(
            shortlists, "user_id", wanted="collect_list(item_id)"
        )
        rows = stage(
            lookup_join(
                _select_source_ratings(ratings), items_by_user, "user_id", rescan=True
            )
        ).frame
        return union_by_name(
            *(
                aggregate_by(
                    terms.where("array_contains(wanted, item_id)"),
                    [*USER_ITEM_KEYS, "source_item"],
                    **_ROUNDED_SUM,
                )
                for terms in self._terms_by_user(rows)
            )
        )

    def _packed_rows(self) -> DataFrame:
        """Pack the matrix into (source_item, block) rows, with each block's cells in parallel arrays.

        Long rows are hash-partitioned into several blocks to bound the block size. Bit-packed cells come last in
        ``items`` and have no entry in the other arrays.
        """
        cells = with_totals(self.cells, self._totals)
        part_expr = "0L"
        if self._row_sizes.measures["longest"] > self._block_cells:
            row_lengths = self._row_sizes.frame.selectExpr(
                "item_id AS item_a", "degree"
            )
            cells = lookup_join(
                cells,
                row_lengths.where(f"degree > {self._block_cells}"),
                "item_a",
                "left",
            )
            part_expr = f"pmod(xxhash64(item_b), coalesce(ceil(degree / {self._block_cells}), 1))"
        keyed = cells.selectExpr("*", "item_a AS source_item", f"{part_expr} AS part")
        packed = aggregate_by(
            keyed.repartition("source_item", "part"),
            ["source_item", "part", "copies"],
            wide=f"collect_list(IF({_IS_PACKABLE}, NULL, struct(item_b, cnt, total)))",
            narrow=f"collect_list(IF({_IS_PACKABLE}, {_PACKED_CELL_EXPR}, NULL))",
        )
        block_expr = "struct(concat(wide.item_b, narrow) AS items, wide.cnt AS counts, wide.total AS totals, copies)"
        return packed.selectExpr("source_item", f"{block_expr} AS block")

    def _sum_terms(
        self, ratings: DataFrame, seen: DataFrame | None, **sum_exprs: str
    ) -> DataFrame:
        """Aggregate the terms of each user-candidate pair with ``sum_exprs`` and add an ``unseen`` flag.

        Seen pairs are unioned into the ratings' shuffle and flag their candidate in the same aggregation.
        This avoids an anti join, which would shuffle the much larger scores.
        """
        rows = _select_source_ratings(ratings)
        if seen is not None:
            rows = union_by_name(
                rows, seen.selectExpr("user_id", "item_id AS seen_item")
            )
        aggregates = {**sum_exprs, "unseen": "every(seen_item IS NULL)"}
        return union_by_name(
            *(
                aggregate_by(terms, USER_ITEM_KEYS, **aggregates)
                for terms in self._terms_by_user(rows)
            )
        )

    def _terms_by_user(self, rows: DataFrame) -> list[DataFrame]:
        """Return the terms of light users, partitioned by user, followed by those of heavy users if there are any.

        A heavy user's duplicate rows are collapsed into counts and spread over all tasks; partial sums are merged later.
        """
        spark = rows.sparkSession
        terms_per_rating = self._row_sizes.measures["typical"]
        cost_expr = f"IF(seen_item IS NULL, {terms_per_rating}, 1)"
        hot_items = None
        if not self._blocks.fits_broadcast:
            hot_items = select_hot_keys(
                self._blocks.frame, rows.where("seen_item IS NULL"), "source_item"
            )
        user_split = split_heavy_groups(
            rows,
            "user_id",
            max(task_rows(spark), self._block_cells * terms_per_rating),
            cost_expr,
        )
        term_frames = [
            self._terms(
                user_split.light.selectExpr("*", "1L AS times"),
                hot_items,
                user_split.light_rows,
                ["user_id"],
            )
        ]
        if user_split.heavy is not None:
            heavy = stage(
                aggregate_by(user_split.heavy, rows.columns, times="count(*)"),
                terms=f"sum({cost_expr})",
            )
            partition_keys = ["user_id", "source_item", "rating", "seen_item"]
            term_frames.append(
                self._terms(
                    heavy.frame, hot_items, heavy.measures["terms"], partition_keys
                )
            )
        return term_frames

    def _terms(
        self,
        rows: DataFrame,
        hot_items: DataFrame | None,
        term_count: int,
        partition_keys: list[str],
    ) -> DataFrame:
        """Return one row per term and per seen pair, partitioned by ``partition_keys``.

        If ``hot_items`` is None, the whole matrix is broadcast. Otherwise only those items' rows are
        broadcast, and all other ratings are joined to their item's blocks before the shuffle.
        """
        input_columns = rows.columns
        blocks = self._blocks.frame
        block_columns = "block"
        if hot_items is not None:
            cold_ratings = rows.where("seen_item IS NULL").join(
                hot_items, "source_item", "left_anti"
            )
            cold_blocks = blocks.join(
                hot_items, "source_item", "left_anti"
            ).withColumnRenamed("block", "fetched")
            cold_joined = tiled_join(
                cold_ratings,
                cold_blocks,
                "source_item",
                row_cost=self.cells.rows / self._blocks.rows,
            )
            rows = union_by_name(
                (
                    cold_joined.withColumn("fetched", F.expr(_FILTERED_BLOCK))
                    if "wanted" in input_columns
                    else cold_joined
                ),
                rows.join(hot_items, "source_item", "left_semi"),
                rows.where("seen_item IS NOT NULL"),
            )
            blocks = blocks.join(hot_items, "source_item", "left_semi")
            block_columns = "block, fetched"
        # In both cases ``blocks`` has been measured to fit within the broadcast limit.
        # Sorting by user keeps each user's running sums in the CPU cache during aggregation.
        return (
            rows.repartition(task_count(rows.sparkSession, term_count), *partition_keys)
            .sortWithinPartitions("user_id")
            .join(F.broadcast(blocks), "source_item", "left")
            .selectExpr(
                *input_columns,
                f"inline(array(coalesce({block_columns}, IF(seen_item IS NULL, NULL, {_SEEN_BLOCK}))))",
            )
            .selectExpr("*", "posexplode(items) AS (place, cell)")
            .selectExpr(*input_columns, "copies", *_UNPACKED_CELL_COLUMNS)
            .selectExpr("*", f"{RAW_TERM} AS raw_term")
        )


def _select_source_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.selectExpr(
        "user_id", "item_id AS source_item", "rating", "bigint(NULL) AS seen_item"
    )
