"""Set similarity search, for example over users' items or items' viewers, without an all-pairs comparison.

Candidate pairs are generated from a few members of each set, then verified by computing their exact similarity.
"""

from pyspark.sql import DataFrame

from cotaste.frames import union_by_name, aggregate_by
from cotaste.scaling.groups import split_heavy_groups
from cotaste.scaling.joins import single_pass_join, lookup_join, tiled_join
from cotaste.scaling.pairs import max_light_group_size
from cotaste.scaling.ranking import top_per_group, with_position
from cotaste.scaling.running import with_prior_total
from cotaste.scaling.staging import Staged, stage

# Tolerance that stops floating-point error from pushing an integer bound past its exact value.
_EPSILON = 1e-9
# Refine a bucket if its pair count exceeds the number of rows produced by refining it by this factor.
_PAIRS_PER_REFINED_ROW = 8
_POSITIONS_PER_BATCH = 4096


def pack_sets(
    rows: DataFrame, id_column: str, member_column: str, min_size: int = 1
) -> Staged:
    """Collect each id's distinct members as (id, size, blocks, block, members), dropping sets below ``min_size``.

    Large sets are hash-partitioned into blocks of bounded size. The block count is a power of two, so each
    block of a set can share members with only one block of any smaller set.
    """
    block_size = max_light_group_size(rows)
    split = split_heavy_groups(
        rows.selectExpr(f"{id_column} AS id", f"{member_column} AS member"),
        "id",
        block_size,
    )
    packed = aggregate_by(
        split.light.repartition("id"), "id", members="collect_set(member)"
    ).selectExpr(
        "id", "bigint(size(members)) AS size", "1L AS blocks", "0L AS block", "members"
    )
    if split.heavy is not None:
        members = stage(split.heavy.distinct())
        block_count_expr = (
            f"shiftleft(1L, int(ceil(log2(ceil(count(*) / {block_size})))))"
        )
        with_block = lookup_join(
            members,
            aggregate_by(members.frame, "id", size="count(*)", blocks=block_count_expr),
            "id",
        ).selectExpr("*", "pmod(xxhash64(member), blocks) AS block")
        packed = union_by_name(
            packed,
            aggregate_by(
                with_block,
                ["id", "size", "blocks", "block"],
                members="collect_list(member)",
            ),
        )
    eligible = packed.where(f"size >= {min_size}")
    return stage(
        eligible,
        members="coalesce(sum(size(members)), 0)",
        divided="count_if(blocks > 1)",
    )


def find_similar_pairs(sets: Staged, min_jaccard: float) -> DataFrame:
    """Return all pairs id_a < id_b that reach ``min_jaccard``, with their ``common`` member count and ``jaccard``.

    Identical sets are deduplicated before the search, and the matches are then expanded to all duplicates.
    """
    fingerprints, representatives, matches = _match_distinct_sets(sets, min_jaccard)
    return (
        matches
        if representatives.rows == fingerprints.rows
        else _expand_duplicate_pairs(matches, fingerprints, representatives)
    )


def find_best_matches(
    sets: Staged, min_jaccard: float, min_common: int = 1
) -> DataFrame:
    """Return the exact nearest neighbour of each set that has one meeting both thresholds: (id, neighbor_id, jaccard).

    Ties go to the smallest id. Duplicate sets are paired only with their representative, never with each other,
    and sets that differ only in their rarer members are paired only with the two smallest among them.
    """
    fingerprints, representatives, matches = _match_distinct_sets(
        sets, min_jaccard, closest_only=True
    )
    duplicates = lookup_join(
        fingerprints, representatives.select("contents", "id AS id_a"), "contents"
    ).where("id <> id_a")
    duplicate_pairs = duplicates.selectExpr(
        "id_a", "id AS id_b", "contents.size AS common", "1D AS jaccard"
    )
    pairs = union_by_name(matches, duplicate_pairs).where(f"common >= {min_common}")
    symmetric_pairs = pairs.selectExpr(
        "stack(2, id_a, id_b, id_b, id_a) AS (id, other)", "jaccard"
    )
    return aggregate_by(
        symmetric_pairs,
        "id",
        neighbor_id="min_by(other, struct(-jaccard, other))",
        jaccard="max(jaccard)",
    )


def _match_distinct_sets(
    sets: Staged, min_jaccard: float, closest_only: bool = False
) -> tuple[Staged, Staged, DataFrame]:
    """Return all fingerprints, one representative (lowest id) for each, and their pairs that reach ``min_jaccard``."""
    fingerprints = _fingerprint_sets(sets)
    representatives = stage(
        aggregate_by(fingerprints.frame, "contents", id="min(id)", copies="count(*)")
    )
    candidates = generate_prefix_candidates(
        lookup_join(sets, representatives.select("id"), "id", "left_semi"),
        min_jaccard,
        closest_only,
    )
    candidates = prune_candidates(candidates, min_jaccard)
    return (
        fingerprints,
        representatives,
        _compute_overlaps(candidates.distinct(), sets).where(
            f"jaccard >= {min_jaccard}D"
        ),
    )


def generate_prefix_candidates(
    sets: DataFrame, min_jaccard: float, closest_only: bool = False
) -> DataFrame:
    """Generate candidate pairs of packed ``sets`` by prefix filtering, including all that reach ``min_jaccard``.

    Members are ordered by ascending frequency. Two similar sets need enough overlap that their first common member
    falls in a prefix of both, and in an even shorter prefix of the smaller set, so sets are bucketed by their prefix
    members. Very frequent members sort last and stay out of the buckets. A bucket that is still oversized is refined
    by the second common member, then the third, while that is cheaper than pairing. No bucket is capped or dropped.

    With ``closest_only``, only the pair of each set and its nearest neighbour is guaranteed. Sets with the same suffix
    after a bucket's members have the same overlap through that bucket, so only the smallest can be another set's
    nearest neighbour, and only the second smallest can be the smallest's. Only pairs that include one of these two are
    generated, so a cluster of near-duplicates produces a number of pairs linear in its size.
    """
    min_overlap_as_larger = f"ceil({min_jaccard}D * size - {_EPSILON}D)"
    min_overlap_as_smaller = (
        f"ceil({2 * min_jaccard / (1 + min_jaccard)}D * size - {_EPSILON}D)"
    )
    members = (
        _with_suffix_hashes(_order_members_by_frequency(sets))
        if closest_only
        else _order_members_by_frequency(sets)
    )
    rows = members.selectExpr(
        "xxhash64(member) AS bucket", "* EXCEPT (member)", "1 AS shared"
    )
    rows = rows.where(f"shared + later >= {min_overlap_as_larger}")
    lookahead = f"least(later, shared + later + 1 - {min_overlap_as_larger})"
    smaller_parts = []
    larger_parts = []
    in_short_prefix = f"shared + later >= {min_overlap_as_smaller}"
    while True:
        rows = (
            _with_leader_flag(rows)
            if closest_only
            else stage(rows).select("*", "true AS leads")
        )
        hot_buckets = stage(
            aggregate_by(
                rows.frame,
                "bucket",
                pairs=f"(count(*) - 1D) * count_if({in_short_prefix} AND leads)"
                f" + double(count_if(leads)) * count_if({in_short_prefix} AND NOT leads)",
                refined=f"sum({lookahead} + 1)",
            ),
            keep=f"pairs > {_PAIRS_PER_REFINED_ROW} * refined AND pairs > {max_light_group_size(sets)}",
        )
        cold_rows = (
            lookup_join(rows, hot_buckets, "bucket", "left_anti")
            if hot_buckets.rows
            else rows.frame
        )
        smaller_parts.append(cold_rows.where(in_short_prefix))
        larger_parts.append(cold_rows)
        if not hot_buckets.rows:
            break
        # Sets small enough that the overlap so far may already meet the threshold must be paired at this level.
        hot_rows = lookup_join(rows, hot_buckets, "bucket", "left_semi")
        smaller_parts.append(hot_rows.where(f"shared >= {min_overlap_as_smaller}"))
        larger_parts.append(hot_rows.where(f"shared >= {min_overlap_as_larger}"))
        position_ranges = hot_rows.where(f"{lookahead} > 0").selectExpr(
            "bucket", "shared", "position", f"position + {lookahead} AS last"
        )
        batches = position_ranges.selectExpr(
            "*",
            f"explode(sequence(position + 1, last, {_POSITIONS_PER_BATCH})) AS first",
        )
        next_positions = batches.selectExpr(
            "bucket",
            "shared",
            f"explode(sequence(first, least(last, first + {_POSITIONS_PER_BATCH - 1}))) AS position",
        )
        rows = next_positions.join(members, "position").selectExpr(
            "xxhash64(bucket, member) AS bucket",
            "* EXCEPT (bucket, member, shared)",
            "shared + 1 AS shared",
        )
    return _pair_within_buckets(
        union_by_name(*smaller_parts),
        union_by_name(*larger_parts),
        min_jaccard,
        closest_only,
    )


def _pair_within_buckets(
    smaller: DataFrame, larger: DataFrame, min_jaccard: float, has_non_leaders: bool
) -> DataFrame:
    """Pair sets within each bucket where at least one is a leader and both can still reach the required overlap."""
    entry_expr = "struct(size, id, blocks, shared + later AS most, parity)"
    leads_key_expr = (
        "explode(IF(leads, array(true, false), array(true)))"
        if has_non_leaders
        else "leads"
    )
    pairs = tiled_join(
        smaller.selectExpr("bucket", "leads", f"{entry_expr} AS x"),
        larger.selectExpr("bucket", f"{leads_key_expr} AS leads", f"{entry_expr} AS y"),
        ["bucket", "leads"],
    ).where("x.size < y.size OR x.size = y.size AND x.id < y.id")
    min_overlap = (
        f"{min_jaccard / (1 + min_jaccard)}D * (x.size + y.size) - {_EPSILON}D"
    )
    candidates = pairs.where(f"least(x.most, y.most) >= {min_overlap}")
    ordered_pairs = candidates.selectExpr(
        "IF(x.id < y.id, x, y) AS a", "IF(x.id < y.id, y, x) AS b"
    )
    return ordered_pairs.selectExpr(
        *_pair_columns("a", "b"), "coalesce(bit_count(a.parity ^ b.parity), 0) AS apart"
    )


def prune_candidates(candidates: DataFrame, min_jaccard: float) -> DataFrame:
    """Drop ``candidates`` that cannot reach ``min_jaccard``, given ``apart``, a lower bound on their Hamming distance."""
    max_distance = f"{(1 - min_jaccard) / (1 + min_jaccard)}D * (size_a + size_b) + {2 * _EPSILON}D"
    return candidates.where(f"apart <= {max_distance}").drop("apart")


def _order_members_by_frequency(sets: DataFrame) -> DataFrame:
    """Assign each set's members consecutive ``position`` numbers, rarest first, and count the ``later`` members.

    Single-block sets also get a ``parity`` bitmap, in which each member toggles one of 32 bits.
    """
    parity_expr = "aggregate(members, 0L, (word, member) -> word ^ shiftleft(1L, pmod(hash(member), 32)))"
    with_parity = sets.selectExpr(
        "*", f"explode(array(IF(blocks = 1, {parity_expr}, NULL))) AS parity"
    )
    members = stage(
        with_parity.selectExpr(
            "id", "size", "blocks", "parity", "explode(members) AS member"
        )
    )
    with_frequency = stage(
        lookup_join(
            members, aggregate_by(members.frame, "member", holders="count(*)"), "member"
        )
    )
    numbered = with_position(with_frequency.frame, "id", "holders", "member")
    members.discard()
    with_frequency.discard()
    with_last_position = lookup_join(
        numbered, aggregate_by(numbered, "id", last="max(position)"), "id", rescan=True
    )
    return with_last_position.selectExpr(
        "id",
        "size",
        "blocks",
        "parity",
        "member",
        "position",
        "last - position AS later",
    )


def _with_suffix_hashes(members: DataFrame) -> DataFrame:
    """Add ``tail`` to the ordered ``members``: a hash of the members that follow each one in its set."""
    indexed = stage(members.selectExpr("*", "later AS at"))
    hashes = indexed.select("id", "at", "CAST(xxhash64(member) AS decimal(19)) AS step")
    with_suffix = stage(
        with_prior_total(indexed, hashes, "id", "tail").select(*members.columns, "tail")
    )
    indexed.discard()
    return with_suffix.frame


def _with_leader_flag(rows: DataFrame) -> Staged:
    """Add a ``leads`` flag that is true for the two smallest sets per bucket and suffix hash (``tail``)."""
    entries = stage(rows)
    group_keys = ["bucket", "tail"]
    second_smallest = top_per_group(entries.frame, group_keys, "size, id", 2).where(
        "rank = 2"
    )
    joined = lookup_join(
        entries,
        second_smallest.selectExpr(*group_keys, "struct(size, id) AS second"),
        group_keys,
        "left",
    )
    flagged = stage(
        joined.selectExpr(
            *rows.columns, "(struct(size, id) > second) IS NOT TRUE AS leads"
        )
    )
    entries.discard()
    return flagged


def approx_nearest_sets(
    sets: Staged,
    count: int,
    num_orderings: int = 4,
    radius: int = 4,
    num_hashes: int = 8,
    stretch: int = 10_000,
) -> DataFrame:
    """Return each set's approximate ``count`` nearest neighbours: (id, neighbor_id, rank, common, jaccard).

    Sets are sorted by a bottom-k MinHash signature of ``num_hashes`` values, in ``num_orderings`` independent
    orderings. Sets with more overlap tend to sort closer together, so each is compared with the ``radius`` sets
    on either side. Cost is linear in the number of sets, even if one member belongs to most of them.

    The sorted sets are partitioned into windows of ``stretch`` rows. Windows overlap by ``radius``, so their
    boundaries do not affect the result.
    """
    signatures = sets.frame.selectExpr(
        "*", f"explode(sequence(1, {num_orderings})) AS ordering"
    ).selectExpr(
        "ordering",
        "struct(id, size, blocks) AS owner",
        f"slice(sort_array(transform(members, member -> hash(ordering, member))), 1, {num_hashes}) AS smallest",
    )
    merge_expr = f"slice(sort_array(flatten(collect_list(smallest))), 1, {num_hashes})"
    signatures = union_by_name(
        signatures.where("owner.blocks = 1"),
        aggregate_by(
            signatures.where("owner.blocks > 1"),
            ["ordering", "owner"],
            smallest=merge_expr,
        ),
    ).selectExpr("*", "xxhash64(ordering, owner.id) AS lot")
    window_ids_expr = f"explode(sequence(greatest(position - {radius}, 0) DIV {stretch}, position DIV {stretch})) AS window"
    window_spec = "OVER (PARTITION BY window ORDER BY position)"
    lead_exprs = ", ".join(
        f"lead(owner, {offset}) {window_spec}" for offset in range(1, radius + 1)
    )
    candidates = (
        with_position(signatures, "ordering", "smallest", "lot")
        .selectExpr("owner", "position", window_ids_expr)
        .selectExpr("owner", f"array({lead_exprs}) AS following")
        .selectExpr("owner", "explode(following) AS other")
        .where("owner.id <> other.id")
        .selectExpr("least(owner, other) AS a", "greatest(owner, other) AS b")
        .selectExpr(*_pair_columns("a", "b"))
        .distinct()
    )
    symmetric_pairs = (
        _compute_overlaps(candidates, sets)
        .where("common > 0")
        .selectExpr(
            "stack(2, id_a, id_b, id_b, id_a) AS (id, neighbor_id)", "common", "jaccard"
        )
    )
    return top_per_group(symmetric_pairs, "id", "jaccard DESC, neighbor_id", count)


def _pair_columns(*sides: str) -> list[str]:
    return [
        f"{side}.{column} AS {column}_{side}"
        for side in sides
        for column in ("id", "size", "blocks")
    ]


def _fingerprint_sets(sets: Staged) -> Staged:
    """Return each set's id and fingerprint (``contents``): its size and a 128-bit digest, equal for identical sets."""
    members = sets.frame.selectExpr("id", "explode(members) AS member")
    digest = "struct(count(*) AS size, bit_xor(xxhash64(1, member)) AS high, bit_xor(xxhash64(2, member)) AS low)"
    return stage(aggregate_by(members, "id", contents=digest))


def _compute_overlaps(candidates: DataFrame, sets: Staged) -> DataFrame:
    """Compute the exact intersection size (``common``) and ``jaccard`` of candidate pairs, block by block."""
    block_pairs = candidates.selectExpr(
        "*", "explode(sequence(0, greatest(blocks_a, blocks_b) - 1)) AS piece"
    ).selectExpr(
        "id_a",
        "id_b",
        "size_a + size_b AS sizes",
        "piece % blocks_a AS block_a",
        "piece % blocks_b AS block_b",
    )
    for side in "ab":
        blocks = sets.select(
            f"id AS id_{side}", f"block AS block_{side}", f"members AS members_{side}"
        )
        block_pairs = single_pass_join(
            block_pairs, blocks, [f"id_{side}", f"block_{side}"]
        )
    overlaps = block_pairs.selectExpr(
        "id_a",
        "id_b",
        "sizes",
        "bigint(size(array_intersect(members_a, members_b))) AS common",
    )
    if sets.measures["divided"]:
        overlaps = aggregate_by(
            overlaps, ["id_a", "id_b", "sizes"], common="sum(common)"
        )
    return overlaps.selectExpr(
        "id_a",
        "id_b",
        "inline(array(struct(common, common / (sizes - common) AS jaccard)))",
    )


def _expand_duplicate_pairs(
    matches: DataFrame, fingerprints: Staged, representatives: Staged
) -> DataFrame:
    """Expand matches between representatives to all their duplicates, and add the pairs within each duplicate group."""
    self_pairs = representatives.frame.where("copies > 1").selectExpr(
        "id AS id_a", "id AS id_b", "contents.size AS common", "1D AS jaccard"
    )
    id_mapping = stage(
        lookup_join(
            fingerprints,
            representatives.select("contents", "id AS original"),
            "contents",
        ).drop("contents")
    ).frame
    pairs = union_by_name(matches, self_pairs)
    for side in "ab":
        side_mapping = id_mapping.selectExpr(
            f"original AS id_{side}", f"id AS copy_{side}"
        )
        pairs = tiled_join(stage(pairs).frame, side_mapping, f"id_{side}")
    return pairs.where("id_a <> id_b OR copy_a < copy_b").selectExpr(
        "least(copy_a, copy_b) AS id_a",
        "greatest(copy_a, copy_b) AS id_b",
        "common",
        "jaccard",
    )
