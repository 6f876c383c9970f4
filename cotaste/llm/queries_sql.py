"""DuckDB reference versions of the queries in ``queries`` that can be expressed in SQL, written for simplicity."""

from cotaste.llm.manifest import HASHED_FIELDS
from cotaste.llm.secret_scan import GENERIC_RULES, REPORT_RULES, SecretRule


def _secret_spans_sql(rule_index: int, rule: SecretRule) -> str:
    """Build the SQL for one rule's spans. A match's offset is the total length of the preceding gaps and matches."""
    pattern = f"({rule.before})({rule.pattern})({rule.after})".replace("'", "''")
    match_len, prefix_len, secret_len = (
        f"length(unnest(regexp_extract_all(text, '{pattern}', {group})))"
        for group in range(3)
    )
    span_offset, span_len = ("0", "whole") if rule.whole_match else ("lead", "secret")
    return f"""
    SELECT doc_id, {rule_index} AS rule, '{rule.kind}' AS kind, secret, {span_len} AS extent,
           sum(gap + whole) OVER (PARTITION BY doc_id ORDER BY place) - whole + {span_offset} AS start
    FROM (SELECT doc_id, generate_subscripts(gaps, 1) AS place, length(unnest(gaps)) AS gap,
                 {match_len} AS whole, {prefix_len} AS lead, {secret_len} AS secret
          FROM (SELECT doc_id, text, regexp_split_to_array(text, '{pattern}') AS gaps FROM documents))
    QUALIFY secret >= {rule.min_chars}"""


DOCUMENT_SECRETS = f"""
WITH secrets AS ({" UNION ALL ".join(_secret_spans_sql(rule_index, rule) for rule_index, rule in enumerate(REPORT_RULES))})
SELECT doc_id, {", ".join(f"count(*) FILTER (kind = '{rule.kind}') AS n_{rule.kind}" for rule in GENERIC_RULES)},
       sha256(coalesce(string_agg(span, ',' ORDER BY start, rule) FILTER (rule < {len(GENERIC_RULES)}), ''))
       AS base_sha256,
       coalesce(string_agg(span, ',' ORDER BY start, rule), '') AS spans
FROM documents LEFT JOIN (SELECT *, concat_ws(':', kind, start, start + extent) AS span FROM secrets) USING (doc_id)
GROUP BY doc_id"""

_FIELD_EXPRS = (
    f"coalesce(strlen({name}::VARCHAR) || ':' || {name}, '-')" for name in HASHED_FIELDS
)
LEAF_HASH_EXPR = f"sha256({' || '.join(_FIELD_EXPRS)})"


def _merkle_tree_sql(leaves_table: str, cte_name: str, order: str) -> str:
    """Build a recursive CTE of Merkle nodes over ``leaves_table`` (tree, digest). ``width`` is a level's node count."""
    return f"""{cte_name} AS (
    SELECT 0 AS level, tree, row_number() OVER (PARTITION BY tree ORDER BY {order}) - 1 AS place, digest,
           count(*) OVER (PARTITION BY tree) AS width, []::VARCHAR[] AS children
    FROM {leaves_table}
    UNION ALL
    SELECT level + 1, tree, place // 16, sha256(string_agg(digest, '' ORDER BY place)), (width + 15) // 16,
           list(digest ORDER BY place)
    FROM {cte_name} WHERE width > 1 GROUP BY level, tree, place // 16, width)"""


MERKLE_TREE_CTES = f"""leaves AS (
    SELECT doc_id, source, dense_rank() OVER (ORDER BY source NULLS FIRST) - 1 AS tree, {LEAF_HASH_EXPR} AS digest
    FROM documents),
{_merkle_tree_sql("leaves", "nodes", "doc_id")},
subroots AS (SELECT tree, digest AS subroot FROM nodes WHERE width = 1),
{_merkle_tree_sql("(SELECT 0 AS tree, tree AS number, subroot AS digest FROM subroots)", "crown", "number")},
top AS (SELECT digest AS root FROM crown WHERE width = 1)"""

SOURCE_ROOTS = f"""
WITH RECURSIVE {MERKLE_TREE_CTES}
SELECT source, count(*) AS n_leaves, subroot, (FROM top) AS root
FROM leaves JOIN subroots USING (tree) GROUP BY source, subroot"""
