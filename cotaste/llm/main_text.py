"""Main text extraction from web pages, using wrappers (page templates) inferred from all pages of each host."""

from collections.abc import Iterator
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame

from cotaste.frames import aggregate_by
from cotaste.llm.articles import SiteExtractor
from cotaste.llm.batches import iter_text_batches
from cotaste.llm.markup import anonymize_elements, collect_names, read_page
from cotaste.llm.tables import PAGES_SCHEMA
from cotaste.llm.wrappers import Part, generalise, prune_rare_parts
from cotaste.scaling.groups import with_group_values
from cotaste.scaling.joins import single_pass_join, lookup_join
from cotaste.scaling.ranking import with_position
from cotaste.scaling.staging import Staged, stage
from cotaste.schemas import enforce_schema

_HOST_EXPR = r"lower(regexp_extract(coalesce(url, ''), r'^(?:[\w+.-]*:?//)?(?:[^/?#@]*@)?([^/?#:]*)', 1))"
_LAYOUT_KEYS = ["host", "layout"]
_WRAPPER_CACHE_SIZE = 256
# An element name found on fewer than 1 in _RAREST_COMMON_NAME of a host's pages defines a separate layout,
# provided that the layout has at least _FEWEST_PAGES pages to compare.
_RAREST_COMMON_NAME, _FEWEST_PAGES = 16, 3
# Parts found on fewer than 1 in _PRUNE_RATIO of a layout's pages are not representative of it and are pruned.
_PRUNE_RATIO = 128


def infer_wrappers(pages: DataFrame, fan_in: int = 256) -> DataFrame:
    """Infer a wrapper for each ``host`` and ``layout`` in ``pages`` (page_id, url, html).

    Each result row has ``n_pages``, ``wrapper`` and ``pattern``. All pages are used, and duplicates count once. Pages
    are parsed to their structure map-side, so no HTML is shuffled. Element names are then counted per host. Names
    unique to one page are anonymized, a rare name shared by a few pages defines a separate ``layout``, and all other
    pages get the default layout ''.

    Each layout's structures are merged by tree reduction in batches of ``fan_in``, and rare parts are pruned at every
    level. This spreads a large host across many tasks and keeps wrapper size from growing with the number of pages.
    """
    return _merge_wrappers(_parse_structures(pages), fan_in)


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for each row of ``pages`` (page_id, url, html).

    Each page is matched in full against the wrapper for its layout. If ``wrappers`` is omitted, it is inferred from
    ``pages``. Character references are decoded, whitespace within a block is collapsed to one space, and blocks are
    joined with newlines. Content that a wrapper does not cover, and pages from unknown hosts, fall back to single-page
    heuristics.

    Null HTML is treated as empty, and a page without an article yields empty text. Pages are never truncated,
    regardless of length or nesting depth. If two containers tie for the article, the outer or earlier one is chosen.
    Null and unparseable URLs are grouped under one host. Duplicate rows are preserved, other columns are ignored, and
    empty input returns an empty DataFrame.
    """
    structures = _parse_structures(pages) if wrappers is None else None
    wrapper_lookup = stage(
        (_merge_wrappers(structures) if structures else wrappers).drop("pattern"),
        apart="count_if(layout <> '')",
    )
    keyed_pages = _with_hosts(pages).selectExpr("*", "'' AS layout")
    if wrapper_lookup.measures["apart"]:
        names = (structures or _parse_structures(pages)).frame.selectExpr(
            "host", "edition", "explode(names) AS layout"
        )
        candidates = lookup_join(
            names,
            wrapper_lookup.frame.select(*_LAYOUT_KEYS, "n_pages"),
            _LAYOUT_KEYS,
            rescan=True,
        )
        layouts = aggregate_by(
            candidates, "edition", layout="max_by(layout, struct(n_pages, layout))"
        )
        keyed_pages = lookup_join(
            _with_hosts(pages), layouts, "edition", "left", rescan=True
        ).fillna("", "layout")
    joined = lookup_join(
        keyed_pages, wrapper_lookup, _LAYOUT_KEYS, "left", rescan=True
    ).select("page_id", "url", "text", "wrapper")
    return joined.mapInArrow(_extract_articles, "page_id long, url string, text string")


def _with_hosts(pages: DataFrame) -> DataFrame:
    """Return the pages with their ``host``, their HTML as ``text``, and a hash of both as ``edition``."""
    with_host = enforce_schema(pages, PAGES_SCHEMA, "pages").selectExpr(
        "page_id", "url", f"{_HOST_EXPR} AS host", "html AS text"
    )
    return with_host.selectExpr(
        "*", "unhex(md5(concat_ws('/', host, text))) AS edition"
    )


def _parse_structures(pages: DataFrame) -> Staged:
    """Parse each page into a single-page ``wrapper``, with its ``shape``, element ``names`` and ``structure`` hash."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, html in iter_text_batches(batches):
            parsed_pages = map(read_page, html.to_pylist())
            shapes, names, wrappers = zip(
                *(
                    (page.shape(), [*collect_names(page)], page.to_json())
                    for page in parsed_pages
                )
            )
            parsed_cols = {
                "shape": shapes,
                "names": pa.array(names, pa.list_(pa.string())),
                "wrapper": wrappers,
            }
            yield pa.record_batch(
                {"host": rows["host"], "edition": rows["edition"], **parsed_cols}
            )

    schema = (
        "host string, edition binary, shape long, names array<string>, wrapper string"
    )
    structures = (
        _with_hosts(pages)
        .select("host", "edition", "text")
        .mapInArrow(parse_batches, schema)
    )
    return stage(
        structures.selectExpr("*", "unhex(md5(host || '/' || wrapper)) AS structure")
    )


def _assign_layouts(structures: Staged) -> DataFrame:
    """Return the distinct ``structures`` with their ``layout`` and the element names unique to each (``own``)."""
    pages = stage(
        aggregate_by(structures.frame, ["host", "structure"], names="first(names)")
    ).frame
    page_names = pages.selectExpr("host", "structure", "explode(names) AS name")
    host_sizes = aggregate_by(pages, "host", size="count(*)")
    name_counts = lookup_join(
        aggregate_by(page_names, ["host", "name"], pages="count(*)"), host_sizes, "host"
    )
    rare_names = stage(
        name_counts,
        keep=f"pages = 1 AND size > 1 OR pages * {_RAREST_COMMON_NAME} < size",
    )
    distinct_structures = structures.frame.select(
        "host", "structure", "shape", "wrapper"
    ).distinct()
    if not rare_names.rows:
        return distinct_structures.selectExpr(
            "*", "'' AS layout", "CAST(NULL AS array<string>) AS own"
        )
    candidate_layouts = aggregate_by(
        lookup_join(page_names, rare_names, ["host", "name"], rescan=True),
        ["host", "structure"],
        layout="max_by(name, struct(pages, name))",
        own="collect_list(name) FILTER (WHERE pages = 1)",
    )
    layouts = with_group_values(
        stage(candidate_layouts), _LAYOUT_KEYS, pages="count(*)"
    )
    layouts = layouts.selectExpr(
        "structure", "own", f"IF(pages >= {_FEWEST_PAGES}, layout, '') AS layout"
    )
    return single_pass_join(distinct_structures, layouts, "structure", "left").fillna(
        "", "layout"
    )


def _merge_wrappers(structures: Staged, fan_in: int = 256) -> DataFrame:
    def merge_batch(batch: pa.Table) -> pa.Table:
        wrapper = reduce(
            generalise, map(_load_sample, batch.sort_by("wrapper").to_pylist())
        )
        prune_rare_parts(wrapper, _PRUNE_RATIO)
        batch_index = batch["batch"][0].as_py()
        n_batches = batch["batches"][0].as_py()
        next_level = {
            "batch": [batch_index // fan_in],
            "batches": [-(-n_batches // fan_in)],
        }
        merged = {
            "n_pages": [wrapper.pages],
            "wrapper": [wrapper.to_json()],
            "pattern": [wrapper.pattern()],
        }
        return pa.table(
            {
                "host": batch["host"][:1],
                "layout": batch["layout"][:1],
                **next_level,
                **merged,
            }
        )

    indexed = with_position(
        _assign_layouts(structures), *_LAYOUT_KEYS, "shape", "structure"
    )
    layouts = stage(
        aggregate_by(
            indexed,
            _LAYOUT_KEYS,
            start="min(position)",
            batches=f"ceil(count(*) / {fan_in})",
        ),
        most="coalesce(max(batches), 1)",
    )
    batch_expr = f"(position - start) DIV {fan_in} AS batch"
    wrappers = lookup_join(indexed, layouts, _LAYOUT_KEYS, rescan=True).selectExpr(
        *_LAYOUT_KEYS, batch_expr, "batches", "wrapper", "own"
    )
    schema = "host string, layout string, batch long, batches long, n_pages long, wrapper string, pattern string"
    remaining_batches = layouts.measures["most"]
    while remaining_batches:
        wrappers = (
            wrappers.drop("pattern")
            .groupBy(*_LAYOUT_KEYS, "batch")
            .applyInArrow(merge_batch, schema)
        )
        remaining_batches = (
            -(-remaining_batches // fan_in) if remaining_batches > 1 else 0
        )
    return wrappers.drop("batch", "batches")


def _load_sample(row: dict) -> Part:
    sample = Part.from_json(row["wrapper"])
    anonymize_elements(sample, set(row.get("own") or ()))
    return sample


def _extract_articles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    load_extractor = lru_cache(_WRAPPER_CACHE_SIZE)(
        lambda serialized: serialized and SiteExtractor(Part.from_json(serialized))
    )
    for rows, html in iter_text_batches(batches):
        pairs = zip(
            map(read_page, html.to_pylist()),
            map(load_extractor, rows["wrapper"].to_pylist()),
        )
        texts = pa.array(
            [
                (extractor or SiteExtractor(page)).article_text(page)
                for page, extractor in pairs
            ],
            pa.string(),
        )
        yield rows.select(["page_id", "url"]).append_column("text", texts)
