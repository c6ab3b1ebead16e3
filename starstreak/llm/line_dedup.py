"""Boilerplate removal: drop lines whose template recurs across documents.

Each line is shuffled as two hashes, `leaf` and `shape`. Lines are counted first, and the text of
one example per shape is fetched only for `template_tree` leaves that are frequent enough. Templates
are learned from these examples in sorted order, and each line is then assigned the widest matching
template, meaning the one with the most wildcards.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    posexplode,
    sort_array,
    split,
    struct,
    xxhash64,
)

from starstreak.functions.sql import aliased_columns
from starstreak.llm.components import connected_components
from starstreak.llm.documents import (
    KEY_COLUMNS,
    KEY_FIELDS,
    with_document_key,
    select_key_and_text,
    with_join_hint,
)
from starstreak.llm.ordering import number_in_groups
from starstreak.llm.tasks import Columns, map_partitions, map_slices, slice_batches
from starstreak.llm.template_tree import (
    WILDCARD,
    TemplateLeaf,
    iter_hashed_lines,
    has_static_text_sql,
    mask_numbers_sql,
    max_mismatches_sql,
    parse_lines,
    segments_sql,
)
from starstreak.operators.batches import BatchIterator
from starstreak.scratch import inner_scope, checkpoint_to_parquet, pins_result

_SHAPE_KEY = ["leaf", "shape"]
_PARTITION_KEY = ["leaf", "part"]
_BATCH_ROWS = 2**10
_TOKENS_SQL = "split(template, ' ')"


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for template mining and boilerplate detection.

    Attributes:
        depth: The number of leading tokens that lines of one template must share.
        similarity: The minimum fraction of a line's tokens that must match its template.
        min_documents: The number of distinct texts a template must appear in to be boilerplate.
            Exact duplicates of a document count once, so duplication alone doesn't empty it.
        keep_first: Whether to keep a recurring template's lines in the document with the lowest id.
        max_leaf: Leaves with more distinct lines are split into partitions that can't share a
            template, and partitions with more are pruned. Affects work distribution, not the result.
    """

    depth: int = 2
    similarity: float = 0.7
    min_documents: int = 10
    keep_first: bool = False
    max_leaf: int = 1000


def _parse_documents(documents: DataFrame, depth: int) -> DataFrame:
    def parse_batch(batch: pa.RecordBatch) -> Columns:
        lines = parse_lines(batch["text"], depth)
        keys = {key: batch[key].take(lines.row) for key in KEY_COLUMNS}
        return keys | {
            "line_no": lines.number,
            "leaf": lines.leaf,
            "shape": lines.shape,
        }

    schema = f"{KEY_FIELDS}, line_no int, leaf bigint, shape bigint"
    return map_slices(select_key_and_text(documents), parse_batch, schema)


def _find_candidate_shapes(
    documents: DataFrame, lines: DataFrame, min_documents: int
) -> DataFrame:
    """Return the shapes in frequent leaves, each with a masked example as its initial `template`."""
    frequent_leaves = (
        lines.groupBy("leaf")
        .count()
        .filter(col("count") >= min_documents)
        .select("leaf")
    )
    by_shape = lines.join(with_join_hint(frequent_leaves), "leaf").groupBy(*_SHAPE_KEY)
    examples = by_shape.agg(F.min(struct(*KEY_COLUMNS, "line_no")).alias("at")).select(
        *_SHAPE_KEY, "at.*"
    )
    exploded_lines = posexplode(split("text", "\n")).alias("line_no", "line")
    line_texts = select_key_and_text(documents).select(*KEY_COLUMNS, exploded_lines)
    example_lines = line_texts.join(with_join_hint(examples), [*KEY_COLUMNS, "line_no"])
    return example_lines.selectExpr(
        *_SHAPE_KEY, f"{mask_numbers_sql('line')} AS template"
    ).distinct()


def _explode_segments(
    lines: DataFrame, key_column: str, similarity: float
) -> DataFrame:
    """Explode lines or templates into one row per `segment`, keeping `key_column`."""
    segments = (
        f"transform({segments_sql('tokens', similarity)}, code -> xxhash64(leaf, code))"
    )
    tokenized = lines.withColumn("tokens", split("template", " "))
    return tokenized.selectExpr(key_column, f"explode({segments}) AS segment")


def _map_sorted_partitions(
    rows: DataFrame,
    sort_columns: list[str],
    func: Callable[[Iterator[tuple]], Iterator[tuple]],
) -> DataFrame:
    """Map each partition's sorted (shape, hashed line) pairs to (shape, text) pairs with `func`."""
    columns = [*_PARTITION_KEY, "shape", "template"]

    def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        keys = (batch[name].to_pylist() for name in columns[:-1])
        return zip(*keys, iter_hashed_lines(batch["template"]), strict=True)

    def process_batches(batches: BatchIterator) -> Iterator[Columns]:
        lines = chain.from_iterable(map(iter_rows, slice_batches(batches, "template")))
        partitions = groupby(lines, itemgetter(0, 1))
        results = (
            (*key, *row)
            for key, group in partitions
            for row in func(x[2:] for x in group)
        )
        for chunk in batched(results, _BATCH_ROWS):
            yield dict(zip(columns, zip(*chunk), strict=True))

    partitioned = rows.repartition(*_PARTITION_KEY).sortWithinPartitions(
        *_PARTITION_KEY, *sort_columns
    )
    return map_partitions(
        partitioned,
        process_batches,
        "leaf bigint, part bigint, shape bigint, template string",
    )


def _learn(lines: DataFrame, similarity: float) -> DataFrame:
    """Learn templates by running Drain over each partition's lines in alphabetical order.

    Returns only templates that contain wildcards, with the wildcard count as `width`.
    """

    def mine_templates(rows: Iterator[tuple]) -> Iterator[tuple]:
        leaf = TemplateLeaf(similarity)
        for _, line in rows:
            leaf.add(*line)
        return (
            (None, template) for template in leaf.templates() if WILDCARD in template
        )

    width = f"size(filter({_TOKENS_SQL}, token -> token = '{WILDCARD}')) AS width"
    templates = _map_sorted_partitions(lines, ["template"], mine_templates).selectExpr(
        *_PARTITION_KEY, "template", width
    )
    return checkpoint_to_parquet(
        templates.filter(f"width <= {max_mismatches_sql(_TOKENS_SQL, similarity)}")
    )


def _match_widest_candidate(
    lines: DataFrame, templates: DataFrame, similarity: float
) -> DataFrame:
    """Return the lines that match their widest candidate template, with that template as `cover`.

    A line contains every segment of a template it matches, so templates are indexed by their rarest
    segment. Only one candidate is checked per line, which resolves variants of a common template.
    """
    ranked_templates = templates.selectExpr(
        "*", "(-width AS rank, xxhash64(template) AS cover_id) AS choice"
    )
    template_segments = _explode_segments(ranked_templates, "choice", similarity)
    with_counts = template_segments.join(
        with_join_hint(template_segments.groupBy("segment").count()), "segment"
    )
    segment_index = with_counts.groupBy("choice").agg(
        *aliased_columns(segment="min(struct(count, segment)).segment")
    )
    # Width ties break alphabetically, which hashed ids can't express, so leave them unresolved.
    id_bounds = aliased_columns(
        low="min(choice)",
        high="min((choice.rank AS rank, ~choice.cover_id AS cover_id))",
    )
    widest = with_join_hint(segment_index.groupBy("segment").agg(*id_bounds))

    line_segments = _explode_segments(
        lines.join(templates, _PARTITION_KEY, "left_semi"), "shape", similarity
    )
    by_line = line_segments.join(widest, "segment").groupBy("shape")
    best = by_line.agg(*aliased_columns(low="min(low)", high="min(high)"))
    candidates = best.filter("low.cover_id = ~high.cover_id").selectExpr(
        "shape", "low AS choice"
    )
    template_texts = ranked_templates.selectExpr("choice", "template AS cover")
    pairs = candidates.join(lines, "shape").join(template_texts, "choice")
    token_matches = f"zip_with(split(cover, ' '), {_TOKENS_SQL}, (one, own) -> one IN (own, '{WILDCARD}'))"
    return checkpoint_to_parquet(
        pairs.filter(f"array_min({token_matches})").select(*_SHAPE_KEY, "cover")
    )


def _match_templates(
    lines: DataFrame, templates: DataFrame, similarity: float
) -> DataFrame:
    """Return each matched line with its widest template as `cover`, breaking ties alphabetically."""

    def match_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        leaf = TemplateLeaf(similarity)
        for shape, (line, tokens) in rows:
            if shape is None:
                leaf.found(line, tokens)
            elif template := leaf.cover(tokens):
                yield shape, template

    matched = _match_widest_candidate(lines, templates, similarity)
    unmatched = lines.join(matched, _SHAPE_KEY, "left_anti").join(
        templates, _PARTITION_KEY, "left_semi"
    )
    rows = templates.unionByName(unmatched, allowMissingColumns=True)
    ranked = rows.selectExpr("*", "coalesce(-width, 1) AS rank")
    return matched.union(
        _map_sorted_partitions(ranked, ["rank", "template"], match_partition).drop(
            "part"
        )
    )


def _prune_large_partitions(lines: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Drop redundant lines from oversized partitions before a single task has to read them.

    Templates only ever widen, so a line that matches a template learned from a prefix of its
    partition can't affect the result. The prefix size doubles until no partition exceeds it.
    """
    prefix_size = settings.max_leaf
    while True:
        with inner_scope() as keep:
            sizes = lines.groupBy("part").count()
            large_partitions = checkpoint_to_parquet(
                sizes.filter(col("count") > prefix_size).select("part")
            )
            if large_partitions.isEmpty():
                return lines
            large_partition_lines = lines.join(with_join_hint(large_partitions), "part")
            numbered, _ = number_in_groups(large_partition_lines, "part", ["template"])
            in_prefix = col("position") < prefix_size
            templates = _learn(numbered.filter(in_prefix), settings.similarity)
            matched = _match_widest_candidate(
                numbered.filter(~in_prefix), templates, settings.similarity
            )
            prefix_size, lines = 2 * prefix_size, keep(
                lines.join(matched, _SHAPE_KEY, "left_anti")
            )


def _assign_partitions(shapes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Assign each shape to a partition (`part`) of its leaf for template mining.

    A line that widens a template is similar to all of that template's lines, and shares a segment
    with each. Connected components of the shared-segment graph can therefore be mined independently.
    """
    sizes = shapes.groupBy("leaf").count()
    large_leaves = checkpoint_to_parquet(
        sizes.filter(col("count") > settings.max_leaf).select("leaf")
    )
    unsplit = shapes.selectExpr(*_SHAPE_KEY, "template", "leaf AS part")
    if large_leaves.isEmpty():
        return unsplit
    large_leaves = with_join_hint(large_leaves)
    large_leaf_shapes = shapes.join(large_leaves, "leaf", "left_semi").withColumn(
        "id", col("shape")
    )
    segments = checkpoint_to_parquet(
        _explode_segments(large_leaf_shapes, "id", settings.similarity)
    )
    segment_stats = segments.groupBy("segment").agg(
        F.min("id").alias("other"), count("*").alias("n")
    )
    edges = segments.join(with_join_hint(segment_stats.filter("n > 1")), "segment")
    partitioned = large_leaf_shapes.join(
        with_join_hint(connected_components(edges)), "id", "left"
    )
    partitioned = partitioned.selectExpr(
        *_SHAPE_KEY, "template", "coalesce(component_id, id) AS part"
    )
    return unsplit.join(large_leaves, "leaf", "left_anti").unionByName(partitioned)


@pins_result
def _templates(shapes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return the `template` of each shape that may be boilerplate. Unmatched shapes keep their own."""
    partitioned = checkpoint_to_parquet(_assign_partitions(shapes, settings))
    learned = _learn(
        _prune_large_partitions(partitioned, settings), settings.similarity
    )
    assigned = shapes.join(
        _match_templates(partitioned, learned, settings.similarity), _SHAPE_KEY, "left"
    )
    templates = assigned.selectExpr(
        *_SHAPE_KEY, "coalesce(cover, template) AS template"
    )
    return templates.filter(has_static_text_sql("template"))


@pins_result
def boilerplate_lines(
    documents: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Return the document key, zero-based `line_no` and `template` of each line to drop."""
    lines = checkpoint_to_parquet(_parse_documents(documents, settings.depth))
    shapes = checkpoint_to_parquet(
        _find_candidate_shapes(documents, lines, settings.min_documents)
    )
    templates = _templates(shapes, settings).withColumn("code", xxhash64("template"))
    by_template = lines.join(
        with_join_hint(templates.drop("template")), _SHAPE_KEY
    ).groupBy("leaf", "code")
    template_stats = by_template.agg(
        count_distinct("key_b").alias("n_texts"), F.min("key_a").alias("first")
    )
    frequent = with_join_hint(
        template_stats.filter(col("n_texts") >= settings.min_documents)
    )
    recurring = with_join_hint(templates.join(frequent, ["leaf", "code"]))
    dropped = lines.join(recurring, _SHAPE_KEY).filter(
        f"key_a > first OR NOT {settings.keep_first}"
    )
    return dropped.select(*KEY_COLUMNS, "line_no", "template")


def remove_boilerplate(
    documents: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Drop lines whose template recurs across documents, along with their newlines.

    Blank lines are never dropped, nor are lines whose template has variable fields but no letters.
    Remaining lines are unchanged, regardless of text length. Null text stays null, and text that is
    all boilerplate becomes empty. Duplicate rows count once and are cleaned identically, and a null
    `doc_id` is treated as 0 for `keep_first`. Empty input produces empty output.

    Returns:
        One row per input row: the original row as the `document` struct, regardless of its column
        names, the cleaned `text`, and the sorted zero-based line numbers as `dropped_lines`.
    """
    line_numbers = sort_array(collect_set("line_no")).alias("dropped")
    dropped = (
        boilerplate_lines(documents, settings).groupBy(*KEY_COLUMNS).agg(line_numbers)
    )
    rows = with_document_key(documents).join(dropped, KEY_COLUMNS, "left")
    rows = rows.selectExpr(
        "*", r"IF(dropped IS NULL, NULL, split(document.text, '\n')) AS lines"
    )
    retained_slices = """zip_with(array(-1) || dropped, dropped || array(size(lines)),
        (before, after) -> slice(lines, before + 2, after - before - 1))"""
    return rows.selectExpr(
        "document",
        rf"IF(dropped IS NULL, document.text, array_join(flatten({retained_slices}), '\n')) AS text",
        "coalesce(dropped, array()) AS dropped_lines",
    )
