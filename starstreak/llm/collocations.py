"""Collocation mining: find phrases whose parts co-occur far more often than expected by chance.

Each batch of the corpus sorts its n-grams and builds one count transducer per range partition. The
transducers of each range are unioned, which sums their counts and prunes rare phrases. Range
boundaries are full n-grams to avoid skew: a word or bigram that starts a third of the n-grams is
spread over a third of the tasks. Subphrase counts are then looked up by transducer composition.
Words are compared by value, never by hash, so all counts are exact.
"""

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    desc,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_extract_all,
    row_number,
    translate,
    xxhash64,
)

from starstreak.functions.sql import aliased_columns
from starstreak.llm.arrays import to_list_array, lengths_to_offsets
from starstreak.llm.documents import with_join_hint
from starstreak.llm.ordering import number_rows
from starstreak.llm.routing import FAN_OUT, Hop, plan_hops
from starstreak.llm.tasks import Columns, rebatch_by_size, map_partitions
from starstreak.llm.texts import Texts, build_byte_string_array
from starstreak.llm.transducers import (
    NO_LABEL,
    CountTransducer,
    Ngrams,
    dictionary_encode_sorted,
)
from starstreak.operators.batches import BatchIterator
from starstreak.scratch import checkpoint_to_parquet, pins_result
from starstreak.session import session_settings

# Phrase delimiters, and word separators within a phrase.
BREAKS, BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"

_IS_BREAK = np.zeros(256, bool)
_IS_LETTER = np.ones(256, bool)
_IS_BREAK[list(BREAKS)], _IS_LETTER[list(BREAKS + BLANKS)] = True, False

_SAMPLES_PER_RANGE = 32
_SAMPLE_CHARS = 200
_RANKING_GROUPS = 256
_TRANSDUCER_FIELDS = "task int, transducer binary"


@dataclass(frozen=True)
class CollocationSettings:
    """Phrase selection and partitioning settings. Partitioning does not affect the result.

    Attributes:
        max_words: Maximum phrase length in words.
        min_count: Minimum number of occurrences of a candidate.
        nested_percent: Drop a candidate if a longer one that contains it accounts for at least
            this percentage of its occurrences.
        top: Number of phrases returned per language.
        range_bytes: Target bytes of text per sort batch and per range partition.
        block_phrases: Number of candidates per subphrase lookup task.
        fan_out: Maximum number of downstream tasks that one task sends transducers to.
    """

    max_words: int = 5
    min_count: int = 100
    nested_percent: int = 100
    top: int = 2000
    range_bytes: int = 6 * 2**20
    block_phrases: int = 50_000
    fan_out: int = FAN_OUT

    def __post_init__(self):
        if self.max_words < 2 or min(self.min_count, self.top) < 1:
            raise ValueError(
                "phrases need two words or more, and min_count and top at least 1"
            )


def _extract_ngrams(batch: pa.RecordBatch, max_words: int) -> Ngrams:
    """Extract a language-prefixed n-gram at each word, truncated at the next phrase delimiter."""
    texts = Texts.of(batch["text"]).lower()
    is_letter = _IS_LETTER[texts.data]
    starts, stops = np.flatnonzero(np.diff(is_letter, prepend=False)).reshape(-1, 2).T
    words = build_byte_string_array(texts.data[is_letter], stops - starts)
    symbols, codes = dictionary_encode_sorted(
        pa.concat_arrays([words, batch["lang"].cast(words.type)])
    )

    n_words = len(words)
    word_offsets = np.searchsorted(starts, texts.offsets)
    continues_phrase = np.ones(n_words + max_words, bool)
    continues_phrase[np.searchsorted(starts, np.flatnonzero(_IS_BREAK[texts.data]))] = (
        False
    )
    continues_phrase[word_offsets] = False
    labels = [np.repeat(codes[n_words:], np.diff(word_offsets)), codes[:n_words]]
    in_phrase = np.ones(n_words, bool)
    for shift in range(1, max_words):
        in_phrase &= continues_phrase[shift : shift + n_words]
        labels.append(np.where(in_phrase, np.roll(codes[:n_words], -shift), NO_LABEL))
    return Ngrams(symbols, np.stack(labels), np.ones(n_words, np.int64))


def _plan_range_partitions(
    texts: DataFrame, settings: CollocationSettings
) -> tuple[DataFrame, int]:
    """Return roughly balanced n-gram ranges (`number`, `start`) and the number of ranges.

    Boundaries are n-grams sampled at random positions in the corpus. They don't affect the counts,
    so the sample only needs to approximate the real distribution.
    """
    stride = max(settings.range_bytes // _SAMPLES_PER_RANGE, 1)
    n_samples = f"(octet_length(text) + pmod(xxhash64(row_id), {stride})) div {stride} AS n_probes"
    with_sample_counts = texts.withColumn(
        "row_id", monotonically_increasing_id()
    ).selectExpr("*", n_samples)
    position = "int(pmod(xxhash64(row_id, probe), length(text))) + 1"
    excerpt = f"substring(text, {position}, {_SAMPLE_CHARS})"
    excerpts = with_sample_counts.filter("n_probes > 0").selectExpr(
        "lang",
        f"explode(transform(sequence(1, n_probes), probe -> {excerpt})) AS excerpt",
    )
    blanks = BLANKS.decode()
    delimiters = (BREAKS + BLANKS).decode()
    lowercased = translate("excerpt", string.ascii_uppercase, string.ascii_lowercase)
    ngram_pattern = (
        f"[{delimiters}]((?:[^{delimiters}]+[{blanks}]*){{1,{settings.max_words}}})"
    )
    words = regexp_extract_all(
        regexp_extract(lowercased, ngram_pattern, 1), lit(f"[^{blanks}]+"), 0
    )
    start = array_prepend(words.cast("array<binary>"), col("lang")).alias("start")

    samples = number_rows(
        checkpoint_to_parquet(excerpts.select(start).distinct()), ["start"]
    )
    ranges = samples.rows.filter(
        f"position > 0 AND position % {_SAMPLES_PER_RANGE} = 0"
    ).selectExpr(f"position div {_SAMPLES_PER_RANGE} AS number", "start")
    first_range = texts.sparkSession.range(1).selectExpr(
        "id", "CAST(array() AS array<binary>)"
    )
    return ranges.union(first_range), max(
        math.ceil(samples.n_rows / _SAMPLES_PER_RANGE), 1
    )


def _route_ngrams(ngrams: Ngrams, ranges: list[dict], hop: Hop) -> Columns:
    """Sort n-grams and return a target task and serialized transducer for each non-empty range."""
    parts = ngrams.sorted().split([entry["start"] for entry in ranges])
    non_empty = [
        (entry["number"], part) for entry, part in zip(ranges, parts) if len(part)
    ]
    return {
        "task": [hop.tasks(range_id) for range_id, _ in non_empty],
        "transducer": [
            CountTransducer.from_sorted(part).to_bytes() for _, part in non_empty
        ],
    }


def _deserialize_transducers(
    batches: Iterable[pa.RecordBatch],
) -> list[CountTransducer]:
    payloads = chain.from_iterable(batch["transducer"].drop_null() for batch in batches)
    return [CountTransducer.from_bytes(payload.as_py()) for payload in payloads]


def _relay(
    transducers: DataFrame, ranges: DataFrame, prev_hop: Hop, hop: Hop, batch_bytes: int
) -> DataFrame:
    """Union coarse-range transducers, `batch_bytes` at a time, and split them into finer ranges."""

    def relay_partition(batches: BatchIterator) -> Iterator[Columns]:
        task_ranges = None
        for batch in rebatch_by_size(batches, "transducer", batch_bytes):
            task_ranges = task_ranges or batch["ranges"][0].as_py()
            if partials := _deserialize_transducers([batch]):
                yield _route_ngrams(
                    CountTransducer.union(partials).ngrams(), task_ranges, hop
                )

    blocks = ranges.filter(f"number % {hop.width} = 0").groupBy(
        expr(f"number div {prev_hop.width}")
    )
    blocks = blocks.agg(
        *aliased_columns(ranges="sort_array(collect_list(struct(number, start)))")
    )
    first_task = "int(ranges[0].number)"
    tasks = f"sequence({first_task}, least({first_task} + {prev_hop.width}, {hop.n_shards}) - 1)"
    ranges_by_task = blocks.selectExpr(f"explode({tasks}) AS task", "ranges")
    rows = transducers.unionByName(ranges_by_task, allowMissingColumns=True)
    partitioned = rows.repartitionById(hop.n_shards, "task").sortWithinPartitions(
        isnull("ranges")
    )
    return map_partitions(partitioned, relay_partition, _TRANSDUCER_FIELDS)


@pins_result
def frequent_phrases(
    documents: DataFrame, settings: CollocationSettings = CollocationSettings()
) -> DataFrame:
    """Return the exact `count` of words and phrases seen at least `min_count` times in a language.

    A phrase's `path` holds the language followed by its words, as bytes. A path with only the
    language carries that language's total word count.
    """
    texts = documents.selectExpr(
        "binary(coalesce(string(lang), 'und')) AS lang", "string(text) AS text"
    )
    ranges, n_ranges = _plan_range_partitions(texts, settings)
    hops = plan_hops(n_ranges, settings.fan_out)
    coarse_ranges = (
        ranges.filter(f"number % {hops[0].width} = 0")
        .toArrow()
        .sort_by("number")
        .to_pylist()
    )

    def build_transducers(batches: BatchIterator) -> Iterator[Columns]:
        for batch in rebatch_by_size(batches, "text", settings.range_bytes):
            yield _route_ngrams(
                _extract_ngrams(batch, settings.max_words), coarse_ranges, hops[0]
            )

    def merge_transducers(batches: BatchIterator) -> Iterator[Columns]:
        partials = []
        for batch in rebatch_by_size(batches, "transducer", 4 * settings.range_bytes):
            partials = [
                *([CountTransducer.union(partials)] if partials else []),
                *_deserialize_transducers([batch]),
            ]
        if partials:
            phrases = CountTransducer.union(partials, settings.min_count).phrases()
            yield {"path": phrases.spelled(), "count": phrases.counts}

    transducers = map_partitions(texts, build_transducers, _TRANSDUCER_FIELDS)
    for prev_hop, hop in zip(hops, hops[1:]):
        transducers = _relay(transducers, ranges, prev_hop, hop, settings.range_bytes)
    partitioned = transducers.repartitionById(n_ranges, "task")
    range_counts = map_partitions(
        partitioned, merge_transducers, "path array<binary>, count bigint"
    )
    counts = range_counts.groupBy("path").agg(F.sum("count").alias("count"))
    return counts.filter(col("count") >= settings.min_count)


def _drop_nested_phrases(candidates: DataFrame, nested_percent: int) -> DataFrame:
    """Drop candidates with at least `nested_percent` of their occurrences in one longer candidate.

    A phrase is at least as frequent as any that contains it, so only one-word extensions matter.
    """
    subphrase_exprs = "slice(path, 1, size(path) - 1), slice(path, 1, 1) || slice(path, 3, size(path))"
    subphrases = candidates.selectExpr(
        f"explode(array({subphrase_exprs})) AS path", "count"
    )
    extension_counts = (
        subphrases.filter("size(path) > 2")
        .groupBy("path")
        .agg(F.max("count").alias("longer"))
    )
    is_not_nested = f"longer IS NULL OR 100 * longer < {nested_percent} * count"
    return (
        candidates.join(extension_counts, "path", "left")
        .filter(is_not_nested)
        .drop("longer")
    )


def _lookup_subphrase_counts(batches: BatchIterator) -> Iterator[Columns]:
    """Look up subphrase counts for one block of candidates by transducer composition."""
    if not (batches := list(batches)):
        return
    rows = pa.concat_batches(batches)

    def build_transducer(count_col: str) -> CountTransducer:
        valid_rows = rows.filter(rows[count_col].is_valid())
        ngrams = Ngrams.of(valid_rows["path"], valid_rows[count_col].to_numpy())
        return CountTransducer.from_sorted(ngrams.sorted(), with_prefixes=False)

    candidates = build_transducer("count")
    counts = build_transducer("part_count")
    phrases = candidates.phrases()
    n_positions = len(phrases.labels)
    n_splits = phrases.lengths - 2
    is_valid_split = np.arange(n_positions - 2) < n_splits[:, None]

    def lookup_counts(skip_ranges: Iterable[range]) -> pa.ListArray:
        split_counts = [candidates.compose(counts, skipped) for skipped in skip_ranges]
        return to_list_array(
            lengths_to_offsets(n_splits), np.column_stack(split_counts)[is_valid_split]
        )

    yield {
        "path": phrases.spelled(),
        "count": phrases.counts,
        "firsts": lookup_counts(
            range(split, n_positions) for split in range(2, n_positions)
        ),
        "rests": lookup_counts(range(1, split) for split in range(2, n_positions)),
    }


def _with_subphrase_counts(
    candidates: DataFrame, counts: DataFrame, block_phrases: int
) -> DataFrame:
    """Add the prefix counts (`firsts`) and suffix counts (`rests`) for each split of a candidate.

    Subphrases are deduplicated per block of candidates, so a common word is not a hot join key.
    """
    n_blocks = max(math.ceil(candidates.count() / block_phrases), 1)
    blocks = candidates.selectExpr(
        "*", f"int(pmod(xxhash64(path), {n_blocks})) AS block"
    )
    split_expr = "array(slice(path, 1, cut), slice(path, 1, 1) || slice(path, cut + 1, size(path)))"
    subphrases_expr = f"explode(flatten(transform(sequence(2, size(path) - 1), cut -> {split_expr}))) AS path"
    lookup_keys = blocks.selectExpr("block", subphrases_expr).distinct()
    subphrase_counts = lookup_keys.join(
        counts.withColumnRenamed("count", "part_count"), "path"
    )
    rows = blocks.unionByName(subphrase_counts, allowMissingColumns=True)
    schema = (
        "path array<binary>, count bigint, firsts array<bigint>, rests array<bigint>"
    )
    return map_partitions(
        rows.repartitionById(n_blocks, "block"), _lookup_subphrase_counts, schema
    )


def min_score_split_sql(
    count: str, n_words: str, prefix_counts: str, suffix_counts: str
) -> str:
    """Build SQL for the `score`, `cut`, `first_count` and `rest_count` of the lowest-scoring split.

    The score is 1000 times the ratio of the phrase's count to its expected count if the prefix and
    suffix were independent, rounded down. It uses DECIMAL(38, 0) to avoid losing precision.
    """
    to_decimal = "CAST({} AS DECIMAL(38, 0))".format
    score = f"({to_decimal(count)} * 1000 * {n_words}) div ({to_decimal('first')} * {suffix_counts}[at])"
    fields = f"{score} AS score, at + 1 AS cut, first AS first_count, {suffix_counts}[at] AS rest_count"
    return f"array_min(transform({prefix_counts}, (first, at) -> struct({fields})))"


def _top_k_per_language(scored: DataFrame, k: int) -> DataFrame:
    """Keep each language's top `k` phrases. Salted groups are ranked first to bound task size."""
    order = desc("score"), desc("count"), "phrase"
    salt = pmod(xxhash64("phrase"), lit(_RANKING_GROUPS))
    for partition_cols in (["lang", salt], ["lang"]):
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        scored = scored.withColumn("rank", rank).filter(col("rank") <= k)
    limit_pushdown_conf = {"spark.sql.optimizer.windowGroupLimitThreshold": k}
    with session_settings(scored.sparkSession, limit_pushdown_conf):
        return checkpoint_to_parquet(scored)


@pins_result
def mine_collocations(
    documents: DataFrame, settings: CollocationSettings = CollocationSettings()
) -> DataFrame:
    """Rank each language's frequent phrases by the strength of association between their parts.

    ASCII letters are lowercased. `BLANKS` separate words, and phrases never span `BREAKS` or
    documents. All occurrences are counted, including overlapping ones and those in duplicate rows,
    and long texts are not truncated. Null text is treated as empty, and a null language as `und`.
    A phrase is scored at its lowest-scoring split (see `min_score_split_sql`), taking the earliest
    on ties. Ranking ties are broken by count, then by byte order. Other columns are ignored. Empty
    input produces empty output.

    Args:
        documents: Rows with `lang` and `text`.
        settings: Phrase selection and partitioning settings.

    Returns:
        `lang`, 1-based `rank`, the `phrase` and its `count`, the language's `n_words`, `score`,
        `cut` (prefix length in words), and the prefix's `first_count` and suffix's `rest_count`.
    """
    counts = frequent_phrases(documents, settings)
    candidates = checkpoint_to_parquet(
        _drop_nested_phrases(counts.filter("size(path) > 2"), settings.nested_percent)
    )
    totals = counts.filter("size(path) = 1").selectExpr(
        "path[0] AS lang", "count AS n_words"
    )
    with_counts = _with_subphrase_counts(candidates, counts, settings.block_phrases)
    scored = with_counts.join(
        with_join_hint(totals), expr("path[0] = lang")
    ).selectExpr(
        "string(lang) AS lang",
        "array_join(CAST(slice(path, 2, size(path)) AS array<string>), ' ') AS phrase",
        "count",
        "n_words",
        f"inline(array({min_score_split_sql('count', 'n_words', 'firsts', 'rests')}))",
    )
    top_phrases = _top_k_per_language(scored, settings.top)
    return top_phrases.select("lang", "rank", *scored.columns[1:])
