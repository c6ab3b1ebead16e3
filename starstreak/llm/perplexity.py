"""Score texts with a sharded trigram model by joining their n-grams to its shards."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from starstreak.functions.sql import aliased_columns
from starstreak.llm.arrays import mix, lengths_to_offsets, run_offsets, segment_sums
from starstreak.llm.documents import with_join_hint
from starstreak.llm.kneser_ney import (
    COSTS,
    CHUNK_BYTES,
    TRIGRAMS,
    WORDS,
    TrigramModel,
    ngram_key,
    tokenize_with_markers,
    measure_and_sample,
    previous_tokens,
    extract_trigrams,
)
from starstreak.llm.packets import (
    PACKET_FIELDS,
    Post,
    Records,
    concat_records,
    merge,
    sum_by_key,
)
from starstreak.llm.tasks import Columns, rebatch_by_size, map_partitions, slice_batches
from starstreak.llm.vocabulary import START, Codebook, get_token_shapes
from starstreak.operators.batches import BatchIterator, sum_batches
from starstreak.scratch import inner_scope, checkpoint_to_parquet

SCORING_ID = "coalesce(bigint(doc_id), xxhash64(text)) AS id"

_TOTAL_COLUMNS = ("cost", "n_tokens", "n_repeats")
_CHUNK_FIELDS = "texts binary, tokens binary, uncoded binary"
_MAX_BUFFERED_REQUESTS = 2**18
_MAX_BUFFERED_RESPONSES = 2**20


def _plan_shard_task_offsets(
    sample: DataFrame, shuffle: Post, n_tasks: int
) -> np.ndarray:
    """Return each shard's task offset. Shards that are hot in the sample get several replicas."""

    def count_requests(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros(shuffle.n_shards)
        for chunk in slice_batches([batch], "text", CHUNK_BYTES):
            _, v, w, _ = extract_trigrams(chunk["text"])
            counts += np.bincount(
                shuffle.shard_of(ngram_key(v, w)), minlength=shuffle.n_shards
            )
        return counts

    loads = sum_batches(sample, count_requests, (shuffle.n_shards,)) + 1
    return lengths_to_offsets(
        np.rint(n_tasks * loads / loads.sum()).clip(1).astype(int)
    )


def _tokenize_texts(texts: DataFrame, shuffle: Post) -> DataFrame:
    """Tokenize texts into a compact form, so scoring passes don't split and hash words again.

    Each row is a chunk of complete texts, stored as three packets: `texts` (ids and lengths),
    `tokens` (including boundary markers) and `uncoded` (indices of tokens not in the codebook).
    """

    def tokenize_partition(batches: BatchIterator) -> Iterator[Columns]:
        for chunk in rebatch_by_size(batches, "text", CHUNK_BYTES):
            tokens, lengths = tokenize_with_markers(chunk["text"])
            yield {
                "texts": [shuffle.pack([chunk["id"].to_numpy(), lengths])],
                "tokens": [shuffle.pack([tokens])],
                "uncoded": [
                    shuffle.pack(
                        [np.flatnonzero(shuffle.codebook.value.codes(tokens) < 0)]
                    )
                ],
            }

    return map_partitions(texts, tokenize_partition, _CHUNK_FIELDS)


def _lookup_costs(
    packets: Iterable[tuple[int, Records]],
    codebook: Codebook,
    coded_costs: np.ndarray,
    unseen_costs: np.ndarray,
) -> Iterator[Records]:
    """Join each request packet to the shard's cost table, which must come first in `packets`.

    Yields document ids with their partial sums of `_TOTAL_COLUMNS`.
    """
    keys = pd.Index([], np.int64)
    costs = np.zeros(1, int)
    coded_costs = np.append(coded_costs, 0)
    for kind, (ids, *tokens) in packets:
        if kind == COSTS:
            keys, costs = pd.Index(ids), np.append(tokens, 0)
            continue
        if kind == WORDS:
            indices = keys.get_indexer(tokens[0].view(np.int64))
            token_costs = np.where(
                indices < 0, unseen_costs[get_token_shapes(tokens[0])], costs[indices]
            )
            is_predicted = is_repeat = np.zeros(len(ids), bool)
        else:
            u, v, w = tokens
            indices = keys.get_indexer(bigram_keys := ngram_key(v, w))
            token_costs, is_seen = (
                costs[indices] + coded_costs[codebook.codes(w)],
                indices >= 0,
            )
            token_costs[is_seen] += costs[
                keys.get_indexer(ngram_key(u[is_seen], bigram_keys[is_seen]))
            ]
            is_predicted, is_repeat = w != START, (w != START) & (w == v)
        offsets = run_offsets(ids)
        yield ids[offsets[:-1]], *(
            segment_sums(x, offsets, np.int64)
            for x in (token_costs, is_predicted, is_repeat)
        )


def _score_pass(
    chunks: DataFrame, model: TrigramModel, task_offsets: np.ndarray, pass_shuffle: Post
) -> DataFrame:
    """Compute per-document totals over the n-grams routed to the tasks of one pass."""
    shard_of = model.post.shard_of
    coded_costs = model.coded_costs
    unseen_costs = model.unseen_costs
    shuffle = pass_shuffle.in_passes(1)[0]
    n_replicas = np.diff(task_offsets)

    def route_records(keys: np.ndarray, salts: np.ndarray, records: Records) -> Records:
        """Select the records for this pass and prepend a column of destination task ids."""
        shards = shard_of(keys)
        tasks = task_offsets.take(shards) + (salts * n_replicas.take(shards) >> 32)
        pass_rows = np.flatnonzero(pass_shuffle.serves(tasks))
        return [column.take(pass_rows) for column in (tasks, *records)]

    def build_requests(
        texts: bytes, tokens: bytes, uncoded: bytes
    ) -> tuple[Records, Records]:
        (ids, lengths), (w,), (rare_rows,) = map(shuffle.open, (texts, tokens, uncoded))
        salts = (mix(ids.view(np.uint64)) >> 32).view(np.int64)
        v = previous_tokens(w, lengths)
        ids = np.repeat(ids, lengths)
        salts = np.repeat(salts, lengths)
        trigrams = route_records(
            ngram_key(v, w), salts, (ids, previous_tokens(v, lengths), v, w)
        )
        return trigrams, route_records(
            w[rare_rows], salts[rare_rows], (ids[rare_rows], w[rare_rows])
        )

    def pack_requests(requests: list[tuple[Records, Records]]) -> Iterator[Columns]:
        for kind, parts in zip((TRIGRAMS, WORDS), zip(*requests)):
            tasks, *records = concat_records(parts)
            yield pass_shuffle.send(kind, tasks, records)

    def emit_requests(batches: BatchIterator) -> Iterator[Columns]:
        requests, n_buffered = [], 0
        for batch in slice_batches(batches, "tokens"):
            for chunk in batch.to_pylist():
                trigrams, words = build_requests(**chunk)
                requests.append((trigrams, words))
                n_buffered += len(trigrams[0]) + len(words[0])
                if n_buffered > _MAX_BUFFERED_REQUESTS:
                    yield from pack_requests(requests)
                    requests, n_buffered = [], 0
        yield from pack_requests(requests)

    def replicate_shards(batches: BatchIterator) -> Iterator[Columns]:
        for batch in batches:
            for row, shard in enumerate(batch["task"].to_pylist()):
                for task in filter(
                    pass_shuffle.serves, range(*task_offsets[shard : shard + 2])
                ):
                    yield {
                        "task": [task],
                        "kind": [COSTS],
                        "packet": batch["packet"].slice(row, 1),
                    }

    def pack_responses(responses: list[Records]) -> Columns:
        totals = sum_by_key(responses)
        return shuffle.send(
            COSTS, shuffle.shard_of(mix(totals[0].view(np.uint64))), totals
        )

    def emit_responses(batches: BatchIterator) -> Iterator[Columns]:
        responses = []
        n_buffered = 0
        packets = shuffle.unpack(batches)
        for records in _lookup_costs(
            packets, shuffle.codebook.value, coded_costs.value, unseen_costs
        ):
            responses.append(records)
            n_buffered += len(records[0])
            if n_buffered > _MAX_BUFFERED_RESPONSES:
                yield pack_responses(responses)
                responses, n_buffered = [], 0
        if responses:
            yield pack_responses(responses)

    def aggregate_responses(batches: BatchIterator) -> Iterator[Columns]:
        if records := merge(part for _, part in shuffle.unpack(batches)):
            yield dict(zip(["id", *_TOTAL_COLUMNS], records, strict=True))

    requests = map_partitions(chunks, emit_requests, PACKET_FIELDS)
    joined = shuffle.deliver(
        requests, map_partitions(model.shards, replicate_shards, PACKET_FIELDS)
    )
    responses = map_partitions(
        joined.sortWithinPartitions("kind"), emit_responses, PACKET_FIELDS
    )
    schema = ", ".join(f"{name} bigint" for name in ("id", *_TOTAL_COLUMNS))
    return map_partitions(shuffle.deliver(responses), aggregate_responses, schema)


def compute_text_costs(documents: DataFrame, model: TrigramModel) -> DataFrame:
    """Score each text in full and return totals keyed by `SCORING_ID` for `with_perplexities`."""
    texts = documents.selectExpr(SCORING_ID, "string(text) AS text")
    layout = model.layout
    n_bytes, sample = measure_and_sample(texts)
    n_tasks = max(math.ceil(n_bytes / layout.task_bytes), model.post.n_shards)
    task_offsets = _plan_shard_task_offsets(sample, model.post, n_tasks)
    passes = replace(model.post, n_shards=int(task_offsets[-1])).in_passes(
        layout.n_passes(n_bytes)
    )
    with inner_scope() as keep:
        chunks = checkpoint_to_parquet(_tokenize_texts(texts, model.post))
        pass_totals = [
            keep(_score_pass(chunks, model, task_offsets, shuffle))
            for shuffle in passes
        ]
    return reduce(DataFrame.union, pass_totals)


def with_perplexities(documents: DataFrame, costs: DataFrame) -> DataFrame:
    """Join `compute_text_costs` results, which may come from different models, to the documents.

    Rows that share a `doc_id` are scored as one document: duplicate rows have their token counts
    summed and their perplexity unchanged. Rows without a `doc_id` are keyed by a hash of the text.

    Returns:
        Each input row as the struct `document`, with `n_tokens` (including the end marker),
        per-token `perplexity` and `repetition`, the fraction of tokens equal to the previous one.
        These are 0, null and null for a text without words.
    """
    aggregates = aliased_columns(
        n_tokens="sum(n_tokens)",
        perplexity=f"exp(sum(cost) / {2**16} / sum(n_tokens))",
        repetition="sum(n_repeats) / sum(n_tokens)",
    )
    rows = documents.select(expr(SCORING_ID), struct("*").alias("document"))
    return rows.join(
        with_join_hint(costs.groupBy("id").agg(*aggregates)), "id", "left"
    ).selectExpr(
        "document", "coalesce(n_tokens, 0) AS n_tokens", "perplexity", "repetition"
    )


def compute_perplexities(documents: DataFrame, model: TrigramModel) -> DataFrame:
    """Score documents (`doc_id`, `text`) with one model. See `with_perplexities` for the output."""
    return with_perplexities(documents, compute_text_costs(documents, model))
