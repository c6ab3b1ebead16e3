"""A sharded, interpolated modified Kneser-Ney trigram model (Chen and Goodman 1998).

With `c` the count of a trigram, `D` its discount, and `R` and `T` the sums of the discounts and
the counts in its context,

    P(w | u v) = R/T * (1 + (c - D)/R / P(w | v)) * P(w | v),

and `P(w | v)` follows from `P(w)` in the same way. The parenthesized factor is 1 for an unseen
n-gram, as is `R/T` for an unseen context. The negative log probability of a text is thus a sum of
one cost per unigram, bigram and trigram, and the model is one table of these costs, keyed by 64-bit
hashes. A trigram's cost is stored in the shard of its suffix bigram, so one lookup fetches both.

Training takes three jobs. The first counts trigrams, partitioned by context. The second aggregates
their bigrams into per-word statistics. The third joins trigrams with these statistics, partitioned
by suffix bigram.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from starstreak.llm.arrays import (
    GOLDEN_RATIO_64,
    mix,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from starstreak.llm.packets import (
    PACKET_FIELDS,
    Post,
    Records,
    concat_records,
    merge,
    sum_by,
    sum_by_key,
)
from starstreak.llm.routing import FAN_OUT
from starstreak.llm.tasks import Columns, rebatch_by_size, map_partitions, slice_batches
from starstreak.llm.vocabulary import (
    END,
    N_SHAPES,
    START,
    learn_codebook,
    get_token_shapes,
    tokenize,
)
from starstreak.operators.batches import BatchIterator
from starstreak.scratch import inner_scope, checkpoint_to_parquet

# Texts are sent one slice at a time to keep packets large. They are tokenized and hashed in
# smaller chunks, so that intermediate arrays stay in the CPU cache.
SLICE_BYTES = 2**22
CHUNK_BYTES = 2**19
_CHUNK_KEYS = 2**14

# Packet kinds. A shard's final `COSTS` packet sorts before all others.
COSTS, TRIGRAMS, WORDS, _PAIRS, _FIGURES = range(5)

_SAMPLE_BYTES = 2**25
_TALLIED_FIELDS = f"{PACKET_FIELDS}, tally array<bigint>"

# Discounts for counts 0, 1, 2 and 3+, used when there is too little text to estimate them.
_FALLBACK_DISCOUNTS = np.array([0, 0.5, 1, 1.5])


@dataclass(frozen=True)
class ModelLayout:
    """Partitioning settings for training and scoring. They do not affect any probability.

    Attributes:
        shard_bytes: The bytes of training text per model shard.
        task_bytes: The bytes of text scored per task.
        passes: The maximum number of passes in which shards are built, and later queried. More
            passes reduce peak disk usage.
        codebook_size: The number of words that get a short code.
        fan_out: The maximum number of tasks that one task sends packets to.
    """

    shard_bytes: int = 6 * 2**20
    task_bytes: int = 64 * 2**20
    passes: int = 4
    codebook_size: int = 2**17
    fan_out: int = FAN_OUT

    def n_passes(self, n_bytes: int) -> int:
        """Return the pass count for `n_bytes` of text, capped so each pass has a full shard."""
        return min(self.passes, max(n_bytes // self.shard_bytes, 1))


@dataclass(frozen=True)
class TrigramModel:
    """A trained model, valid until the scratch scope in which it was trained exits.

    Attributes:
        shards: One `COSTS` packet per shard, with unigram, bigram and trigram keys and costs.
        post: The router that maps a word or bigram to its shard.
        coded_costs: A broadcast copy of the codebook tokens' costs, which avoids shard lookups.
        unseen_costs: The cost of an out-of-vocabulary word, indexed by word shape.
        layout: The partitioning settings.
    """

    shards: DataFrame
    post: Post
    coded_costs: Broadcast
    unseen_costs: np.ndarray
    layout: ModelLayout


def ngram_key(token: np.ndarray, suffix_key: np.ndarray) -> np.ndarray:
    """Hash an n-gram's first token and suffix key into its key. A unigram's key is its token."""
    keys = np.empty(len(token), np.uint64)
    for start in range(0, len(keys), _CHUNK_KEYS):
        chunk = slice(start, start + _CHUNK_KEYS)
        keys[chunk] = mix(
            mix(suffix_key[chunk].view(np.uint64) + GOLDEN_RATIO_64) * GOLDEN_RATIO_64
            + token[chunk]
        )
    return keys.view(np.int64)


def tokenize_with_markers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return tokens and per-text token counts, adding start and end markers to non-blank texts."""
    tokens, n_words = tokenize(column)
    lengths = np.where(n_words > 0, n_words + 2, 0)
    offsets = lengths_to_offsets(lengths)
    padded = np.full(offsets[-1], START)
    (
        padded[concat_ranges(offsets[:-1] + 1, n_words)],
        padded[offsets[1:][n_words > 0] - 1],
    ) = (tokens, END)
    return padded, lengths


def previous_tokens(tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Lag the tokens by one within each text, filling the first position with `START`."""
    previous = np.roll(tokens, 1)
    previous[lengths_to_offsets(lengths)[:-1][lengths > 0]] = START
    return previous


def extract_trigrams(
    column: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the tokens `u`, `v` and `w` of each trigram, and the number of trigrams per text.

    Each non-blank text is padded with three start markers and one end marker.
    """
    w, lengths = tokenize_with_markers(column)
    v = previous_tokens(w, lengths)
    return previous_tokens(v, lengths), v, w, lengths


def measure_and_sample(texts: DataFrame) -> tuple[int, DataFrame]:
    """Return the size of the `text` column in bytes, and a bounded-size sample for planning."""
    (n_bytes,) = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()
    return n_bytes, texts.sample(min(_SAMPLE_BYTES / max(n_bytes, 1), 1.0), seed=0)


def estimate_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts 0, 1, 2 and 3+ from how many n-grams occur 1 to 4 times."""
    if not counts_of_counts.all():
        return _FALLBACK_DISCOUNTS
    n, count = counts_of_counts, np.arange(1, 4)
    discounts = count - (count + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:3]
    return np.array([0, *discounts]) if (discounts > 0).all() else _FALLBACK_DISCOUNTS


def _counts_of_counts(counts: np.ndarray) -> np.ndarray:
    """Return a histogram of the counts, with bins 1, 2, 3, 4 and 5+."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:]


def _to_fixed_point_costs(factors: np.ndarray) -> np.ndarray:
    """Return negative logs in integer units of 2 ** -16 nats, so sums are order-independent."""
    return np.rint(-np.log(factors) * 2**16).astype(np.int64)


def _sum_tallies(packets: DataFrame, length: int) -> np.ndarray:
    rows = (
        packets.select(posexplode("tally")).groupBy("pos").agg(F.sum("col")).collect()
    )
    totals = np.zeros(length, np.int64)
    for position, total in rows:
        totals[position] = total
    return totals


def _build_local_packet_row(
    kind: int, packet: bytes | None, **extra_columns
) -> Columns:
    row = {
        "task": TaskContext.get().partitionId(),
        "kind": kind,
        "packet": packet,
        **extra_columns,
    }
    return {name: [value] for name, value in row.items()}


def _sum_by_trigram(parts: Sequence[Records]) -> Records:
    u, v, w, counts = concat_records(parts)
    return sum_by(ngram_key(u, ngram_key(v, w)), (u, v, w), [counts])


def _sum_by_bigram(parts: Sequence[Records]) -> Records:
    v, w, *counts = concat_records(parts)
    return sum_by(ngram_key(v, w), (v, w), counts)


def _count_trigrams(texts: DataFrame, router: Post) -> DataFrame:
    """Count trigrams, sharded by context.

    Returns one packet per shard with `u`, `v`, `w` and the count, plus the counts of counts as
    `tally`. Trigrams with the same context are contiguous.
    """

    def extract_occurrences(chunk: pa.RecordBatch) -> Records:
        u, v, w, _ = extract_trigrams(chunk["text"])
        u, v, w = (tokens[w != START] for tokens in (u, v, w))
        return u, v, w, np.ones(len(w), np.int64)

    def send_partial_counts(batches: BatchIterator) -> Iterator[Columns]:
        for batch in rebatch_by_size(batches, "text", SLICE_BYTES):
            records = _sum_by_trigram(
                [*map(extract_occurrences, slice_batches([batch], "text", CHUNK_BYTES))]
            )
            yield router.send(
                TRIGRAMS, router.shard_of(ngram_key(*records[:2])), records
            )

    def merge_counts(batches: BatchIterator) -> Iterator[Columns]:
        if records := merge(
            (part for _, part in router.unpack(batches)), _sum_by_trigram
        ):
            # Sort by context so that the leading words take almost no space once packed.
            u_ids, v_ids = (pd.factorize(tokens)[0] for tokens in records[:2])
            order = np.argsort(u_ids * len(v_ids) + v_ids)
            packet = router.pack([column[order] for column in records])
            yield _build_local_packet_row(
                TRIGRAMS, packet, tally=_counts_of_counts(records[3])
            )

    partial_counts = router.deliver(
        map_partitions(texts, send_partial_counts, PACKET_FIELDS)
    )
    return map_partitions(partial_counts, merge_counts, _TALLIED_FIELDS)


def _compute_word_stats(trigrams: DataFrame, router: Post, n_passes: int) -> DataFrame:
    """Compute each word's statistics, as packets for its own shard and the shards of its bigrams.

    A bigram's continuation count is the number of distinct words that precede it. A word's
    statistics are the numbers of bigrams starting with it that have continuation counts 1, 2 and
    3+, the sum of these counts, and the number of distinct bigrams ending in it. The `turn` column
    holds the pass in which each packet is to be delivered.
    """

    def send_bigrams(batches: BatchIterator) -> Iterator[Columns]:
        for _, (_, v, w, counts) in router.unpack(batches):
            records = _sum_by_bigram([(v, w, np.ones_like(counts), counts)])
            yield router.send(_PAIRS, router.shard_of(ngram_key(*records[:2])), records)

    def send_partial_stats(batches: BatchIterator) -> Iterator[Columns]:
        if bigrams := merge(
            (part for _, part in router.unpack(batches)), _sum_by_bigram
        ):
            v, w, counts, occurrences = bigrams
            token_ids, tokens = pd.factorize(np.concatenate([v, w]))
            v_ids, w_ids = np.split(token_ids, 2)
            context_weights = (
                counts == 1,
                counts == 2,
                counts > 2,
                counts,
                counts == 3,
                counts == 4,
            )
            partials = [
                np.bincount(v_ids, weights, len(tokens)) for weights in context_weights
            ]
            partials += [
                np.bincount(w_ids, weights, len(tokens))
                for weights in (None, occurrences)
            ]
            sender = np.full(len(tokens), TaskContext.get().partitionId())
            yield router.send(
                _FIGURES, router.shard_of(tokens), (tokens, sender, *np.int64(partials))
            )

    def merge_stats(batches: BatchIterator) -> Iterator[Columns]:
        if parts := router.by_kind(batches)[_FIGURES]:
            requested_tokens, senders, *partials = concat_records(parts)
            token_ids, tokens = pd.factorize(requested_tokens)
            totals = np.int64([np.bincount(token_ids, partial) for partial in partials])
            n1, n2, n3_plus, total, n3, n4, continuation_counts, occurrences = totals
            word_stats = (tokens, n1, n2, n3_plus, total, continuation_counts)
            is_word = tokens > END
            tally = [
                *(
                    column.sum()
                    for column in (n1, n2, n3, n4, continuation_counts, is_word)
                ),
                *_counts_of_counts(continuation_counts),
                *np.bincount(
                    get_token_shapes(tokens[is_word & (occurrences == 1)]),
                    minlength=N_SHAPES,
                ),
            ]
            yield _build_local_packet_row(WORDS, None, tally=tally, turn=None)
            word_message = WORDS, router.shard_of(tokens), word_stats
            replies = _FIGURES, senders, [column[token_ids] for column in word_stats]
            for pass_router, message in product(
                router.in_passes(n_passes), (word_message, replies)
            ):
                n_packets = len((packets := pass_router.send(*message))["task"])
                yield packets | {
                    "tally": [None] * n_packets,
                    "turn": [pass_router.turn] * n_packets,
                }

    bigrams = router.deliver(map_partitions(trigrams, send_bigrams, PACKET_FIELDS))
    partials = router.deliver(
        map_partitions(bigrams, send_partial_stats, PACKET_FIELDS)
    )
    return map_partitions(partials, merge_stats, f"{_TALLIED_FIELDS}, turn int")


class _SmoothingParams:
    """Global smoothing parameters for converting counts and word statistics to probabilities."""

    def __init__(self, trigrams: DataFrame, word_stats: DataFrame):
        self.trigram_discounts = estimate_discounts(_sum_tallies(trigrams, 5)[:4])
        tally = _sum_tallies(word_stats, 11 + N_SHAPES)
        bigram_hist, (n_bigrams, n_words), unigram_hist, singletons = np.split(
            tally, [4, 6, 11]
        )
        self.pair_discounts = estimate_discounts(bigram_hist)
        self._word_discounts = estimate_discounts(unigram_hist[:4])
        self._n_pairs = n_bigrams
        discount_mass = (
            self._word_discounts[[1, 2, 3, 3, 3]] @ unigram_hist / n_bigrams
            if n_bigrams
            else 1.0
        )
        # Spread the discounted mass uniformly over the words, the end marker and one unknown class.
        self.share = discount_mass / (n_words + 2)
        # Estimate the shape distribution of unseen words from the words seen only once.
        self.unseen_costs = _to_fixed_point_costs(
            self.share * (singletons + 1) / (singletons + 1).sum()
        )

    def unigrams(self, word_stats: Records) -> np.ndarray:
        """Return the smoothed unigram probability of each word."""
        continuation_counts = word_stats[5]
        discounted = (
            continuation_counts
            - self._word_discounts[np.minimum(continuation_counts, 3)]
        )
        return np.where(
            word_stats[0] == START, 1, discounted / self._n_pairs + self.share
        )

    def backoffs(self, word_stats: Records) -> np.ndarray:
        """Return the backoff weight `R/T` of each word as a context."""
        discount_mass = self.pair_discounts[1:] @ word_stats[1:4]
        totals = word_stats[4]
        return np.where(totals > 0, discount_mass / np.maximum(totals, 1), 1)


def _compute_ngram_costs(
    trigrams: Records, word_stats: Records, smoothing: _SmoothingParams
) -> list[Records]:
    """Return the keys of suffix bigrams and trigrams, with their costs relative to backing off."""
    u, v, w, boosts = trigrams
    bigram_ids, bigram_keys = pd.factorize(ngram_key(v, w))
    counts = np.bincount(bigram_ids)
    bigram_rows = np.empty_like(bigram_keys)
    bigram_rows[bigram_ids] = np.arange(len(bigram_ids))
    vocab = pd.Index(word_stats[0])
    v_ids = vocab.get_indexer(v[bigram_rows])
    w_ids = vocab.get_indexer(w[bigram_rows])
    backed_off = (
        smoothing.backoffs(word_stats)[v_ids] * smoothing.unigrams(word_stats)[w_ids]
    )
    discounted = (
        counts - smoothing.pair_discounts[np.minimum(counts, 3)]
    ) / word_stats[4][v_ids]
    return [
        (bigram_keys, _to_fixed_point_costs(1 + discounted / backed_off)),
        (
            ngram_key(u, bigram_keys[bigram_ids]),
            _to_fixed_point_costs(1 + boosts / (discounted + backed_off)[bigram_ids]),
        ),
    ]


def _compute_shard_costs(
    trigrams: DataFrame,
    word_stats: DataFrame,
    smoothing: _SmoothingParams,
    router: Post,
) -> DataFrame:
    """Build each shard's `COSTS` packet, with the `codes` and `costs` of its codebook words."""

    def send_trigram_weights(batches: BatchIterator) -> Iterator[Columns]:
        for _, (u, v, w, counts) in router.unpack(batches):
            offsets = run_offsets(u, v)
            context_ids = parent_indices(np.diff(offsets))
            discounts = smoothing.trigram_discounts[counts.clip(max=3)]
            discount_mass = np.bincount(context_ids, discounts)
            # All contexts in a packet belong to one shard, so only the first needs checking.
            if router.serves(router.shard_of(ngram_key(u[:1], v[:1]))).all():
                costs = _to_fixed_point_costs(
                    discount_mass / np.bincount(context_ids, counts)
                )
                backoffs = sum_by_key(
                    [(ngram_key(u[offsets[:-1]], v[offsets[:-1]]), costs)]
                )
                yield router.send(COSTS, router.shard_of(backoffs[0]), backoffs)
            pass_rows = np.flatnonzero(
                router.serves(shards := router.shard_of(ngram_key(v, w)))
            )
            boosts = np.float32(
                (counts[pass_rows] - discounts[pass_rows])
                / discount_mass[context_ids[pass_rows]]
            )
            yield router.send(
                TRIGRAMS,
                shards[pass_rows],
                (u[pass_rows], v[pass_rows], w[pass_rows], boosts),
            )

    def compute_costs(batches: BatchIterator) -> Iterator[Columns]:
        received = router.by_kind(batches)
        cost_parts = received[COSTS]
        codebook_columns = {"codes": [], "costs": []}
        if words := concat_records(received[WORDS]):
            costs = _to_fixed_point_costs(
                smoothing.unigrams(words) * smoothing.backoffs(words)
            )
            codes = router.codebook.value.codes(words[0])
            cost_parts.append((words[0].view(np.int64), costs))
            codebook_columns = {"codes": codes[codes >= 0], "costs": costs[codes >= 0]}
        if received[TRIGRAMS]:
            ngram_inputs = (
                concat_records(received.pop(kind)) for kind in (TRIGRAMS, _FIGURES)
            )
            cost_parts += _compute_ngram_costs(*ngram_inputs, smoothing)
        if cost_parts:
            yield _build_local_packet_row(
                COSTS, router.pack(sum_by_key(cost_parts)), **codebook_columns
            )

    packets = map_partitions(trigrams, send_trigram_weights, PACKET_FIELDS)
    packets = packets.union(
        word_stats.where(col("turn") == router.turn).select(*packets.columns)
    )
    schema = f"{PACKET_FIELDS}, codes array<bigint>, costs array<bigint>"
    return map_partitions(router.deliver(packets), compute_costs, schema)


def _plan_and_count_trigrams(
    corpus: DataFrame, layout: ModelLayout
) -> tuple[DataFrame, Post, int]:
    """Plan the sharding of a corpus and return its trigram counts, router and number of passes."""
    sc = corpus.sparkSession.sparkContext
    with inner_scope() as checkpoint_outer:
        texts = checkpoint_to_parquet(corpus.selectExpr("string(text) AS text"))
        n_bytes, sample = measure_and_sample(texts)
        n_shards = max(math.ceil(n_bytes / layout.shard_bytes), sc.defaultParallelism)
        codebook = sc.broadcast(learn_codebook(sample, layout.codebook_size))
        router = Post(n_shards, codebook, layout.fan_out)
        return (
            checkpoint_outer(_count_trigrams(texts, router)),
            router,
            layout.n_passes(n_bytes),
        )


def train_trigram_model(
    corpus: DataFrame, layout: ModelLayout = ModelLayout()
) -> TrigramModel:
    """Train the model on the entire `text` column, without vocabulary or n-gram pruning.

    Each text is one sequence, regardless of length. Null and blank texts are ignored, and an empty
    corpus produces a uniform model.
    """
    with inner_scope() as checkpoint_outer:
        trigrams, router, n_passes = _plan_and_count_trigrams(corpus, layout)
        word_stats = checkpoint_to_parquet(
            _compute_word_stats(trigrams, router, n_passes)
        )
        smoothing = _SmoothingParams(trigrams, word_stats)
        pass_routers = router.in_passes(n_passes)
        shards_by_pass = [
            checkpoint_outer(
                _compute_shard_costs(trigrams, word_stats, smoothing, pass_router)
            )
            for pass_router in pass_routers
        ]
    shards = reduce(DataFrame.union, shards_by_pass)
    coded_costs = smoothing.unseen_costs[get_token_shapes(router.codebook.value.tokens)]
    coded_costs[[START, END]] = _to_fixed_point_costs(np.array([1, smoothing.share]))
    observed = shards.selectExpr("inline(arrays_zip(codes, costs))").toArrow()
    coded_costs[observed["codes"].to_numpy()] = observed["costs"].to_numpy()
    broadcast_costs = corpus.sparkSession.sparkContext.broadcast(coded_costs)
    return TrigramModel(
        shards.drop("codes", "costs"),
        router,
        broadcast_costs,
        smoothing.unseen_costs,
        layout,
    )
