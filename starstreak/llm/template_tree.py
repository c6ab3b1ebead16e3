"""The fixed-depth parse tree of the Drain log parser (He et al. 2017).

Digit sequences are masked, then each line is routed to a leaf by its token count and leading
tokens. If the line already matches a template in that leaf, nothing changes. Otherwise, either the
most similar template is generalized with wildcards at the mismatched positions, or the line becomes
a new template. Internal nodes are never stored: a leaf is identified by the hash of its path, and
leaves are independent of each other.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starstreak.llm.arrays import (
    GOLDEN_RATIO_64,
    mix,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from starstreak.llm.texts import Texts, to_python_strings

NUMBER, WILDCARD = "<#>", "<*>"

(_WILDCARD_HASH,) = Texts.of(pa.array([WILDCARD])).words().hashes()

# Prevents floating-point error in products such as 0.07 * 100 from rounding up to an extra token.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class ParsedLines:
    """The non-blank lines in a batch of texts.

    Attributes:
        row: The row index of the text containing each line.
        number: The zero-based line number within the text. Lines are delimited by line feeds.
        leaf: A hash of the line's token count and leading tokens.
        shape: A hash of all the line's tokens, with numbers masked.
    """

    row: np.ndarray
    number: np.ndarray
    leaf: np.ndarray
    shape: np.ndarray


def parse_lines(column: pa.Array, depth: int) -> ParsedLines:
    """Split texts into lines and route each to a leaf by token count and first `depth` tokens."""
    texts = Texts.of(
        pc.replace_substring_regex(column.cast(pa.large_binary()), "[0-9]+", NUMBER)
    )
    words, data = texts.words(), texts.data
    tokens = words.hashes()

    line_starts = np.sort(
        np.concatenate([texts.offsets, np.flatnonzero(data == ord("\n")) + 1])
    )
    n_lines = np.diff(np.searchsorted(line_starts, texts.offsets))
    offsets = np.searchsorted(words.starts, line_starts)
    n_tokens = np.diff(offsets)
    positions = concat_ranges(0, n_tokens)
    positional_hashes = mix(tokens + positions.view(np.uint64) * GOLDEN_RATIO_64)
    leaf = mix(
        segment_sums(positional_hashes * (positions < depth), offsets)
        + n_tokens.view(np.uint64)
    )
    columns = (
        parent_indices(n_lines),
        concat_ranges(0, n_lines),
        leaf,
        segment_sums(positional_hashes, offsets),
    )
    return ParsedLines(*(column[n_tokens > 0] for column in columns))


def mask_numbers_sql(line: str) -> str:
    """Build SQL that masks numbers as in `parse_lines` and joins tokens with single spaces."""
    masked = f"regexp_replace({line}, '[0-9]+', '{NUMBER}')"
    return rf"array_join(regexp_extract_all({masked}, r'[^\x20\x09-\x0D]+', 0), ' ')"


def has_static_text_sql(template: str) -> str:
    """Build a SQL predicate that is true if a template contains a letter or has no placeholders."""
    return rf"({template} RLIKE r'\p{{L}}' OR NOT {template} RLIKE r'\Q{NUMBER}\E|\Q{WILDCARD}\E')"


def max_mismatches_sql(tokens: str, min_similarity: float) -> str:
    """Build SQL for the maximum number of mismatched tokens allowed by `min_similarity`."""
    return f"(size({tokens}) - int(ceil(size({tokens}) * {min_similarity}D - {_ROUNDING_TOLERANCE}D)))"


def segments_sql(tokens: str, min_similarity: float) -> str:
    """Build SQL for a line's segment hashes. Any similar line shares at least one of them.

    Tokens are assigned round-robin to `k + 1` segments, where `k` is the maximum number of
    mismatches. Segments containing a wildcard are dropped, since wildcards never count as matches.
    """
    size = f"size({tokens})"
    n = f"greatest({max_mismatches_sql(tokens, min_similarity)} + 1, 1)"
    segment = f"transform(sequence(i, greatest({size}, i), {n}), place -> get({tokens}, place))"
    segment_hash = (
        f"IF(array_contains(segment, '{WILDCARD}'), NULL, xxhash64(i, segment))"
    )
    hashes = f"transform(transform(sequence(0, {n} - 1), i -> {segment}), (segment, i) -> {segment_hash})"
    return f"array_compact({hashes})"


def iter_hashed_lines(lines: pa.Array) -> Iterator[tuple[str, np.ndarray]]:
    """Iterate over masked lines paired with their token hashes."""
    words = Texts.of(lines).words()
    hashes = words.hashes()
    tokens = (hashes[start:stop] for start, stop in pairwise(words.offsets.tolist()))
    return zip(to_python_strings(lines), tokens, strict=True)


def _positional_hashes(tokens: np.ndarray) -> list[int]:
    return (tokens + np.arange(len(tokens), dtype=np.uint64) * GOLDEN_RATIO_64).tolist()


class TemplateLeaf:
    """The templates of one leaf, learned incrementally. Only their initial lines are stored.

    Wildcards never count as matching tokens, so at least a `min_similarity` fraction of a
    template's tokens stays constant. If templates tie on similarity, the earliest is generalized.
    """

    def __init__(self, min_similarity: float):
        self._similarity = min_similarity
        self._founders: list[str] = []
        self._templates = np.empty(0, np.uint64)
        self._holders: dict[int, list[int]] = defaultdict(list)

    def _compare(self, tokens: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
        """Return candidate template IDs, their per-token match masks and their full-match flags.

        With up to `k` mismatches allowed, a similar template shares at least one of any `k + 1`
        tokens, so only the rarest `k + 1` select candidates from the inverted index. The earliest
        template is always a candidate.
        """
        max_mismatches = len(tokens) - math.ceil(
            len(tokens) * self._similarity - _ROUNDING_TOLERANCE
        )
        postings = sorted(
            (self._holders.get(token, ()) for token in _positional_hashes(tokens)),
            key=len,
        )
        candidates = sorted({0}.union(*postings[: max_mismatches + 1]))
        is_constant = self._templates[candidates] != _WILDCARD_HASH
        token_matches = (self._templates[candidates] == tokens) & is_constant
        is_similar = token_matches.mean(axis=1) >= self._similarity
        return (
            candidates,
            token_matches,
            is_similar & (token_matches == is_constant).all(axis=1),
        )

    def add(self, line: str, tokens: np.ndarray) -> None:
        """Generalize or create a template for the line, unless one already matches it."""
        if self._founders:
            candidates, token_matches, is_full_match = self._compare(tokens)
            best = token_matches.sum(axis=1).argmax()
            if is_full_match.any():
                return
            if token_matches[best].mean() >= self._similarity:
                self._templates[candidates[best], ~token_matches[best]] = _WILDCARD_HASH
                return
        self.found(line, tokens)

    def found(self, line: str, tokens: np.ndarray) -> None:
        """Create a new template from a line, or register a finalized template."""
        template_id = len(self._founders)
        if template_id == len(self._templates):
            self._templates = np.resize(
                self._templates, (2 * template_id + 1, len(tokens))
            )
        self._templates[template_id] = tokens
        self._founders.append(line)
        for token in _positional_hashes(tokens):
            self._holders[token].append(template_id)

    def cover(self, tokens: np.ndarray) -> str | None:
        """Return the earliest template matching the line, or None. Assumes finalized templates."""
        candidates, _, is_full_match = self._compare(tokens)
        return (
            self._founders[candidates[is_full_match.argmax()]]
            if is_full_match.any()
            else None
        )

    def templates(self) -> Iterator[str]:
        """Yield the current templates in insertion order."""
        for initial_line, template in zip(self._founders, self._templates):
            pairs = zip(
                (template == _WILDCARD_HASH).tolist(),
                initial_line.split(" "),
                strict=True,
            )
            yield " ".join(
                WILDCARD if is_wildcard else token for is_wildcard, token in pairs
            )
