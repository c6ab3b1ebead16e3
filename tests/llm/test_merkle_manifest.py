"""Tests for the distributed Merkle tree against an in-memory reference that rehashes in full."""

import hashlib
import random
from itertools import batched, groupby

from pyspark.sql.functions import lit

from starstreak.llm import midstates
from starstreak.llm.merkle_manifest import (
    Manifest,
    ManifestSettings,
    audit_corpus,
    build_manifest,
    build_inclusion_proofs,
)
from tests.llm.samples import (
    COLLIDING_COLUMN_NAMES,
    sort_rows,
    edge_case_rows,
    random_text,
)
from tests.support.builders import table

FIELDS = ManifestSettings().fields
SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def digest(parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: dict) -> str:
    values = (row.get(name) for name in FIELDS)
    return digest("-" if x is None else f"{len(str(x).encode())}:{x}" for x in values)


def reference_tree(nodes: list[str], arity: int) -> tuple[str, list[list[tuple]]]:
    """Return the Merkle root and each input node's proof, as one (slot, siblings) per level."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [list(group) for group in batched(nodes, arity)]
        for proof, (parent, slot) in zip(
            proofs, (divmod(pos, arity) for pos in positions)
        ):
            proof.append((slot, groups[parent][:slot] + groups[parent][slot + 1 :]))
        nodes, positions = list(map(digest, groups)), [
            pos // arity for pos in positions
        ]
    return nodes[0], proofs


def reference_proofs(rows: list[dict], arity: int = 2) -> list[tuple]:
    """Return (doc_id, leaf, subroot, root, proof) for each row."""

    def nulls_first(row: dict, name: str) -> list:
        return [] if row.get(name) is None else [row[name]]

    rows = sorted(rows, key=leaf_of)
    rows.sort(key=lambda row: (nulls_first(row, "lang"), nulls_first(row, "doc_id")))
    groups = [list(group) for _, group in groupby(rows, lambda row: row.get("lang"))]
    trees = [reference_tree(list(map(leaf_of, group)), arity) for group in groups]
    root, upper_proofs = reference_tree([subroot for subroot, _ in trees], arity)
    return [
        (row.get("doc_id"), leaf_of(row), subroot, root, proof + upper_proof)
        for group, (subroot, proofs), upper_proof in zip(
            groups, trees, upper_proofs, strict=True
        )
        for row, proof in zip(group, proofs, strict=True)
    ]


def reference_root_from_proof(leaf: str, proof: list[tuple]) -> str:
    for slot, siblings in proof:
        leaf = digest([*siblings[:slot], leaf, *siblings[slot:]])
    return leaf


def make_corpus(spark, rows: list[dict]):
    extra_columns = [
        lit("x").alias(name)
        for name in (*COLLIDING_COLUMN_NAMES, "digest", "position", "tree")
    ]
    return table(spark, SCHEMA, rows).repartition(3).select("*", *extra_columns)


def collect_proofs(rows) -> list[tuple]:
    return sort_rows(
        (*row[:4], list(map(tuple, row.proof or ())), *row[5:])
        for row in rows.collect()
    )


def sample_rows() -> list[dict]:
    """Return skewed language groups, including sizes 1, 2, a full block or tier, and one over."""
    rng = random.Random(23)
    sizes = {
        "hot": 131,
        "": 1,
        "Z": 2,
        "é": 4,
        "ｚ": 5,
        "😀": 16,
        "b": 17,
        "c": 9,
        "d": 8,
        None: 3,
    }
    languages = [lang for lang, size in sizes.items() for _ in range(size)]
    ids = rng.sample(range(-300, 300), len(languages))
    return [
        {
            "doc_id": doc_id,
            "lang": lang,
            "source": "web",
            "n_chars": 7,
            "text": random_text(rng, 5),
        }
        for doc_id, lang in zip(ids, languages, strict=True)
    ]


def test_proofs_match_in_memory_reference(spark, as_if_huge):
    arity, block_levels = (3, 2) if as_if_huge else (2, 10)
    rows = sample_rows() + [
        {"doc_id": doc_id, "text": text} for doc_id, text in edge_case_rows()
    ]
    rows += [rows[0] | {"text": "same id"}, rows[0] | {"lang": "b"}]
    settings = ManifestSettings(arity=arity, block_levels=block_levels)
    manifest = build_manifest(make_corpus(spark, rows), settings)
    expected = reference_proofs(rows, arity)
    assert manifest.root() == expected[0][3]
    assert collect_proofs(build_inclusion_proofs(manifest)) == sort_rows(expected)
    audit_df = audit_corpus(manifest, make_corpus(spark, rows[::-1]))
    assert collect_proofs(audit_df) == sort_rows(
        (*row, row[3], True, "intact") for row in expected
    )


def test_audit_of_saved_manifest_reports_altered_missing_and_unlisted_rows(
    spark, tmp_path
):
    rows = sample_rows()
    build_manifest(make_corpus(spark, rows), ManifestSettings(block_levels=3)).save(
        str(tmp_path)
    )
    # Simulate tampering with the corpus.
    changes = [
        {"text": None},
        {"lang": "b"},
        {"n_chars": 8},
        {"source": "we", "lang": "bhot"},
    ]
    altered = {row["doc_id"]: row | change for row, change in zip(rows, changes)}
    current_rows = [*altered.values(), *rows[5:], rows[6], {"doc_id": 999}, {}]

    expected = [(key, *[None] * 3, [], None, False, "unlisted") for key in (999, None)]
    expected += [(rows[6]["doc_id"], *expected[0][1:])]
    for entry in reference_proofs(rows):
        doc_id, _, _, root, proof = entry
        if doc_id in altered:
            outcome = (
                reference_root_from_proof(leaf_of(altered[doc_id]), proof),
                False,
                "altered",
            )
        else:
            is_missing = doc_id == rows[4]["doc_id"]
            outcome = (None, False, "missing") if is_missing else (root, True, "intact")
        expected.append((*entry, *outcome))
    audit_df = audit_corpus(
        Manifest.load(spark, str(tmp_path)), make_corpus(spark, current_rows)
    )
    assert collect_proofs(audit_df) == sort_rows(expected)


def test_single_leaf_is_root_and_empty_corpus_has_no_root(spark):
    single_row_df = make_corpus(spark, [{}])
    empty_df = make_corpus(spark, [])
    leaf = digest("-----")
    assert collect_proofs(build_inclusion_proofs(build_manifest(single_row_df))) == [
        (None, leaf, leaf, leaf, [])
    ]
    empty_manifest = build_manifest(empty_df)
    assert empty_manifest.root() is None
    assert audit_corpus(empty_manifest, empty_df).collect() == []


def test_digest_with_does_not_rehash_left_siblings(monkeypatch):
    hashed_chunks = []

    class RecordingHash:
        def __init__(self, state=None):
            self._state = state or hashlib.sha256()
            self.hexdigest = self._state.hexdigest

        def copy(self):
            return RecordingHash(self._state.copy())

        def update(self, data):
            hashed_chunks.append(data)
            self._state.update(data)

    monkeypatch.setattr(midstates, "sha256", RecordingHash)
    parent = midstates.InternalNode([b"a", b"b", b"c", b"d"])
    hashed_chunks.clear()
    assert parent.digest_with(2, b"x").decode() == digest("abxd")
    assert hashed_chunks == [b"x", b"d"]
    assert parent.digest_with(2, b"c") == parent.digest
