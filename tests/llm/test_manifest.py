"""Test the manifest against a reference Merkle tree built level by level, using synthetic and tampered documents."""

import numpy as np
import pytest

from tests.llm import plain
from tests.llm.samples import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS
from tests.support import bag, rows
from triplemill.llm.jobs import audit_manifest
from triplemill.llm.manifest import MerkleTreeConfig, Manifest, write_manifest
from triplemill.llm.postorder import TreeShape
from triplemill.scale.frames import literal_table
from triplemill.sources.versions import MissingInputError

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def postorder(shape: TreeShape, level: int, index: int) -> list[tuple[int, int]]:
    children = (
        range(
            index * shape.arity, min((index + 1) * shape.arity, shape.width(level - 1))
        )
        if level
        else ()
    )
    return [
        *(node for child in children for node in postorder(shape, level - 1, child)),
        (level, index),
    ]


def make_sharded_documents(shard_sizes: dict) -> list[tuple]:
    languages = [lang for lang, size in shard_sizes.items() for _ in range(size)]
    return [
        (i * 7919 % 10_007 - 99, f"Text {i}", lang, "web", 6)
        for i, lang in enumerate(languages)
    ]


def modify_documents(documents: list[tuple]) -> list[tuple]:
    return [
        (doc_id, text and text.lower() if doc_id % 3 == 0 else text, *rest)
        for doc_id, text, *rest in documents
    ]


@pytest.mark.parametrize("arity", [2, 3, 8])
def test_log_is_written_in_postorder_and_matches_closed_form_positions(arity):
    for num_leaves in [*range(1, 70), 511, 512, 513]:
        shape, digests = TreeShape(num_leaves, arity), [
            plain.hex_digest(str(i)) for i in range(num_leaves)
        ]
        order = postorder(shape, shape.height, 0)
        log = list(
            shape.append(range(0, 12), 0, [bytes.fromhex(digest) for digest in digests])
        )
        assert [node[:3] for node in log] == [
            (position, *node) for position, node in enumerate(order)
        ]
        assert [
            shape.position(level, np.array(index)) for level, index in order
        ] == list(range(len(order)))
        assert log[-1][3].hex() == plain.build_merkle_tree(digests, arity)[0]


def test_audit_matches_reference_across_multiple_blocks(spark):
    sizes = {
        "en": 4097,
        None: 1,
        "": 8,
        "é": 9,
        "\uff21": 64,
        "😀": 65,
        **dict.fromkeys("abcd", 2),
    }
    edge_cases = [
        (20_000 + i, text, "odd", None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    released = make_sharded_documents(sizes) + edge_cases
    received = modify_documents(make_sharded_documents(sizes) + edge_cases)
    input_dfs = (
        literal_table(spark, records, DOCUMENTS_SCHEMA)
        for records in (released, received)
    )
    audit_df = audit_manifest(
        *(
            df.selectExpr("*", "1 AS key", "2 AS leaf", "3 AS digest")
            for df in input_dfs
        )
    )
    actual = sorted(rows(audit_df))
    assert (
        actual == plain.expected_audit_report(released, received)
        and 0.6 < np.mean([row[-1] for row in actual]) < 0.7
    )


def test_multi_tier_tree_with_small_blocks_has_same_proofs_and_contiguous_log(
    huge, tmp_path
):
    released = make_sharded_documents(
        {"hot": 83, None: 27, **dict.fromkeys("abcdefghi", 1), "z": 4}
    )
    write_manifest(
        literal_table(huge, released, DOCUMENTS_SCHEMA),
        str(tmp_path),
        "doc_id",
        "lang",
        FIELDS,
        MerkleTreeConfig(3, 2),
    )
    manifest = Manifest.open(huge, str(tmp_path))
    results = rows(
        manifest.verify(
            literal_table(huge, modify_documents(released), DOCUMENTS_SCHEMA)
        )
    )
    actual = [
        (*row[:4], plain.hex_digest("".join(map("".join, row[4]))), *row[5:])
        for row in results
    ]
    assert sorted(actual) == plain.expected_audit_report(
        released, modify_documents(released), arity=3
    )
    log = sorted(
        rows(manifest.log.where("leaves = 83").select("position", "level", "index"))
    )
    assert log == [
        (position, *node)
        for position, node in enumerate(postorder(TreeShape(83, 3), 5, 0))
    ]


def test_handles_duplicate_null_and_unknown_keys(huge, tmp_path):
    released = [
        (None,) * 5,
        *[(1, "copy", None, "web", 4)] * 40,
        (1, "other", None, "web", 5),
        (2, "", None, "", 0),
    ]
    manifest = write_manifest(
        literal_table(huge, released, DOCUMENTS_SCHEMA),
        str(tmp_path),
        "doc_id",
        "lang",
        FIELDS,
    )
    leaves = [plain.hash_merkle_leaf(*row) for row in released]
    assert (
        manifest.root
        == plain.build_merkle_tree([leaves[0], *sorted(leaves[1:-1]), leaves[-1]], 8)[0]
    )

    unreleased = [(1, "forged", None, "web", 4), (3, "unknown", None, "web", 7)]
    result_df = manifest.verify(
        literal_table(huge, released + unreleased, DOCUMENTS_SCHEMA)
    ).select("doc_id", "leaf", "verified")
    expected = [
        (row[0], leaf, True) for row, leaf in zip(released, leaves, strict=True)
    ]
    expected += [(1, min(leaves[1:-1]), False), (3, None, False)]
    assert sorted(rows(result_df), key=repr) == sorted(expected, key=repr)


def test_reconcile_distinguishes_missing_duplicated_and_modified_rows(spark, tmp_path):
    def make_df(records: list[tuple]):
        docs_df = literal_table(
            spark,
            [(doc_id, text, "en", None, None) for doc_id, text in records],
            DOCUMENTS_SCHEMA,
        )
        return docs_df.selectExpr("*", "1 AS surplus", "2 AS digest")

    released = [
        (None, None),
        (1, "same"),
        (2, "lost"),
        (3, "doubled"),
        (4, "Altered"),
        *[(5, "copy")] * 3,
    ]
    received = [
        (1, "same"),
        *[(3, "doubled")] * 2,
        (4, "altered"),
        (5, "copy"),
        (6, "added"),
    ]
    manifest = write_manifest(
        make_df(released), str(tmp_path), "doc_id", "lang", FIELDS
    )
    expected = [(None, 1, 0), (2, 1, 0), (3, 0, 1), (4, 1, 1), (5, 2, 0), (6, 0, 1)]
    assert bag(manifest.reconcile(make_df(received))) == dict.fromkeys(expected, 1)
    assert not rows(manifest.reconcile(make_df(released[::-1])))
    assert sum(
        missing for _, missing, _ in rows(manifest.reconcile(make_df([])))
    ) == len(released)


@pytest.mark.parametrize("count", [0, 1])
def test_single_leaf_is_root_and_empty_table_has_no_root(spark, tmp_path, count):
    with pytest.raises(MissingInputError):
        Manifest.open(spark, str(tmp_path))
    df = literal_table(spark, [(1, "a", "en", "web", 1)] * count, DOCUMENTS_SCHEMA)
    leaf = plain.hash_merkle_leaf(1, "a", "en", "web", 1)
    actual = rows(audit_manifest(df, df, str(tmp_path)))
    assert actual == [(1, leaf, leaf, leaf, plain.hex_digest(""), leaf, True)] * count
    assert Manifest.open(spark, str(tmp_path)).root == (leaf if count else None)
