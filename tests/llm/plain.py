"""Unoptimized reference implementations of the exact operators, used as test oracles."""

import base64
import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import tiktoken

WORD = re.compile(r"[^\x20\x09-\x0D]+")
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def load_tiktoken_encoding(path: str) -> tiktoken.Encoding:
    pairs = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding(
        "own", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def personal_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def is_valid_card_number(value: str) -> bool:
        reversed_digits = extract_digits(value)[::-1]
        doubled = [2 * digit - 9 * (digit > 4) for digit in reversed_digits[1::2]]
        return (
            16 <= len(reversed_digits) <= 19
            and (sum(reversed_digits[::2]) + sum(doubled)) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    rules = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        "access": (r"AKIA[A-Z0-9]+", 0, 18),
        "hex": (r"[0-9a-f]+", 0, 16),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def quality_counts(text: str | None) -> tuple[int, int, int, int, int, bool]:
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def shingle_set(text: str | None, width: int = 5) -> frozenset[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def find_similar_pairs(
    texts: dict[int, str | None], width: int = 5, threshold_pct: int = 80
) -> dict[tuple[int, int], float]:
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingles):
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter()
    for doc_ids, n_shingles in Counter(map(tuple, inverted_index.values())).items():
        overlaps.update(dict.fromkeys(combinations(doc_ids, 2), n_shingles))
    unions = {
        (a, b): len(shingles[a]) + len(shingles[b]) - overlap
        for (a, b), overlap in overlaps.items()
    }
    return {
        pair: overlaps[pair] / union
        for pair, union in unions.items()
        if 100 * overlaps[pair] >= threshold_pct * union
    }


def components(
    texts: dict[int, str | None], width: int = 5, threshold_pct: int = 80
) -> dict[int, int]:
    parent = {doc_id: doc_id for doc_id in texts}

    def find_root(doc_id: int) -> int:
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for pair in find_similar_pairs(texts, width, threshold_pct):
        min_root, max_root = sorted(map(find_root, pair))
        parent[max_root] = min_root
    return {doc_id: find_root(doc_id) for doc_id in texts}


def top_inner_products(
    queries: dict[int, list[int]], vectors: dict[int, list[int]], k: int
) -> set[tuple[int, ...]]:
    results = set()
    for query_id, query in queries.items():
        scores = {
            key: sum(map(math.prod, zip(query, vec, strict=False)))
            for key, vec in vectors.items()
            if key != query_id
        }
        top_k = sorted(scores, key=lambda key: (-scores[key], key))[:k]
        results |= {
            (query_id, rank, key, scores[key]) for rank, key in enumerate(top_k, 1)
        }
    return results


def hex_digest(text: str) -> str:
    """Return the SHA-256 digest as lowercase hex."""
    return hashlib.sha256(text.encode()).hexdigest()


def expected_archive_report(pages: list[tuple]) -> list[tuple]:
    """Return the expected archive report for ``(page_id, url, html)`` rows with unique ids."""
    payloads = {
        page_id: (html or "").encode()
        for page_id, _, html in sorted(pages, key=lambda page: page[0])
    }
    max_ids = {payload: page_id for page_id, payload in payloads.items()}
    rows = []
    for page_id, payload in payloads.items():
        kind = (
            ("revisit", max_ids[payload])
            if len(payload) >= 1000 and max_ids[payload] != page_id
            else ("response", None)
        )
        rows.append((page_id, len(payload), hashlib.sha1(payload).hexdigest(), *kind))
    return rows


def expected_trie_report(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    """Return the expected trie report by enumerating every prefix of each conversation's ``(role, text)`` turns."""
    ids_by_node = {}
    child_counts = Counter()
    leaf_counts = Counter()
    saved_chars = Counter()
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_node.setdefault(tuple(turns[:depth]), []).append(conv_id)
    child_counts.update(node[:-1] for node in ids_by_node if node)
    for node, ids in ids_by_node.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            saved_chars[node[:depth]] += (
                (len(ids) - 1) * len(node[-1][1]) if node else 0
            )
    rows = []
    for node, ids in ids_by_node.items():
        terminal_hash = hex_digest(
            ",".join(
                str(conv_id)
                for conv_id in ids
                if len(conversations[conv_id]) == len(node)
            )
        )
        parent = ids_by_node[node[:-1]][0] if node else None
        rows.append(
            (
                ids[0],
                len(node),
                parent,
                len(ids),
                child_counts[node],
                leaf_counts[node],
                saved_chars[node],
                terminal_hash,
            )
        )
    return sorted(rows, key=lambda row: row[:2])


def hash_merkle_leaf(doc_id, text, lang, source, n_chars) -> str:
    """Return the Merkle leaf hash of a document."""
    fields = (doc_id, source, lang, n_chars, text)
    return hex_digest(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def build_merkle_tree(
    leaves: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Build the tree bottom-up and return its root and each leaf's proof (left and right siblings per level)."""
    proofs, level, leaves_per_node = [[] for _ in leaves], leaves, 1
    while len(level) > 1:
        groups = [level[start : start + arity] for start in range(0, len(level), arity)]
        for leaf_index, proof in enumerate(proofs):
            group_index, position = divmod(leaf_index // leaves_per_node, arity)
            proof.append(
                (
                    "".join(groups[group_index][:position]),
                    "".join(groups[group_index][position + 1 :]),
                )
            )
        level, leaves_per_node = [
            hex_digest("".join(group)) for group in groups
        ], leaves_per_node * arity
    return level[0], proofs


def expected_audit_report(
    released: list[tuple], received: list[tuple], arity: int = 8
) -> list[tuple]:
    """Return the expected audit of received documents against the release manifest. Ids must be unique."""
    languages = sorted(
        {row[2] for row in released},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    shards = [sorted(row for row in released if row[2] == lang) for lang in languages]
    trees = [
        build_merkle_tree([hash_merkle_leaf(*row) for row in shard], arity)
        for shard in shards
    ]
    (root, shard_proofs), received_by_id, rows = (
        build_merkle_tree([tree[0] for tree in trees], arity),
        {row[0]: row for row in received},
        [],
    )
    for shard, (shard_root, proofs), shard_proof in zip(
        shards, trees, shard_proofs, strict=True
    ):
        for row, proof in zip(shard, proofs, strict=True):
            digest = hash_merkle_leaf(*received_by_id[row[0]])
            for left, right in proof + shard_proof:
                digest = hex_digest(left + digest + right)
            proof_hash = hex_digest("".join(map("".join, proof + shard_proof)))
            rows.append(
                (
                    row[0],
                    hash_merkle_leaf(*row),
                    shard_root,
                    root,
                    proof_hash,
                    digest,
                    digest == root,
                )
            )
    return sorted(rows)
