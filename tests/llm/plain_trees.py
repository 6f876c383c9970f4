"""Pure-Python reference implementations of the distributed Merkle tree and prefix trie."""

import hashlib
from collections import defaultdict


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def nulls_first(value) -> tuple:
    return value is not None, value


def compute_leaf_hash(doc: tuple) -> str:
    doc_id, text, lang, source, n_chars = doc
    fields = (doc_id, source, lang, n_chars, text)
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def build_merkle_levels(digests: list[str], fan_out: int) -> list[list[str]]:
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append(
            [
                sha256(*levels[-1][start : start + fan_out])
                for start in range(0, len(levels[-1]), fan_out)
            ]
        )
    return levels


def build_verification_rows(
    docs: list[tuple], docs_to_verify: list[tuple], fan_out: int = 16
) -> list[tuple]:
    """Return (doc_id, leaf, subroot, root, proof, folded_root, verified) per document to verify, hashing full sibling groups."""
    sources = sorted({doc[3] for doc in docs}, key=nulls_first)
    leaves_by_source = [
        sorted(
            (nulls_first(doc[0]), compute_leaf_hash(doc))
            for doc in docs
            if doc[3] == name
        )
        for name in sources
    ]
    trees = [
        build_merkle_levels([leaf for _, leaf in leaves], fan_out)
        for leaves in leaves_by_source
    ]
    top_tree = build_merkle_levels([levels[-1][0] for levels in trees], fan_out)
    root = top_tree[-1][0]
    leaf_locations = defaultdict(list)
    results = []
    for tree_index, leaves in enumerate(leaves_by_source):
        for leaf_index, ((_, doc_id), leaf) in enumerate(leaves):
            leaf_locations[doc_id].append((tree_index, leaf_index, leaf))
    for doc in docs_to_verify:
        if doc[0] not in leaf_locations:
            results.append((doc[0], None, None, root, None, None, False))
            continue
        digest, proof = compute_leaf_hash(doc), []
        tree_index, leaf_index, leaf = min(
            leaf_locations[doc[0]], key=lambda location: location[2] != digest
        )
        for levels, index in ((trees[tree_index], leaf_index), (top_tree, tree_index)):
            for level in levels[:-1]:
                start = index - index % fan_out
                left = level[start:index]
                right = level[index + 1 : start + fan_out]
                digest, proof, index = (
                    sha256(*left, digest, *right),
                    proof + left + right,
                    index // fan_out,
                )
        results.append(
            (
                doc[0],
                leaf,
                top_tree[0][tree_index],
                root,
                "".join(proof),
                digest,
                digest == root,
            )
        )
    return results


def build_trie_rows(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Return (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved, digest of IDs ending here) per node."""

    def add_node(depth, size, parent):
        nodes.append(
            {
                "depth": depth,
                "size": size,
                "parent": parent,
                "members": [],
                "ends": [],
                "children": {},
            }
        )
        return nodes[-1]

    nodes = []
    root = add_node(0, 0, None)
    for conv_id, turns in sorted(conversations.items()):
        path = [root]
        for turn in turns:
            if turn not in path[-1]["children"]:
                path[-1]["children"][turn] = add_node(len(path), len(turn[1]), path[-1])
            path.append(path[-1]["children"][turn])
        for node in path:
            node["members"].append(conv_id)
        path[-1]["ends"].append(conv_id)
    results = []
    for node in reversed(nodes):
        members, children = node["members"], node["children"].values()
        node["leaves"] = sum(child["leaves"] for child in children) or 1
        node["saved"] = (len(members) - 1) * node["size"] + sum(
            child["saved"] for child in children
        )
        node_key = (
            members[0],
            node["depth"],
            node["parent"] and node["parent"]["members"][0],
        )
        terminal_ids_digest = sha256(",".join(map(str, node["ends"])))
        results.append(
            (
                *node_key,
                len(members),
                len(children),
                node["leaves"],
                node["saved"],
                terminal_ids_digest,
            )
        )
    return sorted(results)
