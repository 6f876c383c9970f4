"""Recompute Merkle roots from leaf digests by resuming the SHA-256 midstates cached in their ancestors."""

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc

from cotaste.llm.batches import spans

# A hex digest fills exactly one SHA-256 block, so the midstate before each slot has no buffered input.
DIGEST_HEX_LENGTH = 64

_PARENT_CACHE_SIZE = 1024
_CLAIM_BATCH_SIZE = 1024


class ParentNode:
    """Merkle node that stores the concatenated digests of its ``children`` and the hash midstate before each slot."""

    def __init__(self, children: bytes):
        state = hashlib.sha256()
        self._children = children
        self._states = []
        for start in range(0, len(children), DIGEST_HEX_LENGTH):
            self._states.append(state.copy())
            state.update(children[start : start + DIGEST_HEX_LENGTH])

    def with_child(self, slot: int, digest: bytes) -> bytes:
        """Return this node's digest with ``digest`` substituted at ``slot``, without rehashing the left siblings."""
        state = self._states[slot].copy()
        state.update(digest + self._children[DIGEST_HEX_LENGTH * (slot + 1) :])
        return state.hexdigest().encode()

    def siblings(self, slot: int) -> bytes:
        """Return the concatenated digests of all other slots, from left to right."""
        return (
            self._children[: DIGEST_HEX_LENGTH * slot]
            + self._children[DIGEST_HEX_LENGTH * (slot + 1) :]
        )


def fold_claims(
    batches: Iterator[pa.RecordBatch], proofs: bool
) -> Iterator[pa.RecordBatch]:
    """Explode ``claims`` (slot, digest, ...) and add ``subroot``, ``folded_root`` and, if requested, ``proof``.

    Each input row groups the claims on leaves with the same parent. It holds that parent's ``children`` (null for a
    single-leaf tree) and the ``path`` (children, slot) above it. Groups share their upper ancestors, so midstates are
    cached to avoid recomputing them.
    """
    get_parent = lru_cache(_PARENT_CACHE_SIZE)(
        lambda children: ParentNode(children.encode())
    )
    for batch in batches:
        for span in spans(
            pc.list_value_length(batch["claims"]).to_numpy(), _CLAIM_BATCH_SIZE
        ):
            claims = pa.RecordBatch.from_struct_array(batch["claims"][span].flatten())
            results = (
                result
                for claim_group in batch[span].to_pylist()
                for result in _recompute_roots(claim_group, get_parent, proofs)
            )
            for name, values in zip(("subroot", "folded_root", "proof"), zip(*results)):
                claims = claims.append_column(name, pa.array(values, pa.string()))
            yield claims


def _recompute_roots(
    claim_group: dict, get_parent: Callable[[str], ParentNode], proofs: bool
) -> Iterator[tuple[str, bytes, bytes | None]]:
    ancestors = [
        (get_parent(step["children"]), step["slot"]) for step in claim_group["path"]
    ]
    upper_siblings = b"".join(parent.siblings(slot) for parent, slot in ancestors)
    leaf_parent = (
        get_parent(claim_group["children"]) if claim_group["children"] else None
    )
    for claim in claim_group["claims"]:
        digest, siblings = claim["digest"].encode(), b""
        if leaf_parent:
            digest = leaf_parent.with_child(claim["slot"], digest)
            siblings = leaf_parent.siblings(claim["slot"])
        for parent, slot in ancestors:
            digest = parent.with_child(slot, digest)
        yield claim_group["subroot"], digest, (
            siblings + upper_siblings if proofs else None
        )
