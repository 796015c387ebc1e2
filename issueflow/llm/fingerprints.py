"""Threshold-scaled fingerprints: the shingle hashes below a fixed fraction of their range.

Whether a shingle is kept depends on its hash alone. So a fingerprint grows
with its text, the fingerprint of joined texts is the union of theirs, and a
short text can be looked for in a very long one: the share of its hashes that
the other keeps too estimates how much of it the other contains.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from issueflow.llm.texts import map_texts, shingles

SHINGLE_WORDS = 5
#: One shingle hash in so many is kept: enough of them also in texts of few words.
SCALE = 2
#: Leading bytes of a hash that a fingerprint holds. Chance matches stay rare in
#: collections of up to about a billion shingles.
HASH_BYTES = 5
_DROPPED = np.uint64(64 - 8 * HASH_BYTES)


def fingerprint(text: str, words: int = SHINGLE_WORDS, scale: int = SCALE) -> str:
    """The text's digest, then the start of its kept shingle hashes in ascending order, as hexadecimal.

    The digest tells texts apart that are too short to keep a hash.
    """
    h = shingles(text, words)
    kept = h[h < np.uint64((1 << 64) // scale)]
    kept = np.unique(kept >> _DROPPED).astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - HASH_BYTES:]
    return xxhash.xxh3_64_hexdigest(text.encode("utf-8", "surrogatepass")) + ":" + kept.tobytes().hex()


def hashes(print_: str) -> np.ndarray:
    """The kept hashes of a fingerprint, as far as it holds them."""
    held = np.frombuffer(bytes.fromhex(print_.partition(":")[2]), np.uint8).reshape(-1, HASH_BYTES)
    return np.pad(held, ((0, 0), (8 - HASH_BYTES, 0))).view(">u8").ravel().astype(np.uint64)


def merge(prints: Iterable[str]) -> np.ndarray:
    """Kept hashes of a collection of texts: the union of those of its members."""
    parts = [hashes(p) for p in prints]
    return np.unique(np.concatenate(parts)) if parts else np.zeros(0, np.uint64)


def likeness(a: str, b: str) -> float:
    """Estimated share of common shingles among all of both texts, 0 to 1.

    Where neither keeps a hash: 1 for equal texts, else 0.
    """
    if a == b:
        return 1.0
    x, y = hashes(a), hashes(b)
    common = len(np.intersect1d(x, y, assume_unique=True))
    total = len(x) + len(y) - common
    return common / total if total else 0.0


def containment(part: str, whole: str) -> float:
    """Estimated share of the shingles of ``part`` that ``whole`` has, 0 to 1."""
    if part == whole:
        return 1.0
    x = hashes(part)
    return len(np.intersect1d(x, hashes(whole), assume_unique=True)) / len(x) if len(x) else 0.0


def fingerprint_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint) of every whole text.

    A null text counts as empty and keeps no hash. Repeated rows get a row
    each; other columns are ignored.
    """
    return map_texts(docs, text, [doc_id],
                     lambda texts: [pa.array([fingerprint(t) for t in texts], pa.string())],
                     "fingerprint string")


def compare_versions(docs: DataFrame, keep: list[str], text: str, edited: str, other: str) -> DataFrame:
    """Columns ``keep``, the fingerprints of a text and its edited version, and two likenesses.

    ``near_edited`` compares the text with its edited version, ``near_next``
    with the text in column ``other``. Null texts count as empty.
    """

    def compute(*texts: list[str]) -> list[pa.Array]:
        own, changed, third = ([fingerprint(t) for t in column] for column in texts)
        return [pa.array(own, pa.string()), pa.array(changed, pa.string()),
                pa.array(list(map(likeness, own, changed)), pa.float64()),
                pa.array(list(map(likeness, own, third)), pa.float64())]

    return map_texts(docs, [text, edited, other], keep, compute,
                     "fingerprint string, edited_fingerprint string, near_edited double, near_next double")
