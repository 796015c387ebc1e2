"""Byte-level BPE as a lazily determinised transducer, and streaming decoding.

The merge rules define, for every prefix of a piece of text, exactly one last
token. A token may end a prefix if it is compatible with the token before it:
merging the bytes of both gives the two tokens again. The transducer reads a
piece byte by byte. Its state is made of the bytes after the last settled
token; a token is settled, and emitted, as soon as no vocabulary entry that is
still being read could start inside or before it. States and transitions are
built when first met and are forgotten together when there are too many, so
memory stays bounded whatever the text.
"""

from __future__ import annotations

import base64
import codecs
import gc
import hashlib
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from issueflow.llm.slices import map_slices

#: How the vocabularies of this kind split text before merging (a public pattern).
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
#: In that pattern a space before another character always starts a piece. Only
#: texts in which white space follows a space have to be split by the pattern whole.
LOOSE_SPACE = re.compile(r" (?!\S)")
MAX_STATES = 200_000
NO_RANK = 1 << 60
#: Words of each of two generations, and pieces of them, whose ids are kept: about 100 bytes each.
MAX_WORDS = 250_000
MAX_PIECES = 50_000
MAX_WORD_LENGTH = 64
#: Tokens that a finished text is decoded by in turn.
DECODED_AT_ONCE = 4096
MAX_VOCABULARY_BYTES = 64 << 20


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a vocabulary file: one base64 token and its rank a line."""
    pairs = (line.split() for line in lines.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class State:
    """Bytes read since the last settled token, with what is known of each of their prefixes.

    ``last`` has the last token of every prefix but the empty one, and ``ends``
    a bit for each place where a token of a prefix ends. ``open`` lists where
    longer tokens than these bytes may have begun. ``next`` has for a byte the
    token that it makes of all these bytes, or -1, and the step to take where
    that token may follow the settled one, and where it may not.
    """

    __slots__ = ("ends", "last", "next", "open", "tail")

    def __init__(self, tail: bytes, last: tuple[int, ...], ends: tuple[int, ...],
                 open_: tuple[int, ...]):
        self.tail, self.last, self.ends, self.open = tail, last, ends, open_
        self.next: dict[int, list] = {}

    def rest(self) -> list[int]:
        """The tokens of these bytes if the piece ends here."""
        ends = self.ends[-1]
        return [token for i, token in enumerate(self.last, 1) if ends >> i & 1]


class History(NamedTuple):
    """Ranks of the merges that make a token, in turn, and its first and last part before each."""

    merges: tuple[int, ...]
    first: list[bytes]
    last: list[bytes]


class Transducer:
    """Encodes pieces of text, and decodes ids, by one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        # of every token and start of one: twice its rank (-1 for a mere start), plus 1 if longer ones start so
        self.parts = {token: rank * 2 for token, rank in ranks.items()}
        for start in {token[:i] for token in ranks for i in range(1, len(token))}:
            self.parts[start] = ranks.get(start, -1) * 2 + 1
        self.histories: dict[int, History | None] = {}
        self.find = regex.compile(pattern).findall
        self.by_word = pattern == SPLIT_PATTERN
        self.names = {rank: str(rank) for rank in self.tokens}
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.forget()

    def forget(self) -> None:
        """Drop all states and what belongs to them; they are built again when needed."""
        for state in getattr(self, "states", {}).values():
            state.next.clear()  # states lead to each other in circles, which would keep them in memory
        self.states: dict[tuple[bytes, tuple[int, ...]], State] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.start = State(b"", (), (0,), ())

    def history(self, token: int) -> History | None:
        """How the merge rules make this token of its bytes; None if they make others of them."""
        if token not in self.histories:
            rank, data = self.ranks.get, self.tokens[token]
            parts = [data[i:i + 1] for i in range(len(data))]
            ranks = [rank(data[i:i + 2], NO_RANK) for i in range(len(data) - 1)]
            merges, first, last = [], [parts[0]], [parts[-1]]
            while ranks and (least := min(ranks)) < NO_RANK:
                i = ranks.index(least)
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
                del ranks[i]
                if i:
                    ranks[i - 1] = rank(parts[i - 1] + parts[i], NO_RANK)
                if i < len(ranks):
                    ranks[i] = rank(parts[i] + parts[i + 1], NO_RANK)
                merges.append(least)
                first.append(parts[0])
                last.append(parts[-1])
            self.histories[token] = History((*merges, NO_RANK), first, last) if len(parts) == 1 else None
        return self.histories[token]

    def compatible(self, first: int, second: int) -> bool:
        """Whether the two tokens stay as they are when their bytes are merged together.

        They do unless, at some time, the parts that meet between them are the
        next to be merged. ``first`` is -1 where a piece starts.
        """
        known = self.pairs.get((first, second))
        if known is None:
            a, b = self.history(first) if first >= 0 else None, self.history(second)
            known = b is not None and (first < 0 or a is not None and self._stay_apart(a, b))
            self.pairs[first, second] = known
        return known

    def _stay_apart(self, a: History, b: History) -> bool:
        i = j = 0
        while True:
            between = self.ranks.get(a.last[i] + b.first[j], NO_RANK)
            in_a, in_b = a.merges[i], b.merges[j]
            if in_a <= between and in_a <= in_b:  # of equal ranks the leftmost is merged first
                if in_a == NO_RANK:
                    return True
                i += 1
            elif between <= in_b:
                return False
            else:
                j += 1

    def step(self, state: State, byte: int, whole: int) -> tuple[tuple[int, ...], State]:
        """Read one byte: the tokens settled by it, and the state after it.

        ``whole`` is the token of all bytes of the state and this one, where
        there is one and it may follow the settled token, and else -1.
        """
        n, parts = len(state.tail), self.parts
        tail = state.tail + bytes((byte,))
        token, own, common, still = whole, 2 << n, -1, []
        for start in (*state.open, n):
            part = parts.get(tail[start:])
            if part is None:
                continue
            if token < 0 <= part and start and self.compatible(state.last[start - 1], part >> 1):
                token, own = part >> 1, state.ends[start] | 2 << n
            if part & 1:
                still.append(start)
                common &= state.ends[start]
        if token < 0:
            raise ValueError("the vocabulary does not cover every byte")
        last, ends, settled = (*state.last, token), (*state.ends, own), ()
        if (cut := (common & own).bit_length() - 1) > 0:
            settled = tuple([last[i - 1] for i in range(1, cut + 1) if own >> i & 1])
            tail, last = tail[cut:], last[cut:]
            ends = tuple([e >> cut & ~1 for e in ends[cut:]])
            still = [start - cut for start in still]
        if (after := self.states.get((tail, last))) is None:
            after = self.states[tail, last] = State(tail, last, ends, tuple(still))
        return settled, after

    def encode_bytes(self, data: bytes) -> list[int]:
        """Token ids of one piece, settled while it is read."""
        if (whole := self.ranks.get(data)) is not None:
            return [whole]
        if len(self.states) > MAX_STATES or len(self.pairs) > MAX_STATES * 4:
            self.forget()
        ids: list[int] = []
        state, before, pairs = self.start, -1, self.pairs
        for byte in data:
            choice = state.next.get(byte)
            if choice is None:
                choice = state.next[byte] = [self.ranks.get(state.tail + bytes((byte,)), -1), None, None]
            whole = choice[0]
            if whole >= 0:
                follows = pairs.get((before, whole))
                if follows is None:
                    follows = self.compatible(before, whole)
                if not follows:
                    whole = -1
            found = choice[1 if whole >= 0 else 2]
            if found is None:
                found = choice[1 if whole >= 0 else 2] = self.step(state, byte, whole)
            settled, state = found
            if settled:
                ids += settled
                before = settled[-1]
        ids += state.rest()
        return ids

    def encode_piece(self, piece: str) -> bytes:
        """Ids, as 32-bit numbers, of one piece. Words that differ in their punctuation alone share pieces."""
        if piece[0] == " ":
            return self.remember(piece[1:], True)
        found = self.pieces.get(piece)
        if found is None:
            found = array("i", self.encode_bytes(piece.encode())).tobytes()
            if len(piece) <= MAX_WORD_LENGTH:
                if len(self.pieces) >= MAX_PIECES:
                    self.pieces.clear()
                self.pieces[piece] = found
        return found

    def encode_word(self, word: str) -> bytes:
        """Ids of a run of text that starts and ends with whole pieces."""
        return b"".join(map(self.encode_piece, self.find(word)))

    def remember(self, word: str, whole: bool = False) -> bytes:
        """Ids of a space and this word, which are one piece if ``whole``.

        The words met lately are kept in two generations.
        """
        found = self.words.get(word) or self.older.get(word)
        if found is None:
            text = " " + word
            pieces = [text] if whole else self.find(text)
            found = b"".join(map(self.encode_piece, pieces)) if len(pieces) > 1 else array(
                "i", self.encode_bytes(text.encode())).tobytes()
        if len(word) <= MAX_WORD_LENGTH:
            if len(self.words) >= MAX_WORDS:
                self.older, self.words = self.words, {}
            self.words[word] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text."""
        if not self.by_word:
            return np.frombuffer(self.encode_word(text), np.int32)
        if LOOSE_SPACE.search(text):
            return np.frombuffer(b"".join([
                self.words.get(piece[1:]) or self.remember(piece[1:]) if piece[0] == " " and len(piece) > 1
                else array("i", self.encode_bytes(piece.encode())).tobytes()
                for piece in self.find(text)]), np.int32)
        first, *rest = text.split(" ")
        known = list(map(self.words.get, rest))
        if None in known:
            known = [ids or self.remember(word) for ids, word in zip(known, rest, strict=True)]
        return np.frombuffer(self.encode_word(first) + b"".join(known), np.int32)

    def decode_bytes(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def decode_stream(self, ids: Iterable[int], step: int = 1) -> Iterator[str]:
        """Text while ids arrive, ``step`` at a time: a character is given out once its last byte is there.

        Bytes that are no UTF-8 become U+FFFD.
        """
        machine, ids = codecs.getincrementaldecoder("utf-8")("replace"), iter(ids)
        while some := list(islice(ids, step)):
            if text := machine.decode(self.decode_bytes(some)):
                yield text
        if rest := machine.decode(b"", True):
            yield rest


_built: dict[bytes, Transducer] = {}


def transducer(lines: bytes) -> Transducer:
    """The transducer of a vocabulary file's content, built once in each Python process."""
    key = hashlib.sha256(lines).digest()
    if key not in _built:
        _built[key] = Transducer(read_ranks(lines))
    return _built[key]


@contextmanager
def collector_paused() -> Iterator[None]:
    """Keeps Python from searching all states for garbage again and again while new ones are made."""
    was_on = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_on:
            gc.enable()


def _vocabulary(docs: DataFrame, path: str):
    with open(path, "rb") as f:
        lines = f.read(MAX_VOCABULARY_BYTES + 1)
    if len(lines) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    return docs.sparkSession.sparkContext.broadcast(lines)


def encode_documents(docs: DataFrame, path: str, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """(doc_id, n_tokens, token_ids) of every whole text by the vocabulary file at ``path``.

    A null or empty text has no tokens. Repeated rows are encoded each; other
    columns are ignored. The vocabulary file, at most ``MAX_VOCABULARY_BYTES``,
    is read by the driver and broadcast.
    """
    lines = _vocabulary(docs, path)

    def compute(part: pa.RecordBatch, texts: list[bytes]) -> list:
        encode = transducer(lines.value).encode
        with collector_paused():
            ids = [encode(t.decode()) for t in texts]
        n = np.fromiter(map(len, ids), np.int64, len(ids))
        ends = np.concatenate([[0], np.cumsum(n)]).astype(np.int32)
        return [part.column("id"), n, pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids), pa.int32()))]

    return _mapped(docs, doc_id, text, compute, "n_tokens long, token_ids array<int>")


def _mapped(docs: DataFrame, doc_id: str, text: str, compute: Callable[..., list], schema: str) -> DataFrame:
    source = docs.select(docs[doc_id].alias("id"), docs[text].alias("text"))
    return map_slices(source, "text", compute, f"id {dict(source.dtypes)['id']}, {schema}").withColumnRenamed("id", doc_id)


def round_trip_digests(docs: DataFrame, path: str, doc_id: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): each text encoded and decoded again.

    The digests are of the decimal ids joined by commas and of the text that
    comes out of streamed decoding, for comparison with other encoders. Nulls
    count as empty texts.
    """
    lines = _vocabulary(docs, path)

    def digest(data: bytes) -> str:
        return hashlib.sha256(data).hexdigest()

    def compute(part: pa.RecordBatch, texts: list[bytes]) -> list:
        machine = transducer(lines.value)
        counts, ids_digests, decoded = [], [], []
        with collector_paused():
            for t in texts:
                ids = machine.encode(t.decode()).tolist()
                counts.append(len(ids))
                ids_digests.append(digest(",".join(map(machine.names.__getitem__, ids)).encode()))
                decoded.append(digest("".join(machine.decode_stream(ids, DECODED_AT_ONCE)).encode()))
        return [part.column("id"), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()),
                pa.array(decoded, pa.string())]

    return _mapped(docs, doc_id, text, compute, "n_tokens long, ids_sha256 string, decoded_sha256 string")
