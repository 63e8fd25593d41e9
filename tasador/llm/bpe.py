"""Byte-level BPE encoding and decoding of whole texts.

**Encoding.**  A token sequence is the BPE encoding of its bytes exactly if
each neighbouring pair is what BPE makes of those two tokens' bytes.  That
local rule turns the merge table into a finite-state transducer.  Its state
is the set of places where a token still under way may have begun; for each
byte read it names the one token that ends there in the encoding so far.
What lies before the earliest open place can no longer change and is
emitted, so the lookahead is bounded by the longest token.  The transducer
is determinised lazily: only the states that the texts visit are built, and
the tables start afresh when they reach ``MAX_STATES``.  The work per byte
does not depend on a word's length.

**Decoding** joins the tokens' bytes and passes them through an incremental
UTF-8 state machine, so a character that two tokens (or two chunks) share
comes out whole.
"""

from __future__ import annotations

import base64
import gc
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tasador.llm.arrow_batches import slices

#: How texts are cut before merges apply; merges never cross these pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A coarser cut that is faster to find: no piece crosses it.  (Python's \s has four control characters more.)
CHUNK_PATTERN = r" ?[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])|[^\S\x1c-\x1f]+"
MAX_STATES = 200_000
MAX_NEIGHBOURS = 200_000
MAX_KEPT = 100_000
LONGEST_KEPT = 64
LOOKAHEAD = 1024  # bytes read before settled tokens are emitted; more than the longest token has
DECODED_AT_ONCE = 1 << 16


def parse_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    """Token bytes to id, from lines of base64 token and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, ...]:
    """The two tokens that BPE joins last to make ``token``; itself for one byte; nothing if BPE never makes it."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, at = min((ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == 1 << 60:
            return ()
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return tuple(parts)


class State(dict):
    """Maps each byte to (next state, last token of the encoding of all that is read so far).

    ``places`` lists where a token that is still being read may have begun,
    the earliest first: (token that ends there, trie node).
    """

    __slots__ = ("places", "build", "__weakref__")

    def __init__(self, places: tuple[tuple[int, int], ...], build) -> None:
        self.places, self.build = places, build

    def __missing__(self, byte: int) -> tuple[State, int]:
        move = self[byte] = self.build(self.places, byte)
        return move


class Transducer(dict):
    """Maps a chunk of text to its ids as little-endian 32-bit integers; keeps the chunks seen."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.packed = {i: (i.to_bytes(4, "little"), len(t)) for t, i in ranks.items()}
        self.next_byte: list[dict[int, int]] = [{}]  # trie over the tokens' bytes
        self.ends: list[int] = [-1]
        self.depth: list[int] = [0]
        self.older: dict[str, bytes] = {}
        for token, i in ranks.items():
            node = 0
            for byte in token:
                if byte not in self.next_byte[node]:
                    self.next_byte[node][byte] = len(self.ends)
                    self.next_byte.append({})
                    self.ends.append(-1)
                    self.depth.append(self.depth[node] + 1)
                node = self.next_byte[node][byte]
            self.ends[node] = i
        self.edges: tuple[dict, dict] = ({}, {})
        self.neighbours: dict[int, bool] = {}
        self.states: dict[tuple, State] = {}
        self._restart()

    def _restart(self) -> None:
        """Forget all states; the first is built anew."""
        for state in self.states.values():
            state.clear()  # states refer to each other
        self.states = {}
        self.first = self._state(((-1, 0),))

    def forget(self) -> None:
        """Free what was learned from texts; the vocabulary stays."""
        self.clear()
        self.older = {}
        self.neighbours.clear()
        self.edges = ({}, {})
        self._restart()

    def _state(self, places: tuple[tuple[int, int], ...]) -> State:
        state = self.states.get(places)
        if state is None:
            state = self.states[places] = State(places, self._build_move)
        return state

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int, int]]:
        """The tokens that stand at one edge (0: left, 1: right) of ``token`` while BPE builds it.

        Each comes with the rank that makes it and the rank that uses it up.
        """
        known = self.edges[side].get(token)
        if known is None:
            known, data, used = [], self.tokens[token], 1 << 60
            while True:
                made = self.ranks[data] if len(data) > 1 else -1
                known.append((data, made, used))
                if len(data) == 1:
                    break
                parts = last_merge(data, self.ranks)
                if not parts:
                    known = []
                    break
                data, used = parts[side], made
            self.edges[side][token] = known
        return known

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether BPE leaves the border between two tokens alone: no merge across it ever comes first."""
        pair = left * (1 << 32) + right
        known = self.neighbours.get(pair)
        if known is None:
            after = self._edge(right, 0)
            known = bool(after) and not any(
                made_a < used_b and made_b < used_a and (rank := self.ranks.get(a + b)) is not None and rank < used_a and rank <= used_b
                for a, made_a, used_a in (self._edge(left, 1) if left >= 0 else ())
                for b, made_b, used_b in after
            )
            if len(self.neighbours) >= MAX_NEIGHBOURS:
                self.neighbours.clear()
            self.neighbours[pair] = known
        return known

    def _token_ending(self, places: tuple[tuple[int, int], ...], byte: int) -> int:
        """The last token of the encoding of all that is read once ``byte`` follows."""
        for before, node in places:
            node = self.next_byte[node].get(byte)
            if node is not None and self.ends[node] >= 0 and self._may_follow(before, self.ends[node]):
                return self.ends[node]
        return -1

    def _build_move(self, places: tuple[tuple[int, int], ...], byte: int) -> tuple[State, int]:
        next_byte, ended = self.next_byte, self._token_ending(places, byte)
        begun = [(before, to) for before, node in places if (to := next_byte[node].get(byte)) is not None and next_byte[to]]
        return self._state((*begun, (ended, 0))), ended

    def __missing__(self, chunk: str) -> bytes:
        packed = self.older.get(chunk)
        if packed is None:
            word = chunk[1:] if chunk[0] == " " else chunk
            if word.isalpha() and max(word) < "\u0250":  # letters, of which the split pattern makes one piece
                packed = self._run(chunk)
            else:
                packed = b"".join([self.get(p) or self.older.get(p) or self._run(p) for p in _splitter().findall(chunk)])
        if len(chunk) <= LONGEST_KEPT:
            if len(self) >= MAX_KEPT:
                self.older = dict(self)
                self.clear()
            self[chunk] = packed
        return packed

    def _run(self, piece: str) -> bytes:
        """The ids of a piece that merges may span as a whole."""
        data = piece.encode()
        whole = self.ranks.get(data)
        if whole is not None:
            return whole.to_bytes(4, "little")
        if len(self.states) > MAX_STATES:
            self._restart()
        if len(data) <= LOOKAHEAD:
            return self._run_short(data)
        ids: list[int] = []
        ended: list[int] = []  # per byte since the last settled token, the token that ends there
        state = self.first
        head, last = data[:-1], data[-1]  # after the last byte no state is needed
        for at in range(0, len(head), LOOKAHEAD):
            if at:
                self._settle(ids, ended, [self.depth[node] for _, node in state.places])
            for byte in head[at : at + LOOKAHEAD]:
                state, token = state[byte]
                ended.append(token)
        ended.append(state[last][1] if last in state else self._token_ending(state.places, last))
        self._settle(ids, ended, [0])
        return np.array(ids, dtype="<u4").tobytes()

    def _run_short(self, data: bytes) -> bytes:
        """The ids of a piece that ends within the lookahead: all its tokens are settled at once."""
        state, ended, last = self.first, [], data[-1]
        for byte in data[:-1]:
            state, token = state[byte]
            ended.append(token)
        packed, at = self.packed, len(data)
        token = state[last][1] if last in state else self._token_ending(state.places, last)
        ids, size = packed[token]
        at -= size
        while at:
            before, size = packed[ended[at - 1]]
            ids = before + ids
            at -= size
        return ids

    def _settle(self, ids: list[int], ended: list[int], begun: list[int]) -> None:
        """Emit the tokens that no later byte can change: those before all the places, so many bytes back, that are open."""
        places = {len(ended) - back for back in begun}
        while len(places) > 1:
            last = max(places)
            places.remove(last)
            places.add(last - len(self.tokens[ended[last - 1]]))
        at = settled = places.pop()
        found = []
        while at > 0:
            found.append(ended[at - 1])
            at -= len(self.tokens[found[-1]])
        ids += reversed(found)
        del ended[:settled]

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, _chunks(text)))


_chunks = re.compile(CHUNK_PATTERN).findall


@lru_cache(maxsize=1)
def _splitter() -> regex.Pattern:
    return regex.compile(SPLIT_PATTERN)


def _utf8_machine() -> list[bytes]:
    """next state = machine[state][byte]; 0: between characters, 8: invalid."""
    #: state: (lowest byte, highest byte, next state) of the well-formed sequences
    moves = {
        0: [(0x00, 0x7F, 0), (0xC2, 0xDF, 1), (0xE0, 0xE0, 4), (0xE1, 0xEC, 2), (0xED, 0xED, 5), (0xEE, 0xEF, 2), (0xF0, 0xF0, 6), (0xF1, 0xF3, 3), (0xF4, 0xF4, 7)],
        1: [(0x80, 0xBF, 0)],
        2: [(0x80, 0xBF, 1)],
        3: [(0x80, 0xBF, 2)],
        4: [(0xA0, 0xBF, 1)],
        5: [(0x80, 0x9F, 1)],
        6: [(0x90, 0xBF, 2)],
        7: [(0x80, 0x8F, 2)],
    }
    return [bytes(next((to for low, high, to in moves[s] if low <= b <= high), 8) for b in range(256)) for s in range(8)]


class Utf8Stream:
    """Turns chunks of bytes into text; an unfinished character waits for the next chunk."""

    MACHINE = _utf8_machine()

    def __init__(self) -> None:
        self.waiting = b""

    def feed(self, chunk: bytes) -> str:
        data = self.waiting + chunk
        cut = len(data)
        for back in range(1, min(3, len(data)) + 1):
            if data[-back] >= 0xC0:  # the last character starts here
                state = 0
                for byte in data[-back:]:
                    state = self.MACHINE[state][byte]
                    if state in (0, 8):
                        break
                if 0 < state < 8:
                    cut -= back
                break
            if data[-back] < 0x80:
                break
        self.waiting = data[cut:]
        return data[:cut].decode("utf-8", errors="replace")

    def finish(self) -> str:
        rest, self.waiting = self.waiting, b""
        return rest.decode("utf-8", errors="replace")


_KEPT: dict[int, Transducer] = {}


def _worker_transducer(ranks: dict[bytes, int]) -> Transducer:
    """The vocabulary's tables, built once in each Python worker."""
    key = hash(frozenset(ranks.items()))
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = Transducer(ranks)
    return _KEPT[key]


def encode(documents: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "ids") -> DataFrame:
    """Add column ``ids``: the text's token ids as little-endian unsigned 32-bit integers in one binary value.

    No special tokens are recognised.  A NULL or empty text has no ids
    (an empty value).  All other columns stay as they are, except one named
    ``ids``, which is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    kept = documents.select([c for c in documents.columns if c != ids])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _worker_transducer(shared.value)
        usual = gc.get_threshold()
        gc.set_threshold(200_000)  # states are many and long-lived: searching them for garbage took a tenth of the time
        try:
            for batch in batches:
                for part in slices(batch):
                    packed = [transducer.encode(t) if t else b"" for t in part.column(text).to_pylist()]
                    yield part.append_column(ids, pa.array(packed, pa.binary()))
        finally:
            transducer.forget()  # a worker may serve other jobs next
            gc.set_threshold(*usual)
            gc.collect()

    return kept.mapInArrow(run, _schema_with(kept, ids, "binary"))


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Replace column ``ids`` by the text it stands for; bytes that are no UTF-8 become U+FFFD."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    kept = encoded.select(*[c for c in encoded.columns if c not in (ids, text)], ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {i: t for t, i in shared.value.items()}
        for batch in batches:
            for part in slices(batch):
                texts = []
                for packed in part.column(ids).to_pylist():
                    stream, numbers = Utf8Stream(), np.frombuffer(packed or b"", dtype="<u4")
                    chunks = [
                        stream.feed(b"".join(map(tokens.__getitem__, numbers[at : at + DECODED_AT_ONCE].tolist())))
                        for at in range(0, len(numbers), DECODED_AT_ONCE)
                    ]
                    texts.append("".join(chunks) + stream.finish())
                others = [c for c in part.schema.names if c != ids]
                yield pa.record_batch([*[part.column(c) for c in others], pa.array(texts, pa.string())], names=[*others, text])

    rest = kept.drop(ids)
    return kept.mapInArrow(run, _schema_with(rest, text, "string"))


def _schema_with(frame: DataFrame, name: str, kind: str):
    from pyspark.sql.types import StructType

    return StructType(list(frame.schema.fields)).add(name, kind)
