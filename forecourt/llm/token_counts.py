"""Number of tokens of every text, by a tokenizer compiled to finite-state transducers.

Byte-level BPE works in two steps, and each becomes a machine. The first cuts
a text into pieces (``splitting``). The second reads a piece byte by byte and
adds the number of tokens written on the transitions it takes, so no token is
ever built. It rests on two facts about BPE: every beginning of a piece has
its own last token, and a sequence of tokens is the right one exactly if every
two neighbours are. A state therefore only needs the places from which a token
may still reach further: how far into which token each has come, the last
token before it, and how many tokens it is ahead of the others. What all of
them have in common is written out on the transition, the rest at the piece's end.

States are built when first needed. The texts of one batch share pieces, and
each distinct piece is read once.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.splitting import CharacterClasses, Splitter, added_tokens, character_classes, check_supported

_NEVER = 1 << 40
# A worker's machine is built anew beyond this many transitions, about 150 MB; the counts stay the same.
MAX_TRANSITIONS = 600_000
PLACES = -1


def _byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable Latin-1 for itself, others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class PieceCounter:
    """Deterministic transducer from the bytes of one piece to its number of tokens."""

    def __init__(self, model: dict) -> None:
        letters = _byte_of_letter()
        vocabulary = model["vocab"]
        self.merge: dict[tuple[int, int], int] = {}           # two tokens -> rank of their merge
        self.parts: dict[int, tuple[int, int, int]] = {}      # token -> (rank, left part, right part)
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b, whole = vocabulary[left], vocabulary[right], vocabulary[left + right]
            if max(self.parts.get(a, (-1,))[0], self.parts.get(b, (-1,))[0]) >= rank or whole in self.parts:
                raise ValueError("the merges are not in the order in which BPE training finds them")
            self.merge[a, b] = rank
            self.parts[whole] = rank, a, b
        # Every beginning of a token is a node; node 0 is the empty one.
        self.child: dict[int, int] = {}
        self.token = [-1]
        inner = {0}
        for string, token in vocabulary.items():
            if len(string) > 1 and token not in self.parts:
                raise ValueError("the vocabulary has tokens that no merge makes")
            node = 0
            for letter in string:
                inner.add(node)
                key = node << 8 | letters[letter]
                if key not in self.child:
                    self.child[key] = len(self.token)
                    self.token.append(-1)
                node = self.child[key]
            self.token[node] = token
        self.goes_on = [node in inner for node in range(len(self.token))]
        self._restart()

    def _restart(self) -> None:
        self.edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        self.states: dict[tuple, dict] = {}
        self.arcs = 0
        self.start = self._state(((0, -1, 0),))

    def _state(self, places: tuple[tuple[int, int, int], ...]) -> dict:
        """The state of these places: its transitions by byte, and the places under ``PLACES``."""
        if places not in self.states:
            self.states[places] = {PLACES: places}
        return self.states[places]

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens at one end of ``token`` while it is being merged, each with the rank at which it is merged on."""
        if (token, side) not in self.edges:
            found, until, part = [], _NEVER, token
            while part in self.parts:
                found.append((part, until))
                until, part = self.parts[part][0], self.parts[part][1 + side]
            self.edges[token, side] = [*found, (part, until)]
        return self.edges[token, side]

    def _fit(self, left: int, right: int) -> bool:
        """Whether BPE leaves these neighbours apart: no merge across their border comes before those inside them.

        Of equal merges that overlap, the left one comes first.
        """
        if (left, right) not in self.fits:
            self.fits[left, right] = not any(
                (rank := self.merge.get((a, b), _NEVER)) < a_until and rank <= b_until and rank != _NEVER
                for a, a_until in self._edge(left, 1) for b, b_until in self._edge(right, 0))
        return self.fits[left, right]

    def _arc(self, state: dict, byte: int) -> tuple[dict, int]:
        """Build the transition from ``state`` on ``byte``: (next state, tokens written)."""
        places, end = [], None
        for node, last, ahead in state[PLACES]:
            node = self.child.get(node << 8 | byte)
            if node is None:
                continue
            token = self.token[node]
            if end is None and token >= 0 and (last < 0 or self._fit(last, token)):
                end = token, ahead + 1
            if self.goes_on[node]:
                places.append((node, last, ahead))
        places.append((0, *end))
        written = min(ahead for _, _, ahead in places)
        state[byte] = self._state(tuple((node, last, ahead - written) for node, last, ahead in places)), written
        self.arcs += 1
        return state[byte]

    def count(self, piece: bytes) -> int:
        """Number of tokens of one piece."""
        if self.arcs > MAX_TRANSITIONS:
            self._restart()
        state, total = self.start, 0
        for byte in piece:
            state, written = state.get(byte) or self._arc(state, byte)
            total += written
        return total + state[PLACES][-1][2]


class TokenCounter:
    """Counts the tokens of text columns."""

    def __init__(self, tokenizer_json: str, classes: CharacterClasses) -> None:
        spec = check_supported(tokenizer_json)
        self.added = added_tokens(spec)
        self.splitter = Splitter(classes)
        self.pieces = PieceCounter(spec["model"])

    def _plain(self, texts: pa.Array) -> np.ndarray:
        totals = np.zeros(len(texts), np.int64)
        for strings, parts in self.splitter.shared_pieces(texts):
            counts = np.fromiter(map(self.pieces.count, strings.to_pylist()), np.int64, len(strings))
            for first, order, before in parts:
                sums = np.r_[0, np.cumsum(counts[order])]
                totals[first:first + len(before) - 1] = np.diff(sums[before])
        return totals

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of every text; a null text has none."""
        totals = self._plain(texts)
        if self.added:
            special = np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, self.added.pattern), False))
            for row in special:
                parts = self.added.split(texts[row].as_py())
                totals[row] = self._plain(pa.array(parts, pa.large_string())).sum() + len(parts) - 1
        return totals


_compiled: dict[str, TokenCounter] = {}


def _counter(key: str, tokenizer_json: str, classes: CharacterClasses) -> TokenCounter:
    """This worker process's counter, kept for its next tasks."""
    if key not in _compiled:
        _compiled.clear()
        _compiled[key] = TokenCounter(tokenizer_json, classes)
    return _compiled[key]


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 512) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every document.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer's file; the
    counts are those of its library, without tokens for begin and end, and
    with the tokenizer's special strings as one token each. ``docs`` needs
    ``doc_id`` and ``text``; other columns are ignored. A null or empty text
    has no bytes and no tokens. Repeated rows are counted each; an empty table
    gives no rows. A text of any length is read whole.
    """
    check_supported(tokenizer_json)
    key, classes = sha256(tokenizer_json.encode()).hexdigest(), character_classes(tokenizer_json)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = _counter(key, tokenizer_json, classes).count(batch.column("text"))
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
            yield pa.record_batch([batch.column("doc_id"), sizes, pa.array(totals)], ["doc_id", "n_bytes", "n_tokens"])

    counted = docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
