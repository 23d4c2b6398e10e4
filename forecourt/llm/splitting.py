"""Cuts texts into the pieces within which a byte-level BPE tokenizer merges, without a Python loop over characters.

The rule is a small finite-state machine: a piece is a run of letters, of
numbers or of other marks, with one space before it, or an English ending
such as 's, or white space. One character of look-ahead is folded into the
symbols that the machine reads. A text is cut into short chunks; for each
chunk, a map from every possible entry state to its exit state is built, all
chunks at once; a parallel prefix scan composes these maps, which gives every
chunk's true entry state; a last pass then marks where pieces start.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from forecourt.llm.text import Block, blocks

CHUNK = 64
# Texts of about this size together have their pieces compared, so that an equal one is read once.
SHARED_BYTES = 16 << 20
_LAST = 0x110000

# States: after a finished piece, inside a run, after a space that leads a piece, in white space, inside an ending.
FRESH, LETTERS, NUMBERS, OTHERS, LEAD, BLANKS, ENDING_1, ENDING_2 = range(8)
# Symbols. A white-space character followed by another kind ends its run; only a plain space then leads the next piece.
LETTER, NUMBER, OTHER, QUOTE_1, QUOTE_2, SPACE_BEFORE, BLANK_BEFORE, BLANK = range(8)
_FIRST = 8      # added to the symbol of a text's first character, which is read as from FRESH
_NOTHING = 16   # padding, which keeps the state

_SHORT_ENDINGS = "stmd"
_LONG_ENDINGS = ("re", "ve", "ll")


def _machine() -> tuple[bytes, bytes]:
    """(next state, whether a piece starts) at every 8 * symbol + state."""
    after = np.zeros((17, 8), np.uint8)
    starts = np.ones((17, 8), bool)
    for symbol, run in ((LETTER, LETTERS), (NUMBER, NUMBERS), (OTHER, OTHERS), (QUOTE_1, OTHERS), (QUOTE_2, OTHERS)):
        after[symbol] = run
        starts[symbol, [run, LEAD]] = False
    for symbol, ending in ((QUOTE_1, ENDING_1), (QUOTE_2, ENDING_2)):
        after[symbol, [FRESH, LETTERS, NUMBERS, BLANKS]] = ending
    after[SPACE_BEFORE], after[BLANK_BEFORE], after[BLANK] = LEAD, FRESH, BLANKS
    starts[BLANK, BLANKS] = False
    after[:8, ENDING_1], after[:8, ENDING_2] = FRESH, ENDING_1
    starts[:8, [ENDING_1, ENDING_2]] = False
    after[_FIRST:_NOTHING], starts[_FIRST:_NOTHING] = after[:8, :1], starts[:8, :1]
    after[_NOTHING], starts[_NOTHING] = np.arange(8), False
    return tuple(table.astype(np.uint8).tobytes().ljust(256, b"\0") for table in (after, starts))


_AFTER, _STARTS = _machine()


@dataclass
class CharacterClasses:
    """LETTER, NUMBER, OTHER or BLANK for every code point, as runs: ``kinds[i]`` holds from ``starts[i]`` on."""

    starts: np.ndarray
    kinds: np.ndarray

    def of(self, code_points: np.ndarray) -> np.ndarray:
        return self.kinds[np.searchsorted(self.starts, code_points, "right") - 1]


def character_classes(tokenizer_json: str) -> CharacterClasses:
    """How the tokenizer itself classes characters.

    Its Unicode tables may be older than Python's, so characters that are
    letters or numbers by Python's tables are tried out: one that is, stays in
    one piece with another of its kind.
    """
    import regex
    from tokenizers import Tokenizer

    splitter = Tokenizer.from_str(tokenizer_json).pre_tokenizer
    points = np.r_[0:0xD800, 0xE000:_LAST]
    everything = "".join(map(chr, points))
    kinds = np.full(_LAST, OTHER, np.uint8)
    for kind, pattern, known in ((LETTER, r"\p{L}", "a"), (NUMBER, r"\p{N}", "1")):
        found = regex.findall(pattern, everything)
        pieces = splitter.pre_tokenize_str("".join(known + c for c in found))
        cut = np.zeros(2 * len(found) + 1, bool)
        cut[[start for _, (start, _) in pieces]] = True
        kinds[np.array([ord(c) for c in found])[~cut[1::2]]] = kind
    kinds[[ord(c) for c in regex.findall(r"\s", everything)]] = BLANK
    starts = np.flatnonzero(np.r_[True, kinds[1:] != kinds[:-1]])
    return CharacterClasses(starts, kinds[starts])


def check_supported(tokenizer_json: str) -> dict:
    """The tokenizer's parsed file; raises ValueError unless it is plain byte-level BPE."""
    spec = json.loads(tokenizer_json)
    before, model = spec.get("pre_tokenizer") or {}, spec["model"]
    added = spec.get("added_tokens", [])
    if (model["type"] != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space")
            or not before.get("use_regex", True) or spec.get("normalizer") or model.get("dropout")
            or model.get("ignore_merges") or model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
            or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)):
        raise ValueError("only byte-level BPE tokenizers without normalisation, prefixes or suffixes are supported")
    return spec


def added_tokens(spec: dict) -> re.Pattern | None:
    """Pattern of the strings that the tokenizer takes for one token each wherever they stand."""
    strings = sorted((t["content"] for t in spec.get("added_tokens", [])), key=len, reverse=True)
    return re.compile("|".join(map(re.escape, strings))) if strings else None


def _looked_up(table: bytes, positions: np.ndarray) -> np.ndarray:
    """``table[positions]`` for bytes, which ``bytes.translate`` does fastest."""
    return np.frombuffer(positions.tobytes().translate(table), np.uint8)


def _code_points(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Code points of the characters of two bytes or more that start at ``at`` in UTF-8 ``data``."""
    lead = data[at].astype(np.int64)
    size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
    value = lead & (0x7F >> size)
    for k in range(1, 4):
        longer = np.flatnonzero(size > k)
        value[longer] = value[longer] << 6 | (data[at[longer] + k] & 0x3F)
    return value


def _symbols(lead: np.ndarray, kinds: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Symbols of a block's characters, from their first bytes and kinds; ``first`` marks where a text begins."""
    last = np.empty(len(lead), bool)
    last[:-1], last[-1:] = first[1:], True
    blank = kinds == BLANK
    before = blank & ~last
    before[:-1] &= ~blank[1:]
    symbols = np.where(before, np.where(lead == 32, np.uint8(SPACE_BEFORE), np.uint8(BLANK_BEFORE)), kinds)
    quotes = np.flatnonzero((lead == 39) & ~last)
    if len(quotes):
        near = lead[quotes + 1].astype(np.int64)
        symbols[quotes[np.isin(near, [ord(c) for c in _SHORT_ENDINGS])]] = QUOTE_1
        whole = ~last[quotes + 1]
        pairs, near = quotes[whole], near[whole]
        symbols[pairs[np.isin(near << 8 | lead[pairs + 2], [ord(a) << 8 | ord(b) for a, b in _LONG_ENDINGS])]] = QUOTE_2
    return symbols + _FIRST * first.view(np.uint8)


def _piece_starts(symbols: np.ndarray) -> np.ndarray:
    """Whether a piece starts at each character: chunk maps, a prefix scan over them, and a marking pass."""
    n = len(symbols)
    chunks = -(-n // CHUNK)
    steps = np.full(chunks * CHUNK, _NOTHING * 8, np.uint8)
    steps[:n] = symbols * np.uint8(8)
    steps = np.ascontiguousarray(steps.reshape(chunks, CHUNK).T)
    maps = np.repeat(np.arange(8, dtype=np.uint8)[:, None], chunks, axis=1)
    for step in steps:
        maps = _looked_up(_AFTER, step + maps).reshape(8, chunks)
    maps, shift = maps.copy(), 1
    while shift < chunks:
        maps[:, shift:] = np.take_along_axis(maps[:, shift:], maps[:, :-shift].astype(np.intp), axis=0)
        shift *= 2
    state = np.r_[np.uint8(FRESH), maps[FRESH, :-1]]
    marks = np.empty((CHUNK, chunks), np.uint8)
    for k, step in enumerate(steps):
        at = step + state
        marks[k], state = _looked_up(_STARTS, at), _looked_up(_AFTER, at)
    return marks.T.ravel()[:n].view(bool)


class Splitter:
    """Cuts blocks of texts into pieces."""

    def __init__(self, classes: CharacterClasses) -> None:
        self.classes = classes
        self.ascii = classes.of(np.arange(128)).tobytes() + bytes(128)

    def pieces(self, block: Block) -> tuple[pa.Array, np.ndarray]:
        """(pieces in order as a binary array, number of pieces before each text and in all)."""
        data, filled = block.data, block.bounds[:-1][block.bounds[1:] > block.bounds[:-1]]
        at = np.flatnonzero((data & 0xC0) != 0x80)
        lead = data[at] if len(at) < len(data) else data
        kinds = _looked_up(self.ascii, lead)
        wide = np.flatnonzero(lead >= 0x80)
        if len(wide):
            kinds = kinds.copy()
            kinds[wide] = self.classes.of(_code_points(data, at[wide]))
        first = np.zeros(len(at), bool)
        first[np.searchsorted(at, filled)] = True
        starts = at[_piece_starts(_symbols(lead, kinds, first))]
        offsets = np.r_[starts, len(block.data)].astype(np.int64)
        cut = pa.Array.from_buffers(pa.large_binary(), len(starts),
                                    [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(block.data))])
        return cut, np.searchsorted(starts, block.bounds)

    def shared_pieces(self, texts: pa.Array) -> Iterator[tuple[pa.Array, list[tuple[int, np.ndarray, np.ndarray]]]]:
        """Each group of texts as (distinct pieces, parts).

        A part is (first row, pieces in order as positions among the distinct
        ones, number of pieces before each of its texts and in all). Texts
        without characters are left out where a whole block has none.
        """
        held, size = [], 0

        def group() -> tuple[pa.Array, list[tuple[int, np.ndarray, np.ndarray]]]:
            encoded = pa.chunked_array([cut for _, cut, _ in held]).dictionary_encode()
            return encoded.chunk(encoded.num_chunks - 1).dictionary, [
                (first, part.indices.to_numpy(), before) for (first, _, before), part in zip(held, encoded.chunks)]

        for block in blocks(texts):
            cut, before = self.pieces(block)
            if len(cut):
                held.append((block.first_row, cut, before))
                size += len(block.data)
            if size >= SHARED_BYTES:
                yield group()
                held, size = [], 0
        if held:
            yield group()
