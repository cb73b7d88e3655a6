"""A byte-level BPE tokenizer compiled to automata that count tokens.

Two deterministic machines do the work. The splitter reads characters and marks
where a pre-token begins. Its few states let every chunk of a text be reduced to
a map from start state to end state; a parallel prefix scan composes the maps, so
all chunks are then read side by side. The counter reads the bytes of a pre-token.
Each of its transitions carries the number of tokens that the byte adds, which is
negative where the byte lets earlier tokens merge.

The counter rests on two facts about BPE: dropping the last token of an encoding
leaves the encoding of the shorter text, and a sequence of tokens is an encoding if
each pair of neighbours stays apart. So its state need only hold the last token at
those earlier positions from which a token may still reach the next byte.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import regex

# What a character is to the splitter. Marks of contraction and white space look ahead.
LETTER, NUMBER, OTHER, QUOTE_1, QUOTE_2, SPACE_LAST, WHITE_LAST, WHITE, END = range(9)
# What the splitter has read: a run of one kind, a space that opens a pre-token,
# a contraction with one or two letters to come, or a complete pre-token.
_LETTERS, _NUMBERS, _OTHERS, _WHITES, _OPEN, _ONE_MORE, _TWO_MORE, _DONE = range(8)
_STATES = 8
_BEGINS = 8  # added to the next state where a pre-token begins

_SPLIT_CHARS = 1 << 20   # characters that the splitter takes at once
_CHUNK_CHARS = 256
_MOST_STATES = 1 << 18   # transitions are built anew beyond this many states
_MOST_WORDS = 1 << 18    # counts of pre-tokens kept for reuse
_REUSED_CHARS = 64       # in pre-tokens up to this length


def _splitter() -> np.ndarray:
    """Next state, and whether a pre-token begins, by character and state."""
    table = np.empty((9, _STATES), np.uint8)
    for kind, run in ((LETTER, _LETTERS), (NUMBER, _NUMBERS), (OTHER, _OTHERS), (QUOTE_1, _ONE_MORE),
                      (QUOTE_2, _TWO_MORE), (SPACE_LAST, _OPEN), (WHITE_LAST, _DONE), (WHITE, _WHITES), (END, _DONE)):
        table[kind] = run + _BEGINS
    for kind, run in ((LETTER, _LETTERS), (NUMBER, _NUMBERS), (OTHER, _OTHERS)):
        table[kind, [run, _OPEN]] = run
    table[[QUOTE_1, QUOTE_2], _OTHERS] = table[[QUOTE_1, QUOTE_2], _OPEN] = _OTHERS
    table[WHITE, _WHITES] = _WHITES
    table[LETTER, _ONE_MORE], table[LETTER, _TWO_MORE] = _DONE, _ONE_MORE
    return table


_SPLITTER = _splitter()


def _character_kinds() -> np.ndarray:
    kinds = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\p{White_Space}+", WHITE)):
        for run in regex.finditer(pattern, every):
            kinds[ord(run[0][0]):ord(run[0][-1]) + 1] = kind
    return kinds


def _symbols(codes: np.ndarray, ends: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Kinds of all characters, with what the split pattern sees ahead of them."""
    found = kinds[codes]
    found[ends] = END
    ahead = np.append(found[1:], END)
    last = (found == WHITE) & (ahead != WHITE) & (ahead != END)
    found[last] = np.where(codes[last] == ord(" "), SPACE_LAST, WHITE_LAST)
    quotes = np.flatnonzero(codes == ord("'"))
    if len(quotes):
        one, two = (np.append(codes, [0, 0])[quotes + k] for k in (1, 2))
        found[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = QUOTE_1
        pairs = [(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")]
        found[quotes[np.any(pairs, axis=0)]] = QUOTE_2
    return found


def scan_states(symbols: np.ndarray, chunk: int = _CHUNK_CHARS) -> np.ndarray:
    """Splitter output for every character, chunks being read side by side."""
    chunks = -(-len(symbols) // chunk)
    columns = np.full(chunks * chunk, END, np.uint8)
    columns[:len(symbols)] = symbols
    columns = np.ascontiguousarray(columns.reshape(chunks, chunk).T)
    step = (_SPLITTER % _BEGINS).ravel()
    maps = np.tile(np.arange(_STATES, dtype=np.uint8), (chunks, 1))
    for row in columns:
        maps = step[(row.astype(np.intp) * _STATES)[:, None] + maps]
    reach = 1
    while reach < chunks:  # after each pass a map covers twice as many chunks
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach].astype(np.intp), 1)
        reach *= 2
    state = np.concatenate([[_DONE], maps[:-1, _DONE]]).astype(np.intp)
    out, table = np.empty((chunk, chunks), np.uint8), _SPLITTER.ravel()
    for at, row in enumerate(columns):
        out[at] = table[row.astype(np.intp) * _STATES + state]
        state = out[at] % _BEGINS
    return out.T.ravel()[:len(symbols)]


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _WordCounts(dict):
    """Token counts of pre-tokens, worked out when first asked for."""

    def __init__(self, count) -> None:
        self.count = count

    def __missing__(self, word: str) -> int:
        count = self.count(word)
        if len(self) >= _MOST_WORDS:
            self.clear()
        if len(word) <= _REUSED_CHARS:
            self[word] = count
        return count


class TokenCounter:
    """Counts the tokens of texts under a byte-level BPE vocabulary file."""

    def __init__(self, definition: bytes) -> None:
        spec = json.loads(definition)
        model, split = spec["model"], spec["pre_tokenizer"]
        plain = not (spec["normalizer"] or spec["truncation"] or model.get("dropout") or model.get("ignore_merges"))
        if (model["type"], split["type"], split["add_prefix_space"], plain) != ("BPE", "ByteLevel", False, True):
            raise ValueError("only plain byte-level BPE vocabularies can be compiled")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that depend on their surroundings can't be compiled")
        marks = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.marks = regex.compile("|".join(map(regex.escape, marks))) if marks else None
        self.kinds = _character_kinds()

        letters = _byte_letters()
        number = {bytes([b]): b for b in range(256)}
        # By token: when its merge takes place, and the tokens it is made of.
        self.born, self.left, self.right = [-1] * 256, [-1] * 256, [-1] * 256
        self.merged: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = (bytes(map(letters.__getitem__, part)) for part in (pair.split(" ") if isinstance(pair, str) else pair))
            self.merged[number[a], number[b]] = rank
            if a + b not in number:
                number[a + b] = len(self.born)
                self.born.append(rank)
                self.left.append(number[a])
                self.right.append(number[b])
        # The trie of all tokens: child by node and byte, and the token that ends there.
        self.child: dict[int, int] = {}
        self.token_at, self.inner = [-1], {0}
        for value, token in number.items():
            if token >= 256 and not self._apart(self.left[token], self.right[token], whole=True):
                continue  # its own bytes never merge into it
            node = 0
            for byte in value:
                self.inner.add(node)
                node = self.child.setdefault(node << 8 | byte, len(self.token_at))
                if node == len(self.token_at):
                    self.token_at.append(-1)
            self.token_at[node] = token
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple] = []
        self.step: dict[int, tuple[int, int]] = {}
        self._start = self._number(((0, -1, 0),))
        self.words = _WordCounts(self.count_word)

    def _apart(self, a: int, b: int, whole: bool = False) -> bool:
        """Whether no merge joins the end of token ``a`` with the start of ``b``.

        Goes back in time: while both edge pieces exist, their merge must not come
        before either is used up by its own token. Of equal merges the left one is
        first. ``whole`` leaves out the merge of the two tokens themselves.
        """
        a_until = b_until = len(self.merged)
        while True:
            rank = self.merged.get((a, b))
            if rank is not None and not whole and rank < a_until and rank <= b_until:
                return False
            whole = False
            if self.born[a] > self.born[b]:
                a_until, a = self.born[a], self.right[a]
            elif self.born[b] >= 0:
                b_until, b = self.born[b], self.left[b]
            else:
                return True

    def _number(self, state: tuple) -> int:
        """Number of a state.

        A state lists (trie node, last token before it, tokens before it less all so far).
        """
        number = self.numbers.setdefault(state, len(self.states))
        if number == len(self.states):
            self.states.append(state)
        return number

    def _transition(self, key: int) -> tuple[int, int]:
        """Next state and added tokens for a state and byte not met before."""
        reached, won = [], None
        for node, last, ahead in self.states[key >> 8]:
            node = self.child.get(node << 8 | key & 255)
            if node is None:
                continue
            token = self.token_at[node]
            if won is None and token >= 0 and (last < 0 or self._apart(last, token)):
                won = token, ahead + 1
            if node in self.inner:
                reached.append((node, last, ahead))
        token, added = won
        state = (*((node, last, ahead - added) for node, last, ahead in reached), (0, token, 0))
        if len(self.states) < _MOST_STATES:
            self.step[key] = self._number(state), added
            return self.step[key]
        self.numbers.clear()
        self.states.clear()
        self.step.clear()
        self._start = self._number(((0, -1, 0),))
        return self._number(state), added

    def count_word(self, word: str) -> int:
        """Tokens of one pre-token."""
        state, total, known = self._start, 0, self.step
        for byte in word.encode():
            key = state << 8 | byte
            state, added = known.get(key) or self._transition(key)
            total += added
        return total

    def _count_sections(self, texts: list[str]) -> np.ndarray:
        """Tokens of texts without added tokens, read as one row of characters."""
        joined = "\0".join([*texts, ""])
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1  # one mark ends each text
        symbols = _symbols(np.frombuffer(joined.encode("utf-32-le"), np.uint32), ends, self.kinds)
        begins = np.flatnonzero(scan_states(symbols) >= _BEGINS)
        words = [joined[a:b] for a, b in pairwise([*begins.tolist(), len(joined)])]
        counts = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        counts[symbols[begins] == END] = 0
        total = np.concatenate([[0], np.cumsum(counts)])
        return np.diff(total[np.searchsorted(begins, [0, *(ends + 1)])])

    def _groups(self, texts: list[str]) -> Iterator[list[str]]:
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= _SPLIT_CHARS:
                yield group
                group, size = [], 0
        if group:
            yield group

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of every text; an added token inside a text counts as one."""
        sections = [self.marks.split(t) if self.marks else [t] for t in texts]
        flat = [part for parts in sections for part in parts]
        counts = [self._count_sections(group) for group in self._groups(flat)]
        total = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *counts]))])
        parts = np.array([len(parts) for parts in sections], np.int64)
        until = np.cumsum(parts)
        return total[until] - total[until - parts] + parts - 1
