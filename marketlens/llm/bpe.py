"""Exact BPE tokenization by dynamic programming over the prefixes of a word.

The BPE encoding of a word is the only sequence of tokens in which every two
neighbours stay apart when the pair is encoded alone. So each prefix of the
word has one last token, and it can be found from left to right: among the
tokens that end at the prefix's end (an automaton over the vocabulary lists
them), it is the one compatible with the last token of the prefix before it.
Following the last tokens backwards gives the encoding; adding up along them
gives the exact token count of every prefix.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

import ahocorasick
import numpy as np
import regex

#: Words (or pairs of tokens) remembered per Python worker; a full memory is emptied and refilled.
MEMORY = 600_000

#: Two white-space characters in a row, and single spaces between other characters.
WIDE_SPACE, SINGLE_SPACE = regex.compile(r"\s\s|^\s|\s$"), regex.compile(r"(?<=\S) (?=\S)")

#: The split pattern of byte-level BPE vocabularies.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class PrefixEncoder:
    """Last token of every prefix, for a vocabulary and a merge order.

    ``rank(left, right)`` is the place of a merge in the merge order, or None
    where the two pieces never merge. Tokens are numbered in the order of
    ``vocabulary``; a character outside it stands alone and has the number -1.
    """

    def __init__(self, vocabulary: Iterable[str], rank: Callable[[str, str], float | None]):
        self.rank = rank
        self.tokens = list(vocabulary)
        self.sizes = [*map(len, self.tokens), 1]
        self.automaton = ahocorasick.Automaton()
        for i, token in enumerate(self.tokens):
            self.automaton.add_word(token, i)
        self.automaton.make_automaton()
        self.apart: dict[int, bool] = {}

    def merged(self, text: str) -> list[str]:
        """BPE by its definition: merge the first pair of the lowest rank until none is left."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [(r, i) for i, pair in enumerate(zip(parts, parts[1:])) if (r := self.rank(*pair)) is not None]
            if not ranks:
                break
            _, i = min(ranks)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def compatible(self, left: int, right: int) -> bool:
        """Whether ``left`` and ``right`` stay two tokens when encoded together; remembered in ``apart``."""
        if len(self.apart) >= MEMORY:
            self.apart.clear()
        pair = [self.tokens[left], self.tokens[right]]
        fits = self.apart[left * len(self.tokens) + right] = left < 0 or self.merged("".join(pair)) == pair
        return fits

    def last_tokens(self, word: str) -> list[int]:
        """The last token of the encoding of ``word[:i + 1]`` for every i."""
        last, done, apart, sizes, n = [-1] * len(word), -1, self.apart.get, self.sizes, len(self.tokens)
        for end, token in self.automaton.iter(word):  # at each end, the longest first
            if end != done:
                start = end - sizes[token]
                if start < 0 or ((fits := apart(last[start] * n + token)) is None and self.compatible(last[start], token)) or fits:
                    last[end] = token
                    done = end
        return last

    def encode(self, word: str) -> list[int]:
        """The tokens of ``word``, by following the last tokens from its end."""
        last, tokens, end = self.last_tokens(word), [], len(word)
        while end:
            tokens.append(last[end - 1])
            end -= self.sizes[last[end - 1]]
        return tokens[::-1]


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class ByteLevelBpe:
    """Encoder and decoder of a byte-level BPE tokenizer, from the text of its JSON file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(merges)}
        self.prefixes = PrefixEncoder(vocabulary, lambda a, b: ranks.get((a, b)))
        characters = byte_characters()
        self.shown = {b: c for b, c in enumerate(characters)}
        byte_of = {c: b for b, c in enumerate(characters)}
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {text: np.uint32(i).tobytes() for text, i in added.items()}
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.bytes_of = [b""] * (max([*vocabulary.values(), *added.values()]) + 1)
        for token, i in vocabulary.items():
            self.bytes_of[i] = bytes(byte_of[c] for c in token if c in byte_of)
        for text, i in added.items():
            self.bytes_of[i] = text.encode()
        self.id_of = [np.uint32(i).astype("<u4").tobytes() for i in vocabulary.values()]
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}

    def word_ids(self, word: str, memory: dict[str, bytes] | None = None) -> bytes:
        memory = self.words if memory is None else memory
        if len(memory) >= MEMORY:
            memory.clear()
        tokens = self.prefixes.encode(word.encode().decode("latin-1").translate(self.shown))
        ids = memory[word] = b"".join([self.id_of[t] for t in tokens])
        return ids

    def chunk_ids(self, chunk: str) -> bytes:
        """Ids of a chunk that a single space divides from the text before it."""
        known = self.words
        if len(self.chunks) >= MEMORY:
            self.chunks.clear()
        words = WORDS.findall(" " + chunk)
        ids = self.chunks[chunk] = b"".join([known.get(w) or self.word_ids(w) for w in words]) if len(words) > 1 else self.word_ids(words[0], {})
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids of the whole text as little-endian unsigned 32-bit integers."""
        known, out = self.chunks, []
        for part in self.split.split(text) if self.split else [text]:
            if part in self.special:
                out.append(self.special[part])
            elif part:
                # A single space always opens a new word, so the chunks between them are encoded alone.
                first, *rest = SINGLE_SPACE.split(part) if WIDE_SPACE.search(part) else part.split(" ")
                out += [self.word_ids(w) for w in WORDS.findall(first)]
                out += [known.get(c) or self.chunk_ids(c) for c in rest]
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of the ids, special tokens included."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


class PieceCounter:
    """Exact token counts under a SentencePiece BPE model with byte fallback.

    White space is part of the pieces and no piece reaches over a following
    space, so each run of spaces with the characters after it is counted once
    and remembered.
    """

    SPACE = "▁"

    def __init__(self, model: bytes):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        ranks = {pieces.id_to_piece(i): -pieces.get_score(i) for i in range(pieces.get_piece_size())
                 if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i) or pieces.is_unused(i))}
        if any(self.SPACE in piece.lstrip(self.SPACE) for piece in ranks):
            raise ValueError("the model has pieces that reach over a space")
        self.prefixes = PrefixEncoder(ranks, lambda a, b: ranks.get(a + b))
        self.chunks = regex.compile(f"{self.SPACE}*[^{self.SPACE}]+|{self.SPACE}+")
        self.counts: dict[str, int] = {}

    def prefix_counts(self, chunk: str) -> list[int]:
        """The number of tokens of every prefix of ``chunk``, the empty one first."""
        counts = [0]
        for end, token in enumerate(self.prefixes.last_tokens(chunk), 1):
            counts.append(counts[end - self.prefixes.sizes[token]] + (1 if token >= 0 else len(chunk[end - 1].encode())))
        return counts

    def chunk_count(self, chunk: str) -> int:
        if len(self.counts) >= MEMORY:
            self.counts.clear()
        n = self.counts[chunk] = self.prefix_counts(chunk)[-1]
        return n

    def count(self, text: str, budget: int) -> tuple[int, int]:
        """Tokens of the whole text, and the characters of its longest prefix within ``budget`` tokens."""
        if not text:
            return 0, 0
        known, spaced = self.counts, self.SPACE + text.replace(" ", self.SPACE)
        if self.SPACE in text or "  " in text or text[0] == " " or text[-1] == " ":
            chunks = self.chunks.findall(spaced)
        else:
            chunks = [self.SPACE + word for word in text.split(" ")]
        counts = [known.get(c) or self.chunk_count(c) for c in chunks]
        total = sum(counts)
        if total <= budget:
            return total, len(text)
        ends = np.cumsum(counts)
        k = int(np.searchsorted(ends, budget, side="right"))
        left = budget - int(ends[k] - counts[k])
        inside = max(i for i, n in enumerate(self.prefix_counts(chunks[k])) if n <= left)
        return total, max(0, sum(map(len, chunks[:k])) + inside - 1)
