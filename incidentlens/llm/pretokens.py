"""Token pieces of whole texts, each distinct pre-token being tokenised once.

A pre-token here is a run of white space with the word after it, or the
punctuation after a word. No token of a byte-pair vocabulary that splits text
at white space and between letters and punctuation reaches over such an edge,
so a text's tokens are the pieces of its pre-tokens in order. Texts repeat
their words, so most lookups hit the table a Python worker has already built.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from incidentlens.llm.arrow_text import hash_runs

TABLE_LIMIT = 3_000_000  # distinct pre-tokens a worker remembers before it forgets the rarest; affects speed only

SPACE = np.zeros(256, bool)
SPACE[[*range(9, 14), 32]] = True
LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True
PRINTED = np.zeros(256, bool)
PRINTED[33:127] = True
MARK = PRINTED & ~LETTER
MARK[48:58] = False


def pretoken_starts(data: np.ndarray, offsets: np.ndarray, whole: tuple[bytes, ...] = ()) -> np.ndarray:
    """Byte positions at which pre-tokens start; the strings in ``whole`` are never cut.

    After a non-ASCII character other than a Latin-1 letter no edge is
    placed: it may be white space or punctuation itself, and a pre-token that
    is too long gives the same pieces.
    """
    starts = np.zeros(len(data), bool)
    if len(data) > 1:
        latin = np.zeros(len(data), bool)
        latin[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7) & (data[1:] >= 0x80)
        letter = LETTER[data] | latin
        starts[1:] = SPACE[data[1:]] & (PRINTED[data] | latin)[:-1] | MARK[data[1:]] & letter[:-1]
    text = data.tobytes() if whole else b""
    for special in whole:
        at = text.find(special)
        while at >= 0:
            starts[at + 1: at + len(special)] = False
            at = text.find(special, at + len(special))
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(starts)


class PieceTable:
    """Token ids of every pre-token seen so far, keyed by a 64-bit hash of its bytes."""

    def __init__(self, path: str, limit: int = TABLE_LIMIT):
        from tokenizers import Tokenizer

        self.limit = limit
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = tuple(x.content.encode() for x in self.tokenizer.get_added_tokens_decoder().values())
        self.spaced, self.plain = self._form(" Ab"), self._form("Ab")
        self.clear()

    def clear(self) -> None:
        self.keys, self.begin, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)
        self.uses = np.zeros(0, np.int32)  # blocks that held the pre-token, halved whenever others are forgotten

    def forget_rare(self) -> None:
        """Keep the half of the limit that most blocks held, so that common words are not tokenised again."""
        kept = np.sort(np.argsort(-self.uses, kind="stable")[: self.limit // 2])
        self.keys, self.uses, count = self.keys[kept], self.uses[kept] // 2, self.count[kept]
        begin = np.cumsum(count) - count
        self.ids = self.ids[np.repeat(self.begin[kept] - begin, count) + np.arange(count.sum())]
        self.begin, self.count = begin, count

    def _form(self, probe: str) -> tuple[str, bool] | None:
        """How the vocabulary spells an ASCII word: its prefix, and whether it is lower-cased."""
        normal = self.tokenizer.normalizer.normalize_str(probe) if self.tokenizer.normalizer else probe
        parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(normal) if self.tokenizer.pre_tokenizer else []
        if len(parts) == 1 and parts[0][0].lower().endswith("ab"):
            return parts[0][0][:-2], parts[0][0].endswith("ab")
        return None

    def _encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text. Words of ASCII letters go straight to the vocabulary's merges."""
        out: list[list[int] | None] = [None] * len(texts)
        rest = []
        tokenize = self.tokenizer.model.tokenize
        for i, text in enumerate(texts):
            spaced = text[0] == " "
            word, form = (text[1:], self.spaced) if spaced else (text, self.plain)
            if form and word.isascii() and word.isalpha():
                out[i] = [t.id for t in tokenize(form[0] + (word.lower() if form[1] else word))]
            else:
                rest.append(i)
        for i, found in zip(rest, self.tokenizer.encode_batch([texts[i] for i in rest], add_special_tokens=False), strict=True):
            out[i] = found.ids
        return out

    def look_up(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each pre-token of a block in text order: its start, and begin and count of its ids in ``ids``."""
        starts = pretoken_starts(data, offsets, self.special)
        hashes, sample, inverse = np.unique(hash_runs(data, starts), return_index=True, return_inverse=True)
        if len(self.keys) > self.limit:
            self.forget_rare()
        at = np.searchsorted(self.keys, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != hashes[inside]
        if new.any():
            ends = np.append(starts[1:], len(data))
            text = data.tobytes()
            found = self._encode([text[a:b].decode("utf-8", "replace") for a, b in zip(starts[sample[new]].tolist(), ends[sample[new]].tolist(), strict=True)])
            count = np.fromiter(map(len, found), np.int64, len(found))
            begin = len(self.ids) + np.cumsum(count) - count
            self.ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), np.int32, int(count.sum()))])
            self.keys = np.insert(self.keys, at[new], hashes[new])
            self.begin = np.insert(self.begin, at[new], begin)
            self.count = np.insert(self.count, at[new], count)
            self.uses = np.insert(self.uses, at[new], 0)
            at = np.searchsorted(self.keys, hashes)
        self.uses[at] += 1
        return starts, self.begin[at][inverse], self.count[at][inverse]


@lru_cache(maxsize=2)
def piece_table(path: str, limit: int = TABLE_LIMIT) -> PieceTable:
    """The table of a tokenizer file, kept for the life of a Python worker."""
    return PieceTable(path, limit)
