"""Byte-level BPE encoding and decoding in batched numpy merge rounds.

All distinct words of a batch lie in one flat symbol array.  A round finds the
rank of every adjacent pair by binary search over the sorted pair keys of the
merge table and merges, in each word, all places of its lowest-ranked pair.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# White space as Unicode defines it, as the inside of a character class (regex and pyarrow differ on it).
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The split pattern of byte-level BPE: contractions, words, numbers, signs and white space.
WORD = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACES}\p{{L}}\p{{N}}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
)
# Stands between pieces that are split into words together; texts that hold it are split as a whole.
GAP = "\f"
# Texts in which cutting at spaces could change how runs of white space are split.
_ODD = rf"^[{SPACES}]|[{SPACES}]$|[{SPACES}] | [{SPACES}]|\f"
NO_PAIR = np.int64(1) << 40
# Bytes of text whose symbols are held at once, unless one text is longer.
CHUNK_BYTES = 8 << 20
# Distinct words remembered from earlier batches.
KEPT_WORDS = 400_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    letters, spare = {byte: chr(byte) for byte in plain}, 256
    for byte in range(256):
        if byte not in letters:
            letters[byte] = chr(spare)
            spare += 1
    return [letters[byte] for byte in range(256)]


class ByteBpe:
    """A vocabulary file of the ``tokenizers`` library, read as text."""

    def __init__(self, vocabulary: str):
        data = json.loads(vocabulary)
        ids: dict[str, int] = data["model"]["vocab"]
        letters = byte_letters()
        self.byte_ids = np.array([ids[letter] for letter in letters], np.int64)
        merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in data["model"]["merges"]]
        keys = np.array([(ids[a] << 32) | ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self.special = {token["content"]: token["id"] for token in data.get("added_tokens", [])}
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self.odd = _ODD + "".join(f"|{regex.escape(text, special_only=True)}" for text in self.special)
        values = {letter: byte for byte, letter in enumerate(letters)}
        size = max([*ids.values(), *self.special.values()]) + 1
        self.token_bytes = [b""] * size
        for token, at in ids.items():
            self.token_bytes[at] = bytes(values[c] for c in token) if token not in self.special else token.encode()
        for token, at in self.special.items():
            self.token_bytes[at] = token.encode()
        self.known: dict[str, bytes] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols, ``NO_PAIR`` where they never merge."""
        keys = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_PAIR)

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each non-empty word as little-endian 32-bit integers."""
        out: list[bytes] = [b""] * len(words)
        number = np.arange(len(words))
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        ends = np.cumsum(sizes) - 1
        rank = np.full(len(symbols), NO_PAIR)
        rank[:-1] = self.ranks(symbols[:-1], symbols[1:])
        rank[ends] = NO_PAIR
        while len(sizes):
            starts = np.cumsum(sizes) - sizes
            lowest = np.minimum.reduceat(rank, starts)
            done = lowest == NO_PAIR
            if done.any():
                gone = np.repeat(done, sizes)
                ids = symbols[gone].astype("<u4").tobytes()
                stops = np.cumsum(sizes[done]) * 4
                for word, a, b in zip(number[done].tolist(), (stops - sizes[done] * 4).tolist(), stops.tolist()):
                    out[word] = ids[a:b]
                symbols, rank = symbols[~gone], rank[~gone]
                number, sizes, lowest = number[~done], sizes[~done], lowest[~done]
                if not len(sizes):
                    break
                starts = np.cumsum(sizes) - sizes
            chosen = rank == np.repeat(lowest, sizes)
            # of overlapping places, as in a run of one symbol, every other one merges, from the left
            place = np.arange(len(chosen))
            opens = chosen.copy()
            opens[1:] &= ~chosen[:-1]
            chosen &= (place - np.maximum.accumulate(np.where(opens, place, 0))) % 2 == 0
            at = np.flatnonzero(chosen)
            symbols[at] = self.merged[rank[at]]
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            ends = np.zeros(len(symbols), bool)
            ends[starts + sizes - 1] = True
            ends[at] |= ends[at + 1]
            sizes = sizes - np.add.reduceat(chosen, starts)
            moved = (np.cumsum(stay) - 1)[at]
            symbols, rank, ends = symbols[stay], rank[stay], ends[stay]
            touched = np.zeros(len(symbols), bool)
            touched[moved] = True
            touched[moved[moved > 0] - 1] = True
            new = np.flatnonzero(touched)
            new_ends = ends[new]
            rank[new[new_ends]] = NO_PAIR
            new = new[~new_ends]
            rank[new] = self.ranks(symbols[new], symbols[new + 1])
        return out

    def word_ids(self, words: list[str]) -> Iterator[bytes]:
        """Ids of every word, merging only those not met before."""
        distinct = dict.fromkeys(words)
        if len(self.known) > KEPT_WORDS:
            # common words are met in every batch, so they stay
            self.known = {word: self.known[word] for word in distinct if word in self.known}
        new = [word for word in distinct if word not in self.known]
        if new:
            self.known.update(zip(new, self.merge_words([word.encode() for word in new])))
        return map(self.known.__getitem__, words)

    def encode(self, text: str) -> bytes:
        """Ids of one text, split into words as a whole."""
        parts, at, out = [], 0, []
        for match in self.special_pattern.finditer(text) if self.special_pattern else ():
            parts += [(text[at : match.start()], match[0])]
            at = match.end()
        for plain, token in [*parts, (text[at:], "")]:
            out.extend(self.word_ids(WORD.findall(plain)))
            if token:
                out.append(self.special[token].to_bytes(4, "little"))
        return b"".join(out)

    def encode_texts(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text; null counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        odd = pc.or_(pc.match_substring_regex(texts, self.odd), pc.equal(texts, "")).to_numpy(zero_copy_only=False)
        out: list[np.ndarray] = [np.empty(0, np.uint32)] * len(texts)
        for row in np.flatnonzero(odd):
            out[row] = np.frombuffer(self.encode(texts[int(row)].as_py()), np.uint32)
        plain = np.flatnonzero(~odd)
        if not len(plain):
            return out
        size = pc.binary_length(texts).to_numpy(zero_copy_only=False)[plain]
        for rows in np.split(plain, np.flatnonzero(np.diff(np.cumsum(size) // CHUNK_BYTES)) + 1):
            for row, ids in zip(rows, self._encode_plain(texts.take(pa.array(rows)))):
                out[row] = ids
        return out

    def _encode_plain(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of texts that can be cut before every space: each distinct piece is encoded once."""
        cut = pc.split_pattern(texts, " ")
        offsets = cut.offsets.to_numpy().astype(np.int64)
        offsets = offsets - offsets[0]
        pieces = cut.flatten().dictionary_encode()
        codes = pieces.indices.to_numpy().astype(np.int64)
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        # a text's first piece has no space before it
        first = offsets[:-1]
        openers, opener = np.unique(codes[first], return_inverse=True)
        codes[first] = len(distinct) + opener
        joined = GAP + " " + (GAP + " ").join(distinct) + GAP + GAP.join(distinct[code] for code in openers) + GAP
        flat = np.frombuffer(b"".join(self.word_ids(WORD.findall(joined))), np.uint32)
        marks = np.flatnonzero(flat == self.byte_ids[ord(GAP)])
        starts, sizes = marks[:-1] + 1, np.diff(marks) - 1
        piece_sizes = sizes[codes]
        stops = np.cumsum(piece_sizes)
        source = np.repeat(starts[codes] - (stops - piece_sizes), piece_sizes) + np.arange(stops[-1])
        ids = flat[source]
        bounds = np.concatenate([[0], stops])[offsets]
        return [ids[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]

    def decode(self, ids: np.ndarray) -> str:
        """Text of ``ids``; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")
