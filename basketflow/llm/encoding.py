"""Token ids of many texts, each different piece of text encoded once.

Byte-pair tokenizers first cut a text into pieces that never share a token.
Arrow finds the different pieces of a slice of texts, so that only these pass
through Python. Their ids are kept from slice to slice, and by ``piece_ids``
also from task to task of a Python worker.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

SLICE_BYTES = 16 << 20
# Pieces and their ids that a worker keeps at most; the oldest half goes first.
KEPT_PIECES = 900_000
# How byte-level tokenizers without a pattern of their own cut texts.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Such vocabularies write unprintable bytes as the characters from 256 on.
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
_SHOWN = {byte: chr(256 + place) for place, byte in enumerate(_UNPRINTABLE)}
# Characters that all Unicode versions class and lower-case alike.
_PLAIN = re.compile("[\n -~À-ÖØ-öø-įı-ſ]*")
# At the end of a word these are pieces of their own.
_MARKS = ".,;:!?*#$%&)\"-"
# A space that doesn't start a word: at the end, or before white space.
_WIDE_SPACE = r" (\s|\p{Z}|\x85|$)"


def _shown(part: str) -> str:
    """A piece as byte-level vocabularies write it."""
    if part.isascii() and part.isprintable():
        return part.replace(" ", _SHOWN[32])
    return part.encode().decode("latin-1").translate(_SHOWN)


class PieceIds(dict):
    """Ids of each piece, as bytes of ``dtype``; strings of special tokens in a text are ordinary text.

    Takes byte-level tokenizers and those that drop white space, lower-case
    texts and cut them by a pattern.
    """

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.code = "H" if self.tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else "I"
        self.dtype = np.dtype(self.code)
        rules = json.loads(tokenizer_json)
        cuts = rules["pre_tokenizer"]
        self.drops_space = cuts["type"] == "Sequence"
        self.pattern = regex.compile(cuts["pretokenizers"][0]["pattern"]["Regex"] if self.drops_space else BYTE_LEVEL)
        self.lowers = self.drops_space and any(x["type"] == "Lowercase" for x in rules["normalizer"]["normalizers"])

    def __missing__(self, piece: str) -> bytes:
        plain = _PLAIN.fullmatch(piece)
        stem = piece.rstrip(_MARKS) if plain else piece
        if stem[-1:].isalnum() and len(stem) < len(piece):
            ids = self[stem] + self[piece[len(stem):]]
        elif plain:
            text = piece.lower() if self.lowers else piece
            parts = [text] if text.removeprefix(" ").isalpha() else self.pattern.findall(text)
            ids = array(self.code, [token.id for part in parts for token in self.model.tokenize(_shown(part))]).tobytes()
        else:
            ids = array(self.code, self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        self[piece] = ids
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and where each text begins and the last ends; null has none."""
        if len(self) > KEPT_PIECES:
            for piece in list(islice(self, KEPT_PIECES // 2)):
                del self[piece]
        texts = texts.cast(pa.large_string()).fill_null("")
        if self.drops_space:
            pieces = pc.ascii_split_whitespace(texts)
        else:
            # Texts where a space may belong to a wider one stay whole.
            whole = pc.match_substring_regex(texts, _WIDE_SPACE)
            pieces = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        coded = pieces.flatten().dictionary_encode()
        codes, bounds = coded.indices.to_numpy(), np.append(0, np.cumsum(pieces.value_lengths().to_numpy()))
        known = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self.drops_space:
            ids = [self[piece] for piece in known]
        else:
            ids = [self[" " + piece] for piece in known]
            first = bounds[:-1]
            begins = pc.if_else(whole, texts, pieces.flatten().take(pa.array(first))).to_pylist()
            codes = codes.copy()
            codes[first] = len(ids) + np.arange(len(first))
            ids += [self[piece] for piece in begins]
        table = np.frombuffer(b"".join(ids), self.dtype)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // self.dtype.itemsize
        starts = (np.cumsum(lengths) - lengths)[codes]
        lengths = lengths[codes]
        ends = np.append(0, np.cumsum(lengths))
        return table[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], lengths)], ends[bounds]


@lru_cache(maxsize=2)
def piece_ids(tokenizer_json: str) -> PieceIds:
    """The tokenizer's pieces that this process knows already."""
    return PieceIds(tokenizer_json)
