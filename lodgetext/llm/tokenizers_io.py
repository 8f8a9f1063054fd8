"""Tokenizer files: read once on Spark's driver, loaded once per Python worker."""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from dataclasses import dataclass
from functools import lru_cache

import regex

BYTE_LEVEL_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


@dataclass(frozen=True)
class TokenizerFile:
    """Content of a tokenizer file; its digest names the tokenizer's version."""

    name: str
    content: bytes

    @property
    def version(self) -> str:
        return hashlib.sha256(self.content).hexdigest()


def read_tokenizer(name: str, folder: str | None = None) -> TokenizerFile:
    """Reads a file of ``folder``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return TokenizerFile(name, f.read())


def byte_alphabet() -> dict[str, int]:
    """The printable stand-in of each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters
    from U+0100 on, in order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=4)
def token_counter(file: TokenizerFile):
    """A function from a text to its number of tokens, special strings in it included.

    Plain byte-level BPE files run on tiktoken, which gives the same tokens several times
    faster; SentencePiece models and all other files run on their own library.
    """
    if file.name.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=file.content)
        return lambda text: len(model.encode(text))
    spec = json.loads(file.content)
    split = spec["pre_tokenizer"] or {}
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    plain = (spec["model"]["type"] == "BPE" and not spec["normalizer"] and split.get("type") == "ByteLevel"
             and split.get("use_regex") and not split.get("add_prefix_space")
             and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]))
    if plain:
        import tiktoken

        alphabet = byte_alphabet()
        ranks = {bytes(alphabet[c] for c in token): rank
                 for token, rank in spec["model"]["vocab"].items() if token not in added}
        fast = tiktoken.Encoding(file.version, pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks,
                                 special_tokens=added)
        return lambda text: len(fast.encode(text, allowed_special="all"))
    from tokenizers import Tokenizer

    slow = Tokenizer.from_str(file.content.decode())
    return lambda text: len(slow.encode(text, add_special_tokens=False).ids)


class WordEncoder:
    """Token ids of texts by a ``tokenizers`` file, without added special tokens.

    If the tokenizer drops white space before it looks for words, no token depends on what
    stands beyond the next space.  Such files encode each string between spaces once and
    remember its ids, for ``remembered`` strings at about 300 bytes each, before they start
    anew; others encode text by text.
    Strings of printable Latin characters are cut into words here, which repeat more often,
    and go straight to the file's BPE model, where the steps before it only lower their case.
    """

    def __init__(self, file: TokenizerFile, remembered: int = 300_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the tasks share the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(file.content.decode())
        self.model = self.tokenizer.model
        spec = json.loads(file.content)
        steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        first = steps[0] if steps else {}
        pattern = first.get("pattern", {}).get("Regex")
        self.by_word = (first.get("type") == "Split" and first["behavior"] == "Removed" and first["invert"]
                        and regex.search(pattern, " \t\n\v\f\r") is None)
        latin = "".join(map(chr, [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x250)]))
        lowers = (self.by_word and [s["type"] for s in steps[1:]] == ["ByteLevel"]
                  and not steps[1]["use_regex"] and not steps[1]["add_prefix_space"]
                  and self.tokenizer.normalizer.normalize_str(latin) == latin.lower()
                  and all("<" in t["content"] for t in spec["added_tokens"]))
        # Without "<", with which all added tokens begin.
        self.simple = re.compile("[!-;=-~\u00a1-\u00ac\u00ae-\u024f]+" if lowers else "(?!)").fullmatch
        self.stand_in = {byte: char for char, byte in byte_alphabet().items()}
        self.parts = regex.compile(pattern).findall if lowers else None
        self.remembered = remembered
        self.known: dict[bytes | str, bytes] = {}  # strings as bytes, the words in them as text

    def _word_ids(self, word: str) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            letters = word if word.isascii() else "".join([self.stand_in[byte] for byte in word.encode()])
            ids = self.known[word] = array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()
        return ids

    def _text_ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if not self.by_word:
            return [self._text_ids(t) for t in texts]
        known, strings = self.known, [t.encode().split() for t in texts]
        if len(known) > self.remembered:
            known.clear()
        for string in set().union(*strings):
            if string not in known:
                text = string.decode()
                known[string] = (b"".join(map(self._word_ids, self.parts(text.lower())))
                                 if self.simple(text) else self._text_ids(text))
        return [b"".join([known[w] for w in ws]) for ws in strings]


@lru_cache(maxsize=2)
def word_encoder(file: TokenizerFile, remembered: int) -> WordEncoder:
    return WordEncoder(file, remembered)
