"""Token ids of whole texts by a vocabulary file of the tokenizers library."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import regex

from passbook.llm.alignment import byte_letters

#: Distinct words whose ids one Python worker keeps.
WORDS_KEPT = 800_000
#: Bytes of text whose new words are encoded together.
BYTES_AT_ONCE = 1_000_000
#: Stands for the end of a word in the bytes of tokens.
END = "\0"
#: Words of these characters are the same in every normal form of Unicode.
PLAIN = regex.compile(r"[!-~\xA1-įı-ɏ]+")  # without İ, two characters in lower case


class WordTokenizer:
    """Encodes texts word by word. For byte-level vocabularies that compose and
    lower-case texts, mark the end of words and never join tokens across white
    space: each distinct word is encoded once, so a corpus costs what its
    distinct words cost.

    Plain words are encoded in long runs by the tiktoken library, which merges
    in the same order: the vocabulary's ``</w>`` is a zero byte there. All other
    words go to the tokenizers library as they are.
    """

    def __init__(self, path: str, word_end: str = "</w>"):
        import tiktoken
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = True  # their strings in a text are ordinary text
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        pattern = next(p["pattern"]["Regex"] for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(pattern)
        letters, special = byte_letters(), {t["content"] for t in parts["added_tokens"]}
        ranks = {bytes(letters[c] for c in token.removesuffix(word_end)) + END.encode() * token.endswith(word_end): i
                 for token, i in parts["model"]["vocab"].items() if token not in special}
        self.runs = tiktoken.Encoding("words", pat_str=rf"[^{END}]+{END}", mergeable_ranks=ranks, special_tokens={})
        self.ends_piece = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self.ends_piece[[i for token, i in ranks.items() if len(token) > 1 and token.endswith(END.encode())]] = True
        self.known: dict[bytes, bytes] = {}

    def _learn(self, words: Iterable[bytes]) -> None:
        plain, others, pieces, counts = [], [], [], [0]
        for word in words:
            text = word.decode("utf-8", "replace")
            if word.isalpha():  # ASCII letters only
                plain.append(word)
                pieces.append(text.lower())
                counts.append(1)
            elif PLAIN.fullmatch(text):
                own = self.pieces.findall(text.lower())
                plain.append(word)
                pieces += own
                counts.append(len(own))
            else:
                others.append((word, text))
        if plain:
            ids = np.array(self.runs.encode_ordinary(END.join([*pieces, ""])), dtype="<u4")
            ends = np.append(0, np.flatnonzero(self.ends_piece[ids]) + 1) * 4
            cuts = ends[np.cumsum(counts)].tolist()
            whole = ids.tobytes()
            self.known.update((word, whole[a:b]) for word, a, b in zip(plain, cuts, cuts[1:]))
        found = self.library.encode_batch_fast([text for _, text in others], add_special_tokens=False)
        self.known.update((word, np.array(e.ids, dtype="<u4").tobytes()) for (word, _), e in zip(others, found))

    def encode(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        """Ids of each UTF-8 text, as little-endian unsigned 32-bit integers."""
        held, size = [], 0
        for text in texts:
            # other texts keep their case: what composes can depend on it
            held.append((text.lower() if text.isascii() else text).split())
            size += len(text)
            if size > BYTES_AT_ONCE:
                yield from self._encoded(held)
                held, size = [], 0
        yield from self._encoded(held)

    def _encoded(self, texts: list[list[bytes]]) -> Iterator[bytes]:
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        self._learn(set(chain.from_iterable(texts)).difference(self.known))
        return (b"".join(map(self.known.__getitem__, words)) for words in texts)


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python worker."""
    return WordTokenizer(path)
