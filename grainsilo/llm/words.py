"""Encode whole texts through a cache of their words.

Tokenizers that never let a token cross the space before a word give the same ids for a text as for
its words one by one.  Words recur, so most of a text is looked up.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

# A text is cut before each space that a visible character follows.
_CUT = re.compile(r"(?= \S)")
# So many words are kept, each of so many characters at most: about 80 MB.
LARGEST_CACHE = 400_000
LONGEST_WORD = 40


class WordEncoder(dict):
    """``encode`` turns a string into the bytes of its ids; ``text_ids`` does the same for long texts, faster.

    The words known so far are kept without the space before them.  ``marks`` are characters that, at the end
    of a word of letters, never share a token with it.
    """

    def __init__(self, encode: Callable[[str], bytes], marks: str = ""):
        super().__init__()
        self.encode, self.marks, self.encode_marks = encode, marks, lru_cache(1000)(encode)

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise ValueError("no cut precedes this part of the text")
        stem = word.rstrip(self.marks) if self.marks else word
        ids = self[stem] + self.encode_marks(word[len(stem):]) if stem != word and stem.isalpha() else self.encode(" " + word)
        if len(word) <= LONGEST_WORD:
            self[word] = ids
        return ids

    def text_ids(self, text: str) -> bytes:
        if len(self) > LARGEST_CACHE:
            self.clear()
        head, *words = text.split(" ")
        try:
            return self.encode(head) + b"".join(map(self.__getitem__, words))
        except ValueError:
            head, *words = _CUT.split(text)
            return self.encode(head) + b"".join([self[w[1:]] for w in words])
