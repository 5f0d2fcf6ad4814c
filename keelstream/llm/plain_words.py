"""A fast path for normalizing and pre-tokenizing purely alphabetic words.

Normalization and pre-tokenization, with their offset tracking, cost several times as much as the
model's merges. Most tokenizers do not split a run of letters and map each letter independently, so
that mapping is precomputed from the tokenizer once.
"""

import json
import re
import string
from collections.abc import Iterator

from tokenizers import Tokenizer

# Latin, Greek and Cyrillic letters. No two of them compose under Unicode normalization.
_LETTERS = [c for c in map(chr, range(0x530)) if c.isalpha() and c.lower() != c.upper()]
_SPACES = " \t\n"

# Regex syntax whose letters are not literals within a word: classes, flags, contractions like 'll.
_NOT_LITERAL = re.compile(r"\\p\{\w+\}|\\[dnrstwDSW]|\(\?i:|(?<![^|:])'[a-z]+")


class PlainWords:
    """Matches words a tokenizer does not split: letters with at most one leading whitespace char.

    A word that fully matches ``pattern`` is passed to the model as ``word.translate(spelling)``.
    Nothing matches if the tokenizer has letter-specific rules or limits word length.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self.spelling = {ord(c): "".join(self._pieces(c)) for c in _LETTERS}
        for c in _SPACES:
            mapped = "".join(self._pieces(f"{c}a"))
            self.spelling[ord(c)] = mapped.removesuffix(self.spelling[ord("a")])
        letters = "".join(c for c in _LETTERS if self._keeps(c, f"{c}a{c}{c}a{c}"))
        spaces = [c for c in _SPACES if self._keeps(f"{c}a", c + letters)]
        supported = self._keeps(letters) and not self._singles_out_letters(tokenizer)
        self.pattern = re.compile(
            f"(?:{'|'.join(spaces)})?[{letters}]+" if supported else "(?!)"
        )

    def _normalize(self, text: str) -> str:
        return (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )

    def _pieces(self, text: str) -> list[str]:
        text = self._normalize(text)
        pieces = (
            [(text, None)]
            if self._splitter is None
            else self._splitter.pre_tokenize_str(text)
        )
        return [piece for piece, _ in pieces if piece]

    def _keeps(self, *words: str) -> bool:
        return all(
            self._pieces(word) == [word.translate(self.spelling)] for word in words
        )

    def _singles_out_letters(self, tokenizer: Tokenizer) -> bool:
        """Check whether a pattern or added token could match only certain letter sequences."""
        steps = [
            step for step in (self._normalizer, self._splitter) if step is not None
        ]
        literals = "".join(
            _literals([json.loads(step.__getstate__()) for step in steps])
        )
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        added_tokens += [self._normalize(token) for token in added_tokens]
        has_no_punctuation = set(string.punctuation).isdisjoint
        return any(map(str.isalpha, literals)) or any(
            map(has_no_punctuation, added_tokens)
        )


def _literals(steps: list[dict]) -> Iterator[str]:
    """Recursively yield the literal characters in normalizer and pre-tokenizer patterns."""
    for step in steps:
        pattern = step.get("pattern", {})
        yield step.get("delimiter", "")
        yield pattern.get("String", "")
        yield _NOT_LITERAL.sub("", pattern.get("Regex", ""))
        yield from _literals(
            step.get("normalizers", []) + step.get("pretokenizers", [])
        )
