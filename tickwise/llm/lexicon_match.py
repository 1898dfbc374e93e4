"""Finding misspelled lexicon terms: a Levenshtein automaton run over a lexicon trie."""

from __future__ import annotations

from collections.abc import Iterable

END = ""


class FuzzyLexicon:
    """Looks up words that are at most one edit (insertion, deletion, substitution or two
    swapped neighbours) away from a term.  Terms of fewer than ``least_fuzzy`` letters match only exactly."""

    def __init__(self, terms: Iterable[str], least_fuzzy: int = 5):
        self.terms = set(terms)
        self.trie: dict = {}
        # One edit leaves one half of a term as it is, so only words that share a half are looked up.
        self.heads: set[tuple[int, str]] = set()
        self.tails: set[tuple[int, str]] = set()
        for term in self.terms:
            if len(term) >= least_fuzzy:
                node = self.trie
                for letter in term:
                    node = node.setdefault(letter, {})
                node[END] = term
                half = len(term) // 2
                self.heads.add((len(term), term[:half]))
                self.tails.add((len(term), term[half:]))

    def find(self, word: str) -> tuple[str, int] | None:
        """The closest term and its distance (0 or 1), or None."""
        if word in self.terms:
            return word, 0
        for n in (len(word) - 1, len(word), len(word) + 1):
            half = n // 2
            if (n, word[:half]) in self.heads or (n, word[half - n:]) in self.tails:
                return self._walk(word)
        half = len(word) // 2  # only a swap across the middle changes both halves
        return self._walk(word) if (len(word), word[:half - 1] + word[half:half + 1]) in self.heads else None

    def _walk(self, word: str) -> tuple[str, int] | None:
        """Follow the trie as long as the automaton of ``word`` has a live state.

        State bit ``i`` of ``clean`` and ``edited`` says that ``i`` letters of the word
        are read, without an edit or with one; that of ``swapped``, that letter ``i`` comes after
        the next one."""
        letters: dict[str, int] = {}
        for i, letter in enumerate(word):
            letters[letter] = letters.get(letter, 0) | 1 << i
        accept = 1 << len(word)
        stack = [(self.trie, 1, 2, 0)]
        while stack:
            node, clean, edited, swapped = stack.pop()
            for letter, child in node.items():
                if letter == END:
                    if (clean | edited) & accept:
                        return child, 1
                    continue
                same = letters.get(letter, 0)
                next_clean = (clean & same) << 1
                # A letter too many in the term, another letter, or one missing from the term.
                next_edited = (edited & same) << 1 | clean | clean << 1 | next_clean << 1 | (swapped & same) << 2
                next_swapped = clean & same >> 1
                if next_clean or next_edited or next_swapped:
                    stack.append((child, next_clean, next_edited, next_swapped))
        return None
