"""Batch byte-pair encoding (BPE) of words by trie traversal.

Every prefix of a valid encoding is itself a valid encoding, and a token sequence is valid if and only if every
adjacent pair is (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The state of a prefix is
therefore just its last token: the unique token that ends there and is compatible with the preceding token. The
traversal computes this state once per prefix, regardless of how many words share it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

_PAIR_CACHE_SIZE = 1 << 18


class _TrieNode:
    """A node in a compressed trie (radix tree)."""

    __slots__ = ("prefix", "is_word", "children")

    def __init__(self, prefix: str, is_word: bool, children: list[_TrieNode]) -> None:
        self.prefix = prefix
        self.is_word = is_word
        self.children = children


def _build_trie(words: Iterable[str]) -> _TrieNode:
    """Build a compressed trie. Words are inserted in sorted order, so each branches off the previous word's path."""
    path = [_TrieNode("", False, [])]
    for word in sorted(set(words)):
        while not word.startswith(path[-1].prefix):
            path.pop()
        siblings = path[-1].children
        depth = len(path[-1].prefix)
        if siblings and (sibling_prefix := siblings[-1].prefix)[depth] == word[depth]:
            while sibling_prefix[depth] == word[depth]:
                depth += 1
            siblings[-1] = _TrieNode(word[:depth], False, [siblings[-1]])
            path.append(siblings[-1])
        leaf = _TrieNode(word, True, [])
        path[-1].children.append(leaf)
        path.append(leaf)
    return path[0]


class MergeTable:
    """A BPE encoder built from base ``symbols`` with their ids and ``merges`` as (left, right, result) ids in rank order."""

    def __init__(
        self, symbols: Mapping[str, int], merges: Sequence[tuple[int, int, int]]
    ) -> None:
        token_texts = {token: symbol for symbol, token in symbols.items()}
        self._ranks: dict[tuple[int, int], int] = {}
        self._made = {token: (-1, token, token) for token in token_texts}
        self._verdicts: dict[int, bool] = {}
        used_tokens = set()
        for rank, (left, right, token) in enumerate(merges):
            if token in used_tokens:
                raise ValueError(
                    "the tokenizer has a merge that makes a token which an earlier merge uses"
                )
            used_tokens.update((left, right))
            # Skip unreachable merges, where an earlier merge always crosses the boundary between the two tokens.
            if (
                left in token_texts
                and right in token_texts
                and self._stay_apart(left, right)
            ):
                self._ranks[left, right], self._made[token] = rank, (rank, left, right)
                token_texts[token] = token_texts[left] + token_texts[right]
        self._lengths = {token: len(text) for token, text in token_texts.items()}
        self._endings = {
            text[start:]: -1
            for text in token_texts.values()
            for start in range(1, len(text))
        }
        self._endings.update((text, token) for token, text in token_texts.items())

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Yield each distinct word (a string of base symbols) with its token ids."""
        last_tokens = [-1]
        stack = [(_build_trie(words), 0)]
        lengths = self._lengths
        while stack:
            node, parent_length = stack.pop()
            prefix = node.prefix
            del last_tokens[parent_length + 1 :]
            self._advance(prefix, last_tokens)
            for child in node.children:
                stack.append((child, len(prefix)))
            if node.is_word:
                tokens, end = [], len(prefix)
                while end:
                    tokens.append(last_tokens[end])
                    end -= lengths[last_tokens[end]]
                yield prefix, tokens[::-1]

    def _advance(self, prefix: str, last_tokens: list[int]) -> None:
        """Extend ``last_tokens`` in place to cover all of ``prefix``. Entry ``i`` is the last token of ``prefix[:i]``."""
        suffixes = self._endings
        pair_cache = self._verdicts
        if len(pair_cache) > _PAIR_CACHE_SIZE:
            pair_cache.clear()
        for end in range(len(last_tokens), len(prefix) + 1):
            start = end - 1
            while start:
                token = suffixes[prefix[start:end]]
                if token >= 0:
                    pair_key = last_tokens[start] << 32 | token
                    is_compatible = pair_cache.get(pair_key)
                    if is_compatible is None:
                        is_compatible = pair_cache[pair_key] = self._stay_apart(
                            last_tokens[start], token
                        )
                    if is_compatible:
                        break
                start -= 1
            else:
                token = suffixes[prefix[:end]]
            last_tokens.append(token)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether no merge crosses the token boundary. Undoes merges, latest first, to check each boundary pair."""
        rank_limit = float("inf")
        while self._ranks.get((left, right), rank_limit) >= rank_limit:
            (left_rank, _, inner_left), (right_rank, inner_right, _) = (
                self._made[left],
                self._made[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, inner_left
            elif right_rank >= 0:
                # Merges of equal rank apply left to right, so the one that crosses the boundary takes precedence here.
                rank_limit, right = right_rank + 1, inner_right
            else:
                return True
        return False
