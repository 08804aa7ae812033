"""URL filter: a bit-parallel automaton matches every URL against all wildcard rules at once.

Each rule becomes wildcard patterns over the canonical URL, which is the lower-case host followed by
the path. All patterns are packed into one row of 64-bit words, a bit per position. Reading one
character of every URL in a batch is then a shift and an AND of those words, however many rules there
are; a `*` keeps its bit set whatever comes. Only one that begins a pattern stands for subdomains, so a
`/` clears it: an address inside a path is no host.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: URLs times words of state that are advanced together, which bounds the memory of a task.
STATE_WORDS = 1 << 20


@dataclass(frozen=True)
class UrlRule:
    """Applies to a host with all its subdomains, where the URL's path starts with `path`."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


def canonical_host(url: Column) -> Column:
    """Lower-case host: what follows the first `://`, up to `/`, `?`, `#` or the end. Else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def canonical_path(url: Column) -> Column:
    """Path: what follows the host, up to `?`, `#` or the end. Empty without `://`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class WildcardAutomaton:
    """Finds the first of several wildcard patterns that matches a whole text.

    `*` is any run of characters, at the beginning of a pattern any run without `/`.
    """

    def __init__(self, patterns: list[str]) -> None:
        self.begins: list[int] = []
        self.ends: list[int] = []
        loops, letters, at = [], [], 0
        for pattern in patterns:
            self.begins.append(at)
            for byte in pattern.encode():
                if byte == ord("*"):
                    loops.append(at)
                else:
                    at += 1
                    letters.append((byte, at))
            self.ends.append(at)
            at += 1
        self.words = at // 64 + 1
        self.start, stay, self.accept = (self._mask(bits) for bits in (self.begins, loops, self.ends))
        self.stay = np.tile(stay, (256, 1))
        self.stay[ord("/")] &= ~self.start
        self.read = np.zeros((256, self.words), dtype=np.uint64)
        for byte, bit in letters:
            self.read[byte, bit // 64] |= np.uint64(1 << bit % 64)

    def _mask(self, bits: list[int]) -> np.ndarray:
        mask = np.zeros(self.words, dtype=np.uint64)
        for bit in bits:
            mask[bit // 64] |= np.uint64(1 << bit % 64)
        return mask

    def first_match(self, texts: list[bytes]) -> np.ndarray:
        """Per text the index of the first pattern that matches it, or -1."""
        step = max(1, STATE_WORDS // self.words)
        return np.concatenate([np.zeros(0, np.int64), *(self._run(texts[i : i + step]) for i in range(0, len(texts), step))])

    def _run(self, texts: list[bytes]) -> np.ndarray:
        lengths = np.array([len(t) for t in texts])
        order = np.argsort(-lengths, kind="stable")  # so that texts still being read stay in front
        data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        begins = (np.cumsum(lengths) - lengths)[order]
        reading = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), side="right")
        state = np.tile(self.start, (len(texts), 1))
        for k, n in enumerate(reading):
            now = state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            letters = data[begins[:n] + k]
            state[:n] = moved & self.read[letters] | now & self.stay[letters]
        found = np.full(len(texts), -1)
        state &= self.accept
        hit = np.flatnonzero(state.any(axis=1))
        word = (state[hit] != 0).argmax(axis=1)
        value = state[hit, word]
        lowest = np.log2((value & (~value + np.uint64(1))).astype(np.float64)).astype(np.int64)
        found[order[hit]] = np.searchsorted(self.ends, word * 64 + lowest)
        return found


def filter_urls(pages: DataFrame, url_column: str, rules: list[UrlRule], default: str = "allow") -> DataFrame:
    """Adds host, path, rule and verdict to every row.

    The longest fitting rule decides, the earlier one of equal length; `rule` is its text, or null
    where none fits and `default` is the verdict. A null URL or one without `://` has an empty host and
    path, which no rule fits. Existing columns named host, path, rule or verdict are replaced; rows are
    neither dropped nor merged.
    """
    if any("*" in rule.text for rule in rules):
        raise ValueError("a rule names a host and the start of a path, without wildcards")
    ranked = sorted(rules, key=lambda rule: -len(rule.text))
    automaton = WildcardAutomaton([form for rule in ranked for form in (f"{rule.text}*", f"*.{rule.text}*")])

    @F.arrow_udf("int")
    def first_rule(urls: pa.Array) -> pa.Array:
        found = automaton.first_match([u.as_py().encode() for u in urls])
        return pa.array(np.where(found < 0, -1, found // 2).astype(np.int32))

    url = F.col(f"`{url_column}`")
    host, path = canonical_host(url), canonical_path(url)
    which = first_rule(F.concat(host, path)) + 1
    texts = F.array(F.lit(None).cast("string"), *(F.lit(rule.text) for rule in ranked))
    verdicts = F.array(F.lit(default), *(F.lit(rule.verdict) for rule in ranked))
    return pages.withColumns({"host": host, "path": path, "rule": F.get(texts, which), "verdict": F.get(verdicts, which)})
