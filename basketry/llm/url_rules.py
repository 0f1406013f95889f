"""Allow and block rules for URLs, matched all at once by a bit-parallel wildcard automaton."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.schemas import extended
from basketry.sources.tables import read_table


class Rule(NamedTuple):
    """``site`` is a host and the beginning of a path, like ``example.org/es/``."""

    site: str
    verdict: str


RULES = (
    Rule("org/", "allow"),
    Rule("example.org/es/", "block"),
    Rule("example.org/en/1", "block"),
    Rule("com/fr/", "allow"),
    Rule("com/de/", "block"),
)

#: Verdict for a URL that no rule fits.
DEFAULT_VERDICT = "allow"


def rule_globs(site: str) -> list[str]:
    """Wildcard patterns of a rule: its host itself, and all subdomains.

    They fit texts of a host, a ``/`` that ends it, and the path.
    """
    host, slash, path = site.partition("/")
    return [f"{host}/{slash}{path}*", f"*.{host}/{slash}{path}*"]


class GlobAutomaton:
    """Matches texts against many patterns with ``*`` (any characters) and ``?`` (any one).

    In a pattern with a ``/``, wildcards before the first one match no ``/``: they stay in the host.

    Each literal or ``?`` of a pattern is one bit in a row of 64-bit words, after a start bit.
    A text advances all patterns by one shift and one AND per character; a bit that stands
    before a ``*`` stays set, in the host until a ``/`` clears it. Many texts are advanced side by side.
    """

    def __init__(self, patterns: Sequence[str]) -> None:
        symbols: list[str | None] = []
        starts, loops, finals, in_host = [], [], [], set()
        for pattern in patterns:
            starts.append(len(symbols))
            symbols.append(None)
            host_end = pattern.find("/")
            for i, c in enumerate(pattern):
                if c == "*":
                    loops.append(len(symbols) - 1)
                else:
                    symbols.append(c)
                if i < host_end and c in "*?":
                    in_host.add((c, len(symbols) - 1))
            finals.append(len(symbols) - 1)
        self.words = len(symbols) // 64 + 1
        self.finals = np.array(finals, dtype=np.int64)
        self.starts = self._mask(starts)
        self.alphabet = np.array(sorted({ord(c) for c in symbols if c and c != "?"}), dtype=np.uint32)
        any_one = [i for i, c in enumerate(symbols) if c == "?"]
        # One mask per character of the patterns, and a last one for all other characters.
        wild = lambda x, kind, bits: [i for i in bits if x != ord("/") or (kind, i) not in in_host]
        self.masks = np.stack([
            self._mask([i for i, c in enumerate(symbols) if c == chr(x)] + wild(x, "?", any_one)) for x in self.alphabet
        ] + [self._mask(any_one)])
        self.loops = np.stack([self._mask(wild(x, "*", loops)) for x in self.alphabet] + [self._mask(loops)])

    def _mask(self, bits: Sequence[int]) -> np.ndarray:
        mask = np.zeros(self.words, dtype=np.uint64)
        for bit in bits:
            mask[bit // 64] |= np.uint64(1 << bit % 64)
        return mask

    def match(self, texts: Sequence[str]) -> np.ndarray:
        """A row for each text and a column for each pattern: true where the whole text fits."""
        size = np.array([len(x) for x in texts], dtype=np.int64)
        points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        at = np.minimum(np.searchsorted(self.alphabet, points), max(len(self.alphabet) - 1, 0))
        symbols = np.where(self.alphabet[at] == points, at, len(self.alphabet)) if len(self.alphabet) else at
        order = np.argsort(-size, kind="stable")
        begin = (np.cumsum(size) - size)[order]
        running = np.searchsorted(-size[order], -np.arange(size.max(initial=0)), side="left")
        state = np.tile(self.starts, (len(texts), 1))
        for i, n in enumerate(running):  # the first n texts have a character at i
            now = state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            read = symbols[begin[:n] + i]
            state[:n] = (moved & self.masks[read]) | (now & self.loops[read])
        found = np.empty((len(texts), len(self.finals)), dtype=bool)
        found[order] = (state[:, self.finals // 64] >> (self.finals % 64).astype(np.uint64)) & np.uint64(1)
        return found


def judge_urls(pages: DataFrame, id: str = "page_id", url: str = "url", rules: Sequence[Rule] = RULES,
               default: str = DEFAULT_VERDICT) -> DataFrame:
    """Judge every URL by the longest rule that fits its host and path.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    ASCII letters lower-cased; the path goes on to ``?``, ``#`` or the end. A null URL and one
    without ``://`` have an empty host and path. A rule fits its host and all subdomains of it
    if the path begins with the rule's. Returns one row per input row: the id, ``host``,
    ``path``, ``rule`` (null if none fits) and ``verdict`` (the rule's, else ``default``).
    Of equally long rules the first given wins. There is no shuffle.
    """
    ranked = sorted(rules, key=lambda rule: -len(rule.site))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    after = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^?#]*)", 1)
    named = F.substring_index("site", "/", 1)
    host, path = F.translate(named, upper, upper.lower()), F.substring("site", F.length(named) + 1, F.length("site"))
    rows = pages.select(F.col(id), after.alias("site")).select(id, host.alias("host"), path.alias("path"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = GlobAutomaton([glob for rule in ranked for glob in rule_globs(rule.site)])
        sites = [rule.site for rule in ranked] + [None]
        verdicts = [rule.verdict for rule in ranked] + [default]
        for batch in batches:
            texts = [f"{h}/{p}" for h, p in zip(batch["host"].to_pylist(), batch["path"].to_pylist())]
            fits = automaton.match(texts).reshape(len(texts), len(ranked), 2).any(axis=2)
            best = np.where(fits.any(axis=1), fits.argmax(axis=1), len(ranked)) if ranked else np.zeros(len(texts), int)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([sites[i] for i in best], pa.string()),
                 pa.array([verdicts[i] for i in best], pa.string())], names=[*batch.schema.names, "rule", "verdict"])

    return rows.mapInArrow(run, extended(rows.schema, "rule string, verdict string"))


def verdicts_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URLs of all pages."""
    return judge_urls(read_table(spark, folder, "pages"))
