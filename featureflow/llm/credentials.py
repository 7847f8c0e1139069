"""Find secrets in text: fixed patterns, and formats learned from what the patterns label.

The values that the patterns find are labelled credentials. A prefix tree of them is generalised
by merging states whose statistics agree, which gives a probabilistic automaton of how credentials
are written. A second automaton learns ordinary long tokens the same way. Every token of the corpus
is then scored by how much likelier the first makes it, so a bare key with no telling name beside
it is found too.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from math import log, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.session import read_table

KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{16,}")

SAMPLE = 2000  # distinct tokens each automaton learns from: those with the lowest hashes
LONGEST = 128  # longer tokens are scored, but not learned from
ALPHA = 0.05  # error rate of the test that tells two states apart
UNSEEN = (1e-3, 1e-6)  # probability of a character new to a state: of ordinary tokens, of credentials
EVIDENCE = 14.0  # log likelihood ratio from which a token counts as a secret

_CLASS = str.maketrans({
    **{c: "0" for c in "0123456789"}, **{c: "a" for c in "abcdef"}, **{c: "g" for c in "ghijklmnopqrstuvwxyz"},
    **{c: "A" for c in "ABCDEF"}, **{c: "G" for c in "GHIJKLMNOPQRSTUVWXYZ"},
})


def base_spans(text: str) -> list[tuple[int, int, int, int, int]]:
    """(start, kind, end, value start, value end) of each pattern's matches, by start and kind."""
    found = []
    lower = text.lower()
    if any(w in lower for w in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end(), *m.span(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), *m.span()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), *m.span()) for m in HEX.finditer(text)]
    return sorted(found)


def candidates(text: str, base: list[tuple[int, int, int, int, int]]) -> Iterator[tuple[int, int]]:
    """Spans of long tokens that touch none of ``base``."""
    at, reach = 0, 0
    for m in CANDIDATE.finditer(text):
        while at < len(base) and base[at][0] < m.end():
            reach = max(reach, base[at][2])
            at += 1
        if reach <= m.start():
            yield m.span()


class FormatAutomaton:
    """A probabilistic automaton over character classes, inferred from example tokens."""

    def __init__(self, tokens: list[str]):
        self.seen, self.ended, self.step = [0], [0], [{}]
        for token in tokens:
            state = 0
            self.seen[0] += 1
            for c in token.translate(_CLASS):
                if c not in self.step[state]:
                    self.step[state][c] = [len(self.seen), 0]
                    self.seen.append(0)
                    self.ended.append(0)
                    self.step.append({})
                self.step[state][c][1] += 1
                state = self.step[state][c][0]
                self.seen[state] += 1
            self.ended[state] += 1
        self._generalise()

    def _alike(self, a: int, b: int) -> bool:
        bound = sqrt(0.5 * log(2 / ALPHA))
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.seen[a], self.seen[b]
            limit = bound * (1 / sqrt(n) + 1 / sqrt(m))
            if abs(self.ended[a] / n - self.ended[b] / m) > limit:
                return False
            for c in self.step[a].keys() | self.step[b].keys():
                to_a, to_b = self.step[a].get(c), self.step[b].get(c)
                if abs((to_a[1] if to_a else 0) / n - (to_b[1] if to_b else 0) / m) > limit:
                    return False
                if to_a and to_b:
                    pairs.append((to_a[0], to_b[0]))
        return True

    def _fold(self, into: int, state: int) -> None:
        pairs = [(into, state)]
        while pairs:
            a, b = pairs.pop()
            self.seen[a] += self.seen[b]
            self.ended[a] += self.ended[b]
            for c, (to, n) in self.step[b].items():
                if c in self.step[a]:
                    self.step[a][c][1] += n
                    pairs.append((self.step[a][c][0], to))
                else:
                    self.step[a][c] = [to, n]

    def _generalise(self) -> None:
        """Merge each state next to the settled ones into the first that behaves alike, or settle it."""
        settled = [0]
        while True:
            edges = [(self.seen[to], -to, s, c) for s in settled for c, (to, _) in self.step[s].items() if to not in settled]
            if not edges:
                return
            _, state, source, c = max(edges)
            match = next((s for s in settled if self._alike(s, -state)), None)
            if match is None:
                settled.append(-state)
            else:
                self.step[source][c][0] = match
                self._fold(match, -state)

    def table(self) -> dict[tuple[int, str], tuple[int, float]]:
        """(state, class) to (next state, log probability), for the states that can be reached."""
        out, todo = {}, [0]
        for s in todo:
            for c, (to, n) in self.step[s].items():
                out[s, c] = to, log(n / self.seen[s])
                if to not in todo:
                    todo.append(to)
        return out


def log_likelihood(table: dict[tuple[int, str], tuple[int, float]], classes: str, secret: bool) -> float:
    state, total, unseen = 0, 0.0, log(UNSEEN[secret])
    for c in classes:
        state, p = table.get((state, c), (state, unseen))
        total += p
    return total


def learn_formats(docs: DataFrame) -> tuple[dict, dict]:
    """Automaton tables of credentials and of ordinary tokens, from all texts of ``docs``.

    Each learns from at most ``SAMPLE`` distinct tokens, whatever the corpus holds.
    """
    def tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: tuple[set, set] = set(), set()
            for text in batch.column(0).to_pylist():
                base = base_spans(text or "")
                found[1].update(text[a:b] for *_, a, b in base)
                found[0].update(text[a:b] for a, b in candidates(text or "", base))
            rows = [(zlib.crc32(t.encode()), t, secret) for secret, all_of in enumerate(found)
                    for t in sorted((t for t in all_of if len(t) <= LONGEST), key=lambda t: (zlib.crc32(t.encode()), t))[:SAMPLE]]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["hash", "token", "secret"])

    every = docs.select("text").mapInArrow(tokens, "hash long, token string, secret long").groupBy("hash", "token").agg(F.max("secret").alias("secret"))
    ordinary, labelled = ([r.token for r in every.where(F.col("secret") == s).orderBy("hash", "token").limit(SAMPLE).collect()]
                          for s in (0, 1))
    return FormatAutomaton(labelled).table(), FormatAutomaton(ordinary).table()


RESULT = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


def find_secrets(docs: DataFrame) -> DataFrame:
    """Scan every text; one row per row of ``docs``, null texts count as empty.

    ``base_sha256`` is the digest of the patterns' spans, ``spans`` lists those and the learned ones
    (kind ``format``) as kind:start:end in code points, by start. Without any labelled credential
    nothing is learned, and the patterns stand alone.
    """
    secret, ordinary = learn_formats(docs)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                base = base_spans(text)
                spans = [s[:3] for s in base]
                listed = ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)
                for a, b in candidates(text, base) if secret else ():
                    classes = text[a:b].translate(_CLASS)
                    if log_likelihood(secret, classes, True) - log_likelihood(ordinary, classes, False) >= EVIDENCE:
                        spans.append((a, 3, b))
                rows.append((doc_id, *(sum(s[1] == k for s in base) for k in range(3)), hashlib.sha256(listed.encode()).hexdigest(),
                             ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans))))
            if rows:
                kinds = [*[pa.int64()] * 4, pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 names=[x.split()[0] for x in RESULT.split(", ")])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, RESULT)


def secrets_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return find_secrets(read_table(spark, table_dir, "documents"))
