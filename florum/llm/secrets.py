"""Find secrets in texts with one automaton for all rules.

The rules' regular expressions are compiled together: Thompson fragments, subset construction,
then minimisation into one transition table.  A text is read once, byte by byte, whatever the
number of rules, and the automaton reports where which rule matches.  The rule's own pattern
only settles the bounds, in the short stretch around a report that a match can't leave.

Spans are in code points with the end exclusive, leftmost first and without overlap within a
kind.  Defined cases: a null or empty text holds no secret; each row is scanned by itself, so
repeated rows give repeated results; other columns are passed through.
"""

from __future__ import annotations

import re
import re._constants as op
import re._parser as regex_parser
import string
from collections.abc import Iterator
from dataclasses import dataclass
from operator import length_hint

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from florum.sources.tables import read_table


def any_case(word: str) -> str:
    """A pattern for an ASCII word in upper, lower or mixed case."""
    return "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in word)


KEYWORDS = "|".join(map(any_case, ("password", "passwd", "secret", "token", "api_?key")))


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds candidates; those count whose ``group`` has ``least`` characters or more.

    ``strict`` matches wherever a candidate that counts lies; it feeds the automaton.
    ``within`` are the characters, all ASCII, that a candidate can hold.  What ``tail`` matches
    right after a candidate belongs to the secret.
    """

    kind: str
    pattern: str
    strict: str
    within: str
    group: int = 0
    least: int = 0
    tail: str = ""


ASSIGNED = rf"(?:{KEYWORDS})[\"']?\x20*[:=]\x20*[\"']?"
# A key reaches to its END line or, where that is missing, over its header and base64 lines.
# Line breaks may be written as \\n, as in JSON.
BREAK = r"[ \t]*(?:\r?\n|(?:\\r)?\\n)[ \t]*"
KEY_BODY = (r"[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
            rf"|(?:{BREAK}[A-Za-z-]+: [^\r\n\\]*)*(?:{BREAK})?(?:{BREAK}[A-Za-z0-9+/]{{16,}}={{0,2}})+"
            rf"(?:{BREAK}[A-Za-z0-9+/]+={{0,2}}(?![^\s\\\"']))?")
UPPER, LOWER, DIGITS = string.ascii_uppercase, string.ascii_lowercase, string.digits
RULES = (
    Rule("assign", rf"{ASSIGNED}([A-Za-z0-9+/_.=-]+)", rf"{ASSIGNED}[A-Za-z0-9+/_.=-]{{6}}",
         UPPER + LOWER + DIGITS + "+/_.=-\"' :", 1, 6),
    Rule("access", r"AKIA[A-Z0-9]+", r"AKIA[A-Z0-9]{16}", UPPER + DIGITS, 0, 20),
    Rule("hex", r"[0-9a-f]+", r"[0-9a-f]{24}", DIGITS + "abcdef", 0, 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", UPPER + " -",
         tail=KEY_BODY),
)
BASE_KINDS = ("assign", "access", "hex")


class Fragments:
    """A non-deterministic automaton: per state its byte edges and its free edges."""

    def __init__(self):
        self.edges: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.edges.append([])
        self.free.append([])
        return len(self.edges) - 1

    def add(self, items, start: int) -> int:
        """Append the parsed pattern ``items`` after ``start``; returns the last state."""
        for code, value in items:
            if code is op.LITERAL:
                start = self._step(start, frozenset({value}))
            elif code is op.IN:
                start = self._step(start, frozenset(b for kind, v in value for b in (
                    range(v[0], v[1] + 1) if kind is op.RANGE else (v,))))
            elif code is op.SUBPATTERN:
                start = self.add(value[3], start)
            elif code is op.BRANCH:
                end = self.state()
                for branch in value[1]:
                    self.free[self.add(branch, start)].append(end)
                start = end
            elif code is op.MAX_REPEAT:
                start = self._repeat(*value, start)
            else:
                raise ValueError(f"rules can't use {code}")
        return start

    def _step(self, start: int, on: frozenset[int]) -> int:
        end = self.state()
        self.edges[start].append((on, end))
        return end

    def _repeat(self, least: int, most: int, items, start: int) -> int:
        for _ in range(least):
            start = self.add(items, start)
        if most is op.MAXREPEAT:
            loop = self.state()
            self.free[start].append(loop)
            self.free[self.add(items, loop)].append(loop)
            return loop
        end = self.state()
        for _ in range(most - least):
            self.free[start].append(end)
            start = self.add(items, start)
        self.free[start].append(end)
        return end

    def closure(self, states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)


@dataclass(frozen=True)
class Automaton:
    """``symbols`` maps bytes to symbols; ``table[state][symbol]`` is the next state.

    ``reports[state]`` is a bit set of the rules that match at this state; state 0 starts.
    """

    symbols: bytes
    table: list[list[int]]
    reports: list[int]

    def scan(self, text: bytes) -> Iterator[tuple[int, int]]:
        """Where matches end in ``text``, read once, each with the bit set of its rules."""
        row = self._linked()[0]
        symbols = iter(text.translate(self.symbols))
        for symbol in symbols:
            row = row[symbol]
            if row[-1]:
                yield len(text) - length_hint(symbols), row[-1]

    def _linked(self) -> list[list]:
        """Rows that hold the next rows themselves, and their report at the end."""
        rows = self.__dict__.get("_rows")
        if rows is None:
            rows = [[] for _ in self.table]
            for row, to, report in zip(rows, self.table, self.reports):
                row.extend(rows[t] for t in to)
                row.append(report)
            self.__dict__["_rows"] = rows
        return rows

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_rows"}


def compile_rules(patterns: list[str]) -> Automaton:
    """One minimal deterministic automaton that finds all ``patterns`` anywhere in a text."""
    nfa = Fragments()
    start = nfa.state()
    ends = {nfa.add(regex_parser.parse(p), start): 1 << k for k, p in enumerate(patterns)}

    # Bytes that no edge tells apart share a symbol.
    sets = sorted({on for edges in nfa.edges for on, _ in edges}, key=sorted)
    kinds: dict[tuple, int] = {}
    symbols = bytes(kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256))
    sample = [symbols.index(k) for k in range(len(kinds))]

    first = nfa.closure([start])
    number, table, reports, todo = {first: 0}, [], [], [first]
    for states in todo:  # grows while new sets of states turn up
        row = []
        for b in sample:
            to = nfa.closure([start, *(t for s in states for on, t in nfa.edges[s] if b in on)])
            if to not in number:
                number[to] = len(todo)
                todo.append(to)
            row.append(number[to])
        table.append(row)
        reports.append(sum(bit for end, bit in ends.items() if end in states))
    return minimise(Automaton(symbols, table, reports))


def minimise(automaton: Automaton) -> Automaton:
    """Merge states that no input tells apart, by refining classes until they are stable."""
    group, count = automaton.reports, 0
    while True:
        classes: dict[tuple, int] = {}
        group = [classes.setdefault((group[s], *(group[t] for t in row)), len(classes))
                 for s, row in enumerate(automaton.table)]
        if len(classes) == count:
            break
        count = len(classes)
    table, reports = [[]] * count, [0] * count
    for s, row in enumerate(automaton.table):
        table[group[s]], reports[group[s]] = [group[t] for t in row], automaton.reports[s]
    return Automaton(automaton.symbols, table, reports)  # state 0 is numbered first


def find_secrets(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``secrets``: (kind, start, end) by start, then in the order of the rules."""
    automaton = compile_rules([r.strict for r in rules])
    patterns = [re.compile(r.pattern.encode()) for r in rules]
    tails = [re.compile(r.tail.encode()) for r in rules]
    within = [frozenset(r.within.encode()) for r in rules]

    def spans(text: str | None) -> list[tuple[str, int, int]]:
        data = (text or "").encode("utf-8", "surrogatepass")
        found, done = [], [0] * len(rules)  # done: where each rule's last stretch ended
        for at, hits in automaton.scan(data):
            for k, rule in enumerate(rules):
                if hits >> k & 1 and at > done[k]:
                    start = end = at
                    while start > done[k] and data[start - 1] in within[k]:
                        start -= 1
                    while end < len(data) and data[end] in within[k]:
                        end += 1
                    done[k] = end
                    found += [(m.start(), k, (tails[k].match(data, m.end()) or m).end()) for m in patterns[k].finditer(data, start, end)
                              if m.end(rule.group) - m.start(rule.group) >= rule.least]
        found.sort()
        if text and len(data) > len(text):  # from bytes to code points
            points, before, last = {}, 0, 0
            for at in sorted({at for start, _, end in found for at in (start, end)}):
                before += len(data[last:at].decode("utf-8", "surrogatepass"))
                points[at], last = before, at
            found = [(points[start], k, points[end]) for start, k, end in found]
        return [(rules[k].kind, start, end) for start, k, end in found]

    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in spans(t)] for t in batch], dtype=object)

    found = F.pandas_udf(run, "array<struct<kind:string,start:int,end:int>>")
    others = [F.col(f"`{c}`") for c in docs.columns if c != "secrets"]
    return docs.select(*others, found(F.col(text_col)).alias("secrets"))


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: secrets by kind, and where they lie, so that they can be removed or revoked."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *map(count, BASE_KINDS),
        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
