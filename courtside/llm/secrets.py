"""Secrets in texts: known patterns, and formats inferred from labelled credentials.

The patterns find assignments, access keys and long hexadecimal strings.  What
they find in assignments and access keys are labelled credentials.  The cluster
counts how all distinct ones of a kind go on after each beginning; that prefix
tree's states are merged while their continuations are statistically alike, which
leaves a small probabilistic automaton of the kind's format.  Beginnings too rare
for a state of their own go on in a common one, so every credential is accepted.  Every other token that an automaton finds as
likely as typical credentials of its kind is reported too, as kind ``format``.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from itertools import accumulate, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from courtside.llm.text import annotate
from courtside.session import scratch_path, ship_package

#: Kinds in the order in which spans with one start are listed.
PATTERNS = {
    "assign": re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
LEAST_ASSIGNED = 6
#: Tokens that the automata score.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
DIGIT = re.compile("[0-9]")
#: Share of a kind's credentials, by pattern of classes, that are too unlikely to tell its format.
#: So a few odd ones, such as weak passwords, don't make ordinary identifiers look like secrets.
UNTYPICAL = 0.1
#: A beginning has a state of its own if at least one in so many of a kind's credentials has it.
RARE = 1_000
#: Characters that an automaton does not tell apart, and how many there are.
CLASSES = [("0123456789", 10), ("abcdef", 6), ("ghijklmnopqrstuvwxyz", 20),
           ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", 26), ("+/_=-.", 6)]
CLASS_OF = {c: (k, math.log(n)) for k, (chars, n) in enumerate(CLASSES) for c in chars}
END = -1
#: Every character's class, named by its first character.
PLAIN = {c: chars[0] for chars, _ in CLASSES for c in chars}

SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()),
                              StructField("end", LongType())]))


def base_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind's place, end, secret) of the patterns' matches, in order."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end(), m[2]) for m in PATTERNS["assign"].finditer(text)
                  if len(m[2]) >= LEAST_ASSIGNED]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in PATTERNS["access"].finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in PATTERNS["hex"].finditer(text)]
    return sorted(found)


class Automaton(NamedTuple):
    """States' log probabilities and next states by character class; END ends a string."""
    moves: list[dict[int, tuple[float, int]]]
    least: float

    def likelihood(self, token: str) -> float:
        """Mean log probability of a character, minus infinity for another format."""
        state, total = 0, 0.0
        for c in token:
            kind, size = CLASS_OF[c]
            move = self.moves[state].get(kind)
            if move is None:
                return -math.inf
            total += move[0] - size
            state = move[1]
        end = self.moves[state].get(END)
        return -math.inf if end is None else (total + end[0]) / (len(token) + 1)


def longer(name: bytes, c: str) -> bytes:
    """The short name of a beginning, from the name of the one without its last character ``c``."""
    return blake2b(name + c.encode(), digest_size=16).digest()


def continuations(plain: str) -> Iterator[tuple[bytes, str]]:
    """Each beginning's name and the class after it, "" for the end."""
    return zip(accumulate(plain, longer, initial=b""), [*plain, ""])


def infer(strings: list[str]) -> Automaton:
    """The automaton of a few strings."""
    tree: dict[bytes, Counter] = defaultdict(Counter)
    for text in strings:
        for name, c in continuations("".join(PLAIN[c] for c in text)):
            tree[name][c] += 1
    automaton = merge_states(tree, Counter())
    return automaton._replace(least=min(automaton.likelihood(x) for x in strings))


def merge_states(tree: dict[bytes, Counter], common: Counter, alpha: float = 0.05) -> Automaton:
    """Merge a prefix tree's states while a Hoeffding bound finds them alike.

    ``tree`` counts the classes after each beginning, "" for the end, by :func:`longer` names.  Beginnings that it
    lacks go on in one state with the counts ``common``."""
    names = sorted(tree)
    place, rest = {name: k for k, name in enumerate(names)}, len(names)
    counts = [Counter({CLASS_OF[c][0] if c else END: n for c, n in after.items()})
              for after in [*(tree[name] for name in names), common]]
    nexts = [{CLASS_OF[c][0]: place.get(longer(name, c), rest) for c in tree[name] if c} for name in names]
    nexts.append({k: rest for k in counts[rest] if k != END})
    bound = math.sqrt(0.5 * math.log(2 / alpha))

    def alike(a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = counts[a].total(), counts[b].total()
            wide = bound * (n ** -0.5 + m ** -0.5)
            if any(abs(counts[a][k] / n - counts[b][k] / m) > wide for k in counts[a] | counts[b]):
                return False
            pairs += [(nexts[a][k], nexts[b][k]) for k in nexts[a].keys() & nexts[b].keys()
                      if rest not in (nexts[a][k], nexts[b][k])]
        return True

    def fold(a: int, b: int) -> None:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            counts[a].update(counts[b])
            for kind, target in nexts[b].items():
                if kind not in nexts[a] or target == rest:
                    nexts[a][kind] = target
                elif nexts[a][kind] != rest:
                    pairs.append((nexts[a][kind], target))

    kept, edge = [0, rest], [(0, k) for k, t in nexts[0].items() if t != rest]
    while edge:
        edge.sort(key=lambda e: -counts[nexts[e[0]][e[1]]].total())
        source, kind = edge.pop(0)
        state = nexts[source][kind]
        match = next((k for k in kept if k != rest and alike(k, state)), None)
        if match is None:
            kept.append(state)
        else:
            nexts[source][kind] = match
            fold(match, state)
        edge = [(s, k) for s in kept for k, t in nexts[s].items() if t not in kept]
    moves = [{k: (math.log(n / counts[s].total()), kept.index(nexts[s][k]) if k != END else END)
              for k, n in counts[s].items()} for s in kept]
    return Automaton(moves, 0.0)


def learn_formats(docs: DataFrame, text: str = "text") -> list[Automaton]:
    """Automata of all distinct credentials in the documents, one for each kind."""
    spark = docs.sparkSession
    matches = docs.select(F.col(text).alias("text")).where(
        F.col("text").rlike(r"(?i)(password|passwd|secret|token|api_?key)[\"']? *[:=]|AKIA[A-Z0-9]{16}")).select(
        F.explode(F.regexp_extract_all("text", F.lit(
            r"(?i)((?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]{6,}"
            r"|AKIA[A-Z0-9]{16,})"), F.lit(1))).alias("match")).distinct()

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(kind, secret) for match in batch.column(0).to_pylist() for _, kind, _, secret in base_spans(match)
                     if len(secret) >= 16 and DIGIT.search(secret)]
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.int32()),
                                              pa.array([x for _, x in found], pa.string())], names=["kind", "secret"])

    path = scratch_path(spark, "formats")
    (matches.mapInArrow(label, "kind int, secret string").distinct()
     .select("kind", F.translate("secret", "".join(PLAIN), "".join(PLAIN.values())).alias("plain"))
     .groupBy("kind", "plain").agg(F.count(F.lit(1)).alias("n")).write.parquet(path))
    plain = spark.read.parquet(path)
    sizes = {r.kind: r.n for r in plain.groupBy("kind").agg(F.sum("n").alias("n")).collect()}
    if not sizes:
        return []

    def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind, text, n in zip(*(c.to_pylist() for c in batch.columns)):
                steps = continuations(text)
                while some := list(islice(steps, 10_000)):
                    names, nexts = zip(*some)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([kind] * len(some), pa.int32()), pa.array(names, pa.binary()), pa.array(nexts, pa.string()),
                         pa.array([n] * len(some), pa.int64())], names=["kind", "begun", "next", "n"])

    after = plain.select("kind", "plain", "n").mapInArrow(go_on, "kind int, begun binary, next string, n long")
    classes = ["", *(chars[0] for chars, _ in CLASSES)]
    sums = [F.sum(F.when(F.col("next") == c, F.col("n")).otherwise(0)).alias(f"n{k}") for k, c in enumerate(classes)]
    least = F.create_map(*(F.lit(x) for kind, n in sizes.items() for x in (kind, n / RARE)))

    def counter(row) -> Counter:
        return Counter({c: row[f"n{k}"] for k, c in enumerate(classes) if row[f"n{k}"]})

    common = {r.kind: counter(r) for r in after.groupBy("kind").agg(*sums).collect()}
    trees: dict[int, dict[bytes, Counter]] = defaultdict(dict)
    for row in after.groupBy("kind", "begun").agg(F.sum("n").alias("n"), *sums).where(F.col("n") >= least[F.col("kind")]).collect():
        trees[row.kind][bytes(row.begun)] = counter(row)
    formats = {kind: merge_states(trees[kind], common[kind]) for kind in sorted(sizes)}

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rated = [formats[k].likelihood(x) for k, x in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rated, pa.float64())], names=["kind", "rated"])

    lows = plain.select("kind", "plain").mapInArrow(rate, "kind int, rated double").groupBy("kind").agg(
        F.percentile_approx("rated", UNTYPICAL, 10_000).alias("low"))
    return [formats[r.kind]._replace(least=r.low) for r in lows.orderBy("kind").collect()]


def all_spans(text: str, formats: list[Automaton]) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the patterns' matches and of other tokens of a learned format."""
    found = base_spans(text)
    taken = [(a, b) for a, _, b, _ in found]
    kinds = [*PATTERNS, "format"]
    for m in CANDIDATE.finditer(text) if formats else ():
        if (DIGIT.search(m[0]) and not any(a < m.end() and m.start() < b for a, b in taken)
                and any(f.likelihood(m[0]) >= f.least for f in formats)):
            found.append((m.start(), 3, m.end(), m[0]))
    return [(kinds[kind], start, end) for start, kind, end, _ in sorted(found)]


def secret_spans(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` of every row and ``spans``, an array of (kind, start, end).

    Places count code points; a null or empty text has no spans."""
    ship_package(docs.sparkSession)
    formats = learn_formats(docs, text)

    def scan(column: pa.Array) -> list[pa.Array]:
        rows = [[{"kind": k, "start": a, "end": b} for k, a, b in all_spans(t or "", formats)]
                for t in column.to_pylist()]
        return [pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))]

    return annotate(docs, keep, [StructField("spans", SPANS)], scan, text)


def masked(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in its texts replaced; other columns and null texts stay."""
    ship_package(docs.sparkSession)
    formats = learn_formats(docs, text)

    def hide(body: str | None) -> str | None:
        if not body:
            return body
        out, at = [], 0
        for _, start, end in all_spans(body, formats):
            if start >= at:
                out += [body[at:start], mask]
            at = max(at, end)
        return "".join([*out, body[at:]])

    made = annotate(docs, docs.columns, [StructField(text, StringType())],
                    lambda column: [pa.array([hide(t) for t in column.to_pylist()], pa.string())], text)
    return made.select(*docs.columns)
