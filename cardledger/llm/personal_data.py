"""Personal data in texts: certain patterns, and further spans that boosted trees recognise.

Four kinds have a strict form and are always found: e-mail addresses, IPv4 addresses, card numbers
with a right check digit and international phone numbers. Generous generators then propose more
spans, overlapping ones included: anything around an at sign, written out or not, and every
part of a chain of digit groups that is long enough for a number. One model per kind judges them by form and surroundings. The strict matches of a
bounded sample of documents teach the models, together with looser spellings of them: phone numbers
without their country code and addresses with the at sign written out. On a part kept aside each kind gets
the lowest threshold that reaches the wanted precision. A proposal is added where its score reaches the
threshold and nothing found overlaps it.

Only ids and texts are read, so other columns may have any name; the time a text takes grows with its length. An
empty table has no rows. NULL texts count as empty and hold nothing. Positions are characters, ends exclusive. Without any
example of a kind nothing is added to it.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.boosting import BoostedTrees
from cardledger.llm.storage import python_tasks

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_AT = re.compile(r"@|[\[(]at[\])]", re.I)
_DOTTED = re.compile(r" ?[A-Za-z0-9-]+(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]+)*", re.I)
_CHAIN = re.compile(r"[0-9]+(?:[ ()./-]{1,2}[0-9]+)*")
_GROUP = re.compile("[0-9]+")
LEAST_DIGITS, MOST_DIGITS = 7, 25  # of a proposed number


def _local_start(text: str, at: int, least: int) -> int:
    while at > least and text[at - 1] in _LOCAL:
        at -= 1
    return at


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    value = [int(d) for d in reversed(digits)]
    return (sum(value[::2]) + sum(sum(divmod(2 * v, 10)) for v in value[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def strict_spans(text: str) -> dict[str, list[Span]]:
    """Leftmost non-overlapping matches per kind; those that fail a kind's check are dropped."""
    found: dict[str, list[Span]] = {k: [] for k in KINDS}
    end, at = 0, text.find("@")
    while at >= 0:
        start = _local_start(text, at, end)
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            found["email"].append((start, end))
        at = text.find("@", max(at + 1, end))
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found["card"].append(m.span())
    found["ip"] = [m.span() for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
    found["phone"] = [m.span() for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def _numbers(text: str) -> list[Span]:
    """Every run of neighbouring digit groups with a plausible number of digits, with a plus or bracket before it."""
    out = []
    for chain in _CHAIN.finditer(text):
        if chain.end() - chain.start() < LEAST_DIGITS:
            continue
        groups = [m.span() for m in _GROUP.finditer(text, *chain.span())]
        for k, (start, _) in enumerate(groups):
            digits, begin = 0, start - (text[max(0, start - 1):start] in ("+", "("))
            for a, b in groups[k:k + MOST_DIGITS]:
                digits += b - a
                if digits > MOST_DIGITS:
                    break
                if digits >= LEAST_DIGITS:
                    out.append((begin, b))
    return out


def proposals(text: str) -> list[Span]:
    """Every span that may be personal data; they may overlap."""
    out = _numbers(text)
    for m in _AT.finditer(text):
        end = m.start() - (text[m.start() - 1:m.start()] == " ")
        start, domain = _local_start(text, end, max(0, end - 64)), _DOTTED.match(text, m.end())
        if start < end and domain:
            out.append((start, domain.end()))
    return out


def features(text: str, span: Span) -> list[float]:
    """Form and surroundings of a proposal as numbers."""
    s = text[span[0]:span[1]]
    groups = re.findall("[0-9]+", s)
    digits = "".join(groups)
    before, after = text[max(0, span[0] - 24):span[0]], text[span[1]:span[1] + 2]
    word = re.findall(r"\w+", before)
    return [len(s), len(digits), len(groups), len(groups[0]) if groups else 0, len(groups[-1]) if groups else 0,
            max(map(len, groups), default=0), max((int(g[:9]) for g in groups), default=0), s.count(" "), s.count("."), s.count("-"),
            s.count("("), s.count("/"), s.count("@"), s.startswith("+"), sum(c.isalpha() for c in s), passes_luhn(digits or "1"),
            before[-1:].isalnum(), before[-1:] in (".", "-", "/", "="), after[:1].isalnum(), after[:1] in ("-", "/", "%"),
            len(word[-1]) if word else 0, bool(word) and word[-1].lower() in {"tel", "phone", "call", "mail", "email", "card", "ip"}]


def loose_spelling(text: str, kind: str, span: Span) -> tuple[str, Span] | None:
    """The surroundings of a strict match with the match spelled more loosely, and its new span."""
    a, b = span
    loose = {"phone": lambda s: re.sub(r"^\+[0-9]{1,3}[ .-]?", "", s), "email": lambda s: s.replace("@", " (at) ")}.get(kind)
    if loose is None:
        return None
    before, s = text[max(0, a - 40):a], loose(text[a:b])
    return before + s + text[b:b + 20], (len(before), len(before) + len(s))


class Taken:
    """The parts of a text that some span covers, in order, so that a new span is compared with its neighbours only."""

    def __init__(self, spans: list[Span]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for a, b in sorted(spans):
            if self.ends and a <= self.ends[-1]:
                self.ends[-1] = max(b, self.ends[-1])
            else:
                self.starts.append(a)
                self.ends.append(b)

    def overlaps(self, span: Span) -> bool:
        before = bisect_left(self.starts, span[1])
        return before > 0 and self.ends[before - 1] > span[0]

    def add(self, span: Span) -> None:
        """Cover a span that overlaps none yet."""
        at = bisect_left(self.starts, span[0])
        self.starts.insert(at, span[0])
        self.ends.insert(at, span[1])


class Detector:
    """``models`` holds trees and threshold per kind."""

    def __init__(self, models: dict[str, tuple[BoostedTrees, float]]):
        self.models = models

    def added(self, text: str, strict: dict[str, list[Span]]) -> dict[str, list[Span]]:
        """Spans beside the strict ones, the surest first where they overlap."""
        taken = Taken([s for spans in strict.values() for s in spans])
        open_ = [s for s in proposals(text) if not taken.overlaps(s)]
        out: dict[str, list[Span]] = {k: [] for k in KINDS}
        if open_ and self.models:
            x = np.array([features(text, s) for s in open_], float)
            sure = [(float(p), kind, s) for kind, (trees, least) in self.models.items() for p, s in zip(trees.predict(x), open_) if p >= least]
            for _, kind, span in sorted(sure, key=lambda r: (-r[0], r[1:])):
                if not taken.overlaps(span):
                    out[kind].append(span)
                    taken.add(span)
        return out


def train(docs: DataFrame, sample_rows: int = 10_000, max_proposals: int = 20_000, precision: float = 0.995) -> Detector:
    """Learn from at most ``max_proposals`` proposals in at most ``sample_rows`` documents, both picked by a hash."""
    python_tasks(docs.sparkSession)

    def examples(batches):
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                if text:
                    strict = strict_spans(text)
                    kinds = {s: k for k in reversed(KINDS) for s in strict[k]}
                    taken = Taken(list(kinds))
                    rows += [(features(text, s), kinds.get(s, "")) for s in proposals(text)
                             if s in kinds or not taken.overlaps(s)]  # others are never judged
                    loose = [(k, loose_spelling(text, k, s)) for k in KINDS for s in strict[k]]
                    for kind, (near, span) in ((k, x) for k, x in loose if x):
                        found = proposals(near)
                        if span in found:  # its parts show what is not the whole
                            rows += [(features(near, s), kind if s == span else "") for s in found if Taken([span]).overlaps(s)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.list_(pa.float64())),
                                              pa.array([r[1] for r in rows], pa.string())], ["x", "kind"])

    chosen = docs.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows).distinct()
    table: pd.DataFrame = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text")  # at most sample_rows ids
                           .mapInArrow(examples, "x array<double>, kind string").orderBy(F.xxhash64("x"), "x", "kind")
                           .limit(max_proposals).toPandas())
    models = {}
    if len(table):
        x, aside = np.array(table["x"].tolist(), float), np.arange(len(table)) % 3 == 0
        for kind in KINDS:
            y = (table["kind"] == kind).to_numpy(float)
            if y[~aside].sum() < 10 or not y[aside].any():
                continue
            trees = BoostedTrees().fit(x[~aside], y[~aside])
            p = trees.predict(x[aside])
            order = np.argsort(-p, kind="stable")
            right = np.cumsum(y[aside][order]) / np.arange(1, len(order) + 1)
            good = np.flatnonzero(right >= precision)
            if len(good):
                models[kind] = trees, max(0.5, float(p[order][good[-1]]))
    return Detector(models)


def _written(spans: dict[str, list[Span]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k in KINDS for a, b in sorted(spans[k]))


def find(text: Column, detector: Detector) -> Column:
    """Per text a struct: strict matches per kind, the SHA-256 of their list, and the list of all ``spans``."""
    @F.arrow_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
    def spans(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            strict = strict_spans(t := value.as_py() or "")
            more = detector.added(t, strict)
            rows.append([*(len(strict[k]) for k in KINDS), hashlib.sha256(_written(strict).encode()).hexdigest(),
                         _written({k: strict[k] + more[k] for k in KINDS})])
        names = [*(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
        types = [*[pa.int64()] * 4, pa.string(), pa.string()]
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    return spans(text)


def redact(text: str, spans: str) -> str:
    """Replace listed spans by the names of their kinds; of overlapping spans the first counts."""
    out, end = [], 0
    for a, b, kind in sorted((int(a), int(b), k) for k, a, b in (s.split(":") for s in spans.split(",") if s)):
        if a >= end:
            out += [text[end:a], f"[{kind}]"]
        end = max(end, b)
    return "".join(out) + text[end:]


def run_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the personal data found in it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return docs.select("doc_id", find(F.col("text"), train(docs)).alias("found")).select("doc_id", "found.*")
