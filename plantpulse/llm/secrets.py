"""Find credentials in texts: known forms, and strings too random to be words."""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from plantpulse.llm.common import table
from plantpulse.session import ship_package

# Known forms: kind, pattern, group that is measured and its least length.
FORMS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 32),
]
_HEX_RUN = re.compile(r"[0-9a-f]{32,}")
KINDS = ["assign", "access", "hex", "random_hex", "random_base64"]

# Candidate strings for the entropy scan, and per character class the bits a window must reach.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
CLASSES = [("random_hex", re.compile(rf"[0-9a-fA-F]{{{WINDOW},}}"), 3.0),
           ("random_base64", re.compile(rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}"), 3.7)]

# Strings that look random and are no secrets: UUIDs, dates and times, digests that name their algorithm.
ALLOWED = [r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", r"[0-9_-]+", r"(md5|sha1|sha256|sha512)-.*"]
# Keys in documentation have the word inside; in a name before a key it stands apart or in a short word.
_SAMPLE_KEY = re.compile(r"(?<![A-Za-z0-9])(?=[A-Za-z0-9]{16})[A-Za-z0-9]*(EXAMPLE|example)")


def entropy_windows(text: str, window: int, least: float) -> Iterator[tuple[int, int]]:
    """Ranges covered by windows whose characters carry ``least`` bits each or more.

    The Shannon entropy of a window is log n - sum(c log c) / n over its
    character counts; moving on by one character changes two counts.
    """
    cost = [0.0] + [c * math.log2(c) for c in range(1, window + 2)]  # one more while the window moves on
    counts: dict[str, int] = {}
    total, start, end = 0.0, -1, -1
    for i, char in enumerate(text):
        c = counts.get(char, 0)
        counts[char] = c + 1
        total += cost[c + 1] - cost[c]
        if i >= window:
            c = counts[text[i - window]]
            counts[text[i - window]] = c - 1
            total += cost[c - 1] - cost[c]
        if i >= window - 1 and math.log2(window) - total / window >= least - 1e-9:
            if i - window + 1 > end:
                if start >= 0:
                    yield start, end
                start = i - window + 1
            end = i + 1
    if start >= 0:
        yield start, end


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """Matches of the known forms: (start, number of the kind, end)."""
    found = []
    for number, (_, pattern, group, least) in enumerate(FORMS):
        # A run of 32 characters can be searched for directly: runs are maximal, so shorter ones never shift it.
        pattern = _HEX_RUN if number == 2 else pattern
        found += [(m.start(), number, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return found


def random_strings(text: str, allowed: re.Pattern) -> list[tuple[int, int, int]]:
    """High-entropy parts of candidate strings: (start, number of the kind, end).

    Each character class has its own threshold, and is searched in the longest
    runs of its characters; so a path, a name or "=" joined to a secret doesn't
    hide it. A part that lies in one of a narrower class is left out. Words
    have no digits, so a run without digits is none.
    """
    found = []
    for m in CANDIDATE.finditer(text):
        if allowed.fullmatch(m[0]):
            continue
        narrower: list[tuple[int, int]] = []
        for kind, run, least in CLASSES:
            parts = [(r.start() + a, r.start() + b) for r in run.finditer(text, m.start(), m.end())
                     if any(c.isdigit() for c in r[0]) and not allowed.fullmatch(r[0]) for a, b in entropy_windows(r[0], WINDOW, least)]
            parts = [(a, b) for a, b in parts if not any(c <= a and b <= d for c, d in narrower) and not _SAMPLE_KEY.search(text[a:b])]
            found += [(a, KINDS.index(kind), b) for a, b in parts]
            narrower += parts
    return found


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", allow: tuple[str, ...] = ()) -> DataFrame:
    """Secrets of every text: counts of the known forms, their digest, and all spans.

    A span is kind:start:end in code points, end exclusive; spans are ordered by
    start, then kind. ``allow`` adds patterns of whole strings that the entropy
    scan leaves out. Known forms are always kept. A null text counts as empty.
    One row for every input row, other columns are left out.
    """
    ship_package(docs.sparkSession)
    allowed = re.compile("|".join(f"(?:{x})" for x in (*ALLOWED, *allow)))
    schema = docs.select(key).schema

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                value = value.as_py() or ""
                base = known_forms(value)
                rows.append((*(sum(kind == k for _, kind, _ in base) for k in range(3)),
                             hashlib.sha256(_joined(base).encode()).hexdigest(),
                             _joined(base + random_strings(value, allowed))))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), *(pa.array(c, pa.string()) for c in columns[3:])],
                [key, "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    for name in ("n_assign", "n_access", "n_hex"):
        schema = schema.add(name, "long")
    return docs.select(key, text).mapInArrow(scan, schema.add("base_sha256", "string").add("spans", "string"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the whole texts of all documents."""
    return find_secrets(table(spark, folder, "documents"))
