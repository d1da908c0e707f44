"""Secrets in texts: fixed rules, and a character network that judges every other candidate.

The rules find assignments to secret names, access keys and long hexadecimal strings. Strings
that look random but match no rule are candidates. A small convolutional network reads each one
with the characters around it. It learns from labelled findings; its scores are calibrated on
findings kept apart, and the threshold is the highest that still recalls the wanted share of them.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.batches import map_texts
from ledgerlake.llm.runs import layouts, pieces
from ledgerlake.sources.tables import parquet_scan, table_path

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
KINDS = ("assign", "access", "hex", "learned")
# Candidates are runs of key characters of this length with a digit and a letter.
CANDIDATE_LENGTH = 16
PART = re.compile(rf"[A-Za-z0-9+]{{{CANDIDATE_LENGTH},}}")
# Findings of each label that the network learns from, at most, drawn by hash.
TRAINING_FINDINGS = 1500
# Made-up findings of each label that are always among them.
EXAMPLES = 400
RECALL = 0.98
BEFORE, INSIDE, AFTER = 20, 40, 12
# Longer candidates are read in windows that begin this far apart.
STEP = 20
# The shortest match of a rule; a window with less of one only touches its edge.
LEAST_MATCH = 12
FILTERS, WIDTH, SIZE = 16, 5, 8
REPLACEMENT = "[SECRET]"

_KEY_CHARACTER = np.zeros(128, dtype=bool)
_KEY_CHARACTER[[ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"]] = True
Span = tuple[str, int, int]


def long_runs(texts: list[str], least: int) -> Iterator[tuple[int, int, int]]:
    """Text, start and end of each run of key characters of at least ``least`` characters."""
    for points, begins, owners in layouts(texts):
        key = np.zeros(len(points) + 2, dtype=np.int8)
        key[1:-1] = _KEY_CHARACTER[np.minimum(points, 127)] & (points < 127)
        edges = np.diff(key)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        long = ends - starts >= least
        starts, ends = starts[long], ends[long]
        part = np.searchsorted(begins, starts, side="right") - 1
        for p, s, e in zip(part.tolist(), (starts - begins[part]).tolist(), (ends - begins[part]).tolist(), strict=True):
            yield p, s, e


def _parts(texts: list[str]) -> tuple[list[str], list[int], list[int]]:
    """The texts in parts short enough to lay out, with their text and offset."""
    parts, owner, offset = [], [], []
    for k, text in enumerate(texts):
        at = 0
        for part in pieces(text):
            parts.append(part)
            owner.append(k)
            offset.append(at)
            at += len(part)
    return parts, owner, offset


def scan_texts(texts: list[str], least: int = CANDIDATE_LENGTH) -> tuple[list[list[Span]], list[list[tuple[int, int]]]]:
    """Per text: the spans that the rules find, and the long runs of key characters."""
    found: list[list[Span]] = [[] for _ in texts]
    runs: list[list[tuple[int, int]]] = [[] for _ in texts]
    for k, text in enumerate(texts):
        lowered = text.lower()
        if any(name in lowered for name in NAMES):
            found[k] += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    parts, owner, offset = _parts(texts)
    at = 0
    for group in _groups(parts):
        for p, s, e in long_runs(parts[at : at + group], least):
            k, shift = owner[at + p], offset[at + p]
            run = parts[at + p][s:e]
            runs[k].append((s + shift, e + shift))
            for kind, rule in (("access", ACCESS), ("hex", HEX)):
                found[k] += [(kind, m.start() + s + shift, m.end() + s + shift) for m in rule.finditer(run)]
        at += group
    for spans in found:
        spans.sort(key=lambda x: (x[1], KINDS.index(x[0])))
    return found, runs


def _groups(parts: list[str], size: int = 1 << 19) -> Iterator[int]:
    """How many parts to lay out together."""
    count = length = 0
    for part in parts:
        if count and length + len(part) + 1 > size:
            yield count
            count = length = 0
        count += 1
        length += len(part) + 1
    if count:
        yield count


def window(text: str, start: int, end: int) -> bytes:
    """A candidate and its surroundings as one row of bytes; characters beyond ASCII become 1."""
    inside = text[start : min(end, start + INSIDE)].ljust(INSIDE, "\0")
    row = text[max(0, start - BEFORE) : start].rjust(BEFORE, "\0") + inside + text[end : end + AFTER].ljust(AFTER, "\0")
    return bytes(b if (b := ord(c)) < 128 else 1 for c in row)


def window_places(start: int, end: int) -> list[tuple[int, int]]:
    """Start and end of the windows that together read a whole candidate."""
    last = max(start, end - INSIDE)
    return [(at, min(end, at + INSIDE)) for at in (*range(start, last, STEP), last)]


def windows(text: str, start: int, end: int) -> Iterator[bytes]:
    """All that the network reads of a candidate: every window, and long parts of a long one by themselves.

    A key at the end of a path is thus also seen without the path.
    """
    yield from (window(text, a, b) for a, b in window_places(start, end))
    if end - start > INSIDE:
        for part in PART.finditer(text, start, end):
            yield from (window(part[0], a, b) for a, b in window_places(0, len(part[0])))


def _labelled_windows(start: int, end: int, spans: list[Span]) -> Iterator[tuple[int, int, int]]:
    """The windows of a run, and 1 for those that hold a rule's match; windows at its edge are left out."""
    matches = [(max(s, start) - start, min(e, end) - start) for _, s, e in spans if s < end and start < e]
    if end - start <= INSIDE or not matches:
        yield from ((a, b, int(bool(matches))) for a, b in window_places(start, end))
        return
    matched = np.zeros(end - start + 1, dtype=np.int64)
    for s, e in matches:
        matched[s + 1 : e + 1] = 1
    matched = np.cumsum(matched)
    for a, b in window_places(start, end):
        held = matched[b - start] - matched[a - start]
        if held == 0 or held >= LEAST_MATCH:
            yield a, b, int(held > 0)


@dataclass
class SecretNetwork:
    """Embedding, one convolution with maximum pooling, one output; all in numpy."""

    embedding: np.ndarray
    kernel: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    def _layers(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        seen = np.lib.stride_tricks.sliding_window_view(self.embedding[rows], WIDTH, axis=1)
        seen = seen.transpose(0, 1, 3, 2).reshape(len(rows), -1, WIDTH * SIZE)
        active = seen @ self.kernel + self.bias
        best = active.argmax(axis=1)
        return seen, best, np.maximum(np.take_along_axis(active, best[:, None], 1)[:, 0], 0)

    def logits(self, rows: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [self._layers(rows[i : i + 512])[2] @ self.output[:-1] + self.output[-1] for i in range(0, len(rows), 512)]
            or [np.zeros(0)]
        )

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.scale * self.logits(rows) + self.shift)))

    def _step(self, rows: np.ndarray, labels: np.ndarray, rate: float) -> None:
        seen, best, pooled = self._layers(rows)
        wrong = (1 / (1 + np.exp(-(pooled @ self.output[:-1] + self.output[-1]))) - labels) / len(rows)
        back = wrong[:, None] * self.output[:-1] * (pooled > 0)
        inputs = np.take_along_axis(seen, best[:, :, None], 1)
        into = (back[:, :, None] * self.kernel.T[None]).reshape(-1, SIZE)
        places = (best[:, :, None] + np.arange(WIDTH)).reshape(len(rows), -1)
        letters = np.take_along_axis(rows, places, 1).ravel()
        self.output -= rate * np.r_[wrong @ pooled, wrong.sum()]
        self.kernel -= rate * np.einsum("nf,nfi->if", back, inputs)
        self.bias -= rate * back.sum(axis=0)
        np.subtract.at(self.embedding, letters, rate * into)


def train_secret_network(rows: np.ndarray, labels: np.ndarray, epochs: int = 30, seed: int = 3) -> SecretNetwork:
    """Learns from four fifths of the findings, calibrates and sets the threshold on the rest."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(rows))
    apart, learn = order[: len(order) // 5], order[len(order) // 5 :]
    network = SecretNetwork(
        rng.normal(0, 0.5, (128, SIZE)), rng.normal(0, 0.3, (WIDTH * SIZE, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.3, FILTERS + 1)
    )
    for epoch in range(epochs):
        for batch in np.array_split(rng.permutation(learn), max(1, len(learn) // 64)):
            shown = rows[batch].copy()
            # Half of the findings are shown without what stands around them.
            alone = rng.random(len(batch)) < 0.5
            shown[alone, :BEFORE] = 0
            shown[alone, BEFORE + INSIDE :] = 0
            network._step(shown, labels[batch], 0.3 / (1 + epoch / 10))
    logits, truth = network.logits(rows[apart]), labels[apart]
    for _ in range(200):
        wrong = 1 / (1 + np.exp(-(network.scale * logits + network.shift))) - truth
        network.scale -= 0.05 * float((wrong * logits).mean())
        network.shift -= 0.05 * float(wrong.mean())
    secret = np.sort(network.probabilities(rows[apart][truth == 1]))
    if len(secret):
        network.threshold = float(secret[int((1 - RECALL) * len(secret))])
    return network


def _findings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labelled findings: what a rule confirms is a secret, other runs of key characters are not."""
    for batch in batches:
        texts = [t or "" for t in batch.column(0).to_pylist()]
        rows, labels = [], []
        for text, spans, runs in zip(texts, *scan_texts(texts, 12), strict=True):
            for start, end in runs:
                for a, b, secret in _labelled_windows(start, end, spans):
                    rows.append(window(text, a, b))
                    labels.append(secret)
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), pa.array(labels, pa.int32())], names=["seen", "secret"])


def labelled_findings(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``seen`` (a window of a candidate in its surroundings) and ``secret`` (1 or 0), each text's once."""
    return map_texts(documents.select(text_column), _findings, "seen binary, secret int").distinct()


def example_findings(count: int = EXAMPLES, seed: int = 17) -> list[list[bytes]]:
    """Windows of made-up keys, and of made-up paths, names and dates that are no secrets."""
    rng = random.Random(seed)
    letters = string.ascii_letters + string.digits
    syllables = "an the ing or pre tion er con ver de re al en ti ly com mail web news host data test form user".split()
    word = lambda: "".join(rng.choices(syllables, k=rng.randrange(1, 4))) + rng.choice(["", "", str(rng.randrange(10))])
    key = lambda: "".join(rng.choices(rng.choice([letters, letters + "+/", string.ascii_uppercase + string.digits, "0123456789abcdef"]), k=rng.randrange(16, 64)))
    harmless = lambda: rng.choice("/-_.").join(word() for _ in range(rng.randrange(3, 8))) + rng.choice(["", ".html", ".example.com", ".example.org", "-2024", "/2024-01-31", "_v2.1"])
    found = []
    for make, leads in ((key, ["key ", "use ", "token is ", "", "("]), (harmless, ["see ", "in ", "at ", "", "(", "user@", "http://"])):
        texts = [(rng.choice(leads), make(), rng.choice([" ", ". ", ")", ""]) + word()) for _ in range(count)]
        found.append([window("".join(parts), len(parts[0]), len(parts[0]) + len(parts[1])) for parts in texts])
    return found


def _as_rows(windows: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(windows), dtype=np.uint8).reshape(-1, BEFORE + INSIDE + AFTER).astype(np.int64)


def fit_secret_network(findings: DataFrame) -> SecretNetwork:
    """A network fitted on a bounded, hash-drawn sample of labelled findings and on made-up ones.

    The made-up findings alone train a first network, so tables of any size get one. No rule knows
    every secret: candidates labelled harmless that the first network takes for secrets teach nothing.
    """
    secret, harmless = example_findings()
    labels = lambda: np.repeat([1.0, 0.0], [len(secret), len(harmless)])
    first = train_secret_network(_as_rows(secret + harmless), labels())
    drawn = [
        [bytes(r.seen) for r in findings.filter(F.col("secret") == label).orderBy(F.xxhash64("seen"), "seen").limit(TRAINING_FINDINGS).collect()]
        for label in (1, 0)
    ]
    mixed = [bool(re.search(b"[0-9]", w) and re.search(b"[A-Za-z]", w)) for w in (seen[BEFORE : BEFORE + INSIDE] for seen in drawn[1])]
    doubtful = (first.probabilities(_as_rows(drawn[1])) >= first.threshold) & np.array(mixed, dtype=bool)
    secret += drawn[0]
    harmless += [seen for seen, doubt in zip(drawn[1], doubtful, strict=True) if not doubt]
    return train_secret_network(_as_rows(secret + harmless), labels())


def find_secrets(texts: list[str], network: SecretNetwork | None) -> list[list[Span]]:
    """All spans of each text by start; learned ones never overlap those of the rules.

    A candidate is as likely a secret as the likeliest of its windows.
    """
    found, runs = scan_texts(texts)
    if network is None:
        return found
    asked = [
        (k, s, e)
        for k, spans in enumerate(found)
        for s, e in runs[k]
        if not any(a < e and s < b for _, a, b in spans)
        and re.search("[0-9]", texts[k][s:e])
        and re.search("[A-Za-z]", texts[k][s:e])
    ]
    sure = np.zeros(len(asked))
    for block in batched(((i, row) for i, (k, s, e) in enumerate(asked) for row in windows(texts[k], s, e)), 4096):
        rows = np.frombuffer(b"".join(row for _, row in block), dtype=np.uint8)
        likely = network.probabilities(rows.reshape(len(block), -1).astype(np.int64))
        np.maximum.at(sure, [i for i, _ in block], likely)
    for (k, s, e), yes in zip(asked, sure >= network.threshold, strict=True):
        if yes:
            found[k].append(("learned", s, e))
    for spans in found:
        spans.sort(key=lambda x: (x[1], KINDS.index(x[0])))
    return found


def redacted(text: str, spans: list[Span]) -> str:
    """The text with each group of overlapping spans replaced by ``[SECRET]``."""
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], REPLACEMENT]
        at = max(at, end)
    return "".join([*out, text[at:]])


def secret_spans(documents: DataFrame, network: SecretNetwork | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``spans``: kind, start and end (in characters) of each secret.

    A null text counts as empty. Repeated rows and null ids stay; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(network)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = find_secrets([t or "" for t in batch.column(1).to_pylist()], shared.value)
            spans = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans] for spans in found]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(spans, kind)], names=["doc_id", "spans"])

    return map_texts(
        documents.select(id_column, text_column), scan, "doc_id long, spans array<struct<kind:string,start:long,end:long>>"
    )


def redact_secrets(documents: DataFrame, network: SecretNetwork | None, text_column: str = "text") -> DataFrame:
    """The same rows and columns with every secret in the text replaced; null texts stay null."""
    shared = documents.sparkSession.sparkContext.broadcast(network)
    place = documents.columns.index(text_column)

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).to_pylist()
            found = find_secrets([t or "" for t in texts], shared.value)
            clean = [redacted(t, s) if s else t for t, s in zip(texts, found, strict=True)]
            yield batch.set_column(place, batch.schema.field(place), pa.array(clean, batch.schema.field(place).type))

    return map_texts(documents, redact, documents.schema)


def find_document_secrets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the rules' spans, and all spans."""
    documents = parquet_scan(spark, table_path(source_dir, "documents"))
    found = secret_spans(documents, fit_secret_network(labelled_findings(documents)))
    joined = "concat_ws(',', transform({}, s -> concat_ws(':', s.kind, s.start, s.end)))"
    counts = [f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long) as n_{kind}" for kind in KINDS[:3]]
    ruled = joined.format("filter(spans, s -> s.kind <> 'learned')")
    return found.selectExpr("doc_id", *counts, f"sha2({ruled}, 256) as base_sha256", f"{joined.format('spans')} as spans")
