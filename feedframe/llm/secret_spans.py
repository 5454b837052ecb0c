"""Secrets in texts: fixed patterns, and a linear-chain conditional random field that finds further ones.

The field tags white-space separated tokens as outside (0), beginning (1) or inside (2) a secret. Its features are a
token's shape, its neighbours' words and whether the file holds assignments. It learns from the pattern matches of a
bounded sample of documents, where the pattern itself is hidden from it: a secret is seen by its shape and context.
Viterbi decoding then tags every whole text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.llm.texts import text_or_empty
from feedframe.session import read_table

#: Kinds of pattern matches in the order in which they are listed, with the least length of the whole match or value.
KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Texts with a pattern match, as Spark reads patterns.
_ANY = rf"{_HEX.pattern}|{_ACCESS.pattern}|(?i:{_ASSIGN.pattern.removesuffix('+)')}{{6,}}))"
_TOKEN = re.compile(r"\S+")
_EDGES = "\"'`,;:()[]{}<>.="
ROWS = 1 << 16
LABELS = 3

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """All pattern matches as (kind, start, end), by start, then kind."""
    found = [("access", *m.span()) for m in _ACCESS.finditer(text)] + [("hex", *m.span()) for m in _HEX.finditer(text)]
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def shape(token: str) -> str:
    """The kinds of a token's characters in order, repeats joined, and how long and how mixed it is."""
    if token.isalpha() and token[1:].islower():
        return f"word{min(len(token), 24) // 8}"
    kinds = ["d" if c.isdigit() else "l" if c.isalpha() else c for c in token[:64]]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False))
    return f"{''.join(k for k, _ in groupby(kinds))[:6]}|{min(len(token), 64) // 8}|{min(changes, 12) // 3}"


def features(token: str, words: frozenset[str]) -> tuple[list[str], list[str]]:
    """What a token says about its own tag, and what it says about its neighbours' tags.

    Of neighbouring words only those in ``words`` count by name, all others by their shape.
    """
    core = token.strip(_EDGES)
    own = [
        f"shape {shape(core)}",
        f"edges {token[:1] in _EDGES} {token[-1:] in _EDGES}",
        f"digits {sum(map(str.isdigit, core)) * 4 // max(len(core), 1)} {min(len(core), 40) // 5}",
    ]
    name = core.lower()
    return own, [f"word {name if name in words else shape(core)}", f"last {token[-1:] if not token[-1:].isalnum() else ''}"]


def _row(feature: str) -> int:
    return xxhash.xxh32_intdigest(feature.encode("utf-8", "replace")) % ROWS


def token_rows(token: str, words: frozenset[str]) -> tuple[list[int], list[int], list[int]]:
    """Weight rows that a token adds to its own scores, to those of the next token and to those of the one before."""
    own, near = features(token, words)
    return [_row(x) for x in own], [_row(f"after {x}") for x in near], [_row(f"before {x}") for x in near]


class SecretField:
    """Weights of the conditional random field."""

    def __init__(self) -> None:
        self.weights = np.zeros((ROWS, LABELS))
        self.moves = np.zeros((LABELS, LABELS))
        self.words: frozenset[str] = frozenset()  # words that stand beside secrets

    def chain(self, tokens: list[str], assigns: bool) -> list[list[int]]:
        """The weight rows behind each token's scores."""
        rows = [token_rows(t, self.words) for t in tokens]
        file = [_row(f"file assigns {assigns}")]
        return [
            own + file + (rows[i - 1][1] if i else []) + (rows[i + 1][2] if i + 1 < len(rows) else [])
            for i, (own, _, _) in enumerate(rows)
        ]

    def fit(self, chains: list[tuple[list[list[int]], list[int]]], passes: int = 6, rate: float = 0.3) -> None:
        """Raise the likelihood of the tags, chain by chain (Adagrad), with expectations by forward-backward."""
        seen, seen_moves, order = np.full_like(self.weights, 0.1), np.full_like(self.moves, 0.1), np.random.default_rng(5)
        for _ in range(passes):
            for c in order.permutation(len(chains)):
                rows, tags = chains[c]
                scores = np.array([self.weights[r].sum(axis=0) for r in rows])
                ahead, back = scores.copy(), np.zeros_like(scores)
                for i in range(1, len(rows)):
                    ahead[i] += np.logaddexp.reduce(ahead[i - 1][:, None] + self.moves, axis=0)
                for i in range(len(rows) - 2, -1, -1):
                    back[i] = np.logaddexp.reduce(self.moves + scores[i + 1] + back[i + 1], axis=1)
                total = np.logaddexp.reduce(ahead[-1])
                wrong = np.exp(ahead + back - total)
                wrong[np.arange(len(tags)), tags] -= 1
                for r, gradient in zip(rows, wrong, strict=True):
                    seen[r] += gradient**2
                    self.weights[r] -= rate * gradient / np.sqrt(seen[r])
                pairs = np.zeros_like(self.moves)
                for i in range(1, len(rows)):
                    pairs += np.exp(ahead[i - 1][:, None] + self.moves + scores[i] + back[i] - total)
                    pairs[tags[i - 1], tags[i]] -= 1
                seen_moves += pairs**2
                self.moves -= rate * pairs / np.sqrt(seen_moves)

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The best tags (Viterbi) of a chain between outside tokens."""
        best, came = scores[0] + self.moves[0], []
        for row in scores[1:]:
            through = best[:, None] + self.moves
            came.append(through.argmax(axis=0))
            best = through.max(axis=0) + row
        tags = [int((best + self.moves[:, 0]).argmax())]
        for step in reversed(came):
            tags.append(int(step[tags[-1]]))
        return np.array(tags[::-1])


class TokenKinds(dict):
    """The kind of each token met so far, up to ``limit`` tokens; tokens of one kind have equal scores."""

    def __init__(self, field: SecretField, limit: int):
        super().__init__()
        self.field, self.limit = field, limit
        self.kinds: dict[tuple, int] = {}
        self.scores = np.zeros((256, 3 * LABELS))

    def __missing__(self, token: str) -> int:
        core = token.strip(_EDGES)
        if core.isalpha() and core[1:].islower() and core.lower() not in self.field.words:
            kind = (min(len(core), 40), token[0] in _EDGES, token[-1] if token[-1] in _EDGES else "")
        else:
            kind = tuple(map(tuple, features(token, self.field.words)))
        if kind not in self.kinds:
            if len(self.kinds) == len(self.scores):
                self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
            rows = token_rows(token, self.field.words)
            self.scores[len(self.kinds)] = np.concatenate([self.field.weights[r].sum(axis=0) for r in rows])
            self.kinds[kind] = len(self.kinds)
        if len(self) >= self.limit:
            self.clear()
        self[token] = number = self.kinds[kind]
        return number


class SecretTagger:
    """Tags whole texts."""

    def __init__(self, field: SecretField, limit: int = 500_000):
        self.field, self.kinds = field, TokenKinds(field, limit)
        self.file = {a: field.weights[_row(f"file assigns {a}")] for a in (False, True)}
        # A token whose lead for outside exceeds what its two transitions can add to another tag is outside on the best path.
        moves = field.moves
        gain = moves[:, :, None] + moves[None] - moves[:, :1, None] - moves[None, :1]  # before, at and after the token
        self.sure = float(gain.max())

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Start and end of every secret that the best tags name, without the marks around it."""
        tokens = text.split()
        if not tokens:
            return []
        numbers = np.fromiter(map(self.kinds.__getitem__, tokens), np.int64, len(tokens))
        parts = self.kinds.scores[numbers]
        scores = parts[:, :LABELS] + self.file[has_assigns(text)]
        scores[1:] += parts[:-1, LABELS : 2 * LABELS]
        scores[:-1] += parts[1:, 2 * LABELS :]
        open_ = np.flatnonzero(scores[:, 0] - np.maximum(scores[:, 1], scores[:, 2]) <= self.sure)
        if not len(open_):
            return []
        places, found = None, []
        for run in np.split(open_, np.flatnonzero(np.diff(open_) > 1) + 1):
            tags = self.field.decode(scores[run])
            if not tags.any():
                continue
            places = places or [m.span() for m in _TOKEN.finditer(text)]
            begins = np.flatnonzero((tags == 1) | (tags == 2) & (np.concatenate([[0], tags[:-1]]) == 0))
            for i in begins:
                end = i + 1
                while end < len(tags) and tags[end] == 2:
                    end += 1
                start, stop = places[run[i]][0], places[run[end - 1]][1]
                while start < stop and text[start] in _EDGES:
                    start += 1
                while start < stop and text[stop - 1] in _EDGES:
                    stop -= 1
                if start < stop:
                    found.append((start, stop))
        return found


def has_assigns(text: str) -> bool:
    """Whether a text may hold settings."""
    return "=" in text


def tagged_tokens(text: str) -> tuple[list[str], list[int]]:
    """A text's tokens with the tags that the pattern matches give them; of an assignment the value is the secret."""
    places = [m.span() for m in _TOKEN.finditer(text)]
    tags = [0] * len(places)
    for kind, start, end in pattern_spans(text):
        hit = [i for i, (a, b) in enumerate(places) if a < end and b > (end - 1 if kind == "assign" else start)]
        for i in hit:
            tags[i] = max(tags[i], 1 if i == hit[0] else 2)
    return [text[a:b] for a, b in places], tags


def train_field(docs: DataFrame, most: int = 200, window: int = 8, most_chars: int = 50_000) -> SecretField:
    """Fit the field to pattern matches in up to ``most`` documents with one and as many without, drawn by
    the hash of their id. Only texts of up to ``most_chars`` characters are drawn, so the driver's memory stays bounded.

    Each match gives a chain of the ``window`` tokens on either side; documents without a match give such a chain from
    their middle. Without any match all tokens count as outside.
    """
    texts = docs.select("doc_id", text_or_empty("text").alias("text")).where(F.length("text") <= most_chars)
    likely = F.col("text").rlike(_ANY)
    sample = texts.withColumn("likely", likely)
    drawn = [sample.where(F.col("likely") == y).orderBy(F.xxhash64("doc_id"), "text").limit(most).toPandas()["text"].tolist() for y in (True, False)]
    tagged = [tagged_tokens(text) for some in drawn for text in some]
    field, beside = SecretField(), Counter()
    for tokens, tags in tagged:
        beside.update(tokens[j].strip(_EDGES).lower() for i, tag in enumerate(tags) if tag for j in (i - 2, i - 1, i + 1) if 0 <= j < len(tags))
    field.words = frozenset(word for word, n in beside.items() if n > 2 and word.isalpha())
    chains = []
    for tokens, tags in tagged:
        for middle in [i for i, tag in enumerate(tags) if tag == 1] or [len(tokens) // 2]:
            near = slice(max(0, middle - window), middle + window + 1)
            if tokens[near]:
                chains.append((field.chain(tokens[near], "=" in "".join(tokens)), tags[near]))
    if chains:
        field.fit(chains)
    return field


def is_covered(start: int, end: int, spans: list[Span]) -> bool:
    """Whether the spans, which are in order of their start, hold every character from ``start`` to ``end``."""
    for _, a, b in spans:
        if a <= start < b:
            start = b
    return start >= end


def secret_spans(field: SecretField, text: str = "text", known: int = 500_000) -> Column:
    """All secrets of the text column: an array of (kind, start, end), by start, then kind; ends are exclusive.

    Positions count code points. ``field`` is the kind of the spans that the field finds; those that lie wholly within
    pattern matches are left to them, while one that reaches further overlaps them. A null text has none.
    Each worker remembers up to ``known`` tokens.
    """
    sent = SparkSession.getActiveSession().sparkContext.broadcast(field)  # a fixed size, whatever the data

    @F.pandas_udf("array<struct<kind: string, start: long, end: long>>")
    def find(many: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tagger = SecretTagger(sent.value, known)
        for texts in many:
            found = []
            for x in texts:
                fixed = pattern_spans(x)
                more = [("field", a, b) for a, b in tagger.spans(x) if not is_covered(a, b, fixed)]
                spans = sorted(fixed + more, key=lambda s: (s[1], (*KINDS, "field").index(s[0])))
                found.append([{"kind": k, "start": a, "end": b} for k, a, b in spans])
            yield pd.Series(found, dtype=object)

    return find(text_or_empty(text))


def without_secrets(docs: DataFrame, field: SecretField, mark: str = "[secret]", known: int = 500_000) -> DataFrame:
    """The documents with every secret replaced by ``mark``; all rows and columns stay."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, some in zip(texts, spans, strict=True):
            parts, at = [], 0
            for start, end in sorted((x["start"], x["end"]) for x in some):
                if start >= at:
                    parts += [text[at:start], mark]
                at = max(at, end)
            out.append("".join([*parts, text[at:]]))
        return pd.Series(out, dtype=object)

    marked = docs.withColumn("_secrets", secret_spans(field, known=known))
    has_any = F.size("_secrets") > 0
    marked = marked.withColumn("text", F.when(has_any, masked(text_or_empty("text"), F.col("_secrets"))).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        marked = marked.withColumn("n_chars", F.when(has_any, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
    return marked.select(*docs.columns)


def corpus_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, the hash of the pattern matches and all spans as text."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", secret_spans(train_field(docs)).alias("found"))
    line = F.array_join(F.transform("found", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.array_join(F.transform(F.filter("found", lambda s: s["kind"] != "field"), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in KINDS), F.sha2(base, 256).alias("base_sha256"), line.alias("spans"))
