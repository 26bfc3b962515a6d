"""Find secrets in texts: fixed patterns, and a linear-chain conditional random field.

The field tags the tokens of each run of non-space characters as secret begin, inside or outside, from
their shape, the words before them and what the whole text looks like.  White space ends a secret, so
decoding run by run gives the best tags of the whole text.  Plain words are not decoded: a run needs a digit,
mixed capitals, or a keyword or sign before or in it.
The field learns from the secrets that the patterns find in a sample of the texts.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikitally.llm.common import map_batches

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Kinds of spans in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "tagged")

#: Words that announce a secret.
KEYWORDS = re.compile(r"passw|passwd|pwd|secret|token|key|auth|credential|bearer", re.IGNORECASE)
_DIGIT = re.compile(r"[0-9]")
_RUN = re.compile(r"\S+")
_MIXED = re.compile(r"[a-z][A-Z]")
#: Capitals within a word, or a value after a sign.
_TELLING = re.compile(r"[a-z][A-Z]|[=:][\"']?[A-Za-z0-9+/_-]")
_SIGNS = ("=", ":", '"', "'")
#: Shortest run that is decoded after a keyword or sign, as short as the values that the patterns take.
SHORTEST = 6
_TOKEN = re.compile(r"[A-Za-z0-9+/_-]+|[^A-Za-z0-9+/_-]")
OUTSIDE, BEGIN, INSIDE = range(3)
#: An inside tag only follows a begin or inside tag.
FORBIDDEN = -1e6
#: Different runs with a secret, and as many without, that a field is fitted to.
MAX_SHAPES = 2_000

FEATURES = ("bias", "mark", "letters", "digits", "hex", "capitals", "mixed", "short", "medium", "long",
            "changes", "after_sign", "after_keyword", "before_mark", "file_digits", "file_signs", "mixed_letters")
_INDEX = {name: i for i, name in enumerate(FEATURES)}


def patterns(text: str) -> list[tuple[int, str, int, int]]:
    """(start, kind, end, start of the secret itself) of all pattern matches."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), "assign", m.end(), m.start(2)) for m in ASSIGN.finditer(text)
                  if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), "access", m.end(), m.start()) for m in ACCESS.finditer(text)]
    found += [(m.start(), "hex", m.end(), m.start()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[1])))


def _shape(token: str) -> list[str]:
    if not token[0].isascii() or not (token[0].isalnum() or token[0] in "+/_-"):
        return ["mark"]
    digit = bool(_DIGIT.search(token))
    size = "short" if len(token) < 12 else "medium" if len(token) < 17 else "long"
    if not digit:
        return ["letters", size, *["mixed_letters"] * bool(_MIXED.search(token))]
    kind = ("digits" if token.isdigit() else "hex" if re.fullmatch("[0-9a-f]+", token)
            else "capitals" if re.fullmatch("[0-9A-Z]+", token) else "mixed")
    changes = len(re.findall("[0-9]+", token)) > 2
    return [kind, size, *["changes"] * changes]


def runs(text: str) -> list[tuple[list[tuple[int, int]], list[tuple[int, ...]]]]:
    """Token places and features of every run that may hold a secret."""
    file = [name for name, on in (("file_digits", len(_DIGIT.findall(text)) * 10 > len(text)),
                                  ("file_signs", text.count("=") * 200 > len(text))) if on]
    announced = bool(KEYWORDS.search(text))
    found, last_word, near = [], "", 0  # near: for how many words a keyword still counts
    for run in _RUN.finditer(text):
        word = run[0]
        keyword = near > 0
        own = announced and bool(KEYWORDS.search(word))
        if len(word) >= SHORTEST and (keyword or own or last_word[-1:] in _SIGNS or _TELLING.search(word)
                                      or (len(word) >= 8 and _DIGIT.search(word))):
            tokens = [(m.start() + run.start(), m.end() + run.start()) for m in _TOKEN.finditer(word)]
            features, last = [], last_word
            for k, (a, b) in enumerate(tokens):
                names = ["bias", *_shape(text[a:b]), *file]
                if last[-1:] in _SIGNS:
                    names.append("after_sign")
                if keyword:
                    names.append("after_keyword")
                if k + 1 < len(tokens) and not text[b].isalnum():
                    names.append("before_mark")
                features.append(tuple(_INDEX[n] for n in names))
                last = text[a:b]
                keyword = keyword or bool(KEYWORDS.search(last))
            found.append((tokens, features))
        near = 3 if own and KEYWORDS.search(word[-40:]) else near - 1
        last_word = word
    return found


@dataclass(frozen=True)
class Field:
    """Score of each (feature, tag), and of each (tag, next tag)."""

    emit: np.ndarray
    move: np.ndarray

    def tags(self, features: list[tuple[int, ...]]) -> list[int]:
        """The best tags of one run, by Viterbi decoding."""
        scores = np.array([self.emit[list(f)].sum(axis=0) for f in features])
        best, back = scores[0] + [0, 0, FORBIDDEN], []
        for row in scores[1:]:
            ways = best[:, None] + self.move
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + row
        path = [int(best.argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return path[::-1]


def fit(examples: Counter, steps: int = 150, rate: float = 0.5, decay: float = 1e-3) -> Field:
    """Fit a field to counted (features, tags) runs by gradient ascent on their likelihood.

    Without any secret among the examples the field tags nothing.
    """
    emit, move = np.zeros((len(FEATURES), 3)), np.zeros((3, 3))
    move[OUTSIDE, INSIDE] = FORBIDDEN
    emit[0, OUTSIDE] = 1.0
    if not any(BEGIN in tags for _, tags in examples):
        return Field(emit, move)
    total = sum(examples.values())
    past_emit, past_move = np.full_like(emit, 1e-8), np.full_like(move, 1e-8)
    for _ in range(steps):
        up_emit, up_move = -decay * emit, -decay * np.where(move > FORBIDDEN / 2, move, 0)
        for (features, tags), n in examples.items():
            share = n / total
            scores = np.array([emit[list(f)].sum(axis=0) for f in features])
            scores[0, INSIDE] += FORBIDDEN
            ahead, behind = [scores[0]], [np.zeros(3)]
            for row in scores[1:]:
                ahead.append(np.logaddexp.reduce(ahead[-1][:, None] + move, axis=0) + row)
            for row in scores[:0:-1]:
                behind.insert(0, np.logaddexp.reduce(move + row + behind[0], axis=1))
            norm = np.logaddexp.reduce(ahead[-1])
            for k, f in enumerate(features):
                off = -np.exp(ahead[k] + behind[k] - norm)
                off[tags[k]] += 1
                up_emit[list(f)] += share * off
                if k:
                    up_move -= share * np.exp(ahead[k - 1][:, None] + move + scores[k] + behind[k] - norm)
                    up_move[tags[k - 1], tags[k]] += share
        past_emit += up_emit ** 2
        past_move += up_move ** 2
        emit += rate * up_emit / np.sqrt(past_emit)
        move += rate * up_move / np.sqrt(past_move)
        move[OUTSIDE, INSIDE] = FORBIDDEN
    return Field(emit, move)


def labelled_runs(text: str) -> list[tuple[tuple, tuple]]:
    """Runs of a text with the tags that the patterns give them.

    Each run comes a second time without the keyword before it, so that the field also learns from shape.
    A word of mixed capitals after a keyword that no pattern matches may well be a secret, so it is left out.
    """
    secret = [(inner, end) for _, _, end, inner in patterns(text)]
    blind = {_INDEX["after_keyword"], _INDEX["after_sign"]}
    open_case = {_INDEX["after_keyword"], _INDEX["mixed_letters"]}
    found = []
    for tokens, features in runs(text):
        tags, last = [], OUTSIDE
        for a, b in tokens:
            inside = any(s <= a and b <= e for s, e in secret)
            last = (INSIDE if last else BEGIN) if inside else OUTSIDE
            tags.append(last)
        if BEGIN not in tags and any(open_case <= set(f) for f in features):
            continue
        found.append((tuple(features), tuple(tags)))
        found.append((tuple(tuple(i for i in f if i not in blind) for f in features), tuple(tags)))
    return found


def examples(docs: DataFrame, key: str = "doc_id", text: str = "text", max_docs: int = 20_000,
             max_shapes: int = MAX_SHAPES) -> Counter:
    """Weighted labelled runs of about ``max_docs`` texts, or all if there are fewer; the hash of the key picks them.

    Of runs with a secret, and of those without, up to ``max_shapes`` different ones stay each.  Beyond that
    a priority sample is drawn: frequent runs are likelier to stay, and the weights make up for those that go.
    """
    share = min(1.0, max_docs / max(1, docs.count()))
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000))
    sample = docs.where(draw < int(share * 1_000_000)).select(F.col(text).cast("string").alias("text"))

    def prepare():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            counts = Counter(x for t in batch.column(0).to_pylist() for x in labelled_runs(t or "") if len(x[1]) <= 50)
            return pa.RecordBatch.from_arrays(
                [pa.array([repr(x) for x in counts], pa.string()), pa.array([BEGIN in x[1] for x in counts], pa.bool_()),
                 pa.array(list(counts.values()), pa.int64())], ["run", "secret", "n"])
        return work

    # Runs of the same shape are counted together, so that little reaches the fit.
    found = map_batches(sample, prepare, "run string, secret boolean, n long").groupBy("run", "secret").agg(F.sum("n").alias("n"))
    chance = (F.pmod(F.xxhash64("run", F.lit("shape")), F.lit(1 << 40)) + 1) / F.lit(float(1 << 40))
    found, kept = found.withColumn("priority", F.col("n") / chance).persist(), Counter()
    for secret in (True, False):
        rows = found.where(F.col("secret") == secret).orderBy(F.desc("priority"), "run").limit(max_shapes + 1).collect()
        least = rows[max_shapes].priority if len(rows) > max_shapes else 0
        kept.update({_parsed(r.run): max(r.n, least) for r in rows[:max_shapes]})
    found.unpersist()
    return kept


def train(docs: DataFrame, key: str = "doc_id", text: str = "text", max_docs: int = 20_000) -> Field:
    """Fit a field on the examples of about ``max_docs`` texts."""
    return fit(examples(docs, key, text, max_docs))


def _parsed(run: str) -> tuple:
    import ast

    return ast.literal_eval(run)


def spans(text: str, field: Field) -> list[tuple[int, str, int]]:
    """(start, kind, end) of all secrets: every pattern match, and tagged ones that touch none."""
    base = [(a, kind, b) for a, kind, b, _ in patterns(text)]
    more = []
    for tokens, features in runs(text):
        start = None
        for (a, b), tag in zip([*tokens, (0, 0)], [*field.tags(features), OUTSIDE], strict=True):
            if start is not None and tag != INSIDE:
                more.append((start, "tagged", end))
                start = None
            if tag == BEGIN:
                start = a
            end = b
    more = [s for s in more if not any(a < s[2] and s[0] < b for a, _, b in base)]
    return sorted(base + more, key=lambda s: (s[0], KINDS.index(s[1])))


def find_secrets(docs: DataFrame, field: Field, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``secrets``, an array of (kind, start, end), of every whole text.

    Places count code points and ends are exclusive; null and empty texts have an empty array.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    rows = docs.select(*keep, F.col(text).cast("string").alias("_searched_text"))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def prepare():
        fitted = shared.value

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [[{"kind": k, "start": a, "end": b} for a, k, b in spans(t or "", fitted)]
                     for t in batch.column(len(keep)).to_pylist()]
            return pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(found, kind)], [*keep, "secrets"])
        return work

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop("_searched_text").schema)
    return map_batches(rows, prepare, f"{fields}, secrets array<struct<kind: string, start: bigint, end: bigint>>")
