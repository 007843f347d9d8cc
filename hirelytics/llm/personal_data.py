"""Personal data in text: fixed patterns plus a linear-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  The random
field labels words by their shape and neighbours.  It adds what no pattern knows,
such as passwords and access keys.  It is trained from a small labelled table.
"""

from __future__ import annotations

import functools
import os
import re
import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from hirelytics.llm.batches import append_by_text
from hirelytics.sources.tables import read_table

#: Kinds in the order of the output; the first four have a fixed pattern.
KINDS = ("email", "ip", "card", "phone", "secret")
TAGS = ("other", *KINDS)
Span = tuple[str, int, int]

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
#: A name that a secret often follows.
_NAME = re.compile(r"(?i:pass(?:word|wd|phrase|code|wort)|pwd|secret|token|credential|(?:api|access|private)[ _-]?key)")
#: Where a word that may be private shows: a digit, @, = or _, long capitals, or such a name.
_TELLING = re.compile(r"[0-9@=_]|(?<![A-Z])[A-Z]{16}|" + _NAME.pattern)
#: What joins a name and its value when it stands as a word of its own.
_JOINT = re.compile(r"[:=>]+")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_NEXT = re.compile(r"[\x20\x09-\x0D]+(?=[^\x20\x09-\x0D])")
_CORE = re.compile(r"[A-Za-z0-9+/_-]{8,}")
#: The name before a value in the same word, and marks around a value that aren't part of it.
_ASSIGNED = re.compile(r"""[{\[(<,"'`]*[A-Za-z_][\w.-]*["'`]?(?::=|=>|[:=])(?=[^:=])""")
_OPENING = re.compile(r"[{\[(<]*|([^\w\s])\1{2,}")
_CLOSING = frozenset("]})>.,;:\"'`")
#: An entry of a table of contents: a word, leaders and a page number.
_LEADERS = re.compile(r"\w*+([^\w\s])\1{3,}+[0-9]*+")
#: The longest words whose features are remembered.
REMEMBERED_CHARS = 64
BLANKS = " \t\n\v\f\r"


def passes_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) << (place & 1)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, leftmost and non-overlapping for each kind.
    A match that fails its check is dropped, not retried."""
    found: list[Span] = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and _LOCAL_PART.match(text, start - 1):
            start -= 1
        end = _DOMAIN.match(text, at) if start < at else None
        if end:
            free = end.end()
            found.append(("email", start, free))
        at = text.find("@", max(free, at + 1))
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255
               for p in m.group().split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if 13 <= m.end() - m.start() <= 37:
            digits = m.group().replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_DIGIT.findall(m.group())) <= 15:
                found.append(("phone", *m.span()))
    return found


def shape(word: str) -> str:
    """The word's shape: letters to a or A, digits to 9, runs written once."""
    flat = re.sub(r"[0-9]+", "9", re.sub(r"[^\W\d_]+", lambda m: "A" if m.group().isupper()
                                          else "a", word))
    return flat if len(flat) <= 8 else "mixed" if "9" in flat else "long"


def closing_start(word: str, start: int) -> int:
    """Where the closing punctuation of a word begins: brackets, quotes and stops, and
    any other mark that stands three times or more."""
    end = len(word)
    while end > start:
        mark = word[end - 1]
        run = end
        while run > start and word[run - 1] == mark:
            run -= 1
        if mark not in _CLOSING and (
                end - run < 3 or mark == "_" or mark.isalnum() or mark.isspace()):
            break
        end = run
    return end


def secret_range(word: str) -> tuple[int, int]:
    """Where the secret stands in a word: all of the value after a name, or the word
    without the quotes and punctuation around it.  A name alone has none, nor has an entry
    of a table of contents."""
    if _LEADERS.fullmatch(word):
        return 0, 0
    assigned = _ASSIGNED.match(word)
    start = assigned.end() if assigned else 0
    start = _OPENING.match(word, start).end()
    if word[start:start + 1] in ("'", '"', "`"):
        end = word.find(word[start], start + 1)
        if end > 0:
            return start + 1, end
        start += 1
    end = closing_start(word, start)
    if not assigned and (word[end:end + 1] == ":" or word[-1] == "=") and _NAME.search(word):
        return start, start
    return (start, end) if any(c.isalnum() for c in word[start:end]) else (start, start)


def word_before(words: list[str], at: int) -> str:
    """The word before a place; with a lone = or :, also the name before that."""
    if at > 1 and _JOINT.fullmatch(words[at - 1]):
        return words[at - 2] + words[at - 1]
    return words[at - 1] if at else ""


def word_features(before: str, word: str, after: str) -> tuple[str, ...]:
    """What the random field sees of a word: its shape, make-up and neighbours.  Those of
    short words are remembered."""
    short = max(len(before), len(word), len(after)) <= REMEMBERED_CHARS
    return (_remembered if short else _features)(before, word, after)


def _features(before: str, word: str, after: str) -> tuple[str, ...]:
    digits = len(_DIGIT.findall(word))
    core = max(_CORE.findall(word), key=len, default="")
    hexed = re.fullmatch(r"[0-9a-f]+", core) is not None
    return ("any", "shape " + shape(word), f"size {min(len(word) // 4, 8)}",
            f"digits {-(-4 * digits // max(len(word), 1))}", f"count {min(digits, 20) // 4}",
            f"core {min(len(core) // 6, 5)} {hexed} {core.isupper() and core.isalnum()}",
            f"marks {'@' in word} {'=' in word} {word[:1] == '+'} {word.count('.') == 3}",
            "start " + word[:4] if word[:4].isupper() else "start",
            "before " + before.lower().strip(":=\"'")[-10:], "shape before " + shape(before),
            f"named {before[-1:] in (':', '=', '>') and _NAME.search(before) is not None} {word[-1:] in ':='}",
            "shape after " + shape(after))


@functools.lru_cache(maxsize=1 << 16)
def _remembered(before: str, word: str, after: str) -> tuple[str, ...]:
    # Few features differ, so remembered words share them.
    return tuple(map(sys.intern, _features(before, word, after)))


@dataclass(frozen=True)
class WordTagger:
    """Weights of a linear-chain conditional random field over ``TAGS``."""
    features: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray

    def evidence(self, words: list[str]) -> np.ndarray:
        """The score of each tag for each word, without its neighbours' tags."""
        out = np.zeros((len(words), len(TAGS)))
        for i, word in enumerate(words):
            seen = word_features(word_before(words, i), word,
                                 words[i + 1] if i + 1 < len(words) else "")
            out[i] = self.weights[[self.features[f] for f in seen if f in self.features]].sum(0)
        return out


def labelled_words(lines: list[str]) -> Iterator[tuple[list[str], list[int]]]:
    """Words and tags of lines in which ``[kind text]`` marks private data."""
    for line in lines:
        plain, marks = "", []
        for piece in re.split(r"(\[(?:%s) [^]]+\])" % "|".join(KINDS), line):
            if m := re.fullmatch(r"\[(\w+) ([^]]+)\]", piece):
                marks.append((TAGS.index(m[1]), len(plain), len(plain) + len(m[2])))
                piece = m[2]
            plain += piece
        words = list(_WORD.finditer(plain))
        yield ([w.group() for w in words],
               [next((k for k, a, b in marks if w.start() < b and w.end() > a), 0) for w in words])


def train_tagger(lines: list[str], rounds: int = 250) -> WordTagger:
    """Fit by gradient ascent on the labelled lines' likelihood (forward-backward)."""
    data = [(w, t) for w, t in labelled_words(lines) if w]
    names = {f: i for i, f in enumerate(dict.fromkeys(
        f for words, _ in data for i in range(len(words))
        for f in word_features(word_before(words, i), words[i],
                               words[i + 1] if i + 1 < len(words) else "")))}
    longest, count = max(len(w) for w, _ in data), len(TAGS)
    seen = np.zeros((len(data), longest, len(names)), np.float32)
    truth = np.zeros((len(data), longest, count))
    for s, (words, tags) in enumerate(data):
        for i in range(len(words)):
            for f in word_features(word_before(words, i), words[i],
                                   words[i + 1] if i + 1 < len(words) else ""):
                seen[s, i, names[f]] = 1
            truth[s, i, tags[i]] = 1
    real = truth.sum(2) > 0
    pairs = np.einsum("sia,sib->ab", truth[:, :-1], truth[:, 1:])
    weights, moves = np.zeros((len(names), count)), np.zeros((count, count))
    speed_w, speed_m = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
    for _ in range(rounds):
        local = np.exp(seen @ weights)
        step = np.exp(moves)
        ahead, back = np.ones_like(local), np.ones_like(local)
        ahead[:, 0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
        for i in range(1, longest):
            now = (ahead[:, i - 1] @ step) * local[:, i]
            ahead[:, i] = np.where(real[:, i, None], now / now.sum(1, keepdims=True), 1)
        for i in range(longest - 2, -1, -1):
            now = (back[:, i + 1] * local[:, i + 1]) @ step.T
            back[:, i] = np.where(real[:, i + 1, None], now / now.sum(1, keepdims=True), 1)
        chance = ahead * back
        chance *= real[:, :, None] / np.maximum(chance.sum(2, keepdims=True), 1e-300)
        both = (ahead[:, :-1, :, None] * step * (local * back)[:, 1:, None, :])
        both *= (real[:, 1:] / np.maximum(both.sum((2, 3)), 1e-300))[:, :, None, None]
        slope_w = np.einsum("sif,sit->ft", seen, truth - chance, optimize=True) - 0.05 * weights
        slope_m = pairs - both.sum((0, 1)) - 0.05 * moves
        speed_w, speed_m = speed_w + slope_w ** 2, speed_m + slope_m ** 2
        weights += 0.3 * slope_w / np.sqrt(speed_w)
        moves += 0.3 * slope_m / np.sqrt(speed_m)
    return WordTagger(names, weights, moves)


def viterbi(evidence: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Best tags of a batch of equally long chains (chain, place, tag).  Plain words
    surround each chain, so it begins and ends next to the tag ``other``."""
    best = evidence[:, 0] + moves[0]
    came = np.zeros(evidence.shape, np.int8)
    for i in range(1, evidence.shape[1]):
        options = best[:, :, None] + moves
        came[:, i] = options.argmax(1)
        best = options.max(1) + evidence[:, i]
    tags = np.zeros(evidence.shape[:2], np.int8)
    tags[:, -1] = (best + moves[:, 0]).argmax(1)
    for i in range(evidence.shape[1] - 1, 0, -1):
        tags[:, i - 1] = np.take_along_axis(came[:, i], tags[:, i, None].astype(int), 1)[:, 0]
    return tags


def chains(text: str) -> Iterator[list[re.Match]]:
    """Runs of neighbouring words that may be private, with one plain word on
    either side.  The word after a name such as ``password`` is one of them.  All other
    words are plain: they always have the tag ``other``, so they separate the chains."""
    run: list[re.Match] = []
    found = _TELLING.search(text)
    while found:
        start = found.start()
        while start and text[start - 1] not in BLANKS:
            start -= 1
        word = _WORD.match(text, start)
        if run and text[run[-1].end():start].strip(BLANKS):
            yield run
            run = []
        run.append(word)
        named = _NAME.search(text, word.start(), word.end())
        while named and (following := _NEXT.match(text, word.end())):
            word = _WORD.match(text, following.end())
            run.append(word)
            named = _JOINT.fullmatch(word.group()) or _NAME.search(word.group())
        found = _TELLING.search(text, word.end())
    if run:
        yield run


def neighbour(text: str, at: int, step: int) -> str:
    """The word that ends before (step -1) or begins after (step 1) a place."""
    while 0 <= at < len(text) and text[at] in BLANKS:
        at += step
    end = at
    while 0 <= end < len(text) and text[end] not in BLANKS and abs(end - at) < 24:
        end += step
    return text[at:end] if step > 0 else text[end + 1:at + 1]


def tagged_spans(texts: list[str], tagger: WordTagger) -> list[list[Span]]:
    """Spans that the random field finds in each text."""
    by_size: dict[int, list] = defaultdict(list)
    for row, text in enumerate(texts):
        for run in chains(text):
            words = [neighbour(text, run[0].start() - 1, -1), *(w.group() for w in run),
                     neighbour(text, run[-1].end(), 1)]
            by_size[len(run)].append((row, run, tagger.evidence(words)[1:-1]))
    spans: list[list[Span]] = [[] for _ in texts]
    for same in by_size.values():
        for (row, run, _), tags in zip(same, viterbi(np.stack([e for *_, e in same]), tagger.moves)):
            i = 0
            while i < len(run):
                j, secret = i, TAGS[tags[i]] == "secret"
                # Neighbouring secrets are apart; a number can go on over several words.
                while not secret and j + 1 < len(run) and tags[j + 1] == tags[i]:
                    j += 1
                if tags[i]:
                    start, end = run[i].start(), run[j].end()
                    if secret:
                        start, end = (start + x for x in secret_range(run[i].group()))
                    address = TAGS[tags[i]] != "email" or "@" in text[start:end]
                    if end > start and address:
                        spans[row].append((TAGS[tags[i]], start, end))
                i = j + 1
    return spans


def all_spans(texts: list[str], tagger: WordTagger) -> list[tuple[list[Span], list[Span]]]:
    """For each text its pattern spans, and these with the field's added.  A span of
    the field that touches a pattern's span is left out; order: kind, then start."""
    out = []
    for text, more in zip(texts, tagged_spans(texts, tagger)):
        base = pattern_spans(text)
        added = [s for s in more if all(s[2] <= b[1] or s[1] >= b[2] for b in base)] if more else []
        order = lambda s: (KINDS.index(s[0]), s[1])
        out.append((sorted(base, key=order), sorted(base + added, key=order)))
    return out


def default_tagger() -> WordTagger:
    """The random field trained from the labelled table beside this module."""
    with open(os.path.join(os.path.dirname(__file__), "labelled_private_data.txt"),
              encoding="utf-8") as file:
        return train_tagger([line.rstrip("\n") for line in file if not line.startswith("#")])


_SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()),
                               StructField("end", IntegerType())]))
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                   ("end", pa.int32())]))


def find_personal_data(docs: DataFrame, tagger: WordTagger | None = None,
                       text: str = "text") -> DataFrame:
    """``docs`` with ``pattern_spans`` and ``spans``: kind, start and end in code
    points (end exclusive).  A null or empty text has none."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger or default_tagger())

    def compute(column: pa.Array) -> list:
        both = all_spans([t or "" for t in column.to_pylist()], shared.value)
        named = [[[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in side]
                 for side in ([b for b, _ in both], [a for _, a in both])]
        return [pa.array(side, _ARROW_SPANS) for side in named]

    return append_by_text(docs, text, [StructField("pattern_spans", _SPANS),
                                       StructField("spans", _SPANS)], compute)


def mask_personal_data(docs: DataFrame, tagger: WordTagger | None = None,
                       text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets;
    of spans that overlap, the first covers both.  A null text stays null."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger or default_tagger())

    def masked(whole: str, spans: list[Span]) -> str:
        out, done = [], 0
        for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
            if start >= done:
                out += [whole[done:start], f"<{kind}>"]
            done = max(done, end)
        return "".join([*out, whole[done:]])

    def compute(column: pa.Array) -> list:
        texts = column.to_pylist()
        both = all_spans([t or "" for t in texts], shared.value)
        return [pa.array([t if t is None else masked(t, spans) if spans else t
                          for t, (_, spans) in zip(texts, both)], pa.string())]

    columns = docs.columns
    return append_by_text(docs, text, [StructField(text, StringType())], compute).select(columns)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the pattern matches,
    and all spans as text (kind:start:end, joined by commas)."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    return span_report(found.drop("text"))


def span_report(found: DataFrame) -> DataFrame:
    """Counts, digest and text of the spans of ``find_personal_data``."""
    def joined(column: str):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(kind).alias(f"n_{kind}") for kind in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(joined("pattern_spans"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))
