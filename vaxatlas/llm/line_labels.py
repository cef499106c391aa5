"""Quality rules on lines: a linear-chain conditional random field labels each
line of a text as content or boilerplate.

Every line is described by a few counts (symbols, letter cases, repeated
words, ...).  Viterbi decoding finds the likeliest sequence of labels, so a
line is judged together with its neighbours; the share of a text's words that
stand in content lines decides whether the text is kept.  The field is trained
on a bounded sample of labelled documents, whose lines all take the document's
label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxatlas.llm.shared import text_chunks

SYMBOLS = b"#*$%&|<>"
#: Byte classes counted in a line.
LOWER, UPPER, DIGIT, SPACE, NEWLINE, SYMBOL, MARK, LEAD, CONTINUATION, OTHER = range(10)
FEATURES = ("one", "symbols", "upper", "digits", "marks", "repeated", "same_as_last", "short", "word_length", "seen")

#: Lines of a training sequence, and the default bound on training documents.
PIECE = 24
SAMPLE_ROWS = 800
#: Lines of a training document that are learned from, at most.
SAMPLE_LINES = 100 * PIECE

#: Limits of the fixed rules.
LEAST_WORDS = 50
MOST_REPEATED = 0.5


def _classes() -> bytes:
    table = bytearray([OTHER]) * 256
    table[ord("a") : ord("z") + 1] = bytes([LOWER]) * 26
    table[ord("A") : ord("Z") + 1] = bytes([UPPER]) * 26
    table[ord("0") : ord("9") + 1] = bytes([DIGIT]) * 10
    table[0x80:0xC0] = bytes([CONTINUATION]) * 0x40
    table[0xC0:] = bytes([LEAD]) * 0x40
    for marks, kind in ((b" \t\v\f\r", SPACE), (b"\n", NEWLINE), (SYMBOLS, SYMBOL), (b"!?=_@~^+", MARK)):
        for c in marks:
            table[c] = kind
    return bytes(table)


CLASSES = _classes()


def repeated_words(words: list[bytes]) -> np.ndarray:
    """Marks the words that stand in a three-word window found at least twice."""
    n = len(words)
    marked = np.zeros(n, bool)
    if n < 4:
        return marked
    ids = dict(zip(words, range(n), strict=True))
    w = np.fromiter(map(ids.__getitem__, words), np.int64, n)
    pairs = w[:-1] * n + w[1:]
    if n >= 1 << 21:  # three ids no longer fit into 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * n + w[2:]
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    again = counts[which] > 1
    for shift in range(3):
        marked[shift : n - 2 + shift] |= again
    return marked


@dataclass
class TextLines:
    """Counts of one text, and a row of features for each line with a word."""

    n_words: int = 0
    word_chars: int = 0
    n_symbols: int = 0
    n_dup_lines: int = 0
    n_repeat_words: int = 0
    words: np.ndarray = field(default_factory=lambda: np.zeros(0))
    features: np.ndarray = field(default_factory=lambda: np.zeros((0, len(FEATURES))))


def read_lines(text: bytes) -> TextLines:
    words = text.split()
    if not words:
        return TextLines()
    lines = text.split(b"\n")
    codes = np.frombuffer(text.translate(CLASSES), np.uint8)
    ends = np.append(np.flatnonzero(codes == NEWLINE), len(codes))
    line_of = np.repeat(np.arange(len(lines)), np.diff(ends, prepend=-1))[: len(codes)]
    counts = np.bincount(line_of * 10 + codes, minlength=len(lines) * 10).reshape(-1, 10)
    n = np.fromiter((len(x.split()) for x in lines), np.int64, len(lines))
    word_line = np.repeat(np.arange(len(lines)), n)
    repeated = repeated_words(words)
    same = np.fromiter(map(bytes.__eq__, words[1:], words), bool, len(words) - 1)

    seen: set[bytes] = set()
    dup = np.zeros(len(lines), bool)
    for i in np.flatnonzero(n):
        dup[i] = lines[i] in seen
        seen.add(lines[i])

    total = counts.sum(0)
    chars = total.sum() - total[CONTINUATION]
    full = n > 0
    c, w = counts[full].astype(float), n[full]
    letters = np.maximum(c[:, [LOWER, UPPER, LEAD]].sum(1), 1)
    size = np.maximum(c.sum(1) - c[:, CONTINUATION] - c[:, SPACE] - c[:, NEWLINE], 1)
    per_line = lambda marks, at: np.bincount(at[marks], minlength=len(lines))[full] / w
    features = np.column_stack(
        [
            np.ones(len(w)),
            np.sqrt(c[:, SYMBOL] / size),
            c[:, UPPER] / letters,
            c[:, DIGIT] / size,
            np.sqrt(c[:, MARK] / size),
            per_line(repeated, word_line),
            per_line(same, word_line[1:]),
            1 / w,
            np.minimum(size / w, 20) / 20,
            dup[full],
        ]
    )
    return TextLines(
        len(words), int(chars - total[SPACE] - total[NEWLINE]), int(total[SYMBOL]), int(dup.sum()), int(repeated.sum()), w, features
    )


@dataclass(frozen=True)
class LineField:
    """A two-label linear-chain field: 0 is boilerplate, 1 is content."""

    weights: np.ndarray  # features x labels
    moves: np.ndarray  # label before x label

    def content(self, features: np.ndarray) -> np.ndarray:
        """The likeliest labels of a sequence of lines, by Viterbi decoding;
        ties go to content."""
        own = (features @ self.weights).tolist()
        (a, b), (c, d) = self.moves.tolist()
        zero, one = own[0]
        back = []
        for x, y in own[1:]:
            from_zero, from_one = zero + a, one + c
            to_zero, to_one = zero + b, one + d
            back.append((from_one >= from_zero, to_one >= to_zero))
            zero, one = max(from_zero, from_one) + x, max(to_zero, to_one) + y
        label = one >= zero
        labels = [label]
        for step in reversed(back):
            label = step[label]
            labels.append(label)
        return np.array(labels[::-1], bool)


def train(texts: list[TextLines], labels: list[int], steps: int = 80, rate: float = 0.5, decay: float = 1e-3) -> LineField:
    """Maximum likelihood by gradient ascent, all sequences side by side; long
    texts count as several sequences of up to ``PIECE`` lines.

    Without both labels in the sample, the field calls every line content.
    """
    known = [
        (t.features[at : at + PIECE], int(y))
        for t, y in zip(texts, labels, strict=True)
        for at in range(0, len(t.features), PIECE)
    ]
    weights, moves = np.zeros((len(FEATURES), 2)), np.zeros((2, 2))
    if len({y for _, y in known}) < 2:
        return LineField(weights, moves)
    longest = max(len(f) for f, _ in known)
    x = np.zeros((len(known), longest, len(FEATURES)))
    there = np.zeros((len(known), longest), bool)
    for i, (f, _) in enumerate(known):
        x[i, : len(f)], there[i, : len(f)] = f, True
    y = np.array([y for _, y in known])
    per_class = np.where(y == 1, 0.5 / (y == 1).sum(), 0.5 / (y == 0).sum()) / there.sum(1)
    truth = np.eye(2)[y][:, None, :] * there[:, :, None]
    steps_there = there[:, 1:]
    for _ in range(steps):
        own = x @ weights
        ahead, behind = np.zeros_like(own), np.zeros_like(own)
        ahead[:, 0] = own[:, 0]
        for t in range(1, longest):
            ahead[:, t] = np.where(there[:, t, None], np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1) + own[:, t], ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            behind[:, t] = np.where(there[:, t + 1, None], np.logaddexp.reduce(moves + (own[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2), 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        single = np.exp(ahead + behind - total[:, None, None]) * there[:, :, None]
        double = np.exp(ahead[:, :-1, :, None] + moves + (own + behind)[:, 1:, None, :] - total[:, None, None, None]) * steps_there[:, :, None, None]
        up = np.einsum("ntf,ntk,n->fk", x, truth - single, per_class)
        expected = np.einsum("ntab,n->ab", double, per_class)
        held = np.diag([(steps_there.sum(1) * per_class)[y == k].sum() for k in (0, 1)])
        weights += rate * 10 * (up - decay * weights)
        moves += rate * (held - expected - decay * moves)
    return LineField(weights, np.clip(moves, -2, 2))


def train_on(labelled: DataFrame) -> LineField:
    """Train on ``labelled`` (text, label), a table the caller has bounded.

    Only numbers reach the driver: the features of up to ``SAMPLE_LINES`` lines a text.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [read_lines(x).features[:SAMPLE_LINES].tobytes() for _, texts in text_chunks(batch) for x in texts]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(features, pa.binary())], ["label", "features"])

    known = labelled.where("label IS NOT NULL").select(F.col("label").cast("int"), "text")
    rows = known.mapInArrow(describe, "label int, features binary").collect()
    texts = [TextLines(features=np.frombuffer(r.features).reshape(-1, len(FEATURES))) for r in rows]
    return train(texts, [r.label for r in rows])


RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, content_share double, kept boolean"
)


def judge_lines(documents: DataFrame, model: LineField, least_content: float = 0.5) -> DataFrame:
    """(doc_id, counts, base_failed, content_share, kept) per row of ``documents``.

    ``base_failed``: fewer than 50 words, or over half of the words stand in
    repeated three-word windows.  Other texts are kept if content lines hold at
    least ``least_content`` of their words.  A NULL or empty text has no words
    and fails.  Repeated rows are judged each; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def verdict(text: bytes) -> tuple:
        t = read_lines(text)
        failed = t.n_words < LEAST_WORDS or t.n_repeat_words > MOST_REPEATED * t.n_words
        share = float(t.words[shared.value.content(t.features)].sum() / t.n_words) if t.n_words else 0.0
        return (
            t.n_words, t.word_chars, t.n_symbols, t.n_dup_lines, t.n_repeat_words,
            failed, share, not failed and share >= least_content,
        )

    names = [x.split()[0] for x in RESULT.split(", ")]
    kinds = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_()]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [verdict(x) for _, texts in text_chunks(batch) for x in texts]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *names])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text")).mapInArrow(judge, f"doc_id {kind}, {RESULT}")
