"""Chat transcripts in one canonical form, with roles recovered by a hidden Markov model.

A transcript is plain text whose speakers are marked in many ways, or not at all.  Each
line shows a marker (the word before a colon, or after hashes or in brackets) and a few
features of its text.  The hidden state is the line's speaker and whether the line opens a
turn.  Probabilities are counted on transcripts whose roles are known; Viterbi's algorithm
then finds the likeliest states of a whole transcript, and its turns are rendered with one
marker style.

Defined results: a null or empty transcript has no turns and renders as an empty text;
unknown markers stay part of the text; repeated rows are parsed alike; an empty table
gives no rows; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.words import slices

ROLES = ("system", "user", "assistant")
#: Speaker names that transcripts use, by the kind of marker they are counted as.
NAMES = {"system": "system", "instruction": "system", "instructions": "system", "context": "system",
         "user": "user", "human": "user", "question": "user", "q": "user", "customer": "user", "prompt": "user", "me": "user",
         "assistant": "assistant", "ai": "assistant", "bot": "assistant", "answer": "assistant", "a": "assistant", "agent": "assistant",
         "response": "assistant", "gpt": "assistant", "model": "assistant"}
MARKER = re.compile(r"\s*(?:#{1,6}\s*|\*\*|\[|<\|)?([A-Za-z]{1,12})(?:\|>|\]\s*:?|\*\*\s*:?|:\s?\**|\s*$) ?")
STATES = [(r, opens) for r in ROLES for opens in (True, False)]


def read_line(line: str) -> tuple[str, str, str, str]:
    """A line's marker kind, its text class, the text without the marker, and the marker."""
    found = MARKER.match(line)
    kind = NAMES.get(found[1].lower(), "") if found else ""
    if kind and found[0].strip() == found[1]:  # a bare word is a marker only where it stands alone
        kind = kind if len(line.split()) == 1 and len(found[1]) > 3 else ""
    text = line[found.end():] if kind else line
    words = len(text.split())
    shape = "empty" if not words else "asks" if text.rstrip().endswith("?") else "short" if words < 12 else "long"
    return kind or "none", shape, text, found[0].strip() if kind else ""


def read_lines(transcript: str) -> list[tuple[str, str, str, str]]:
    """All lines of a transcript.  A speaker keeps one marker throughout, the most frequent
    (at a tie the first); names marked otherwise belong to the text, as in a quoted quiz."""
    lines = [read_line(x) for x in transcript.split("\n")]
    seen: dict[str, dict[str, int]] = {}
    for kind, _, _, marker in lines:
        seen.setdefault(kind, {})[marker] = seen.get(kind, {}).get(marker, 0) + 1
    usual = {kind: max(markers, key=markers.get) for kind, markers in seen.items()}
    return [(kind if marker == usual[kind] else "none", *rest, marker) for kind, *rest, marker in lines]


def fit_roles(lines: DataFrame) -> tuple[np.ndarray, np.ndarray, dict, dict]:
    """Count a model on ``lines`` (line, role, opens, before): ``before`` is the state of
    the line before as ``role/opens``, null at a transcript's start.

    Returns log probabilities: start, transitions, and of each state's markers and shapes.
    """

    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = [read_line(x or "") for x in batch.column("line").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([s[0] for s in seen], pa.string()), pa.array([s[1] for s in seen], pa.string()),
                                              batch.column("state"), batch.column("before")], names=["kind", "shape", "state", "before"])

    state = F.concat_ws("/", "role", F.col("opens").cast("string"))
    rows = (lines.where(F.col("role").isin(*ROLES)).select("line", state.alias("state"), "before")
            .mapInArrow(observe, "kind string, shape string, state string, before string")
            .groupBy("kind", "shape", "state", "before").count().collect())  # at most 700 combinations
    names = {f"{r}/{str(o).lower()}": i for i, (r, o) in enumerate(STATES)}
    start, move = np.full(len(STATES), 0.5), np.full((len(STATES), len(STATES)), 0.5)
    start[1::2] = 0.01
    kinds = {k: np.full(len(STATES), 0.1) for k in (*ROLES, "none")}
    shapes = {k: np.full(len(STATES), 0.5) for k in ("empty", "asks", "short", "long")}
    for r in rows:
        s, n = names[r["state"]], r["count"]
        if r["before"] in names:
            move[names[r["before"]], s] += n
        else:
            start[s] += n
        kinds[r["kind"]][s] += n
        shapes[r["shape"]][s] += n
    share = lambda table: {k: np.log(v / sum(table.values())) for k, v in table.items()}
    return np.log(start / start.sum()), np.log(move / move.sum(axis=1, keepdims=True)), share(kinds), share(shapes)


def viterbi(model, lines: list[tuple[str, str, str, str]]) -> list[int]:
    """The likeliest state of every line."""
    start, move, kinds, shapes = model
    best, back = start, []
    for i, (kind, shape, *_) in enumerate(lines):
        if i:
            total = best[:, None] + move
            back.append(total.argmax(axis=0))
            best = total.max(axis=0)
        best = best + kinds[kind] + shapes[shape]
    path = [int(best.argmax())]
    for step in reversed(back):
        path.append(int(step[path[-1]]))
    return path[::-1]


def parse_turns(model, transcript: str) -> list[tuple[str, str]]:
    """The turns of one transcript as (role, text).  Only a marker that opens a turn is taken
    away; every other line stays as it is, indentation included."""
    if not transcript.strip():
        return []
    lines = read_lines(transcript)
    turns: list[tuple[str, list[str]]] = []
    for whole, (kind, _, text, _), state in zip(transcript.split("\n"), lines, viterbi(model, lines)):
        role, opens = STATES[state]
        first = opens or not turns or turns[-1][0] != role
        if first:
            turns.append((role, []))
        turns[-1][1].append(text if first and kind == role else whole)
    return [(role, "\n".join(parts).strip("\n")) for role, parts in turns]


def render(turns: list[tuple[str, str]]) -> str:
    """Turns in the canonical form."""
    return "".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in turns)


def format_chats(transcripts: DataFrame, model) -> DataFrame:
    """``conv_id, roles, chat`` for each row of ``transcripts`` (conv_id, text)."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in slices(whole, "text")):
            turns = [parse_turns(model, t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("conv_id"), pa.array([[r for r, _ in t] for t in turns], pa.list_(pa.string())),
                pa.array([render(t) for t in turns], pa.string())], names=["conv_id", "roles", "chat"])

    return (transcripts.selectExpr("cast(conv_id as long) conv_id", "coalesce(text, '') text")
            .mapInArrow(parse, "conv_id long, roles array<string>, chat string"))
