"""Recover who speaks in raw chat transcripts, and render the turns in one format.

A transcript is text in which turns may start with a speaker marker ("User:",
"[bot]", "Q>") or with none. Each line is one step of a hidden Markov model
whose states say which role speaks and whether the line opens a turn. Lines are
observed through their marker and a few features of their shape. All
probabilities are counts over transcripts with known roles; Viterbi decoding
then finds the most likely roles of a whole transcript, so that an unknown or
missing marker is decided by the lines around it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPEAKER_SHARE = 0.9  # a speaker's marker opens turns of one role in at least this share of its lines
SPEAKER_TURNS = 0.01  # and at least this share of that role's turns
_MARKER = re.compile(r"^[\s#*<\[(|]*([^\W\d_]{1,16})[\s*|]*[:>\])]+(?!//)[\s*]*(.*)$", re.S)


def split_marker(line: str) -> tuple[str, str]:
    """A line's speaker marker, in lower case and empty if it has none, and the rest of the line."""
    found = _MARKER.match(line)
    return (found[1].lower(), found[2]) if found else ("", line)


def _shape(line: str, before: str | None) -> int:
    """What a line looks like without its marker: after a blank line, blank, ending in a question mark."""
    return (before is None) * 8 + (before is not None and not before.strip()) * 4 + (not line.strip()) * 2 + line.rstrip().endswith("?")


@dataclass
class TranscriptModel:
    """Log-probabilities; state ``2r`` opens a turn of role ``r`` and ``2r + 1`` continues it."""

    roles: list[str]
    markers: dict[str, int]
    start: np.ndarray
    moves: np.ndarray
    marker: np.ndarray
    shape: np.ndarray
    speakers: dict[str, str]  # markers that name a speaker, with the role

    def states(self, lines: list[str]) -> list[int]:
        """The most likely state of each line."""
        score, back = None, np.zeros((len(lines), len(self.start)), np.int32)
        for i, line in enumerate(lines):
            seen = self.marker[:, self.markers.get(split_marker(line)[0], 1)] + self.shape[:, _shape(line, lines[i - 1] if i else None)]
            if score is None:
                score = self.start + seen
            else:
                ways = score[:, None] + self.moves
                back[i] = ways.argmax(axis=0)
                score = ways.max(axis=0) + seen
        state, path = int(score.argmax()), []
        for i in range(len(lines) - 1, -1, -1):
            path.append(state)
            state = int(back[i, state])
        return path[::-1]

    def parse(self, text: str) -> list[tuple[str, str]]:
        """The turns of a transcript, as ``(role, text)``. Only markers that name the turn's speaker are cut off."""
        lines = text.split("\n")
        if not text.strip() or not self.roles:
            return []
        turns: list[tuple[str, list[str]]] = []
        for line, state in zip(lines, self.states(lines), strict=True):
            if state % 2 == 0 or not turns:
                role, (marker, rest) = self.roles[state // 2], split_marker(line)
                turns.append((role, [rest if self.speakers.get(marker) == role else line]))
            else:
                turns[-1][1].append(line)
        return [(role, "\n".join(part).strip()) for role, part in turns]


def _observed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per line of labelled turns: its state, the state before, its marker and its shape."""
    for batch in batches:
        rows = []
        for turns in batch.column("turns").to_pylist():
            state, before = "", None
            for turn in turns:
                for i, line in enumerate((turn["text"] or "").split("\n")):
                    now = f"{turn['role']}\t{min(i, 1)}"
                    rows.append((state, now, split_marker(line)[0], _shape(line, before)))
                    state, before = now, line
        a, b, c, d = zip(*rows, strict=True) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.string()), pa.array(b, pa.string()), pa.array(c, pa.string()), pa.array(d, pa.int32())], ["before", "state", "marker", "shape"])


def train_transcripts(known: DataFrame, turns_col: str = "turns", markers_kept: int = 1000) -> TranscriptModel:
    """Count over ``turns array<struct<role, text>>``, whose texts are the raw lines with their markers.

    Turns without role are ignored, and repeated transcripts count each time. The
    ``markers_kept`` commonest markers are told apart and all others count as one;
    only counts of these, of states and of shapes reach the driver.
    """
    rows = known.select(F.filter(turns_col, lambda t: t["role"].isNotNull()).alias("turns"))
    seen = rows.mapInArrow(_observed, "before string, state string, marker string, shape int")
    common = seen.where("marker <> ''").groupBy("marker").count().orderBy(F.desc("count"), "marker").limit(markers_kept)
    markers = {"": 0} | {r.marker: i + 2 for i, r in enumerate(common.collect())}
    kept = F.when(F.col("marker").isin(list(markers)), F.col("marker")).otherwise("\t")
    counts = seen.groupBy("before", "state", kept.alias("marker"), "shape").count().collect()
    roles = sorted({r.state.split("\t")[0] for r in counts})
    number = {f"{role}\t{i}": 2 * r + i for r, role in enumerate(roles) for i in (0, 1)}
    n = len(number)
    start, moves, marker, shape = np.full(n, 0.1), np.full((n, n), 0.1), np.full((n, len(markers) + 1), 0.05), np.full((n, 16), 0.1)
    for r in counts:
        state = number[r.state]
        if r.before:
            moves[number[r.before], state] += r["count"]
        else:
            start[state] += r["count"]
        marker[state, markers.get(r.marker, 1)] += r["count"]
        shape[state, r["shape"]] += r["count"]
    for r in range(len(roles)):  # a turn goes on only in its own role
        other = np.ones(n, bool)
        other[[2 * r, 2 * r + 1]] = False
        moves[other, 2 * r + 1] = 1e-12
        start[2 * r + 1] = 1e-12
    lines, opened, turns = Counter(), Counter(), Counter()
    for r in counts:
        role, later = r.state.split("\t")
        lines[r.marker] += r["count"]
        if later == "0":
            opened[r.marker, role] += r["count"]
            turns[role] += r["count"]
    speakers = {m: role for (m, role), n in opened.items() if m in markers and m and n >= SPEAKER_SHARE * lines[m] and n >= SPEAKER_TURNS * turns[role]}
    logs = [np.log(x / x.sum(axis=-1, keepdims=True)) for x in (start, moves, marker, shape)]
    return TranscriptModel(roles, markers, *logs, speakers)


def _parse(batches: Iterator[pa.RecordBatch], model: TranscriptModel) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    for batch in batches:
        turns = [[{"role": r, "text": t} for r, t in model.parse(x or "")] for x in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(turns, kind)], ["id", "turns"])


def parse_transcripts(df: DataFrame, model: TranscriptModel, id_col: str = "conv_id", text_col: str = "text") -> DataFrame:
    """One row per transcript: its id and ``turns array<struct<role, text>>``, without turns for null and blank text.

    Other columns are dropped; repeated rows get equal answers; an id column named ``turns`` is an error.
    """
    if id_col == "turns":
        raise ValueError("the id column must not be named turns")
    kind = df.schema[id_col].dataType.simpleString()
    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(lambda b: _parse(b, model), f"id {kind}, turns array<struct<role:string,text:string>>").withColumnRenamed("id", id_col)


def render(turns: Column) -> Column:
    """Turns in the canonical format: a line with the role, then the text."""
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"])), "\n")
