"""Chat transcripts in one canonical form, with missing roles recovered.

The role that speaks is the hidden state of a Markov model. What can be seen of a
row are its noted role, its length, whether it ends in a question mark, and speaker
markers at the start of its lines ("User:", "A:"). A row has two readings: one turn,
whose markers are part of the text, or a transcript of several, where each marker
opens one. Viterbi decoding chooses readings and roles together, so a marker is cut
off only where the likeliest path takes it for a speaker. Steps between roles and the
looks of their turns are counted over the whole table.

Long conversations are decoded in blocks. For each role before a block, the best
score of each role at its end is found first; these small tables are joined along the
conversation, which fixes the roles at the edges, and all blocks are then decoded alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simtrend.operators.indexing import with_dense_index
from simtrend.runtime import broadcast_if_small, materialize
from simtrend.sources.tables import read_table

ROLES = ("system", "user", "assistant")
START = len(ROLES)  # the state before the first turn
#: Names that transcripts give the speakers.
NAMES = {
    "system": ("system", "instructions"),
    "user": ("user", "human", "question", "q"),
    "assistant": ("assistant", "ai", "bot", "answer", "a"),
}
SPEAKER = {name: ROLES.index(role) for role, names in NAMES.items() for name in names}
MARKER = re.compile(r"^[ \t#*<|\[]*(" + "|".join(SPEAKER) + r")[ \t*|>\]]*:[ \t]*", re.I | re.M)
#: How often a line of plain text starts like a marker, by name; other names are rarer.
IN_TEXT = {"q": 0.05, "a": 0.05, "question": 0.01, "answer": 0.01, "instructions": 0.01}
IN_TEXT_OTHER = 1e-4
#: Share of rows that hold a transcript, without and with a noted role.
TRANSCRIPTS = (0.05, 0.005)
#: Share of transcripts that open with a marker, and of their later lines that have one.
OPENING_MARKER, LATER_MARKER = 0.9, 0.3
#: Share of markers and noted roles that are taken to be wrong.
ROLE_ERROR = 0.001
LENGTHS = 12
BLOCK_TURNS = 1024

CHATS = "conv_id long, part long, n_turns long, roles string, chat string"


def _role_number(role: str) -> F.Column:
    """0 to 2 for the known roles, else null."""
    name = F.lower(F.trim(role))
    return F.coalesce(*(F.when(name.isin(*NAMES[x]), i) for i, x in enumerate(ROLES)))


def turn_blocks(turns: DataFrame) -> DataFrame:
    """Rows in blocks of up to ``BLOCK_TURNS``: conv_id, block, blocks (of the conversation), before, turns.

    ``turns`` holds (state, text) in order, ``before`` the noted role of the row before the
    block: ``START`` at the start, null if unknown. A row without conv_id is a block of its own.
    """
    rows = with_dense_index(turns.select("conv_id", "turn", "role", "text").distinct(), "conv_id", "turn", "role", "text")
    sizes = rows.where("conv_id is not null").groupBy("conv_id").agg(F.min("idx").alias("first"), F.count("*").alias("size"))
    place = F.coalesce(F.col("idx") - F.col("first"), F.lit(0))
    rows = rows.join(broadcast_if_small(sizes), "conv_id", "left").select(
        "conv_id",
        F.coalesce(F.floor(place / BLOCK_TURNS), F.lit(0)).alias("block"),
        F.when(F.col("conv_id").isNull(), F.col("idx")).alias("alone"),
        F.coalesce(F.ceil(F.col("size") / BLOCK_TURNS), F.lit(1)).alias("blocks"),
        place.alias("place"),
        _role_number("role").alias("state"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    edges = rows.where((F.col("place") + 1) % BLOCK_TURNS == 0).select(
        "conv_id", (F.col("block") + 1).alias("block"), F.col("state").alias("before")
    )
    blocks = rows.groupBy("conv_id", "block", "alone", "blocks").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("place", "state", "text"))), lambda x: F.struct(x.state, x.text)).alias("turns")
    )
    before = F.when(F.col("block") == 0, START).otherwise(F.col("before"))
    return blocks.join(broadcast_if_small(edges), ["conv_id", "block"], "left").withColumn("before", before).drop("alone")


def model_tables(blocks: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Log-probabilities of the next turn's role by role, the first's in the last row, and of looks by role.

    Looks are taken relative to their share among all turns, so that a reading with more turns is not less likely for it.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[tuple, int] = {}
        for batch in batches:
            for last, turns in zip(batch.before, batch.turns):
                last = None if pd.isna(last) else int(last)
                for turn in turns:
                    state = turn["state"]
                    if state is not None:
                        for key in (("step", last, state), ("look", _look(turn["text"]), state)):
                            seen[key] = seen.get(key, 0) + 1
                    last = state
        found = [(kind, given, state, uses) for (kind, given, state), uses in seen.items() if given is not None]
        yield pd.DataFrame(found, columns=["kind", "given", "state", "uses"])

    steps, looks = np.ones((len(ROLES) + 1, len(ROLES))), np.ones((len(ROLES), 2 * LENGTHS))
    counted = blocks.select("before", "turns").mapInPandas(count, "kind string, given long, state long, uses long")
    for row in counted.groupBy("kind", "given", "state").agg(F.sum("uses").alias("uses")).collect():  # at most 84 rows
        if row.kind == "step":
            steps[row.given, row.state] += row.uses
        else:
            looks[row.state, row.given] += row.uses
    usual = looks.sum(0) / looks.sum()
    return np.log(steps / steps.sum(1, keepdims=True)), np.log(looks / looks.sum(1, keepdims=True) / usual)


def _look(text: str) -> int:
    return 2 * min(len(text).bit_length(), LENGTHS - 1) + text.rstrip().endswith("?")


def _says(speaker: int | None) -> np.ndarray:
    """Evidence for each role from a marker or a noted role."""
    if speaker is None:
        return np.zeros(len(ROLES))
    return np.log(np.where(np.arange(len(ROLES)) == speaker, 1 - ROLE_ERROR, ROLE_ERROR / 2))


def readings(state: int | None, text: str, looks: np.ndarray) -> list[list[tuple[str, np.ndarray]]]:
    """The readings of a row, each a list of turns as (text, evidence for each role)."""
    markers = list(MARKER.finditer(text))
    whole = looks[:, _look(text)] + _says(state)
    if not markers:
        return [[(text, whole)]]
    share = TRANSCRIPTS[state is not None]
    in_text = sum(np.log(IN_TEXT.get(x[1].lower(), IN_TEXT_OTHER)) for x in markers)
    opens = not text[: markers[0].start()].strip()
    turns = [] if opens else [(text[: markers[0].start()], None)]
    for marker, end in zip(markers, [*(x.start() for x in markers[1:]), len(text)]):
        turns.append((text[marker.end() : end], SPEAKER[marker[1].lower()]))
    parts = [(x, looks[:, _look(x)] + _says(speaker) + np.log(LATER_MARKER)) for x, speaker in turns]
    first = np.log(share * (OPENING_MARKER if opens else 1 - OPENING_MARKER) / LATER_MARKER) + _says(state)
    parts[0] = (parts[0][0], parts[0][1] + first)
    return [[(text, whole + np.log(1 - share) + in_text)], parts]


def viterbi(rows: list, steps: np.ndarray, entry: int) -> tuple[np.ndarray, list]:
    """Best score of each role after ``rows`` (their readings) from the role ``entry``, and the way back."""
    best = np.full(len(ROLES) + 1, -np.inf)
    best[entry] = 0
    back = []
    for options in rows:
        ends = []
        for turns in options:
            score, links = best, []
            for _, evidence in turns:
                reach = score[:, None] + steps[: len(score)]
                links.append(reach.argmax(0))
                score = reach.max(0) + evidence
            ends.append((score, links))
        choice = np.argmax([score for score, _ in ends], axis=0)
        best = np.max([score for score, _ in ends], axis=0)
        back.append((choice, [links for _, links in ends]))
    return best, back


def decode(rows: list, steps: np.ndarray, entry: int = START, last: int | None = None) -> list[tuple[str, str]]:
    """(role, text) of the turns on the likeliest path from ``entry``, ending in the role ``last`` if given."""
    best, back = viterbi(rows, steps, entry)
    state = int(best.argmax()) if last is None else last
    turns = []
    for options, (choice, links) in zip(reversed(rows), reversed(back)):
        taken = choice[state]
        for (text, _), link in zip(reversed(options[taken]), reversed(links[taken])):
            turns.append((ROLES[state], text.strip()))
            state = int(link[state])
    return turns[::-1]


def render(turns: list[tuple[str, str]]) -> str:
    """Turns as text. ``<|`` inside a turn gets a backslash after ``<``, and one more if it has some."""
    return "\n".join(f"<|{role}|>\n" + re.sub(r"<(\\*)\|", r"<\1\\|", text) + "<|end|>" for role, text in turns)


def _edges(blocks: DataFrame, steps: np.ndarray, looks: np.ndarray) -> DataFrame:
    """The roles before and at the end of each block of the conversations that have several."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tables = []
            for block, turns in zip(batch.block, batch.turns):
                rows = [readings(x["state"], x["text"], looks) for x in turns]
                entries = range(len(ROLES)) if block else [START]
                tables.append(np.concatenate([viterbi(rows, steps, x)[0] for x in entries]))
            yield pd.DataFrame({"conv_id": batch.conv_id, "block": batch.block, "scores": tables})

    def join(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("block", ignore_index=True)
        best, back = blocks.scores[0], []
        for table in blocks.scores[1:]:
            reach = best[:, None] + table.reshape(len(ROLES), len(ROLES))
            back.append(reach.argmax(0))
            best = reach.max(0)
        path = [int(best.argmax())]
        for link in reversed(back):
            path.append(int(link[path[-1]]))
        path.append(START)
        return blocks[["conv_id", "block"]].assign(entry=path[:0:-1], last=path[-2::-1])

    scored = blocks.where("blocks > 1").select("conv_id", "block", "turns").mapInPandas(score, "conv_id long, block long, scores array<double>")
    return scored.groupBy("conv_id").applyInPandas(join, "conv_id long, block long, entry long, last long")


def format_chats(turns: DataFrame) -> DataFrame:
    """Render each conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, part, n_turns, roles (one letter a turn) and chat, where each turn
    is ``<|role|>``, a line break, its text and ``<|end|>``. A conversation of more than
    ``BLOCK_TURNS`` rows comes in several parts, numbered from 0. Rows are taken in the
    order of turn, null first; equal rows count once, and ties go by role and text. A
    null or unknown role is decoded, a null text is empty, and each row without conv_id
    is a conversation of its own. Other columns are ignored.
    """
    blocks = materialize(turn_blocks(turns), "chat-blocks")
    steps, looks = model_tables(blocks)
    edges = materialize(_edges(blocks, steps, looks), "chat-edges")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chats = [
                decode([readings(x["state"], x["text"], looks) for x in rows], steps, int(entry), None if last < 0 else int(last))
                for rows, entry, last in zip(batch.turns, batch.entry, batch["last"])
            ]
            yield pd.DataFrame(
                {
                    "conv_id": batch.conv_id,
                    "part": batch.block,
                    "n_turns": [len(x) for x in chats],
                    "roles": ["".join(role[0] for role, _ in x) for x in chats],
                    "chat": [render(x) for x in chats],
                }
            )

    known = blocks.join(broadcast_if_small(edges), ["conv_id", "block"], "left").fillna({"entry": START, "last": -1})
    return known.select("conv_id", "block", "turns", "entry", "last").mapInPandas(write, CHATS)


def conversation_chats(spark: SparkSession, folder: str) -> DataFrame:
    """The conversations table in canonical chat form."""
    return format_chats(read_table(spark, folder, "conversations"))
