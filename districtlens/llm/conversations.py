"""Repairing the turn structure of conversations with as few edits as possible."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from districtlens.llm.ordering import bound_text_batches, release_memory

SPACE = " \t\n\x0b\x0c\r"
# What has been said so far: nothing, a system message, or last a user's or an assistant's turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Whose turn a new or changed message can be, for each of these.
ANSWER = (USER, USER, ASSISTANT, USER)
# Edits by their letters, whose order decides between equally cheap repairs. As digits they count from 1.
LETTERS = "DIKR"
DELETE, INSERT, KEEP, REROLE = range(1, 5)
DIGIT = 3  # bits


def kept(said: int, role: str) -> int | None:
    """What has been said after a message of ``role`` in its own words, or None where it has no place."""
    if role[:1] == "s" and said == NOTHING:
        return SYSTEM
    return ANSWER[said] if role[:1] == ROLES[ANSWER[said]][0] else None


def cheapest_edits(messages: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that leave an optional system message and then pairs of user and assistant.

    ``messages`` has each message's role and fault. To keep one costs nothing, to give it the other role 3,
    to delete it 4, and to insert an empty message 3. Blank and duplicate messages must be deleted; a truncated one
    that stays costs 3 more. Nothing at all is in order too.

    Every way to mend the rest of a conversation has one whole number for a
    weight: its cost, followed by a fixed number of digits with its edits in
    order and zeros behind them. So the least number is the cheapest way, and
    of equally cheap ones that whose letters come first. An edit in front adds its
    cost and moves the digits one place down.
    """
    width = DIGIT * (3 * len(messages) + 2)  # no way has more edits than that
    digits, impossible = (1 << width) - 1, 1 << width + 64

    def put(edit: int, cost: int, rest: int) -> int:
        return (rest >> width) + cost << width | edit << width - DIGIT | (rest & digits) >> DIGIT

    def with_inserts(weights: list[int]) -> list[int]:
        for _ in range(2):
            weights = [min(weight, put(INSERT, 3, weights[ANSWER[said]])) for said, weight in enumerate(weights)]
        return weights

    weights = with_inserts([0, impossible, impossible, 0])
    for role, fault in reversed(messages):
        ways, more = [], 3 if fault == "truncated" else 0
        for said in range(4):
            way = put(DELETE, 4, weights[said])
            if fault not in ("blank", "duplicate"):
                way = min(way, put(REROLE, 3 + more, weights[ANSWER[said]]))
                if (then := kept(said, role)) is not None:
                    way = min(way, put(KEEP, more, weights[then]))
            ways.append(way)
        weights = with_inserts(ways)
    best = f"{weights[NOTHING] & digits:0{width // DIGIT}o}".rstrip("0")
    return weights[NOTHING] >> width, "".join(LETTERS[int(digit) - 1] for digit in best)


def apply_edits(edits: str, messages: list[tuple[str, str]]) -> list[dict[str, str]]:
    """The repaired messages: ``edits`` as ``cheapest_edits`` gives them, applied to roles and texts."""
    repaired, said, left = [], NOTHING, iter(messages)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        if edit == "K":
            said = kept(said, role)
        else:
            said = ANSWER[said]
            role = ROLES[said]
        repaired.append({"role": role, "text": text})
    return repaired


def message_faults(messages: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each message: ``blank``, ``duplicate`` of an earlier one, or ``truncated`` before its end."""
    faults, seen = [], set()
    for message in messages:
        end = message[1].rstrip(SPACE)[-1:]
        faults.append("blank" if not end else "duplicate" if message in seen else None if end in ".!?" else "truncated")
        seen.add(message)
    return faults


def mend(turns: list[int | None], messages: list[tuple[str, str]]) -> dict:
    """Faults and repair of one conversation, given in order."""
    faults, known = message_faults(messages), {turn for turn in turns if turn is not None}
    initials = [role[:1] for role, _ in messages]
    cost, audit = cheapest_edits([(role, fault) for (role, _), fault in zip(messages, faults)])
    return {"gaps": max(known) - min(known) + 1 - len(known) if known else 0,
            **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit, "repaired": apply_edits(audit, messages)}


def repair_conversations(messages: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``conv_id, turn, role, text``: its faults and its cheapest repair.

    A conversation's rows are taken by turn, nulls first, and rows of one turn by role
    and text. ``gaps`` counts turns that are missing between the first and the last, ``illegal`` the neighbours that may not
    follow each other. ``audit`` has a letter for each edit (Keep, Rerole, Delete, Insert), ``cost`` their price and ``repaired`` the
    resulting messages. A null role or text counts as empty, and rows without ``conv_id`` form one conversation.

    The rows are sorted within Spark's partitions and read in a stream, so a task holds one
    conversation at a time. That one must fit in its memory, as its result is one row.
    """
    conv_type = messages.schema["conv_id"].dataType.simpleString()
    schema = (f"conv_id {conv_type}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
              "audit string, repaired array<struct<role: string, text: string>>")
    arrow = pa.schema([pa.field(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
                      + [pa.field("audit", pa.string()), pa.field("repaired", pa.list_(pa.struct(
                          [("role", pa.string()), ("text", pa.string())])))])

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch[name].to_pylist() for name in ("conv_id", "turn", "role", "text")))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, mended, size = [], [], 0
        for conv_id, group in groupby(rows(batches), key=lambda row: row[0]):
            _, turns, roles, texts = zip(*group)
            ids.append(conv_id)
            mended.append(mend(list(turns), [(role or "", text or "") for role, text in zip(roles, texts)]))
            size += len(turns)
            if size > 2000:
                yield packed(ids, mended)
                ids, mended, size = [], [], 0
        yield packed(ids, mended)
        release_memory()

    def packed(ids: list, mended: list[dict]) -> pa.RecordBatch:
        batch = pa.RecordBatch.from_pylist(mended, schema=arrow)
        names = pa.array(ids, pa.string() if conv_type == "string" else pa.int64())
        return pa.RecordBatch.from_arrays([names, *batch.columns], names=["conv_id", *arrow.names])

    bound_text_batches(messages.sparkSession)
    order = ["conv_id", "turn", "role", "text"]
    return messages.select(*order).repartition("conv_id").sortWithinPartitions(*order).mapInArrow(repair, schema)
