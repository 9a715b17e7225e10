"""Repair of conversations: the cheapest edits that make the roles take turns.

A sound conversation is an optional system message followed by pairs of a user's
and an assistant's message. Every way to repair one is a derivation: an item says
how many messages are dealt with and which role came last, and each edit deduces
an item from another at a price. Items wait on an agenda ordered by (cost, edits)
and are final when popped, since no edit makes a derivation cheaper or earlier in
that order (Knuth's generalisation of Dijkstra's algorithm). The first final item
that deals with all messages and ends soundly is the repair.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What an unfinished message adds to the cost unless it is deleted.
UNFINISHED = 3
ROLES = {"u": "user", "a": "assistant"}
#: What may follow: from the last role's initial ("": none yet) to the next one's.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
SOUND_ENDS = ("", "a")
#: Messages that are repaired at once; what all repairs of a longer conversation share is settled in between.
BLOCK = 512
WHITE = r"\x20\x09-\x0D"

Derivation = tuple[int, str, str]  # cost, edits, last role's initial


@lru_cache(maxsize=100_000)
def derive(messages: str, starts: tuple[Derivation, ...] = ((0, "", ""),), whole: bool = True) -> tuple[Derivation, ...]:
    """The cheapest derivation that deals with all messages, the first in text order among equals.

    ``messages`` has two characters for each: its role's initial and ``x`` if it
    has to go, ``-`` if it is unfinished, else a space. Unless ``whole``, more
    messages follow, and the cheapest derivation for each last role is returned.
    """
    count = len(messages) // 2
    agenda = [(cost, edits, 0, last) for cost, edits, last in starts]
    heapq.heapify(agenda)
    final: set[tuple[int, str]] = set()
    ends: list[Derivation] = []
    while agenda:
        cost, edits, done, last = heapq.heappop(agenda)
        if (done, last) in final:
            continue
        final.add((done, last))
        if done == count and (not whole or last in SOUND_ENDS):
            ends.append((cost, edits, last))
            if whole or len(ends) == len(NEXT):
                break

        def deduce(edit: str, now: int, role: str, extra: int = 0) -> None:
            if (now, role) not in final:
                heapq.heappush(agenda, (cost + COST[edit] + extra, edits + edit, now, role))

        for role in NEXT[last]:
            if role in ROLES:
                deduce(INSERT, done, role)
        if done < count:
            initial, state = messages[2 * done : 2 * done + 2]
            deduce(DELETE, done + 1, last)
            if state != "x":
                extra = UNFINISHED if state == "-" else 0
                for role in NEXT[last]:
                    if role == initial:
                        deduce(KEEP, done + 1, role, extra)
                    if role in ROLES:
                        deduce(REROLE, done + 1, role, extra)
    return tuple(ends)


class _Conversation:
    """Messages that wait for their edits, in order."""

    def __init__(self) -> None:
        self.waiting: list[tuple] = []
        self.tokens: list[str] = []
        self.open: tuple[Derivation, ...] = ((0, "", ""),)
        self.derived = self.position = 0
        self.last = ""

    def add(self, row: tuple, token: str) -> None:
        self.waiting.append(row)
        self.tokens.append(token)

    def settle(self, whole: bool) -> Iterator[tuple]:
        """Repaired rows of everything that is certain: all if ``whole``, else what the open derivations share."""
        self.open = derive("".join(self.tokens[self.derived :]), self.open, whole)
        self.derived = len(self.tokens)
        certain = self.open[0][1] if whole else commonprefix([edits for _, edits, _ in self.open])
        taken = 0
        for edit in certain:
            turn = gap = 0
            if edit == INSERT:
                self.last = "a" if self.last == "u" else "u"
                turn, role, text, fault, illegal, extra = None, ROLES[self.last], "", None, False, 0
            else:
                turn, role, text, fault, illegal, gap = self.waiting[taken]
                extra = UNFINISHED if fault == "truncated" and edit != DELETE else 0
                taken += 1
                if edit == REROLE:
                    self.last = "a" if self.last == "u" else "u"
                    role = ROLES[self.last]
                elif edit == KEEP:
                    self.last = role[0]
            yield self.position, turn, role, text, edit, COST[edit] + extra, fault, illegal, gap
            self.position += 1
        del self.waiting[:taken], self.tokens[:taken]
        self.derived -= taken
        self.open = tuple((cost, edits[len(certain) :], last) for cost, edits, last in self.open)


OUTPUT = ("position long, turn long, role string, text string, edit string, cost long, "
          "fault string, illegal boolean, gap long")


def _repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edits for rows that come sorted by conversation and turn."""
    columns = ["conv_id", *(c.split()[0] for c in OUTPUT.split(", "))]
    nothing = object()
    current, talk, before, turn_before = nothing, _Conversation(), None, None
    for batch in batches:
        out = []
        for conv, turn, role, text, fault in zip(batch["conv_id"], batch["turn"], batch["role"], batch["text"], batch["fault"]):
            if conv != current:
                if current is not nothing:
                    out += [(current, *row) for row in talk.settle(True)]
                current, talk, before, turn_before = conv, _Conversation(), None, None
            turn = None if pd.isna(turn) else int(turn)
            illegal = before is not None and before + role[:1] not in ("su", "ua", "au")
            gap = 0 if turn is None or turn_before is None else max(0, turn - turn_before - 1)
            state = " " if fault is None else "-" if fault == "truncated" else "x"
            talk.add((turn, role, text, fault, illegal, gap), (role[:1] or " ") + state)
            before, turn_before = role[:1], turn
            if len(talk.tokens) - talk.derived == BLOCK:
                out += [(current, *row) for row in talk.settle(False)]
        yield pd.DataFrame(out, columns=columns)
    if current is not nothing:
        yield pd.DataFrame([(current, *row) for row in talk.settle(True)], columns=columns)


def fault_of(text: Column, seen: Column) -> Column:
    """``blank``, ``duplicate``, ``truncated`` (no closing mark at the end) or null, the first that holds."""
    return (F.when(~text.rlike(f"[^{WHITE}]"), "blank").when(seen, "duplicate")
            .when(~text.rlike(rf"[.!?][{WHITE}]*\z"), "truncated"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every message of ``turns`` (conv_id, turn, role, text) and every inserted one, with its edit.

    Output: conv_id, ``position`` (order in the conversation), turn, role and text
    after the repair, ``edit`` (K kept, R new role, D deleted, I inserted), its
    ``cost``, the message's ``fault``, ``illegal`` (its role can't follow the one
    before, as sent) and ``gap`` (turns missing before it). Rows without ``D`` are
    the repaired conversation.

    Messages are taken by turn, null first, those of one turn by role and text. Null
    roles and texts count as empty, null conversation ids as one conversation;
    further columns are ignored. A role counts by its first letter. Conversations
    pass through their task as a sorted stream, which holds only the messages
    whose edit is still open.
    """
    # As text, ids keep their null and every digit on their way through pandas.
    rows = turns.select(F.col("conv_id").cast("string").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = rows.repartition("conv_id").withColumn("seen", F.row_number().over(same) > 1)
    rows = rows.sortWithinPartitions("conv_id", "turn", "role", "text", "seen")
    repaired = rows.select("conv_id", "turn", "role", "text", fault_of(F.col("text"), F.col("seen")).alias("fault")).mapInPandas(
        _repair, f"conv_id string, {OUTPUT}")
    return repaired.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: what was wrong, the edits and a digest of the result.

    ``audit`` lists the edits in order; ``repaired_sha256`` is the digest of the
    lines ``role:text`` that remain, joined by line breaks.
    """
    count = lambda condition: F.count(F.when(condition, True))
    line = F.when(F.col("edit") != DELETE, F.concat_ws(":", "role", "text"))
    faults = [count(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    edits = F.array_sort(F.collect_list(F.when(F.col("position").isNotNull(), F.struct("position", "edit", line.alias("line")))))
    lines = F.filter(F.transform("edits", lambda e: e["line"]), lambda text: text.isNotNull())
    return repaired.groupBy("conv_id").agg(
        F.coalesce(F.sum("gap"), F.lit(0)).alias("gaps"), *faults, count(F.col("illegal")).alias("illegal"),
        F.coalesce(F.sum("cost"), F.lit(0)).alias("cost"), edits.alias("edits"),
    ).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
        F.array_join(F.transform("edits", lambda e: e["edit"]), "").alias("audit"),
        F.sha2(F.array_join(lines, "\n").cast("binary"), 256).alias("repaired_sha256"))
