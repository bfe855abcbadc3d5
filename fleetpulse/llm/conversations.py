"""Repair the structure of conversations with the fewest edits.

A sound conversation is empty, or an optional system row and then pairs of a
user and an assistant row. Each row may be kept, given another role or deleted,
and empty rows may be inserted. Blank rows and repeats of an earlier row must go.

What the rest of a conversation costs depends only on its rows' roles and
faults, and conversations end alike. So all possible endings form an automaton
that is read from the last row to the first. Endings that leave the same choice
at every point of the grammar share one node, which leaves a few hundred nodes
for conversations of any length and number. Costs and best edits are worked out
once per node and grammar state; each conversation then only looks them up.

Rows with equal turns are ordered by role and text, those without a turn come
first, and those without ``conv_id`` form one conversation. Null roles fit
nowhere, null texts are blank. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.components import saved

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
SPACES = " \t\n\x0b\f\r"

# Grammar states: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
FILLER = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}  # the role an edited row takes

# A row as one letter: its role's initial, in upper case if the text is cut off;
# "x" and "X" for roles outside the grammar, "-" for rows that must go.
SIGNS = "suaxSUAX-"


@dataclass(frozen=True)
class Node:
    """All endings with the same costs and the same order of best edits. Per
    grammar state: the cost above the cheapest state's, and the rank of its edits."""

    costs: tuple[int, ...]
    ranks: tuple[int, ...]


@dataclass(frozen=True)
class Step:
    """One more row before a node: the node reached, the cost of its cheapest
    state, and per state the edits up to this row and the state after them."""

    node: int
    cost: int
    edits: tuple[str, ...]
    states: tuple[int, ...]


def _normal(found: list[tuple]) -> tuple[Node, int]:
    """``found`` holds cost and edits per state; the edits only need to be ordered."""
    least, order = min(x[0] for x in found), sorted({x[1:] for x in found})
    return Node(tuple(x[0] - least for x in found), tuple(order.index(x[1:]) for x in found)), least


class Endings:
    """The automaton of all endings. Node 0 is the end itself."""

    def __init__(self):
        # At the end, open pairs are filled up.
        self.last = ("", INSERT * 2, INSERT, "")
        first, _ = _normal([(COSTS[INSERT] * len(x), x) for x in self.last])
        self.nodes, self.steps, numbers = [first], [], {first: 0}
        for node in self.nodes:  # grows while new nodes turn up
            row = {}
            for sign in SIGNS:
                best = self._before(sign, node)
                # Edits that begin alike differ by what follows.
                new, cost = _normal([(x[0], x[1], x[2]) for x in best])
                if new not in numbers:
                    numbers[new] = len(self.nodes)
                    self.nodes.append(new)
                row[sign] = Step(numbers[new], cost, tuple(x[1] for x in best), tuple(x[3] for x in best))
            self.steps.append(row)

    @staticmethod
    def _before(sign: str, node: Node) -> list[tuple]:
        """Per state the least (cost, edits, rank of what follows, state after)."""
        extra = TRUNCATED_COST if sign.isupper() else 0
        best = []
        for state in range(4):
            ways = [(DELETE, state, 0)]
            if sign != "-":
                ways.append((REROLE, NEXT[state, FILLER[state][0]], extra))
                if (state, sign.lower()) in NEXT:
                    ways.append((KEEP, NEXT[state, sign.lower()], extra))
            best.append(min((COSTS[edit] + more + node.costs[to], edit, node.ranks[to], to) for edit, to, more in ways))
        for _ in range(4):  # rows may be inserted before this one
            for state in range(4):
                cost, edits, *rest = best[NEXT[state, FILLER[state][0]]]
                best[state] = min(best[state], (cost + COSTS[INSERT], INSERT + edits, *rest))
        return best

    def repair(self, signs: str) -> tuple[int, str]:
        """Least cost and edits of a conversation; of equally cheap edits the first in order."""
        node, cost, path = 0, 0, []
        for sign in reversed(signs):
            step = self.steps[node][sign]
            path.append(step)
            node, cost = step.node, cost + step.cost
        cost += self.nodes[node].costs[START]
        state, edits = START, []
        for step in reversed(path):
            edits.append(step.edits[state])
            state = step.states[state]
        return cost, "".join(edits) + self.last[state]


def _sign(fault: Column) -> Column:
    initial = F.substring("role", 1, 1)
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return F.when(fault.isin("blank", "duplicate"), "-").when(fault == "truncated", F.upper(role)).otherwise(role)


def find_faults(rows: DataFrame) -> DataFrame:
    """Number the rows of each conversation and name each row's first ``fault``:
    ``blank``, ``duplicate`` (role and text stood earlier) or ``truncated`` (no
    full stop, question or exclamation mark at the end)."""
    rows = rows.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"))
    repeats = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    ordered = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    fault = (
        F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    )
    pair = F.concat(F.substring(F.lag("role").over(ordered), 1, 1), F.substring("role", 1, 1))
    return (
        rows.withColumn("copy", F.row_number().over(repeats))
        .withColumn("fault", fault)
        .withColumn("place", F.row_number().over(ordered))
        .withColumn("illegal", (F.col("place") > 1) & ~F.coalesce(pair.isin("su", "ua", "au"), F.lit(False)))
        .withColumn("new_turn", F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(ordered)))
        .drop("copy")
    )


def _hash_repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come in order, each conversation's edits first. Texts pass by one at a time."""
    current, digest, edits, at, state, lines = None, None, "", 0, START, 0

    def line(role: str, text: str) -> None:
        nonlocal lines, state
        digest.update((("\n" if lines else "") + f"{role}:{text}").encode())
        lines, state = lines + 1, NEXT[state, role[0]]

    def inserted() -> None:
        nonlocal at
        while edits[at : at + 1] == INSERT:
            line(FILLER[state], "")
            at += 1

    for batch in batches:
        done = []
        for conv_id, place, role, text in zip(*(batch[x].to_pylist() for x in ("conv_id", "place", "role", "text"))):
            if place == 0:
                if digest:
                    inserted()
                    done.append((current, digest.hexdigest()))
                current, digest, edits, at, state, lines = conv_id, hashlib.sha256(), text, 0, START, 0
                continue
            inserted()
            if edits[at] != DELETE:
                line(role if edits[at] == KEEP else FILLER[state], text)
            at += 1
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*done), (pa.int64(), pa.string()))], ["conv_id", "sha"])
    if digest:
        inserted()
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "sha"])


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``rows`` (``conv_id``, ``turn``, ``role``,
    ``text``): how many turns are missing (``gaps``), rows with each fault, role
    changes outside the grammar (``illegal``), the least ``cost`` of a repair, its
    edits (``audit``) and the SHA-256 of the repaired ``role:text`` lines."""
    endings = Endings()
    marked = saved(find_faults(rows))
    sign = F.struct("place", _sign(F.coalesce("fault", F.lit(""))).alias("sign"))
    found = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == x).alias(x) for x in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
        F.array_join(F.sort_array(F.collect_list(sign)).getField("sign"), "").alias("signs"),
    )

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            costs, audits = zip(*map(endings.repair, batch["signs"].to_pylist())) if batch.num_rows else ((), ())
            columns = [*batch.columns[:-1], pa.array(costs, pa.int64()), pa.array(audits, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "cost", "audit"])

    counts = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint"
    found = saved(found.mapInArrow(decide, f"{counts}, cost bigint, audit string"))
    edits = found.select("conv_id", F.lit(0).alias("place"), F.lit("").alias("role"), F.col("audit").alias("text"))
    lines = edits.union(marked.select("conv_id", "place", "role", "text"))
    lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    hashes = lines.mapInArrow(_hash_repaired, "conv_id bigint, sha string").withColumnRenamed("conv_id", "own")
    return found.join(hashes, F.col("conv_id").eqNullSafe(F.col("own"))).select(
        *found.columns, F.col("sha").alias("repaired_sha256")
    )
