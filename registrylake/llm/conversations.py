"""Structure repair of conversations: the cheapest edits that make turns alternate again.

A conversation is well formed if its roles read: perhaps a system message, then pairs of user and
assistant. Rows are kept, given another role, or deleted, and missing messages are inserted without
text. Blank and repeated rows must go; a text that breaks off costs extra if it stays.

Which edits are best depends only on the roles and faults that follow, not on texts, and very many
conversations end alike. So each conversation becomes a signature, one letter per row, and all
distinct signatures become one automaton that shares suffixes: a node is a suffix, and its successor
that suffix without its first row. Sorted from their ends, signatures with a common suffix come one after
another, so each node is built once, from the end on, with the cost to go and the best next
edit for every state of the role grammar. Suffixes that leave the same choices share one table.
Reading a signature's edits off follows these tables.

A conversation's rows are ordered by the range partitioning of small rows without texts, so that one
of very many rows is dealt over tasks. Texts are shuffled once. The repaired text is one value,
so at the end a conversation's rows pass through one task, as a stream in order.

Odd input: a NULL role or text counts as an empty one; rows with a NULL conversation are one
conversation; NULL turns come first; rows of one turn are in the order of a digest of role and
text, repeated rows side by side; extra columns are left out; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrylake.llm.common import stored

KEEP, REROLE, DELETE, INSERT = 0, 1, 2, 5
#: Extra cost of a row that stays although its text breaks off.
BROKEN_OFF = 5

#: States of the grammar: nothing yet, after system, after user, after assistant. For each, the role
#: that may follow by insertion or change of role, and the state after it.
_NEXT = [("user", 2), ("user", 2), ("assistant", 3), ("user", 2)]
_FINAL = (0, 3)
#: One letter per row: its role's initial (o: none of the three), upper case if the text breaks off;
#: b and d for blank and repeated rows.
_MUST_GO = "bd"

_INK = "[^\\x20\\x09-\\x0D]"

#: Characters of repaired text that leave a task at once.
_BATCH_CHARS = 1 << 20

#: For each state: cost to go (above that of the cheapest state), edit, state after the edit.
Node = tuple[tuple[int, str, int], ...]


def _after(state: int, role: str) -> int | None:
    """State after keeping a row whose role has this initial; None if it may not follow."""
    if state == 0 and role == "s":
        return 1
    wanted, after = _NEXT[state]
    return after if role == wanted[0] else None


def _finished(options: list[tuple[int, str, int]]) -> tuple[Node, int]:
    """The node whose states have these choices or cheaper insertions, and the cost of its cheapest
    state. Equal costs go to the first letter."""
    for _ in _NEXT:
        for state, (_, after) in enumerate(_NEXT):
            options[state] = min(options[state], (INSERT + options[after][0], "I", after))
    least = min(cost for cost, _, _ in options)
    return tuple((cost - least, edit, after) for cost, edit, after in options), least


def last_node() -> Node:
    """The empty suffix."""
    return _finished([(0 if s in _FINAL else 1 << 60, "", s) for s in range(len(_NEXT))])[0]


@lru_cache(maxsize=4096)
def node_before(letter: str, following: Node) -> tuple[Node, int]:
    """The suffix that starts with ``letter`` and goes on as ``following``, and what it costs more."""
    best = []
    for state, (_, after) in enumerate(_NEXT):
        options = [(DELETE + following[state][0], "D", state)]
        if letter not in _MUST_GO:
            extra = BROKEN_OFF if letter.isupper() else 0
            options.append((REROLE + extra + following[after][0], "R", after))
            kept = _after(state, letter.lower())
            if kept is not None:
                options.append((KEEP + extra + following[kept][0], "K", kept))
        best.append(min(options))
    return _finished(best)


def best_edits(nodes: list[Node]) -> str:
    """Edits of a signature, given the nodes of its suffixes, shortest first."""
    state, edits = 0, []
    for node in reversed(nodes):
        edit = "I"
        while edit == "I":
            _, edit, state = node[state]
            edits.append(edit)
    return "".join(edits)


def repair_signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cost and edits of signatures that come sorted by their reversed text. Only the nodes on the
    way to the current signature are held."""
    nodes, costs, before = [last_node()], [0], ""
    for pdf in batches:
        found = []
        for signature in pdf["signature"]:
            backwards = signature[::-1]
            shared = len(commonprefix([before, backwards]))
            del nodes[shared + 1 :], costs[shared + 1 :]
            for letter in backwards[shared:]:
                node, more = node_before(letter, nodes[-1])
                nodes.append(node)
                costs.append(costs[-1] + more)
            before = backwards
            found.append((signature, costs[-1] + nodes[-1][0][0], best_edits(nodes)))
        yield pd.DataFrame(found, columns=["signature", "cost", "audit"])


def repaired_rows(audit: str, rows: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Role and text of each row after the edits."""
    state = 0
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit == "K":
            state = _after(state, role[:1])
        else:
            role, state = _NEXT[state]
        yield role, text


def _mark(role: Column, text: Column) -> Column:
    """Digest that tells pairs of role and text apart."""
    return F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))


def _signatures(rows: DataFrame) -> DataFrame:
    """``conv, signature, initials`` and the number of missing turns (``gaps``)."""
    last = F.regexp_extract("text", f"({_INK})[\\x20\\x09-\\x0D]*\\z", 1)
    small = rows.select(
        "conv", "turn", "mark", F.substring("role", 1, 1).alias("initial"),
        F.when(last == "", "blank").when(last.isin(".", "!", "?"), "fine").otherwise("broken").alias("state"),
    )
    # Equal rows of one turn are one row with a count from here on.
    equal = small.groupBy("conv", "turn", "mark", "initial", "state").agg(F.count(F.lit(1)).alias("n"))
    equal = stored(equal, "conversation-rows")
    first = equal.groupBy("conv", "mark").agg(F.min(F.struct(F.col("turn").isNotNull().alias("known"), "turn")).alias("first"))
    letter = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    same = F.col("e.conv").eqNullSafe(F.col("f.conv")) & (F.col("e.mark") == F.col("f.mark"))
    seen = equal.alias("e").join(first.alias("f"), same).select(
        "e.*", (~F.col("first.turn").eqNullSafe(F.col("turn"))).alias("again"), letter.alias("role")
    )
    repeats = F.expr("repeat('d', cast(n - 1 as int))")
    one = F.when(F.col("again"), "d").when(F.col("state") == "broken", F.upper("role")).otherwise(F.col("role"))
    letters = F.when(F.col("state") == "blank", F.expr("repeat('b', cast(n as int))")).otherwise(F.concat(one, repeats))
    coded = seen.select("conv", "turn", "mark", letters.alias("letters"), F.expr("repeat(role, cast(n as int))").alias("roles"))
    # Ranges of rows in order; each holds few or one of the pieces of a conversation.
    place = F.monotonically_increasing_id()
    ordered = coded.repartitionByRange("conv", "turn", "mark").sortWithinPartitions("conv", "turn", "mark").withColumn("place", place)
    in_order = F.sort_array(F.collect_list(F.struct("place", "letters", "roles")))
    pieces = ordered.groupBy("conv", F.shiftright("place", 33).alias("part")).agg(in_order.alias("rows")).select(
        "conv", "part", F.array_join("rows.letters", "").alias("letters"), F.array_join("rows.roles", "").alias("roles")
    )
    whole = pieces.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("part", "letters", "roles"))).alias("parts")).select(
        "conv", F.array_join("parts.letters", "").alias("signature"), F.array_join("parts.roles", "").alias("initials")
    )
    turns = equal.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    return whole.alias("w").join(turns.alias("t"), F.col("w.conv").eqNullSafe(F.col("t.conv"))).select("w.*", "gaps")


def _count(column: str, letters: str) -> Column:
    return F.length(F.regexp_replace(column, f"[^{letters}]", "")).cast("long")


def _assembled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per conversation from a row with its edits and counts, followed by its own rows."""

    def numbered() -> Iterator[tuple]:
        number = 0
        for pdf in batches:
            for row in pdf.itertuples(index=False, name=None):
                number += row[1] is not None
                yield number, *row

    found, size = [], 0
    for _, rows in groupby(numbered(), key=itemgetter(0)):
        _, conv, audit, counts, _, _ = next(rows)
        repaired = "\n".join(f"{role}:{text}" for role, text in repaired_rows(audit, ((r[4], r[5]) for r in rows)))
        found.append((conv, audit, counts, repaired))
        size += len(repaired)
        if size > _BATCH_CHARS:
            yield pd.DataFrame(found, columns=["conv", "audit", "counts", "repaired"])
            found, size = [], 0
    yield pd.DataFrame(found, columns=["conv", "audit", "counts", "repaired"])


def repair_conversations(messages: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its key, the counts ``gaps`` (missing turns), ``blank``, ``duplicate``
    and ``truncated`` rows (each by its first fault) and ``illegal`` neighbours, the ``cost`` and the
    initials of the edits in order (``audit``), and the ``repaired`` conversation, a line
    ``role:text`` for each message."""
    rows = messages.select(
        F.col(conv).alias("conv"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"),
    ).withColumn("mark", _mark(F.col("role"), F.col("text")))
    signed = stored(_signatures(rows), "conversation-signatures")
    backwards = F.reverse("signature")
    edits = (
        signed.select("signature").distinct().repartitionByRange(backwards).sortWithinPartitions(backwards)
        .mapInPandas(repair_signatures, "signature string, cost long, audit string")
    )
    legal = F.length("initials") - F.length(F.regexp_replace("initials", "s(?=u)|u(?=a)|a(?=u)", ""))
    counts = [
        F.col("gaps"), _count("signature", "b"), _count("signature", "d"), _count("signature", "SUAO"),
        (F.length("initials") - 1 - legal).cast("long"), F.col("cost"),
    ]
    heads = signed.join(edits, "signature").select("conv", "audit", F.array(*counts).alias("counts"))
    key_type = messages.schema[conv].dataType
    stream = heads.unionByName(rows, allowMissingColumns=True).repartition("conv")
    assembled = (
        stream.sortWithinPartitions("conv", F.col("audit").isNull(), "turn", "mark")
        .select(F.col("conv").cast("string").alias("conv"), "audit", "counts", "role", "text")
        .mapInPandas(_assembled, "conv string, audit string, counts array<long>, repaired string")
    )
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return assembled.select(
        F.col("conv").cast(key_type).alias(conv), *(F.col("counts")[n].alias(name) for n, name in enumerate(names)), "audit", "repaired"
    )
