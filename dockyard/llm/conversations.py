"""Repairs conversations whose turns are missing, empty, repeated, cut off or out of turn.

A sound conversation is an optional system message followed by pairs of user and assistant
messages. The cheapest edits that give one come from a small dynamic program over four
states: nothing yet, after the system, after the user, after the assistant. A row turns
into a min-plus transfer matrix that holds, for each two states, the least cost between
them and the edits that cost it.

Conversations break in few ways, so the same sequences of roles and faults come again and
again. Re-Pair replaces the most frequent pair of neighbours by a new symbol until pairs are
rare; the matrix of a symbol is computed once, from those of its two parts, and serves all
conversations of a batch. The edits in a matrix are ropes, which share their parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of edits; keeping a row is free.
REROLE, DELETE, INSERT, COMPLETE = 3, 4, 3, 3

#: A row's symbol: the initial of its role (x for any other), upper-case if its text is cut off.
#: A row that has to go is one of the digits.
ROLES = "suax"
SYMBOLS = ROLES + ROLES.upper() + "0123"
#: For each role's initial, from which state to which it leads.
_MOVES = {"s": [(0, 1)], "u": [(0, 2), (1, 2), (3, 2)], "a": [(2, 3)], "x": []}
_ENDS = (0, 3)

Rope = tuple | str
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def _letters(rope: Rope) -> Iterator[str]:
    rest = [rope]
    while rest:
        part = rest.pop()
        if isinstance(part, str):
            yield from part
        else:
            rest += part[::-1]


def _better(new: tuple[int, Rope], old: tuple[int, Rope] | None) -> bool:
    """Whether ``new`` costs less, or as much with edits that come first in ASCII order."""
    if old is None or new[0] != old[0]:
        return old is None or new[0] < old[0]
    for a, b in zip_longest(_letters(new[1]), _letters(old[1]), fillvalue=""):
        if a != b:
            return a < b
    return False


def _put(matrix: Matrix, at: tuple[int, int], way: tuple[int, Rope]) -> None:
    if _better(way, matrix.get(at)):
        matrix[at] = way


def _times(first: Matrix, then: Matrix) -> Matrix:
    """The cheapest ways through ``first`` and ``then``."""
    out: Matrix = {}
    for (i, k), (cost, edits) in first.items():
        for (m, j), (more, others) in then.items():
            if k == m:
                _put(out, (i, j), (cost + more, (edits, others) if edits and others else edits or others))
    return out


def _insertions() -> Matrix:
    """Nothing, or up to three inserted rows, which lead from any state to any that rows can reach."""
    none: Matrix = {(i, i): (0, "") for i in range(4)}
    some = none | {m: (INSERT, "I") for r in "ua" for m in _MOVES[r]}
    return _times(some, _times(some, some))


def _row(symbol: str) -> Matrix:
    """A row and what may be inserted before it."""
    own: Matrix = {(i, i): (DELETE, "D") for i in range(4)}
    if not symbol.isdigit():
        complete = COMPLETE if symbol.isupper() else 0
        for role in "ua":
            for move in _MOVES[role]:
                _put(own, move, (REROLE + complete, "R"))
        for move in _MOVES[symbol.lower()]:
            _put(own, move, (complete, "K"))
    return _times(_insertions(), own)


def compressed(sequences: list[np.ndarray], symbols: int) -> tuple[list[tuple[int, int]], list[np.ndarray]]:
    """Re-Pair: rules, numbered from ``symbols`` on, and the sequences written with them.

    A rule is made while a pair of neighbours occurs more than a few times, measured by the
    text that is left, which bounds the number of rules.
    """
    text = np.concatenate([np.r_[s.astype(np.int64), -1] for s in sequences])
    rules: list[tuple[int, int]] = []
    while True:
        pairs = np.where((text[:-1] >= 0) & (text[1:] >= 0), text[:-1] << 32 | text[1:], -1)
        found, count = np.unique(pairs[pairs >= 0], return_counts=True)
        if not found.size or count.max() < max(3, text.size // 500):
            break
        pair = found[count.argmax()]
        at = np.flatnonzero(pairs == pair)
        # In a run of one symbol, pairs overlap: every other one is taken.
        run = np.r_[True, np.diff(at) > 1]
        first = at[run][np.cumsum(run) - 1]
        at = at[(at - first) % 2 == 0]
        text[at] = symbols + len(rules)
        text = np.delete(text, at + 1)
        rules.append((int(pair >> 32), int(pair & 0xFFFFFFFF)))
    return rules, np.split(text[text >= 0], np.cumsum(np.diff(np.r_[-1, np.flatnonzero(text < 0)]) - 1)[:-1])


def cheapest_repairs(sequences: list[str]) -> list[tuple[int, str]]:
    """Cost and edits for each sequence of row symbols.

    Edits are K(eep), R(erole), D(elete) and I(nsert) in the order of the conversation.
    """
    if not sequences:
        return []
    rules, written = compressed([np.array([SYMBOLS.index(c) for c in s], np.int64) for s in sequences], len(SYMBOLS))
    matrices = [_row(s) for s in SYMBOLS]
    for a, b in rules:
        matrices.append(_times(matrices[a], matrices[b]))
    after, out = _insertions(), []
    for sequence in written:
        ways: Matrix = {(0, 0): (0, "")}
        for symbol in sequence.tolist():
            ways = _times(ways, matrices[symbol])
        ways = _times(ways, after)
        best: Matrix = {}
        for end in _ENDS:
            if (0, end) in ways:
                _put(best, (0, 0), ways[0, end])
        cost, edits = best[0, 0]
        out.append((cost, "".join(_letters(edits))))
    return out


def _plans(sequences: pa.Array) -> pa.Array:
    each = sequences.dictionary_encode()
    known = each.dictionary.to_pylist()
    places = each.indices
    costs, edits = zip(*cheapest_repairs(known)) if known else ((), ())
    roles = [s.lower().translate(str.maketrans("0123", ROLES)) for s in known]
    illegal = [sum(a + b not in ("su", "ua", "au") for a, b in zip(r, r[1:])) for r in roles]
    columns = [pa.array(illegal, pa.int64()), pa.array(costs, pa.int64()), pa.array(edits, pa.string())]
    return pa.StructArray.from_arrays([c.take(places) for c in columns], ["illegal", "cost", "audit"])


def with_faults(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conv``, ``turn``, ``role``, ``text``, each row's ``place`` in its conversation, and its ``fault``.

    ``place`` orders rows by turn, NULL first, equal turns by a hash of what they say. A row
    is ``blank`` without any letter or sign, ``duplicate`` if its role has said the same before, and
    ``truncated`` if it doesn't end in ``.``, ``!`` or ``?``. NULL in role or text counts as a space.
    """
    said = [F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in (role_col, text_col)]
    named = rows.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"), said[0].alias("role"), said[1].alias("text"))
    # Repeats of a row are numbered without bringing a conversation together.
    again = F.expr("row_number() OVER (PARTITION BY conv, role, text ORDER BY turn NULLS FIRST)")
    end = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = F.when(end == "", "blank").when(F.col("_nth") > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    place = F.struct(F.col("turn").isNotNull().alias("known"), F.col("turn").alias("turn"), F.xxhash64("role", "text").alias("said"), F.col("_nth").alias("nth"))
    return named.withColumn("_nth", again).select("conv", "turn", "role", "text", place.alias("place"), fault.alias("fault"))


def diagnosis(faulty: DataFrame) -> DataFrame:
    """Faults of each conversation and its cheapest repair, from the rows of :func:`with_faults`.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours that don't follow each other in
    a sound conversation. Of every row only its place and one symbol come together.
    """
    role = F.when(F.left("role", F.lit(1)).isin(*"sua"), F.left("role", F.lit(1))).otherwise("x")
    gone = F.translate(role, ROLES, "0123")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), gone).when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    count = [F.count(F.when(F.col("fault") == f, 1)).alias(f) for f in ("blank", "duplicate", "truncated")]
    rows = F.sort_array(F.collect_list(F.struct("place", symbol.alias("symbol"))))
    span = F.coalesce(F.max("turn") - F.min("turn") + 1, F.lit(0))
    each = faulty.groupBy("conv").agg(span.alias("_span"), *count, rows.alias("_rows"))
    turns = F.array_distinct(F.filter(F.col("_rows.place.turn"), lambda t: t.isNotNull()))
    plan = F.arrow_udf(_plans, "struct<illegal:long,cost:long,audit:string>")(F.array_join("_rows.symbol", ""))
    planned = each.select("conv", (F.col("_span") - F.size(turns)).alias("gaps"), "blank", "duplicate", "truncated", plan.alias("_p"))
    return planned.select("conv", "gaps", "blank", "duplicate", "truncated", "_p.*")


def repaired(faulty: DataFrame, plans: DataFrame) -> DataFrame:
    """The rows of every repaired conversation: ``conv``, ``nth``, ``turn``, ``role``, ``text`` and ``edit``.

    Each conversation's plan travels as a row of its own ahead of its rows, so texts pass by
    one at a time and no conversation is held in memory. Rows of a conversation lie
    together and in order. Inserted rows have no turn and an empty text.
    """
    none = F.lit(None)
    audits = plans.select("conv", none.cast("long").alias("turn"), none.cast("string").alias("role"), F.col("audit").alias("text"), none.cast(faulty.schema["place"].dataType).alias("place"), F.lit(0).alias("kind"))
    both = audits.unionByName(faulty.select("conv", "turn", "role", "text", "place", F.lit(1).alias("kind")))
    ordered = both.repartition("conv").sortWithinPartitions("conv", "kind", "place").select("conv", "turn", "role", "text", "kind")
    kind = plans.schema["conv"].dataType.simpleString()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, at, last, nth = None, "", 0, "", 0
        out: list[tuple] = []

        def put(turn: int | None, role: str | None, text: str, edit: str) -> None:
            nonlocal last, nth
            role = role or ("assistant" if last == "u" else "user")
            last, nth = role[0], nth + 1
            out.append((conv, nth, turn, role, text, edit))

        def insert() -> None:
            nonlocal at
            while audit[at : at + 1] == "I":
                put(None, None, "", "I")
                at += 1

        def batch_of(schema: pa.DataType) -> pa.RecordBatch:
            types = [schema, pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
            columns = list(zip(*out)) or [()] * 6
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["conv", "nth", "turn", "role", "text", "edit"])

        schema = None
        for batch in batches:
            schema = batch.schema.field("conv").type
            for own, turn, role, text, row in zip(*[c.to_pylist() for c in batch.columns]):
                if not row:
                    insert()
                    conv, audit, at, last, nth = own, text, 0, "", 0
                    continue
                insert()
                edit = audit[at]
                at += 1
                if edit != "D":
                    put(turn, role if edit == "K" else None, text, edit)
            yield batch_of(schema)
        if schema is not None:
            insert()
            yield batch_of(schema)

    return ordered.mapInArrow(apply, f"conv {kind}, nth long, turn long, role string, text string, edit string")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """``conv`` and ``sha256`` of its ``role:text`` rows joined by line ends, for rows as :func:`repaired` gives them."""
    kind = rows.schema["conv"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state, schema = None, None, None
        for batch in batches:
            schema = batch.schema.field("conv").type
            done = []
            for own, nth, role, text in zip(*[batch[c].to_pylist() for c in ("conv", "nth", "role", "text")]):
                if nth == 1:
                    if state:
                        done.append((conv, state.hexdigest()))
                    conv, state = own, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], schema), pa.array([d[1] for d in done], pa.string())], names=["conv", "sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([conv], schema), pa.array([state.hexdigest()])], names=["conv", "sha256"])

    return rows.mapInArrow(digest, f"conv {kind}, sha256 string")
