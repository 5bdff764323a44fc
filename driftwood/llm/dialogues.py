"""Cheapest repair of conversations whose turns are missing, doubled, cut off or out of order.

A conversation is reduced to a signature: one letter per turn for its role
and fault. What the rest of a conversation costs depends only on the letters
that follow and on the role before them. So signatures are sorted by their
ends, and those with the same end share its nodes in an automaton: cost and
first edit of every ending are worked out once per node and preceding role,
for all conversations together. The edits are then applied to the turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwood.llm.storage import stored

#: A repaired conversation is empty, or an optional system turn and then user and assistant turns in pairs.
#: For the initial of the turn before ("" at the start): the roles that may follow.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
MAY_END = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1

#: Signatures are put together from pieces of this many turns.
PIECE_TURNS = 1024

#: cost, edit and the initial after it; K keeps, R changes the role, D deletes, I inserts, "" ends
Step = tuple[int, str, str]


def with_inserts(steps: dict[str, Step]) -> dict[str, Step]:
    """Steps that may also insert the next user or assistant turn; equal costs go to the earlier letter."""
    out = {}
    for before in ("u", "a", "", "s"):
        after = FOLLOWS[before][-1]
        rest = out.get(after, steps[after]) if before in ("", "s") else steps[after]
        out[before] = min(steps[before], (INSERT + rest[0], "I", after))
    return out


def ending() -> dict[str, Step]:
    """Best steps after the last turn."""
    far = 1 << 60
    return with_inserts({before: (0 if before in MAY_END else far, "", before) for before in FOLLOWS})


def node(letter: str, rest: dict[str, Step]) -> dict[str, Step]:
    """Best steps from a turn on, for each initial before it, given those from the next turn on."""
    steps = {}
    for before, may in FOLLOWS.items():
        options = [(DELETE + rest[before][0], "D", before)]
        if letter != "x":
            extra, role = (CUT_OFF if letter.isupper() else 0), letter.lower()
            options.append((REROLE + extra + rest[may[-1]][0], "R", may[-1]))
            if role in may:
                options.append((extra + rest[role][0], "K", role))
        steps[before] = min(options)
    return with_inserts(steps)


def cheapest_edits(signatures: DataFrame) -> DataFrame:
    """(signature, cost, audit) of every distinct signature.

    Sorted by their ends, neighbours share the longest common ending, so a
    task holds the nodes of one signature at a time and builds each node of
    its stretch once.
    """
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, last = [ending()], ""
        for batch in batches:
            backwards, costs, audits = batch.column("backwards").to_pylist(), [], []
            for letters in backwards:
                shared = 0
                while shared < min(len(letters), len(last)) and letters[shared] == last[shared]:
                    shared += 1
                del nodes[shared + 1:]
                for letter in letters[shared:]:
                    nodes.append(node(letter, nodes[-1]))
                last = letters
                depth, before, edits = len(letters), "", []
                costs.append(nodes[depth][before][0])
                while (step := nodes[depth][before])[1]:
                    edits.append(step[1])
                    depth, before = depth - (step[1] != "I"), step[2]
                audits.append("".join(edits))
            yield pa.RecordBatch.from_arrays([pa.array([b[::-1] for b in backwards], pa.string()), pa.array(costs, pa.int64()),
                                              pa.array(audits, pa.string())], names=["signature", "cost", "audit"])

    return (signatures.select(F.reverse("signature").alias("backwards")).distinct()
            .repartitionByRange("backwards").sortWithinPartitions("backwards")
            .mapInArrow(solve, "signature string, cost long, audit string"))


def faulty_turns(turns: DataFrame) -> DataFrame:
    """Turns numbered from 1 within their conversation, with their fault and signature letter."""
    own = Window.partitionBy("conversation").orderBy(F.asc_nulls_first("turn"), "role", "text")
    same = Window.partitionBy("conversation", "role", "text").orderBy(F.asc_nulls_first("turn"))
    initial = F.substring("role", 1, 1)
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(role))
              .otherwise(role))
    before = F.lag("initial").over(own)
    return (turns.repartition("conversation").withColumn("copy", F.row_number().over(same)).withColumn("initial", initial)
            .withColumn("fault", fault).withColumn("letter", letter)
            .select("conversation", F.row_number().over(own).alias("place"), "turn", "role", "text", "fault", "letter",
                    (before.isNotNull() & ~F.concat(before, "initial").isin("su", "ua", "au")).alias("illegal"),
                    (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(own))).alias("new_turn")))


def summaries(turns: DataFrame) -> DataFrame:
    """Signature and fault counts per conversation; a long one is put together from pieces."""
    def count(condition: Column, name: str) -> Column:
        return F.count(F.when(condition, 1)).alias(name)

    def joined(order: str, value: str) -> Column:
        parts = F.sort_array(F.collect_list(F.struct(order, value)))
        return F.array_join(F.transform(parts, lambda p: p[value]), "").alias("signature")

    faults = ["blank", "duplicate", "truncated"]
    sums = [*faults, "illegal", "turns"]
    pieces = turns.groupBy("conversation", F.floor((F.col("place") - 1) / PIECE_TURNS).alias("piece")).agg(
        joined("place", "letter"), *[count(F.col("fault") == f, f) for f in faults], count(F.col("illegal"), "illegal"),
        count(F.col("new_turn"), "turns"), F.min("turn").alias("least"), F.max("turn").alias("most"))
    whole = pieces.groupBy("conversation").agg(
        joined("piece", "signature"), *[F.sum(c).alias(c) for c in sums], F.min("least").alias("least"), F.max("most").alias("most"))
    gaps = F.coalesce(F.col("most") - F.col("least") + 1 - F.col("turns"), F.lit(0)).cast("long")
    return whole.select("conversation", "signature", gaps.alias("gaps"), *sums[:-1])


def repair_conversations(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per conversation with its faults, the cheapest edits and a digest of the repaired turns.

    Turns are taken in the order of their number, missing ones first, ties by
    role and text. A turn's first fault counts: blank, duplicate (an earlier
    turn has its role and text) or truncated (no closing mark at the end).
    ``gaps`` counts missing turn numbers and ``illegal`` neighbours whose
    roles may not follow each other. Blank and duplicate turns are deleted;
    others are kept, deleted or get another role, and empty turns are
    inserted, until the roles are in order at least cost. ``audit`` has the
    initial of each edit, the least in ASCII order among equally cheap ones.
    ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.

    A null role or text reads as one space; a null key is a conversation of
    its own. Repeated rows are duplicates. Other columns are ignored. An empty
    table gives an empty result.

    A digest runs over a conversation from its first turn to its last, so one
    task reads them all; it holds one turn at a time and a letter for each.
    """
    turns = stored(faulty_turns(rows.select(
        F.col(key).alias("conversation"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"))), "conversation-turns")
    found = stored(summaries(turns), "conversation-signatures")
    edits = stored(cheapest_edits(found), "signature-edits")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    heads = found.join(edits, "signature").select("conversation", F.lit(0).alias("place"), *counts, "audit")
    stream = (heads.unionByName(turns.select("conversation", "place", "role", "text"), allowMissingColumns=True)
              .repartition("conversation").sortWithinPartitions("conversation", "place"))
    names = ["conversation", *counts, "audit", "repaired_sha256"]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head: dict | None = None
        done: list[dict] = []
        digest, at, before = hashlib.sha256(), 0, ""

        def add(name: str, words: str) -> None:
            nonlocal before
            digest.update(f"{chr(10) if before else ''}{name}:{words}".encode())
            before = name[:1]

        def insert() -> None:
            nonlocal at
            while head["audit"][at:at + 1] == "I":
                add(ROLES[FOLLOWS[before][-1]], "")
                at += 1

        def finish() -> None:
            if head is not None:
                insert()
                done.append(head | {"repaired_sha256": digest.hexdigest()})

        def results() -> pa.RecordBatch:
            columns = [pa.array([d[n] for d in done], kinds.field(n).type) for n in names]
            return pa.RecordBatch.from_arrays(columns, names=names)

        kinds = pa.schema([])
        for batch in batches:
            kinds = batch.schema.append(pa.field("repaired_sha256", pa.string()))
            for row in batch.to_pylist():
                if row["place"] == 0:
                    finish()
                    head, digest, at, before = row, hashlib.sha256(), 0, ""
                    continue
                insert()
                edit = head["audit"][at]
                at += 1
                if edit == "K":
                    add(row["role"], row["text"])
                elif edit == "R":
                    add(ROLES[FOLLOWS[before][-1]], row["text"])
            yield results()
            done.clear()
        finish()
        if done:
            yield results()

    kind = turns.schema["conversation"].dataType.simpleString()
    schema = f"conversation {kind}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string"
    return stream.mapInArrow(apply, schema).withColumnRenamed("conversation", key)
