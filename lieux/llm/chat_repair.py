"""Finds faults in the turns of conversations and repairs their order at the least cost.

A repaired conversation is empty, or has an optional system turn and then users and assistants in turn.
Rows may be kept, deleted or given another role, and empty turns may be put in. The cheapest edits are
found by iterative-deepening A*: a depth-first search tries edits in alphabetical order within a cost
limit that rises until a path ends well, so the first one found is the alphabetically first of the cheapest.
A table keeps, for every state that failed, how much it needs at least; that holds under later limits too.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lieux.llm import textmap

WHITE_SPACE = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
STEP = 50
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}  # roles that may come next; the last one can also be put in


@functools.lru_cache(maxsize=100_000)
def cheapest_edits(rows: str) -> tuple[int, str]:
    """Cost and initials (Delete, Insert, Keep, Rerole) of the cheapest edits, alphabetically first of equals.

    ``rows`` has one letter for each row: the initial of its role (o for any but system, user and assistant),
    a capital if its text is truncated, or x if it has to go.
    """
    end = len(rows)
    needs = {(end, "u"): INSERT, (end, "s"): 2 * INSERT}  # at least, for a state: rows done and the last role
    sure, floor, standing = [0] * (end + 1), [0] * (end + 1), [end] * (end + 1)

    def apart(i: int, k: int) -> int:
        """Cost from row ``i`` on if the standing row ``k`` cannot follow what is before it.

        Something is put in before it or it gets an edit, if not the row before. To delete a truncated row
        costs only a little more than to leave it.
        """
        cut = rows[k].isupper() or (i < k and rows[i].isupper())
        return sure[i] - sure[k + 1] + (DELETE - TRUNCATED if cut else INSERT) + floor[k + 1]

    def estimate(start: int, stop: int) -> None:
        """Fill ``floor``, the least cost from a row on whatever precedes it, from its value at ``stop`` backwards.

        Neighbours that cannot stand together are counted in separate pairs, so that each needs an edit of its own.
        """
        standing[stop] = stop
        for i in range(stop - 1, start - 1, -1):
            own = DELETE if rows[i] == "x" else TRUNCATED * rows[i].isupper()
            sure[i], floor[i], k = sure[i + 1] + own, floor[i + 1] + own, standing[i + 1]
            if rows[i] != "x" and k < stop and rows[k].lower() not in FOLLOWING.get(rows[i].lower(), ""):
                floor[i] = max(floor[i], apart(i, k))
            standing[i] = k if rows[i] == "x" else i

    def least(i: int, last: str) -> int:
        if (known := needs.get((i, last))) is not None:
            return known
        k = standing[i]
        if k == end or k % STEP == 0 or rows[k].lower() in FOLLOWING[last]:
            return floor[i]
        return max(floor[i], apart(k, k) + sure[i] - sure[k])

    def edits(i: int, last: str) -> list[tuple[str, int, int, str]]:
        made = FOLLOWING[last][-1]
        out = [("D", DELETE, i + 1, last)] if i < end else []
        out.append(("I", INSERT, i, made))
        if i < end and rows[i] != "x":
            role, cut = rows[i].lower(), TRUNCATED * rows[i].isupper()
            if role in FOLLOWING[last]:
                out.append(("K", cut, i + 1, role))
            if role != made:
                out.append(("R", REROLE + cut, i + 1, made))
        return out

    def search(start: int, first: str, stop: int) -> tuple[int, str]:
        """Cheapest edits from a state on to the end, given only up to row ``stop``, from which on needs are known exactly."""
        while True:
            limit = least(start, first)
            # Each entry: the state, what was spent up to it, its edits yet to try, the edit to it.
            path, lowest = [(start, first, 0, iter(edits(start, first)), "")], [None]
            while path:
                i, last, spent, untried, _ = path[-1]
                if i == stop and (i < end or last in ("", "a")):
                    return spent + needs.get((i, last), 0), "".join(step[4] for step in path)
                for name, cost, j, role in untried:
                    need = cost + least(j, role)
                    if spent + need <= limit:
                        path.append((j, role, spent + cost, iter(edits(j, role)), name))
                        lowest.append(None)
                        break
                    lowest[-1] = need if lowest[-1] is None else min(lowest[-1], need)
                else:
                    path.pop()
                    needs[i, last] = need = max(lowest.pop(), needs.get((i, last), 0))
                    if path:
                        need += spent - path[-1][2]
                        lowest[-1] = need if lowest[-1] is None else min(lowest[-1], need)

    # A long conversation is solved from its end, some rows at a time, so that raising the limit repeats little work.
    stop = end
    for start in range((end - 1) // STEP * STEP, 0, -STEP):
        estimate(start, stop)
        needs.update({(start, last): search(start, last, stop)[0] for last in FOLLOWING})
        floor[start] = min(needs[start, last] for last in FOLLOWING)
        stop = start
    estimate(0, stop)
    return search(0, "", end)


def _turns(rows: str, audit: str) -> tuple[list[int], list[str | None]]:
    """Of each repaired turn: the number of its row from 1, or 0 for one put in, and its role where that is new."""
    i, last, places, roles = 0, "", [], []
    for edit in audit:
        i += edit != "I"
        if edit != "D":
            last = rows[i - 1].lower() if edit == "K" else FOLLOWING[last][-1]
            places.append(0 if edit == "I" else i)
            roles.append(None if edit == "K" else {"u": "user", "a": "assistant"}[last])
    return places, roles


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conv_id of ``turns`` (conv_id, turn, role, text), with its faults and its repaired turns.

    Rows are taken by turn, those without one first, equal ones by role and text. Counted are gaps (turn numbers
    missing between the smallest and the largest), blank rows (null, empty or only ASCII white space), duplicate
    rows (role and text stood in an earlier row), truncated rows (the text ends without ``.``, ``!`` or ``?``; a
    row counts under the first fault it has) and illegal neighbours (not system-user, user-assistant or
    assistant-user). Blank and duplicate rows are deleted; cost and audit tell the edits, ``repaired`` has role
    and text of each turn left. A null role is like an unknown one; rows without a conv_id are one conversation.
    Other columns are not read. A conversation is one training text, so one task holds it whole.
    """
    rows = turns.select("conv_id", "turn", "role", "text")
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    again = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    ending = F.right(F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE)), F.lit(1))
    initial = F.coalesce(F.substring("role", 1, 1), F.lit(""))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    marked = (rows.withColumn("place", F.row_number().over(in_order)).withColumn("time", F.row_number().over(again))
              .withColumn("fault", F.when(ending == "", "blank").when(F.col("time") > 1, "duplicate")
                          .when(~ending.isin(".", "!", "?"), "truncated"))
              .withColumn("pair", F.concat(F.lag(initial).over(in_order), initial))
              .withColumn("letter", F.when(F.col("fault").isin("blank", "duplicate"), "x")
                          .when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)))
    row = F.struct("place", "letter", "role", "text", "turn")
    whole = marked.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(row)).alias("rows"), (F.max("turn") - F.min("turn") + 1).alias("span"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
        F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"))
    numbered = F.size(F.array_distinct(F.filter("rows.turn", lambda t: t.isNotNull())))
    whole = whole.withColumn("gaps", F.coalesce(F.col("span") - numbered, F.lit(0)).cast("long")).withColumn(
        "letters", F.array_join("rows.letter", ""))

    def search(letters: pa.Array) -> list[pa.Array]:
        found = [(x, *cheapest_edits(x)) for x in letters.to_pylist()]
        made = [_turns(x, audit) for x, _, audit in found]
        ends = pa.array(np.concatenate([[0], np.cumsum([len(places) for places, _ in made])]).astype(np.int32))
        return [pa.array([cost for _, cost, _ in found], pa.int64()), pa.array([audit for _, _, audit in found], pa.string()),
                pa.ListArray.from_arrays(ends, pa.array([p for places, _ in made for p in places], pa.int32())),
                pa.ListArray.from_arrays(ends, pa.array([r for _, roles in made for r in roles], pa.string()))]

    faults = ["gaps", "blank", "duplicate", "truncated", "illegal"]
    fields = [T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType()),
              T.StructField("places", T.ArrayType(T.IntegerType())), T.StructField("roles", T.ArrayType(T.StringType()))]
    searched = textmap.map_text(whole, "letters", ["conv_id", "rows", *faults], fields, search)
    repaired = F.zip_with("places", "roles", lambda place, role: F.struct(
        F.coalesce(role, F.get("rows.role", place - 1)).alias("role"),
        F.coalesce(F.get("rows.text", place - 1), F.lit("")).alias("text")))
    return searched.select("conv_id", *faults, "cost", "audit", repaired.alias("repaired"))
