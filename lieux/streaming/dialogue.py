"""Streaming dialogue progress: per-session slot filling over the chat log read as a stream.

Turns wait in keyed state until the watermark passes them and are then folded
in turn order; each batch also re-emits the provisional outcome of the turns
still waiting, so the result table is complete when the input ends. Sessions
idle past the timeout are folded and their state dropped.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lieux.operators.chat import REQUIRED_SLOTS
from lieux.session import job_dir
from lieux.sources.tables import read_stream
from lieux.streaming.sinks import append_changes, latest_rows, run_to_completion

# The state function runs in Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WATERMARK = "1 hour"
IDLE_TIMEOUT_MS = 24 * 3600 * 1000
STATE_SCHEMA = "pending string, slots string, last_turn int, buffer string"
OUTPUT_SCHEMA = "session_id string, turn int, intent string, action string, missing_slots array<string>"


def fold(pending, slots: dict, turns: list[dict], required: dict = REQUIRED_SLOTS):
    """Apply turns (in turn order) to (pending intent, slots); returns the new pair and one row per turn."""
    rows = []
    for t in turns:
        current = pending if pending is not None else t["intent"]
        merged = dict(slots)
        merged.update({k: v for k, v in (t["slots"] or {}).items() if v is not None})
        missing = [s for s in required.get(current, []) if s not in merged]
        if missing:
            pending, slots = current, merged
            rows.append((t["turn"], current, "clarification", missing))
        else:
            pending, slots = None, {}
            rows.append((t["turn"], current, "response", []))
    return pending, slots, rows


def _utc_ms(t) -> int:
    t = pd.Timestamp(t)
    t = t.tz_localize("UTC") if t.tzinfo is None else t
    return int(t.timestamp() * 1000)


def _dialogue_fn(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    (session_id,) = key
    if state.exists:
        pending, slots_json, last_turn, buf_json = state.get
        slots, buffer = json.loads(slots_json), json.loads(buf_json)
    else:
        pending, slots, last_turn, buffer = None, {}, -1, []
    seen = {t["turn"] for t in buffer}
    for pdf in pdfs:
        for r in pdf.itertuples(index=False):
            if int(r.turn) > last_turn and int(r.turn) not in seen:
                seen.add(int(r.turn))
                buffer.append({"turn": int(r.turn), "ms": _utc_ms(r.ts), "intent": r.intent,
                               "slots": dict(r.slots) if r.slots is not None else {}})
    buffer.sort(key=lambda t: t["turn"])
    watermark = state.getCurrentWatermarkMs() or 0
    ready = len(buffer) if state.hasTimedOut else 0
    if not state.hasTimedOut:
        while ready < len(buffer) and buffer[ready]["ms"] <= watermark:
            ready += 1
    pending, slots, committed = fold(pending, slots, buffer[:ready])
    if committed:
        last_turn = committed[-1][0]
    waiting = buffer[ready:]
    _, _, provisional = fold(pending, slots, waiting)
    if state.hasTimedOut:
        state.remove()
    else:
        state.update((pending, json.dumps(slots), last_turn, json.dumps(waiting)))
        newest = max([t["ms"] for t in buffer] + [watermark])
        state.setTimeoutTimestamp(newest + IDLE_TIMEOUT_MS)
    rows = committed + provisional
    yield pd.DataFrame([{"session_id": session_id, "turn": t, "intent": i, "action": a, "missing_slots": m}
                        for t, i, a, m in rows], columns=["session_id", "turn", "intent", "action", "missing_slots"])


def chat_dialogue_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct turn: clarification with the missing slots, or response, from the stream."""
    base = job_dir(spark, "dialogue_stream", folder)
    turns = read_stream(spark, folder, "chat_turns").withWatermark("ts", WATERMARK)
    out = turns.groupBy("session_id").applyInPandasWithState(
        _dialogue_fn, OUTPUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.EventTimeTimeout)
    run_to_completion(out, append_changes(f"{base}/table"), f"{base}/checkpoint")
    return latest_rows(spark, f"{base}/table", ["session_id", "turn"]).select("session_id", "turn", "intent", "action", "missing_slots")
