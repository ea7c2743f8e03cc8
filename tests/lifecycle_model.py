"""A plain-Python model of the trip lifecycle, applied one feed batch at a time.

It shares no code with the library: validation, staging, tracking, flushing
and loading are re-stated here with ``json`` and dictionaries, so the
vectorised Spark version can be checked against a direct reading of the rules.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re

HEX = "[0-9a-fA-F]"
UUID = re.compile(rf"\{{({HEX}{{8}}-{HEX}{{4}}-{HEX}{{4}}-{HEX}{{4}}-{HEX}{{12}}|{HEX}{{32}})\}}|{HEX}{{8}}-{HEX}{{4}}-{HEX}{{4}}-{HEX}{{4}}-{HEX}{{12}}|{HEX}{{32}}")
TIME = re.compile(r"([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)(?:Z|[+-][0-9]{2}:[0-9]{2})?)?")
FIELDS = ("trip_id", "rider_id", "driver_id", "timestamp", "location", "status", "checkpoint")


def canonical(raw):
    if raw is None or not UUID.fullmatch(raw):
        return None
    d = re.sub(r"[{}\-]", "", raw).lower()
    return f"{d[:8]}-{d[8:12]}-{d[12:16]}-{d[16:20]}-{d[20:]}"


def parse_time(text):
    m = TIME.fullmatch(text) if isinstance(text, str) else None
    if not m:
        return None
    try:
        return dt.datetime.fromisoformat(f"{m.group(1)} {m.group(2) or '00:00:00'}")
    except ValueError:
        return None


def _is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


def staged_event(payload):
    """The flat event of a valid line, or None when the line is invalid."""
    try:
        obj = json.loads(payload)
    except ValueError:
        return None
    if not isinstance(obj, dict) or any(k not in obj for k in FIELDS):
        return None
    loc = obj["location"]
    if not isinstance(loc, dict) or any(k not in loc for k in ("lat", "lon", "address")):
        return None
    if any(obj[k] is None for k in ("trip_id", "rider_id", "driver_id", "timestamp")) or loc["address"] is None:
        return None
    if not (_is_number(loc["lat"]) and _is_number(loc["lon"])):
        return None
    if any(isinstance(obj[k], (dict, list)) for k in FIELDS if k != "location") or isinstance(loc["address"], (dict, list)):
        return None
    trip = canonical(_text(obj["trip_id"]))
    ts = parse_time(_text(obj["timestamp"]))
    if trip is None or ts is None:
        return None
    if obj["status"] is not None and obj["status"] not in ("in_progress", "completed", "cancelled"):
        return None
    if obj["checkpoint"] is not None and obj["checkpoint"] not in ("pickup", "dropoff", "cancelled"):
        return None
    return dict(
        trip_id=trip, rider_id=_text(obj["rider_id"]), driver_id=_text(obj["driver_id"]), timestamp=ts,
        location_lat=float(loc["lat"]), location_lon=float(loc["lon"]), address=_text(loc["address"]),
        status=obj["status"], checkpoint=obj["checkpoint"],
    )


def distance(trip_id):
    return 2 + 48 * (int(hashlib.md5(trip_id.encode()).hexdigest()[:8], 16) / 2**32)


def assemble(trip_id, events):
    """events: archive rows of one trip, ordered by (timestamp, event_id)."""
    evs = sorted(events, key=lambda e: (e["timestamp"], e["event_id"]))

    def slot(e, cp):
        return {"lat": e["location_lat"], "lon": e["location_lon"], "address": e["address"]} if e["checkpoint"] == cp else None

    def first(cp):
        for e in evs:
            if e["checkpoint"] == cp:
                return {"lat": e["location_lat"], "lon": e["location_lon"]}
        return None

    known = [e["status"] for e in evs if e["status"] is not None]
    return dict(
        trip_id=trip_id, start_time=evs[0]["timestamp"], end_time=evs[-1]["timestamp"],
        pickup=[slot(e, "pickup") for e in evs], dropoff=[slot(e, "dropoff") for e in evs],
        distance_km=distance(trip_id),
        status="cancelled" if known and all(s == "cancelled" for s in known) else "completed",
        route=[first("pickup"), first("dropoff")],
    )


def replay(feed, cache, tracker, archive, trips):
    """Applies feed batches in order. All arguments are lists of dicts; returns the final tables and added trips."""
    cache = [dict(r) for r in cache]
    archive = [dict(r) for r in archive]
    tracker = {r["trip_id"]: dict(r) for r in tracker}
    trip_ids = {r["trip_id"] for r in trips}
    by_trip = {}
    for r in archive:
        by_trip.setdefault(canonical(r["trip_id"]), []).append(r)
    added_trips = []
    next_cache_id = max((r["event_id"] for r in cache), default=0) + 1  # a sequence: ids are never reused
    batches = {}
    for r in feed:
        batches.setdefault(r["batch_id"], []).append(r)
    for b in sorted(batches):
        lines = sorted(batches[b], key=lambda r: r["line_no"])
        now = min(r["received_at"] for r in lines)
        events = [staged_event(r["payload"]) for r in lines]
        if all(e is not None for e in events):
            for e in events:
                cache.append(dict(e, event_id=next_cache_id))
                next_cache_id += 1
        counts = {}
        for r in cache:
            c = canonical(r["trip_id"])
            if c is not None:
                counts[c] = counts.get(c, 0) + 1
        for trip, n in counts.items():
            if n == 2 and trip not in tracker:
                tracker[trip] = dict(trip_id=trip, is_complete=True, flushed_at=None)
        pending = {t for t, r in tracker.items() if r["is_complete"] and r["flushed_at"] is None}
        moving = sorted((r for r in cache if canonical(r["trip_id"]) in pending), key=lambda r: (r["timestamp"], r["event_id"]))
        next_archive = max((r["event_id"] for r in archive), default=0) + 1
        for i, r in enumerate(moving):
            row = dict(r, trip_id=canonical(r["trip_id"]), event_id=next_archive + i, cache_event_id=r["event_id"])
            archive.append(row)
            by_trip.setdefault(row["trip_id"], []).append(row)
        moved_ids = {r["event_id"] for r in moving}
        cache = [r for r in cache if r["event_id"] not in moved_ids]
        for t in pending:
            tracker[t]["flushed_at"] = now
        for t in sorted(pending):
            if t not in trip_ids:
                evs = by_trip.get(t, [])
                if evs:  # a tracked trip without any event has nothing to assemble
                    added_trips.append(assemble(t, evs))
                    trip_ids.add(t)
    return dict(cache=cache, archive=archive, tracker=list(tracker.values()), trips_added=added_trips)
