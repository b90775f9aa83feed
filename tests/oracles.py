"""Plain-Python restatements of the rules, used as brute-force oracles."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timezone

import numpy as np

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
NON_FINITE = re.compile(r"[+-]?(nan|inf|infinity)", re.IGNORECASE)


def parse_line(line: str, dim: int = 188):
    """(reason, n_fields, values) of one CSV line."""
    text = line[:-1] if line.endswith("\r") else line
    fields = [f.strip(" ") for f in text.split(",")]
    if text.strip(" ") == "":
        return "empty", len(fields), None
    if any(not (DECIMAL.fullmatch(f) or NON_FINITE.fullmatch(f)) for f in fields):
        return "not_a_number", len(fields), None
    values = [float(f) for f in fields]
    if any(not math.isfinite(v) for v in values):
        return "not_finite", len(fields), None
    if len(fields) != dim:
        return "wrong_length", len(fields), None
    return None, len(fields), values


def decode_value(value: bytes | None, dim: int = 188):
    """(reason, n_values, values, msg_time) of one record's value."""
    if value is None:
        return "null_value", None, None, None
    try:
        obj = json.loads(value.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return "bad_json", None, None, None
    if not isinstance(obj, dict):
        return "bad_json", None, None, None
    ts = obj.get("timestamp")
    msg_time = None
    if isinstance(ts, str):
        try:
            msg_time = datetime.strptime(ts, "%m/%d/%Y %H:%M:%S").replace(tzinfo=timezone.utc)
        except ValueError:
            msg_time = None
    arr = obj.get("signal_values")
    if not isinstance(arr, list):
        return "no_signal", None, None, msg_time
    values = []
    for e in arr:
        if isinstance(e, bool) or e is None or isinstance(e, (list, dict)):
            return "not_a_number", len(arr), None, msg_time
        if isinstance(e, str):
            if not DECIMAL.fullmatch(e):
                return "not_a_number", len(arr), None, msg_time
            e = float(e)
        values.append(float(e))
    if any(not math.isfinite(v) for v in values):
        return "not_finite", len(arr), None, msg_time
    if len(arr) != dim:
        return "wrong_length", len(arr), None, msg_time
    return None, len(arr), values, msg_time


def nearest(signal, centres):
    """(index, distance) of the nearest centre, ties to the first."""
    best, best_d2 = None, None
    for j, c in enumerate(centres):
        d2 = sum((a - b) ** 2 for a, b in zip(signal, c))
        if best_d2 is None or d2 < best_d2:
            best, best_d2 = j, d2
    return best, math.sqrt(best_d2)


def online_fold(centres, weights, batches, decay):
    """Sequential streaming k-means over batches of signals (lists of arrays)."""
    c = np.array(centres, dtype=float)
    w = np.array(weights, dtype=float)
    for batch in batches:
        x = np.array(batch, dtype=float)
        d2 = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        best = d2.argmin(axis=1)
        new_w = decay * w
        new_c = c.copy()
        for j in range(len(c)):
            members = x[best == j]
            if len(members):
                new_c[j] = (decay * w[j] * c[j] + members.sum(axis=0)) / (new_w[j] + len(members))
                new_w[j] += len(members)
        heavy, light = int(new_w.argmax()), int(new_w.argmin())
        if new_w[light] < 1e-8 * new_w[heavy]:
            m = (new_w[heavy] + new_w[light]) / 2
            p = 1e-14 * np.maximum(np.abs(new_c[heavy]), 1.0)
            new_c[light] = new_c[heavy] - p
            new_c[heavy] = new_c[heavy] + p
            new_w[heavy] = new_w[light] = m
        c, w = new_c, new_w
    return c, w
