"""Plain-Python models of the jobs, written from their specifications, row by row."""

import bisect
import datetime as dt
import hashlib
import json
import math
import re
from collections import defaultdict
from decimal import Decimal

import numpy as np

HOUR = dt.timedelta(hours=1)
LOCAL_OFFSET = dt.timedelta(hours=-6)


# --- number text ------------------------------------------------------------------

def number_text(v, single=True):
    """Shortest decimal that reads back, Java style: 40.0, 0.58, 1.0E-4, 1.0E7."""
    if v is None:
        return None
    v = float(v)
    if math.isnan(v):
        return "NaN"
    if math.isinf(v):
        return "Infinity" if v > 0 else "-Infinity"
    if v == 0:
        return "-0.0" if math.copysign(1.0, v) < 0 else "0.0"
    s = str(np.float32(v)) if single else repr(v)
    d = Decimal(s)
    if 1e-3 <= abs(v) < 1e7:
        t = format(d, "f")
        return t if "." in t else t + ".0"
    sign, digits, exp = d.as_tuple()
    e = exp + len(digits) - 1
    digits = list(digits)
    while len(digits) > 1 and digits[-1] == 0:
        digits.pop()
    mant = str(digits[0]) + "." + ("".join(map(str, digits[1:])) or "0")
    return ("-" if sign else "") + mant + "E" + str(e)


def sha(parts):
    return hashlib.sha256("_".join(p for p in parts if p is not None).encode("utf-8")).hexdigest()


# --- payloads -----------------------------------------------------------------------

def decode(body):
    try:
        text = bytes(body).decode("utf-8")
        obj = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def json_number(obj, key):
    if obj is None:
        return None
    v = obj.get(key)
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    v = float(v)
    return None if math.isnan(v) else v


ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")


def device_instant(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    try:
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


MEASURES = [("data_co", "CO"), ("data_o3", "O3"), ("data_no2", "NO2"), ("data_so2", "SO2"),
            ("humidity", "humidity"), ("temp", "temperature")]


def ingest(messages, clock="arrival", fill_zero=True):
    out = []
    for m in messages:
        obj = decode(m["body"])
        sid = obj.get("deviceId") if obj is not None else None
        if sid is not None and not isinstance(sid, str):
            sid = json.dumps(sid)
        if clock == "arrival":
            t = m["enqueued_time"] + LOCAL_OFFSET
        else:
            inst = device_instant(obj.get("TIMESTAMP") if obj is not None else None)
            t = None if inst is None else inst + LOCAL_OFFSET
        vals = {}
        for col, key in MEASURES:
            v = json_number(obj, key)
            v = None if v is None else float(np.float32(v))
            if v is None and fill_zero:
                v = 0.0
            vals[col] = v
        key = None if sid is None or t is None else f"{sid}_{t:%d%m%Y.%H%M%S}"
        uid = sha([key] + [number_text(vals[c]) for c in
                           ["data_co", "data_o3", "data_no2", "data_so2", "humidity", "temp"]])
        out.append({"sensor_id": sid, "entry_uid": uid, "date_time": t, **vals})
    return out


def classify(m):
    try:
        text = bytes(m["body"]).decode("utf-8")
        obj = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        obj = None
    if not isinstance(obj, dict):
        return "malformed", False
    sid = obj.get("deviceId")
    if not isinstance(sid, str):
        return "no_station", False
    mismatch = sid != m["device_id"]
    if not any(json_number(obj, k) is not None or (isinstance(obj.get(k), float) and math.isnan(obj.get(k)))
               for k in ["CO", "SO2", "O3", "NO2"]):
        return "no_pollutants", mismatch
    return "ok", mismatch


# --- scales (written from the breakpoint table) -----------------------------------------

def _lin(x, c_lo, c_hi, i_lo, i_hi):
    return ((i_hi - i_lo) / (c_hi - c_lo)) * (x - c_lo) + i_lo


def no2_index(x):
    if x <= 53: return _lin(x, 0, 53, 0, 50)
    if x <= 100: return _lin(x, 54, 100, 51, 100)
    if x <= 360: return _lin(x, 101, 360, 101, 150)
    if x <= 649: return _lin(x, 361, 649, 151, 200)
    if x <= 1249: return _lin(x, 650, 1249, 201, 300)
    if x <= 1649: return _lin(x, 1250, 1649, 301, 400)
    return 1650


def so2_index(x):
    if x <= 35: return _lin(x, 0, 35, 0, 50)
    if x <= 75: return _lin(x, 36, 75, 51, 100)
    if x <= 185: return _lin(x, 76, 185, 101, 150)
    if x <= 304: return _lin(x, 186, 304, 151, 200)
    if x <= 604: return _lin(x, 305, 604, 201, 300)
    if x <= 804: return _lin(x, 605, 804, 301, 400)
    return 810


def co_index(x, corrected=False):
    if x <= 4.4: return _lin(x, 0, 4.4, 0, 50)
    if x <= 9.4: return _lin(x, 4.5, 9.4, 51, 100)
    if x <= 12.4: return _lin(x, 9.5, 12.4, 101, 150)
    if x <= 15.4: return _lin(x, 12.5, 15.4, 151, 200)
    if corrected:
        if x <= 30.4: return _lin(x, 15.5, 30.4, 201, 300)
        return _lin(x, 30.5, 40.4, 301, 400)
    if x <= 30.4: return _lin(x, 15.5, 30.4, 301, 400)
    if x > 40.4: return _lin(x, 30.5, 40.4, 201, 300)
    return 0


def o3_index(x):
    if x <= 0.054: return _lin(x, 0, 0.054, 0, 50)
    if x <= 0.070: return _lin(x, 0.055, 0.070, 51, 100)
    if x <= 0.085: return _lin(x, 0.071, 0.085, 101, 150)
    if x <= 0.105: return _lin(x, 0.086, 0.105, 151, 200)
    return _lin(x, 0.106, 0.2, 201, 300)


SCALES = {"NO2": no2_index, "SO2": so2_index, "CO": co_index, "O3": o3_index}


def score(pollutant, x, corrected=False):
    if x is None:
        return None
    x = float(x)
    if math.isnan(x):
        return 0
    if pollutant == "CO":
        return int(co_index(x, corrected))
    return int(SCALES[pollutant](x))


def category(g):
    for lo, hi, c in ((0, 50, 1), (51, 100, 2), (101, 150, 3), (151, 200, 4), (201, 250, 5)):
        if lo < g < hi:
            return c
    return 6 if g > 251 else None


# --- reports ------------------------------------------------------------------------

def _trunc(t):
    return t.replace(minute=0, second=0, microsecond=0)


def _max(vals):
    vals = [v for v in vals if v is not None]
    return max(vals) if vals else None


def _mean(vals):
    vals = [float(v) for v in vals if v is not None]
    return math.fsum(vals) / len(vals) if vals else None


def _f(v):
    return None if v is None else float(np.float32(v))


def report_row(sid, h, hour_rows, peak_rows, corrected=False):
    mx = {p: _max(r[c] for r in hour_rows) for p, c in
          [("NO2", "data_no2"), ("SO2", "data_so2")]}
    co = _max(r["data_co"] for r in peak_rows)
    o3 = _max(r["data_o3"] for r in peak_rows)
    idx = {"co": score("CO", co, corrected), "so2": score("SO2", mx["SO2"]),
           "no2": score("NO2", mx["NO2"]), "o3": score("O3", o3)}
    temp = _mean(r["temp"] for r in hour_rows)
    hum = _mean(r["humidity"] for r in hour_rows)
    return finish(sid, h, idx, temp, hum)


def finish(sid, h, idx, temp, hum):
    fl = {k: (None if v is None else float(v)) for k, v in idx.items()}
    general = int(max(v if v is not None else 0 for v in fl.values()))
    uid = sha([None if h is None else f"{h:%Y-%m-%d %H:%M:%S}", sid]
              + [number_text(fl[k]) for k in ["co", "o3", "no2", "so2"]]
              + [number_text(hum, single=False), number_text(temp, single=False)])
    return {"measure_window_start_1hr": None if h is None else h - HOUR,
            "measure_window_start_8hr": None if h is None else h - 8 * HOUR,
            "measure_window_end": h, "co_aqi": fl["co"], "so2_aqi": fl["so2"], "no2_aqi": fl["no2"],
            "o3_aqi": fl["o3"], "general_aqi": general, "temp_avg": temp, "humidity_avg": hum,
            "entry_uid": uid, "sensor_id": sid}


def _by_station(readings):
    st = defaultdict(list)
    for r in readings:
        st[r["sensor_id"]].append(r)
    for rows in st.values():
        rows.sort(key=lambda r: r["date_time"])
    return st


def backfill(readings, peak="lookback", corrected=False):
    out = []
    for sid, rows in _by_station(readings).items():
        if sid is None:
            continue
        times = [r["date_time"] for r in rows]
        for h in sorted({_trunc(t) for t in times}):
            hour_rows = rows[bisect.bisect_left(times, h):bisect.bisect_left(times, h + HOUR)]
            if peak == "lookback":
                peak_rows = rows[bisect.bisect_right(times, h - 10 * HOUR):bisect.bisect_left(times, h + HOUR)]
            else:
                peak_rows = rows[bisect.bisect_left(times, h - 7 * HOUR):bisect.bisect_left(times, h + HOUR)]
            out.append(report_row(sid, h, hour_rows, peak_rows, corrected))
    return out


def hourly_report(readings, as_of, by_station=None, all_times=None):
    st = by_station or _by_station(readings)
    h0 = _trunc(as_of)
    active = set()
    for sid, rows in st.items():
        times = [r["date_time"] for r in rows]
        lo = bisect.bisect_right(times, max(as_of - dt.timedelta(minutes=50), h0 - dt.timedelta(microseconds=1)))
        hi = bisect.bisect_right(times, as_of)
        if any(rows[i]["date_time"] >= h0 for i in range(lo, hi)):
            active.add(sid)
    out = []
    for sid in active:
        rows = st[sid]
        times = [r["date_time"] for r in rows]
        hour_rows = rows[bisect.bisect_left(times, h0):bisect.bisect_right(times, as_of)]
        if sid is None or not hour_rows:
            out.append(finish(sid, None, {"co": None, "so2": None, "no2": None, "o3": None}, None, None))
            continue
        peak_rows = rows[bisect.bisect_right(times, h0 - 10 * HOUR):bisect.bisect_right(times, as_of)]
        out.append(report_row(sid, h0, hour_rows, peak_rows))
    return out


def replay(readings, first, until, every=dt.timedelta(minutes=50)):
    st = _by_station(readings)
    out = []
    t = first
    while t < until:
        for row in hourly_report(readings, t, st):
            out.append({**row, "as_of": t})
        t += every
    return out


def score_with_scales(readings, scale_rows):
    scales = defaultdict(dict)
    for r in scale_rows:
        scales[r["scale_id"]].setdefault(r["pollutant"], []).append(r)
    out = []
    cols = {"CO": "data_co", "O3": "data_o3", "NO2": "data_no2", "SO2": "data_so2"}
    for sid, rows in _by_station(readings).items():
        if sid is None:
            continue
        hourly = defaultdict(list)
        for r in rows:
            hourly[_trunc(r["date_time"])].append(r)
        for h in sorted(hourly):
            for scale_id, pols in scales.items():
                res = {}
                for p, col in cols.items():
                    bands = sorted(pols.get(p, []), key=lambda b: b["band"])
                    if not bands:
                        res[p] = None
                        continue
                    if bands[0]["averaging"] == "8h":
                        x = _max(r[col] for k in range(8) for r in hourly.get(h - k * HOUR, []))
                    else:
                        x = _max(r[col] for r in hourly[h])
                    x = float(x)
                    hit = [b for b in bands if x <= b["c_hi"]]
                    if hit:
                        b = hit[0]
                        v = b["i_lo"] + (b["i_hi"] - b["i_lo"]) * (x - b["c_lo"]) / (b["c_hi"] - b["c_lo"])
                    else:
                        v = bands[-1]["i_hi"]
                    res[p] = int(v)
                vals = [v for v in res.values() if v is not None]
                out.append({"scale_id": scale_id, "sensor_id": sid, "measure_window_end": h,
                            "co_index": res["CO"], "o3_index": res["O3"], "no2_index": res["NO2"],
                            "so2_index": res["SO2"], "overall_index": max(vals) if vals else None})
    return out
