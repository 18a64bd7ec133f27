"""A plain-Python model of the report-file ingest, used to check the Spark jobs.

It walks every file line by line with a character-level CSV splitter, so it
shares no code or regex with the library.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from pathlib import Path

import duckdb

START = dt.date(2020, 1, 22)
NULLS = {"", "NA", "N/A", "NULL", "null", "NaN", "nan", "n/a"}
SPELLINGS = {
    "country_region": ("Country/Region", "Country_Region"),
    "province_state": ("Province/State", "Province_State"),
    "admin2": ("Admin2",),
    "confirmed": ("Confirmed",),
}


def split_line(line: str) -> tuple[list[str], bool]:
    """Fields with quotes removed, and whether a quote was left open."""
    fields, cur, quoted, i, opened = [], [], False, 0, False
    at_start = True
    while i < len(line):
        ch = line[i]
        if quoted:
            if ch == '"':
                if i + 1 < len(line) and line[i + 1] == '"':
                    cur.append('"')
                    i += 1
                else:
                    quoted = False
            else:
                cur.append(ch)
        elif ch == '"' and at_start:
            quoted, opened = True, True
        elif ch == ",":
            fields.append("".join(cur))
            cur, at_start = [], True
            i += 1
            continue
        else:
            cur.append(ch)
        at_start = False
        i += 1
    fields.append("".join(cur))
    return fields, quoted


def name_day(path: str):
    name = path.rsplit("/", 1)[-1]
    if not re.fullmatch(r"\d{2}-\d{2}-\d{4}\.csv", name):
        return name, None
    try:
        return name, dt.date(int(name[6:10]), int(name[0:2]), int(name[3:5]))
    except ValueError:
        return name, None


def load(tables_dir: str, kind: str = "report"):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    files = con.execute(
        f"SELECT file_id, feed, path, arrived_at FROM read_parquet('{Path(tables_dir) / f'{kind}_files.parquet'}')"
    ).fetchall()
    lines = defaultdict(list)
    for fid, no, text in con.execute(
        f"SELECT file_id, line_no, line FROM read_parquet('{Path(tables_dir) / f'{kind}_lines.parquet'}') ORDER BY 1, 2"
    ).fetchall():
        lines[fid].append((no, text))
    return files, lines


def position(header: list[str], column: str):
    for spelled in SPELLINGS[column]:
        if spelled in header:
            return header.index(spelled)
    return None


def bound(header: list[str], fields: list[str]) -> dict:
    out = {}
    for column in SPELLINGS:
        pos = position(header, column)
        out[column] = fields[pos] if pos is not None and pos < len(fields) else None
    return out


def whole_count(text):
    return text is not None and text not in NULLS and re.fullmatch(r"[+-]?\d+(\.0*)?", text) is not None and abs(count(text)) < 2**63


def verdicts(tables_dir: str) -> dict[int, dict]:
    files, lines = load(tables_dir)
    return judge(files, lines)


def judge(files: list[tuple], lines: dict[int, list[tuple[int, str]]]) -> dict[int, dict]:
    """Verdicts of (file_id, feed, path, arrived_at) files with their numbered lines."""
    newest = {}
    for fid, feed, path, arrived in files:
        key = (arrived, fid)
        if path not in newest or key > newest[path]:
            newest[path] = key
    out = {}
    for fid, feed, path, arrived in files:
        name, day = name_day(path)
        rec = {"file_id": fid, "feed": feed, "path": path, "name": name, "day": day, "arrived_at": arrived}
        text = lines.get(fid, [])
        header, header_open = ([], False)
        if text and text[0][0] == 1:
            header, header_open = split_line(text[0][1].lstrip("﻿"))
        data = [(no, split_line(t)) for no, t in text if no >= 2]
        rows = [bound(header, f) for _, (f, _) in data]
        if day is None or day < START:
            verdict, reason = "ignored", "not_a_report"
        elif newest[path] != (arrived, fid):
            verdict, reason = "superseded", "superseded"
        elif not text or text[0][0] != 1 or any(position(header, c) is None for c in ("confirmed", "country_region", "province_state")):
            verdict, reason = "rejected", "missing_column"
        elif header_open or any(o or len(f) > len(header) for _, (f, o) in data):
            verdict, reason = "rejected", "parse_error"
        elif any(r["confirmed"] not in NULLS and r["confirmed"] is not None and not whole_count(r["confirmed"]) for r in rows):
            verdict, reason = "rejected", "bad_count"
        elif rows and all(r["province_state"] is None or r["province_state"] in NULLS for r in rows):
            verdict, reason = "rejected", "blank_province"
        else:
            verdict, reason = "accepted", None
        rec.update(verdict=verdict, reason=reason, rows=rows, lines=text)
        out[fid] = rec
    return out


def clean(value, country=False):
    if value is None or value in NULLS:
        return None
    value = value.replace(", ", " - ")
    if country and value == "Mainland China":
        return "China"
    return value


def count(text):
    if text is None or text in NULLS:
        return None
    return int(text.split(".")[0])


def base_rows(judged: dict[int, dict]) -> list[tuple]:
    out = []
    for rec in judged.values():
        if rec["verdict"] != "accepted":
            continue
        for r in rec["rows"]:
            out.append(
                (
                    clean(r["country_region"], country=True),
                    clean(r["province_state"]),
                    None if r["admin2"] in NULLS else r["admin2"],
                    rec["day"],
                    count(r["confirmed"]),
                )
            )
    return out
