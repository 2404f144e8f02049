"""A plain-Python reading of the export-line rules, to check the Spark parser against.

It walks each line character by character, as a CSV reader does, instead of
using regular expressions.
"""

from __future__ import annotations

import re

N_FIELDS = 6
_INT = re.compile(r"-?[0-9]+")
_DEC = re.compile(r"-?[0-9]+(\.[0-9]+)?")
_DIG = re.compile(r"[0-9]+")
HEADER = "Age,Gender,Education Level,Job Title,Years of Experience,Salary"


def split_csv(line: str) -> list[str] | None:
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            fields.append("".join(buf))
        else:
            j = i
            while j < n and line[j] not in ',"':
                j += 1
            if j < n and line[j] == '"':
                return None
            fields.append(line[i:j])
            i = j
        if i == n:
            return fields
        if line[i] != ",":
            return None
        i += 1


def _num(text, pattern, lo, hi, conv):
    if text == "":
        return True, None
    if not pattern.fullmatch(text):
        return False, None
    v = conv(text)
    if not (lo <= v <= hi):
        return False, None
    return True, v


def parse(line: str):
    """(accepted, values) for one data line."""
    if line.endswith("\r"):
        line = line[:-1]
    f = split_csv(line)
    if f is None or len(f) != N_FIELDS:
        return False, None
    ok_a, age = _num(f[0], _INT, -(2**31), 2**31 - 1, int)
    ok_y, years = _num(f[4], _DEC, float("-inf"), float("inf"), float)
    ok_s, sal = _num(f[5], _DIG, 0, 2**63 - 1, int)
    if not (ok_a and ok_y and ok_s):
        return False, None
    return True, (age, f[1], f[2], f[3], years, sal)


def classify(rows):
    """rows: (line_id, export_file, line_no, line).  Returns (records, rejected)."""
    records, rejected = [], []
    for line_id, file, no, line in rows:
        if no == 1:
            continue
        ok, vals = parse(line)
        if ok:
            records.append((file, no, *vals))
        else:
            rejected.append((line_id, file, no, line))
    return records, rejected
