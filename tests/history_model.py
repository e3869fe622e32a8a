"""A plain-Python model of the employment change history, for checking the Spark jobs.

It applies the change batches one by one to an in-memory list of row versions,
with the same rules the history table follows, so any version's rows, each
version's added and removed rows, and the retired row versions can be read
off directly.
"""

from __future__ import annotations

import datetime as _dt

import pyarrow.parquet as pq

COLS8 = ["Education_Level", "Line_Number", "Employed", "Unemployed", "Industry", "Gender",
         "Date_Inserted", "dense_rank"]
COLS9 = COLS8 + ["Max_Salary_USD"]
BASE = _dt.datetime(2024, 1, 31, tzinfo=_dt.timezone.utc)


class Conflict(Exception):
    pass


class Model:
    def __init__(self, tables: str, until: int | None = None, skip_conflicts: bool = False):
        employment = pq.read_table(f"{tables}/employment.parquet").to_pylist()
        changes = pq.read_table(f"{tables}/employment_changes.parquet").to_pylist()
        self.versions = []      # (version, committed_at, op, added, removed)
        self.row_versions = []  # dicts: row (9-tuple), added, removed
        self.audit = []
        for r in employment:
            self._add(tuple(r[c] for c in COLS8) + (None,), 0)
        self.versions.append((0, BASE, "load", len(employment), 0))
        batches = sorted({r["batch_no"] for r in changes})
        for k in batches:
            if until is not None and k > until:
                break
            rows = [r for r in changes if r["batch_no"] == k]
            op, ts = rows[0]["op"], rows[0]["committed_at"]
            try:
                self._apply(k, op, ts, rows)
            except Conflict:
                if not skip_conflicts:
                    raise

    def _add(self, row, version):
        self.row_versions.append({"row": row, "added": version, "removed": None})

    def live(self, version):
        return [rv for rv in self.row_versions
                if rv["added"] <= version and (rv["removed"] is None or rv["removed"] > version)]

    def rows(self, version):
        width = 9 if version >= 6 else 8
        return sorted((rv["row"][:width] for rv in self.live(version)), key=repr)

    def _apply(self, k, op, ts, rows):
        width = 9 if k >= 6 else 8
        cols = COLS9[:width]
        raw = [tuple(r[c] for c in cols) + (None,) * (9 - width) for r in rows]
        distinct = list(dict.fromkeys(raw))
        keyed = {}
        conflicts = set()
        for t in distinct:
            if t[1] is None:
                continue
            if t[1] in keyed and keyed[t[1]] != t:
                conflicts.add(t[1])
            keyed.setdefault(t[1], t)
        before = self.live(self.versions[-1][0])
        present_keys = {rv["row"][1] for rv in before if rv["row"][1] is not None}
        listed = {t[1] for t in distinct if t[1] is not None}
        self.audit.append((k, op, len(raw), len(distinct), sum(1 for t in distinct if t[1] is None),
                           len(listed - present_keys) if op in ("update", "delete") else 0,
                           len(listed & present_keys) if op in ("insert", "merge") else 0,
                           len(conflicts)))
        added = removed = 0
        if op in ("update", "merge") and conflicts:
            raise Conflict(k)
        if op == "insert":
            for t in distinct:
                self._add(t, k)
                added += 1
        elif op == "delete":
            for rv in before:
                if rv["row"][1] in listed:
                    rv["removed"] = k
                    removed += 1
        else:
            for rv in before:
                key = rv["row"][1]
                if key is not None and key in keyed:
                    rv["removed"] = k
                    removed += 1
                    self._add(keyed[key], k)
                    added += 1
            if op == "merge":
                for t in distinct:
                    if t[1] is None or t[1] not in present_keys:
                        self._add(t, k)
                        added += 1
        self.versions.append((k, ts, op, added, removed))

    def changes(self, version):
        out = []
        for rv in self.row_versions:
            if rv["added"] == version:
                out.append(("added",) + rv["row"])
            if rv["removed"] == version:
                out.append(("removed",) + rv["row"])
        return sorted(out, key=repr)

    def retired(self, cutoff):
        done = {v for v, ts, *_ in self.versions if ts <= cutoff}
        return sorted(((rv["row"][1], rv["added"], rv["removed"]) for rv in self.row_versions
                       if rv["removed"] is not None and rv["removed"] in done), key=repr)
