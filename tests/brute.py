"""Plain-Python versions of the history jobs, written as literal loops.

They load every row to the test process, so they only serve as references
for small inputs.
"""

from __future__ import annotations

import json
from collections import defaultdict

import duckdb

from strata.sources.tables import table_path

KINDS = {"power": "starPowers", "gadget": "gadgets"}
LIMIT = 100


def load(root: str, table: str) -> list[dict]:
    rel = duckdb.sql(f"SELECT * FROM read_parquet('{table_path(root, table)}')")
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def distinct_pages(docs: list[dict]) -> list[dict]:
    seen, out = set(), []
    for d in docs:
        k = (d["snapshot_id"], d["part_no"])
        if k not in seen:
            seen.add(k)
            out.append(d)
    return out


def parse(payload: str):
    try:
        return json.loads(payload)
    except ValueError:
        return None


def is_int(v) -> bool:
    return type(v) is int and -(2**63) <= v < 2**63


def as_obj(v):
    return v if isinstance(v, dict) else None


def items_of(payload: str) -> tuple[bool, list | None]:
    o = parse(payload)
    if not isinstance(o, dict):
        return False, None
    lst = o.get("list")
    return True, lst if isinstance(lst, list) else None


def text(v):
    return v if isinstance(v, str) else None


def sub_name(e: dict, key: str):
    s = as_obj(e.get(key))
    return text(s.get("name")) if s else None


def bad(e) -> bool:
    if not isinstance(e, dict):
        return True
    n = text(e.get("name"))
    return not is_int(e.get("id")) or n is None or len(n) > LIMIT


def children(e: dict, kind: str) -> list:
    arr = e.get(KINDS[kind])
    return arr if isinstance(arr, list) else []


def snapshots(docs: list[dict]) -> dict[int, dict]:
    """snapshot_id -> {meta, pages sorted by part_no, loadable, object_only}."""
    out: dict[int, dict] = {}
    for d in distinct_pages(docs):
        s = out.setdefault(
            d["snapshot_id"],
            {"source": d["source"], "extracted_at": d["extracted_at"], "pages": [], "loadable": True, "objects": True},
        )
        ok, lst = items_of(d["payload"])
        s["pages"].append((d["part_no"], ok, lst or [], d))
        if not ok:
            s["loadable"] = False
            s["objects"] = False
        elif any(bad(e) for e in (lst or [])):
            s["loadable"] = False
    for s in out.values():
        s["pages"].sort(key=lambda p: p[0])
    return out


def ordered(snaps: dict[int, dict]) -> list[tuple[int, dict]]:
    return sorted(snaps.items(), key=lambda kv: (kv[1]["extracted_at"], kv[0]))


def merge_snapshot(state_e: dict, state_c: dict, sid: int, s: dict) -> None:
    """One silver load of one accepted snapshot, element by element."""
    t = s["extracted_at"]
    winners: dict[int, tuple] = {}
    for _, _, lst, _ in s["pages"]:
        for e in lst:
            winners[e["id"]] = (text(e.get("name")), sub_name(e, "rarity"), sub_name(e, "class"))
            for kind in KINDS:
                for c in children(e, kind):
                    c = c if isinstance(c, dict) else {}
                    cid = c.get("id") if is_int(c.get("id")) else 0
                    if cid in state_c[kind]:
                        continue
                    name = text(c.get("name"))
                    state_c[kind][cid] = {
                        "id": cid, "entity_id": e["id"], "name": "" if name is None else name[:LIMIT],
                        "description": text(c.get("description")), "created_at": t, "updated_at": t,
                    }
    for eid, vals in winners.items():
        old = state_e.get(eid)
        if old is None:
            state_e[eid] = {"id": eid, "name": vals[0], "tier": vals[1], "category": vals[2], "created_at": t, "updated_at": t}
        else:
            changed = (old["name"], old["tier"], old["category"]) != vals
            old.update(name=vals[0], tier=vals[1], category=vals[2])
            if changed:
                old["updated_at"] = t


def replay(docs: list[dict], state_e=None, state_c=None, keep=lambda sid, s: True):
    state_e = {} if state_e is None else state_e
    state_c = {k: {} for k in KINDS} if state_c is None else state_c
    for sid, s in ordered(snapshots(docs)):
        if s["loadable"] and keep(sid, s):
            merge_snapshot(state_e, state_c, sid, s)
    return state_e, state_c


def rows(d: dict, cols: list[str]) -> list[tuple]:
    return [tuple(r[c] for c in cols) for r in d.values()]


ENTITY = ["id", "name", "tier", "category", "created_at", "updated_at"]
CHILD = ["id", "entity_id", "name", "description", "created_at", "updated_at"]


def state_from_tables(root: str):
    e = {r["id"]: r for r in load(root, "heroes")}
    c = {"power": {r["id"]: r for r in load(root, "hero_powers")}, "gadget": {r["id"]: r for r in load(root, "hero_gadgets")}}
    return e, c


def latest_sid(docs: list[dict], source=None) -> int:
    cand = [(d["extracted_at"], d["snapshot_id"]) for d in docs if source is None or d["source"] == source]
    return max(cand)[1]


def silver_load(root: str):
    docs = load(root, "snapshot_docs")
    sid = latest_sid(docs)
    snaps = snapshots([d for d in docs if d["snapshot_id"] == sid])
    assert snaps[sid]["loadable"]
    e, c = state_from_tables(root)
    merge_snapshot(e, c, sid, snaps[sid])
    return e, c


def entity_winners(s: dict) -> dict[int, tuple]:
    w = {}
    for _, ok, lst, _ in s["pages"]:
        for e in lst:
            if isinstance(e, dict) and is_int(e.get("id")):
                w[e["id"]] = (text(e.get("name")), sub_name(e, "rarity"), sub_name(e, "class"))
    return w


def version_history(docs):
    prev: dict[int, tuple] = {}
    out = {}
    for sid, s in ordered(snapshots(docs)):
        if not s["loadable"]:
            continue
        for eid, vals in entity_winners(s).items():
            if eid not in prev or prev[eid][0] != vals:
                if eid in prev:
                    out[(eid, prev[eid][1])][-1] = s["extracted_at"]
                out[(eid, sid)] = [eid, sid, *vals, s["extracted_at"], None]
                prev[eid] = (vals, sid)
    return [tuple(v) for v in out.values()]


def entity_changes(docs):
    out = []
    last_by_source: dict[str, dict] = {}
    for sid, s in ordered(snapshots(docs)):
        if not s["objects"]:
            continue
        cur = entity_winners(s)
        prev = last_by_source.get(s["source"])
        for eid, vals in cur.items():
            if prev is None or eid not in prev:
                out.append((s["source"], sid, s["extracted_at"], eid, "added"))
            elif prev[eid] != vals:
                out.append((s["source"], sid, s["extracted_at"], eid, "changed"))
        if prev is not None:
            for eid in prev:
                if eid not in cur:
                    out.append((s["source"], sid, s["extracted_at"], eid, "removed"))
        last_by_source[s["source"]] = cur
    return out


def appearances(docs, parent_id=True):
    """(kind, child_id, entity_id, name, order) of children with integer ids."""
    out = []
    for sid, s in snapshots(docs).items():
        for part, ok, lst, _ in s["pages"]:
            for pos, e in enumerate(lst):
                if not isinstance(e, dict) or (parent_id and not is_int(e.get("id"))):
                    continue
                for kind in KINDS:
                    for cpos, c in enumerate(children(e, kind)):
                        if isinstance(c, dict) and is_int(c.get("id")):
                            out.append((kind, c["id"], e.get("id"), text(c.get("name")), (s["extracted_at"], sid, part, pos, cpos)))
    return out


def child_parent_moves(docs):
    by = defaultdict(list)
    for kind, cid, eid, _, order in appearances(docs):
        by[(kind, cid)].append((order, eid))
    out = []
    for (kind, cid), seen in by.items():
        parents = {eid for _, eid in seen}
        if len(parents) < 2:
            continue
        first_parent = min(seen)[1]
        for p in parents:
            ts = [o[0] for o, eid in seen if eid == p]
            out.append((kind, cid, p, min(ts), max(ts), p == first_parent))
    return out


def child_renames(docs):
    by = defaultdict(list)
    for kind, cid, _, name, order in appearances(docs, parent_id=False):
        if name is not None:
            by[(kind, cid)].append((order, name))
    out = []
    for (kind, cid), seen in by.items():
        names = {n for _, n in seen}
        if len(names) >= 2:
            out.append((kind, cid, min(seen)[1], max(seen)[1], len(names)))
    return out


def first_last_seen(docs):
    by = defaultdict(list)
    for sid, s in snapshots(docs).items():
        for part, ok, lst, _ in s["pages"]:
            for pos, e in enumerate(lst):
                if isinstance(e, dict) and is_int(e.get("id")):
                    by[e["id"]].append(((s["extracted_at"], sid, part, pos), s["source"], text(e.get("name"))))
    out = []
    for eid, seen in by.items():
        ts = [o[0] for o, _, _ in seen]
        out.append((eid, min(ts), max(ts), len({o[1] for o, _, _ in seen}), len({src for _, src, _ in seen}), max(seen)[2]))
    return out


def components(docs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = defaultdict(set)
    for kind, cid, eid, _, _ in appearances(docs):
        owners[(kind, cid)].add(eid)
    for ids in owners.values():
        ids = sorted(ids)
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    out = []
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                out.append((m, min(members), len(members)))
    return out


def page_health(docs):
    out = []
    for d in distinct_pages(docs):
        ok, lst = items_of(d["payload"])
        lst_ok = lst is not None
        lst = lst or []
        bad_kids = sum(1 for e in lst if isinstance(e, dict) for k in KINDS for c in children(e, k) if bad(c))
        out.append((d["snapshot_id"], d["part_no"], d["source"], d["extracted_at"], ok, lst_ok, len(lst),
                    sum(1 for e in lst if bad(e)), bad_kids, len(d["payload"].encode())))
    return out


def snapshot_stats(docs):
    out = []
    for sid, s in snapshots(docs).items():
        ids = {e["id"] for _, _, lst, _ in s["pages"] for e in lst if isinstance(e, dict) and is_int(e.get("id"))}
        out.append((sid, s["source"], s["extracted_at"], len(s["pages"]),
                    sum(len(lst) for _, _, lst, _ in s["pages"]), len(ids),
                    sum(len(p[3]["payload"].encode()) for p in s["pages"]), s["loadable"]))
    return out


def violations(docs, sid):
    out = []
    s = snapshots([d for d in docs if d["snapshot_id"] == sid])[sid]
    for part, ok, lst, _ in s["pages"]:
        if not ok:
            out.append(("page", sid, part, None, None, "not_object", "fail"))
        for pos, e in enumerate(lst):
            entries = [("entity", None, e, "fail")]
            if isinstance(e, dict):
                entries += [(k, cpos, c, "coerce") for k in KINDS for cpos, c in enumerate(children(e, k))]
            for kind, cpos, x, action in entries:
                x = x if isinstance(x, dict) else {}
                n = text(x.get("name"))
                if not is_int(x.get("id")):
                    out.append((kind, sid, part, pos, cpos, "missing_id", action))
                if n is None:
                    out.append((kind, sid, part, pos, cpos, "missing_name", action))
                elif len(n) > LIMIT:
                    out.append((kind, sid, part, pos, cpos, "long_name", action))
    return out


def field_inventory(docs):
    acc = {}
    for d in distinct_pages(docs):
        ok, lst = items_of(d["payload"])
        objs = []
        for e in lst or []:
            if isinstance(e, dict):
                objs.append(("entity", e))
                for kind in KINDS:
                    objs += [(kind, c) for c in children(e, kind) if isinstance(c, dict)]
        for prefix, o in objs:
            for k, v in o.items():
                key = (d["source"], f"{prefix}.{k}")
                a = acc.setdefault(key, [0, 0, d["extracted_at"], d["extracted_at"]])
                a[0] += 1
                a[1] += v is None
                a[2] = min(a[2], d["extracted_at"])
                a[3] = max(a[3], d["extracted_at"])
    return [(s, f, *v) for (s, f), v in acc.items()]


def flatten(docs, sid, kind=None):
    """Flattened rows of one snapshot: entities, or the children of ``kind``."""
    s = snapshots([d for d in docs if d["snapshot_id"] == sid])[sid]
    out = []
    for part, ok, lst, _ in s["pages"]:
        for pos, e in enumerate(lst):
            e = e if isinstance(e, dict) else {}
            eid = e.get("id") if is_int(e.get("id")) else None
            if kind is None:
                out.append((sid, part, pos, eid, text(e.get("name")), sub_name(e, "rarity"), sub_name(e, "class")))
                continue
            for cpos, c in enumerate(children(e, kind)):
                c = c if isinstance(c, dict) else {}
                cid = c.get("id") if is_int(c.get("id")) else None
                out.append((sid, part, pos, cpos, cid, eid, text(c.get("name")), text(c.get("description"))))
    return out
