"""Plain-Python statements of the diff rules, pair by pair, for small inputs."""

from collections import Counter

WELL, UPLOAD, LINE, OP, END = "APINumber", "UploadKey", "IngredientKey", "OperatorName", "JobEndDate"


def low(v):
    """Sort key with nulls first."""
    return (v is not None, v if v is not None else "")


def first_value(rows, col):
    cands = [(low(r[LINE]), r[col]) for r in rows if r[col] is not None]
    return min(cands)[1] if cands else None


def diff(old_rows, new_rows, cols, label):
    """(change records, field diff rows, changed fields per well) by direct enumeration."""
    def key(r):
        return (r[WELL], r[UPLOAD])

    old = [r for r in old_rows if r[WELL] is not None and r[UPLOAD] is not None]
    new = [r for r in new_rows if r[WELL] is not None and r[UPLOAD] is not None]
    ok, nk = {key(r) for r in old}, {key(r) for r in new}
    shared = ok & nk
    records = set()
    for k in ok - nk:
        rows = [r for r in old if key(r) == k]
        records.add((k[0], k[1], label, "disclosure removed", "", first_value(rows, OP), first_value(rows, END)))
    idx = {c: i for i, c in enumerate(cols)}

    def tup(r):
        return tuple(r[c] for c in cols)

    co = Counter(tup(r) for r in old if key(r) in shared)
    cn = Counter(tup(r) for r in new if key(r) in shared)
    tuples = set(co) | set(cn)
    affected = {t[idx[WELL]] for t in tuples if co[t] == 0 or cn[t] == 0}
    value_cols = [c for c in cols if c != LINE]
    cells, fields_of = set(), {}
    for well in affected:
        wt = [t for t in tuples if t[idx[WELL]] == well]
        rep = min(wt, key=lambda t: (low(t[idx[UPLOAD]]), low(t[idx[LINE]]), co[t] == 0, low(t[idx[OP]]),
                                     low(t[idx[END]])))
        fields = set()
        for k in sorted(k for k in shared if k[0] == well):
            ko = Counter({t: c for t, c in co.items() if (t[idx[WELL]], t[idx[UPLOAD]]) == k})
            kn = Counter({t: c for t, c in cn.items() if (t[idx[WELL]], t[idx[UPLOAD]]) == k})
            if ko == kn:
                continue
            lines = {t[idx[LINE]] for t in list(ko) + list(kn)}
            for ik in lines:
                os_ = [t for t in ko if t[idx[LINE]] == ik]
                ns = [t for t in kn if t[idx[LINE]] == ik]
                if not os_ or not ns:
                    side = "old_only" if os_ else "new_only"
                    for t in os_ or ns:
                        for c in value_cols:
                            fields.add(c)
                            v = t[idx[c]]
                            cells.add((k[0], k[1], ik, side, c, v if os_ else None, None if os_ else v))
                    continue
                for o in os_:
                    for n in ns:
                        for c in value_cols:
                            if o[idx[c]] != n[idx[c]]:
                                fields.add(c)
                                cells.add((k[0], k[1], ik, "both", c, o[idx[c]], n[idx[c]]))
        fields_of[well] = sorted(fields)
        records.add((well, rep[idx[UPLOAD]], label, "changes within disclosure",
                     "".join(f + "; " for f in sorted(fields)), rep[idx[OP]], rep[idx[END]]))
    return records, cells, fields_of
