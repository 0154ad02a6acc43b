"""A plain version of the conversation repair, for tests to compare with."""

import heapq
import re
from hashlib import sha256

SPACE = r"[^\x20\x09-\x0D]"


def cheapest(rows, faults):
    """Least cost and audit by trying edits in order of cost, then audit."""
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, initials, out = heapq.heappop(queue)
        # What may follow depends only on the place and the last initial.
        key = at, initials[-1:]
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, out
        if key in done:
            continue
        done.add(key)
        steps = [(3, "I", 0, role, f"{role}:") for role in ("user", "assistant")]
        if at < len(rows):
            (_, role, text), fault = rows[at], faults[at]
            steps.append((4, "D", 1, None, None))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                steps += [(extra, "K", 1, role, f"{role}:{text}"),
                          *((3 + extra, "R", 1, new, f"{new}:{text}") for new in ("user", "assistant"))]
        for price, letter, ahead, role, line in steps:
            longer = initials if role is None else initials + (role[:1] or "?")
            if role is not None and not re.fullmatch("s?(ua)*u?", longer):
                continue
            heapq.heappush(queue, (cost + price, audit + letter, at + ahead, longer,
                                   out if line is None else (*out, line)))


def repaired(rows):
    """Faults and repair of one conversation's ``(turn, role, text)`` rows."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        words = re.findall(SPACE, text)
        faults.append("blank" if not words else "duplicate" if (role, text) in seen
                      else "sound" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    turns = {r[0] for r in rows if r[0] is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    cost, audit, lines = cheapest(rows, faults)
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(pair not in ("su", "ua", "au") for pair in pairs), cost, audit,
            sha256("\n".join(lines).encode()).hexdigest())
