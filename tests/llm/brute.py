"""Plain-Python statements of what the corpus operators return, for small inputs.

Each takes rows of ``(doc_id, text)`` and returns one tuple per row.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

BLANK = " \t\n\x0b\f\r"


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def exact_groups(rows):
    norm = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t in rows]
    groups = defaultdict(list)
    for (i, _), n in zip(rows, norm, strict=True):
        groups[n].append(i)
    return [(i, min(groups[n]), len(groups[n]), i == min(groups[n]), sha256(n)) for (i, _), n in zip(rows, norm, strict=True)]


def dedup_lines(rows, min_chars=20, min_docs=3):
    def key(line):
        return lower(line.strip(BLANK))

    held = defaultdict(set)
    for i, t in rows:
        for line in (t or "").split("\n"):
            held[key(line)].add(i)
    out = []
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(held[key(x)]) < min_docs or max(held[key(x)]) == i]
        out.append((i, len(lines), len(lines) - len(kept), sha256("\n".join(kept))))
    return out


def contamination(rows, items, window=13):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))

    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        n = min(window, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[k:k + n])].add(str(item))
    sizes = {len(w) for w in windows}
    out = []
    for i, t in rows:
        w, hit, found = words(t), set(), set()
        for n in sizes:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    found |= windows[tuple(w[k:k + n])]
        out.append((i, len(w), len(hit), len(found), sha256(",".join(sorted(found))), bool(hit) and 20 * len(hit) >= len(w)))
    return out


def archive(rows, min_bytes=1000):
    last = defaultdict(int)
    for i, t in rows:
        last[t or ""] = max(last[t or ""], i)
    out = []
    for i, t in rows:
        b = (t or "").encode()
        revisit = len(b) >= min_bytes and last[t or ""] != i
        out.append((i, len(b), hashlib.sha1(b).hexdigest(), "revisit" if revisit else "response", last[t or ""] if revisit else None))
    return out


def personal_data(rows):
    def luhn(d):
        return sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(d))) % 10 == 0

    def digits(v):
        return re.sub("[^0-9]", "", v)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and luhn(digits(v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
    }
    out = []
    for i, t in rows:
        spans = {k: [f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, t or "") if ok(m[0])] for k, (p, ok) in rules.items()}
        out.append((i, *map(len, spans.values()), sha256(",".join(x for s in spans.values() for x in s))))
    return out


def near_copies(rows, words=3, percent=90):
    sets = []
    for _, t in rows:
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", lower(t or "")) if x]
        sets.append({tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set())
    holders = defaultdict(list)
    for k, s in enumerate(sets):
        for x in s:
            holders[x].append(k)
    group = list(range(len(rows)))
    for k, s in enumerate(sets):
        shared = defaultdict(int)
        for x in s:
            for j in holders[x]:
                shared[j] += j > k
        for j, n in shared.items():
            if n * 100 >= percent * (len(s) + len(sets[j]) - n) and group[j] != group[k]:
                old, new = group[j], group[k]
                group = [new if g == old else g for g in group]
    least = {}
    for (i, _), g in zip(rows, group, strict=True):
        least[g] = min(i, least.get(g, i))
    return [(i, len(s), least[g]) for (i, _), s, g in zip(rows, sets, group, strict=True)]


def remove_repeats(rows, size=400):
    texts = [(t or "").encode() for _, t in rows]
    seen = defaultdict(int)
    for b in texts:
        for k in range(len(b) - size + 1):
            seen[hash(b[k:k + size])] += 1
    out = []
    for (i, _), b in zip(rows, texts, strict=True):
        gone = bytearray(len(b))
        for k in range(len(b) - size + 1):
            if seen[hash(b[k:k + size])] > 1:
                gone[k:k + size] = b"\x01" * size
        spans = len(re.findall(b"\x01+", bytes(gone)))
        kept = bytes(c for c, g in zip(b, gone, strict=True) if not g)
        out.append((i, len(b), sum(gone), spans, sha256(kept)))
    return out


def prefix_nodes(turns, recipe):
    """Every distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text), rebuilt by ``recipe``."""
    own = defaultdict(list)
    for conv, turn, role, text in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        own[conv].append((role or "", text or ""))
    rebuilt = {}
    for conv in own:
        base, head = recipe(conv)
        rebuilt[conv] = tuple(own.get(base, [])[:head] + own[conv][head:])
    members = defaultdict(set)
    for conv, said in rebuilt.items():
        for d in range(len(said) + 1):
            members[said[:d]].add(conv)
    children, leaves, saved = Counter(s[:-1] for s in members if s), Counter(), Counter()
    for said, convs in members.items():
        for d in range(len(said) + 1):
            leaves[said[:d]] += said not in children
            saved[said[:d]] += (len(convs) - 1) * len(said[-1][1].encode()) if said else 0
    return [
        (min(convs), len(said), min(members[said[:-1]]) if said else None, len(convs), children[said], leaves[said], saved[said],
         sha256(",".join(str(c) for c in sorted(convs) if len(rebuilt[c]) == len(said))))
        for said, convs in members.items()
    ]


def resampled(rows, target, percent, longest, buckets, min_words=20, seed=2024):
    """(doc_id, n_features, weight, score, rank) of a draw towards ``target``."""

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
        runs = [" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    docs = [(i, *features(t)) for i, t in rows]
    s, t = Counter(b for _, _, f in docs for b in f), Counter(b for x in target for b in features(x)[1])
    all_s, all_t = s.total() + buckets, t.total() + buckets
    gain = [math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in range(buckets)]
    scored = []
    for i, n_words, f in docs:
        u = (int(sha256(f"{seed}:{i}")[:8], 16) + 0.5) / 2**32
        weight = sum(gain[b] for b in f)
        scored.append((i, n_words, len(f), weight, weight + math.floor(-1000 * math.log(-math.log(u)))))
    enough = sorted((-d[4], d[0]) for d in scored if d[1] >= min_words)
    rank = {i: k + 1 for k, (_, i) in enumerate(enough[: len(enough) * percent // 100])}
    return [(i, n, weight, score, rank.get(i)) for i, _, n, weight, score in scored]
